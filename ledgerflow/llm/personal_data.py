"""Finding personal data with rules and a semi-Markov conditional random field.

Rules find what has a fixed form. They miss what only looks like it, such as a
card number with a mistyped digit or a phone number without its plus sign. For
that a semi-Markov model reads the stretches of text that hold digits or an @
sign: every run of pieces up to a bounded length is a candidate, described as a
whole, and dynamic programming picks the boundaries and types with the highest
total score. The model learns from the rules' own finds in a bounded sample.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.work import documents, with_computed

KINDS = ("email", "ip", "card", "phone")
SAMPLE_TEXTS = 15_000
LESSONS = 2500
LONGEST = 20
SLICE = 2000
EPOCHS = 12

Span = tuple[int, int, str]

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A failed start inside a run of digits fails at every digit of the run, so only
# run starts are tried, and a run is never given back digit by digit.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def emails(text: str) -> Iterator[Span]:
    """Addresses, found from their @ signs so that long words cost nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at)):
            done = domain.end()
            yield start, done, "email"
        at = text.find("@", max(done, at + 1))


def rule_spans(text: str) -> list[Span]:
    """Spans of the fixed forms, by start and then by kind; kinds may overlap."""
    found = list(emails(text))
    found += [(*m.span(), "ip") for m in _IP.finditer(text)
              if all(len(p) <= 3 and int(p or 0) <= 255 for p in
                     (part.lstrip("0") for part in m[0].split(".")))]
    for m in _CARD.finditer(text):
        if 12 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            found.append((*m.span(), "card"))
    found += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


# --- the model ---------------------------------------------------------------

_CARRIER = re.compile(r"[0-9@]")
_PIECE = re.compile(r"[0-9]+|[^\W\d_]+|.", re.DOTALL)
# Digits grouped as in phone and card numbers, and dates, which are neither.
_GROUPED = re.compile(r"[0-9(][ ().0-9-]+[0-9]")
_DATE = re.compile(r"(?<![0-9])(?:[12][0-9]{3}([-.])[0-9]{2}\1[0-9]{2}"
                   r"|[0-9]{2}([-.])[0-9]{2}\2[12][0-9]{3})(?![0-9])")


def stretches(text: str) -> Iterator[tuple[int, list[str]]]:
    """Parts of the text that can hold personal data: their offset and pieces.

    A stretch is made of neighbouring words that hold a digit or an @ sign,
    with single blanks between them. Pieces are runs of digits, runs of letters
    and single other characters.
    """
    done = 0
    while mark := _CARRIER.search(text, done):
        start = mark.start()
        while start > done and not text[start - 1].isspace():
            start -= 1
        end = mark.end()
        while True:
            while end < len(text) and not text[end].isspace():
                end += 1
            stop = end + 1
            while stop < len(text) and not text[stop].isspace():
                stop += 1
            if text[end:end + 1] != " " or not _CARRIER.search(text, end, stop):
                break
            end = stop
        yield start, _PIECE.findall(text[start:end])
        done = end


def describe(pieces: list[str], i: int, j: int) -> list[int] | None:
    """Features of the candidate ``pieces[i:j]`` as a whole, or None if it can't be personal data.

    Candidates start and end inside no word and hold a digit or an @ sign. Only
    addresses may hold a date.
    """
    span = pieces[i:j]
    first, last, whole = span[0], span[-1], "".join(span)
    if first == " " or last == " " or not _CARRIER.search(whole):
        return None
    digits = [p for p in span if p[0].isdigit()]
    n = sum(map(len, digits))
    if n >= 8 and "@" not in span and _DATE.search(whole):
        return None
    letters = sum(p[0].isalpha() for p in span)
    signs = {p for p in span if not p[0].isalnum()}
    before, after = pieces[i - 1] if i else " ", pieces[j] if j < len(pieces) else " "
    at = span.count("@")
    return [
        1, letters == 0, letters > 0, at == 1 and "@" not in (first, last), at != 1,
        at == 1 and "." in span[span.index("@"):], letters > 0 and at == 0,
        n < 9, 9 <= n <= 11, n == 10 or n == 11, 12 <= n <= 19, n > 19, n in (15, 16),
        len(digits) == 4 and span.count(".") == 3 and len(span) == 7 and max(map(len, digits)) <= 3,
        "." in signs, " " in signs, "(" in signs, "-" in signs, first == "+", len(digits) == 1,
        first not in "+(" and not first.isalnum(), not last.isalnum(),
        before[-1].isalnum() or before in "+@._-", after[0].isalnum() or after in "@_-",
        bool(signs - set(" .-()+@_%"))]


WIDTH = 25


@dataclass(frozen=True)
class Field:
    """Weights of the features for each kind; text outside of spans scores zero."""

    weights: np.ndarray

    def candidates(self, pieces: list[str], start: int = 0, stop: int | None = None
                   ) -> tuple[list[tuple[int, int]], np.ndarray]:
        """Candidates that begin at the pieces from ``start`` to ``stop``, with their features."""
        spans, rows = [], []
        for i in range(start, len(pieces) if stop is None else min(stop, len(pieces))):
            for j in range(i + 1, min(i + LONGEST, len(pieces)) + 1):
                if (row := describe(pieces, i, j)) is not None:
                    spans.append((i, j))
                    rows.append(row)
        return spans, np.array(rows, float).reshape(-1, WIDTH)

    def best(self, pieces: list[str]) -> list[tuple[int, int, str]]:
        """The spans and kinds with the highest total score.

        Candidates are scored ``SLICE`` starts at a time, and only the best one up to
        each piece is kept, so a long table of numbers needs little more than its text.
        """
        size = len(pieces)
        total, chosen = [0.0] + [None] * size, [None] * (size + 1)
        reached = 0.0
        for start in range(0, size, SLICE):
            spans, rows = self.candidates(pieces, start, start + SLICE)
            scores = rows @ self.weights
            kind, value = scores.argmax(axis=1), scores.max(axis=1)
            beginning: dict[int, list[int]] = {}
            for k in np.flatnonzero(value > 0).tolist():
                beginning.setdefault(spans[k][0], []).append(k)
            for i in range(start, min(start + SLICE, size)):
                if total[i] is None or total[i] < reached:
                    total[i], chosen[i] = reached, None
                reached = total[i]
                for k in beginning.get(i, ()):
                    j = spans[k][1]
                    if (score := reached + value[k]) > (total[j] or 0.0):
                        total[j], chosen[j] = score, (i, KINDS[kind[k]])
        if total[size] is None or total[size] < reached:
            chosen[size] = None
        found, j = [], size
        while j:
            if chosen[j] is not None:
                i, name = chosen[j]
                found.append((i, j, name))
                j = i
            else:
                j -= 1
        return found[::-1]

    def gradient(self, spans: list[tuple[int, int]], rows: np.ndarray, size: int,
                 gold: dict[tuple[int, int], int]) -> np.ndarray:
        """Of the log probability of the labelled spans: seen less expected features."""
        scores = np.exp(np.clip(rows @ self.weights, -30, 30))
        mass = scores.sum(axis=1)
        ahead, back = np.ones(size + 1), np.ones(size + 1)
        ends: list[list[int]] = [[] for _ in range(size + 1)]
        starts: list[list[int]] = [[] for _ in range(size + 1)]
        for k, (i, j) in enumerate(spans):
            ends[j].append(k)
            starts[i].append(k)
        for j in range(1, size + 1):
            ahead[j] = ahead[j - 1] + sum(ahead[spans[k][0]] * mass[k] for k in ends[j])
        for i in range(size - 1, -1, -1):
            back[i] = back[i + 1] + sum(back[spans[k][1]] * mass[k] for k in starts[i])
        outer = np.array([ahead[i] * back[j] for i, j in spans]) / ahead[size]
        seen = np.zeros_like(scores)
        for k, span in enumerate(spans):
            if span in gold:
                seen[k, gold[span]] = 1
        return rows.T @ (seen - scores * outer[:, None])


def lesson(pieces: list[str], labelled: list[Span]) -> dict[tuple[int, int], int] | None:
    """Labelled spans of a stretch by piece; None if it holds what the rules can't settle.

    Unlabelled numbers as long as a phone's or a card's, in one piece or grouped,
    are left out of the lessons: the rules say nothing about them. So are
    overlapping spans.
    """
    edges = np.concatenate([[0], np.cumsum([len(p) for p in pieces])]).tolist()
    gold = {(edges.index(a), edges.index(b)): KINDS.index(k) for a, b, k in labelled
            if a in edges and b in edges}
    covered = [False] * len(pieces)
    for i, j in gold:
        if any(covered[i:j]) or j - i > LONGEST:
            return None
        covered[i:j] = [True] * (j - i)
    rest = _DATE.sub("/", "".join("/" if c else p for p, c in zip(pieces, covered)))
    unsure = (any(9 <= len(m) <= 19 for m in re.findall("[0-9]+", rest))
              or any(9 <= len(_digits(m)) <= 19 for m in _GROUPED.findall(rest)))
    return None if unsure or len(gold) < len(labelled) else gold


def without_plus(pieces: list[str], gold: dict[tuple[int, int], int]
                 ) -> tuple[list[str], dict[tuple[int, int], int]]:
    """A lesson's pieces and spans without the plus signs of its phone numbers."""
    signs = {i for (i, _), kind in gold.items() if KINDS[kind] == "phone"}
    place = np.cumsum([0] + [i not in signs for i in range(len(pieces))]).tolist()
    return ([p for i, p in enumerate(pieces) if i not in signs],
            {(place[i], place[j]): kind for (i, j), kind in gold.items()})


def train(texts: list[str], seed: int = 3) -> Field:
    """Fit the weights to the rules' finds by stochastic gradient steps.

    ``LESSONS`` stretches of text are enough; those of later texts are not used.
    A stretch with a phone number is also taught without the plus sign, which the
    rules need but the number doesn't.
    """
    model, lessons = Field(np.zeros((WIDTH, len(KINDS)))), []
    for text in texts:
        if len(lessons) >= LESSONS:
            break
        found = rule_spans(text)
        for offset, pieces in stretches(text):
            end = offset + sum(map(len, pieces))
            own = [(a - offset, b - offset, k) for a, b, k in found if a >= offset and b <= end]
            gold = lesson(pieces, own) if len(pieces) <= 3 * LONGEST else None
            if gold is not None:
                lessons.append((*model.candidates(pieces), len(pieces), gold))
                if KINDS.index("phone") in gold.values():
                    plain, moved = without_plus(pieces, gold)
                    lessons.append((*model.candidates(plain), len(plain), moved))
    weights, power = np.zeros((WIDTH, len(KINDS))), np.full((WIDTH, len(KINDS)), 1e-6)
    weights[0] = -1  # without lessons nothing is personal data
    draw = np.random.default_rng(seed)
    for _ in range(EPOCHS):
        for k in draw.permutation(len(lessons)):
            step = Field(weights).gradient(*lessons[k]) - 1e-3 * weights
            power += step ** 2
            weights = weights + 0.3 * step / np.sqrt(power)
    return Field(weights)


def all_spans(text: str, model: Field, ruled: list[Span]) -> list[Span]:
    """The rules' spans and those of the model's that overlap none of them."""
    added = []
    for offset, pieces in stretches(text):
        edges = np.concatenate([[0], np.cumsum([len(p) for p in pieces])]) + offset
        for i, j, kind in model.best(pieces):
            start, end = int(edges[i]), int(edges[j])
            if all(end <= a or start >= b for a, b, _ in ruled):
                added.append((start, end, kind))
    return sorted(ruled + added, key=lambda s: (s[0], KINDS.index(s[2])))


def learned(docs: DataFrame, texts: int = SAMPLE_TEXTS) -> Field:
    """A model fitted to a sample of about ``texts`` documents, drawn by a hash of their id.

    Only those with digits or @ signs have anything to teach and reach the driver.
    """
    share = texts / max(texts, docs.count())
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30))
    sample = docs.where(drawn & F.col("text").rlike("[0-9@]")).select("doc_id", "text")
    return train([r["text"] for r in sorted(sample.collect(), key=str)])


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def find_personal_data(docs: DataFrame, model: Field | None = None) -> DataFrame:
    """Personal data in every whole text of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``; ``n_email``, ``n_ip``, ``n_card`` and ``n_phone``, the
    rules' finds; ``base_sha256``, the digest of their list; and ``spans``, all
    finds as kind:start:end in code points, end exclusive, joined by commas.
    Null and empty texts hold nothing. Without a ``model`` one is fitted first.
    """
    model = model or learned(docs)

    def find(batch: pa.RecordBatch) -> list[list]:
        rows = []
        for text in batch.column("text").to_pylist():
            ruled = rule_spans(text or "")
            kinds = [kind for _, _, kind in ruled]
            rows.append((*map(kinds.count, KINDS), sha256(_listed(ruled).encode()).hexdigest(),
                         _listed(all_spans(text or "", model, ruled))))
        return list(zip(*rows)) if rows else [[]] * 6

    return with_computed(docs.select("doc_id", "text"), ["doc_id"],
                         "n_email long, n_ip long, n_card long, n_phone long, "
                         "base_sha256 string, spans string", find)


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with every find in ``text`` replaced by its kind in brackets, such as [email]."""
    model = learned(docs)
    others = [c for c in docs.columns if c != "text"]

    def mask(batch: pa.RecordBatch) -> list[list]:
        out = []
        for text in batch.column("text").to_pylist():
            parts, done = [], 0
            for start, end, kind in all_spans(text, model, rule_spans(text)) if text else ():
                if end > done:
                    parts += [text[done:start], f"[{kind}]"] if start >= done else []
                    done = end
            out.append("".join(parts) + text[done:] if text else text)
        return [out]

    return with_computed(docs, others, "text string", mask).select(*docs.columns)


def find_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in the documents."""
    return find_personal_data(documents(spark, data_dir))
