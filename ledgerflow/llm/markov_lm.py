"""Scoring texts with a hidden Markov language model.

Latent states emit word classes: a short word is a class of its own and longer
ones share a class by their first and last letters. A word's probability is its
class's probability in the current state times its own share of the class, which
comes from exact corpus counts of every word. Baum-Welch trains the states: each
task adds up expected counts over its part of the corpus, and Spark sums them by
class. The scaled forward recursion then gives a whole text's exact likelihood.

The corpus is held as packs, a few megabytes of documents each with their own
word list, so a pass over it handles small numbers rather than text. The number
of parameters of the states is fixed; the word counts grow with the corpus, so
they are spread over buckets and each pack asks the buckets for its own words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from uuid import uuid4
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerflow.llm.work import documents, remainder, saved, shuffle_width

CLASSES = 8192
STATES = 8
ROUNDS = 7
WINDOW = 2048
SIDE_BY_SIDE = 512
PACK_BYTES = 8 << 20
END = b" "


def word_class(word: bytes) -> int:
    """Class of a word: itself when short, else its first two and last three letters."""
    stem = word.rstrip(b".,;:!?")
    return crc32(stem if len(stem) <= 6 else stem[:2] + END + stem[-3:]) % CLASSES


# --- packs -----------------------------------------------------------------

def packed(docs: DataFrame, teaches: Column, buckets: int) -> DataFrame:
    """Documents as packs of word numbers, and each pack's words dealt into buckets.

    A pack has one row with ``bucket`` -1: its documents' ids, whether each
    teaches, where each ends, the word number of every token and the class of
    every word. Its other rows hold the words of one bucket and how often the
    teaching documents use them. Words are numbered in the order of the buckets'
    rows.
    """
    key = docs.schema["doc_id"].dataType.simpleString()
    schema = (f"pack string, bucket int, doc_ids array<{key}>, teaches array<boolean>, "
              "ends array<long>, tokens binary, classes binary, words binary, counts binary")
    arrow = to_arrow_schema(StructType.fromDDL(schema))
    names, types = arrow.names, arrow.types

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.cumsum(pc.binary_length(batch.column("text")).fill_null(0).to_numpy())
            cuts = np.flatnonzero(np.diff(size // PACK_BYTES)) + 1
            for lo, hi in zip([0, *cuts], [*cuts, batch.num_rows]):
                yield _pack(batch.slice(lo, hi - lo), buckets, names, types)

    return docs.select("doc_id", "text", teaches.alias("teaches")).mapInArrow(rows, schema)


def _pack(batch: pa.RecordBatch, buckets: int, names: list[str], types: list) -> pa.RecordBatch:
    number: defaultdict[bytes, int] = defaultdict()
    number.default_factory = number.__len__
    teaches = np.array([bool(t) for t in batch.column("teaches").to_pylist()])
    tokens = [np.fromiter(map(number.__getitem__, [*words, END]), np.int32, len(words) + 1)
              for t in batch.column("text").to_pylist()
              for words in [(t or "").encode("utf-8", "replace").lower().split()]]
    ends = np.cumsum([len(t) for t in tokens])
    flat = np.concatenate(tokens) if tokens else np.zeros(0, np.int32)
    words = list(number)
    classes = np.fromiter(map(word_class, words), np.int32, len(words))
    used = np.fromiter(map(crc32, words), np.int64, len(words)) % buckets
    order = np.argsort(used, kind="stable")
    place = np.empty(len(words), np.int32)
    place[order] = np.arange(len(words))
    flat, classes, used = place[flat], classes[order], used[order]
    taught = np.repeat(teaches, np.diff(ends, prepend=0))
    counts = np.bincount(flat[taught], minlength=len(words)).astype(np.int64)
    pack = uuid4().hex
    starts = np.flatnonzero(np.diff(used, prepend=-1))
    spans = list(zip(starts, [*starts[1:], len(words)]))
    none = [None] * len(spans)
    columns = [
        [pack] * (1 + len(spans)), [-1, *used[starts].tolist()],
        [batch.column("doc_id").to_pylist(), *none], [teaches.tolist(), *none],
        [ends.tolist(), *none], [flat.tobytes(), *none], [classes.tobytes(), *none],
        [None, *(b"\n".join([words[i] for i in order[a:b]]) for a, b in spans)],
        [None, *(counts[a:b].tobytes() for a, b in spans)]]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


# --- corpus counts ---------------------------------------------------------

def corpus_counts(packs: DataFrame) -> DataFrame:
    """For every pack and bucket, the corpus counts of the pack's words in that bucket.

    A row without a pack holds the bucket's ``totals`` instead: tokens and
    distinct words of each class. A bucket is one group; it holds each pack's distinct words once, however common they are.
    """
    def look_up(table: pa.Table) -> pa.Table:
        number: defaultdict[bytes, int] = defaultdict()
        number.default_factory = number.__len__
        asked = []
        for words in table.column("words"):
            words = words.as_py().split(b"\n")
            asked.append(np.fromiter(map(number.__getitem__, words), np.int64, len(words)))
        count = np.zeros(len(number), np.int64)
        for ids, part in zip(asked, table.column("counts")):
            count[ids] += np.frombuffer(part.as_py(), np.int64)
        classes = np.fromiter(map(word_class, number), np.int64, len(number))
        present = np.unique(classes)
        totals = pa.StructArray.from_arrays([
            pa.array(present), pa.array(np.bincount(classes, count, CLASSES)[present].astype(np.int64)),
            pa.array(np.bincount(classes, count > 0, CLASSES)[present].astype(np.int64))],
            ["class", "tokens", "words"])
        whole = pa.ListArray.from_arrays(pa.array([0, len(totals)], pa.int32()), totals)
        return pa.table({
            "pack": pa.array([*table.column("pack").to_pylist(), None], pa.string()),
            "bucket": pa.array([*table.column("bucket").to_pylist(), -1], pa.int32()),
            "counts": pa.array([*(count[ids].tobytes() for ids in asked), None], pa.binary()),
            "totals": pa.concat_arrays([pa.nulls(len(asked), whole.type), whole])})

    return packs.where("bucket >= 0").select("pack", "bucket", "words", "counts").groupBy(
        "bucket").applyInArrow(look_up, "pack string, bucket int, counts binary, "
                                        "totals array<struct<class: long, tokens: long, words: long>>")


# --- latent states ---------------------------------------------------------

def cut(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Documents as consecutive parts of at most ``WINDOW`` tokens: document, turn, begin, length."""
    parts = -(-(ends - starts) // WINDOW)
    doc = np.repeat(np.arange(len(ends)), parts)
    turn = np.arange(len(doc)) - np.repeat(np.cumsum(parts) - parts, parts)
    begin = starts[doc] + turn * WINDOW
    return doc, turn, begin, np.minimum(begin + WINDOW, ends[doc]) - begin


def in_turn(turn: np.ndarray) -> list[np.ndarray]:
    """Positions of equal values of ``turn``, lowest first."""
    order = np.argsort(turn, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(turn[order])) + 1)


@dataclass(frozen=True)
class States:
    """Probabilities of the first state, of state changes, and of each class in each state."""

    first: np.ndarray
    change: np.ndarray
    emit: np.ndarray

    @classmethod
    def from_counts(cls, first: np.ndarray, change: np.ndarray, emit: np.ndarray) -> States:
        """Expected counts, slightly smoothed so that nothing is impossible."""
        def shares(x: np.ndarray, axis: int, extra: float) -> np.ndarray:
            return (x + extra) / (x + extra).sum(axis=axis, keepdims=True)
        return cls(shares(first, 0, 0.1), shares(change, 1, 0.1), shares(emit, 0, 0.01))

    def forward(self, classes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """log10 probability of each document's classes; ``ends`` are their ends in ``classes``.

        Documents run side by side through the scaled recursion. All parts of a
        long document but the first run from every state at once, and the
        resulting matrices are then applied in order, which gives exactly what
        one long recursion would.
        """
        doc, turn, begin, length = cut(np.concatenate([[0], ends[:-1]]), ends)
        opening = turn == 0
        state, total = self._run(classes, begin[opening], length[opening], True)
        state = state[:, 0]
        rest, scale = self._run(classes, begin[~opening], length[~opening], False)
        later = np.flatnonzero(~opening)
        for rows in in_turn(turn[later]):
            d = doc[later[rows]]
            state[d] = np.einsum("nk,nkj->nj", state[d], rest[rows])
            norm = state[d].sum(axis=1)
            state[d] /= norm[:, None]
            total[d] += np.log10(norm) + scale[rows]
        return total

    def _run(self, classes: np.ndarray, begin: np.ndarray, length: np.ndarray,
             opening: bool) -> tuple[np.ndarray, np.ndarray]:
        """State weights after each part, from the first state or from every state, and log10 scales."""
        k = len(self.first)
        out, scales = np.zeros((len(begin), 1 if opening else k, k)), np.zeros(len(begin))
        order = np.argsort(-length, kind="stable")
        for lot in np.array_split(order, max(1, -(-len(order) // SIDE_BY_SIDE))):
            if not len(lot):
                continue
            at, left = begin[lot], length[lot]
            a = np.broadcast_to(self.first if opening else np.eye(k),
                                (len(lot), 1 if opening else k, k)).copy()
            for t in range(left[0]):
                n = int(np.searchsorted(-left, -t, side="left"))
                b = a[:n] if opening and not t else (a[:n].reshape(-1, k) @ self.change).reshape(n, -1, k)
                b = b * self.emit[classes[at[:n] + t]][:, None, :]
                if t % 8 == 7:
                    norm = b.sum(axis=(1, 2))
                    b /= norm[:, None, None]
                    scales[lot[:n]] += np.log10(norm)
                a[:n] = b
            norm = a.sum(axis=(1, 2))
            out[lot] = a / norm[:, None, None]
            scales[lot] += np.log10(norm)
        return out, scales

    def _surroundings(self, classes: np.ndarray, turn: np.ndarray, begin: np.ndarray,
                      length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What the rest of its document says about each part.

        The state's probabilities right before the part, given all that comes before
        (zeros for a first part), and the relative likelihood of all that follows
        for each state at the part's end.
        """
        before, after = np.zeros((len(turn), len(self.first))), np.ones((len(turn), len(self.first)))
        later = np.flatnonzero(turn > 0)
        if not len(later):
            return before, after
        opening = later[turn[later] == 1] - 1
        before[opening + 1] = self._run(classes, begin[opening], length[opening], True)[0][:, 0]
        through = self._run(classes, begin[later], length[later], False)[0]
        goes_on = np.append(turn[1:] > 0, False)
        turns = in_turn(turn[later])
        for rows in turns:
            rows = rows[goes_on[later[rows]]]
            state = np.einsum("nk,nkj->nj", before[later[rows]], through[rows])
            before[later[rows] + 1] = state / state.sum(axis=1, keepdims=True)
        for rows in reversed(turns):
            rest = np.einsum("nkj,nj->nk", through[rows], after[later[rows]])
            after[later[rows] - 1] = rest / rest.sum(axis=1, keepdims=True)
        return before, after

    def expected(self, classes: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                 first: np.ndarray, change: np.ndarray, emit: np.ndarray) -> None:
        """Add the expected counts of the given documents to the three arrays.

        Long documents are cut into parts that run side by side. Each part starts
        and ends with what the rest of its document says, so the counts are those
        of one long recursion.
        """
        _, turn, begin, length = cut(starts, ends)
        before, after = self._surroundings(classes, turn, begin, length)
        order = np.argsort(-length, kind="stable")
        for lot in np.array_split(order, max(1, -(-len(order) // SIDE_BY_SIDE))):
            if not len(lot):
                continue
            at, left, opening = begin[lot], length[lot], turn[lot] == 0
            ahead, emitted, seen = [], [], []
            for t in range(left[0]):
                n = int(np.searchsorted(-left, -t, side="left"))
                seen.append(classes[at[:n] + t])
                e = self.emit[seen[-1]]
                a = e * (ahead[-1][:n] @ self.change if t else
                         np.where(opening[:, None], self.first, before[lot] @ self.change))
                norm = a.sum(axis=1, keepdims=True)
                ahead.append(a / norm)
                emitted.append(e / norm)
            weights = [None] * len(ahead)
            back = np.ones((0, len(self.first)))
            for t in range(len(ahead) - 1, -1, -1):
                n, m = len(ahead[t]), len(back)
                if m:
                    pushed = emitted[t + 1] * back
                    change += self.change * (ahead[t][:m].T @ pushed)
                    back = pushed @ self.change.T
                if n > m:
                    ending = after[lot[m:n]]
                    back = np.concatenate(
                        [back, ending / (ahead[t][m:] * ending).sum(axis=1, keepdims=True)])
                weights[t] = ahead[t] * back
            first += weights[0][opening].sum(axis=0)
            change += self.change * (before[lot].T @ (emitted[0] * back))
            where, weight = np.concatenate(seen), np.concatenate(weights)
            for s in range(len(self.first)):
                emit[:, s] += np.bincount(where, weight[:, s], CLASSES)


def train(packs: DataFrame, class_tokens: np.ndarray, states: int = STATES,
          rounds: int = ROUNDS, seed: int = 5) -> States:
    """Baum-Welch over all teaching documents.

    The states start as copies of the corpus's class frequencies with random
    factors, and stay put from word to word nine times in ten.
    """
    noise = np.random.default_rng(seed).exponential(size=(CLASSES, states))
    model = States.from_counts(
        np.ones(states), np.eye(states) * 10 * states + np.ones((states, states)),
        class_tokens[:, None] * noise)
    lessons = packs.where("bucket = -1").select("teaches", "ends", "tokens", "classes")
    names = [f"s{i}" for i in range(states)]

    def add_up(batches: Iterator[pa.RecordBatch], model: States) -> Iterator[pa.RecordBatch]:
        first, change = np.zeros(states), np.zeros((states, states))
        emit = np.zeros((CLASSES, states))
        for batch in batches:
            for row in range(batch.num_rows):
                teaches, ends, classes = _lesson(batch, row)
                starts = np.concatenate([[0], ends[:-1]])[teaches]
                model.expected(classes, starts, ends[teaches], first, change, emit)
        used = np.flatnonzero(emit.any(axis=1))
        cells = np.concatenate([first[None], change, emit[used]])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([np.arange(-1 - states, 0), used]).astype(np.int32)),
             *map(pa.array, cells.T.copy())], ["cell", *names])

    for _ in range(rounds):
        parts = lessons.mapInArrow(lambda batches, model=model: add_up(batches, model),
                                   "cell int, " + ", ".join(f"{n} double" for n in names))
        sums = parts.groupBy("cell").agg(*[F.sum(n).alias(n) for n in names]).toPandas()
        counts = np.zeros((1 + states + CLASSES, states))
        counts[sums["cell"].to_numpy() + 1 + states] = sums[names].to_numpy()
        model = States.from_counts(counts[0], counts[1:1 + states], counts[1 + states:])
    return model


def _lesson(batch: pa.RecordBatch, row: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A pack's teaching flags, document ends and the class of every token."""
    tokens = np.frombuffer(batch.column("tokens")[row].as_buffer(), np.int32)
    classes = np.frombuffer(batch.column("classes")[row].as_buffer(), np.int32)
    teaches = batch.column("teaches")[row].values.to_numpy(zero_copy_only=False).astype(bool)
    return teaches, batch.column("ends")[row].values.to_numpy(), classes[tokens]


# --- scores ----------------------------------------------------------------

def score_texts(docs: DataFrame, teaches: Column, states: int = STATES,
                rounds: int = ROUNDS) -> DataFrame:
    """log10 probability of every whole text under a model learned from the rows that teach.

    ``docs`` has ``doc_id`` and ``text``; ``teaches`` is a boolean column. Words
    are lower-cased (A-Z) and end at white space; an end token follows each
    text, so a null or empty text has one token. Returns ``doc_id``,
    ``n_tokens``, ``n_known`` (tokens met in teaching texts), ``train_tokens``,
    ``base_score`` (independent words, each count raised by one) and ``score``.
    Repeated rows are scored, and taught from, as often as they occur.
    """
    packs = saved(packed(docs, teaches, shuffle_width(docs.sparkSession)), "word-packs")
    answers = saved(corpus_counts(packs), "word-counts")
    per_class = np.zeros((2, CLASSES), np.int64)
    totals = answers.where("pack is null").select(F.inline("totals")).groupBy("class").agg(
        F.sum("tokens").alias("tokens"), F.sum("words").alias("words")).toPandas()
    per_class[:, totals["class"]] = totals[["tokens", "words"]].to_numpy().T
    n, v = (int(x) for x in per_class.sum(axis=1))
    model = train(packs, per_class[0], states, rounds)
    share = np.log10(per_class.sum(axis=0) + 1.0)
    key = docs.schema["doc_id"].dataType.simpleString()

    def score(texts: pa.Table, counts: pa.Table) -> pa.Table:
        texts, counts = texts.combine_chunks().to_batches()[0], counts.sort_by("bucket")
        count = np.concatenate([np.frombuffer(c.as_py(), np.int64) for c in counts.column("counts")])
        tokens = np.frombuffer(texts.column("tokens")[0].as_buffer(), np.int32)
        _, ends, classes = _lesson(texts, 0)
        starts = np.concatenate([[0], ends[:-1]])
        raised = np.log10(count + 1.0)[tokens]
        length = ends - starts
        own = np.add.reduceat(raised, starts)
        return pa.table([
            texts.column("doc_ids")[0].values, pa.array(length),
            pa.array(np.add.reduceat((count > 0)[tokens].astype(np.int64), starts)),
            pa.array(np.full(len(ends), n)), pa.array(own - length * np.log10(n + v + 1)),
            pa.array(own - np.add.reduceat(share[classes], starts) + model.forward(classes, ends))],
            names=["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    texts = packs.where("bucket = -1").select("pack", "doc_ids", "teaches", "ends", "tokens", "classes")
    return texts.groupBy("pack").cogroup(answers.where("pack is not null").drop("totals").groupBy("pack")).applyInArrow(
        score, f"doc_id {key}, n_tokens long, n_known long, train_tokens long, "
               "base_score double, score double")


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents; those whose crc32(doc_id) modulo 7 is 2 are held out of the training."""
    held_out = remainder("doc_id", 7) == 2
    return score_texts(documents(spark, data_dir), ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
        "base_score", "score")
