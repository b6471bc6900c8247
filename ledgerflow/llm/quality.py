"""Quality scores by regularised quadratic discriminant analysis.

Every text is described by a few transformed counts. Each class (label 1, good;
label 0, bad) is a normal distribution over them whose covariance is shrunk
towards its own diagonal. A text's score is the probability of label 1 that
follows from the difference of the two log densities, taken as Mahalanobis
distances with the Cholesky factors that fitting has computed once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.work import documents, remainder, rows_where, saved, with_computed
from ledgerflow.sources.tables import read_table

SHRINKAGE = 0.1
RIDGE = 1e-3

FEATURES = ("log_words", "word_length", "upper", "digits", "marks", "stops", "symbols", "bars",
            "new_words", "new_lines", "capital_words", "marked_words")

_BYTE_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "marks": b"!?",
    "stops": b".,;:",
    "symbols": b"#$%&*@^~=<>{}[]\\_",
    "bars": b"|/",
}
_CLASS_OF = np.zeros((256, len(_BYTE_CLASSES)))
for _i, _chars in enumerate(_BYTE_CLASSES.values()):
    _CLASS_OF[list(_chars), _i] = 1


def statistics(text: str | None) -> list[float]:
    """The ``FEATURES`` of one text, whole; null and empty texts have all-zero shares.

    Shares of characters are square roots and counts are logarithms, which
    brings their distributions nearer to the normal one.
    """
    raw = (text or "").encode("utf-8", "replace")
    size = max(1, len(raw))
    shares = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ _CLASS_OF / size
    words, lines = raw.split(), [x for x in raw.split(b"\n") if x]
    n = max(1, len(words))
    capital = sum(map(bytes.isupper, words)) / n
    marked = sum(not w[-1:].isalnum() and w[-1] < 128 for w in words) / n
    return [np.log1p(len(words)), np.log1p(size / n), *np.sqrt(shares),
            len(set(words)) / n, len(set(lines)) / max(1, len(lines)),
            np.sqrt(capital), np.sqrt(marked)]


def with_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``x``, the features of ``text``, for every row."""
    return with_computed(docs.select("doc_id", "text"), ["doc_id"], "x array<double>",
                         lambda batch: [[statistics(t) for t in batch.column("text").to_pylist()]])


@dataclass(frozen=True)
class Discriminant:
    """Per class (0, then 1): log prior, mean, inverse Cholesky factor, half log determinant."""

    prior: tuple[float, float]
    mean: tuple[np.ndarray, np.ndarray]
    whiten: tuple[np.ndarray, np.ndarray]
    half_log_det: tuple[float, float]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        density = [self.prior[k] - self.half_log_det[k]
                   - 0.5 * np.square((x - self.mean[k]) @ self.whiten[k].T).sum(axis=1)
                   for k in (0, 1)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def fit(labelled: DataFrame, shrinkage: float = SHRINKAGE) -> Discriminant | None:
    """Fit to rows with ``x`` and ``quality`` (0 or 1; other rows are ignored).

    Spark sums the features and their products per class, combined in each task
    before the shuffle, so the driver receives a few hundred numbers whatever
    the number of rows. Returns None when a class has no rows.
    """
    width = len(FEATURES)
    x = F.col("x")
    cells = [F.sum(x[i]).alias(f"s{i}") for i in range(width)]
    cells += [F.sum(x[i] * x[j]).alias(f"p{i}_{j}") for i in range(width) for j in range(i + 1)]
    total = {r["quality"]: r for r in labelled.where(F.col("quality").isin(0, 1)).groupBy(
        "quality").agg(F.count(F.lit(1)).alias("n"), *cells).collect()}
    if len(total) < 2:
        return None
    mean, whiten, half_log_det = [], [], []
    for k in (0, 1):
        row = total[k]
        mu = np.array([row[f"s{i}"] for i in range(width)]) / row["n"]
        cov = np.array([[row[f"p{max(i, j)}_{min(i, j)}"] for j in range(width)]
                        for i in range(width)]) / row["n"] - np.outer(mu, mu)
        cov = (1 - shrinkage) * cov + shrinkage * np.diag(np.diag(cov)) + RIDGE * np.eye(width)
        factor = np.linalg.cholesky(cov)
        mean.append(mu)
        whiten.append(np.linalg.inv(factor))
        half_log_det.append(float(np.log(np.diag(factor)).sum()))
    prior = [float(np.log(total[k]["n"] / (total[0]["n"] + total[1]["n"]))) for k in (0, 1)]
    return Discriminant(tuple(prior), tuple(mean), tuple(whiten), tuple(half_log_det))


def score(described: DataFrame, model: Discriminant | None) -> DataFrame:
    """``doc_id`` and ``score``; 0.5 everywhere when there was nothing to learn from."""
    def apply(batch: pa.RecordBatch) -> list[np.ndarray]:
        if model is None:
            return [np.full(batch.num_rows, 0.5)]
        x = batch.column("x").flatten().to_numpy(zero_copy_only=False)
        return [model.score(x.reshape(batch.num_rows, len(FEATURES)))]

    return with_computed(described, ["doc_id"], "score double", apply)


def held_out() -> Column:
    """Rows that are kept out of the lessons, for measuring how well the model does."""
    return remainder("doc_id", 3) == 1


def learned(described: DataFrame, labels: DataFrame) -> Discriminant | None:
    """A model fitted to all labelled rows whose crc32(doc_id) modulo 3 is not 1."""
    taught = described.where(~held_out()).join(labels.select("doc_id", "quality"), "doc_id")
    return fit(taught)


def classify(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every row of ``docs`` (``doc_id``, ``text``) with a model fitted to ``labels``.

    Learns from all labelled documents that are not held out: those whose
    crc32(doc_id) modulo 3 is 1 are. Returns ``doc_id``, ``held_out``,
    ``score`` and ``predicted`` (1 from a score of 0.5). Null and empty texts
    are scored like any other; a null label teaches nothing.
    """
    described = saved(with_statistics(docs), "text-statistics")
    scored = score(described, learned(described, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def good_rows(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` with a score of at least 0.5, all columns unchanged."""
    model = learned(with_statistics(docs), labels)

    def good(batch: pa.RecordBatch) -> np.ndarray:
        x = np.array([statistics(t) for t in batch.column("text").to_pylist()])
        return model.score(x.reshape(-1, len(FEATURES))) >= 0.5

    return rows_where(docs, good) if model else docs


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    return classify(documents(spark, data_dir), read_table(spark, data_dir, "labels"))
