"""Text quality scores from a regularised quadratic discriminant.

Each text is described by a few statistics of its characters, words and lines,
transformed so that they are roughly normal.  Good and bad texts each get a mean
and a covariance, which is shrunk towards its diagonal.  A text's score is the
probability of being good that follows from the two densities: the difference
of Mahalanobis distances, log determinants and class sizes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.samples import fold
from reelhouse.llm.words import slices, split_words
from reelhouse.shipping import ship_with_tasks
from reelhouse.sources.tables import read_table
from reelhouse.storage import written

ship_with_tasks(__name__)

# ---------------------------------------------------------------- statistics of a text

SPACE, LOWER, UPPER, DIGIT, SENTENCE, MARK, SYMBOL, BEYOND_ASCII = range(8)


def _character_kinds() -> np.ndarray:
    kinds = np.full(256, SYMBOL, np.uint8)
    kinds[128:] = BEYOND_ASCII
    for characters, kind in (
        (" \t\n\v\f\r", SPACE),
        ("abcdefghijklmnopqrstuvwxyz", LOWER),
        ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", UPPER),
        ("0123456789", DIGIT),
        (".,;:?'\"()-", SENTENCE),
        ("!", MARK),
    ):
        kinds[list(characters.encode())] = kind
    return kinds


# What is counted in each text, and of what it is a share.
COUNTS = {
    "upper": "visible",
    "digit": "visible",
    "mark": "visible",
    "symbol": "visible",
    "sentence": "visible",
    "distinct": "words",
    "repeated": "words",
}
WHOLES = ("words", "visible")
STATISTICS = ("length", "word_length", *COUNTS)
TYPICAL_WEIGHT = {"visible": 40.0, "words": 10.0}  # characters and words of typical text that are added to each text


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Words, visible bytes and the counts of :data:`COUNTS` per text.

    ``distinct`` counts different words and ``repeated`` words equal to the one before.
    """
    kinds = _character_kinds()
    counts = np.zeros((len(texts), 8), np.int64)
    for row, value in enumerate(texts):
        if value.is_valid:
            counts[row] = np.bincount(kinds[np.frombuffer(value.as_buffer(), np.uint8)], minlength=8)
    words, offsets = split_words(texts)
    codes = words.dictionary_encode().indices.to_numpy()
    n_words = np.diff(offsets)
    again = np.zeros(len(codes), bool)
    again[1:] = codes[1:] == codes[:-1]
    again[offsets[:-1][n_words > 0]] = False
    return {
        "words": n_words,
        "visible": counts.sum(axis=1) - counts[:, SPACE],
        "upper": counts[:, UPPER],
        "digit": counts[:, DIGIT],
        "mark": counts[:, MARK],
        "symbol": counts[:, SYMBOL],
        "sentence": counts[:, SENTENCE],
        "distinct": np.array([len(np.unique(codes[a:b])) for a, b in zip(offsets[:-1], offsets[1:], strict=True)], np.int64),
        "repeated": np.diff(np.concatenate([[0], np.cumsum(again)])[offsets]),
    }


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            counts = text_counts(part.column("text"))
            columns = [pa.array(counts[name]) for name in (*WHOLES, *COUNTS)]
            yield pa.record_batch([part.column("doc_id"), *columns], names=["doc_id", *WHOLES, *COUNTS])


def described(documents: DataFrame) -> DataFrame:
    """``doc_id`` and transformed statistics of every text.

    Lengths are logarithms and shares are log odds.  A little typical text, by
    the shares over all documents, is added to each text first, so that short
    texts have moderate values and empty ones typical values.
    """
    names = (*WHOLES, *COUNTS)
    schema = "doc_id long, " + ", ".join(f"{name} long" for name in names)
    counts = written(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(_count, schema), "text-counts")
    totals = counts.agg(*(F.sum(name).alias(name) for name in names)).first()

    def log_odds(name: str, whole: str) -> Column:
        share = ((totals[name] or 0) + 0.5) / ((totals[whole] or 0) + 1)
        weight = TYPICAL_WEIGHT[whole]
        return F.log((F.col(name) + share * weight) / (F.col(whole) - F.col(name) + (1 - share) * weight))

    return counts.select(
        "doc_id",
        F.log1p("words").alias("length"),
        F.log((F.col("visible") + 50) / (F.col("words") + 10)).alias("word_length"),
        *(log_odds(name, whole).alias(name) for name, whole in COUNTS.items()),
    )


# ---------------------------------------------------------------- discriminant


@dataclass(frozen=True)
class Discriminant:
    """Means, inverse Cholesky factors and log weights of the classes 0 and 1."""

    means: np.ndarray
    whiteners: np.ndarray
    offsets: np.ndarray

    def score(self, values: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of statistics."""
        logs = []
        for mean, whitener, offset in zip(self.means, self.whiteners, self.offsets, strict=True):
            distance = (((values - mean) @ whitener.T) ** 2).sum(axis=1)
            logs.append(offset - distance / 2)
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))


def fit_discriminant(labelled: DataFrame, shrinkage: float = 0.05, ridge: float = 0.01) -> Discriminant:
    """Fit from rows of statistics and a ``label`` of 0 or 1.

    One aggregation gives the sums and sums of products of each class.
    Covariances are shrunk by ``shrinkage`` towards their diagonal and get
    ``ridge`` added to it.  A class without rows takes the moments of all rows,
    and without any label every text scores one half.
    """
    products = [F.sum(F.col(a) * F.col(b)).alias(f"{a}*{b}") for a in STATISTICS for b in STATISTICS]
    sums = [F.sum(name).alias(name) for name in STATISTICS]
    rows = labelled.where(F.col("label").isin(0, 1)).groupBy("label").agg(F.count("*").alias("n"), *sums, *products).collect()
    size = len(STATISTICS)
    n, first, second = np.zeros(2), np.zeros((2, size)), np.zeros((2, size, size))
    for row in rows:
        n[row.label] = row.n
        first[row.label] = [row[name] for name in STATISTICS]
        second[row.label] = np.reshape([row[f"{a}*{b}"] for a in STATISTICS for b in STATISTICS], (size, size))
    means, whiteners, offsets = [], [], []
    for label in (0, 1):
        own = [label] if n[label] else [0, 1]
        count = max(n[own].sum(), 1)
        mean = first[own].sum(axis=0) / count
        covariance = second[own].sum(axis=0) / count - np.outer(mean, mean)
        diagonal = np.diag(np.diag(covariance))
        factor = np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * diagonal + ridge * np.eye(size))
        means.append(mean)
        whiteners.append(np.linalg.inv(factor))
        offsets.append(np.log((n[label] + 1) / (n.sum() + 2)) - np.log(np.diag(factor)).sum())
    return Discriminant(np.array(means), np.array(whiteners), np.array(offsets))


def quality_scores(documents: DataFrame, labels: DataFrame, learns: Column, threshold: float = 0.5) -> DataFrame:
    """``(doc_id, score, predicted)`` for every document: the probability that its quality label is 1.

    ``labels`` has ``doc_id`` and ``quality``; the model learns from labels of
    documents for which ``learns``, a condition on ``doc_id``, holds.  NULL and
    empty texts are scored like any other, from statistics of nothing.  Repeated
    rows are scored each; rows with a NULL label teach nothing.
    """
    statistics = described(documents)
    taught = labels.where(learns & F.col("quality").isNotNull()).select(F.col("doc_id").cast("long"), F.col("quality").alias("label"))
    model = fit_discriminant(statistics.join(taught, "doc_id"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.column_stack([batch.column(name).to_numpy() for name in STATISTICS])
            yield pa.record_batch([batch.column("doc_id"), pa.array(model.score(values))], names=["doc_id", "score"])

    scored = statistics.mapInArrow(score, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learnt from two thirds of the labels; ``held_out`` marks the other third."""
    scores = quality_scores(read_table(spark, root, "documents"), read_table(spark, root, "labels"), fold(3) != 1)
    return scores.select("doc_id", (fold(3) == 1).alias("held_out"), "score", "predicted")
