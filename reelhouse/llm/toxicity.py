"""Toxicity scores learnt by weak supervision.

1. From a bounded sample of labelled texts, words and word beginnings that are
   typical of toxic texts are dealt to a number of voters.  Lexicon voters look
   for whole words, pattern voters for the first letters of words, which also
   catches inflected forms.
2. Every voter votes on every document.  A generative label model explains how
   often each combination of votes occurs by a hidden label: it estimates each
   voter's accuracy and how far voters repeat each other, and gives the
   probability of the hidden label for each combination.
3. A linear classifier over many more words learns those probabilities and
   scores every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.samples import fold, sampled
from reelhouse.llm.words import slices, split_words
from reelhouse.shipping import ship_with_tasks
from reelhouse.sources.tables import read_table

ship_with_tasks(__name__)

CUE_BITS = 20
BEGINNINGS = (4, 6)  # letters
VOTERS_PER_KIND = 7  # lexicon voters, and as many pattern voters
CUES_PER_VOTER = 12
CLASSIFIER_CUES = 4096
EDGES = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum())


def present_cues(texts: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text row, cue) pairs, optionally only of the cues that ``wanted`` marks.

    A cue is a hash bucket: even for a whole word in lower case without
    punctuation at its ends, odd for its first letters.
    """
    words, offsets = split_words(texts)
    coded = words.dictionary_encode()
    if not len(coded.dictionary):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    stems = pc.utf8_trim(pc.utf8_lower(coded.dictionary), characters=EDGES)
    cues = []
    for length in (None, *BEGINNINGS):
        part = stems if length is None else pc.utf8_slice_codeunits(stems, 0, length)
        hashes = pd.util.hash_array(part.to_numpy(zero_copy_only=False), categorize=False) >> np.uint64(65 - CUE_BITS)
        cues.append(2 * hashes.astype(np.int64) + (length is not None))
    rows = np.repeat(np.arange(len(texts)), np.diff(offsets))
    pairs = []
    for kind in cues:
        found, at = kind[coded.indices.to_numpy()], rows
        if wanted is not None:
            keep = wanted[kind][coded.indices.to_numpy()]
            found, at = found[keep], at[keep]
        pairs.append((at << CUE_BITS) | found)
    pairs = np.unique(np.concatenate(pairs))
    return pairs >> CUE_BITS, pairs & ((1 << CUE_BITS) - 1)


# ---------------------------------------------------------------- voters


@dataclass(frozen=True)
class Voters:
    """``voter[cue]`` is the number of the voter that looks for a cue, or -1."""

    voter: np.ndarray

    def votes(self, rows: np.ndarray, cues: np.ndarray, texts: int) -> np.ndarray:
        """One integer per text, with a bit set for each voter that found a cue."""
        voter = self.voter[cues]
        ballots = np.unique(np.stack([rows[voter >= 0], voter[voter >= 0]]), axis=1)
        return np.bincount(ballots[0], weights=2.0 ** ballots[1], minlength=texts).astype(np.int64)


def typical_cues(rows: np.ndarray, cues: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Log ratio of how often each cue occurs in toxic and in other texts, smoothed by one text."""
    size = 1 << CUE_BITS
    bad = np.bincount(cues[toxic[rows]], minlength=size)
    good = np.bincount(cues[~toxic[rows]], minlength=size)
    ratio = np.log((bad + 0.5) / (toxic.sum() + 1)) - np.log((good + 0.5) / ((~toxic).sum() + 1))
    return np.where(bad + good >= 3, ratio, 0)


def appoint_voters(rows: np.ndarray, cues: np.ndarray, toxic: np.ndarray) -> Voters:
    """Deal the most telling cues of each kind to its voters in turn."""
    ratio = typical_cues(rows, cues, toxic)
    support = np.bincount(cues[toxic[rows]], minlength=len(ratio))
    worth = np.where(ratio > np.log(10), ratio * np.sqrt(support), 0)
    voter = np.full(len(ratio), -1, np.int64)
    for kind in (0, 1):
        own = np.where(np.arange(len(ratio)) % 2 == kind, worth, 0)
        best = np.argsort(-own, kind="stable")[: VOTERS_PER_KIND * CUES_PER_VOTER]
        best = best[own[best] > 0]
        voter[best] = np.arange(len(best)) % VOTERS_PER_KIND + kind * VOTERS_PER_KIND
    return Voters(voter)


# ---------------------------------------------------------------- label model


def label_model(ballots: np.ndarray, counts: np.ndarray, voters: int, rounds: int = 60) -> np.ndarray:
    """Probability of the hidden label for each combination of votes, by expectation maximisation.

    Each voter fires with a probability that depends on the hidden label.  Where
    two voters agree more often within a label than chance would have it, they
    repeat each other, and both weigh less.
    """
    fired = (ballots[:, None] >> np.arange(voters)) & 1
    rates = np.stack([np.full(voters, 0.01), np.full(voters, 0.3)])
    prior, weight = 0.1, np.ones(voters)
    belief = np.zeros(len(ballots))
    for step in range(rounds):
        logs = [(fired * np.log(r) + (1 - fired) * np.log(1 - r)) @ weight for r in rates]
        belief = 1 / (1 + np.exp(np.clip(logs[0] - logs[1] + np.log((1 - prior) / prior), -500, 500)))
        shares = np.stack([counts * (1 - belief), counts * belief])
        rates = np.clip((shares @ fired + [[0.01], [0.3]]) / (shares.sum(axis=1, keepdims=True) + 1), 1e-4, 1 - 1e-4)
        prior = np.clip(shares[1].sum() / max(counts.sum(), 1), 1e-3, 0.5)
        if step >= rounds // 2:
            repeated = np.zeros((voters, voters))
            for share, rate in zip(shares, rates, strict=True):
                spread = np.sqrt(rate * (1 - rate))
                centred = (fired - rate) / spread
                repeated += (centred * share[:, None]).T @ centred / max(counts.sum(), 1)
            np.fill_diagonal(repeated, 0)
            weight = 1 / (1 + np.clip(repeated, 0, 1).sum(axis=1))
    return belief


# ---------------------------------------------------------------- classifier


@dataclass(frozen=True)
class LinearClassifier:
    """Weights per cue and a constant."""

    weights: np.ndarray
    constant: float

    def score(self, rows: np.ndarray, cues: np.ndarray, texts: int) -> np.ndarray:
        total = np.bincount(rows, weights=self.weights[cues], minlength=texts) + self.constant
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def fit_classifier(
    rows: np.ndarray, cues: np.ndarray, target: np.ndarray, steps: int = 300, rate: float = 0.05, decay: float = 1e-4
) -> LinearClassifier:
    """Logistic regression on the most telling cues, towards probabilities, by Adam."""
    ratio = typical_cues(rows, cues, target > 0.5)
    chosen = np.argsort(-np.abs(ratio), kind="stable")[:CLASSIFIER_CUES]
    place = np.full(len(ratio), -1)
    place[chosen] = np.arange(len(chosen))
    keep = place[cues] >= 0
    rows, columns = rows[keep], place[cues[keep]]
    weights = np.zeros(len(chosen) + 1)
    weights[-1] = -2.0
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        total = np.bincount(rows, weights=weights[columns], minlength=len(target)) + weights[-1]
        error = 1 / (1 + np.exp(-np.clip(total, -500, 500))) - target
        slope = np.append(np.bincount(columns, weights=error[rows], minlength=len(chosen)), error.sum()) / max(len(target), 1)
        slope[:-1] += decay * weights[:-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights = weights - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    full = np.zeros(len(ratio))
    full[chosen] = weights[:-1]
    return LinearClassifier(full, float(weights[-1]))


# ---------------------------------------------------------------- over a corpus


def toxicity_scores(
    documents: DataFrame, labels: DataFrame, learns: Column, threshold: float = 0.3, sample_size: int = 6000
) -> DataFrame:
    """``(doc_id, score, predicted)`` for every document: the probability that its toxicity label is 1.

    ``labels`` has ``doc_id`` and ``toxic``.  Words are learnt from at most
    ``sample_size`` labelled documents of each label for which ``learns``, a
    condition on ``doc_id``, holds; the label model sees the votes on all
    documents.  NULL and empty texts hold no words and get the classifier's
    constant score; repeated rows are scored each.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    taught = labels.where(learns & F.col("toxic").isin(0, 1)).select(F.col("doc_id").cast("long"), F.col("toxic").alias("label"))

    def cue_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows, cues = present_cues(part.column("text"))
                bounds = np.searchsorted(rows, np.arange(part.num_rows + 1))
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(cues, pa.int32()))
                yield pa.record_batch([part.column("label"), lists], names=["label", "cues"])

    sample = sampled(documents, taught, sample_size).select("text", F.col("label").cast("int"))
    sample = sample.mapInArrow(cue_lists, "label int, cues array<int>").toArrow()
    toxic = sample["label"].to_numpy() == 1
    lists = sample["cues"].combine_chunks()
    cues = pc.list_flatten(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    rows = np.repeat(np.arange(len(toxic)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    voters = appoint_voters(rows, cues, toxic)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = present_cues(part.column("text"), voters.voter >= 0)
                yield pa.record_batch([pa.array(voters.votes(*found, part.num_rows))], names=["ballot"])

    # At most one row per combination of votes, 2^14 of them.
    ballots = documents.select("text").mapInArrow(vote, "ballot long").groupBy("ballot").count().orderBy("ballot").toPandas()
    belief = label_model(ballots["ballot"].to_numpy(), ballots["count"].to_numpy(float), 2 * VOTERS_PER_KIND)
    believed = dict(zip(ballots["ballot"], belief, strict=True))
    target = np.array([believed[ballot] for ballot in voters.votes(rows, cues, len(toxic)).tolist()])
    model = fit_classifier(rows, cues, target)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = present_cues(part.column("text"), model.weights != 0)
                yield pa.record_batch(
                    [part.column("doc_id"), pa.array(model.score(*found, part.num_rows))], names=["doc_id", "score"]
                )

    scored = documents.mapInArrow(score, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of the labels; ``held_out`` marks the last quarter."""
    scores = toxicity_scores(read_table(spark, root, "documents"), read_table(spark, root, "labels"), fold(4) != 2)
    return scores.select("doc_id", (fold(4) == 2).alias("held_out"), "score", "predicted")
