"""Language labels for the words of code-switched text, and for whole texts.

A linear-chain conditional random field labels every word: its own letters speak
for a language (character n-grams, the affixes among them, and the whole word as
a lexicon entry), and learnt transitions say how readily the language changes
from one word to the next.  Forward-backward gives each word's probabilities.

A chain is an utterance of up to 32 consecutive words.  Texts are cut into
utterances from end to end, so all utterances of many texts are worked on at once.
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

UTTERANCE = 32
FEATURE_BITS = 16
UNDETERMINED = "und"
SPAN = "struct<start: long, words: long, lang: string, probability: double>"
EDGES = "".join(chr(c) for c in range(33, 127) if not chr(c).isalpha())


def word_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of each word, flat, and how many each word has.

    A word is framed by marks, so that its n-grams of two to four characters
    include its affixes; the whole word is one more feature.  A word without
    letters has none.
    """
    stems = pc.utf8_trim(pc.utf8_lower(words), characters=EDGES)
    spoken = pc.match_substring_regex(stems, r"\p{L}").to_numpy(zero_copy_only=False)
    stems = stems.filter(pa.array(spoken))
    counts = np.zeros(len(words), np.int64)
    if not len(stems):
        return np.zeros(0, np.int64), counts
    lengths = pc.utf8_length(stems).to_numpy().astype(np.int64) + 2
    text = "^" + "$^".join(stems.to_pylist()) + "$"
    letters = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    ends = np.cumsum(lengths)
    word = np.repeat(np.arange(len(stems)), lengths)
    left = ends[word] - np.arange(len(letters))
    found, owner = [pd.util.hash_array(stems.to_numpy(zero_copy_only=False), categorize=False)], [np.arange(len(stems))]
    rolled = letters.copy()
    for n in (2, 3, 4):
        rolled[: len(letters) - n + 1] = rolled[: len(letters) - n + 1] * np.uint64(1_000_003) + letters[n - 1 :]
        whole = left >= n
        found.append((rolled[whole] + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15))
        owner.append(word[whole])
    owner = np.concatenate(owner)
    order = np.argsort(owner, kind="stable")
    counts[spoken] = np.bincount(owner, minlength=len(stems))
    return (np.concatenate(found)[order] >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), counts


@dataclass
class ChainModel:
    """Feature weights and transition scores per language."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def evidence(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Score of each word for each language from its own letters; 0 without letters."""
        out = np.zeros((len(counts), len(self.languages)))
        full = counts > 0
        if full.any():
            starts = (np.cumsum(counts) - counts)[full]
            out[full] = np.add.reduceat(self.weights[features], starts, axis=0) / np.sqrt(counts[full])[:, None]
        return out

    def marginals(self, evidence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward-backward over utterances.

        ``evidence`` has the axes utterance, position and language.  Returns the
        probability of each language at each position, and the expected number
        of changes from each language to each.
        """
        local = np.exp(evidence - evidence.max(axis=2, keepdims=True))
        step = np.exp(self.transitions - self.transitions.max())
        forward = np.empty_like(local)
        forward[:, 0] = local[:, 0] / local[:, 0].sum(axis=1, keepdims=True)
        for t in range(1, local.shape[1]):
            message = (forward[:, t - 1] @ step) * local[:, t]
            forward[:, t] = message / message.sum(axis=1, keepdims=True)
        backward = np.ones_like(local[:, 0])
        changes = np.zeros_like(step)
        for t in range(local.shape[1] - 1, 0, -1):
            after = local[:, t] * backward
            scale = np.einsum("ni,ij,nj->n", forward[:, t - 1], step, after, optimize=True)
            changes += step * ((forward[:, t - 1] / scale[:, None]).T @ after)
            forward[:, t] *= backward
            backward = after @ step.T
            backward /= backward.sum(axis=1, keepdims=True)
        forward[:, 0] *= backward
        return forward / forward.sum(axis=2, keepdims=True), changes


def fit_chain(texts: pa.Array, labels: list[str], steps: int = 40, rate: float = 0.3, seed: int = 7) -> ChainModel:
    """Learn from whole texts whose words all carry the text's language.

    Half of the utterances end in the second half of an utterance of another
    text, so that the model also sees languages change.
    """
    languages = sorted(set(labels))
    model = ChainModel(languages, np.zeros((1 << FEATURE_BITS, len(languages))), np.zeros((len(languages),) * 2))
    words, offsets = split_words(texts)
    coded = words.dictionary_encode()
    truth = np.repeat([languages.index(label) for label in labels], np.diff(offsets)).astype(np.int64)
    whole = len(truth) // UTTERANCE
    if len(languages) < 2 or not whole:
        return model
    codes = coded.indices.to_numpy()[: whole * UTTERANCE].reshape(whole, UTTERANCE).astype(np.int64)
    truth = truth[: whole * UTTERANCE].reshape(whole, UTTERANCE)
    random = np.random.default_rng(seed)
    switched = np.flatnonzero(random.random(whole) < 0.5)
    others = random.integers(0, whole, len(switched))
    half = UTTERANCE // 2
    codes[switched, half:], truth[switched, half:] = codes[others, half:], truth[others, half:]

    features, counts = word_features(coded.dictionary)
    owner = np.repeat(np.arange(len(counts)), counts)
    target = np.eye(len(languages))[truth]
    seen = np.zeros_like(model.transitions)
    np.add.at(seen, (truth[:, :-1].ravel(), truth[:, 1:].ravel()), 1)
    slopes = [np.full_like(model.weights, 1e-6), np.full_like(model.transitions, 1e-6)]
    for _ in range(steps):
        belief, changes = model.marginals(model.evidence(features, counts)[codes])
        error = (target - belief).reshape(-1, len(languages)) / codes.size
        per_word = np.stack([np.bincount(codes.ravel(), weights=e, minlength=len(counts)) for e in error.T])
        per_word /= np.sqrt(np.maximum(counts, 1))
        slope = np.stack([np.bincount(features, weights=e[owner], minlength=1 << FEATURE_BITS) for e in per_word], axis=1)
        for value, change, square in (
            (model.weights, slope - 1e-7 * model.weights, slopes[0]),
            (model.transitions, (seen - changes) / codes.size, slopes[1]),
        ):
            square += change**2
            value += rate * change / np.sqrt(square)
    return model


def spans(model: ChainModel, texts: pa.Array) -> pa.ListArray:
    """Each text's runs of words in one language, in order, as ``SPAN`` says."""
    words, offsets = split_words(texts)
    coded = words.dictionary_encode()
    features, counts = word_features(coded.dictionary)
    codes, lengths = coded.indices.to_numpy(), np.diff(offsets)
    size, total = len(model.languages), len(codes)
    spoken = (counts[codes] > 0) & (size > 0)
    label, belief = np.full(total, size), np.zeros(total)
    if spoken.any():
        # Each text starts an utterance of its own; what is left of its last one stays neutral.
        rows_of = -(-lengths // UTTERANCE)
        first = (np.cumsum(rows_of) - rows_of) * UTTERANCE
        place = np.repeat(first - offsets[:-1], lengths) + np.arange(total)
        evidence = np.zeros((int(rows_of.sum()) * UTTERANCE, size))
        evidence[place] = model.evidence(features, counts)[codes]
        marginals = model.marginals(evidence.reshape(-1, UTTERANCE, size))[0].reshape(-1, size)[place]
        belief = marginals.max(axis=1) * spoken
        # A word without letters goes with the one before it, or at the start of a text with the next.
        at = np.arange(total)
        before = np.maximum.accumulate(np.where(spoken, at, -1))
        after = np.minimum.accumulate(np.where(spoken, at, total)[::-1])[::-1]
        source = np.where(before >= np.repeat(offsets[:-1], lengths), before, after)
        known = source < np.repeat(offsets[1:], lengths)
        label[known] = marginals.argmax(axis=1)[source[known]]
    new = np.ones(total, bool)
    new[1:] = label[1:] != label[:-1]
    new[offsets[:-1][lengths > 0]] = True
    starts = np.flatnonzero(new)
    owner = np.searchsorted(offsets, starts, side="right") - 1
    if total:
        certain = np.add.reduceat(belief, starts) / np.maximum(np.add.reduceat(spoken.astype(np.int64), starts), 1)
    else:
        certain = np.zeros(0)
    names = pa.array([*model.languages, UNDETERMINED], pa.string()).take(pa.array(label[starts]))
    columns = [pa.array(starts - offsets[owner]), pa.array(np.diff(np.append(starts, total))), names, pa.array(np.minimum(certain, 1.0))]
    found = pa.StructArray.from_arrays(columns, ["start", "words", "lang", "probability"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(starts, offsets), pa.int32()), found)


def language_spans(documents: DataFrame, learns: Column, sample_size: int = 150) -> DataFrame:
    """``(doc_id, spans)`` for every document: its words, cut where the language changes.

    A span has ``start``, the place of its first word from 0, its number of
    ``words``, their ``lang`` and its mean ``probability``.  Words are separated
    by white space; those without letters belong to the span around them.

    The model learns from the text and ``lang`` of at most ``sample_size``
    documents per language for which ``learns``, a condition on ``doc_id``, holds.
    A text without letters is one span of ``und`` with probability 0, and so is
    every text if no language can be learnt.  NULL and empty texts have no spans.
    Repeated rows are labelled each.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    taught = documents.where(learns & F.col("lang").isNotNull() & F.col("text").isNotNull())
    taught = taught.select(F.col("doc_id").cast("long"), F.col("lang").alias("label"))
    sample = sampled(texts, taught, sample_size).orderBy("doc_id", "text").select("text", "label").toArrow()
    column = pa.concat_arrays([pa.array([], pa.string()), *(chunk.cast(pa.string()) for chunk in sample["text"].chunks)])
    model = fit_chain(column, sample["label"].to_pylist())

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.record_batch([part.column("doc_id"), spans(model, part.column("text"))], names=["doc_id", "spans"])

    return texts.mapInArrow(label, f"doc_id long, spans array<{SPAN}>")


def language_labels(documents: DataFrame, learns: Column, sample_size: int = 150) -> DataFrame:
    """``(doc_id, lang_pred, score)``: the main language of every document, from its :func:`language_spans`.

    It is the language with the most words, weighed by probability; ``score``,
    between 0 and 1, is their share of all words.  A text that is NULL or has no
    letters is ``und`` with score 0.
    """

    def weight(lang: Column) -> Column:
        own = F.filter("spans", lambda span: span["lang"] == lang)
        return F.aggregate(own, F.lit(0.0), lambda total, span: total + span["words"] * span["probability"])

    languages = F.array_distinct(F.col("spans.lang"))
    main = F.array_max(F.transform(languages, lambda lang: F.struct(weight(lang).alias("weight"), lang.alias("lang"))))
    words = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["words"])
    found = language_spans(documents, learns, sample_size).select("doc_id", main.alias("main"), words.alias("words"))
    share = F.least(F.col("main.weight") / F.col("words"), F.lit(1.0))
    return found.select(
        "doc_id",
        F.coalesce("main.lang", F.lit(UNDETERMINED)).alias("lang_pred"),
        F.when(F.col("words") > 0, share).otherwise(0.0).alias("score"),
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learnt from four fifths of them; ``held_out`` marks the last fifth."""
    labels = language_labels(read_table(spark, root, "documents"), fold(5) != 0)
    return labels.select("doc_id", (fold(5) == 0).alias("held_out"), "lang_pred", "score")
