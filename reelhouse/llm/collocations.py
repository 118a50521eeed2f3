"""Phrases whose words keep company: collocations of two to four words per language.

Counting follows the stripes pattern.  A prefix keys an associative counter of
the words that follow it, its stripe, and the stripes of all tasks are merged
element by element.  One merged stripe gives the counts of the prefix's
extensions, the prefix's own count as their total (the end of a piece of text
counts as a follower), and the largest extension, which decides whether a longer
phrase subsumes a shorter one.

Stripes of single words are counted first.  A longer phrase can only be frequent
where each pair of neighbours in it is, so the second pass over the texts counts
only there.  Tasks look pairs up in a bitmap of fixed size: two pairs that share a
bit cost time and never change a count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.llm.words import STEP, mix, slices, split_words
from reelhouse.shipping import ship_with_tasks
from reelhouse.sources.tables import read_table
from reelhouse.storage import written

ship_with_tasks(__name__)

LONGEST = 4  # words of a phrase
PAIR_BITS = 27  # the bitmap of frequent pairs has 2^27 bits (16 MB)
BITMAP_ROW = 1 << 15  # bits in one row that Spark's bitmap aggregates build
SLICE_BYTES = 4 << 20  # text whose stripes a task merges before it passes them on
NO_LANGUAGE = "und"

STRIPE = "lang string, prefix string, next array<string>, counts array<long>"


# ---------------------------------------------------------------- counting within a task


class Pieces:
    """The words of some documents in lower case, as codes, and which piece of text each word is in."""

    def __init__(self, texts: pa.Array, langs: pa.Array) -> None:
        # A full stop of its own marks every place where texts are cut; no word can be one.
        marked = pc.replace_substring_regex(pc.ascii_lower(pc.fill_null(texts, "")), "[.,;:!?\n-\r]+", " . ")
        tokens, offsets = split_words(marked)
        cut = pc.equal(tokens, ".").to_numpy(zero_copy_only=False)
        document = np.repeat(np.arange(len(texts)), np.diff(offsets))
        coded = tokens.filter(pa.array(~cut)).dictionary_encode()
        self.words = coded.dictionary
        self.codes = coded.indices.to_numpy().astype(np.int64)
        self.piece = (np.cumsum(cut) + document)[~cut]
        languages = langs.dictionary_encode()
        self.languages = languages.dictionary
        self.language = languages.indices.to_numpy().astype(np.int64)[document[~cut]]

    def whole(self, length: int) -> np.ndarray:
        """Where a phrase of ``length`` words starts without crossing a cut."""
        starts = max(len(self.codes) - length + 1, 0)
        return self.piece[:starts] == self.piece[length - 1 :]

    def stripes(self, starts: np.ndarray, length: int) -> pa.RecordBatch:
        """Stripes of the prefixes of ``length`` words at ``starts``; what follows at the end of a piece is NULL."""
        many = len(self.words) + 1
        prefix = self.language[starts] * many + self.codes[starts]
        for k in range(1, length):
            prefix = np.unique(prefix, return_inverse=True)[1] * many + self.codes[starts + k]
        prefix = np.unique(prefix, return_inverse=True)[1]
        after = np.minimum(starts + length, len(self.codes) - 1)
        goes_on = (starts + length < len(self.codes)) & (self.piece[after] == self.piece[starts])
        follower = np.where(goes_on, self.codes[after], len(self.words))
        _, first, counts = np.unique(prefix * many + follower, return_index=True, return_counts=True)
        opens = np.flatnonzero(np.diff(prefix[first], prepend=-1))
        bounds = pa.array(np.append(opens, len(first)), pa.int32())
        at = starts[first[opens]]
        spelled = [self.words.take(pa.array(self.codes[at + k])) for k in range(length)]
        followers = follower[first]
        followers = self.words.take(pa.array(followers, mask=followers == len(self.words)))
        columns = [
            self.languages.take(pa.array(self.language[at])),
            pc.binary_join_element_wise(*spelled, " ") if length > 1 else spelled[0],
            pa.ListArray.from_arrays(bounds, followers),
            pa.ListArray.from_arrays(bounds, pa.array(counts, pa.int64())),
        ]
        return pa.record_batch(columns, names=["lang", "prefix", "next", "counts"])

    def pair_places(self) -> np.ndarray:
        """The bit of each pair of neighbouring words in the bitmap."""
        return bit_of(_hashes(self.languages)[self.language[:-1]], *(_hashes(self.words)[self.codes[a:b]] for a, b in ((0, -1), (1, None))))


def _hashes(texts: pa.Array) -> np.ndarray:
    return pd.util.hash_array(texts.to_numpy(zero_copy_only=False), categorize=False) if len(texts) else np.zeros(0, np.uint64)


def bit_of(lang: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The bit that stands for a pair of words in a language, from their hashes."""
    return (mix((lang * STEP + first) * STEP + second) >> np.uint64(64 - PAIR_BITS)).astype(np.int64)


def _count(select: Callable[[Pieces], Iterator[tuple[np.ndarray, int]]]):
    """A pass that turns texts into stripes; ``select`` names the places and lengths of the prefixes to count."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                pieces = Pieces(part.column("text"), part.column("lang"))
                for starts, length in select(pieces):
                    if len(starts):
                        yield pieces.stripes(starts, length)

    return run


def _single_words(pieces: Pieces) -> Iterator[tuple[np.ndarray, int]]:
    yield np.arange(len(pieces.codes)), 1


def _bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bits = bit_of(*(_hashes(batch.column(name)) for name in ("lang", "prefix", "next")))
        yield pa.record_batch([pa.array(bits)], names=["bit"])


# ---------------------------------------------------------------- counting over all texts


def _merged(stripes: DataFrame) -> DataFrame:
    """``(lang, prefix, next, f)``: stripes merged element by element, spread over tasks by all three keys."""
    entries = stripes.select("lang", "prefix", F.inline(F.arrays_zip("next", "counts")))
    return entries.groupBy("lang", "prefix", "next").agg(F.sum("counts").alias("f"))


def _pair_bitmap(pairs: DataFrame) -> np.ndarray:
    """A bitmap of the given pairs; the driver gets its bits, at most ``2 ** PAIR_BITS``, whatever the number of pairs."""
    place = F.col("bit") + 1  # Spark counts places from 1
    rows = (
        pairs.mapInArrow(_bits, "bit long")
        .groupBy(F.bitmap_bucket_number(place).alias("row"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
        .collect()
    )
    bitmap = np.zeros((1 << PAIR_BITS) // 8, np.uint8)
    for row in rows:
        start = (row["row"] - 1) * BITMAP_ROW // 8
        bitmap[start : start + BITMAP_ROW // 8] = np.frombuffer(row["bits"], np.uint8)
    return bitmap


def phrase_counts(documents: DataFrame, fewest: int) -> tuple[DataFrame, DataFrame]:
    """``(lang, phrase, words, f)`` of all phrases of up to four words that occur ``fewest`` times, and ``(lang, n)``."""
    documents = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), F.col("text"))
    entries = _merged(documents.mapInArrow(_count(_single_words), STRIPE))
    # Rare followers only matter for their prefix's total, so they are added up before anything is written.
    kept = F.when(F.col("f") >= fewest, F.col("next"))
    stripes = written(entries.groupBy("lang", "prefix", kept.alias("next")).agg(F.sum("f").alias("f")), "word-stripes")
    sizes = stripes.groupBy("lang").agg(F.sum("f").alias("n"))
    words = stripes.groupBy("lang", F.col("prefix").alias("phrase")).agg(F.sum("f").alias("f")).where(F.col("f") >= fewest)
    pairs = stripes.where(F.col("next").isNotNull())

    bitmap = documents.sparkSession.sparkContext.broadcast(_pair_bitmap(pairs.select("lang", "prefix", "next")))

    def among_frequent_pairs(pieces: Pieces) -> Iterator[tuple[np.ndarray, int]]:
        if len(pieces.codes) < 3:
            return
        bits = pieces.pair_places()
        frequent = pieces.whole(2) & ((bitmap.value[bits >> 3] >> (bits & 7).astype(np.uint8)) & 1).astype(bool)
        run = frequent
        for length in range(2, LONGEST):
            run = run[:-1] & frequent[length - 1 :]
            yield np.flatnonzero(run), length

    longer = _merged(documents.mapInArrow(_count(among_frequent_pairs), STRIPE)).where(F.col("f") >= fewest)
    longer = written(longer, "phrase-stripes")
    phrases = pairs.unionByName(longer).select("lang", F.concat_ws(" ", "prefix", "next").alias("phrase"), "f")
    counts = words.unionByName(phrases).withColumn("words", F.size(F.split("phrase", " ")))
    return counts, sizes


# ---------------------------------------------------------------- choosing phrases


def collocations(documents: DataFrame, fewest: int = 30, subsumed_percent: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of every language whose words occur together the most, against how often they occur apart.

    Texts are cut at ``. , ; : ! ?`` and line breaks, and no phrase crosses a cut;
    case of A-Z is ignored.  A candidate has two to four words and occurs ``fewest`` times at least.
    Cut in two parts that occur ``l`` and ``r`` times, a phrase that occurs ``a``
    times scores ``2000000 * a / (l + r)``, rounded down: a million if its parts never
    occur without each other.  Its weakest cut counts, ties going to the shortest first
    part.  A phrase is left out if a longer candidate holds it and occurs at least
    ``subsumed_percent`` percent as often.

    Returns ``(lang, rank, phrase, a, l, r, n, score)``, where ``n`` is the language's
    number of words.  A NULL language counts as ``und``.  Empty and NULL texts add nothing,
    repeated rows count each, and columns other than ``text`` and ``lang`` are ignored.
    """
    counts, sizes = phrase_counts(documents, fewest)
    candidates = counts.where("words > 1")
    parts = candidates.select("lang", "phrase", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    parts = parts.withColumn("first", F.expr("substring_index(phrase, ' ', k)"))
    parts = parts.withColumn("rest", F.expr("substring(phrase, length(first) + 2)"))
    first = counts.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l"))
    rest = counts.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r"))
    score = F.expr("CAST(a AS DECIMAL(19, 0)) * 2000000 div (CAST(l AS DECIMAL(19, 0)) + r)")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = parts.join(first, ["lang", "first"]).join(rest, ["lang", "rest"]).groupBy("lang", "phrase", "a").agg(weakest)

    # Whatever holds a phrase holds it one word longer, at least as often.
    shorter = F.array(F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substring(phrase, instr(phrase, ' ') + 1)"))
    inside = candidates.where("words > 2").select("lang", F.explode(shorter).alias("phrase"), "f")
    inside = inside.groupBy("lang", "phrase").agg(F.max("f").alias("longest"))
    scored = scored.join(inside, ["lang", "phrase"], "left")
    free = F.col("longest").isNull() | (F.col("longest").cast("decimal(19,0)") * 100 < F.col("a").cast("decimal(19,0)") * subsumed_percent)
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = scored.where(free).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest collocations of every language in the documents."""
    return collocations(read_table(spark, root, "documents"))
