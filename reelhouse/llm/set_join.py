"""Near-duplicate classes by an exact Jaccard join over word shingles.

Texts are linked where their shingle sets have a Jaccard similarity at or above
a threshold, and a class is a connected component of these links.  The classes
are exact; the links themselves are not returned, and those within a component
that is connected already are not looked for.  A size-aware heavy-light join
finds the links that are needed:

* Small sets enumerate all subsets of the size two sets must share; sets that
  meet in a subset are linked, with nothing left to verify.
* Large sets go through inverted lists.  A set is listed only under its rarest
  shingles, as few as two linked sets must meet in.  A pair is a candidate where
  what follows in both sets still suffices for the needed overlap, and each
  candidate is verified on the whole sets.
* The size at which the one gives way to the other is the one with the lowest
  estimated cost for the sizes at hand.

Rarity comes from shingle counts over all texts, hashed into a table of fixed
size.  The table only orders shingles, so hash collisions there cost time and
never a link.  Exact copies share one set id and are compared once.

Groups of near copies are not expanded into all pairs.  Each list first
compares its members with its most typical one, the set whose shingles are the
most common, which connects a group of edited copies through the text they stem
from; after that only members of different components are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.llm.components import components
from reelhouse.llm.words import list_array, mix, shingle_sets, slices
from reelhouse.shipping import ship_with_tasks
from reelhouse.sources.tables import read_table
from reelhouse.storage import written

ship_with_tasks(__name__)

COUNT_BITS = 20  # shingle counts are kept in 2^20 hashed buckets (4 MB a task)
CHUNKS = 16  # rows in which a table of counts travels
LARGEST_SUBSET_SET = 24  # the size boundary is searched up to here
POSTING_COST = 4.0  # work of one inverted-list row, its share of verification included, against one subset row


# ---------------------------------------------------------------- thresholds


def overlap_needed(a: int, b: int, percent: int) -> int:
    """Fewest common elements of sets of sizes ``a`` and ``b`` with 100 * intersection >= percent * union."""
    return -(-percent * (a + b) // (100 + percent))


def compatible(a: int, b: int, percent: int) -> bool:
    """Whether sets of these sizes can reach the threshold at all."""
    return 100 * min(a, b) >= percent * max(a, b)


def subset_rows(size: int, boundary: int, percent: int) -> int:
    """Subsets that a set of ``size`` enumerates when sets up to ``boundary`` are small."""
    return sum(
        comb(size, overlap_needed(size, other, percent))
        for other in range(1, boundary + 1)
        if compatible(size, other, percent)
    )


def list_rows(size: int, percent: int) -> int:
    """Shingles under which a set of ``size`` is listed."""
    return size - -(-percent * size // 100) + 1


def cheapest_boundary(sizes: dict[int, int], percent: int) -> int:
    """The largest size that enumerates subsets, by least estimated cost; ``sizes`` maps set size to sets."""

    def cost(boundary: int) -> float:
        total = 0.0
        for size, sets in sizes.items():
            if size <= boundary:
                total += sets * subset_rows(size, boundary, percent)
            if compatible(size, max(size, boundary + 1), percent):
                total += sets * list_rows(size, percent) * POSTING_COST
        return total

    return min(range(LARGEST_SUBSET_SET + 1), key=cost)


# ---------------------------------------------------------------- passes over the texts


def _set_ids(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One 64-bit id per set, equal for equal sets: the scrambled sum of its scrambled elements."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values), dtype=np.uint64)])
    return mix(sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64)


def _buckets(values: np.ndarray) -> np.ndarray:
    return (values >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


SUMMARY = "doc_id long, n_shingles long, set_id long, chunk int, counts binary"


def _summarise(width: int):
    """Rows of each text's set size and id, then rows of the task's shingle counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_shingles", "set_id", "chunk", "counts"]
        counts = np.zeros(1 << COUNT_BITS, np.int32)
        for batch in batches:
            for part in slices(batch, "text"):
                values, bounds = shingle_sets(part.column("text"), width)
                counts += np.bincount(_buckets(values), minlength=len(counts)).astype(np.int32)
                none = pa.nulls(part.num_rows)
                columns = [part.column("doc_id"), pa.array(np.diff(bounds)), pa.array(_set_ids(values, bounds))]
                yield pa.record_batch([*columns, none.cast(pa.int32()), none.cast(pa.binary())], names=names)
        none = pa.nulls(CHUNKS, pa.int64())
        raw = [chunk.tobytes() for chunk in counts.reshape(CHUNKS, -1)]
        yield pa.record_batch([none, none, none, pa.array(range(CHUNKS), pa.int32()), pa.array(raw, pa.binary())], names=names)

    return run


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the count vectors of each chunk as they stream in."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for chunk, raw in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            sums[chunk] = sums.get(chunk, np.int64(0)) + np.frombuffer(raw, np.int32)
    raw = [total.tobytes() for total in sums.values()]
    yield pa.record_batch([pa.array(list(sums), pa.int32()), pa.array(raw, pa.binary())], names=["chunk", "counts"])


ENTRIES = "kind string, key long, set_id long, size int, flag boolean, place int, typical double"


def _subset_entries(values: np.ndarray, boundary: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of a small set's subsets, one family per partner size, and whether the partner has the same size."""
    keys, same = [], []
    size, scrambled = len(values), mix(values)
    for other in range(1, boundary + 1):
        if compatible(size, other, percent):
            subsets = np.array(list(combinations(scrambled, overlap_needed(size, other, percent))), np.uint64)
            family = np.uint64(1000 * min(size, other) + max(size, other))
            keys.append(mix(subsets.sum(axis=1, dtype=np.uint64) + family))
            same.append(np.full(len(subsets), size == other))
    return np.concatenate(keys), np.concatenate(same)


def _enter(width: int, percent: int, boundary: int, counts: np.ndarray):
    """The keys under which each set meets others: its subsets (flag: for a partner of its own size) and its rarest shingles.

    ``place`` is a shingle's place in its set, rarest first, and ``typical`` how common the set's shingles are on average.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for part in slices(batch, "text"):
                values, bounds = shingle_sets(part.column("text"), width)
                frequency = counts[_buckets(values)]
                kinds, keys, flags, ids, sizes, places, typical = [], [], [], [], [], [], []
                for row, set_id in enumerate(_set_ids(values, bounds).tolist()):
                    start, end = bounds[row], bounds[row + 1]
                    size = int(end - start)
                    if not size or set_id in seen:
                        continue
                    seen.add(set_id)
                    own = values[start:end]
                    common = float(np.log2(np.maximum(frequency[start:end], 1)).mean())
                    if size <= boundary:
                        found, same = _subset_entries(own, boundary, percent)
                        keys.append(found), flags.append(same), kinds.append(("subset", len(found)))
                        ids.append(set_id), sizes.append(size), typical.append(common)
                        places.append(np.zeros(len(found), np.int32))
                    if compatible(size, max(size, boundary + 1), percent):
                        rarest = np.argsort(frequency[start:end], kind="stable")[: list_rows(size, percent)]
                        keys.append(own[rarest]), kinds.append(("list", len(rarest)))
                        flags.append(np.zeros(len(rarest), bool))
                        ids.append(set_id), sizes.append(size), typical.append(common)
                        places.append(np.arange(len(rarest), dtype=np.int32))
                if keys:
                    repeats = np.array([n for _, n in kinds])
                    yield pa.record_batch(
                        [
                            pa.array(np.repeat(np.array([k for k, _ in kinds], object), repeats), pa.string()),
                            pa.array(np.concatenate(keys).view(np.int64)),
                            pa.array(np.repeat(np.array(ids, np.int64), repeats)),
                            pa.array(np.repeat(np.array(sizes, np.int32), repeats)),
                            pa.array(np.concatenate(flags)),
                            pa.array(np.concatenate(places)),
                            pa.array(np.repeat(np.array(typical), repeats)),
                        ],
                        names=["kind", "key", "set_id", "size", "flag", "place", "typical"],
                    )

    return run


def _whole_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                values, bounds = shingle_sets(part.column("text"), width)
                columns = [pa.array(_set_ids(values, bounds)), list_array(values, bounds)]
                yield pa.record_batch(columns, names=["set_id", "shingles"])

    return run


# ---------------------------------------------------------------- the join


def _may_begin(a: Column, b: Column, percent: int) -> Column:
    """Whether the shingle of a list can be the first that two linked members ``a`` and ``b`` share.

    All sets hold their shingles in the same order, rarest first.  Nothing
    before the first common shingle is shared, so from its place on each set must
    have as many shingles left as the two need in common.  A linked pair passes
    in the list of its first common shingle; in other lists it need not.
    """
    sizes = a["size"] + b["size"]
    needed = F.ceil(percent * sizes / F.lit(100 + percent))
    return F.least(a["size"] - a["place"], b["size"] - b["place"]) >= needed


def _linked(pairs: DataFrame, documents: DataFrame, classes: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose whole sets reach the threshold; only texts in a pair are read again."""
    pairs = written(pairs, "shingle-pairs")
    members = pairs.select(F.col("a").alias("set_id")).unionByName(pairs.select(F.col("b").alias("set_id"))).distinct()
    needed = classes.join(members, "set_id", "left_semi").select("doc_id")
    texts = documents.join(needed, "doc_id", "left_semi").select("text")
    sets = written(texts.mapInArrow(_whole_sets(width), "set_id long, shingles array<long>"), "shingle-sets")
    left = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("_a"))
    right = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("_b"))
    common = F.size(F.array_intersect("_a", "_b"))
    both = F.size("_a") + F.size("_b")
    return pairs.join(left, "a").join(right, "b").where(100 * common >= percent * (both - common)).select("a", "b")


def _components(links: DataFrame) -> DataFrame:
    """``(set_id, component)`` of every set that has a link."""
    return components(links).withColumnRenamed("id", "set_id")


def shingle_matches(documents: DataFrame, percent: int, width: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The texts' sets, the links between small sets, and the lists in which the others meet.

    Texts are ``(doc_id, n_shingles, set_id)``, links ``(a, b)`` and lists ``(key, member, lead)``, where ``lead`` is the
    most typical member of its list.
    """
    summary = written(documents.mapInArrow(_summarise(width), SUMMARY), "shingle-summary")
    texts = summary.where(F.col("chunk").isNull()).select("doc_id", "n_shingles", "set_id")

    # Both collected results have a fixed size: CHUNKS rows per task that adds them up, and one row per small set size.
    partial = summary.where(F.col("chunk").isNotNull()).select("chunk", "counts").repartition(CHUNKS, "chunk")
    totals = {row.chunk: np.frombuffer(row.counts, np.int64) for row in partial.mapInArrow(_add_counts, "chunk int, counts binary").collect()}
    counts = np.concatenate([totals[chunk] for chunk in range(CHUNKS)]) if totals else np.zeros(1 << COUNT_BITS, np.int64)
    counts = np.minimum(counts, np.iinfo(np.int32).max).astype(np.int32)  # only their order matters
    small = texts.where(F.col("n_shingles").between(1, 2 * LARGEST_SUBSET_SET)).groupBy("n_shingles").count().collect()
    boundary = cheapest_boundary({row["n_shingles"]: row["count"] for row in small}, percent)

    entries = documents.select("text").mapInArrow(_enter(width, percent, boundary, counts), ENTRIES)
    group = Window.partitionBy("kind", "key")
    met = (
        entries.withColumn("lead", F.max(F.struct("typical", "set_id", "size", "place")).over(group))
        .withColumn("mixed", F.min("size").over(group) != F.max("size").over(group))
        .withColumn("alone", F.min("set_id").over(group) == F.max("set_id").over(group))
        .where(~F.col("alone"))
        .drop("typical", "alone")
    )
    met = written(met, "shingle-matches")
    by_subset = met.where((F.col("kind") == "subset") & (F.col("flag") | F.col("mixed")) & (F.col("set_id") != F.col("lead.set_id")))
    by_subset = by_subset.select(F.col("set_id").alias("a"), F.col("lead.set_id").alias("b")).distinct()
    listed = met.where(F.col("kind") == "list").select("key", F.struct("set_id", "size", "place").alias("member"), "lead").distinct()
    return texts, by_subset, listed


def pairs_with_leads(listed: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs ``(a, b)`` of each member of a list with the leading one."""
    with_lead = listed.where(F.col("member.set_id") != F.col("lead.set_id"))
    with_lead = with_lead.where(_may_begin(F.col("member"), F.col("lead"), percent))
    return with_lead.select(F.col("member.set_id").alias("a"), F.col("lead.set_id").alias("b")).distinct()


def near_duplicate_classes(documents: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every document.

    ``n_shingles`` is the size of the document's set of distinct ``width``-word
    shingles.  Two documents are linked when 100 * intersection >= ``percent``
    * union of their sets; ``component_id`` is the smallest ``doc_id`` reachable
    over links, the document's own included.

    An empty or NULL text has no shingles and is linked with nothing.  A text
    of fewer than ``width`` words has its whole word sequence as one shingle.
    Repeated rows are returned as often as they occur.  Rows whose ``doc_id`` is
    NULL have no id to report and are left out.  Columns other than ``doc_id``
    and ``text`` are ignored.
    """
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text")).where(F.col("doc_id").isNotNull())
    texts, by_subset, listed = shingle_matches(documents, percent, width)
    classes = texts.where(F.col("n_shingles") > 0).groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    first = _components(by_subset.unionByName(_linked(pairs_with_leads(listed, percent), documents, classes, width, percent)))
    rest = _linked(pairs_across_components(listed, first, percent), documents, classes, width, percent)
    stars = first.where(F.col("set_id") != F.col("component")).select(F.col("set_id").alias("a"), F.col("component").alias("b"))
    final = _components(stars.unionByName(rest))

    rooted = classes.join(final, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    lowest = rooted.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = rooted.join(lowest, "component").select("set_id", "component_id")
    return texts.join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def pairs_across_components(listed: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs ``(a, b)`` of sets that share a list and are not connected yet.

    Members outside the leading member's component meet all members of other
    components; members of the leading one's component are connected already.
    """
    known = listed.join(components, F.col("member.set_id") == F.col("set_id"), "left")
    known = known.withColumn("component", F.coalesce("component", "member.set_id"))
    main = F.max(F.when(F.col("member.set_id") == F.col("lead.set_id"), F.col("component"))).over(Window.partitionBy("key"))
    known = known.withColumn("stray", F.col("component") != main).select("key", "member", "component", "stray")
    known = written(known, "shingle-lists")
    a, b = known.where("stray").alias("a"), known.alias("b")
    own, other = F.col("a.member"), F.col("b.member")
    return (
        a.join(
            b,
            (F.col("a.key") == F.col("b.key"))
            & (F.col("a.component") != F.col("b.component"))
            & (~F.col("b.stray") | (own["set_id"] < other["set_id"]))
            & _may_begin(own, other, percent),
        )
        .select(F.least(own["set_id"], other["set_id"]).alias("a"), F.greatest(own["set_id"], other["set_id"]).alias("b"))
        .distinct()
    )


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its shingle count and near-duplicate class (five words, similarity 0.8)."""
    return near_duplicate_classes(read_table(spark, root, "documents"))
