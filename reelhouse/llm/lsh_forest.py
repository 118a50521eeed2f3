"""Near-duplicate documents by an LSH forest.

Every distinct shingle set has a signature of MinHash values.  A tree of the
forest sorts the signatures from another value on, and sets with a long common
prefix there are neighbours.  How long it has to be adapts to the region: a few
values where the tree is thin, more wherever many sets share them, until a region is
small enough to compare its members by their whole signatures.  A region that has to be
split first links its members with its most typical ones, so that groups of
copies hang together however finely they are divided.  Sets of such regions also meet
in the lists of the exact set join, which finds what typical ones miss.

Candidates are confirmed on the whole shingle sets.  The first pass looks for the links that
join each region; the second one for those between sets that are still apart.
Exact copies share one set and are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.components import components
from reelhouse.llm.set_join import pairs_across_components, pairs_with_leads, shingle_matches
from reelhouse.llm.words import STEP, list_array, mix, shingle_sets, slices
from reelhouse.shipping import ship_with_tasks
from reelhouse.sources.tables import read_table
from reelhouse.storage import written

ship_with_tasks(__name__)

TREES = 12
VALUES = 132  # MinHash values of a signature, 16 bits each
DEPTHS = (3, 5, 8, 12, 20, 36, 68, VALUES)  # prefix lengths that are tried one after the other
REGION = 200  # sets that are compared with each other
SAMPLED = 60  # sets of a larger region among which typical ones are looked for
HUBS = 3  # typical sets a larger region's members are compared with
FILTER_WORDS = 1 << 19  # 64-bit words of the filter that picks texts before they are shuffled
SLACK = 0.1  # a candidate's estimated similarity may fall this short of the threshold, three standard deviations

SIGNED = "doc_id long, n_shingles long, set_id long, signature binary"
PAIRS = "a long, b long"


# ---------------------------------------------------------------- signatures


def set_ids(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One 64-bit id per set, equal for equal sets: the scrambled sum of its scrambled elements."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values), dtype=np.uint64)])
    return mix(sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64)


def signatures(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """``VALUES`` MinHash values of each set, one row per set; no set may be empty."""
    factors = mix(np.arange(1, VALUES + 1, dtype=np.uint64) * STEP) | np.uint64(1)
    found = np.empty((VALUES, len(bounds) - 1), np.uint32)
    hashed = np.empty_like(values)
    for i, factor in enumerate(factors):
        np.multiply(values ^ (factor >> np.uint64(7)), factor, out=hashed)
        found[i] = np.minimum.reduceat(hashed, bounds[:-1]) >> np.uint64(32)
    return (mix(found.T.astype(np.uint64)) & np.uint64(0xFFFF)).astype("<u2")


def _sign(width: int):
    """Each text's set size and id, and the signature of every set that the task hasn't seen yet."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                values, bounds = shingle_sets(part.column("text"), width)
                sizes, ids = np.diff(bounds), set_ids(values, bounds)
                new = np.zeros(len(ids), bool)
                new[np.unique(ids, return_index=True)[1]] = True
                new &= (sizes > 0) & ~np.isin(ids, seen)
                seen = np.concatenate([seen, ids[new]])
                signed = np.full(len(ids), None, object)
                if new.any():
                    own = values[np.repeat(new, sizes)]
                    signed[new] = [row.tobytes() for row in signatures(own, np.append(0, np.cumsum(sizes[new])))]
                columns = [part.column("doc_id"), pa.array(sizes), pa.array(np.where(sizes > 0, ids, 0), mask=sizes == 0), pa.array(signed, pa.binary())]
                yield pa.record_batch(columns, names=["doc_id", "n_shingles", "set_id", "signature"])

    return run


# ---------------------------------------------------------------- regions of the trees


def _prefix(depth: int) -> Column:
    """A tree's name for the region of a set: the first ``depth`` values of the signature from the tree's own start on."""
    start = F.col("tree") * (2 * VALUES // TREES)
    turned = F.concat(F.substring("signature", start + 1, F.lit(2 * VALUES)), F.substring("signature", F.lit(1), start))
    return F.xxhash64("tree", F.substring(turned, F.lit(1), F.lit(2 * depth)))


def _similarity(signed: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of each row's set with each other row's set."""
    return np.stack([(row == others).mean(axis=1) for row in signed])


def _region_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Region, set ids, signatures and components (where known) of each region, sets in ascending order."""
    for batch in batches:
        for region, members in zip(batch.column("region").to_pylist(), batch.column("sets"), strict=True):
            sets = members.values
            ids = sets.field("set_id").to_numpy()
            order = np.argsort(ids)
            signed = np.frombuffer(b"".join(sets.field("signature").to_pylist()), "<u2").reshape(len(ids), VALUES)
            known = sets.field("component").to_numpy() if sets.type.get_field_index("component") >= 0 else ids
            yield region, ids[order], signed[order], known[order]


def _pairs(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    columns = [np.concatenate([pair[side] for pair in found] or [np.zeros(0, np.int64)]) for side in (0, 1)]
    return pa.record_batch([pa.array(column) for column in columns], names=["a", "b"])


def _nearest(least: float):
    """Pair every set of a region with the most similar one before it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for _, ids, signed, _ in _region_rows([batch]):
                alike = np.tril(_similarity(signed, signed), -1)
                best = alike.argmax(axis=1)
                near = alike[np.arange(len(ids)), best] >= least
                found.append((ids[best[near]], ids[near]))
            yield _pairs(found)

    return run


def _apart(least: float):
    """Pair all similar sets of a region that belong to different components."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for _, ids, signed, known in _region_rows([batch]):
                alike = np.triu(_similarity(signed, signed), 1) >= least
                a, b = np.nonzero(alike & (known[:, None] != known))
                found.append((ids[a], ids[b]))
            yield _pairs(found)

    return run


def _typical(least: float):
    """The sets of a region that are similar to most others, up to ``HUBS`` of them that are not similar to each other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for region, ids, signed, _ in _region_rows(batches):
            alike = _similarity(signed, signed)
            left = np.ones(len(ids), bool)
            for _ in range(HUBS):
                if left.any():
                    hub = int(np.where(left, np.where(alike >= least, alike, 0)[:, left].sum(axis=1), -1).argmax())
                    rows.append((region, int(ids[hub]), signed[hub].tobytes()))
                    left &= alike[hub] < least
        regions, ids, signed = zip(*rows, strict=True) if rows else ([], [], [])
        columns = [pa.array(regions, pa.int64()), pa.array(ids, pa.int64()), pa.array(signed, pa.binary())]
        yield pa.record_batch(columns, names=["region", "hub", "hub_signature"])

    return run


def _alike_enough(least: float):
    """The sets whose estimated similarity with a hub of their region suffices."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [np.frombuffer(b"".join(batch.column(name).to_pylist()), "<u2").reshape(-1, VALUES) for name in ("signature", "hub_signature")]
            near = (sides[0] == sides[1]).mean(axis=1) >= least
            yield _pairs([(batch.column("hub").to_numpy()[near], batch.column("set_id").to_numpy()[near])])

    return run


def _with_hubs(crowd: DataFrame, least: float) -> DataFrame:
    """Candidate pairs of each set in a large region with the region's typical sets."""
    share = F.pmod(F.xxhash64("set_id", "region"), F.lit(1 << 40)) / F.lit(1 << 40)
    sample = crowd.where(share * F.col("members") < SAMPLED)
    collected = sample.groupBy("region").agg(F.collect_list(F.struct("set_id", "signature")).alias("sets"))
    hubs = collected.mapInArrow(_typical(least), "region long, hub long, hub_signature binary")
    met = crowd.select("region", "set_id", "signature").join(hubs, "region").where("set_id != hub")
    return met.mapInArrow(_alike_enough(least), PAIRS)


def _members(keyed: DataFrame, sizes: DataFrame, sets: DataFrame, name: str) -> DataFrame:
    """``(set_id, region, members, tree, signature, crowded)`` of the sets in the regions of ``sizes``."""
    members = keyed.select("set_id", "tree", "region").join(sizes.select("region", "members"), "region").join(sets, "set_id")
    return written(members.withColumn("crowded", F.col("members") > REGION), name)


def _grow(sets: DataFrame, least: float) -> tuple[DataFrame, DataFrame | None, DataFrame | None]:
    """Small regions ``(region, set_id, signature)`` of all trees, the candidate pairs of the large ones, and the ``set_id`` of all their members."""
    rows = sets.select("set_id", "signature", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"))
    keyed = rows.select("set_id", "tree", _prefix(DEPTHS[0]).alias("region"))
    sizes = keyed.groupBy("region").agg(F.count("*").alias("members")).where("members > 1")
    top = _members(keyed, sizes, sets, "forest-regions")
    small, crowded = top.where("not crowded").select("region", "set_id", "signature"), top.where("crowded")
    if crowded.isEmpty():
        return small, None, None

    # All further depths are looked at together: a region counts where the one it is a part of is large.
    steps = [F.struct(_prefix(up).alias("whole"), _prefix(depth).alias("region")) for up, depth in pairwise(DEPTHS)]
    keyed = crowded.select("set_id", "tree", F.inline(F.array(*steps)))
    sizes = written(keyed.groupBy("whole", "region").agg(F.count("*").alias("members")).where("members > 1"), "forest-sizes")
    large = sizes.where(F.col("members") > REGION).select("region").unionByName(crowded.select("region").distinct())
    parts = sizes.join(large.withColumnRenamed("region", "whole"), "whole", "left_semi")
    deeper = _members(keyed, parts, sets, "forest-parts")
    small = small.unionByName(deeper.where("not crowded").select("region", "set_id", "signature"))
    return small, _with_hubs(crowded.unionByName(deeper.where("crowded")), least), crowded.select("set_id").distinct()


# ---------------------------------------------------------------- links


def _whole_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                values, bounds = shingle_sets(part.column("text"), width)
                yield pa.record_batch([pa.array(set_ids(values, bounds)), list_array(values, bounds)], names=["set_id", "shingles"])

    return run


def _texts_of(needed: DataFrame, documents: DataFrame) -> DataFrame:
    """``text`` of the documents whose ``doc_id`` is in ``needed``.

    A filter of fixed size with one bit per hashed id drops most other documents first, so that their texts are not shuffled.
    """
    needed = written(needed.select("doc_id"), "needed-texts")
    place = F.pmod(F.xxhash64("doc_id"), F.lit(64 * FILTER_WORDS))
    word, bit = F.shiftright(place, 6), F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))
    bits = needed.select(word.alias("word"), bit.alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits"))
    likely = documents.join(F.broadcast(bits), (word == F.col("word")) & (F.col("bits").bitwiseAND(bit) != 0), "left_semi")
    return likely.join(needed, "doc_id", "left_semi").select("text")


def _confirmed(pairs: DataFrame, documents: DataFrame, copies: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose whole shingle sets are similar enough; only one text of each set in a pair is read again."""
    pairs = written(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "forest-pairs")
    members = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    needed = copies.join(members, "set_id", "left_semi").select("doc_id")
    sets = _texts_of(needed, documents).mapInArrow(_whole_sets(width), "set_id long, shingles array<long>")
    sets = written(sets.dropDuplicates(["set_id"]), "forest-sets")
    left = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("own"))
    right = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("other"))
    common, both = F.size(F.array_intersect("own", "other")), F.size("own") + F.size("other")
    return pairs.join(left, "a").join(right, "b").where(100 * common >= percent * (both - common)).select("a", "b")


def near_duplicates(documents: DataFrame, percent: int = 85, width: int = 5) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every document.

    Documents are linked when 100 * intersection >= ``percent`` * union of their
    sets of distinct ``width``-word shingles.  ``component_id`` is the smallest
    ``doc_id`` reachable over links and ``kept`` marks the document that has it.  A
    link is found unless all trees miss it: at the threshold, one in thousands where regions are small.

    An empty or NULL text has no shingles and is linked with nothing.  A text of
    fewer than ``width`` words has its whole word sequence as one shingle.
    Repeated rows are returned as often as they occur; rows whose ``doc_id`` is NULL
    have no id to report and are left out.  Columns other than ``doc_id`` and ``text`` are ignored.
    """
    least = percent / 100 - SLACK
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text")).where(F.col("doc_id").isNotNull())
    signed = written(documents.mapInArrow(_sign(width), SIGNED), "signatures")
    texts = signed.select("doc_id", "n_shingles", "set_id")
    sets = signed.where(F.col("signature").isNotNull()).select("set_id", "signature").dropDuplicates(["set_id"])
    copies = texts.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))

    regions, hub_pairs, crowd = _grow(sets, least)
    members = regions.groupBy("region").agg(F.collect_list(F.struct("set_id", "signature")).alias("sets"))
    pairs, sure, listed = members.mapInArrow(_nearest(least), PAIRS), None, None
    if crowd is not None:
        needed = copies.join(crowd, "set_id", "left_semi").select("doc_id")
        crowded = written(_texts_of(needed, documents).select(F.lit(0).cast("long").alias("doc_id"), "text"), "crowded-texts")
        _, sure, listed = shingle_matches(crowded, percent, width)
        pairs = pairs.unionByName(hub_pairs).unionByName(pairs_with_leads(listed, percent))
    links = _confirmed(pairs, documents, copies, width, percent)
    joined = written(components(links if sure is None else links.unionByName(sure)), "forest-components")

    known = regions.join(joined, regions["set_id"] == joined["id"], "left").withColumn("component", F.coalesce("component", "set_id"))
    divided = known.groupBy("region").agg(
        F.collect_list(F.struct("set_id", "signature", "component")).alias("sets"), (F.min("component") != F.max("component")).alias("divided")
    )
    apart = divided.where("divided").mapInArrow(_apart(least), PAIRS)
    if listed is not None:
        apart = apart.unionByName(pairs_across_components(listed, joined.withColumnRenamed("id", "set_id"), percent))
    rest = _confirmed(apart, documents, copies, width, percent)
    stars = joined.where("id != component").select(F.col("id").alias("a"), F.col("component").alias("b"))
    final = components(stars.unionByName(rest))

    rooted = copies.join(final, copies["set_id"] == final["id"], "left").withColumn("component", F.coalesce("component", "set_id"))
    lowest = rooted.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = rooted.join(lowest, "component").select("set_id", "component_id")
    found = texts.join(named, "set_id", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def document_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its near-duplicate class at five words and similarity 0.85, and whether it stays."""
    return near_duplicates(read_table(spark, root, "documents"))
