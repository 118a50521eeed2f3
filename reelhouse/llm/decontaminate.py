"""Find short benchmark items inside documents of any length.

Items are partitioned by size.  Short ones are looked up by their own shingles:
of each item so many are keys that no document can contain the item without one
of them.  For each larger size class, documents are cut into overlapping windows
of matching length, so that an item that occurs in a text fills a good part of
some window, however long the text is.  Windows and items are compared by
MinHash: one shared minimum makes a candidate.  Candidates are verified by exact
containment of the item's word shingles in the document.

What tasks need to know of the benchmark are two bit maps of fixed size: one of
the items' keys, one of their shingles.  They only keep unrelated rows from
moving; everything they let through is joined with the items themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.words import list_array, mix, shingle_sets, shingle_windows, slices, split_words
from reelhouse.llm.row_ids import identified, without
from reelhouse.shipping import ship_with_tasks
from reelhouse.sources.tables import read_table
from reelhouse.storage import written

ship_with_tasks(__name__)

# MinHash functions.  An item fills between a quarter and half of a window that holds it,
# so a verbatim occurrence is missed once in 10,000 for the smallest items of a class and once in 2^32 for the largest.
MINIMA = 32
BLOCK = 16  # most shingles of an item that is looked up directly; half a window of class n has 2^n times as many
FILTER_BITS = 25  # bits of each map: 2^25 (4 MB)
FUNCTIONS = mix(np.arange(1, MINIMA + 1, dtype=np.uint64))


# ---------------------------------------------------------------- MinHash


def size_class(sizes: np.ndarray) -> np.ndarray:
    """0 for short items of up to ``BLOCK`` shingles, 1 up to twice as many, and so on."""
    return np.ceil(np.log2(np.maximum(sizes, 1) / BLOCK)).clip(0).astype(np.int64)


def _minima(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Minimum of each hash function (row) over the runs of shingles that begin at ``starts``."""
    out = np.empty((MINIMA, len(starts)), np.uint64)
    for row, function in enumerate(FUNCTIONS):
        out[row] = np.minimum.reduceat((shingles ^ function) * (function | np.uint64(1)), starts)
    return out


def _keys(minima: np.ndarray, level: int) -> np.ndarray:
    """Minima as join keys that differ between hash functions and size classes."""
    return mix(minima + FUNCTIONS[:, None] * np.uint64(2 * level + 1))


def item_keys(values: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The keys of each non-empty set and its size class.

    A short set has shingles as keys, one more than a document that contains
    ``percent`` percent of the set can lack; a larger one has ``MINIMA`` minima.
    """
    levels = size_class(np.diff(bounds))
    minima = _minima(values, bounds[:-1])
    keys = []
    for i, level in enumerate(levels.tolist()):
        own = values[bounds[i] : bounds[i + 1]]
        can_lack = int(len(own) * (100 - percent) // 100)
        keys.append(_keys(minima[:, [i]], level)[:, 0] if level else own[: max(can_lack, 0) + 1])
    return keys, levels


def window_keys(shingles: np.ndarray, bounds: np.ndarray, levels: list[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size class from 1, the keys of all windows (one column each) and the text of each window.

    A window is two neighbouring blocks; blocks of one class are pairs of those below.
    """
    texts = np.flatnonzero(np.diff(bounds))
    blocks = -(-np.diff(bounds)[texts] // BLOCK)
    first = np.cumsum(blocks) - blocks
    starts = np.repeat(bounds[texts] - first * BLOCK, blocks) + np.arange(blocks.sum()) * BLOCK
    if not len(starts):
        return
    minima = _minima(shingles, starts)
    for level in range(max(levels, default=-1) + 1):
        owner = np.repeat(texts, blocks)
        if level and level in levels:
            windows = minima.copy()
            together = np.flatnonzero(owner[1:] == owner[:-1])
            windows[:, together] = np.minimum(minima[:, together], minima[:, together + 1])
            yield _keys(windows, level), owner
        halved = -(-blocks // 2)
        new_first = np.cumsum(halved) - halved
        pairs = np.repeat(first - 2 * new_first, halved) + 2 * np.arange(halved.sum())
        minima, blocks, first = np.minimum.reduceat(minima, pairs, axis=1), halved, new_first


# ---------------------------------------------------------------- bit maps


def _bits(values: np.ndarray) -> np.ndarray:
    marks = np.zeros(1 << FILTER_BITS, np.uint8)
    marks[values >> np.uint64(64 - FILTER_BITS)] = 1
    return np.packbits(marks)


def _marked(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    place = values >> np.uint64(64 - FILTER_BITS)
    return (bits[place >> np.uint64(3)] >> (np.uint64(7) - (place & np.uint64(7))).astype(np.uint8)) & 1 == 1


def _item_maps(items: DataFrame) -> tuple[np.ndarray, np.ndarray, list[int], list[int]]:
    """Bit maps of the items' keys and shingles, merged in one streaming task, and the size classes and shingle widths in use."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        maps = [np.zeros(1 << FILTER_BITS >> 3, np.uint8) for _ in range(2)]
        for batch in batches:
            for column, bits in enumerate(maps):
                bits |= _bits(batch.column(column).flatten().to_numpy().view(np.uint64))
        yield pa.record_batch([pa.array([bits.tobytes()], pa.binary()) for bits in maps], names=["keys", "shingles"])

    rows = items.select("keys", "shingles").mapInArrow(merge, "keys binary, shingles binary").toLocalIterator()
    keys, shingles = (np.zeros(1 << FILTER_BITS >> 3, np.uint8) for _ in range(2))
    for row in rows:
        keys |= np.frombuffer(row.keys, np.uint8)
        shingles |= np.frombuffer(row.shingles, np.uint8)
    used = items.select("level", "width").distinct().collect()
    return keys, shingles, sorted({row.level for row in used}), sorted({row.width for row in used})


def _sets(values: list[np.ndarray], owners: list[np.ndarray], texts: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of each text, and offsets per text."""
    value, owner = np.concatenate([*values, np.zeros(0, np.uint64)]), np.concatenate([*owners, np.zeros(0, np.int64)])
    order = np.lexsort((value, owner))
    value, owner = value[order], owner[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    return value[new], np.searchsorted(owner[new], np.arange(texts + 1))


# ---------------------------------------------------------------- the search


def _describe_items(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                values, bounds = shingle_sets(part.column("text"), width)
                full = np.flatnonzero(np.diff(bounds))
                if len(full):
                    bounds = np.append(bounds[full], bounds[-1])
                    keys, levels = item_keys(values, bounds, percent)
                    words = np.diff(split_words(part.column("text"))[1])[full]
                    yield pa.record_batch(
                        [
                            part.column("item_id").take(pa.array(full)),
                            pa.array(levels),
                            pa.array(np.minimum(words, width)),
                            list_array(np.concatenate(keys), np.cumsum([0, *map(len, keys)])),
                            list_array(values, bounds),
                        ],
                        names=["item_id", "level", "width", "keys", "shingles"],
                    )

    return run


def _search(width: int, key_bits: np.ndarray, shingle_bits: np.ndarray, levels: list[int], widths: list[int]):
    """Texts with a key that an item may have: those keys, and the shingles that an item may have.

    ``widths`` are those of the items' shingles: ``width``, and the lengths of items of fewer words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                keys, key_texts, known, known_texts = [], [], [], []
                for words in widths:
                    shingles, bounds = shingle_windows(part.column("text"), words)
                    at = np.flatnonzero(_marked(shingle_bits, shingles))
                    known.append(shingles[at])
                    known_texts.append(np.searchsorted(bounds, at, side="right") - 1)
                    if 0 in levels:
                        direct = _marked(key_bits, known[-1])
                        keys.append(known[-1][direct])
                        key_texts.append(known_texts[-1][direct])
                    if words == width:
                        for minima, owner in window_keys(shingles, bounds, levels):
                            _, window = np.nonzero(found := _marked(key_bits, minima))
                            keys.append(minima[found])
                            key_texts.append(owner[window])
                lists = [_sets(keys, key_texts, part.num_rows), _sets(known, known_texts, part.num_rows)]
                hits = pa.array(np.flatnonzero(np.diff(lists[0][1])))
                if len(hits):
                    columns = [part.column("doc_id"), *(list_array(*values) for values in lists)]
                    yield pa.record_batch([column.take(hits) for column in columns], names=["doc_id", "keys", "shingles"])

    return run


def contained_items(documents: DataFrame, items: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """``(doc_id, item_id, shared, item_shingles, containment)`` for every item that a document contains.

    An item is contained when at least ``percent`` percent of its distinct
    ``width``-word shingles occur in the document.  An item of fewer words is one
    shingle of its own length, which every document with these words in a row has.
    Empty and NULL texts and items contain nothing and are in nothing, and rows
    with a NULL id are left out.  Repeated rows count once.
    """
    documents = documents.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    items = items.where(F.col("item_id").isNotNull()).select(F.col("item_id").cast("long"), "text")
    lists = "keys array<long>, shingles array<long>"
    items = written(items.mapInArrow(_describe_items(width, percent), f"item_id long, level long, width long, {lists}"), "benchmark-items")
    found = documents.mapInArrow(_search(width, *_item_maps(items)), f"doc_id long, {lists}")
    found = written(found, "benchmark-hits")
    pairs = (
        found.select("doc_id", F.explode("keys").alias("key"))
        .join(items.select("item_id", F.explode("keys").alias("key")), "key")
        .select("doc_id", "item_id")
        .distinct()
    )
    shared = F.size(F.array_intersect("d.shingles", "i.shingles"))
    return (
        pairs.join(found.select("doc_id", "shingles").alias("d"), "doc_id")
        .join(items.select("item_id", "shingles").alias("i"), "item_id")
        .select("doc_id", "item_id", shared.alias("shared"), F.size("i.shingles").alias("item_shingles"))
        .where(100 * F.col("shared") >= percent * F.col("item_shingles"))
        .distinct()
        .withColumn("containment", F.col("shared") / F.col("item_shingles"))
    )


def without_contaminated(documents: DataFrame, items: DataFrame, **settings) -> DataFrame:
    """The documents that contain no item.  Rows without an id get one made from their content."""
    documents = identified(documents)
    return without(documents, written(contained_items(documents, items, **settings).select("doc_id").distinct(), "leaks"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and how much of it is there."""
    return contained_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
