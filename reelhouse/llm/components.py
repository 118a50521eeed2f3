"""Connected components of links between 64-bit ids, for any number of links."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.shipping import ship_with_tasks
from reelhouse.storage import written

ship_with_tasks(__name__)

EDGES = "a long, b long"
AT_ONCE = 1 << 20  # ids whose links a task contracts together


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a task's links by one from every id to the smallest it reaches within the task."""
    parent: dict[int, int] = {}

    def root(i: int) -> int:
        top = i
        while parent.get(top, top) != top:
            top = parent[top]
        while parent.get(i, i) != top:
            parent[i], i = top, parent[i]
        return top

    def contracted() -> pa.RecordBatch:
        members = [i for i in parent if root(i) != i]
        return pa.record_batch([pa.array(members, pa.int64()), pa.array([root(i) for i in members], pa.int64())], names=["a", "b"])

    for batch in batches:
        if len(parent) > AT_ONCE:
            yield contracted()
            parent.clear()
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            low, high = sorted((root(a), root(b)))
            parent[low] = parent.get(low, low)
            parent[high] = low
    yield contracted()


def _both_ways(links: DataFrame) -> DataFrame:
    ends = F.array(F.struct(F.col("a").alias("src"), F.col("b").alias("dst")), F.struct(F.col("b").alias("src"), F.col("a").alias("dst")))
    return links.select(F.inline(ends))


def _link_larger(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of every id to its smallest neighbour, or to itself if that is smaller."""
    both = _both_ways(links)
    lowest = both.groupBy("src").agg(F.min("dst").alias("low")).hint("merge")
    joined = both.where("dst > src").join(lowest, "src")
    return joined.select(F.col("dst").alias("a"), F.least("src", "low").alias("b")).distinct()


def _link_smaller(links: DataFrame) -> DataFrame:
    """Link every id and its smaller neighbours to the smallest of them; links point from larger to smaller ids."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low")).hint("merge")
    joined = links.join(lowest, "a")
    return joined.select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``(id, component)`` of every id in the links ``(a, b)``: the smallest id it reaches.

    Each task first contracts the links it has, and what is left is small enough to be
    contracted again in fewer tasks; then ids are linked to ever smaller
    neighbours, in rounds whose number grows with the logarithm of the longest chain.
    No id's links have to fit in one task.  Repeated links count once.
    """
    links = written(links.select("a", "b").mapInArrow(_contract, EDGES), "task-links")
    links = written(links.mapInArrow(_contract, EDGES).distinct(), "links")
    while True:
        roots = links.select("b").distinct()
        chained = links.join(roots.withColumnRenamed("b", "a").hint("merge"), "a", "left_semi")
        parents = links.groupBy("a").count().where("count > 1").select("a")
        if chained.select("a").unionByName(parents).isEmpty():
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                roots.select(F.col("b").alias("id"), F.col("b").alias("component"))
            )
        links = written(_link_smaller(_link_larger(links)), "links")
