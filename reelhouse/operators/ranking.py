"""Positions and top-k within groups of aggregated rows.

Full rankings (every row numbered) use :func:`number_in_order`: a range
partitioning spreads each group over many tasks and positions are completed
from a small per-task summary, so no group is ever gathered in one task.
Top-k rankings are ``row_number() <= k`` windows, for which Spark adds a
partial ``WindowGroupLimit`` that keeps only k rows per group in each task
before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.storage import cut_lineage


def with_position(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    limit: int | None = None,
    name: str = "position",
) -> DataFrame:
    """Number rows from 1 within each ``by`` group in ``order``; keep the first ``limit``.

    Without a limit every row is numbered by :func:`number_in_order`, which
    suits few groups of any size; with a limit a windowed top-k is used, which
    suits any number of groups.
    """
    if limit is None:
        return number_in_order(df, by, order, name)
    window = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    return df.withColumn(name, F.row_number().over(window)).where(F.col(name) <= limit)


def global_top(df: DataFrame, order: Sequence[Column], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows of the whole table in ``order``, numbered.

    ``orderBy().limit()`` plans a distributed top-k (each task keeps k rows), so
    only ``k`` rows per task ever meet in the final step.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def share_of(df: DataFrame, totals: DataFrame, by: Sequence[str], count: str, total: str) -> DataFrame:
    """Add ``share`` = ``count`` / ``total``, joining per-group totals on ``by``.

    ``totals`` holds one row per group of ``by``; Catalyst broadcasts it when its
    estimated size is below the broadcast threshold and shuffles otherwise.
    """
    cond = [df[c].eqNullSafe(totals[c]) for c in by]
    joined = df.join(totals, cond, "left").select(df["*"], totals[total])
    return joined.withColumn("share", F.try_divide(F.col(count), F.col(total))).drop(total)


_LOCAL_BITS = 33


def number_in_order(
    df: DataFrame, by: Sequence[str], order: Sequence[Column], name: str = "position"
) -> DataFrame:
    """Number rows from 1 within each ``by`` group in ``order`` without gathering a group in one task.

    Rows are range-partitioned and sorted on ``by`` then ``order`` (a total
    order), so every task holds a contiguous run of the ordering; adaptive
    execution may merge neighbouring ranges, which keeps them contiguous.  Each row's
    position is its index within its task plus the rows of the same group in
    earlier tasks, taken from a summary of one row per (task, group).  Groups
    are contiguous in the ordering, so that summary has at most (tasks +
    groups) rows and is broadcast; use this for few ``by`` groups of any size.
    The numbered rows are checkpointed once, so the summary and the rows it
    completes are the very same partitions even if a task is recomputed.
    """
    keys = [F.col(c).asc_nulls_first() for c in by] + list(order)
    tagged = cut_lineage(
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_row", F.monotonically_increasing_id())
        .withColumns(
            {
                "_task": F.shiftright("_row", _LOCAL_BITS),
                "_local": F.col("_row").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)),
            }
        )
    )
    blocks = tagged.groupBy("_task", *by).agg(F.count("*").alias("_n"), F.min("_local").alias("_first"))
    earlier = Window.partitionBy(*by).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    blocks = blocks.select(*[F.col(c).alias(f"_b_{c}") for c in by], F.col("_task").alias("_b_task"), "_first", "_before")
    cond = [tagged["_task"] == blocks["_b_task"]] + [tagged[c].eqNullSafe(blocks[f"_b_{c}"]) for c in by]
    joined = tagged.join(F.broadcast(blocks), cond)
    position = (F.col("_before") + F.col("_local") - F.col("_first") + 1).cast("int")
    return joined.select(*df.columns, position.alias(name))
