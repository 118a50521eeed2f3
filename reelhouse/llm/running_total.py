"""Running totals over sorted data of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.storage import written


def with_running_total(df: DataFrame, value: str, order: list[str], total: str, group: str | None = None) -> DataFrame:
    """Add ``total``: the sum of ``value`` over all rows of the same ``group`` that sort up to this one.

    Rows that tie in ``order`` get the same total, which includes them all.
    The data are range-partitioned, so no group has to fit in one task: each
    task adds up its own rows, and what earlier tasks hold is added from a
    summary with one row per task and group.
    """
    keys = [group, *order] if group else order
    ranged = df.repartitionByRange(*keys).withColumn("_task", F.spark_partition_id())
    ranged = written(ranged, "ranged")
    here = ["_task", group] if group else ["_task"]
    sums = ranged.groupBy(*here).agg(F.sum(value).alias("_sum"))
    over_tasks = (Window.partitionBy(group) if group else Window.partitionBy()).orderBy("_task")
    before = sums.withColumn("_before", F.sum("_sum").over(over_tasks) - F.col("_sum")).drop("_sum")
    matches = F.col("r._task") == F.col("b._task")
    if group:
        matches = matches & F.col(f"r.{group}").eqNullSafe(F.col(f"b.{group}"))
    joined = ranged.alias("r").join(before.alias("b"), matches).select("r.*", "b._before")
    inside = F.sum(value).over(Window.partitionBy(*here).orderBy(*order))
    return joined.withColumn(total, F.col("_before") + inside).drop("_before", "_task")
