"""Streaming jobs over the listing change feed.

The feed is read with ``readStream`` from a folder of Parquet files.  Every job
keeps its progress in a checkpoint folder, so a stopped job resumes where it
left off, and writes its sink with ``foreachBatch`` in an idempotent way (a
replayed batch overwrites exactly what it wrote before), which together give
exactly-once results.

* :func:`hourly_change_counts` keeps per-hour counts in streaming state, with
  redeliveries removed by ``change_id``.
* :func:`watermarked_hourly_counts` closes each hour once the watermark passes
  it and drops changes that arrive later than the allowance.
* :func:`merge_feed` appends each batch's winning change per title to a change
  log; the current catalog is the raw catalog with the log applied
  (:func:`current_catalog`), the same keyed upsert as the batch merge, so the
  result does not depend on batch boundaries, order of arrival or redelivery.
* :func:`live_reports` does the same and rewrites the report table after every
  batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.functions.columns import utc_hour
from reelhouse.operators import changes, cleaning, suite


def feed_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The change feed in ``folder`` as a stream, files in arrival order."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _run(
    stream: DataFrame,
    checkpoint: str,
    sink: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Process everything available, then stop; progress is kept in ``checkpoint``."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet table at ``path``, or an empty table of ``schema`` when nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


# ---------------------------------------------------------------- hourly counts

HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("change_type", T.StringType()),
        T.StructField("n_changes", T.LongType()),
    ]
)


def hourly_change_counts(stream: DataFrame) -> DataFrame:
    """Distinct change ids per hour of source time and change type; late changes still count.

    Deliveries are de-duplicated on (change id, hour, change type), exactly the
    pairs a distinct count per group needs, so a redelivery is counted once.
    """
    hourly = stream.select("change_id", "change_type", utc_hour("updated_at").alias("window_start"))
    once = hourly.dropDuplicates(["change_id", "window_start", "change_type"])
    return once.groupBy("window_start", "change_type").agg(F.count("*").alias("n_changes"))


def run_hourly_change_counts(stream: DataFrame, table: str, checkpoint: str) -> None:
    """Keep ``table`` equal to the hourly counts of everything the stream has delivered.

    The aggregate is in complete mode (one row per hour and type, a small
    state), and every batch replaces the table with it.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    _run(hourly_change_counts(stream), checkpoint, sink, output_mode="complete")


def watermarked_hourly_counts(stream: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Hourly counts that are final once the watermark passes the hour.

    Changes whose source time is more than ``lateness`` behind the newest seen
    are dropped, so state stays bounded.
    """
    timed = stream.withWatermark("updated_at", lateness).dropDuplicatesWithinWatermark(["change_id"])
    counts = timed.groupBy(F.window("updated_at", "1 hour"), "change_type").agg(F.count("*").alias("n_changes"))
    return counts.select(F.col("window.start").alias("window_start"), "change_type", "n_changes")


def run_watermarked_hourly_counts(stream: DataFrame, table: str, checkpoint: str, lateness: str = "2 hours") -> None:
    """Append each closed hour to ``table``, one folder per batch so a replay rewrites its own folder."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")

    _run(watermarked_hourly_counts(stream, lateness), checkpoint, sink, output_mode="append")


# ---------------------------------------------------------------- merging into the catalog


def batch_winners(batch: DataFrame) -> DataFrame:
    """The winning change per title within one batch."""
    return changes.winning_changes(batch)


def current_catalog(raw: DataFrame, change_log: DataFrame) -> DataFrame:
    """Raw listings with every logged change applied as keyed upserts and deletes."""
    return changes.apply_changes(raw, change_log)


def merge_feed(
    stream: DataFrame,
    change_log: str,
    checkpoint: str,
    after_batch: Callable[[SparkSession], None] | None = None,
) -> None:
    """Log each batch's winning change per title, then call ``after_batch``.

    A batch writes only its own winners (as much data as the batch, never the
    whole catalog) into ``change_log/batch_id=N``; a replayed batch overwrites
    the same folder.  Winners combine by greatest ``(updated_at, change_id)``,
    so late, repeated or out-of-order changes resolve the same way whatever the
    batches were.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch_winners(batch).write.mode("overwrite").parquet(f"{change_log}/batch_id={batch_id}")
        if after_batch is not None:
            after_batch(batch.sparkSession)

    _run(stream, checkpoint, sink)


def read_change_log(spark: SparkSession, change_log: str, feed_schema: T.StructType) -> DataFrame:
    """The change log written by :func:`merge_feed`, empty if nothing was logged yet."""
    return read_or_empty(spark, change_log, feed_schema)


def live_reports(
    stream: DataFrame,
    raw: DataFrame,
    feed_schema: T.StructType,
    change_log: str,
    report_table: str,
    checkpoint: str,
) -> None:
    """Merge the feed and rewrite the twelve-report table after every batch."""

    def refresh(spark: SparkSession) -> None:
        log = read_change_log(spark, change_log, feed_schema)
        current = current_catalog(raw, log).drop("updated_at")
        suite.report_suite(cleaning.clean_catalog(current)).write.mode("overwrite").parquet(report_table)

    merge_feed(stream, change_log, checkpoint, after_batch=refresh)
