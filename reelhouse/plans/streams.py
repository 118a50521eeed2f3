"""Streaming jobs over ``catalog_updates``, run to completion over what has arrived.

Each job reads the feed as a stream with its schema, keeps its progress in a
checkpoint under the session's shared folder and resumes from there when run
again: changes already applied are never applied twice, new files are picked up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse import __version__, storage
from reelhouse.plans.catalog import report_suite_sql
from reelhouse.plans.feed import CATALOG_UPDATE_MERGE_SQL, FEED_HOURS_SQL
from reelhouse.plans.sql_parts import catalog_clean_sql
from reelhouse.sources.tables import read_changes, read_listings
from reelhouse.streaming import feed as streams

FEED_FILE = "catalog_updates.parquet"

SUITE_SCHEMA = T.StructType(
    [
        T.StructField("report", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("n_titles", T.LongType()),
        T.StructField("position", T.IntegerType()),
    ]
)


def _stream_folder(spark: SparkSession, root: str, job: str) -> str:
    """Where a job keeps its state for the input files as they are now.

    Progress belongs to the files it was made on: a job that stopped resumes, and
    a job whose feed or catalog has changed starts afresh.
    """
    files = [
        table.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
        for table in (read_changes(spark, root), read_listings(spark, root))
    ]
    state = files[0].unionByName(files[1]).agg(F.bit_xor(F.xxhash64("*")), F.count("*")).first()
    return f"{storage.workspace(spark, root)}/streams/v{__version__}/{job}/{state[0] or 0:x}-{state[1]}"


def _feed(spark: SparkSession, root: str):
    """The feed as a stream, be it one file or a folder of files."""
    changes = read_changes(spark, root)
    if any(path.rstrip("/").endswith(f"/{FEED_FILE}") for path in changes.inputFiles()):
        return streams.feed_stream(spark, root, changes.schema, file_glob=FEED_FILE), changes.schema
    return streams.feed_stream(spark, f"{root.rstrip('/')}/{FEED_FILE}", changes.schema), changes.schema


def changes_per_hour_stream(spark: SparkSession, root: str) -> DataFrame:
    """Changes per hour of source time and change type, counted from the feed as a stream."""
    folder = _stream_folder(spark, root, "changes_per_hour")
    stream, _ = _feed(spark, root)
    streams.run_hourly_change_counts(stream, f"{folder}/table", f"{folder}/checkpoint")
    return streams.read_or_empty(spark, f"{folder}/table", streams.HOURLY_SCHEMA)


CHANGES_PER_HOUR_STREAM_SQL = FEED_HOURS_SQL


def changes_per_hour_watermarked(spark: SparkSession, root: str) -> DataFrame:
    """Hourly counts closed two hours after their end; changes arriving later are dropped."""
    folder = _stream_folder(spark, root, "changes_per_hour_watermarked")
    stream, _ = _feed(spark, root)
    streams.run_watermarked_hourly_counts(stream, f"{folder}/table", f"{folder}/checkpoint")
    return streams.read_or_empty(spark, f"{folder}/table", streams.HOURLY_SCHEMA).select(
        "window_start", "change_type", "n_changes"
    )


def catalog_update_stream_merge(spark: SparkSession, root: str) -> DataFrame:
    """The raw catalog kept current by the streamed feed, written as a table and read back."""
    folder = _stream_folder(spark, root, "catalog_merge")
    stream, schema = _feed(spark, root)
    streams.merge_feed(stream, f"{folder}/change_log", f"{folder}/checkpoint")
    log = streams.read_change_log(spark, f"{folder}/change_log", schema)
    current = streams.current_catalog(read_listings(spark, root), log)
    current.write.mode("overwrite").parquet(f"{folder}/current")
    return spark.read.schema(current.schema).parquet(f"{folder}/current")


CATALOG_UPDATE_STREAM_MERGE_SQL = CATALOG_UPDATE_MERGE_SQL


def live_report_suite(spark: SparkSession, root: str) -> DataFrame:
    """The twelve reports over the current catalog, rewritten after each streamed batch."""
    folder = _stream_folder(spark, root, "live_reports")
    stream, schema = _feed(spark, root)
    streams.live_reports(
        stream,
        read_listings(spark, root),
        schema,
        f"{folder}/change_log",
        f"{folder}/reports",
        f"{folder}/checkpoint",
    )
    return streams.read_or_empty(spark, f"{folder}/reports", SUITE_SCHEMA)


LIVE_REPORT_SUITE_SQL = f"""
WITH merged AS ({CATALOG_UPDATE_MERGE_SQL}),
clean AS ({catalog_clean_sql("merged")})
{report_suite_sql("clean")}
"""
