"""Batch jobs over the listing change feed ``catalog_updates``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse import storage
from reelhouse.functions.columns import utc_hour
from reelhouse.operators import changes
from reelhouse.sources.tables import LISTING_COLUMNS, read_changes, read_listings

# Of a change's deliveries the first to arrive counts; of several, the smallest row.
_FIRST_DELIVERY = (
    "received_at, change_id, show_id NULLS FIRST, change_type NULLS FIRST, updated_at NULLS FIRST, "
    + ", ".join(f'"{c}" NULLS FIRST' for c in LISTING_COLUMNS[1:])
)

_FEED_COLUMNS = (
    "change_id, show_id, change_type, updated_at, received_at, type, title, director, \"cast\", country, "
    "date_added, release_year, rating, duration, listed_in, description"
)

# One delivery per change: the earliest arrival.
_DEDUP_SQL = f"""
SELECT {_FEED_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY change_id ORDER BY {_FIRST_DELIVERY}) AS _r FROM catalog_updates)
WHERE _r = 1
"""


def _with_dedup(body: str) -> str:
    return f"WITH dedup AS ({_DEDUP_SQL})\n{body}"


def change_feed_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The feed with each change kept once, at its first arrival."""
    return changes.dedup_changes(read_changes(spark, root))


CHANGE_FEED_DEDUP_SQL = _DEDUP_SQL


def late_changes(spark: SparkSession, root: str) -> DataFrame:
    """Changes that arrived more than an hour after the source made them."""
    return changes.late_changes(read_changes(spark, root))


LATE_CHANGES_SQL = _with_dedup(
    """SELECT change_id, show_id, updated_at, received_at,
  CAST(floor((epoch_us(received_at) - epoch_us(updated_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM dedup WHERE epoch_us(received_at) - epoch_us(updated_at) > 3600000000"""
)


def most_edited_titles(spark: SparkSession, root: str) -> DataFrame:
    """The twenty titles with the most changes."""
    return changes.most_edited_titles(read_changes(spark, root))


MOST_EDITED_TITLES_SQL = _with_dedup(
    """SELECT * FROM (
  SELECT show_id, count(*) AS n_changes, count(*) FILTER (WHERE change_type = 'delete') AS n_deletes,
    max(updated_at) AS last_updated_at,
    CAST(row_number() OVER (ORDER BY count(*) DESC, show_id) AS INTEGER) AS position
  FROM dedup GROUP BY show_id)
WHERE position <= 20"""
)


def title_edit_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Each title's changes grouped into bursts split by quiet gaps of over thirty minutes."""
    return changes.edit_bursts(read_changes(spark, root))


TITLE_EDIT_BURSTS_SQL = _with_dedup(
    """SELECT * FROM (WITH marked AS (
  SELECT show_id, updated_at,
    CASE WHEN lag(updated_at) OVER w IS NULL
          OR epoch_us(updated_at) - epoch_us(lag(updated_at) OVER w) > 30 * 60 * 1000000 THEN 1 ELSE 0 END AS s
  FROM dedup WINDOW w AS (PARTITION BY show_id ORDER BY updated_at, change_id)
), numbered AS (
  SELECT *, sum(s) OVER (PARTITION BY show_id ORDER BY updated_at ROWS UNBOUNDED PRECEDING) AS burst FROM marked)
SELECT show_id, min(updated_at) AS burst_start, max(updated_at) AS burst_end, count(*) AS n_changes
FROM numbered GROUP BY show_id, burst)"""
)


def catalog_scd2_history(spark: SparkSession, root: str) -> DataFrame:
    """Build the version history of every title in the feed and write it as a table."""
    history = changes.scd2_history(read_changes(spark, root))
    return storage.publish(spark, root, "catalog_history", history)


CATALOG_SCD2_HISTORY_SQL = _with_dedup(
    """SELECT show_id, change_id, change_type, CASE WHEN change_type = 'delete' THEN NULL ELSE title END AS title,
  updated_at AS valid_from,
  lead(updated_at) OVER w AS valid_to,
  lead(updated_at) OVER w IS NULL AS is_current
FROM dedup WINDOW w AS (PARTITION BY show_id ORDER BY updated_at, change_id)"""
)


def catalog_update_merge(spark: SparkSession, root: str) -> DataFrame:
    """Apply the whole feed to the raw catalog and write the current catalog as a table."""
    current = changes.apply_changes(read_listings(spark, root), read_changes(spark, root))
    return storage.publish(spark, root, "catalog_current", current)


_QUOTED = ", ".join(f'"{c}"' for c in LISTING_COLUMNS)

CATALOG_UPDATE_MERGE_SQL = f"""
WITH winners AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY show_id ORDER BY updated_at DESC, change_id DESC, {_FIRST_DELIVERY}) AS _r
    FROM catalog_updates) WHERE _r = 1
)
SELECT {_QUOTED}, CAST(NULL AS TIMESTAMPTZ) AS updated_at FROM (
  SELECT DISTINCT {_QUOTED} FROM catalog_raw WHERE show_id IS NOT NULL) r
WHERE show_id NOT IN (SELECT show_id FROM winners)
UNION ALL
SELECT {_QUOTED}, updated_at FROM winners WHERE change_type = 'upsert'
"""


def catalog_snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Each title in the feed as added, removed, changed, unchanged or noop against the raw catalog."""
    return changes.snapshot_diff(read_listings(spark, root), read_changes(spark, root))


_SAME = " AND ".join(f'r."{c}" IS NOT DISTINCT FROM w."{c}"' for c in LISTING_COLUMNS[1:])

CATALOG_SNAPSHOT_DIFF_SQL = f"""
WITH winners AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY show_id ORDER BY updated_at DESC, change_id DESC, {_FIRST_DELIVERY}) AS _r
    FROM catalog_updates) WHERE _r = 1
)
SELECT w.show_id,
  CASE
    WHEN NOT EXISTS (SELECT 1 FROM catalog_raw r WHERE r.show_id = w.show_id)
      THEN CASE WHEN w.change_type = 'upsert' THEN 'added' ELSE 'noop' END
    WHEN w.change_type = 'delete' THEN 'removed'
    WHEN EXISTS (SELECT 1 FROM catalog_raw r WHERE r.show_id = w.show_id AND {_SAME}) THEN 'unchanged'
    ELSE 'changed' END AS status
FROM winners w
"""


def listing_field_changes(spark: SparkSession, root: str) -> DataFrame:
    """What each edit altered, field by field with old and new value, for audits and for undoing bad edits."""
    return changes.field_changes(read_listings(spark, root), read_changes(spark, root))


def _altered_sql(c: str) -> str:
    return f"""SELECT change_id, show_id, updated_at, change_type, '{c}' AS column_name, old_value, new_value FROM (
  SELECT change_id, d.show_id, updated_at, change_type, CASE WHEN change_type = 'upsert' THEN d."{c}" END AS new_value,
    CASE WHEN row_number() OVER w = 1 THEN r.v
      ELSE lag(CASE WHEN change_type = 'upsert' THEN d."{c}" END) OVER w END AS old_value
  FROM dedup d LEFT JOIN (
    SELECT show_id, CASE WHEN min("{c}") = max("{c}") AND count("{c}") = count(*) THEN min("{c}") END AS v
    FROM catalog_raw GROUP BY show_id) r ON r.show_id = d.show_id
  WINDOW w AS (PARTITION BY d.show_id ORDER BY updated_at, change_id))
WHERE old_value IS DISTINCT FROM new_value"""


LISTING_FIELD_CHANGES_SQL = _with_dedup("\nUNION ALL\n".join(_altered_sql(c) for c in LISTING_COLUMNS[1:]))


def current_catalog_table(spark: SparkSession, root: str) -> DataFrame:
    """The current catalog as last written by :func:`catalog_update_merge`."""
    return spark.read.parquet(storage.table_path(spark, root, "catalog_current"))


def history_after(history: DataFrame, new_changes: DataFrame) -> DataFrame:
    """Version history after a later feed batch; see :func:`changes.extend_history`."""
    return changes.extend_history(history, new_changes).select(
        "show_id", "change_id", "change_type", "title", "valid_from", "valid_to", "is_current"
    )


def feed_hours(spark: SparkSession, root: str) -> DataFrame:
    """Batch form of the hourly change counts: distinct change ids per hour and change type."""
    return (
        read_changes(spark, root)
        .groupBy(utc_hour("updated_at").alias("window_start"), "change_type")
        .agg(F.count_distinct("change_id").alias("n_changes"))
    )


FEED_HOURS_SQL = """
SELECT to_timestamp(epoch_us(updated_at) // 3600000000 * 3600) AS window_start, change_type,
  count(DISTINCT change_id) AS n_changes
FROM catalog_updates GROUP BY ALL
"""


def change_arrival_delay(spark: SparkSession, root: str) -> DataFrame:
    """Daily arrival delay of the change feed: volume, late changes, mean and longest delay."""
    return changes.arrival_delay_by_day(read_changes(spark, root))


CHANGE_ARRIVAL_DELAY_SQL = _with_dedup(
    """SELECT CAST(timezone('UTC', updated_at) AS DATE) AS day, count(*) AS n_changes,
  count(*) FILTER (WHERE floor((epoch_us(received_at) - epoch_us(updated_at)) / 1000000) > 3600) AS n_late,
  avg(floor((epoch_us(received_at) - epoch_us(updated_at)) / 1000000)) AS avg_delay_seconds,
  CAST(max(floor((epoch_us(received_at) - epoch_us(updated_at)) / 1000000)) AS BIGINT) AS max_delay_seconds
FROM dedup GROUP BY ALL"""
)
