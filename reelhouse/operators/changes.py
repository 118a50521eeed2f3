"""Batch jobs over the listing change feed.

A change is an ``upsert`` (the title's full new listing) or a ``delete``.  A
change can be delivered more than once and arrive late, so every job first
keeps one delivery per ``change_id`` and orders changes by source time
(``updated_at``, ties by ``change_id``), never by arrival.

One title can hold a large share of all changes, so nothing here sorts a
title's whole history in one task: winners are aggregates (``max_by``) that
combine map-side, and ordered walks through a title's changes run per
(title, hour) with a small per-hour summary carrying state across hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.columns import utc_date
from reelhouse.operators.ranking import global_top
from reelhouse.sources.tables import CHANGE_LISTING_COLUMNS, LISTING_COLUMNS

FEED_KEY_COLUMNS = ("change_id", "show_id", "change_type", "updated_at", "received_at")


def dedup_changes(changes: DataFrame) -> DataFrame:
    """One row per ``change_id``: its earliest delivery, all columns unchanged."""
    return _first_deliveries(changes, "change_id")


def _first_deliveries(changes: DataFrame, *by: str) -> DataFrame:
    """The earliest delivery of each group; of several the smallest row, column by column, NULL first."""
    columns = changes.columns
    arrival = [F.col("received_at").alias("_arrived")] if "received_at" in columns else []
    first = changes.groupBy(*[F.col(c).alias(f"_{c}") for c in by]).agg(F.min(F.struct(*arrival, *columns)).alias("_c"))
    return first.select(*[F.col(f"_c.{c}").alias(c) for c in columns])


def late_changes(changes: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Changes received more than ``threshold_seconds`` after the source made them."""
    delay_micros = F.unix_micros("received_at") - F.unix_micros("updated_at")
    return (
        dedup_changes(changes)
        .where(delay_micros > threshold_seconds * 1_000_000)
        .select(
            "change_id",
            "show_id",
            "updated_at",
            "received_at",
            F.floor(delay_micros / 1_000_000).cast("long").alias("delay_seconds"),
        )
    )


def most_edited_titles(changes: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` titles with the most distinct changes, with deletes and latest source time."""
    per_title = dedup_changes(changes).groupBy("show_id").agg(
        F.count("*").alias("n_changes"),
        F.count_if(F.col("change_type") == "delete").alias("n_deletes"),
        F.max("updated_at").alias("last_updated_at"),
    )
    return global_top(per_title, [F.col("n_changes").desc(), F.col("show_id").asc()], k)


def winning_changes(changes: DataFrame) -> DataFrame:
    """Per ``show_id``, the change with the greatest ``(updated_at, change_id)``.

    Among deliveries of that change the earliest arrival wins, as in
    :func:`dedup_changes`.  Both steps are ordinary aggregates, so a title with
    millions of changes is reduced in every task before the shuffle.
    """
    columns = changes.columns
    once = _first_deliveries(changes, "show_id", "updated_at", "change_id")
    latest = F.max_by(F.struct(*columns), F.struct("updated_at", "change_id")).alias("_w")
    return once.groupBy(F.col("show_id").alias("_show_id")).agg(latest).select(*[F.col(f"_w.{c}").alias(c) for c in columns])


def apply_changes(catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """The current catalog after applying ``changes`` to raw listings as keyed upserts and deletes.

    Starts from the distinct raw rows with an id; a title the feed touches is
    replaced by its winning upsert (with its ``updated_at``) or removed by a
    winning delete; other titles keep their rows with ``updated_at`` NULL.
    Touched titles are removed before rows are de-duplicated, so the wide
    de-duplication shuffle only carries rows that survive.
    """
    winners = winning_changes(changes)
    untouched = catalog.where(F.col("show_id").isNotNull()).select(*LISTING_COLUMNS)
    kept = (
        untouched.join(winners.select("show_id"), "show_id", "left_anti")
        .distinct()
        .withColumn("updated_at", F.lit(None).cast("timestamp"))
    )
    upserts = winners.where(F.col("change_type") == "upsert").select(*LISTING_COLUMNS, "updated_at")
    return kept.select(*LISTING_COLUMNS, "updated_at").unionByName(upserts)


def snapshot_diff(catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """Each title in the feed as 'added', 'noop', 'removed', 'unchanged' or 'changed'.

    The winning change is compared with the raw rows of its id: presence by id,
    sameness by null-safe equality of all eleven listing columns.  Only raw rows
    of titles in the feed are read past a semi-join, so the comparison grows with
    the feed, not the catalog.
    """
    winners = winning_changes(changes)
    touched = catalog.join(winners.select("show_id"), "show_id", "left_semi")
    raw_rows = touched.select(*LISTING_COLUMNS).distinct().alias("r")
    winners = winners.alias("w")
    same = [F.col(f"w.{c}").eqNullSafe(F.col(f"r.{c}")) for c in CHANGE_LISTING_COLUMNS]
    matched = winners.join(raw_rows, F.col("w.show_id") == F.col("r.show_id"), "left").groupBy(
        F.col("w.show_id").alias("show_id")
    ).agg(
        F.first(F.col("w.change_type")).alias("change_type"),
        F.max(F.col("r.show_id").isNotNull()).alias("present"),
        F.max(F.coalesce(F.col("r.show_id").isNotNull() & _all(same), F.lit(False))).alias("same"),
    )
    status = (
        F.when(~F.col("present") & (F.col("change_type") == "upsert"), F.lit("added"))
        .when(~F.col("present"), F.lit("noop"))
        .when(F.col("change_type") == "delete", F.lit("removed"))
        .when(F.col("same"), F.lit("unchanged"))
        .otherwise(F.lit("changed"))
    )
    return matched.select("show_id", status.alias("status"))


def _all(conditions: list[Column]) -> Column:
    out = conditions[0]
    for cond in conditions[1:]:
        out = out & cond
    return out


def _with_day(changes: DataFrame) -> DataFrame:
    """Tag each change with its source hour, the unit of the ordered walks."""
    return changes.withColumn("_day", F.date_trunc("hour", "updated_at"))


def scd2_history(changes: DataFrame) -> DataFrame:
    """One version per change with ``valid_from``/``valid_to`` and ``is_current``.

    A version is valid until the title's next change by ``(updated_at,
    change_id)``; the last version is current, deletes included.  The next
    change is found within the (title, hour) first, and for an hour's last
    change from the first change of the title's next active hour.
    """
    rows = _with_day(dedup_changes(changes).select("show_id", "change_id", "change_type", "title", "updated_at"))
    within_day = Window.partitionBy("show_id", "_day").orderBy("updated_at", "change_id")
    rows = rows.withColumn("_next", F.lead("updated_at").over(within_day))
    days = rows.groupBy("show_id", "_day").agg(F.min(F.struct("updated_at", "change_id")).alias("_first"))
    day_order = Window.partitionBy("show_id").orderBy("_day")
    days = days.withColumn("_next_day_start", F.lead(F.col("_first.updated_at")).over(day_order)).select(
        "show_id", "_day", "_next_day_start"
    )
    joined = rows.join(days, ["show_id", "_day"])
    valid_to = F.coalesce(F.col("_next"), F.col("_next_day_start"))
    return joined.select(
        "show_id",
        "change_id",
        "change_type",
        F.when(F.col("change_type") == "delete", F.lit(None).cast("string")).otherwise(F.col("title")).alias("title"),
        F.col("updated_at").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )


def extend_history(history: DataFrame, new_changes: DataFrame) -> DataFrame:
    """History after a later feed batch: titles it touches are rebuilt, open versions closed.

    Only the touched titles' versions are recomputed (they are turned back into
    changes and merged with the new ones); every other title's versions pass
    through unchanged.
    """
    fresh = dedup_changes(new_changes)
    touched = fresh.select("show_id").distinct()
    old = history.join(touched, "show_id", "left_semi")
    old_changes = old.select(
        "change_id",
        "show_id",
        "change_type",
        F.col("valid_from").alias("updated_at"),
        F.col("valid_from").alias("received_at"),
        "title",
    )
    fresh_changes = fresh.select(*old_changes.columns)
    known = old_changes.select("change_id")
    merged = old_changes.unionByName(fresh_changes.join(known, "change_id", "left_anti"))
    rebuilt = scd2_history(merged)
    untouched = history.join(touched, "show_id", "left_anti")
    return untouched.unionByName(rebuilt)


def edit_bursts(changes: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each title's changes grouped into bursts separated by quiet gaps over ``gap_minutes``.

    A change starts a burst when the previous change of its title is more than
    the gap before it.  The previous change is looked up within the (title,
    hour), or from the latest change of the title's earlier active hours; the
    burst start is the latest start so far, carried across hours the same way.
    """
    gap = gap_minutes * 60 * 1_000_000
    rows = _with_day(dedup_changes(changes).select("show_id", "change_id", "updated_at"))
    within_day = Window.partitionBy("show_id", "_day").orderBy("updated_at", "change_id")
    rows = rows.withColumn("_prev", F.lag("updated_at").over(within_day))
    days = rows.groupBy("show_id", "_day").agg(F.max("updated_at").alias("_last"))
    earlier = Window.partitionBy("show_id").orderBy("_day")
    days = days.withColumn("_prev_day_last", F.lag("_last").over(earlier))
    rows = rows.join(days.select("show_id", "_day", "_prev_day_last"), ["show_id", "_day"])
    prev = F.coalesce("_prev", "_prev_day_last")
    starts = prev.isNull() | ((F.unix_micros("updated_at") - F.unix_micros(prev)) > gap)
    rows = rows.withColumn("_start", F.when(starts, F.col("updated_at")))
    upto = within_day.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_local_start", F.max("_start").over(upto))
    day_starts = rows.groupBy("show_id", "_day").agg(F.max("_start").alias("_day_start"))
    before = Window.partitionBy("show_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    day_starts = day_starts.withColumn("_carried", F.max("_day_start").over(before))
    rows = rows.join(day_starts.select("show_id", "_day", "_carried"), ["show_id", "_day"])
    burst_start = F.coalesce("_local_start", "_carried")
    return rows.groupBy("show_id", burst_start.alias("burst_start")).agg(
        F.max("updated_at").alias("burst_end"), F.count("*").alias("n_changes")
    )


def arrival_delay_by_day(changes: DataFrame, late_seconds: int = 3600) -> DataFrame:
    """Per day of source time: distinct changes, how many arrived late, and the mean and longest delay.

    Changes are first reduced to their earliest delivery; the delay is whole
    seconds from ``updated_at`` to ``received_at``.
    """
    delay = F.floor((F.unix_micros("received_at") - F.unix_micros("updated_at")) / 1_000_000)
    rows = dedup_changes(changes).select(utc_date("updated_at").alias("day"), delay.alias("_delay"))
    return rows.groupBy("day").agg(
        F.count("*").alias("n_changes"),
        F.count_if(F.col("_delay") > late_seconds).alias("n_late"),
        F.avg("_delay").alias("avg_delay_seconds"),
        F.max("_delay").cast("long").alias("max_delay_seconds"),
    )


def catalog_size_history(catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """``(day, n_titles, n_added, n_removed)`` for every day from the first to the last in the feed.

    Each title has one row per day on which it changed, with whether it is held at that
    day's end; entries and exits are counted per day and added up over the full calendar.
    """
    days = changes.withColumn("day", utc_date("updated_at"))
    last = _first_deliveries(days, "show_id", "updated_at", "change_id").groupBy("show_id", "day")
    last = last.agg(F.max_by("change_type", F.struct("updated_at", "change_id")).alias("change_type"))
    listed = catalog.where(F.col("show_id").isNotNull()).select("show_id").distinct()
    before = listed.join(last, "show_id", "left_semi").select("show_id", F.lit(True).alias("listed"))
    earlier = Window.partitionBy("show_id").orderBy("day")
    held = last.join(before, "show_id", "left").withColumn("held", F.col("change_type") == "upsert")
    held = held.withColumn("was", F.coalesce(F.lag("held").over(earlier), "listed", F.lit(False)))
    moves = held.groupBy("day").agg(
        F.count_if(F.col("held") & ~F.col("was")).alias("n_added"), F.count_if(~F.col("held") & F.col("was")).alias("n_removed")
    )
    span = F.when(F.min("day").isNotNull(), F.sequence(F.min("day"), F.max("day")))
    calendar = moves.agg(span.alias("days")).select(F.explode("days").alias("day"))
    daily = calendar.join(moves, "day", "left").fillna(0, ["n_added", "n_removed"])
    total = F.lit(listed.count()) + F.sum(F.col("n_added") - F.col("n_removed")).over(Window.orderBy("day"))  # one row per day
    return daily.select("day", total.alias("n_titles"), "n_added", "n_removed")


def field_changes(catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per change and listing column that it altered, with the value before and after.

    A delete clears every column.  Before a title's first change a column has the value on which all its
    raw rows agree, NULL if they differ.  The state before a change is looked up within the (title, hour),
    for an hour's first change in the title's earlier active hour.
    """
    state = F.struct(*[F.when(F.col("change_type") == "upsert", F.col(c)).alias(c) for c in CHANGE_LISTING_COLUMNS])
    rows = _with_day(dedup_changes(changes)).select("change_id", "show_id", "updated_at", "change_type", "_day", state.alias("after"))
    within_day = Window.partitionBy("show_id", "_day").orderBy("updated_at", "change_id")
    rows = rows.withColumn("before", F.lag("after").over(within_day))
    days = rows.groupBy("show_id", "_day").agg(F.max_by("after", F.struct("updated_at", "change_id")).alias("last"))
    days = days.withColumn("carried", F.lag("last").over(Window.partitionBy("show_id").orderBy("_day"))).drop("last")
    agreed = [
        F.when((F.min(c) == F.max(c)) & (F.count(c) == F.count("*")), F.min(c)).alias(c) for c in CHANGE_LISTING_COLUMNS
    ]
    touched = catalog.join(rows.select("show_id").distinct(), "show_id", "left_semi")
    listed = touched.groupBy("show_id").agg(*agreed).select("show_id", F.struct(*CHANGE_LISTING_COLUMNS).alias("listed"))
    rows = rows.join(days, ["show_id", "_day"]).join(listed, "show_id", "left")
    rows = rows.withColumn("before", F.coalesce("before", "carried", "listed"))
    fields = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"before.{c}").alias("old_value"), F.col(f"after.{c}").alias("new_value"))
        for c in CHANGE_LISTING_COLUMNS
    ]
    altered = F.filter(F.array(*fields), lambda x: ~x.old_value.eqNullSafe(x.new_value))
    return rows.select("change_id", "show_id", "updated_at", "change_type", F.inline(altered))
