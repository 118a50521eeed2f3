"""Streaming jobs over a feed split into many files, stopped and resumed, against batch results."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelhouse.operators import changes, cleaning, suite
from reelhouse.sources.tables import read_changes, read_listings
from reelhouse.streaming import feed as streams


def _split_feed(root, folder, n_files):
    table = pq.read_table(os.path.join(root, "catalog_updates.parquet"))
    step = -(-table.num_rows // n_files)
    names = []
    for i in range(n_files):
        name = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), name)
        names.append(name)
    return names


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _rows(df, columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=lambda t: tuple((v is None, v) for v in t))


def test_merge_is_independent_of_batches_and_restarts(spark, root, work):
    schema = read_changes(spark, root).schema
    table = pq.read_table(os.path.join(root, "catalog_updates.parquet"))
    step = -(-table.num_rows // 5)
    incoming = os.path.join(work, "incoming")
    log, ck = os.path.join(work, "log"), os.path.join(work, "ck")
    for group in ((0, 1), (2, 3, 4)):
        for i in group:
            os.makedirs(os.path.join(incoming, f"d{i}"))
            pq.write_table(table.slice(i * step, step), os.path.join(incoming, f"d{i}", "part.parquet"))
        stream = streams.feed_stream(spark, os.path.join(incoming, "*"), schema, max_files_per_trigger=1)
        streams.merge_feed(stream, log, ck)
    assert len([d for d in os.listdir(log) if d.startswith("batch_id=")]) == 5
    current = streams.current_catalog(read_listings(spark, root), streams.read_change_log(spark, log, schema))
    batch = changes.apply_changes(read_listings(spark, root), read_changes(spark, root))
    columns = batch.columns
    assert _rows(current, columns) == _rows(batch, columns)


def test_replaying_a_batch_changes_nothing(spark, root, work):
    schema = read_changes(spark, root).schema
    feed = read_changes(spark, root)
    log = os.path.join(work, "log")
    winners = streams.batch_winners(feed)
    winners.write.mode("overwrite").parquet(f"{log}/batch_id=0")
    winners.write.mode("overwrite").parquet(f"{log}/batch_id=0")
    winners.write.mode("overwrite").parquet(f"{log}/batch_id=1")
    current = streams.current_catalog(read_listings(spark, root), streams.read_change_log(spark, log, schema))
    batch = changes.apply_changes(read_listings(spark, root), feed)
    assert _rows(current, batch.columns) == _rows(batch, batch.columns)


def test_hourly_counts_survive_restart(spark, root, work):
    schema = read_changes(spark, root).schema
    table = pq.read_table(os.path.join(root, "catalog_updates.parquet"))
    step = -(-table.num_rows // 4)
    incoming = os.path.join(work, "incoming")
    hours, ck = os.path.join(work, "hours"), os.path.join(work, "ck")
    for group in ((0, 1), (2, 3)):
        for i in group:
            os.makedirs(os.path.join(incoming, f"d{i}"))
            pq.write_table(table.slice(i * step, step), os.path.join(incoming, f"d{i}", "part.parquet"))
        stream = streams.feed_stream(spark, os.path.join(incoming, "*"), schema, "*.parquet", 1)
        streams.run_hourly_change_counts(stream, hours, ck)
    got = spark.read.parquet(hours)
    want = (
        read_changes(spark, root)
        .groupBy(F.date_trunc("hour", "updated_at").alias("window_start"), "change_type")
        .agg(F.count_distinct("change_id").alias("n_changes"))
    )
    cols = ["window_start", "change_type", "n_changes"]
    assert _rows(got, cols) == _rows(want, cols)


def test_live_reports_match_batch_reports(spark, root, work):
    schema = read_changes(spark, root).schema
    incoming = os.path.join(work, "incoming")
    os.makedirs(incoming)
    _split_feed(root, incoming, 3)
    raw = read_listings(spark, root)
    reports_table = os.path.join(work, "reports")
    streams.live_reports(
        streams.feed_stream(spark, incoming, schema, max_files_per_trigger=1),
        raw,
        schema,
        os.path.join(work, "log"),
        reports_table,
        os.path.join(work, "ck"),
    )
    merged = changes.apply_changes(raw, read_changes(spark, root)).drop("updated_at")
    want = suite.report_suite(cleaning.clean_catalog(merged))
    cols = ["report", "type", "key", "n_titles", "position"]
    assert _rows(spark.read.parquet(reports_table), cols) == _rows(want, cols)


def test_watermarked_counts_never_exceed_exact_counts(spark, root, work):
    schema = read_changes(spark, root).schema
    incoming = os.path.join(work, "incoming")
    os.makedirs(incoming)
    _split_feed(root, incoming, 4)
    table = os.path.join(work, "hours")
    streams.run_watermarked_hourly_counts(
        streams.feed_stream(spark, incoming, schema, max_files_per_trigger=1), table, os.path.join(work, "ck")
    )
    got = {(r.window_start, r.change_type): r.n_changes for r in spark.read.parquet(table).collect()}
    d = changes.dedup_changes(read_changes(spark, root))
    exact = {
        (r.w, r.change_type): r.n
        for r in d.groupBy(F.date_trunc("hour", "updated_at").alias("w"), "change_type")
        .agg(F.count("*").alias("n"))
        .collect()
    }
    assert got, "some hours must close"
    for key, n in got.items():
        assert n <= exact[key]


def test_watermark_drops_changes_later_than_the_allowance(spark, root, work):
    import datetime as dt

    schema = read_changes(spark, root).schema
    incoming = os.path.join(work, "incoming")
    os.makedirs(incoming)
    base = dt.datetime(2021, 11, 1, 12, 0, 0)

    # Made-up changes for the test: one batch reaching 12:00, then one change 5 hours
    # behind (beyond the 2-hour allowance) and one 30 minutes behind (within it).
    def write(name, rows):
        df = spark.createDataFrame(
            [(cid, "s9", "upsert", ts, ts) + (None,) * 11 for cid, ts in rows],
            schema,
        )
        df.coalesce(1).write.parquet(os.path.join(incoming, name))

    write("a", [(1, base - dt.timedelta(hours=6)), (2, base)])
    table, ck = os.path.join(work, "hours"), os.path.join(work, "ck")
    watched = os.path.join(incoming, "*")
    streams.run_watermarked_hourly_counts(streams.feed_stream(spark, watched, schema, "*.parquet", 1), table, ck)
    write("b", [(3, base - dt.timedelta(hours=5)), (4, base - dt.timedelta(minutes=30)), (5, base + dt.timedelta(hours=4))])
    streams.run_watermarked_hourly_counts(streams.feed_stream(spark, watched, schema, "*.parquet", 1), table, ck)
    got = {r.window_start: r.n_changes for r in streams.read_or_empty(spark, table, streams.HOURLY_SCHEMA).collect()}
    assert got.get(base - dt.timedelta(hours=6)) == 1
    assert base - dt.timedelta(hours=5) not in got
    assert got.get(base - dt.timedelta(hours=1)) == 1
