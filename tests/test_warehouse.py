"""Golden records, search index, star schema, refresh, size history and drift against plain Python and SQL."""

import datetime as dt
import math

import pytest
from compare import assert_same
from pyspark.sql import functions as F

from reelhouse import storage
from reelhouse.operators import changes, drift, golden, search
from reelhouse.plans import catalog, feed
from reelhouse.plans.sql_parts import catalog_clean_sql
from reelhouse.sources.listing_csv import parse_lines_strict
from reelhouse.sources.tables import LISTING_COLUMNS, LISTING_SCHEMA, read_listing_lines


def listings(spark, *rows):
    return spark.createDataFrame([tuple(row.get(c) for c in LISTING_COLUMNS) for row in rows], LISTING_SCHEMA)


def test_each_column_is_settled_by_itself(spark):
    old = dict(show_id="s1", type="movie ", title="Old", rating="PG", date_added="May 1, 2019", release_year="2019.0")
    new = dict(show_id="s1", type="Movie", title=" ", rating="R", date_added="May 2, 2019", duration="90 min")
    undated = dict(show_id="s1", title="A", country="Peru", date_added="soon")
    also_undated = dict(undated, country="Chad")
    rows = golden.golden_titles(listings(spark, old, new, new, undated, also_undated, dict(title="no id"))).collect()
    (row,) = rows
    assert (row.type, row.title, row.rating, row.country, row.director) == ("Movie", "Old", "R", "Chad", None)
    assert (row.date_added, row.release_year, row.duration, row.n_versions) == (dt.date(2019, 5, 2), 2019, "90 min", 4)


def test_search_index_deals_postings_once(spark):
    # Made-up titles: two values of one title with the same words both count, and repeated rows change nothing.
    rows = [("s1", "Big Storm", None), ("s1", "big storm", None), ("s1", "Big Storm", None), ("s2", "storm", "Ann"), ("s3", "?", None), (None, "storm", None)]
    rows = spark.createDataFrame(rows, "show_id string, title string, director string")
    index = search.search_index(rows.select("*", *[F.lit(None).cast("string").alias(c) for c in search.SEARCHED[2:]]))
    assert [(r.term, r.show_id, r.tf) for r in index.collect()] == [("ann", "s2", 1), ("big", "s1", 2), ("storm", "s1", 2), ("storm", "s2", 1)]
    plan = index._jdf.queryExecution().sparkPlan().toString() + index._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning" in plan and "hashpartitioning" not in plan


def test_one_word_is_read_without_the_rest(spark):
    rows = spark.range(40000).select(F.concat(F.lit("w"), F.lpad(F.col("id").cast("string"), 6, "0")).alias("term"), F.lit("s1").alias("show_id"), F.lit(1.0).alias("weight"))
    table = storage.publish(spark, "made-up-index", "search_index", search.by_term(rows.repartition(7)).hint("rebalance"))
    files = table.groupBy(F.input_file_name().alias("file")).agg(F.min("term").alias("low"), F.max("term").alias("high")).orderBy("low").collect()
    assert all(a.high < b.low for a, b in zip(files, files[1:]))
    plan = search.search(table, "w000007")._jdf.queryExecution().toString()
    assert "PushedFilters" in plan and "w000007" in plan.split("PushedFilters")[1]


def nightly_sql(spark, folder):
    """The refresh in SQL; the good records of the partner files are given as a table."""
    good, _, _ = parse_lines_strict(read_listing_lines(spark, folder))
    path = storage.scratch_path(spark, "good")
    good.select(*LISTING_COLUMNS).write.parquet(path)
    merge = feed.CATALOG_UPDATE_MERGE_SQL.replace("FROM catalog_raw", "FROM everything")
    files = path.removeprefix("file:")
    everything = f"SELECT * FROM catalog_raw UNION ALL SELECT * FROM read_parquet('{files}/*.parquet')"
    return f"WITH everything AS ({everything}), merged AS ({merge}), clean AS ({catalog_clean_sql('merged')}) SELECT * FROM clean"


def test_unfinished_runs_stay_unseen(spark):
    storage.publish(spark, "made-up-catalog", "numbers", spark.range(3))
    storage.Publication(spark, "made-up-catalog").write("numbers", spark.range(5))
    assert storage.published_or_none(spark, "made-up-catalog", "numbers").count() == 3
    assert storage.published_or_none(spark, "made-up-catalog", "letters") is None


def test_catalog_size_follows_the_feed(spark):
    at = lambda day, hour=0: dt.datetime(2021, 10, day, hour, tzinfo=dt.timezone.utc)
    raw = listings(spark, dict(show_id="a"), dict(show_id="a"), dict(show_id="b"), dict(title="no id"))
    rows = [(1, "a", "delete", at(1)), (2, "a", "upsert", at(1, 5)), (3, "b", "delete", at(4)), (4, "c", "upsert", at(1)), (5, "c", "delete", at(3)), (5, "c", "delete", at(3)), (6, "b", "upsert", at(5))]
    edits = spark.createDataFrame([(*row, row[3], *[None] * 11) for row in rows], "change_id long, show_id string, change_type string, updated_at timestamp, received_at timestamp, " + ", ".join(f"`{c}` string" for c in LISTING_COLUMNS[1:]))
    found = [(r.day.day, r.n_titles, r.n_added, r.n_removed) for r in changes.catalog_size_history(raw, edits).orderBy("day").collect()]
    assert found == [(1, 3, 1, 0), (2, 3, 0, 0), (3, 2, 0, 1), (4, 1, 0, 1), (5, 2, 1, 0)]
    assert changes.catalog_size_history(raw, edits.limit(0)).count() == 0
