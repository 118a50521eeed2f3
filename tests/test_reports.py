"""Report semantics on hand-made rows: counting rules, NULL groups, order and ties."""

import datetime as dt

from pyspark.sql import functions as F

from reelhouse.operators import reports, suite
from reelhouse.plans import catalog

D1, D2, D3 = dt.date(2021, 1, 1), dt.date(2021, 1, 2), dt.date(2021, 1, 3)

# Made-up listings for the test: a repeated id, a NULL id, a NULL date and a stray type spelling.
SAMPLE = [
    ("s1", "Movie", D1),
    ("s1", "Movie", D1),
    ("s2", "Movie", D2),
    ("s3", "Movie", D2),
    (None, "Movie", D3),
    ("s4", "Movie", None),
    ("s5", "movie", D2),
]


def _sample(spark):
    df = spark.createDataFrame(SAMPLE, "show_id string, type string, effective_date date")
    return df.withColumns(
        {
            "release_year": F.lit(2000),
            "country": F.lit("Peru"),
            "duration": F.lit("90 min"),
            "genre": F.lit("Dramas"),
        }
    )


def test_titles_per_day_order_and_counts(spark):
    rows = reports.titles_per_day(_sample(spark)).orderBy("type", "position").collect()
    assert [(r.effective_date, r.n_titles, r.position) for r in rows] == [
        (D3, 0, 1),
        (D2, 2, 2),
        (D1, 1, 3),
        (None, 1, 4),
    ]
    assert {r.type for r in rows} == {"Movie"}


def test_peak_day_counts_repeats_and_breaks_ties_by_date(spark):
    rows = reports.peak_day(_sample(spark)).collect()
    assert [(r.type, r.effective_date, r.n_titles) for r in rows] == [("Movie", D1, 2)]


def test_suite_equals_single_reports(spark, root):
    clean = catalog.clean(spark, root)
    whole = suite.report_suite(clean)
    singles = {
        "titles_per_day": (reports.titles_per_day(clean), "effective_date"),
        "titles_per_release_year": (reports.titles_per_release_year(clean), "release_year"),
        "peak_day": (reports.peak_day(clean).withColumn("position", F.lit(1)), "effective_date"),
        "titles_per_country": (reports.titles_per_country(clean), "country"),
        "titles_per_duration": (reports.titles_per_duration(clean), "duration"),
        "top_genres": (reports.top_genres(clean), "genre"),
    }
    for name, (df, key) in singles.items():
        want = sorted(
            ((r.type, r.position), (None if r[key] is None else str(r[key]), r.n_titles)) for r in df.collect()
        )
        got = sorted(
            ((r.type, r.position), (r.key, r.n_titles)) for r in whole.where(F.col("report") == name).collect()
        )
        assert got == want, name


def test_suite_scans_the_listing_table_once(spark, root):
    counts = suite.suite_counts(catalog.clean(spark, root))
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
    assert "Expand" in plan


def test_doubling_input_keeps_distinct_counts_and_doubles_listing_counts(spark, root):
    clean = catalog.clean(spark, root)
    once = {(r.report, r.type, r.key): r.n_titles for r in suite.report_suite(clean).collect()}
    twice = {(r.report, r.type, r.key): r.n_titles for r in suite.report_suite(clean.unionAll(clean)).collect()}
    for (report, type_, key), n in once.items():
        if report in ("titles_per_day", "titles_per_release_year", "titles_per_country", "titles_per_duration"):
            assert twice[(report, type_, key)] == n
        elif report == "top_genres":
            assert twice[(report, type_, key)] == 2 * n


def test_unknown_type_gives_no_rows(spark):
    assert reports.titles_per_day(_sample(spark), types=("Series",)).count() == 0
    assert reports.peak_day(_sample(spark), types=("Series",)).count() == 0


def test_distinct_values_counts_after_removing_repeats(spark):
    df = spark.createDataFrame([("R",), ("R",), ("PG",), (None,)], "rating string")
    rows = reports.distinct_values(df, "rating").orderBy("position").collect()
    assert [(r.rating, r["count"], r.position) for r in rows] == [("R", 1, 1), ("PG", 1, 2), (None, 1, 3)]


def test_results_do_not_depend_on_partitioning(spark, root):
    clean = catalog.clean(spark, root)
    a = sorted((r.report, r.type, r.position, r.key, r.n_titles) for r in suite.report_suite(clean).collect())
    b = sorted(
        (r.report, r.type, r.position, r.key, r.n_titles) for r in suite.report_suite(clean.repartition(3)).collect()
    )
    assert a == b
