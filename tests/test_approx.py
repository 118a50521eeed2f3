"""Approximate and sampled jobs against their stated error bounds, checked with exact Spark counts."""

import math

from pyspark.sql import functions as F

from reelhouse.functions.columns import duration_amount, duration_unit, list_items
from reelhouse.operators import reports
from reelhouse.plans import catalog


def test_approx_titles_per_country_within_bounds(spark, root):
    exact = {(r.type, r.country): r.n_titles for r in reports.titles_per_country(catalog.clean(spark, root)).collect()}
    approx = {(r.type, r.country): r.n_titles_est for r in catalog.approx_titles_per_country(spark, root).collect()}
    assert set(approx) == set(exact)
    for key, n in exact.items():
        bound = 2 if n < 40 else 0.05 * n
        assert abs(approx[key] - n) <= bound, key


def test_approx_duration_quantiles_are_present_values_of_near_rank(spark, root):
    films = catalog.clean(spark, root).where(
        (F.col("type") == "Movie") & (duration_unit("duration") == "min")
    ).select("genre", duration_amount("duration").alias("m"))
    groups = {}
    for r in films.collect():
        groups.setdefault(r.genre, []).append(r.m)
    for r in catalog.approx_duration_quantiles(spark, root).collect():
        values = sorted(groups[r.genre])
        n = len(values)
        assert r.n_rows == n
        slack = max(1, math.ceil(0.01 * n))
        for q, est in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            target = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(k - target) for k in ranks) <= slack, (r.genre, q)


def test_approx_top_cast_error_and_coverage(spark, root):
    people = catalog.clean(spark, root).select(F.explode(list_items("cast")).alias("p"))
    counts = {r.p: r.n for r in people.groupBy("p").agg(F.count("*").alias("n")).collect()}
    n = sum(counts.values())
    got = {r.person: r.est_count for r in catalog.approx_top_cast(spark, root).collect()}
    assert len(got) <= 100
    for person, est in got.items():
        assert abs(est - counts[person]) <= 0.001 * n
    for person, c in counts.items():
        if c > 0.01 * n:
            assert person in got


def test_sample_size_and_repeatability(spark, root):
    clean = catalog.clean(spark, root)
    sizes = {r.type: r.n for r in clean.groupBy("type").agg(F.count("*").alias("n")).collect()}
    first = catalog.stratified_title_sample(spark, root)
    kept = {r.type: r.n for r in first.groupBy("type").agg(F.count("*").alias("n")).collect()}
    for t, n in sizes.items():
        assert abs(kept.get(t, 0) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1e-9, t
    rows = sorted(map(_sortable, first.collect()))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")  # the same rows, however files are split
    try:
        again = sorted(map(_sortable, catalog.stratified_title_sample(spark, root).collect()))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert rows == again


def _sortable(row):
    return tuple((v is None, str(v)) for v in row)
