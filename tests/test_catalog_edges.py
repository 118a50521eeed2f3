"""Jobs on small made-up catalogs: a CSV file, an empty type, a type nobody can learn from, a very long cast."""

import datetime as dt

from pyspark.sql import functions as F

from reelhouse.operators import models
from reelhouse.plans import catalog
from reelhouse.sources.tables import LISTING_COLUMNS

# Made-up listings for the tests.
LISTINGS = [
    ("s1", "Movie", "One", "", "Ann", "Peru", "January 1, 2021", "2020", "PG", "90 min", "Dramas, Comedies", "a b c"),
    ("s2", "Movie", "Two", "", "Bea", "Peru", "January 1, 2021", "2019", "PG", "80 min", "Dramas", "b c d"),
    ("s3", "", "Three", "", "Cem", "Chad", "May 2, 2020", "2019", "PG", "80 min", "Dramas", "c d e"),
    ("s4", None, "Four", "", "Dee", "Chad", "May 2, 2020", "2019", "PG", "80 min", "Dramas", "d e f"),
]


def _listings(spark):
    return spark.createDataFrame(LISTINGS, ", ".join(f"`{c}` string" for c in LISTING_COLUMNS))


def test_reports_from_a_csv_file(spark, tmp_path):
    path = str(tmp_path / "listings")
    _listings(spark).coalesce(1).write.csv(path, header=True)
    rows = {(r.report, r.key, r.n_titles) for r in catalog.csv_report_suite(spark, path).collect() if r.type == "Movie"}
    assert {(name, key, n) for name, key, n in rows if name in ("titles_per_country", "top_genres", "peak_day")} == {
        ("titles_per_country", "Peru", 2),
        ("top_genres", "Dramas", 2),
        ("peak_day", str(dt.date(2021, 1, 1)), 2),
    }
    assert {name for name, _, _ in rows} >= {"titles_per_day", "titles_per_release_year", "titles_per_duration"}


def test_export_tells_an_empty_type_from_a_missing_one(spark, tmp_path):
    _listings(spark).write.parquet(str(tmp_path / "catalog_raw.parquet"))
    rows = catalog.catalog_partitioned_export(spark, str(tmp_path)).collect()
    assert {(r.show_id, r.type, r.added_year) for r in rows} == {
        ("s1", "Movie", 2021),
        ("s2", "Movie", 2021),
        ("s3", "", 2020),
        ("s4", None, 2020),
    }


def test_a_type_without_training_rows_has_no_model(spark):
    rows = spark.createDataFrame(
        [("s1", "Movie", "a tale of b", "Dramas"), ("s2", "Movie", "c sings d", "Musicals")],
        "show_id string, type string, description string, label_genre string",
    )
    fitted = models.fit_genre_models(rows, num_features=64)
    assert list(fitted) == ["Movie"]
    series = rows.withColumn("type", F.lit("TV Show"))
    scored = models.predict_genres(fitted, rows.unionByName(series)).collect()
    assert sorted((r.show_id, r.type) for r in scored) == [("s1", "Movie"), ("s2", "Movie")]
    assert models.predict_genres({}, rows).count() == 0
