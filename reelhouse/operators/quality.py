"""Data-quality jobs over raw listings: profiles, repeats, conflicts and rule checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.columns import duration_unit, lenient_int, strict_date, strip_ws
from reelhouse.functions.text import title_key
from reelhouse.operators.cleaning import TITLE_TYPES
from reelhouse.sources.tables import LISTING_COLUMNS


def column_profile(raw: DataFrame, columns: tuple[str, ...] = LISTING_COLUMNS) -> DataFrame:
    """Nulls, blanks, distinct values and text lengths of every column.

    The table is unpivoted to ``(column_name, value)`` and counted per distinct
    value first (combining map-side, shuffling on the value so every column is
    spread over many tasks); the profile is then a small aggregation of those
    counts, with no second pass for the distinct count.
    """
    long = raw.select(*[F.col(c).cast("string").alias(c) for c in columns]).unpivot(
        [], list(columns), "column_name", "value"
    )
    per_value = long.groupBy("column_name", "value").agg(F.count("*").alias("_n"))
    # A row for every column that counts nothing keeps the profile whole when the table is empty.
    names = raw.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, columns))).alias("column_name"))
    per_value = per_value.unionByName(names.select("column_name", F.lit(None).cast("string").alias("value"), F.lit(0).cast("long").alias("_n")))
    return per_value.groupBy("column_name").agg(
        F.sum("_n").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("n_null"),
        F.coalesce(F.sum(F.when(strip_ws("value") == "", F.col("_n"))), F.lit(0)).cast("long").alias("n_blank"),
        F.count("value").alias("n_distinct"),
        F.min(F.char_length("value")).alias("min_length"),
        F.max(F.char_length("value")).alias("max_length"),
    )


def distinct_rows(raw: DataFrame, columns: tuple[str, ...] = LISTING_COLUMNS) -> DataFrame:
    """Each distinct row (NULL equal to NULL) with ``n_copies``, how often it was delivered."""
    return raw.groupBy(*columns).agg(F.count("*").alias("n_copies"))


def conflicting_show_ids(raw: DataFrame, columns: tuple[str, ...] = LISTING_COLUMNS) -> DataFrame:
    """Ids with two or more distinct rows: rows, distinct versions and distinct added dates."""
    versions = distinct_rows(raw.where(F.col("show_id").isNotNull()), columns)
    per_date = versions.groupBy("show_id", "date_added").agg(
        F.sum("n_copies").alias("_rows"), F.count("*").alias("_versions")
    )
    per_id = per_date.groupBy("show_id").agg(
        F.sum("_rows").alias("n_rows"),
        F.sum("_versions").alias("n_versions"),
        F.count("date_added").alias("n_dates"),
    )
    return per_id.where(F.col("n_versions") >= 2)


def near_duplicate_titles(clean: DataFrame) -> DataFrame:
    """Groups of different ids sharing a normalised title, type and release year."""
    rows = clean.where(
        F.col("show_id").isNotNull() & F.col("title").isNotNull() & F.col("release_year").isNotNull()
    ).select(title_key("title").alias("title_key"), "type", "release_year", "show_id")
    per_id = rows.distinct()
    groups = per_id.groupBy("title_key", "type", "release_year").agg(
        F.count("*").alias("n_ids"), F.min("show_id").alias("min_show_id"), F.max("show_id").alias("max_show_id")
    )
    return groups.where(F.col("n_ids") >= 2)


VALIDATION_FLAGS = ("bad_id", "bad_type", "bad_date", "bad_year", "bad_rating", "bad_duration")


def validation_flags(raw: DataFrame, guide: DataFrame, types: tuple[str, ...] = TITLE_TYPES) -> DataFrame:
    """Every raw row's id with one boolean per rule and ``n_issues``, the number broken.

    The rating check is a left join against the rating guide, a lookup table
    Catalyst broadcasts when its size allows; no flag is ever NULL.
    """
    known = guide.select(F.col("rating").alias("_known_rating"))
    joined = raw.join(known, raw["rating"] == known["_known_rating"], "left")
    flags = {
        "bad_id": F.col("show_id").isNull(),
        "bad_type": ~F.coalesce(F.col("type").isin(*types), F.lit(False)),
        "bad_date": strict_date("date_added").isNull(),
        "bad_year": lenient_int("release_year").isNull(),
        "bad_rating": F.col("_known_rating").isNull(),
        "bad_duration": duration_unit("duration").isNull(),
    }
    flagged = joined.select("show_id", *[expr.alias(name) for name, expr in flags.items()], *LISTING_COLUMNS[1:])
    n_issues = sum((F.col(name).cast("int") for name in VALIDATION_FLAGS), F.lit(0))
    return flagged.withColumn("n_issues", n_issues.cast("int"))
