"""All six count reports for every title type in one pass over the catalog.

Instead of six scans and six aggregations, the suite groups once over five
grouping sets, ``(type, key, show_id)`` for each report key.  The first level
removes repeated ids per key while counting the rows behind each, the second
level gives both the distinct-id count and the listing count, so the added-day
set serves ``titles_per_day`` and ``peak_day`` alike.  Both levels aggregate
map-side before they shuffle, and the first shuffles on the id, so a hot key is
spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.cleaning import TITLE_TYPES, of_title_types
from reelhouse.operators.ranking import with_position

_KEYS = ("effective_date", "release_year", "country", "duration", "genre")

# Report names, the key each groups on, and whether it counts distinct ids.
SUITE_REPORTS = (
    ("titles_per_day", "effective_date", True),
    ("titles_per_release_year", "release_year", True),
    ("peak_day", "effective_date", False),
    ("titles_per_country", "country", True),
    ("titles_per_duration", "duration", True),
    ("top_genres", "genre", False),
)

SUITE_COLUMNS = ("report", "type", "key", "n_titles", "position")


def suite_counts(clean: DataFrame, types: tuple[str, ...] = TITLE_TYPES) -> DataFrame:
    """One row per report, type and key with ``n_titles``, from one grouped pass."""
    rows = of_title_types(clean, types).select("type", "show_id", *_KEYS)
    sets = [["type", key, "show_id"] for key in _KEYS]
    per_id = rows.groupingSets(sets, "type", *_KEYS, "show_id").agg(
        F.count("*").alias("_rows"),
        *[F.grouping(key).alias(f"_g_{key}") for key in _KEYS],
    )
    key_set = F.coalesce(*[F.when(F.col(f"_g_{key}") == 0, F.lit(key)) for key in _KEYS])
    per_key = (
        per_id.withColumn("_set", key_set)
        .groupBy("_set", "type", *_KEYS)
        .agg(
            F.count("show_id").alias("_distinct"),
            F.coalesce(F.sum(F.when(F.col("show_id").isNotNull(), F.col("_rows"))), F.lit(0))
            .cast("long")
            .alias("_listings"),
        )
    )
    report = F.explode(
        F.when(F.col("_set") == "effective_date", F.array(F.lit("titles_per_day"), F.lit("peak_day")))
        .when(F.col("_set") == "release_year", F.array(F.lit("titles_per_release_year")))
        .when(F.col("_set") == "country", F.array(F.lit("titles_per_country")))
        .when(F.col("_set") == "duration", F.array(F.lit("titles_per_duration")))
        .otherwise(F.array(F.lit("top_genres")))
    )
    return per_key.select("*", report.alias("report")).withColumn(
        "n_titles",
        F.when(F.col("report").isin("peak_day", "top_genres"), F.col("_listings")).otherwise(F.col("_distinct")),
    )


def report_suite(clean: DataFrame, types: tuple[str, ...] = TITLE_TYPES, top_k: int = 10) -> DataFrame:
    """``(report, type, key, n_titles, position)`` for the six reports of each type.

    ``key`` is the group value as text (dates ``yyyy-MM-dd``), NULL for a NULL
    group; ``peak_day`` keeps position 1 and ``top_genres`` positions 1 to ``top_k``.
    """
    counted = suite_counts(clean, types)
    by_day = F.col("report") == "titles_per_day"
    order = [
        F.when(by_day, F.lit(0)).otherwise(F.col("n_titles")).desc(),
        F.when(by_day, F.col("effective_date")).desc_nulls_last(),
        *[F.col(key).asc_nulls_last() for key in _KEYS],
    ]
    ranked = with_position(counted, ["report", "type"], order)
    kept = ranked.where(
        ((F.col("report") != "peak_day") | (F.col("position") <= 1))
        & ((F.col("report") != "top_genres") | (F.col("position") <= top_k))
    )
    key_text = (
        F.when(F.col("_set") == "effective_date", F.date_format("effective_date", "yyyy-MM-dd"))
        .when(F.col("_set") == "release_year", F.col("release_year").cast("string"))
        .when(F.col("_set") == "country", F.col("country"))
        .when(F.col("_set") == "duration", F.col("duration"))
        .otherwise(F.col("genre"))
    )
    return kept.select("report", "type", key_text.alias("key"), "n_titles", "position")
