"""The catalog's count reports, one per title type.

Each report filters the clean catalog to the exact title types, groups on one
key and counts titles.  Four reports count distinct non-NULL ``show_id``
(repeats once); ``peak_day`` and ``top_genres`` count every row with a
non-NULL id.  NULL keys are groups of their own.  Ties are broken by the key,
ascending with NULL last, so results are repeatable.

Distinct counts aggregate on ``(type, key, show_id)`` first, which spreads a hot
key over many tasks; only one partial count per key and task reaches the final
aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.cleaning import TITLE_TYPES, of_title_types
from reelhouse.operators.ranking import with_position


def _ranked_order(key: str) -> list[Column]:
    return [F.col("n_titles").desc(), F.col(key).asc_nulls_last()]


def distinct_title_counts(clean: DataFrame, key: str, types: tuple[str, ...] = TITLE_TYPES) -> DataFrame:
    """``(type, key, n_titles)`` with distinct non-NULL ids per type and key."""
    return (
        of_title_types(clean, types)
        .groupBy("type", key)
        .agg(F.count_distinct("show_id").alias("n_titles"))
    )


def listing_counts(clean: DataFrame, key: str, types: tuple[str, ...] = TITLE_TYPES) -> DataFrame:
    """``(type, key, n_titles)`` with every row of a non-NULL id counted."""
    return of_title_types(clean, types).groupBy("type", key).agg(F.count("show_id").alias("n_titles"))


def titles_per_day(clean: DataFrame, types: tuple[str, ...] = TITLE_TYPES) -> DataFrame:
    """Distinct titles per added day, latest day first, NULL day last."""
    counts = distinct_title_counts(clean, "effective_date", types)
    return with_position(counts, ["type"], [F.col("effective_date").desc_nulls_last()])


def titles_per_release_year(clean: DataFrame, types: tuple[str, ...] = TITLE_TYPES) -> DataFrame:
    """Distinct titles per release year, most first, ties to the earlier year."""
    counts = distinct_title_counts(clean, "release_year", types)
    return with_position(counts, ["type"], _ranked_order("release_year"))


def titles_per_country(clean: DataFrame, types: tuple[str, ...] = TITLE_TYPES) -> DataFrame:
    """Distinct titles per whole cleaned country value: 'Peru, Chad' is its own group."""
    counts = distinct_title_counts(clean, "country", types)
    return with_position(counts, ["type"], _ranked_order("country"))


def titles_per_duration(clean: DataFrame, types: tuple[str, ...] = TITLE_TYPES) -> DataFrame:
    """Distinct titles per cleaned duration text; '90 min' and '90min' differ."""
    counts = distinct_title_counts(clean, "duration", types)
    return with_position(counts, ["type"], _ranked_order("duration"))


def peak_day(clean: DataFrame, types: tuple[str, ...] = TITLE_TYPES) -> DataFrame:
    """The added day with the most listings per type; ties to the earliest day, NULL last."""
    counts = listing_counts(clean, "effective_date", types)
    top = with_position(counts, ["type"], _ranked_order("effective_date"), limit=1)
    return top.select("type", "effective_date", "n_titles")


def top_genres(clean: DataFrame, k: int = 10, types: tuple[str, ...] = TITLE_TYPES) -> DataFrame:
    """The ``k`` primary genres with the most listings per type."""
    counts = listing_counts(clean, "genre", types)
    return with_position(counts, ["type"], _ranked_order("genre"), limit=k)


def busiest_days(clean: DataFrame, k: int = 10, types: tuple[str, ...] = TITLE_TYPES) -> DataFrame:
    """The ``k`` dated days with the most distinct titles per type, earliest first on ties."""
    dated = clean.where(F.col("effective_date").isNotNull())
    counts = distinct_title_counts(dated, "effective_date", types)
    return with_position(counts, ["type"], _ranked_order("effective_date"), limit=k)


def distinct_values(clean: DataFrame, column: str) -> DataFrame:
    """Distinct values of ``column``, descending by code point, NULL last.

    ``count`` is always 1: it counts after repeats are removed, as the catalog's
    unique-value check does.  :func:`value_frequencies` gives true counts.
    """
    values = clean.select(column).distinct().withColumn("count", F.lit(1).cast("long"))
    return with_position(values, [], [F.col(column).desc_nulls_last()])


def value_frequencies(clean: DataFrame, column: str, types: tuple[str, ...] = TITLE_TYPES) -> DataFrame:
    """Rows per type and exact value of ``column``, with the share of the type's rows."""
    counts = of_title_types(clean, types).groupBy("type", column).agg(F.count("*").alias("n_rows"))
    totals = counts.groupBy("type").agg(F.sum("n_rows").alias("_type_rows"))
    joined = counts.join(totals, "type")
    return joined.select("type", column, "n_rows", (F.col("n_rows") / F.col("_type_rows")).alias("share"))
