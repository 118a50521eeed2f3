"""Turn raw listings into the typed clean catalog.

The clean catalog keeps the raw columns in their order, less ``date_added``,
with ``release_year`` as INT, country and duration trimmed and denylisted,
followed by the parsed date parts and the primary genre.  Rows whose added
date does not have exactly three space-separated tokens are dropped (and can
be set aside with :func:`rejected_date_rows`).  Every step is a projection or
filter: no shuffle, one code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.columns import (
    COUNTRY_DENYLIST,
    DURATION_DENYLIST,
    blank_denied,
    effective_date,
    lenient_int,
    month_number,
    primary_genre,
    strict_date,
    three_token_date,
)
from reelhouse.sources.tables import LISTING_COLUMNS

# Columns of the clean catalog, in order.
CLEAN_COLUMNS = (
    "show_id",
    "type",
    "title",
    "director",
    "cast",
    "country",
    "release_year",
    "rating",
    "duration",
    "listed_in",
    "description",
    "new_date",
    "month",
    "day",
    "year",
    "effective_date",
    "genre",
)

# The two title types the catalog's reports cover; matched exactly.
TITLE_TYPES = ("Movie", "TV Show")

_DATE_PARTS = ("new_date", "month", "day", "year", "effective_date")


def with_date_parts(df: DataFrame, column: str = "date_added") -> DataFrame:
    """Add ``new_date``, ``month``, ``day``, ``year`` and ``effective_date`` without dropping rows.

    Built in stages (guard, tokens, parts, date) so each step is computed once
    per row and the plan stays small; the columns equal :func:`added_date_parts`.
    """
    guarded = df.withColumn("new_date", three_token_date(column))
    tokens = F.split("new_date", " ", -1)
    parts = guarded.withColumns(
        {
            "month": month_number(F.get(tokens, 0)),
            "day": lenient_int(F.replace(F.get(tokens, 1), F.lit(","), F.lit(""))),
            "year": F.get(tokens, 2),
        }
    )
    return parts.withColumn("effective_date", effective_date("year", "month", "day"))


def clean_values(
    df: DataFrame,
    country_denylist: tuple[str, ...] = COUNTRY_DENYLIST,
    duration_denylist: tuple[str, ...] = DURATION_DENYLIST,
) -> DataFrame:
    """Clean release year, country, duration and add the primary genre, in place."""
    return df.withColumns(
        {
            "release_year": lenient_int("release_year"),
            "country": blank_denied("country", country_denylist),
            "duration": blank_denied("duration", duration_denylist),
            "genre": primary_genre("listed_in"),
        }
    )


def clean_catalog(
    raw: DataFrame,
    country_denylist: tuple[str, ...] = COUNTRY_DENYLIST,
    duration_denylist: tuple[str, ...] = DURATION_DENYLIST,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """The clean catalog: rows whose added date has three tokens, typed and cleaned.

    ``keep`` names extra input columns (such as the source file) to carry along
    after the catalog's own columns.
    """
    parsed = with_date_parts(raw).where(F.col("new_date").isNotNull())
    cleaned = clean_values(parsed, country_denylist, duration_denylist)
    return cleaned.select(*CLEAN_COLUMNS, *keep)


def strict_catalog(
    raw: DataFrame,
    country_denylist: tuple[str, ...] = COUNTRY_DENYLIST,
    duration_denylist: tuple[str, ...] = DURATION_DENYLIST,
) -> DataFrame:
    """Every raw row, cleaned like the clean catalog but dated by the strict parser.

    No row is dropped for its date; an unreadable date is a NULL ``effective_date``.
    """
    cleaned = clean_values(raw, country_denylist, duration_denylist)
    return cleaned.withColumn("effective_date", strict_date("date_added"))


def parse_date_added(raw: DataFrame) -> DataFrame:
    """Each row's id and added date with the checked date parts, no row dropped."""
    return with_date_parts(raw.select("show_id", "date_added")).select(
        "show_id", "date_added", *_DATE_PARTS
    )


def rejected_date_rows(raw: DataFrame) -> DataFrame:
    """The raw rows the clean catalog drops, with ``reason`` 'missing' (NULL) or 'shape'."""
    return raw.where(three_token_date("date_added").isNull()).select(
        *LISTING_COLUMNS,
        F.when(F.col("date_added").isNull(), F.lit("missing")).otherwise(F.lit("shape")).alias("reason"),
    )


def clean_release_year(raw: DataFrame) -> DataFrame:
    """Each row's id and release-year text with its lenient INT value."""
    return raw.select("show_id", "release_year", lenient_int("release_year").alias("release_year_int"))


def clean_country(raw: DataFrame, denylist: tuple[str, ...] = COUNTRY_DENYLIST) -> DataFrame:
    """Each row's id and country with the trimmed, denylisted country."""
    return raw.select("show_id", "country", blank_denied("country", denylist).alias("country_clean"))


def clean_duration(raw: DataFrame, denylist: tuple[str, ...] = DURATION_DENYLIST) -> DataFrame:
    """Each row's id and duration with the trimmed, denylisted duration."""
    return raw.select("show_id", "duration", blank_denied("duration", denylist).alias("duration_clean"))


def primary_genres(raw: DataFrame) -> DataFrame:
    """Each row's id and genre list with its primary genre."""
    return raw.select("show_id", "listed_in", primary_genre("listed_in").alias("genre"))


def strict_added_dates(raw: DataFrame) -> DataFrame:
    """Each row's id and added-date text with the strictly parsed date."""
    return raw.select("show_id", "date_added", strict_date("date_added").alias("date_strict"))


def of_title_types(df: DataFrame, types: tuple[str, ...] = TITLE_TYPES) -> DataFrame:
    """Rows whose type is exactly one of ``types``; other spellings and NULL match nothing."""
    return df.where(F.col("type").isin(*types))
