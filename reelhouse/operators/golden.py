"""One trusted listing per title, settled column by column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.columns import COUNTRY_DENYLIST, DURATION_DENYLIST, blank_denied, lenient_int, normalize_type, strict_date, strip_ws
from reelhouse.sources.tables import LISTING_COLUMNS


def settled(value: Column, day: Column) -> Column:
    """Aggregate: the value of the row with the latest ``day``, ties to the smallest value; rows without a day come last.

    It is one minimum over (days back, value), so partial results merge and no
    title's rows are sorted or gathered.
    """
    age = F.coalesce(-F.unix_date(day), F.lit(2**31 - 1))
    return F.min(F.when(value.isNotNull(), F.struct(age.alias("age"), value.alias("value"))))["value"]


def golden_titles(raw: DataFrame) -> DataFrame:
    """One row per ``show_id``: every column cleaned and settled by itself, with the number of different rows delivered."""
    versions = raw.where(F.col("show_id").isNotNull()).select(*LISTING_COLUMNS).distinct()
    cleaned = versions.withColumns(
        {
            "type": normalize_type("type"),
            "country": blank_denied("country", COUNTRY_DENYLIST),
            "duration": blank_denied("duration", DURATION_DENYLIST),
            "release_year": lenient_int("release_year"),
            "date_added": strict_date("date_added"),
        }
    )
    texts = [c for c in LISTING_COLUMNS[1:] if c not in ("release_year", "date_added")]
    cleaned = cleaned.withColumns({c: F.when(strip_ws(c) != "", F.col(c)) for c in texts})
    return cleaned.groupBy("show_id").agg(
        *[settled(F.col(c), F.col("date_added")).alias(c) for c in LISTING_COLUMNS[1:]], F.count("*").alias("n_versions")
    )
