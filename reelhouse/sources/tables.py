"""Readers for the catalog's Parquet tables.

Each reader returns a lazy DataFrame over one table in a folder; Catalyst then
prunes columns and pushes filters into the Parquet scan of whichever job uses it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The twelve listing columns, in the order partners deliver them.
LISTING_COLUMNS = (
    "show_id",
    "type",
    "title",
    "director",
    "cast",
    "country",
    "date_added",
    "release_year",
    "rating",
    "duration",
    "listed_in",
    "description",
)

# The eleven listing columns a change carries, everything but the id.
CHANGE_LISTING_COLUMNS = LISTING_COLUMNS[1:]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


LISTING_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in LISTING_COLUMNS])


def read_listings(spark: SparkSession, root: str) -> DataFrame:
    """The raw listing table with every column as text, in delivery order.

    The schema is declared, so no file footer is read to plan the scan.
    """
    return spark.read.schema(LISTING_SCHEMA).parquet(f"{root.rstrip('/')}/catalog_raw.parquet")


def read_changes(spark: SparkSession, root: str) -> DataFrame:
    """The listing change feed."""
    return read_table(spark, root, "catalog_updates")


def read_listing_lines(spark: SparkSession, root: str) -> DataFrame:
    """Partner CSV files, one text line per row."""
    return read_table(spark, root, "listing_files")


def read_rating_guide(spark: SparkSession, root: str) -> DataFrame:
    """The maturity rating guide."""
    return read_table(spark, root, "rating_guide")


def read_country_aliases(spark: SparkSession, root: str) -> DataFrame:
    """The country spelling aliases."""
    return read_table(spark, root, "country_aliases")
