"""Listings written as CSV files in the form partners deliver theirs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.sources.listing_csv import LISTING_HEADER
from reelhouse.sources.tables import LISTING_COLUMNS

# Text that one file holds, in characters.
FILE_CHARACTERS = 256 << 20


def _field(name: str) -> Column:
    """A value as it stands in a record: quoted if it is empty or holds a comma, quote or line break; NULL is nothing at all."""
    value = F.col(name)
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when((value == "") | value.rlike('[,"\r\n]'), quoted).otherwise(value), F.lit(""))


def csv_records(listings: DataFrame) -> DataFrame:
    """``(show_id, record)``: each listing's CSV text, without the line break after it."""
    return listings.select("show_id", F.concat_ws(",", *[_field(c) for c in LISTING_COLUMNS]).alias("record"))


def write_csv_files(records: DataFrame, path: str) -> None:
    """Write ``records`` below ``path``, one file per folder ``part=N``, each beginning with the header.

    Without records there is one file with only the header.
    """
    size = records.agg(F.sum(F.length("record") + 1)).first()[0] or 0
    parts = size // FILE_CHARACTERS + 1
    headers = records.sparkSession.range(parts).select(F.col("id").alias("part"), F.lit(0).alias("place"), F.lit(LISTING_HEADER).alias("value"))
    part = F.pmod(F.xxhash64("record"), F.lit(parts))
    lines = headers.unionByName(records.select(part.alias("part"), F.lit(1).alias("place"), F.col("record").alias("value")))
    in_files = lines.repartition("part").sortWithinPartitions("part", "place").drop("place")
    in_files.write.option("maxRecordsPerFile", 0).partitionBy("part").text(path)
