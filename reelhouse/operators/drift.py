"""How far the values of partner files depart from the catalog's."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.sources.tables import LISTING_COLUMNS


def _value_counts(rows: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """Rows per value of every listing column, all columns counted in one pass."""
    long = rows.select(*by, *LISTING_COLUMNS).unpivot(list(by), list(LISTING_COLUMNS), "column_name", "value")
    return long.groupBy(*by, "column_name", "value").agg(F.count("*").alias("n"))


def delivery_drift(catalog: DataFrame, records: DataFrame) -> DataFrame:
    """Per file and column: shares of NULLs, values new to the catalog, and the distance between the two value distributions.

    The distance is half the sum of all differences between a value's shares.  Values that the file
    lacks differ by their whole share, which is what the file's own values leave of one, so
    the file's counts need only be joined with the catalog's, never the other way round.
    """
    size = catalog.count()
    known = _value_counts(catalog, ()).withColumnRenamed("n", "n_catalog")
    nulls = known.where(F.col("value").isNull()).select("column_name", F.col("n_catalog").alias("n_null"))
    counts = _value_counts(records, ("file_name",))
    sizes = records.groupBy("file_name").agg(F.count("*").alias("n_records"))
    same = (F.col("c.column_name") == F.col("k.column_name")) & F.col("c.value").eqNullSafe(F.col("k.value"))
    joined = counts.alias("c").join(known.alias("k"), same, "left").select("c.*", "n_catalog").join(sizes, "file_name")
    theirs = F.col("n") / F.col("n_records")
    ours = F.coalesce("n_catalog", F.lit(0)) / F.lit(float(size) if size else None).cast("double")
    per_column = joined.groupBy("file_name", "column_name", "n_records").agg(
        (F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)) / F.col("n_records")).alias("null_share"),
        F.count_if(F.col("value").isNotNull() & F.col("n_catalog").isNull()).alias("n_new_values"),
        ((1 + F.sum(F.abs(theirs - ours) - ours)) / 2).alias("distance"),
    )
    null_share = F.coalesce("n_null", F.lit(0)) / F.lit(float(size) if size else None).cast("double")
    return per_column.join(nulls, "column_name", "left").select(
        "file_name", "column_name", "n_records", "null_share", null_share.alias("catalog_null_share"), "n_new_values",
        F.greatest("distance", F.lit(0.0)).alias("distance") if size else F.lit(None).cast("double").alias("distance"),
    )
