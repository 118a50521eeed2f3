"""One id for every document and one document for every id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.storage import written

SIGN = -(1 << 63)


def identified(documents: DataFrame) -> DataFrame:
    """The documents with a ``doc_id`` in every row.

    A row without one gets a negative id made from its content, so reruns agree
    and equal rows share it.
    """
    made = F.xxhash64(*documents.columns).bitwiseOR(F.lit(SIGN))
    return documents.withColumn("doc_id", F.coalesce(F.col("doc_id").cast("long"), made))


def without(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` is not in ``ids``, whatever their columns are called."""
    d, i = documents.alias("d"), ids.select("doc_id").alias("i")
    return d.join(i, F.col("d.doc_id") == F.col("i.doc_id"), "left_anti")


def one_row_per_id(documents: DataFrame) -> DataFrame:
    """One row of every ``doc_id``; of different rows with one id, always the same.

    Only rows whose id repeats are moved.
    """
    repeated = documents.groupBy("doc_id").agg(F.count("*").alias("rows")).where("rows > 1").select("doc_id")
    repeated = written(repeated, "repeated-ids")
    if repeated.isEmpty():
        return documents
    row = F.min_by(F.struct(*documents.columns), F.xxhash64(*documents.columns)).alias("row")
    several = documents.alias("d").join(repeated.alias("r"), F.col("d.doc_id") == F.col("r.doc_id"), "left_semi")
    chosen = several.groupBy("doc_id").agg(row).select("row.*")
    return without(documents, repeated).unionByName(written(chosen, "repeated-documents"))
