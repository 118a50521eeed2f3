"""Folds and repeatable bounded samples of documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASH_STEPS = 1 << 40  # places of a hashed id


def fold(parts: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``parts``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def sampled(documents: DataFrame, taught: DataFrame, size: int) -> DataFrame:
    """The documents with the labels of ``taught``, for about ``size`` labels per value of ``label`` at most.

    ``taught`` has ``doc_id`` and ``label``; repeated rows count once.  A label
    with more documents than ``size`` keeps those whose hashed id lies in the
    first ``size / documents`` of all hashes, so the number kept is ``size`` give
    or take a few times its square root, reruns agree, and no label is sorted.
    Ids and labels of the sample are few by construction and are broadcast, so
    no text moves that is not in the sample.
    """
    taught = taught.where(F.col("label").isNotNull()).distinct()
    sizes = taught.groupBy("label").agg(F.count("*").alias("_documents"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(HASH_STEPS)) / F.lit(HASH_STEPS)
    chosen = taught.join(sizes, "label").where(place * F.col("_documents") < size).drop("_documents")
    return documents.join(F.broadcast(chosen), "doc_id")
