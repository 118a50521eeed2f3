"""Jobs over partner CSV deliveries held in ``listing_files`` (one text line per row)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse import storage
from reelhouse.operators import cleaning
from reelhouse.plans.catalog import write_clean_partitions
from reelhouse.sources.listing_csv import audit_files, parse_lines_default_dialect, parse_lines_strict
from reelhouse.sources.tables import LISTING_COLUMNS, read_listing_lines


def listing_csv_default_dialect_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Partner files read like ``spark.read.csv(header=True)``: one record per line, lenient field counts."""
    return parse_lines_default_dialect(read_listing_lines(spark, root))


def write_records(publication: storage.Publication, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse partner files as RFC 4180 and write the good records and the quarantine in one pass.

    Both go to one table partitioned by ``status``: its ``status=good`` folder is
    the raw listing table of the deliveries, ``status=bad`` the quarantine, each
    readable as a table of its own.  Returns both, read back.
    """
    good, bad, _ = parse_lines_strict(lines)
    empty = F.lit(None).cast("string")
    tagged = good.select(
        "file_name", "line_no", *LISTING_COLUMNS,
        F.lit(None).cast("int").alias("n_fields"), empty.alias("reason"), empty.alias("text"),
        F.lit("good").alias("status"),
    ).unionByName(
        bad.select(
            "file_name", "line_no", *[empty.alias(c) for c in LISTING_COLUMNS],
            "n_fields", "reason", "text", F.lit("bad").alias("status"),
        )
    )
    table = publication.write("listing_records", tagged, partition_by=("status",))
    records = table.where(F.col("status") == "good").select("file_name", "line_no", *LISTING_COLUMNS)
    quarantine = table.where(F.col("status") == "bad").select("file_name", "line_no", "n_fields", "reason", "text")
    return records, quarantine


def ingest_strict(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Publish the good records of the partner files and the quarantine, and return both."""
    publication = storage.Publication(spark, root)
    tables = write_records(publication, read_listing_lines(spark, root))
    publication.finish()
    return tables


def listing_csv_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Good records of the partner files, one row per record with its file and first line."""
    good, _ = ingest_strict(spark, root)
    return good


def listing_file_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered file: lines, header check, good, malformed and blank records."""
    return audit_files(read_listing_lines(spark, root))


def listing_files_clean(spark: SparkSession, root: str) -> DataFrame:
    """Parse partner files strictly, clean the good records and append them to the clean catalog.

    Rows are written into the clean catalog table under one partition per
    delivered file, so rerunning the same files replaces those partitions and
    adds nothing twice.
    """
    good, _ = ingest_strict(spark, root)
    clean_rows = cleaning.clean_catalog(good, keep=("file_name",)).hint("rebalance", "file_name")
    files = read_listing_lines(spark, root).select("file_name")
    return write_clean_partitions(spark, root, clean_rows, F.col("file_name"), files)
