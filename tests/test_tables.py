"""Jobs that publish tables: reruns replace output, appends are idempotent, sources stay apart."""

import os

from pyspark.sql import functions as F

from reelhouse import storage
from reelhouse.plans import catalog, listing_files


def test_export_rerun_replaces_output(spark, root):
    first = catalog.catalog_partitioned_export(spark, root).count()
    second = catalog.catalog_partitioned_export(spark, root).count()
    assert first == second == catalog.clean(spark, root).count()
    path = storage.table_path(spark, root, "catalog_export")
    folders = sorted(d for d in os.listdir(path) if d.startswith("type="))
    assert "type=Movie" in folders and "type=TV Show" in folders


def test_export_years_match_dates(spark, root):
    df = catalog.catalog_partitioned_export(spark, root)
    assert df.where(F.col("added_year").eqNullSafe(F.year("effective_date")) == F.lit(False)).count() == 0


def test_partner_rows_are_appended_once_and_catalog_rows_survive(spark, root):
    clean_rows = catalog.catalog_clean(spark, root).count()
    first = listing_files.listing_files_clean(spark, root).count()
    again = listing_files.listing_files_clean(spark, root).count()
    assert first == again > 0
    table = catalog.read_clean_table(spark, catalog.clean_table_path(spark, root))
    assert table.where(F.col("source") == catalog.CATALOG_SOURCE).count() == clean_rows
    assert table.where(F.col("source") != catalog.CATALOG_SOURCE).count() == first
    catalog.catalog_clean(spark, root)
    table = catalog.read_clean_table(spark, catalog.clean_table_path(spark, root))
    assert table.where(F.col("source") != catalog.CATALOG_SOURCE).count() == first


def test_quarantines_are_written(spark, root):
    rejected = catalog.rejected_date_rows(spark, root)
    assert rejected.count() + catalog.clean(spark, root).count() == spark.read.parquet(f"{root}/catalog_raw.parquet").count()
    report = catalog.catalog_validation_report(spark, root)
    quarantined = spark.read.parquet(storage.table_path(spark, root, "quarantine_validation"))
    assert quarantined.count() == report.where(F.col("n_issues") > 0).count()
