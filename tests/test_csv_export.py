"""Exported CSV files: exact records, one header per file, and the same rows when read again."""

import pytest
from reelhouse.sources import csv_export
from reelhouse.sources.tables import LISTING_SCHEMA


def test_only_values_that_need_quotes_get_them(spark):
    row = ("s1", " a ", 'say "hi"', "", None, "a,b", "x\ny", "\\", "x\ry", "'", "#", None)
    (record,) = csv_export.csv_records(spark.createDataFrame([row], LISTING_SCHEMA)).collect()
    assert record.record == 's1, a ,"say ""hi""","",,"a,b","x\ny",\\,"x\ry",\',#,'
