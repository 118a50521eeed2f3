"""Catalog jobs against their expected-result SQL, run by DuckDB over the same Parquet tables."""

import pytest
from compare import assert_same

from reelhouse.plans import catalog

CASES = sorted(
    name[:-4].lower() for name in dir(catalog) if name.endswith("_SQL") and callable(getattr(catalog, name[:-4].lower(), None))
)


@pytest.mark.parametrize("name", CASES)
def test_matches_expected_sql(spark, root, name):
    job = getattr(catalog, name)
    assert_same(job(spark, root), root, getattr(catalog, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["catalog_report_suite", "titles_per_country_item", "column_profile", "top_directors"])
def test_matches_expected_sql_on_odd_rows(spark, odd_root, name):
    job = getattr(catalog, name)
    assert_same(job(spark, odd_root), odd_root, getattr(catalog, name.upper() + "_SQL"))
