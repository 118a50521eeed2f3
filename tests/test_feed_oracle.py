"""Change-feed jobs against their expected-result SQL, run by DuckDB over the same Parquet tables."""

import pytest
from compare import assert_same

from reelhouse.plans import feed

CASES = sorted(
    name[:-4].lower() for name in dir(feed) if name.endswith("_SQL") and callable(getattr(feed, name[:-4].lower(), None))
)


@pytest.mark.parametrize("name", CASES)
def test_matches_expected_sql(spark, root, name):
    assert_same(getattr(feed, name)(spark, root), root, getattr(feed, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["catalog_update_merge", "title_edit_bursts", "catalog_scd2_history", "listing_field_changes"])
def test_matches_expected_sql_on_odd_rows(spark, odd_root, name):
    assert_same(getattr(feed, name)(spark, odd_root), odd_root, getattr(feed, name.upper() + "_SQL"))
