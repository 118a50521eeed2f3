"""Version history of titles from the change feed, in one batch and in two."""

from pyspark.sql import functions as F

from reelhouse.operators import changes
from reelhouse.sources.tables import read_changes


def _rows(df):
    cols = ["show_id", "change_id", "change_type", "title", "valid_from", "valid_to", "is_current"]
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_later_batches_close_open_versions(spark, root):
    feed = read_changes(spark, root)
    first = feed.where(F.col("received_at") < F.lit("2021-11-20").cast("timestamp"))
    later = feed.where(F.col("received_at") >= F.lit("2021-11-20").cast("timestamp"))
    history = changes.scd2_history(first)
    assert _rows(changes.extend_history(history, later)) == _rows(changes.scd2_history(feed))


def test_each_title_has_one_current_version(spark, root):
    history = changes.scd2_history(read_changes(spark, root))
    per_title = history.groupBy("show_id").agg(F.count_if("is_current").alias("n")).where("n <> 1")
    assert per_title.count() == 0


def test_bursts_cover_every_change_once(spark, root):
    feed = read_changes(spark, root)
    bursts = changes.edit_bursts(feed)
    assert bursts.agg(F.sum("n_changes")).first()[0] == changes.dedup_changes(feed).count()
