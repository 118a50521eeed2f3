"""Bounded samples of labelled documents."""

from pyspark.sql import functions as F

from reelhouse.llm.samples import sampled


def test_large_labels_are_sampled_and_small_ones_kept_whole(spark):
    documents = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"))
    label = F.when(F.col("doc_id") < 20, 1).when(F.col("doc_id") < 3990, 0)
    taught = documents.select("doc_id", label.alias("label"))
    rows = sampled(documents, taught.unionByName(taught), 400).collect()
    counts = {value: sum(row.label == value for row in rows) for value in (0, 1)}
    assert counts[1] == 20
    assert 300 < counts[0] < 500
    assert len(rows) == counts[0] + counts[1] == len({row.doc_id for row in rows})
    assert {row.doc_id for row in rows} == {row.doc_id for row in sampled(documents, taught, 400).collect()}
