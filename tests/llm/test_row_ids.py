"""Corpus stages on rows that repeat an id or have none."""

import corpus_pipeline
from reelhouse.llm import decontaminate, source_mix

SCHEMA = "doc_id long, text string"


def test_repeated_ids_are_kept_once(spark):
    rows = [(1, "one two three four five six")] * 4 + [(2, "seven eight nine ten eleven"), (3, "a b"), (3, "c d"), (None, "e f"), (None, "e f")]
    kept = corpus_pipeline.keep_one_of_each(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    texts = sorted(row.text for row in kept)
    assert len(kept) == 4 and len({row.doc_id for row in kept}) == 4
    assert texts[0] in ("a b", "c d") and texts[1:] == ["e f", "one two three four five six", "seven eight nine ten eleven"]


def test_contaminated_rows_without_id_are_dropped(spark):
    leak = "one two three four five six"
    docs = spark.createDataFrame([(None, f"x {leak} y"), (None, "clean text"), (1, leak), (2, "clean")], SCHEMA)
    kept = decontaminate.without_contaminated(docs, spark.createDataFrame([(7, leak)], "item_id long, text string")).collect()
    assert sorted(row.text for row in kept) == ["clean", "clean text"]


def test_columns_may_have_any_name(spark):
    names = ["_id", "_leak", "_source", "_copy", "row", "d", "r", "last", "least", "here", "place", "component_id", "set_id"]
    text = "one two three four five six seven eight nine"
    rows = [(1, text, "a", *names), (2, text, "a", *names), (2, text, None, *names), (3, "other words", "b", *names)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", *names])
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns and sorted(row.doc_id for row in kept.collect()) == [1, 3]
    clean = decontaminate.without_contaminated(docs, spark.createDataFrame([(1, text)], "item_id long, text string"))
    assert [tuple(row) for row in clean.collect()] == rows[3:]
    mix = source_mix.mixed(docs)
    assert mix.columns == docs.columns and {tuple(row) for row in mix.collect()} <= set(rows)


def test_one_common_word_as_item_removes_nothing(spark, tmp_path):
    items = [(1, "words"), (2, "eight words or more are looked for everywhere")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(1, "other words"), (2, f"x {items[1][1]} y")], SCHEMA)
    assert [row.doc_id for row in corpus_pipeline.keep_clean_of_benchmarks(spark, docs, str(tmp_path)).collect()] == [1]
