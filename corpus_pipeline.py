"""From raw documents to token files: a training corpus in five stages.

Every stage is a function ``(spark, docs, root) -> DataFrame`` that works on all
documents its predecessor kept.  Rows without an id get one.  Between stages the documents are written as
Parquet in the session's shared folder and read again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.decontaminate import without_contaminated
from reelhouse.llm.quality import quality_scores
from reelhouse.llm.row_ids import identified, one_row_per_id, without
from reelhouse.llm.set_join import near_duplicate_classes
from reelhouse.llm.source_mix import WORD, mixed
from reelhouse.llm.token_files import tokenised
from reelhouse.sources.tables import read_table
from reelhouse.storage import written

FEWEST_WORDS = 8


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that are more likely good than bad, learnt from all quality labels."""
    docs = identified(docs)
    scores = quality_scores(docs, read_table(spark, root, "labels"), F.lit(True))
    return without(docs, written(scores.where("predicted = 0").select("doc_id").distinct(), "rejected"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of every group of near copies, the one with the smallest id, and one row of every id."""
    docs = one_row_per_id(identified(docs))
    classes = near_duplicate_classes(docs)
    return without(docs, written(classes.where("doc_id != component_id").select("doc_id").distinct(), "copies"))


def keep_clean_of_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that contain no benchmark item of ``FEWEST_WORDS`` words or more: shorter ones are in clean texts too."""
    items = read_table(spark, root, "benchmark")
    return without_contaminated(docs, items.where(F.regexp_count("text", F.lit(WORD)) >= FEWEST_WORDS))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token files of all documents, and where each document's ids are."""
    return tokenised(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("decontamination", keep_clean_of_benchmarks),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents in the folder ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
