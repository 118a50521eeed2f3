"""Ranked keyword search over the catalog: an inverted index with BM25 weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.text import terms
from reelhouse.operators.ranking import global_top
from reelhouse.storage import written

SEARCHED = ("title", "director", "cast", "listed_in", "description")


def search_index(clean: DataFrame) -> DataFrame:
    """``(term, show_id, tf, weight)``: every word of every title, with its BM25 weight (k1 = 1.2, b = 0.75), in the order of :func:`by_term`.

    A title's text is every distinct value of its searched columns.  Values are split into words first and then dealt by title once; all
    counts of a title are made where its values meet.  The only other shuffle of all postings puts them in order.
    """
    columns = F.array(*[F.struct(F.lit(i).alias("column_no"), F.col(column).alias("value")) for i, column in enumerate(SEARCHED)])
    values = clean.where(F.col("show_id").isNotNull()).select("show_id", F.inline(columns)).where(F.col("value").isNotNull())
    # Of values with the same words, a hash tells which are equal.
    values = values.select("show_id", "column_no", F.xxhash64("value").alias("value_hash"), F.array_join(terms("value"), " ").alias("words"))
    values = values.where("words != ''").repartition("show_id").distinct()
    words = values.select("show_id", F.explode(F.split("words", " ")).alias("term"))
    postings = words.groupBy("show_id", "term").agg(F.count("*").alias("tf"))
    postings = postings.withColumn("len", F.sum("tf").over(Window.partitionBy("show_id")))
    # Postings of one word are much alike: side by side they take little room in files and shuffles.
    postings = written(postings.sortWithinPartitions("term", "show_id"), "postings")
    totals = postings.groupBy("show_id").agg(F.first("len").alias("len")).agg(F.count("*"), F.avg("len")).first()
    n, avg_len = F.lit(totals[0]).cast("double"), F.lit(totals[1]).cast("double")
    # Written first, so that the join knows its size: a small vocabulary is broadcast, a large one is shuffled.
    spread = written(postings.groupBy("term").agg(F.count("*").alias("df")), "words")
    rarity = F.log(1 + (n - F.col("df") + 0.5) / (F.col("df") + 0.5))
    weight = rarity * 2.2 * F.col("tf") / (F.col("tf") + 1.2 * (0.25 + 0.75 * F.col("len") / avg_len))
    return by_term(postings.join(spread, "term")).select("term", "show_id", "tf", weight.alias("weight"))


def by_term(index: DataFrame) -> DataFrame:
    """The index in the order it is stored in: sorted by word over all files, so a reader skips all blocks without its words."""
    return index.repartitionByRange("term", "show_id").sortWithinPartitions("term", "show_id")


def search(index: DataFrame, query: str, k: int = 10) -> DataFrame:
    """The ``k`` titles with the highest sum of weights over the words of ``query``: ``(show_id, score, position)``."""
    asked = index.sparkSession.range(1).select(F.array_distinct(terms(F.lit(query))).alias("words")).first().words
    scores = index.where(F.col("term").isin(asked)).groupBy("show_id").agg(F.sum("weight").alias("score"))
    return global_top(scores, [F.col("score").desc(), F.col("show_id").asc()], k)
