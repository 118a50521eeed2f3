"""Mix the documents of many sources to target weights by weighted fair queueing.

Each source queues its documents in a shuffled order that depends only on their
ids.  A document's virtual finish time is the number of words its source has
sent by then, divided by the source's target; queues that are used up start
again from the front.  All documents are sorted by finish time and cut where
the total budget of words is reached, so every source stops near its target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.llm.running_total import with_running_total
from reelhouse.sources.tables import read_table
from reelhouse.storage import written

WORD = r"[^\x20\x09-\x0D]+"


def shuffle_key(seed: int) -> Column:
    """Place of a document in its source's queue."""
    return F.xxhash64("doc_id", F.lit(seed))


def source_targets(sizes: DataFrame, weights: Sequence[int], percent: int, repeats: int) -> DataFrame:
    """``(source, source_size, target)`` for sources of the given sizes.

    Sources take the weights in turn, in code-point order with NULL last, and
    share ``percent`` percent of all words by weight.  A target stops at
    ``repeats`` times its source's size and the excess goes to the others by
    weight.  In order of the share at which they stop, the sources that stop are
    the first ones, which one running total finds; there is one row per source.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    rows = sizes.withColumn("_weight", weight).withColumn("_cap", repeats * F.col("source_size"))
    everything = Window.partitionBy()
    by_share = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").isNull(), "source")
    earlier = by_share.rowsBetween(Window.unboundedPreceding, -1)
    budget = F.sum("source_size").over(everything) * percent / 100 - F.coalesce(F.sum("_cap").over(earlier), F.lit(0))
    weight_left = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(earlier), F.lit(0))
    rows = rows.withColumn("_share", budget / weight_left).withColumn("_stops", F.col("_share") * F.col("_weight") >= F.col("_cap"))
    rows = rows.withColumn("_turn", F.row_number().over(by_share))
    level = F.min(F.when(~F.col("_stops"), F.struct("_turn", "_share"))).over(everything)["_share"]
    target = F.when(F.col("_stops"), F.col("_cap")).otherwise(level * F.col("_weight"))
    return rows.select("source", "source_size", target.cast("double").alias("target"))


def mixing_plan(
    documents: DataFrame, weights: Sequence[int] = (3, 1, 2), percent: int = 150, repeats: int = 2, seed: int = 20
) -> DataFrame:
    """How often the mix takes each document.

    Returns ``(doc_id, source, size, source_size, target, copies, taken)``:
    words of the document and its source, the source's target, how often the
    document is taken (at most ``repeats``) and the words that makes.  Documents
    are taken whole.  NULL and empty texts have size 0; NULL is a source like any other;
    repeated rows are taken equally often.  The same input gives the same mix,
    however it is partitioned.
    """
    sized = documents.select(
        F.col("doc_id").cast("long"),
        "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        shuffle_key(seed).alias("place"),
    )
    queued = with_running_total(sized, "size", ["place", "doc_id"], "sent", group="source")
    queued = written(queued, "queues")
    sizes = queued.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = written(source_targets(sizes, weights, percent, repeats), "targets")
    known = queued.alias("q").join(targets.alias("t"), F.col("q.source").eqNullSafe(F.col("t.source")))
    known = known.select("q.*", "t.source_size", "t.target")

    def finish(lap: Column) -> Column:
        return F.try_divide(F.col("sent") + lap * F.col("source_size"), F.col("target"))

    laps = known.withColumn("lap", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
    line = with_running_total(laps.select("size", finish(F.col("lap")).alias("finish")), "size", ["finish"], "all_sent")
    budget = (sizes.agg(F.sum("source_size")).first()[0] or 0) * percent / 100
    last = line.where(F.col("all_sent") <= budget).agg(F.max("finish")).first()[0]
    copies = sum((F.when(finish(F.lit(lap)) <= F.lit(last).cast("double"), 1).otherwise(0) for lap in range(repeats)), F.lit(0))
    planned = known.withColumn("copies", copies)
    return planned.select(
        "doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"), "place"
    )


def mixed(documents: DataFrame, seed: int = 20, **settings) -> DataFrame:
    """The documents as the mix takes them, with all their columns: each row as often as :func:`mixing_plan` says.

    Within a source the documents taken once more are those up to a place in
    its queue, so one row per source tells how often to take any document.
    """
    plan = mixing_plan(documents, seed=seed, **settings)
    fewest = plan.groupBy("source").agg(F.min("copies").alias("least"), F.max("copies").alias("most"))
    last = plan.alias("p").join(fewest.alias("f"), F.col("p.source").eqNullSafe(F.col("f.source")))
    last = last.groupBy("f.source").agg(
        F.first("least").alias("least"),
        F.max(F.when(F.col("copies") > F.col("least"), F.struct("place", "doc_id"))).alias("last"),
    )
    last = written(last, "queue-ends")
    here = F.struct(shuffle_key(seed).alias("place"), F.col("doc_id").cast("long").alias("doc_id"))
    placed = documents.select(F.struct("*").alias("row"), here.alias("here"), "source")
    joined = placed.alias("p").join(last.alias("l"), F.col("p.source").eqNullSafe(F.col("l.source")))
    copies = F.col("least") + F.when(F.col("here") <= F.col("last"), 1).otherwise(0)
    return joined.select(F.explode(F.array_repeat("row", copies)).alias("row")).select("row.*")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """The mix of all documents: sources weigh 3, 1, 2 in turn and share 150% of all words, each at most twice its size."""
    return mixing_plan(read_table(spark, root, "documents"))
