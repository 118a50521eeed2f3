"""Exact top-k inner-product search by columnar branch and bound.

Vectors are held column by column.  The search adds up inner products a block
of dimensions at a time and bounds what the remaining dimensions can still add
or take away by the lengths of the remaining parts (Cauchy-Schwarz).  After each
block, only candidates that can still reach the k-th best lower bound survive,
and their columns are compacted before the next block is read.

Queries and candidates are cut into blocks of bounded size; every query block
meets every candidate block in a task of its own, and the best k per query of
each block pair are merged with a window.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.shipping import ship_with_tasks
from reelhouse.sources.tables import read_table
from reelhouse.storage import written

ship_with_tasks(__name__)

DIMENSION_BLOCK = 16
EXACT = 2.0**53  # integers up to here are exact in double precision


def exact_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of all pairs as 64-bit integers; one that does not fit is the greatest or smallest of them."""
    scores = queries @ vectors.T
    largest = [np.abs(m.astype(np.float64)).max(axis=1, initial=0) for m in (queries, vectors)]
    limits = np.iinfo(np.int64)
    for q, v in zip(*np.nonzero(largest[0][:, None] * largest[1] * queries.shape[1] >= 2.0**63), strict=True):
        exact = sum(a * b for a, b in zip(queries[q].tolist(), vectors[v].tolist(), strict=True))
        scores[q, v] = min(max(exact, limits.min), limits.max)
    return scores


def _best_of_all(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """:func:`best_matches` for components whose products are not exact in double precision."""
    found = []
    for scores, query_id in zip(exact_products(queries.astype(np.int64), vectors.astype(np.int64)), query_ids, strict=True):
        order = np.lexsort((ids, ~scores))  # ~ turns the order around without overflow
        order = order[ids[order] != query_id][:k]
        found.append((np.full(len(order), query_id), ids[order], scores[order]))
    return tuple(np.concatenate([part[i] for part in found]).astype(np.int64) for i in range(3))


def best_matches(
    queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` highest inner products per query as (query ids, ids, scores); ties go to smaller ids.

    Both matrices hold integers, one vector per row.  A query never matches its own id.
    """
    columns = np.ascontiguousarray(vectors.T, dtype=np.float64)
    wanted = queries.astype(np.float64)
    dims = columns.shape[0]
    if dims and dims * np.abs(wanted).max(initial=0) * np.abs(columns).max(initial=0) >= EXACT:
        return _best_of_all(queries, query_ids, vectors, ids, k)
    starts = range(0, dims, DIMENSION_BLOCK)
    # Lengths of what remains after each block, for queries and candidates.
    left_q = [np.sqrt((wanted[:, s + DIMENSION_BLOCK :] ** 2).sum(axis=1)) for s in starts]
    left_c = [np.sqrt((columns[s + DIMENSION_BLOCK :] ** 2).sum(axis=0)) for s in starts]
    first = wanted[:, :DIMENSION_BLOCK] @ columns[:DIMENSION_BLOCK]
    found_q, found_id, found_score = [], [], []
    for row, query_id in enumerate(query_ids):
        alive = np.flatnonzero(ids != query_id)
        score = first[row, alive]
        for step, start in enumerate(starts):
            if step:
                block = slice(start, start + DIMENSION_BLOCK)
                score = score + wanted[row, block] @ columns[block, alive]
            if len(alive) > k:
                slack = left_q[step][row] * left_c[step][alive]
                bar = np.partition(score - slack, len(alive) - k)[len(alive) - k]
                stays = score + slack >= bar - 0.5  # scores are integers, so rounding can't drop a tie
                alive, score = alive[stays], score[stays]
        order = np.lexsort((ids[alive], -score))[:k]
        found_q.append(np.full(len(order), query_id))
        found_id.append(ids[alive[order]])
        found_score.append(score[order])
    empty = np.zeros(0, np.int64)
    return (
        np.concatenate([*found_q, empty]).astype(np.int64),
        np.concatenate([*found_id, empty]).astype(np.int64),
        np.concatenate([*found_score, empty]).astype(np.int64),
    )


def _search_block(k: int):
    def run(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        parts = []
        query_dims, candidate_dims = pc.list_value_length(queries["vector"]), pc.list_value_length(candidates["vector"])
        for dims in pc.unique(query_dims).to_pylist():
            some, those = queries.filter(pc.equal(query_dims, dims)), candidates.filter(pc.equal(candidate_dims, dims))
            if those.num_rows:
                matrices = [
                    pc.list_flatten(t["vector"]).to_numpy().reshape(t.num_rows, dims) for t in (some, those)
                ]
                parts.append(best_matches(matrices[0], some["vec_id"].to_numpy(), matrices[1], those["vec_id"].to_numpy(), k))
        columns = [np.concatenate([p[c] for p in parts] + [np.zeros(0, np.int64)]) for c in range(3)]
        return pa.table({name: pa.array(c) for name, c in zip(("query_id", "vec_id", "score"), columns, strict=True)})

    return run


def top_matches(
    vectors: DataFrame, is_query: Column, k: int = 5, query_block: int = 1024, candidate_block: int = 8192
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` highest inner products of each query with all other vectors.

    ``vectors`` has ``vec_id`` and ``vector``, an array of integers; ``is_query``
    picks the queries.  Vectors of different lengths don't match.  With fewer
    than ``k`` others, all are returned; equal scores rank by ``vec_id``.  Rows
    with a NULL id or vector take no part, and of rows that repeat an id and
    vector one counts.  Different vectors under one id all count.
    """
    vectors = vectors.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull()).select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"), is_query.alias("is_query")
    )
    # Repeated rows go first: later they would take places among the best k.
    vectors = written(vectors.groupBy("vec_id", "vector").agg(F.bool_or("is_query").alias("is_query")), "vectors")
    counts = vectors.agg(F.count("*").alias("n"), F.count_if("is_query").alias("q")).first()
    query_blocks, blocks = ceil(counts.q / query_block) or 1, ceil(counts.n / candidate_block) or 1

    def block(count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    queries = vectors.where("is_query").select("vec_id", "vector", block(query_blocks).alias("q"), every(blocks).alias("c"))
    candidates = vectors.select("vec_id", "vector", block(blocks).alias("c"), every(query_blocks).alias("q"))
    found = (
        queries.groupBy("q", "c")
        .cogroup(candidates.groupBy("q", "c"))
        .applyInArrow(_search_block(k), "query_id long, vec_id long, score long")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def quantised(embedding: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of each component; NULL for an embedding with a NULL or non-finite component."""
    unusable = F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~unusable, F.transform(embedding, lambda x: F.floor(F.lit(scale) * x.cast("double"))))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest neighbours, by integer inner product, of every embedding whose id is divisible by 50."""
    embeddings = read_table(spark, root, "embeddings").select("vec_id", quantised(F.col("embedding")).alias("vector"))
    return top_matches(embeddings, F.col("vec_id") % 50 == 0)
