"""Exact nearest vectors by inner product, with blocks skipped that cannot matter.

The vectors are dealt into shards. In each, similar vectors stand side by side, and every range of
them is a block with the largest and smallest entry of each dimension. A query's entries times
these give the highest score that any vector of a block can have. A query takes the blocks by
falling bound and scores whole blocks from their forward index, until the next bound lies below
its k-th best score. So the result is exact, whatever is skipped.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyline.llm.texts import read_table, stored
from tallyline.llm.vectors import EXACT, matrix, whole_vectors

#: Vectors in a block, in a shard on average, and queries that a task answers on average.
BLOCK, SHARD, TOGETHER = 128, 8192, 4096
NONE = -np.iinfo(np.int64).max


def side_by_side(x: np.ndarray) -> np.ndarray:
    """An order of the rows in which similar ones follow each other.

    Some of the rows, themselves in such an order, are pivots; each row stands at its nearest one.
    """
    if len(x) < 10:
        return np.arange(len(x))
    pivots = x[:: math.isqrt(len(x))].astype(float)
    pivots = pivots[side_by_side(pivots)]
    return np.argsort((x @ pivots.T - (pivots**2).sum(axis=1) / 2).argmax(axis=1), kind="stable")


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores of each row and their ids; equal scores by ascending id."""
    order = np.lexsort((ids, -scores), axis=1)[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def search(q: np.ndarray, q_ids: np.ndarray, x: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Per query, the k best scores among vectors of other ids, and those ids; NONE fills up."""
    order = side_by_side(x)
    x, ids = x[order], ids[order]
    largest = float(np.abs(q).max(initial=0)) * float(np.abs(x).max(initial=0)) * max(x.shape[1], 1)
    kind = np.float64 if largest < EXACT else np.int64  # sums stay exact, and doubles are faster
    q, x = q.astype(kind), x.astype(kind)
    starts = np.arange(0, len(x), BLOCK)
    high, low = np.maximum.reduceat(x, starts), np.minimum.reduceat(x, starts)
    bounds = np.maximum(q, 0) @ high.T + np.minimum(q, 0) @ low.T
    turn = np.argsort(-bounds, axis=1, kind="stable")
    scores, found = np.full((len(q), k), NONE), np.full((len(q), k), NONE)
    open_queries = np.arange(len(q))
    for rank in range(len(starts)):
        block = turn[open_queries, rank]
        # Equal bounds still matter: equal scores go to the smaller id.
        worth = bounds[open_queries, block] >= scores[open_queries, -1]
        open_queries, block = open_queries[worth], block[worth]
        if not len(open_queries):
            break
        for b in np.unique(block):
            asked = open_queries[block == b]
            at = slice(starts[b], starts[b] + BLOCK)
            new = (q[asked] @ x[at].T).astype(np.int64)
            new[q_ids[asked][:, None] == ids[at]] = NONE
            better = new.max(axis=1) >= scores[asked, -1]
            asked, new = asked[better], new[better]
            scores[asked], found[asked] = _best(
                np.hstack((scores[asked], new)), np.hstack((found[asked], np.broadcast_to(ids[at], new.shape))), k
            )
    return scores, np.where(scores == NONE, NONE, found)


def nearest_vectors(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The k vectors with the highest inner product for each query: query_id, rank, vec_id, score.

    Both sides have ``vec_id`` and ``x``, equally long vectors of whole numbers. Vectors with the
    query's own vec_id are no candidates; with fewer than k others, all come back. Equal scores go
    to the smaller vec_id. Rows without vec_id take no part. A query given twice is answered once
    (with two vectors, for the smaller), while a repeated candidate is listed as often as it is there.
    """
    queries = stored(queries.dropna(subset=["vec_id"]).groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min("x").alias("x")))
    vectors = vectors.dropna(subset=["vec_id"]).select(F.col("vec_id").cast("long").alias("vec_id"), "x")
    shards, parts = 1 + vectors.count() // SHARD, 1 + queries.count() // TOGETHER
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    # Each part of the queries meets each shard in a task of its own.
    asked = queries.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")).withColumn("shard", every(shards))
    dealt = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id", "x"), F.lit(shards)).cast("int")).withColumn("part", every(parts))

    def answer(asked: pa.Table, dealt: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if len(asked) and len(dealt):
            q_ids, ids = asked.column("vec_id").to_numpy(), dealt.column("vec_id").to_numpy()
            scores, found = search(matrix(asked.column("x")), q_ids, matrix(dealt.column("x")), ids, k)
            real = scores != NONE
            out = {"query_id": np.repeat(q_ids, real.sum(axis=1)), "vec_id": found[real], "score": scores[real]}
        return pa.table({name: pa.array(values, pa.int64()) for name, values in out.items()})

    found = asked.groupBy("shard", "part").cogroup(dealt.groupBy("shard", "part")).applyInArrow(
        answer, "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str, every: int = 50, k: int = 5) -> DataFrame:
    """The five nearest embeddings, in steps of 1/256, of each whose id ``every`` divides."""
    table = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    vectors = whole_vectors(table, "embedding", 256)
    return nearest_vectors(vectors.where(F.col("vec_id") % every == 0), vectors, k)
