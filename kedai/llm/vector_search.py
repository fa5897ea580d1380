"""Exact top-k search by inner product over KD-trees, one tree per shard of vectors."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kedai.session import materialize

LEAF_ROWS = 256
SHARD_ROWS = 8192
QUERY_ROWS = 1024


def usable(vector: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.col(vector).isNotNull() & finite, F.lit(False))


def _leaves(vectors: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """Row sets of a KD-tree: median splits of the widest dimension down to ``LEAF_ROWS``."""
    if len(rows) <= LEAF_ROWS:
        return [rows]
    own = vectors[rows]
    order = np.argpartition(own[:, np.ptp(own, axis=0).argmax()], len(rows) // 2)
    return _leaves(vectors, rows[order[:len(rows) // 2]]) + _leaves(vectors, rows[order[len(rows) // 2:]])


def build_trees(vectors: DataFrame, dimensions: int, shards: int) -> DataFrame:
    """The leaves of every shard's tree: a tight bounding box, ids and packed vectors."""

    def tree(group: pd.DataFrame) -> pd.DataFrame:
        matrix = _matrix(group["vector"], dimensions)
        ids = group["id"].to_numpy(np.int64)
        parts = _leaves(matrix, np.arange(len(ids)))
        return pd.DataFrame({"shard": group["shard"].iloc[0], "low": [matrix[p].min(0).tolist() for p in parts],
                             "high": [matrix[p].max(0).tolist() for p in parts],
                             "ids": [ids[p].tobytes() for p in parts],
                             "vectors": [matrix[p].tobytes() for p in parts]})

    sharded = vectors.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
    return sharded.groupBy("shard").applyInPandas(
        tree, "shard int, low array<double>, high array<double>, ids binary, vectors binary")


def _matrix(vectors: pd.Series, dimensions: int) -> np.ndarray:
    out = np.zeros((len(vectors), dimensions))
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


def _search(leaves: pd.DataFrame, queries: pd.DataFrame, dimensions: int, k: int) -> pd.DataFrame:
    """The ``k`` best rows of one tree for each query, best leaf first.

    A leaf's bound is the largest inner product that any point of its box can have.
    Every query goes on to its next best leaf while that bound reaches its kth score so
    far, which starts at the one it brought along.  Queries at the same leaf share one
    matrix product.
    """
    own, wanted = queries["id"].to_numpy(np.int64), _matrix(queries["vector"], dimensions)
    bounds = (np.maximum(wanted, 0) @ np.array(leaves["high"].tolist()).reshape(-1, dimensions).T
              + np.minimum(wanted, 0) @ np.array(leaves["low"].tolist()).reshape(-1, dimensions).T)
    bounds += 1e-12 * np.abs(bounds)  # the sums round; a bound may be too high, never too low
    order = np.argsort(-bounds, axis=1)
    kth = queries["kth"].to_numpy(float).copy()
    found = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]  # query, id, score
    for step in range(len(leaves)):
        going = np.flatnonzero(bounds[np.arange(len(own)), order[:, step]] >= kth)
        if not going.size:
            break
        new = [[a] for a in found]
        for leaf in np.unique(order[going, step]):
            here = going[order[going, step] == leaf]
            ids = np.frombuffer(leaves["ids"].iloc[leaf], np.int64)
            scores = wanted[here] @ np.frombuffer(leaves["vectors"].iloc[leaf]).reshape(-1, dimensions).T
            q, row = np.nonzero((scores >= kth[here, None]) & (ids != own[here, None]))
            for part, values in zip(new, (here[q], ids[row], scores[q, row])):
                part.append(values)
        query, ids, scores = map(np.concatenate, new)
        best = np.lexsort((ids, -scores, query))
        first = np.searchsorted(query[best], query[best])
        place = np.arange(len(best)) - first
        kept = best[place < k]
        last = best[place == k - 1]
        kth[query[last]] = np.maximum(kth[query[last]], scores[last])
        found = [query[kept], ids[kept], scores[kept]]
    return pd.DataFrame({"query_id": own[found[0]], "id": found[1], "score": found[2]})


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, id, score``: the ``k`` largest inner products of each query, its own row aside.

    Both tables have ``id`` and ``vector``; ids are unique.  Ranks start at 1 and ties go
    to the smaller id.  Fewer candidates than ``k`` give fewer rows.  Vectors that are null
    or hold a null or non-finite component take no part, and missing trailing components
    count as zero.  Scores are exact for whole numbers whose sums stay below 2**53.

    Trees hold a bounded number of vectors, and queries meet them in blocks of bounded
    size.  Each query first searches one tree and takes its kth score there to all others.
    """
    vectors = materialize(vectors.where(usable("vector")), "vectors")
    queries = materialize(queries.where(usable("vector")), "queries")
    n, dimensions = vectors.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    dimensions = max(1, dimensions or 0)
    shards, blocks = max(1, math.ceil(n / SHARD_ROWS)), max(1, math.ceil(queries.count() / QUERY_ROWS))
    leaves = materialize(build_trees(vectors, dimensions, shards), "trees")
    leaves = leaves.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    queries = (queries.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
               .withColumn("home", F.pmod(F.col("block"), F.lit(shards))))

    def search(asked: DataFrame) -> DataFrame:
        return leaves.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInPandas(
            lambda tree, block: _search(tree.reset_index(drop=True), block, dimensions, k),
            "query_id long, id long, score double")

    near = materialize(search(queries.withColumn("shard", F.col("home")).withColumn("kth", F.lit(float("-inf")))), "near")
    reached = near.groupBy("query_id").agg(F.count(F.lit(1)).alias("_n"), F.min("score").alias("_kth"))
    others = F.array_except(F.sequence(F.lit(0), F.lit(shards - 1)), F.array("home"))
    far = search(queries.join(reached, queries.id == reached.query_id, "left")
                 .withColumn("kth", F.when(F.col("_n") >= k, F.col("_kth")).otherwise(float("-inf")))
                 .withColumn("shard", F.explode(others)).select("id", "vector", "block", "shard", "kth"))
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    return (near.union(far).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))
