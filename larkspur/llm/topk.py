"""Exact top-k search by inner product over integer vectors.

Candidates are cut into blocks, queries too, and every pair of blocks is scored
in one task: the index of a block lists, for each dimension, the candidates
with a non-zero value there; each query dimension in turn adds its weighted
postings to a dense array of scores. The best of each block are then merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.sources.tables import read_table

QUERY_BLOCK = 2_048
CANDIDATE_BLOCK = 16_384
TILE = 256


def quantized(vector: Column, scale: int = 64) -> Column:
    """``floor(scale * x)`` of every component as longs; NULL if a component is NULL or not finite."""
    parts = F.transform(vector, lambda x: x.cast("double"))
    unfit = F.exists(parts, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~F.coalesce(unfit, F.lit(True)), F.transform(parts, lambda x: F.floor(x * scale)))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), dtype=np.int64)
    for k, v in enumerate(vectors):
        out[k, : len(v)] = v
    return out


def _accumulate(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Scores of all pairs, one dimension's postings after the other."""
    scores = np.zeros((len(queries), len(candidates)), dtype=np.int64)
    for term in range(queries.shape[1]):
        posted = np.flatnonzero(candidates[:, term])
        asking = np.flatnonzero(queries[:, term])
        if not len(posted) or not len(asking):
            continue
        values, weights = candidates[posted, term], queries[asking, term]
        if 2 * len(posted) > len(candidates) and 2 * len(asking) > len(queries):
            scores += queries[:, term, None] * candidates[None, :, term]
        else:
            scores[np.ix_(asking, posted)] += weights[:, None] * values[None, :]
    return scores


def exact_top_k(queries: DataFrame, candidates: DataFrame, k: int, vec_id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """The ``k`` candidates of highest inner product for each query: ``query_id, rank, vec_id, score``.

    Both inputs hold an id and an array of longs. A candidate with the query's
    own id is no answer; ties go to the smaller id. Missing components count as
    0. Rows without id or vector take no part. A query id given twice is asked
    once, with its greatest vector; a candidate row given twice is found twice.
    Scores must fit in a long.
    """
    asked = (
        queries.filter(F.col(vec_id).isNotNull() & F.col(vector).isNotNull())
        .groupBy(F.col(vec_id).alias("id"))
        .agg(F.max(vector).alias("v"))
    )
    known = candidates.filter(F.col(vec_id).isNotNull() & F.col(vector).isNotNull()).select(
        F.col(vec_id).alias("id"), F.col(vector).alias("v")
    )
    q_blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    c_blocks = max(1, -(-known.count() // CANDIDATE_BLOCK))
    # every query block meets every candidate block once
    asked = asked.withColumn("qb", F.pmod(F.xxhash64("id"), F.lit(q_blocks))).withColumn(
        "cb", F.explode(F.sequence(F.lit(0), F.lit(c_blocks - 1)).cast("array<long>"))
    )
    known = known.withColumn("cb", F.pmod(F.xxhash64("id"), F.lit(c_blocks))).withColumn(
        "qb", F.explode(F.sequence(F.lit(0), F.lit(q_blocks - 1)).cast("array<long>"))
    )

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        columns = {"query_id": [], "vec_id": [], "score": []}
        if len(left) and len(right):
            right = right.sort_values("id", kind="stable")
            ids, width = right["id"].to_numpy(), int(max(left["v"].map(len).max(), right["v"].map(len).max()))
            stored, own = _matrix(right["v"], width), left["id"].to_numpy()
            asking = _matrix(left["v"], width)
            for at in range(0, len(asking), TILE):
                scores = _accumulate(asking[at : at + TILE], stored)
                for row, query in zip(scores, own[at : at + TILE]):
                    others = np.flatnonzero(ids != query)
                    row = row[others]
                    if len(row) > k:
                        least = np.partition(row, len(row) - k)[len(row) - k]
                        above, level = np.flatnonzero(row > least), np.flatnonzero(row == least)
                        best = np.concatenate([above, level[: k - len(above)]])
                    else:
                        best = np.arange(len(row))
                    columns["query_id"].append(np.full(len(best), query))
                    columns["vec_id"].append(ids[others[best]])
                    columns["score"].append(row[best])
        return pd.DataFrame({c: np.concatenate(x) if x else np.zeros(0, np.int64) for c, x in columns.items()})

    found = (
        asked.groupBy("qb", "cb")
        .cogroup(known.groupBy("qb", "cb"))
        .applyInPandas(search, "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector id, by inner product of the quantized components."""
    vectors = read_table(spark, base_dir, "embeddings").select("vec_id", quantized(F.col("embedding")).alias("vector"))
    return exact_top_k(vectors.filter(F.col("vec_id") % 20 == 0), vectors, 20)
