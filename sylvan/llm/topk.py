"""Exact search for the vectors with the highest inner products.

Candidates lie in small blocks that know the largest and smallest value of each component.
A query visits its blocks in the order of their upper bounds and stops once a bound falls
below its k-th best score.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Vectors that one task compares: candidates by queries.
CANDIDATES, QUERIES = 8192, 16384
BLOCK = 256
# Scores below this are exact, and fit into a place together with the row's number.
MOST = 2.0**48


def search(queries: np.ndarray, vectors: np.ndarray, k: int, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scores and row numbers of each query's ``k`` best vectors, ties to the smaller row.

    ``own[q]`` is the row of the query itself, or -1.  Missing places have row -1.
    """
    starts = np.arange(0, len(vectors), BLOCK)
    high, low = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    # A place is one integer: the score, then the row counted from the end.
    places, empty = np.int64(len(vectors) + 1), np.iinfo(np.int64).min
    best = np.full((len(queries), k), empty)
    for turn in range(len(starts)):
        block = order[:, turn]
        bound = bounds[np.arange(len(queries)), block]
        live = np.flatnonzero((best.min(1) == empty) | (bound >= best.min(1) // places))
        if not len(live):
            break  # Later bounds are lower still.
        for b in np.unique(block[live]):
            asks = live[block[live] == b]
            rows = np.arange(starts[b], min(starts[b] + BLOCK, len(vectors)))
            scores = (queries[asks] @ vectors[rows].T).astype(np.int64)
            found = scores * places + (len(vectors) - rows)
            found[own[asks][:, None] == rows] = empty
            both = np.concatenate((best[asks], found), axis=1)
            best[asks] = np.partition(both, both.shape[1] - k, axis=1)[:, -k:]
    best = -np.sort(-best, axis=1)
    rows = np.where(best == empty, -1, len(vectors) - best % places)
    return best // places, rows


def scaled(vector: Column, scale: float) -> Column:
    """floor(scale * x) of every component; NULL if the vector or a component is NULL or not finite."""
    wide = vector.cast("array<double>")
    finite = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(F.coalesce(finite, F.lit(False)), F.transform(wide, lambda x: F.floor(x * scale).cast("double")))


def top_k(
    df: DataFrame, is_query: Column, k: int, scale: float = 64.0, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """Each query's ``k`` best other vectors: ``query_id``, ``rank`` (from 1), ``key`` and ``score``.

    Components are scaled and floored to integers.  Scores are exact; vectors so long that one could
    pass 2**48 raise an error.
    Rows without a key, and vectors that are NULL or hold NULL or non-finite components, take no
    part.  Vectors of different lengths are not compared.
    """
    # The queries' flag is worked out before the columns are renamed.
    rows = df.select(F.col(key).alias("id"), scaled(F.col(vector), scale).alias("v"), is_query.alias("asks"))
    rows = rows.where("id IS NOT NULL AND v IS NOT NULL").withColumn("n", F.size("v"))
    # No inner product exceeds the largest squared length.
    length = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)
    count = rows.agg(F.count("*").alias("all"), F.count_if("asks").alias("asked"), F.max(length).alias("most")).first()
    if (count["most"] or 0.0) >= MOST:
        raise ValueError(f"scaled vectors with a squared length of {count['most']:g} are too long for exact scores")
    groups, chunks = count["all"] // CANDIDATES + 1, count["asked"] // QUERIES + 1
    # Every block of queries meets every block of candidates in one task.
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    held = rows.select("id", "v", "n", part(groups).alias("g"), every(chunks).alias("h"))
    asked = rows.where("asks").select("id", "v", "n", part(chunks).alias("h"), every(groups).alias("g"))

    def compare(candidates: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(candidates) or not len(queries) or not len(queries["v"].iloc[0]):
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        candidates = candidates.sort_values("id", kind="stable")
        ids, asks = candidates["id"].to_numpy(), queries["id"].to_numpy()
        at = np.minimum(np.searchsorted(ids, asks), len(ids) - 1)
        own = np.where(ids[at] == asks, at, -1)
        scores, found = search(np.stack(queries["v"]), np.stack(candidates["v"]), k, own)
        keep = found >= 0
        return pd.DataFrame({"query_id": np.repeat(asks, keep.sum(1)), "id": ids[found[keep]], "score": scores[keep]})

    keys = ["g", "h", "n"]
    best = held.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(compare, "query_id bigint, id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(key), "score")
