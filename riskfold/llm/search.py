"""Exact top-k search by inner product, pruned with multi-resolution segment statistics."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Segments per vector at each resolution, coarse to fine.
RESOLUTIONS = (4, 16)
#: Rows of one side that meet in one task, on average.
CELL_ROWS = 8192
#: Query rows for which one task holds distances to all its candidates at once.
CHUNK = 64


def top_k(queries: DataFrame, candidates: DataFrame, k: int, id_col: str = "vec_id",
          vector_col: str = "vector", cell_rows: int = CELL_ROWS) -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query.

    Both frames hold a bigint id and an ``array<bigint>`` vector.  Returns
    (query_id, rank, id_col, score); equal scores go to the smaller id, and a
    candidate with the query's own id is left out.  Rows with a null id or
    vector take no part, vectors are compared with those of equal length only,
    and a query id that repeats counts once, with its smallest vector.  Scores
    must fit 64 bits.  An empty side gives an empty result.

    Queries and candidates are both cut into blocks by a hash of the id, and
    each pair of blocks meets in one task, so no side is ever held whole.
    """
    def side(df: DataFrame) -> DataFrame:
        return df.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).dropna()

    q, c = side(queries).groupBy("id").agg(F.min("vector").alias("vector")), side(candidates)
    q_blocks = max(1, math.ceil(q.count() / cell_rows))
    c_blocks = max(1, math.ceil(c.count() / cell_rows))

    def in_cells(df: DataFrame, own: int, others: int, cell: str) -> DataFrame:
        return (df.withColumn("own", F.pmod(F.xxhash64("id"), F.lit(own)))
                .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(others - 1))))
                .select("id", "vector", F.size("vector").alias("width"), F.expr(cell).alias("cell")))

    pairs = in_cells(q, q_blocks, c_blocks, f"own * {c_blocks} + other").groupBy("width", "cell").cogroup(
        in_cells(c, c_blocks, q_blocks, f"other * {c_blocks} + own").groupBy("width", "cell"))
    found = pairs.applyInPandas(lambda a, b: _best_in_cell(a, b, k), "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))


def _segment_features(x: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each segment, scaled so that squared differences of
    these features add up to a lower bound of the squared distance."""
    cuts = np.linspace(0, x.shape[1], min(segments, x.shape[1]) + 1).astype(int)
    width = np.diff(cuts)
    mean = np.add.reduceat(x, cuts[:-1], axis=1) / width
    square = np.add.reduceat(x * x, cuts[:-1], axis=1) / width
    deviation = np.sqrt(np.maximum(square - mean * mean, 0))
    return np.hstack([mean, deviation]) * np.sqrt(np.hstack([width, width]))


def _best_in_cell(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    columns = ["query_id", "id", "score"]
    if queries.empty or candidates.empty or not len(queries["vector"].iloc[0]):
        return pd.DataFrame({c: np.empty(0, np.int64) for c in columns})
    q_ids, ids = queries["id"].to_numpy(), candidates["id"].to_numpy()
    q, x = np.stack(queries["vector"]), np.stack(candidates["vector"])
    qf, xf = q.astype(float), x.astype(float)
    q_norm, x_norm = (qf * qf).sum(1), (xf * xf).sum(1)
    levels = [(_segment_features(qf, s), _segment_features(xf, s)) for s in RESOLUTIONS]
    found = []
    for start in range(0, len(q), CHUNK):
        part = slice(start, start + CHUNK)
        near = q_norm[part, None] + x_norm - 2 * levels[0][0][part] @ levels[0][1].T
        for i, distance in enumerate(near, start):
            found.append(_search(q[i], q_norm[i], q_ids[i], x, x_norm, ids, distance,
                                 [(a[i], b) for a, b in levels[1:]], k))
    return pd.concat(found, ignore_index=True)[columns]


def _search(q, q_norm, q_id, x, x_norm, ids, distance, finer, k) -> pd.DataFrame:
    """Exact best ``k`` of one block for one query.

    The inner product is (|q|^2 + |x|^2 - distance^2) / 2, so a lower bound of the
    distance caps it.  A first guess gives the score to beat.
    """
    slack = 1e-9 * (q_norm + x_norm) + 1e-6
    cap = (q_norm + x_norm - distance) / 2 + slack
    cap[ids == q_id] = -np.inf
    seeds = np.argpartition(-cap, min(k, len(cap) - 1))[:k]
    seeds = seeds[np.isfinite(cap[seeds])]
    to_beat = (x[seeds] @ q).min() if len(seeds) == k else -np.inf
    left = np.flatnonzero((cap >= to_beat) & np.isfinite(cap))
    for own, features in finer:
        lower = q_norm + x_norm[left] - 2 * features[left] @ own
        left = left[(q_norm + x_norm[left] - lower) / 2 + slack[left] >= to_beat]
    score = x[left] @ q
    best = np.lexsort((ids[left], -score))[:k]
    return pd.DataFrame({"query_id": q_id, "id": ids[left][best], "score": score[best]})
