"""Exact search for the vectors with the largest inner products, pruned by segment statistics.

A vector is cut into segments, of each of which mean and standard deviation are kept. For
two vectors they bound the distance from below, and so the inner product from above:
within a segment of n components it is at most n * (mean * mean + deviation * deviation).
Bounds over a few long segments drop some candidates, those over more and shorter segments
more of the rest, and exact products are computed for the survivors. At every level the
candidates with the best bounds are scored first, for a score that the others must reach.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelsim.llm.vector_tiles import compare, whole_vectors

SEGMENTS = (4, 16, 32)


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Rows whose inner product is an upper bound of the vectors' inner product."""
    parts = np.array_split(vectors, min(segments, max(1, vectors.shape[1])), axis=1)
    return np.concatenate([np.stack([np.sqrt(p.shape[1]) * p.mean(axis=1), np.sqrt(p.shape[1]) * p.std(axis=1)], axis=1) for p in parts], axis=1)


def _products(table: np.ndarray, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
    return table[rows] @ query if 4 * len(rows) < len(table) else (table @ query)[rows]


class SegmentedVectors:
    """The vectors of one tile with their segment statistics, coarse to fine."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.levels = [segment_statistics(vectors, s) for s in SEGMENTS] if vectors.shape[1] else []
        self.longest = np.linalg.norm(vectors, axis=1).max(initial=0)

    def survivors(self, query: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
        """Those of ``rows`` that may be among the ``k`` best for a query."""
        slack, least = 1e-9 * np.linalg.norm(query) * self.longest + 1e-6, -np.inf
        for segments, level in zip(SEGMENTS, self.levels):
            if len(rows) <= k:
                break
            bound = _products(level, rows, segment_statistics(query[None], segments)[0])
            likely = np.argpartition(-bound, min(8 * k, len(rows)) - 1)[:8 * k]
            least = max(least, np.partition(self.vectors[rows[likely]] @ query, -k)[-k])
            rows = rows[bound >= least - slack]
        return rows


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding",
            scale: float = 256.0) -> DataFrame:
    """The k rows of ``vectors`` with the highest inner product for each row of ``queries``.

    Components are first scaled and rounded down to whole numbers, floor(scale * x); their
    inner products are exact as long as they stay below 2**53. Candidates are dealt into
    tiles and queries into blocks, and each pair of them is one task's work.

    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller vec_id, and a
    query never finds its own id. Vectors that are null or hold a null or non-finite
    component take no part; vectors are compared with others of their length only. With
    fewer than k candidates all are returned. Other columns are not read.
    """
    def search(asked: pa.Table, queries: np.ndarray, stored: pa.Table, stored_vectors: np.ndarray) -> pa.Table:
        tile, ids, out = SegmentedVectors(stored_vectors), stored.column("id").to_numpy(), []
        for query_id, query in zip(asked.column("id").to_pylist(), queries):
            rows = tile.survivors(query, np.flatnonzero(ids != query_id), k)
            scores = _products(tile.vectors, rows, query)
            best = np.lexsort((ids[rows], -scores))[:k]
            out.append((np.full(len(best), query_id), ids[rows[best]], scores[best].astype(np.int64)))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*out)))))

    best = compare(whole_vectors(queries, id_column, vector_column, scale), whole_vectors(vectors, id_column, vector_column, scale), search,
                   "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
