"""Hard negatives by an inverted multi-index: rows of other labels that score close to a positive, but not too close.

A tile of vectors is indexed by two codebooks, one for each half of the components; a pair
of codes is a cell. A half score is at most the product with the code's centre, plus the
query's length times the largest distance of a row from that centre. A heap walks the
cells by the sum of both bounds, highest first. A window of scores is certified once it
holds all the rows wanted and no cell left can reach the lowest of them; when all windows
of an anchor are, the walk ends. So the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelsim.llm.vector_tiles import compare, whole_vectors
from reelsim.session import checkpoint_root

#: Codebooks are fitted to the first rows of a tile; all rows are indexed.
FITTED_ROWS, ROUNDS, CELL_ROWS = 4096, 6, 16


def nearest_centre(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmax(x @ centres.T - (centres * centres).sum(axis=1) / 2, axis=1)


def codebook(x: np.ndarray, codes: int) -> np.ndarray:
    """At most ``codes`` centres of the rows of ``x``, by k-means."""
    centres = np.unique(x[np.linspace(0, len(x) - 1, codes).astype(np.int64)], axis=0)
    for _ in range(ROUNDS):
        code = nearest_centre(x, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, code, x)
        members = np.bincount(code, minlength=len(centres))
        centres = np.where(members[:, None] > 0, sums / np.maximum(members, 1)[:, None], centres)
    return centres


class MultiIndex:
    """Rows of one tile (ids, labels, vectors), sorted by cell."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.half = (vectors.shape[1] + 1) // 2
        halves = vectors[:, :self.half], vectors[:, self.half:]
        self.centres = [codebook(x[:FITTED_ROWS], max(1, int((len(ids) / CELL_ROWS) ** 0.5))) for x in halves]
        codes = [nearest_centre(x, c) for x, c in zip(halves, self.centres)]
        self.radii = []
        for x, centres, code in zip(halves, self.centres, codes):
            radius = np.zeros(len(centres))
            np.maximum.at(radius, code, np.linalg.norm(x - centres[code], axis=1))
            self.radii.append(radius)
        cell = codes[0] * len(self.centres[1]) + codes[1]
        order = np.argsort(cell, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.starts = np.searchsorted(cell[order], np.arange(len(self.centres[0]) * len(self.centres[1]) + 1)).tolist()

    def cells(self, query: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """(bound, first row, behind-last row) of the filled cells; no row of a cell or of later ones scores more than the bound."""
        order, bounds = [], []
        for part, centres, radii in zip((query[:self.half], query[self.half:]), self.centres, self.radii):
            bound = centres @ part + radii * np.linalg.norm(part)
            order.append(np.argsort(-bound))
            bounds.append((bound[order[-1]] + 1e-9 * np.abs(bound).max() + 1e-6).tolist())
        (left, right), (a, b), width = [o.tolist() for o in order], bounds, len(order[1])
        heap = [(-a[0] - b[0], 0, 0)]
        while heap:
            bound, i, j = heappop(heap)
            cell = left[i] * width + right[j]
            if self.starts[cell] < self.starts[cell + 1]:
                yield -bound, self.starts[cell], self.starts[cell + 1]
            if j + 1 < width:
                heappush(heap, (-a[i] - b[j + 1], i, j + 1))
            if not j and i + 1 < len(left):
                heappush(heap, (-a[i + 1] - b[0], i + 1, 0))

    def best(self, query: np.ndarray, own_id: int, label: int, same_label: bool, windows: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """(ids, scores) of the ``k`` best rows in each window (low, high) of scores, ties by id; only rows of the label, or only of others."""
        found = [(np.zeros(0, np.int64), np.zeros(0))] * len(windows)
        # What a row must score to matter; a window that no number fits needs none.
        least = np.where(windows[:, 0] <= windows[:, 1], windows[:, 0], np.inf)

        def look(rows: np.ndarray) -> None:
            scores = self.vectors[rows] @ query
            fits = ((self.labels[rows] == label) == same_label) & (self.ids[rows] != own_id) & (scores >= least.min())
            ids, scores = self.ids[rows][fits], scores[fits]
            for w, (_, high) in enumerate(windows):
                inside = (scores >= least[w]) & (scores <= high)
                if inside.any():
                    every, score = np.append(found[w][0], ids[inside]), np.append(found[w][1], scores[inside])
                    order = np.lexsort((every, -score))[:k]
                    found[w] = every[order], score[order]
                    if len(order) == k:
                        least[w] = max(least[w], score[order[-1]])

        held, size, enough = [], 0, 256  # rows are scored together, more and more at a time
        for bound, first, stop in self.cells(query):
            if bound < least.min():
                break
            held.append(np.arange(first, stop))
            size += stop - first
            if size >= enough:
                look(np.concatenate(held))
                held, size, enough = [], 0, 2 * enough
        if held:
            look(np.concatenate(held))
        return found


def _search(queries: DataFrame, vectors: DataFrame, same_label: bool, k: int, least: int, most: int) -> DataFrame:
    """(query_id, place, vec_id, score) of every tile's best rows; ``place`` numbers the positives of a query, if it has any.

    With positives, 100 times a score must lie between ``least`` and ``most`` times the positive's.
    """
    def search(asked: pa.Table, query_vectors: np.ndarray, stored: pa.Table, stored_vectors: np.ndarray) -> pa.Table:
        index = MultiIndex(stored.column("id").to_numpy(), stored.column("label").to_numpy(), stored_vectors)
        out = []
        for row, query in zip(asked.drop_columns("x").to_pylist(), query_vectors):
            to_beat = np.array(row["scores"] if "scores" in row else [np.nan], float)
            windows = np.stack([np.ceil(to_beat * least / 100), np.floor(to_beat * most / 100)], axis=1) if "scores" in row else np.array([[-np.inf, np.inf]])
            for place, (ids, scores) in enumerate(index.best(query, row["id"], row["label"], same_label, windows, k)):
                out.append((np.full(len(ids), row["id"]), np.full(len(ids), place), ids, scores.astype(np.int64)))
        return pa.table(dict(zip(("query_id", "place", "vec_id", "score"), map(np.concatenate, zip(*out)))))

    found = compare(queries, vectors, search, "query_id long, place long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id", "place").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90, scale: float = 256.0,
                   id_column: str = "vec_id", label_column: str = "label", vector_column: str = "embedding") -> DataFrame:
    """For each of ``anchors`` and each of its positives, the rows of other labels that score between two percentages of it.

    Scores are inner products of the vectors after floor(scale * component), exact as long
    as they stay below 2**46. An anchor's positives are the ``positives`` best rows of its
    label. Its negatives are the ``negatives`` best rows of other labels that score at least
    ``least`` and at most ``most`` percent of the positive's score. Ties go to smaller ids.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score; pairs without a negative have no row. Rows with a null id, label or
    vector or with a null or non-finite component take no part, nor does a row with the
    anchor's id. Vectors meet others of their length only. Rows that repeat an id are
    candidates of their own, but one anchor. Other columns are not read.
    """
    checkpoint_root(vectors.sparkSession)
    known = lambda rows: whole_vectors(rows.where(F.col(label_column).isNotNull()), id_column, vector_column, scale, F.col(label_column).cast("long").alias("label"))
    stored = known(vectors)
    asked = known(anchors).groupBy("id").agg(F.min(F.struct("label", "x")).alias("row")).select("id", "row.*")
    nearest = _search(asked, stored, True, positives, 0, 0).checkpoint()
    ranked = nearest.groupBy("query_id").agg(F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("positives"))  # a few for each anchor
    pairs = asked.join(ranked, F.col("id") == F.col("query_id")).select("id", "label", "x", F.col("positives.score").alias("scores"))
    found = _search(pairs, stored, False, negatives, least, most)
    named = nearest.select(F.col("query_id").alias("anchor_id"), (F.col("rank") - 1).alias("at"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return (found.join(named, (F.col("query_id") == F.col("anchor_id")) & (F.col("place") == F.col("at")))
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
