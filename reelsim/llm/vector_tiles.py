"""Comparison of many query vectors with many stored ones: blocks of queries meet tiles of vectors, one task each."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Vectors in a tile and queries in a block are bounded; small tables are cut finer, to occupy several tasks.
TILE_ROWS, BLOCK_ROWS = (8192, 65536), (128, 4096)


def whole_vectors(rows: DataFrame, id_column: str, vector_column: str, scale: float, *others: str) -> DataFrame:
    """(id, x, *others): components become whole numbers, floor(scale * component).

    Rows with a null id or vector, or with a null or non-finite component, are left out.
    """
    x = F.transform(vector_column, lambda v: F.floor(v.cast("double") * scale).cast("double"))
    finite = F.forall(vector_column, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return rows.where(F.col(id_column).isNotNull() & F.col(vector_column).isNotNull() & finite).select(F.col(id_column).cast("long").alias("id"), x.alias("x"), *others)


def _parts(rows: int, bounds: tuple[int, int]) -> int:
    return max(1, -(-rows // min(bounds[1], max(bounds[0], rows // 8))))


def by_length(table: pa.Table) -> dict[int, tuple[pa.Table, np.ndarray]]:
    """{components: (rows, vectors)}; only vectors of one length can be compared."""
    if not len(table):
        return {}
    x = table.column("x").combine_chunks()
    x = x if isinstance(x, pa.Array) else pa.concat_arrays(x.chunks)
    flat, sizes = x.flatten().to_numpy(), x.value_lengths().to_numpy().astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    return {int(d): (table.filter(pa.array(sizes == d)), flat[starts[sizes == d][:, None] + np.arange(d)]) for d in np.unique(sizes)}


def compare(queries: DataFrame, vectors: DataFrame, search: Callable[[pa.Table, np.ndarray, pa.Table, np.ndarray], pa.Table], schema: str) -> DataFrame:
    """What ``search`` finds for every block of ``queries`` in every tile of ``vectors``; both have id and x.

    It gets the rows and the vectors of both sides, all of one length. A tile is read once
    for each block, and a block once for each tile.
    """
    tiles, blocks = _parts(vectors.count(), TILE_ROWS), _parts(queries.count(), BLOCK_ROWS)
    deal = lambda n: F.pmod(F.xxhash64("id", "x"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    tasks = min(2 * tiles * blocks, 1 << 15)
    left = queries.select("*", deal(blocks).alias("block")).select("*", every(tiles).alias("tile")).repartition(tasks, "block", "tile")
    right = vectors.select("*", deal(tiles).alias("tile")).select("*", every(blocks).alias("block")).repartition(tasks, "block", "tile")

    def run(asked: pa.Table, stored: pa.Table) -> pa.Table:
        ours, theirs = by_length(asked), by_length(stored)
        found = [search(*ours[d], *theirs[d]) for d in ours if d in theirs]
        return pa.concat_tables(found) if found else empty

    empty = pa.table({name: pa.array([], {"long": pa.int64(), "int": pa.int32()}[kind]) for name, kind in (c.split() for c in schema.split(", "))})
    return left.groupBy("block", "tile").cogroup(right.groupBy("block", "tile")).applyInArrow(run, schema)
