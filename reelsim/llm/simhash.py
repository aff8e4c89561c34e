"""Near-duplicate documents by SimHash: exact tiled comparison of all fingerprints.

A fingerprint has 64 bits; a bit is set if more than half of the text's shingle hashes
have it set. Equal fingerprints are merged first. The distinct ones are sorted into tiles
by their number of set bits. Two fingerprints within ``radius`` bits differ by at most
``radius`` in that number, so only tiles that close meet; numpy compares them with
exclusive-or and bit counts. A tile pair returns a spanning forest of its links, never all
pairs of a large group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsim.operators.components import connected_components
from reelsim.session import checkpoint_root

SEED = 42
_QUARTERS = np.arange(0, 64, 16, dtype=np.uint64)


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """SimHash of one text: ASCII lower-cased, split at ASCII white space; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, n = b" ".join(words), max(1, len(words) - shingle_words + 1)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends][:n]
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(joined[a:b - 1], SEED) for a, b in zip(starts, ends[min(shingle_words, len(words)) - 1:])]), np.uint8)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 19):
        ones += np.unpackbits(hashes[at:at + (1 << 19)].reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > n).tobytes(), "big")


def fingerprints(documents: DataFrame, shingle_words: int = 4, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, bits) of every row; bits is the fingerprint as a signed long."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return (documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
            .mapInArrow(run, "doc_id long, bits long"))


def _root(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    up = parent[nodes]
    while (parent[up] != up).any():
        up = parent[up]
    return up


def _join(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the trees of a[i] and b[i]; the smaller root stays."""
    while True:
        x, y = _root(parent, a), _root(parent, b)
        if (x == y).all():
            return
        np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))


def linked_in_tiles(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Spanning forest (positions in left + right) of the pairs within ``radius`` bits between two tiles.

    Inside a tile, rows are grouped by the bit counts of their four 16-bit quarters; two
    groups whose counts differ by more than ``radius`` in total are skipped.
    """
    def grouped(bits):
        counts = np.bitwise_count((bits[:, None] >> _QUARTERS) & np.uint64(0xFFFF)).astype(np.int64)
        order = np.argsort(counts @ np.array([1 << 15, 1 << 10, 1 << 5, 1]), kind="stable")
        counts = counts[order]
        first = np.flatnonzero(np.r_[True, (counts[1:] != counts[:-1]).any(axis=1)])
        return order, bits[order], counts[first], np.r_[first, len(bits)]

    (order_a, a, kinds_a, cut_a), (order_b, b, kinds_b, cut_b) = grouped(left), grouped(right)
    parent, offset = np.arange(len(a) + len(b)), len(a)
    for k, kind in enumerate(kinds_a):
        near = np.flatnonzero(np.abs(kinds_b - kind).sum(axis=1) <= radius)
        if not len(near):
            continue
        rows = np.concatenate([np.arange(cut_b[n], cut_b[n + 1]) for n in near])
        others = b[rows]
        step = max(1, (1 << 20) // len(rows))
        for at in range(cut_a[k], cut_a[k + 1], step):
            block = a[at:min(at + step, cut_a[k + 1])]
            i, j = np.nonzero(np.bitwise_count(block[:, None] ^ others) <= radius)
            if len(i):
                _join(parent, order_a[i + at], order_b[rows[j]] + offset)
    child = np.flatnonzero(parent != np.arange(len(parent)))
    return child, _root(parent, child)


def fingerprint_links(distinct: DataFrame, radius: int = 4, largest_tile: int = 65536) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``radius`` bits; ``distinct`` has bits and node.

    A tile holds fingerprints with one number of set bits, a 64th of the table at most and
    never more than ``largest_tile``. Each pair of tiles is one group of two rows.
    """
    counted = distinct.select("bits", "node", F.bit_count("bits").cast("int").alias("ones"))
    sizes = {r["ones"]: r["n"] for r in counted.groupBy("ones").agg(F.count(F.lit(1)).alias("n")).collect()}  # at most 65 rows
    tile_rows = min(largest_tile, max(1024, sum(sizes.values()) // 64))
    chunks = F.array(*[F.lit(-(-sizes.get(ones, 0) // tile_rows)) for ones in range(65)])
    tiles = (counted.withColumn("chunk", F.pmod(F.xxhash64("bits"), F.get(chunks, F.col("ones"))).cast("int"))
             .groupBy("ones", "chunk").agg(F.collect_list(F.struct("bits", "node")).alias("rows")))

    def partners(step: int) -> Column:
        others = lambda d: F.transform(F.sequence(F.lit(1), F.get(chunks, F.col("ones") + step * d)), lambda c: F.struct(
            (F.col("ones") + step * d).alias("ones"), (c - 1).cast("int").alias("chunk")))
        reach = F.sequence(F.lit(0), F.lit(radius))
        return F.flatten(F.transform(F.filter(reach, lambda d: F.coalesce(F.get(chunks, F.when(F.col("ones") + step * d >= 0, F.col("ones") + step * d)), F.lit(0)) > 0), others))

    own = F.struct("ones", "chunk")
    left = tiles.withColumn("other", F.explode(partners(1))).select(own.alias("a"), F.col("other").alias("b"), F.lit(0).alias("side"), "rows")
    right = tiles.withColumn("other", F.explode(partners(-1))).select(F.col("other").alias("a"), own.alias("b"), F.lit(1).alias("side"), "rows")

    def compare(table: pa.Table) -> pa.Table:
        sides = {0: [], 1: []}
        for side, rows in zip(table.column("side").to_pylist(), table.column("rows")):
            sides[side].append(rows.values)
        bits, nodes = ([side[0].field(f).to_numpy() for side in (sides[0], sides[1])] for f in ("bits", "node"))
        child, root = linked_in_tiles(bits[0].view(np.uint64), bits[1].view(np.uint64), radius)
        nodes = np.concatenate(nodes)
        return pa.table({"a": nodes[child], "b": nodes[root]})

    tasks = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (left.union(right).where("a <= b").repartition(tasks, "a", "b").groupBy("a", "b").applyInArrow(compare, "a long, b long")
            .where("a <> b"))


def simhash_groups(documents: DataFrame, shingle_words: int = 4, radius: int = 4, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Texts are compared by their fingerprints alone; two are linked at ``radius`` or fewer
    differing bits, and component_id is the smallest id reachable over links.

    Returns one row per input row: the id (a long), fingerprint (16 hex digits) and
    component_id. Null and empty texts have fingerprint zero and are linked like others.
    Repeated ids are kept; rows with a null id have a null component unless another row has their
    fingerprint. Other columns of ``documents`` are not read.
    """
    checkpoint_root(documents.sparkSession)
    printed = fingerprints(documents, shingle_words, id_column, text_column).checkpoint()
    distinct = printed.groupBy("bits").agg(F.min("doc_id").alias("node")).where("node is not null").checkpoint()
    component = connected_components(fingerprint_links(distinct, radius))
    named = (distinct.join(component, "node", "left")
             .select("bits", F.coalesce("component", "node").alias("component_id")))
    return (printed.join(named, "bits", "left")
            .select(F.col("doc_id").alias(id_column), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"))
