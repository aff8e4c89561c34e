"""Documents to token sequences of one length: tokenise, cut, and pack with little padding.

Packing works on the number of pieces per length, of which there are as many as a sequence
has tokens, so its plan is small at any corpus size. Dominance rules after Martello and
Toth first fix groups of pieces that some optimal packing contains; the rest is packed
best-fit, longest first. Pieces then take their places by their rank within their length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelsim.llm.byte_bpe import byte_bpe, token_ids
from reelsim.session import checkpoint_root


def token_pieces(documents: DataFrame, ranks_path: str, capacity: int = 1024, end_id: int = 2, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """(doc_id, piece, start, length, ids): each text's token ids and an end id, cut to at most ``capacity``.

    Only longer documents are cut; all pieces but the first are full. ids holds unsigned
    32-bit little-endian numbers. Null and empty texts are a single end id; repeated and
    null ids are kept. Other columns of ``documents`` are not read.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(ranks_path)
        for batch in batches:
            for at in range(0, len(batch), 200):
                rows = {"doc_id": [], "piece": [], "start": [], "length": [], "ids": []}
                for doc_id, text in zip(batch.column(0).slice(at, 200).to_pylist(), batch.column(1).slice(at, 200)):
                    ids = token_ids(bpe, text.as_py() or "").astype("<u4").tobytes() + end
                    total = len(ids) // 4
                    cuts = [0, *range(total % capacity or capacity, total + 1, capacity)]
                    for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        for column, value in zip(rows.values(), (doc_id, piece, a, b - a, ids[4 * a:4 * b])):
                            column.append(value)
                yield pa.RecordBatch.from_pydict(rows, schema=pa.schema([("doc_id", batch.schema.field(0).type), ("piece", pa.int32()),
                                                                         ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())]))

    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, piece int, start long, length long, ids binary").withColumnRenamed("doc_id", id_column)


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """(lengths, copies) of every kind of sequence that packs ``counts[length]`` pieces of each length."""
    left = {w: n for w, n in counts.items() if n}
    plan: list[tuple[tuple[int, ...], int]] = []

    def fix(lengths: tuple[int, ...], copies: int) -> None:
        plan.append((lengths, copies))
        for w in lengths:
            left[w] -= copies
            if not left[w]:
                del left[w]

    def pairs(a: int, b: int) -> int:
        return left.get(a, 0) // 2 if a == b else min(left.get(a, 0), left.get(b, 0))

    # A piece that fills a sequence, alone or with one other, is best placed so.
    if capacity in left:
        fix((capacity,), left[capacity])
    for w in sorted(left, reverse=True):
        if copies := pairs(w, capacity - w):
            fix((w, capacity - w), copies)
    # Where at most one more piece fits beside a piece, the largest that fits is the best one.
    for w in sorted(left, reverse=True):
        while w in left:
            ordered = sorted(left)
            others = ordered if left[w] > 1 else [x for x in ordered if x != w]
            fitting = others[:bisect_left(others, capacity - w + 1)]
            if not fitting:
                fix((w,), left[w])
                continue
            smallest = fitting[0] + (fitting[0] if left[fitting[0]] > (1 + (fitting[0] == w)) else fitting[1] if len(fitting) > 1 else capacity)
            if w + smallest <= capacity or not (copies := pairs(w, fitting[-1])):
                break
            fix((w, fitting[-1]), copies)
    # Best fit, longest first: equal sequences are handled as one kind with a count.
    room: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    rooms: list[int] = []

    def put(lengths: tuple[int, ...], copies: int, free: int) -> None:
        if free not in room:
            room[free] = []
            insort(rooms, free)
        room[free].append((lengths, copies))

    for w in sorted(left, reverse=True):
        n = left[w]
        while n:
            at = bisect_left(rooms, w)
            if at < len(rooms):
                free = rooms[at]
                lengths, copies = room[free].pop()
                if not room[free]:
                    del room[free], rooms[at]
            else:
                free, lengths, copies = capacity, (), n
            each = min(free // w, n)
            used = min(copies, n // each)
            if lengths and copies > used:
                put(lengths, copies - used, free)
            put(lengths + (w,) * each, used, free - w * each)
            n -= used * each
    return plan + [kind for kinds in room.values() for kind in kinds]


def pack_pieces(pieces: DataFrame, capacity: int = 1024, length_column: str = "length") -> DataFrame:
    """Add sequence_id and offset to every piece (in place of columns of these names).

    The pieces of a sequence lie end to end from offset 0 and take ``capacity`` tokens at
    most; sequences are numbered from 0. Lengths must lie between 1 and ``capacity``. An
    empty table stays empty.
    """
    checkpoint_root(pieces.sparkSession)
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    rows = pieces.select(F.struct(*names).alias("row"), F.col(length_column).cast("long").alias("size")).checkpoint()
    rows = rows.withColumns({"part": F.spark_partition_id(), "at": F.monotonically_increasing_id()})
    counts = rows.groupBy("part", "size").agg(F.count(F.lit(1)).alias("n"))
    totals = {r["size"]: r["n"] for r in counts.groupBy("size").agg(F.sum("n").alias("n")).collect()}  # one row per length
    taken, places, sequence = dict.fromkeys(totals, 0), [], 0
    for lengths, copies in plan_sequences(totals, capacity):
        offset = 0
        for w in lengths:
            places.append((w << 40 | taken[w], sequence, offset))
            taken[w] += copies
            offset += w
        sequence += copies
    keys, sequences, offsets = np.array(sorted(places), np.int64).reshape(-1, 3).T

    earlier = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("part", "size", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    rank = F.row_number().over(Window.partitionBy("part", "size").orderBy("at")) - 1
    ranked = rows.withColumn("rank", rank).join(before, ["part", "size"]).select("row", F.shiftleft("size", 40).bitwiseOR(F.col("rank") + F.col("before")).alias("key"))

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = batch.column("key").to_numpy()
            at = np.searchsorted(keys, key, "right") - 1
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(sequences[at] + key - keys[at]), pa.array(offsets[at])],
                                             ["row", "sequence_id", "offset"])

    return (ranked.mapInArrow(place, f"row {rows.schema['row'].dataType.simpleString()}, sequence_id long, offset long")
            .select("row.*", "sequence_id", "offset"))


