"""Texts of an Arrow batch as one block of bytes, for numpy code that treats many documents at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20


def text_blocks(batches: Iterable[pa.RecordBatch], column: str, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield (rows, bytes, ends) for runs of rows with about ``block_bytes`` of UTF-8 text.

    ``bytes`` holds the texts back to back and ``ends`` has 0 and the end of each text;
    nulls are empty. A longer text comes alone in a block of its own.
    """
    for batch in batches:
        texts = pc.fill_null(batch.column(column), "").cast(pa.large_string())
        if not len(texts):
            continue
        _, offsets, data = texts.buffers()
        ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + block_bytes, "right")) - 1)
            last = min(last, len(texts))
            yield batch.slice(first, last - first), raw[ends[first]:ends[last]], ends[first:last + 1] - ends[first]
            first = last


def sums_by_text(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum rows of ``values`` within each text; ``ends`` as in ``text_blocks``, over those rows."""
    out = np.zeros((len(ends) - 1, *values.shape[1:]), np.float64)
    filled = np.flatnonzero(np.diff(ends))
    if len(filled):
        out[filled] = np.add.reduceat(values, ends[filled], axis=0, dtype=np.float64)
    return out


_FACTOR = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def run_hashes(values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """64-bit hashes of the runs values[start:stop]; equal runs have equal hashes wherever they stand.

    A polynomial hash: the difference of two running sums, shifted back to position 0.
    """
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * _powers(_FACTOR, len(values)), out=sums[1:])
    back = np.append(_powers(pow(_FACTOR, -1, 1 << 64), len(values)), np.uint64(0))
    return mix((sums[stops] - sums[starts]) * back[starts])


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit hashes over all their bits."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))
