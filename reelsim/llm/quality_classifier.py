"""Document quality as a probability: logistic regression on hashed word n-grams.

Tokens are runs of letters and digits, or of other signs; single tokens and pairs are
hashed into one sparse vector of frequencies. Weights are learned with
follow-the-regularised-leader updates (FTRL-Proximal), whose L1 term leaves most of them
at zero, and a score is a sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsim.llm.arrow_text import BLOCK_BYTES, run_hashes, text_blocks

_KIND = np.full(256, 2, np.uint8)  # 0: white space, 1: letters, digits and all beyond ASCII, 2: other signs
_KIND[[9, 10, 11, 12, 13, 32]] = 0
_KIND[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1


@dataclass(frozen=True)
class Hasher:
    """Turns a block of texts into bucket numbers: one per token, and one per pair of neighbours."""
    buckets_log2: int = 18

    def features(self, raw: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(buckets, ends): the buckets of all texts, and 0 and the end of each text's run.

        Each text also has an end-of-text token, so that a short text differs from a long one.
        """
        kind = _KIND[raw]
        edge = np.ones(len(raw) + 1, bool)
        edge[1:-1] = kind[1:] != kind[:-1]
        edge[ends] = True
        cuts = np.flatnonzero(edge)
        filled = kind[cuts[:-1]] > 0 if len(raw) else np.zeros(0, bool)
        starts, stops = cuts[:-1][filled], cuts[1:][filled]
        token = run_hashes(raw, starts, stops)
        first = np.searchsorted(starts, ends)
        texts = len(ends) - 1
        # One end-of-text token (0) behind each text's tokens.
        places = np.arange(len(token)) + np.repeat(np.arange(texts), np.diff(first))
        marked = np.zeros(len(token) + texts, np.uint64)
        marked[places] = token
        marked_ends = first + np.arange(texts + 1)
        pair = marked * np.uint64(0xC2B2AE3D27D4EB4F)
        pair[1:] += marked[:-1]
        # A word that follows itself, at once or behind one sign, is the same pair whatever the word.
        pair[1:][marked[1:] == marked[:-1]] = 1
        words = np.zeros(len(marked), bool)
        words[places] = kind[starts] == 1
        words[marked_ends[:-1]] = False  # what stands two places before is in another text
        pair[2:][(marked[2:] == marked[:-2]) & words[2:]] = 2
        both = np.stack([marked, pair], axis=1).reshape(-1) * np.uint64(0xD6E8FEB86659FD93)
        return (both >> np.uint64(64 - self.buckets_log2)).astype(np.int64), marked_ends * 2


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal settings; ``scale`` multiplies the frequencies, so that weights stay small."""
    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 0.02
    l2: float = 0.1
    passes: int = 2
    scale: float = 20.0
    hasher: Hasher = field(default_factory=Hasher)

    def train(self, examples: Iterable[tuple[np.ndarray, np.ndarray, int]]) -> np.ndarray:
        """Weights from (buckets, frequencies, label) examples, in the order given, ``passes`` times."""
        examples, size = list(examples), 1 << self.hasher.buckets_log2
        z, n = np.zeros(size), np.zeros(size)
        for _ in range(self.passes):
            for at, x, label in examples:
                w = self._weights(z[at], n[at])
                gradient = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
                squares = n[at] + gradient * gradient
                z[at] += gradient - (np.sqrt(squares) - np.sqrt(n[at])) / self.alpha * w
                n[at] = squares
        return self._weights(z, n)

    def _weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= self.l1, 0, (np.sign(z) * self.l1 - z) / ((self.beta + np.sqrt(n)) / self.alpha + self.l2))

    def examples(self, raw: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(buckets, frequencies) of each text."""
        buckets, cuts = self.hasher.features(raw, ends)
        for a, b in zip(cuts[:-1], cuts[1:]):
            at, counts = np.unique(buckets[a:b], return_counts=True)
            yield at, counts * (self.scale / (b - a))

    def scores(self, weights: np.ndarray, raw: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each text."""
        buckets, cuts = self.hasher.features(raw, ends)
        dots = np.add.reduceat(weights[buckets], cuts[:-1]) * self.scale / np.diff(cuts)
        return 1 / (1 + np.exp(-np.clip(dots, -30, 30)))


def train_quality(documents: DataFrame, labels: DataFrame, label_column: str = "quality", id_column: str = "doc_id",
                  text_column: str = "text", settings: Ftrl = Ftrl(), max_rows: int = 4000, shards: int = 4) -> np.ndarray:
    """Learn weights for ``Ftrl.scores`` from labelled documents.

    At most ``max_rows`` labelled rows are used, chosen by a hash of the id, which also deals
    them to ``shards``. One set of weights is learned from each shard and their mean is
    returned (a fixed size, so the caller holds it), whatever files the rows come from. Rows with a null label or id are skipped; without
    labelled rows all weights are zero and every score is 0.5.
    """
    sample = (labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label"))
              .where("id is not null and label is not null").orderBy(F.xxhash64("id"), "id").limit(max_rows))
    rows = (documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
            .join(F.broadcast(sample), "id").withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)))
            .repartition(shards, "shard").sortWithinPartitions(F.xxhash64("id"), "id", "text", "label"))

    def learn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = {}
        for batch, raw, ends in text_blocks(batches, "text"):
            for (at, x), label, shard in zip(settings.examples(raw, ends), batch.column("label").to_pylist(), batch.column("shard").to_pylist()):
                examples.setdefault(shard, []).append((at, x, label))
        for shard, found in examples.items():
            yield pa.RecordBatch.from_pydict({"shard": [shard], "weights": [settings.train(found).astype(np.float32).tobytes()]})

    learned = [np.frombuffer(r["weights"], np.float32) for r in sorted(rows.mapInArrow(learn, "shard long, weights binary").collect())]
    return np.mean(learned, axis=0) if learned else np.zeros(1 << settings.hasher.buckets_log2, np.float32)


def score_quality(documents: DataFrame, weights: np.ndarray, id_column: str = "doc_id", text_column: str = "text",
                  settings: Ftrl = Ftrl()) -> DataFrame:
    """(id, score) of every row; the score is the probability of label 1 and depends on the text alone.

    Null and empty texts are scored alike. Other columns of ``documents`` are not read.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, raw, ends in text_blocks(batches, "text", BLOCK_BYTES):
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(settings.scores(weights, raw, ends))], ["id", "score"])

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, score double").withColumnRenamed("id", id_column)


def keep_quality(documents: DataFrame, weights: np.ndarray, threshold: float, text_column: str = "text", settings: Ftrl = Ftrl()) -> DataFrame:
    """The rows of ``documents``, with all their columns, whose score is at least ``threshold``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, raw, ends in text_blocks(batches, text_column):
            yield batch.filter(pa.array(settings.scores(weights, raw, ends) >= threshold))

    return documents.mapInArrow(run, documents.schema)
