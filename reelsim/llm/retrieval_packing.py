"""Documents to token sequences in which related texts stand together, by retrieval with BM25.

Token ids are the terms, so document counts for all of them fit a table of the size of the
vocabulary. Documents are dealt to shards by their leading terms, which brings related ones
together, and each shard has an inverted index. The document that opens a window is its
seed: the index returns the seed's best neighbours that are not used yet, and they fill the
window one after another. The last one is cut; its rest opens the next window as its seed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsim.llm.byte_bpe import byte_bpe, token_ids

#: Saturation of repeated terms and weight of a document's length, as usual for BM25.
K1, B = 1.2, 0.75
#: A shard is closed at so many documents or tokens.
SHARD_DOCUMENTS, SHARD_TOKENS = 256, 1 << 20
#: Token ids are stored in 16 bits.
TERMS = 1 << 16


def term_counts(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(terms, times) of one document's 16-bit ids, which has one at least."""
    ordered = np.sort(ids, kind="stable")  # a radix sort
    opens = np.ones(len(ids) + 1, bool)
    np.not_equal(ordered[1:], ordered[:-1], out=opens[1:-1])
    bounds = np.flatnonzero(opens)
    return ordered[bounds[:-1]], bounds[1:] - bounds[:-1]


def leading_terms(ids: np.ndarray) -> int:
    """The three heaviest terms of a document as one number, by which similar documents are sorted together.

    Byte-pair vocabularies list frequent tokens first, so a term's number stands for its rarity here.
    """
    terms, times = term_counts(ids)
    heaviest = np.argsort(-times * np.log(terms + 2.0), kind="stable")[:3]
    return sum(term << shift for term, shift in zip(terms[heaviest].tolist(), (32, 16, 0)))


class TermWeights:
    """BM25 weights from counts over the whole corpus. Terms that half of the documents have weigh nothing."""

    def __init__(self, counts: np.ndarray, documents: int, mean_length: float):
        self.rarity = np.maximum(0, np.log((documents - counts + 0.5) / (counts + 0.5)))
        self.mean_length = max(mean_length, 1)

    def of(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(terms, weights) of one document, without the terms that weigh nothing."""
        terms, times = term_counts(ids)
        weights = self.rarity[terms] * times * (K1 + 1) / (times + K1 * (1 - B + B * len(ids) / self.mean_length))
        return terms[weights > 0], weights[weights > 0]


class Index:
    """Inverted index of the documents of one shard."""

    def __init__(self, documents: list[np.ndarray], weights: TermWeights):
        found = [weights.of(ids) for ids in documents]
        self.terms = [terms for terms, _ in found]
        posted, weight = np.concatenate(self.terms), np.concatenate([w for _, w in found])
        order = np.argsort(posted, kind="stable")
        self.documents = np.repeat(np.arange(len(found)), [len(t) for t in self.terms])[order]
        self.weights = weight[order]
        self.starts = np.searchsorted(posted[order], np.arange(len(weights.rarity) + 1))

    def scores(self, terms: np.ndarray) -> np.ndarray:
        """BM25 score of every document of the shard for a query."""
        first = self.starts[terms]
        sizes = self.starts[terms + 1] - first
        at = np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)
        return np.bincount(self.documents[at], self.weights[at], len(self.terms))


class Windows:
    """Fills one window after another with the documents of shard after shard; only the last window can stay short."""

    def __init__(self, capacity: int, weights: TermWeights):
        self.capacity, self.weights = capacity, weights
        self.window, self.offset, self.seed = 0, 0, np.zeros(0, np.int64)

    def fill(self, documents: list[np.ndarray]) -> Iterator[tuple[int, int, int, int, int]]:
        """(document, start, length, window, offset) of every piece."""
        index, waiting = Index(documents, self.weights), np.ones(len(documents), bool)
        scores = index.scores(self.seed)
        for _ in documents:
            chosen = int(np.argmax(np.where(waiting, scores, -1)))
            waiting[chosen] = False
            start, total, opened = 0, len(documents[chosen]), self.offset == 0
            while start < total:
                length = min(total - start, self.capacity - self.offset)
                yield chosen, start, length, self.window, self.offset
                start, self.offset = start + length, self.offset + length
                if self.offset == self.capacity:
                    self.window, self.offset, opened = self.window + 1, 0, True
            if opened:
                self.seed = index.terms[chosen]
                scores = index.scores(self.seed)


def _split_last(pieces: list[tuple], capacity: int) -> list[tuple]:
    """Divide a short last window into windows whose sizes are powers of two, which need no padding."""
    window, used = pieces[-1][-2], pieces[-1][-1] + pieces[-1][-3]
    if used == capacity:
        return pieces
    out = [p for p in pieces if p[-2] != window]
    bounds = np.cumsum([0] + [1 << b for b in range(used.bit_length() - 1, -1, -1) if used >> b & 1]).tolist()
    for *rest, start, length, _, offset in pieces[len(out):]:
        for k, (low, high) in enumerate(zip(bounds, bounds[1:])):
            a, b = max(offset, low), min(offset + length, high)
            if a < b:
                out.append((*rest, start + a - offset, b - a, window + k, a - low))
    return out


def document_tokens(documents: DataFrame, ranks_path: str, end_id: int = 0, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(key, doc_id, ids) of every row: leading terms, id, and the text's token ids and ``end_id`` as unsigned 16-bit little-endian numbers.

    Null and empty texts are a single end id. Other columns of ``documents`` are not read.
    """
    if max(byte_bpe(ranks_path).n_vocab, end_id + 1) > TERMS:
        raise ValueError(f"only vocabularies of at most {TERMS} tokens are supported")

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(ranks_path)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                ids = [np.append(token_ids(bpe, text.as_py() or ""), end_id).astype("<u2") for text in part.column(1)]
                yield pa.RecordBatch.from_arrays([pa.array(map(leading_terms, ids), pa.int64()), part.column(0), pa.array([x.tobytes() for x in ids], pa.binary())],
                                                 ["key", "doc_id", "ids"])

    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(encode, f"key long, doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids binary")


def pack_related(tokens: DataFrame, capacity: int = 1024) -> DataFrame:
    """All documents as pieces of sequences of ``capacity`` tokens, related documents side by side.

    ``tokens`` is what ``document_tokens`` returns. It is read several times, so write it
    first. Every id lies in exactly one piece. Sequences are full, but for a few whose
    length is a smaller power of two: each task divides its last window into such.

    Returns doc_id, start (ids of the document before the piece), length, ids (unsigned
    32-bit little-endian numbers), doc_tokens, sequence_id and offset. Repeated and null
    ids are kept as documents of their own. An empty table gives no piece.
    """
    kind = tokens.schema["doc_id"].dataType.simpleString()

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(TERMS, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                found[term_counts(np.frombuffer(ids.as_buffer(), "<u2"))[0]] += 1
        met = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(found[met])], ["term", "documents"])

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows, held, size, last = Windows(capacity, weights), [], 0, []

        def out(pieces: list[tuple]) -> pa.RecordBatch:
            task, ids, tokens, start, length, window, offset = zip(*pieces)
            return pa.RecordBatch.from_arrays([
                pa.array(ids, id_type), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                pa.array([t[a:a + n].astype("<u4").tobytes() for t, a, n in zip(tokens, start, length)], pa.binary()), pa.array([len(t) for t in tokens], pa.int64()),
                pa.array([t << 40 | w for t, w in zip(task, window)], pa.int64()), pa.array(offset, pa.int64())],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        def shard() -> list[tuple]:
            return [(*held[i], *place) for i, *place in windows.fill([tokens for *_, tokens in held])]

        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            for task, doc_id, ids in zip(batch.column("task").to_pylist(), batch.column("doc_id").to_pylist(), batch.column("ids")):
                held.append((task, doc_id, np.frombuffer(ids.as_py(), "<u2")))
                size += len(held[-1][-1])
                if len(held) == SHARD_DOCUMENTS or size >= SHARD_TOKENS:
                    pieces, held, size = last + shard(), [], 0
                    # The open window may have to be divided, so its pieces wait.
                    last = [p for p in pieces if p[-2] == windows.window]
                    if len(last) < len(pieces):
                        yield out(pieces[:len(pieces) - len(last)])
        if held:
            last += shard()
        if last:
            yield out(_split_last(last, capacity))

    size = tokens.agg(F.count(F.lit(1)).alias("documents"), F.coalesce(F.avg(F.octet_length("ids") / 2), F.lit(0)).alias("length")).first()
    counts = np.zeros(TERMS, np.int64)
    for row in tokens.select("ids").mapInArrow(count, "term long, documents long").groupBy("term").agg(F.sum("documents").alias("n")).collect():  # at most TERMS rows
        counts[row["term"]] = row["n"]
    weights = TermWeights(counts, size["documents"], size["length"])
    dealt = tokens.repartitionByRange("key", "doc_id").sortWithinPartitions("key", "doc_id").select(F.spark_partition_id().alias("task"), "doc_id", "ids")
    return dealt.mapInArrow(pack, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
