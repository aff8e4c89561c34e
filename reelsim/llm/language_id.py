"""Language identification by prediction by partial matching (PPM) over bytes.

For every language a tree of byte contexts of varying order is learned. A byte seen in
its context has its frequency there as probability; one never seen there costs an escape
and is predicted from the next shorter context, without the bytes already ruled out, down
to a uniform distribution. The statistics are frozen after learning, so the code length
of every byte in every context is a table entry and a text's code length is a sum. The
language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelsim.llm.arrow_text import sums_by_text, text_blocks

UNKNOWN = "und"


@dataclass(frozen=True)
class ContextTrees:
    """Frozen context trees of several languages over one set of contexts.

    ``symbol`` maps a byte to its symbol (0: never seen). ``child[node, symbol]`` is the
    context one byte longer; a node's second half, from ``nodes`` on, marks that no longer
    context exists. ``bits[node * symbols + symbol]`` has the code length per language.
    """
    languages: list[str]
    order: int
    symbol: np.ndarray
    child: np.ndarray
    bits: np.ndarray

    @property
    def nodes(self) -> int:
        return len(self.child) // 2

    def code_lengths(self, raw: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Bits of each text under each language."""
        symbols = self.symbol[raw]
        node, width = np.zeros(len(raw), np.int64), self.child.shape[1]
        starts, flat = ends[:-1], self.child.reshape(-1)
        for back in range(1, min(self.order, len(raw)) + 1):
            before = np.zeros(len(raw), np.int64)
            before[back:] = symbols[:-back]
            for k in range(back):  # a text's first bytes have shorter contexts
                before[(starts + k)[starts + k < len(raw)]] = 0
            node = flat[node * width + before]
        return sums_by_text(self.bits[(node % self.nodes) * width + symbols], ends)


def build_trees(counts: list[tuple[str, bytes, int, int]], languages: list[str], order: int) -> ContextTrees:
    """Freeze (language, context, byte, count) rows; with a context, its shorter ends must be there too."""
    seen = sorted({byte for _, _, byte, _ in counts})
    symbol = np.zeros(256, np.int64)
    symbol[seen] = np.arange(1, len(seen) + 1)
    contexts = sorted({context for _, context, _, _ in counts} | {b""}, key=lambda c: (len(c), c))
    number = {context: i for i, context in enumerate(contexts)}
    nodes, width = len(contexts), len(seen) + 1
    child = np.repeat(np.arange(2 * nodes)[:, None], width, axis=1)
    child[:nodes] += nodes
    for context, i in number.items():
        if context:
            child[number[context[1:]], symbol[context[0]]] = i
    table = np.zeros((nodes, width, len(languages)))
    column = {language: i for i, language in enumerate(languages)}
    for language, context, byte, n in counts:
        table[number[context], symbol[byte], column[language]] = n
    # Symbol 0 stands for all bytes never seen, which share its probability; at order -1 all bytes have the same.
    uniform = np.full((width, len(languages)), 1 / 256)
    uniform[0] = (256 - len(seen)) / 256
    chance = np.zeros_like(table)
    for context, i in number.items():
        shorter = chance[number[context[1:]]] if context else uniform
        here, found = table[i], table[i] > 0
        total, kinds = here.sum(axis=0), found.sum(axis=0)
        rest = np.where(found, 0, shorter)
        escape = np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1)
        left = rest.sum(axis=0)
        chance[i] = here / np.maximum(total + kinds, 1) + escape * rest / np.where(left > 0, left, 1)
    chance[:, 0] /= max(1, 256 - len(seen))
    bits = -np.log2(np.maximum(chance, 1e-12)).astype(np.float32)
    return ContextTrees(languages, order, symbol, child.astype(np.int32), bits.reshape(nodes * width, len(languages)))


def learn_languages(documents: DataFrame, lang_column: str = "lang", id_column: str = "doc_id", text_column: str = "text",
                    order: int = 3, rows_per_language: int = 400, max_contexts: int = 6000) -> ContextTrees:
    """Learn context trees from the texts with a language.

    At most ``rows_per_language`` texts of each language are used, chosen by a hash of the
    id, and the ``max_contexts`` most frequent contexts are kept. Rows with a null id, text
    or language are skipped.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(lang_column).cast("string").alias("lang"), F.col(text_column).cast("string").alias("text")).dropna()
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = rows.select("id", "lang").withColumn("n", F.row_number().over(by_hash)).where(F.col("n") <= rows_per_language).select("id")
    sample = rows.join(F.broadcast(chosen), "id", "left_semi")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, raw, ends in text_blocks(batches, "text"):
            codes, langs = np.unique(np.array(batch.column("lang").to_pylist(), object).astype(str), return_inverse=True)
            lang = np.repeat(langs, np.diff(ends))
            at = np.arange(len(raw)) - np.repeat(ends[:-1], np.diff(ends))
            key = raw.astype(np.int64)
            for length in range(order + 1):
                if length:  # the byte ``length`` places back joins the key above the others
                    key[length:] += raw[:-length].astype(np.int64) << (8 * length)
                inside = at >= length
                grams, n = np.unique(key[inside] | lang[inside].astype(np.int64) << 40, return_counts=True)
                yield pa.RecordBatch.from_pydict({"lang": pa.array(codes[grams >> 40].tolist(), pa.string()), "length": pa.array(np.full(len(n), length, np.int32)),
                                                  "gram": pa.array(grams & ((1 << 40) - 1)), "n": pa.array(n.astype(np.int64))})

    counts = (sample.mapInArrow(count, "lang string, length int, gram long, n long").groupBy("lang", "length", "gram").agg(F.sum("n").alias("n"))
              .withColumn("context", F.shiftright("gram", 8)))
    # A context is at least as frequent as any longer one that ends in it, so the most frequent ones form a tree.
    common = counts.groupBy("length", "context").agg(F.sum("n").alias("total")).orderBy(F.desc("total"), "length", "context").limit(max_contexts)
    kept = counts.join(F.broadcast(common), ["length", "context"]).select("lang", "length", "gram", "n").collect()
    table = [(r["lang"], (r["gram"] >> 8).to_bytes(r["length"], "big"), r["gram"] & 255, r["n"]) for r in kept]
    return build_trees(table, sorted({r["lang"] for r in kept}), order)


def predict_languages(documents: DataFrame, trees: ContextTrees, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, lang_pred, score) of every row, from the text alone.

    score is the winner's share of the probabilities that the languages give the whole
    text. Texts that are null or have no letter get ``und`` and score 0, and so do all if no
    language was learned. Ties go to the first language in alphabetical order. Other
    columns of ``documents`` are not read.
    """
    letter = np.zeros(256, np.uint8)
    letter[[*range(65, 91), *range(97, 123)]] = 1

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, raw, ends in text_blocks(batches, "text"):
            worded = sums_by_text(letter[raw], ends) > 0
            for i in np.flatnonzero(~worded & (np.diff(ends) > 0)):
                worded[i] = any(c.isalpha() for c in bytes(raw[ends[i]:ends[i + 1]]).decode("utf-8", "replace"))
            if trees.languages:
                lengths = trees.code_lengths(raw, ends)
                best = lengths.argmin(axis=1)
                score = 1 / np.exp2(np.maximum(lengths.min(axis=1, keepdims=True) - lengths, -1000)).sum(axis=1)
                names = np.array(trees.languages, object)[best]
            else:
                worded[:], score, names = False, np.zeros(len(worded)), np.full(len(worded), UNKNOWN, object)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(np.where(worded, names, UNKNOWN).tolist(), pa.string()),
                                              pa.array(np.where(worded, score, 0.0))], ["id", "lang_pred", "score"])

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, lang_pred string, score double").withColumnRenamed("id", id_column)
