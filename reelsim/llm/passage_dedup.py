"""Removal of passages that occur in more than one place: paragraph MinHash with exact verification.

A paragraph is a line of text. Its five-word shingles get a MinHash signature, cut into
bands tuned for high recall at the similarity wanted; paragraphs that share a band are
candidates. These are banded once more, more finely; chains of shared fine bands gather them
in blocks, in which every pair is compared by its exact Jaccard similarity. Large blocks are
dealt into tiles, and each pair of tiles returns a spanning forest of its links, never all
pairs. Similar paragraphs form components, of which the first paragraph stays.

Passages copied into other paragraphs are found wherever they start and end, also in the
middle of a sentence. Every run of ``COPIED_WORDS`` words is named by the smallest hash of its ``RUN_WORDS``-word
windows, so equal runs have equal names. Neighbouring runs mostly share a name and form one
stretch; stretches inside a copied passage are equal as a whole. Only where stretches of one
name differ, as at the ends of a copied passage, are their runs looked up one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsim.llm.arrow_text import mix, run_hashes, text_blocks
from reelsim.operators.components import connected_components
from reelsim.session import temporary_tables

SHINGLE_WORDS = 5
RUN_WORDS = 16
#: Copies of so many words are found at any place. Shorter ones are often licence lines and set phrases; they go as whole paragraphs only.
COPIED_WORDS = 40
#: A pair at similarity 0.8 shares one of 5 bands of 2 minima with probability 0.994.
BANDS, BAND_ROWS = 5, 2
#: The second banding, of paragraphs with a candidate: 0.9999 at similarity 0.8, 0.02 at 0.3.
FINE_BANDS, FINE_ROWS = 32, 6
#: Different paragraphs in a tile; two tiles are compared at a time.
TILE_TEXTS = 1024

_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True


class Words:
    """Words of a block of texts: byte ranges, hashes, and where texts and paragraphs start."""

    def __init__(self, raw: np.ndarray, ends: np.ndarray):
        edge = np.ones(len(raw) + 1, bool)
        edge[1:-1] = _WHITE[raw][1:] != _WHITE[raw][:-1]
        edge[ends] = True
        cuts = np.flatnonzero(edge)
        filled = ~_WHITE[raw[cuts[:-1]]]
        self.starts, self.stops = cuts[:-1][filled], cuts[1:][filled]
        self.hashes = run_hashes(raw, self.starts, self.stops)
        self.text = np.searchsorted(ends, self.starts, "right") - 1
        line = np.cumsum(raw == 10)[self.starts]
        self.opens_text = np.append(True, self.text[1:] != self.text[:-1])[:len(self.text)]
        self.opens_paragraph = self.opens_text | np.append(True, line[1:] != line[:-1])[:len(line)]

    def paragraphs(self) -> tuple[np.ndarray, np.ndarray]:
        """First and behind-last word of the paragraphs of at least ``RUN_WORDS`` words."""
        bounds = np.append(np.flatnonzero(self.opens_paragraph), len(self.starts))
        long = np.diff(bounds) >= RUN_WORDS
        return bounds[:-1][long], bounds[1:][long]

    def stretches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(names, first, behind-last word) of the neighbouring runs of ``COPIED_WORDS`` words with one name."""
        runs = len(self.starts) - COPIED_WORDS + 1
        if runs < 1:
            return (np.zeros(0, np.int64),) * 3
        at = np.arange(len(self.starts) - RUN_WORDS + 1)
        names, width, wanted = run_hashes(self.hashes, at, at + RUN_WORDS), 1, COPIED_WORDS - RUN_WORDS + 1
        while width < wanted:  # the minimum of twice as many windows
            step = min(width, wanted - width)
            names, width = np.minimum(names[:-step], names[step:]), width + step
        inside = self.text[:runs] == self.text[COPIED_WORDS - 1:]
        opens = np.append(True, (names[1:] != names[:-1]) | self.opens_text[1:runs] | (inside[1:] != inside[:-1]))
        first = np.flatnonzero(opens)
        last = np.append(first[1:], runs) + COPIED_WORDS - 1
        return names[first][inside[first]], first[inside[first]], last[inside[first]]

    def shingles(self, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(hashes, starts) of the shingles of word runs, run after run."""
        sizes = last - first - SHINGLE_WORDS + 1
        starts = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) + np.repeat(first - starts, sizes)
        return run_hashes(self.hashes, at, at + SHINGLE_WORDS), starts


def _marks(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(keys, hashes of all words, first, behind-last word) under which paragraphs are looked up, one for each band."""
    first, last = words.paragraphs()
    if not len(first):
        return (np.zeros(0, np.int64),) * 4
    shingles, starts = words.shingles(first, last)
    keys = []
    for band in range(BANDS):
        minima = [np.minimum.reduceat(mix(shingles + np.uint64(1 + band * BAND_ROWS + row)), starts) for row in range(BAND_ROWS)]
        keys.append(mix(minima[0] + np.uint64(3) * minima[1] + np.uint64(band)))
    return np.concatenate(keys), np.tile(run_hashes(words.hashes, first, last), BANDS), np.tile(first, BANDS), np.tile(last, BANDS)


def _span(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """A byte range as one number, ordered by start; both parts are below 2**31."""
    return start << 32 | size


def _start(span: Column) -> Column:
    return F.shiftright(span, 32)


def _stop(span: Column) -> Column:
    return _start(span) + span.bitwiseAND(F.lit(2**32 - 1))


def _lookup_rows(rows: DataFrame) -> DataFrame:
    """(stretch, key, whole, doc_id, span) of all paragraphs and stretches; ``whole`` is a hash of all words, ``stretch`` tells the two apart."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, raw, ends in text_blocks(batches, "text"):
            if not len(raw):
                continue
            words = Words(raw, ends)
            names, opens, closes = words.stretches()
            stretches = names, run_hashes(words.hashes, opens, closes), opens, closes
            for stretch, (key, whole, first, last) in enumerate((_marks(words), stretches)):
                text = words.text[first]
                yield pa.RecordBatch.from_pydict({
                    "stretch": np.full(len(key), stretch, bool), "key": key.view(np.int64), "whole": whole.view(np.int64), "doc_id": batch.column("doc_id").take(pa.array(text)),
                    "span": _span(words.starts[first] - ends[text], words.stops[last - 1] - words.starts[first])})

    return rows.select("doc_id", "text").mapInArrow(
        run, f"stretch boolean, key long, whole long, doc_id {rows.schema['doc_id'].dataType.simpleString()}, span long")


def _runs_of(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """(run, check, doc_id, stretch, span) of every run of ``COPIED_WORDS`` words in the stretches ``wanted`` (doc_id, span)."""
    asked = wanted.groupBy("doc_id").agg(F.collect_set("span").alias("at"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, raw, ends in text_blocks(batches, "text"):
            words = Words(raw, ends)
            _, first, last = words.stretches()
            if not len(first):
                continue
            asked_at = [set(at) for at in batch.column("at").to_pylist()]
            text = words.text[first]
            stretch = _span(words.starts[first] - ends[text], words.stops[last - 1] - words.starts[first])
            chosen = np.array([s in asked_at[t] for t, s in zip(text.tolist(), stretch.tolist())])
            first, last, stretch = first[chosen], last[chosen], stretch[chosen]
            sizes = last - first - COPIED_WORDS + 1
            at = np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)
            if len(at):
                text = words.text[at]
                yield pa.RecordBatch.from_pydict({
                    "run": run_hashes(words.hashes, at, at + COPIED_WORDS).view(np.int64),
                    "check": run_hashes(mix(words.hashes), at, at + COPIED_WORDS).view(np.int64), "doc_id": batch.column("doc_id").take(pa.array(text)),
                    "stretch": np.repeat(stretch, sizes), "span": _span(words.starts[at] - ends[text], words.stops[at + COPIED_WORDS - 1] - words.starts[at])})

    return (rows.select("doc_id", "text").join(asked, "doc_id").select("doc_id", "text", "at")
            .mapInArrow(run, f"run long, check long, doc_id {rows.schema['doc_id'].dataType.simpleString()}, stretch long, span long"))


def _later(first: str) -> Column:
    """Whether a row's place is another one than its ``first`` place and does not overlap it."""
    return (F.col("doc_id") != F.col(f"{first}.doc_id")) | (_start(F.col("span")) >= _stop(F.col(f"{first}.span")))


def _copied_runs(rows: DataFrame, stretches: DataFrame, write: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """(doc_id, span) of all runs of ``COPIED_WORDS`` or more words that an earlier place has word for word.

    A stretch that repeats itself, such as one word over and over, is one place. Of equal
    stretches the later ones are copies as a whole, so only the first is looked into.
    Stretches and runs are equal if two hashes are: at scale, one has accidental matches.
    """
    again = stretches.groupBy("key").agg(F.count(F.lit(1)).alias("places")).where("places > 1")
    met = write(stretches.join(again, "key", "left_semi"), "passage-met")
    firsts = write(met.groupBy("key", "whole").agg(F.min(F.struct("doc_id", "span")).alias("first")), "passage-firsts")
    copies = met.join(firsts, ["key", "whole"]).where(_later("first")).select("doc_id", "span")

    differing = firsts.groupBy("key").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    runs = write(_runs_of(rows, firsts.join(differing, "key", "left_semi").select("first.*")), "passage-runs")
    first_runs = (runs.groupBy("run", "check").agg(F.min(F.struct("doc_id", "span", "stretch")).alias("first"), F.count(F.lit(1)).alias("places"))
                  .where("places > 1"))
    other = (F.col("doc_id") != F.col("first.doc_id")) | (F.col("stretch") != F.col("first.stretch"))
    return copies.union(runs.join(first_runs, ["run", "check"]).where(_later("first") & other).select("doc_id", "span"))


def _shingles_of(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """(doc_id, span, shingles): the distinct shingle hashes of the paragraphs in ``wanted`` (doc_id, span)."""
    asked = wanted.groupBy("doc_id").agg(F.collect_set("span").alias("at"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, raw, ends in text_blocks(batches, "text"):
            words = Words(raw, ends)
            first, last = words.paragraphs()
            if not len(first):
                continue
            asked_at = [set(at) for at in batch.column("at").to_pylist()]
            text = words.text[first]
            span = _span(words.starts[first] - ends[text], words.stops[last - 1] - words.starts[first])
            chosen = np.array([s in asked_at[t] for t, s in zip(text.tolist(), span.tolist())])
            first, last, text, span = first[chosen], last[chosen], text[chosen], span[chosen]
            if len(first):
                shingles, starts = words.shingles(first, last)
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id").take(pa.array(text)), "span": span,
                                                  "shingles": [np.unique(s.view(np.int64)) for s in np.split(shingles, starts[1:])]})

    return (rows.select("doc_id", "text").join(asked, "doc_id").select("doc_id", "text", "at")
            .mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, span long, shingles array<long>"))


def _blocks(texts: DataFrame) -> DataFrame:
    """(node, component) of the ``texts`` (text, shingles) that are linked by chains of shared fine bands."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                text, lists = part.column("text").to_numpy(), part.column("shingles")
                sizes = lists.value_lengths().to_numpy().astype(np.int64)
                shingles, starts = lists.flatten().to_numpy().view(np.uint64), np.cumsum(sizes) - sizes
                for band in range(FINE_BANDS):
                    key = np.full(len(text), band, np.uint64)
                    for row in range(FINE_ROWS):
                        salt = np.uint64(1 + BANDS * BAND_ROWS + band * FINE_ROWS + row)
                        key = mix(key * np.uint64(3) + np.minimum.reduceat(mix(shingles + salt), starts))
                    yield pa.RecordBatch.from_pydict({"key": key.view(np.int64), "text": text})

    marks = texts.mapInArrow(run, "key long, text long")
    shared = marks.groupBy("key").agg(F.min("text").alias("low"), F.max("text").alias("high")).where("low <> high")
    return connected_components(marks.join(shared, "key").select(F.col("text").alias("a"), F.col("low").alias("b")))


def similar_in_tile(sizes: np.ndarray, shingles: np.ndarray, similarity: float) -> np.ndarray:
    """For each of some shingle sets, back to back, the number of a set it is linked to by similar pairs; one for each component."""
    n, stops = len(sizes), np.cumsum(sizes)
    _, shingles, places = np.unique(shingles, return_inverse=True, return_counts=True)
    owners, starts = np.repeat(np.arange(n), sizes)[np.argsort(shingles, kind="stable")], np.cumsum(places) - places
    component = np.arange(n)
    for size, stop in zip(sizes, stops):
        own = shingles[stop - size:stop]
        own, shared = own[places[own] > 1], sizes * 0
        for part in np.array_split(own, 1 + (int(places[own].sum()) >> 20)):
            many = places[part]
            shared += np.bincount(owners[np.arange(many.sum()) + np.repeat(starts[part] - np.cumsum(many) + many, many)], minlength=n)
        met = np.unique(component[shared >= similarity * (size + sizes - shared) - 1e-9])
        if len(met) > 1:
            component[np.isin(component, met)] = met[0]
    return component


def _similar_links(texts: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) that connect all similar ``texts`` (text, shingles) of a block.

    Small blocks share a tile; a text of a large one goes to every pair of tiles with its own.
    """
    blocks = _blocks(texts)
    sizes = blocks.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / TILE_TEXTS).cast("int").alias("tiles"))
    shared_tiles = blocks.count() // TILE_TEXTS + 1
    own, other = F.pmod(F.xxhash64("node"), "tiles"), F.col("other")
    dealt = blocks.join(sizes, "component").withColumn("own", own)
    alone = dealt.where("tiles = 1").select("node", F.xxhash64(F.pmod(F.xxhash64("component"), F.lit(shared_tiles))).alias("task"))
    split = (dealt.where("tiles > 1").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).where("own <> other")
             .select("node", F.xxhash64("component", F.least("own", other), F.greatest("own", other)).alias("task")))

    def compare(table: pa.Table) -> pa.Table:
        text, lists = table.column("text").to_numpy(), table.column("shingles").combine_chunks()
        linked = text[similar_in_tile(lists.value_lengths().to_numpy().astype(np.int64), lists.flatten().to_numpy(), similarity)]
        return pa.table({"a": text[linked != text], "b": linked[linked != text]})

    return (alone.union(split).join(texts, F.col("node") == F.col("text")).select("task", "text", "shingles")
            .groupBy("task").applyInArrow(compare, "a long, b long"))


def drop_repeated_passages(documents: DataFrame, similarity: float = 0.8, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without the paragraphs of ``RUN_WORDS`` or more words and the copied passages that an earlier place already has.

    Earlier means a smaller id, then a smaller position. Paragraphs count as the same at a
    Jaccard similarity of ``similarity`` or more over five-word shingles, or when linked by a
    chain of such pairs; runs of ``COPIED_WORDS`` or more words at any place when their words
    are equal.

    Returns the input columns, one row per input row, with the remaining text, and
    removed_bytes (in place of a column of that name). Null and short texts stay as they
    are, rows with a null id too. Rows that repeat an id count as one document.
    """
    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    with temporary_tables(documents.sparkSession) as write:
        named = rows.where("doc_id is not null")
        marks = write(_lookup_rows(named), "passage-marks")
        repeats = (_repeats(named, marks.where("not stretch").drop("stretch"), similarity, write)
                   .union(_copied_runs(named, marks.where("stretch").drop("stretch"), write)))
        spans = repeats.groupBy(F.col("doc_id").alias("span_doc")).agg(F.array_sort(F.collect_set("span")).alias("spans")).checkpoint()

    joined = documents.select(F.col(id_column).alias("doc_id"), F.struct("*").alias("row")).join(spans, F.col("doc_id") == F.col("span_doc"), "left")
    old = F.col("row").getField(text_column).cast("string")
    raw = F.encode(old, "UTF-8")
    state = lambda end, out: F.struct(end.cast("long").alias("end"), out.alias("out"))
    cut = F.aggregate("spans", state(F.lit(0), F.lit(b"")), lambda s, x: state(
        F.greatest(s["end"], _stop(x)),
        F.when(_start(x) > s["end"], F.concat(s["out"], F.substring(raw, s["end"].cast("int") + 1, (_start(x) - s["end"]).cast("int")))).otherwise(s["out"])),
        lambda s: F.decode(F.concat(s["out"], F.substring(raw, s["end"].cast("int") + 1, F.lit(2**31 - 1))), "UTF-8"))
    result = joined.withColumn("rest", F.when(F.col("spans").isNull(), old).otherwise(F.trim(cut)))
    return (result.select(F.col("row").withField(f"`{text_column}`", F.col("rest"))
                          .withField("removed_bytes", F.coalesce(F.octet_length(old) - F.octet_length("rest"), F.lit(0))).alias("row")).select("row.*"))


def _repeats(rows: DataFrame, marks: DataFrame, similarity: float, write: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """(doc_id, span) of every paragraph that an earlier place already has; a span may come more than once."""
    firsts = write(marks.groupBy("key").agg(F.min(F.struct("doc_id", "span", "whole")).alias("first"), F.count(F.lit(1)).alias("places"))
                   .where("places > 1").drop("places"), "passage-keys")
    different = F.col("whole") != F.col("first.whole")
    hits = write(marks.join(firsts, "key").where(_later("first"))
                 .select("doc_id", "span", F.when(different, F.col("first.doc_id")).alias("first_doc"), F.when(different, F.col("first.span")).alias("first_span")),
                 "passage-hits")
    near = hits.where("first_doc is not null").distinct()
    paragraphs = near.select("doc_id", "span").union(near.select("first_doc", "first_span")).distinct()
    shingles = write(_shingles_of(rows, paragraphs).withColumn("text", F.xxhash64("shingles")), "passage-shingles")
    places = shingles.select("doc_id", "span", "text")
    texts = write(shingles.groupBy("text").agg(F.first("shingles").alias("shingles")), "passage-texts")
    groups = connected_components(_similar_links(texts, similarity))
    members = places.join(groups, F.col("text") == F.col("node"), "left").select("doc_id", "span", F.coalesce("component", "text").alias("component"))
    kept = members.groupBy("component").agg(F.min(F.struct("doc_id", "span")).alias("kept"))
    similar = members.join(kept, "component").where(F.struct("doc_id", "span") != F.col("kept")).select("doc_id", "span")
    return hits.where("first_doc is null").select("doc_id", "span").union(similar)
