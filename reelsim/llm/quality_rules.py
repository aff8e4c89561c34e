"""Heuristic quality rules for documents, run as a short-circuit cascade of Spark SQL expressions.

Word, symbol and repetition counts come first. The rules behind them are tried one after
another and stop at the first that rejects; their order comes from a sample, on which each
rule's running time and share of rejections are measured, most rejections per second first.
The order changes only the work, never a verdict.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsim.llm.expressions import once

_GAP = r"[ \x09-\x0D]+"
_SYMBOLS = r"[^#*$%&|<>]+"


@dataclass(frozen=True)
class Rule:
    """A named test that rejects a document; it may use the text and the counts of ``with_counts``."""
    name: str
    rejects: Column


def default_rules(text_column: str = "text") -> list[Rule]:
    """Rules for prose of any language written in words."""
    text, words = F.col(text_column), F.col("n_words")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return [
        Rule("symbols", F.col("n_symbols") * 5 > words),
        Rule("repeated_lines", F.col("n_dup_lines") * 10 > F.size(F.split(text, "\n")) * 5),
        Rule("word_length", (F.col("word_chars") < words * 2) | (F.col("word_chars") > words * 15)),
        Rule("capitals", capitals * 2 > F.col("word_chars")),
        Rule("exclamations", F.length(F.regexp_replace(text, "[^!]+", "")) * 5 > words),
    ]


def with_counts(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words, each over the whole text.

    Words are runs of anything but ASCII white space; n_repeat_words counts the words that
    lie in a three-word window found twice or more. A null text counts as empty.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \x09-\x0D]"))
    counts = once(F.array_remove(F.split(text, _GAP), ""), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"), F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        _repeated_words(words).alias("n_repeat_words")))
    return (documents.withColumns({
        "_counts": counts, "n_symbols": F.length(F.regexp_replace(text, _SYMBOLS, "")).cast("long"),
        "n_dup_lines": once(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")})
        .select("*", "_counts.*").drop("_counts"))


def _repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window found twice or more."""
    window = lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
    windows = F.when(F.size(words) > 3, F.transform(F.sequence(F.lit(0), F.size(words) - 3), window))

    def places(ordered: Column) -> Column:
        same = lambda w, i: F.coalesce(w["h"] == F.get(ordered, i - 1)["h"], F.lit(False)) | F.coalesce(w["h"] == F.get(ordered, i + 1)["h"], F.lit(False))
        return F.array_sort(F.transform(F.filter(ordered, same), lambda w: w["at"]))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - x, F.lit(3))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, n: total + n)

    # Texts without a repeated window, most of them, skip the sort.
    count = lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), once(once(F.sort_array(
        F.transform(w, lambda h, i: F.struct(h.alias("h"), i.alias("at")))), places), covered))
    return F.coalesce(once(windows, count), F.lit(0).cast("long"))


def order_rules(counted: DataFrame, rules: list[Rule]) -> list[Rule]:
    """Sort rules by rejections per second of running time on a sample with its counts.

    A rule's time is the shorter of two runs, without what a run takes that tests nothing.
    """
    sample = counted.cache()
    try:
        sample.count()

        def run(test: Column) -> tuple[int, float]:
            began = time.perf_counter()
            return sample.where(test).count(), time.perf_counter() - began

        least = min(run(F.col("n_words") < 0)[1] for _ in range(2))

        def gain(rule: Rule) -> float:
            (rejected, first), (_, second) = run(rule.rejects), run(rule.rejects)
            return (rejected + 1) / max(min(first, second) - least, 1e-3)

        return sorted(rules, key=gain, reverse=True)
    finally:
        sample.unpersist()


def judge_documents(documents: DataFrame, rules: list[Rule] | None = None, id_column: str = "doc_id",
                    text_column: str = "text", sample_rows: int = 300) -> DataFrame:
    """The counts and the verdict of every document.

    A document fails the base test with fewer than 50 words or with more than half of its
    words in repeated windows; the rules are tried only on documents that pass it.

    Returns one row per input row: the id, the counts, base_failed, kept, and rejected_by
    (``base``, else the first of ``rules`` that rejects, in the order given, or null). The
    cascade is ordered on ``sample_rows`` documents, chosen by a hash of the id. Null and empty texts have no words
    and fail the base test. Other columns of ``documents`` are not read.
    """
    rules = default_rules("text") if rules is None else rules
    texts = documents.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    chosen = texts.select("doc_id").orderBy(F.xxhash64("doc_id")).limit(sample_rows).distinct()
    ordered = order_rules(with_counts(texts.join(F.broadcast(chosen), "doc_id").limit(sample_rows)), rules)
    base = (F.col("n_words") < 50) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)
    kept, name = F.when(base, False), F.when(F.col("base_failed"), "base")
    for rule in ordered:
        kept = kept.when(rule.rejects, False)
    for rule in rules:
        name = name.when(rule.rejects, rule.name)
    judged = (with_counts(texts).withColumns({"base_failed": base, "kept": kept.otherwise(True)})
              .withColumn("rejected_by", F.when(~F.col("kept"), name)))
    return judged.select(F.col("doc_id").alias(id_column), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "rejected_by")
