"""Removal of repeated passages of lines: overlapping windows of three consecutive lines.

Every window of three non-blank lines is hashed. Windows found more than once in the whole
corpus keep their first occurrence; the lines covered by later ones are merged and removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsim.llm.expressions import once

WINDOW_LINES = 3
_FILLED = r"[^ \x09-\x0D]"


def _windows(rows: DataFrame) -> DataFrame:
    """(h1, h2, doc_id, at) of every window; ``at`` counts non-blank lines."""
    line = lambda i, k: F.get("lines", i + k)
    # Two hashes: at 64 bits alone, a corpus of billions of lines has accidental matches.
    hashes = lambda i: F.struct(F.xxhash64(line(i, 0), line(i, 1), line(i, 2)).alias("h1"),
                                F.xxhash64(F.lit(1), line(i, 2), line(i, 1), line(i, 0)).alias("h2"), i.alias("at"))
    return (rows.select("doc_id", F.filter(F.split("text", "\n"), lambda x: x.rlike(_FILLED)).alias("lines"))
            .where(F.size("lines") >= WINDOW_LINES)
            .select("doc_id", F.explode(F.transform(F.sequence(F.lit(0), F.size("lines") - WINDOW_LINES), hashes)).alias("w"))
            .select("w.h1", "w.h2", "doc_id", "w.at"))


def drop_repeated_lines(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without the lines that earlier documents, or the same one further up, already have.

    Earlier means a smaller id, then a smaller position. A window that overlaps its own
    first occurrence, as in a run of equal lines, does not count as a later one. Texts of
    fewer than three non-blank lines have no window and stay as they are; blank lines stay.

    Returns the input columns, one row per input row, with the remaining text, and
    removed_lines (in place of a column of that name). Nulls and empty texts stay as they
    are, rows with a null id too. Rows that repeat an id count as one document.
    """
    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"), F.struct("*").alias("row"))
    windows = _windows(rows.where("doc_id is not null"))
    repeated = (windows.groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "at")).alias("first")).where("n > 1")
                .select("h1", "h2", F.col("first.doc_id").alias("first_doc"), F.col("first.at").alias("first_at")))
    later = windows.join(repeated, ["h1", "h2"]).where((F.col("doc_id") != F.col("first_doc")) | (F.col("at") >= F.col("first_at") + WINDOW_LINES))
    covered = (later.groupBy("doc_id").agg(F.collect_set("at").alias("starts"))
               .select(F.col("doc_id").alias("covered_doc"), F.array_distinct(F.flatten(F.transform(
                   "starts", lambda at: F.sequence(at, at + WINDOW_LINES - 1)))).alias("covered")))
    joined = rows.join(covered, rows["doc_id"] == covered["covered_doc"], "left")

    def rest(lines: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(lines) - 1)
        removed = once(F.filter(places, lambda i: F.get(lines, i).rlike(_FILLED)), lambda filled: F.transform("covered", lambda k: F.get(filled, k)))
        return F.array_join(F.transform(F.array_except(places, removed), lambda i: F.get(lines, i)), "\n")

    text = F.when(F.col("covered").isNull(), F.col("text")).otherwise(once(F.split("text", "\n"), rest))
    return (joined.select(F.col("row").withField(f"`{text_column}`", text).withField("removed_lines", F.coalesce(F.size("covered"), F.lit(0))).alias("row"))
            .select("row.*"))
