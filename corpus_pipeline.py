"""From raw documents to packed token sequences, in five stages.

Each stage takes (spark, docs, data_dir) and works on all documents that the one before
kept. All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsim.llm import line_dedup, passage_dedup, quality_classifier, queries, simhash
from reelsim.session import temporary_tables


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier, trained on the labels table, rejects."""
    weights = quality_classifier.train_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return quality_classifier.keep_quality(docs, weights, queries.QUALITY_THRESHOLD)


def _still_filled(rows: DataFrame, removed: str, columns: list[str]) -> DataFrame:
    """Drop the documents of which nothing is left, and count the characters of the changed ones anew."""
    changed = F.col(removed) > 0
    rows = rows.where(~changed | F.col("text").rlike(r"[^ \x09-\x0D]"))
    return rows.withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars")).cast("long")).select(columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove three-line passages that occur earlier in the corpus."""
    return _still_filled(line_dedup.drop_repeated_lines(docs), "removed_lines", docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each SimHash group."""
    groups = simhash.simhash_groups(docs, shingle_words=4, radius=4)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove paragraphs and runs of sentences that occur earlier in the corpus."""
    return _still_filled(passage_dedup.drop_repeated_passages(docs), "removed_bytes", docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise and pack: the place of every piece of text in sequences of 1024 tokens."""
    return queries.pack_documents(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("repeated_lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's result is written once and read by the next."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    with temporary_tables(spark) as write:
        for name, stage in STAGES[:-1]:
            docs = write(stage(spark, docs, data_dir), name)
        return STAGES[-1][1](spark, docs, data_dir).checkpoint()
