"""Ready jobs over a folder of parquet tables: one function (spark, data_dir) -> DataFrame each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsim.llm import language_id, line_dedup, packing, passage_dedup, quality_classifier, quality_rules, retrieval_packing, simhash, subwords, topk_search, url_filters
from reelsim.session import temporary_tables


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """Stable fold number of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; held_out marks the rest."""
    documents = _table(spark, data_dir, "documents")
    trees = language_id.learn_languages(documents.where(_fold(4) != 2))
    return language_id.predict_languages(documents, trees).select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the three-line passages that occur earlier in the corpus."""
    return line_dedup.drop_repeated_lines(_table(spark, data_dir, "documents")).select("doc_id", "text", "removed_lines")


def subword_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's subword ids, by the 32k BPE model in the folder TOKENIZER_DIR, and the text decoded from them."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return subwords.decode_ids(subwords.encode_texts(_table(spark, data_dir, "documents"), model), model)


QUALITY_THRESHOLD = 0.3


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, learned from four fifths of the labels; held_out marks the rest."""
    documents, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    weights = quality_classifier.train_quality(documents, labels.where(_fold(5) != 0))
    return quality_classifier.score_quality(documents, weights).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's url with the longest fitting rule of ``URL_RULES`` and its verdict."""
    rules = spark.range(1).select(F.inline(F.array(*[
        F.struct(*[F.lit(v).alias(k) for k, v in zip(("host", "path", "verdict"), rule)]) for rule in URL_RULES])))
    return url_filters.judge_urls(_table(spark, data_dir, "pages"), rules)


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the quality rules keep it."""
    return quality_rules.judge_documents(_table(spark, data_dir, "documents"))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash over four-word shingles, and its group at four or fewer differing bits."""
    return simhash.simhash_groups(_table(spark, data_dir, "documents"), shingle_words=4, radius=4)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best inner products for every fiftieth vector, against all others."""
    vectors = _table(spark, data_dir, "embeddings")
    return topk_search.nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as sequences of at most 1024 tokens: each piece's place and the checksum of its ids."""
    return pack_documents(_table(spark, data_dir, "documents"))


def pack_documents(documents: DataFrame) -> DataFrame:
    """Tokenise with the byte-level BPE in the folder TOKENIZER_DIR and pack to 1024 tokens."""
    pieces = packing.token_pieces(documents, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), capacity=1024, end_id=2)
    return packing.pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=1024)


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the passages that occur earlier in the corpus."""
    return passage_dedup.drop_repeated_passages(_table(spark, data_dir, "documents")).select("doc_id", "text", "removed_bytes")


def related_documents_packed(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as full sequences of 1024 tokens, each filled with neighbours of the document that opens it."""
    with temporary_tables(spark) as write:
        ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        tokens = write(retrieval_packing.document_tokens(_table(spark, data_dir, "documents"), ranks, end_id=0), "document-tokens")
        return retrieval_packing.pack_related(tokens, capacity=1024).withColumn("ids_crc32", F.crc32("ids")).drop("ids").checkpoint()
