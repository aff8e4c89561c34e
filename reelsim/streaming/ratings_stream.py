"""Streaming jobs over the rating log, read as arrival files in storage (loaded_at) order.

The rating log job appends what arrives, and current ratings and item statistics are
computed when read. Daily counts and similar items are merged per micro-batch into
versioned snapshot tables (see snapshots.py). Every job takes a checkpoint folder and resumes from it, and a ``state_partitions``
count for its stateful operators (the session's shuffle partition count when None),
which the checkpoint fixes on the first start.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelsim.operators import lsh
from reelsim.operators.quality import latest_ratings
from reelsim.sources.tables import KEY, RATING_COLUMNS
from reelsim.streaming import snapshots

RATING_SCHEMA = "user_id bigint, item_id bigint, rating double, ts timestamp, loaded_at timestamp"
DAY_MICROS = 86_400_000_000


def rating_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """The rating log as a stream of parquet arrival files under ``source_dir``."""
    reader = spark.readStream.schema(RATING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _upsert(key: list[str], root: str):
    """foreachBatch function: replace the rows of the changed keys in the snapshot table."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            if batch.isEmpty():
                return
            prev = snapshots.read_before(spark, root, batch_id)
            merged = batch if prev is None else prev.join(batch.select(*key), key, "left_anti").unionByName(batch)
            snapshots.write_version(merged, root, batch_id)
        finally:
            batch.unpersist()
    return merge


@contextmanager
def _state_partitions(spark: SparkSession, n: int | None):
    """Start a stream with ``n`` state partitions. A stream fixes its state partition count in
    its checkpoint on the first start, and copies the session settings when it starts, so
    the session's own setting is restored right after."""
    if not n:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    old = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield
    finally:
        spark.conf.set(key, old)


def _launch(writer, spark: SparkSession, available_now: bool, state_partitions: int | None) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    with _state_partitions(spark, state_partitions):
        return writer.start()


def _start(df: DataFrame, name: str, checkpoint: str, fn, available_now: bool,
           state_partitions: int | None = None) -> StreamingQuery:
    writer = df.writeStream.queryName(name).outputMode("update").option("checkpointLocation", checkpoint) \
        .foreachBatch(fn)
    return _launch(writer, df.sparkSession, available_now, state_partitions)


def _append_distinct(root: str):
    """foreachBatch function: add the batch's distinct rows to the table as one version."""
    def append(batch: DataFrame, batch_id: int) -> None:
        snapshots.write_version(batch.select(*RATING_COLUMNS).distinct(), root, batch_id)
    return append


def start_rating_log(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True,
                     state_partitions: int | None = None) -> StreamingQuery:
    """Append every arriving rating to the table under ``target``; a replayed batch replaces itself.

    Nothing is held in state or dropped for being late. ``read_latest_ratings`` and
    ``read_item_rating_stats`` give the current results over all rows so far.
    """
    return _start(stream, "rating_log", checkpoint, _append_distinct(target), available_now, state_partitions)


def read_rating_log(spark: SparkSession, target: str) -> DataFrame:
    """All rows appended so far; a row that arrived in several batches is there several times."""
    paths = [snapshots.version_path(target, v) for v in snapshots.committed_versions(spark, target)]
    return spark.read.schema(RATING_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], RATING_SCHEMA)


def read_latest_ratings(spark: SparkSession, target: str) -> DataFrame:
    """Current rating and number of versions per (user, item), whatever the order of arrival."""
    return latest_ratings(read_rating_log(spark, target))


def read_item_rating_stats(spark: SparkSession, target: str) -> DataFrame:
    """n_ratings, mean_rating and last_loaded_at per item over distinct non-null ratings."""
    rated = read_rating_log(spark, target).where(F.col("rating").isNotNull()).distinct()
    return rated.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating"),
                                        F.max("loaded_at").alias("last_loaded_at"))


def start_daily_rating_counts(stream: DataFrame, target: str, checkpoint: str, lateness: str = "181 days",
                              late_after_seconds: int = 86400, available_now: bool = True,
                              state_partitions: int | None = None) -> StreamingQuery:
    """Per UTC day of ts: n_rows (distinct rows), n_rated, mean_rating and n_late, with
    one-day event-time windows that late rows keep updating until the watermark passes."""
    rows = stream.where(F.col("ts").isNotNull()).withWatermark("ts", lateness).dropDuplicates(RATING_COLUMNS)
    late = (F.unix_micros("loaded_at") - F.unix_micros("ts")) > F.lit(late_after_seconds * 1_000_000)
    daily = rows.groupBy(F.window("ts", "1 day").alias("w")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("rating").alias("n_rated"), F.avg("rating").alias("mean_rating"),
        F.count(F.when(late, 1)).alias("n_late"))
    out = daily.select(F.date_from_unix_date(F.floor(F.unix_micros(F.col("w.start")) / F.lit(DAY_MICROS)).cast("int"))
                       .alias("day"), "n_rows", "n_rated", "mean_rating", "n_late")
    return _start(out, "daily_rating_counts", checkpoint, _upsert(["day"], target), available_now, state_partitions)


def _similar_items_step(root: str, threshold: float, num_hashes: int, bands: int):
    """foreachBatch function maintaining interactions, signatures and similar pairs.

    New (user, item) keys update the affected items' signatures by an element-wise min;
    only pairs with an affected item are re-derived (band join against all items, then
    exact verification); all other pairs keep their rater sets and so their result.
    """
    inter_root, sig_root, sim_root = f"{root}/interactions", f"{root}/signatures", f"{root}/similar"

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        versions = [v for v in snapshots.committed_versions(spark, inter_root) if v < batch_id]
        new = batch.select(*KEY).distinct().persist()
        try:
            if new.isEmpty():
                return
            snapshots.write_version(new, inter_root, batch_id)
            all_inter = spark.read.parquet(*[snapshots.version_path(inter_root, v) for v in versions + [batch_id]])
            delta = lsh.signatures_with_sizes(new, num_hashes).select(
                "item_id", F.col("n").alias("_dn"), F.col("signature").alias("_ds"))
            prev_sig = snapshots.read_before(spark, sig_root, batch_id)
            if prev_sig is None:
                sig = delta.select("item_id", F.col("_dn").alias("n"), F.col("_ds").alias("signature"))
            else:
                both = prev_sig.join(delta, "item_id", "full_outer")
                merged_sig = F.when(F.col("signature").isNull(), F.col("_ds")).when(
                    F.col("_ds").isNull(), F.col("signature")).otherwise(
                    F.zip_with("signature", "_ds", lambda x, y: F.least(x, y)))
                sig = both.select("item_id", (F.coalesce("n", F.lit(0)) + F.coalesce("_dn", F.lit(0))).alias("n"),
                                  merged_sig.alias("signature"))
            snapshots.write_version(sig, sig_root, batch_id)
            sig = spark.read.parquet(snapshots.version_path(sig_root, batch_id))
            all_bands = lsh.lsh_bands(sig, num_hashes, bands)
            touched = all_bands.join(delta.select("item_id"), "item_id", "left_semi")
            pairs = lsh.band_pairs(all_bands, threshold, probe_df=touched)
            fresh = lsh.verified_pairs(pairs, all_inter, threshold)
            prev_sim = snapshots.read_before(spark, sim_root, batch_id)
            if prev_sim is None:
                result = fresh
            else:
                affected = delta.select(F.col("item_id").alias("_x"))
                kept = (prev_sim.join(affected, F.col("item_a") == F.col("_x"), "left_anti")
                        .join(affected, F.col("item_b") == F.col("_x"), "left_anti"))
                result = kept.unionByName(fresh)
            snapshots.write_version(result, sim_root, batch_id)
        finally:
            new.unpersist()
    return step


def start_similar_items(stream: DataFrame, target: str, checkpoint: str, threshold: float = 0.5,
                        num_hashes: int = 8, bands: int = 4, available_now: bool = True,
                        state_partitions: int | None = None) -> StreamingQuery:
    """Keep the LSH similar-items table under ``target``/similar current as raters arrive.

    (user, item) keys are de-duplicated by the stream's own state, so each micro-batch
    sees only keys it has not seen before, without scanning the stored interactions.
    """
    keys = stream.select(*KEY).dropDuplicates(KEY)
    writer = keys.writeStream.queryName("similar_items").outputMode("append") \
        .option("checkpointLocation", checkpoint).foreachBatch(_similar_items_step(target, threshold, num_hashes, bands))
    return _launch(writer, stream.sparkSession, available_now, state_partitions)


def read_result(spark: SparkSession, target: str, schema: str) -> DataFrame:
    """The latest committed snapshot of a job's result table (empty with ``schema`` before any)."""
    latest = snapshots.read_latest(spark, target)
    return latest if latest is not None else spark.createDataFrame([], schema)


DAILY_SCHEMA = "day date, n_rows bigint, n_rated bigint, mean_rating double, n_late bigint"
SIMILAR_SCHEMA = "item_a bigint, item_b bigint, similarity double"
