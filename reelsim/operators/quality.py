"""Data quality of the rating log: validation, current versions, repeats and late arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsim.functions.numeric import RATING_SCALE
from reelsim.sources.tables import KEY, RATING_COLUMNS

DAY_SECONDS = 86400


def replicate_rows(df: DataFrame, count_column: str, chunk: int = 1 << 20) -> DataFrame:
    """Each row repeated ``count_column`` times (rows with a count below 1 vanish).

    Counts are cut into chunks of at most ``chunk`` copies; the chunk rows are shuffled
    before the copies are generated, so a row repeated billions of times is written by
    many tasks and no task ever holds a large array.
    """
    keep = [c for c in df.columns if c != count_column]
    n_chunks = F.ceil(F.col(count_column) / F.lit(chunk)).cast("long")
    chunks = (df.where(F.col(count_column) >= 1)
              .select(*keep, F.col(count_column).alias("_c"),
                      F.explode(F.sequence(F.lit(0).cast("long"), n_chunks - 1)).alias("_k")))
    spread = chunks.repartition(*[F.col(c) for c in keep], F.col("_k"))
    size = F.least(F.lit(chunk).cast("long"), F.col("_c") - F.col("_k") * F.lit(chunk))
    return spread.select(*keep, F.explode(F.sequence(F.lit(1).cast("long"), size)).alias("_copy")).drop("_copy")


def validate_ratings(ratings: DataFrame, movies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the log into (clean, quarantine).

    Rules, first failure wins: 'null_rating', 'off_scale' (not a half star in 0.5..5),
    'unknown_item' (not in the catalogue), 'null_ts', 'repeated_row' (a copy of an
    identical row beyond its first). Identical rows are counted once with map-side
    aggregation and judged together: a failing group yields all its copies with the
    reason, a passing group one clean row and its extra copies as 'repeated_row'.
    """
    groups = ratings.groupBy(*RATING_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    catalogue = movies.select(F.col("item_id").alias("_known")).distinct()
    checked = groups.join(catalogue, F.col("item_id") == F.col("_known"), "left")
    reason = (F.when(F.col("rating").isNull(), "null_rating")
              .when(~F.col("rating").isin(*RATING_SCALE), "off_scale")
              .when(F.col("_known").isNull(), "unknown_item")
              .when(F.col("ts").isNull(), "null_ts"))
    checked = checked.withColumn("_r", reason)
    clean = checked.where(F.col("_r").isNull()).select(*RATING_COLUMNS)
    failing = checked.select(*RATING_COLUMNS, F.coalesce("_r", F.lit("repeated_row")).alias("reason"),
                             F.when(F.col("_r").isNull(), F.col("_n") - 1).otherwise(F.col("_n")).alias("_copies"))
    return clean, replicate_rows(failing, "_copies").select(*RATING_COLUMNS, "reason")


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Current version per key among non-null ratings: latest ts (null earliest), then loaded_at,
    then rating; n_versions counts the key's distinct versions."""
    versions = ratings.where(F.col("rating").isNotNull()).select(*RATING_COLUMNS).distinct()
    best = F.max(F.struct(F.col("ts").isNotNull().alias("_has_ts"), "ts", "loaded_at", "rating"))
    return (versions.groupBy(*KEY).agg(best.alias("_v"), F.count(F.lit(1)).alias("n_versions"))
            .select(*KEY, "_v.rating", "_v.ts", "_v.loaded_at", "n_versions"))


def merge_ratings(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """The table of current ratings after new ones have arrived: user_id, item_id, rating, ts and change.

    ``current`` has one row per key. Of several ``incoming`` ratings of a key the latest
    counts (null ts as earliest), then the highest. It replaces the current one only if it
    is later, so merging the same ratings again changes nothing. change is 'inserted',
    'updated' or 'kept'.
    """
    best = F.max(F.struct(F.col("ts").isNotNull().alias("_dated"), "ts", "rating"))
    new = incoming.groupBy(*KEY).agg(best.alias("_new")).select(*KEY, "_new")
    both = current.select(*KEY, F.struct("rating", "ts").alias("_old")).join(new, KEY, "full")
    later = F.col("_new.ts").isNotNull() & (F.col("_old.ts").isNull() | (F.col("_new.ts") > F.col("_old.ts")))
    change = F.when(F.col("_old").isNull(), "inserted").when(F.coalesce(later, F.lit(False)), "updated").otherwise("kept")
    held = lambda name: F.when(F.col("change") == "kept", F.col(f"_old.{name}")).otherwise(F.col(f"_new.{name}")).alias(name)
    return both.withColumn("change", change).select(*KEY, held("rating"), held("ts"), "change")


def duplicate_ratings_report(ratings: DataFrame) -> DataFrame:
    """One row: n_rows, n_distinct_rows, n_repeated_copies, n_keys and n_conflicting_keys
    (keys with at least two distinct non-null ratings)."""
    groups = ratings.groupBy(*RATING_COLUMNS).agg(F.count(F.lit(1)).alias("_c"))
    totals = groups.agg(F.sum("_c").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct_rows"))
    per_key = groups.groupBy(*KEY).agg(F.count_distinct("rating").alias("_nr"))
    keys = per_key.agg(F.count(F.lit(1)).alias("n_keys"),
                       F.count(F.when(F.col("_nr") >= 2, 1)).alias("n_conflicting_keys"))
    return totals.crossJoin(keys).select(
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"), "n_distinct_rows",
        (F.coalesce("n_rows", F.lit(0)) - F.col("n_distinct_rows")).cast("long").alias("n_repeated_copies"),
        "n_keys", "n_conflicting_keys")


def late_ratings(ratings: DataFrame, max_delay_seconds: int = DAY_SECONDS) -> DataFrame:
    """Distinct rows that reached the log more than ``max_delay_seconds`` after their ts,
    with delay_seconds rounded down."""
    delay_us = F.unix_micros("loaded_at") - F.unix_micros("ts")
    return (ratings.select(*RATING_COLUMNS).distinct()
            .where(F.col("ts").isNotNull() & (delay_us > F.lit(max_delay_seconds * 1_000_000)))
            .withColumn("delay_seconds", F.floor(delay_us / F.lit(1_000_000)).cast("long")))
