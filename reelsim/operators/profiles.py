"""Profiles of the rating matrix: sizes, id indexes, adjacency sets, means and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsim.functions.numeric import RATING_SCALE
from reelsim.operators.indexing import dense_index, row_positions
from reelsim.operators.rater_search import count_rater_pairs
from reelsim.session import materialize

USER, ITEM, KEY = "user_id", "item_id", ["user_id", "item_id"]


def entity_counts(ratings: DataFrame) -> DataFrame:
    """One row: n_rows, n_keys (distinct rated keys with a non-null rating), n_users, n_items."""
    rows = ratings.agg(F.count(F.lit(1)).alias("n_rows"))
    keys = ratings.where(F.col("rating").isNotNull()).select(*KEY).distinct().agg(F.count(F.lit(1)).alias("n_keys"))
    users = ratings.select(USER).distinct().agg(F.count(F.lit(1)).alias("n_users"))
    items = ratings.select(ITEM).distinct().agg(F.count(F.lit(1)).alias("n_items"))
    return rows.crossJoin(keys).crossJoin(users).crossJoin(items)


def approx_entity_counts(ratings: DataFrame, log2_size: int = 13) -> DataFrame:
    """Estimated distinct users and items from theta sketches, which are exact for up to about
    half of 2^``log2_size`` ids."""
    return ratings.agg(*[F.round(F.theta_sketch_estimate(F.theta_sketch_agg(column, log2_size))).cast("long").alias(name)
                         for name, column in (("n_users", USER), ("n_items", ITEM))])


def approx_item_raters(ratings: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct raters per item, from mergeable sketches built map-side."""
    return ratings.groupBy(ITEM).agg(F.approx_count_distinct(USER, rsd).cast("long").alias("n_raters"))


def index_ids(ratings: DataFrame) -> DataFrame:
    """kind ('user' or 'item'), id and idx, the id's zero-based ascending rank within its kind."""
    users = dense_index(ratings, USER, "idx").select(F.lit("user").alias("kind"), F.col(USER).alias("id"), "idx")
    items = dense_index(ratings, ITEM, "idx").select(F.lit("item").alias("kind"), F.col(ITEM).alias("id"), "idx")
    return users.unionByName(items)


def user_item_sets(ratings: DataFrame) -> DataFrame:
    """Each user's ascending distinct items (any rating) and their number."""
    return (ratings.groupBy(USER).agg(F.sort_array(F.collect_set(ITEM)).alias("items"))
            .withColumn("n_items", F.size("items").cast("long")))


def item_user_sets(ratings: DataFrame) -> DataFrame:
    """Each item's ascending distinct raters (any rating) and their number."""
    return (ratings.groupBy(ITEM).agg(F.sort_array(F.collect_set(USER)).alias("users"))
            .withColumn("n_users", F.size("users").cast("long")))


def item_user_set_parts(ratings: DataFrame, part_users: int = 10_000) -> DataFrame:
    """Each item's distinct raters (any rating) in parts of about ``part_users``: item_id, part, users (ascending) and n_users.

    An item has as many parts as its number of raters asks for, and a rater is in part
    user_id modulo that number. So the title that nearly everyone rated fills many rows and
    tasks, where one array would hold a tenth of the table.
    """
    inter = ratings.select(*KEY).distinct()
    parts = inter.groupBy(ITEM).agg(F.ceil(F.count(F.lit(1)) / part_users).alias("_parts"))
    return (inter.join(parts, ITEM).groupBy(ITEM, F.pmod(USER, "_parts").alias("part"))
            .agg(F.sort_array(F.collect_list(USER)).alias("users")).withColumn("n_users", F.size("users").cast("long")))


def with_user_totals(train: DataFrame) -> DataFrame:
    """The training rows with user_n and user_sum, the number and sum of the user's ratings.

    A table that has both columns comes back as it is, so they can be stored with it once.
    """
    if {"user_n", "user_sum"} <= set(train.columns):
        return train
    return train.join(train.groupBy(USER).agg(F.count(F.lit(1)).alias("user_n"), F.sum("rating").alias("user_sum")), USER)


def user_means(train: DataFrame) -> DataFrame:
    """user_id, n training keys and mean training rating."""
    return train.groupBy(USER).agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean"))


def item_means(train: DataFrame) -> DataFrame:
    """item_id, n training keys and mean training rating."""
    return train.groupBy(ITEM).agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean"))


def leave_one_out_means(train: DataFrame) -> DataFrame:
    """For every training key (u, i): n_other, u's other training keys, and mean_without, their mean.

    Per-user sums are aggregated once and joined back, instead of a window that would
    hold a heavy user's rows in one buffer.
    """
    others = F.col("user_n") - 1
    return with_user_totals(train).select(
        USER, ITEM, others.alias("n_other"), F.try_divide(F.col("user_sum") - F.col("rating"), others.cast("double")).alias("mean_without"))


def item_popularity(ratings: DataFrame) -> DataFrame:
    """Raters per item, share of all distinct keys, and 1-based rank by raters (ties by id)."""
    inter = ratings.select(*KEY).distinct()
    counts = inter.groupBy(ITEM).agg(F.count(F.lit(1)).alias("n_raters"))
    total = counts.agg(F.sum("n_raters").alias("_total"))
    ranked = row_positions(counts, [F.col("n_raters").desc(), F.col(ITEM).asc()], "_pos")
    return (ranked.crossJoin(total)
            .select(ITEM, "n_raters", (F.col("n_raters") / F.col("_total")).alias("share"),
                    (F.col("_pos") + 1).alias("rank")))


def ratings_per_user_distribution(ratings: DataFrame) -> DataFrame:
    """k (distinct items per user) and n_users with exactly k."""
    per_user = ratings.select(*KEY).distinct().groupBy(USER).agg(F.count(F.lit(1)).alias("k"))
    return per_user.groupBy("k").agg(F.count(F.lit(1)).alias("n_users"))


def rating_value_counts(ratings: DataFrame) -> DataFrame:
    """Every stored rating value (null included) with its row count and whether it is on the half-star scale."""
    counts = ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("n_rows"))
    on_scale = F.when(F.col("rating").isNull(), F.lit(None).cast("boolean")).otherwise(
        F.col("rating").isin(*RATING_SCALE))
    return counts.select("rating", "n_rows", on_scale.alias("on_scale"))


def pair_counts(test_pairs: DataFrame) -> DataFrame:
    """Distinct hold-out pairs with n_rows, how often each is listed."""
    return test_pairs.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_rows"))


def corated_user_pairs(train: DataFrame) -> DataFrame:
    """n_item_pairs = sum over items of n(n-1)/2, and n_distinct_pairs, the unordered user pairs
    sharing at least one training item.

    Every pair of the hot title's raters shares it, which gives C(h, 2) at once. The remaining
    pairs have at least one user outside the hot title; they are counted where they meet, not listed.
    """
    inter = materialize(train.select(*KEY, F.lit(1).alias("rating")).distinct(), "interactions")
    sizes = inter.groupBy(ITEM).agg(F.count(F.lit(1)).alias("n"))
    item_pairs = sizes.agg(F.coalesce(F.sum(F.expr("n * (n - 1) div 2")), F.lit(0))
                           .alias("n_item_pairs"))
    hot = sizes.orderBy(F.col("n").desc(), F.col(ITEM).asc()).limit(1).select(F.col(ITEM).alias("_hot"))
    hot_users = inter.join(F.broadcast(hot), F.col(ITEM) == F.col("_hot")).select(USER)
    hot_pairs = hot_users.agg(F.expr("count(1) * (count(1) - 1) div 2").alias("_h"))
    inter = materialize(with_user_totals(inter).join(hot_users.withColumn("_in", F.lit(True)), USER, "left"), "interactions")
    inside, outside = inter.where("_in"), inter.where("_in is null")
    mixed = count_rater_pairs(inside, outside).withColumnRenamed("n", "_m")
    both = count_rater_pairs(outside, outside).withColumnRenamed("n", "_o")  # each pair from both sides
    return item_pairs.crossJoin(hot_pairs.crossJoin(mixed).crossJoin(both).select(F.expr("_h + _m + _o div 2").alias("n_distinct_pairs")))


def cold_items(movies: DataFrame, train: DataFrame, pairs: DataFrame, ratings: DataFrame) -> DataFrame:
    """Catalogue items without a training rating: n_test_pairs naming them and n_rows of any rating."""
    cold = movies.select(ITEM).distinct().join(train.select(ITEM).distinct(), ITEM, "left_anti")
    tests = pairs.groupBy(ITEM).agg(F.count(F.lit(1)).alias("n_test_pairs"))
    rows = ratings.groupBy(ITEM).agg(F.count(F.lit(1)).alias("n_rows"))
    return (cold.join(tests, ITEM, "left").join(rows, ITEM, "left")
            .select(ITEM, F.coalesce("n_test_pairs", F.lit(0)).alias("n_test_pairs"),
                    F.coalesce("n_rows", F.lit(0)).alias("n_rows")))


def test_pair_coverage(test_pairs: DataFrame, train: DataFrame, keys: DataFrame) -> DataFrame:
    """Per distinct test pair: n_rows, user_known, item_known, warm and has_truth."""
    users = train.select(USER).distinct().withColumn("user_known", F.lit(True))
    items = train.select(ITEM).distinct().withColumn("item_known", F.lit(True))
    truth = keys.select(*KEY).withColumn("has_truth", F.lit(True))
    out = (pair_counts(test_pairs).join(users, USER, "left").join(items, ITEM, "left")
           .join(truth, KEY, "left"))
    uk, ik = F.coalesce("user_known", F.lit(False)), F.coalesce("item_known", F.lit(False))
    return out.select(USER, ITEM, "n_rows", uk.alias("user_known"), ik.alias("item_known"),
                      (uk & ik).alias("warm"), F.coalesce("has_truth", F.lit(False)).alias("has_truth"))
