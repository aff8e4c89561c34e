"""Lists of titles for users, and groups of titles that count as one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelsim.functions.numeric import round6
from reelsim.operators.components import connected_components


def recommend_similar(ratings: DataFrame, similarities: DataFrame, k: int = 10) -> DataFrame:
    """Each user's ``k`` best unrated items among those similar to an item they rated.

    ``ratings`` has one row per (user_id, item_id), ``similarities`` one per pair (item_a,
    item_b, similarity). score is the similarity-weighted mean of the user's ratings of the
    similar items, within [0, 5]; support the sum of those similarities. Ties go to the higher
    support, then to the lower item_id. Users without a candidate have no row.
    """
    pairs = similarities.select("item_a", "item_b", "similarity")
    both = pairs.union(pairs.select("item_b", "item_a", "similarity")).toDF("item_id", "candidate", "similarity")
    weight = F.col("similarity")
    scored = (ratings.join(both, "item_id").groupBy("user_id", F.col("candidate").alias("item_id"))
              .agg(F.sum(weight).alias("support"), F.sum(weight * F.col("rating")).alias("total"))
              .join(ratings.select("user_id", "item_id"), ["user_id", "item_id"], "left_anti")
              .select("user_id", "item_id", round6(F.greatest(F.lit(0.0), F.least(F.lit(5.0), F.col("total") / F.col("support")))).alias("score"),
                      round6(F.col("support")).alias("support")))
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), F.desc("support"), "item_id")
    return (scored.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k)
            .select("user_id", "position", "item_id", "score", "support"))


def genre_charts(keys: DataFrame, movies: DataFrame, k: int = 10, prior: float = 10) -> DataFrame:
    """The ``k`` best-rated titles of each genre: genre, position, item_id, title, n_ratings and score.

    ``keys`` has one rating per (user_id, item_id). The score is the mean of an item's
    ratings and ``prior`` more at the overall mean, so a few high ratings do not lead. Ties
    go to more ratings, then to the lower item_id. Genre names are compared in lower case.
    """
    totals = keys.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("_sum"))
    mean = totals.agg((F.sum("_sum") / F.sum("n_ratings")).alias("_mean"))
    scored = totals.crossJoin(mean).select("item_id", "n_ratings", round6((F.col("_sum") + prior * F.col("_mean")) / (F.col("n_ratings") + prior)).alias("score"))
    names = F.array_distinct(F.transform(F.split("genres", r"\|"), lambda g: F.lower(F.trim(g))))
    titled = movies.select("item_id", "title", F.explode(F.filter(names, lambda g: g != "")).alias("genre"))
    best = Window.partitionBy("genre").orderBy(F.desc("score"), F.desc("n_ratings"), "item_id")
    return (titled.join(scored, "item_id").withColumn("position", F.row_number().over(best)).where(F.col("position") <= k)
            .select("genre", "position", "item_id", "title", "n_ratings", "score"))


def similar_item_groups(similarities: DataFrame, movies: DataFrame) -> DataFrame:
    """Items linked by chains of similar pairs: item_id, group_id (the group's lowest item_id),
    n_items and the item's title, null when it is not in ``movies``."""
    groups = connected_components(similarities.select(F.col("item_a").alias("a"), F.col("item_b").alias("b"))).toDF("item_id", "group_id")
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("n_items"))
    titles = movies.groupBy("item_id").agg(F.min("title").alias("title"))
    return groups.join(sizes, "group_id").join(titles, "item_id", "left").select("item_id", "group_id", "n_items", "title")
