"""The rating service's tables and the standard derived inputs of every model.

Rated keys, distinct test pairs and the training split are defined once here, so every
model, metric and report sees the same rows.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsim.operators.profiles import with_user_totals
from reelsim.session import materialize

RATING_COLUMNS = ["user_id", "item_id", "rating", "ts", "loaded_at"]
KEY = ["user_id", "item_id"]


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one parquet table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def interactions(ratings: DataFrame) -> DataFrame:
    """Who rated what: distinct (user_id, item_id) of every row, rating ignored."""
    return ratings.select(*KEY).distinct()


def rated_keys(ratings: DataFrame) -> DataFrame:
    """One row per (user_id, item_id) with a non-null rating.

    Verbatim repeats are dropped first, then the remaining versions of a key are
    averaged. Both steps aggregate map-side before shuffling, so a key with many
    copies never lands whole in one task.
    """
    versions = (ratings.where(F.col("rating").isNotNull())
                .select(*RATING_COLUMNS).distinct())
    return versions.groupBy(*KEY).agg(F.avg("rating").alias("rating"))


def distinct_pairs(pairs: DataFrame) -> DataFrame:
    """Distinct hold-out pairs (user_id, item_id)."""
    return pairs.select(*KEY).distinct()


def holdout_split(keys: DataFrame, pairs: DataFrame) -> DataFrame:
    """Training rows: rated keys whose key is not a hold-out pair (left anti join)."""
    return keys.join(distinct_pairs(pairs), KEY, "left_anti")


def draw_parts(keys: DataFrame, shares: dict[str, float] | None = None, rest: str = "train", seed: int = 42) -> DataFrame:
    """``keys`` with part, drawn at random: each of ``shares`` with its probability, else ``rest``.

    The draw is a hash of user_id, item_id and the seed alone, so a key stays in its part
    whatever else is in the table.
    """
    shares = {"test": 0.2, "validation": 0.2} if shares is None else shares
    draw = F.pmod(F.xxhash64(*KEY, F.lit(seed)), F.lit(1 << 52)) / float(1 << 52)
    limits = list(accumulate(shares.values()))
    part = F.lit(rest)
    for name, limit in reversed(list(zip(shares, limits))):
        part = F.when(draw < limit, name).otherwise(part)
    return keys.withColumn("part", part)


class RatingData:
    """The standard inputs of a prediction job, derived lazily from the raw tables.

    ``ratings`` and ``test_pairs`` are the raw tables; ``keys`` the rated keys, ``pairs``
    the distinct test pairs and ``train`` the training split.
    """

    def __init__(self, ratings: DataFrame, test_pairs: DataFrame, train: DataFrame | None = None):
        self.ratings = ratings
        self.test_pairs = test_pairs
        self.keys = rated_keys(ratings)
        self.pairs = distinct_pairs(test_pairs)
        self.train = holdout_split(self.keys, self.pairs) if train is None else train

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str) -> "RatingData":
        return cls(load_table(spark, data_dir, "ratings"), load_table(spark, data_dir, "test_pairs"))

    def materialized(self) -> "RatingData":
        """The same inputs with the training split and its users' totals written once to the shared checkpoint folder.

        Models read the training rows many times (counts, both sides of a join, means);
        reading a written columnar table is cheaper than recomputing the split, and it
        cuts the lineage, so a lost executor never re-runs the deduplication.
        """
        return RatingData(self.ratings, self.test_pairs, materialize(with_user_totals(self.train), "training"))
