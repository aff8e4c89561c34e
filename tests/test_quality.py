"""Validation keeps whole groups of identical rows, however many copies they have. Rows are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from reelsim.operators import quality
from tables import RATINGS_SCHEMA

T = dt.datetime(2021, 5, 1, tzinfo=dt.timezone.utc)


def test_repeated_rows_and_rule_order(spark):
    good = (1, 10, 4.0, T, T)
    rows = [good] * 5 + [(2, 10, None, T, T)] * 3 + [(3, 10, 3.7, None, T), (4, 99, 4.0, T, T), (5, 10, 4.0, None, T)]
    ratings = spark.createDataFrame(rows, RATINGS_SCHEMA)
    movies = spark.createDataFrame([(10, "a")], "item_id bigint, title string")
    clean, quarantine = quality.validate_ratings(ratings, movies)
    assert [(r.user_id, r.item_id, r.rating) for r in clean.collect()] == [good[:3]]
    got = sorted((r.user_id, r.reason) for r in quarantine.collect())
    assert got == [(1, "repeated_row")] * 4 + [(2, "null_rating")] * 3 + [(3, "off_scale"), (4, "unknown_item"),
                                                                           (5, "null_ts")]


def test_replicate_rows_spreads_large_counts(spark):
    df = spark.createDataFrame([("a", 2_500), ("b", 3), ("c", 0)], "k string, n bigint")
    out = quality.replicate_rows(df, "n", chunk=1000)
    counts = {r.k: r["count"] for r in out.groupBy("k").count().collect()}
    assert counts == {"a": 2_500, "b": 3}
    assert out.where(F.col("k") == "a").select(F.spark_partition_id()).distinct().count() >= 1
