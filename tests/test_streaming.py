"""Stream jobs: restart from the checkpoint, out-of-order versions and repeats. Rows are made up for the tests."""

import datetime as dt
import os

from pyspark.sql import functions as F

from conftest import data_root
from reelsim.operators import lsh, quality
from reelsim.sources.tables import RATING_COLUMNS, interactions, load_table
from reelsim.streaming import ratings_stream as rs
from tables import RATINGS_SCHEMA

T0 = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)


def at(days, hours=0):
    return T0 + dt.timedelta(days=days, hours=hours)


def run_in_two_phases(spark, scratch, start, slices, result=""):
    landing, target, ck = f"{scratch}/landing", f"{scratch}/target", f"{scratch}/ck"
    half = len(slices) // 2
    for phase in (slices[:half], slices[half:]):
        for rows in phase:
            spark.createDataFrame(rows, RATINGS_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        start(rs.rating_stream(spark, landing), target, ck).awaitTermination()
    return f"{target}{result}"


def test_latest_ratings_never_go_back(spark, scratch_dir):
    newer = (1, 10, 4.0, at(5), at(5, 1))
    older = (1, 10, 2.0, at(1), at(6))       # an older version that arrives later
    repeat = (2, 20, 3.0, at(2), at(2, 1))
    slices = [[newer, repeat], [repeat], [older, (2, 20, None, at(3), at(7))], [(3, 30, 1.0, None, at(8))]]
    target = run_in_two_phases(spark, scratch_dir, rs.start_rating_log, slices)
    got = {(r.user_id, r.item_id): (r.rating, r.n_versions) for r in rs.read_latest_ratings(spark, target).collect()}
    assert got == {(1, 10): (4.0, 2), (2, 20): (3.0, 1), (3, 30): (1.0, 1)}


def test_files_in_reverse_order_of_loading_lose_nothing(spark, scratch_dir):
    ratings = load_table(spark, os.path.join(data_root(), "sf0.001"), "ratings").select(*RATING_COLUMNS)
    rows = ratings.orderBy(F.desc("loaded_at")).collect()
    slices = [rows[k * len(rows) // 4:(k + 1) * len(rows) // 4] for k in range(4)]
    target = run_in_two_phases(spark, scratch_dir, rs.start_rating_log, slices)
    assert sorted(map(repr, rs.read_latest_ratings(spark, target).collect())) == sorted(map(repr, quality.latest_ratings(ratings).collect()))


def test_item_stats_count_repeats_once_across_batches(spark, scratch_dir):
    row = (1, 10, 4.0, at(1), at(1, 2))
    slices = [[row, (2, 10, 2.0, at(1), at(1, 3))], [row], [(3, 10, None, at(2), at(2))], [(4, 11, 5.0, at(3), at(3))]]
    target = run_in_two_phases(spark, scratch_dir, rs.start_rating_log, slices)
    got = {r.item_id: (r.n_ratings, r.mean_rating) for r in rs.read_item_rating_stats(spark, target).collect()}
    assert got == {10: (2, 3.0), 11: (1, 5.0)}


def test_daily_counts_take_late_rows(spark, scratch_dir):
    slices = [[(1, 10, 4.0, at(100), at(100, 1))], [(2, 10, 3.0, at(101), at(101, 1))],
              [(3, 10, None, at(100, 5), at(200))], [(4, 10, 2.0, None, at(201))]]
    target = run_in_two_phases(spark, scratch_dir, rs.start_daily_rating_counts, slices)
    got = {r.day: (r.n_rows, r.n_rated, r.mean_rating, r.n_late)
           for r in rs.read_result(spark, target, rs.DAILY_SCHEMA).collect()}
    assert got == {at(100).date(): (2, 1, 4.0, 1), at(101).date(): (1, 1, 3.0, 0)}


def test_similar_items_stream_equals_batch(spark, scratch_dir):
    d = os.path.join(data_root(), "sf0.001")
    ratings = load_table(spark, d, "ratings").select(*RATING_COLUMNS).orderBy("loaded_at").collect()
    n = len(ratings)
    slices = [ratings[k * n // 4:(k + 1) * n // 4] for k in range(4)]
    target = run_in_two_phases(spark, scratch_dir, rs.start_similar_items, slices, "/similar")
    streamed = {(r.item_a, r.item_b): r.similarity for r in rs.read_result(spark, target, rs.SIMILAR_SCHEMA).collect()}
    batch = {(r.item_a, r.item_b): r.similarity
             for r in lsh.similar_items(interactions(load_table(spark, d, "ratings"))).collect()}
    assert streamed == batch
