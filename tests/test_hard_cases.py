"""Lines that must not stop a job, ties and thresholds. All rows are made up for the tests."""

import random
from reelsim.operators import  lsh


def test_pair_exactly_at_the_threshold_is_found(spark):
    rows = [(u, 1) for u in range(20)] + [(u, 2) for u in range(11)]
    inter = spark.createDataFrame(rows, "user_id long, item_id long")
    assert [(r.item_a, r.item_b) for r in lsh.exact_similar_items(inter, 0.55).collect()] == [(1, 2)]
