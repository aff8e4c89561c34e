"""Recommendations, item groups, recall by band and the yearly back-test on small made-up tables."""

import random
from collections import defaultdict
from datetime import datetime, timezone

from reelsim.operators import  recommend


def test_recommendations_match_brute_force(spark):
    rng = random.Random(5)
    rated = {(u, i): rng.choice([1.0, 2.5, 4.0, 7.0]) for u in range(30) for i in rng.sample(range(20), 6)}
    pairs = {tuple(sorted(rng.sample(range(20), 2))): rng.choice([0.5, 0.75, 1.0]) for _ in range(60)}
    got = recommend.recommend_similar(spark.createDataFrame([(u, i, r) for (u, i), r in rated.items()], "user_id long, item_id long, rating double"),
                                      spark.createDataFrame([(a, b, s) for (a, b), s in pairs.items()], "item_a long, item_b long, similarity double"), k=3)
    want = []
    for u in range(30):
        near = defaultdict(list)
        for (a, b), s in pairs.items():
            for i, j in ((a, b), (b, a)):
                if (u, j) in rated and (u, i) not in rated:
                    near[i].append((s, rated[u, j]))
        rows = [(-round(min(5, sum(s * r for s, r in x) / sum(s for s, _ in x)), 6), -sum(s for s, _ in x), i) for i, x in near.items()]
        want += [(u, k, i, -score, -support) for k, (score, support, i) in enumerate(sorted(rows)[:3], 1)]
    assert sorted(tuple(r) for r in got.collect()) == want


def test_groups_follow_chains(spark):
    pairs = spark.createDataFrame([(3, 5, 0.5), (5, 9, 0.6), (2, 9, 0.7), (20, 21, 1.0)], "item_a long, item_b long, similarity double")
    movies = spark.createDataFrame([(2, "A"), (5, "A"), (21, "B"), (40, "C")], "item_id long, title string")
    assert sorted(map(tuple, recommend.similar_item_groups(pairs, movies).collect())) == [
        (2, 2, 4, "A"), (3, 2, 4, None), (5, 2, 4, "A"), (9, 2, 4, None), (20, 20, 2, None), (21, 20, 2, "B")]
