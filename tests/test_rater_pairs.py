"""User pairs found where the raters of an item meet: right counts and sums, and no table of pairs to shuffle."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from reelsim.operators import profiles
from tables import ratings_df

RATED = {(u, i): float((u * 7 + i * 3) % 10) / 2 + 0.5 for u in range(1, 30) for i in range(1, 15) if (u * i + u) % 4 == 0 or (i == 3 and u % 5)}
ASKED = [(u, i) for u in range(1, 33) for i in range(1, 16) if (u * 5 + i) % 6 == 0 and (u, i) not in RATED]


def expected_pairs() -> dict:
    found = {}
    for u, i in ASKED:
        for v in {v for v, j in RATED if j == i and v != u}:
            found[u, v] = found.get((u, v), 0) + 1
    return found


def test_users_sharing_an_item_are_counted_without_listing_them(spark):
    train = ratings_df(spark, [(*key, rating) for key, rating in RATED.items()]).select("user_id", "item_id", "rating")
    items = {u: {i for v, i in RATED if v == u} for u, _ in RATED}
    raters = [sum(i == j for _, j in RATED) for i in range(1, 15)]
    counted = profiles.corated_user_pairs(train)
    assert tuple(counted.first()) == (sum(n * (n - 1) // 2 for n in raters), sum(bool(items[u] & items[v]) for u, v in combinations(items, 2)))
    assert tuple(profiles.corated_user_pairs(train.limit(0)).first()) == (0, 0)
