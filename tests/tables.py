"""Small tables built by the tests. All ids and ratings are made up for the tests."""

from __future__ import annotations

RATINGS_SCHEMA = "user_id bigint, item_id bigint, rating double, ts timestamp, loaded_at timestamp"

# The hand-checkable table: (user, item, rating); the seven hold-out cells are in HOLDOUT.
HAND_TABLE = [
    (1, 10, 5.0), (1, 20, 3.0), (1, 30, 4.0), (1, 40, 5.0), (1, 50, 2.0),
    (2, 10, 4.0), (2, 20, 2.0), (2, 30, 3.0), (2, 40, 5.0), (2, 50, 1.0),
    (3, 10, 1.0), (3, 20, 5.0), (3, 30, 2.0), (3, 40, 1.0),
    (4, 10, 3.0), (4, 20, 3.0), (4, 40, 2.0), (4, 60, 4.0),
    (5, 10, 4.5), (5, 20, 4.0), (5, 30, 5.0), (5, 70, 3.0),
    (6, 20, 2.0), (6, 80, 4.0),
    (7, 40, 4.0),
]
HOLDOUT = [(1, 40), (1, 50), (3, 30), (4, 40), (5, 70), (6, 20), (7, 40)]


def hand_ratings(spark):
    return spark.createDataFrame([(u, i, r, None, None) for u, i, r in HAND_TABLE], RATINGS_SCHEMA)


def hand_pairs(spark):
    return spark.createDataFrame(HOLDOUT, "user_id bigint, item_id bigint")


def ratings_df(spark, rows):
    """rows of (user, item, rating) with empty timestamps."""
    return spark.createDataFrame([(u, i, r, None, None) for u, i, r in rows], RATINGS_SCHEMA)
