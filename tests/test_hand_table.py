"""Every branch of the neighbourhood models on a table small enough to check by hand."""

import pytest
from pyspark.sql import functions as F

from reelsim.operators import  lsh
from reelsim.sources.tables import RatingData
from tables import hand_pairs, hand_ratings


@pytest.fixture(scope="module")
def data(spark):
    return RatingData(hand_ratings(spark), hand_pairs(spark))


def as_map(df, value="prediction", extra=None):
    cols = ["user_id", "item_id", value] + ([extra] if extra else [])
    return {(r[0], r[1]): tuple(r[2:]) for r in df.select(*cols).collect()}


def test_training_split_leaves_18_rows(data):
    assert data.train.count() == 18


def test_exact_jaccard_pairs(data):
    got = {(r.item_a, r.item_b): r.similarity for r in lsh.exact_similar_items(data.train.select("user_id", "item_id")).collect()}
    assert got == pytest.approx({(10, 20): 1.0, (10, 30): 0.6, (20, 30): 0.6, (40, 50): 0.5})


def test_lsh_finds_identical_and_boundary_pairs(data):
    got = {(r.item_a, r.item_b) for r in lsh.similar_items(data.train.select("user_id", "item_id")).collect()}
    assert (10, 20) in got
    assert got <= {(10, 20), (10, 30), (20, 30), (40, 50)}
