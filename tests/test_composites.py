"""Composite reports agree with their parts; approximate counts stay within their error bounds."""

import math
import os

import pytest

import compare
from conftest import data_root
from reelsim.plans import jobs, oracles

MODELS = ["user_cf_top10", "user_cf_all_neighbors", "user_cf_negative_offsets", "item_cf_lsh", "item_cf_exact",
          "item_cf_from_file", "item_cf_top_k"]


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.001")


def _truth(con):
    rated = oracles.sql("holdout_split").replace("SELECT user_id, item_id, rating FROM train",
                                                  "SELECT user_id, item_id, rating FROM rk")
    return {(u, i): r for u, i, r in con.execute(rated).fetchall()}


def test_approx_entity_counts_within_bounds(spark):
    d = os.path.join(data_root(), "sf0.01")
    exact = jobs.entity_counts_query(spark, d).first()
    approx = jobs.approx_entity_counts_query(spark, d).first()
    for name in ("n_users", "n_items"):
        e, a = exact[name], approx[name]
        assert a == e if e < 1000 else abs(a - e) <= 0.05 * e


def test_approx_item_raters_within_bounds(spark):
    d = os.path.join(data_root(), "sf0.01")
    exact = {r.item_id: r.n_raters for r in jobs.item_popularity_query(spark, d).collect()}
    approx = {r.item_id: r.n_raters for r in jobs.approx_item_raters_query(spark, d).collect()}
    assert approx.keys() == exact.keys()
    close = sum(1 for k in exact if abs(approx[k] - exact[k]) <= 0.1 * exact[k])
    assert close >= 0.95 * len(exact)
    hot = max(exact, key=exact.get)
    assert abs(approx[hot] - exact[hot]) <= 0.05 * exact[hot]
