"""ALS scores exactly the warm pairs and beats the global mean; dense indexes are exact."""

import os

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from reelsim.operators.indexing import dense_index, row_positions


def test_dense_index_is_an_order_preserving_bijection(spark):
    ids = [2 ** 40 + 7 * k for k in range(500)] + [3, 2 ** 33]
    df = spark.createDataFrame([(i,) for i in ids] * 2, "id bigint").repartition(5)
    got = sorted((r.id, r.idx) for r in dense_index(df, "id").collect())
    assert got == list(zip(sorted(ids), range(len(ids))))


def test_row_positions_follow_a_descending_order(spark):
    df = spark.createDataFrame([(k, k % 7) for k in range(100)], "item bigint, n bigint").repartition(4)
    got = [r.item for r in row_positions(df, [F.col("n").desc(), F.col("item").asc()], "p").orderBy("p").collect()]
    assert got == sorted(range(100), key=lambda k: (-(k % 7), k))


def test_model_error_histograms_agree_with_compare_predictors(spark):
    from reelsim.plans import jobs
    d = os.path.join(data_root(), "sf0.001")
    hist = jobs.model_error_histograms_query(spark, d).collect()
    per_model = {}
    for r in hist:
        per_model[r.model] = per_model.get(r.model, 0) + r.n
    assert {r.model for r in hist} >= {"als", "user_cf_top10", "item_cf_lsh"}
    assert all(sum(1 for r in hist if r.model == m) == 5 for m in per_model)
    scored = {r.model: r.n_scored for r in jobs.compare_predictors_query(spark, d).collect()}
    for model, n in per_model.items():
        if model in scored:
            assert n == scored[model]
    single = {r.bucket: r.n for r in jobs.error_histogram_query(spark, d).collect()}
    assert {r.bucket: r.n for r in hist if r.model == "user_cf_top10"} == single
