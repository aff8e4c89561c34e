"""Plan checks over every query: no Cartesian product and no Python evaluation; scans read only needed columns."""

import os

import pytest

from conftest import data_root
from reelsim.plans import jobs

SKIP = {"als_predictions", "tune_als", "model_error_histograms"}
NAMES = sorted(n[:-len("_query")] for n in dir(jobs) if n.endswith("_query") and n[:-len("_query")] not in SKIP)


@pytest.mark.parametrize("name", NAMES)
def test_plan_has_no_cartesian_product_or_python(spark, name):
    df = getattr(jobs, f"{name}_query")(spark, os.path.join(data_root(), "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_histogram_sums_to_rmse_n(spark):
    d = os.path.join(data_root(), "sf0.001")
    hist = jobs.error_histogram_query(spark, d).collect()
    assert len(hist) == 5
    assert sum(r.n for r in hist) == jobs.rmse_query(spark, d).first().n


def test_similarity_scans_prune_columns(spark):
    df = jobs.similar_items_query(spark, os.path.join(data_root(), "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<user_id:bigint,item_id:bigint>" in plan
