"""Every query with reference SQL gives the same rows in Spark and in DuckDB."""

import os

import pytest

import compare
from conftest import data_root
from reelsim.plans import jobs, oracles

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", oracles.names())
def test_query_matches_reference_sql(spark, name, folder):
    d = os.path.join(data_root(), folder)
    if not os.path.isdir(d):
        pytest.skip(f"{folder} not present")
    got = compare.spark_rows(getattr(jobs, f"{name}_query")(spark, d))
    want = compare.duck_rows(compare.duck(d), oracles.sql(name))
    assert compare.diff(got, want) == ""
