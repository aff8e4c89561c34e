"""Text sources and sinks: round trips through a scratch folder. Lines are made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

from reelsim.functions.numeric import decimal_text, shortest_double_text


def write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")


@pytest.mark.parametrize("value", [1.0, 0.5, 2 / 3, 0.1 + 0.2, 1e-7, 123456789.125, 5e-324 * 1e10, 0.9999999999999999])
def test_shortest_double_text_reads_back(spark, value):
    got = spark.createDataFrame([(value,)], "v double").select(shortest_double_text(F.col("v")).alias("t")).first().t
    assert "E" not in got and "e" not in got and "." in got
    assert float(got) == value


def test_decimal_text_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(3.3333335,), (4.0,), (0.0000004,), (2.5,)], "v double")
    got = [r.t for r in df.select(decimal_text(F.col("v")).alias("t")).collect()]
    assert got == ["3.333334", "4.0", "0.0", "2.5"]
