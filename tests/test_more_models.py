"""Bias, new-account and blended predictions against plain numpy. Ratings are made up for the tests."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_root
from reelsim.operators import biases
from reelsim.plans import cli, jobs
from reelsim.sources.tables import RatingData

RATED, PAIRS = "user_id long, item_id long, rating double", "user_id long, item_id long"


def made_up_ratings(users=40, items=15, seed=3):
    """One title that everybody rated, one user who rated everything, and a user with a single rating."""
    rng = random.Random(seed)
    keys = {(u, i) for u in range(users) for i in rng.sample(range(items), 4)}
    keys |= {(u, 0) for u in range(users)} | {(0, i) for i in range(items)} | {(2 ** 40, 3)}
    return [(u, i, rng.choice([0.5, 2.0, 3.5, 5.0])) for u, i in sorted(keys)]


def solved_biases(rows, reg):
    users, items = (sorted({r[k] for r in rows}) for k in (0, 1))
    mean = np.mean([r[2] for r in rows])
    seen = np.zeros((len(rows), len(users) + len(items)))
    for n, (u, i, _) in enumerate(rows):
        seen[n, users.index(u)] = seen[n, len(users) + items.index(i)] = 1
    found = np.linalg.solve(seen.T @ seen + reg * np.eye(seen.shape[1]), seen.T @ (np.array([r[2] for r in rows]) - mean))
    return mean, dict(zip(users, found)), dict(zip(items, found[len(users):]))


@pytest.mark.parametrize("reg", [3.0, 0.1])
def test_biases_are_the_least_squares_solution(spark, reg):
    rows = made_up_ratings()
    mean, users, items = solved_biases(rows, reg)
    pairs = [(0, 0), (5, 1), (5, 1), (2 ** 40, 0), (999, 2), (7, 999), (999, 999)]
    got = biases.predict_biases(spark.createDataFrame(rows, RATED).repartition(7), spark.createDataFrame(pairs, PAIRS), reg).collect()
    assert sorted((r.user_id, r.item_id) for r in got) == sorted(set(pairs))
    for r in got:
        assert r.prediction == pytest.approx(min(5, max(0, mean + users.get(r.user_id, 0) + items.get(r.item_id, 0))), abs=1e-7)


def test_biases_without_training_rows(spark):
    got = biases.predict_biases(spark.createDataFrame([], RATED), spark.createDataFrame([(1, 2)], PAIRS)).collect()
    assert [tuple(r) for r in got] == [(1, 2, 3.5)]
    with pytest.raises(ValueError):
        biases.fit_biases(spark.createDataFrame([], RATED), reg=0)


def test_new_accounts_are_scored_better_than_by_the_mean(spark):
    d = os.path.join(data_root(), "sf0.01")
    scored = jobs.new_account_predictions_query(spark, d).where("n_known >= 10")
    mean = RatingData.from_dir(spark, d).keys.agg(F.avg("rating")).first()[0]
    n, model, baseline = scored.agg(F.count(F.lit(1)), F.avg((F.col("prediction") - F.col("rating")) ** 2), F.avg((mean - F.col("rating")) ** 2)).first()
    assert n >= 300 and model < baseline


def test_a_stored_model_scores_accounts_without_training(spark, scratch_dir):
    rows = spark.createDataFrame(made_up_ratings(), RATED).selectExpr("*", "CAST(NULL AS TIMESTAMP) ts", "CAST(NULL AS TIMESTAMP) loaded_at")
    rows.write.parquet(f"{scratch_dir}/ratings")
    spark.createDataFrame([(1, "f.csv", 1, "77,3,4.0"), (2, "f.csv", 2, "77,4,2.0"), (3, "f.csv", 3, "77,x,2.0")],
                          "line_id long, file_name string, line_no int, line string").write.parquet(f"{scratch_dir}/lines")
    spark.createDataFrame([(77, 0), (78, 0)], PAIRS).write.parquet(f"{scratch_dir}/pairs")
    cli.main(["train-model", "--ratings", f"{scratch_dir}/ratings", "--out", f"{scratch_dir}/model"])
    score = ["score-accounts", "--model", f"{scratch_dir}/model", "--lines", f"{scratch_dir}/lines", "--pairs", f"{scratch_dir}/pairs", "--out", f"{scratch_dir}/out"]
    outputs = []
    for _ in range(2):
        cli.main(score)
        outputs.append([r.value for r in spark.read.text(f"{scratch_dir}/out/predictions").collect()])
    assert outputs[0] == outputs[1] and [line.rsplit(", ", 1)[0] for line in outputs[0]] == ["77, 0"]
    assert spark.read.parquet(f"{scratch_dir}/out/rejected_lines").count() == 1


def test_bias_command_writes_lines_and_reports(spark, scratch_dir):
    d = os.path.join(data_root(), "sf0.001")
    cli.main(["bias", "--ratings", f"{d}/ratings.parquet", "--pairs", f"{d}/test_pairs.parquet", "--out", f"{scratch_dir}/out"])
    keys = [tuple(map(int, r.value.split(", ")[:2])) for r in spark.read.text(f"{scratch_dir}/out/predictions").collect()]
    assert keys and keys == sorted(set(keys))
    assert float(spark.read.option("header", True).csv(f"{scratch_dir}/out/report_rmse").first().rmse) < 1.5
