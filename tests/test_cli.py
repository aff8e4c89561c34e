"""Command-line jobs write sorted prediction lines, reports and quarantine tables. Inputs are made up for the tests."""

import os

from reelsim.plans import cli
from tables import HAND_TABLE, HOLDOUT


def write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")


def test_user_and_item_cf_jobs_round_trip(spark, scratch_dir):
    ratings = os.path.join(scratch_dir, "in", "ratings.csv")
    pairs = os.path.join(scratch_dir, "in", "pairs.csv")
    write(ratings, ["userId,movieId,rating,timestamp"] + [f"{u},{i},{r},0" for u, i, r in HAND_TABLE])
    write(pairs, ["userId,movieId"] + [f"{u},{i}" for u, i in HOLDOUT])
    out = os.path.join(scratch_dir, "user")
    cli.main(["user-cf", "--ratings", ratings, "--pairs", pairs, "--out", out, "--format", "csv"])
    lines = [r.value for r in spark.read.text(f"{out}/predictions").collect()]
    assert lines == ["1, 40, 5.0", "1, 50, 4.0", "3, 30, 2.333333", "4, 40, 3.333333", "5, 70, 4.5",
                     "6, 20, 4.0", "7, 40, 3.5"]
    hist = spark.read.option("header", True).csv(f"{out}/report_histogram").collect()
    assert [int(r.n) for r in sorted(hist, key=lambda r: int(r.bucket))] == [3, 2, 2, 0, 0]
    sims = os.path.join(scratch_dir, "in", "sims.txt")
    write(sims, ["20, 10, 1.0", "10, 30, 0.6", "20, 30, 0.6", "40, 50, 0.5"])
    out2 = os.path.join(scratch_dir, "item")
    cli.main(["item-cf", "--ratings", ratings, "--pairs", pairs, "--out", out2, "--format", "csv",
              "--similarities", sims])
    lines = [r.value for r in spark.read.text(f"{out2}/predictions").collect()]
    assert lines[2] == "3, 30, 3.0" and lines[5] == "6, 20, 3.4"


def test_ingest_is_repeatable(spark, scratch_dir):
    rows = [(1, "f.csv", 1, "userId,movieId,rating"), (2, "f.csv", 2, "1,10,4.0"), (3, "f.csv", 3, "junk")]
    src = os.path.join(scratch_dir, "lines")
    spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, line string").write.parquet(src)
    out = os.path.join(scratch_dir, "out")
    for _ in range(2):
        cli.main(["ingest", "--lines", src, "--out", out])
    assert [(r.user_id, r.item_id, r.rating, r.n_lines) for r in spark.read.parquet(f"{out}/ratings").collect()] == [
        (1, 10, 4.0, 1)]
    assert [(r.line_no, r.reason) for r in spark.read.parquet(f"{out}/rejected_lines").collect()] == [(3, "field_count")]


def test_tune_als_job_writes_grid_and_report(spark, scratch_dir):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = os.path.join(scratch_dir, "tune")
    cli.main(["tune-als", "--ratings", f"{d}/ratings.parquet", "--pairs", f"{d}/test_pairs.parquet", "--out", out])
    grid = spark.read.option("header", True).csv(f"{out}/grid").collect()
    assert len(grid) == 9 and sum(r.is_best == "true" for r in grid) == 1
    rmse = spark.read.option("header", True).csv(f"{out}/report_rmse").first()
    assert int(rmse.n) > 0 and float(rmse.rmse) > 0


def account_lines(spark, path):
    """Accounts 1 to 9 rate titles 10 and 20 alike; only the even ones also know 30."""
    lines = ["userId,movieId,rating"] + [f"{u},{i},{1 + u % 5}" for u in range(1, 10) for i in (10, 20, 30) if i < 30 or u % 2 == 0] + ["x,10,4", "7,10"]
    spark.createDataFrame([(n, "f.csv", n, line) for n, line in enumerate(lines, 1)], "line_id bigint, file_name string, line_no int, line string").write.parquet(path)


def read_twice(run, read):
    run()
    first = read()
    run()
    assert read() == first
    return first


def test_recommendations_from_account_lines(spark, scratch_dir):
    lines, out = f"{scratch_dir}/accounts", f"{scratch_dir}/out"
    account_lines(spark, lines)
    read = lambda: sorted(map(tuple, spark.read.parquet(f"{out}/recommendations").select("user_id", "position", "item_id").collect()))
    found = read_twice(lambda: cli.main(["recommend", "--lines", lines, "--out", out, "--threshold", "0.4", "--hashes", "12", "--bands", "12"]), read)
    assert found == [(u, 1, 30) for u in (1, 3, 5, 7, 9)]
    assert sorted(r.reason for r in spark.read.parquet(f"{out}/rejected_lines").collect()) == ["bad_id", "field_count"]


def test_similar_items_from_lines_and_from_ratings(spark, scratch_dir):
    lines, out = f"{scratch_dir}/accounts", f"{scratch_dir}/out"
    account_lines(spark, lines)
    read = lambda: [r.value for r in spark.read.text(f"{out}/similar_items").collect()]
    assert read_twice(lambda: cli.main(["similar-items-from-lines", "--lines", lines, "--out", out, "--threshold", "0.9"]), read) == ["10, 20, 1.0"]
    cli.main(["ingest", "--lines", lines, "--out", out])
    assert read_twice(lambda: cli.main(["similar-items", "--ratings", f"{out}/ratings", "--out", out, "--threshold", "0.9"]), read) == ["10, 20, 1.0"]


def test_als_and_validate_jobs(spark, scratch_dir):
    d, out = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), f"{scratch_dir}/out"
    cli.main(["als", "--ratings", f"{d}/ratings.parquet", "--pairs", f"{d}/test_pairs.parquet", "--out", out, "--iterations", "2"])
    lines = [tuple(r.value.split(", ")) for r in spark.read.text(f"{out}/predictions").collect()]
    assert lines and lines == sorted(lines, key=lambda x: (int(x[0]), int(x[1]))) and all(-5 < float(x[2]) < 10 for x in lines)
    read = lambda: (spark.read.parquet(f"{out}/clean").count(), spark.read.parquet(f"{out}/quarantine").count())
    clean, failed = read_twice(lambda: cli.main(["validate", "--ratings", f"{d}/ratings.parquet", "--movies", f"{d}/movies.parquet", "--out", out]), read)
    assert failed > 0 and clean > 10 * failed


def test_merged_table_is_the_next_current_table(spark, scratch_dir):
    lines, current = f"{scratch_dir}/lines", f"{scratch_dir}/current"
    spark.createDataFrame([(n, "f.csv", n, x) for n, x in enumerate(["1,10,4.0,200", "1,20,2.0,50", "1,20,3.0,50", "2,10,5.0", "3,10,1.0,900"], 1)],
                          "line_id bigint, file_name string, line_no int, line string").write.parquet(lines)
    spark.sql("SELECT * FROM VALUES (1L, 10L, 1.0D, timestamp_seconds(100)), (1L, 20L, 1.0D, timestamp_seconds(50)), (2L, 10L, 1.0D, NULL), (9L, 9L, 2.0D, NULL) "
              "AS t(user_id, item_id, rating, ts)").write.parquet(current)
    cli.main(["merge", "--current", current, "--lines", lines, "--out", f"{scratch_dir}/a"])
    cli.main(["merge", "--current", f"{scratch_dir}/a/ratings", "--lines", lines, "--out", f"{scratch_dir}/b"])
    a, b = ({(r.user_id, r.item_id): (r.rating, r.ts, r.change) for r in spark.read.parquet(f"{scratch_dir}/{x}/ratings").collect()} for x in "ab")
    assert {k: (v[0], v[2]) for k, v in a.items()} == {(1, 10): (4.0, "updated"), (1, 20): (1.0, "kept"), (2, 10): (1.0, "kept"), (9, 9): (2.0, "kept"), (3, 10): (1.0, "inserted")}
    assert {k: v[:2] for k, v in a.items()} == {k: v[:2] for k, v in b.items()} and {v[2] for v in b.values()} == {"kept"}


def test_drawn_parts_keep_their_keys(spark, scratch_dir):
    ratings = f"{scratch_dir}/ratings"
    rows = spark.range(6000).selectExpr("id % 60 user_id", "id div 60 item_id", "3.0D rating", "CAST(NULL AS TIMESTAMP) ts", "CAST(NULL AS TIMESTAMP) loaded_at")
    rows.write.parquet(ratings)
    parts = {}
    for source in (ratings, f"{scratch_dir}/fewer"):
        if source != ratings:
            rows.where("item_id < 50").write.parquet(source)
        cli.main(["draw-holdout", "--ratings", source, "--out", f"{scratch_dir}/out"])
        parts[source] = [set(map(tuple, spark.read.parquet(f"{scratch_dir}/out/{p}_pairs").collect())) for p in ("test", "validation")]
    for all_keys, fewer in zip(*parts.values()):
        assert abs(len(all_keys) / 6000 - 0.2) < 5 * (0.16 / 6000) ** 0.5
        assert fewer == {k for k in all_keys if k[1] < 50}
    assert not set.intersection(*parts[ratings])
