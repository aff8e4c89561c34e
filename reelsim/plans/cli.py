"""Command-line jobs: read sources, run a model, write lines, reports and quarantine tables.

    spark-submit -m reelsim.plans.cli similar-items --ratings PATH --out DIR
    python -m reelsim.plans.cli user-cf --ratings PATH --pairs PATH --out DIR [--k 10]

Ratings and pairs are parquet tables of the rating service (user_id, item_id, rating, ...)
or delimited text files ('user,item,rating[,...]' with or without a header); the format is
chosen by --format. Outputs are overwritten, so rerunning a job gives the same folders.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsim.operators import als, biases, blend, evaluate, item_cf, lsh, new_accounts, quality, recommend, user_cf
from reelsim.sources import rating_lines as rl
from reelsim.sources import text
from reelsim.sources.tables import RatingData, draw_parts, rated_keys

KEY = ["user_id", "item_id"]


def _read_ratings(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    if fmt == "parquet":
        return spark.read.parquet(path)
    rows = text.read_ratings_csv(spark, path)
    return rows.select(*KEY, "rating", F.lit(None).cast("timestamp").alias("ts"),
                       F.lit(None).cast("timestamp").alias("loaded_at"))


def _read_pairs(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    return spark.read.parquet(path).select(*KEY) if fmt == "parquet" else text.read_pairs_csv(spark, path)


def write_report(predictions: DataFrame, keys: DataFrame, out: str) -> None:
    """Five absolute-error buckets and the RMSE over pairs with a true rating, as CSV with a header."""
    errors = evaluate.prediction_errors(predictions, keys).persist()
    evaluate.error_histogram(errors).orderBy("bucket").coalesce(1).write.mode("overwrite").option(
        "header", True).csv(f"{out}/report_histogram")
    evaluate.rmse(errors).coalesce(1).write.mode("overwrite").option("header", True).csv(f"{out}/report_rmse")
    errors.unpersist()


def run_similar_items(spark, args) -> None:
    inter = _read_ratings(spark, args.ratings, args.format).select(*KEY).distinct()
    sims = lsh.similar_items(inter, args.threshold, args.hashes, args.bands, args.family)
    text.write_similarities(sims, f"{args.out}/similar_items")


def run_similar_items_from_lines(spark, args) -> None:
    lines = spark.read.parquet(args.lines)
    classified = rl.classify_rating_lines(lines).persist()
    classified.where(F.col("status") == "rejected").select("file_name", "line_no", "line", "reason") \
        .write.mode("overwrite").parquet(f"{args.out}/rejected_lines")
    accepted = classified.where(F.col("status") == "accepted").select(*KEY)
    text.write_similarities(lsh.similar_items(accepted, args.threshold, args.hashes, args.bands),
                            f"{args.out}/similar_items")


def _prediction_inputs(spark, args) -> RatingData:
    return RatingData(_read_ratings(spark, args.ratings, args.format), _read_pairs(spark, args.pairs, args.format))


def run_user_cf(spark, args) -> None:
    data = _prediction_inputs(spark, args)
    train = data.train.persist()
    preds = user_cf.predict_user_cf(train, data.pairs, k=None if args.k <= 0 else args.k,
                                    allow_negative_offset=args.allow_negative_offset).persist()
    text.write_predictions(preds, f"{args.out}/predictions")
    write_report(preds, data.keys, args.out)


def run_item_cf(spark, args) -> None:
    data = _prediction_inputs(spark, args)
    train = data.train.persist()
    if args.similarities:
        sims = text.read_similarities_csv(spark, args.similarities)
    elif args.exact:
        sims = lsh.exact_similar_items(train.select(*KEY))
    else:
        sims = lsh.similar_items(train.select(*KEY))
        text.write_similarities(sims, f"{args.out}/training_similarities")
    preds = item_cf.predict_item_cf(train, data.pairs, sims, k=None if args.k <= 0 else args.k).persist()
    text.write_predictions(preds, f"{args.out}/predictions")
    write_report(preds, data.keys, args.out)


def run_als(spark, args) -> None:
    data = _prediction_inputs(spark, args)
    train = data.train.persist()
    model, maps = als.train_als(train, args.rank, args.iterations, args.reg, args.seed)
    preds = als.predict_als(model, maps, data.pairs).persist()
    text.write_predictions(preds, f"{args.out}/predictions")
    write_report(preds, data.keys, args.out)


def _write_predictions(predictions: DataFrame, data: RatingData, out: str) -> None:
    predictions = predictions.persist()
    text.write_predictions(predictions, f"{out}/predictions")
    write_report(predictions, data.keys, out)
    predictions.unpersist()


def run_bias(spark, args) -> None:
    data = _prediction_inputs(spark, args)
    _write_predictions(biases.predict_biases(data.train, data.pairs, args.reg), data, args.out)


def run_blend(spark, args) -> None:
    data = _prediction_inputs(spark, args).materialized()
    _write_predictions(blend.blended_predictions(data.train, data.pairs), data, args.out)


def run_train_model(spark, args) -> None:
    """Train on every rating and store what scoring new accounts needs."""
    keys = rated_keys(_read_ratings(spark, args.ratings, args.format)).persist()
    model, maps = als.train_als(keys, reg=args.reg)
    new_accounts.item_factors(model, maps).withColumn("reg", F.lit(args.reg)).write.mode("overwrite").parquet(f"{args.out}/item_factors")
    keys.unpersist()


def run_score_accounts(spark, args) -> None:
    """Score pairs of accounts that joined later from their exported ratings; nothing is trained."""
    stored = spark.read.parquet(f"{args.model}/item_factors")
    classified = rl.classify_rating_lines(spark.read.parquet(args.lines)).persist()
    _write_rejects(classified, args.out)
    known = rl.ingest_ratings(classified.where(F.col("status") == "accepted"))
    first = stored.first()
    pairs = _read_pairs(spark, args.pairs, args.format).select(*KEY).distinct()
    scores = new_accounts.predict_new_accounts(stored.drop("reg"), known, pairs, first["reg"] if first else 0.1)
    text.write_predictions(scores, f"{args.out}/predictions")
    classified.unpersist()


def run_tune_als(spark, args) -> None:
    """Grid search, refit of the best setting on all training, and its hold-out report."""
    data = _prediction_inputs(spark, args)
    train = data.train.persist()
    grid, best, maps = als.tune_als(train, seed=args.seed)
    grid.coalesce(1).write.mode("overwrite").option("header", True).csv(f"{args.out}/grid")
    preds = als.predict_als(best, maps, data.pairs).persist()
    text.write_predictions(preds, f"{args.out}/predictions")
    write_report(preds, data.keys, args.out)


def run_recommend(spark, args) -> None:
    """Raw exports of whole accounts -> similar items -> each account's best unrated items."""
    classified = rl.classify_rating_lines(spark.read.parquet(args.lines)).persist()
    _write_rejects(classified, args.out)
    ratings = rl.ingest_ratings(classified.where(F.col("status") == "accepted")).persist()
    found = recommend.recommend_similar(ratings, lsh.similar_items(ratings, args.threshold, args.hashes, args.bands), args.k)
    found.write.mode("overwrite").parquet(f"{args.out}/recommendations")
    ratings.unpersist()
    classified.unpersist()


def run_merge(spark, args) -> None:
    """Merge raw exports into a table of current ratings; the result can be the next run's table."""
    classified = rl.classify_rating_lines(spark.read.parquet(args.lines)).persist()
    _write_rejects(classified, args.out)
    merged = quality.merge_ratings(spark.read.parquet(args.current), classified.where(F.col("status") == "accepted"))
    merged.write.mode("overwrite").parquet(f"{args.out}/ratings")
    classified.unpersist()


def run_draw_holdout(spark, args) -> None:
    """Write the test and the validation keys as pair tables for the prediction jobs."""
    drawn = draw_parts(rated_keys(_read_ratings(spark, args.ratings, args.format)), {"test": args.test, "validation": args.validation}, seed=args.seed).persist()
    for part in ("test", "validation"):
        drawn.where(F.col("part") == part).select(*KEY).write.mode("overwrite").parquet(f"{args.out}/{part}_pairs")
    drawn.unpersist()


def _write_rejects(classified: DataFrame, out: str) -> None:
    (classified.where(F.col("status") == "rejected").select("file_name", "line_no", "line", "reason")
     .write.mode("overwrite").parquet(f"{out}/rejected_lines"))


def run_ingest(spark, args) -> None:
    classified = rl.classify_rating_lines(spark.read.parquet(args.lines)).persist()
    accepted = classified.where(F.col("status") == "accepted").select(
        "file_name", "line_no", "user_id", "item_id", "rating", "ts")
    rl.ingest_ratings(accepted).write.mode("overwrite").parquet(f"{args.out}/ratings")
    classified.where(F.col("status") == "rejected").select("file_name", "line_no", "line", "reason") \
        .write.mode("overwrite").parquet(f"{args.out}/rejected_lines")


def run_validate(spark, args) -> None:
    clean, quarantine = quality.validate_ratings(spark.read.parquet(args.ratings), spark.read.parquet(args.movies))
    clean.write.mode("overwrite").parquet(f"{args.out}/clean")
    quarantine.write.mode("overwrite").parquet(f"{args.out}/quarantine")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="reelsim")
    sub = parser.add_subparsers(dest="job", required=True)

    def common(p, pairs=True):
        p.add_argument("--ratings", required=True)
        if pairs:
            p.add_argument("--pairs", required=True)
        p.add_argument("--out", required=True)
        p.add_argument("--format", choices=["parquet", "csv"], default="parquet")

    def lsh_args(p):
        p.add_argument("--threshold", type=float, default=0.5)
        p.add_argument("--hashes", type=int, default=8)
        p.add_argument("--bands", type=int, default=4)

    p = sub.add_parser("similar-items")
    common(p, pairs=False)
    lsh_args(p)
    p.add_argument("--family", choices=["affine", "shift", "random"], default="affine")
    p = sub.add_parser("similar-items-from-lines")
    p.add_argument("--lines", required=True)
    p.add_argument("--out", required=True)
    lsh_args(p)
    p = sub.add_parser("user-cf")
    common(p)
    p.add_argument("--k", type=int, default=10, help="neighbours kept; 0 keeps all")
    p.add_argument("--allow-negative-offset", action="store_true")
    p = sub.add_parser("item-cf")
    common(p)
    p.add_argument("--similarities", help="a similarity text file; default: LSH over training rows")
    p.add_argument("--exact", action="store_true", help="exact Jaccard over training rows")
    p.add_argument("--k", type=int, default=0, help="most similar items kept; 0 keeps all")
    p = sub.add_parser("als")
    common(p)
    p.add_argument("--rank", type=int, default=10)
    p.add_argument("--iterations", type=int, default=12)
    p.add_argument("--reg", type=float, default=0.1)
    p.add_argument("--seed", type=int, default=42)
    p = sub.add_parser("bias")
    common(p)
    p.add_argument("--reg", type=float, default=3.0)
    p = sub.add_parser("blend")
    common(p)
    p = sub.add_parser("train-model")
    common(p, pairs=False)
    p.add_argument("--reg", type=float, default=0.1)
    p = sub.add_parser("score-accounts")
    p.add_argument("--model", required=True, help="the output folder of train-model")
    p.add_argument("--lines", required=True, help="the accounts' exported ratings")
    p.add_argument("--pairs", required=True, help="what to score")
    p.add_argument("--out", required=True)
    p.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    p = sub.add_parser("tune-als")
    common(p)
    p.add_argument("--seed", type=int, default=42)
    p = sub.add_parser("ingest")
    p.add_argument("--lines", required=True)
    p.add_argument("--out", required=True)
    p = sub.add_parser("recommend")
    p.add_argument("--lines", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--k", type=int, default=10, help="items listed for each account")
    lsh_args(p)
    p = sub.add_parser("merge")
    p.add_argument("--current", required=True, help="user_id, item_id, rating and ts, one row per key")
    p.add_argument("--lines", required=True)
    p.add_argument("--out", required=True, help="another folder than that of --current")
    p = sub.add_parser("draw-holdout")
    common(p, pairs=False)
    p.add_argument("--test", type=float, default=0.2)
    p.add_argument("--validation", type=float, default=0.2)
    p.add_argument("--seed", type=int, default=42)
    p = sub.add_parser("validate")
    p.add_argument("--ratings", required=True)
    p.add_argument("--movies", required=True)
    p.add_argument("--out", required=True)

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"reelsim-{args.job}").getOrCreate()
    jobs = {"similar-items": run_similar_items, "similar-items-from-lines": run_similar_items_from_lines,
            "user-cf": run_user_cf, "item-cf": run_item_cf, "als": run_als, "tune-als": run_tune_als,
            "bias": run_bias, "blend": run_blend, "train-model": run_train_model, "score-accounts": run_score_accounts,
            "ingest": run_ingest, "recommend": run_recommend, "merge": run_merge, "draw-holdout": run_draw_holdout,
            "validate": run_validate}
    jobs[args.job](spark, args)


if __name__ == "__main__":
    main()
