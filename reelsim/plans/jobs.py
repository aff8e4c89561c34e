"""One function per query over a data folder holding the rating service's parquet tables.

Each takes (spark, data_dir), reads only the tables it needs and returns a lazy
DataFrame with the documented columns; nothing is collected except where a result is a
handful of numbers (ALS tuning metrics, a sketch estimate).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsim.operators import als, biases, blend, evaluate, item_cf, lsh, new_accounts, profiles, quality, recommend, user_cf
from reelsim.sources import rating_lines as rl
from reelsim.sources import similarity_lines as sl
from reelsim.sources import text
from reelsim.session import materialize
from reelsim.sources.tables import RatingData, draw_parts, interactions, load_table, rated_keys

KEY = ["user_id", "item_id"]


def _ratings(spark, d):
    return load_table(spark, d, "ratings")


def _data(spark, d) -> RatingData:
    return RatingData.from_dir(spark, d)


def _model_data(spark, d) -> RatingData:
    """Inputs for the models, which read the training rows many times: training written once."""
    return RatingData.from_dir(spark, d).materialized()


# ---------------------------------------------------------------- sources

def read_interactions_query(spark: SparkSession, d: str) -> DataFrame:
    """Distinct (user_id, item_id) of the rating log, any rating."""
    return interactions(_ratings(spark, d))


def read_test_pairs_query(spark: SparkSession, d: str) -> DataFrame:
    """Distinct hold-out pairs with n_rows."""
    return profiles.pair_counts(load_table(spark, d, "test_pairs"))


def holdout_split_query(spark: SparkSession, d: str) -> DataFrame:
    """Training ratings: rated keys that are not hold-out pairs."""
    return _data(spark, d).train


def read_rating_lines_query(spark: SparkSession, d: str) -> DataFrame:
    """Typed ratings from raw CSV export lines (headers, blanks and byte-order marks skipped)."""
    return rl.read_rating_lines(load_table(spark, d, "rating_lines"))


def rating_line_rejects_query(spark: SparkSession, d: str) -> DataFrame:
    """Export lines that cannot be read, with the first failing reason."""
    return rl.rating_line_rejects(load_table(spark, d, "rating_lines"))


def rating_file_summary_query(spark: SparkSession, d: str) -> DataFrame:
    """Per export file: header found, lines accepted, skipped and rejected."""
    return rl.rating_file_summary(load_table(spark, d, "rating_lines"))


def ingest_rating_lines_query(spark: SparkSession, d: str) -> DataFrame:
    """Typed ratings table keyed by (user, item) from the accepted export lines."""
    return rl.ingest_ratings(rl.read_rating_lines(load_table(spark, d, "rating_lines")))


def read_similarities_query(spark: SparkSession, d: str) -> DataFrame:
    """Canonical item pairs (low id first) from a raw similarity file, either id order."""
    return sl.read_similarities(load_table(spark, d, "similarity_lines"))


def similarity_line_rejects_query(spark: SparkSession, d: str) -> DataFrame:
    """Similarity lines that cannot be read, with the reason."""
    return sl.similarity_line_rejects(load_table(spark, d, "similarity_lines"))


def export_similarities_query(spark: SparkSession, d: str) -> DataFrame:
    """The similar-items result as numbered headerless text lines."""
    return text.similarity_lines_of(similar_items_query(spark, d))


def export_predictions_query(spark: SparkSession, d: str) -> DataFrame:
    """Top-10 user-based predictions as numbered headerless text lines."""
    return text.prediction_lines_of(user_cf_top10_query(spark, d))


# ---------------------------------------------------------------- profiles and quality

def entity_counts_query(spark, d):
    """Rows, rated keys, users and items of the rating log."""
    return profiles.entity_counts(_ratings(spark, d))


def approx_entity_counts_query(spark, d):
    """Sketch estimates of distinct users and items (exact when small)."""
    return profiles.approx_entity_counts(_ratings(spark, d))


def approx_item_raters_query(spark, d):
    """Sketch estimate of distinct raters per item."""
    return profiles.approx_item_raters(_ratings(spark, d))


def index_ids_query(spark, d):
    """Dense zero-based indexes of user and item ids."""
    return profiles.index_ids(_ratings(spark, d))


def user_item_sets_query(spark, d):
    """Each user's sorted item set."""
    return profiles.user_item_sets(_ratings(spark, d))


def item_user_sets_query(spark, d):
    """Each item's sorted rater set."""
    return profiles.item_user_sets(_ratings(spark, d))


def item_user_set_parts_query(spark, d):
    """Each item's raters in parts of 10,000, a form of the rater sets that also holds the hottest title."""
    return profiles.item_user_set_parts(_ratings(spark, d))


def user_means_query(spark, d):
    """Training mean and count per user."""
    return profiles.user_means(_data(spark, d).train)


def item_means_query(spark, d):
    """Training mean and count per item."""
    return profiles.item_means(_data(spark, d).train)


def leave_one_out_means_query(spark, d):
    """For each training rating, the user's mean over their other items."""
    return profiles.leave_one_out_means(_data(spark, d).train)


def item_popularity_query(spark, d):
    """Raters per item with share and rank."""
    return profiles.item_popularity(_ratings(spark, d))


def ratings_per_user_distribution_query(spark, d):
    """How many users rated exactly k items."""
    return profiles.ratings_per_user_distribution(_ratings(spark, d))


def rating_value_counts_query(spark, d):
    """Every stored rating value with its count and whether it is on the scale."""
    return profiles.rating_value_counts(_ratings(spark, d))


def corated_user_pairs_query(spark, d):
    """Size of the user-pair space that shares a training item."""
    return profiles.corated_user_pairs(_data(spark, d).train)


def cold_items_query(spark, d):
    """Catalogue items with no training rating."""
    data = _data(spark, d)
    return profiles.cold_items(load_table(spark, d, "movies"), data.train, data.pairs, data.ratings)


def test_pair_coverage_query(spark, d):
    """Per hold-out pair: known user, known item, warm, has a true rating."""
    data = _data(spark, d)
    return profiles.test_pair_coverage(data.test_pairs, data.train, data.keys)


def validate_ratings_query(spark, d):
    """Rating rows that break a rule, with the first rule broken."""
    _, quarantine = quality.validate_ratings(_ratings(spark, d), load_table(spark, d, "movies"))
    return quarantine


def merge_rating_exports_query(spark, d):
    """The current ratings after the raw exports have been merged in, and what became of each key."""
    return quality.merge_ratings(latest_ratings_query(spark, d), read_rating_lines_query(spark, d))


def draw_holdout_query(spark, d):
    """Every rated key in the training, validation or test part."""
    return draw_parts(rated_keys(_ratings(spark, d)))


def genre_charts_query(spark, d):
    """The 10 best-rated titles of each genre."""
    return recommend.genre_charts(rated_keys(_ratings(spark, d)), load_table(spark, d, "movies"))


def latest_ratings_query(spark, d):
    """Current version per (user, item); later re-ratings win."""
    return quality.latest_ratings(_ratings(spark, d))


def duplicate_ratings_report_query(spark, d):
    """Verbatim repeats and conflicting re-ratings in the log."""
    return quality.duplicate_ratings_report(_ratings(spark, d))


def late_ratings_query(spark, d):
    """Rows that reached the log more than a day after they were given."""
    return quality.late_ratings(_ratings(spark, d))


# ---------------------------------------------------------------- similar items

def similar_items_query(spark, d):
    """MinHash LSH, affine hashes, 8 in 4 bands, over every rating row."""
    return lsh.similar_items(interactions(_ratings(spark, d)))


def similar_items_ten_bands_query(spark, d):
    """The same with 10 hashes in 10 single-hash bands."""
    return lsh.similar_items(interactions(_ratings(spark, d)), num_hashes=10, bands=10)


def similar_items_shift_hash_query(spark, d):
    """The same with cyclic-shift hashes over users' ranks."""
    return lsh.similar_items(interactions(_ratings(spark, d)), family="shift")


def similar_items_random_hashes_query(spark, d):
    """The same with random universal hashes."""
    return lsh.similar_items(interactions(_ratings(spark, d)), family="random", seed=7)


def similar_items_training_query(spark, d):
    """LSH similar items over training keys only, the input of item-based prediction."""
    return lsh.similar_items(_data(spark, d).train.select(*KEY))


def similar_items_from_lines_query(spark, d):
    """Raw export lines -> accepted ratings -> LSH similar items."""
    accepted = rl.read_rating_lines(load_table(spark, d, "rating_lines"))
    return lsh.similar_items(accepted.select(*KEY))


def exact_similar_items_query(spark, d):
    """Every pair with Jaccard >= 0.5, without hashing."""
    return lsh.exact_similar_items(interactions(_ratings(spark, d)))


def minhash_signatures_query(spark, d):
    """Per item, the minimum of each of 8 affine hashes over its raters."""
    return lsh.minhash_signatures(interactions(_ratings(spark, d)))


def lsh_bands_query(spark, d):
    """Each item's signature cut into 4 bands of 2 values."""
    return lsh.lsh_bands(lsh.minhash_signatures(interactions(_ratings(spark, d))))


def lsh_candidates_query(spark, d):
    """Distinct item pairs equal on at least one whole band, with the number of such bands."""
    return lsh.lsh_candidates(lsh.lsh_bands(lsh.minhash_signatures(interactions(_ratings(spark, d)))))


def jaccard_scores_query(spark, d):
    """Exact Jaccard of the pairs listed in a similarity file."""
    pairs = sl.read_similarities(load_table(spark, d, "similarity_lines")).withColumnRenamed(
        "similarity", "file_similarity")
    return lsh.jaccard_scores(pairs, interactions(_ratings(spark, d))).select(
        "item_a", "item_b", "n_common", "n_union", "similarity", "file_similarity")


def lsh_quality_query(spark, d):
    """Precision and recall of LSH against the exact pairs."""
    inter = interactions(_ratings(spark, d)).persist()
    return evaluate.lsh_quality(lsh.similar_items(inter), lsh.exact_similar_items(inter))


def lsh_config_comparison_query(spark, d):
    """Candidates, found pairs and recall of three hash and band settings."""
    inter = interactions(_ratings(spark, d)).persist()
    truth = lsh.exact_similar_items(inter).agg(F.count(F.lit(1)).alias("_truth"))
    settings = [("affine_8x4", 8, 4, "affine"), ("affine_10x10", 10, 10, "affine"), ("shift_8x4", 8, 4, "shift")]
    rows = None
    for name, k, b, family in settings:
        cand = lsh.candidate_count(inter, k, b, family)
        found = lsh.similar_items(inter, num_hashes=k, bands=b, family=family).agg(
            F.count(F.lit(1)).alias("n_found"))
        row = cand.crossJoin(found).select(F.lit(name).alias("setting"), "n_candidates", "n_found")
        rows = row if rows is None else rows.unionByName(row)
    return rows.crossJoin(truth).select(
        "setting", "n_candidates", "n_found",
        F.try_divide(F.col("n_found").cast("double"), F.col("_truth")).alias("recall"))


def similar_items_recall_by_band_setting_query(spark, d):
    """Recall of three hash and band settings per band of true Jaccard similarity."""
    inter = materialize(interactions(_ratings(spark, d)), "interactions")
    settings = {"affine_8x4": {}, "affine_10x10": {"num_hashes": 10, "bands": 10}, "shift_8x4": {"family": "shift"}}
    truth = materialize(lsh.exact_similar_items(inter), "exact-pairs")
    return evaluate.recall_by_similarity({name: lsh.similar_items(inter, **options) for name, options in settings.items()}, truth)


def similar_item_groups_query(spark, d):
    """Titles linked by chains of similar pairs, such as re-listings and series."""
    return recommend.similar_item_groups(similar_items_query(spark, d), load_table(spark, d, "movies"))


def account_recommendations_query(spark, d):
    """Raw exports of whole accounts -> similar items -> each account's 10 best unrated items."""
    ratings = materialize(rl.ingest_ratings(rl.read_rating_lines(load_table(spark, d, "account_lines"))), "ratings")
    return recommend.recommend_similar(ratings, materialize(lsh.similar_items(ratings), "similar-items"))


# ---------------------------------------------------------------- user-based CF

def neighbor_pairs_query(spark, d):
    """The (test user, other rater of the test item) pairs whose weight is needed."""
    data = _model_data(spark, d)
    return user_cf.neighbor_pairs(data.train, data.pairs)


def user_pearson_query(spark, d):
    """Pearson weights over co-rated training items for the needed user pairs."""
    data = _model_data(spark, d)
    needed = user_cf.neighbor_pairs(data.train, data.pairs, sums=True)
    return user_cf.user_pearson(data.train, needed)


def top_neighbors_query(spark, d):
    """The 10 most similar positively weighted raters kept per hold-out pair."""
    data = _model_data(spark, d)
    return user_cf.top_neighbors(data.train, data.pairs, k=10)


def user_cf_top10_query(spark, d):
    """User mean plus the weighted deviation of the 10 most similar raters."""
    data = _model_data(spark, d)
    return user_cf.predict_user_cf(data.train, data.pairs, k=10)


def user_cf_all_neighbors_query(spark, d):
    """The same over every positively correlated rater."""
    data = _model_data(spark, d)
    return user_cf.predict_user_cf(data.train, data.pairs, k=None)


def user_cf_negative_offsets_query(spark, d):
    """Top-10 user CF that keeps negative offsets."""
    data = _model_data(spark, d)
    return user_cf.predict_user_cf(data.train, data.pairs, k=10, allow_negative_offset=True)


def user_cf_diagnostics_query(spark, d):
    """How user-CF predictions were reached: branches, clamps, cold items."""
    data = _model_data(spark, d)
    preds = user_cf.predict_user_cf_detailed(data.train, data.pairs, k=10)
    items = data.train.select("item_id").distinct().withColumn("_seen", F.lit(True))
    truth = data.keys.select(*KEY).withColumn("_truth", F.lit(True))
    rows = preds.join(items, "item_id", "left").join(truth, KEY, "left")
    return rows.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.count(F.when((F.col("raw") < 0) | (F.col("raw") > 5), 1)).alias("n_clamped"),
        F.count(F.when(F.col("_seen").isNull(), 1)).alias("n_unseen_item"),
        F.count("_truth").alias("n_scored"))


def prediction_errors_query(spark, d):
    """Top-10 user-CF predictions with their true rating and absolute error."""
    data = _model_data(spark, d)
    return evaluate.prediction_errors(user_cf.predict_user_cf(data.train, data.pairs, k=10), data.keys)


def rmse_query(spark, d):
    """Count and RMSE of top-10 user-CF predictions with a true rating."""
    return evaluate.rmse(prediction_errors_query(spark, d))


def error_histogram_query(spark, d):
    """Five absolute-error buckets of top-10 user-CF predictions."""
    return evaluate.error_histogram(prediction_errors_query(spark, d))


# ---------------------------------------------------------------- item-based CF

def _training_similarities(data: RatingData) -> DataFrame:
    return lsh.similar_items(data.train.select(*KEY))


def item_cf_lsh_query(spark, d):
    """Item CF with similarities found by LSH over training rows."""
    data = _model_data(spark, d)
    return item_cf.predict_item_cf(data.train, data.pairs, _training_similarities(data))


def item_cf_exact_query(spark, d):
    """Item CF with exact Jaccard similarities over training raters."""
    data = _model_data(spark, d)
    return item_cf.predict_item_cf(data.train, data.pairs, lsh.exact_similar_items(data.train.select(*KEY)))


def item_cf_from_file_query(spark, d):
    """Item CF with similarities read from the raw similarity file."""
    data = _model_data(spark, d)
    sims = sl.read_similarities(load_table(spark, d, "similarity_lines"))
    return item_cf.predict_item_cf(data.train, data.pairs, sims)


def item_cf_top_k_query(spark, d):
    """Item CF over the 10 most similar rated items."""
    data = _model_data(spark, d)
    return item_cf.predict_item_cf(data.train, data.pairs, _training_similarities(data), k=10)


def item_neighbors_query(spark, d):
    """The user's rated items with a stored similarity to the target item."""
    data = _data(spark, d)
    sims = sl.read_similarities(load_table(spark, d, "similarity_lines"))
    return item_cf.item_neighbors(data.train, data.pairs, sims)


def item_cf_diagnostics_query(spark, d):
    """How item-CF predictions were reached, per similarity source."""
    data = _model_data(spark, d)
    truth = data.keys.select(*KEY).withColumn("_truth", F.lit(True))
    exact = item_cf.predict_item_cf(data.train, data.pairs, lsh.exact_similar_items(data.train.select(*KEY)))
    approx = item_cf.predict_item_cf(data.train, data.pairs, _training_similarities(data))
    both = (exact.withColumn("model", F.lit("exact"))
            .unionByName(approx.withColumn("model", F.lit("lsh"))))
    return both.join(truth, KEY, "left").groupBy("model", "source").agg(
        F.count(F.lit(1)).alias("n_pairs"), F.count("_truth").alias("n_scored"))


# ---------------------------------------------------------------- model-based CF and comparisons

def als_predictions_query(spark, d):
    """ALS (rank 10, 12 iterations, regularisation 0.1, seed 42) scores of the warm hold-out pairs.

    The training split is cached rather than written: the factorisation reads it twice
    and checkpoints its own factor lineage every few iterations.
    """
    data = _data(spark, d)
    model, maps = als.train_als(data.train.persist())
    return als.predict_als(model, maps, data.pairs)


def tune_als_query(spark, d):
    """Validation RMSE over a rank x regularisation grid."""
    data = _model_data(spark, d)
    table, _, _ = als.tune_als(data.train)
    return table


def als_report_query(spark, d):
    """Accuracy of ALS on the warm hold-out pairs with a true rating, for the default and the best tuned setting."""
    data = _model_data(spark, d)
    grid, tuned, tuned_maps = als.tune_als(data.train)
    best = grid.where("is_best").first()
    default, maps = als.train_als(data.train)
    rows = [evaluate.accuracy(evaluate.prediction_errors(als.predict_als(model, ids, data.pairs), data.keys))
            .select(F.lit(name).alias("model"), F.lit(rank).cast("int").alias("rank"), F.lit(reg).alias("reg"), "*")
            for name, model, ids, rank, reg in (("default", default, maps, 10, 0.1), ("tuned", tuned, tuned_maps, best["rank"], best["reg"]))]
    return rows[0].unionByName(rows[1])


def backtest_by_year_query(spark, d):
    """ALS trained on what was loaded before each year, scored on that year's new ratings."""
    return als.backtest_by_year(_ratings(spark, d))


def new_account_predictions_query(spark, d):
    """The latest rating of each exported account, predicted by a stored ALS model from the account's earlier ones."""
    factors = materialize(new_accounts.item_factors(*als.train_als(materialize(rated_keys(_ratings(spark, d)), "keys"))), "item-factors")
    ratings = rl.ingest_ratings(rl.read_rating_lines(load_table(spark, d, "account_lines")))
    known, latest = new_accounts.split_latest(materialize(ratings.join(factors, "item_id", "left_semi"), "accounts"))
    return new_accounts.predict_new_accounts(factors, known, latest)


def bias_predictions_query(spark, d):
    """The mean rating plus the user's and the item's usual distance from it."""
    data = _data(spark, d)
    return biases.predict_biases(data.train, data.pairs)


def blended_predictions_query(spark, d):
    """User CF, item CF and ALS side by side, with one prediction made from them."""
    data = _model_data(spark, d)
    return blend.blended_predictions(data.train, data.pairs)


def mean_baselines_query(spark, d):
    """Hold-out RMSE of the global, user and item means."""
    data = _data(spark, d)
    return evaluate.mean_baselines(data.train, data.pairs, data.keys)


def _all_models(spark, d, data: RatingData, with_als: bool = False) -> dict[str, DataFrame]:
    train = data.train
    pairs = data.pairs.persist()
    lsh_sims = lsh.similar_items(train.select(*KEY)).persist()
    exact_sims = lsh.exact_similar_items(train.select(*KEY))
    file_sims = sl.read_similarities(load_table(spark, d, "similarity_lines"))
    neighbors = materialize(user_cf.top_neighbors(train, pairs, k=10), "user_neighbors")
    models = {
        "user_cf_top10": user_cf.predict_user_cf(train, pairs, k=10, neighbors=neighbors),
        "user_cf_all_neighbors": user_cf.predict_user_cf(train, pairs, k=None),
        "user_cf_negative_offsets": user_cf.predict_user_cf(train, pairs, k=10, allow_negative_offset=True,
                                                            neighbors=neighbors),
        "item_cf_lsh": item_cf.predict_item_cf(train, pairs, lsh_sims),
        "item_cf_exact": item_cf.predict_item_cf(train, pairs, exact_sims),
        "item_cf_from_file": item_cf.predict_item_cf(train, pairs, file_sims),
        "item_cf_top_k": item_cf.predict_item_cf(train, pairs, lsh_sims, k=10),
    }
    if with_als:
        model, maps = als.train_als(train)
        models["als"] = als.predict_als(model, maps, pairs)
    return models


def compare_predictors_query(spark, d):
    """Hold-out accuracy and coverage of every neighbourhood model and the global training mean."""
    data = _model_data(spark, d)
    models = _all_models(spark, d, data)
    models["global_mean"] = data.pairs.crossJoin(data.train.agg(F.avg("rating").alias("prediction")))
    return evaluate.compare_predictors(models, data.keys)


def model_error_histograms_query(spark, d):
    """Five absolute-error buckets per model, ALS included, over pairs with a true rating."""
    data = _model_data(spark, d)
    return evaluate.model_error_histograms(_all_models(spark, d, data, with_als=True), data.keys)
