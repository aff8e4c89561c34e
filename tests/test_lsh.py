"""Properties of the similar-items job: exactness, subset of the truth, identical sets, skew, repartitioning."""

import os

from pyspark.sql import functions as F

from conftest import data_root
from reelsim.functions.hashing import affine_coefficients
from reelsim.operators import lsh
from reelsim.sources.tables import interactions, load_table


def pairs_of(df):
    return {(r.item_a, r.item_b): r.similarity for r in df.collect()}


def brute_force_jaccard(rows, threshold=0.5):
    sets = {}
    for u, i in rows:
        sets.setdefault(i, set()).add(u)
    out = {}
    items = sorted(sets)
    for x in range(len(items)):
        for y in range(x + 1, len(items)):
            a, b = sets[items[x]], sets[items[y]]
            j = len(a & b) / len(a | b)
            if a & b and j >= threshold:
                out[(items[x], items[y])] = j
    return out


def test_affine_coefficients_follow_the_rule():
    assert affine_coefficients(2) == [((1103515245 + 12345) % 2147483647, 1013904223),
                                      ((8 * 1103515245 + 12345) % 2147483647, 2 * 1013904223)]


def test_exact_matches_brute_force_with_a_hot_item(spark):
    # Item 1 is rated by every user (a third of all rows); items 2..9 form overlapping families.
    rows = [(u, 1) for u in range(30)]
    rows += [(u, 2 + (u % 4)) for u in range(30)] + [(u, 6 + (u % 4)) for u in range(0, 30, 2)]
    rows += [(u, 10) for u in range(25)] + [(u, 11) for u in range(20)]
    df = spark.createDataFrame(rows, "user_id bigint, item_id bigint")
    got = pairs_of(lsh.exact_similar_items(df))
    want = brute_force_jaccard(rows)
    assert got.keys() == want.keys()
    for k in want:
        assert abs(got[k] - want[k]) < 1e-12


def test_lsh_is_a_subset_of_exact_and_keeps_identical_sets(spark):
    d = os.path.join(data_root(), "sf0.001")
    inter = interactions(load_table(spark, d, "ratings"))
    exact = pairs_of(lsh.exact_similar_items(inter).select("item_a", "item_b", "similarity"))
    for family in ("affine", "shift", "random"):
        found = pairs_of(lsh.similar_items(inter, family=family))
        assert set(found) <= set(exact)
        assert all(abs(found[k] - exact[k]) < 1e-12 for k in found)
        identical = {k for k, v in exact.items() if v == 1.0}
        assert identical <= set(found)


def test_repartitioning_and_repeats_change_nothing(spark):
    d = os.path.join(data_root(), "sf0.001")
    ratings = load_table(spark, d, "ratings")
    base = pairs_of(lsh.similar_items(interactions(ratings)))
    shuffled = ratings.unionByName(ratings).repartition(7, "item_id").select("user_id", "item_id")
    assert pairs_of(lsh.similar_items(shuffled)) == base


def test_candidates_count_bands(spark):
    rows = [(1, 1), (1, 2), (2, 3)]
    df = spark.createDataFrame(rows, "user_id bigint, item_id bigint")
    cand = lsh.lsh_candidates(lsh.lsh_bands(lsh.minhash_signatures(df)))
    got = {(r.item_a, r.item_b): r.n_bands for r in cand.collect()}
    assert got == {(1, 2): 4}


def test_random_family_recall_bound(spark):
    d = os.path.join(data_root(), "sf0.01")
    inter = interactions(load_table(spark, d, "ratings")).persist()
    truth = lsh.exact_similar_items(inter).collect()
    expected = sum(1 - (1 - r.similarity ** 2) ** 4 for r in truth)
    found = lsh.similar_items(inter, family="random").count()
    if expected >= 200:
        assert found >= 0.9 * expected
    assert found <= len(truth)


def test_jaccard_scores_of_unrated_pairs_are_null(spark):
    inter = spark.createDataFrame([(1, 1), (2, 1), (2, 2)], "user_id bigint, item_id bigint")
    pairs = spark.createDataFrame([(1, 2), (5, 6)], "item_a bigint, item_b bigint")
    got = {(r.item_a, r.item_b): (r.n_common, r.n_union, r.similarity) for r in lsh.jaccard_scores(pairs, inter).collect()}
    assert got == {(1, 2): (1, 2, 0.5), (5, 6): (0, 0, None)}


def test_no_cartesian_product_or_python_udf_in_plans(spark):
    d = os.path.join(data_root(), "sf0.001")
    inter = interactions(load_table(spark, d, "ratings"))
    for df in (lsh.similar_items(inter), lsh.exact_similar_items(inter)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_no_rater_is_looked_up_pair_by_pair(spark, monkeypatch):
    # Five titles of 671 raters each: two share nearly all of them, yet the shift hashes agree for all ten pairs.
    rows = [(671 * i + u, i) for i in range(4) for u in range(671)] + [(u + 5, 9) for u in range(671)]
    inter = spark.createDataFrame(rows, "user_id bigint, item_id bigint")
    looked_up = []
    count = lsh.shared_rater_counts
    monkeypatch.setattr(lsh, "shared_rater_counts", lambda pairs, raters: looked_up.append(pairs.join(raters, pairs.item_a == raters.item_id).count()) or count(pairs, raters))
    want = {(0, 9): 666 / 676}
    assert pairs_of(lsh.exact_similar_items(inter)) == want
    assert pairs_of(lsh.similar_items(inter, family="shift")) == want
    given = spark.createDataFrame([(0, 9), (0, 1), (1, 9)], "item_a bigint, item_b bigint")
    assert pairs_of(lsh.jaccard_scores(given, inter)) == want | {(0, 1): 0.0, (1, 9): 5 / 1337}
    assert sum(looked_up) == 0


def test_users_with_very_many_ratings_count_too(spark, monkeypatch):
    monkeypatch.setattr(lsh, "PAIRED_RATINGS", 3)
    rows = [(u, i) for u in range(12) for i in range(9) if (u * i + u) % 5 < 3 or i < u % 4] + [(50, 1), (50, 2), (51, 2)]
    inter = spark.createDataFrame(rows, "user_id bigint, item_id bigint")
    assert pairs_of(lsh.exact_similar_items(inter)) == brute_force_jaccard(rows)
    given = spark.createDataFrame([(a, b) for a in range(9) for b in range(a + 1, 9)], "item_a bigint, item_b bigint")
    assert {k: v for k, v in pairs_of(lsh.jaccard_scores(given, inter)).items() if v} == brute_force_jaccard(rows, 0.0)


def test_candidates_of_few_bands_are_counted_without_forming_them(spark, monkeypatch):
    inter = interactions(load_table(spark, os.path.join(data_root(), "sf0.001"), "ratings"))
    want = {family: lsh.lsh_candidates(lsh.lsh_bands(lsh.minhash_signatures(inter, family=family))).count() for family in ("affine", "shift")}
    monkeypatch.setattr(lsh, "lsh_candidates", None)
    assert {family: lsh.candidate_count(inter, 8, 4, family).first().n_candidates for family in want} == want
