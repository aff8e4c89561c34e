"""Similar items by MinHash LSH with exact verification, and the exact all-pairs truth.

Pipeline: rater sets -> per-item signatures (one aggregation with map-side minima) ->
band keys -> self equi-join on (band, key) -> exact Jaccard by counting shared raters.
Candidate pairs whose set sizes cannot reach the threshold are pruned inside the band
join by a size class, and shared raters are counted by a join that expands the smaller
item of each pair, so a hot title with a tenth of all rows is never held in one array.
Where most pairs are candidates or the pairs are given, their items meet at their common raters
instead, which takes work in proportion to the ratings.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from operator import and_, or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelsim.functions.hashing import affine_coefficients, affine_hashes, random_coefficients, shift_hashes
from reelsim.operators.indexing import dense_index
from reelsim.session import materialize

USER, ITEM = "user_id", "item_id"
#: A user with more ratings is not used to pair all of their items.
PAIRED_RATINGS = 1000


def _size_class(n, threshold: float):
    """An exact integer class of a set size such that two sets whose sizes allow
    Jaccard >= threshold fall in the same or adjacent classes."""
    if threshold <= 0:
        return F.lit(0)
    # n_large <= n_small / threshold <= 2^m, so floor(log2 n / m) differs by at most one.
    m = 1
    while 2 ** m < 1.0 / threshold:
        m += 1
    log2 = F.length(F.bin(n)) - 1
    return F.floor(log2 / F.lit(m)).cast("int")


def _hash_columns(inter: DataFrame, num_hashes: int, family: str, seed: int) -> tuple[DataFrame, list]:
    if family == "affine":
        return inter, affine_hashes(F.col(USER), affine_coefficients(num_hashes))
    if family == "random":
        return inter, affine_hashes(F.col(USER), random_coefficients(num_hashes, seed))
    if family == "shift":
        ranks = dense_index(inter, USER, "_rank")
        return inter.join(ranks, USER), shift_hashes(F.col("_rank"), num_hashes)
    raise ValueError(f"unknown hash family {family!r}")


def signatures_with_sizes(inter: DataFrame, num_hashes: int = 8, family: str = "affine",
                          seed: int = 7) -> DataFrame:
    """item_id, n (rater count) and signature (array of per-hash minima), from distinct
    (user_id, item_id) rows."""
    rows, hashes = _hash_columns(inter, num_hashes, family, seed)
    hashed = rows.select(ITEM, *[h.alias(f"_h{s}") for s, h in enumerate(hashes, start=1)])
    return hashed.groupBy(ITEM).agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.min(f"_h{s}") for s in range(1, num_hashes + 1)]).alias("signature"))


def minhash_signatures(inter: DataFrame, num_hashes: int = 8, family: str = "affine",
                       seed: int = 7) -> DataFrame:
    """Per item, the minimum of each hash over its raters: item_id, signature."""
    return signatures_with_sizes(inter, num_hashes, family, seed).select(ITEM, "signature")


def band_members(num_hashes: int, bands: int) -> list[list[int]]:
    """Zero-based signature positions of each band: hash s (1-based) is in band s mod bands."""
    return [[s - 1 for s in range(1, num_hashes + 1) if s % bands == b] for b in range(bands)]


def lsh_bands(signatures: DataFrame, num_hashes: int = 8, bands: int = 4) -> DataFrame:
    """One row per item and band: band (int) and band_key, the band's signature values in increasing s.
    Other columns of ``signatures`` are carried along."""
    members = band_members(num_hashes, bands)
    structs = [F.struct(F.lit(b).alias("band"),
                        F.array(*[F.col("signature")[i] for i in idx]).alias("band_key"))
               for b, idx in enumerate(members) if idx]
    keep = [c for c in signatures.columns if c != "signature"]
    return (signatures.select(*keep, F.explode(F.array(*structs)).alias("_b"))
            .select(*keep, F.col("_b.band").alias("band"), F.col("_b.band_key").alias("band_key")))


def lsh_candidates(bands_df: DataFrame) -> DataFrame:
    """Distinct unordered item pairs whose band keys are equal in at least one band,
    with n_bands the number of such bands."""
    left = bands_df.select(F.col(ITEM).alias("_a"), "band", "band_key")
    right = bands_df.select(F.col(ITEM).alias("_b"), "band", "band_key")
    pairs = left.join(right, ["band", "band_key"]).where(F.col("_a") < F.col("_b"))
    return pairs.groupBy(F.col("_a").alias("item_a"), F.col("_b").alias("item_b")).agg(
        F.count(F.lit(1)).cast("int").alias("n_bands"))


def band_pairs(bands_df: DataFrame, threshold: float, probe_df: DataFrame | None = None) -> DataFrame:
    """Distinct candidate pairs (item_a < item_b, with sizes n_a, n_b) whose sizes allow
    Jaccard >= threshold; the size class is part of the join key. With ``probe_df``, only
    pairs with at least one item of ``probe_df`` are formed (incremental maintenance)."""
    sized = bands_df.withColumn("_cls", _size_class(F.col("n"), threshold))
    probe = sized if probe_df is None else probe_df.withColumn("_cls", _size_class(F.col("n"), threshold))
    left = probe.select(F.col(ITEM).alias("_l"), F.col("n").alias("_nl"), "band", "band_key",
                        F.col("_cls").alias("_cl"),
                        F.explode(F.array(F.col("_cls"), F.col("_cls") - 1, F.col("_cls") + 1)).alias("_j")
                        if probe_df is not None else F.col("_cls").alias("_j"))
    right = sized.select(F.col(ITEM).alias("_r"), F.col("n").alias("_nr"), "band", "band_key",
                         F.col("_cls").alias("_cr"),
                         F.col("_cls").alias("_j") if probe_df is not None else
                         F.explode(F.array(F.col("_cls"), F.col("_cls") - 1)).alias("_j"))
    joined = left.join(right, ["band", "band_key", "_j"])
    if probe_df is None:
        joined = joined.where(((F.col("_cr") == F.col("_j")) & (F.col("_l") < F.col("_r")))
                              | (F.col("_cr") == F.col("_j") + 1))
    else:
        joined = joined.where((F.col("_cr") == F.col("_j")) & (F.col("_l") != F.col("_r")))
    canon = joined.select(
        F.least("_l", "_r").alias("item_a"), F.greatest("_l", "_r").alias("item_b"),
        F.when(F.col("_l") < F.col("_r"), F.col("_nl")).otherwise(F.col("_nr")).alias("n_a"),
        F.when(F.col("_l") < F.col("_r"), F.col("_nr")).otherwise(F.col("_nl")).alias("n_b"))
    ratio_ok = F.least("n_a", "n_b") >= F.lit(threshold * (1 - 1e-9)) * F.greatest("n_a", "n_b")
    return canon.where(ratio_ok).distinct()


def verified_pairs(pairs: DataFrame, inter: DataFrame, threshold: float) -> DataFrame:
    """Candidate pairs (item_a, item_b, n_a, n_b) kept when their exact Jaccard reaches the threshold."""
    scored = _with_jaccard(shared_rater_counts(pairs, inter))
    return scored.where(F.col("similarity") >= threshold).select("item_a", "item_b", "similarity")


def shared_rater_counts(pairs: DataFrame, inter: DataFrame) -> DataFrame:
    """n_common = |U(a) ∩ U(b)| for pairs (item_a, item_b, n_a, n_b); pairs with no shared
    rater are absent. Expands the raters of the smaller item of each pair and probes the
    other item's (item, user) keys, so the work is the sum of the smaller set sizes."""
    small_first = pairs.select(
        "item_a", "item_b", "n_a", "n_b",
        F.when(F.col("n_a") <= F.col("n_b"), F.col("item_a")).otherwise(F.col("item_b")).alias("_small"),
        F.when(F.col("n_a") <= F.col("n_b"), F.col("item_b")).otherwise(F.col("item_a")).alias("_other"))
    expanded = small_first.join(inter.select(F.col(ITEM).alias("_small"), USER), "_small")
    probe = inter.select(F.col(ITEM).alias("_other"), USER)
    hits = expanded.join(probe, ["_other", USER], "left_semi")
    return hits.groupBy("item_a", "item_b", "n_a", "n_b").agg(F.count(F.lit(1)).alias("n_common"))


def _with_jaccard(counted: DataFrame) -> DataFrame:
    return counted.withColumn(
        "similarity", F.col("n_common") / (F.col("n_a") + F.col("n_b") - F.col("n_common")))


def similar_items(inter: DataFrame, threshold: float = 0.5, num_hashes: int = 8, bands: int = 4,
                  family: str = "affine", seed: int = 7) -> DataFrame:
    """Item pairs (item_a < item_b) whose rater sets have Jaccard >= threshold (inclusive)
    among the pairs that agree on a whole band. ``inter`` holds (user_id, item_id) rows;
    repeats change nothing.

    The shift family has so few hash values that most items with many raters agree on a band.
    There the bands are compared only for pairs that share enough raters.
    """
    inter = materialize(inter.select(USER, ITEM).distinct(), "interactions")
    if family == "shift":
        return _agreeing(exact_similar_items(inter, threshold), minhash_signatures(inter, num_hashes, family), num_hashes, bands)
    sig = signatures_with_sizes(inter, num_hashes, family, seed)
    pairs = band_pairs(lsh_bands(sig, num_hashes, bands), threshold)
    scored = _with_jaccard(shared_rater_counts(pairs, inter))
    return scored.where(F.col("similarity") >= threshold).select("item_a", "item_b", "similarity")


def _agreeing(pairs: DataFrame, signatures: DataFrame, num_hashes: int, bands: int) -> DataFrame:
    """The pairs (item_a, item_b, similarity) whose signatures agree on a whole band."""
    of = lambda side: signatures.select(F.col(ITEM).alias(f"item_{side}"), F.col("signature").alias(f"_{side}"))
    same = [reduce(and_, [F.col("_a")[i] == F.col("_b")[i] for i in members]) for members in band_members(num_hashes, bands) if members]
    return pairs.join(of("a"), "item_a").join(of("b"), "item_b").where(reduce(or_, same)).select("item_a", "item_b", "similarity")


def _match_limits(active: DataFrame, threshold: float) -> DataFrame:
    """(item_id, n, most, rest): an item is matched by its raters with at most ``most`` ratings; ``rest`` raters have more.

    Two sets with Jaccard >= threshold share a member among the first
    n - ceil(threshold * n) + 1 of each, in any order common to both; here, by the number of
    ratings. The limit comes from counts per item and number, so the raters of a hot title
    are never sorted in one task; all users with the number at the limit stay. So do all with
    at most PAIRED_RATINGS, which leaves hardly any rater to be looked up later.
    """
    levels = active.groupBy(ITEM, "active").agg(F.count(F.lit(1)).alias("_k"))
    by_item = Window.partitionBy(ITEM)
    until = F.sum("_k").over(by_item.orderBy("active"))
    placed = levels.select(ITEM, "active", F.sum("_k").over(by_item).alias("n"), until.alias("_until"), (until - F.col("_k")).alias("_before"))
    needed = F.col("_before") <= F.col("n") - F.ceil(F.col("n") * F.lit(threshold * (1 - 1e-9)))
    return (placed.where(needed | (F.col("active") <= PAIRED_RATINGS))
            .groupBy(ITEM).agg(F.first("n").alias("n"), F.max("active").alias("most"), (F.first("n") - F.max("_until")).alias("rest")))


def exact_similar_items(inter: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Every item pair with at least one shared rater and Jaccard >= threshold, without hashing.

    Items meet at their raters, within size classes that can reach the threshold. Users who
    rated very many titles are left out where the others suffice to find a pair. The raters
    shared so far are all of them, unless an item has such users: then those not looked at yet
    rule most pairs out, and the shared raters of the others are counted anew.
    """
    inter = materialize(inter.select(USER, ITEM).distinct(), "interactions")
    active = inter.join(inter.groupBy(USER).agg(F.count(F.lit(1)).alias("active")), USER)
    limits = _match_limits(active, threshold).withColumn("_cls", _size_class(F.col("n"), threshold))
    rows = materialize(active.where("active > 1").join(limits, ITEM).where("active <= most").select(USER, ITEM, "n", "rest", "_cls"), "matched")
    left = rows.select(USER, F.col(ITEM).alias("_l"), F.col("n").alias("_nl"), F.col("rest").alias("_restl"), F.col("_cls").alias("_j"))
    right = rows.select(USER, F.col(ITEM).alias("_r"), F.col("n").alias("_nr"), F.col("rest").alias("_restr"), F.col("_cls").alias("_cr"),
                        F.explode(F.array(F.col("_cls"), F.col("_cls") - 1)).alias("_j"))
    joined = left.join(right, [USER, "_j"]).where(
        (((F.col("_cr") == F.col("_j")) & (F.col("_l") < F.col("_r"))) | (F.col("_cr") == F.col("_j") + 1))
        & (F.least("_nl", "_nr") >= F.lit(threshold * (1 - 1e-9)) * F.greatest("_nl", "_nr")))
    low = F.col("_l") < F.col("_r")
    met = joined.groupBy(F.least("_l", "_r").alias("item_a"), F.greatest("_l", "_r").alias("item_b"),
                         F.when(low, F.col("_nl")).otherwise(F.col("_nr")).alias("n_a"), F.when(low, F.col("_nr")).otherwise(F.col("_nl")).alias("n_b"),
                         F.greatest("_restl", "_restr").alias("unseen")).agg(F.count(F.lit(1)).alias("n_common"))
    pairs = materialize(met.where(F.col("n_common") + F.col("unseen") >= F.lit(threshold / (1 + threshold) * (1 - 1e-9)) * (F.col("n_a") + F.col("n_b"))), "met")
    counted = pairs.where("unseen = 0").drop("unseen").unionByName(shared_rater_counts(pairs.where("unseen > 0"), inter))
    return _with_jaccard(counted).where(F.col("similarity") >= threshold).select("item_a", "item_b", "similarity", "n_common")


def _shared_raters_of(pairs: DataFrame, inter: DataFrame) -> DataFrame:
    """item_a, item_b and n_common of given pairs (item_a, item_b, n_a, n_b) that share a rater.

    The items of a user are paired, so the work grows with the ratings and not with the pairs
    times their raters. Each item knows its partners by one of 64 marks; that drops most other
    pairs before they are counted. Users with very many ratings are looked up for each pair.
    """
    active = inter.groupBy(USER).agg(F.count(F.lit(1)).alias("active"))
    mark = lambda item: F.expr(f"shiftleft(1L, cast(pmod(xxhash64({item}), 64) as int))")
    partners = pairs.groupBy("item_a").agg(F.bit_or(mark("item_b")).alias("_partners"))
    few = inter.join(active.where(F.col("active") <= PAIRED_RATINGS), USER, "left_semi")
    low = few.withColumnRenamed(ITEM, "item_a").join(partners, "item_a")
    high = few.withColumnRenamed(ITEM, "item_b").join(pairs.select("item_b").distinct(), "item_b", "left_semi").withColumn("_mark", mark("item_b"))
    met = (low.join(high, USER).where(F.col("_partners").bitwiseAND(F.col("_mark")) != 0)
           .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("n_common"))
           .join(pairs.select("item_a", "item_b"), ["item_a", "item_b"], "left_semi"))
    many = inter.join(active.where(F.col("active") > PAIRED_RATINGS), USER, "left_semi")
    looked_up = shared_rater_counts(pairs, many).select("item_a", "item_b", "n_common")
    return met.unionByName(looked_up).groupBy("item_a", "item_b").agg(F.sum("n_common").alias("n_common"))


def jaccard_scores(pairs: DataFrame, inter: DataFrame) -> DataFrame:
    """Exact Jaccard for given canonical pairs (item_a, item_b, ...): adds n_common, n_union and
    similarity (null when neither item has a rater). Other pair columns are kept."""
    inter = materialize(inter.select(USER, ITEM).distinct(), "interactions")
    sizes = inter.groupBy(ITEM).agg(F.count(F.lit(1)).alias("n"))
    sized = (pairs.join(sizes.select(F.col(ITEM).alias("item_a"), F.col("n").alias("n_a")), "item_a", "left")
             .join(sizes.select(F.col(ITEM).alias("item_b"), F.col("n").alias("n_b")), "item_b", "left")
             .withColumn("n_a", F.coalesce("n_a", F.lit(0)))
             .withColumn("n_b", F.coalesce("n_b", F.lit(0))))
    keys = sized.select("item_a", "item_b", "n_a", "n_b").distinct()
    common = _shared_raters_of(keys, inter)
    out = (sized.join(common, ["item_a", "item_b"], "left")
           .withColumn("n_common", F.coalesce("n_common", F.lit(0)).cast("long")))
    out = out.withColumn("n_union", (F.col("n_a") + F.col("n_b") - F.col("n_common")).cast("long"))
    return out.withColumn("similarity", F.try_divide(F.col("n_common").cast("double"), F.col("n_union")))


def candidate_count(inter: DataFrame, num_hashes: int, bands: int, family: str = "affine",
                    seed: int = 7) -> DataFrame:
    """One row: n_candidates, the distinct pairs agreeing on a whole band before verification.

    With few bands the pairs are not formed: those agreeing on one band are counted from the
    number of items per key, and those agreeing on several are taken off again.
    """
    sig = signatures_with_sizes(inter.select(USER, ITEM).distinct(), num_hashes, family, seed)
    members = [m for m in band_members(num_hashes, bands) if m]
    if len(members) > 4:
        return lsh_candidates(lsh_bands(sig, num_hashes, bands)).agg(F.count(F.lit(1)).alias("n_candidates"))
    chosen = [subset for k in range(1, len(members) + 1) for subset in combinations(range(len(members)), k)]
    keys = [F.struct(F.lit(number).alias("chosen"), F.lit(1 if len(subset) % 2 else -1).alias("sign"),
                     F.array(*[F.col("signature")[i] for band in subset for i in members[band]]).alias("key")) for number, subset in enumerate(chosen)]
    groups = sig.select(F.explode(F.array(*keys)).alias("_k")).groupBy("_k.chosen", "_k.sign", "_k.key").agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.coalesce(F.sum(F.expr("sign * (_n * (_n - 1) div 2)")), F.lit(0)).alias("n_candidates"))
