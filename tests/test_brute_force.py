"""Neighbourhood models against a plain-Python version of their rules on a table with a hot item.

The table is generated for the test: item 0 is rated by every user, the rest are sparse;
it includes repeated rows, re-ratings, null ratings, unseen users and unseen items.
"""

import math
import random

import pytest

from reelsim.operators import lsh
from reelsim.sources.tables import RatingData
from tables import RATINGS_SCHEMA


def make_table(seed=3, users=40, items=25):
    rng = random.Random(seed)
    rows = []
    for u in range(1, users + 1):
        rows.append((u, 0, float(rng.randint(1, 10)) / 2))
        for i in rng.sample(range(1, items), rng.randint(1, 8)):
            rows.append((u, i, float(rng.randint(1, 10)) / 2))
    rows += rows[:5]                                   # verbatim repeats
    rows += [(1, 3, 2.0), (1, 3, 4.0), (2, 5, None)]   # re-ratings and a null rating
    pairs = [(u, i) for u, i, _ in rng.sample(rows, 30) if i != 0] + [(999, 4), (3, 777), (4, 2), (4, 2)]
    return rows, pairs


def brute(rows, pairs, k=10, allow_negative=False):
    versions = {}
    for u, i, r in set(rows):
        if r is not None:
            versions.setdefault((u, i), []).append(r)
    keys = {key: sum(v) / len(v) for key, v in versions.items()}
    tp = set(pairs)
    train = {key: r for key, r in keys.items() if key not in tp}
    by_user, by_item = {}, {}
    for (u, i), r in train.items():
        by_user.setdefault(u, {})[i] = r
        by_item.setdefault(i, {})[u] = r

    def weight(a, b):
        common = sorted(set(by_user.get(a, {})) & set(by_user.get(b, {})))
        n = len(common)
        if n < 2:
            return 0.0
        x = [by_user[a][j] for j in common]
        y = [by_user[b][j] for j in common]
        mx, my = sum(x) / n, sum(y) / n
        vx = sum((p - mx) ** 2 for p in x)
        vy = sum((q - my) ** 2 for q in y)
        if vx <= 1e-12 * sum(p * p for p in x) or vy <= 1e-12 * sum(q * q for q in y):
            return 0.0
        return sum((p - mx) * (q - my) for p, q in zip(x, y)) / math.sqrt(vx * vy)

    user_preds = {}
    for u, i in tp:
        cands = [(weight(u, v), v) for v in by_item.get(i, {}) if v != u]
        cands = sorted([c for c in cands if c[0] > 0], reverse=True)
        if k:
            cands = cands[:k]
        if u not in by_user:
            p, src = 3.5, "default"
        else:
            base = sum(by_user[u].values()) / len(by_user[u])
            num = sum(w * (by_item[i][v] - (sum(by_user[v].values()) - by_item[i][v]) / (len(by_user[v]) - 1))
                      for w, v in cands)
            den = sum(w for w, _ in cands)
            if not cands:
                p, src = base, "no_neighbor"
            elif num / den < 0 and not allow_negative:
                p, src = base, "offset_discarded"
            else:
                p, src = base + num / den, "neighbors"
        user_preds[(u, i)] = (min(max(p, 0.0), 5.0), src)

    raters = {i: set(us) for i, us in by_item.items()}
    sims = {}
    for a in raters:
        for b in raters:
            if a < b:
                j = len(raters[a] & raters[b]) / len(raters[a] | raters[b])
                if j >= 0.5:
                    sims[(a, b)] = j
    item_preds = {}
    for u, i in tp:
        neigh = [(sims.get((min(i, j), max(i, j))), r) for j, r in by_user.get(u, {}).items() if j != i]
        neigh = [(s, r) for s, r in neigh if s is not None]
        den = sum(abs(s) for s, _ in neigh)
        if neigh and den:
            p, src = sum(s * r for s, r in neigh) / den, "neighbors"
        elif i in by_item:
            p, src = sum(by_item[i].values()) / len(by_item[i]), "item_mean"
        else:
            p, src = 3.5, "default"
        item_preds[(u, i)] = (min(max(p, 0.0), 5.0), src)
    return user_preds, item_preds


@pytest.fixture(scope="module")
def case(spark):
    rows, pairs = make_table()
    ratings = spark.createDataFrame([(u, i, r, None, None) for u, i, r in rows], RATINGS_SCHEMA)
    data = RatingData(ratings, spark.createDataFrame(pairs, "user_id bigint, item_id bigint"))
    return rows, pairs, data


def check(got_df, want):
    got = {(r.user_id, r.item_id): (r.prediction, r.source) for r in got_df.collect()}
    assert got.keys() == want.keys()
    for key, (p, src) in want.items():
        assert got[key][0] == pytest.approx(p, abs=1e-9), key
        assert got[key][1] == src, key


def test_exact_pairs_with_a_user_who_rated_everything(spark):
    rng = random.Random(23)
    rated = {i: set(rng.sample(range(3, 40), rng.randint(1, 12))) for i in range(60)}
    rated |= {100 + i: (rated[i] ^ {rng.randrange(3, 40)}) or {5} for i in range(60)}
    for users in rated.values():
        users |= {1} | ({2} if rng.random() < 0.9 else set())
    inter = spark.createDataFrame([(u, i) for i, users in rated.items() for u in users], "user_id long, item_id long")
    for threshold in (0.5, 0.8):
        want = {(a, b): (len(rated[a] & rated[b]) / len(rated[a] | rated[b]), len(rated[a] & rated[b])) for a in rated for b in rated
                if a < b and len(rated[a] & rated[b]) >= threshold * len(rated[a] | rated[b])}
        assert {(r.item_a, r.item_b): (r.similarity, r.n_common) for r in lsh.exact_similar_items(inter, threshold).collect()} == want and want
