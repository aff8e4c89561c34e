"""Hard negatives and top-k search against brute force, on vectors made up for the tests."""

import math

import numpy as np

from reelsim.llm import hard_negatives, topk_search


def clustered(rng, rows, width, clusters=6, noise=0.3):
    return rng.normal(size=(clusters, width))[rng.integers(0, clusters, rows)] + noise * rng.normal(size=(rows, width))


def test_hard_negatives_match_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = [[float(x) for x in v] for v in clustered(rng, 700, 12)]
    vectors[20:60] = [vectors[0]] * 40  # ties
    odd = [None, [], [1.0, None], [math.nan] * 12, [math.inf] * 12, [1.0, 2.0], [2.0, 1.0], [1.5, 1.5], [0.0] * 12, [1.0]]
    rows = [(i, v, int(rng.integers(0, 3)) if i % 31 else None, i) for i, v in enumerate(vectors + odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, score int")
    chosen = lambda i: i % 10 == 0 or i > 699
    got = sorted(map(tuple, hard_negatives.hard_negatives(table, table.where("vec_id % 10 = 0 or vec_id > 699"), 3, 4).collect()))
    valid = {i: ([math.floor(256 * x) for x in v], label) for i, v, label, _ in rows if v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)}
    want = []
    for a, (q, label) in valid.items():
        if chosen(a):
            scored = sorted((-sum(x * y for x, y in zip(q, v)), i, other) for i, (v, other) in valid.items() if i != a and len(v) == len(q))
            for p, positive, _ in [s for s in scored if s[2] == label][:3]:
                close = [(i, -s) for s, i, other in scored if other != label and 30 * -p <= 100 * -s <= 90 * -p][:4]
                want += [(a, positive, r + 1, i, -p, s) for r, (i, s) in enumerate(close)]
    assert got == sorted(want) and len(want) > 300
    assert hard_negatives.hard_negatives(table.limit(0), table.limit(0)).count() == 0


def test_cells_come_by_falling_bounds_that_hold():
    rng = np.random.default_rng(2)
    vectors = np.floor(256 * clustered(rng, 3000, 16))
    index = hard_negatives.MultiIndex(np.arange(3000), rng.integers(0, 5, 3000), vectors)
    for query in vectors[:20]:
        cells = list(index.cells(query))
        assert sorted(row for _, a, b in cells for row in range(a, b)) == list(range(3000))
        assert all((index.vectors[a:b] @ query).max() <= bound for bound, a, b in cells)
        assert all(x[0] >= y[0] for x, y in zip(cells, cells[1:]))


def test_segment_bounds_drop_most_clustered_vectors():
    rng = np.random.default_rng(3)
    vectors = np.floor(256 * np.repeat(clustered(rng, 4000, 8, noise=0.2), 8, axis=1))
    tile = topk_search.SegmentedVectors(vectors)
    left = [len(tile.survivors(q, np.arange(4000), 5)) for q in vectors[:50]]
    assert min(left) >= 5 and np.mean(left) < 400


def test_few_cells_are_visited_among_clustered_vectors():
    rng = np.random.default_rng(4)
    vectors = np.floor(256 * clustered(rng, 5000, 32, clusters=40, noise=0.05))
    index = hard_negatives.MultiIndex(np.arange(5000), np.zeros(5000, int), vectors)
    visited = []
    for row, query in enumerate(vectors[:50]):
        _, scores = index.best(query, row, 0, True, np.array([[-np.inf, np.inf]]), 5)[0]
        visited.append(sum(b - a for bound, a, b in index.cells(query) if bound >= scores[-1]))
    assert np.mean(visited) < 1000
