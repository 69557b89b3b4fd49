"""Near copies and hard negatives among vectors against comparisons of all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pagewise.llm import hard_negatives, vector_copies
from pagewise.llm.components import components

SCHEMA = "id long, vec array<double>, label int, point string, weight int"
NAN, INF = float("nan"), float("inf")
ODD = [(901, None, 1), (902, [], 1), (903, [0.0] * 6, 1), (904, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1), (905, [NAN] * 6, 1), (906, [INF] * 6, 1), (907, [1.0] * 6, None), (908, [1.0] * 3, 1), (None, [1.0] * 6, 1)]


def table(spark, rows):
    return spark.createDataFrame([(i, v, g, "x", 1) for i, v, g in rows], SCHEMA)


def finite(v):
    return v is not None and all(x is not None and np.isfinite(x) for x in v)


def groups_of(n, links):
    root = list(range(n))
    for a, b in links:
        old, new = root[a], root[b]
        root = [new if r == old else r for r in root]
    return root


def test_components_of_chains_and_hubs(spark):
    rng = np.random.default_rng(2)
    chain = rng.permutation(400)
    links = [*zip(chain[:200], chain[1:200]), *[(int(chain[200]), int(x)) for x in chain[201:300]], *rng.integers(300, 400, (40, 2)), (5, 5)]
    links = [(int(a), int(b)) for a, b in links]
    root = groups_of(400, links)
    least = {r: min(i for i in range(400) if root[i] == r) for r in set(root)}
    seen = {x for a, b in links if a != b for x in (a, b)}
    got = {r.id: r.label for r in components(spark.createDataFrame(links, "u long, v long")).collect()}
    assert got == {i: least[root[i]] for i in seen}


@pytest.mark.parametrize("block", [1024, 16])
def test_near_copies_equal_all_pairs(spark, block):
    rng = np.random.default_rng(4)
    rows = []
    for g in range(12):  # tight groups, a drifting chain, and copies
        at = rng.standard_normal(6)
        for _ in range(12):
            rows.append(at.tolist())
            at = at + rng.standard_normal(6) * (0.02 if g % 2 else 0.12)
    rows += [rows[0]] * 30 + [[2 * x for x in rows[1]]]
    rows = [(i * 3 % 1000, v, i % 2 if i % 5 else 0) for i, v in enumerate(rows)] + ODD + ODD[:1]
    n = len(rows)
    live = [i for i, (_, v, g) in enumerate(rows) if g is not None and finite(v) and any(v)]
    links = []
    for i in live:
        for j in live:
            a, b = rows[i], rows[j]
            if i != j and a[2] == b[2] and len(a[1]) == len(b[1]) and np.dot(a[1], b[1]) >= 0.98 * np.sqrt(np.dot(a[1], a[1]) * np.dot(b[1], b[1])):
                links.append((i, j))
    root = groups_of(n, links)
    least = {r: min((rows[i][0] for i in range(n) if root[i] == r and rows[i][0] is not None), default=None) for r in set(root)}
    count = np.bincount([i for i, _ in links], minlength=n)
    want = [(rows[i][0], int(count[i]), least[root[i]], rows[i][0] is not None and rows[i][0] == least[root[i]]) for i in range(n)]
    got = [tuple(r) for r in vector_copies.near_copy_groups(table(spark, rows), "id", "vec", "label", miss=1e-9, block=block).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_tables_catch_pairs_at_the_threshold():
    rng = np.random.default_rng(5)
    a = vector_copies._unit(rng.standard_normal((3000, 64)))
    b = vector_copies._unit(rng.standard_normal((3000, 64)))
    b = vector_copies._unit(b - (a * b).sum(axis=1, keepdims=True) * a)
    near = 0.98 * a + np.sqrt(1 - 0.98**2) * b
    tables, bits = vector_copies.plan_tables(100_000, 0.98, 1e-4)
    found = (vector_copies.signs(a, tables, bits) == vector_copies.signs(near, tables, bits)).any(axis=1)
    assert found.mean() > 0.998


@pytest.mark.parametrize("scale", [20, 3e8])
def test_hard_negatives_equal_all_scores(spark, scale):
    rng = np.random.default_rng(6)
    centre = rng.standard_normal((4, 6))
    rows = [(i, np.floor(scale * (centre[i % 4] + rng.standard_normal(6))).tolist(), i % 4 // 2) for i in range(160)]
    rows += [(200 + i, rows[3][1], i % 2) for i in range(20)] + ODD + [(5, [9.0] * 6, 3), rows[8]]
    best = {}
    for i, v, g in rows:
        if i is not None and g is not None and finite(v) and len(v) == 6:
            best[i] = min(best.get(i, (g, v)), (g, v))
    score = lambda a, b: sum(int(x) * int(y) for x, y in zip(best[a][1], best[b][1], strict=True))
    want = set()
    for a in best:
        if a % 10:
            continue
        ranked = sorted((-score(a, b), b) for b in best if b != a)
        for p, pid in [(-s, b) for s, b in ranked if best[b][0] == best[a][0]][:5]:
            found = [(-s, b) for s, b in ranked if best[b][0] != best[a][0] and 80 * p <= -100 * s <= 100 * p][:5]
            want |= {(a, pid, r, b, p, s) for r, (s, b) in enumerate(found, 1)}
    vectors = table(spark, rows)
    got = [tuple(r) for r in hard_negatives.hard_negatives(vectors, vectors.filter(F.col("id") % 10 == 0), "id", "vec", "label").collect()]
    assert len(got) == len(want) and set(got) == want and want


def test_tables_without_vectors(spark):
    for rows in ([], ODD[:1]):
        vectors = table(spark, rows)
        assert vector_copies.near_copy_groups(vectors, "id", "vec", "label").count() == len(rows)
        assert hard_negatives.hard_negatives(vectors, vectors, "id", "vec", "label").collect() == []
