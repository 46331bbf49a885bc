import math

import numpy as np
import pytest

from tidemark.llm import embeddings as e

SCHEMA = "vec_id long, embedding array<float>, label int, kept string"


def plain_groups(rows, cosine=0.98):
    """Links and components by comparing all pairs."""

    def usable(v):
        return bool(v) and all(x is not None and math.isfinite(x) for x in v) and any(v)

    links = {i: [] for i in range(len(rows))}
    units = [np.array(v, np.float64) / np.linalg.norm(np.array(v, np.float64)) if usable(v) else None for _, v, _ in rows]
    for i in range(len(rows)):
        for j in range(i):
            a, b = units[i], units[j]
            if a is not None and b is not None and len(a) == len(b) and rows[i][2] is not None and rows[i][2] == rows[j][2]:
                if a @ b >= cosine:
                    links[i].append(j)
                    links[j].append(i)
    want = []
    for i in range(len(rows)):
        seen, todo = {i}, [i]
        while todo:
            for j in links[todo.pop()]:
                if j not in seen:
                    seen.add(j)
                    todo.append(j)
        first = min(rows[j][0] for j in seen)
        want.append((rows[i][0], len(links[i]), first, rows[i][0] == first))
    return sorted(want)


def made_up_vectors():
    draw = np.random.default_rng(4)
    rows = []
    for label in (0, 0, 0, 1, None):
        for _ in range(8):
            center = draw.standard_normal(12)
            for spread in (0, 0, 0.02, 0.05, 0.05, 0.05, 0.08, 0.3):
                rows.append(((center + spread * draw.standard_normal(12)).astype(np.float32).tolist(), label))
    rows += [(v, 1) for v in (None, [], [0.0] * 12, [float("nan")] * 12, [float("inf")] + [1.0] * 11, [None] + [1.0] * 11, [1.0, 1.0], [2.0, 2.0], [3e38] * 12, [1e-38] * 12)]
    return [(i, v, label) for i, (v, label) in enumerate(rows)]


@pytest.mark.parametrize("per_pivot, block", [(1000, 1500), (20, 15)])
def test_groups_match_all_pairs(spark, monkeypatch, per_pivot, block):
    monkeypatch.setattr(e, "PER_PIVOT", per_pivot)
    monkeypatch.setattr(e, "BLOCK", block)
    rows = made_up_vectors()
    got = e.near_duplicates(spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA))
    assert sorted(tuple(r) for r in got.collect()) == plain_groups(rows)


def test_tree_covers_and_halves():
    vectors = np.random.default_rng(1).standard_normal((300, 5))
    todo = [e.cover_tree(vectors)]
    while todo:
        node = todo.pop()
        assert np.linalg.norm(vectors[node.points] - vectors[node.center], axis=1).max() <= node.radius + 1e-12
        if node.children:
            assert node.children[0].center == node.center
            assert sorted(np.concatenate([c.points for c in node.children])) == sorted(node.points)
            assert all(c.radius <= node.radius / 2 for c in node.children)
        todo += node.children


def test_repeated_and_null_ids_and_empty_table(spark):
    v = [1.0, 2.0]
    table = spark.createDataFrame([(5, v, 1, ""), (5, v, 1, ""), (None, v, 1, ""), (None, None, 1, "")], SCHEMA)
    got = sorted((tuple(r) for r in e.near_duplicates(table).collect()), key=str)
    assert got == sorted([(5, 2, 5, True), (5, 2, 5, True), (None, 2, 5, False), (None, 0, None, False)], key=str)
    assert e.near_duplicates(table.limit(0)).count() == 0
