import random

import numpy as np
import pytest

from tidemark.llm import quality

SCHEMA = "doc_id long, text string, score string"


def made_up_rows():
    """Plain prose labelled 1, and shouted or stuttering text labelled 0."""
    draw = random.Random(6)
    rows = []
    for i in range(240):
        words = ["".join(draw.choices("abdeiklmnorstu", k=draw.randrange(2, 8))) for _ in range(draw.randrange(5, 200))]
        if i % 4 == 0:
            words = [w.upper() + "!!" for w in words]
        if i % 4 == 1:
            words = [w for w in words for _ in range(8)]
        rows.append((i, " ".join(words), int(i % 4 > 1)))
    return rows


def test_repeats_are_features():
    assert quality._REPEATED.sub(quality._mark_repeats, b"go go  go\ngone a a") == b"go = =\ngone a ="
    assert set(quality.features("ab ab")) != set(quality.features("ab"))
    assert len(quality.features(None)) == len(quality.features("a")) == 0


def test_hinge_loss_fit_reaches_the_optimum(monkeypatch):
    """At the optimum, no single dual variable can improve."""
    monkeypatch.setattr(quality, "PASSES", 400)
    rows, labels = [quality.features(t) for _, t, _ in made_up_rows()[:60]], np.array([q for _, _, q in made_up_rows()[:60]])
    scale, weights = quality._fit_margins(rows, labels)
    signs = np.where(labels == 1, 1, -1)
    margins = signs * [quality._margin(r, scale, weights) for r in rows]
    limit = len(labels) / (2 * np.bincount(labels))[labels]
    loss = lambda w: 0.5 * w @ w + sum(limit * np.maximum(0, 1 - signs * [quality._margin(r, scale, w) for r in rows]))
    assert all(loss(weights) <= loss(weights * s) + 1e-3 for s in (0.9, 0.99, 1.01, 1.1))
    assert (margins > 0).all()


def test_held_out_accuracy_and_odd_rows(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, "clash") for i, t, _ in rows] + [(900, None, ""), (901, "", ""), (1, rows[1][1], "")], SCHEMA)
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i % 5] + [(900, None), (2000, 1), (901, 7)], "doc_id long, quality int")
    got = {r.doc_id: r.score for r in quality.with_quality(docs, quality.train(docs, labels)).collect()}
    held_out = [(got[i] >= 0.5) == q for i, _, q in rows if i % 5 == 0]
    assert sum(held_out) >= 0.95 * len(held_out)
    assert got[900] == got[901] and all(0 <= s <= 1 for s in got.values())


def test_without_usable_labels(spark):
    docs = spark.createDataFrame([(1, "a", "")], SCHEMA)
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    assert quality.train(docs, labels) is None and quality.train(docs, labels.limit(0)) is None
    assert quality.with_quality(docs, None).first().score == 0.5
    assert quality.with_quality(docs.limit(0), None).count() == 0
