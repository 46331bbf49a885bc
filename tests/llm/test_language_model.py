import math
import random
from collections import Counter

import numpy as np
import pytest

from pyspark.sql import functions as F

from tidemark.llm import language_model as lm

SCHEMA = "doc_id long, text string, learn boolean, score string"


def made_up_texts(n=300):
    """Sentences that alternate between two kinds of words, so that classes help."""
    draw = random.Random(8)
    a, b = [f"ka{i}" for i in range(40)], [f"{i}mo" for i in range(40)]
    return [" ".join(draw.choice(a if k % 2 else b) for k in range(draw.randrange(4, 60))) for _ in range(n)]


def likelihood(pairs, of):
    member = np.eye(of.max() + 1)[of]
    between, size = member.T @ pairs @ member, member.T @ pairs.sum(axis=1)
    return lm._times_log(between).sum() - 2 * lm._times_log(size).sum()


def test_exchange_only_raises_the_likelihood_and_finds_classes():
    draw = np.random.default_rng(2)
    kinds = np.array([0] + [1, 2] * 15)
    chance = np.array([[0, 5, 1], [1, 1, 9], [1, 9, 1]])[np.ix_(kinds, kinds)]
    pairs = draw.poisson(20 * chance).astype(float)
    pairs = (pairs + pairs.T) / 2  # so that every unit leaves as often as it is entered
    found = lm.cluster(pairs, classes=3)
    start = np.concatenate([[0], 1 + np.arange(30) % 2])
    assert likelihood(pairs, found) >= likelihood(pairs, start) - 1e-6
    assert len(set(zip(kinds, found))) == 3


def tokens(text):
    return [w.encode() for w in (text or "").lower().split()] + [lm.END]


def scored(spark, learned, tested):
    """The scores of ``tested`` by a model learned from ``learned``, in order."""
    rows = [(i, t, i >= len(tested), "clash") for i, t in enumerate([*tested, *learned])]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = lm.score_documents(docs, F.col("learn")).where("held_out").collect()
    return sorted(found, key=lambda r: r.doc_id)


@pytest.mark.parametrize("frequent", [1 << 17, 10])
def test_scores_match_counts_in_plain_python(spark, monkeypatch, frequent):
    monkeypatch.setattr(lm, "FREQUENT", frequent)
    monkeypatch.setattr(lm, "HELD_WORDS", 50)
    monkeypatch.setattr(lm, "TEXTS_AT_ONCE", 7)
    texts = [*made_up_texts(), None]
    tested = texts[:20] + ["Ka1 KA1 \t unseen words", None, "", "ka1 " * 30000, texts[0]]
    learned = spark.createDataFrame([(t,) for t in texts], "text string")
    vocabulary = lm.Vocabulary.of(learned)
    model, rare = lm.train(lm.encode(learned, vocabulary), vocabulary)
    coded = lm.encode(spark.createDataFrame(list(enumerate(tested)), "doc_id long, text string"), vocabulary)
    got = sorted(lm.score(coded, model, rare).collect(), key=lambda r: r.doc_id)

    # Every word's class, and its class for the word after it.
    count = Counter(w for t in texts for w in tokens(t))
    rarer = {bytes(r.word): r["class"] for r in rare.collect()}
    place = {w: i for i, w in enumerate(vocabulary.words)}
    assert set(count) == set(place) | set(rarer) and not set(place) & set(rarer)
    of_ending = lambda w: int(model.unit_class[lm.ending(w)])
    of = lambda w: int(model.class_of[place[w]]) if w in place else rarer.get(w, of_ending(w))
    as_history = lambda w: int(model.label[place[w]]) if w in place else of_ending(w)
    total, distinct = count.total(), len(count)
    assert (model.tokens, model.distinct) == (total, distinct)
    steps, size, kinds, after = Counter(), Counter(), Counter(of(w) for w in count), Counter()
    for text in texts:
        last = 0
        for w in tokens(text):
            steps[last, of(w)] += 1
            after[last] += 1
            size[of(w)] += 1
            last = as_history(w)
    for row, text in zip(got, tested):
        words, base, score, last = tokens(text), 0.0, 0.0, 0
        for w in words:
            c = of(w)
            base += math.log10((count[w] + 0.5) / (total + 0.5 * (distinct + 1)))
            score += math.log10((steps[last, c] + 0.5) / (after[last] + 0.5 * lm.CLASSES))
            score += math.log10((count[w] + 0.5) / (size[c] + 0.5 * (kinds[c] + 1)))
            last = as_history(w)
        assert (row.n_tokens, row.n_known) == (len(words), sum(w in count for w in words))
        assert row.base_score == pytest.approx(base)
        assert row.score == pytest.approx(score)


def test_classes_beat_single_words_on_held_out_text(spark):
    texts = made_up_texts(400)
    rows = scored(spark, texts[:300], texts[300:])
    assert sum(r.score for r in rows) > 0.9 * sum(r.base_score for r in rows)
    assert all(r.score < 0 for r in rows)


@pytest.mark.parametrize("frequent", [1 << 17, 700])
def test_rarer_words_get_a_class_by_their_neighbours(spark, monkeypatch, frequent):
    monkeypatch.setattr(lm, "FREQUENT", frequent)
    # Made-up words with one ending that occur in two surroundings, each with a few frequent words.
    sides = [("ka", "ki"), ("mo", "mi")]
    texts = [" ".join(f"f{i}" for i in range(700))] * 20
    texts += [f"{a} {a}{i}xx {b}" for a, b in sides for i in range(100)] * 5
    texts += [f"{a} {a}q{i} {b}" for a, b in sides for i in range(5)] * 300
    tested = [f"{a} {word}{i}xx {b}" for a, b in sides for word in ("ka", "mo") for i in range(100)]
    found = [r.score for r in scored(spark, texts, tested)]
    ka_ka, ka_mo, mo_ka, mo_mo = (sum(found[k : k + 100]) / 100 for k in range(0, 400, 100))
    assert ka_ka + mo_mo > ka_mo + mo_ka + 1


def test_rounds_only_raise_the_likelihood():
    draw = np.random.default_rng(3)
    around = draw.poisson(draw.gamma(0.3, 5, (4000, 2 * lm.CLASSES))).astype(float)
    of, reached = np.append(0, 1 + np.arange(3999) % (lm.CLASSES - 1)), []
    for _ in range(6):
        sides = lm.add_up(around, of)
        reached.append((sides * lm.fit(sides)).sum())
        of = np.append(0, lm.best_classes(around[1:], lm.fit(sides)))
    assert all(b > a for a, b in zip(reached, reached[1:]))


def test_held_out_texts_change_no_other_score(spark):
    texts = made_up_texts(120)
    first = scored(spark, texts[20:], texts[:20])
    second = scored(spark, texts[20:], ["other words", *texts[1:20]])
    assert [r.score for r in first[1:]] == pytest.approx([r.score for r in second[1:]])


def test_no_training_text(spark):
    row = scored(spark, [], ["a b"])[0]
    assert (row.n_tokens, row.n_known, row.base_score, row.train_tokens) == (3, 0, 0.0, 0)
    docs = spark.createDataFrame([], SCHEMA)
    assert lm.score_documents(docs, F.col("learn")).count() == 0
    unknown = spark.createDataFrame([(None, "a", None, "")], SCHEMA)
    assert lm.score_documents(unknown, F.col("learn")).first().held_out is None
