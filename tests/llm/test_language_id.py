import random

import numpy as np
import pytest

from tidemark.llm import language_id as lid

SYLLABLES = {"xa": "ka mo ti ru pel", "xb": "ölm sché wär ung tz", "xc": "你好 世界 再见"}


def made_up_text(draw, lang, words=40):
    return " ".join("".join(draw.choices(SYLLABLES[lang].split(), k=draw.randrange(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(1)
    return [(i, made_up_text(draw, lang, draw.randrange(3, 300)), lang) for i, lang in enumerate(["xa", "xb", "xc"] * 60)]


def test_gradients_match_finite_differences():
    model = lid.Network.fresh(["a", "b", "c"], seed=3)
    model.byte = [b.astype(np.float64) for b in model.byte]
    rows, counts = lid.segments(["hello wörld", "abc" * 50, ""])
    labels = np.repeat([0, 1, 2], counts)
    real = rows.T != lid.PAD

    def loss():
        found = model.positions([model.states(rows, 0), model.states(rows, 1)])
        return -(np.log(found[:, labels, np.arange(len(rows))]) * real).sum() / real.sum()

    for parameter, gradient in zip(model.parameters(), model.gradients(rows, labels)):
        for place in [(97 % len(parameter), 0), (98 % len(parameter), parameter.shape[1] - 1)]:
            value = parameter[place]
            parameter[place] = value + 1e-2
            above = loss()
            parameter[place] = value - 1e-2
            below = loss()
            parameter[place] = value
            assert gradient[place] == pytest.approx((above - below) / 2e-2, abs=2e-4)


def test_texts_are_pooled_over_every_position(rows):
    model = lid.Network.fresh(["a", "b"], seed=5)
    texts = ["x", "some text " * 100, "", "é" * 33]
    together = model.documents(texts)
    for text, found in zip(texts, together):
        assert model.documents([text])[0] == pytest.approx(found, abs=1e-5)
    # A text of two whole segments has the mean of both.
    a, b = "ab cd ef" * 8, "uv wx yz" * 8
    assert model.documents([a + b])[0] == pytest.approx(model.documents([a, b]).mean(axis=0), abs=1e-5)


def test_held_out_accuracy_and_odd_rows(spark, rows, monkeypatch):
    monkeypatch.setattr(lid, "STEPS", 60)
    schema = "doc_id long, text string, lang string, language int"
    learned = spark.createDataFrame([(*r, 1) for r in rows if r[0] % 4] + [(900, "kamo", None, 1), (901, None, "xa", 1)], schema)
    model = lid.fit(*zip(*[(t, lang) for i, t, lang in rows if i % 4]), steps=80)
    tested = [r for r in rows if r[0] % 4 == 0] + [(None, None, "und"), (1000, "", "und"), (1001, " 12 _ ?!", "und"), (1001, " 12 _ ?!", "und")]
    got = lid.with_language(spark.createDataFrame([(*r, 1) for r in tested], schema), model).collect()
    assert sum(r.lang == r.language.lang for r in got) >= 0.95 * len(got)
    assert all(r.language.score == 0 for r in got if r.lang == "und")
    assert all(0 < r.language.score <= 1 for r in got if r.lang != "und")
    assert lid.train(learned).languages == ["xa", "xb", "xc"]


def test_no_labels_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    assert lid.train(docs) is None
    assert lid.with_language(docs, None).first().language.lang == "und"
    assert lid.with_language(docs.limit(0), None).count() == 0


def test_unlabelled_documents_stay_if_they_hold_a_letter(spark):
    texts = ["text", "12 é", None, "", "12 _ ?!"]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in lid.in_known_language(docs).collect()) == [0, 1]
    assert lid.in_known_language(docs.limit(0)).count() == 0


def test_marks_that_count_as_numbers_are_no_letters():
    assert not any(map(lid.has_letter, [None, "", "½ ² ٣ _ 12", "。"])) and lid.has_letter("1a") and lid.has_letter("ª")
