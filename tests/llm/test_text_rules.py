import math
import random
import re
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidemark.llm import text_rules as rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")

# Made-up texts: prose-like ones in two languages, and some that no rule should pass.
ENGLISH = "The cat of the house is in the garden and it sat on a wall for an hour with the dog . "
GERMAN = "Der Hund und die Katze sind in dem Garten , und das Haus ist auf der Wiese mit den Blumen "


def sentences(base, n, seed=0):
    """Words of ``base`` in random order, every other one replaced by a new word."""
    draw = random.Random(f"{base}{seed}")
    new = lambda: "".join(draw.choice("abdeginorstu") for _ in range(6))
    return " ".join(draw.choice(base.split()) if draw.random() < 0.5 else new() for _ in range(20 * n))


TEXTS = [
    ("en", sentences(ENGLISH, 12)),
    ("en", sentences(ENGLISH, 6, 5)),
    ("de", sentences(GERMAN, 12)),
    ("en", " | ".join(f"Name{chr(97 + i % 26)}{i}" for i in range(200))),
    ("en", sentences(ENGLISH, 8).upper()),
    (None, " ".join(f"{w}$$$" for w in sentences(GERMAN, 8).split())),
    ("en", "again " * 300),
    ("de", "a b c d a b c x a b c"),
    ("en", "x\ny\nx\n \n \nx\n\n x"),
    ("en", "a b a b a b"),
    ("en", "Ǆ ª ½ é̄ 𝒳 \x1f\x00 #*$%&|<>"),
    ("en", " \t\n"),
    ("en", ""),
    ("en", None),
    (None, "one two"),
]


def kind(c):
    if c in "\t\n\x0b\x0c\r ":
        return 5
    category = unicodedata.category(c)
    return {"Ll": 1, "Lu": 2}.get(category) or {"L": 3, "M": 3, "N": 4}.get(category[0], 6)


def plainly(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    places = Counter(rules.WORDS.index(w) + 1 if w in rules.WORDS else len(rules.WORDS) + 1 for w in words)
    numbers = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
    return numbers, Counter(map(kind, text)), places


def divergence(a, b):
    p, q = ({k: n / c.total() for k, n in c.items()} for c in (a, b))
    half = lambda x, y: sum(n * math.log2(2 * n / (n + y.get(k, 0))) for k, n in x.items()) / 2
    return math.sqrt(max(0, half(p, q) + half(q, p)))


@pytest.fixture(scope="module")
def judged(spark):
    rows = [(i, t, lang, "clash") for i, (lang, t) in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words string")
    return {r.doc_id: r for r in rules.apply_rules(docs).collect()}


def test_counts_and_distances_match_plain_python(judged):
    found = [plainly(t) for _, t in TEXTS]
    languages = {}
    for (lang, _), (numbers, classes, words) in zip(TEXTS, found):
        if lang:
            total = languages.setdefault(lang, [0, Counter(), Counter()])
            total[0] += numbers[0]
            total[1] += classes
            total[2] += words
    known = [t for t in languages.values() if t[0] >= rules.REFERENCE_WORDS]
    assert known
    for i, (numbers, classes, words) in enumerate(found):
        row = judged[i]
        assert tuple(row)[1:6] == numbers
        assert row.base_failed == (numbers[0] < 50 or 100 * numbers[4] > 50 * numbers[0])
        if not row.base_failed:
            assert row.class_distance == pytest.approx(min(divergence(classes, t[1]) for t in known), abs=1e-9)
            assert row.word_distance == pytest.approx(min(divergence(words, t[2]) for t in known), abs=1e-9)


def test_junk_is_far_from_every_language(spark):
    prose = [("en", sentences(ENGLISH, 9, k)) for k in range(20)] + [("de", sentences(GERMAN, 9, k)) for k in range(20)]
    junk = [TEXTS[3], TEXTS[4], TEXTS[5]]
    docs = spark.createDataFrame([(i, t, lang) for i, (lang, t) in enumerate(prose + junk)], "doc_id long, text string, lang string")
    judged = rules.apply_rules(docs).where("not base_failed").collect()
    assert {r.doc_id for r in judged if r.kept} == set(range(40))
    assert {r.doc_id for r in judged if not r.kept} == {40, 41, 42}


def test_without_languages_only_the_limits_count(spark):
    docs = spark.createDataFrame([(1, TEXTS[0][1], None), (1, TEXTS[3][1], None), (None, "a b", None)], "doc_id long, text string, lang string")
    got = sorted((str(r.doc_id), r.kept, r.word_distance) for r in rules.apply_rules(docs).collect())
    assert [r[2] for r in got] == [None] * 3 and [r[1] for r in got].count(False) == 1
    assert rules.apply_rules(docs.limit(0)).count() == 0


def test_good_documents_pass_and_most_bad_ones_fail(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    judged = rules.ruled_documents(spark, sf001).where("not base_failed").join(labels, "doc_id")
    share = {r[0]: r[1] for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()}
    assert share[1] > 0.99 and share[0] < 0.2
