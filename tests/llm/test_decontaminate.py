import random

import pytest

from tidemark.llm import decontaminate as d

SCHEMA = "doc_id long, text string, item_id string, containment int"


def plain_matches(docs, items, width=5, containment=0.8):
    """Containment of every item in every document."""

    def held(text):
        words = d.comparable_words(text)
        return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}, words

    pairs = set()
    for doc_id, text in docs:
        present, words = held(text)
        for item_id, item in items:
            wanted, item_words = held(item)
            if wanted:
                share = len(wanted & present) / len(wanted)
                if share >= containment:
                    pairs.add((doc_id, item_id, round(share, 9)))
            elif item_words and item_words == words:
                pairs.add((doc_id, item_id, 1.0))
    return pairs


def made_up_tables():
    draw = random.Random(3)
    word = lambda: "w" + str(draw.randrange(3000))
    items = [(i, " ".join(word() for _ in range(draw.randrange(5, 90)))) for i in range(30)]
    items += [(100, "two words"), (101, None), (102, ""), (103, items[0][1])]
    docs = [(0, None), (1, ""), (2, "Two, WORDS!"), (3, "two words more"), (4, items[1][1].upper() + "!")]
    for k in range(150):
        words = items[k % 30][1].split()
        for _ in range(draw.randrange(0, 4)):
            words[draw.randrange(len(words))] = word()
        around = [word() for _ in range(draw.choice([0, 10, 3000]))]
        docs.append((10 + k, " ".join(around + words + around[::-1])))
    return docs, items


@pytest.mark.parametrize("block_chars", [16 << 20, 3000])
def test_matches_equal_brute_force(spark, monkeypatch, block_chars):
    monkeypatch.setattr(d, "BLOCK_CHARS", block_chars)
    docs, items = made_up_tables()
    table = spark.createDataFrame([(i, t, "clash", 1) for i, t in docs], SCHEMA)
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    want = plain_matches(docs, items)
    got = {(r.doc_id, r.item_id, round(r.containment, 9)) for r in d.benchmark_matches(table, benchmark).collect()}
    assert got == want and len({x[0] for x in want}) > 40
    clean = d.without_benchmark(table, benchmark)
    assert clean.columns == table.columns
    assert {r.doc_id for r in clean.collect()} == {i for i, _ in docs} - {x[0] for x in want}


def test_empty_tables(spark):
    docs, items = made_up_tables()
    table, benchmark = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id int, text string")
    assert d.benchmark_matches(table.limit(0), benchmark).count() == 0
    assert d.benchmark_matches(table, benchmark.limit(0)).count() == 0
    assert d.without_benchmark(table, benchmark.limit(0)).count() == len(docs)
