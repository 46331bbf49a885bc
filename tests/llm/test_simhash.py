import itertools
import random

import pytest
import xxhash
from pyspark.sql import functions as F

from tidemark.llm import simhash


def plain_fingerprint(text, width=3):
    """The fingerprint spelled out bit by bit."""
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(blank, " ")
    words = [w for w in lowered.split(" ") if w]
    if not words:
        return 0
    count = max(1, len(words) - width + 1)
    hashes = [xxhash.xxh64(" ".join(words[i : i + width]), seed=42).intdigest() for i in range(count)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > count)


def plain_components(values, max_bits):
    """Smallest reachable position for every value, by comparing all pairs."""
    root = list(range(len(values)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in itertools.combinations(range(len(values)), 2):
        if bin(values[i] ^ values[j]).count("1") <= max_bits:
            a, b = sorted((find(i), find(j)))
            root[b] = a
    return [find(i) for i in range(len(values))]


def test_fingerprint_matches_its_definition():
    texts = [None, "", " \n", "One", "one TWO", "Ärger ÄRGER x", "a b\tc\x0bd e f", "the the the the " * 40]
    for text in texts:
        assert simhash.simhash(text, 3) == plain_fingerprint(text)


def test_groups_match_all_pairs(spark):
    draw = random.Random(5)
    words = [draw.choice("alpha beta gamma delta eps zeta eta theta".split()) + str(draw.randrange(60)) for _ in range(400)]
    texts = [None, "", "  "]
    for _ in range(40):
        at = draw.randrange(200)
        base = words[at : at + 180]
        texts += [" ".join(base), " ".join(base + [f"end{draw.randrange(5)}"]), " ".join(base[1:])]
    rows = [(i, t, "clash", i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, component_id int")
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [got[i].component_id for i in range(len(texts))] == plain_components(prints, 2)
    assert len({r.component_id for r in got.values()}) < len(texts)


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3, 5])
@pytest.mark.parametrize("crowded", [2, 1000])
def test_links_match_all_pairs(spark, monkeypatch, max_bits, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    draw = random.Random(max_bits)
    values = {0, 2**64 - 1, 2**63}
    for _ in range(12):
        base = draw.getrandbits(64)
        for _ in range(12):
            flips = sum(1 << b for b in draw.sample(range(64), draw.randrange(4)))
            values.add(base ^ flips)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fp long"), max_bits)
    want = {
        (a, b)
        for a, b in itertools.permutations(signed, 2)
        if a < b and bin((a ^ b) & (2**64 - 1)).count("1") <= max_bits
    }
    assert sorted((r.a, r.b) for r in links.collect()) == sorted(want)


def test_null_ids_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(7, "a b c d"), (7, "a b c d"), (None, "a b c d"), (None, "x y z")], "doc_id long, text string")
    rows = simhash.near_duplicates(docs).orderBy(F.col("doc_id").desc_nulls_last(), F.col("component_id").desc_nulls_last())
    assert [(r.doc_id, r.component_id) for r in rows.collect()] == [(7, 7), (7, 7), (None, 7), (None, None)]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_unique_texts_stay_whatever_their_ids(spark):
    text = " ".join(f"w{i}" for i in range(80))
    rows = [(3, text, "a"), (7, "unique words here", "b"), (7, text, "c"), (None, text, "d"), (None, "no id", "e"), (8, "twice", "f"), (8, "twice", "g")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, content string")
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((str(r.doc_id), r.text[:6]) for r in kept.collect()) == [("3", text[:6]), ("7", "unique"), ("8", "twice"), ("None", "no id")]
