import math

import pytest
from pyspark.sql import functions as F

from tidemark.llm import mixing


def test_distribution_matches_the_poisson_formula(spark):
    rates = [0.001, 0.5, 1.0, 7.3, 900.0]
    rows = spark.createDataFrame([(r,) for r in rates], "rate double").select("rate", mixing.poisson_distribution(F.col("rate")).alias("p"))
    for rate, got in rows.collect():
        terms = [math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) for k in range(len(got))]
        want = [sum(terms[: k + 1]) for k in range(len(got))]
        assert got == pytest.approx(want, abs=1e-9)
        assert got[-1] == pytest.approx(1, abs=1e-9)


def test_shares_meet_the_weights(spark):
    docs = spark.range(30000).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") % 10 < 7, "hot").when(F.col("id") % 10 < 9, "mid").otherwise(F.lit(None)).alias("source"),
        F.lit("x").alias("copy"),
    )
    mixed = mixing.mix_sources(docs, {"hot": 1, "mid": 2, None: 1}, total=40000, seed=4)
    assert mixed.columns == ["doc_id", "source", "copy"]
    counts = {r[0]: r[1] for r in mixed.groupBy("source").count().collect()}
    for source, want in (("hot", 10000), ("mid", 20000), (None, 10000)):
        assert counts[source] == pytest.approx(want, abs=5 * math.sqrt(want))
    again = mixing.mix_sources(docs.repartition(3), {"hot": 1, "mid": 2, None: 1}, total=40000, seed=4)
    assert mixed.exceptAll(again).count() == 0
    # Copies are numbered from 1, and their frequencies follow the distribution.
    per_doc = mixed.where("source = 'mid'").groupBy("doc_id").agg(F.count("*").alias("n"), F.max("copy").alias("top"))
    assert per_doc.where("n != top").count() == 0
    rate = 20000 / 6000
    once = per_doc.where("n = 1").count()
    assert once == pytest.approx(6000 * rate * math.exp(-rate), abs=80)


def test_rows_are_shuffled(spark):
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.lit("a").alias("source"))
    ids = [r.doc_id for r in mixing.mix_sources(docs, total=5000).collect()]
    rising = sum(a < b for a, b in zip(ids, ids[1:])) / len(ids)
    assert 0.45 < rising < 0.55


def test_odd_rows(spark):
    rows = [(1, "a", None), (1, "a", None), (None, "a", ""), (2, "b", "long " * 50000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    mixed = mixing.mix_sources(docs, total=400)
    counts = {r[0]: r[1] for r in mixed.groupBy("doc_id").count().collect()}
    assert counts[1] % 2 == 0 and None in counts and 2 in counts
    assert mixing.mix_sources(docs.limit(0)).count() == 0
    assert mixing.mix_sources(docs, {"other": 1}).count() == 0
    with pytest.raises(ValueError):
        mixing.mix_sources(docs, {"a": -1})


def test_copies_are_the_inverted_distribution(spark):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 1500, "a").otherwise("b").alias("source"))
    rates = {"a": 1000 / 1500, "b": 60000 / 500}
    mixed = mixing.mix_sources(docs, {"a": 1, "b": 60}, total=61000, seed=9)
    got = {r.doc_id: (r.n, r.top) for r in mixed.groupBy("doc_id").agg(F.count("*").alias("n"), F.max("copy").alias("top")).collect()}
    draws = {name: math.ceil(rate / mixing.LARGEST_MEAN) for name, rate in rates.items()}
    uniforms = F.array(*[mixing.uniform(9, F.col("doc_id"), F.lit(i)) for i in range(1, max(draws.values()) + 1)])
    for doc_id, source, drawn in docs.select("doc_id", "source", uniforms).collect():
        mean, want = rates[source] / draws[source], 0
        for u in drawn[: draws[source]]:
            term = up_to = math.exp(-mean)
            k = 0
            while up_to <= u:
                k += 1
                term *= mean / k
                up_to += term
            want += k
        assert got.get(doc_id, (0, 0)) == (want, want)


def test_one_document_can_fill_half_of_the_mixture(spark):
    docs = spark.range(100001).select(F.col("id").alias("doc_id"), F.when(F.col("id") == 0, "tiny").otherwise("large").alias("source"))
    counts = {r[0]: r[1] for r in mixing.mix_sources(docs).groupBy("source").count().collect()}
    assert counts["tiny"] == pytest.approx(50000, abs=1500) and counts["large"] == pytest.approx(50000, abs=1500)
