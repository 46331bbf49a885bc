import random

import corpus_pipeline
from tidemark.llm.common import stored


def made_up_documents():
    """Documents of three sources: distinct ones, exact and near copies, leaks of a test item, and odd rows."""
    draw = random.Random(2)
    text = lambda n: " ".join("".join(draw.choices("aeiou", k=2)) + draw.choice("bcdfg") + str(draw.randrange(99)) for _ in range(n))
    leaked = text(30)
    rows = [(i, text(60), "xx", "s0" if i % 2 else "s1") for i in range(60)]
    rows += [(100 + i, rows[i][1], "xx", "s2") for i in range(10)]
    rows += [(200 + i, text(40) + " " + leaked, "xx", None) for i in range(5)]
    rows += [(300, None, "xx", "s0"), (301, "", None, "s0"), (302, "123 456", "xx", "s0"), (5, rows[5][1], "xx", "s0")]
    return [(*r, len(r[1] or "")) for r in rows], leaked


def test_every_stage_decides_on_its_own_input(spark, scratch):
    rows, leaked = made_up_documents()
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = stored(stage(spark, docs, scratch), "stage")
        seen[name] = sorted(r.doc_id for r in docs.collect())
        assert name == "token files" or docs.columns == columns
    plain = sorted(r[0] for r in rows)
    assert seen["language identification"] == [i for i in plain if i not in (300, 301, 302)]
    assert seen["near-duplicate removal"] == [*range(60), *range(200, 205)]
    assert seen["benchmark decontamination"] == [*range(60)]
    assert set(seen["source mixing"]) < set(range(60)) and len(seen["source mixing"]) > 30
    assert seen["token files"] == seen["source mixing"]


def test_empty_documents(spark, scratch):
    rows, leaked = made_up_documents()
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").limit(0).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
