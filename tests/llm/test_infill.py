import hashlib
import re

import pytest
from pyspark.sql import functions as F

from tidemark.llm import infill

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plainly(doc_id, text, percent=50, spm=80):
    """The same rearrangement over a list of units."""
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    n = len(units)
    if not text or h3 % 100 >= percent or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return (doc_id, n, "plain", None, None, text)
    low, high = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if h4 % 100 < spm:
        return (doc_id, n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}")
    return (doc_id, n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}")


TEXTS = [
    "one two  three\n",
    " \t\n",
    "",
    None,
    "Über alles   𝒳𝒴 é",
    "a <S> mark",
    "almost <S <P ends in <",
    "w" * 20000,
    " x" * 9000 + "  ",
    "\x1f\x00 \x0b\x0c\r",
]


def test_equals_the_rearrangement_of_a_list_of_units(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], "clash") for i in range(200)] + [(None, "a b c", ""), (3, TEXTS[0], ""), (3, TEXTS[0], "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    for percent in (50, 100):
        made = infill.infilled(docs, percent=percent)
        got = made.withColumn("back", infill.restored(F.col("output"), F.col("form"))).collect()
        order = lambda r: (str(r[0]), r[5])
        assert sorted((tuple(r)[:6] for r in got), key=order) == sorted((plainly(r[0], r[1], percent) for r in rows), key=order)
        assert sorted(r.back for r in got) == sorted(r[1] or "" for r in rows)
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert infill.infilled(docs.limit(0)).count() == 0


@pytest.mark.parametrize("block", [1, 3, 8, 4096])
def test_cuts_match_a_list_of_units_for_any_block(block):
    for text in filter(None, TEXTS[:7]):
        index = infill.CutIndex(text.encode(), block)
        units = UNIT.findall(text)
        assert index.units == len(units)
        for k in range(len(units) + 1):
            before = "".join(units[:k])
            assert index.cut(k) == (len(before.encode()), len(before))


def test_documents_come_back_whole(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    want = docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("want"))
    got = infill.infilled_documents(spark, sf001)
    assert got.join(want, "doc_id").where("restored_sha256 = want").count() == docs.count()
