from importlib import resources

from tidemark.llm import licenses
from tidemark.llm.license_texts import BSD_CONDITIONS, BSD_DISCLAIMER, KNOWN_LICENSES, MIT

SCHEMA = "id long, text string, license_id string"


def test_copies_of_a_licence_share_a_digest(spark):
    british = MIT.replace("sublicense", "sub-licence")
    texts = [
        ("MIT", MIT),
        ("MIT", "mit licence\n\nCopyright (c) 2020 Jane Doe\nAll rights reserved.\n" + MIT.upper()),
        ("MIT", "© 1999 somebody\n" + british.replace("\n", " ").replace('"', "'")),
        ("MIT", "(C) a holder\n" + MIT.replace(" ", "\n")),
        ("BSD-2-Clause", "Copyright: me\n" + BSD_CONDITIONS + BSD_DISCLAIMER),
        (None, MIT + " One more condition."),
        (None, MIT[:400]),
        (None, None),
        (None, ""),
        (None, "Copyright 2020 Jane Doe"),
        (None, "word " * 50000),
        ("Apache-2.0", "licenced under the APACHE licence version 2.0"),
    ]
    rows = [(i, text, "clash") for i, (_, text) in enumerate(texts)] * 2
    got = licenses.scan(spark.createDataFrame(rows, SCHEMA), "id", "text").orderBy("id").collect()
    assert [r.license_id for r in got] == [want for want, _ in texts for _ in range(2)]
    assert [r.digest is None for r in got[14:20]] == [True] * 6
    # Lines that speak of copyright, rather than name a holder, count.
    assert "copyright notice" in licenses.canonical("The work.\nCopyright notices stay.\nCopyright notice")


def test_long_licences_and_other_bullets():
    known = {licenses.digest(text): license_id for text, license_id in KNOWN_LICENSES.items()}
    for file in (resources.files("tidemark.llm") / "whole_licenses").iterdir():
        assert known[licenses.digest(file.read_text(encoding="utf-8").upper())] == file.name.removesuffix(".txt")
    assert {"Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "MPL-2.0", "CC0-1.0"} <= set(known.values())
    starred = (BSD_CONDITIONS + BSD_DISCLAIMER).replace("1. ", "* ").replace("2. ", "* ")
    assert known[licenses.digest(starred)] == "BSD-2-Clause"


def test_documents_and_the_notices_in_them(spark, scratch):
    rows = [(1, "Text.\nReleased under the MIT License.\nMore.\nreleased under the mit licence"), (2, MIT), (3, None), (4, "none")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = licenses.document_licenses(spark, scratch).orderBy("doc_id").collect()
    assert [(r.doc_id, r.license_id, r.notices) for r in got] == [(1, None, ["MIT"]), (2, "MIT", []), (3, None, []), (4, None, [])]


def test_empty_table(spark):
    assert licenses.scan(spark.createDataFrame([], SCHEMA), "id", "text").count() == 0
