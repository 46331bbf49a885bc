"""Texts that are known licences, found by a digest of their canonical form.

Two copies of a licence rarely match byte by byte: they differ in case, line
breaks, punctuation, the copyright line and the spelling of some words. The
canonical form drops all of that, so that whole texts can be compared with
known licences by an ordinary hash join of digests.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidemark.llm.common import stored, table
from tidemark.llm.license_texts import KNOWN_LICENSES

# Words and phrases that mean the same in a licence, with the form that is compared.
SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "authorisation": "authorization",
    "authorised": "authorized",
    "favour": "favor",
    "fulfil": "fulfill",
    "judgement": "judgment",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "organisation": "organization",
    "organisations": "organizations",
    "recognised": "recognized",
    "sublicence": "sublicense",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}
# A line that names a holder, not one that speaks of copyright.
_COPYRIGHT_LINE = re.compile(
    r"^\W*(?:copyright(?!\s+(?:notices?|holders?|owners?|laws?|licen[cs]es?|and|or|interest|statement)\b)|\(c\)|©).*$"
    r"|^\W*all rights reserved\W*$",
    re.MULTILINE,
)
_LIST_NUMBER = re.compile(r"^[^\S\n]*\(?\d{1,2}[.)](?=\s)", re.MULTILINE)
_WORD = re.compile(r"\w+")


def canonical(text: str | None) -> str:
    """Lower-cased words in standard spelling, without punctuation, copyright lines and list numbers at line starts."""
    lowered = (text or "").lower().replace("sub-licen", "sublicen")
    if "copyright" in lowered or "(c)" in lowered or "©" in lowered or "all rights reserved" in lowered:
        lowered = _COPYRIGHT_LINE.sub("", lowered)
    words = _WORD.findall(_LIST_NUMBER.sub("", lowered))
    return " ".join([SPELLINGS.get(word, word) for word in words])


def digest(text: str | None) -> str | None:
    """SHA-256 of the canonical form; ``None`` if no word is left."""
    words = canonical(text)
    return hashlib.sha256(words.encode("utf-8", "replace")).hexdigest() if words else None


def scan(texts: DataFrame, id_col: str, text_col: str, known: Mapping[str, str] = KNOWN_LICENSES) -> DataFrame:
    """The licence that each whole text is, if any.

    Returns one row per input row: ``id``, ``digest`` (of the canonical form)
    and ``license_id``, null for texts that are no known licence. ``known`` maps
    texts to licence ids and goes to every task whole. Texts that are null or hold no words have a null
    digest and match nothing. Other columns are not read.
    """

    @F.pandas_udf(StringType())
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(digest)

    # So that the plan computes a digest once, not once more for each filter on it.
    digests = digests.asNondeterministic()
    # A copy on a single line keeps its list numbers.
    pairs = {digest(copy): license_id for text, license_id in known.items() for copy in (text, " ".join(text.split()))}
    pairs.pop(None, None)
    table_of_known = texts.sparkSession.createDataFrame(sorted(pairs.items()), "digest string, license_id string")
    found = texts.select(F.col(id_col).alias("id"), digests(F.col(text_col)).alias("digest"))
    return found.join(F.broadcast(table_of_known), "digest", "left").select("id", "digest", "license_id")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences of all ``documents``: whether a text is one, and the notices among its lines.

    Returns ``doc_id``, ``digest``, ``license_id`` (of the whole text) and
    ``notices``, the sorted ids of licence notices that make up a line of it.
    """
    docs = table(spark, folder, "documents")
    whole = scan(docs, "doc_id", "text")
    lines = docs.select("doc_id", F.explode(F.split("text", "\n")).alias("line"))
    notices = scan(lines, "doc_id", "line").where("license_id is not null").groupBy("id").agg(F.sort_array(F.collect_set("license_id")).alias("notices"))
    # Stored, so that Spark knows its size when it plans the join.
    return whole.join(stored(notices, "notices"), "id", "left").select(
        F.col("id").alias("doc_id"), "digest", "license_id", F.coalesce("notices", F.array().cast("array<string>")).alias("notices")
    )
