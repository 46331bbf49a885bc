"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has 64 bits, each set if it is set in more than half
of the hashes of the document's word shingles. Documents with similar texts
have fingerprints that differ in few bits. To find all pairs within ``d`` bits
without comparing all pairs, the fingerprint is cut into ``ceil((d + 1) / 2)``
segments: by the pigeonhole principle, one of them then differs by at most one
bit. Every segment is indexed once for each of its bits with that bit struck
out, so such a pair meets in an equality join, where the whole fingerprints are
compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tidemark.llm.common import ascii_words, connected_components, stored, table

BITS = 64
HASH_SEED = 42
# A signature shared by more fingerprints than this is split further.
CROWDED = 1000


def simhash(text: str | None, shingle_words: int) -> int:
    """The fingerprint of one text as an unsigned number; 0 without words."""
    words = ascii_words(text)
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles], dtype=">u8")
    set_in = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)]
        set_in += np.unpackbits(part.view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_in > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, *others: str) -> DataFrame:
    """``doc_id, fp`` of every row, and other columns; ``fp`` holds the 64 bits as a signed long."""

    @F.pandas_udf(LongType())
    def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            values = np.fromiter((simhash(t, shingle_words) for t in texts), np.uint64, len(texts))
            yield pd.Series(values.view(np.int64))

    return docs.select(F.col(id_col).alias("doc_id"), fingerprint(F.col(text_col)).alias("fp"), *others)


def _signed(bits: int) -> int:
    """The same 64 bits as Spark's signed long."""
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def _signatures(value: Column, parts: int) -> Column:
    """Every segment of a fingerprint cut into ``parts``, once per bit, with that bit struck out."""
    edges = [BITS * i // parts for i in range(parts + 1)]
    return F.array(
        *[
            F.struct(
                F.lit(segment).alias("segment"),
                F.lit(bit).alias("bit"),
                F.shiftrightunsigned(value, start)
                .bitwiseAND(F.lit(_signed(((1 << (end - start)) - 1) & ~(1 << bit))))
                .alias("rest"),
            )
            for segment, (start, end) in enumerate(zip(edges, edges[1:]))
            for bit in range(end - start)
        ]
    )


def fingerprint_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``a < b`` of fingerprints that differ in at most ``max_bits`` bits.

    ``distinct`` has one column ``fp`` without repeats. When more than
    ``CROWDED`` fingerprints share a signature, it is combined with the
    signatures of the other segments, each cut in half: linked fingerprints
    share one of those too, so a large group of similar ones is never paired
    off whole, and no link is lost.
    """
    parts = (max_bits + 2) // 2
    fp = F.col("fp")
    tasks = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Each fingerprint becomes many rows, so a few bytes are worth several tasks.
    indexed = distinct.repartition(tasks, "fp").select(fp, F.explode(_signatures(fp, parts)).alias("signature"))
    sharing = F.count("*").over(Window.partitionBy("signature"))
    shared = stored(indexed.withColumn("sharing", sharing).where("sharing > 1"), "signatures")
    few = shared.where(F.col("sharing") <= CROWDED).select(fp, F.xxhash64("signature").alias("bucket"))
    many = (
        shared.where(F.col("sharing") > CROWDED)
        .select(fp, "signature", F.explode(_signatures(fp, 2 * parts)).alias("half"))
        .where(F.floor(F.col("half.segment") / 2) != F.col("signature.segment"))
        .select(fp, F.xxhash64("signature", "half").alias("bucket"))
    )
    entries = few.union(many)
    pairs = entries.select(fp.alias("a"), "bucket").join(entries.select(fp.alias("b"), "bucket"), "bucket")
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return pairs.where((F.col("a") < F.col("b")) & close).select("a", "b").distinct()


def fingerprint_classes(distinct: DataFrame, max_bits: int) -> DataFrame:
    """``fp, component`` of fingerprints without repeats: those that links connect share a component."""
    reached = connected_components(fingerprint_links(distinct, max_bits)).withColumnRenamed("node", "fp")
    return distinct.join(reached, "fp", "left").select("fp", F.coalesce("component", "fp").alias("component"))


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_bits: int = 2,
) -> DataFrame:
    """The group of near-duplicates that each document belongs to.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 lowercase
    hex digits) and ``component_id``, the smallest id among the documents that
    can be reached over links of at most ``max_bits`` differing bits, the
    document itself included.

    Texts without words (null, empty, blank) have fingerprint zero and form a
    group like any other. Repeated rows keep their number. Rows with a null id
    join their group but never name it; a group with null ids only has a null
    ``component_id``. Other columns of ``docs`` are not read.
    """
    printed = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    groups = printed.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    classes = groups.join(fingerprint_classes(groups.select("fp"), max_bits), "fp")
    named = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = classes.join(named, "component").select("fp", "component_id")
    return printed.join(classes, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``: shingles of three words, at most two differing bits."""
    return near_duplicates(table(spark, folder, "documents"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest ``doc_id``.

    Rows are told apart by their id and a hash of their text, so different texts
    with one id are decided each on its own, and of rows that are equal in both
    one stays. Null ids come after all others. Only ids and hashes take part in
    the join with the texts.
    """
    content = F.xxhash64("text")
    rows = docs.select("doc_id", "text", content.alias("content"))
    printed = stored(fingerprints(rows, "doc_id", "text", 3, "content"), "fingerprints")
    classes = fingerprint_classes(printed.select("fp").distinct(), 2)
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "content")
    grouped = printed.join(classes, "fp").groupBy("component", "doc_id", "content").agg(F.count("*").alias("n"))
    first = grouped.groupBy("component").agg(F.min(rank).alias("first"))
    marked = stored(grouped.join(first, "component").select("doc_id", "content", "n", (rank == F.col("first")).alias("stays")), "marked")
    gone = marked.where("not stays").select(F.col("doc_id").alias("gone_id"), F.col("content").alias("gone_content"))
    same = F.col("doc_id").eqNullSafe(F.col("gone_id")) & (content == F.col("gone_content"))
    kept = docs.join(stored(gone, "gone"), same, "left_anti")
    if marked.where("stays and n > 1").isEmpty():
        return kept
    number = "content"
    while number in kept.columns:
        number += "_"
    return kept.withColumn(number, content).dropDuplicates(["doc_id", number]).drop(number)
