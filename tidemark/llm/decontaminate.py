"""Documents that contain items of a benchmark.

Test items are short and documents can be long, so what counts is containment:
the share of an item's word shingles that a document holds. Every item gets a
MinHash sketch of the ``k`` shingles with the smallest hashes. Items are
partitioned by size, and the partition sets ``k`` to one more than the number
of shingles that may be missing from a match. A document that contains enough
of an item therefore always holds a shingle of its sketch, however long the
document is, and finding the candidates takes one lookup per shingle. Each
candidate is then verified against all shingles of the item.
"""

from __future__ import annotations

import math
import string
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, StructField, StructType

from tidemark.llm.common import stored, table

# Benchmark text that one pass over the documents searches for, in characters.
BLOCK_CHARS = 16 << 20
_PUNCTUATION_TO_SPACE = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))


def comparable_words(text: str | None) -> list[bytes]:
    """Lower-cased words without ASCII punctuation."""
    return (text or "").lower().encode("utf-8", "replace").translate(_PUNCTUATION_TO_SPACE).split()


def shingles(words: list[bytes], width: int) -> Iterator[bytes]:
    """Every run of ``width`` words."""
    return map(b" ".join, zip(*(words[i:] for i in range(width))))


class BenchmarkIndex:
    """Sketches of benchmark items, and the exact check behind them."""

    def __init__(self, items: list[tuple[object, str | None]], width: int, containment: float):
        self.width, self.containment = width, containment
        self.items: list[tuple[object, frozenset[bytes]]] = []
        self.sketched: dict[bytes, list[int]] = defaultdict(list)
        self.short: dict[bytes, list[object]] = defaultdict(list)
        for item_id, text in items:
            words = comparable_words(text)
            if len(words) >= width:
                held = frozenset(shingles(words, width))
                for shingle in sorted(held, key=xxhash.xxh64_intdigest)[: self.sketch_size(len(held))]:
                    self.sketched[shingle].append(len(self.items))
                self.items.append((item_id, held))
            elif words:
                self.short[b" ".join(words)].append(item_id)

    def sketch_size(self, size: int) -> int:
        """Smallest hashes kept for items of this size: enough that no match misses all of them.

        Sizes between two powers of two form a partition and share the value
        that its largest item needs.
        """
        largest = (1 << size.bit_length()) - 1
        return largest - math.ceil(self.containment * largest - 1e-9) + 1

    def search(self, text: str | None) -> list[tuple[object, float]]:
        """The items that a text contains, with the share of their shingles found."""
        words = comparable_words(text)
        if len(words) < self.width:
            return [(item_id, 1.0) for item_id in self.short.get(b" ".join(words), ())]
        hits = self.sketched.keys() & shingles(words, self.width)
        if not hits:
            return []
        present = set(shingles(words, self.width))
        candidates = sorted({position for shingle in hits for position in self.sketched[shingle]})
        found = []
        for item_id, held in (self.items[position] for position in candidates):
            share = len(held & present) / len(held)
            if share >= self.containment:
                found.append((item_id, share))
        return found


def _matches(index: BenchmarkIndex, item_type: DataType, text: Column) -> Column:
    """Array of ``item_id, containment`` for each text."""
    kind = ArrayType(StructType([StructField("item_id", item_type), StructField("containment", DoubleType())]))

    @F.pandas_udf(kind)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(
                [[{"item_id": i, "containment": c} for i, c in index.search(t)] for t in texts], dtype=object
            )

    return search(text)


def _indexes(
    benchmark: DataFrame, item_id_col: str, item_text_col: str, width: int, containment: float
) -> Iterator[BenchmarkIndex]:
    """The benchmark in blocks of about ``BLOCK_CHARS`` characters, each small enough to broadcast."""
    items = benchmark.select(F.col(item_id_col).alias("id"), F.col(item_text_col).alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // BLOCK_CHARS + 1
    for block in range(blocks):
        mine = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block)
        yield BenchmarkIndex([tuple(r) for r in mine.collect()], width, containment)


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    width: int = 5,
    containment: float = 0.8,
) -> DataFrame:
    """Every pair of a document and a benchmark item it contains.

    Returns ``doc_id, item_id, containment``: the share of the item's distinct
    shingles of ``width`` words that occur anywhere in the document, at least
    ``containment``. Case and ASCII punctuation don't count.

    An item of fewer words than a shingle matches only texts that consist of
    just its words. Null and empty texts and items match nothing. Repeated rows
    of either table give repeated pairs. Other columns are not read.
    """
    item_type = benchmark.schema[item_id_col].dataType
    found = None
    for index in _indexes(benchmark, item_id_col, item_text_col, width, containment):
        pairs = docs.select(
            F.col(id_col).alias("doc_id"), F.explode(_matches(index, item_type, F.col(text_col))).alias("match")
        ).select("doc_id", "match.item_id", "match.containment")
        found = pairs if found is None else stored(found, "matches").union(pairs)
    return found


def without_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    width: int = 5,
    containment: float = 0.8,
) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item, as ``benchmark_matches`` finds them."""
    item_type = benchmark.schema[item_id_col].dataType
    for block, index in enumerate(_indexes(benchmark, item_id_col, item_text_col, width, containment)):
        clean = F.size(_matches(index, item_type, F.col(text_col))) == 0
        docs = (stored(docs, "clean") if block else docs).where(clean)
    return docs


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` that hold at least 80% of the five-word shingles of a ``benchmark`` item."""
    return benchmark_matches(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
