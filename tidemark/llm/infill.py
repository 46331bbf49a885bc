"""Documents rearranged for training on fill-in-the-middle.

A document is cut into a prefix, a middle and a suffix between its words, and
the parts are written with the middle last, so that a model learns to fill a
gap from both sides. Where a cut after a number of words lies is found by a
Fenwick tree over fixed blocks of the text: it descends to the block that holds
the cut, and only that block is searched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
BLOCK = 4096  # bytes that one leaf of the tree counts


class CutIndex:
    """Units and code points of a UTF-8 text, counted by blocks in a Fenwick tree.

    A unit is a word with the white space before it; white space at the end of
    the text is one more. White space is the space and the control characters
    from tab to carriage return.
    """

    def __init__(self, data: bytes, block: int = BLOCK):
        self.block = block
        raw = np.frombuffer(data, np.uint8)
        blank = (raw == 0x20) | ((raw >= 0x09) & (raw <= 0x0D))
        self.ends = ~blank
        self.ends[:-1] &= blank[1:]
        self.ends[-1:] = True
        self.points = (raw & 0xC0) != 0x80  # every byte that begins a code point
        starts = np.arange(0, len(raw), block)
        leaves = np.stack([np.add.reduceat(x, starts, dtype=np.int64) for x in (self.ends, self.points)], axis=1)
        sums = np.concatenate([np.zeros((1, 2), np.int64), leaves.cumsum(axis=0)])
        node = np.arange(len(sums))
        self.tree = sums - sums[node & (node - 1)]  # a node covers as many blocks as its lowest bit says
        self.units = int(sums[-1, 0])

    def cut(self, units: int) -> tuple[int, int]:
        """Bytes and code points before the cut that follows a number of units."""
        if not units:
            return 0, 0
        at = points = 0
        step = 1 << (len(self.tree) - 1).bit_length()
        while step:
            if at + step < len(self.tree) and self.tree[at + step, 0] < units:
                at += step
                units -= int(self.tree[at, 0])
                points += int(self.tree[at, 1])
            step >>= 1
        start = at * self.block
        length = int(np.flatnonzero(self.ends[start : start + self.block])[units - 1]) + 1
        return start + length, points + int(np.count_nonzero(self.points[start : start + length]))


def _draws(seed: int, key: Column) -> list[Column]:
    """Four whole numbers below 2**32 that depend on the seed and the key only."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def infilled(
    docs: DataFrame,
    percent: int = 50,
    suffix_first_percent: int = 80,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """About ``percent`` of the texts with their middle moved to the end, the others as they are.

    Returns one row per input row: ``doc_id``, ``n`` (units), ``form``,
    ``prefix_chars``, ``middle_chars`` and ``output``. The form is ``psm``
    (prefix, suffix, middle), ``spm`` (suffix, prefix, middle; that many percent
    of the rearranged texts) or ``plain``. Each part follows its mark ``<P>``,
    ``<S>`` or ``<M>``. A text that is empty or null, or holds one of the marks,
    stays plain; its part lengths are null. ``restored`` undoes the change.

    The draws depend on the seed and the id, so rows with equal ids, null ids
    included, are drawn alike. Other columns are not read.
    """
    marks = [mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE)]
    p, s, m = marks

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            texts = batch.column("text").cast(pa.binary())
            draws = [batch.column(f"draw{i}").to_pylist() for i in range(4)]
            for text, first, second, change, order in zip(texts, *draws):
                data = text.as_py()
                index = CutIndex(data)
                units = index.units
                if not data or change % 100 >= percent or any(mark in data for mark in marks):
                    rows.append((units, "plain", None, None, data))
                    continue
                low, high = sorted((first % (units + 1), second % (units + 1)))
                (a, a_chars), (b, b_chars) = index.cut(low), index.cut(high)
                prefix, middle, suffix = data[:a], data[a:b], data[b:]
                if order % 100 < suffix_first_percent:
                    form, output = "spm", b"".join([s, suffix, p, prefix, m, middle])
                else:
                    form, output = "psm", b"".join([p, prefix, s, suffix, m, middle])
                rows.append((units, form, a_chars, b_chars - a_chars, output))
            columns = list(zip(*rows)) or [()] * 5
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
            arrays = [pa.array(column, kind) for column, kind in zip(columns, kinds)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *arrays[:4], arrays[4].cast(pa.string())],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
            )

    key = F.col(id_col)
    read = docs.select(
        key.cast("long").alias("doc_id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        *[draw.alias(f"draw{i}") for i, draw in enumerate(_draws(seed, key))],
    )
    return read.mapInArrow(
        rearrange, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"
    )


def restored(output: Column, form: Column) -> Column:
    """The text that was rearranged into ``output``."""
    parts = F.split(output, "<[PSM]>")
    at = lambda *order: F.concat(*[parts[i] for i in order])
    return F.when(form == "plain", output).when(form == "psm", at(1, 3, 2)).otherwise(at(2, 3, 1))


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` prepared for filling gaps, with digests of the output and of the text restored from it."""
    made = infilled(table(spark, folder, "documents"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return made.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        digest(F.col("output")).alias("output_sha256"),
        digest(restored(F.col("output"), F.col("form"))).alias("restored_sha256"),
    )
