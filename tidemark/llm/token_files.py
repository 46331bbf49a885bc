"""Token ids in compressed binary files with access to single documents.

A corpus folder holds one Zstandard dictionary, trained on serialized id
arrays, and shard files. In a shard each document is a frame of its own,
compressed with the shared dictionary, so short documents compress well and can
be read without their neighbours. A shard is laid out as

    frames | index | footer

The index has three little-endian columns: where each frame starts (uint64, and
once more where the last one ends), the documents' ids (int64) and whether they
have one (uint8). The footer holds the number of documents, the bytes per token
id, the SHA-256 of the dictionary and a magic number.
"""

from __future__ import annotations

import hashlib
import os
import re
import struct
import unicodedata
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.common import stored, table
from tidemark.session import scratch_path

FOOTER = struct.Struct("<QB32s8s")
MAGIC = b"TIDETOK1"
LEVEL = 3
# The dictionary and the documents it is trained on.
DICTIONARY_BYTES = 64 << 10
TRAINING_DOCS = 2000
TRAINING_CHARS = 4000
# Distinct pieces and words an encoder remembers each before it forgets most of them.
REMEMBERED = 1 << 19
# Characters below this one are cut into pieces here. Their kinds are the same in all versions of Unicode.
PLAIN_BELOW = 0x250
READ_BYTES = 8 << 20


def _piece_pattern() -> re.Pattern:
    """How byte-level tokenizers cut a text before they merge bytes: endings after an apostrophe, and runs of
    letters, numbers, other characters or white space. One space before a run belongs to it."""
    kinds: dict[str, str] = {"L": "", "N": ""}
    for c in map(chr, range(PLAIN_BELOW)):
        kind = unicodedata.category(c)[0]
        kinds[kind] = kinds.get(kind, "") + c
    letters, numbers = re.escape(kinds["L"]), re.escape(kinds["N"])
    space = "\\t-\\r \\x85\\xa0"
    runs = "|".join(f" ?[{run}]+" for run in (letters, numbers, f"^{space}{letters}{numbers}"))
    return re.compile(f"'(?:s|t|re|ve|m|ll|d)|{runs}|[{space}]+(?![^{space}])|[{space}]+")


class _Remembered(dict):
    """Results of a function by its argument, each computed when it is first asked for."""

    def __init__(self, find: Callable[[str], bytes]):
        super().__init__()
        self.find = find

    def __missing__(self, text: str) -> bytes:
        found = self[text] = self.find(text)
        return found

    def forget(self, most: int) -> None:
        """Keep a quarter once there are more than ``most``: common ones come up early, so the first are worth keeping."""
        if len(self) > most:
            for text in list(islice(self, most // 4, None)):
                del self[text]


class _OddSpace(Exception):
    """A space that doesn't stand between two words."""


class Encoder:
    """Whole texts to token ids, with the ids of words remembered.

    Byte-level tokenizers merge bytes within pieces of a text only, so a text's
    ids are those of its pieces in a row, and each piece goes to the tokenizer's
    model once. A single space begins a piece, so the ids of what stands between
    two of them are remembered too. Texts that hold a special token or characters
    beyond Latin script go through the tokenizer whole, as do all texts of other
    kinds of tokenizers.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.width = id_bytes(self.tokenizer)
        self.dtype = np.dtype(f"<u{self.width}")
        before = self.tokenizer.pre_tokenizer
        byte_level = type(before).__name__ == "ByteLevel" and before.use_regex and not before.add_prefix_space
        self.by_piece = byte_level and self.tokenizer.normalizer is None
        special = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.unusual = re.compile("|".join([f"[^\\x00-{chr(PLAIN_BELOW - 1)}]", *special])).search
        self.cut = _piece_pattern().findall
        if self.by_piece:  # how the tokenizer spells every byte of the plain characters
            plain = map(chr, range(PLAIN_BELOW))
            self.spelling = {byte: letter for c in plain for byte, letter in zip(c.encode(), before.pre_tokenize_str(c)[0][0])}
        self.model = self.tokenizer.model
        most = max(self.tokenizer.get_vocab(with_added_tokens=True).values())
        self.numbers = [number.to_bytes(self.width, "little") for number in range(most + 1)]
        self.pieces = _Remembered(self._piece)
        self.words = _Remembered(self._word)

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.dtype).tobytes()

    def _piece(self, piece: str) -> bytes:
        if piece.isascii() and piece.isprintable():
            spelled = piece.replace(" ", self.spelling[32])  # all others are spelled as they are
        else:
            spelled = piece.encode().decode("latin-1").translate(self.spelling)
        return b"".join([self.numbers[token.id] for token in self.model.tokenize(spelled)])

    def _word(self, word: str) -> bytes:
        if word.isalpha():
            return self._piece(" " + word)
        if not word or word[0].isspace() or word[-1].isspace():
            raise _OddSpace
        return self._pieces(" " + word)

    def _pieces(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, self.cut(text)))

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as little-endian numbers of ``width`` bytes."""
        if not text:
            return b""
        if not self.by_piece or self.unusual(text):
            return self._whole(text)
        self.pieces.forget(REMEMBERED)
        self.words.forget(REMEMBERED)
        first, *rest = text.split(" ")
        if not first[-1:].isspace():
            try:
                return self._pieces(first) + b"".join(map(self.words.__getitem__, rest))
            except _OddSpace:
                pass
        return self._pieces(text)

    def ids(self, text: str | None) -> list[int]:
        """The ids of a text as a list."""
        return np.frombuffer(self.encode(text), self.dtype).tolist()


def id_bytes(tokenizer: Tokenizer) -> int:
    """Bytes that hold any id of a tokenizer."""
    return 2 if max(tokenizer.get_vocab(with_added_tokens=True).values()) < 1 << 16 else 4


@lru_cache(maxsize=1)
def encoder(tokenizer_json: str) -> Encoder:
    """One encoder per Python worker, shared by its tasks."""
    return Encoder(tokenizer_json)


def open_uri(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri) if "://" in uri or uri.startswith("file:") else (fs.LocalFileSystem(), uri)


def write_shard(uri: str, docs: Iterable[tuple[int | None, bytes]], width: int, dictionary: bytes) -> tuple[int, int]:
    """Write ``(id, serialized token ids)`` pairs as one shard; returns its documents and tokens."""
    shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    if shared:
        shared.precompute_compress(level=LEVEL)
    compressor = zstandard.ZstdCompressor(LEVEL, dict_data=shared)
    starts, ids, known, tokens = [0], [], [], 0
    system, path = open_uri(uri)
    with system.open_output_stream(path) as out:
        for doc_id, data in docs:
            frame = compressor.compress(data)
            out.write(frame)
            starts.append(starts[-1] + len(frame))
            ids.append(doc_id or 0)
            known.append(doc_id is not None)
            tokens += len(data) // width
        out.write(np.array(starts, "<u8").tobytes() + np.array(ids, "<i8").tobytes() + np.array(known, "u1").tobytes())
        out.write(FOOTER.pack(len(ids), width, hashlib.sha256(dictionary).digest(), MAGIC))
    return len(ids), tokens


class Shard:
    """Read access to one shard file."""

    def __init__(self, uri: str, dictionary: bytes):
        system, path = open_uri(uri)
        self.file = system.open_input_file(path)
        size = self.file.size()
        docs, width, digest, magic = FOOTER.unpack(self.file.read_at(FOOTER.size, size - FOOTER.size))
        if magic != MAGIC:
            raise ValueError(f"{uri} is not a token shard")
        if digest != hashlib.sha256(dictionary).digest():
            raise ValueError(f"{uri} was written with another dictionary")
        index = self.file.read_at(17 * docs + 8, size - FOOTER.size - 17 * docs - 8)
        self.starts = np.frombuffer(index, "<u8", docs + 1)
        self.ids = np.frombuffer(index, "<i8", docs, 8 * (docs + 1))
        self.has_id = np.frombuffer(index, "u1", docs, 8 * (2 * docs + 1)).astype(bool)
        self.dtype = np.dtype(f"<u{width}")
        self.decompressor = zstandard.ZstdDecompressor(
            dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        )

    def __len__(self) -> int:
        return len(self.ids)

    def __getitem__(self, position: int) -> np.ndarray:
        """Token ids of the document at a position, reading only its frame."""
        start, end = map(int, self.starts[position : position + 2])
        return self._tokens(self.file.read_at(end - start, start))

    def find(self, doc_id: int) -> np.ndarray:
        """Token ids of the first document with this id."""
        places = np.flatnonzero(self.has_id & (self.ids == doc_id))
        if not len(places):
            raise KeyError(doc_id)
        return self[int(places[0])]

    def __iter__(self) -> Iterator[tuple[int | None, np.ndarray]]:
        """All documents in order, read in long runs."""
        position = 0
        while position < len(self):
            base = int(self.starts[position])
            end = max(position + 1, int(np.searchsorted(self.starts, base + READ_BYTES, "right")) - 1)
            data = memoryview(self.file.read_at(int(self.starts[end]) - base, base))
            for i in range(position, end):
                frame = data[int(self.starts[i]) - base : int(self.starts[i + 1]) - base]
                yield (int(self.ids[i]) if self.has_id[i] else None), self._tokens(frame)
            position = end

    def _tokens(self, frame) -> np.ndarray:
        return np.frombuffer(self.decompressor.decompress(frame), self.dtype)


def train_dictionary(docs: DataFrame, text_col: str, tokenizer_json: str) -> bytes:
    """A Zstandard dictionary for id arrays, trained on about ``TRAINING_DOCS``
    texts of at most ``TRAINING_CHARS`` characters; empty if there are too few.

    The texts are chosen by a hash and each is used once, so what reaches Spark's
    driver doesn't grow with the table.
    """
    short = docs.select(F.col(text_col).alias("text")).where(F.length("text").between(1, TRAINING_CHARS))
    one_in = max(1, short.count() // TRAINING_DOCS)
    chosen = short.where(F.pmod(F.xxhash64("text"), F.lit(one_in)) == 0)
    samples = [encoder(tokenizer_json).encode(text) for text in sorted(r.text for r in chosen.distinct().collect())]
    try:
        # Segments of 256 bytes that start with 8 common ones; left open, the library tries many such pairs.
        trained = zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8) if len(samples) >= 100 else None
        return trained.as_bytes() if trained else b""
    except zstandard.ZstdError:
        return b""


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_json: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep_order: bool = False,
) -> DataFrame:
    """Encode every text, followed by ``end_id``, and write the shards in ascending order of ids.

    With ``keep_order`` each partition is written as it comes instead, so rows
    that were shuffled before stay shuffled, and no documents are moved.

    Returns the list of shards: ``shard`` (its position), ``uri``, ``n_docs``,
    ``n_tokens`` and ``start``, the number of tokens in all shards before it.
    A retried task writes a new file, and the list names only the files of
    tasks that succeeded.

    Rows with a null id come first, rows with equal ids are ordered by a hash of
    the text, and null texts are encoded as empty ones. Other columns are not read.
    """
    dictionary = train_dictionary(docs, text_col, tokenizer_json)
    width = id_bytes(Tokenizer.from_str(tokenizer_json))
    end = np.array([end_id], f"<u{width}").tobytes()
    system, path = open_uri(folder)
    system.create_dir(path, recursive=True)
    with system.open_output_stream(f"{path}/dictionary.zdict") as out:
        out.write(dictionary)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_json).encode
        rows = (
            (doc_id, encode(text) + end)
            for batch in batches
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
        )
        shard, uri = TaskContext.get().partitionId(), f"{folder}/{uuid.uuid4().hex}.tokens"
        n_docs, n_tokens = write_shard(uri, rows, width, dictionary)
        yield pa.RecordBatch.from_pydict({"shard": [shard], "uri": [uri], "n_docs": [n_docs], "n_tokens": [n_tokens]})

    ordered = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    if not keep_order:
        # The last column deals the rows of a document that is repeated very often to several tasks.
        order = {"content": F.xxhash64("text"), "copy": F.monotonically_increasing_id()}
        ordered = ordered.withColumns(order).repartitionByRange("id", *order).sortWithinPartitions("id", *order)
        ordered = ordered.select("id", "text")
    shards = stored(ordered.mapInArrow(write, "shard long, uri string, n_docs long, n_tokens long"), "shards")
    # One row per file, so a window over all of them is small.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return shards.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_tokens(shards: DataFrame, folder: str) -> DataFrame:
    """Read shards back: one row per document, in the order they were written.

    Returns ``doc_id``, ``start`` (tokens of all documents before it),
    ``n_tokens`` and ``ids_crc32``, the CRC-32 of its ids as little-endian
    unsigned 32-bit numbers.
    """
    system, path = open_uri(folder)
    with system.open_input_stream(f"{path}/dictionary.zdict") as file:
        dictionary = file.read()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, start in zip(batch.column("uri").to_pylist(), batch.column("start").to_pylist()):
                ids, counts, sums = [], [], []
                for doc_id, tokens in Shard(uri, dictionary):
                    ids.append(doc_id)
                    counts.append(len(tokens))
                    sums.append(zlib.crc32(tokens.astype("<u4")))
                ends = start + np.cumsum(counts, dtype=np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(ends - np.array(counts, np.int64)), pa.array(counts, pa.int64()), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    spread = shards.repartitionByRange(max(1, shards.count()), "shard")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenized(
    docs: DataFrame, tokenizer: str | None = None, folder: str | None = None, keep_order: bool = False
) -> DataFrame:
    """Write the token ids of ``docs`` to files and return what they hold per document.

    ``tokenizer`` is the path of a tokenizer file that Spark's driver can open,
    by default ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR`` names.
    ``folder`` must be open to all executors; the default is a new one under
    the checkpoint folder. ``keep_order`` is that of ``write_tokens``.
    """
    folder = folder or scratch_path(docs.sparkSession, "tokens")
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        shards = write_tokens(docs, folder, file.read(), end_id=0, keep_order=keep_order)
    return read_tokens(shards, folder)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token files of all ``documents``, read back."""
    return tokenized(table(spark, folder, "documents"))
