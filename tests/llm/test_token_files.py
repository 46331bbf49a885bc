import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidemark.llm import token_files as t

TEXTS = [
    None,
    "",
    " ",
    "One",
    " leading and trailing ",
    "a  b   c\n\nd \n e\t f",
    "it's 12 o'clock, isn't it? ¿Qué? größer naïve 漢字 🙂 x y",
    "made up <|endoftext|> marker<|endoftext|> in text",
    "tail\n next",
    "ends with newline\n",
    "\x1c x \x1c\x85 y",
    "word " * 30000,
]


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def plain_ids(tokenizer_json, text):
    return Tokenizer.from_str(tokenizer_json).encode(text or "", add_special_tokens=False).ids


def test_encoder_gives_the_ids_of_whole_texts(tokenizer_json):
    encoder = t.Encoder(tokenizer_json)
    for text in TEXTS:
        assert np.frombuffer(encoder.encode(text), encoder.dtype).tolist() == plain_ids(tokenizer_json, text)


def test_round_trip_through_files(spark, scratch, tokenizer_json):
    rows = [(100 - i, text, "clash") for i, text in enumerate(TEXTS)]
    rows += [(i, f"short text number {i} of many", "clash") for i in range(1000, 1300)]
    rows += [(None, "no id", "clash"), (7, "b", "clash"), (7, "a", "clash"), (7, "a", "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string")
    shards = t.write_tokens(docs, scratch + "/tokens", tokenizer_json, end_id=0)
    got = [tuple(r) for r in t.read_tokens(shards, scratch + "/tokens").orderBy("start").collect()]
    want, start = [], 0
    for doc_id, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = plain_ids(tokenizer_json, text) + [0]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert got == want

    with open(scratch + "/tokens/dictionary.zdict", "rb") as file:
        dictionary = file.read()
    assert dictionary
    found = 0
    for row in shards.collect():
        shard = t.Shard(row.uri, dictionary)
        if 1234 in shard.ids:
            assert shard.find(1234).tolist() == plain_ids(tokenizer_json, "short text number 1234 of many") + [0]
            found += 1
            with pytest.raises(KeyError):
                shard.find(123456)
            with pytest.raises(ValueError, match="another dictionary"):
                t.Shard(row.uri, b"other")
    assert found == 1


def test_empty_table(spark):
    assert t.tokenized(spark.createDataFrame([], "doc_id long, text string")).count() == 0
