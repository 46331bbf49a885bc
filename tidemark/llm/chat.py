"""Chat formatting as a prefix tree of turns.

Conversations that begin with the same turns share them: every distinct
beginning is a node of a tree, formatted and tokenized once. The nodes follow
each other depth-first in one stream of tokens. A node's position ids continue
those of its parent, and it attends to itself and to the stream intervals of
its ancestors, so training on the stream equals training on each conversation.

A turn is written as ``<|im_start|>role``, a line break, the text, ``<|im_end|>``
and a line break. In roles and texts, one backslash is put between every ``<``
and ``|`` that only backslashes separate, so that no text can pose as a control
string; taking one away restores them exactly.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import stored
from tidemark.llm.token_files import encoder

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"
KEY = 32  # characters of a node's key


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _with_keys(conversations: DataFrame) -> DataFrame:
    """One row per turn: ``conv_id, place, node, parent, role, text, whole``.

    A node's key hashes its turn and the key of the turn before. ``whole`` holds
    all keys of a conversation, on its last turn only.
    """

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, turns in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                keys: list[str] = []
                for place, turn in enumerate(turns):
                    parent = keys[-1] if keys else None
                    said = f"{parent or ''}{len(turn['role'])} {turn['role']}{turn['text']}"
                    keys.append(hashlib.sha256(said.encode("utf-8", "replace")).hexdigest()[:KEY])
                    whole = keys if place == len(turns) - 1 else None
                    rows.append((conv_id, place, keys[-1], parent, turn["role"], turn["text"], whole))
            names = ["conv_id", "place", "node", "parent", "role", "text", "whole"]
            kinds = [pa.int64(), pa.int64(), *[pa.string()] * 4, pa.list_(pa.string())]
            columns = list(zip(*rows)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return conversations.mapInArrow(
        walk, "conv_id long, place long, node string, parent string, role string, text string, whole array<string>"
    )


def _tokenized(nodes: DataFrame, tokenizer_json: str) -> DataFrame:
    """Nodes in depth-first order with their tokens and their place within the partition.

    The control strings are tokens of their own, numbered after the vocabulary.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(tokenizer_json)
        start = coder.tokenizer.get_vocab_size(with_added_tokens=True)
        line, at, part = coder.ids("\n"), 0, TaskContext.get().partitionId()
        for batch in batches:
            columns: dict[str, list] = {"tokens": [], "text_from": [], "text_to": [], "offset": []}
            for role, text in zip(batch.column("role").to_pylist(), batch.column("text").to_pylist()):
                head, body = [start, *coder.ids(role), *line], coder.ids(text)
                tokens = [*head, *body, start + 1, *line]
                columns["tokens"].append(tokens)
                columns["text_from"].append(len(head))
                columns["text_to"].append(len(head) + len(body))
                columns["offset"].append(at)
                at += len(tokens)
            kinds = [pa.list_(pa.int32()), pa.int32(), pa.int32(), pa.int64()]
            arrays = [pa.array(c, k) for c, k in zip(columns.values(), kinds)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *arrays, pa.array([part] * len(batch), pa.int32())], [*batch.schema.names, *columns, "part"]
            )

    ordered = nodes.select("first", "place", "node", "parent", "role", "text").repartitionByRange("first", "place")
    return ordered.sortWithinPartitions("first", "place").mapInArrow(
        encode,
        "first long, place long, node string, parent string, role string, text string, "
        "tokens array<int>, text_from int, text_to int, offset long, part int",
    )


def prefix_tree(
    turns: DataFrame,
    tokenizer: str | None = None,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Format conversations as one stream of shared turns.

    Returns the tree and its members. The tree has a row per node: ``node``
    and ``parent`` (keys), ``formatted``, ``text_start`` and ``text_length``
    (code points of ``formatted`` that hold the text), ``tokens``, ``start``
    (where they begin in the stream), ``position`` (position id of the first
    one), ``attends`` (stream intervals of the ancestors, from the first turn
    on; those that follow each other are one interval), and ``loss_from``, ``loss_to`` (the tokens to train on; equal unless
    the assistant speaks). Members name the node of every turn:
    ``conv_id, place, node``.

    Turns are ordered by number, then role and text; null numbers come first.
    Null roles and texts count as empty. Repeated rows are turns of their own.
    A conversation is a single training sequence, so a task holds it whole.
    ``tokenizer`` is a path as in ``token_files.tokenized``. Other columns are
    not read.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer_json = file.read()
    said = F.struct(
        F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text")
    )
    conversations = turns.groupBy(F.col(conv_col).cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(said)).alias("turns"))
    said_turns = stored(_with_keys(conversations), "turn-keys")

    # In the order of their keys, conversations that share a beginning are neighbours.
    # The first of them brings its nodes into the stream, which makes it depth-first.
    different = said_turns.where("whole is not null").groupBy("node").agg(F.first("whole").alias("whole"))
    ranked = stored(
        different.repartitionByRange("whole").sortWithinPartitions("whole").select(F.monotonically_increasing_id().alias("rank"), "whole"),
        "turn-order",
    )
    steps = ranked.select("rank", F.explode("whole").alias("node"))
    distinct = said_turns.groupBy("node").agg(*[F.first(c).alias(c) for c in ("place", "parent", "role", "text")])
    escaped_nodes = distinct.withColumns({c: escaped(F.col(c)) for c in ("role", "text")})
    nodes = stored(
        _tokenized(escaped_nodes.join(steps.groupBy("node").agg(F.min("rank").alias("first")), "node"), tokenizer_json), "turn-tokens"
    )

    # One row per partition, so a window over all of them is small.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = nodes.groupBy("part").agg(F.sum(F.size("tokens")).alias("size"))
    shifts = parts.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("shift"))
    start = F.col("offset") + F.col("shift")
    placed = stored(nodes.join(shifts, "part").select("node", start.alias("start"), (start + F.size("tokens")).alias("end")), "turn-places")

    # The stream intervals of each conversation, and from them those before each node.
    along = Window.partitionBy("rank").orderBy("start")
    apart = F.coalesce(F.lag("end").over(along) != F.col("start"), F.lit(True)).cast("int")
    intervals = (
        steps.join(placed, "node")
        .withColumn("apart", apart)
        .withColumn("interval", F.sum("apart").over(along))
        .groupBy("rank", "interval")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(F.col("rank").alias("first"))
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("intervals"))
    )
    before_node = F.transform(
        F.filter("intervals", lambda i: i["start"] < F.col("start")),
        lambda i: F.struct(i["start"].alias("start"), F.least(i["end"], F.col("start")).alias("end")),
    )
    formatted = F.concat(F.lit(START), "role", F.lit("\n"), "text", F.lit(END + "\n"))
    trained = F.col("role") == TRAINED_ROLE
    tree = (
        nodes.join(placed.select("node", "start"), "node")
        .join(intervals, "first")
        .withColumn("attends", before_node)
        .select(
            "node",
            "parent",
            formatted.alias("formatted"),
            (F.length("role") + len(START) + 1).alias("text_start"),
            F.length("text").alias("text_length"),
            "tokens",
            "start",
            F.aggregate("attends", F.lit(0).cast("long"), lambda tokens, i: tokens + i["end"] - i["start"]).alias("position"),
            "attends",
            "text_from",
            F.when(trained, F.col("text_to")).otherwise(F.col("text_from")).alias("loss_to"),
        )
        .withColumnRenamed("text_from", "loss_from")
    )
    return stored(tree, "turn-tree"), said_turns.select("conv_id", "place", "node")


def conversation_digests(tree: DataFrame, members: DataFrame) -> DataFrame:
    """What the formatted stream says of each conversation, read back from its nodes.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line break,
    text, line break per turn), ``loss_chars`` and ``loss_sha256`` (of all text
    to train on) and ``formatted_chars``.
    """
    text = unescaped(F.expr("substring(formatted, text_start + 1, text_length)"))
    role = unescaped(F.expr(f"substring(formatted, {len(START) + 1}, text_start - {len(START) + 1})"))
    masked = F.when(F.col("loss_to") > F.col("loss_from"), text).otherwise("")
    turns = members.join(tree, "node").select(
        "conv_id", F.struct("place", F.concat(role, F.lit("\n"), text, F.lit("\n")).alias("turn"), masked.alias("loss")).alias("said"), F.length("formatted").alias("chars")
    )
    joined = lambda field: F.array_join(F.transform("said", lambda s: s[field]), "")
    return (
        turns.groupBy("conv_id")
        .agg(F.count("*").alias("n_turns"), F.sort_array(F.collect_list("said")).alias("said"), F.sum("chars").alias("formatted_chars"))
        .select(
            "conv_id",
            "n_turns",
            F.sha2(joined("turn"), 256).alias("turns_sha256"),
            F.length(joined("loss")).cast("long").alias("loss_chars"),
            F.sha2(joined("loss"), 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Format all conversations and read each back from the output."""
    return conversation_digests(*prefix_tree(turns))
