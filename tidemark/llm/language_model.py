"""Document scores from a Brown class-based bigram model.

Every word belongs to one class. The model gives a word the probability of its
class after the class before it, times the word's share of its class. Classes
come from exchange clustering, which moves words between classes as long as
that raises the likelihood of the corpus, in two steps:

* The most frequent words, and units that all others share by their endings,
  are moved one at a time until none can gain.
* Then every word of the corpus moves to the class whose neighbours are most
  like its own, all at once. While neighbours count with their old classes,
  moves don't disturb one another, and rounds go on until the gain is
  negligible. Then neighbours count with their new classes, and it starts again,
  until that gains next to nothing either.

To its neighbours, a rarer word always has the class of its ending.

All counts cover the whole training corpus. Documents are split into words once,
for training and scoring. The counts and classes of frequent words travel with
the model; those of the others, whose number grows with the corpus, stay in a
table that the documents' rarer words are joined with.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import ascii_words, fold, stored, table

END = b""  # the token that closes every text; no word is empty
FREQUENT = 1 << 16  # words whose counts and classes travel with the model
OWN_UNITS = 600  # the most frequent words, each a unit of its own
ENDINGS = 200  # units of all other words, by their last two bytes
UNITS = OWN_UNITS + ENDINGS
CLASSES = 48
NEGLIGIBLE = 1e-4  # relative gain in likelihood below which words stop moving
BLOCK = 1024  # frequent words whose counts are added up together
TEXTS_AT_ONCE = 256
HELD_WORDS = 400_000  # distinct words a task counts before it hands them on


def count_words(texts: DataFrame) -> DataFrame:
    """``word, n`` over the only column of ``texts``; the end token counts once per text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()

        def hand_on() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays(
                [pa.array(held.keys(), pa.binary()), pa.array(held.values(), pa.int64())], ["word", "n"]
            )
            held.clear()
            return batch

        for batch in batches:
            for text in batch.column(0).to_pylist():
                held.update(ascii_words(text))
                held[END] += 1
                if len(held) > HELD_WORDS:
                    yield hand_on()
        yield hand_on()

    return texts.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def ending(word: bytes) -> int:
    """The unit that a word without its own shares with others."""
    return OWN_UNITS + zlib.crc32(word[-2:]) % ENDINGS


def _most_frequent(counts: DataFrame) -> pd.DataFrame:
    """The end token, then at most ``FREQUENT`` words that all occur more often than any other, most frequent first.

    Words are cut off at a level of frequency, so that only those chosen leave the executors.
    """
    level = F.floor(8 * F.log2("n"))
    least = None
    chosen = 0
    for found, words in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        chosen += words
        if chosen > FREQUENT:
            break
        least = found
    wanted = F.col("word") == END
    top = counts.where(wanted if least is None else wanted | (level >= least)).toPandas()
    top["word"] = top["word"].map(bytes)
    top["other"] = top["word"] != END
    return top.sort_values(["other", "n", "word"], ascending=[True, False, True])


@dataclass
class Vocabulary:
    """The frequent words, the end token first. A token's code is its word's place, or for rarer words the
    number of frequent words plus the place of their unit among the endings."""

    words: list[bytes]
    count: np.ndarray  # by frequent word

    @classmethod
    def of(cls, texts: DataFrame) -> Vocabulary:
        """Count the only column of ``texts``."""
        top = _most_frequent(stored(count_words(texts), "word-counts"))
        return cls(top["word"].tolist() or [END], top["n"].to_numpy(np.int64) if len(top) else np.zeros(1, np.int64))

    def units(self) -> np.ndarray:
        """The unit of every code."""
        own = [code if code < OWN_UNITS else ending(word) for code, word in enumerate(self.words)]
        return np.array([*own, *range(OWN_UNITS, UNITS)], np.int64)


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Every row of ``docs`` with its text, the last column, split into words.

    Adds ``row``, which tells rows with equal ids apart; ``codes`` of all tokens,
    the end token last; and ``rare``, the words that aren't frequent in order,
    each with its own unit and the codes of the tokens before and after it.
    """
    words = vocabulary.words
    others = docs.columns[:-1]

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {word: code for code, word in enumerate(words)}
        for whole in batches:
            for start in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(start, TEXTS_AT_ONCE)
                tokens, ends = [], [0]
                for text in batch.column(len(others)).to_pylist():
                    tokens += ascii_words(text)
                    tokens.append(END)
                    ends.append(len(tokens))
                codes = np.fromiter(map(known.get, tokens, repeat(-1)), np.int32, len(tokens))
                places = np.flatnonzero(codes < 0)
                rare = [tokens[i] for i in places.tolist()]
                own = np.fromiter(map(ending, rare), np.int32, len(rare))
                codes[places] = len(words) + own - OWN_UNITS
                # Every text ends with the end token, so the first word of the next one follows it too.
                sides = [pa.array(np.concatenate([[0], codes])[places].astype(np.int32)), pa.array(codes[places + 1])]
                entries = pa.StructArray.from_arrays([pa.array(rare, pa.binary()), pa.array(own), *sides], ["word", "unit", "before", "after"])
                ends = np.array(ends, np.int32)
                lists = [
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(codes)),
                    pa.ListArray.from_arrays(pa.array(np.searchsorted(places, ends).astype(np.int32)), entries),
                ]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *lists], [*others, "codes", "rare"])

    kept = [f"{f.name} {f.dataType.simpleString()}" for f in docs.schema.fields[:-1]]
    rare_type = "array<struct<word: binary, unit: int, before: int, after: int>>"
    coded = docs.mapInArrow(split, ", ".join([*kept, "codes array<int>", f"rare {rare_type}"]))
    return stored(coded.withColumn("row", F.monotonically_increasing_id()), "coded")


def _added(coded: DataFrame, cells: int, cell_of) -> Iterator[tuple[int, np.ndarray]]:
    """How often each of ``cells`` numbers comes up, over all tokens, in blocks.

    ``cell_of`` turns the codes of many texts into numbers; negative ones are
    left out. A task adds up its own texts first.
    """
    size = BLOCK * CLASSES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(cells, np.int64)
        for batch in batches:
            found = cell_of(batch.column(0).flatten().to_numpy())
            sums += np.bincount(found[found >= 0], minlength=cells)
        blocks, data = [], []
        for start in range(0, cells, size):
            part = sums[start : start + size]
            seen = np.flatnonzero(part)
            if len(seen):
                blocks.append(start // size)
                data.append(seen.astype("<i4").tobytes() + part[seen].astype("<i8").tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.int32()), pa.array(data, pa.binary())], ["block", "data"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, data in zip(*(column.to_pylist() for column in batch.columns)):
                n = len(data) // 12
                part = sums.setdefault(block, np.zeros(size, np.int64))
                part[np.frombuffer(data, "<i4", n)] += np.frombuffer(data, "<i8", n, 4 * n)
        data = [zlib.compress(part.astype("<i8").tobytes(), 1) for part in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int32()), pa.array(data, pa.binary())], ["block", "data"])

    kind = "block int, data binary"
    for block, data in coded.select("codes").mapInArrow(count, kind).repartition("block").mapInArrow(add, kind).collect():
        yield block * size, np.frombuffer(zlib.decompress(data), "<i8")


def count_cells(coded: DataFrame, rows: int, columns: int, cell_of) -> np.ndarray:
    """The counts of ``_added`` as a table."""
    cells = np.zeros(rows * columns)
    for start, part in _added(coded, rows * columns, cell_of):
        cells[start : start + len(part)] = part[: len(cells) - start]
    return cells.reshape(rows, columns)


def _times_log(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def cluster(pairs: np.ndarray, classes: int = CLASSES) -> np.ndarray:
    """The class of every unit, by exchange clustering. Unit 0 keeps class 0 to itself.

    Units start in classes by frequency, round robin. Each in turn then moves
    to the class where the likelihood of all pairs is highest, until none does.
    """
    totals = pairs.sum(axis=1)
    order = [u for u in np.argsort(-totals, kind="stable") if u]
    of = np.zeros(len(pairs), np.int64)
    of[order] = 1 + np.arange(len(order)) % (classes - 1)
    member = np.eye(classes)[of]
    between = member.T @ pairs @ member
    size = np.bincount(of, totals, classes)
    moved = True
    while moved:
        moved = False
        for u in order:
            if not totals[u]:
                continue
            own = pairs[u, u]
            after = np.bincount(of, pairs[u], classes)
            before = np.bincount(of, pairs[:, u], classes)
            old = of[u]
            after[old] -= own
            before[old] -= own
            between[old] -= after
            between[:, old] -= before
            between[old, old] -= own
            size[old] -= totals[u]
            inside = np.diag(between)
            gain = (
                (_times_log(between + after) - _times_log(between)).sum(axis=1)
                + (_times_log(between + before[:, None]) - _times_log(between)).sum(axis=0)
                - _times_log(inside + after)
                - _times_log(inside + before)
                + _times_log(inside + after + before + own)
                + _times_log(inside)
                - 2 * (_times_log(size + totals[u]) - _times_log(size))
            )
            new = 1 + int(np.argmax(gain[1:]))
            if gain[new] <= gain[old] + 1e-6:
                new = old
            of[u] = new
            moved |= new != old
            between[new] += after
            between[:, new] += before
            between[new, new] += own
            size[new] += totals[u]
    return of


def fit(sides: np.ndarray) -> np.ndarray:
    """How well each class goes with each neighbour: logs of the neighbours' shares in it, for both sides.

    ``sides`` has a row for every class before a word, then one for every class after it.
    """
    smoothed = sides.reshape(2, CLASSES, CLASSES) + 0.5
    return np.log(smoothed / smoothed.sum(axis=1, keepdims=True)).reshape(2 * CLASSES, CLASSES)


def best_classes(around: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The class that fits every row of neighbours best; class 0 is the end token's."""
    return 1 + (around @ weights[:, 1:]).argmax(axis=1)


def add_up(around: np.ndarray, of: np.ndarray) -> np.ndarray:
    """The neighbours of all words of each class, (neighbour, class)."""
    return np.stack([np.bincount(of, column, CLASSES) for column in around.T])


def likelihood(pairs: np.ndarray) -> float:
    """The part of the log-likelihood that depends on the classes, from the counts of (class before, class)."""
    return float(_times_log(pairs).sum() - _times_log(pairs.sum(axis=0)).sum() - _times_log(pairs.sum(axis=1)).sum())


def negligible(gain: float, reached: float) -> bool:
    return not gain > NEGLIGIBLE * abs(reached)


def settle(around: np.ndarray, of: np.ndarray, move_others=None) -> tuple[np.ndarray, np.ndarray]:
    """Move words with the neighbours ``around`` between classes until that gains next to nothing.

    Other words can take part: ``move_others`` moves them by the weights it is
    given and adds up their neighbours. Returns the classes and the weights that
    led to them.
    """
    sides, reached = add_up(around, of), -np.inf
    while True:
        weights = fit(sides)
        of = np.append(0, best_classes(around[1:], weights))
        sides = add_up(around, of) + (move_others(weights) if move_others else 0)
        last, reached = reached, float((sides * fit(sides)).sum())
        if negligible(reached - last, reached):
            return of, weights


def rare_tokens(coded: DataFrame, label: np.ndarray) -> DataFrame:
    """``row, word, unit, before, after`` of every occurrence of a rarer word, with its neighbours' classes."""

    def flat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("rare")
            word, unit, *sides = lists.flatten().flatten()
            row = np.repeat(batch.column("row").to_numpy(), lists.value_lengths().to_numpy(zero_copy_only=False))
            before, after = (pa.array(label[side.to_numpy()].astype(np.int16)) for side in sides)
            yield pa.RecordBatch.from_arrays([pa.array(row), word, unit, before, after], ["row", "word", "unit", "before", "after"])

    return coded.select("row", "rare").mapInArrow(flat, "row long, word binary, unit int, before short, after short")


def _moved(batch: pa.RecordBatch, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The neighbours of all words of a batch (before * CLASSES + after), how many pairs each has, and its best class."""
    lists = batch.column("around")
    pairs, n = lists.flatten().to_numpy().astype(np.int64), lists.value_lengths().to_numpy(zero_copy_only=False)
    both = (weights[:CLASSES, None, 1:] + weights[None, CLASSES:, 1:]).reshape(CLASSES * CLASSES, -1)
    return pairs, n, 1 + np.add.reduceat(both[pairs], np.cumsum(n) - n, axis=0).argmax(axis=1)


def move_rare(contexts: DataFrame, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The neighbours of all rarer words in their best classes, and how many words each class gets."""
    cells = 2 * CLASSES * CLASSES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(cells + CLASSES, np.int64)
        for batch in batches:
            if batch.num_rows:
                pairs, n, of = _moved(batch, weights)
                before, after = np.divmod(pairs, CLASSES)
                each = np.repeat(of, n)
                found = [before * CLASSES + each, (CLASSES + after) * CLASSES + each, cells + of]
                sums += np.bincount(np.concatenate(found), minlength=len(sums))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(sums)], ["cell", "n"])

    sums = np.zeros(cells + CLASSES)
    for cell, n in contexts.select("around").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect():
        sums[cell] = n
    return sums[:cells].reshape(2 * CLASSES, CLASSES), sums[cells:]


def rare_classes(contexts: DataFrame, weights: np.ndarray) -> DataFrame:
    """``word, n, class`` of every word that isn't frequent."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                _, n, of = _moved(batch, weights)
                yield pa.RecordBatch.from_arrays([batch.column("word"), pa.array(n, pa.int64()), pa.array(of, pa.int32())], ["word", "n", "class"])

    return contexts.mapInArrow(place, "word binary, n long, class int")


@dataclass
class ClassModel:
    """What scoring needs besides the counts and classes of rarer words."""

    vocabulary: Vocabulary
    class_of: np.ndarray  # by frequent word
    label: np.ndarray  # by code: the class that a token is to its neighbours
    unit_class: np.ndarray  # by unit: the class of words that training never saw
    log_next: np.ndarray  # log10 probability of a class after a class
    log_size: np.ndarray  # by class: log10 of the count all its words share
    tokens: int
    distinct: int


def train(coded: DataFrame, vocabulary: Vocabulary) -> tuple[ClassModel, DataFrame]:
    """Learn from encoded texts; returns the model and the table ``word, n, class`` of rarer words."""
    units, frequent = vocabulary.units(), len(vocabulary.words)
    # The text before a batch ended with the end token, whose code, unit and class are 0.
    previous = lambda codes: np.concatenate([[0], codes[:-1]])
    pairs = count_cells(coded, UNITS, UNITS, lambda codes: units[previous(codes)] * UNITS + units[codes])
    unit_class = cluster(pairs)

    def neighbours(label: np.ndarray) -> np.ndarray:
        """How often each class comes before and after every frequent word."""

        def cells(codes: np.ndarray) -> np.ndarray:
            own = np.flatnonzero(codes < frequent)
            of = label[codes]
            before, after = np.concatenate([[0], of])[own], np.append(of[1:], 0)[own]
            return np.concatenate([row := codes[own] * np.int64(2 * CLASSES), row + CLASSES]) + np.concatenate([before, after])

        return count_cells(coded, frequent, 2 * CLASSES, cells)

    label, reached = unit_class[units], -np.inf  # by code: its class to its neighbours
    around = neighbours(label)
    while True:
        found = likelihood(add_up(around[:, :CLASSES], label[:frequent]))
        if negligible(found - reached, found):
            break
        reached, label = found, np.append(settle(around, label[:frequent])[0], unit_class[OWN_UNITS:])
        around = neighbours(label)

    pair = (F.col("before") * F.lit(CLASSES).cast("short") + F.col("after")).cast("short")
    contexts = stored(rare_tokens(coded, label).groupBy("word").agg(F.collect_list(pair).alias("around")), "contexts")
    class_of, weights = settle(around, label[:frequent], lambda weights: move_rare(contexts, weights)[0])
    rare, words = move_rare(contexts, weights)
    table = (add_up(around, class_of) + rare)[:CLASSES]
    distinct = words + np.bincount(class_of, vocabulary.count > 0, CLASSES)
    size = table.sum(axis=0)
    smoothed = table + 0.5
    model = ClassModel(
        vocabulary,
        class_of,
        label,
        unit_class,
        np.log10(smoothed / smoothed.sum(axis=1, keepdims=True)),
        np.log10(size + 0.5 * (distinct + 1)),
        int(size.sum()),
        int(distinct.sum()),
    )
    return model, rare_classes(contexts, weights)


def score(coded: DataFrame, model: ClassModel, rare: DataFrame) -> DataFrame:
    """Log10 probabilities of encoded texts, one row per text.

    Keeps the columns that came with the texts and adds ``n_tokens`` (words and
    the end), ``n_known`` (tokens that training saw), ``base_score`` (of a
    smoothed unigram model) and ``score`` (of the class model), both sums over
    the tokens. Null and empty texts consist of the end token.

    ``rare`` is the table of rarer words that belongs to the model. Words that
    training never saw have the class of their ending.
    """
    unigram = float(np.log10(model.tokens + 0.5 * (model.distinct + 1)))
    class_before = model.label
    log_count = np.log10(model.vocabulary.count + 0.5)
    emitted = log_count - model.log_size[model.class_of]
    # Rarer words add nothing here, their part is joined below.
    known = np.append(model.vocabulary.count > 0, np.zeros(ENDINGS)).astype(np.int64)
    base = np.append(log_count - unigram, np.zeros(ENDINGS))
    steps = np.zeros((CLASSES, len(known)))
    steps[:, : len(emitted)] = model.log_next[:, model.class_of] + emitted
    own = [c for c in coded.columns if c not in ("codes", "rare")]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            codes, n = batch.column("codes").flatten().to_numpy(), batch.column("codes").value_lengths().to_numpy(zero_copy_only=False)
            before = np.concatenate([[0], class_before[codes[:-1]]])
            found = [np.add.reduceat(x, np.cumsum(n) - n) for x in (known[codes], base[codes], steps[before, codes])]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in own), pa.array(n, pa.int64()), *map(pa.array, found)], [*own, "n_tokens", "known", "base", "steps"]
            )

    kept = ", ".join(f"{c} {coded.schema[c].dataType.simpleString()}" for c in own)
    frequent = coded.select(*own, "codes").mapInArrow(measure, f"{kept}, n_tokens long, known long, base double, steps double")

    at = lambda values, place: F.element_at(F.lit(np.asarray(values).tolist()), (place + 1).cast("int"))
    each = rare_tokens(coded, class_before).join(rare, "word", "left")
    n, of = F.coalesce("n", F.lit(0)), F.coalesce("class", at(model.unit_class, F.col("unit")))
    looked_up = each.select("row", n.alias("n"), of.alias("class"), "before")
    log_n = F.log10(F.col("n") + 0.5)
    step = at(model.log_next.ravel(), F.col("before").cast("int") * CLASSES + F.col("class")) - at(model.log_size, F.col("class"))
    rest = looked_up.groupBy("row").agg(
        F.count_if(F.col("n") > 0).alias("more_known"), F.sum(log_n - unigram).alias("more_base"), F.sum(log_n + step).alias("more_steps")
    )
    total = lambda a, b, name: (F.col(a) + F.coalesce(b, F.lit(0))).alias(name)
    return frequent.join(rest, "row", "left").select(
        *[c for c in own if c != "row"],
        "n_tokens",
        total("known", "more_known", "n_known"),
        total("base", "more_base", "base_score"),
        total("steps", "more_steps", "score"),
    )


def score_documents(docs: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Scores of all texts by a model learned from those for which ``learn_from`` is true.

    Returns one row per input row: ``doc_id``, ``held_out`` (not learned from),
    ``train_tokens`` (how many tokens the model learned from) and the columns
    that ``score`` adds. Rows with equal ids are scored one by one. Rows for
    which ``learn_from`` is null are not learned from, and their ``held_out`` is
    null. Other columns are not read.
    """
    read = docs.select(F.col(id_col).alias("doc_id"), (~learn_from).alias("held_out"), F.col(text_col).alias("text"))
    vocabulary = Vocabulary.of(read.where("not held_out").select("text"))
    coded = encode(read, vocabulary)
    model, rare = train(coded.where("not held_out"), vocabulary)
    return score(coded, model, rare).withColumn("train_tokens", F.lit(model.tokens).cast("long"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all ``documents`` by a model learned from four fifths of them."""
    docs = table(spark, folder, "documents")
    return score_documents(docs, fold(F.col("doc_id"), 5) != 1).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
