"""Rules that tell running text from junk.

Fixed limits catch texts that are too short or repeat themselves. Beyond them, a
text is compared with the languages of the corpus: how its characters divide
into classes, and how often it uses each of the commonest words. Both histograms
are compared with those of every language by the Jensen-Shannon distance, and a
text that is far from all of them is no prose: a table, a list of names, a line
in capitals, symbols after every word.

Everything is computed by Spark's own functions, in one pass over the texts that
leaves a few numbers for each.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import stored, table

# The commonest words of some languages; what other words a text has is one more class.
COMMON_WORDS = {
    "en": "the of and to a in is that it for was on with as be by are this at from",
    "de": "der die und in den von zu das sich mit des auf für ist im nicht dem ein eine als",
    "fr": "de la le et les en des un du une que est pour par dans avec qui pas sur au",
    "es": "de la que el en y los las se del un por con no una su para es al lo",
    "it": "di che e la il un a è per in una non sono del con si da come le ma",
    "pt": "de a o que e do da em um para é com não uma os no se na por mais",
    "nl": "de van het een en in is dat op te zijn met voor die niet aan er om ook als",
}
WORDS = sorted({word for words in COMMON_WORDS.values() for word in words.split()})
CLASSES = ["lower", "upper", "letter", "digit", "space", "other"]

MIN_WORDS = 50  # shorter texts fail
MAX_REPEATED_PERCENT = 50  # of the words, in three-word sequences that the text holds twice
# Largest distances from the nearest language. Short texts stray further by chance, so
# the limit for words rises as they get fewer, by the second number over their square root.
MAX_CLASS_DISTANCE = 0.25
MAX_WORD_DISTANCE = (0.165, 1.75)
# A language needs this many words in all before it serves as a reference.
REFERENCE_WORDS = 1000

_BLANK = "[ \\t-\\r]+"
_BLANKS = " \t\n\x0b\x0c\r"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """The words of a text, between spaces and the control characters from tab to carriage return."""
    trimmed = F.btrim(text, F.lit(_BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, _BLANK))


def repeated_words(words: Column) -> Column:
    """How many words lie in sequences of three that the text holds twice or more.

    Sequences are compared by 64-bit hashes, which are sorted only if one repeats.
    """

    def sequences(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - 3)
        return F.transform(starts, lambda i: F.xxhash64(F.get(hashes, i), F.get(hashes, i + 1), F.get(hashes, i + 2)))

    def repeated(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda value, i: F.struct(value.alias("value"), i.alias("at"))))
        same = lambda ordered, i, value: F.coalesce(F.get(ordered, i)["value"] == value, F.lit(False))
        twins = lambda ordered: F.filter(
            ordered, lambda entry, i: same(ordered, i - 1, entry["value"]) | same(ordered, i + 1, entry["value"])
        )
        return F.sort_array(F.transform(let(placed, twins), lambda entry: entry["at"]))

    def covered(starts: Column) -> Column:
        """Words under the sequences that begin at ascending places, each counted once."""
        new = F.transform(starts, lambda at, i: F.least(F.coalesce(F.get(starts, i + 1) - at, F.lit(3)), F.lit(3)))
        return F.aggregate(new, F.lit(0), lambda total, n: total + n)

    def count(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), let(repeated(hashes), covered)).otherwise(0)

    each = F.transform(words, lambda word: F.xxhash64(word))
    return F.when(F.size(words) < 3, 0).otherwise(let(let(each, sequences), count))


def _without(text: Column, pattern: str) -> Column:
    return F.regexp_replace(text, pattern, "")


def _entries(counts: list[Column]) -> Column:
    """Counts as an array of ``place, n``, places from 1, without those that are 0."""
    entry = lambda place, n: F.struct(F.lit(place).alias("place"), n.cast("long").alias("n"))
    return F.filter(F.array(*[entry(i, n) for i, n in enumerate(counts, 1)]), lambda e: e["n"] > 0)


def character_classes(text: Column, joined: Column) -> tuple[Column, Column]:
    """Symbols of a text, and its histogram over ``CLASSES``; ``joined`` is the text without white space."""

    def of_rest(rest: Column) -> Column:
        others = [rest]
        for pattern in (r"\p{Lu}+", r"[\p{L}\p{M}]+", r"\p{N}+"):
            others.append(_without(others[-1], pattern))
        size = [F.length(text) for text in others]
        upper, letter, digit = (size[i] - size[i + 1] for i in range(3))
        lower, space = F.length(joined) - size[0], F.length(text) - F.length(joined)
        return F.struct(
            (size[0] - F.length(_without(rest, "[#*$%&|<>]+"))).alias("symbols"),
            _entries([lower, upper, letter, digit, space, size[3]]).alias("classes"),
        )

    found = let(_without(joined, r"\p{Ll}+"), of_rest)
    return found["symbols"], found["classes"]


def common_words(words: Column) -> Column:
    """The histogram of a text over ``WORDS``, with all other words at the place after the last."""

    def count(known: Column) -> Column:
        place = lambda word: F.array_position(F.array(*map(F.lit, WORDS)), word).cast("int")
        n = lambda word: (F.size(known) - F.size(F.array_remove(known, word))).cast("long")
        each = F.transform(F.array_distinct(known), lambda word: F.struct(place(word).alias("place"), n(word).alias("n")))
        rest = F.struct(F.lit(len(WORDS) + 1).alias("place"), (F.size(words) - F.size(known)).cast("long").alias("n"))
        return F.filter(F.array_append(each, rest), lambda e: e["n"] > 0)

    return let(F.filter(words, lambda word: word.isin(WORDS)), count)


def measures(text: Column) -> Column:
    """All that the rules need to know of a text, as one struct."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_BLANKS)) != "")

    def of_words(words: Column) -> Column:
        def of_joined(joined: Column) -> Column:
            symbols, classes = character_classes(text, joined)
            return F.struct(
                F.size(words).cast("long").alias("n_words"),
                F.length(joined).cast("long").alias("word_chars"),
                symbols.cast("long").alias("n_symbols"),
                let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
                repeated_words(words).cast("long").alias("n_repeat_words"),
                classes.alias("classes"),
                common_words(words).alias("words"),
            )

        return let(F.array_join(words, ""), of_joined)

    return let(words_of(text), of_words)


def language_references(measured: DataFrame, histogram: str, size: int) -> list[list[float]]:
    """The shares of all places of a histogram in every language that has enough words, from all its texts."""
    known = measured.where("lang is not null")
    enough = known.groupBy("lang").agg(F.sum("n_words").alias("total")).where(F.col("total") >= REFERENCE_WORDS)
    entries = known.select("lang", F.explode(histogram).alias("entry")).groupBy("lang", "entry.place")
    sums = entries.agg(F.sum("entry.n").alias("n")).join(enough, "lang", "left_semi")
    found: dict[str, list[float]] = {}
    for lang, place, n in sums.collect():
        found.setdefault(lang, [0.0] * size)[place - 1] = float(n)
    return [[n / sum(counts) for n in counts] for _, counts in sorted(found.items())]


def distance(histogram: Column, references: list[list[float]]) -> Column:
    """The Jensen-Shannon distance (0 to 1) from the nearest reference; null without any.

    A place that the text doesn't use adds half its share in the reference, so
    only the places that it uses are looked at.
    """
    if not references:
        return F.lit(None).cast("double")

    def to(shares: list[float], total: Column) -> Column:
        def add(found: Column, entry: Column) -> Column:
            p, q = entry["n"] / total, F.element_at(F.array(*map(F.lit, shares)), entry["place"])
            theirs = F.when(q > 0, q * F.log2(2 * q / (p + q))).otherwise(0.0)
            return found + (p * F.log2(2 * p / (p + q)) + theirs - q) / 2

        return F.sqrt(F.greatest(F.aggregate(histogram, F.lit(0.5), add), F.lit(0.0)))

    total = F.aggregate(histogram, F.lit(0).cast("long"), lambda found, entry: found + entry["n"])
    return let(total, lambda n: F.array_min(F.array(*[to(shares, n) for shares in references])))


def apply_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The verdict on every text, and the figures behind it.

    Returns one row per input row: ``doc_id``; ``n_words``; ``word_chars``, the
    characters in words; ``n_symbols``, those of ``#*$%&|<>``; ``n_dup_lines``,
    lines with a word that an earlier line equals; ``n_repeat_words``, words in
    three-word sequences that occur twice or more; ``base_failed``, fewer than
    ``MIN_WORDS`` words or more than ``MAX_REPEATED_PERCENT`` of them repeated;
    ``kept``; and the distances ``class_distance`` and ``word_distance`` from the
    nearest language.

    The languages are those that ``lang`` names, each described by all texts
    that it names them for. If it names none, the distances are null and only
    the fixed limits count. Null and empty texts have no words and fail. Rows
    with equal or null ids are judged one by one. Other columns are not read.
    """
    read = docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(lang_col).cast("string").alias("lang"),
        measures(F.coalesce(F.col(text_col), F.lit(""))).alias("of"),
    )
    measured = stored(read.select("doc_id", "lang", "of.*"), "text-measures")
    by_class = language_references(measured, "classes", len(CLASSES))
    by_word = language_references(measured, "words", len(WORDS) + 1)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    least, slack = MAX_WORD_DISTANCE
    near = (F.col("class_distance") <= MAX_CLASS_DISTANCE) & (
        F.col("word_distance") <= least + slack / F.sqrt("n_words")
    )
    judged = measured.withColumns(
        {
            "base_failed": failed,
            "class_distance": F.when(~failed, distance(F.col("classes"), by_class)),
            "word_distance": F.when(~failed, distance(F.col("words"), by_word)),
        }
    )
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    kept = ~F.col("base_failed") & F.coalesce(near, F.lit(True))
    return judged.select("doc_id", *counts, "base_failed", kept.alias("kept"), "class_distance", "word_distance")


def ruled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on all ``documents``."""
    return apply_rules(table(spark, folder, "documents"))
