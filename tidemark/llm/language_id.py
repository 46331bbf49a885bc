"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads the UTF-8 bytes of a text in segments, once forwards and once
backwards, and gives every position a probability per language. A document's
probabilities are the means over all of its positions, so whole texts count,
and a text in two languages scores low for both. The network is small, is
trained with numpy by backpropagation through time, and runs over many segments
at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import fold, sample_by_label, table

UNDETERMINED = "und"
SEGMENT = 64  # bytes the network reads from one start state
PAD = 0xFF  # a byte that UTF-8 never uses
HIDDEN = 8
BLOCK = 2048  # segments computed at once
# Labelled documents that training uses: about this many of each language.
DOCS_PER_LANGUAGE = 400
# Documents of at least this many bytes in which no language reaches this mean probability are in none.
LONG, LEAST_SCORE = 200, 0.4
STEPS = 300
BATCH = 256
_ONE_HOT = np.eye(256, dtype=np.float32)


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def segments(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts as rows of ``SEGMENT`` positions, and the number of rows of each text."""
    data = [t.encode("utf-8", "replace") for t in texts]
    rows = [max(1, -(-len(d) // SEGMENT)) for d in data]
    padded = b"".join(d.ljust(n * SEGMENT, bytes([PAD])) for d, n in zip(data, rows))
    return np.frombuffer(padded, np.uint8).reshape(-1, SEGMENT), np.array(rows)


@dataclass
class Network:
    """Parameters of one direction each: byte table, recurrent weights; and of the shared output layer.

    Arrays are laid out with the hidden units first and the segments last. The
    first two thirds of the gates are the update and reset gates, stored at
    half scale, so that one tanh computes all of them.
    """

    languages: list[str]
    byte: list[np.ndarray]  # (256, 3 * HIDDEN)
    recurrent: list[np.ndarray]  # (3 * HIDDEN, HIDDEN)
    output: np.ndarray  # (languages, 2 * HIDDEN)
    bias: np.ndarray  # (languages, 1)

    @classmethod
    def fresh(cls, languages: list[str], seed: int = 1) -> Network:
        draw = np.random.default_rng(seed)
        new = lambda *shape: (draw.standard_normal(shape) * 0.3).astype(np.float32)
        model = cls(
            languages,
            [new(256, 3 * HIDDEN) for _ in range(2)],
            [new(3 * HIDDEN, HIDDEN) for _ in range(2)],
            new(len(languages), 2 * HIDDEN),
            np.zeros((len(languages), 1), np.float32),
        )
        model.hold_padding()
        return model

    def parameters(self) -> list[np.ndarray]:
        return [*self.byte, *self.recurrent, self.output, self.bias]

    def hold_padding(self) -> None:
        """Padding keeps the update gate open, so the state stays as it was."""
        for byte in self.byte:
            byte[PAD] = 0
            byte[PAD, :HIDDEN] = 20

    def states(self, rows: np.ndarray, direction: int, trace: list | None = None) -> np.ndarray:
        """Hidden states at every position, (SEGMENT, HIDDEN, segments)."""
        order = range(SEGMENT) if direction == 0 else range(SEGMENT - 1, -1, -1)
        table, weights = self.byte[direction], self.recurrent[direction]
        byte_t = np.ascontiguousarray(table.T)
        columns = np.ascontiguousarray(rows.T)
        state = np.zeros((HIDDEN, len(rows)), np.float32)
        out = np.empty((SEGMENT, HIDDEN, len(rows)), np.float32)
        for t in order:
            given = np.take(byte_t, columns[t], axis=1)
            carried = weights @ state
            gates = given[: 2 * HIDDEN]
            gates += carried[: 2 * HIDDEN]
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            update, reset = gates[:HIDDEN], gates[HIDDEN:]
            fresh = given[2 * HIDDEN :]
            fresh += reset * carried[2 * HIDDEN :]
            np.tanh(fresh, out=fresh)
            if trace is not None:
                trace.append((t, state, update, reset, fresh, carried[2 * HIDDEN :]))
            state = fresh + update * (state - fresh)
            out[t] = state
        return out

    def positions(self, states: list[np.ndarray]) -> np.ndarray:
        """Language probabilities of every position, (SEGMENT, languages, segments)."""
        scores = self.output[:, :HIDDEN] @ states[0] + self.output[:, HIDDEN:] @ states[1] + self.bias
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def documents(self, texts: list[str]) -> np.ndarray:
        """Mean probabilities over all positions of each text, (texts, languages)."""
        rows, counts = segments(texts)
        sums = np.empty((len(rows), len(self.languages)))
        for start in range(0, len(rows), BLOCK):
            part = rows[start : start + BLOCK]
            probabilities = self.positions([self.states(part, 0), self.states(part, 1)])
            sums[start : start + BLOCK] = np.einsum("tls,st->sl", probabilities, (part != PAD).astype(np.float32))
        first = np.cumsum(counts) - counts
        totals = np.add.reduceat(sums, first, axis=0)
        lengths = np.add.reduceat((rows != PAD).sum(axis=1), first)
        return totals / np.maximum(lengths, 1)[:, None]

    def gradients(self, rows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean cross-entropy over positions, through all of a segment's steps."""
        traces: list[list] = [[], []]
        states = [self.states(rows, d, traces[d]) for d in range(2)]
        error = self.positions(states)
        error[:, labels, np.arange(len(rows))] -= 1
        real = (rows.T != PAD)[:, None, :]
        error = error * real / max(1, real.sum())
        both = np.concatenate(states, axis=1)
        output = np.tensordot(error, both, axes=((0, 2), (0, 2)))
        found_byte, found_recurrent = [], []
        for d in range(2):
            weights = self.recurrent[d]
            byte, recurrent = np.zeros_like(self.byte[d]), np.zeros_like(weights)
            from_output = self.output[:, d * HIDDEN : (d + 1) * HIDDEN].T @ error
            later = np.zeros((HIDDEN, len(rows)), np.float32)
            for t, before, update, reset, fresh, carried in reversed(traces[d]):
                at_state = later + from_output[t]
                at_fresh = at_state * (1 - update) * (1 - fresh * fresh)
                # The gates' inputs are at half scale, which doubles their slope.
                at_update = at_state * (before - fresh) * update * (1 - update) * 2
                at_reset = at_fresh * carried * reset * (1 - reset) * 2
                given = np.concatenate([at_update, at_reset, at_fresh])
                byte += (given @ _ONE_HOT[rows[:, t]]).T
                through = np.concatenate([at_update, at_reset, at_fresh * reset])
                recurrent += through @ before.T
                later = at_state * update + weights.T @ through
            found_byte.append(byte)
            found_recurrent.append(recurrent)
        return [*found_byte, *found_recurrent, output, error.sum(axis=(0, 2))[:, None]]


def fit(texts: list[str], labels: list[str], steps: int = STEPS, seed: int = 1) -> Network:
    """Train a network on labelled texts with Adam; every language weighs the same."""
    model = Network.fresh(sorted(set(labels)), seed)
    rows, counts = segments(texts)
    code = np.repeat(np.searchsorted(model.languages, labels), counts)
    by_language = [np.flatnonzero(code == k) for k in range(len(model.languages))]
    draw = np.random.default_rng(seed)
    means = [np.zeros_like(p) for p in model.parameters()]
    squares = [np.zeros_like(p) for p in model.parameters()]
    for step in range(1, steps + 1):
        language = draw.integers(len(by_language), size=BATCH)
        chosen = np.array([by_language[k][draw.integers(len(by_language[k]))] for k in language])
        rate = 0.02 * (1 - step / (steps + 1))
        for p, g, m, s in zip(model.parameters(), model.gradients(rows[chosen], code[chosen]), means, squares):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
        model.hold_padding()
    return model


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> Network | None:
    """Train on about ``DOCS_PER_LANGUAGE`` documents of each language; ``None`` without any.

    Rows with a null language or a text without letters are left out.
    """
    usable = labelled.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")
    ).where(F.col("text").rlike(r"\p{L}"))
    rows = sample_by_label(usable, "id", "lang", DOCS_PER_LANGUAGE).select("id", "text", "lang").collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (str(r.id), r.text))  # the order of rows doesn't depend on partitions
    return fit([r.text for r in rows], [r.lang for r in rows])


def identify(texts: pd.Series, model: Network | None) -> pd.DataFrame:
    """``lang, score`` of a batch of texts."""
    lang, score = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
    lettered = [i for i, t in enumerate(texts) if has_letter(t)]
    if lettered and model:
        found = model.documents([texts.iloc[i] for i in lettered])
        lang[lettered] = np.array(model.languages, object)[found.argmax(axis=1)]
        score[lettered] = np.clip(found.max(axis=1), 0, 1)
    return pd.DataFrame({"lang": lang, "score": score})


def with_language(docs: DataFrame, model: Network | None, text_col: str = "text", out_col: str = "language") -> DataFrame:
    """``docs`` with a column ``language`` of ``lang`` and ``score``.

    ``lang`` is one of the languages the model learned, ``score`` its mean
    probability over the text. A text that is null or holds no letter gets
    ``und`` and 0, as does every text if the model is ``None``. An input column
    named like the new one is replaced.
    """

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield identify(texts, model)

    # Not deterministic in Spark's terms only: so that a filter on the result doesn't run the network again.
    return docs.withColumn(out_col, predict.asNondeterministic()(F.col(text_col)))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of all ``documents``, learned from three quarters of them.

    ``held_out`` marks the documents that training never saw.
    """
    docs = table(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = train(docs.where(~held_out))
    return with_language(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score"
    )


def in_known_language(docs: DataFrame) -> DataFrame:
    """The documents whose language the network can determine, with their columns unchanged.

    It learns from the ``lang`` of the documents themselves. Texts that are
    null or hold no letter go, also if no document names a language, and so do
    texts that are long enough to tell and yet no language is likely for.
    """
    model = train(docs)
    if model is None:
        lettered = F.udf(lambda text: has_letter(text), "boolean")
        return docs.where(lettered("text"))
    answer = "language"
    while answer in map(str.lower, docs.columns):
        answer += "_"
    named = with_language(docs, model, out_col=answer)
    told = (F.octet_length("text") < LONG) | (F.col(answer)["score"] >= LEAST_SCORE)
    return named.where((F.col(answer)["lang"] != UNDETERMINED) & told).drop(answer)
