"""Conversations repaired so that users and assistants take turns.

A sound conversation is an optional system turn followed by pairs of a user and
an assistant turn. The turns of a conversation are aligned with such sequences
of every length by Wagner-Fischer edit distance; the cheapest edits win. A
shorter sequence of pairs is the end of a longer one, so one table, filled from
the last turn backwards, holds the distances to all lengths. It is computed in
Ukkonen's band only: a simple repair gives a cost that the best one can't
exceed, and that cost bounds how far the two sequences can shift.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DELETE, INSERT, REROLE = 3, 2, 2  # what an edit costs; keeping a turn is free
TRUNCATED = 1  # what a turn costs that breaks off and stays
ROWS_AT_ONCE = 256  # table rows between two that are kept for backtracing
FAR = 1 << 40

_LAST = re.compile(r"[^\x20\x09-\x0D](?=[\x20\x09-\x0D]*\Z)")
_SOUND_PAIRS = {"su", "ua", "au"}


class Alignment:
    """Edit distances between the ends of a conversation and the ends of sound ones.

    ``roles`` has the first letter of every turn's role, ``must_go`` marks the
    turns that can't stay, ``extra`` what a turn costs if it does. The distance
    from the turns ``i..`` to the last ``r`` turns of user-assistant pairs is
    ``row(i)[r - low(i)]``.
    """

    def __init__(self, roles: str, must_go: list[bool], extra: list[int]):
        self.roles, self.must_go, self.extra = roles, must_go, extra
        n = len(roles)
        stay = np.logical_not(must_go)
        self.left = np.append(np.cumsum(stay[::-1])[::-1], 0)  # turns from i on that may stay
        # No edits can save what the turns that must go and those that break off cost, and
        # every turn that one sequence has more than the other costs 2 at least beyond that.
        certain = sum(DELETE if gone else cost for gone, cost in zip(must_go, extra))
        self.reach = (self._simple_repair() - certain) // 2 + 1
        self.kept = {n: self._last_row()}
        self.with_system = np.full(n + 1, FAR)  # distances that keep a system turn of i.. first
        below = self.kept[n]
        for i in range(n - 1, -1, -1):
            self.with_system[i] = min(self.with_system[i + 1] + DELETE, self._keep_system(i, below))
            below = self._row(i, below)
            if i % ROWS_AT_ONCE == 0:
                self.kept[i] = below
        self.block: dict[int, np.ndarray] = {}

    def low(self, i: int) -> int:
        return max(0, int(self.left[i]) - self.reach)

    def _lengths(self, i: int) -> np.ndarray:
        return np.arange(self.low(i), int(self.left[i]) + self.reach + 1)

    def _simple_repair(self) -> int:
        """The cost of inserting a turn wherever one is missing, from the first to the last."""
        cost, wanted = 0, "u"
        for role, gone, extra in zip(self.roles, self.must_go, self.extra):
            if gone:
                cost += DELETE
                continue
            if role not in "ua":
                cost += REROLE  # a system turn too: it is not worth a special case here
                role = wanted
            elif role != wanted:
                cost += INSERT
            cost += extra
            wanted = "a" if role == "u" else "u"
        return cost + (INSERT if wanted == "a" else 0)

    def _last_row(self) -> np.ndarray:
        return INSERT * self._lengths(len(self.roles))

    def _at(self, i: int, row: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Distances of row ``i`` at some lengths; far away outside the band."""
        place = lengths - self.low(i)
        inside = (place >= 0) & (place < len(row))
        return np.where(inside, row[np.clip(place, 0, len(row) - 1)], FAR)

    def _stay(self, i: int, lengths: np.ndarray) -> np.ndarray:
        """The cost of turn ``i`` as the first of the last ``r`` turns: odd ones end in an assistant."""
        fits = (lengths % 2 == 1) if self.roles[i] == "a" else (lengths % 2 == 0) & (self.roles[i] == "u")
        return self.extra[i] + np.where(fits, 0, REROLE)

    def _row(self, i: int, below: np.ndarray) -> np.ndarray:
        lengths = self._lengths(i)
        row = self._at(i + 1, below, lengths) + DELETE
        if not self.must_go[i]:
            row = np.minimum(row, self._at(i + 1, below, lengths - 1) + self._stay(i, lengths))
        return np.minimum.accumulate(row - INSERT * lengths) + INSERT * lengths

    def _keep_system(self, i: int, below: np.ndarray) -> int:
        """The distance when turn ``i`` is the system turn, with one pair behind it at least."""
        if self.roles[i] != "s" or self.must_go[i]:
            return FAR
        lengths = self._lengths(i + 1)
        pairs = below[(lengths % 2 == 0) & (lengths > 0)]
        return int(pairs.min(initial=FAR)) + self.extra[i]

    def row(self, i: int) -> np.ndarray:
        """A row of the table, computed again from the next one that was kept."""
        if i in self.kept:
            return self.kept[i]
        if i not in self.block:
            start = min(len(self.roles), (i // ROWS_AT_ONCE + 1) * ROWS_AT_ONCE)
            below, self.block = self.kept[start], {}
            for k in range(start - 1, i - i % ROWS_AT_ONCE, -1):
                below = self.block[k] = self._row(k, below)
        return self.block[i]

    def cheapest(self) -> tuple[int, str]:
        """The least cost, and of the audits at that cost over all lengths the first in ASCII order.

        An audit has a letter for every edit. All lengths whose distance is the
        least are traced together: each step takes the first letter that one of
        them can take and leaves out those that can't.
        """
        lengths = self._lengths(0)
        pairs = lengths[lengths % 2 == 0]
        left = min(int(self._at(0, self.row(0), pairs).min(initial=FAR)), int(self.with_system[0]))
        cost, audit, i, n = left, [], 0, len(self.roles)
        open_lengths = pairs[self._at(0, self.row(0), pairs) == left]
        system = self.with_system[0] == left  # the system turn is still to come
        while i < n or left:
            if i < n:
                below = self.row(i + 1)
                deleted = open_lengths[self._at(i + 1, below, open_lengths) + DELETE == left]
                system_later = system and self.with_system[i + 1] + DELETE == left
                if len(deleted) or system_later:
                    audit.append("D")
                    open_lengths, system, left, i = deleted, system_later, left - DELETE, i + 1
                    continue
            inserted = open_lengths[self._at(i, self.row(i), open_lengths - 1) + INSERT == left] - 1
            if len(inserted):
                audit.append("I")
                open_lengths, system, left = inserted, False, left - INSERT
                continue
            stay = self._stay(i, open_lengths)
            best = self._at(i + 1, below, open_lengths - 1) + stay == left
            kept = open_lengths[best & (stay == self.extra[i])] - 1
            if system and self._keep_system(i, below) == left:
                after = self._lengths(i + 1)
                kept = after[(after % 2 == 0) & (after > 0) & (below + self.extra[i] == left)]
            audit.append("K" if len(kept) else "R")
            open_lengths = kept if len(kept) else open_lengths[best] - 1
            left -= self.extra[i] + (0 if len(kept) else REROLE)
            system, i = False, i + 1
        return cost, "".join(audit)


@lru_cache(maxsize=1 << 14)
def align(roles: str, faults: str) -> tuple[int, str]:
    """The cost and the audit of the cheapest repair.

    ``roles`` has the first letter of every turn's role, ``faults`` a ``b``
    (blank), ``d`` (duplicate), ``t`` (truncated) or ``.`` for every turn. Many
    conversations have the same letters, so results are remembered.
    """
    return Alignment(roles, [f in "bd" for f in faults], [TRUNCATED * (f == "t") for f in faults]).cheapest()


def faults_of(turns: list[tuple[str, str]]) -> str:
    """The first fault of every turn, see ``align``."""
    seen, found = set(), []
    for turn in turns:
        last = _LAST.search(turn[1])
        if last is None:
            found.append("b")
        elif turn in seen:
            found.append("d")
        else:
            found.append("." if last.group() in ".!?" else "t")
        seen.add(turn)
    return "".join(found)


def repaired(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The turns after the edits of an audit. New and changed turns get the role that their place asks for."""
    out, given = [], iter(turns)
    for edit in audit:
        role, text = (None, "") if edit == "I" else next(given)
        if edit == "D":
            continue
        if edit != "K":
            role = "assistant" if out and out[-1][0][:1] == "u" else "user"
        out.append((role, text))
    return out


def repair_conversations(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Every conversation with its faults counted and its turns repaired at the least cost.

    Returns one row per conversation: ``conv_id``; ``gaps`` (numbers missing
    between the first and the last turn); the turns that are ``blank``,
    ``duplicate`` (role and text as in an earlier turn) or ``truncated`` (not
    ending in ``.``, ``!`` or ``?``), each counted for its first fault;
    ``illegal`` (neighbours whose roles can't follow each other); the ``cost`` of
    the repair; its ``audit``, a letter per edit in order; and ``turns``, an
    array of ``role, text``.

    A turn is kept (``K``), given the other role (``R``, 2) or deleted (``D``,
    3), and an empty turn can be inserted (``I``, 2). Blank and duplicate turns
    must be deleted, truncated ones cost 1 if they stay. Of equally cheap
    repairs the one whose audit comes first in ASCII order is taken.

    Turns are read in the order of their numbers, null first; equal numbers by
    role and text. A null role or text counts as empty. All turns with a null id
    form one conversation. ``conversations`` names ids in its only column that
    are reported even if they have no turns. Other columns are not read. One
    task holds one conversation.
    """
    said = turns.select(
        F.col(id_col).alias("conv_id"),
        F.struct(
            F.col(turn_col).cast("long").alias("turn"),
            F.coalesce(F.col(role_col), F.lit("")).alias("role"),
            F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        ).alias("said"),
    )
    if conversations is not None:
        nothing = F.lit(None).cast(said.schema["said"].dataType)
        said = said.union(conversations.select(F.col(conversations.columns[0]), nothing))
    # Nulls are not collected, so an id without turns gets an empty array.
    whole = said.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    kind = whole.schema["conv_id"].dataType.simpleString()
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn_type = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            found, audits, results = [], [], []
            for said in batch.column("said").to_pylist():
                numbers = {t["turn"] for t in said} - {None}
                pairs = [(t["role"], t["text"]) for t in said]
                faults, roles = faults_of(pairs), "".join(role[:1] or " " for role, _ in pairs)
                cost, audit = align(roles, faults)
                gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
                illegal = sum(a + b not in _SOUND_PAIRS for a, b in zip(roles, roles[1:]))
                found.append((gaps, *(faults.count(f) for f in "bdt"), illegal, cost))
                audits.append(audit)
                results.append([{"role": role, "text": text} for role, text in repaired(pairs, audit)])
            numbers = [pa.array(c, pa.int64()) for c in (zip(*found) if found else [()] * len(counts))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), *numbers, pa.array(audits, pa.string()), pa.array(results, turn_type)],
                ["conv_id", *counts, "audit", "turns"],
            )

    schema = ", ".join([f"conv_id {kind}", *(f"{c} long" for c in counts), "audit string", "turns array<struct<role: string, text: string>>"])
    return whole.mapInArrow(repair, schema)


def repaired_sha256() -> Column:
    """The digest of a repaired conversation: ``role:text`` of every turn, a line break between them."""
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"]))
    return F.sha2(F.array_join(lines, "\n").cast("binary"), 256)
