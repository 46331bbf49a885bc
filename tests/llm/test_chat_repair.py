"""All conversations here are made up for the tests, many of them broken on purpose."""

import heapq
import random
import re

import pytest
from pyspark.sql import functions as F

from tidemark.llm import chat_repair

SOUND = re.compile(r"(s?(ua)+)?")


def search(roles, faults):
    """The cheapest repair, then the first in ASCII order, by trying edits in the order of their cost."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, audit, i, out = heapq.heappop(heap)
        if i == len(roles) and SOUND.fullmatch(out):
            return cost, audit
        # Only the end of the output matters for what may follow.
        state = (i, "" if not out else "s" if out == "s" else out[-1])
        if (state, audit) in done or len(out) > 2 * len(roles) + 2:
            continue
        done.add((state, audit))
        steps = [("I", 2, i, out + r) for r in "ua"]
        if i < len(roles):
            steps.append(("D", 3, i + 1, out))
            if faults[i] not in "bd":
                extra = faults[i] == "t"
                steps.append(("K", extra, i + 1, out + roles[i]))
                steps += [("R", 2 + extra, i + 1, out + r) for r in "ua" if r != roles[i]]
        for letter, more, at, made in steps:
            if re.fullmatch(r"s?(ua)*u?", made):
                heapq.heappush(heap, (cost + more, audit + letter, at, made))


def test_small_conversations_match_a_search_over_all_edits():
    draw = random.Random(5)
    for _ in range(1500):
        n = draw.randrange(7)
        roles = "".join(draw.choice("uuuaaasx") for _ in range(n))
        faults = "".join(draw.choice("....tbd") for _ in range(n))
        assert chat_repair.align(roles, faults) == search(roles, faults), (roles, faults)


def least_cost(roles, faults):
    """The least cost by a walk over the states of the grammar."""
    far = 1 << 40
    best = {"": 0, "s": far, "u": far, "a": far}  # by the last turn written

    def insert(b):
        for _ in range(2):
            b["u"] = min(b["u"], min(b[""], b["s"], b["a"]) + 2)
            b["a"] = min(b["a"], b["u"] + 2)
        return b

    best = insert(best)
    for role, fault in zip(roles, faults):
        after = {k: v + 3 for k, v in best.items()}
        if fault not in "bd":
            extra = fault == "t"
            after["u"] = min(after["u"], min(best[""], best["s"], best["a"]) + extra + 2 * (role != "u"))
            after["a"] = min(after["a"], best["u"] + extra + 2 * (role != "a"))
            if role == "s":
                after["s"] = min(after["s"], best[""] + extra)
        best = insert(after)
    return min(best[""], best["a"])


@pytest.mark.parametrize("n", [40, 700, 3000])
def test_long_conversations_cost_the_least(n):
    draw = random.Random(n)
    roles = "".join("ua"[k % 2] if draw.random() < 0.9 else draw.choice("uas") for k in range(n) if draw.random() < 0.95)
    faults = "".join(draw.choice("......tbd") if draw.random() < 0.5 else "." for _ in roles)
    cost, audit = chat_repair.align(roles, faults)
    assert cost == least_cost(roles, faults)
    turns = [({"u": "user", "a": "assistant", "s": "system"}[r], f"{i}") for i, r in enumerate(roles)]
    made = chat_repair.repaired(turns, audit)
    assert SOUND.fullmatch("".join(role[0] for role, _ in made))
    edits = {"D": 3, "I": 2, "K": 0, "R": 2}
    stay = [f for f, edit in zip(faults, audit.replace("I", "")) if edit != "D"]
    assert "b" not in stay and "d" not in stay
    assert cost == sum(edits[e] for e in audit) + stay.count("t")


def test_same_role_throughout_and_nothing_sound():
    # Inserting, deleting and changing cost differently, so long runs need a wide band.
    assert chat_repair.align("u" * 50, "." * 50)[0] == least_cost("u" * 50, "." * 50)
    assert chat_repair.align("s" * 9, "." * 9)[0] == least_cost("s" * 9, "." * 9)
    assert chat_repair.align("", "") == (0, "")
    assert chat_repair.align("uu", "bd") == (6, "DD")


def test_conversations_with_odd_rows(spark):
    rows = [
        (1, 0, "system", "Be kind.", 1),
        (1, 1, "user", "Hi!", 1),
        (1, 3, "assistant", "Hello.", 1),
        (1, 3, "assistant", "Hello.", 1),
        (2, None, None, None, 1),
        (2, 5, "user", "cut o", 1),
        (None, 1, "assistant", "Yes.", 1),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost int")
    ids = spark.createDataFrame([(1,), (9,)], "conv_id long")
    got = {r.conv_id: r for r in chat_repair.repair_conversations(turns, ids).collect()}
    assert set(got) == {1, 2, 9, None}
    assert tuple(got[1])[1:8] == (1, 0, 1, 0, 1, 3, "KKKD")
    assert [tuple(t) for t in got[1].turns] == [("system", "Be kind."), ("user", "Hi!"), ("assistant", "Hello.")]
    assert tuple(got[2])[1:8] == (0, 1, 0, 1, 1, 6, "DD")
    assert (got[9].cost, got[9].audit, got[9].turns) == (0, "", [])
    assert [tuple(t) for t in got[None].turns] == [("user", ""), ("assistant", "Yes.")]
    empty = chat_repair.repair_conversations(turns, ids).where("conv_id = 9").select(chat_repair.repaired_sha256()).first()[0]
    assert empty == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert chat_repair.repair_conversations(turns.limit(0)).count() == 0
