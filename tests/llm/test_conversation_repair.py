"""Conversation repair against a search over all edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from marketlens.llm.conversation_repair import cheapest_edits, plan_repairs, repair_summary, repaired_turns

SOUND = re.compile(r"(s?(ua)+)?")
SCHEMA = "conv_id long, turn long, role string, text string, conv string, later int"


def _faults(rows: list[tuple]) -> list[str]:
    out = []
    for i, (_, role, text) in enumerate(rows):
        end = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)[-1:]
        out.append("b" if not end else "d" if (role, text) in [r[1:] for r in rows[:i]] else "-" if end in ".!?" else "t")
    return out


def _cheapest(rows: list[tuple], faults: list[str]) -> tuple[int, str, str]:
    """Cheapest edits in order of (cost, letters), tried on whole strings of role initials."""
    heap, done = [(0, "", 0, "", "")], set()
    while heap:
        cost, letters, i, roles, out = heapq.heappop(heap)
        if i == len(rows) and SOUND.fullmatch(roles):
            return cost, letters, out
        key = (i, roles[-1:], len(roles) > 1)
        if key in done or not any(SOUND.fullmatch(roles + rest) for rest in ("", "a", "ua")):
            continue
        done.add(key)
        for r in ("user", "assistant"):
            heapq.heappush(heap, (cost + 5, letters + "I", i, roles + r[0], f"{out}\n{r}:"))
        if i < len(rows):
            _, role, text = rows[i]
            heapq.heappush(heap, (cost + 2, letters + "D", i + 1, roles, out))
            if faults[i] in "t-":
                cut = 5 * (faults[i] == "t")
                heapq.heappush(heap, (cost + cut, letters + "K", i + 1, roles + (role[:1] or "?"), f"{out}\n{role}:{text}"))
                for r in ("user", "assistant"):
                    heapq.heappush(heap, (cost + cut + 1, letters + "R", i + 1, roles + r[0], f"{out}\n{r}:{text}"))


def _expected(rows: list[tuple]) -> tuple:
    rows = [(turn, " " if role is None else role, " " if text is None else text) for turn, role, text in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    turns, faults = {r[0] for r in rows} - {None}, _faults(rows)
    cost, audit, out = _cheapest(rows, faults)
    initials = [r[1][:1] or "?" for r in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return (gaps, *(faults.count(x) for x in "bdt"), illegal, cost, audit, hashlib.sha256(out[1:].encode()).hexdigest())


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(5)
    roles, texts = ["user", "assistant", "system", "tool", "", None], ["Yes.", "No!", "é?  \n", "cut off", "", " \t", None, "Why? ", "x" * 300_000 + "."]
    out = {i: [(rng.choice([None, *range(9)]), rng.choices(roles, [5, 5, 2, 1, 1, 1])[0], rng.choice(texts) if rng.random() < 0.6 else f"Text {rng.random()}.") for _ in range(rng.randint(1, 9))] for i in range(250)}
    long = [(t, "user" if t % 2 == 0 or t % 97 == 0 else "assistant", f"Turn {t}{'.' * (t % 31 > 0)}") for t in range(3000)]
    return out | {900: [(0, "user", "Hi."), (1, "assistant", "Hello.")], 901: long, None: [(1, "user", "Who?")]}


def test_edits_match_a_search_over_all(spark, conversations):
    rows = [(i, *row, "clash", 1) for i, own in conversations.items() for row in own]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    every = turns.select("conv_id", "text").union(spark.createDataFrame([(77_777, "none")], "conv_id long, text string"))
    got = {r[0]: tuple(r)[1:] for r in repair_summary(turns, every).collect()}
    assert got.pop(77_777) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert got.keys() == conversations.keys()
    for i, own in conversations.items():
        assert got[i] == _expected(own), i


def test_repaired_turns_are_sound_and_in_order(spark, conversations):
    turns = spark.createDataFrame([(i, *row, "clash", 1) for i, own in conversations.items() if i in range(50) for row in own], SCHEMA)
    by_id = {}
    for r in repaired_turns(turns, plan_repairs(turns)).collect():
        assert r["place"] == len(by_id.setdefault(r["conv_id"], []))
        by_id[r["conv_id"]].append(r["role"][0])
    assert by_id and all(SOUND.fullmatch("".join(x)) for x in by_id.values())


def test_ties_take_the_letters_that_sort_first():
    assert cheapest_edits("") == (0, "") and cheapest_edits("u-") == (2, "D")
    assert cheapest_edits("u-u-a-") == (2, "DKK") and cheapest_edits("u-a-a-a-") == (1, "KKRK")


def test_no_turns(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert plan_repairs(turns).collect() == [] and repair_summary(turns, turns).collect() == []
