"""Repair conversations whose turns got lost, repeated, cut off or given to the wrong speaker.

A sound conversation is empty, or an optional system turn followed by exchanges of a user turn
and an assistant turn. Iterative-deepening A* finds the cheapest edits that make one sound:
depth-first search under a growing cost bound, with a table of what failed states still lacked.

Conversations are streamed in turn order. A task holds a few numbers for each turn of the
conversation at hand, never its texts, so a very long conversation needs no more memory than
its list of edits suggests.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.session import shared_dir

BLANKS = " \t\n\x0b\x0c\r"
DELETE, INSERT, KEEP, REROLE = "DIKR"
INSERT_COST, DELETE_COST, REROLE_COST, TRUNCATED_COST = 5, 2, 1, 5
GONE = 1 << 60

# What may follow the start, a system, a user and an assistant turn: role initial -> next state.
AFTER = [{"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}]
SOUND = (0, 3)
WRITTEN = {"u": "user", "a": "assistant"}


def fault(text: Column) -> Column:
    """``b`` for a text of blanks only, ``t`` for one that does not end in ``.``, ``!`` or ``?``, else ``-``."""
    end = F.right(F.rtrim(text, F.lit(BLANKS)), F.lit(1))
    return F.when(end == "", "b").when(end.isin(".", "!", "?"), "-").otherwise("t")


def _steps(initial: str, state: int, flaw: str) -> list[tuple[str, int, int, int]]:
    """Edits in ASCII order at one turn: edit, its cost, turns it uses up, next state."""
    # At most one of user and assistant may come next, so an edit's letter tells its role.
    (role,) = AFTER[state].keys() - {"s"}
    steps = [(DELETE, DELETE_COST, 1, state), (INSERT, INSERT_COST, 0, AFTER[state][role])]
    if flaw in "t-":
        cut = TRUNCATED_COST * (flaw == "t")
        if initial in AFTER[state]:
            steps.append((KEEP, cut, 1, AFTER[state][initial]))
        steps.append((REROLE, REROLE_COST + cut, 1, AFTER[state][role]))
    return steps


# The edits at a turn depend on its role's initial, the state before it and its fault alone.
STEPS = {(i + f, s): _steps(i, s, f) for i in "sua?" for f in "bdt-" for s in range(4)}
AT_END = [[(INSERT, INSERT_COST, 0, min(AFTER[s][r] for r in AFTER[s] if r != "s"))] for s in range(4)]


@lru_cache(maxsize=4096)
def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits; of several, the letters that sort first.

    ``turns`` holds two characters for each turn: its role's initial (``?`` for any but s, u and
    a) and its fault (``b``, ``d`` and ``t`` for blank, duplicate and truncated, else ``-``).
    """
    size = len(turns) // 2
    kinds = [turns[i : i + 2] for i in range(0, len(turns), 2)]
    # A lower bound of what each state still costs: the same edits, but free to stop anywhere.
    # The truth is at most two inserted turns dearer, so few bounds need to be tried.
    lacks = [0] * (4 * size + 4)
    for i in range(size - 1, -1, -1):
        used_up = [min(cost + lacks[4 * i + 4 + then] for _, cost, used, then in STEPS[kinds[i], s] if used) for s in range(4)]
        # Or one turn is inserted first; after two, nothing has changed for the better.
        lacks[4 * i : 4 * i + 4] = [min(used_up[s], INSERT_COST + used_up[AT_END[s][0][3]]) for s in range(4)]
    bound = lacks[0]
    while True:
        # One entry for each state on the path: turn, state, cost so far, edits left, least that they lacked.
        path, letters = [[0, 0, 0, iter(STEPS[kinds[0], 0] if size else AT_END[0]), GONE]], []
        while path:
            at, state, spent, steps, least = top = path[-1]
            if at == size and state in SOUND:
                return spent, "".join(letters)
            for letter, cost, used, then in steps:
                need = cost + lacks[4 * (at + used) + then]
                if spent + need > bound:
                    top[4] = min(top[4], need)
                    continue
                at += used
                path.append([at, then, spent + cost, iter(STEPS[kinds[at], then] if at < size else AT_END[then]), GONE])
                letters.append(letter)
                break
            else:
                # Failed: from here on, this state is known to lack at least what its edits lacked.
                lacks[4 * at + state] = max(lacks[4 * at + state], top[4])
                path.pop()
                if path:
                    letters.pop()
                    above = path[-1]
                    above[4] = min(above[4], top[2] - above[2] + lacks[4 * at + state])
        bound = lacks[0]


def _in_order(turns: DataFrame, *first: str) -> DataFrame:
    """Rows of a conversation side by side in one partition, by turn, role and text."""
    return turns.repartition("conv").sortWithinPartitions("conv", *first, "turn", "role", "text")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], names: list[str], size: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Rows as batches of about ``size`` characters."""
    held, length = [], 0
    for row in rows:
        held.append(row)
        length += 50 + sum(len(x) for x in row if isinstance(x, str))
        if length > size:
            yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*held)))))
            held, length = [], 0
    if held:
        yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*held)))))


def _named(turns: DataFrame, conv: str, turn: str, role: str, text: str) -> DataFrame:
    def filled(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(" "))

    return turns.select(F.col(conv).cast("long").alias("conv"), F.col(turn).cast("long").alias("turn"), filled(role).alias("role"), filled(text).alias("text"))


def plan_repairs(turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: what is wrong with it, and the edits that mend it.

    Turns count in the order of ``turn``, nulls first; equal ones by role, then text. A null role
    or text counts as one blank. Each turn has at most one fault, the first of: ``blank``, no
    text but blanks; ``duplicate``, role and text of an earlier turn; ``truncated``, no ``.``,
    ``!`` or ``?`` at the end. ``gaps`` counts the turn numbers missing between the least and the
    greatest, ``illegal`` the neighbours other than system-user, user-assistant and assistant-user.

    ``audit`` has a letter for each edit, in order: K keeps a turn, R gives it to the user or
    the assistant (cost 1), D deletes it (2) and I inserts an empty turn (5). Blank and duplicate
    turns must go, and a truncated one that stays adds 5. ``cost`` is the least possible, and
    of equally cheap edits the letters that sort first are taken.

    All turns without a conversation id form one conversation. An empty table gives no rows.
    """
    rows = _named(turns, conv, turn, role, text).withColumn("fault", fault(F.col("text")))
    names = [conv, "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def plans() -> Iterator[tuple]:
            for conv, own in groupby(_rows(batches), key=itemgetter(0)):
                first = last = None
                distinct = illegal = 0
                before, codes, seen = None, [], set()
                for _, turn, role, text, flaw in own:
                    if turn is not None:
                        first = turn if first is None else first
                        distinct += turn != last
                        last = turn
                    # A digest stands for the text, which may be long.
                    key = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
                    if flaw != "b" and key in seen:
                        flaw = "d"
                    seen.add(key)
                    initial = role[:1] if role[:1] in ("s", "u", "a") else "?"
                    illegal += before is not None and before + initial not in ("su", "ua", "au")
                    before = initial
                    codes.append(initial + flaw)
                codes = "".join(codes)
                flaws = codes[1::2]
                cost, audit = cheapest_edits(codes)
                yield (conv, last - first + 1 - distinct if distinct else 0, flaws.count("b"), flaws.count("d"), flaws.count("t"), illegal, cost, audit)

        return _batches(plans(), names)

    schema = f"`{conv}` long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    return _in_order(rows).mapInArrow(plan, schema)


def repaired_turns(turns: DataFrame, plans: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The turns of each conversation after the edits of ``plans``, the result of ``plan_repairs``.

    ``place`` numbers the turns of a conversation from 0. Rows of a conversation come side by
    side and in this order. Conversations that lose all their turns have no rows.
    """
    rows = _named(turns, conv, turn, role, text).withColumn("audit", F.lit(None).cast("string"))
    edits = plans.select(F.col(conv).alias("conv"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"), "audit")
    names = [conv, "place", role, text]

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def edited() -> Iterator[tuple]:
            # A conversation's edits come before its turns.
            for conv, own in groupby(_rows(batches), key=itemgetter(0)):
                place = state = 0
                for letter in next(own)[4]:
                    role, text = ("", "") if letter == INSERT else next(own)[2:4]
                    if letter == DELETE:
                        continue
                    if letter != KEEP:
                        role = WRITTEN[next(iter(AFTER[state].keys() - {"s"}))]
                    state = AFTER[state][role[0]]
                    yield conv, place, role, text
                    place += 1

        return _batches(edited(), names)

    schema = f"`{conv}` long, place long, `{role}` string, `{text}` string"
    both = rows.unionByName(edits).withColumn("later", F.col("audit").isNull())
    return _in_order(both, "later").drop("later").mapInArrow(edit, schema)


def conversation_digests(repaired: DataFrame, conv: str = "conv_id", role: str = "role", text: str = "text") -> DataFrame:
    """``repaired_sha256`` of each conversation written as lines ``role:text``.

    ``repaired`` is the result of ``repaired_turns``, whose rows are in order. The hash takes in
    one turn after the other, so no conversation is ever put together in memory.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests() -> Iterator[tuple]:
            for conv, own in groupby(_rows(batches), key=itemgetter(0)):
                whole = hashlib.sha256()
                for number, (_, role, text) in enumerate(own):
                    whole.update(("\n" * (number > 0) + f"{role}:{text}").encode())
                yield conv, whole.hexdigest()

        return _batches(digests(), [conv, "repaired_sha256"])

    return repaired.select(conv, role, text).mapInArrow(digest, f"`{conv}` long, repaired_sha256 string")


def repair_summary(turns: DataFrame, every: DataFrame) -> DataFrame:
    """Each conversation of ``every`` with the faults, the edits and the digest of its repaired turns.

    ``turns`` and ``every`` have a ``conv_id``. A conversation without turns has no faults and no
    edits, and the digest of an empty text.
    """
    shared_dir(turns.sparkSession)
    plans = plan_repairs(turns).checkpoint()
    digests = conversation_digests(repaired_turns(turns, plans))
    rows = every.select(F.col("conv_id").cast("long")).distinct()
    for table in (plans.withColumnRenamed("conv_id", "plan_id"), digests.withColumnRenamed("conv_id", "digest_id")):
        rows = rows.join(table, F.col("conv_id").eqNullSafe(F.col(table.columns[0])), "left")
    counts = [F.coalesce(name, F.lit(0)).alias(name) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    digest = F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")
    return rows.select("conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"), digest)
