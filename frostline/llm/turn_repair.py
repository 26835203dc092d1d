"""Find and mend broken conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of
a user turn and an assistant turn. Faulty turns are deleted, given another role
or joined by empty turns. The cheapest edits come from a cost for each of four
states, computed from the last turn to the first. Costs differ by few amounts
once their smallest is taken off, so all cost vectors that can occur are listed
beforehand, with their transitions for every possible block of turns. A
conversation is then read block by block with one lookup each; its edits are
traced from the front, where each block is expanded turn by turn again.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.llm.streams import map_rows

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, ASKED, ANSWERED = range(4)
# The state after one more user or assistant turn, whichever may follow.
NEXT = (ASKED, ASKED, ANSWERED, ASKED)
DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5
# Kinds of turns: twice the place of the role's initial in this text, one more if truncated; the last must be deleted.
INITIALS = "sua"
OTHER = 3
MUST_GO = 8
KINDS = 9
BLOCK = 4
NEVER = 1 << 20
LEGAL_PAIRS = {"su", "ua", "au"}


def _kept(state: int, initial: int) -> int | None:
    """The state after keeping a turn, or None where its role may not stand."""
    if initial == 0:
        return SYSTEM if state == START else None
    if initial == 1:
        return None if state == ASKED else ASKED
    return ANSWERED if initial == 2 and state == ASKED else None


def _choices(kind: int, after: tuple[int, ...], state: int) -> list[tuple[int, str, int]]:
    """Cost to the end, letter and next state of every edit that uses up a turn."""
    options = [(DELETE + after[state], "D", state)]
    if kind != MUST_GO:
        extra = TRUNCATED * (kind % 2)
        kept = _kept(state, kind // 2)
        if kept is not None:
            options.append((extra + after[kept], "K", kept))
        options.append((extra + REROLE + after[NEXT[state]], "R", NEXT[state]))
    return options


def _with_inserts(costs: list[int]) -> list[int]:
    for _ in range(3):
        costs = [min(cost, INSERT + costs[NEXT[state]]) for state, cost in enumerate(costs)]
    return costs


@dataclass(frozen=True)
class RepairTables:
    """Cost vectors by number, and what each kind or block of turns makes of them.

    ``step`` and ``added`` give the vector before a turn and the cost taken off;
    ``block_step`` and ``block_added`` the same for blocks. ``edits`` holds the
    letters and the next state by vector after the turn, kind and state.
    """

    step: list[list[int]]
    added: list[list[int]]
    block_step: np.ndarray
    block_added: np.ndarray
    edits: list[list[list[tuple[str, int]]]]
    from_start: list[int]
    last: int
    last_inserts: tuple[str, ...]


@lru_cache(maxsize=1)
def repair_tables() -> RepairTables:
    end = _with_inserts([0, NEVER, NEVER, 0])
    vectors, step, added, edits = [tuple(end)], [], [], []
    numbers = {vectors[0]: 0}
    for after in vectors:  # grows until no new vector turns up
        steps, offsets, letters = [], [], []
        for kind in range(KINDS):
            costs = _with_inserts([min(_choices(kind, after, state))[0] for state in range(4)])
            least = min(costs)
            before = tuple(cost - least for cost in costs)
            if before not in numbers:
                numbers[before] = len(vectors)
                vectors.append(before)
            steps.append(numbers[before])
            offsets.append(least)
            letters.append([_cheapest_edits(kind, after, costs, state) for state in range(4)])
        step.append(steps)
        added.append(offsets)
        edits.append(letters)
    one, cost = np.array(step), np.array(added)
    block_step, block_added = one, cost
    for _ in range(BLOCK - 1):  # one more turn in front of each block
        front = np.repeat(np.arange(KINDS), block_step.shape[1])
        rest = np.tile(block_step, KINDS)
        block_step, block_added = one[rest, front], np.tile(block_added, KINDS) + cost[rest, front]
    inserts = tuple("I" * (end[state] // INSERT) for state in range(4))
    return RepairTables(step, added, block_step, block_added, edits, [v[START] for v in vectors], 0, inserts)


def _cheapest_edits(kind: int, after: tuple[int, ...], costs: list[int], state: int) -> tuple[str, int]:
    """Inserts and the edit that use up a turn at least cost; of equal ones, the first by ASCII."""
    letters = ""
    while True:
        best = min((letter, then) for cost, letter, then in _choices(kind, after, state) + [(INSERT + costs[NEXT[state]], "I", NEXT[state])] if cost == costs[state])
        letters += best[0]
        state = best[1]
        if best[0] != "I":
            return letters, state


def cheapest_repair(kinds: array) -> tuple[int, str]:
    """Least cost and edits of a conversation given by the kinds of its turns."""
    tables = repair_tables()
    whole = len(kinds) // BLOCK * BLOCK
    vector, cost = tables.last, 0
    for kind in reversed(kinds[whole:]):
        cost += tables.added[vector][kind]
        vector = tables.step[vector][kind]
    ends = []
    codes = np.frombuffer(kinds, dtype=np.int8)[:whole].reshape(-1, BLOCK) @ (KINDS ** np.arange(BLOCK - 1, -1, -1))
    for code in reversed(codes.tolist()):
        ends.append(vector)
        cost += int(tables.block_added[vector, code])
        vector = int(tables.block_step[vector, code])
    cost += tables.from_start[vector]
    state, edits = START, []
    for start in range(0, len(kinds), BLOCK):
        block = kinds[start : start + BLOCK]
        vector = ends.pop() if ends else tables.last
        after = []
        for kind in reversed(block):
            after.append(vector)
            vector = tables.step[vector][kind]
        for kind in block:
            letters, state = tables.edits[after.pop()][kind][state]
            edits.append(letters)
    return cost, "".join(edits) + tables.last_inserts[state]


def _turns(turns: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(" "))
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"))
    return rows.withColumn("tie", F.struct("role", F.substring("text", 1, 32), F.xxhash64("text")))


def _kind(role: Column, text: Column) -> Column:
    """Kind of a turn by its role and text; blank turns must be deleted."""
    initial = F.position(F.substring(role, 1, 1), F.lit(INITIALS))
    place = F.when((role == "") | (initial == 0), OTHER).otherwise(initial - 1)
    ends_well = text.rlike(r"[.!?][\x20\x09-\x0D]*\z")
    return F.when(~text.rlike(r"[^\x20\x09-\x0D]"), MUST_GO).otherwise(2 * place + F.when(ends_well, 0).otherwise(1)).cast("int")


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Faults and cheapest edits of every conversation in ``turns`` (conv_id, turn, role, text).

    Returns conv_id; gaps, the missing turn numbers between the first and the
    last; the number of blank, duplicate and truncated turns, each turn counted
    for its first fault only; illegal, the neighbours whose roles may not follow
    each other; cost; and audit, the edits' initials in order: Delete, Insert,
    Keep, Rerole. Of equally cheap edits the first by ASCII is taken.

    Turns are ordered by number, nulls first, ties by role and text. A null role
    or text counts as one blank; repeated rows are duplicates. Other columns are
    ignored. One task reads a conversation's turns in order without their texts
    and keeps about a hundred bytes for each.
    """
    def plan(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, group in groupby(rows, key=lambda row: row[0]):
            kinds, seen, numbers = array("b"), set(), set()
            blank = duplicate = truncated = illegal = 0
            before = None
            for _, turn, initial, kind, digest in group:
                if turn is not None:
                    numbers.add(turn)
                if before is not None and before + initial not in LEGAL_PAIRS:
                    illegal += 1
                before = initial
                if kind == MUST_GO:
                    blank += 1
                elif digest in seen:
                    kind = MUST_GO
                    duplicate += 1
                else:
                    truncated += kind % 2
                seen.add(digest)
                kinds.append(kind)
            gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
            yield (conv_id, gaps, blank, duplicate, truncated, illegal, *cheapest_repair(kinds))

    narrow = _turns(turns).select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), _kind(F.col("role"), F.col("text")).alias("kind"), F.xxhash64("role", "text").alias("digest"), "tie")
    ordered = narrow.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "tie").drop("tie")
    numbers = dict.fromkeys(["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost"], "long")
    return map_rows(ordered, plan, numbers | {"audit": "string"})


def apply_repairs(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The mended conversations: conv_id, place (from 0), role, text, by the edits in ``plans``.

    Each partition holds whole conversations in order. Texts stream through one
    by one; only the edits of one conversation are held.
    """
    def edit(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, group in groupby(rows, key=lambda row: row[0]):
            audit = next(group)[3]
            state = START
            place = 0
            for letter in audit:
                role, text = ("assistant" if state == ASKED else "user"), ""
                if letter != "I":
                    _, own_role, text, _ = next(group)
                if letter == "D":
                    continue
                if letter == "K":
                    role, state = own_role, _kept(state, INITIALS.index(own_role[0]))
                else:
                    state = NEXT[state]
                yield conv_id, place, role, text
                place += 1

    rows = _turns(turns).withColumn("audit", F.lit(None).cast("string"))
    headers = plans.select("conv_id", "audit")
    both = rows.unionByName(headers, allowMissingColumns=True)
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").desc_nulls_last(), "turn", "tie")
    return map_rows(ordered.select("conv_id", "role", "text", "audit"), edit, {"conv_id": "long", "place": "long", "role": "string", "text": "string"})


def digest_turns(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, joined by newlines, from the result of :func:`apply_repairs`.

    Takes the order of the rows as it is, so nothing may shuffle them in between.
    """
    def digest(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, group in groupby(rows, key=lambda row: row[0]):
            total = hashlib.sha256()
            for _, place, role, text in group:
                total.update(("\n" * (place > 0) + f"{role}:{text}").encode("utf-8", "surrogatepass"))
            yield conv_id, total.hexdigest()

    return map_rows(repaired, digest, {"conv_id": "long", "repaired_sha256": "string"})
