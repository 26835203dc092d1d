"""Repair of conversations against a search over all edits. All turns are made up for the tests."""

import hashlib
import heapq
import random
import re
from array import array

from frostline.llm.turn_repair import apply_repairs, cheapest_repair, digest_turns, plan_repairs

SOUND = re.compile("(s?(ua)+)?")


def searched_repair(kinds):
    """Least cost and first edits by a search that tries every edit and keeps the role initials it makes."""
    queue = [(0, "", 0, "")]
    done = set()
    while queue:
        cost, audit, at, roles = heapq.heappop(queue)
        # What follows depends on the last role only, and on whether there is one.
        if (at, roles[-1:]) in done:
            continue
        if at == len(kinds) and SOUND.fullmatch(roles):
            return cost
        done.add((at, roles[-1:]))
        steps = [(5, "I", at, r) for r in "ua"]
        if at < len(kinds):
            kind, extra = kinds[at], 5 * (kinds[at] % 2)
            steps.append((2, "D", at + 1, ""))
            if kind < 8:
                steps += [(extra + 1, "R", at + 1, r) for r in "ua"]
                steps += [(extra, "K", at + 1, "sua"[kind // 2])] if kind < 6 else []
        for more, letter, then, role in steps:
            if role == "" or role in {"": "su", "s": "u", "u": "a", "a": "u"}[roles[-1:]]:
                heapq.heappush(queue, (cost + more, audit + letter, then, roles + role))


def all_audits(kinds, cost, at=0, last="", audit=""):
    """Every list of edits with exactly this cost that leaves a sound conversation."""
    if at == len(kinds) and cost == 0 and last in ("", "a"):
        yield audit
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}[last]
    inserted = follows[-1]
    if cost >= 5:
        yield from all_audits(kinds, cost - 5, at, inserted, audit + "I")
    if at < len(kinds):
        kind, extra = kinds[at], 5 * (kinds[at] % 2)
        if cost >= 2:
            yield from all_audits(kinds, cost - 2, at + 1, last, audit + "D")
        if kind < 8 and cost >= extra + 1:
            yield from all_audits(kinds, cost - extra - 1, at + 1, inserted, audit + "R")
        if kind < 6 and cost >= extra and "sua"[kind // 2] in follows:
            yield from all_audits(kinds, cost - extra, at + 1, "sua"[kind // 2], audit + "K")


def test_cheapest_edits_by_full_search():
    rng = random.Random(5)
    for _ in range(400):
        kinds = rng.choices(range(9), weights=[2, 1, 6, 1, 6, 1, 1, 1, 2], k=rng.randint(0, 9))
        cost, audit = cheapest_repair(array("b", kinds))
        assert cost == searched_repair(kinds), kinds
        assert audit == min(all_audits(kinds, cost)), kinds


def test_faults_edits_and_texts_of_odd_conversations(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Yes."),
        (2, 0, "user", "Hi?"), (2, 0, "user", "Hi?"), (2, 4, "assistant", "It is \n"), (2, 5, "assistant", "Well. \t"),
        (3, None, "user", None), (3, 7, None, "Text."),
        (4, 1, "", "x" * 50_000 + "!"), (4, 2, "assistant", "nb "),
        (None, 1, "user", "A."), (None, 2, "assistant", "B."),
    ]
    turns = spark.createDataFrame([(*r, "k") for r in rows], "conv_id long, turn long, role string, text string, audit string")
    plans = plan_repairs(turns).cache()
    found = {r.conv_id: tuple(r)[1:] for r in plans.collect()}
    assert found[1] == (0, 0, 0, 0, 0, 0, "KKK")
    assert found[2] == (3, 0, 1, 1, 2, 4, "KDDK")
    assert found[3] == (0, 1, 0, 0, 1, 4, "DD")
    assert found[None] == (0, 0, 0, 0, 0, 0, "KK")
    repaired = apply_repairs(turns, plans)
    texts = {}
    for r in repaired.orderBy("conv_id", "place").collect():
        texts.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert texts[2] == ["user:Hi?", "assistant:Well. \t"]
    assert 3 not in texts
    digests = {r.conv_id: r.repaired_sha256 for r in digest_turns(repaired).collect()}
    assert digests == {k: hashlib.sha256("\n".join(v).encode()).hexdigest() for k, v in texts.items()}


def test_an_empty_table_gives_no_plans(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert plan_repairs(turns).count() == 0
    assert digest_turns(apply_repairs(turns, plan_repairs(turns))).count() == 0
