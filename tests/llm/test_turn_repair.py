"""The auction and the repairs it leads to, against every possible repair and a plain shortest path."""

from __future__ import annotations

import heapq
import random
import re
from hashlib import sha256
from itertools import groupby

from quire.llm import turn_repair
from quire.llm.turn_repair import Costs, audits, repaired_turns, solved


def cheapest(rows: list[tuple[str, str]]) -> tuple[int, str, list[str]]:
    """The repair of (role, text) rows found by searching by cost, then by edits."""
    seen, facts = set(), []
    for role, text in rows:
        end = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)[-1:]
        facts.append((role, text, "x" if not end or (role, text) in seen else " " if end in ".!?" else "t"))
        seen.add((role, text))
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, at, said, lines = heapq.heappop(queue)
        if (at, said) in done:
            continue
        done.add((at, said))
        if at == len(facts) and said in ("", "a"):
            return cost, edits, list(lines)
        due = "assistant" if said == "u" else "user"
        heapq.heappush(queue, (cost + 3, edits + "I", at, due[0], (*lines, f"{due}:")))
        if at < len(facts):
            role, text, fault = facts[at]
            heapq.heappush(queue, (cost + 4, edits + "D", at + 1, said, lines))
            more = 3 if fault == "t" else 0
            if fault != "x":
                heapq.heappush(queue, (cost + 3 + more, edits + "R", at + 1, due[0], (*lines, f"{due}:{text}")))
            if fault != "x" and (role[:1] == due[0] or (role[:1] == "s" and said == "")):
                heapq.heappush(queue, (cost + more, edits + "K", at + 1, role[0], (*lines, f"{role}:{text}")))


def _conversations(n: int, longest: int, seed: int = 3) -> list[tuple]:
    # Made-up turns with every kind of fault.
    pick, rows = random.Random(seed), []
    for conversation in range(n):
        for turn in range(pick.randint(1, longest)):
            text = pick.choice(["Yes.", "Yes.", "No!", "why", "", " \n", "so ", f"{turn}.", f"{turn}?\n", None])
            rows.append((conversation, pick.choice([turn, turn, turn + 5, None]), pick.choice(["user", "assistant", "system", "tool", None, "user"]), text))
    return rows


def _expected(rows: list[tuple]) -> dict:
    found = {}
    order = lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or " ", " " if r[3] is None else r[3])
    for key, own in groupby(sorted(rows, key=order), key=lambda r: r[0]):
        own = [(r[1], r[2] or " ", " " if r[3] is None else r[3]) for r in own]
        cost, edits, lines = cheapest([r[1:] for r in own])
        turns = [r[0] for r in own if r[0] is not None]
        pairs = [a[1][:1] + b[1][:1] for a, b in zip(own, own[1:])]
        found[key] = (
            max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, sum(p not in ("su", "ua", "au") for p in pairs),
            cost, edits, sha256("\n".join(lines).encode()).hexdigest(),
        )
    return found


def test_every_repair_is_the_cheapest_and_sorts_first(spark):
    rows = _conversations(150, 9) + [(1000, *r[1:]) for r in _conversations(60, 9, 5)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").selectExpr("*", "1 AS copy", "2 AS steps")
    got = {r.conv_id: (r.gaps, r.illegal, r.cost, r.audit, r.repaired_sha256) for r in audits(turns).collect()}
    assert got == _expected(rows)


def test_blocks_join_to_one_repair():
    """A conversation cut into blocks gets the distances of one whole lattice."""
    pick, costs = random.Random(1), Costs()
    final = (0, turn_repair.FAR, turn_repair.FAR, 0)
    for _ in range(200):
        code = "".join(pick.choice("usa ") + pick.choice("  tx") for _ in range(40))
        whole, _ = solved(code, final, costs)
        ends, total = final, 0
        for at in range(len(code) - 14, -15, -14):
            prices, _ = solved(code[max(at, 0) : at + 14], ends, costs)
            ends, total = tuple(p - min(prices) for p in prices), total + min(prices)
        assert tuple(total + e for e in ends) == whole


def test_repaired_turns_and_empty_table(spark):
    # Made-up turns: an answer without its question, and one that two speakers with wrong roles share.
    rows = [(1, 0, "assistant", "Hello."), (3, 0, "assistant", "Hello?"), (3, 1, "system", "Hi."), (2, 0, "user", "Hi?"), (2, 1, "assistant", "Hi.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {(r.conv_id, r.turn): (r.edits, r.roles) for r in repaired_turns(turns).collect()}
    assert got == {
        (1, 0): ("IK", ["user", "assistant"]), (3, 0): ("R", ["user"]), (3, 1): ("R", ["assistant"]), (2, 0): ("K", ["user"]), (2, 1): ("K", ["assistant"]),
    }
    assert audits(turns.limit(0)).count() == 0
