"""The cheapest repair of damaged conversations, found by an auction for shortest paths.

A conversation should be an optional system turn and then user and assistant
turns in alternation.  Its turns and the roles that may come next span a lattice
whose arcs are edits with integer costs.  The auction keeps a price for every
node and a path that grows by the best arc, or shrinks after raising the price
of its end.  When it reaches the goal, every arc of every cheapest path is tight:
its cost is the difference of the prices.  The repair follows the tight arcs
whose edits sort first.

Long conversations are solved in blocks from their end to their start; only the
prices at a block's border are carried on, so memory does not grow with a
conversation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Turns of one block of the lattice.
BLOCK = 64

# What has been said so far: nothing, the system turn, a user turn last, an assistant turn last.
START, SYSTEM, USER, ASSISTANT = range(4)
NEEDED = {START: (USER, "user"), SYSTEM: (USER, "user"), USER: (ASSISTANT, "assistant"), ASSISTANT: (USER, "user")}
COMPLETE = (START, ASSISTANT)
FAR = 1 << 40
#: How a fault is written in a block: x for a turn that has to go, t for one that is cut off.
FAULTS = {None: " ", "truncated": "t", "blank": "x", "duplicate": "x"}


@dataclass(frozen=True)
class Costs:
    """What each edit costs; a turn kept or given a new role although it is cut off costs ``truncated`` more."""

    delete: int = 4
    insert: int = 3
    rerole: int = 3
    truncated: int = 3


def _arcs(turns: str, ends: tuple[int, ...], costs: Costs) -> list[list[tuple[int, str, int]]]:
    """The lattice of a block: for each node its arcs (cost, edit, next node), in the order of the edits.

    ``turns`` has two characters for each turn: the first letter of its role and its fault.
    Node 4 i + s stands before turn i in state s; the last node is the goal, which
    costs ``ends[s]`` from state s at the block's end.
    """
    n = len(turns) // 2
    goal, arcs = 4 * n + 4, []
    for node in range(goal):
        at, state = divmod(node, 4)
        following, role = NEEDED[state]
        own = [(costs.insert, "I", 4 * at + following)]
        if at < n:
            first, fault = turns[2 * at], turns[2 * at + 1]
            own.append((costs.delete, "D", node + 4))
            if fault != "x":
                extra = costs.truncated if fault == "t" else 0
                own.append((costs.rerole + extra, "R", 4 * at + 4 + following))
                if first == role[0] or (first == "s" and state == START):
                    own.append((extra, "K", 4 * at + 4 + (SYSTEM if first == "s" else following)))
        elif ends[state] < FAR:
            own.append((ends[state], "", goal))
        arcs.append(sorted(own, key=lambda arc: arc[1]))
    return arcs


def auction(arcs: list[list[tuple[int, str, int]]], origins: range) -> list[int]:
    """Prices of the nodes of a lattice once the path from each origin has reached the goal, the node after the last.

    No arc is cheaper than the difference of its prices, and an origin's price is
    its distance to the goal.
    """
    goal = len(arcs)
    price = [0] * (goal + 1)
    for origin in origins:
        path = [origin]
        while path[-1] != goal:
            node = path[-1]
            best, onward = min((cost + price[after], after) for cost, _, after in arcs[node])
            if price[node] < best:
                price[node] = best
                if len(path) > 1:
                    path.pop()
            else:
                path.append(onward)
    return price


@lru_cache(maxsize=1 << 14)
def solved(turns: str, ends: tuple[int, ...], costs: Costs) -> tuple[tuple[int, ...], tuple[tuple[str, ...], ...]]:
    """Distances from the start of a block in each state, and for every turn and state the edits up to the next turn.

    The edits end in the digit of the state that they lead to.  Those of the last
    turn go on to the goal.
    """
    arcs = _arcs(turns, ends, costs)
    price, goal = auction(arcs, range(4)), len(arcs)
    tight = [[arc for arc in own if price[node] == arc[0] + price[arc[2]]] for node, own in enumerate(arcs)]
    # tight arcs may also lead to nodes off the cheapest paths, whose prices are still too low
    leads = [False] * goal + [True]
    for at in range(goal - 4, -1, -4):
        for _ in range(3):  # insertions join the states before the same turn
            for node in range(at, at + 4):
                leads[node] = leads[node] or any(leads[after] for _, _, after in tight[node])
    steps = []
    for at in range(0, goal - 4, 4):
        own = []
        for node in range(at, at + 4):
            edits, last = "", at + 4 == goal - 4
            while leads[node] and (node < at + 4 or (last and node != goal)):
                _, edit, onward = next(arc for arc in tight[node] if leads[arc[2]])
                if onward == goal:
                    break
                edits, node = edits + edit, onward
            own.append(f"{edits}{node % 4}")
        steps.append(tuple(own))
    return tuple(price[:4]), tuple(steps)


def _with_column(
    batches: Iterator[pa.RecordBatch], names: list[str], find: Callable[[list[tuple], bool], list], added: dict[str, pa.DataType]
) -> Iterator[pa.RecordBatch]:
    """Add what ``find`` says of each turn; it gets the turns block by block, and whether a block begins a conversation."""
    previous = object()
    for batch in batches:
        conversations, found, low = batch["conv_id"].to_pylist(), [], 0
        rows = list(zip(*(batch[name].to_pylist() for name in names)))
        while low < len(rows):
            own, high = conversations[low], low
            while high < len(rows) and conversations[high] == own and high - low < BLOCK:
                high += 1
            found += find(rows[low:high], own != previous)
            previous, low = own, high
        new = {name: pa.array([row[k] for row in found], kind) for k, (name, kind) in enumerate(added.items())}
        yield pa.record_batch({**dict(zip(batch.schema.names, batch.columns)), **new})


def with_faults(turns: DataFrame) -> DataFrame:
    """Add each turn's first ``fault``: blank, duplicate or truncated, else null.

    Blank is a text of white space, duplicate one that the same role said before,
    truncated one whose last character other than white space is none of ``.!?``.
    Null roles and texts read as one space.  ``copy`` counts equal turns.
    """
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")
    )
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    last = F.substring(F.regexp_replace("text", r"[\x20\x09-\x0D]++\z", ""), -1, 1)
    return rows.withColumn("copy", F.row_number().over(same)).withColumn(
        "fault",
        F.when(last == "", "blank").when(F.col("copy") > 1, "duplicate").when(~last.isin(".", "!", "?"), "truncated"),
    )


def repaired_turns(turns: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """The cheapest edits that make each conversation an optional system turn and then user and assistant turns in alternation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left
    out.  Turns without a number come first; those with the same number are taken
    by role and text.  Returns a row for each turn with its ``fault`` (see
    :func:`with_faults`), ``edits``, and ``roles``, those of the turns that stand
    there afterwards.  Edits are I (insert a turn without text in the role that is
    due), D (delete, which blank and duplicate turns need), K (keep) and R (give the
    turn the role that is due).  Of equally cheap repairs, the one whose letters sort
    first is taken.  A conversation may also end up without turns.  Partitions hold
    whole conversations in order.
    """
    if min(costs.insert, costs.delete, costs.rerole) < 1 or costs.truncated < 0:
        raise ValueError("edits must cost at least 1, and truncated turns must not be cheaper")
    order = [F.asc("conv_id"), F.asc_nulls_first("turn"), F.asc("role"), F.asc("text"), F.asc("copy")]
    reverse = [F.desc("conv_id"), F.desc_nulls_last("turn"), F.desc("role"), F.desc("text"), F.desc("copy")]

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends: tuple[int, ...] = ()

        def steps(rows: list[tuple], last: bool) -> list[tuple]:
            nonlocal ends
            if last:
                ends = tuple(0 if state in COMPLETE else FAR for state in range(4))
            code = "".join((role[:1] or " ") + FAULTS[fault] for role, fault in reversed(rows))
            prices, found = solved(code, ends, costs)
            ends = tuple(price - min(prices) for price in prices)
            return [(own,) for own in reversed(found)]

        yield from _with_column(batches, ["role", "fault"], steps, {"steps": pa.list_(pa.string())})

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = START

        def edits(rows: list[tuple], first: bool) -> list[tuple]:
            nonlocal state
            state, found = START if first else state, []
            for role, steps in rows:
                own, roles = steps[state][:-1], []
                for edit in own.replace("D", ""):
                    following, due = NEEDED[state]
                    roles.append(role if edit == "K" else due)
                    state = SYSTEM if edit == "K" and role[0] == "s" else following
                found.append((own, roles))
            return found

        yield from _with_column(batches, ["role", "steps"], edits, {"edits": pa.string(), "roles": pa.list_(pa.string())})

    found = with_faults(turns.repartition("conv_id"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in found.schema) + ", steps array<string>"
    planned = found.sortWithinPartitions(*reverse).mapInArrow(plan, schema)
    return planned.sortWithinPartitions(*order).mapInArrow(follow, f"{schema}, edits string, roles array<string>").drop("steps", "copy")


def audits(turns: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """One row for each conversation of ``turns``: its faults, its repair and a digest of the result.

    ``gaps`` counts the numbers missing between its first and last turn, ``illegal``
    the neighbours that may not follow each other, ``audit`` holds all edits in order
    and ``repaired_sha256`` the digest of the repaired turns as lines ``role:text``.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, done = None, []
        for batch in batches:
            for row in zip(*(batch[name].to_pylist() for name in ("conv_id", "turn", "role", "text", "fault", "edits", "roles"))):
                if current is None or row[0] != current.conversation:
                    if current:
                        done.append(current.row())
                    current = _Audit(row[0], costs)
                current.add(*row[1:])
            if done:
                yield _table(done, batch.schema.field("conv_id").type)
                done = []
        if current:
            yield _table([current.row()], batch.schema.field("conv_id").type)

    return repaired_turns(turns, costs).mapInArrow(scan, (
        f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, gaps long, blank long, duplicate long, truncated long, "
        "illegal long, cost long, audit string, repaired_sha256 string"
    ))


def _table(rows: list[dict], key: pa.DataType) -> pa.RecordBatch:
    text = ("audit", "repaired_sha256")
    kinds = {name: key if name == "conv_id" else pa.string() if name in text else pa.int64() for name in rows[0]}
    return pa.RecordBatch.from_pylist(rows, pa.schema(kinds.items()))


class _Audit:
    """What is known of a conversation after each of its turns."""

    def __init__(self, conversation, costs: Costs):
        self.conversation, self.costs, self.edits, self.digest = conversation, costs, [], sha256()
        self.first = self.last = self.role = None
        self.lines = False
        self.count = dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal", "cost"), 0)

    def add(self, turn, role: str, text: str, fault: str | None, edits: str, roles: list[str]) -> None:
        if turn is not None:
            if self.last is not None and turn > self.last:
                self.count["gaps"] += turn - self.last - 1
            self.last = turn
        if fault:
            self.count[fault] += 1
        if self.role is not None and self.role + role[:1] not in ("su", "ua", "au"):
            self.count["illegal"] += 1
        self.role = role[:1]
        self.edits.append(edits)
        kept = iter(roles)
        for edit in edits:
            self.count["cost"] += {"I": self.costs.insert, "D": self.costs.delete, "R": self.costs.rerole, "K": 0}[edit]
            if edit != "D":
                self.count["cost"] += self.costs.truncated if edit != "I" and fault == "truncated" else 0
                line = f"{next(kept)}:{'' if edit == 'I' else text}"
                self.digest.update((f"\n{line}" if self.lines else line).encode())
                self.lines = True

    def row(self) -> dict:
        return {
            "conv_id": self.conversation, **self.count, "audit": "".join(self.edits), "repaired_sha256": self.digest.hexdigest(),
        }
