"""Cheapest repair of conversations whose turns are lost, repeated or out of turn.

A sound conversation has an optional system turn and then pairs of a user and
an assistant turn. For every conversation, a depth-first branch and bound
looks for the edits that lead there at the least cost:

======  ===================================================  ====
edit    what it does                                         cost
======  ===================================================  ====
Delete  drops a turn; blank and repeated turns must go       3
Insert  adds an empty user or assistant turn anywhere        2
Keep    leaves a turn as it is                               0
Rerole  makes a turn the user's or the assistant's           2
======  ===================================================  ====

A turn that stays though its text breaks off costs 1 more. The edits'
initials in order are the conversation's audit; of equally cheap repairs the
one with the least audit counts.

Turns are ordered by ``turn``, nulls first; turns of one number by role and
then by a digest of their text. A role is told by its first letter; a null
role fits nowhere, a null text is blank.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: What the repaired turns so far end with.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
COMPLETE = (NOTHING, ASSISTANT)
#: The only user or assistant turn that may follow each of these, as it is inserted or given a new role.
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: What a kept turn leads to, by its role's initial and what stands before it.
KEPT = {"s": (SYSTEM, None, None, None), "u": (USER, USER, None, USER), "a": (None, None, ASSISTANT, None)}
DELETE, INSERT, REROLE, BREAKS_OFF = 3, 2, 2, 1
#: Faults of a turn; the first that applies counts.
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
#: Turns searched at once. Longer conversations are searched part by part.
PART_TURNS = 1000
_LEGAL = {"su", "ua", "au"}


def _edits(turn: tuple[str, int], state: int) -> list[tuple[str, int, int]]:
    """``(initial, cost, new state)`` of each edit that uses up a turn of ``(role initial, fault)``."""
    initial, fault = turn
    if fault in (BLANK, DUPLICATE):
        return [("D", DELETE, state)]
    extra = BREAKS_OFF * (fault == TRUNCATED)
    found = [("D", DELETE, state), ("R", REROLE + extra, NEXT[state])]
    kept = KEPT[initial][state] if initial in KEPT else None
    return found if kept is None else [*found, ("K", extra, kept)]


#: All edits by turn and state; turns of any other role are looked up as "".
EDITS = {(initial, fault): [_edits((initial, fault), state) for state in range(4)] for initial in ("", *KEPT) for fault in range(4)}


def suffix_bounds(turns: Sequence[tuple[str, int]], ends: Sequence[int]) -> list[list[float]]:
    """For each turn and state, a bound that no repair of the turns from there on can undercut."""
    bound = [0.0 if state in ends else inf for state in range(4)]
    bounds = []
    for edits in [None, *map(EDITS.__getitem__, reversed(turns))]:
        if edits:
            bound = [min([cost + bound[new] for _, cost, new in edits[state]]) for state in range(4)]
        for _ in range(2):  # after two inserted turns the state is the same again
            for state in (USER, ASSISTANT, NOTHING, SYSTEM):
                bound[state] = min(bound[state], INSERT + bound[NEXT[state]])
        bounds.append(bound)
    return bounds[::-1]


def cheapest_edits(turns: Sequence[tuple[str, int]], start: int = NOTHING, ends: Sequence[int] = COMPLETE) -> tuple[float, str]:
    """The least ``(cost, audit)`` that leads from the state ``start`` to one of ``ends``."""
    bounds = suffix_bounds(turns, ends)
    best: tuple[float, str] = (inf, "")
    reached: dict[tuple[int, int], tuple[float, str]] = {}  # the best way to each turn and state so far
    stack = [(0, "", 0, start)]
    while stack:
        cost, audit, at, state = stack.pop()
        least = cost + bounds[at][state]
        if least == inf or (least, audit) > (best[0], best[1][:len(audit)]) or reached.get((at, state), (inf,)) <= (cost, audit):
            continue
        reached[at, state] = (cost, audit)
        if at == len(turns) and state in ends:
            best = min(best, (cost, audit))
        steps = [(cost + INSERT + bounds[at][NEXT[state]], "I", cost + INSERT, at, NEXT[state])]
        if at < len(turns):
            steps += [(cost + more + bounds[at + 1][new], edit, cost + more, at + 1, new) for edit, more, new in EDITS[turns[at]][state]]
        steps.sort(reverse=True)  # the most promising edit comes off the stack first
        stack += [(c, audit + edit, i, new) for _, edit, c, i, new in steps]
    return best


class Plan:
    """Faults and the cheapest edits of one conversation, whose turns come part by part."""

    def __init__(self) -> None:
        self.faults, self.illegal, self.first, self.last, self.numbers, self.before = [0] * 4, 0, None, None, 0, None
        self.turns: list[tuple[str, int]] = []
        self.ways = {NOTHING: (0, "")}  # cost and audit of the best way to each state

    def add(self, number: int | None, initial: str, fault: int) -> None:
        if len(self.turns) == PART_TURNS:
            self._search([(state,) for state in range(4)])
        self.turns.append((initial if initial in KEPT else "", fault))
        self.faults[fault] += 1
        self.illegal += self.before is not None and self.before + initial not in _LEGAL
        self.before = initial
        if number is not None and number != self.last:
            self.first = number if self.first is None else self.first
            self.last, self.numbers = number, self.numbers + 1

    def _search(self, ends: Sequence[tuple[int, ...]]) -> None:
        found = {}
        for end in ends:
            ways = [(cost + more, audit + edits) for start, (cost, audit) in self.ways.items()
                    for more, edits in [cheapest_edits(self.turns, start, end)] if more < inf]
            if ways:
                found[end[0]] = min(ways)
        self.turns, self.ways = [], found

    def result(self) -> tuple[int, int, int, int, int, int, str]:
        self._search([COMPLETE])
        cost, audit = self.ways[NOTHING]
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.numbers
        return gaps, *self.faults[BLANK:], self.illegal, cost, audit


def _ordered(turns: DataFrame) -> DataFrame:
    """Each conversation in one task, its turns in order."""
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "digest")


def _turns(conversations: DataFrame) -> DataFrame:
    return conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text", F.md5("text").alias("digest"))


def plan_repairs(conversations: DataFrame) -> DataFrame:
    """Faults and cheapest edits of each conversation of ``conversations(conv_id, turn, role, text)``.

    Returns ``(conv_id, gaps, blank, duplicate, truncated, illegal, cost,
    audit)``: turn numbers that are missing between the first and the last;
    turns without visible text, repeated from earlier in the conversation, or
    not ending with ``.``, ``!`` or ``?``; neighbours whose roles may not
    follow each other; and the repair. No text leaves the task that reads it,
    and a task holds ``PART_TURNS`` turns at a time, besides audits of one
    character a turn. An empty table has no plans; further columns are ignored.
    """
    seen = Window.partitionBy("conv_id", "role", "digest").orderBy(F.asc_nulls_first("turn"))
    ending = F.right(F.rtrim("text", F.lit(" \t\n\v\f\r")), F.lit(1))
    fault = (F.when(F.coalesce(F.col("ending"), F.lit("")) == "", BLANK)
             .when(F.row_number().over(seen) > 1, DUPLICATE)
             .when(~F.col("ending").isin(*".!?"), TRUNCATED).otherwise(SOUND))
    marks = _turns(conversations).select("conv_id", "turn", "role", "digest", ending.alias("ending")).select(
        "conv_id", "turn", "role", "digest", F.coalesce(F.substring("role", 1, 1), F.lit("")).alias("initial"), fault.alias("fault"))
    kind = dict(marks.dtypes)["conv_id"]
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan, own, done, id_type = None, None, [], None

        def ended() -> pa.RecordBatch:
            columns = list(zip(*done))
            done.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[0], id_type), *(pa.array(map(int, c), pa.int64()) for c in columns[1:7]), pa.array(columns[7])], names)

        for batch in batches:
            id_type = batch.schema.field(0).type
            for conv_id, number, initial, fault in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if plan is None or conv_id != own:
                    if plan:
                        done.append((own, *plan.result()))
                    plan, own = Plan(), conv_id
                plan.add(number, initial, fault)
            if len(done) >= 1000:
                yield ended()
        if plan:
            done.append((own, *plan.result()))
            yield ended()

    return _ordered(marks).select("conv_id", "turn", "initial", "fault").mapInArrow(
        run, f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def repaired_turns(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """``(conv_id, place, role, text)``: the turns of each conversation after the edits of its plan.

    ``place`` counts from 1. A conversation's turns follow each other in one
    partition, in order. One whose turns all go has no row.
    """
    turns = _turns(conversations).withColumn("audit", F.lit(None).cast("string"))
    # The plan comes before the turns: it has no number, role or digest.
    both = turns.unionByName(plans.select("conv_id", "audit"), allowMissingColumns=True)
    ordered = both.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("audit").isNull(), F.asc_nulls_first("turn"), "role", "digest")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, audit, at, state, place, out, schema = None, "", 0, NOTHING, 0, [], None

        def put(role: str | None, text: str | None) -> None:
            nonlocal place
            place += 1
            out.append((own, place, role, text))

        def insert() -> None:
            nonlocal at, state
            while audit[at: at + 1] == "I":
                at, state = at + 1, NEXT[state]
                put(ROLES[state], "")

        def ready() -> pa.RecordBatch:
            columns = list(zip(*out)) or [()] * 4
            out.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

        for batch in batches:
            schema = pa.schema([("conv_id", batch.schema.field(0).type), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])
            for conv_id, edits, role, text in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if edits is not None:
                    insert()  # what the conversation before ends with
                    own, audit, at, state, place = conv_id, edits, 0, NOTHING, 0
                    continue
                insert()
                edit, at = audit[at], at + 1
                if edit == "K":
                    state = KEPT[role[0]][state]
                    put(role, text)
                elif edit == "R":
                    state = NEXT[state]
                    put(ROLES[state], text)
            yield ready()
        insert()
        if out:
            yield ready()

    kind = dict(turns.dtypes)["conv_id"]
    return ordered.select("conv_id", "audit", "role", "text").mapInArrow(run, f"conv_id {kind}, place long, role string, text string")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``(conv_id, sha256)`` of the lines ``role:text`` of each conversation of :func:`repaired_turns`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, digest, id_type = None, None, None
        for batch in batches:
            id_type, ids, found = batch.schema.field(0).type, [], []
            for conv_id, place, role, text in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if place == 1:
                    if digest:
                        ids.append(own)
                        found.append(digest.hexdigest())
                    own, digest = conv_id, hashlib.sha256()
                digest.update(f"{chr(10) * (place > 1)}{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array(ids, id_type), pa.array(found, pa.string())], ["conv_id", "sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([own], id_type), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])

    return turns.mapInArrow(run, f"conv_id {dict(turns.dtypes)['conv_id']}, sha256 string")
