"""Conversation repair against a search of all edits. All turns are made up for the tests."""

import hashlib
import re
from itertools import product

from hypothesis import given, settings, strategies as st

from sheetload.llm import conversations as C

TURNS = st.lists(st.tuples(st.sampled_from(["s", "u", "a", ""]), st.integers(0, 3)), max_size=4)


def cheapest_of_all(turns):
    """Tries every edit of every turn, with up to two turns inserted at each place."""
    found = []
    inserts = ["", "u", "a", "ua", "au"]

    def edits(initial, fault):
        yield "D", 3, ""
        if fault not in (C.BLANK, C.DUPLICATE):
            extra = fault == C.TRUNCATED
            yield "K", extra, initial or "?"
            yield "R", 2 + extra, "u"
            yield "R", 2 + extra, "a"

    for added in product(inserts, repeat=len(turns) + 1):
        for chosen in product(*(list(edits(*turn)) for turn in turns)):
            roles, audit = added[0], "I" * len(added[0])
            for (edit, _, role), more in zip(chosen, added[1:]):
                roles, audit = roles + role + more, audit + edit + "I" * len(more)
            if re.fullmatch("(s?(ua)+)?", roles):
                found.append((sum(cost for _, cost, _ in chosen) + 2 * sum(map(len, added)), audit))
    return min(found)


@settings(max_examples=60, deadline=None)
@given(TURNS)
def test_edits_are_the_cheapest_of_all(turns):
    assert C.cheapest_edits(turns) == cheapest_of_all(turns)


@settings(max_examples=100, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["s", "u", "a", "x"]), st.integers(0, 3)), max_size=40), st.integers(1, 7))
def test_parts_give_the_plan_of_the_whole(turns, size):
    def plan(part_turns):
        before, C.PART_TURNS = C.PART_TURNS, part_turns
        try:
            own = C.Plan()
            for i, (initial, fault) in enumerate(turns):
                own.add(i, initial, fault)
            return own.result()
        finally:
            C.PART_TURNS = before

    assert plan(size) == plan(1000)


SCHEMA = "conv_id long, turn long, role string, text string, audit int, digest string"


def _repaired(spark, rows):
    turns = spark.createDataFrame([(*row, 7, "x") for row in rows], SCHEMA)
    plans = C.plan_repairs(turns)
    fixed = C.repaired_turns(turns, plans)
    lines = {}
    for r in fixed.orderBy("conv_id", "place").collect():
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    digests = {r.conv_id: r.sha256 for r in C.conversation_digests(fixed).collect()}
    assert digests == {k: hashlib.sha256("\n".join(v).encode()).hexdigest() for k, v in lines.items()}
    return {r.conv_id: tuple(r)[1:] for r in plans.collect()}, lines


def test_faults_and_repaired_turns(spark):
    long = "word " * 50_000 + "end."
    plans, lines = _repaired(spark, [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Hi!"), (1, 4, "user", long),  # two numbers and an answer are missing
        (2, 0, "user", "A."), (2, 1, "assistant", "B"), (2, 1, "assistant", "B"),  # breaks off, then repeats
        (3, None, None, None), (3, None, "user", " \t"),  # nothing to keep
        (4, 0, "system", "S."), (4, 1, "user", "Q?"), (4, 2, "user", "R."),  # the answer has the wrong role
        (None, 0, "user", "No id."), (None, 1, "assistant", "None."),
    ])
    assert plans == {
        1: (2, 0, 0, 0, 0, 2, "KKKI"), 2: (0, 0, 1, 1, 1, 4, "KKD"), 3: (0, 2, 0, 0, 1, 6, "DD"),
        4: (0, 0, 0, 0, 1, 2, "KKR"), None: (0, 0, 0, 0, 0, 0, "KK")}
    assert lines == {1: ["user:Hello.", "assistant:Hi!", f"user:{long}", "assistant:"], 2: ["user:A.", "assistant:B"],
                     4: ["system:S.", "user:Q?", "assistant:R."], None: ["user:No id.", "assistant:None."]}


def test_no_conversations(spark):
    assert _repaired(spark, []) == ({}, {})
