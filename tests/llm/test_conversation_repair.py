"""Repaired conversations against a search through all edits, on small made-up turns."""

import itertools
import random
import re

from feedline.llm import conversation_repair as repair

SCHEMA = "conversation int, turn int, role string, text string"


def brute_force(initials, faults, limit=2):
    """The cheapest edits of all: up to ``limit`` turns are inserted at each place."""
    choices = []
    for initial, fault in zip(initials, faults):
        extra = 5 if fault == "t" else 0
        row = [(2, "D", "")]
        if fault not in "bd":
            row += [(extra, "K", initial), (1 + extra, "R", "u"), (1 + extra, "R", "a")]
        choices.append(row)
    inserts = [c for n in range(limit + 1) for c in itertools.product("ua", repeat=n)]
    found = []
    for rows in itertools.product(*choices):
        for added in itertools.product(inserts, repeat=len(initials) + 1):
            roles = "".join("".join(new) + row[2] for new, row in zip(added, [*rows, (0, "", "")]))
            if re.fullmatch("(s?(ua)+)?", roles):
                cost = sum(row[0] for row in rows) + 5 * sum(map(len, added))
                found.append((cost, "".join("I" * len(new) + row[1] for new, row in zip(added, [*rows, (0, "", "")]))))
    return min(found)


def plain_search(initials, faults):
    """The cheapest edits, with the whole list of edits kept for each state."""
    best = {0: (0, "")}
    for initial, fault in zip(initials, faults):
        table = repair.edits(initial, fault)
        best = {
            after: min((cost + table[b][after][0], made + table[b][after][1]) for b, (cost, made) in best.items() if table[b][after])
            for after in repair.STATES
            if any(table[b][after] for b in best)
        }
    return min((cost + 5 * repair.MISSING[s], made + "I" * repair.MISSING[s]) for s, (cost, made) in best.items())


def in_pieces(initials, faults, size):
    cuts = range(0, len(initials), size)
    parts = [(initials[i : i + size], faults[i : i + size]) for i in cuts]
    cost, states = repair.border_states([[repair.forward(*part, s) for s in repair.STATES] for part in parts])
    made = "".join(repair.cheapest_edits(*part, a, b) for part, a, b in zip(parts, states, states[1:]))
    return cost, made + "I" * repair.MISSING[states[-1]]


def test_edits_equal_a_search_through_all():
    pick = random.Random(1)
    for n in range(1, 4):
        for _ in range(60):
            initials = "".join(pick.choice("suuaax") for _ in range(n))
            faults = "".join(pick.choice("---tbd") for _ in range(n))
            expected = brute_force(initials, faults)
            assert plain_search(initials, faults) == expected
            assert in_pieces(initials, faults, 10) == expected


def test_long_conversations_and_pieces_equal_the_plain_search():
    pick = random.Random(2)
    for n in (5, 8, 33, 150, 700):
        for size in (1, 7, n):
            initials = "".join(pick.choice("suuuaaax") for _ in range(n))
            faults = "".join(pick.choice("-----tbd") for _ in range(n))
            assert in_pieces(initials, faults, size) == plain_search(initials, faults)


def test_repaired_turns(spark):
    rows = [
        (1, 1, "system", "Be brief."), (1, 2, "user", "How far?"), (1, 2, "user", "How far?"), (1, 3, "assistant", "Two miles."),
        (1, 4, "user", " \n"), (1, 5, "user", "And back?"), (1, 6, "user", "The same."), (1, None, "system", "Hello."),
        (2, 1, "user", None), (2, 2, None, None), (3, 7, None, "Hi."), (3, 8, "user", "Hi!"), (None, 1, "user", "lost"),
        (4, 1, "user", "One."), (4, 2, "assistant", "Two"),
    ]
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "7 as place", "'x' as fault")
    for piece in (2, 4096):
        found = repair.repair_conversations(turns, piece).orderBy("place", "step").collect()
        edits = {c: "".join(r["edit"] for r in found if r["conversation"] == c) for c in (1, 2, 3, 4)}
        assert edits == {1: "DKKDKDKR", 2: "DD", 3: "RR", 4: "DD"}
        kept = [(r["turn"], r["role"], r["text"]) for r in found if r["conversation"] in (1, 3) and r["edit"] != "D"]
        assert kept == [
            (1, "system", "Be brief."), (2, "user", "How far?"), (3, "assistant", "Two miles."), (5, "user", "And back?"),
            (6, "assistant", "The same."), (7, "user", "Hi."), (8, "assistant", "Hi!"),
        ]
    assert repair.repair_conversations(turns.limit(0)).count() == 0


def test_inserted_turns_answer_the_one_before(spark):
    numbered = repair.numbered_turns(spark.createDataFrame([(1, 1, "system", "Be brief."), (1, 2, "user", "How far?")], SCHEMA))
    plan = spark.createDataFrame([(1, 1, "su", 0, "KIIKI")], "conversation int, place int, initials string, before int, edits string")
    found = repair.edited_turns(numbered, plan).orderBy("place", "step").collect()
    assert [(r["edit"], r["turn"], r["role"], r["text"]) for r in found] == [
        ("K", 1, "system", "Be brief."), ("I", None, "user", ""), ("I", None, "assistant", ""),
        ("K", 2, "user", "How far?"), ("I", None, "assistant", ""),
    ]
