"""Conversations brought back into a structure that models can be trained on.

A whole conversation begins with a system turn or not, and then user and assistant
take turns, the assistant last. Logs lose turns, repeat them, empty them, cut them
short or name the wrong role. The repair is the cheapest list of edits that makes a
conversation whole: keep a turn, give it another role, delete it or insert an empty
one. Of equally cheap lists the first in the alphabet of their initials is taken.

The search is Hirschberg's: what has been read so far is one of four states (nothing
yet, or the role of the last turn). A vector of the cheapest costs for each state
runs forward from the beginning and another backward from the end. They meet in the
middle, where the cheapest sum gives the state, and each half is solved in the same
way. That needs no table of all turns and states, only the turns themselves.

Long conversations are cut into pieces of a fixed number of turns. The vectors of
each piece for every state that it may begin in are computed on their own, the
states at the borders follow from them, and then all pieces are repaired at once.
Texts stay in Spark: the search sees two letters for each turn.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache, lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

from feedline.functions.tokens import ASCII_WHITESPACE
from feedline.llm.tables import keep
from feedline.operators.aggregates import with_sorted_position

#: Turns in a piece.
PIECE = 4096
#: What each edit costs; a truncated turn that stays costs ``TRUNCATED`` more.
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
#: The states: nothing yet, after a system, a user and an assistant turn.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
#: The state after a turn that is kept, by the state before it and the role's initial.
FOLLOWING = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
#: Empty turns that complete a conversation after each state.
MISSING = {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}

#: For each state the cheapest cost and the place of its edits among those of all
#: states in alphabetical order; None for a state that cannot be reached.
Front = tuple[tuple[int, int] | None, ...]


def answering(state: int) -> int:
    """The state after an inserted or renamed turn, whose role follows from the one before."""
    return ASSISTANT if state == USER else USER


@cache
def edits(initial: str, fault: str) -> list[list[tuple[int, str] | None]]:
    """For each state before a turn and after it the cheapest cost and the initials of
    the edits: inserted turns, then what happens to the turn."""
    table: list[list] = [[None] * 4 for _ in STATES]
    extra = TRUNCATED if fault == "t" else 0
    for before in STATES:
        state = before
        for inserted in range(3):
            found = [(DELETE, "D", state)]
            if fault not in "bd":
                found.append((REROLE + extra, "R", answering(state)))
                if (state, initial) in FOLLOWING:
                    found.append((KEEP + extra, "K", FOLLOWING[state, initial]))
            for cost, letter, after in found:
                option = (INSERT * inserted + cost, "I" * inserted + letter)
                table[before][after] = min(table[before][after] or option, option)
            state = answering(state)
    return table


@lru_cache(1 << 16)
def _step(front: Front, initial: str, fault: str) -> tuple[int, Front]:
    table = edits(initial, fault)
    best = [
        min(
            (front[a][0] + table[a][b][0], front[a][1], table[a][b][1])
            for a in STATES
            if front[a] and table[a][b]
        )
        if any(front[a] and table[a][b] for a in STATES)
        else None
        for b in STATES
    ]
    # Edits end in that of a turn, so none is the beginning of another and places decide.
    places = sorted(found[1:] for found in best if found)
    least = min(found[0] for found in best if found)
    return least, tuple((found[0] - least, places.index(found[1:])) if found else None for found in best)


def forward(initials: str, faults: str, before: int) -> Front:
    """The vector after all turns for edits that begin in the state ``before``."""
    front: Front = tuple((0, 0) if state == before else None for state in STATES)
    total = 0
    for initial, fault in zip(initials, faults):
        more, front = _step(front, initial, fault)
        total += more
    return tuple((found[0] + total, found[1]) if found else None for found in front)


@lru_cache(1 << 16)
def _step_back(costs: tuple, initial: str, fault: str) -> tuple[int, tuple]:
    table = edits(initial, fault)
    found = [
        min((table[a][b][0] + costs[b] for b in STATES if table[a][b] and costs[b] is not None), default=None)
        for a in STATES
    ]
    least = min(cost for cost in found if cost is not None)
    return least, tuple(None if cost is None else cost - least for cost in found)


def backward(initials: str, faults: str, after: int) -> tuple[int | None, ...]:
    """For each state before the turns the cheapest cost of reaching ``after``, less a constant."""
    costs = tuple(0 if state == after else None for state in STATES)
    for initial, fault in zip(reversed(initials), reversed(faults)):
        _, costs = _step_back(costs, initial, fault)
    return costs


def cheapest_edits(initials: str, faults: str, before: int, after: int) -> str:
    """The initials of the cheapest edits that lead from one state to another."""
    if len(initials) < 2:
        return edits(initials, faults)[before][after][1] if initials else ""
    half = len(initials) // 2
    ahead = forward(initials[:half], faults[:half], before)
    behind = backward(initials[half:], faults[half:], after)
    reached = [state for state in STATES if ahead[state] and behind[state] is not None]
    middle = min(reached, key=lambda state: (ahead[state][0] + behind[state], ahead[state][1]))
    return cheapest_edits(initials[:half], faults[:half], before, middle) + cheapest_edits(
        initials[half:], faults[half:], middle, after
    )


def border_states(pieces: Sequence[Sequence[Front]]) -> tuple[int, list[int]]:
    """The cost of the cheapest edits of a conversation, and the states before its first
    piece, between pieces and at the end. ``pieces`` has for each piece the vectors for
    every state before it."""
    front: Front = ((0, 0), None, None, None)
    came_from = []
    for piece in pieces:
        best = {
            b: min((front[a][0] + piece[a][b][0], front[a][1], piece[a][b][1], a) for a in STATES if front[a] and piece[a][b])
            for b in STATES
            if any(front[a] and piece[a][b] for a in STATES)
        }
        places = sorted(found[1:3] for found in best.values())
        front = tuple((best[b][0], places.index(best[b][1:3])) if b in best else None for b in STATES)
        came_from.append({b: found[3] for b, found in best.items()})
    total = {state: front[state][0] + INSERT * MISSING[state] for state in STATES if front[state]}
    states = [min(total, key=lambda state: (total[state], front[state][1]))]
    cost = total[states[0]]
    for piece in reversed(came_from):
        states.append(piece[states[-1]])
    return cost, states[::-1]


def is_blank(text: Column) -> Column:
    return F.btrim(text, F.lit(ASCII_WHITESPACE)) == ""


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``conversation, turn, role, text, place, initial, fault``, kept for several uses.

    ``place`` numbers all turns in the order of conversation, turn (null first), role
    and text. ``fault`` is ``b`` for a blank text, else ``d`` where role and text occur
    earlier in the conversation, else ``t`` where the text does not end in a full stop,
    exclamation or question mark, else ``-``.
    """
    named = turns.where("conversation is not null").select(
        "conversation", "turn", *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    )
    placed = with_sorted_position(named, ["conversation", "turn", "role", "text"], out="place")
    content = [F.xxhash64("role", "text").alias("content"), F.hash("text", "role").alias("check")]
    firsts = (
        placed.where(~is_blank(F.col("text")))
        .groupBy("conversation", *content)
        .agg(F.min("place").alias("place"))
        .select("place", F.lit(True).alias("first"))
    )
    ending = F.substring(F.rtrim("text", F.lit(ASCII_WHITESPACE)), -1, 1)
    fault = (
        F.when(is_blank(F.col("text")), "b").when(F.col("first").isNull(), "d").when(~ending.isin(*".!?"), "t").otherwise("-")
    )
    initial = F.when(F.col("role") == "", " ").otherwise(F.substring("role", 1, 1))
    return keep(placed.join(firsts, "place", "left").select(*placed.columns, initial.alias("initial"), fault.alias("fault")))


@F.pandas_udf(ArrayType(ArrayType(ArrayType(IntegerType()))))
def piece_vectors(initials: pd.Series, faults: pd.Series) -> pd.Series:
    """The vectors of a piece for every state before it."""
    vectors = ([forward(i, f, before) for before in STATES] for i, f in zip(initials, faults))
    return pd.Series([[[list(found) if found else None for found in front] for front in piece] for piece in vectors])


@F.pandas_udf(StructType().add("cost", LongType()).add("states", ArrayType(IntegerType())))
def borders(vectors: pd.Series) -> pd.DataFrame:
    read = lambda piece: [[None if found is None else tuple(found) for found in front] for front in piece]
    return pd.DataFrame([border_states(list(map(read, pieces))) for pieces in vectors], columns=["cost", "states"])


@F.pandas_udf(StringType())
def piece_edits(initials: pd.Series, faults: pd.Series, before: pd.Series, after: pd.Series) -> pd.Series:
    return pd.Series([cheapest_edits(*piece) for piece in zip(initials, faults, before, after)], dtype=object)


def repair_plan(numbered: DataFrame, piece: int = PIECE) -> DataFrame:
    """``conversation, cost, number, place, initials, faults, edits`` for each piece.

    ``cost`` is that of the whole conversation, ``number`` counts its pieces from 0,
    ``place`` is that of the piece's first turn. ``edits`` has a letter for each edit:
    K for a turn that is kept, R for one with a new role, D for a deleted and I for an
    inserted one.
    """
    letters = F.sort_array(F.collect_list(F.struct("place", "initial", "fault")))
    pieces = numbered.groupBy("conversation", F.floor(F.col("place") / piece).alias("block")).agg(letters.alias("turns"))
    joined = lambda name: F.array_join(F.transform("turns", lambda turn: turn[name]), "").alias(f"{name}s")
    lettered = pieces.select("conversation", F.get("turns", F.lit(0))["place"].alias("place"), joined("initial"), joined("fault"))
    read = lettered.select("*", piece_vectors("initials", "faults").alias("vectors"))
    whole = read.groupBy("conversation").agg(
        F.sort_array(F.collect_list(F.struct("place", "initials", "faults", "vectors"))).alias("pieces")
    )
    solved = whole.select("conversation", "pieces", borders(F.col("pieces.vectors")).alias("best"))
    single = solved.select("conversation", "best.*", F.posexplode("pieces").alias("number", "piece"))
    state = lambda at: F.get("states", F.col("number") + at)
    dealt = single.select(
        "conversation", "cost", "number", "piece.place", "piece.initials", "piece.faults",
        state(0).alias("before"), state(1).alias("after"), (F.size("states") == F.col("number") + 2).alias("last"),
    ).repartition("conversation", "number")
    missing = F.when(F.col("last"), F.element_at(F.array(*(F.lit("I" * MISSING[s]) for s in STATES)), F.col("after") + 1))
    letters = F.concat(piece_edits("initials", "faults", "before", "after"), F.coalesce(missing, F.lit("")))
    return keep(dealt.select("conversation", "cost", "number", "place", "initials", "faults", "before", letters.alias("edits")))


EDIT = StructType().add("place", LongType()).add("step", IntegerType()).add("edit", StringType()).add("role", StringType())


@F.pandas_udf(ArrayType(EDIT))
def listed_edits(edits: pd.Series, initials: pd.Series, before: pd.Series, place: pd.Series) -> pd.Series:
    """Each edit of a piece with the place of the turn that it concerns or comes before,
    and the role that it gives to a renamed or inserted turn."""
    found = []
    for letters, roles, state, at in zip(edits, initials, before, place):
        rows, turn, step = [], 0, 0
        for letter in letters:
            if letter in "RI":
                state = answering(state)
            elif letter == "K":
                state = FOLLOWING[state, roles[turn]]
            new_role = {USER: "user", ASSISTANT: "assistant"}[state] if letter in "RI" else None
            rows.append({"place": at + turn, "step": step, "edit": letter, "role": new_role})
            turn, step = (turn, step + 1) if letter == "I" else (turn + 1, 0)
        found.append(rows)
    return pd.Series(found, dtype=object)


def edited_turns(numbered: DataFrame, plan: DataFrame) -> DataFrame:
    """``conversation, place, step, edit, turn, role, text, fault`` for every edit of a plan."""
    listed = listed_edits("edits", "initials", "before", "place")
    edits = plan.select("conversation", F.explode(listed).alias("made")).select(
        "conversation", "made.place", "made.step", "made.edit", F.col("made.role").alias("new_role")
    )
    turns = numbered.select("place", "turn", "role", "text", "fault")
    found = edits.where("edit != 'I'").join(turns, "place")
    changed = found.withColumn("role", F.coalesce("new_role", "role"))
    inserted = edits.where("edit = 'I'").select("conversation", "place", "step", "edit", F.col("new_role").alias("role"), F.lit("").alias("text"))
    columns = ["conversation", "place", "step", "edit", "turn", "role", "text", "fault"]
    return changed.select(columns).unionByName(inserted, allowMissingColumns=True)


def repair_conversations(turns: DataFrame, piece: int = PIECE) -> DataFrame:
    """Every edit that makes the conversations of ``turns`` whole.

    ``turns`` has ``conversation``, ``turn``, ``role`` and ``text``; the result also has
    ``edit`` (K, R, D or I, as in ``repair_plan``), ``fault`` and the order ``place, step``.
    Without the rows whose edit is D it holds the repaired conversations. Inserted turns
    have an empty text and no number.

    Turns without a number come first, and those with equal numbers go by role and text.
    A null or blank text is deleted, as is a repeat of an earlier turn; a null or empty
    role fits nowhere. Rows without a conversation are left out, and other columns are
    ignored. A conversation of which nothing is worth keeping is deleted turn by turn.
    """
    numbered = numbered_turns(turns)
    return edited_turns(numbered, repair_plan(numbered, piece))
