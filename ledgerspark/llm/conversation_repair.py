"""Repair of chat conversations whose structure is damaged.

A conversation is sound if its turns are, after an optional system turn, pairs
of a user and an assistant turn. The cheapest edits that make it so are a
shortest path through a lattice of places in the conversation and of what the
last kept turn was; it is searched from both ends at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush
from math import inf

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACE = r"\x20\x09-\x0D"
# What the last turn was, and what each state allows next: role initial and following state.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
ROLES = {USER: "user", ASSISTANT: "assistant"}
# Costs of the edits; keeping a turn is free.
RENAME, INSERT, DELETE, TRUNCATED = 3, 3, 4, 3


@lru_cache(maxsize=None)
def steps(role: str, fault: str) -> tuple[tuple[int, int, str, int], ...]:
    """What can be done with a turn: (state before, state after, edit, cost).
    Blank (b) and duplicate (d) turns must go; a truncated one (t) costs extra
    if it stays."""
    found = [(state, state, "D", DELETE) for state in NEXT]
    if fault not in "bd":
        extra = TRUNCATED if fault == "t" else 0
        for state, allowed in NEXT.items():
            for initial, after in allowed.items():
                if initial == role:
                    found.append((state, after, "K", extra))
                if after in ROLES:
                    found.append((state, after, "R", RENAME + extra))
    return tuple(found)


INSERTS = tuple((state, after, "I", INSERT) for state, allowed in NEXT.items() for after in allowed.values() if after in ROLES)


@lru_cache(maxsize=100_000)
def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and edits, in order, of the cheapest repair; of several equally
    cheap ones the least in ASCII order.

    ``turns`` has two characters per turn: the initial of its role and its
    fault (b, d, t, or a space for none). Edits are Keep, Rename, Delete and
    Insert, by their initials.
    """
    n = len(turns) // 2
    at_turn = [steps(turns[2 * i], turns[2 * i + 1]) for i in range(n)]

    def onward(place: int, state: int) -> Iterator[tuple[int, int, str, int]]:
        """Edges out of a node: (place, state, edit, cost)."""
        yield from ((place, after, edit, cost) for before, after, edit, cost in INSERTS if before == state)
        if place < n:
            yield from ((place + 1, after, edit, cost) for before, after, edit, cost in at_turn[place] if before == state)

    def back(place: int, state: int) -> Iterator[tuple[int, int, str, int]]:
        """Edges into a node, from their other end."""
        yield from ((place, before, edit, cost) for before, after, edit, cost in INSERTS if after == state)
        if place:
            yield from ((place - 1, before, edit, cost) for before, after, edit, cost in at_turn[place - 1] if after == state)

    # Forward and reverse search: heap, least known cost of each node, finished nodes, edges.
    sides = (([(0, 0, START)], {(0, START): 0}, set(), onward),
             ([(0, n, START), (0, n, ASSISTANT)], {(n, START): 0, (n, ASSISTANT): 0}, set(), back))
    total = inf
    # Both searches go on until no path of the least total cost can be left unseen.
    while all(side[0] for side in sides) and sides[0][0][0][0] + sides[1][0][0][0] <= total:
        k = int(sides[1][0][0][0] < sides[0][0][0][0])
        heap, known, finished, edges = sides[k]
        others = sides[1 - k][1]
        cost, place, state = heappop(heap)
        if (place, state) in finished:
            continue
        finished.add((place, state))
        total = min(total, cost + others.get((place, state), inf))
        for to_place, to_state, _, more in edges(place, state):
            if cost + more < known.get((to_place, to_state), inf):
                known[to_place, to_state] = cost + more
                heappush(heap, (cost + more, to_place, to_state))

    # What a cheapest path still costs from each node on one: known behind the
    # crossings, and carried back from them to the start.
    (_, spent, reached, _), (_, left, closed, _) = sides
    closed |= {(n, START), (n, ASSISTANT)}
    rest = {node: left[node] for node in closed}
    todo = [node for node in reached if node in closed and spent[node] + left[node] == total]
    for node in reached - closed:
        if any((p, s) in closed and spent[node] + more + left[p, s] == total for p, s, _, more in onward(*node)):
            rest[node] = total - spent[node]
            todo.append(node)
    while todo:
        node = todo.pop()
        for p, s, _, more in back(*node):
            if (p, s) in reached and (p, s) not in rest and spent[p, s] + more == spent[node]:
                rest[p, s] = total - spent[p, s]
                todo.append((p, s))
    edits, node, due = [], (0, START), total
    while node[0] < n or node[1] not in (START, ASSISTANT):
        edit, more, node = min((edit, more, (p, s)) for p, s, edit, more in onward(*node) if rest.get((p, s)) == due - more)
        edits.append(edit)
        due -= more
    return total, "".join(edits)


def kept_turns(turns: str, edits: str) -> list[dict]:
    """The turns after the edits: number of the old turn (null if inserted)
    and new role (null if unchanged)."""
    rows, old, state = [], 0, START
    for edit in edits:
        old += edit != "I"
        if edit != "D":
            state = NEXT[state][turns[2 * old - 2]] if edit == "K" else USER if USER in NEXT[state].values() else ASSISTANT
            rows.append({"position": None if edit == "I" else old, "new_role": None if edit == "K" else ROLES[state]})
    return rows


def diagnose(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) with their position, first fault
    and whether their role may not follow the one before.

    Turns stand in order of ``turn`` (null first), then role and text. Null
    roles and texts count as one space. A turn is blank if it has nothing but
    white space, duplicate if its role and text occurred earlier in the
    conversation, truncated if its last other character does not end a
    sentence.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("position")
    initial = F.when(F.col("role").rlike("^[sua]"), F.substring("role", 1, 1)).otherwise("-")
    fault = (F.when(~F.col("text").rlike(f"[^{SPACE}]"), "b").when(F.row_number().over(same) > 1, "d")
             .when(~F.col("text").rlike(rf"[.!?][{SPACE}]*\z"), "t").otherwise(" "))
    return (turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
            .withColumn("initial", initial)
            .withColumns({"position": F.row_number().over(order),
                          "illegal": ~F.concat(F.lag("initial").over(order), "initial").isin("su", "ua", "au"),
                          "new_turn": F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(order))})
            .withColumn("fault", fault))


def plan_repairs(diagnosed: DataFrame) -> DataFrame:
    """One row per conversation: (conv_id, gaps, blank, duplicate, truncated,
    illegal, cost, audit, kept).

    ``gaps`` counts missing turn numbers, the next four the turns with that
    trouble; ``audit`` lists the initials of the cheapest edits and ``kept``
    what is left. Only two characters per turn are brought together.
    """
    @F.pandas_udf("cost long, audit string, kept array<struct<position: int, new_role: string>>")
    def plan(turns: pd.Series) -> pd.DataFrame:
        edits = [cheapest_edits(t) for t in turns]
        return pd.DataFrame({"cost": [cost for cost, _ in edits], "audit": [audit for _, audit in edits],
                             "kept": [kept_turns(t, audit) for t, (_, audit) in zip(turns, edits)]})

    listed = F.sort_array(F.collect_list(F.struct("position", F.concat("initial", "fault").alias("code"))))
    counts = {"blank": F.col("fault") == "b", "duplicate": F.col("fault") == "d", "truncated": F.col("fault") == "t",
              "illegal": F.col("illegal")}
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn")
    return (diagnosed.groupBy("conv_id")
            .agg(F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"), *[F.count_if(c).alias(n) for n, c in counts.items()],
                 F.array_join(F.transform(listed, lambda t: t["code"]), "").alias("turns"))
            .withColumn("plan", plan("turns")).select("*", "plan.*").drop("turns", "plan"))


def repaired_turns(diagnosed: DataFrame, plans: DataFrame) -> DataFrame:
    """(conv_id, place, turn, role, text): the conversations after their
    repair. Inserted turns have an empty text and no old turn number."""
    kept = (plans.select(F.col("conv_id").alias("of"), F.posexplode("kept").alias("place", "kept"))
            .select("of", "place", F.col("kept.position").alias("old"), "kept.new_role"))
    return (kept.join(diagnosed, F.col("of").eqNullSafe(F.col("conv_id")) & (F.col("old") == F.col("position")), "left")
            .select(F.col("of").alias("conv_id"), "place", "turn", F.coalesce("new_role", "role").alias("role"),
                    F.coalesce("text", F.lit("")).alias("text")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256) of the lines ``role:text`` of each conversation in
    order of ``place``. Turns pass one by one, so a conversation of any
    length needs no more memory than its longest stretch of rows."""
    def digests(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, digest = None, None
        for batch in batches:
            ready = []
            for conv_id, place, role, text in zip(batch["conv_id"], batch["place"], batch["role"], batch["text"]):
                if place == 0:
                    if digest:
                        ready.append((current, digest.hexdigest()))
                    current, digest = None if pd.isna(conv_id) else conv_id, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            yield pd.DataFrame(ready, columns=["conv_id", "sha256"])
        if digest:
            yield pd.DataFrame([(current, digest.hexdigest())], columns=["conv_id", "sha256"])

    id_type = turns.schema["conv_id"].dataType.simpleString()
    return (turns.select("conv_id", "place", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "place")
            .mapInPandas(digests, f"conv_id {id_type}, sha256 string"))
