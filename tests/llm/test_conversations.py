"""Conversation repair against an exhaustive search. All turns are made up for the tests."""

import hashlib
import random
import re

from ledgerspark.llm import conversation_repair as repair


def exhaustive(turns):
    """Cost and edits of the best repair among all that insert at most two turns in a row."""
    best = (99, "")

    def go(i, roles, cost, edits, inserted):
        nonlocal best
        if cost > best[0]:
            return
        if 2 * i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best, (cost, edits))
        if inserted < 2:
            for role in "ua":
                go(i, roles + role, cost + 3, edits + "I", inserted + 1)
        if 2 * i < len(turns):
            role, fault = turns[2 * i:2 * i + 2]
            go(i + 1, roles, cost + 4, edits + "D", 0)
            if fault not in "bd":
                extra = 3 if fault == "t" else 0
                go(i + 1, roles + role, cost + extra, edits + "K", 0)
                for new in "ua":
                    go(i + 1, roles + new, cost + extra + 3, edits + "R", 0)

    go(0, "", 0, "", 0)
    return best


def test_cheapest_edits_equal_exhaustive_search():
    rng = random.Random(6)
    for _ in range(300):
        turns = "".join(rng.choice("suuaa-") + rng.choice("   btd") for _ in range(rng.randint(0, 5)))
        assert repair.cheapest_edits(turns) == exhaustive(turns), turns


def test_conversations_are_repaired(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "user", "Still there?"), (1, 3, "assistant", "Yes!"),
            (2, 5, "system", "Be kind."), (2, 6, "user", "No end"), (2, 6, "user", "No end"), (2, 7, "assistant", "Fine. \n"),
            (3, None, None, None), (4, None, "assistant", "First."), (4, 0, "user", "Second."), (None, 0, "user", "Nobody?"),
            (5, 0, "tool", "x.")]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, position string")
    diagnosed = repair.diagnose(turns)
    plans = repair.plan_repairs(diagnosed)
    got = {r["conv_id"]: (r["gaps"], r["blank"], r["duplicate"], r["truncated"], r["illegal"], r["cost"], r["audit"]) for r in plans.collect()}
    assert got == {1: (1, 0, 0, 0, 1, 3, "KIKK"), 2: (0, 0, 1, 1, 1, 7, "KKDK"), 3: (0, 1, 0, 0, 0, 4, "D"),
                   4: (0, 0, 0, 0, 0, 6, "IKKI"), None: (0, 0, 0, 0, 0, 3, "KI"), 5: (0, 0, 0, 0, 0, 4, "D")}
    fixed = repair.repaired_turns(diagnosed, plans)
    lines = {}
    for r in sorted(fixed.collect(), key=lambda r: r["place"]):
        lines.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    assert lines[1] == ["user:Hi.", "assistant:", "user:Still there?", "assistant:Yes!"]
    assert lines[4] == ["user:", "assistant:First.", "user:Second.", "assistant:"]
    digests = {r["conv_id"]: r["sha256"] for r in repair.conversation_digests(fixed).collect()}
    assert digests == {i: hashlib.sha256("\n".join(t).encode()).hexdigest() for i, t in lines.items()}
    assert repair.plan_repairs(repair.diagnose(turns.limit(0))).count() == 0
