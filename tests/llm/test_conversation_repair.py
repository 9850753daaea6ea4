"""Repairs equal the best of all possible edits on small conversations made up for the test."""

import hashlib
import random
import re

from pulseboard.llm.conversation_repair import fault_of, repair_conversations, repair_reports, repaired, report

EMPTY = hashlib.sha256(b"").hexdigest()


def cheapest(turns):
    """The least (cost, edits, roles) over every series of edits that ends in a sound conversation."""
    best = []

    def go(i, roles, cost, edits):
        if not re.fullmatch(r"(s?(ua)*u?)?", roles) or (best and cost > best[0][0]):
            return
        if i == len(turns) and re.fullmatch(r"(s?(ua)+)?", roles):
            best[:] = [min([*best, (cost, edits, roles)])]
        if not edits.endswith("II"):
            for role in "ua":
                go(i, roles + role, cost + 3, edits + "I")
        if i < len(turns):
            initial, fault = turns[i]
            go(i + 1, roles, cost + 4, edits + "D")
            if fault not in ("blank", "duplicate"):
                extra = 3 if fault else 0
                go(i + 1, roles + initial, cost + extra, edits + "K")
                for role in "ua":
                    go(i + 1, roles + role, cost + extra + 3, edits + "R")

    go(0, "", 0, "")
    return best[0]


def test_repairs_are_the_cheapest():
    rng = random.Random(1)
    for _ in range(300):
        turns, plain, seen = [], [], set()
        for i in range(rng.randint(0, 6)):
            said = rng.choice(["user", "assistant", "system", "user", "assistant", "tool"]), rng.choice(["a.", "b", "c!", " ", "d.", "e."])
            turns.append((1, i, *said, said in seen))
            plain.append((said[0][:1], fault_of(said[1], said in seen)))
            seen.add(said)
        got = list(repaired(turns, hold=rng.choice([1, 2, 3, 4096])))
        edits, roles = "".join(t[5] for t in got), "".join(t[6][:1] for t in got if t[6])
        assert (report(1, got)[6], edits, roles) == cheapest(plain)


def test_reports_of_odd_rows(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Yes."), (1, 1, "assistant", "Yes."), (1, 5, "assistant", "no end"),
        (2, None, None, None), (3, 0, "system", "Be kind."), (2**53 + 1, 0, "user", "Hm?"), (None, 0, "assistant", "So."),
    ]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, cost string")
    ids = spark.createDataFrame([(r[0],) for r in rows] + [(9,)], "conv_id long")
    got = {r["conv_id"]: r[1:] for r in repair_reports(turns, ids).collect()}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert got[1] == (3, 0, 1, 1, 2, 8, "KKDD", digest("user:Hi.\nassistant:Yes."))
    assert got[2] == (0, 1, 0, 0, 0, 4, "D", EMPTY)
    assert got[3] == (0, 0, 0, 0, 0, 4, "D", EMPTY)
    assert got[2**53 + 1] == (0, 0, 0, 0, 0, 3, "KI", digest("user:Hm?\nassistant:"))
    assert got[None] == (0, 0, 0, 0, 0, 3, "IK", digest("user:\nassistant:So."))
    assert got[9] == (0, 0, 0, 0, 0, 0, "", EMPTY)
    assert repair_conversations(turns.limit(0)).count() == 0
