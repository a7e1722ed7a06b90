"""Conversation repair against a search over all edits.  All turns are made up for the tests."""

import random
import re
from hashlib import sha256

from shelfwise.llm.conversations import COST, Repair, Turn, repair_conversations, repair_report

ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}
FAULTS = [None] * 6 + ["blank", "duplicate", "truncated"]


def cheapest(turns):
    """(cost, letters, roles) of the best of all edit lists, found by widening a table of all prefixes."""
    whole = re.compile("(s?(ua)+)?")
    best = {("", "", 0): 0}  # (letters, roles, turns read): cost
    found = []
    todo = list(best)
    limit = 4 * len(turns)  # deleting all
    while todo:
        letters, roles, read = todo.pop()
        cost = best[letters, roles, read]
        if read == len(turns) and whole.fullmatch(roles):
            found.append((cost, letters, roles))
        steps = [("I", r, 0, 3) for r in "ua"] if not letters.endswith("III") else []
        if read < len(turns):
            initial, fault = turns[read]
            steps.append(("D", "", 1, 4))
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                steps += [("K", initial, 1, extra), ("R", "u", 1, 3 + extra), ("R", "a", 1, 3 + extra)]
        for letter, role, taken, price in steps:
            new = (letters + letter, roles + role, read + taken)
            if cost + price <= limit and re.fullmatch("(s?(ua)*u?)?", new[1]) and new not in best:
                best[new] = cost + price
                todo.append(new)
    return min(found)


def test_repair_equals_a_search_over_all_edits():
    rng = random.Random(11)
    for _ in range(400):
        turns = [(rng.choice("ssuuuaaat"), rng.choice(FAULTS)) for _ in range(rng.randint(0, 6))]
        repair = Repair()
        edits = [e for k, (role, fault) in enumerate(turns) for e in repair.add(Turn(k, ROLES[role], "x", fault))] + repair.finish()
        cost = sum(COST[e[0]] + 3 * (e[3] == "truncated" and e[0] != "D") for e in edits)
        assert (cost, "".join(e[0] for e in edits), "".join(e[4][0] for e in edits if e[4])) == cheapest(turns), turns


def test_memory_is_bounded_where_later_turns_cannot_matter():
    repair, rng = Repair(), random.Random(12)
    pending = emitted = most = 0
    for k in range(20_000):
        fault = rng.choice(FAULTS)
        emitted += sum(e[0] != "I" for e in repair.add(Turn(k, ROLES["ua"[k % 2]], "x", fault)))
        most = max(most, k + 1 - emitted)
    assert most < 60
    # An unbroken run of one role stays open to its end, since its length decides the first edit.
    repair = Repair()
    edits = [e for k in range(5001) for e in repair.add(Turn(k, "user", "x", None))] + repair.finish()
    assert len(edits) == 5002 and sum(COST[e[0]] for e in edits) == 3 * 2501


def test_report_and_odd_rows(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "user", "Hello?"), (1, 4, "assistant", "Hi"),
        (2, None, None, "x."), (2, None, "user", None), (3, 5, "user", " \n"), (None, 1, "assistant", "Yes!"),
        (4, 1, "tool", "b."), (4, 1, "tool", "a."), (4, 1, "tool", "a."),
    ]
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, fault string")
    got = {r.conv_id: tuple(r)[1:] for r in repair_report(repair_conversations(table)).collect()}

    def sha(text):
        return sha256(text.encode()).hexdigest()

    assert got == {
        1: (1, 0, 1, 1, 1, 7, "KKDK", sha("system:Be brief.\nuser:Hello?\nassistant:Hi")),
        2: (0, 1, 0, 0, 1, 8, "DD", sha("")),
        3: (0, 1, 0, 0, 0, 4, "D", sha("")),
        None: (0, 0, 0, 0, 0, 3, "IK", sha("user:\nassistant:Yes!")),
        4: (0, 0, 1, 0, 2, 10, "RDR", sha("user:a.\nassistant:b.")),
    }
    assert repair_report(repair_conversations(table.limit(0))).count() == 0
