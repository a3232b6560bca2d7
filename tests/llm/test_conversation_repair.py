"""Repair of conversations against a search over all edits; the turns are made up for these tests."""

import hashlib
import random

from hashflow.llm.conversation_repair import Turn, cheapest_edits, repair_conversations, repair_report

NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest_of_all(turns):
    """(cost, letters) by trying every edit from every turn and last role, from the cheapest partial repair on."""
    import heapq

    todo, seen = [(0, "", 0, "")], set()
    while True:
        cost, letters, i, last = heapq.heappop(todo)
        if i == len(turns) and last in ("", "a"):
            return cost, letters
        if (i, last) in seen:
            continue
        seen.add((i, last))
        spoken = "a" if last == "u" else "u"
        heapq.heappush(todo, (cost + 5, letters + "I", i, spoken))
        if i < len(turns):
            initial, fault = turns[i]
            heapq.heappush(todo, (cost + 2, letters + "D", i + 1, last))
            if fault not in ("blank", "duplicate"):
                extra = 5 if fault == "truncated" else 0
                heapq.heappush(todo, (cost + 1 + extra, letters + "R", i + 1, spoken))
                if initial and initial in NEXT[last]:
                    heapq.heappush(todo, (cost + extra, letters + "K", i + 1, initial))


def test_edits_are_the_cheapest_and_first_in_order():
    rng = random.Random(3)
    for n in [*range(12)] * 30 + [63, 64, 65, 130, 200] * 3:
        turns = [Turn(rng.choice("suauaua ux"), rng.choice([None] * 8 + ["blank", "duplicate", "truncated"])) for _ in range(n)]
        assert cheapest_edits(turns) == cheapest_of_all(turns)[1], turns


def test_edits_of_a_very_long_conversation():
    turns = [Turn("ua"[i % 2], None) for i in range(40_001)]
    assert cheapest_edits(turns) == "K" * 40_000 + "D"


def test_repaired_turns_and_report(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello."), (1, 5, "user", "Bye."),
        (2, 0, "user", "Two?"), (2, 0, "user", "Two?"), (2, None, None, None), (2, 1, "user", "Yes, two."),
        (3, 0, "user", "And then"), (4, None, "assistant", " \t"),
    ]
    edits = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    repaired = {}
    for r in sorted(edits.collect(), key=lambda r: (r.conv_id, r.step)):
        repaired.setdefault(r.conv_id, []).append((r.edit, r.role, r.text, r.fault))
    assert [x[:2] for x in repaired[1]] == [("K", "system"), ("K", "user"), ("K", "assistant"), ("D", "user")]
    assert repaired[2] == [("D", "", "", "blank"), ("K", "user", "Two?", None), ("D", "user", "Two?", "duplicate"),
                           ("R", "assistant", "Yes, two.", None)]
    report = {r.conv_id: tuple(r)[1:] for r in repair_report(edits).collect()}
    assert report[1] == (2, 0, 0, 0, 0, 2, "KKKD", hashlib.sha256(b"system:Be kind.\nuser:Hello?\nassistant:Hello.").hexdigest())
    assert report[2] == (0, 1, 1, 0, 3, 5, "DKDR", hashlib.sha256(b"user:Two?\nassistant:Yes, two.").hexdigest())
    nothing = hashlib.sha256(b"").hexdigest()
    assert report[3] == (0, 0, 0, 1, 0, 2, "D", nothing)
    assert report[4] == (0, 1, 0, 0, 0, 2, "D", nothing)


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string, step string, id string")
    assert repair_report(repair_conversations(empty)).collect() == []
