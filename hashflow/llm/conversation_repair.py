"""Repair of broken conversations: the cheapest edits after which system, user and assistant take turns as they should.

A sound conversation is a system turn, if any, and then user and assistant in turn, ending with the assistant; or it has
no turns at all. Turns can be kept, given another role, deleted, or an empty one inserted. The cheapest edits are found by
iterative-deepening A*: a depth-first search tries edits in ASCII order of their letters and gives up a branch once its
cost and the least that must follow pass a bound; if no branch is accepted, the bound rises to the least that was refused.
What a refused state was found to cost at least is kept in a table, so no state is searched twice under one bound. The first
path accepted is the cheapest one, and of equals the one whose letters come first.

Long conversations are searched in stretches, the last one first, whose costs then bound those before, so time grows with
the number of turns. Each conversation passes through its task twice: once for marks of a few bytes a turn to search on, and
once to edit the texts one by one, so no task ever holds a conversation's texts.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STRETCH = 64  # turns searched at once
REROLE, DELETE, INSERT, UNFINISHED = 1, 2, 5, 5  # costs; the last is added for a truncated turn that stays

#: Where a role's initial leads from each state: 0 start, 1 after system, 2 after user, 3 after assistant.
_NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
_SOUND = (0, 3)  # states in which a conversation may end
_SPOKEN = tuple(next((x, after[x]) for x in "ua" if x in after) for after in _NEXT)  # what a new or changed turn must be

_BLANK = "\x20\x09\x0a\x0b\x0c\x0d"
EDITS = ("conv_id bigint, step bigint, edit string, turn bigint, role string, text string, role_before string, fault string, "
         "cost bigint")
_OUT = pa.schema([("conv_id", pa.int64()), ("step", pa.int64()), ("edit", pa.string()), ("turn", pa.int64()), ("role", pa.string()),
                  ("text", pa.string()), ("role_before", pa.string()), ("fault", pa.string()), ("cost", pa.int64())])


class Turn(NamedTuple):
    """What the search knows of a turn: its role's initial, and `blank`, `duplicate`, `truncated` or None."""

    initial: str
    fault: str | None


def _edits(turns: Sequence[Turn], i: int, state: int) -> Iterator[tuple[str, int, int, int]]:
    """(letter, cost, next turn, next state) of every edit at turn i, in ASCII order of the letters."""
    here = turns[i] if i < len(turns) else None
    if here:
        yield "D", DELETE, i + 1, state
    yield "I", INSERT, i, _SPOKEN[state][1]
    if here and here.fault not in ("blank", "duplicate"):
        extra = UNFINISHED if here.fault == "truncated" else 0
        if here.initial in _NEXT[state]:
            yield "K", extra, i + 1, _NEXT[state][here.initial]
        yield "R", REROLE + extra, i + 1, _SPOKEN[state][1]


def _deepen(turns: Sequence[Turn], least: array, i: int, state: int, stop: int) -> tuple[str, int]:
    """The cheapest edits from a turn and state until turn `stop` is reached, and the state there.

    `least` holds, for each turn and state, what the rest costs at least; at `stop` that is exact, and it becomes so for
    the state asked for.
    """
    while True:
        path = [(i, state, least[4 * i + state], _edits(turns, i, state))]  # a turn, its state, the cost left, untried edits
        letters, refused = [], [1 << 60]
        while path:
            at, now, left, untried = path[-1]
            if at == stop and (stop < len(turns) or now in _SOUND):
                return "".join(letters), now
            for letter, cost, then, after in untried:
                needed = cost + least[4 * then + after]
                if needed <= left:
                    path.append((then, after, left - cost, _edits(turns, then, after)))
                    letters.append(letter)
                    refused.append(1 << 60)
                    break
                refused[-1] = min(refused[-1], needed)
            else:
                path.pop()
                least[4 * at + now] = found = max(least[4 * at + now], refused.pop())
                if path:
                    letters.pop()
                    refused[-1] = min(refused[-1], found + path[-1][2] - left)


def cheapest_edits(turns: Sequence[Turn]) -> str:
    """The letters of the cheapest edits, in order: D delete, I insert, K keep, R change the role."""
    n = len(turns)
    least = array("q", bytes(32 * (n + 1)))
    for i in range(n - 1, -1, -1):  # a faulty turn costs a deletion at least
        least[4 * i : 4 * i + 4] = array("q", [least[4 * i + 4] + (DELETE if turns[i].fault else 0)] * 4)
    starts = range(0, max(n, 1), STRETCH)
    for i in reversed(starts[1:]):
        for state in range(4):
            _deepen(turns, least, i, state, min(i + STRETCH, n))
    letters, state = [], 0
    for i in starts:
        found, state = _deepen(turns, least, i, state, min(i + STRETCH, n))
        letters.append(found)
    return "".join(letters)


def _mark(role: str, text: str, seen: set[bytes]) -> Turn:
    said = text.rstrip(_BLANK)
    digest = hashlib.blake2b(f"{len(role)}:{role}{text}".encode("utf-8", "surrogatepass"), digest_size=16).digest()
    if not said:
        fault = "blank"
    elif digest in seen:
        fault = "duplicate"
    else:
        fault = None if said[-1] in ".!?" else "truncated"
    seen.add(digest)
    return Turn(role[:1], fault)


def _repair(rows: Iterator[tuple]) -> Iterator[tuple]:
    """EDITS rows of conversations whose turns (id, again, turn, role, text) come twice."""
    for conversation, turns in groupby(rows, key=itemgetter(0)):
        marks, seen = [], set()
        step = number = state = 0
        letters = ""

        def insert() -> tuple:
            nonlocal step, state
            initial, state = _SPOKEN[state]
            step += 1
            return conversation, step, "I", None, {"u": "user", "a": "assistant"}[initial], "", None, None, INSERT

        for _, again, turn, role, text in turns:
            if not again:
                marks.append(_mark(role, text, seen))
                continue
            if not number:
                letters = cheapest_edits(marks)
                seen.clear()
            while letters[step] == "I":
                yield insert()
            letter, fault, new = letters[step], marks[number].fault, role
            cost = {"D": DELETE, "K": 0, "R": REROLE}[letter] + (UNFINISHED if fault == "truncated" and letter != "D" else 0)
            if letter == "R":
                new = {"u": "user", "a": "assistant"}[_SPOKEN[state][0]]
            if letter != "D":
                state = _NEXT[state][new[:1]]
            step, number = step + 1, number + 1
            yield conversation, step, letter, turn, new, text, role, fault, cost
        while step < len(letters):
            yield insert()


def stream_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def batched(rows: Iterator[tuple], schema: pa.Schema, size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Rows in record batches of about `size` characters of text or 10,000 rows."""
    held, length = [], 0
    for row in rows:
        held.append(row)
        length += sum(len(x) for x in row if isinstance(x, str))
        if length > size or len(held) == 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*held, strict=True), schema.types, strict=True)], schema=schema)
            held, length = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*held, strict=True), schema.types, strict=True)], schema=schema)


def repair_conversations(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The EDITS rows of every conversation: all its turns in their new order and role, each with the edit it took.

    Rows whose edit is not D are the repaired conversation. Turns are taken by number, those without one first, and equal
    numbers by role and text. A turn is blank without a non-blank character, a duplicate if its role and text came earlier,
    and truncated if it doesn't end in a full stop, exclamation or question mark; `fault` is the first that holds. Blank and
    duplicate turns are always deleted. Null roles and texts are empty; an empty table gives no rows.
    """
    rows = turns.select(F.col(key).cast("bigint").alias("id"), F.explode(F.array(F.lit(0), F.lit(1))).alias("again"), F.col(turn).cast("bigint").alias("turn"),
                        F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    ordered = rows.repartition("id").sortWithinPartitions("id", "again", "turn", "role", "text")
    return ordered.mapInArrow(lambda batches: batched(_repair(stream_rows(batches)), _OUT), EDITS)


REPORT = ("conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, "
          "repaired_sha256 string")


def _report(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conversation, edits in groupby(rows, key=itemgetter(0)):
        faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        illegal = cost = distinct = 0
        first = last = before = None
        letters, text_hash, joined = [], hashlib.sha256(), b""
        for _, _, edit, turn, role, text, was, fault, paid in edits:
            letters.append(edit)
            cost += paid
            if fault:
                faults[fault] += 1
            if edit != "I":
                illegal += before is not None and before + was[:1] not in ("su", "ua", "au")
                before = was[:1]
                if turn is not None and turn != last:
                    first, last, distinct = turn if first is None else first, turn, distinct + 1
            if edit != "D":
                text_hash.update(joined + f"{role}:{text}".encode("utf-8", "surrogatepass"))
                joined = b"\n"
        gaps = 0 if first is None else last - first + 1 - distinct
        yield conversation, gaps, *faults.values(), illegal, cost, "".join(letters), text_hash.hexdigest()


def repair_report(edits: DataFrame) -> DataFrame:
    """The REPORT row of every conversation of an EDITS table: its faults, what its repair cost, and the edits' letters.

    `gaps` counts missing turn numbers between the first and the last, `illegal` the neighbours that may not follow each
    other, and `repaired_sha256` is of the repaired conversation's `role:text` lines.
    """
    schema = pa.schema([(x.split()[0], pa.int64() if x.endswith("bigint") else pa.string()) for x in REPORT.split(", ")])
    ordered = edits.select(*_OUT.names).repartition("conv_id").sortWithinPartitions("conv_id", "step")
    return ordered.mapInArrow(lambda batches: batched(_report(stream_rows(batches)), schema), REPORT)
