"""Repairs the turn structure of conversations with the cheapest edits.

A repaired conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn.  Turns are kept, given another role, deleted, or inserted without text.

A Viterbi search reads each conversation turn by turn and keeps, for every role that the repaired part
may end in, the cheapest edits so far.  The edits form a tree of steps with pointers back.  As soon as all
surviving ends have one ancestor, the edits up to it are certain and leave the tree, so that memory holds
only turns whose edit still depends on later ones, however long a conversation is.  Edits of equal cost
are settled by their letters: survivors stand in the order of their whole pending letters, which decides
between any two without reading them again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

BLANKS = " \t\n\x0b\f\r"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3  # of a truncated turn that stays
EDITS = "step long, edit string, turn long, old_role string, fault string, role string, text string"
REPORT = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)
ARROW = {"long": pa.int64(), "string": pa.string()}
ROWS_AT_ONCE, BYTES_AT_ONCE = 10_000, 4 << 20

# The repaired part ends in nothing, s(ystem), u(ser) or a(ssistant); what each may be followed by.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
WHOLE = ("", "a")
# No end gains more than this on another: one insertion makes up for a user turn that waits for its
# answer, and one deletion for a system turn that comes too late.
LEAD = COST[INSERT] + COST[DELETE]


class Turn(NamedTuple):
    turn: int | None
    role: str
    text: str
    fault: str | None


class Step:
    """Edits of one turn and the insertions before it; ``after`` holds the steps that live on."""

    __slots__ = ("before", "letters", "turn", "after")

    def __init__(self, before: Step | None, letters: str, turn: Turn | None):
        self.before, self.letters, self.turn, self.after = before, letters, turn, []
        if before is not None:
            before.after.append(self)


def _inserted(end: str) -> Iterator[tuple[str, str]]:
    """The ends that insertions lead to, with their letters: no, one or two insertions."""
    yield end, ""
    following = "a" if end == "u" else "u"
    yield following, INSERT
    if end in ("", "s"):
        yield "a", INSERT * 2


@cache
def _advance(survivors: tuple[tuple[str, int], ...], initial: str, fault: str | None) -> list[tuple[str, int, int, str]]:
    """The survivors after one more turn: (end, cost, number of the survivor before, letters).

    Survivors (end, cost) stand in the order of all their letters.  Two of them differ before either ends,
    since both have one letter other than an insertion for each turn; so the order of two longer ones is
    that of the survivors they come from, then that of the new letters.
    """
    best: dict[str, tuple[int, int, str]] = {}

    def offer(end: str, cost: int, came_from: int, letters: str) -> None:
        found = (cost, came_from, letters)
        if end not in best or found < best[end]:
            best[end] = found

    for number, (end, cost) in enumerate(survivors):
        # An insertion may as well follow a deletion, which has the lesser letter.
        offer(end, cost + COST[DELETE], number, DELETE)
        if fault in ("blank", "duplicate"):
            continue
        stays = TRUNCATED_COST if fault == "truncated" else 0
        for reached, letters in _inserted(end):
            so_far = cost + stays + COST[INSERT] * len(letters)
            if initial and initial in FOLLOWS[reached]:
                offer(initial, so_far, number, letters + KEEP)
            offer("a" if reached == "u" else "u", so_far + COST[REROLE], number, letters + REROLE)
    least = min(cost for cost, _, _ in best.values())
    kept = [(end, *found) for end, found in best.items() if found[0] <= least + LEAD]
    return sorted(kept, key=lambda one: one[2:])


class Repair:
    """The search over one conversation; every call returns the edits that have become certain."""

    def __init__(self):
        self.root = Step(None, "", None)
        self.ends = [("", 0, self.root)]  # (end, cost over the cheapest, last step), in the order of letters
        self.last = ""  # where the certain part ends

    def add(self, turn: Turn) -> list[tuple]:
        moved = _advance(tuple((end, cost) for end, cost, _ in self.ends), turn.role[:1], turn.fault)
        least = min(cost for _, cost, _, _ in moved)
        before = [step for _, _, step in self.ends]
        self.ends = [(end, cost - least, Step(before[k], letters, turn)) for end, cost, k, letters in moved]
        for step in before:
            self._release(step)
        return self._certain()

    def finish(self) -> list[tuple]:
        closed = []
        for number, (end, cost, step) in enumerate(self.ends):
            letters = next(letters for reached, letters in _inserted(end) if reached in WHOLE)
            closed.append((cost + COST[INSERT] * len(letters), number, letters, step))
        _, chosen, letters, step = min(closed, key=lambda one: one[:3])
        Step(step, letters, None)
        for number, (_, _, other) in enumerate(self.ends):
            if number != chosen:
                self._release(other)
        return self._certain()

    def _release(self, step: Step) -> None:
        """Takes a step that nothing follows out of the tree, and those before it that only led there."""
        while not step.after and step is not self.root:
            step.before.after.remove(step)
            step = step.before

    def _certain(self) -> list[tuple]:
        edits = []
        while len(self.root.after) == 1:
            self.root = self.root.after[0]
            self.root.before = None
            for letter in self.root.letters:
                edits.append(self._edit(letter, self.root.turn))
            self.root.turn = None
        return edits

    def _edit(self, letter: str, turn: Turn | None) -> tuple:
        if letter == DELETE:
            return letter, turn.turn, turn.role, turn.fault, None, turn.text
        if letter == KEEP:
            role = turn.role
        else:
            role = "assistant" if self.last == "u" else "user"
        self.last = role[:1]
        if letter == INSERT:
            return letter, None, None, None, role, ""
        return letter, turn.turn, turn.role, turn.fault, role, turn.text


def _batch(rows: list[tuple], id_type: pa.DataType, fields: str) -> pa.RecordBatch:
    """Takes the rows out of the list."""
    names, types = zip(("conv_id", id_type), *[(name, ARROW[kind]) for name, kind in map(str.split, fields.split(", "))])
    columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), types, strict=True)]
    rows.clear()
    return pa.RecordBatch.from_arrays(columns, names=list(names))


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits of conversations whose turns follow each other, over any number of batches."""
    out, size = [], 0
    conversation, repair, step = None, None, 0

    def taken(edits: list[tuple]) -> None:
        nonlocal step, size
        for edit in edits:
            out.append((conversation, step, *edit))
            step += 1
            size += len(edit[-1] or "")

    for rows in batches:
        for conv_id, *turn in zip(*[column.to_pylist() for column in rows.columns], strict=True):
            if repair is None or conv_id != conversation:
                if repair is not None:
                    taken(repair.finish())
                conversation, repair, step = conv_id, Repair(), 0
            taken(repair.add(Turn(*turn)))
            if len(out) >= ROWS_AT_ONCE or size >= BYTES_AT_ONCE:
                yield _batch(out, rows.column(0).type, EDITS)
                size = 0
    if repair is not None:
        taken(repair.finish())
    if out:
        yield _batch(out, rows.column(0).type, EDITS)


def _fault(text: Column, seen_before: Column) -> Column:
    core = F.rtrim(text, F.lit(BLANKS))
    return (
        F.when(core == "", "blank").when(seen_before, "duplicate")
        .when(~F.right(core, F.lit(1)).isin(".", "!", "?"), "truncated")
    )


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits that repair each conversation of ``turns`` (conv_id, turn, role, text), in order.

    One row per edit: conv_id, step (from 0), edit (K keep, R other role, D delete, I insert), turn, old_role
    and fault of the turn it was, role and text that it has now (role is null where it was deleted).
    A conversation's rows stand in order within one partition.

    A turn's fault is ``blank`` (no visible character), else ``duplicate`` (an earlier turn has its role and
    text), else ``truncated`` (it doesn't end in ``.``, ``!`` or ``?``).  Blank and duplicate turns are
    always deleted.  Costs are in ``COST`` and ``TRUNCATED_COST``; of equally cheap edits those whose letters
    come first are taken.

    Turns go by number, nulls first; turns that share a number go by role and text.  A null role or text counts
    as one space.  Roles are told by their first letter, and unknown ones need another role.  An empty table
    gives no edits.
    """
    text = F.coalesce("text", F.lit(" "))
    role = F.coalesce("role", F.lit(" "))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    # Equal turns of a conversation are told apart where they meet, so that no task remembers texts.
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn")))
    marked = rows.withColumn("_seen", earlier > 1)
    in_order = (
        marked.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text", "_seen")
        .select("conv_id", "turn", "role", "text", _fault(F.col("text"), F.col("_seen")).alias("fault"))
    )
    return in_order.mapInArrow(_edits, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {EDITS}")


class Totals:
    """Counts of one conversation and the digest of its repaired turns, taken edit by edit."""

    def __init__(self, conv_id):
        self.conv_id = conv_id
        self.first = self.latest = None  # turn numbers
        self.distinct = self.illegal = self.cost = 0
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.before = None  # initial of the turn before
        self.letters: list[str] = []
        self.digest, self.empty = sha256(), True

    def add(self, edit, turn, old_role, fault, role, text) -> None:
        self.letters.append(edit)
        self.cost += COST[edit]
        if edit != INSERT:
            if turn is not None and turn != self.latest:
                self.first = turn if self.first is None else self.first
                self.latest = turn
                self.distinct += 1
            if self.before is not None:
                self.illegal += self.before + old_role[:1] not in ("su", "ua", "au")
            self.before = old_role[:1]
            if fault:
                self.faults[fault] += 1
            if fault == "truncated" and edit != DELETE:
                self.cost += TRUNCATED_COST
        if edit != DELETE:
            self.digest.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode())
            self.empty = False

    def row(self) -> tuple:
        gaps = self.latest - self.first + 1 - self.distinct if self.distinct else 0
        return (
            self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.letters), self.digest.hexdigest()
        )


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out, current = [], None

    for rows in batches:
        for conv_id, step, *edit in zip(*[column.to_pylist() for column in rows.columns], strict=True):
            if step == 0:
                if current is not None:
                    out.append(current.row())
                current = Totals(conv_id)
            current.add(*edit)
        if len(out) >= ROWS_AT_ONCE:
            yield _batch(out, rows.column(0).type, REPORT)
    if current is not None:
        out.append(current.row())
    if out:
        yield _batch(out, rows.column(0).type, REPORT)


def repair_report(edits: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``, whose rows must still be in order.

    gaps (turn numbers missing between the first and the last), blank, duplicate and truncated (turns with
    these faults), illegal (neighbouring turns whose roles may not follow each other), cost and audit (letters
    of the edits) of the repair, and repaired_sha256 (the repaired ``role:text`` lines).
    """
    return edits.mapInArrow(_totals, f"conv_id {edits.schema['conv_id'].dataType.simpleString()}, {REPORT}")
