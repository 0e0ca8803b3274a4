"""Repair the structure of conversations: an optional system turn, then a user's and an
assistant's turns by turns, as chat training data needs it.

The cheapest edits are found by a Viterbi search over what the last turn may have been.
Its paths form a tree of back-pointers that counts references: a path that no survivor
needs is released, and as soon as all survivors share an ancestor, the edits up to it are
certain and leave the tree. Memory follows the undecided end of a conversation, not its
length. Paths of equal cost are compared over all of that undecided end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourloom.llm.frames import small_batches

REROLE, INSERT, DELETE, UNFINISHED = 3, 3, 4, 3
ROLES = {"u": "user", "a": "assistant"}
#: What the repaired conversation ends with so far: nothing, a system, user or assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
SCHEMA = "conversation {id}, turn {turn}, role string, text string, fault string, edit string, new_role string, cost long"


class Turn(NamedTuple):
    turn: object
    role: str
    text: str
    fault: str | None


class Node:
    """One turn's edits on a path. ``references`` counts the nodes and survivors behind it."""

    __slots__ = ("edits", "parent", "references", "state", "turns")

    def __init__(self, parent: Node | None, edits: str, state: int, turns: list[Turn]) -> None:
        self.parent, self.edits, self.state, self.turns, self.references = parent, edits, state, turns, 0
        if parent:
            parent.references += 1


def _before(a: tuple[Node, str], b: tuple[Node, str]) -> bool:
    """Whether the edits of path ``a`` come before those of ``b`` in ASCII order. Both are of
    equal length in turns, and no turn's edits are the beginning of another's."""
    (x, mine), (y, other) = a, b
    while x is not y:
        mine, other, x, y = x.edits, y.edits, x.parent, y.parent
    return mine < other


class Repair:
    """Takes the turns of one conversation in order and gives back ``(turn, edit, new role,
    cost)`` for each edit once it is certain; an inserted turn is None."""

    def __init__(self) -> None:
        self.root = Node(None, "", START, [])
        self.root.references = 1
        self.survivors = {START: (0, self.root)}
        #: Turns that have to go, since the last one that may stay: all paths delete them.
        self.gone: list[Turn] = []

    def add(self, turn: Turn) -> Iterator[tuple]:
        if turn.fault in ("blank", "duplicate"):
            if len(self.survivors) == 1:
                yield turn, "D", None, DELETE
            else:
                self.gone.append(turn)
            return
        found: dict[int, tuple[int, Node, str]] = {}

        def offer(state: int, cost: int, node: Node, edits: str) -> None:
            best = found.get(state)
            if best is None or cost < best[0] or (cost == best[0] and _before((node, edits), best[1:])):
                found[state] = (cost, node, edits)

        initial, unfinished = turn.role[:1], UNFINISHED * (turn.fault == "truncated")
        for state, (cost, node) in self.survivors.items():
            offer(state, cost + DELETE, node, "D")
            if state == START and initial == "s":
                offer(SYSTEM, cost + unfinished, node, "K")
            for role, after in (("u", USER), ("a", ASSISTANT)):
                fits = (state == USER) == (role == "a")
                price = cost + unfinished + (0 if fits else INSERT) + (0 if initial == role else REROLE)
                offer(after, price, node, ("" if fits else "I") + ("K" if initial == role else "R"))
        # A path is given up when another can copy whatever it still does for less.
        finished = min(found[ASSISTANT][0], found[USER][0] + INSERT)
        limits = {START: finished + DELETE, SYSTEM: finished, USER: found[ASSISTANT][0] + INSERT, ASSISTANT: found[USER][0] + INSERT}
        turns = [*self.gone, turn]
        self.gone = []
        old = [node for _, node in self.survivors.values()]
        self.survivors = {s: (cost, Node(node, edits, s, turns)) for s, (cost, node, edits) in found.items() if cost <= limits[s]}
        for _, node in self.survivors.values():
            node.references = 1
        for node in old:
            self._release(node)
        yield from self._certain()

    def end(self) -> Iterator[tuple]:
        """The edits that were still open, and turns inserted at the end."""
        missing = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
        best = None
        for state, (cost, node) in self.survivors.items():
            path = (cost + INSERT * len(missing[state]), node, missing[state])
            if best is None or path[0] < best[0] or (path[0] == best[0] and _before(path[1:], best[1:])):
                best = path
        path, node = [], best[1]
        while node is not self.root:
            path.append(node)
            node = node.parent
        for node in reversed(path):
            yield from self._edits(node)
        for turn in self.gone:
            yield turn, "D", None, DELETE
        for role in {"II": ("user", "assistant"), "I": ("assistant",), "": ()}[best[2]]:
            yield None, "I", role, INSERT

    def _release(self, node: Node | None) -> None:
        while node:
            node.references -= 1
            if node.references:
                return
            node = node.parent

    def _certain(self) -> Iterator[tuple]:
        """Move the root to the last ancestor that all survivors share."""
        paths = [node for _, node in self.survivors.values()]
        if self.root.references == 1 and self.root not in paths:
            node = paths[0]
            chain = []
            while node is not self.root:
                chain.append(node)
                node = node.parent
            for node in reversed(chain):
                yield from self._edits(node)
                self.root, node.parent = node, None
                if node.references > 1 or node in paths:
                    break

    def _edits(self, node: Node) -> Iterator[tuple]:
        for turn in node.turns[:-1]:
            yield turn, "D", None, DELETE
        turn, last = node.turns[-1], node.edits[-1]
        if node.edits[0] == "I":
            yield None, "I", ROLES["a" if node.state == USER else "u"], INSERT
        if last == "D":
            yield turn, "D", None, DELETE
        else:
            cost = UNFINISHED * (turn.fault == "truncated")
            yield turn, last, turn.role if last == "K" else ROLES["u" if node.state == USER else "a"], cost + REROLE * (last == "R")


def _repair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, repair, rows = None, None, []

    def put(edits: Iterable[tuple]) -> None:
        for turn, edit, role, cost in edits:
            old = turn or Turn(None, None, "", None)
            rows.append((current, old.turn, old.role, old.text, old.fault, edit, role, cost))

    def flush(kinds: list[pa.DataType]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [[] for _ in kinds]
        names = ["conversation", "turn", "role", "text", "fault", "edit", "new_role", "cost"]
        batch = pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)
        rows.clear()
        return batch

    for batch in small_batches(batches, "text"):
        kinds = [batch.column("conversation").type, batch.column("turn").type, *[pa.string()] * 5, pa.int64()]
        for id_, *turn in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if repair is None or id_ != current:
                if repair:
                    put(repair.end())
                current, repair = id_, Repair()
            put(repair.add(Turn(*turn)))
        yield flush(kinds)
    if repair:
        put(repair.end())
        yield flush(kinds)


def repair_conversations(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """The cheapest edits that give every conversation the roles ``(system? (user assistant)+)?``.

    One row for each turn and each inserted one: ``conversation, turn, role, text`` as they
    were, ``fault``, ``edit``, ``new_role`` and ``cost``. A turn's first fault counts: ``blank``
    (white space only), ``duplicate`` (role and text stood there before) or ``truncated`` (no
    full stop, question or exclamation mark at the end). Edits are K (keep, free), R (another
    role, 3), D (delete, 4; blank and duplicate turns have to go) and I (insert an empty user
    or assistant turn, 3). A truncated turn that stays costs 3 more. Among the cheapest
    edits, those whose letters come first in ASCII order are taken.

    Only a role's first letter is looked at. Turns are read in order, those without a number
    first and equal ones by role and text; null roles and texts count as one space. Rows
    without a conversation form one together. Other columns are not returned, and an empty
    table gives no rows. The rows of a conversation are in order in one partition. Its turns
    pass through one task, sorted on disk and read as a stream, since every edit depends on
    those before it.
    """
    space = F.lit(" ")
    rows = turns.select(
        turns[id_col].alias("conversation"),
        turns[turn_col].alias("turn"),
        F.coalesce(turns[role_col], space).alias("role"),
        F.coalesce(turns[text_col], space).alias("text"),
    ).repartition("conversation")
    rows = rows.withColumn("place", F.row_number().over(Window.partitionBy("conversation", "role", "text").orderBy("turn")))
    ending = F.substring(F.rtrim(F.col("text"), F.lit(" \t\n\v\f\r")), -1, 1)
    fault = F.when(ending == "", "blank").when(F.col("place") > 1, "duplicate").when(~ending.isin(".", "!", "?"), "truncated")
    ordered = rows.withColumn("fault", fault).sortWithinPartitions("conversation", "turn", "role", "text", "place").drop("place")
    kinds = {"id": rows.schema["conversation"].dataType.simpleString(), "turn": rows.schema["turn"].dataType.simpleString()}
    return ordered.mapInArrow(_repair, SCHEMA.format(**kinds))


REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


class _Report:
    """Adds up the edits of one conversation; the repaired text is only hashed."""

    def __init__(self, conversation: object) -> None:
        self.conversation = conversation
        self.first = self.last = self.initial = None
        self.turns = self.illegal = self.cost = 0
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.audit = bytearray()
        self.digest, self.joint = hashlib.sha256(), ""

    def add(self, turn, role, text, fault, edit, new_role, cost) -> None:
        self.audit += edit.encode()
        self.cost += cost
        if edit != "I":
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last, self.turns = turn, self.turns + 1
            if fault:
                self.faults[fault] += 1
            self.illegal += self.initial is not None and self.initial + role[:1] not in ("su", "ua", "au")
            self.initial = role[:1]
        if edit != "D":
            self.digest.update(f"{self.joint}{new_role}:{text}".encode())
            self.joint = "\n"

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (self.conversation, gaps, *self.faults.values(), self.illegal, self.cost, self.audit.decode(), self.digest.hexdigest())


def _reports(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conversation", *(column.split()[0] for column in REPORT.split(", "))]
    report, done, kinds = None, [], None

    def flush() -> pa.RecordBatch:
        columns = zip(*done, strict=True) if done else [[] for _ in names]
        batch = pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)
        done.clear()
        return batch

    for batch in batches:
        kinds = [batch.column("conversation").type, *[pa.int64()] * 6, pa.string(), pa.string()]
        for id_, *edit in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if report is None or id_ != report.conversation:
                if report:
                    done.append(report.row())
                report = _Report(id_)
            report.add(*edit)
        yield flush()
    if report:
        done.append(report.row())
        yield flush()


def repair_report(repaired: DataFrame) -> DataFrame:
    """One row for each conversation that ``repair_conversations`` returned, read as it came:
    ``gaps`` (turn numbers left out), turns by fault, ``illegal`` (neighbouring turns whose
    roles cannot follow each other), ``cost``, ``audit`` (the letters of all edits) and
    ``repaired_sha256`` of the repaired turns as lines ``role:text``."""
    kind = repaired.schema["conversation"].dataType.simpleString()
    return repaired.mapInArrow(_reports, f"conversation {kind}, {REPORT}")
