"""Repair of logged conversations whose turns are missing, repeated, empty or mislabelled.

A sound conversation is an optional system turn, then pairs of a user and an assistant
turn. A generalised LR parser reads the logged turns with every edit open to it: keep or
delete a turn, give it another role, or insert an empty one. Its parses share one graph of
stacks. After each turn, stacks with equal tops merge into the cheapest one, and of equally
cheap ones into that whose edits come first in ASCII order, so at most four are open.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: What the parser's stack shows on top after it shifts a role's initial; "p" are whole pairs.
SHIFT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "p", ("p", "u"): "u"}
#: The roles missing after each top before a conversation may end.
MISSING = {"": "", "p": "", "u": "a", "s": "ua"}
ROLES = {"u": "user", "a": "assistant"}
KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3
#: No way to go on from one top costs this much more than from another.
LEAD = 8

VISIBLE = re.compile(r"[^\x20\x09-\x0D]")
TURNS = "conv_id long, turn long, role string, text string, fault string, edit string, new_role string"


class Node(NamedTuple):
    """One turn's edit on a stack, with the inserts before it, linked to the edit before."""

    before: Node | None
    edits: str
    roles: str


class Stack(NamedTuple):
    cost: int
    order: int  # the place of its edits among those of all open stacks
    node: Node | None


@lru_cache(maxsize=1024)
def moves(initial: str, fault: str | None) -> list[tuple[str, str, int, str, str]]:
    """All edits of a turn: top before, top after, cost, edits with inserts, roles put in."""
    found = [(top, top, COST[DELETE], DELETE, "") for top in MISSING]
    if fault in ("blank", "duplicate"):
        return found
    extra = TRUNCATED_COST if fault == "truncated" else 0
    for top in MISSING:
        for inserted in ("", "u", "a"):
            between = SHIFT.get((top, inserted)) if inserted else top
            for role in {initial, *ROLES}:
                after = None if between is None else SHIFT.get((between, role))
                if after is not None:
                    edit = KEEP if role == initial else REROLE
                    edits = INSERT * len(inserted) + edit
                    found.append((top, after, sum(map(COST.get, edits)) + extra, edits, inserted + role))
    return found


def parse(stacks: dict[str, Stack], initial: str, fault: str | None) -> dict[str, Stack]:
    """The open stacks after one more turn."""
    best: dict[str, tuple] = {}
    for top, after, cost, edits, roles in moves(initial, fault):
        stack = stacks.get(top)
        if stack:
            key = (stack.cost + cost, stack.order, edits)
            if after not in best or key < best[after][0]:
                best[after] = key, Node(stack.node, edits, roles)
    least = min(key[0] for key, _ in best.values())
    open_now = {top: found for top, found in best.items() if found[0][0] < least + LEAD}
    places = {audit: i for i, audit in enumerate(sorted({key[1:] for key, _ in open_now.values()}))}
    return {top: Stack(key[0], places[key[1:]], node) for top, (key, node) in open_now.items()}


def path(node: Node | None, length: int) -> list[Node]:
    """The last ``length`` nodes of a stack, oldest first."""
    nodes = []
    while len(nodes) < length:
        nodes.append(node)
        node = node.before
    return nodes[::-1]


def edited(rows: list[tuple], nodes: list[Node]) -> Iterator[tuple]:
    """The logged turns with their edits, and the inserted turns between them."""
    for row, node in zip(rows, nodes, strict=True):
        conv_id, _, role, *_ = row
        for inserted in node.roles[: len(node.edits) - 1]:
            yield conv_id, None, None, "", None, INSERT, ROLES[inserted]
        edit = node.edits[-1]
        yield *row, edit, role if edit == KEEP else ROLES[node.roles[-1]] if edit == REROLE else None


def fault_of(text: str, repeated: bool) -> str | None:
    if not VISIBLE.search(text):
        return "blank"
    if repeated:
        return "duplicate"
    return None if text.rstrip(" \t\n\v\f\r")[-1] in ".!?" else "truncated"


def repaired(turns: Iterable[tuple], hold: int = 4096) -> Iterator[tuple]:
    """The cheapest repair of one conversation, given as conv_id, turn, role, text, repeated.

    Turns are passed on once all open stacks agree on them, so that a very long conversation
    needs little memory.
    """
    stacks, rows, conv_id = {"": Stack(0, 0, None)}, [], None
    for conv_id, turn, role, text, repeated in turns:
        fault = fault_of(text, repeated)
        stacks = parse(stacks, role[:1], fault)
        rows.append((conv_id, turn, role, text, fault))
        if len(rows) % hold == 0:
            paths = [path(stack.node, len(rows)) for stack in stacks.values()]
            agreed = sum(all(node is nodes[0] for node in nodes) for nodes in zip(*paths, strict=True))
            yield from edited(rows[:agreed], paths[0][:agreed])
            rows = rows[agreed:]
    _, _, top = min((s.cost + COST[INSERT] * len(MISSING[top]), (s.order, MISSING[top]), top) for top, s in stacks.items())
    yield from edited(rows, path(stacks[top].node, len(rows)))
    for role in MISSING[top]:
        yield conv_id, None, None, "", None, INSERT, ROLES[role]


def tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def batched(rows: Iterable[tuple], names: list[str], types: list[pa.DataType], size: int = 4096) -> Iterator[pa.RecordBatch]:
    held = []

    def batch() -> pa.RecordBatch:
        columns = zip(*held, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    for row in rows:
        held.append(row)
        if len(held) == size:
            yield batch()
            held = []
    if held:
        yield batch()


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every logged turn with its fault and edit, and the turns that the repair inserts.

    ``turns`` has conv_id, turn, role and text; other columns are left out. They are read
    by turn (nulls first), then role and text; a null role or text counts as one space. A
    turn's fault is ``blank``, ``duplicate`` (role and text stood earlier), ``truncated``
    (no final ``.``, ``!`` or ``?``) or null. Its edit is K, R (another role), D or I, and
    ``new_role`` its role in the repaired conversation, null if it is deleted. Blank and
    repeated turns are always deleted. Turns without a conv_id form one conversation.

    The rows of a conversation follow each other in one partition. One task reads it, turn
    by turn, and holds a few thousand turns at most.
    """
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    rows = turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"),
    ).withColumn("repeated", F.row_number().over(same) > 1)
    names = [column.split()[0] for column in TURNS.split(", ")]
    types = [pa.int64(), pa.int64(), *[pa.string()] * 5]

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(tuples(batches), itemgetter(0))
        yield from batched((row for _, rows in conversations for row in repaired(rows)), names, types)

    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text", "repeated")
    return ordered.mapInArrow(repair, TURNS)


REPORT = {
    "conv_id": "long", "gaps": "long", "blank": "long", "duplicate": "long", "truncated": "long", "illegal": "long",
    "cost": "long", "audit": "string", "repaired_sha256": "string",
}


def report(conv_id: int | None, turns: Iterable[tuple]) -> tuple:
    """Counts of one repaired conversation, its edits, and a digest of what it became."""
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    first = last = initial = None
    distinct = illegal = cost = 0
    audit, digest, started = [], hashlib.sha256(), False
    for _, turn, role, text, fault, edit, new_role in turns:
        audit.append(edit)
        cost += COST[edit]
        if fault:
            faults[fault] += 1
        if fault == "truncated" and edit != DELETE:
            cost += TRUNCATED_COST
        if role is not None:
            illegal += initial is not None and initial + role[:1] not in ("su", "ua", "au")
            initial = role[:1]
        if turn is not None and turn != last:
            first, last, distinct = turn if first is None else first, turn, distinct + 1
        if new_role is not None:
            digest.update(f"{chr(10) if started else ''}{new_role}:{text}".encode())
            started = True
    gaps = last - first + 1 - distinct if distinct else 0
    return conv_id, gaps, *faults.values(), illegal, cost, "".join(audit), digest.hexdigest()


def repair_reports(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each distinct conv_id of ``conversations`` about the repair of its turns.

    ``gaps`` counts the turn numbers missing between the first and the last, ``illegal`` the
    neighbouring turns whose roles cannot follow each other, both before the repair.
    ``audit`` lists the edits in order, ``repaired_sha256`` is taken of the repaired
    conversation's ``role:text`` lines. A conversation without any turns left has zeros,
    no edits and the digest of an empty text.
    """

    def reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (report(conv_id, rows) for conv_id, rows in groupby(tuples(batches), itemgetter(0)))
        yield from batched(found, list(REPORT), [pa.int64() if t == "long" else pa.string() for t in REPORT.values()])

    found = repair_conversations(turns).mapInArrow(reports, ", ".join(f"{name} {kind}" for name, kind in REPORT.items()))
    found = found.withColumnRenamed("conv_id", "id")
    ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    empty = {"audit": F.lit(""), "repaired_sha256": F.sha2(F.lit(""), 256)}
    return ids.join(found, F.col("conv_id").eqNullSafe(F.col("id")), "left").select(
        "conv_id", *[F.coalesce(name, empty.get(name, F.lit(0).cast("long"))).alias(name) for name in list(REPORT)[1:]]
    )
