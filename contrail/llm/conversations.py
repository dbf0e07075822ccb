"""Repair of chat conversations: the cheapest edits that give roles in a valid order.

The edits of a conversation are derivations in a weighted deduction system.
An item says that the first n turns are dealt with and which role came last;
keeping, re-labelling, deleting or inserting a turn derives the next item at a
cost. Items leave an agenda in the order (turns, cost, audit). Every edit gives a
later item, so that an item is final once it leaves the agenda (Knuth, 1977),
and so is the repair when its goal does.
"""

from __future__ import annotations

import hashlib
import heapq
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Which role initial may follow which; "" is the start. A conversation may end at the start or after "a".
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
NAMES = {"u": "user", "a": "assistant"}
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
WRITTEN = re.compile(r"[^\x20\x09-\x0D]")
END_MARKS = ".!?"
SPACE = " \t\n\x0b\x0c\r"


@dataclass
class Item:
    """A final item: the lightest way to reach a last role after some turns."""

    cost: int
    rank: int
    trail: tuple | None
    written: object = field(default_factory=hashlib.sha256)

    def audit(self) -> str:
        steps, at = [], self.trail
        while at:
            at, step = at
            steps.append(step)
        return "".join(reversed(steps))


def added(written, state: str, line: str):
    """A copy of the running SHA-256 with one more line."""
    written = written.copy()
    written.update((("\n" if state else "") + line).encode("utf-8", "replace"))
    return written


class Repair:
    """The agenda of one conversation, fed turn by turn.

    ``items`` holds what was derived from the turns so far. Their audits end with
    a turn's edit and differ within as many edits of turns, so that none
    begins another, and comparing (rank, letters since) compares whole audits.
    """

    def __init__(self) -> None:
        self.items = {"": Item(0, 0, None)}
        self.seen: set[bytes] = set()
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
        self.first_turn = self.last_turn = None
        self.n_turns = 0
        self.last: str | None = None

    def popped(self) -> Iterator[tuple[str, str, Item]]:
        """(last role, letters inserted, item) in the order of cost and audit, insertions included."""
        agenda = [(item.cost, item.rank, "", state, item) for state, item in self.items.items()]
        heapq.heapify(agenda)
        final = set()
        while agenda:
            cost, rank, letters, state, item = heapq.heappop(agenda)
            if state in final:
                continue
            final.add(state)
            yield state, letters, item
            for role in FOLLOWS[state]:
                if role in NAMES and role not in final:
                    longer = Item(cost + INSERT, rank, item.trail, added(item.written, state, f"{NAMES[role]}:"))
                    heapq.heappush(agenda, (cost + INSERT, rank, letters + "I", role, longer))

    def fault(self, role: str, text: str) -> str | None:
        """The first fault of a turn: blank, duplicate of an earlier one, or truncated."""
        same = hashlib.blake2b(f"{len(role)}:{role}{text}".encode("utf-8", "replace"), digest_size=16).digest()
        again = same in self.seen
        self.seen.add(same)
        if not WRITTEN.search(text):
            return "blank"
        if again:
            return "duplicate"
        return None if text.rstrip(SPACE)[-1] in END_MARKS else "truncated"

    def add(self, turn: int | None, role: str, text: str) -> None:
        fault, initial = self.fault(role, text), role[:1]
        if fault:
            self.faults[fault] += 1
        if self.last is not None and f"{self.last}{initial}" not in ("su", "ua", "au"):
            self.faults["illegal"] += 1
        self.last = initial
        if turn != self.last_turn:
            self.first_turn = turn if self.n_turns == 0 else self.first_turn
            self.last_turn, self.n_turns = turn, self.n_turns + 1
        kept = TRUNCATED if fault == "truncated" else 0
        best: dict[str, tuple] = {}

        def derive(to: str, cost: int, rank: int, letters: str, line: str | None, state: str, item: Item) -> None:
            if to not in best or (cost, rank, letters) < best[to][:3]:
                best[to] = cost, rank, letters, line, state, item

        for state, letters, item in self.popped():
            derive(state, item.cost + DELETE, item.rank, letters + "D", None, state, item)
            if fault in ("blank", "duplicate"):
                continue
            for to in FOLLOWS[state]:
                if to == initial:
                    derive(to, item.cost + kept, item.rank, letters + "K", f"{role}:{text}", state, item)
                if to in NAMES:
                    derive(to, item.cost + REROLE + kept, item.rank, letters + "R", f"{NAMES[to]}:{text}", state, item)
        order = {key: i for i, key in enumerate(sorted({b[1:3] for b in best.values()}))}
        self.items = {
            to: Item(cost, order[rank, letters], (item.trail, letters),
                     item.written if line is None else added(item.written, state, line))
            for to, (cost, rank, letters, line, state, item) in best.items()}

    def result(self) -> tuple:
        """(gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256)."""
        goal, letters = next((item, letters) for state, letters, item in self.popped() if state in ENDS)
        gaps = self.last_turn - self.first_turn + 1 - self.n_turns if self.n_turns else 0
        return gaps, *self.faults.values(), goal.cost, goal.audit() + letters, goal.written.hexdigest()


REPAIRED = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
            "repaired_sha256 string")


def _written(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(" "))


def repairs(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
            text: str = "text") -> DataFrame:
    """One row per conversation: its faults, and the cheapest edits that repair it.

    (conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit,
    repaired_sha256). Turns count in the order of ``turn``, nulls first, then
    role and text. ``gaps`` counts missing turn numbers. A turn is blank, else
    repeats an earlier role and text, else lacks an end mark: each counts once.
    ``illegal`` counts neighbours whose roles may not follow each other.
    ``audit`` has an initial per edit: Keep, Rerole, Delete, Insert. Blank and
    repeated turns must go, and each truncated turn that stays costs extra. The
    repaired roles are an optional system turn and pairs of user and
    assistant, or nothing; among edits of equal cost the first audit in ASCII
    order wins. ``repaired_sha256`` is that of the repaired ``role:text`` lines.

    A null role or text counts as one space, null conversation ids are one
    conversation, and other columns are ignored. Spark sorts the turns of each
    conversation. A task reads them one by one and keeps no texts,
    so that a very long conversation needs a few bytes per turn.
    """
    rows = turns.select(F.col(conv_id).alias("conv_id"), F.col(turn).cast("long").alias("turn"),
                        _written(role).alias("role"), _written(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, found, repair = [], [], None

        def batch_of() -> pa.RecordBatch:
            columns = [pa.array(ids, kind)] + [pa.array(c) for c in zip(*found)]
            ids.clear(), found.clear()
            return pa.RecordBatch.from_arrays(columns, names=names)

        own = None
        for batch in batches:
            kind = batch.schema.field(0).type
            for ident, number, speaker, said in zip(*(c.to_pylist() for c in batch.columns)):
                if repair is None or ident != own:
                    if repair:
                        ids.append(own), found.append(repair.result())
                    own, repair = ident, Repair()
                repair.add(number, speaker, said)
            if len(ids) >= 1000:
                yield batch_of()
        if repair:
            ids.append(own), found.append(repair.result())
            yield batch_of()

    names = ["conv_id", *(c.split()[0] for c in REPAIRED.split(", "))]
    kind_name = turns.schema[conv_id].dataType.simpleString()
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(
        run, f"conv_id {kind_name}, {REPAIRED}")


def repaired_turns(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                   text: str = "text") -> DataFrame:
    """The repaired conversations as rows (conv_id, place, edit, turn, role, text).

    ``place`` counts from 1, ``edit`` is Keep, Rerole or Insert by its initial.
    Inserted turns have an empty text and no turn number. See ``repairs``.
    """
    own = Window.partitionBy("conv_id")
    rows = turns.select(F.col(conv_id).alias("conv_id"), F.col(turn).cast("long").alias("turn"),
                        _written(role).alias("role"), _written(text).alias("text"))
    rows = rows.withColumn("row", F.row_number().over(own.orderBy("turn", "role", "text")))
    edits = repairs(turns, conv_id, turn, role, text).select(
        "conv_id", F.posexplode(F.split("audit", "")).alias("at", "edit")).where("edit <> ''")
    edits = edits.withColumn("row", F.when(F.col("edit") != "I", F.count_if(F.col("edit") != "I").over(
        own.orderBy("at")))).where("edit <> 'D'")
    edits = edits.withColumns({"place": F.row_number().over(own.orderBy("at")), "n": F.count(F.lit(1)).over(own)})
    # Every repaired conversation ends with pairs, so that the distance from its end tells a new role.
    new = F.when((F.col("n") - F.col("place")) % 2 == 0, "assistant").otherwise("user")
    same = F.col("e.conv_id").eqNullSafe(F.col("r.conv_id")) & (F.col("e.row") == F.col("r.row"))
    return edits.alias("e").join(rows.alias("r"), same, "left").select(
        "e.conv_id", "place", "edit", "turn", F.when(F.col("edit") == "K", F.col("role")).otherwise(new).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
