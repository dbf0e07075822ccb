"""Repairs of made-up conversations, compared with a search over all edits."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from contrail.llm.conversations import repaired_turns, repairs

SCHEMA = "conv_id long, turn long, role string, text string"


def faults(turns):
    out = []
    for i, (role, text) in enumerate(turns):
        if not text.strip(" \t\n\x0b\x0c\r"):
            out.append("blank")
        elif (role, text) in turns[:i]:
            out.append("duplicate")
        else:
            out.append(None if text.strip(" \t\n\x0b\x0c\r")[-1] in ".!?" else "truncated")
    return out


def all_repairs(turns, found, cost=0, audit="", lines=(), i=0, inserted=0):
    """Every (cost, audit, lines) whose roles are valid, with two inserted turns in a row at most."""
    initials = "".join(line[:1] or "-" for line in lines)
    if not re.fullmatch("s?(ua)*u?", initials):
        return
    if inserted < 2:
        for name in ("user", "assistant"):
            yield from all_repairs(turns, found, cost + 5, f"{audit}I", (*lines, f"{name}:"), i, inserted + 1)
    if i == len(turns):
        if re.fullmatch("(s?(ua)+)?", initials):
            yield cost, audit, lines
        return
    role, text = turns[i]
    yield from all_repairs(turns, found, cost + 2, f"{audit}D", lines, i + 1)
    if found[i] not in ("blank", "duplicate"):
        extra = 5 * (found[i] == "truncated")
        for name, edit in ((role, "K"), ("user", "R"), ("assistant", "R")):
            yield from all_repairs(turns, found, cost + extra + (edit == "R"), f"{audit}{edit}",
                                   (*lines, f"{name}:{text}"), i + 1)


def best_repair(turns):
    cost, audit, lines = min(all_repairs(turns, faults(turns)), key=lambda r: r[:2])
    return cost, audit, list(lines)


def test_repairs_equal_a_search_over_all_edits(spark):
    pick = random.Random(3)
    talks = {}
    for i in range(60):
        talks[i] = [(pick.choice(["user", "assistant", "system", "tool", "user", "assistant"]),
                     pick.choice(["Yes.", "No!", "Why?", "and then", " \n", "Fine. \t", "So "]))
                    for _ in range(pick.randint(1, 4))]
    rows = [(i, n, *turn) for i, talk in talks.items() for n, turn in enumerate(talk)]
    pick.shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA)
    got = {r.conv_id: r for r in repairs(turns).collect()}
    assert got.keys() == talks.keys()
    lines = {}
    for r in repaired_turns(turns).orderBy("conv_id", "place").collect():
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    for i, talk in talks.items():
        cost, audit, repaired = best_repair(talk)
        assert (got[i].cost, got[i].audit) == (cost, audit), talk
        assert got[i].repaired_sha256 == hashlib.sha256("\n".join(repaired).encode()).hexdigest(), talk
        assert lines.get(i, []) == repaired, talk
        found = faults(talk)
        assert [got[i][f] for f in ("blank", "duplicate", "truncated")] == [
            found.count(f) for f in ("blank", "duplicate", "truncated")]
        assert got[i].illegal == sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in zip(talk, talk[1:]))


def test_odd_rows(spark):
    rows = [(None, 1, "user", "Hi."), (None, 2, "assistant", "Hello."),
            (1, None, None, None), (1, None, "user", "Where?"), (1, 7, "assistant", "Here."), (1, 4, None, "Now."),
            (2, None, "", "")]
    turns = spark.createDataFrame(rows, SCHEMA).withColumns(dict.fromkeys(["audit", "place", "edit", "row"], F.lit("own")))
    got = {r.conv_id: (r.gaps, r.blank, r.illegal, r.cost, r.audit) for r in repairs(turns).collect()}
    assert got == {None: (0, 0, 0, 0, "KK"), 1: (2, 1, 3, 4, "DKDK"), 2: (0, 1, 0, 2, "D")}
    assert repaired_turns(turns).count() == 4
    assert repairs(turns.limit(0)).count() == repaired_turns(turns.limit(0)).count() == 0


def test_a_very_long_conversation(spark):
    turns = spark.range(60_000).select(
        F.lit(1).cast("long").alias("conv_id"), F.col("id").alias("turn"),
        F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
        F.concat(F.lit("Turn "), "id", F.when(F.col("id") != 10, ".").otherwise("")).alias("text"))
    row = repairs(turns).first()
    assert (row.cost, row.gaps, row.truncated) == (4, 0, 1)
    assert row.audit == "K" * 9 + "DD" + "K" * 59_989
