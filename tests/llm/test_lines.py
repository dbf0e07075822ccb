import random

import pytest

from contrail.llm.lines import edit_distance, repeated_lines, without_repeated_lines
from tests.llm.rows import ODD_TEXTS, documents, odd_documents, prose


def plain_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def edited(text, edits, pick):
    text = list(text)
    for _ in range(edits):
        at, kind = pick.randrange(len(text) or 1), pick.randrange(3)
        text[at:at + (kind > 0)] = [] if kind == 2 else [pick.choice("abcdé漢")]
    return "".join(text)


def test_distance_equals_the_full_table():
    pick = random.Random(1)
    for _ in range(6000):
        a = "".join(pick.choice("abé") for _ in range(pick.randint(0, 14)))
        b = edited(a, pick.randint(0, 4), pick) if a and pick.random() < 0.8 else "ab" * pick.randint(0, 6)
        for most in (1, 2, 3):
            assert edit_distance(a, b, most) == min(plain_distance(a, b), most + 1), (a, b, most)


def near_lines(pick, bases, copies):
    lines = [prose(i, 8).replace("\n", " ")[:pick.randint(20, 50)] for i in range(bases)]
    lines += [edited(pick.choice(lines[:bases]), pick.randint(1, 4), pick) for _ in range(copies)]
    return sorted({x for x in lines if len(x) >= 20}, key=lambda _: pick.random())


def groups_of(lines, links):
    """Which lines are connected, as a set of sets."""
    groups = {x: {x} for x in lines}
    for a, b in links:
        if groups[a] is not groups[b]:
            groups[a] |= groups[b]
            for x in groups[b]:
                groups[x] = groups[a]
    return {frozenset(g) for g in groups.values()}


@pytest.mark.parametrize("bases", [60, 2])
def test_repeats_and_groups_equal_all_pairs_search(spark, bases):
    """With two bases, far more lines share a segment than meet at first."""
    lines = near_lines(random.Random(2), bases, 250)
    texts = ["\n".join(lines[i:i + 7]) for i in range(0, len(lines), 7)]
    rows = repeated_lines(documents(spark, texts)).collect()
    own = {lines[r.doc_id * 7 + r.line_no]: r for r in rows}
    links = [(a, b) for i, a in enumerate(lines) for b in lines[:i] if plain_distance(a, b) <= 2]
    order = {x: (r.doc_id, r.text_key, r.line_no) for x, r in own.items()}
    later = {max(pair, key=order.get) for pair in links}
    assert {x for x, r in own.items() if r.repeated} == later
    for x in later:
        first = lines[own[x].first.doc_id * 7 + own[x].first.line_no]
        assert order[first] < order[x] and plain_distance(first, x) <= 2
    named = {}
    for x, r in own.items():
        named.setdefault(r.line_group, set()).add(x)
    assert {frozenset(g) for g in named.values()} == groups_of(lines, links)


def test_groups_that_meet_late_are_linked(spark):
    """Two groups whose lines all follow earlier ones, and one line of each that are near each other."""
    stem = "these words start every line of both groups and end with "
    left, right = ([stem + start + x for x in "abcdefghijkl"] for start in ("aaaaaaa", "zzzzaaa"))
    bridge = [stem + x for x in ("zaaaaaaa", "zzzaaaaa")]
    lines = [left[0], right[0], *left[1:], *right[1:], *bridge]
    links = [(a, b) for i, a in enumerate(lines) for b in lines[:i] if plain_distance(a, b) <= 2]
    assert len(groups_of(lines, links)) == 1
    rows = repeated_lines(documents(spark, lines)).collect()
    assert len({r.line_group for r in rows}) == 1
    assert {r.doc_id for r in rows if not r.repeated} == {0, 1}


def test_only_later_repeats_go(spark):
    first, near = "a line that stands in many texts", "a line that stands in many text"
    docs = documents(spark, [f"{first}\nshort\nown words of the first text", f"short\n{first}\nother words of this text",
                             f"{near}\nmore words of the third text\n\nshort", first, "short"])
    kept = {r.doc_id: r.text for r in without_repeated_lines(docs).collect()}
    assert kept == {0: f"{first}\nshort\nown words of the first text", 1: "other words of this text",
                    2: "more words of the third text\n"}


def test_short_lines_repeat_equal_ones_only(spark):
    rows = repeated_lines(documents(spark, ["Yes.\n\n \u3000\nNo.", "Yes\n\n \u3000\nNo.", "漢"])).collect()
    got = {(r.doc_id, r.line_no): (r.first.doc_id, r.repeated) for r in rows}
    assert got == {(0, 0): (0, False), (0, 3): (0, False), (1, 0): (1, False), (1, 3): (0, True),
                   (2, 0): (2, False)}


def test_odd_rows(spark):
    docs = odd_documents(spark)
    rows = repeated_lines(docs).collect()
    long = ODD_TEXTS[6].split("\n")
    assert {r.line_no: r.repeated for r in rows if r.doc_id == 6} == {i: x in long[:i] for i, x in enumerate(long) if x}
    kept = without_repeated_lines(docs)
    assert kept.columns == docs.columns and kept.count() == docs.count()
    assert repeated_lines(docs.limit(0)).count() == without_repeated_lines(docs.limit(0)).count() == 0
