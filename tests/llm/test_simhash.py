import random

import numpy as np
import pytest
import xxhash

from contrail.llm.simhash import fingerprint, fingerprint_groups, near_duplicates, one_of_each_group
from tests.llm.rows import documents, odd_documents, prose


def plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_all_pairs(prints):
    root = {p: p for p in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= 3:
                root[find(a)] = find(b)
    return {frozenset(x for x in prints if find(x) == r) for r in {find(p) for p in prints}}


def test_fingerprint_follows_its_definition(spark):
    for text in ["", " ", "One", "one two", "One TWO three", "Ä b\x0bc\td e f", prose(1, 400), "a b c " * 40]:
        assert fingerprint(text.encode()) == plain_fingerprint(text)


@pytest.mark.parametrize("shard_points", [20, 100, 8192])
def test_groups_equal_all_pairs_search(spark, shard_points):
    pick = random.Random(3)
    prints = {pick.getrandbits(64) for _ in range(700)}
    for p in list(prints)[:60]:
        for _ in range(pick.randint(1, 6)):
            p ^= sum(1 << b for b in pick.sample(range(64), pick.randint(1, 4)))
            prints.add(p)
    dense = pick.getrandbits(64)
    prints |= {dense ^ (1 << a) ^ (1 << b) for a in range(20) for b in range(20)}
    table = spark.createDataFrame([(int(np.uint64(p).astype(np.int64)),) for p in prints], "p long")
    found = {}
    for r in fingerprint_groups(table, shard_points=shard_points).collect():
        found.setdefault(r.root, set()).add(r.fingerprint % (1 << 64))
    assert {frozenset(g) for g in found.values()} == {g for g in groups_by_all_pairs(prints) if len(g) > 1}


def test_copies_share_a_component_and_one_stays(spark):
    texts = [prose(1, 300), prose(2, 300), prose(1, 300), prose(1, 300) + " tail", prose(4, 300)]
    docs = documents(spark, texts, [10, 11, 12, 13, 14])
    got = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
    assert got[10] == got[12] == got[13] == 10 and got[11] == 11 and got[14] == 14
    assert sorted(r.doc_id for r in one_of_each_group(docs).collect()) == [10, 11, 14]


def test_odd_rows(spark):
    docs = odd_documents(spark)
    rows = near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    assert {r.component_id for r in rows if r.fingerprint == "0" * 16} == {1}
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 3, 5, 6, 7, 8]
    assert near_duplicates(docs.limit(0)).count() == one_of_each_group(docs.limit(0)).count() == 0
