import random

import numpy as np

from contrail.llm.tiling import leaked_items, seed_hashes, tiles, without_leaks, word_hashes
from tests.llm.rows import documents, odd_documents, prose


def plain_tiles(a, b, span):
    """Greedy string tiling by comparing every pair of unmarked positions."""
    used_a, used_b, found = set(), set(), []
    while True:
        best = (0, 0, 0)
        for j in range(len(b)):
            for i in range(len(a)):
                n = 0
                while (i + n < len(a) and j + n < len(b) and a[i + n] == b[j + n]
                       and i + n not in used_a and j + n not in used_b):
                    n += 1
                best = max(best, (n, -j, -i))
        n, j, i = best[0], -best[1], -best[2]
        if n < span:
            return found
        found.append((i, j, n))
        used_a |= set(range(i, i + n))
        used_b |= set(range(j, j + n))


def words_of(n, seed):
    pick = random.Random(seed)
    return [pick.choice("abc") for _ in range(n)]


def seeds_of(words, span):
    text = " ".join(words).encode()
    return seed_hashes(*word_hashes(np.frombuffer(text, np.uint8), np.array([0, len(text)])), span)[2]


def shared_tiles(a, b, span):
    here, there = seeds_of(a, span), seeds_of(b, span)
    position = np.flatnonzero(np.isin(here, there))
    return tiles(position, here[position], there, span)


def test_tiles_equal_plain_tiling():
    for seed in range(60):
        a, b = words_of(60, seed), words_of(25, seed + 1000)
        span = 2 + seed % 4
        assert shared_tiles(a, b, span) == plain_tiles(a, b, span)


def test_repeated_words_take_no_pairs_of_places():
    assert shared_tiles(["a", "b"] * 50_000, ["a", "b"] * 10_000, 5) == [(0, 0, 20_000)]
    assert shared_tiles(["a"] * 900 + ["x"] + ["a"] * 700, ["a"] * 2_000, 5) == [(0, 0, 900), (901, 900, 700)]


def test_seeds_stay_within_their_text():
    texts = [b"One two, three", b"four", b"", b"ONE two three one"]
    offsets = np.cumsum([0, *map(len, texts)])
    text, position, seed = seed_hashes(*word_hashes(np.frombuffer(b"".join(texts), np.uint8), offsets), 3)
    assert list(zip(text.tolist(), position.tolist())) == [(0, 0), (3, 0), (3, 1)]
    assert seed[0] == seed[1] != seed[2]


def test_characters_are_words_in_scripts_without_spaces():
    text = "año 東京abc ไทย 한국".encode()
    assert len(word_hashes(np.frombuffer(text, np.uint8), np.array([0, len(text)]))[2]) == 1 + 2 + 1 + 3 + 1


def test_finds_short_items_and_items_without_spaces(spark):
    benchmark = spark.createDataFrame([(1, "Seven green bottles"), (2, "春の海ひねもすのたりのたりかな"), (3, "bottles green")],
                                      "item_id long, text string")
    docs = documents(spark, ["There were seven GREEN bottles, once.", "これは春の海ひねもすのたりのたりかなという句です", "seven bottles", "春の海"])
    found = {(r.doc_id, r.item_id, r.coverage) for r in leaked_items(docs, benchmark).collect()}
    assert found == {(0, 1, 1.0), (1, 2, 1.0)}


def test_finds_whole_reordered_and_no_partial_passages(spark):
    item, other = prose(1, 40), prose(2, 40)
    w = item.split()
    texts = [f"{prose(10, 200)} {item} {prose(11, 50)}", " ".join(w[20:] + prose(12, 9).split() + w[:20]).upper(),
             " ".join(w[:12]) + " " + prose(13, 100), prose(14, 300)]
    benchmark = spark.createDataFrame([(7, item), (8, other), (9, "too short"), (None, None)], "item_id long, text string")
    docs = documents(spark, texts)
    rows = {r.doc_id: r for r in leaked_items(docs, benchmark).collect()}
    assert set(rows) == {0, 1} and {r.item_id for r in rows.values()} == {7}
    assert rows[0].coverage == 1 and rows[0].tiles[0].words == 40 and len(rows[1].tiles) == 2
    clean = without_leaks(docs, benchmark)
    assert clean.columns == docs.columns and sorted(r.doc_id for r in clean.collect()) == [2, 3]


def test_odd_rows(spark):
    docs = odd_documents(spark)
    benchmark = spark.createDataFrame([(1, prose(8, 90)), (1, prose(8, 90)), (2, None), (3, "")], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in leaked_items(docs, benchmark).collect()] == [(8, 1), (8, 1)]
    assert without_leaks(docs, benchmark).count() == docs.count() - 2
    assert leaked_items(docs.limit(0), benchmark).count() == leaked_items(docs, benchmark.limit(0)).count() == 0
