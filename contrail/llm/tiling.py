"""Benchmark decontamination by greedy string tiling."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.rolling import Stretches
from contrail.llm.texts import free_name, slices, small_side, text_blocks
from contrail.session import materialize

MIN_TILE = 5
MIN_COVERAGE = 0.5
#: Seeds are looked up in a table of this many bits before the join.
SIEVE_BITS = 22
#: The items' seeds are broadcast for tiling up to this number.
BROADCAST_SEEDS = 500_000
#: What a byte counts for in a word: 0 outside words, A-Z like a-z.
WORD_BYTES = np.array([ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 0 for b in range(128)]
                      + list(range(128, 256)), np.uint64)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, position, hash) of every word of the texts in ``data``.

    Words are runs of ASCII letters and digits and of all other characters
    beyond ASCII; ASCII letters count in lower case. Scripts without spaces would
    make whole sentences one word, so each character from U+3000 to U+9FFF (kana,
    Han) and of Thai and Lao is a word.
    """
    values = WORD_BYTES[data]
    inside = np.concatenate([[False], values > 0, [False]])
    single = (data >= 0xE3) & (data <= 0xE9)
    single[:-1] |= (data[:-1] == 0xE0) & (data[1:] >= 0xB8) & (data[1:] <= 0xBB)
    single = np.flatnonzero(single)
    edges = np.unique(np.concatenate([offsets, single, single + 3]))
    edges = edges[(edges > 0) & (edges < len(data))]
    begins = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    begins[edges] |= inside[edges + 1]
    ends[edges] |= inside[edges]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    first = np.searchsorted(start, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    return text, np.arange(len(start)) - first[text], Stretches(values).hashes(start, end)


def seed_hashes(text: np.ndarray, position: np.ndarray, words: np.ndarray, span: int
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, position, hash) of every run of ``span`` words within one text, from the words' hashes."""
    n = max(len(words) - span + 1, 0)
    at = np.arange(n)
    whole = np.flatnonzero(text[:n] == text[span - 1:span - 1 + n])
    return text[whole], position[whole], Stretches(words).hashes(at, at + span)[whole]


def _seeds(rows: DataFrame, spans: list[int], sieve: np.ndarray | None = None) -> DataFrame:
    """(key, position, seed, span) of the rows (key, text).

    With a sieve, the seeds of every span that pass it. Without one, the seeds of
    the last span, and one seed for each text that has fewer words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for first, _, data, offsets in text_blocks(batch.column(1)):
                words = word_hashes(data, offsets)
                for span in spans:
                    text, position, seed = seed_hashes(*words, span)
                    if sieve is not None:
                        kept = sieve[seed >> np.uint64(64 - SIEVE_BITS)]
                    else:
                        kept = (np.bincount(text, minlength=1)[text] == 1) | (span == spans[-1])
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(text[kept] + first)), pa.array(position[kept]),
                         pa.array(seed[kept].view(np.int64)), pa.array(np.full(int(kept.sum()), span))],
                        names=["key", "position", "seed", "span"])

    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, position long, seed long, span long")


def tiles(position: np.ndarray, seeds: np.ndarray, item: np.ndarray, span: int) -> list[tuple[int, int, int]]:
    """Greedy string tiling of a text and an item: (start in the text, start in the item, words).

    ``seeds`` are those of the text that the item has too, at the sorted places
    ``position``; ``item`` holds all seeds of the item. The longest match of
    unmarked words is marked first, then the next, down to ``span`` words. Of
    equally long ones the first in the item is marked, at its first place in the text.
    Running hashes over the seeds tell whether matches of a length exist, so
    that repeated words take no more room than others.
    """
    here, there = Stretches(seeds), Stretches(item)
    ends = np.append(np.flatnonzero(np.diff(position) != 1) + 1, len(position))
    # How many seeds in a row, from each one on, have unmarked words only.
    free = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(len(position))
    places = np.arange(len(item))
    item_free = len(item) - places

    def matches(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        a, b = np.flatnonzero(free >= size), np.flatnonzero(item_free >= size)
        x, y = here.hashes(a, a + size), there.hashes(b, b + size)
        both, shared = np.isin(x, y), np.isin(y, x)
        return a[both], x[both], b[shared], y[shared]

    def mark(left: np.ndarray, at: np.ndarray, start: int, words: int) -> None:
        before = np.searchsorted(at, start + words)
        left[:before] = np.minimum(left[:before], np.maximum(start - span + 1 - at[:before], 0))

    found, most = [], len(item)
    while True:
        size, most = 0, min(most, int(free.max(initial=0)), int(item_free.max(initial=0)))
        while size < most:
            middle = (size + most + 1) // 2
            size, most = (middle, most) if len(matches(middle)[0]) else (size, middle - 1)
        if not size:
            return found
        a, x, b, y = matches(size)
        open_places = defaultdict(list)
        for i, value in zip(a[::-1].tolist(), x[::-1].tolist()):
            open_places[value].append(i)
        for t, value in zip(b.tolist(), y.tolist()):
            own = open_places[value]
            while own and free[own[-1]] < size:
                own.pop()
            if own and item_free[t] >= size:
                start, words = int(position[own.pop()]), size + span - 1
                found.append((start, t, words))
                mark(free, position, start, words)
                mark(item_free, places, t, words)
        most = size - 1


def _tile(pairs: DataFrame) -> DataFrame:
    """``tiles`` and ``covered_words`` for rows (text_key, item_key, shared, item_seeds, span)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for shared, item, span in zip(batch.column(2), batch.column(3), batch.column(4).to_pylist()):
                position, seeds = (shared.values.field(i).to_numpy() for i in (0, 1))
                order = np.argsort(position)
                found.append(tiles(position[order], seeds[order].view(np.uint64),
                                   item.values.field(1).to_numpy().view(np.uint64), span))
            kind = pa.list_(pa.struct([("doc_start", pa.int64()), ("item_start", pa.int64()), ("words", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([sum(n for _, _, n in t) for t in found], pa.int64()),
                 pa.array([[dict(zip(("doc_start", "item_start", "words"), x)) for x in t] for t in found], kind)],
                names=["text_key", "item_key", "covered_words", "tiles"])

    return pairs.mapInArrow(run, "text_key long, item_key long, covered_words long, "
                                 "tiles array<struct<doc_start long, item_start long, words long>>")


def leaked_texts(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                 item_text: str = "text", span: int = MIN_TILE, coverage: float = MIN_COVERAGE) -> DataFrame:
    """(text_key, item_id, covered_words, item_words, coverage, tiles) of leaked benchmark items.

    ``text_key`` is ``xxhash64`` of the document's text. An item leaks if
    tiles of ``span`` words or more, in any order, cover the share
    ``coverage`` of its words. An item of fewer than ``span`` words leaks where
    it stands whole, so leave out items too short to tell anything. Null texts
    have no words; items with the same id and different texts are matched one by
    one; a null item_id is reported as null.
    """
    items = materialize(benchmark.select(F.xxhash64(item_text).alias("item_key"), F.col(item_id).alias("item_id"),
                                         F.col(item_text).alias("text")).distinct())
    seeds = materialize(_seeds(items.select("item_key", "text").distinct(), list(range(1, span + 1)))
                        .withColumnRenamed("key", "item_key"))
    sieve = np.zeros(1 << SIEVE_BITS, bool)
    slots = seeds.select(F.shiftrightunsigned("seed", 64 - SIEVE_BITS).alias("slot")).distinct()
    sieve[[r.slot for r in slots.collect()]] = True
    spans = sorted(r.span for r in seeds.select("span").distinct().collect())
    found = _seeds(docs.select(F.xxhash64(text).alias("text_key"), F.col(text).alias("text")), spans, sieve)
    # One row per place in a text, however often the item repeats the seed.
    shared = (found.drop("span").join(small_side(seeds.select("seed", "item_key").distinct()), "seed")
              .groupBy(F.col("key").alias("text_key"), "item_key")
              .agg(F.collect_set(F.struct("position", "seed")).alias("shared")))
    whole = seeds.groupBy("item_key", "span").agg(F.sort_array(F.collect_list(F.struct("position", "seed"))).alias("item_seeds"))
    whole = F.broadcast(whole) if seeds.count() <= BROADCAST_SEEDS else whole
    words = seeds.groupBy("item_key").agg(F.max(F.col("position") + F.col("span")).alias("item_words"))
    tiled = _tile(shared.join(whole, "item_key").select("text_key", "item_key", "shared", "item_seeds", "span"))
    return (tiled.join(small_side(words), "item_key")
            .withColumn("coverage", F.col("covered_words") / F.col("item_words"))
            .where(F.col("coverage") >= coverage)
            .join(small_side(items.drop("text")), "item_key")
            .select("text_key", "item_id", "covered_words", "item_words", "coverage", "tiles"))


def leaked_items(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 **options) -> DataFrame:
    """(doc_id, item_id, covered_words, item_words, coverage, tiles) for documents with leaked items.

    One row per document row and item; see ``leaked_texts`` for the options.
    """
    leaks = materialize(leaked_texts(docs, benchmark, text, **options))
    own = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_key"))
    return own.join(small_side(leaks), "text_key").drop("text_key")


def without_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """``docs`` without the rows whose text holds a leaked benchmark item. All columns are kept."""
    key = free_name(docs, "text_key")
    leaks = materialize(leaked_texts(docs, benchmark, text, **options).select(
        F.col("text_key").alias(f"{key}_leaked")).distinct())
    return docs.join(small_side(leaks), F.xxhash64(text) == F.col(f"{key}_leaked"), "left_anti")
