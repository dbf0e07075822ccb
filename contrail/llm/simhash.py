"""Near-duplicate documents by SimHash fingerprints and vantage-point trees."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.llm.rolling import mixed
from contrail.llm.texts import byte_texts, free_name, slices
from contrail.operators.graph import connected_components
from contrail.session import materialize

SHINGLE_WORDS = 3
HASH_SEED = 42
MAX_BITS = 3


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 for a text without words.

    Words are runs of bytes other than space and tab to carriage return, with
    A-Z in lower case. Each shingle's XXH64 votes on every bit, repeated
    shingles again; a bit is set if more than half of the hashes set it. A
    text shorter than a shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle_words, len(words)) - 1
    spans = zip(starts[:len(words) - last].tolist(), ends[last:].tolist())
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans], "<u8")
    votes = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[i:i + (1 << 16)].view(np.uint8), bitorder="little")
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, text: str, name: str,
                     shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with the fingerprint of column ``text`` as a signed long column ``name``."""
    where = docs.columns.index(text)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            prints = np.array([fingerprint(t, shingle_words) for t in byte_texts(batch.column(where))],
                              np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(prints)],
                                             names=[*batch.schema.names, name])

    return docs.mapInArrow(add, T.StructType([*docs.schema, T.StructField(name, T.LongType())]))


@dataclass
class Ball:
    """A tree node: points within ``radius`` bits of ``centre`` lie inside, others outside."""

    centre: np.uint64
    radius: int
    inside: Ball | int
    outside: Ball | int


def best_split(points: np.ndarray, tries: int = 8) -> tuple[np.uint64, int] | None:
    """The vantage point and radius that halve the points with fewest near the boundary.

    None if every distance from every point tried is the same.
    """
    best, found = None, None
    for centre in points[:: max(1, len(points) // tries)][:tries]:
        d = np.bitwise_count(points ^ centre)
        radius = int(np.median(d))
        if radius == d.max():
            radius -= 1
        inside = int((d <= radius).sum())
        if radius < 0 or inside == 0:
            continue
        near = int((np.abs(d.astype(int) - radius) <= MAX_BITS).sum())
        cost = near + abs(len(points) - 2 * inside)
        if best is None or cost < best:
            best, found = cost, (centre, radius)
    return found


def grow(points: np.ndarray, leaf: float, shards: list[int]) -> Ball | int:
    """A tree over a sample of the points; its leaves are shard numbers, inside before outside."""
    split = best_split(points) if len(points) > leaf else None
    if split is None:
        shards.append(len(points))
        return len(shards) - 1
    centre, radius = split
    within = np.bitwise_count(points ^ centre) <= radius
    return Ball(centre, radius, grow(points[within], leaf, shards), grow(points[~within], leaf, shards))


def route(node: Ball | int, points: np.ndarray, rows: np.ndarray, home: np.ndarray, bits: int
          ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(shard, rows, home): the shards where a point lies or may have a neighbour within ``bits``.

    By the triangle inequality, points within ``bits`` of each other have
    distances from the centre that differ by ``bits`` at most. A pair that a
    boundary parts meets in the outer shard only, so inner points visit outwards.
    """
    if not len(rows):
        return
    if isinstance(node, int):
        yield node, rows, home
        return
    d = np.bitwise_count(points[rows] ^ node.centre).astype(int)
    inner = d <= node.radius
    # A visitor may look for neighbours on both sides; a resident stays resident on its own side.
    to_inner = inner | (~home & (d <= node.radius + bits))
    to_outer = d > node.radius - bits
    yield from route(node.inside, points, rows[to_inner], (home & inner)[to_inner], bits)
    yield from route(node.outside, points, rows[to_outer], (home & ~inner)[to_outer], bits)


def links_within(here: np.ndarray, there: np.ndarray, points: np.ndarray, bits: int,
                 block: int = 1 << 21) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row pairs (one of ``here``, one of ``there``) whose points differ in ``bits`` bits at most."""
    if not len(here) or not len(there):
        return
    split = best_split(points[here], 2) if len(here) * len(there) > block and len(here) > 256 else None
    if split:
        centre, radius = split
        d, e = (np.bitwise_count(points[x] ^ centre).astype(int) for x in (here, there))
        yield from links_within(here[d <= radius], there[e <= radius + bits], points, bits, block)
        yield from links_within(here[d > radius], there[e > radius - bits], points, bits, block)
        return
    step = max(1, block // len(there))
    for i in range(0, len(here), step):
        a, b = np.nonzero(np.bitwise_count(points[here[i:i + step], None] ^ points[there]) <= bits)
        yield here[i:i + step][a], there[b]


def settle(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups that the links a-b join; each row's label is its group's smallest row."""
    while len(a):
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            break
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def equal_blocks(points: np.ndarray, bits: int, bins: int) -> Iterator[np.ndarray]:
    """For each of ``bits`` + 1 blocks of the 64 bits: one of ``bins`` numbers for the block's value.

    Fingerprints within ``bits`` bits agree in one block at least.
    """
    edges = [64 * i // (bits + 1) for i in range(bits + 2)]
    for i, (low, high) in enumerate(zip(edges, edges[1:])):
        values = (points >> np.uint64(low)) & np.uint64((1 << (high - low)) - 1)
        yield (mixed(values * np.uint64(bits + 1) + np.uint64(i)) % np.uint64(bins)).view(np.int64)


def fingerprint_groups(prints: DataFrame, bits: int = MAX_BITS, shard_points: int = 8_192,
                       sample_points: int = 65_536) -> DataFrame:
    """(fingerprint, root) for every distinct fingerprint linked to another one.

    ``prints`` has one long column of distinct fingerprints. Links join
    fingerprints that differ in ``bits`` bits at most; ``root`` is the same
    value for all that links connect.

    Linked fingerprints have a block of bits in common. So every fingerprint goes
    to one bin for each of its blocks, with ``shard_points`` in a bin on average.
    Where a common block makes far larger bins, a vantage-point tree, grown on a sample of at most ``sample_points``, deals
    every fingerprint to one shard, and to each further shard where the
    triangle inequality allows a neighbour. Shards search exactly, with the same
    kind of tree over their own points, and return one link per point, never all
    pairs of a dense group.
    """
    prints = prints.toDF("fingerprint")
    bins = max(1, (bits + 1) * prints.count() // shard_points)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in equal_blocks(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64), bits, bins):
                yield pa.RecordBatch.from_arrays([pa.array(block), batch.column(0)], names=["block", "fingerprint"])

    blocked = prints.mapInArrow(blocks, "block long, fingerprint long")
    largest = blocked.groupBy("block").count().agg(F.max("count")).first()[0] or 0
    sample = prints.orderBy(F.xxhash64("fingerprint"), "fingerprint").limit(sample_points if largest > 2 * shard_points else 0)
    points = np.array([r[0] for r in sample.collect()], np.int64).view(np.uint64)
    tree = grow(points, max(shard_points * len(points) / max(largest, 1), 2), [])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Blocks are made anew here: a second function behind the first would double a task's Python processes.
        for batch in blocks(batches):
            own = batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)
            for shard, where, home in route(tree, own, np.arange(len(own)), np.ones(len(own), bool), bits):
                rows = pa.array(where)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), pa.array(np.full(len(where), shard, np.int64)), batch.column(1).take(rows),
                     pa.array(home)], names=["block", "shard", "fingerprint", "home"])

    def search(part: pd.DataFrame) -> pd.DataFrame:
        own = part["fingerprint"].to_numpy(np.int64).view(np.uint64)
        labels = np.arange(len(own))
        for a, b in links_within(np.flatnonzero(part["home"].to_numpy(bool)), labels.copy(), own, bits):
            labels = settle(labels, a, b)
        # A fingerprint stands twice in a bin that two of its blocks lead to.
        linked = np.flatnonzero(own != own[labels])
        return pd.DataFrame({"src": own[linked].view(np.int64), "dst": own[labels[linked]].view(np.int64)})

    dealt = prints.mapInArrow(deal, "block long, shard long, fingerprint long, home boolean")
    links = dealt.groupBy("block", "shard").applyInPandas(search, "src long, dst long")
    return connected_components(links).toDF("fingerprint", "root")


def _grouped(docs: DataFrame, doc_id: str, text: str, shingle_words: int, bits: int) -> DataFrame:
    """(doc_id, text_key, fingerprint, root) for every row; rows of one group share ``root``."""
    own = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_key"),
                      F.col(text).alias("text"))
    prints = materialize(with_fingerprint(own, "text", "fingerprint", shingle_words).drop("text"))
    groups = fingerprint_groups(prints.select("fingerprint").distinct(), bits)
    return prints.join(groups, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS, bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    Fingerprints that differ in ``bits`` bits at most are linked, and
    ``component_id`` is the smallest doc_id that links reach, the row's own
    included. Texts that are null, empty or blank have fingerprint 0 and are
    linked like any other. Repeated rows stay repeated; a null doc_id is never
    the smallest unless its group has no other. Other columns are ignored.
    """
    rows = _grouped(docs, doc_id, text, shingle_words, bits)
    first = rows.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rows.join(first, "root").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      shingle_words: int = SHINGLE_WORDS, bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest doc_id.

    If several rows of a group have that doc_id, one of them stays. All
    columns are kept.
    """
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    first = _grouped(docs, doc_id, text, shingle_words, bits).groupBy("root").agg(F.min(order).alias("first"))
    key, kept_id, kept_key = (free_name(docs, n) for n in ("text_key", "kept_id", "kept_key"))
    kept = materialize(first.select(F.col("first.doc_id").alias(kept_id),
                                    F.col("first.text_key").alias(kept_key)))
    rows = docs.withColumn(key, F.xxhash64(text))
    rows = rows.join(kept, (F.col(key) == F.col(kept_key)) & F.col(doc_id).eqNullSafe(F.col(kept_id)),
                     "left_semi")
    return rows.dropDuplicates([key, doc_id]).drop(key)
