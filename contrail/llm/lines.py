"""Line deduplication with a segment-partition join under an edit distance."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.llm.rolling import Stretches, mixed
from contrail.llm.texts import free_name, slices, small_side
from contrail.operators.graph import connected_components
from contrail.session import materialize

MAX_EDITS = 2
#: Shorter lines are compared for equality only: two edits could turn one into a line of another meaning.
MIN_CHARS = 20
#: Two pairs of characters go and two come where one character is replaced.
SKETCH_BITS = 4
#: How many of the earliest lines that share a segment every line meets.
FIRST_LOOKS = 8
#: Odd numbers that spread the two characters of a pair over 32 bits.
SPREAD = np.uint32(0x9E3779B1), np.uint32(0x85EBCA77)


def edit_distance(a: str, b: str, most: int = MAX_EDITS) -> int:
    """The edit distance of two texts, or ``most`` + 1 if it is larger.

    Bit-parallel over a band: bit i of a column of the distance table stands
    for the row i - ``most`` places below the diagonal, since cells further
    away exceed ``most``. Each step moves one column right and one row down.
    """
    if abs(len(a) - len(b)) > most:
        return most + 1
    if len(a) > len(b):
        a, b = b, a
    if not a:
        return len(b)
    width = 2 * most + 1
    # equal[j]: which of the band's rows in column j hold b's character.
    rows = np.full(len(b) + width, -1, np.int64)
    rows[most:most + len(a)] = np.frombuffer(a.encode("utf-32-le"), "<u4")
    columns = np.frombuffer(b.encode("utf-32-le"), "<u4").astype(np.int64)
    equal = np.zeros(len(b), np.int64)
    for i in range(width):
        equal |= (rows[i:i + len(b)] == columns).astype(np.int64) << i
    full, lowest = (1 << width) - 1, 1 << (width - 1)
    # Rows above the table count down to 0 at its top, rows below it count up.
    up, down = full & ~((1 << most) - 1), 0
    # Follow the band's lowest diagonal to the last row, then that row.
    end = max(len(a) - most, 0)
    distance = min(len(a), most)
    last = 1 << (most + distance)
    for j, match in enumerate(equal.tolist()):
        same = ((((match & up) + up) ^ up) | match | down) & full
        right_up = (down | ~(same | up)) & full
        right_down = same & up
        if j < end:
            distance += not same & lowest
            if distance > 2 * most + len(b) - len(a):
                return most + 1
        else:
            last >>= 1
            distance += bool(right_up & last) - bool(right_down & last)
        same >>= 1
        up = (right_down | ~(same | right_up)) & full
        down = same & right_up
    return min(distance, most + 1)


class Lines:
    """The lines of a run of texts that have ``least`` characters or more, not all of them white space."""

    def __init__(self, texts: pa.Array, least: int) -> None:
        sizes = pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        joined = "".join(t for t in texts.to_pylist() if t)
        self.chars = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        self.joined = joined
        text_end = np.cumsum(sizes)
        breaks = np.flatnonzero(self.chars == 10)
        # Each text ends a line, and so does each line break; the break is no part of the line.
        end = np.concatenate([breaks, text_end])
        after = np.concatenate([breaks + 1, text_end])
        text = np.concatenate([np.searchsorted(text_end, breaks, "right"), np.arange(len(sizes))])
        order = np.lexsort((after, text))
        self.end, self.text = end[order], text[order]
        self.start = np.concatenate([[0], after[order][:-1]])[:len(self.end)]
        first = np.searchsorted(self.text, np.arange(len(sizes)))
        self.number = np.arange(len(self.text)) - first[self.text]
        self._keep(self.end - self.start >= max(least, 1))
        self._keep(~np.fromiter((joined[a:b].isspace() for a, b in zip(self.start.tolist(), self.end.tolist())),
                                bool, len(self.start)))
        self.stretches = Stretches(self.chars)
        self.line = self.stretches.hashes(self.start, self.end)

    def _keep(self, which: np.ndarray) -> None:
        for name in ("start", "end", "text", "number"):
            setattr(self, name, getattr(self, name)[which])

    def distinct(self) -> None:
        self.line, at = np.unique(self.line, return_index=True)
        self._keep(at)

    def sketch(self) -> np.ndarray:
        """Which pairs of neighbouring characters, in 64 classes, stand an odd number of times in each line.

        An edit changes SKETCH_BITS of these bits at most.
        """
        if not len(self.start):
            return np.zeros(0, np.uint64)
        odd = np.zeros(len(self.chars), np.uint64)
        pairs = self.chars[:-1] * SPREAD[0] + self.chars[1:] * SPREAD[1] >> np.uint32(26)
        np.bitwise_xor.accumulate(np.left_shift(np.uint64(1), pairs, dtype=np.uint64), out=odd[1:])
        return odd[np.maximum(self.end - 1, self.start)] ^ odd[self.start]

    def keys(self, edits: int, probe: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(rows, key) of each line's segments, or of the substrings that may equal a shorter line's.

        A line of n characters has ``edits`` + 1 segments. If another line lies
        within ``edits`` edits, it holds one of them unchanged, displaced by no
        more than the edits before and after it allow.
        """
        size, parts = self.end - self.start, edits + 1
        for shorter in range(edits + 1 if probe else 1):
            n = size - shorter
            for i in range(parts):
                own = n // parts
                longer = n % parts
                at = i * own + np.minimum(i, longer)
                own = own + (i < longer)
                low, high = (max(-i, shorter - (edits - i)), min(i, shorter + edits - i)) if probe else (0, 0)
                for move in range(low, high + 1):
                    start = at + move
                    rows = np.flatnonzero((start >= 0) & (start + own <= size) & (own > 0))
                    begin = self.start[rows] + start[rows]
                    segment = self.stretches.hashes(begin, begin + own[rows])
                    yield rows, mixed(segment + n[rows].astype(np.uint64) * np.uint64(parts) + np.uint64(i))


def _each(docs: DataFrame, schema: str, least: int, rows_of) -> DataFrame:
    """What ``rows_of(lines, batch)`` yields for runs of the rows (text, ...)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(0)), 0).to_numpy(zero_copy_only=False))
            cuts = np.flatnonzero(np.diff(sizes // (1 << 20))) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(batch)]):
                part = batch.slice(a, b - a)
                for columns in rows_of(Lines(part.column(0), least), part):
                    yield pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) if isinstance(c, np.ndarray) and c.dtype == np.uint64
                                                      else pa.array(c) for c in columns], names=names)

    names = T.StructType.fromDDL(schema).names
    return docs.mapInArrow(run, schema)


def _near(edits: int) -> F.Column:
    """Different lines p and i whose sketches allow for ``edits`` edits."""
    return F.expr(f"bit_count(p.sketch ^ i.sketch) <= {SKETCH_BITS * edits} AND p.line <> i.line")


def _pairs(probes: DataFrame, index: DataFrame, near: F.Column) -> DataFrame:
    """(a, b, key): lines that share a key and meet ``near``."""
    return probes.alias("p").join(index.alias("i"), (F.col("p.key") == F.col("i.key")) & near).select(
        F.least("p.line", "i.line").alias("a"), F.greatest("p.line", "i.line").alias("b"), "p.key")


def _verified(texts: DataFrame, pairs: DataFrame, edits: int, least: int) -> DataFrame:
    """(a, b, distance): the pairs of lines within ``edits`` edits."""
    wanted = materialize(pairs.select(F.explode(F.array("a", "b")).alias("wanted")).distinct())

    def written(lines: Lines, _) -> Iterator[tuple]:
        lines.distinct()
        yield lines.line, [lines.joined[a:b] for a, b in zip(lines.start.tolist(), lines.end.tolist())]

    lines = materialize(_each(texts, "line long, words string", least, written)
                        .join(small_side(wanted), F.col("line") == F.col("wanted"), "left_semi")
                        .dropDuplicates(["line"]))
    both = (pairs.join(lines.toDF("a", "words_a"), "a").join(lines.toDF("b", "words_b"), "b")
            .select("a", "b", "words_a", "words_b"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far = [edit_distance(x, y, edits) for x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            found = pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(far, pa.int64())],
                                               names=["a", "b", "distance"])
            yield found.filter(pc.less_equal(found.column(2), edits))

    return materialize(both.mapInArrow(verify, "a long, b long, distance long"))


def line_links(texts: DataFrame, first: DataFrame, edits: int = MAX_EDITS, least: int = MIN_CHARS,
               looks: int = FIRST_LOOKS) -> DataFrame:
    """(a, b, distance): pairs of different lines within ``edits`` edits, by their 64-bit hashes.

    ``texts`` has a text and a value that orders it; ``first`` has the first
    place of every ``line``. Lines shorter than ``least`` characters stay out.
    Candidates share a segment; the sketches of their characters must allow the
    distance, and the distance itself decides.

    A large group of near copies would give pairs by the square of its size. So
    each line first meets the ``looks`` earliest lines of a segment only. One
    that is near an earlier line has its group then. Where more lines share a
    segment, those without a group meet all others, and lines of different
    groups meet each other. So all pairs are found but those whose lines other
    links connect already: every line near an earlier one has a link to an earlier
    one, and the groups are those of all pairs.
    """
    texts = texts.toDF("text", "at")
    kind = texts.schema["at"].dataType.simpleString()

    def keyed(*sides: bool) -> DataFrame:
        """(key, line, sketch, at, probe) of the segments (False), the substrings to probe with (True) or both."""
        def rows_of(lines: Lines, batch: pa.RecordBatch) -> Iterator[tuple]:
            lines.distinct()
            sketch, at = lines.sketch(), batch.column(1).take(pa.array(lines.text))
            for probe in sides:
                for rows, key in lines.keys(edits, probe):
                    yield (key, lines.line[rows], sketch[rows], *([] if sides == (True,) else [at.take(pa.array(rows))]),
                           *([np.full(len(rows), probe)] if len(sides) > 1 else []))

        schema = "key long, line long, sketch long" + f", at {kind}" * (sides != (True,)) + ", probe boolean" * (len(sides) > 1)
        return _each(texts, schema, least, rows_of)

    # Dealt by key once, for the distinct lines, their order and the join.
    index = keyed(False).repartition("key").groupBy("key", "line", "sketch").agg(F.min("at").alias("at"))
    index = index.withColumn("place", F.row_number().over(Window.partitionBy("key").orderBy(F.asc_nulls_last("at"), "line")))
    # Every line probes with its own segments too. Where it is the last of the early lines, it marks a key that may have more.
    last = (F.col("p.line") == F.col("i.line")) & (F.col("i.place") == looks)
    found = _pairs(keyed(True), index.where(F.col("place") <= looks), _near(edits) | last)
    found = materialize(found.select("a", "b", F.when(F.col("a") == F.col("b"), F.col("key")).alias("key")).distinct())
    links = _verified(texts, found.where("key IS NULL").select("a", "b"), edits, least)
    crowded = found.where("key IS NOT NULL").select("key")
    if crowded.isEmpty():
        return links

    place_a, place_b = first.toDF("a", "place_a"), first.toDF("b", "place_b")
    later = links.join(place_a, "a").join(place_b, "b").select(
        F.when(F.col("place_a") < F.col("place_b"), F.col("b")).otherwise(F.col("a")).alias("line")).distinct()
    grouped = small_side(materialize(later.join(connected_components(links, "a", "b").toDF("line", "grouped"), "line")))
    sides = keyed(False, True).drop("at").join(small_side(crowded), "key", "left_semi").distinct()
    sides = materialize(sides.join(grouped, "line", "left"))
    probes, rest = (sides.where(F.col("probe") == probe).drop("probe") for probe in (True, False))
    apart = F.coalesce(F.col("p.grouped") != F.col("i.grouped"), F.lit(True))
    late = materialize(_pairs(probes, rest, _near(edits) & apart)
                       .select("a", "b").distinct().join(found, ["a", "b"], "left_anti"))
    return links if late.isEmpty() else links.unionByName(_verified(texts, late, edits, least))


def _places(docs: DataFrame, doc_id: str, text: str, edits: int, least: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Where each line stands, the first place near each line, and the links between lines."""
    own = docs.select(F.col(text).alias("text"), F.xxhash64(text).alias("text_key"), F.col(doc_id).alias("doc_id"))

    def places(lines: Lines, batch: pa.RecordBatch) -> Iterator[tuple]:
        at = pa.array(lines.text)
        yield batch.column(2).take(at), batch.column(1).take(at), lines.number, lines.line

    kind = docs.schema[doc_id].dataType.simpleString()
    found = materialize(_each(own, f"doc_id {kind}, text_key long, line_no long, line long", 1, places))
    first = materialize(found.groupBy("line").agg(F.min(_place()).alias("own_first")))
    links = line_links(own.select("text", "doc_id"), first, edits, least).select("a", "b")
    ways = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    linked = ways.join(first.withColumnRenamed("line", "b"), "b").groupBy(F.col("a").alias("line")).agg(
        F.min("own_first").alias("near_first"))
    return found, first.join(linked, "line", "left").select(
        "line", F.least("own_first", "near_first").alias("first")), links


def _place() -> F.Column:
    return F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key", "line_no")


def _is_repeat() -> F.Column:
    return ~_place().eqNullSafe(F.col("first"))


def repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", edits: int = MAX_EDITS,
                   least: int = MIN_CHARS) -> DataFrame:
    """One row per line that is not blank: its group, what it repeats, and whether it can go.

    (doc_id, text_key, line_no, line, line_group, first, repeated): ``text_key``
    is ``xxhash64`` of the text, ``line_no`` counts from 0, ``line`` is the hash
    that equal lines share, and ``line_group`` the smallest such hash among all lines
    that links connect. Lines within ``edits`` edits are linked, where both have
    ``least`` characters or more; shorter lines only repeat equal ones. ``first``
    is an earlier place (by doc_id, text_key, line_no) of an equal or linked
    line, if there is one, and ``repeated`` is true then. Null doc_ids come
    last. Rows repeated exactly count as one place; null and empty texts have no
    lines.
    """
    found, firsts, links = _places(docs, doc_id, text, edits, least)
    groups = connected_components(links, "a", "b").toDF("line", "line_group")
    return found.join(firsts.join(groups, "line", "left"), "line").select(
        "doc_id", "text_key", "line_no", "line", F.coalesce("line_group", "line").alias("line_group"),
        F.struct("first.doc_id", "first.text_key", "first.line_no").alias("first"), _is_repeat().alias("repeated"))


def without_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                           edits: int = MAX_EDITS, least: int = MIN_CHARS) -> DataFrame:
    """``docs`` without the lines that repeat an earlier one; all columns are kept.

    A row goes only if all its text went with such lines.
    """
    key, number, ident, same = (free_name(docs, n) for n in ("text_key", "repeated", "of_doc", "of_text"))
    found, firsts, _ = _places(docs, doc_id, text, edits, least)
    gone = found.join(firsts, "line").where(_is_repeat()).groupBy(
        F.col("doc_id").alias(ident), F.col("text_key").alias(same)).agg(F.collect_set("line_no").alias(number))
    rows = docs.withColumn(key, F.xxhash64(text)).join(
        gone, (F.col(key) == F.col(same)) & F.col(doc_id).eqNullSafe(F.col(ident)), "left").select(*docs.columns, number)
    where = docs.columns.index(text)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column(where).to_pylist()
            for i, lines in enumerate(batch.column(batch.num_columns - 1)):
                if lines.is_valid:
                    out = set(lines.values.to_numpy().tolist())
                    left = [x for n, x in enumerate(texts[i].split("\n")) if n not in out]
                    texts[i] = "\n".join(left) if any(x.strip() for x in left) else None
            columns = [pa.array(texts, pa.string()) if i == where else c for i, c in enumerate(batch.columns[:-1])]
            kept = pa.RecordBatch.from_arrays(columns, names=batch.schema.names[:-1])
            yield kept.filter(pc.or_(pc.is_valid(columns[where]), pc.is_null(batch.column(batch.num_columns - 1))))

    return rows.mapInArrow(cut, docs.schema)
