"""Upserts: update matching rows, insert new ones, keep the rest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.operators.keys import BROADCAST_ROW_LIMIT, bounded_broadcast

#: Bits of the key filter for each source row; about one other key in sixteen passes it.
KEY_BITS = 16
#: The filter goes to every task, so it has no more bits than this (32 MB).
MAX_KEY_BITS = 1 << 28
PAGE_BITS = 1 << 15


class MergeConflictError(ValueError):
    """Several source rows match one key."""


def assert_unique_keys(source: DataFrame, on: str) -> None:
    """Raise when a non-NULL key appears on more than one source row, as SQL MERGE does."""
    dup = (source.where(F.col(on).isNotNull()).groupBy(on).count()
           .where(F.col("count") > 1).limit(1).collect())
    if dup:
        raise MergeConflictError(f"several source rows match {on} = {dup[0][on]}")


def split_by_keys(target: DataFrame, source: DataFrame, on: str,
                  max_rows: int = BROADCAST_ROW_LIMIT) -> tuple[DataFrame, DataFrame | None]:
    """The rows of ``target`` that may match a key of ``source``, and the rows that surely do not.

    A join with a large source shuffles the target. So that only few of its rows
    are shuffled, a bitmap of the source's hashed keys goes to every task first.
    A source of at most ``max_rows`` rows can be sent whole, and nothing is split.
    """
    rows = source.count()
    if rows <= max_rows or source.schema[on].dataType != target.schema[on].dataType:
        return target, None
    bits = min(MAX_KEY_BITS, KEY_BITS * rows)

    def place(key: str):
        return F.pmod(F.xxhash64(key), F.lit(bits))

    pages = source.where(F.col(on).isNotNull()).select(place(on).alias("at")).groupBy(
        F.expr(f"at div {PAGE_BITS}").alias("_m_page")).agg(
        F.bitmap_construct_agg(F.col("at") % PAGE_BITS).alias("_m_bits"))
    marked = target.withColumn("_m_at", place(on)).join(
        F.broadcast(pages), F.expr(f"_m_at div {PAGE_BITS}") == F.col("_m_page"), "left")
    byte = F.conv(F.hex(F.expr(f"substring(_m_bits, cast(_m_at % {PAGE_BITS} div 8 + 1 as int), 1)")), 16, 10)
    may = F.coalesce(F.col(on).isNotNull() & (F.getbit(byte.cast("bigint"), (F.col("_m_at") % 8).cast("int")) == 1), F.lit(False))
    return marked.where(may).select(*target.columns), marked.where(~may).select(*target.columns)


def _shared_keys(target: DataFrame, source: DataFrame, on: str) -> DataFrame:
    """The distinct keys of the target that the source's ``_m_key`` has too; no others are shuffled."""
    return target.select(F.col(on).alias("_m_key")).join(
        bounded_broadcast(source.select("_m_key")), "_m_key", "left_semi").distinct()


def merge(target: DataFrame, source: DataFrame, on: str, update_columns: Sequence[str],
          max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Upsert ``source`` into ``target`` on the key ``on``.

    Matching target rows take ``update_columns`` from the source (a NULL in
    the source overwrites); their other columns stay. Source rows that match
    no target row are inserted with the key and ``update_columns`` set and
    every other column NULL. NULL keys never match.

    Planned as a left join of the target with the source plus an anti join of
    the source against those of its keys that the target has, so the wide
    target is joined without a full outer join. When the source has at most
    ``max_rows`` rows, the target is not shuffled at all, else only those of its
    rows that may match.
    """
    assert_unique_keys(source, on)
    target, untouched = split_by_keys(target, source, on, max_rows)
    update_columns = list(update_columns)
    src = source.select(
        F.col(on).alias("_m_key"), F.lit(True).alias("_m_hit"),
        *[F.col(c).alias(f"_m_{c}") for c in update_columns],
    )
    joined = target.join(bounded_broadcast(src, max_rows), F.col(on) == F.col("_m_key"), "left")
    updated = joined.select(*[
        F.when(F.col("_m_hit"), F.col(f"_m_{c}")).otherwise(F.col(c)).alias(c)
        if c in update_columns else F.col(c)
        for c in target.columns
    ])
    inserted = src.join(_shared_keys(target, src, on), "_m_key", "left_anti")
    types = dict(target.dtypes)
    inserted = inserted.select(*[
        F.col("_m_key").cast(types[c]).alias(c) if c == on
        else F.col(f"_m_{c}").cast(types[c]).alias(c) if c in update_columns
        else F.lit(None).cast(types[c]).alias(c)
        for c in target.columns
    ])
    merged = updated.unionByName(inserted)
    return merged if untouched is None else untouched.unionByName(merged)


def classify_changes(target: DataFrame, source: DataFrame, on: str) -> DataFrame:
    """Label each upsert row: 'update', 'untouched' (target rows) or 'insert' (new source rows)."""
    keys = source.select(F.col(on).alias("_m_key")).where(F.col("_m_key").isNotNull()).distinct()
    flagged = target.join(bounded_broadcast(keys.withColumn("_m_hit", F.lit(True))),
                          F.col(on) == F.col("_m_key"), "left")
    existing = flagged.select(
        F.col(on), F.when(F.col("_m_hit"), F.lit("update")).otherwise(F.lit("untouched"))
        .alias("CHANGE_CLASS"))
    new = source.select(F.col(on).alias("_m_key")).join(_shared_keys(target, keys, on), "_m_key", "left_anti")
    return existing.unionByName(
        new.select(F.col("_m_key").alias(on), F.lit("insert").alias("CHANGE_CLASS")))
