"""Surrogate keys, validity columns and dimension lookups."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions import ntz_literal
from contrail.session import materialize

# Largest dimension broadcast to every task; larger ones are joined by shuffle.
BROADCAST_ROW_LIMIT = 200_000

VALID_FROM = dt.datetime(1900, 1, 1)


def with_surrogate_key(
    df: DataFrame, order_by: Sequence[str], name: str, num_partitions: int | None = None
) -> DataFrame:
    """Add ``name`` = 1..N without gaps in ascending ``order_by`` order (NULLs first).

    A global ``row_number()`` would move every row to one task. Instead the
    rows are range-partitioned on the ordering columns, fixed with a
    checkpoint (range bounds are sampled, so recomputation could move rows),
    counted per partition, and numbered as partition offset plus position
    within the sorted partition. Only one count per partition reaches the
    driver. Rows with equal ordering values take consecutive keys.
    """
    order_by = list(order_by)
    n = num_partitions or max(1, df.sparkSession.sparkContext.defaultParallelism)
    ordered = materialize(
        df.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in order_by])
        .sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in order_by])
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    counts = {
        r["_pid"]: r["n"]
        for r in ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    offsets, total = [], 0
    for pid in range(max(counts, default=-1) + 1):
        offsets.append(total)
        total += counts.get(pid, 0)
    offset = F.get(F.array(*[F.lit(o) for o in offsets] or [F.lit(0)]), F.col("_pid"))
    local = F.col("_pos") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return ordered.select(
        (offset + local + 1).cast("int").alias(name),
        *[c for c in df.columns],
    )


def with_validity(df: DataFrame) -> DataFrame:
    """Append ``CURRENT_RECORD`` 'Y', ``START_DATE`` 1900-01-01 and a NULL ``END_DATE``."""
    return df.withColumns(
        {
            "CURRENT_RECORD": F.lit("Y"),
            "START_DATE": ntz_literal(VALID_FROM),
            "END_DATE": F.lit(None).cast("timestamp_ntz"),
        }
    )


def build_dimension(
    df: DataFrame,
    natural_key: str,
    key_alias: str,
    surrogate_key: str,
    attributes: Sequence[str],
) -> DataFrame:
    """A dimension: surrogate key by natural-key order, renamed key, attributes, validity.

    Rows with equal natural keys are numbered in attribute order, which makes
    the numbering repeatable from run to run.
    """
    keyed = with_surrogate_key(
        df.select(natural_key, *attributes), [natural_key, *attributes], surrogate_key
    )
    return with_validity(
        keyed.select(surrogate_key, F.col(natural_key).alias(key_alias), *attributes)
    )


def bounded_broadcast(dim: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``dim`` for broadcast only after checking it holds at most ``max_rows`` rows."""
    if dim.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(dim)
    return dim


def lookup_key(
    fact: DataFrame,
    dim: DataFrame,
    fact_column: str,
    natural_key: str,
    surrogate_key: str,
    alias: str | None = None,
) -> DataFrame:
    """Attach a dimension's surrogate key by an inner equi-join on the natural key.

    Rows with an unknown or NULL code drop out; a code held by two dimension
    rows doubles the row. The dimension is broadcast when its size is checked
    to be small, otherwise Spark plans a shuffle join (with adaptive skew
    handling for hot codes).
    """
    slim = dim.select(
        F.col(natural_key).alias("_lk_code"),
        F.col(surrogate_key).alias(alias or surrogate_key),
    )
    joined = fact.join(bounded_broadcast(slim), F.col(fact_column) == F.col("_lk_code"), "inner")
    return joined.drop("_lk_code")
