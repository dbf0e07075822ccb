"""Duplicate removal and latest-record selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_exact_repeats(df: DataFrame, record_id: str) -> DataFrame:
    """Keep one row per record id, for tables where rows sharing an id are copies.

    Planned as an aggregate with a map-side partial step, so a heavily
    repeated id is collapsed before the shuffle.
    """
    return df.dropDuplicates([record_id])


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], drop_null_keys: bool = False
) -> DataFrame:
    """Keep, for each key, the row that is greatest by ``order_by`` (compared in order).

    Implemented as a grouped ``max`` over a struct led by the ordering
    columns. Unlike a window, the aggregate combines rows map-side, so a key
    held by a large share of the rows is reduced before it is shuffled and no
    single task has to hold it whole.
    """
    key = list(key)
    order_by = list(order_by)
    src = df
    if drop_null_keys:
        for k in key:
            src = src.where(F.col(k).isNotNull())
    rest = [c for c in df.columns if c not in key and c not in order_by]
    packed = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order_by)],
                      *[F.col(c).alias(f"r{i}") for i, c in enumerate(rest)])
    best = src.groupBy(*key).agg(F.max(packed).alias("_best"))
    names = {c: F.col(f"_best.o{i}") for i, c in enumerate(order_by)}
    names.update({c: F.col(f"_best.r{i}") for i, c in enumerate(rest)})
    names.update({k: F.col(k) for k in key})
    return best.select(*[names[c].alias(c) for c in df.columns])
