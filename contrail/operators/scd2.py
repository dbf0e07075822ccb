"""Type-2 slowly changing dimensions built from a change feed.

The state of a key after any change is fully given by that change (an insert
or update leaves the key open with the change's attributes, a delete leaves
it closed), so replaying a feed needs no sequential fold: each change is
compared with the one before it (``lag``) to decide whether it takes effect,
and each version ends at the next effective change (``lead``). Both are
window functions partitioned by the natural key, whose groups hold one key's
change history.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions import ntz_literal
from contrail.operators.dedup import latest_per_key

BEGINNING = dt.datetime(1900, 1, 1)


def _same(attrs: Sequence[str], prefix: str) -> Column:
    out = F.lit(True)
    for a in attrs:
        out = out & F.col(a).eqNullSafe(F.col(f"{prefix}{a}"))
    return out


def scd2_versions(
    base: DataFrame,
    changes: DataFrame,
    key: str,
    attributes: Sequence[str],
    effective_at: str = "EFFECTIVE_AT",
    change_id: str = "CHANGE_ID",
    change_type: str = "CHANGE_TYPE",
) -> DataFrame:
    """All versions of each key: ``key``, attributes, START_DATE, END_DATE, CURRENT_RECORD.

    ``base`` rows open at 1900-01-01 (one version per distinct row). Changes
    apply per key in ``effective_at`` order; of several changes at one
    instant only the greatest ``change_id`` counts. An INSERT or UPDATE equal
    to the single open version does nothing; otherwise it closes every open
    version and opens its own. A DELETE closes the open versions.
    """
    attrs = list(attributes)
    start = ntz_literal(BEGINNING)
    starts = base.select(key, *attrs).distinct()
    start_events = starts.groupBy(key).agg(
        F.min(F.struct(*attrs)).alias("_a"), F.count(F.lit(1)).alias("_open")
    ).select(key, *[F.col(f"_a.{a}").alias(a) for a in attrs],
             start.alias("_at"), F.lit("START").alias("_type"), "_open")
    winners = latest_per_key(changes.select(key, effective_at, change_id, change_type, *attrs),
                             [key, effective_at], [change_id])
    change_events = winners.select(
        key, *attrs, F.col(effective_at).cast("timestamp_ntz").alias("_at"),
        F.col(change_type).alias("_type"),
        F.when(F.col(change_type) == "DELETE", F.lit(0)).otherwise(F.lit(1)).cast("bigint")
        .alias("_open"),
    )
    events = start_events.unionByName(change_events)
    w = Window.partitionBy(key).orderBy("_at")
    with_prev = events.select(
        "*", F.lag("_type").over(w).alias("_p_type"), F.lag("_open").over(w).alias("_p_open"),
        *[F.lag(a).over(w).alias(f"_p_{a}") for a in attrs],
    )
    is_delete = F.col("_type") == "DELETE"
    prev_open = F.coalesce(F.col("_p_open"), F.lit(0))
    effective = (
        F.when(F.col("_type") == "START", F.lit(True))
        .when(is_delete, prev_open > 0)
        .otherwise(~((prev_open == 1) & _same(attrs, "_p_")))
    )
    eff = with_prev.where(effective)
    we = Window.partitionBy(key).orderBy("_at")
    closed = eff.select(key, *attrs, "_at", "_type", F.lead("_at").over(we).alias("_end"))
    opened = closed.where(F.col("_type") != "DELETE")
    from_changes = opened.where(F.col("_type") != "START").select(
        key, *attrs, F.col("_at").alias("START_DATE"), F.col("_end").alias("END_DATE"))
    start_ends = opened.where(F.col("_type") == "START").select(key, F.col("_end").alias("END_DATE"))
    from_base = starts.join(start_ends, key).select(
        key, *attrs, start.alias("START_DATE"), "END_DATE")
    versions = from_base.unionByName(from_changes)
    return versions.withColumn(
        "CURRENT_RECORD", F.when(F.col("END_DATE").isNull(), F.lit("Y")).otherwise(F.lit("N"))
    )


def valid_at(versions: DataFrame, instant: Column) -> Column:
    """TRUE for versions valid at ``instant``: START_DATE <= t < END_DATE (open end allowed)."""
    return (F.col("START_DATE") <= instant) & (
        F.col("END_DATE").isNull() | (instant < F.col("END_DATE")))
