"""Shuffled shards of a corpus by a two-pass external shuffle."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.llm.texts import free_name
from contrail.session import work_dir

#: What one task holds in memory at a time. Large executors can take larger and thus fewer buckets.
BUCKET_BYTES = 64 << 20


def _bytes_of(rows: DataFrame) -> F.Column:
    """About how many bytes a row takes: its texts, and 8 for each column."""
    texts = [F.coalesce(F.octet_length(f.name), F.lit(0)).cast("long") for f in rows.schema
             if isinstance(f.dataType, (T.StringType, T.BinaryType))]
    return sum(texts, F.lit(8 * len(rows.columns)).cast("long"))


def shuffled_shards(rows: DataFrame, shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``rows`` in random order, dealt to ``shards`` shards whose row counts differ by one at most.

    Adds ``shard`` (int, from 0) and ``slot`` (long, the place in the shard,
    gapless from 0); underscores precede a name that ``rows`` has already.

    The first pass scatters the rows into buckets of about ``bucket_bytes`` by
    a seeded hash of each row's number. The second pass takes one bucket per
    task, shuffles it by Fisher-Yates and stores it. Buckets in a row make one
    random order, which the bucket counts cut into shards. The row numbers follow
    each partition's rows sorted by content, so that a task that runs again
    scatters them alike, and equal rows, however many, spread over all buckets.
    Nulls are values like others, and an empty table gives no rows. Written with
    ``partitionBy("shard")``, every task adds files to few shards.
    """
    spark = rows.sparkSession
    total = rows.agg(F.sum(_bytes_of(rows))).first()[0] or 0
    buckets = max(1, -(-total // bucket_bytes))
    key, number, bucket, place = (free_name(rows, n) for n in ("content", "number", "bucket", "place"))
    numbered = (rows.withColumn(key, F.xxhash64(*(f"`{c}`" for c in rows.columns))).sortWithinPartitions(key)
                .withColumn(number, F.monotonically_increasing_id()).drop(key))
    scattered = numbered.withColumn(
        bucket, F.pmod(F.xxhash64(F.lit(seed), number), F.lit(buckets)).cast("int")
    ).repartitionById(buckets, F.col(bucket))

    def fisher_yates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        table = pa.Table.from_batches(held)
        own = TaskContext.get().partitionId()
        # Rows arrive in any order; sorted by number, the same shuffle gives the same result again.
        order = np.argsort(table.column(number).to_numpy())
        np.random.default_rng([seed, own]).shuffle(order)
        for i in range(0, len(order), 1000):
            part = table.take(pa.array(order[i:i + 1000])).drop_columns([number])
            part = part.append_column(place, pa.array(np.arange(i, i + len(part))))
            yield from part.combine_chunks().to_batches()

    fields = [*rows.schema, T.StructField(bucket, T.IntegerType()), T.StructField(place, T.LongType())]
    folder = work_dir(spark, "shuffled")
    scattered.mapInArrow(fisher_yates, T.StructType(fields)).write.parquet(folder)
    stored = spark.read.schema(T.StructType(fields)).parquet(folder)

    # One narrow row per bucket, so that these few fit in every task's memory.
    counts = stored.groupBy(bucket).agg(F.count(F.lit(1)).alias("n"))
    own, before, n, at = (free_name(stored, c) for c in ("own_bucket", "before", "n", "at"))
    counts = counts.select(F.col(bucket).alias(own), F.sum("n").over(Window.partitionBy()).alias(n),
                           (F.sum("n").over(Window.orderBy(bucket)) - F.col("n")).alias(before))
    shard, slot = free_name(rows, "shard"), free_name(rows, "slot")
    return (stored.join(F.broadcast(counts), F.col(bucket) == F.col(own))
            .withColumn(at, F.col(before) + F.col(place))
            .withColumn(shard, F.expr(f"cast({at} * {shards} div {n} AS int)"))
            .withColumn(slot, F.expr(f"{at} - ({shard} * {n} + {shards - 1}) div {shards}"))
            .select(*(F.col(f"`{c}`") for c in rows.columns), shard, slot))
