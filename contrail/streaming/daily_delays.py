"""Daily departure-delay aggregates per origin airport from a stream of flight records.

A record counts for its flight day only if it was received before the day's
deadline (flight date + lateness bound); later records go to a side table.
The rule depends only on the record, so the result does not depend on how
the stream is cut into micro-batches, or on the order in which records arrive.

Repeats are dropped by Spark's own streaming state, which keeps the ids of the
last ``REPEAT_DAYS`` days by time of arrival and forgets older ones, so it does
not grow as the stream ages. Arrival, unlike the record's own times, never runs
backwards, so no record is dropped for coming out of order. A micro-batch
writes per-(airport, day) partial sums to ``partials/batch=<id>``; a replayed
batch overwrites its own folders. The result sums the partials, and a day is
final once the stream has passed its deadline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail.functions import flight_date

LATENESS_DAYS = 10
#: A record delivered again after more days than this counts again.
REPEAT_DAYS = 30


def with_deadline(records: DataFrame, lateness_days: int = LATENESS_DAYS) -> DataFrame:
    d = flight_date()
    return records.withColumn("FLIGHT_DATE", d).withColumn(
        "_deadline", F.date_add(d, lateness_days).cast("timestamp_ntz"))


def write_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Store one batch of new records: those that came late, and the sums of the others."""
    on_time = F.coalesce(F.col("RECEIVED_AT") < F.col("_deadline"), F.lit(False))
    batch = batch.persist()
    try:
        # Few records are late; without the hint each partition of the batch writes a file for its own.
        batch.where(~on_time).drop("_deadline").hint("rebalance").write.mode("overwrite").parquet(f"{root}/late/batch={batch_id}")
        batch.where(on_time).groupBy("ORIGIN_AIRPORT", "FLIGHT_DATE").agg(
            F.count(F.lit(1)).alias("records"),
            F.sum("DEPARTURE_DELAY").alias("delay_sum"),
            F.count("DEPARTURE_DELAY").alias("delay_n"),
        ).write.mode("overwrite").parquet(f"{root}/partials/batch={batch_id}")
    finally:
        batch.unpersist()


def start_daily_delays(spark: SparkSession, source_dir: str, schema: str, root: str,
                       checkpoint_dir: str, available_now: bool = False,
                       files_per_batch: int = 1, repeat_days: int = REPEAT_DAYS) -> StreamingQuery:
    """Start aggregating flight records that land in ``source_dir`` into ``root``.

    Every micro-batch updates all partitions of the stored ids, however few records
    it has, so a large backlog is read faster with more ``files_per_batch``.
    """
    records = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
               .parquet(source_dir)
               .select("FLIGHT_ID", "YEAR", "MONTH", "DAY", "ORIGIN_AIRPORT", "DEPARTURE_DELAY",
                       "RECEIVED_AT")
               .withColumn("_arrived", F.current_timestamp())
               .withWatermark("_arrived", f"{repeat_days} days")
               .dropDuplicatesWithinWatermark(["FLIGHT_ID"])
               .drop("_arrived"))
    writer = with_deadline(records).writeStream.foreachBatch(
        lambda df, bid: write_batch(df, bid, root)).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def daily_delays(spark: SparkSession, root: str) -> DataFrame:
    """Per (ORIGIN_AIRPORT, FLIGHT_DATE): on-time records and their mean departure delay."""
    partials = (spark.read.schema(
        "ORIGIN_AIRPORT string, FLIGHT_DATE date, records bigint, delay_sum bigint, "
        "delay_n bigint, batch bigint").option("basePath", f"{root}/partials")
        .parquet(f"{root}/partials/batch=*"))
    return partials.groupBy("ORIGIN_AIRPORT", "FLIGHT_DATE").agg(
        F.sum("records").cast("bigint").alias("RECORDS"),
        (F.sum("delay_sum") / F.nullif(F.sum("delay_n"), F.lit(0))).cast("double")
        .alias("AVG_DEPARTURE_DELAY"),
    )


DAILY_DELAYS_SQL = (
    "SELECT ORIGIN_AIRPORT, make_date(YEAR, MONTH, DAY) AS FLIGHT_DATE, count(*) AS RECORDS, "
    "avg(DEPARTURE_DELAY) AS AVG_DEPARTURE_DELAY FROM (SELECT DISTINCT ON (FLIGHT_ID) * FROM flights) "
    "WHERE RECEIVED_AT < CAST(make_date(YEAR, MONTH, DAY) + INTERVAL 10 DAYS AS TIMESTAMP) "
    "GROUP BY 1, 2"
)
