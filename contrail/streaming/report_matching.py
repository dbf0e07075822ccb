"""Status reports matched with the flight records they refer to while both arrive as streams.

Each stream comes in the order of its own times, and either may be ahead. Spark
keeps rows in its state until the slower stream has passed the time in which a
partner could still come. Reports without a partner are written then, too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

#: A report and a record further apart do not belong together.
MATCH_DAYS = 60
#: How far rows of one stream may be out of order.
DISORDER = "2 days"
_STORED = ("UPDATE_ID bigint, FLIGHT_ID bigint, UPDATED_AT timestamp_ntz, REPORTED_ARRIVAL_DELAY int, AIRLINE string, "
           "FLIGHT_NUMBER int, ORIGIN_AIRPORT string, DESTINATION_AIRPORT string, matched boolean")


def start_report_matching(spark: SparkSession, reports_dir: str, reports_schema: str, flights_dir: str,
                          flights_schema: str, out: str, checkpoint_dir: str, available_now: bool = False,
                          files_per_batch: int = 1) -> StreamingQuery:
    """Start matching report files in ``reports_dir`` with record files in ``flights_dir``.

    Times at most ``MATCH_DAYS`` days of 24 hours apart match. A restart from the
    same ``checkpoint_dir`` loses and repeats nothing.
    """
    def arriving(folder: str, schema: str, time: str) -> DataFrame:
        rows = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)
        return rows.withColumn(f"{time}_event", F.col(time).cast("timestamp")).withWatermark(f"{time}_event", DISORDER)

    reports = arriving(reports_dir, reports_schema, "UPDATED_AT").select(
        "UPDATE_ID", "FLIGHT_ID", "UPDATED_AT", F.col("ARRIVAL_DELAY").alias("REPORTED_ARRIVAL_DELAY"), "UPDATED_AT_event")
    records = arriving(flights_dir, flights_schema, "RECEIVED_AT").select(
        F.col("FLIGHT_ID").alias("record_id"), "AIRLINE", "FLIGHT_NUMBER", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT",
        "RECEIVED_AT", "RECEIVED_AT_event")
    # Local times decide exactly. The event times, a day wider for changes of the clock, bound the state.
    near = " AND ".join(
        f"RECEIVED_AT{kind} >= UPDATED_AT{kind} - INTERVAL '{days}' DAY AND RECEIVED_AT{kind} <= UPDATED_AT{kind} + INTERVAL '{days}' DAY"
        for kind, days in (("", MATCH_DAYS), ("_event", MATCH_DAYS + 1)))
    joined = reports.join(records, F.expr(f"FLIGHT_ID = record_id AND {near}"), "left")
    writer = (joined.withColumn("matched", F.col("record_id").isNotNull())
              .drop("record_id", "RECEIVED_AT", "RECEIVED_AT_event", "UPDATED_AT_event")
              .writeStream.partitionBy("matched").format("parquet")
              .option("path", out).option("checkpointLocation", checkpoint_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def matched_reports(spark: SparkSession, out: str) -> DataFrame:
    """One row per matched report, with the route of its flight; exact repeats count once."""
    return spark.read.schema(_STORED).parquet(out).where("matched").drop("matched").dropDuplicates(["UPDATE_ID"])


def unmatched_reports(spark: SparkSession, out: str) -> DataFrame:
    """Reports for which no record can come any more."""
    return spark.read.schema(_STORED).parquet(out).where("NOT matched").select(
        "UPDATE_ID", "FLIGHT_ID", "UPDATED_AT", "REPORTED_ARRIVAL_DELAY").dropDuplicates(["UPDATE_ID"])


# Reference SQL (DuckDB dialect).
MATCHED_REPORTS_SQL = (
    "SELECT DISTINCT u.UPDATE_ID, u.FLIGHT_ID, u.UPDATED_AT, u.ARRIVAL_DELAY AS REPORTED_ARRIVAL_DELAY, f.AIRLINE, "
    "f.FLIGHT_NUMBER, f.ORIGIN_AIRPORT, f.DESTINATION_AIRPORT FROM flight_updates u JOIN flights f ON u.FLIGHT_ID = f.FLIGHT_ID "
    "AND f.RECEIVED_AT BETWEEN u.UPDATED_AT - INTERVAL 60 DAY AND u.UPDATED_AT + INTERVAL 60 DAY"
)
