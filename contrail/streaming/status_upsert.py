"""A current-status table maintained from a stream of flight status reports.

The versioned table holds one row per flight, its latest report by greatest
(UPDATED_AT, UPDATE_ID), and is partitioned by a hash of the flight id. A
micro-batch rewrites only the partitions of its own flights. Taking the
latest of stored and new reports gives the same rows however often or in
whatever order reports arrive, so a batch that is replayed, or read again
from a fresh checkpoint, changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail.plans.status import latest_reports
from contrail.sources.versioned import VersionedTable

BUCKET = "FLIGHT_BUCKET"
BUCKETS = 32


def current_status(table: VersionedTable) -> DataFrame:
    """One row per flight: its latest report."""
    return table.read().drop(BUCKET)


def upsert_batch(table: VersionedTable, reports: DataFrame) -> None:
    """Fold one batch of reports into the status table."""
    latest = latest_reports(reports).withColumn(BUCKET, F.pmod(F.hash("FLIGHT_ID"), F.lit(BUCKETS)))
    table.refresh()
    if not table.exists():
        table.write_version(latest, "CREATE", [BUCKET])
        return
    touched = [r[0] for r in latest.select(BUCKET).distinct().collect()]
    stored = table.read().where(F.col(BUCKET).isin(touched))
    table.rebuild_partitions(latest_reports(stored.unionByName(latest)), [{BUCKET: b} for b in touched],
                             operation="MERGE")


def start_status_upsert(spark: SparkSession, source_dir: str, schema: str, table_root: str,
                        checkpoint_dir: str, available_now: bool = False,
                        files_per_batch: int = 1) -> StreamingQuery:
    """Start maintaining the status table at ``table_root`` from report files in ``source_dir``."""
    table = VersionedTable(spark, table_root)
    reports = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
               .parquet(source_dir).where(F.col("FLIGHT_ID").isNotNull()))
    writer = reports.writeStream.foreachBatch(
        lambda df, _: upsert_batch(table, df)).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
