"""Stored summaries of arrival delays, from which percentiles over any months follow."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.plans.flights import current_records
from contrail.sources.versioned import VersionedTable

#: Size of the sketches; their ranks are off by about 0.3 % of all values.
SKETCH_SIZE = 1000
QUANTILES = {"P50": 0.5, "P90": 0.9, "P99": 0.99}


def summarize_month(table: VersionedTable, flights: DataFrame, year: int, month: int) -> None:
    """Store one quantile sketch of arrival delays per carrier for a month.

    Only that month's flights are read. Running a month again replaces its summaries.
    """
    rows = current_records(flights.where((F.col("YEAR") == year) & (F.col("MONTH") == month)), ["ARRIVAL_DELAY"])
    sketches = rows.where("ARRIVAL_DELAY IS NOT NULL").groupBy("AIRLINE", "YEAR", "MONTH").agg(
        F.count(F.lit(1)).alias("NUM_VALUES"),
        F.expr(f"kll_sketch_agg_bigint(cast(ARRIVAL_DELAY AS bigint), {SKETCH_SIZE})").alias("SKETCH"))
    if table.exists():
        table.rebuild_partitions(sketches, [{"YEAR": year, "MONTH": month}])
    else:
        table.write_version(sketches, "CREATE", ["YEAR", "MONTH"])


def year_to_date(table: VersionedTable) -> DataFrame:
    """Per carrier and month, delay percentiles from the start of the year, out of the summaries alone."""
    stored = table.read()
    month = stored.select("AIRLINE", "YEAR", "MONTH")
    # Twelve summaries a year at most meet in a row.
    merged = month.join(stored.withColumnRenamed("MONTH", "earlier"), ["AIRLINE", "YEAR"]).where(
        F.col("earlier") <= F.col("MONTH")).groupBy("AIRLINE", "YEAR", "MONTH").agg(
        F.sum("NUM_VALUES").alias("NUM_VALUES"), F.collect_list("SKETCH").alias("sketches"))
    merged = merged.withColumn("sketch", F.expr(
        "aggregate(slice(sketches, 2, 12), sketches[0], (a, b) -> kll_sketch_merge_bigint(a, b))"))
    return merged.select("AIRLINE", "YEAR", "MONTH", "NUM_VALUES", *(
        F.expr(f"cast(kll_sketch_get_quantile_bigint(sketch, {q}D) AS int)").alias(name) for name, q in QUANTILES.items()))
