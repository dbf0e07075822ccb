"""A gate before the gold fact: months whose flights miss too many dimension rows are held back."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.operators.keys import bounded_broadcast
from contrail.plans import flights as fl
from contrail.plans.pipeline import Warehouse
from contrail.sources.versioned import VersionedTable

#: Share of a month's silver rows, in percent, that may lack an airport or a carrier.
MAX_UNMATCHED = 5
MONTH = ["YEAR", "MONTH"]


def month_checks(flights: DataFrame, airports_dim: DataFrame, airlines_dim: DataFrame) -> DataFrame:
    """(YEAR, MONTH, SILVER_ROWS, UNMATCHED_ROWS): silver rows, and those that would give no fact row.

    Rows are counted by month, route and carrier before the codes are looked up.
    """
    roles = {"ORIGIN_AIRPORT": (airports_dim, "IATA_AIRPORT_CODE"),
             "DESTINATION_AIRPORT": (airports_dim, "IATA_AIRPORT_CODE"), "AIRLINE": (airlines_dim, "IATA_AIRLINE_CODE")}
    counts = flights.groupBy(*MONTH, *roles).agg(F.count_if(~fl.missing_actuals(flights)).alias("n"))
    missed = F.lit(False)
    for role, (dim, code) in roles.items():
        known = dim.select(F.col(code).alias(f"known_{role}")).distinct()
        counts = counts.join(bounded_broadcast(known), F.col(role) == F.col(f"known_{role}"), "left")
        missed = missed | F.col(f"known_{role}").isNull()
    return counts.groupBy(*MONTH).agg(F.sum("n").alias("SILVER_ROWS"),
                                      F.sum(F.when(missed, F.col("n")).otherwise(0)).alias("UNMATCHED_ROWS"))


def _in(months: Iterable) -> Column:
    """TRUE for the rows of some (YEAR, MONTH), FALSE for all others."""
    listed = F.lit(False)
    for month in months:
        listed = listed | (F.col("YEAR").eqNullSafe(F.lit(month.YEAR)) & F.col("MONTH").eqNullSafe(F.lit(month.MONTH)))
    return listed


def publish_months(wh: Warehouse, flights: DataFrame, max_unmatched: int = MAX_UNMATCHED,
                   stop_after_checks: bool = False) -> VersionedTable:
    """Publish the months in ``flights`` to the stored fact, but for those with too many unmatched rows.

    ``flights`` holds all rows of its months. They replace what the fact has of
    these months, in one new version, so that readers never see a month that has
    not passed, and a month may come again. Exactly ``max_unmatched`` percent
    still passes. The table ``months_held_back`` lists the months that did not,
    with their counts, until they pass. Both dimensions must be stored before.
    One row per month reaches Spark's driver. A run that ``stop_after_checks``
    ends early is finished by the next one.
    """
    fact, held_back = wh.table("published_fact"), wh.table("months_held_back")
    airports_dim, airlines_dim = wh.table("airports_dim").read(), wh.table("airlines_dim").read()
    checks = month_checks(flights, airports_dim, airlines_dim).collect()
    held = [m for m in checks if 100 * m.UNMATCHED_ROWS > max_unmatched * m.SILVER_ROWS]

    listed = flights.sparkSession.createDataFrame(
        [tuple(m) for m in held], "YEAR int, MONTH int, SILVER_ROWS bigint, UNMATCHED_ROWS bigint")
    if held_back.exists():
        listed = held_back.read().where(~_in(checks)).unionByName(listed)
    held_back.replace(listed)
    if stop_after_checks:
        return fact

    rows = fl.build_fact(fl.build_silver(flights.where(~_in(held))), airports_dim, airlines_dim)
    if fact.exists():
        fact.rebuild_partitions(rows, [{c: m[c] for c in MONTH} for m in checks])
    else:
        fact.write_version(rows, "CREATE", MONTH)
    return fact


# Reference SQL (DuckDB dialect): the fact's rows in months where at most one silver row in twenty is unmatched.
PUBLISHED_FACT_SQL = (
    f"SELECT * FROM ({fl.FACT_FLIGHTS_SQL}) WHERE (YEAR, MONTH) IN (SELECT (YEAR, MONTH) FROM flights f "
    "WHERE DEPARTURE_TIME IS NOT NULL AND ARRIVAL_TIME IS NOT NULL GROUP BY YEAR, MONTH HAVING 20 * count(*) FILTER ("
    "NOT EXISTS (SELECT 1 FROM airports a WHERE a.IATA_CODE = f.ORIGIN_AIRPORT) "
    "OR NOT EXISTS (SELECT 1 FROM airports a WHERE a.IATA_CODE = f.DESTINATION_AIRPORT) "
    "OR NOT EXISTS (SELECT 1 FROM airlines a WHERE a.IATA_CODE = f.AIRLINE)) <= count(*))"
)
