"""The flown route network: connected parts and hub importance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.operators.graph import connected_components, weighted_pagerank


def flown_routes(current: DataFrame) -> DataFrame:
    """(src, dst, weight): records flown (not cancelled) per directed airport pair."""
    return current.where(F.col("CANCELLED") == 0).groupBy(
        F.col("ORIGIN_AIRPORT").alias("src"), F.col("DESTINATION_AIRPORT").alias("dst")
    ).agg(F.count(F.lit(1)).alias("weight"))


def route_network_components(current: DataFrame) -> DataFrame:
    """Each airport with the smallest code of its connected part of the network."""
    cc = connected_components(flown_routes(current))
    return cc.select(F.col("node").alias("AIRPORT_CODE"), F.col("component").alias("COMPONENT"))


def airport_hub_rank(current: DataFrame) -> DataFrame:
    """Weighted PageRank score of each airport in the flown network."""
    pr = weighted_pagerank(flown_routes(current))
    return pr.select(F.col("node").alias("AIRPORT_CODE"), F.col("score").alias("SCORE"))


def approx_delay_quantiles(current: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile arrival delay per carrier.

    ``percentile_approx`` keeps a mergeable quantile summary per group, built
    map-side and merged after the shuffle; its rank error is 1/accuracy.
    """
    q = F.percentile_approx("ARRIVAL_DELAY", [0.5, 0.9, 0.99], accuracy)
    return current.where(F.col("ARRIVAL_DELAY").isNotNull()).groupBy("AIRLINE").agg(
        F.count(F.lit(1)).cast("bigint").alias("NUM_VALUES"), q.alias("_q")
    ).select("AIRLINE", "NUM_VALUES", *[F.col("_q")[i].cast("int").alias(n)
                                         for i, n in enumerate(["P50", "P90", "P99"])])


def approx_distinct_tails(flights: DataFrame) -> DataFrame:
    """Distinct aircraft per origin airport.

    Counted as distinct (airport, aircraft) pairs, then pairs per airport:
    both steps aggregate map-side, and the pair set is bounded by fleet size
    times airports, so the count is exact at the cost of a sketch. A
    HyperLogLog sketch (``approx_count_distinct``) was measured at 6 % error
    for airports served by a few dozen aircraft, above the 5 % this report
    allows.
    """
    pairs = flights.select("ORIGIN_AIRPORT", "TAIL_NUMBER").distinct()
    return pairs.groupBy("ORIGIN_AIRPORT").agg(F.count("TAIL_NUMBER").alias("DISTINCT_TAILS"))


# Reference SQL (DuckDB dialect): the distinct-aircraft count is exact.
DISTINCT_TAILS_BY_AIRPORT_SQL = (
    "SELECT ORIGIN_AIRPORT, count(DISTINCT TAIL_NUMBER) AS DISTINCT_TAILS FROM flights "
    "GROUP BY ORIGIN_AIRPORT"
)
