"""Journeys over several flights: connections, late runs of an aircraft, earliest arrivals."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions import flight_date, hhmm_to_minutes
from contrail.plans.flights import CURRENT_FLIGHTS_CTE, MINUTES_SQL
from contrail.session import materialize

SHORTEST_CHANGE, LONGEST_CHANGE = 30, 240
LATE_MINUTES = 15
DAY_MINUTES = 1440
#: In how many parts the flights of one day are counted.
DAY_SHARES = 8


def scheduled_legs(current: DataFrame, *columns: str) -> DataFrame:
    """Flights that were not cancelled, with ``DEPARTS`` and ``ARRIVES`` in minutes since 1970, local time.

    An arrival whose clock time is before the departure's is on the next day.
    Flights without both scheduled times drop out.
    """
    day = F.datediff(flight_date(), F.lit("1970-01-01").cast("date")).cast("long") * DAY_MINUTES
    out, back = hhmm_to_minutes("SCHEDULED_DEPARTURE"), hhmm_to_minutes("SCHEDULED_ARRIVAL")
    return current.where("CANCELLED = 0").select(
        *columns, (day + out).alias("DEPARTS"),
        (day + back + F.when(back < out, DAY_MINUTES).otherwise(0)).alias("ARRIVES")).dropna(
        subset=["DEPARTS", "ARRIVES"])


def later_in_range(at: np.ndarray, value: np.ndarray, first: np.ndarray, end: np.ndarray, limit: np.ndarray
                   ) -> tuple[np.ndarray, np.ndarray]:
    """For each query: how many of ``at`` lie in [first, end), and how many of those have a ``value`` above ``limit``.

    The values are dealt by one bit after the other, the highest first, zeros
    before ones. A query follows the bits of its limit, and at each zero all
    values in its range that have a one are larger.
    """
    order = np.argsort(at, kind="stable")
    low, high = np.searchsorted(at[order], first), np.searchsorted(at[order], end)
    high = np.maximum(low, high)
    found, later = high - low, np.zeros(len(first), np.int64)
    known, ranks = np.unique(value, return_inverse=True)
    # The rank of the largest value up to the limit: larger values have higher ranks.
    rank = np.searchsorted(known, limit, "right") - 1
    later[rank < 0] = found[rank < 0]
    low, high, rank = np.where(rank < 0, 0, low), np.where(rank < 0, 0, high), np.maximum(rank, 0)
    ranks = ranks[order]
    for bit in reversed(range(len(known).bit_length())):
        one = (ranks >> bit & 1).astype(bool)
        ones = np.concatenate([[0], np.cumsum(one)])
        a, b, up = ones[low], ones[high], (rank >> bit & 1).astype(bool)
        later += np.where(up, 0, b - a)
        zeros = len(ranks) - ones[-1]
        low, high = np.where(up, zeros + a, low - a), np.where(up, zeros + b, high - b)
        ranks = np.concatenate([ranks[~one], ranks[one]])
    return found, later


def _count_connections(part: pd.DataFrame) -> pd.DataFrame:
    """Connections and missed ones per airport and carrier among arrivals of one day and the departures they suit."""
    keys = ["AIRPORT_CODE", "AIRLINE"]
    leaving = part["leaving"].to_numpy(bool)
    at, actual = part["at"].to_numpy(np.int64), part["actual"].to_numpy(np.int64)
    at = at - at.min()
    span = int(at.max()) + LONGEST_CHANGE + 1
    total = np.zeros((2, int(leaving.sum())), np.int64)
    # Connections straight back are those among flights from and to the same airport.
    for sign, by in ((1, keys), (-1, [*keys, "partner"])):
        place = part.groupby(by, sort=False).ngroup().to_numpy(np.int64) * span
        latest = at[leaving]
        earliest = np.maximum(latest - (LONGEST_CHANGE - SHORTEST_CHANGE), 0)
        total += sign * np.array(later_in_range(
            (place + at)[~leaving], actual[~leaving], place[leaving] + earliest, place[leaving] + latest + 1, actual[leaving]))
    counted = part.loc[leaving, keys].assign(found=total[0], missed=total[1])
    return counted[counted["found"] > 0].groupby(keys, as_index=False, sort=False).sum()


def missed_connections(current: DataFrame) -> DataFrame:
    """Scheduled connections per airport and carrier, and how many of them delays broke.

    A connection changes between two flights of one carrier within 30 to 240
    minutes, without going back to where the first came from. It is missed if
    the delays leave less than 30 minutes.

    Pairs are counted, never listed. An arrival goes to the task of its day,
    airport and carrier, and a departure to that of each day from which
    arrivals may suit it: one, or two soon after midnight.
    """
    legs = scheduled_legs(current, "AIRLINE", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "DEPARTURE_DELAY", "ARRIVAL_DELAY")
    latest = F.col("DEPARTS") - SHORTEST_CHANGE

    def side(leaving: bool, airport: str, partner: str, at: Column, actual: Column, days: Column) -> Column:
        """The rows of a flight at one of its ends; none without the delay there."""
        return F.when(actual.isNotNull(), F.transform(F.array_distinct(days), lambda day: F.struct(
            F.lit(leaving).alias("leaving"), F.col(airport).alias("AIRPORT_CODE"), F.col(partner).alias("partner"),
            at.alias("at"), actual.alias("actual"), day.alias("day")))).otherwise(F.array())

    def day(minute: Column) -> Column:
        return F.floor(minute / DAY_MINUTES)

    ends = F.concat(
        side(False, "DESTINATION_AIRPORT", "ORIGIN_AIRPORT", F.col("ARRIVES"), F.col("ARRIVES") + F.col("ARRIVAL_DELAY"),
             F.array(day(F.col("ARRIVES")))),
        side(True, "ORIGIN_AIRPORT", "DESTINATION_AIRPORT", latest, latest + F.col("DEPARTURE_DELAY"),
             F.array(day(F.col("DEPARTS") - LONGEST_CHANGE), day(latest))))
    rows = legs.select("AIRLINE", F.explode(ends).alias("end")).select("AIRLINE", "end.*").dropna()
    # A day's flights are shared out by airport and carrier, so that groups stay small but not tiny.
    share = F.pmod(F.hash("AIRPORT_CODE", "AIRLINE"), F.lit(DAY_SHARES)).alias("share")
    counted = rows.groupBy("day", share).applyInPandas(
        _count_connections, "AIRPORT_CODE string, AIRLINE string, found long, missed long")
    return counted.groupBy("AIRPORT_CODE", "AIRLINE").agg(
        F.sum("found").alias("CONNECTIONS"), F.sum("missed").alias("MISSED_CONNECTIONS")).where("CONNECTIONS > 0")


def delay_chain_origins(current: DataFrame) -> DataFrame:
    """Where each unbroken run of late arrivals of one aircraft began, and how far it ran.

    A leg is late from 15 minutes on. Any other leg ends the run, midnight does
    not. One row per run, a single late leg included.
    """
    legs = current.where("TAIL_NUMBER IS NOT NULL AND CANCELLED = 0").select(
        "TAIL_NUMBER", "ORIGIN_AIRPORT", "FLIGHT_ID", F.coalesce("ARRIVAL_DELAY", F.lit(0)).alias("delay"),
        F.struct(flight_date().alias("day"), hhmm_to_minutes("SCHEDULED_DEPARTURE").alias("minute"),
                 F.col("FLIGHT_ID").alias("id")).alias("place"))
    late = F.col("delay") >= LATE_MINUTES
    # All legs of a run follow the same number of legs that were in time.
    before = F.count_if(~late).over(Window.partitionBy("TAIL_NUMBER").orderBy("place"))
    runs = legs.withColumn("run", before).where(late).groupBy("TAIL_NUMBER", "run").agg(
        F.min(F.struct("place", "ORIGIN_AIRPORT")).alias("first"), F.count(F.lit(1)).alias("LEGS"),
        F.sum("delay").alias("DELAY_MINUTES"), F.max("place").alias("last"))
    return runs.select(
        F.col("first.place.id").alias("FIRST_FLIGHT_ID"), "TAIL_NUMBER", "first.ORIGIN_AIRPORT",
        F.col("first.place.day").alias("FLIGHT_DATE"), "LEGS", "DELAY_MINUTES", F.col("last.id").alias("LAST_FLIGHT_ID"))


def earliest_arrivals(current: DataFrame) -> DataFrame:
    """How early a traveller from the busiest airport can be at every other airport, each day.

    Flights of one date only, with any number of changes of 30 minutes at
    least. Each round boards the flights that an improved arrival allows, and the
    search ends when a round improves nothing. Only one row per
    airport and date travels from round to round.
    """
    legs = scheduled_legs(current.withColumn("FLIGHT_DATE", flight_date()), "FLIGHT_DATE", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT")
    busiest = legs.groupBy("ORIGIN_AIRPORT").count().orderBy(F.desc("count"), "ORIGIN_AIRPORT").first()
    start = busiest.ORIGIN_AIRPORT if busiest else None
    legs = materialize(legs.where(F.col("DESTINATION_AIRPORT") != F.lit(start)).groupBy(
        "FLIGHT_DATE", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "DEPARTS").agg(F.min("ARRIVES").alias("ARRIVES")))
    place = ["FLIGHT_DATE", "AIRPORT_CODE"]

    def arrivals(boarded: DataFrame) -> DataFrame:
        return boarded.groupBy("FLIGHT_DATE", F.col("DESTINATION_AIRPORT").alias("AIRPORT_CODE")).agg(
            F.min("ARRIVES").alias("at"))

    best = new = materialize(arrivals(legs.where(F.col("ORIGIN_AIRPORT") == F.lit(start))))
    while not new.isEmpty():
        boarded = legs.join(new.withColumnRenamed("AIRPORT_CODE", "ORIGIN_AIRPORT"), ["FLIGHT_DATE", "ORIGIN_AIRPORT"]).where(
            F.col("DEPARTS") >= F.col("at") + SHORTEST_CHANGE).drop("at")
        both = materialize(best.withColumn("known", F.col("at")).unionByName(arrivals(boarded), allowMissingColumns=True)
                           .groupBy(place).agg(F.min("at").alias("at"), F.min("known").alias("known")))
        best, new = both.drop("known"), both.where("known IS NULL OR at < known").drop("known")
    return best.select(*place, F.expr("timestampadd(MINUTE, at, TIMESTAMP_NTZ '1970-01-01 00:00:00')").alias("ARRIVES_AT"))


# Reference SQL (DuckDB dialect), which lists every pair or leg.

_LEGS_CTE = (
    f"{CURRENT_FLIGHTS_CTE}, clocks AS (SELECT *, make_date(YEAR, MONTH, DAY) AS flight_day, "
    f"{MINUTES_SQL.format(v='SCHEDULED_DEPARTURE')} AS d, {MINUTES_SQL.format(v='SCHEDULED_ARRIVAL')} AS a "
    "FROM current_flights WHERE CANCELLED = 0), legs AS (SELECT *, "
    "date_diff('day', DATE '1970-01-01', flight_day) * 1440 + d AS departs, "
    "date_diff('day', DATE '1970-01-01', flight_day) * 1440 + a + CASE WHEN a < d THEN 1440 ELSE 0 END AS arrives FROM clocks)"
)

MISSED_CONNECTIONS_SQL = (
    f"WITH {_LEGS_CTE} SELECT o.ORIGIN_AIRPORT AS AIRPORT_CODE, o.AIRLINE, count(*) AS CONNECTIONS, "
    "count(*) FILTER (o.departs - i.arrives + o.DEPARTURE_DELAY - i.ARRIVAL_DELAY < 30) AS MISSED_CONNECTIONS "
    "FROM legs i JOIN legs o ON i.AIRLINE = o.AIRLINE AND i.DESTINATION_AIRPORT = o.ORIGIN_AIRPORT "
    "AND o.DESTINATION_AIRPORT <> i.ORIGIN_AIRPORT AND o.departs - i.arrives BETWEEN 30 AND 240 "
    "WHERE i.ARRIVAL_DELAY IS NOT NULL AND o.DEPARTURE_DELAY IS NOT NULL GROUP BY 1, 2"
)

DELAY_CHAIN_ORIGINS_SQL = (
    f"WITH {_LEGS_CTE}, ordered AS (SELECT *, coalesce(ARRIVAL_DELAY >= 15, false) AS late, row_number() OVER w AS n, "
    "row_number() OVER (PARTITION BY TAIL_NUMBER, coalesce(ARRIVAL_DELAY >= 15, false) "
    "ORDER BY flight_day, d NULLS FIRST, FLIGHT_ID) AS k FROM clocks WHERE TAIL_NUMBER IS NOT NULL "
    "WINDOW w AS (PARTITION BY TAIL_NUMBER ORDER BY flight_day, d NULLS FIRST, FLIGHT_ID)) "
    "SELECT arg_min(FLIGHT_ID, n) AS FIRST_FLIGHT_ID, TAIL_NUMBER, arg_min(ORIGIN_AIRPORT, n) AS ORIGIN_AIRPORT, "
    "arg_min(flight_day, n) AS FLIGHT_DATE, count(*) AS LEGS, CAST(sum(ARRIVAL_DELAY) AS BIGINT) AS DELAY_MINUTES, "
    "arg_max(FLIGHT_ID, n) AS LAST_FLIGHT_ID FROM ordered WHERE late GROUP BY TAIL_NUMBER, n - k"
)
