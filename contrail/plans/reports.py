"""Flight reports over current records: punctuality, delays, routes, ranks.

All reports start from ``current_records`` (one row per flight, latest
delivery) and aggregate with built-in functions. Aggregates are planned with
a map-side partial step, so hot carriers and hub airports are combined before
the shuffle. Windows run only over already aggregated rows (one per airport
and day, or one per carrier and day), which stay small whatever the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions import flight_date, hhmm_to_minutes, weekday_name
from contrail.plans.flights import CURRENT_FLIGHTS_CTE, LABEL_SQL, MINUTES_SQL, WEEKDAY_SQL


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1))).cast("bigint")


def airline_monthly_performance(current: DataFrame) -> DataFrame:
    """Per carrier and month: flights, cancellations, diversions, on-time arrivals, mean delay."""
    return current.groupBy("AIRLINE", "MONTH").agg(
        F.count(F.lit(1)).cast("bigint").alias("FLIGHTS"),
        _count_if(F.col("CANCELLED") == 1).alias("CANCELLED_FLIGHTS"),
        _count_if(F.col("DIVERTED") == 1).alias("DIVERTED_FLIGHTS"),
        _count_if(F.col("ARRIVAL_DELAY") < 15).alias("ON_TIME_ARRIVALS"),
        F.avg("ARRIVAL_DELAY").cast("double").alias("AVG_ARRIVAL_DELAY"),
    )


def airport_departure_performance(current: DataFrame) -> DataFrame:
    """Per origin airport: flights, departures, mean departure delay, share delayed 15+ min."""
    return current.groupBy("ORIGIN_AIRPORT").agg(
        F.count(F.lit(1)).cast("bigint").alias("FLIGHTS"),
        F.count("DEPARTURE_TIME").cast("bigint").alias("DEPARTED"),
        F.avg("DEPARTURE_DELAY").cast("double").alias("AVG_DEPARTURE_DELAY"),
        (_count_if(F.col("DEPARTURE_DELAY") >= 15)
         / F.nullif(F.count("DEPARTURE_DELAY"), F.lit(0))).cast("double").alias("DELAYED_SHARE"),
    )


def route_performance(current: DataFrame) -> DataFrame:
    """Per directed route: flights, mean arrival delay, mean elapsed time, greatest distance."""
    return current.groupBy("ORIGIN_AIRPORT", "DESTINATION_AIRPORT").agg(
        F.count(F.lit(1)).cast("bigint").alias("FLIGHTS"),
        F.avg("ARRIVAL_DELAY").cast("double").alias("AVG_ARRIVAL_DELAY"),
        F.avg("ELAPSED_TIME").cast("double").alias("AVG_ELAPSED_TIME"),
        F.max("DISTANCE").cast("int").alias("MAX_DISTANCE"),
    )


def route_schedule_reliability(current: DataFrame) -> DataFrame:
    """Per directed route and scheduled hour: flights, arrivals, share of arrivals 15+ min late."""
    hour = (F.col("SCHEDULED_DEPARTURE") / 100).cast("int")
    return current.groupBy("ORIGIN_AIRPORT", "DESTINATION_AIRPORT", hour.alias("HOUR")).agg(
        F.count(F.lit(1)).cast("bigint").alias("FLIGHTS"),
        F.count("ARRIVAL_DELAY").cast("bigint").alias("ARRIVALS"),
        (_count_if(F.col("ARRIVAL_DELAY") >= 15)
         / F.nullif(F.count("ARRIVAL_DELAY"), F.lit(0))).cast("double").alias("LATE_SHARE"),
    )


DELAY_CAUSES = {
    "AIR_SYSTEM_MINUTES": "AIR_SYSTEM_DELAY",
    "SECURITY_MINUTES": "SECURITY_DELAY",
    "AIRLINE_MINUTES": "AIRLINE_DELAY",
    "LATE_AIRCRAFT_MINUTES": "LATE_AIRCRAFT_DELAY",
    "WEATHER_MINUTES": "WEATHER_DELAY",
}


def delay_cause_totals(current: DataFrame) -> DataFrame:
    """Per carrier: delayed arrivals and total delay minutes by cause."""
    return current.groupBy("AIRLINE").agg(
        F.count("AIRLINE_DELAY").cast("bigint").alias("DELAYED_ARRIVALS"),
        *[F.coalesce(F.sum(src).cast("bigint"), F.lit(0).cast("bigint")).alias(name)
          for name, src in DELAY_CAUSES.items()],
    )


def cancellation_reasons_by_month(current: DataFrame) -> DataFrame:
    """Cancellations per month and reason, with their share of the month's flights.

    One pass: counts per (month, reason, cancelled) are aggregated first, so
    the month totals come from a window over a handful of rows per month.
    """
    per = current.groupBy("MONTH", "CANCELLATION_REASON", "CANCELLED").agg(
        F.count(F.lit(1)).alias("n")
    )
    month_total = F.sum("n").over(Window.partitionBy("MONTH"))
    return (
        per.withColumn("_month_total", month_total)
        .where(F.col("CANCELLED") == 1)
        .groupBy("MONTH", "CANCELLATION_REASON")
        .agg(F.sum("n").cast("bigint").alias("CANCELLED_FLIGHTS"),
             F.max("_month_total").alias("_month_total"))
        .select("MONTH", "CANCELLATION_REASON", "CANCELLED_FLIGHTS",
                (F.col("CANCELLED_FLIGHTS") / F.col("_month_total")).cast("double").alias("SHARE"))
    )


def departure_hour_profile(current: DataFrame) -> DataFrame:
    """Mean departure delay by weekday name and scheduled departure hour."""
    return current.groupBy(
        weekday_name("DAY_OF_WEEK").alias("DAY_OF_WEEK_NAME"),
        F.expr("SCHEDULED_DEPARTURE div 100").cast("int").alias("HOUR"),
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("FLIGHTS"),
        F.avg("DEPARTURE_DELAY").cast("double").alias("AVG_DEPARTURE_DELAY"),
    )


def worst_routes_top_k(current: DataFrame, k: int = 10, min_arrivals: int = 5) -> DataFrame:
    """The ``k`` routes with the highest mean arrival delay among routes with enough arrivals.

    The limit is the feature here: a distributed top-k (TakeOrderedAndProject)
    keeps only k rows per task before the final merge.
    """
    routes = current.groupBy("ORIGIN_AIRPORT", "DESTINATION_AIRPORT").agg(
        F.count("ARRIVAL_DELAY").cast("bigint").alias("ARRIVALS"),
        F.avg("ARRIVAL_DELAY").cast("double").alias("AVG_ARRIVAL_DELAY"),
    ).where(F.col("ARRIVALS") >= min_arrivals)
    order = [F.col("AVG_ARRIVAL_DELAY").desc(), F.col("ORIGIN_AIRPORT").asc(),
             F.col("DESTINATION_AIRPORT").asc()]
    top = routes.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("RANK_NO"),
        "ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "ARRIVALS", "AVG_ARRIVAL_DELAY",
    )


def aircraft_turnarounds(current: DataFrame) -> DataFrame:
    """Pair each leg of an aircraft's day with the previous leg.

    Partitioned by (tail, day): a group is one aircraft's legs on one day,
    which is physically bounded, so the window never holds a large group.
    """
    legs = current.where(F.col("TAIL_NUMBER").isNotNull() & (F.col("CANCELLED") == 0)).select(
        "FLIGHT_ID", "TAIL_NUMBER", "YEAR", "MONTH", "DAY", "DEPARTURE_DELAY", "ARRIVAL_DELAY",
        hhmm_to_minutes("SCHEDULED_DEPARTURE").alias("_dep"),
        hhmm_to_minutes("SCHEDULED_ARRIVAL").alias("_arr"),
    )
    w = Window.partitionBy("TAIL_NUMBER", "YEAR", "MONTH", "DAY").orderBy(
        F.col("_dep").asc_nulls_first(), F.col("FLIGHT_ID").asc()
    )
    paired = legs.select(
        "FLIGHT_ID", "TAIL_NUMBER", "YEAR", "MONTH", "DAY",
        F.row_number().over(w).cast("int").alias("LEG_NO"),
        F.lag("FLIGHT_ID").over(w).alias("PREV_FLIGHT_ID"),
        (F.col("_dep") - F.lag("_arr").over(w)).cast("int").alias("SCHEDULED_TURN_MINUTES"),
        F.lag("ARRIVAL_DELAY").over(w).cast("int").alias("PREV_ARRIVAL_DELAY"),
        "DEPARTURE_DELAY",
    )
    return paired.where(F.col("LEG_NO") >= 2)


def airport_rolling_delay(current: DataFrame, days: int = 7) -> DataFrame:
    """Seven-day rolling departures and mean departure delay per origin airport and date."""
    daily = current.groupBy("ORIGIN_AIRPORT", flight_date().alias("FLIGHT_DATE")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("DEPARTURE_DELAY").alias("_s"),
        F.count("DEPARTURE_DELAY").alias("_c"),
    )
    w = (Window.partitionBy("ORIGIN_AIRPORT")
         .orderBy(F.unix_date("FLIGHT_DATE"))
         .rangeBetween(-(days - 1), 0))
    return daily.select(
        "ORIGIN_AIRPORT", "FLIGHT_DATE",
        F.sum("_n").over(w).cast("bigint").alias("FLIGHTS_7D"),
        (F.sum("_s").over(w) / F.nullif(F.sum("_c").over(w), F.lit(0))).cast("double")
        .alias("AVG_DEPARTURE_DELAY_7D"),
    )


def airline_daily_rank(current: DataFrame) -> DataFrame:
    """Rank carriers each day by their share of on-time arrivals (ties share a rank)."""
    daily = current.where(F.col("ARRIVAL_DELAY").isNotNull()).groupBy(
        flight_date().alias("FLIGHT_DATE"), "AIRLINE"
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("ARRIVALS"),
        _count_if(F.col("ARRIVAL_DELAY") < 15).alias("_on_time"),
    ).withColumn("ON_TIME_SHARE", (F.col("_on_time") / F.col("ARRIVALS")).cast("double"))
    w = Window.partitionBy("FLIGHT_DATE").orderBy(F.col("ON_TIME_SHARE").desc())
    return daily.select("FLIGHT_DATE", "AIRLINE", "ARRIVALS", "ON_TIME_SHARE",
                        F.rank().over(w).cast("int").alias("DAY_RANK"))


def airport_daily_scorecard(current: DataFrame) -> DataFrame:
    """Per origin airport and day: flights, cancellations, diversions, mean delays, on-time share.

    The daily operations view: one aggregate over current records, combined
    map-side, so a hub airport is reduced before the shuffle.
    """
    return current.groupBy("ORIGIN_AIRPORT", flight_date().alias("FLIGHT_DATE")).agg(
        F.count(F.lit(1)).cast("bigint").alias("FLIGHTS"),
        _count_if(F.col("CANCELLED") == 1).alias("CANCELLED_FLIGHTS"),
        _count_if(F.col("DIVERTED") == 1).alias("DIVERTED_FLIGHTS"),
        F.avg("DEPARTURE_DELAY").cast("double").alias("AVG_DEPARTURE_DELAY"),
        F.avg("ARRIVAL_DELAY").cast("double").alias("AVG_ARRIVAL_DELAY"),
        (_count_if(F.col("DEPARTURE_DELAY") < 15)
         / F.nullif(F.count("DEPARTURE_DELAY"), F.lit(0))).cast("double")
        .alias("ON_TIME_DEPARTURE_SHARE"),
    )


def tail_daily_utilisation(current: DataFrame) -> DataFrame:
    """Per aircraft and day: legs flown, scheduled block minutes, first and last departure.

    Legs are current, not cancelled records with a tail number; departure
    times are minutes after midnight (NULL for unusable clock values).
    """
    legs = current.where(F.col("TAIL_NUMBER").isNotNull() & (F.col("CANCELLED") == 0))
    return legs.groupBy("TAIL_NUMBER", flight_date().alias("FLIGHT_DATE")).agg(
        F.count(F.lit(1)).cast("bigint").alias("LEGS"),
        F.sum("SCHEDULED_TIME").cast("bigint").alias("SCHEDULED_BLOCK_MINUTES"),
        F.min(hhmm_to_minutes("SCHEDULED_DEPARTURE")).alias("FIRST_DEPARTURE_MINUTES"),
        F.max(hhmm_to_minutes("SCHEDULED_DEPARTURE")).alias("LAST_DEPARTURE_MINUTES"),
    )


def fact_airline_month_rollup(fact: DataFrame, airlines_dim: DataFrame) -> DataFrame:
    """The gold fact rolled up per airline key and month, with the carrier's code and name.

    The fact is aggregated first (map-side combine on the airline key), and
    only the small result meets the dimension.
    """
    per = fact.groupBy("IATA_AIRLINE_CODE_SKEY", "MONTH").agg(
        F.count(F.lit(1)).cast("bigint").alias("FLIGHTS"),
        _count_if(F.col("CANCELLED") == 1).alias("CANCELLED_FLIGHTS"),
        F.avg("ARRIVAL_DELAY").cast("double").alias("AVG_ARRIVAL_DELAY"),
    )
    names = airlines_dim.select("IATA_AIRLINE_CODE_SKEY", "IATA_AIRLINE_CODE", "AIRLINE")
    return per.join(names, "IATA_AIRLINE_CODE_SKEY").select(
        "IATA_AIRLINE_CODE_SKEY", "IATA_AIRLINE_CODE", "AIRLINE", "MONTH", "FLIGHTS",
        "CANCELLED_FLIGHTS", "AVG_ARRIVAL_DELAY")


def delay_propagation_by_carrier(current: DataFrame) -> DataFrame:
    """Per carrier and month: the share of cause-coded delay minutes due to late inbound aircraft.

    LATE_AIRCRAFT_SHARE is late-aircraft minutes over the minutes of all five
    causes (NULL when no minutes are coded); a high share means delays ripple
    through aircraft rotations rather than start at the carrier's own gates.
    """
    causes = list(DELAY_CAUSES.values())
    total = sum((F.coalesce(F.col(c), F.lit(0)) for c in causes[1:]),
                F.coalesce(F.col(causes[0]), F.lit(0)))
    return current.groupBy("AIRLINE", "MONTH").agg(
        F.count("LATE_AIRCRAFT_DELAY").cast("bigint").alias("DELAYED_ARRIVALS"),
        F.coalesce(F.sum("LATE_AIRCRAFT_DELAY"), F.lit(0)).cast("bigint")
        .alias("LATE_AIRCRAFT_MINUTES"),
        F.sum(total).cast("bigint").alias("_total"),
    ).select(
        "AIRLINE", "MONTH", "DELAYED_ARRIVALS", "LATE_AIRCRAFT_MINUTES",
        F.col("_total").alias("CAUSE_MINUTES"),
        (F.col("LATE_AIRCRAFT_MINUTES") / F.nullif(F.col("_total"), F.lit(0))).cast("double")
        .alias("LATE_AIRCRAFT_SHARE"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the delivered tables.

_W = f"WITH {CURRENT_FLIGHTS_CTE} "
_DATE = "make_date(YEAR, MONTH, DAY)"

AIRLINE_MONTHLY_PERFORMANCE_SQL = _W + (
    "SELECT AIRLINE, MONTH, count(*) AS FLIGHTS, count(*) FILTER (CANCELLED = 1) AS CANCELLED_FLIGHTS, "
    "count(*) FILTER (DIVERTED = 1) AS DIVERTED_FLIGHTS, "
    "count(*) FILTER (ARRIVAL_DELAY < 15) AS ON_TIME_ARRIVALS, "
    "avg(ARRIVAL_DELAY) AS AVG_ARRIVAL_DELAY FROM current_flights GROUP BY AIRLINE, MONTH"
)

AIRPORT_DEPARTURE_PERFORMANCE_SQL = _W + (
    "SELECT ORIGIN_AIRPORT, count(*) AS FLIGHTS, count(DEPARTURE_TIME) AS DEPARTED, "
    "avg(DEPARTURE_DELAY) AS AVG_DEPARTURE_DELAY, "
    "(count(*) FILTER (DEPARTURE_DELAY >= 15)) / nullif(count(DEPARTURE_DELAY), 0) AS DELAYED_SHARE "
    "FROM current_flights GROUP BY ORIGIN_AIRPORT"
)

ROUTE_PERFORMANCE_SQL = _W + (
    "SELECT ORIGIN_AIRPORT, DESTINATION_AIRPORT, count(*) AS FLIGHTS, "
    "avg(ARRIVAL_DELAY) AS AVG_ARRIVAL_DELAY, avg(ELAPSED_TIME) AS AVG_ELAPSED_TIME, "
    "max(DISTANCE) AS MAX_DISTANCE FROM current_flights GROUP BY ORIGIN_AIRPORT, DESTINATION_AIRPORT"
)

ROUTE_SCHEDULE_RELIABILITY_SQL = _W + (
    "SELECT ORIGIN_AIRPORT, DESTINATION_AIRPORT, CAST(trunc(SCHEDULED_DEPARTURE / 100) AS INTEGER) AS HOUR, "
    "count(*) AS FLIGHTS, count(ARRIVAL_DELAY) AS ARRIVALS, "
    "count(*) FILTER (ARRIVAL_DELAY >= 15) / nullif(count(ARRIVAL_DELAY), 0) AS LATE_SHARE "
    "FROM current_flights GROUP BY ALL"
)

DELAY_CAUSE_TOTALS_SQL = _W + (
    "SELECT AIRLINE, count(AIRLINE_DELAY) AS DELAYED_ARRIVALS, "
    + ", ".join(f"CAST(coalesce(sum({src}), 0) AS BIGINT) AS {name}"
                for name, src in DELAY_CAUSES.items())
    + " FROM current_flights GROUP BY AIRLINE"
)

CANCELLATION_REASONS_BY_MONTH_SQL = _W + (
    "SELECT c.MONTH, c.CANCELLATION_REASON, count(*) AS CANCELLED_FLIGHTS, "
    "count(*) / any_value(t.n) AS SHARE FROM current_flights c "
    "JOIN (SELECT MONTH, count(*) AS n FROM current_flights GROUP BY MONTH) t ON c.MONTH = t.MONTH "
    "WHERE c.CANCELLED = 1 GROUP BY c.MONTH, c.CANCELLATION_REASON"
)

DEPARTURE_HOUR_PROFILE_SQL = _W + (
    f"SELECT {WEEKDAY_SQL.format(v='DAY_OF_WEEK')} AS DAY_OF_WEEK_NAME, "
    "CAST(trunc(SCHEDULED_DEPARTURE / 100) AS INTEGER) AS HOUR, count(*) AS FLIGHTS, "
    "avg(DEPARTURE_DELAY) AS AVG_DEPARTURE_DELAY FROM current_flights GROUP BY 1, 2"
)

WORST_ROUTES_TOP_K_SQL = _W + (
    "SELECT CAST(row_number() OVER (ORDER BY AVG_ARRIVAL_DELAY DESC, ORIGIN_AIRPORT, "
    "DESTINATION_AIRPORT) AS INTEGER) AS RANK_NO, * FROM (SELECT ORIGIN_AIRPORT, "
    "DESTINATION_AIRPORT, count(ARRIVAL_DELAY) AS ARRIVALS, avg(ARRIVAL_DELAY) AS AVG_ARRIVAL_DELAY "
    "FROM current_flights GROUP BY 1, 2 HAVING count(ARRIVAL_DELAY) >= 5) "
    "ORDER BY AVG_ARRIVAL_DELAY DESC, ORIGIN_AIRPORT, DESTINATION_AIRPORT LIMIT 10"
)

_M_DEP = MINUTES_SQL.format(v="SCHEDULED_DEPARTURE")
_M_ARR = MINUTES_SQL.format(v="SCHEDULED_ARRIVAL")
AIRCRAFT_TURNAROUNDS_SQL = _W + (
    "SELECT * FROM (SELECT FLIGHT_ID, TAIL_NUMBER, YEAR, MONTH, DAY, "
    "CAST(row_number() OVER w AS INTEGER) AS LEG_NO, lag(FLIGHT_ID) OVER w AS PREV_FLIGHT_ID, "
    f"CAST(({_M_DEP}) - lag({_M_ARR}) OVER w AS INTEGER) AS SCHEDULED_TURN_MINUTES, "
    "lag(ARRIVAL_DELAY) OVER w AS PREV_ARRIVAL_DELAY, DEPARTURE_DELAY FROM current_flights "
    "WHERE TAIL_NUMBER IS NOT NULL AND CANCELLED = 0 WINDOW w AS (PARTITION BY TAIL_NUMBER, YEAR, "
    f"MONTH, DAY ORDER BY {_M_DEP} ASC NULLS FIRST, FLIGHT_ID)) WHERE LEG_NO >= 2"
)

AIRPORT_ROLLING_DELAY_SQL = _W + (
    "SELECT ORIGIN_AIRPORT, FLIGHT_DATE, "
    "sum(n) OVER w AS FLIGHTS_7D, sum(s) OVER w / nullif(sum(c) OVER w, 0) AS AVG_DEPARTURE_DELAY_7D "
    f"FROM (SELECT ORIGIN_AIRPORT, {_DATE} AS FLIGHT_DATE, count(*) AS n, sum(DEPARTURE_DELAY) AS s, "
    "count(DEPARTURE_DELAY) AS c FROM current_flights GROUP BY 1, 2) "
    "WINDOW w AS (PARTITION BY ORIGIN_AIRPORT ORDER BY FLIGHT_DATE "
    "RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)"
)

AIRLINE_DAILY_RANK_SQL = _W + (
    "SELECT FLIGHT_DATE, AIRLINE, ARRIVALS, ON_TIME_SHARE, "
    "CAST(rank() OVER (PARTITION BY FLIGHT_DATE ORDER BY ON_TIME_SHARE DESC) AS INTEGER) AS DAY_RANK "
    f"FROM (SELECT {_DATE} AS FLIGHT_DATE, AIRLINE, count(*) AS ARRIVALS, "
    "(count(*) FILTER (ARRIVAL_DELAY < 15)) / count(*) AS ON_TIME_SHARE FROM current_flights "
    "WHERE ARRIVAL_DELAY IS NOT NULL GROUP BY 1, 2)"
)

AIRPORT_DAILY_SCORECARD_SQL = _W + (
    f"SELECT ORIGIN_AIRPORT, {_DATE} AS FLIGHT_DATE, count(*) AS FLIGHTS, "
    "count(*) FILTER (CANCELLED = 1) AS CANCELLED_FLIGHTS, "
    "count(*) FILTER (DIVERTED = 1) AS DIVERTED_FLIGHTS, avg(DEPARTURE_DELAY) AS AVG_DEPARTURE_DELAY, "
    "avg(ARRIVAL_DELAY) AS AVG_ARRIVAL_DELAY, (count(*) FILTER (DEPARTURE_DELAY < 15)) / "
    "nullif(count(DEPARTURE_DELAY), 0) AS ON_TIME_DEPARTURE_SHARE FROM current_flights GROUP BY 1, 2"
)

TAIL_DAILY_UTILISATION_SQL = _W + (
    f"SELECT TAIL_NUMBER, {_DATE} AS FLIGHT_DATE, count(*) AS LEGS, "
    "CAST(sum(SCHEDULED_TIME) AS BIGINT) AS SCHEDULED_BLOCK_MINUTES, "
    f"CAST(min({_M_DEP}) AS INTEGER) AS FIRST_DEPARTURE_MINUTES, "
    f"CAST(max({_M_DEP}) AS INTEGER) AS LAST_DEPARTURE_MINUTES FROM current_flights "
    "WHERE TAIL_NUMBER IS NOT NULL AND CANCELLED = 0 GROUP BY 1, 2"
)

_CAUSE_SUM = " + ".join(f"coalesce({c}, 0)" for c in DELAY_CAUSES.values())
DELAY_PROPAGATION_BY_CARRIER_SQL = _W + (
    "SELECT AIRLINE, MONTH, count(LATE_AIRCRAFT_DELAY) AS DELAYED_ARRIVALS, "
    "CAST(coalesce(sum(LATE_AIRCRAFT_DELAY), 0) AS BIGINT) AS LATE_AIRCRAFT_MINUTES, "
    f"CAST(sum({_CAUSE_SUM}) AS BIGINT) AS CAUSE_MINUTES, "
    "coalesce(sum(LATE_AIRCRAFT_DELAY), 0) / nullif(sum(" + _CAUSE_SUM + "), 0) AS LATE_AIRCRAFT_SHARE "
    "FROM current_flights GROUP BY AIRLINE, MONTH"
)


# What an analyst asks over the view of current flights, with the functions registered for SQL.
OPERATING_HOURS_QUERY = """
SELECT ORIGIN_AIRPORT, weekday_name(DAY_OF_WEEK) AS DAY_OF_WEEK_NAME, count(*) AS FLIGHTS,
       clock_label(min(hhmm_to_minutes(SCHEDULED_DEPARTURE))) AS FIRST_DEPARTURE,
       clock_label(max(hhmm_to_minutes(SCHEDULED_DEPARTURE))) AS LAST_DEPARTURE
FROM current_flights
GROUP BY ORIGIN_AIRPORT, weekday_name(DAY_OF_WEEK)
"""

AIRPORT_OPERATING_HOURS_SQL = (
    f"WITH {CURRENT_FLIGHTS_CTE}, m AS (SELECT *, {MINUTES_SQL.format(v='SCHEDULED_DEPARTURE')} AS m, "
    f"{WEEKDAY_SQL.format(v='DAY_OF_WEEK')} AS DAY_OF_WEEK_NAME FROM current_flights) "
    f"SELECT ORIGIN_AIRPORT, DAY_OF_WEEK_NAME, count(*) AS FLIGHTS, {LABEL_SQL.format(m='min(m)')} AS FIRST_DEPARTURE, "
    f"{LABEL_SQL.format(m='max(m)')} AS LAST_DEPARTURE FROM m GROUP BY 1, 2"
)
