"""Flight ETL: current records, silver cleaning and labelling, gold star schema.

Each step is a DataFrame transformation; storing the results is left to the
pipeline (``contrail.plans.pipeline``) so the steps can be composed, tested
and planned as one query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions import clock_label, hhmm_to_minutes, weekday_name
from contrail.operators.dedup import latest_per_key
from contrail.operators.keys import build_dimension, lookup_key
from contrail.schema import AIRPORT_ATTRIBUTES, FACT_FLIGHT_COLUMNS, LABELLED_CLOCKS, NATURAL_KEY


def current_records(flights: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per natural flight key: the latest delivery (RECEIVED_AT, then FLIGHT_ID).

    ``columns`` limits the other columns carried: Spark cannot prune fields
    of the aggregate that picks the latest row, so callers that need few
    columns should name them to keep the scan narrow.
    """
    if columns is not None:
        keep = [*NATURAL_KEY, "RECEIVED_AT", "FLIGHT_ID"]
        flights = flights.select(*keep, *[c for c in columns if c not in keep])
    return latest_per_key(flights, NATURAL_KEY, ["RECEIVED_AT", "FLIGHT_ID"])


def missing_actuals(df: DataFrame):
    """TRUE for rows lacking an actual departure or arrival time."""
    return F.col("DEPARTURE_TIME").isNull() | F.col("ARRIVAL_TIME").isNull()


def clean_flights(flights: DataFrame) -> DataFrame:
    """Drop rows missing either actual clock time; exact repeats stay."""
    return flights.where(~missing_actuals(flights))


def label_flights(cleaned: DataFrame) -> DataFrame:
    """Append the four 12-hour clock labels and the weekday name."""
    return cleaned.withColumns(
        {
            **{f"{c}_TS": clock_label(hhmm_to_minutes(c)) for c in LABELLED_CLOCKS},
            "DAY_OF_WEEK_NAME": weekday_name("DAY_OF_WEEK"),
        }
    )


def build_silver(flights: DataFrame) -> DataFrame:
    """Silver flights: cleaned and labelled, one scan and one projection, no shuffle."""
    return label_flights(clean_flights(flights))


def dim_airlines(airlines: DataFrame) -> DataFrame:
    """Gold airline dimension (six columns)."""
    return build_dimension(
        airlines, "IATA_CODE", "IATA_AIRLINE_CODE", "IATA_AIRLINE_CODE_SKEY", ["AIRLINE"]
    )


def dim_airports(airports: DataFrame) -> DataFrame:
    """Gold airport dimension (eleven columns)."""
    return build_dimension(
        airports, "IATA_CODE", "IATA_AIRPORT_CODE", "IATA_AIRPORT_CODE_SKEY", AIRPORT_ATTRIBUTES
    )


def build_fact(silver: DataFrame, airports_dim: DataFrame, airlines_dim: DataFrame) -> DataFrame:
    """Gold fact: silver rows with origin, destination and airline surrogate keys.

    Three inner joins on exact codes; the airport dimension plays two roles.
    Dimensions are small lookups and are broadcast after a size check, so the
    flights are not shuffled.
    """
    narrow = silver.select(*FACT_FLIGHT_COLUMNS)
    f = lookup_key(narrow, airports_dim, "ORIGIN_AIRPORT", "IATA_AIRPORT_CODE",
                   "IATA_AIRPORT_CODE_SKEY", "IATA_AIRPORT_CODE_SKEY_ORIGIN")
    f = lookup_key(f, airports_dim, "DESTINATION_AIRPORT", "IATA_AIRPORT_CODE",
                   "IATA_AIRPORT_CODE_SKEY", "IATA_AIRPORT_CODE_SKEY_DEST")
    f = lookup_key(f, airlines_dim, "AIRLINE", "IATA_AIRLINE_CODE", "IATA_AIRLINE_CODE_SKEY")
    return f.select(
        "IATA_AIRPORT_CODE_SKEY_ORIGIN", "IATA_AIRPORT_CODE_SKEY_DEST", "IATA_AIRLINE_CODE_SKEY",
        *FACT_FLIGHT_COLUMNS,
    )


def fact_flights(flights: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """The gold fact from raw inputs: silver, both dimensions, then the joins."""
    return build_fact(build_silver(flights), dim_airports(airports), dim_airlines(airlines))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the steps above return, used by
# the tests to check the Spark plans on the same tables.

MINUTES_SQL = (
    "CASE WHEN {v} < 60 THEN {v} WHEN {v} >= 100 AND {v} < 2400 "
    "THEN ({v} // 100) * 60 + {v} % 100 END"
)
LABEL_SQL = "strftime(TIMESTAMP '1970-01-01 00:00:00' + to_minutes(CAST({m} AS BIGINT)), '%I:%M:%S %p')"
WEEKDAY_SQL = (
    "CASE {v} WHEN 1 THEN 'Sunday' WHEN 2 THEN 'Monday' WHEN 3 THEN 'Tuesday' "
    "WHEN 4 THEN 'Wednesday' WHEN 5 THEN 'Thursday' WHEN 6 THEN 'Friday' "
    "WHEN 7 THEN 'Saturday' END"
)


def _label(col: str) -> str:
    return LABEL_SQL.format(m=MINUTES_SQL.format(v=col))


CURRENT_FLIGHTS_CTE = (
    "current_flights AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER ("
    "PARTITION BY YEAR, MONTH, DAY, AIRLINE, FLIGHT_NUMBER, ORIGIN_AIRPORT, SCHEDULED_DEPARTURE "
    "ORDER BY RECEIVED_AT DESC, FLIGHT_ID DESC) AS _rn FROM flights) WHERE _rn = 1)"
)

SILVER_FLIGHTS_SQL = (
    "SELECT *, "
    + ", ".join(f"{_label(c)} AS {c}_TS" for c in LABELLED_CLOCKS)
    + f", {WEEKDAY_SQL.format(v='DAY_OF_WEEK')} AS DAY_OF_WEEK_NAME "
    "FROM flights WHERE DEPARTURE_TIME IS NOT NULL AND ARRIVAL_TIME IS NOT NULL"
)

DIM_AIRLINES_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY IATA_CODE NULLS FIRST, AIRLINE NULLS FIRST) AS INT) "
    "AS IATA_AIRLINE_CODE_SKEY, IATA_CODE AS IATA_AIRLINE_CODE, AIRLINE, 'Y' AS CURRENT_RECORD, "
    "TIMESTAMP '1900-01-01 00:00:00' AS START_DATE, CAST(NULL AS TIMESTAMP) AS END_DATE "
    "FROM airlines"
)

DIM_AIRPORTS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY IATA_CODE NULLS FIRST, AIRPORT NULLS FIRST, "
    "CITY NULLS FIRST, STATE NULLS FIRST, COUNTRY NULLS FIRST, LATITUDE NULLS FIRST, "
    "LONGITUDE NULLS FIRST) AS INT) AS IATA_AIRPORT_CODE_SKEY, IATA_CODE AS IATA_AIRPORT_CODE, "
    "AIRPORT, CITY, STATE, COUNTRY, LATITUDE, LONGITUDE, 'Y' AS CURRENT_RECORD, "
    "TIMESTAMP '1900-01-01 00:00:00' AS START_DATE, CAST(NULL AS TIMESTAMP) AS END_DATE "
    "FROM airports"
)

FACT_FLIGHTS_SQL = (
    f"WITH silver AS ({SILVER_FLIGHTS_SQL}), da AS ({DIM_AIRLINES_SQL}), dp AS ({DIM_AIRPORTS_SQL}) "
    "SELECT o.IATA_AIRPORT_CODE_SKEY AS IATA_AIRPORT_CODE_SKEY_ORIGIN, "
    "d.IATA_AIRPORT_CODE_SKEY AS IATA_AIRPORT_CODE_SKEY_DEST, a.IATA_AIRLINE_CODE_SKEY, "
    + ", ".join(f"s.{c}" for c in FACT_FLIGHT_COLUMNS)
    + " FROM silver s JOIN dp o ON s.ORIGIN_AIRPORT = o.IATA_AIRPORT_CODE "
    "JOIN dp d ON s.DESTINATION_AIRPORT = d.IATA_AIRPORT_CODE "
    "JOIN da a ON s.AIRLINE = a.IATA_AIRLINE_CODE"
)

LATEST_FLIGHT_RECORDS_SQL = f"WITH {CURRENT_FLIGHTS_CTE} SELECT * FROM current_flights"

FLIGHT_DEDUP_SQL = (
    "SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY FLIGHT_ID) AS _rn "
    "FROM flights) WHERE _rn = 1"
)

FACT_AIRLINE_MONTH_ROLLUP_SQL = (
    f"WITH fact AS ({FACT_FLIGHTS_SQL}), da AS ({DIM_AIRLINES_SQL}) "
    "SELECT f.IATA_AIRLINE_CODE_SKEY, da.IATA_AIRLINE_CODE, da.AIRLINE, f.MONTH, "
    "count(*) AS FLIGHTS, count(*) FILTER (f.CANCELLED = 1) AS CANCELLED_FLIGHTS, "
    "avg(f.ARRIVAL_DELAY) AS AVG_ARRIVAL_DELAY FROM fact f JOIN da "
    "ON f.IATA_AIRLINE_CODE_SKEY = da.IATA_AIRLINE_CODE_SKEY GROUP BY 1, 2, 3, 4"
)
