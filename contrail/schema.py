"""Column names and types of the delivered flight data."""

from __future__ import annotations

# The 31 columns of a delivered on-time CSV file, in file order.
CSV_COLUMNS = [
    "YEAR", "MONTH", "DAY", "DAY_OF_WEEK", "AIRLINE", "FLIGHT_NUMBER", "TAIL_NUMBER",
    "ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "SCHEDULED_DEPARTURE", "DEPARTURE_TIME",
    "DEPARTURE_DELAY", "TAXI_OUT", "WHEELS_OFF", "SCHEDULED_TIME", "ELAPSED_TIME", "AIR_TIME",
    "DISTANCE", "WHEELS_ON", "TAXI_IN", "SCHEDULED_ARRIVAL", "ARRIVAL_TIME", "ARRIVAL_DELAY",
    "DIVERTED", "CANCELLED", "CANCELLATION_REASON", "AIR_SYSTEM_DELAY", "SECURITY_DELAY",
    "AIRLINE_DELAY", "LATE_AIRCRAFT_DELAY", "WEATHER_DELAY",
]

# CSV columns that hold text; every other CSV column is an integer.
CSV_STRING_COLUMNS = frozenset(
    ["AIRLINE", "TAIL_NUMBER", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "CANCELLATION_REASON"]
)

# The stored flights table: a record id, the CSV columns, and delivery metadata.
FLIGHT_COLUMNS = ["FLIGHT_ID", *CSV_COLUMNS, "SOURCE_FILE", "RECEIVED_AT"]

# Identifies one scheduled flight; corrected re-deliveries repeat it.
NATURAL_KEY = [
    "YEAR", "MONTH", "DAY", "AIRLINE", "FLIGHT_NUMBER", "ORIGIN_AIRPORT", "SCHEDULED_DEPARTURE",
]

# Packed HHMM clock columns labelled by the silver job.
LABELLED_CLOCKS = ["SCHEDULED_DEPARTURE", "SCHEDULED_ARRIVAL", "DEPARTURE_TIME", "ARRIVAL_TIME"]

# All packed HHMM clock columns of a record.
CLOCK_COLUMNS = [
    "SCHEDULED_DEPARTURE", "DEPARTURE_TIME", "WHEELS_OFF", "WHEELS_ON", "SCHEDULED_ARRIVAL",
    "ARRIVAL_TIME",
]

# Status columns a later status report may change.
STATUS_COLUMNS = [
    "DEPARTURE_TIME", "ARRIVAL_TIME", "DEPARTURE_DELAY", "ARRIVAL_DELAY", "CANCELLED", "DIVERTED",
    "CANCELLATION_REASON",
]


def _ddl(columns: list[str], overrides: dict[str, str]) -> str:
    return ", ".join(
        f"{c} {overrides.get(c, 'string' if c in CSV_STRING_COLUMNS else 'int')}" for c in columns
    )


CSV_SCHEMA_DDL = _ddl(CSV_COLUMNS, {})
FLIGHTS_SCHEMA_DDL = _ddl(
    FLIGHT_COLUMNS,
    {"FLIGHT_ID": "bigint", "SOURCE_FILE": "string", "RECEIVED_AT": "timestamp_ntz"},
)
AIRLINES_SCHEMA_DDL = "IATA_CODE string, AIRLINE string"
AIRPORTS_SCHEMA_DDL = (
    "IATA_CODE string, AIRPORT string, CITY string, STATE string, COUNTRY string, "
    "LATITUDE double, LONGITUDE double"
)
AIRPORT_ATTRIBUTES = ["AIRPORT", "CITY", "STATE", "COUNTRY", "LATITUDE", "LONGITUDE"]

# The 21 silver columns carried into the gold fact, in fact order.
FACT_FLIGHT_COLUMNS = [
    "ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "AIRLINE", "YEAR", "MONTH", "DAY",
    "DAY_OF_WEEK_NAME", "SCHEDULED_DEPARTURE_TS", "SCHEDULED_ARRIVAL_TS", "DEPARTURE_TIME_TS",
    "ARRIVAL_TIME_TS", "DEPARTURE_DELAY", "ARRIVAL_DELAY", "CANCELLED", "DIVERTED",
    "CANCELLATION_REASON", "AIR_SYSTEM_DELAY", "SECURITY_DELAY", "AIRLINE_DELAY",
    "LATE_AIRCRAFT_DELAY", "WEATHER_DELAY",
]
