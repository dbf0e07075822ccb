"""Clock-time and weekday expressions over packed flight fields.

Delivered records pack clock times as HHMM integers (1305 is 13:05). These
helpers turn them into minutes after midnight and 12-hour labels using only
built-in Spark expressions, so they stay inside whole-stage code generation
and never call out to a Python worker.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Weekday names for codes 1..7, where 1 is Sunday (Spark's dayofweek numbering).
WEEKDAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hhmm_to_minutes(c: Column | str) -> Column:
    """Minutes after midnight of a packed HHMM value.

    Values below 60 (negatives included) are taken as minutes already;
    100..2399 convert as hours*60 + minutes, a minute part of 60-99 carrying
    over; 60..99, 2400 and above, and NULL give NULL.
    """
    v = _col(c)
    return (
        F.when(v < 60, v)
        .when((v >= 100) & (v < 2400), (F.floor(v / 100) * 60 + v % 100).cast("int"))
        .cast("int")
    )


def clock_label(minutes: Column | str) -> Column:
    """12-hour label 'hh:mm:ss AM|PM' of a minute count, taken modulo one day.

    Zone-free: 0 gives '12:00:00 AM', 785 '01:05:00 PM', -5 '11:55:00 PM'.
    """
    m = F.pmod(_col(minutes), F.lit(1440))
    hour = F.floor(m / 60)
    hour12 = F.pmod(hour + 11, F.lit(12)) + 1
    return F.concat(
        F.lpad(hour12.cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad((m % 60).cast("string"), 2, "0"),
        F.lit(":00 "),
        F.when(hour < 12, F.lit("AM")).otherwise(F.lit("PM")),
    )


def weekday_name(code: Column | str) -> Column:
    """Weekday name of a 1..7 code (1 = Sunday); any other code or NULL gives NULL."""
    return F.get(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), _col(code) - 1)


def flight_date(year: str = "YEAR", month: str = "MONTH", day: str = "DAY") -> Column:
    """Calendar date of a record; an impossible date gives NULL instead of failing."""
    return F.to_date(
        F.try_make_timestamp_ntz(
            F.col(year), F.col(month), F.col(day), F.lit(0), F.lit(0), F.lit(0)
        )
    )


def ntz_literal(value: dt.datetime) -> Column:
    """A zone-free timestamp literal.

    Built from text, because a Python datetime literal becomes a zoned
    timestamp whose value depends on the session and process time zones.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def register_functions(spark: SparkSession) -> None:
    """Make the clock conversion and weekday name callable from SQL by name.

    Registered as SQL functions, so calls are inlined into the query plan
    rather than shipped row by row to Python.
    """
    names = ", ".join(f"'{n}'" for n in WEEKDAY_NAMES)
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION hhmm_to_minutes(v INT) RETURNS INT RETURN "
        "CASE WHEN v < 60 THEN v "
        "WHEN v >= 100 AND v < 2400 THEN CAST(floor(v / 100) * 60 + v % 100 AS INT) END"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION weekday_name(code INT) RETURNS STRING RETURN "
        f"get(array({names}), code - 1)"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION clock_label(m INT) RETURNS STRING RETURN "
        "concat(lpad(CAST(pmod(floor(pmod(m, 1440) / 60) + 11, 12) + 1 AS STRING), 2, '0'), ':', "
        "lpad(CAST(pmod(m, 1440) % 60 AS STRING), 2, '0'), ':00 ', "
        "CASE WHEN pmod(m, 1440) < 720 THEN 'AM' ELSE 'PM' END)"
    )
