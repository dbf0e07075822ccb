"""The airport dimension over time: type-2 history, as-of reads, stable keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions import ntz_literal
from contrail.operators.keys import bounded_broadcast, with_surrogate_key
from contrail.operators.scd2 import scd2_versions, valid_at
from contrail.plans.flights import clean_flights, dim_airports
from contrail.schema import AIRPORT_ATTRIBUTES

SCD2_COLUMNS = ["IATA_AIRPORT_CODE_SKEY", "IATA_AIRPORT_CODE", *AIRPORT_ATTRIBUTES,
                "CURRENT_RECORD", "START_DATE", "END_DATE"]


def dim_airports_scd2(airports: DataFrame, changes: DataFrame) -> DataFrame:
    """Airport dimension with full history, keyed 1..N by (code, START_DATE)."""
    versions = scd2_versions(airports, changes, "IATA_CODE", AIRPORT_ATTRIBUTES)
    keyed = with_surrogate_key(
        versions, ["IATA_CODE", "START_DATE", *AIRPORT_ATTRIBUTES], "IATA_AIRPORT_CODE_SKEY")
    return keyed.withColumnRenamed("IATA_CODE", "IATA_AIRPORT_CODE").select(*SCD2_COLUMNS)


def dimension_as_of(dimension: DataFrame, instant: dt.datetime) -> DataFrame:
    """Versions valid at ``instant``."""
    return dimension.where(valid_at(dimension, ntz_literal(instant)))


def point_in_time_keys(flights: DataFrame, dimension: DataFrame) -> DataFrame:
    """Origin and destination keys of the airport versions valid on each silver flight's date.

    An equi-join on the code followed by the validity test: a code has only
    a handful of versions, so the join fans out by at most that factor before
    the filter, and the dimension is broadcast when its size allows.
    """
    silver = clean_flights(flights).select(
        "FLIGHT_ID", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT",
        F.try_make_timestamp_ntz("YEAR", "MONTH", "DAY", F.lit(0), F.lit(0), F.lit(0)).alias("_t"),
    )
    dim = bounded_broadcast(dimension.select(
        "IATA_AIRPORT_CODE", "IATA_AIRPORT_CODE_SKEY", "START_DATE", "END_DATE"))

    def role(df: DataFrame, column: str, out: str) -> DataFrame:
        d = dim.select(*[F.col(c).alias(f"{out}_{c}") for c in dim.columns])
        cond = (F.col(column) == F.col(f"{out}_IATA_AIRPORT_CODE")) & (
            F.col(f"{out}_START_DATE") <= F.col("_t")) & (
            F.col(f"{out}_END_DATE").isNull() | (F.col("_t") < F.col(f"{out}_END_DATE")))
        return df.join(d, cond, "inner").withColumnRenamed(
            f"{out}_IATA_AIRPORT_CODE_SKEY", out).drop(*[f"{out}_{c}" for c in dim.columns])

    keyed = role(silver, "ORIGIN_AIRPORT", "IATA_AIRPORT_CODE_SKEY_ORIGIN")
    keyed = role(keyed, "DESTINATION_AIRPORT", "IATA_AIRPORT_CODE_SKEY_DEST")
    return keyed.select("FLIGHT_ID", "IATA_AIRPORT_CODE_SKEY_ORIGIN", "IATA_AIRPORT_CODE_SKEY_DEST")


def stable_airport_keys(airports: DataFrame, changes: DataFrame) -> DataFrame:
    """Existing airport keys unchanged, then new INSERT codes numbered after the largest key."""
    existing = dim_airports(airports).select("IATA_AIRPORT_CODE", "IATA_AIRPORT_CODE_SKEY")
    new_codes = (changes.where(F.col("CHANGE_TYPE") == "INSERT")
                 .select(F.col("IATA_CODE").alias("IATA_AIRPORT_CODE")).distinct()
                 .join(airports.select(F.col("IATA_CODE").alias("IATA_AIRPORT_CODE")),
                       "IATA_AIRPORT_CODE", "left_anti"))
    top = existing.agg(F.max("IATA_AIRPORT_CODE_SKEY")).first()[0] or 0
    numbered = with_surrogate_key(new_codes, ["IATA_AIRPORT_CODE"], "_n")
    return existing.unionByName(numbered.select(
        "IATA_AIRPORT_CODE", (F.col("_n") + F.lit(top)).cast("int").alias("IATA_AIRPORT_CODE_SKEY")))


STABLE_AIRPORT_KEYS_SQL = (
    "WITH d AS (SELECT IATA_CODE, CAST(row_number() OVER (ORDER BY IATA_CODE NULLS FIRST, AIRPORT "
    "NULLS FIRST, CITY NULLS FIRST, STATE NULLS FIRST, COUNTRY NULLS FIRST, LATITUDE NULLS FIRST, "
    "LONGITUDE NULLS FIRST) AS INTEGER) AS k FROM airports), "
    "n AS (SELECT DISTINCT IATA_CODE FROM airport_changes WHERE CHANGE_TYPE = 'INSERT' AND "
    "IATA_CODE NOT IN (SELECT IATA_CODE FROM airports WHERE IATA_CODE IS NOT NULL)) "
    "SELECT IATA_CODE AS IATA_AIRPORT_CODE, k AS IATA_AIRPORT_CODE_SKEY FROM d UNION ALL "
    "SELECT IATA_CODE, CAST((SELECT max(k) FROM d) + row_number() OVER (ORDER BY IATA_CODE) AS INTEGER) "
    "FROM n"
)
