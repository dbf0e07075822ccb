"""Audits of the delivered data: clock values, codes, corrections and change feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions import clock_label, flight_date, hhmm_to_minutes
from contrail.operators.keys import bounded_broadcast
from contrail.plans.flights import LABEL_SQL, MINUTES_SQL, clean_flights, missing_actuals
from contrail.schema import (
    AIRPORT_ATTRIBUTES, CLOCK_COLUMNS, CSV_COLUMNS, LABELLED_CLOCKS, NATURAL_KEY,
)
from contrail.sources.tables import read_checked, store_checked


def clock_conversion_check(flights: DataFrame) -> DataFrame:
    """Every distinct packed clock value with its minutes, label and number of cells."""
    values = flights.select(F.explode(F.array(*[F.col(c) for c in LABELLED_CLOCKS])).alias("v"))
    counts = values.where(F.col("v").isNotNull()).groupBy("v").agg(
        F.count(F.lit(1)).cast("bigint").alias("OCCURRENCES")
    )
    return counts.select(
        F.col("v").cast("int").alias("CLOCK_VALUE"),
        hhmm_to_minutes("v").alias("MINUTES"),
        clock_label(hhmm_to_minutes("v")).alias("LABEL"),
        "OCCURRENCES",
    )


def unmatched_dimension_codes(
    flights: DataFrame, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    """Codes that drop silver rows from the fact: no dimension row matches them.

    Silver rows are counted per (role, code) first, which reduces the flights
    to a few thousand rows before they meet the lookups.
    """
    silver = clean_flights(flights)
    roles = F.explode(F.array(
        F.struct(F.lit("origin").alias("ROLE"), F.col("ORIGIN_AIRPORT").alias("CODE")),
        F.struct(F.lit("destination").alias("ROLE"), F.col("DESTINATION_AIRPORT").alias("CODE")),
        F.struct(F.lit("airline").alias("ROLE"), F.col("AIRLINE").alias("CODE")),
    )).alias("_r")
    counts = silver.select(roles).select("_r.ROLE", "_r.CODE").groupBy("ROLE", "CODE").agg(
        F.count(F.lit(1)).cast("bigint").alias("NUM_ROWS")
    )
    airport_codes = airports.select(F.col("IATA_CODE").alias("CODE")).distinct()
    known = (
        airport_codes.withColumn("ROLE", F.lit("origin"))
        .unionByName(airport_codes.withColumn("ROLE", F.lit("destination")))
        .unionByName(airlines.select(F.col("IATA_CODE").alias("CODE")).distinct()
                     .withColumn("ROLE", F.lit("airline")))
    )
    return counts.join(bounded_broadcast(known), ["ROLE", "CODE"], "left_anti").select(
        "ROLE", "CODE", "NUM_ROWS"
    )


def layer_row_reconciliation(flights: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Every flight row accounted for between bronze, silver and the fact, per month.

    A silver row gives as many fact rows as its three codes have dimension rows,
    multiplied. So the fact is counted without joining it: flights are added up
    per month and codes first, and only these sums meet the lookups.
    """
    codes = ["ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "AIRLINE"]
    rows = flights.groupBy("MONTH", *codes).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(missing_actuals(flights)).alias("gone")).withColumn(
        "silver", F.col("n") - F.col("gone"))
    for code, lookup in zip(codes, (airports, airports, airlines)):
        held = lookup.groupBy(F.col("IATA_CODE").alias("held_code")).agg(F.count(F.lit(1)).alias(f"{code}_rows"))
        rows = rows.join(bounded_broadcast(held), F.col(code) == F.col("held_code"), "left").drop("held_code")
    each = F.lit(1)
    for code in codes:
        each = each * F.coalesce(f"{code}_rows", F.lit(0))
    return rows.withColumn("each", each).groupBy("MONTH").agg(
        F.sum("n").alias("BRONZE_ROWS"), F.sum("gone").alias("NO_CLOCK_ROWS"), F.sum("silver").alias("SILVER_ROWS"),
        F.sum(F.when(F.col("each") == 0, F.col("silver")).otherwise(0)).alias("UNMATCHED_ROWS"),
        F.sum(F.col("silver") * F.col("each")).alias("FACT_ROWS"),
        F.sum(F.col("silver") * F.greatest(F.col("each") - 1, F.lit(0))).alias("EXTRA_FACT_ROWS"))


LAYER_ROW_RECONCILIATION_SQL = (
    "WITH silver AS (SELECT *, row_number() OVER () AS n FROM flights WHERE DEPARTURE_TIME IS NOT NULL "
    "AND ARRIVAL_TIME IS NOT NULL), fact AS (SELECT s.n, s.MONTH FROM silver s "
    "JOIN airports o ON s.ORIGIN_AIRPORT = o.IATA_CODE JOIN airports d ON s.DESTINATION_AIRPORT = d.IATA_CODE "
    "JOIN airlines a ON s.AIRLINE = a.IATA_CODE), "
    "b AS (SELECT MONTH, count(*) AS b FROM flights GROUP BY 1), s AS (SELECT MONTH, count(*) AS s FROM silver GROUP BY 1), "
    "f AS (SELECT MONTH, count(*) AS f, count(DISTINCT n) AS m FROM fact GROUP BY 1) "
    "SELECT MONTH, b AS BRONZE_ROWS, b - coalesce(s, 0) AS NO_CLOCK_ROWS, coalesce(s, 0) AS SILVER_ROWS, "
    "coalesce(s, 0) - coalesce(m, 0) AS UNMATCHED_ROWS, coalesce(f, 0) AS FACT_ROWS, "
    "coalesce(f - m, 0) AS EXTRA_FACT_ROWS FROM b LEFT JOIN s USING (MONTH) LEFT JOIN f USING (MONTH)"
)


def dimension_code_audit(airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Repeated or unnormalised codes in the airline and airport lookups."""
    def audit(df: DataFrame, name: str) -> DataFrame:
        per = df.groupBy("IATA_CODE").agg(F.count(F.lit(1)).cast("bigint").alias("NUM_ROWS"))
        issues = F.array(
            F.when(F.col("NUM_ROWS") > 1, F.lit("repeated")),
            F.when(F.col("IATA_CODE") != F.upper(F.trim(F.col("IATA_CODE"))),
                   F.lit("not_normalized")),
        )
        return per.select(
            F.lit(name).alias("TABLE_NAME"), "IATA_CODE",
            F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("ISSUE"), "NUM_ROWS",
        )
    return audit(airlines, "airlines").unionByName(audit(airports, "airports"))


def orphan_status_reports(flights: DataFrame, updates: DataFrame) -> DataFrame:
    """Status reports without a flight id, or whose id no flight record carries."""
    known = flights.select("FLIGHT_ID")
    no_id = updates.where(F.col("FLIGHT_ID").isNull()).withColumn(
        "PROBLEM", F.lit("no_flight_id"))
    unknown = updates.where(F.col("FLIGHT_ID").isNotNull()).join(
        known, "FLIGHT_ID", "left_anti"
    ).withColumn("PROBLEM", F.lit("unknown_flight"))
    cols = ["UPDATE_ID", "FLIGHT_ID", "UPDATED_AT", "PROBLEM"]
    return no_id.select(*cols).unionByName(unknown.select(*cols))


def correction_audit(flights: DataFrame) -> DataFrame:
    """For flights delivered more than once, the columns that changed between deliveries.

    One shuffle: the window groups one flight's deliveries (few per flight).
    Exact repeats share their key and ordering values, so they sit next to
    each other; a copy is recognised by its predecessor having the same
    FLIGHT_ID and dropped, and the next record then compares with an equal
    copy of the delivery before it.
    """
    w = Window.partitionBy(*NATURAL_KEY).orderBy("RECEIVED_AT", "FLIGHT_ID")
    prev = {c: F.lag(c).over(w) for c in CSV_COLUMNS}
    changed = F.filter(
        F.array(*[F.when(~F.col(c).eqNullSafe(prev[c]), F.lit(c)) for c in CSV_COLUMNS]),
        lambda x: x.isNotNull(),
    )
    return flights.select(
        "FLIGHT_ID",
        F.lag("FLIGHT_ID").over(w).alias("PREV_FLIGHT_ID"),
        changed.alias("CHANGED_COLUMNS"),
    ).where(F.col("PREV_FLIGHT_ID").isNotNull() & (F.col("PREV_FLIGHT_ID") != F.col("FLIGHT_ID")))


CHANGE_ATTRIBUTES = [*AIRPORT_ATTRIBUTES, "CHANGE_TYPE"]


def airport_change_conflicts(changes: DataFrame) -> DataFrame:
    """Codes with several different changes at the same effective instant."""
    return changes.groupBy("IATA_CODE", "EFFECTIVE_AT").agg(
        F.count(F.lit(1)).cast("bigint").alias("NUM_CHANGES"),
        F.count_distinct(F.struct(*CHANGE_ATTRIBUTES)).cast("bigint").alias("DISTINCT_VERSIONS"),
        F.max("CHANGE_ID").alias("WINNING_CHANGE_ID"),
    ).where(F.col("DISTINCT_VERSIONS") > 1)


def flight_row_checks(flights: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Every flights row with REASONS: the names of the rules it fails, sorted."""
    airline_codes = bounded_broadcast(
        airlines.select(F.col("IATA_CODE").alias("_al")).distinct().withColumn("_al_ok", F.lit(1)))
    airport_codes = airports.select(F.col("IATA_CODE").alias("_ap")).distinct()
    origin_codes = bounded_broadcast(airport_codes.withColumn("_o_ok", F.lit(1)))
    dest_codes = bounded_broadcast(
        airport_codes.withColumnRenamed("_ap", "_ap2").withColumn("_d_ok", F.lit(1)))
    j = (flights
         .join(airline_codes, F.col("AIRLINE") == F.col("_al"), "left")
         .join(origin_codes, F.col("ORIGIN_AIRPORT") == F.col("_ap"), "left")
         .join(dest_codes, F.col("DESTINATION_AIRPORT") == F.col("_ap2"), "left"))

    def bad(c):
        v = F.col(c)
        return v.isNotNull() & ((v < 0) | (v > 2400) | (v % 100 >= 60))

    bad_clock = F.lit(False)
    for c in CLOCK_COLUMNS:
        bad_clock = bad_clock | bad(c)
    weekday_ok = F.coalesce(F.col("DAY_OF_WEEK") == F.dayofweek(flight_date()), F.lit(False))
    missing = ((F.col("CANCELLED") == 0) & (F.col("DIVERTED") == 0)
               & (F.col("DEPARTURE_TIME").isNull() | F.col("ARRIVAL_TIME").isNull()))
    reasons = F.filter(F.array(
        F.when(bad_clock, F.lit("bad_clock")),
        F.when(~weekday_ok, F.lit("bad_weekday")),
        F.when(F.coalesce(missing, F.lit(False)), F.lit("missing_actuals")),
        F.when(F.col("_al_ok").isNull(), F.lit("unknown_airline")),
        F.when(F.col("_o_ok").isNull() | F.col("_d_ok").isNull(), F.lit("unknown_airport")),
    ), lambda x: x.isNotNull())
    return j.select(*flights.columns, reasons.alias("REASONS"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

CLOCK_CONVERSION_CHECK_SQL = (
    "SELECT CAST(v AS INTEGER) AS CLOCK_VALUE, "
    f"CAST({MINUTES_SQL.format(v='v')} AS INTEGER) AS MINUTES, "
    f"{LABEL_SQL.format(m=MINUTES_SQL.format(v='v'))} AS LABEL, count(*) AS OCCURRENCES FROM ("
    + " UNION ALL ".join(f"SELECT {c} AS v FROM flights" for c in LABELLED_CLOCKS)
    + ") WHERE v IS NOT NULL GROUP BY v"
)

UNMATCHED_DIMENSION_CODES_SQL = (
    "WITH s AS (SELECT * FROM flights WHERE DEPARTURE_TIME IS NOT NULL AND ARRIVAL_TIME IS NOT NULL) "
    "SELECT 'origin' AS ROLE, ORIGIN_AIRPORT AS CODE, count(*) AS NUM_ROWS FROM s "
    "WHERE ORIGIN_AIRPORT IS NULL OR ORIGIN_AIRPORT NOT IN (SELECT IATA_CODE FROM airports "
    "WHERE IATA_CODE IS NOT NULL) GROUP BY 2 UNION ALL "
    "SELECT 'destination', DESTINATION_AIRPORT, count(*) FROM s WHERE DESTINATION_AIRPORT IS NULL "
    "OR DESTINATION_AIRPORT NOT IN (SELECT IATA_CODE FROM airports WHERE IATA_CODE IS NOT NULL) "
    "GROUP BY 2 UNION ALL SELECT 'airline', AIRLINE, count(*) FROM s WHERE AIRLINE IS NULL OR "
    "AIRLINE NOT IN (SELECT IATA_CODE FROM airlines WHERE IATA_CODE IS NOT NULL) GROUP BY 2"
)

DIMENSION_CODE_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS TABLE_NAME, IATA_CODE, 'repeated' AS ISSUE, count(*) AS NUM_ROWS FROM {t} "
    f"GROUP BY IATA_CODE HAVING count(*) > 1 UNION ALL "
    f"SELECT '{t}', IATA_CODE, 'not_normalized', count(*) FROM {t} "
    f"WHERE IATA_CODE <> upper(trim(IATA_CODE)) GROUP BY IATA_CODE"
    for t in ["airlines", "airports"]
)

ORPHAN_STATUS_REPORTS_SQL = (
    "SELECT UPDATE_ID, FLIGHT_ID, UPDATED_AT, CASE WHEN FLIGHT_ID IS NULL THEN 'no_flight_id' "
    "ELSE 'unknown_flight' END AS PROBLEM FROM flight_updates u WHERE FLIGHT_ID IS NULL OR "
    "NOT EXISTS (SELECT 1 FROM flights f WHERE f.FLIGHT_ID = u.FLIGHT_ID)"
)

CORRECTION_AUDIT_SQL = (
    "SELECT FLIGHT_ID, PREV_FLIGHT_ID, CHANGED_COLUMNS FROM (SELECT FLIGHT_ID, "
    "lag(FLIGHT_ID) OVER w AS PREV_FLIGHT_ID, list_filter(["
    + ", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in CSV_COLUMNS)
    + "], lambda x: x IS NOT NULL) AS CHANGED_COLUMNS FROM (SELECT DISTINCT ON (FLIGHT_ID) * FROM flights) "
    "WINDOW w AS (PARTITION BY " + ", ".join(NATURAL_KEY)
    + " ORDER BY RECEIVED_AT, FLIGHT_ID)) WHERE PREV_FLIGHT_ID IS NOT NULL"
)

AIRPORT_CHANGE_CONFLICTS_SQL = (
    "SELECT IATA_CODE, EFFECTIVE_AT, count(*) AS NUM_CHANGES, "
    "(SELECT count(*) FROM (SELECT DISTINCT " + ", ".join(CHANGE_ATTRIBUTES)
    + " FROM airport_changes c2 WHERE c2.IATA_CODE = c.IATA_CODE AND c2.EFFECTIVE_AT = c.EFFECTIVE_AT))"
    " AS DISTINCT_VERSIONS, max(CHANGE_ID) AS WINNING_CHANGE_ID FROM airport_changes c "
    "GROUP BY IATA_CODE, EFFECTIVE_AT HAVING DISTINCT_VERSIONS > 1"
)

_BAD = "({v} IS NOT NULL AND ({v} < 0 OR {v} > 2400 OR {v} % 100 >= 60))"
FLIGHT_ROW_VALIDATION_SQL = (
    "SELECT FLIGHT_ID, REASONS FROM (SELECT FLIGHT_ID, list_filter([" 
    "CASE WHEN " + " OR ".join(_BAD.format(v=c) for c in CLOCK_COLUMNS) + " THEN 'bad_clock' END, "
    "CASE WHEN DAY_OF_WEEK IS NULL OR DAY_OF_WEEK IS DISTINCT FROM "
    "dayofweek(try_cast(printf('%04d-%02d-%02d', YEAR, MONTH, DAY) AS DATE)) + 1 "
    "THEN 'bad_weekday' END, "
    "CASE WHEN CANCELLED = 0 AND DIVERTED = 0 AND (DEPARTURE_TIME IS NULL OR ARRIVAL_TIME IS NULL) "
    "THEN 'missing_actuals' END, "
    "CASE WHEN AIRLINE NOT IN (SELECT IATA_CODE FROM airlines WHERE IATA_CODE IS NOT NULL) "
    "OR AIRLINE IS NULL THEN 'unknown_airline' END, "
    "CASE WHEN ORIGIN_AIRPORT IS NULL OR DESTINATION_AIRPORT IS NULL OR ORIGIN_AIRPORT NOT IN "
    "(SELECT IATA_CODE FROM airports WHERE IATA_CODE IS NOT NULL) OR DESTINATION_AIRPORT NOT IN "
    "(SELECT IATA_CODE FROM airports WHERE IATA_CODE IS NOT NULL) THEN 'unknown_airport' END"
    "], lambda x: x IS NOT NULL) AS REASONS FROM flights) WHERE len(REASONS) > 0"
)

NULL_GROUP_COUNT_SQL = (
    "SELECT 'DEPARTURE_TIME' AS COLUMN_NAME, count(*) AS NUM_ROWS FROM flights "
    "WHERE DEPARTURE_TIME IS NULL GROUP BY DEPARTURE_TIME UNION ALL "
    "SELECT 'ARRIVAL_TIME', count(*) FROM flights WHERE ARRIVAL_TIME IS NULL GROUP BY ARRIVAL_TIME"
)


def split_valid_rows(flights: DataFrame, airlines: DataFrame, airports: DataFrame,
                     root: str) -> DataFrame:
    """Store rows passing every rule apart from failing rows with their REASONS, in one pass.

    Returns the stored failing rows (FLIGHT_ID, REASONS).
    """
    checked = flight_row_checks(flights, airlines, airports)
    store_checked(checked, F.size("REASONS") > 0, f"{root}/flights")
    return read_checked(flights.sparkSession, f"{root}/flights", checked.schema, "quarantine").select(
        "FLIGHT_ID", "REASONS")
