"""Flight status reports: latest report per flight and upserts into the flights table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.operators.dedup import latest_per_key
from contrail.operators.merge import classify_changes, merge
from contrail.plans.flights import FACT_FLIGHTS_SQL
from contrail.schema import FLIGHT_COLUMNS, STATUS_COLUMNS
from contrail.session import materialize


def latest_reports(updates: DataFrame) -> DataFrame:
    """The latest report per flight id (UPDATED_AT, then UPDATE_ID); NULL ids dropped."""
    return latest_per_key(updates.where(F.col("FLIGHT_ID").isNotNull()), ["FLIGHT_ID"],
                          ["UPDATED_AT", "UPDATE_ID"])


def status_upsert(flights: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply the latest status report of each flight to the flights table."""
    return merge(flights, materialize(latest_reports(updates)), "FLIGHT_ID", STATUS_COLUMNS)


def status_change_classes(flights: DataFrame, updates: DataFrame) -> DataFrame:
    """Classify each upsert row as 'update', 'untouched' or 'insert'."""
    reported = updates.select("FLIGHT_ID").dropna().distinct()
    return classify_changes(flights, materialize(reported), "FLIGHT_ID")


_LATEST_CTE = (
    "latest AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY FLIGHT_ID "
    "ORDER BY UPDATED_AT DESC, UPDATE_ID DESC) AS _rn FROM flight_updates "
    "WHERE FLIGHT_ID IS NOT NULL) WHERE _rn = 1)"
)

FLIGHT_UPDATES_LATEST_SQL = f"WITH {_LATEST_CTE} SELECT * FROM latest"

FLIGHT_STATUS_UPSERT_SQL = (
    f"WITH {_LATEST_CTE} SELECT "
    + ", ".join(
        f"CASE WHEN l.FLIGHT_ID IS NOT NULL THEN l.{c} ELSE f.{c} END AS {c}"
        if c in STATUS_COLUMNS else f"f.{c}"
        for c in FLIGHT_COLUMNS)
    + " FROM flights f LEFT JOIN latest l ON f.FLIGHT_ID = l.FLIGHT_ID UNION ALL SELECT "
    + ", ".join(f"l.{c}" if c in STATUS_COLUMNS or c == "FLIGHT_ID" else f"NULL AS {c}"
                for c in FLIGHT_COLUMNS)
    + " FROM latest l WHERE l.FLIGHT_ID NOT IN (SELECT FLIGHT_ID FROM flights)"
)

MERGE_CHANGE_CLASSES_SQL = (
    f"WITH {_LATEST_CTE} SELECT f.FLIGHT_ID, CASE WHEN l.FLIGHT_ID IS NOT NULL THEN 'update' "
    "ELSE 'untouched' END AS CHANGE_CLASS FROM flights f LEFT JOIN latest l "
    "ON f.FLIGHT_ID = l.FLIGHT_ID UNION ALL SELECT FLIGHT_ID, 'insert' FROM latest "
    "WHERE FLIGHT_ID NOT IN (SELECT FLIGHT_ID FROM flights)"
)

# The gold fact over the flights as the reports leave them.
FACT_AFTER_REPORTS_SQL = FACT_FLIGHTS_SQL.replace("FROM flights WHERE", f"FROM ({FLIGHT_STATUS_UPSERT_SQL}) WHERE")
