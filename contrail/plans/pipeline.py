"""The stored bronze -> silver -> gold flight pipeline over versioned tables.

Every step is create-if-absent or writes the next version, and checks the
versions already recorded before it runs, so a rerun changes nothing and a
run stopped after any step resumes where it stopped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions import ntz_literal
from contrail.operators.keys import bounded_broadcast
from contrail.operators.merge import merge, split_by_keys
from contrail.plans import flights as fl
from contrail.plans.status import latest_reports
from contrail.schema import STATUS_COLUMNS
from contrail.session import materialize
from contrail.sources.tables import partition_inventory
from contrail.sources.versioned import VersionedTable

SILVER_CLONED, SILVER_CLEANED, SILVER_LABELLED = 0, 1, 2


@dataclass
class Warehouse:
    """Folder layout of the stored flight tables under one root."""

    spark: SparkSession
    root: str

    def __post_init__(self) -> None:
        self._tables: dict[str, VersionedTable] = {}

    def table(self, name: str) -> VersionedTable:
        if name not in self._tables:
            self._tables[name] = VersionedTable(self.spark, f"{self.root.rstrip('/')}/{name}")
        return self._tables[name]

    @property
    def flights_bronze(self) -> VersionedTable:
        return self.table("flights_bronze")

    @property
    def airlines_bronze(self) -> VersionedTable:
        return self.table("airlines_bronze")

    @property
    def airports_bronze(self) -> VersionedTable:
        return self.table("airports_bronze")

    @property
    def flights_silver(self) -> VersionedTable:
        return self.table("flights_silver")


def land_bronze(table: VersionedTable, df: DataFrame, partition_by=()) -> VersionedTable:
    """Store raw rows, read from files, unchanged as version 0; a no-op when the table exists."""
    table.create(df, partition_by, operation="CREATE", grouped=True)
    return table


def clone_table(source: VersionedTable, target: VersionedTable) -> VersionedTable:
    """Copy the source's current rows, schema and partitioning into an independent table."""
    if not target.exists() or target.latest_version() is None:
        e = source.entry()
        target.create(source.read(), e["partition_by"] or (), operation="CLONE", grouped=True)
    return target


def build_silver_versions(bronze: VersionedTable, silver: VersionedTable) -> VersionedTable:
    """Silver v0 = clone of bronze, v1 = rows with both actual times, v2 = v1 labelled.

    Labels are always computed from version 1, so a rerun never labels twice.
    """
    clone_table(bronze, silver)
    if silver.latest_version() == SILVER_CLONED:
        silver.delete_where(fl.missing_actuals(silver.read(SILVER_CLONED)))
    if silver.latest_version() == SILVER_CLEANED:
        silver.replace(fl.label_flights(silver.read(SILVER_CLEANED)),
                       silver.entry()["partition_by"] or (), read_version=SILVER_CLEANED, grouped=True)
    return silver


def replace_table(table: VersionedTable, df: DataFrame, partition_by=()) -> VersionedTable:
    """Replace a table's rows and schema; earlier versions stay readable."""
    table.replace(df, partition_by)
    return table


def history_rows(name: str, table: VersionedTable) -> DataFrame:
    """A table's recorded writes as (TABLE_NAME, VERSION, OPERATION, NUM_ROWS, WRITTEN_AT)."""
    return table.history().select(
        F.lit(name).alias("TABLE_NAME"), F.col("version").alias("VERSION"),
        F.col("operation").alias("OPERATION"), F.col("num_rows").alias("NUM_ROWS"),
        F.col("written_at").alias("WRITTEN_AT"),
    )


# Reference SQL (DuckDB dialect): silver version 1 holds the flights rows with
# both actual clock times, with the flights columns only.
SILVER_VERSION_ONE_SQL = (
    "SELECT * FROM flights WHERE DEPARTURE_TIME IS NOT NULL AND ARRIVAL_TIME IS NOT NULL"
)

# Deleting DEPARTURE_TIME > 1200 keeps rows where the predicate is FALSE or NULL.
DELETE_LATE_DEPARTURES_SQL = (
    "SELECT * FROM flights WHERE NOT coalesce(DEPARTURE_TIME > 1200, false)"
)


def ingest_flights_csv(wh: Warehouse, csv_path: str) -> VersionedTable:
    """Land delivered flight CSV files unchanged as bronze, partitioned by month.

    Created only if absent: once bronze exists, new files are ignored.
    """
    from contrail.schema import FLIGHTS_SCHEMA_DDL
    from contrail.sources.csv_files import read_csv

    table = wh.flights_bronze
    if not table.exists():
        land_bronze(table, read_csv(wh.spark, csv_path, FLIGHTS_SCHEMA_DDL), ["MONTH"])
    return table


def ingest_lookups_csv(wh: Warehouse, airlines_path: str, airports_path: str) -> DataFrame:
    """Land the airline and airport CSV files unchanged as unpartitioned bronze tables.

    Returns one row per table with the number of rows stored.
    """
    from contrail.schema import AIRLINES_SCHEMA_DDL, AIRPORTS_SCHEMA_DDL
    from contrail.sources.csv_files import read_csv

    out = []
    for name, table, path, ddl in [
        ("airlines_bronze", wh.airlines_bronze, airlines_path, AIRLINES_SCHEMA_DDL),
        ("airports_bronze", wh.airports_bronze, airports_path, AIRPORTS_SCHEMA_DDL),
    ]:
        if not table.exists():
            land_bronze(table, read_csv(wh.spark, path, ddl))
        out.append((name, int(table.entry(0)["num_rows"])))
    return wh.spark.createDataFrame(out, "TABLE_NAME string, NUM_ROWS bigint")


def flights_parquet_table(wh: Warehouse, csv_path: str, database: str, location: str) -> DataFrame:
    """Register flights read from CSV as an external Parquet table partitioned by month."""
    from contrail.schema import FLIGHTS_SCHEMA_DDL
    from contrail.sources.csv_files import read_csv
    from contrail.sources.tables import create_parquet_table

    return create_parquet_table(wh.spark, read_csv(wh.spark, csv_path, FLIGHTS_SCHEMA_DDL),
                                database, "flights_parquet", location, ["MONTH"])


def format_row_counts(wh: Warehouse, csv_path: str, database: str, location: str) -> DataFrame:
    """Row counts of the raw CSV copy, the Parquet table and the versioned bronze table."""
    from contrail.operators.quality import row_count
    from contrail.schema import FLIGHTS_SCHEMA_DDL
    from contrail.sources.csv_files import read_csv

    csv = read_csv(wh.spark, csv_path, FLIGHTS_SCHEMA_DDL)
    parquet = flights_parquet_table(wh, csv_path, database, location)
    bronze = ingest_flights_csv(wh, csv_path).read()
    return (row_count(csv).select(F.lit("csv").alias("FORMAT"), "NUM_ROWS")
            .unionByName(row_count(parquet).select(F.lit("parquet").alias("FORMAT"), "NUM_ROWS"))
            .unionByName(row_count(bronze).select(F.lit("versioned").alias("FORMAT"), "NUM_ROWS")))


def bronze_partition_inventory(bronze: VersionedTable) -> DataFrame:
    """Rows, files and bytes per month partition of the stored bronze flights."""
    return partition_inventory(bronze.read(with_file_metadata=True), ["MONTH"]).select(
        F.col("MONTH").cast("int").alias("MONTH"), "NUM_ROWS", "NUM_FILES", "NUM_BYTES")


def store_star(wh: Warehouse, silver: DataFrame, airlines: DataFrame, airports: DataFrame) -> VersionedTable:
    """Replace both dimensions, then the fact joined to the dimensions just stored."""
    replace_table(wh.table("airlines_dim"), fl.dim_airlines(airlines))
    replace_table(wh.table("airports_dim"), fl.dim_airports(airports))
    return replace_table(wh.table("flights_fact"), fl.build_fact(
        silver, wh.table("airports_dim").read(), wh.table("airlines_dim").read()))


# -- the full refresh -----------------------------------------------------------

def refresh_star(wh: Warehouse, flights_csv: str, airlines_csv: str, airports_csv: str,
                 stop_after: str | None = None) -> VersionedTable:
    """CSV files to bronze, silver and the gold star schema, storing every table.

    Bronze and silver steps are create-if-absent or version-checked, so they
    resume where a stopped run left off; the two dimensions and the fact are
    replaced together on every run, the fact being joined to the dimensions
    just stored. ``stop_after`` names a step to stop after (for restarts).
    """
    steps = [
        ("flights_bronze", lambda: ingest_flights_csv(wh, flights_csv)),
        ("lookups_bronze", lambda: ingest_lookups_csv(wh, airlines_csv, airports_csv)),
        ("flights_silver", lambda: build_silver_versions(wh.flights_bronze, wh.flights_silver)),
        ("flights_fact", lambda: store_star(
            wh, wh.flights_silver.read(SILVER_LABELLED), wh.airlines_bronze.read(),
            wh.airports_bronze.read())),
    ]
    for name, step in steps:
        step()
        if name == stop_after:
            break
    return wh.table("flights_fact")


# -- incremental appends --------------------------------------------------------

def _mark(table: VersionedTable):
    """The RECEIVED_AT high-water mark recorded with a table's latest version."""
    import datetime as dt

    if not table.exists():
        return None
    note = table.entry()["note"]
    return dt.datetime.fromisoformat(note) if note else None


def _commit_append(table: VersionedTable, rows: DataFrame, note: str, partition_by) -> None:
    if not table.exists():
        table.write_version(rows, "CREATE", partition_by, note=note)
    else:
        table.append(rows, note=note)


def append_new_flights(wh: Warehouse, arrived: DataFrame, airlines: DataFrame,
                       airports: DataFrame, stop_after_silver: bool = False) -> VersionedTable:
    """Extend silver and the fact with the flights received since the last run.

    Silver records, in the commit row of every version it writes, the largest
    RECEIVED_AT it has taken in, and a run reads only rows from that mark on. Two
    deliveries may share the moment of the mark; of its rows, those that silver
    holds already are taken off one by one, so that exact repeats stay.
    The fact records the version of silver it has taken in, and reads only
    the folders that silver has added since, so a run that stopped between the
    two appends finishes on the next run without adding anything twice.
    Dimensions are built once and kept.
    """
    silver, fact = wh.table("flights_silver_incr"), wh.table("flights_fact_incr")
    dims = {"airlines_dim": lambda: fl.dim_airlines(airlines),
            "airports_dim": lambda: fl.dim_airports(airports)}
    for name, build in dims.items():
        if not wh.table(name).exists():
            wh.table(name).create(build(), operation="CREATE")

    mark = _mark(silver)
    fresh = arrived if mark is None else arrived.where(F.col("RECEIVED_AT") >= ntz_literal(mark))
    new_mark = fresh.agg(F.max("RECEIVED_AT")).first()[0]
    rows = fl.build_silver(fresh)
    if mark is not None:
        at_mark = F.col("RECEIVED_AT") == ntz_literal(mark)
        again = rows.where(at_mark).exceptAll(silver.read().where(at_mark))
        rows = rows.where(~at_mark).unionByName(again)
    if new_mark is not None and (new_mark != mark or not rows.isEmpty()):
        _commit_append(silver, rows, new_mark.isoformat(), ["MONTH"])
    if stop_after_silver or not silver.exists():
        return fact

    done, latest = int(fact.entry()["note"]) if fact.exists() else None, silver.latest_version()
    if done is None or done < latest:
        pending = silver.read() if done is None else silver.read_added(done)
        keyed = fl.build_fact(pending, wh.table("airports_dim").read(),
                              wh.table("airlines_dim").read())
        _commit_append(fact, keyed, str(latest), ())
    return fact


# -- late rows ------------------------------------------------------------------

def fold_late_rows(silver: VersionedTable, late_flights: DataFrame) -> VersionedTable:
    """Add late-arriving flights to a month-partitioned silver table.

    Only the months that receive rows are rewritten (their stored rows plus
    the new silver rows, read with partition pruning); the other months keep
    their files. The months touched are collected to the driver, at most
    one value per month partition.
    """
    new_rows = fl.build_silver(late_flights)
    months = [r[0] for r in new_rows.select("MONTH").distinct().collect()]
    if not months:
        return silver
    current = silver.read()
    touched = current.where(F.col("MONTH").isin(months)).unionByName(new_rows)
    silver.rebuild_partitions(touched, [{"MONTH": m} for m in months])
    return silver


# -- status reports through all layers ------------------------------------------

def _carry_on(source: VersionedTable, target: VersionedTable, build) -> None:
    """Bring ``target`` up to date: ``build`` of the rows of those months that changed in ``source``.

    Every version of ``target`` notes the version of ``source`` that it reflects,
    so that a stopped run goes on where it ended.
    """
    latest = source.latest_version()
    if not target.exists():
        target.write_version(build(source.read()), "CREATE", ["MONTH"], note=str(latest), grouped=True)
        return
    done = int(target.entry()["note"])
    months = source.changed_partitions(done) if done < latest else []
    if months:
        rows = source.read().where(_in_months(m["MONTH"] for m in months))
        target.rebuild_partitions(build(rows), months, note=str(latest), grouped=True)


def _in_months(months) -> Column:
    """TRUE for rows of the given months, NULL included."""
    listed = F.lit(False)
    for month in months:
        listed = listed | F.col("MONTH").eqNullSafe(F.lit(month).cast("int"))
    return listed


def store_layers(wh: Warehouse, flights: DataFrame, airlines: DataFrame, airports: DataFrame) -> None:
    """Store flights, both dimensions, silver and the fact by month; what exists stays."""
    land_bronze(wh.table("flights"), flights, ["MONTH"])
    wh.table("airlines_dim").create(fl.dim_airlines(airlines))
    wh.table("airports_dim").create(fl.dim_airports(airports))
    carry_changes(wh)


def carry_changes(wh: Warehouse, stop_after: str | None = None) -> None:
    """Bring stored silver, then the fact, up to date with the stored flights."""
    _carry_on(wh.table("flights"), wh.table("silver"), fl.build_silver)
    if stop_after != "silver":
        _carry_on(wh.table("silver"), wh.table("fact"), lambda silver: fl.build_fact(
            silver, wh.table("airports_dim").read(), wh.table("airlines_dim").read()))


def apply_status_reports(wh: Warehouse, updates: DataFrame, stop_after: str | None = None) -> VersionedTable:
    """Carry status reports from the stored flights through silver into the fact.

    The latest report of each flight replaces its status, and flights that only
    a report knows are added without a month. Each table gets a new version in
    which only the months with changed flights are written again; reports
    that change nothing write nothing. ``stop_after`` names a table to stop
    after, and the next run finishes the rest.
    """
    flights, reports = wh.table("flights"), materialize(latest_reports(updates))
    stored = flights.read()
    reported, _ = split_by_keys(stored, reports, "FLIGHT_ID")
    new = reports.select("FLIGHT_ID", F.struct(*STATUS_COLUMNS).alias("reported"))
    changed = reported.select("FLIGHT_ID", "MONTH", F.struct(*STATUS_COLUMNS).alias("status")).join(
        bounded_broadcast(new), "FLIGHT_ID").where(~F.col("status").eqNullSafe(F.col("reported")))
    months = {r.MONTH for r in changed.select("MONTH").distinct().collect()}
    if not reports.join(reported.select("FLIGHT_ID"), "FLIGHT_ID", "left_anti").isEmpty():
        months.add(None)
    if months:
        merged = merge(stored, reports, "FLIGHT_ID", STATUS_COLUMNS).where(_in_months(months))
        flights.rebuild_partitions(merged, [{"MONTH": m} for m in months], "MERGE", grouped=True)
    if stop_after != "flights":
        carry_changes(wh, stop_after)
    return wh.table("fact")


# -- upkeep ---------------------------------------------------------------------

def table_upkeep(table: VersionedTable) -> DataFrame:
    """Merge a month-partitioned table's small files, and drop the data of outdated versions.

    One row per month: its rows, and the files that held them before and after.
    """
    before, after = table.latest_version(), table.compact()
    table.remove_outdated()
    old, new = (partition_inventory(table.read(v, with_file_metadata=True), ["MONTH"]) for v in (before, after))
    files = old.select(F.col("MONTH").alias("old_month"), F.col("NUM_FILES").alias("FILES_BEFORE"))
    return new.join(files, F.col("MONTH").eqNullSafe(F.col("old_month"))).select(
        "MONTH", "NUM_ROWS", "FILES_BEFORE", F.col("NUM_FILES").alias("FILES_AFTER"))
