"""Ready-to-run jobs, each returning a DataFrame.

Report and ETL jobs take ``(spark, tables_dir)``, where ``tables_dir`` holds
the delivered tables as ``<name>.parquet``; a few take a parameter after it
(a version, a predicate, a delivery file). Ingestion jobs take the paths of
the delivered CSV files and of the folder to store tables in. Jobs that store
tables without being given a folder write under the shared checkpoint folder
(``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions import register_functions
from contrail.operators import quality
from contrail.plans import audits as au
from contrail.plans import connections as cn
from contrail.plans import flights as fl
from contrail.plans import reports as rp
from contrail.sources.tables import read_input, register_views


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_input(spark, tables_dir, name)


# -- gold star schema ---------------------------------------------------------

def dim_airlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold airline dimension, built from the airline lookup and stored as a versioned table."""
    dimension = fl.dim_airlines(_t(spark, tables_dir, "airlines"))
    return _stored(spark, "airlines_dim", dimension)


def dim_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold airport dimension, built from the airport lookup and stored as a versioned table."""
    dimension = fl.dim_airports(_t(spark, tables_dir, "airports"))
    return _stored(spark, "airports_dim", dimension)


def fact_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold flights fact, stored together with both dimensions whose keys it carries."""
    from contrail.plans.pipeline import store_star

    return store_star(_warehouse(spark, "star"), fl.build_silver(_t(spark, tables_dir, "flights")),
                      _t(spark, tables_dir, "airlines"), _t(spark, tables_dir, "airports")).read()


def fact_publish_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored fact with only those months in which nearly all flights find their airports and carrier."""
    from contrail.plans.publishing import publish_months

    wh = _warehouse(spark, "fact_publish_gate")
    wh.table("airlines_dim").create(fl.dim_airlines(_t(spark, tables_dir, "airlines")))
    wh.table("airports_dim").create(fl.dim_airports(_t(spark, tables_dir, "airports")))
    return publish_months(wh, _t(spark, tables_dir, "flights")).read()


def fact_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to 100 rows of the gold fact."""
    return fl.fact_flights(
        _t(spark, tables_dir, "flights"), _t(spark, tables_dir, "airlines"),
        _t(spark, tables_dir, "airports"),
    ).limit(100)


def latest_flight_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest delivered record of each flight."""
    return fl.current_records(_t(spark, tables_dir, "flights"))


def flight_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights without exactly repeated delivery lines."""
    from contrail.operators.dedup import drop_exact_repeats

    return drop_exact_repeats(_t(spark, tables_dir, "flights"), "FLIGHT_ID")


# -- flight reports -----------------------------------------------------------

def _current(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    """Current flight records carrying only ``columns`` besides the key."""
    return fl.current_records(_t(spark, tables_dir, "flights"), columns)


def airline_monthly_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly on-time performance per carrier."""
    current = _current(spark, tables_dir, ["CANCELLED", "DIVERTED", "ARRIVAL_DELAY"])
    return rp.airline_monthly_performance(current)


def airport_departure_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departure punctuality per origin airport."""
    current = _current(spark, tables_dir, ["DEPARTURE_TIME", "DEPARTURE_DELAY"])
    return rp.airport_departure_performance(current)


def route_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights, delay, elapsed time and distance per directed route."""
    current = _current(spark, tables_dir,
                       ["DESTINATION_AIRPORT", "ARRIVAL_DELAY", "ELAPSED_TIME", "DISTANCE"])
    return rp.route_performance(current)


def route_schedule_reliability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of late arrivals per route and scheduled departure hour, to plan buffers with."""
    return rp.route_schedule_reliability(_current(spark, tables_dir, ["DESTINATION_AIRPORT", "ARRIVAL_DELAY"]))


def delay_cause_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay minutes per carrier by cause."""
    current = _current(spark, tables_dir, list(rp.DELAY_CAUSES.values()))
    return rp.delay_cause_totals(current)


def cancellation_reasons_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancellations per month and reason with their share of the month."""
    current = _current(spark, tables_dir, ["CANCELLED", "CANCELLATION_REASON"])
    return rp.cancellation_reasons_by_month(current)


def departure_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean departure delay by weekday and scheduled hour."""
    current = _current(spark, tables_dir, ["DAY_OF_WEEK", "DEPARTURE_DELAY"])
    return rp.departure_hour_profile(current)


def worst_routes_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten routes with the worst mean arrival delay."""
    current = _current(spark, tables_dir, ["DESTINATION_AIRPORT", "ARRIVAL_DELAY"])
    return rp.worst_routes_top_k(current)


def aircraft_turnarounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive legs of each aircraft and day."""
    current = _current(spark, tables_dir, ["TAIL_NUMBER", "CANCELLED", "SCHEDULED_ARRIVAL",
                                           "DEPARTURE_DELAY", "ARRIVAL_DELAY"])
    return rp.aircraft_turnarounds(current)


def airport_rolling_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day rolling departure volume and delay per origin airport."""
    current = _current(spark, tables_dir, ["DEPARTURE_DELAY"])
    return rp.airport_rolling_delay(current)


def airline_daily_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily carrier rank by on-time share."""
    current = _current(spark, tables_dir, ["ARRIVAL_DELAY"])
    return rp.airline_daily_rank(current)


def missed_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scheduled connections per airport and carrier, and those that delays broke."""
    return cn.missed_connections(_current(spark, tables_dir, [
        "DESTINATION_AIRPORT", "SCHEDULED_ARRIVAL", "CANCELLED", "DEPARTURE_DELAY", "ARRIVAL_DELAY"]))


def delay_chain_origins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each chain of late arrivals of one aircraft began."""
    return cn.delay_chain_origins(_current(spark, tables_dir, ["TAIL_NUMBER", "CANCELLED", "ARRIVAL_DELAY"]))


def earliest_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earliest arrival at every airport for a traveller from the busiest one, per day."""
    return cn.earliest_arrivals(_current(spark, tables_dir, ["DESTINATION_AIRPORT", "SCHEDULED_ARRIVAL", "CANCELLED"]))


def airport_operating_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last scheduled departure per origin airport and weekday, asked for in SQL by name."""
    register_functions(spark)
    register_views(spark, current_flights=_current(spark, tables_dir, ["DAY_OF_WEEK"]))
    return spark.sql(rp.OPERATING_HOURS_QUERY)


# -- profiling and audits -------------------------------------------------------

def null_group_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL actual departure and arrival times before cleaning."""
    return quality.null_group_count(_t(spark, tables_dir, "flights"),
                                    ["DEPARTURE_TIME", "ARRIVAL_TIME"])


def column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULLs per column of the raw flights table."""
    return quality.column_null_profile(_t(spark, tables_dir, "flights"))


def clock_conversion_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every packed clock value with its minutes and label."""
    return au.clock_conversion_check(_t(spark, tables_dir, "flights"))


def unmatched_dimension_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes that make silver rows miss the fact."""
    return au.unmatched_dimension_codes(
        _t(spark, tables_dir, "flights"), _t(spark, tables_dir, "airlines"),
        _t(spark, tables_dir, "airports"))


def layer_row_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where flight rows are dropped and multiply between bronze, silver and the fact, per month."""
    return au.layer_row_reconciliation(
        _t(spark, tables_dir, "flights"), _t(spark, tables_dir, "airlines"), _t(spark, tables_dir, "airports"))


def dimension_code_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated or unnormalised lookup codes."""
    return au.dimension_code_audit(_t(spark, tables_dir, "airlines"),
                                   _t(spark, tables_dir, "airports"))


def orphan_status_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status reports that cannot be applied to any flight."""
    return au.orphan_status_reports(_t(spark, tables_dir, "flights"),
                                    _t(spark, tables_dir, "flight_updates"))


def correction_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns changed by corrected re-deliveries."""
    return au.correction_audit(_t(spark, tables_dir, "flights"))


def airport_change_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conflicting airport changes at one instant."""
    return au.airport_change_conflicts(_t(spark, tables_dir, "airport_changes"))


# -- versioned tables -----------------------------------------------------------

def _warehouse(spark: SparkSession, name: str):
    from contrail.plans.pipeline import Warehouse
    from contrail.session import work_dir

    return Warehouse(spark, work_dir(spark, name))


def _stored(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    """Replace the versioned table ``name`` with ``rows`` and read it back."""
    table = _warehouse(spark, name).table(name)
    table.replace(rows)
    return table.read()


def _bronze_and_silver(spark: SparkSession, tables_dir: str, name: str):
    from contrail.plans.pipeline import build_silver_versions, land_bronze

    wh = _warehouse(spark, name)
    land_bronze(wh.flights_bronze, _t(spark, tables_dir, "flights"), ["MONTH"])
    build_silver_versions(wh.flights_bronze, wh.flights_silver)
    return wh


def silver_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver flights (version 2 of the stored silver table)."""
    from contrail.plans.pipeline import SILVER_LABELLED

    wh = _bronze_and_silver(spark, tables_dir, "silver_flights")
    return wh.flights_silver.read(SILVER_LABELLED)


def table_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded writes of the bronze and silver flights tables, newest first."""
    from contrail.plans.pipeline import history_rows

    wh = _bronze_and_silver(spark, tables_dir, "table_history")
    return history_rows("flights_bronze", wh.flights_bronze).unionByName(
        history_rows("flights_silver", wh.flights_silver)
    ).orderBy(F.col("TABLE_NAME"), F.col("VERSION").desc())


def version_as_of(spark: SparkSession, tables_dir: str, version: int = 1) -> DataFrame:
    """The stored silver flights table as it was at ``version``."""
    wh = _bronze_and_silver(spark, tables_dir, "version_as_of")
    return wh.flights_silver.read(version)


def delete_flights_where(spark: SparkSession, tables_dir: str,
                         predicate: str = "DEPARTURE_TIME > 1200") -> DataFrame:
    """Delete rows matching a SQL predicate from a versioned flights table (new version)."""
    from contrail.plans.pipeline import land_bronze

    table = land_bronze(_warehouse(spark, "delete_flights_where").flights_bronze,
                        _t(spark, tables_dir, "flights"), ["MONTH"])
    table.delete_where(F.expr(predicate))
    return table.read()


def retract_source_file(spark: SparkSession, tables_dir: str, source_file: str) -> DataFrame:
    """Withdraw every row delivered in ``source_file`` from the versioned bronze flights."""
    from contrail.plans.pipeline import land_bronze

    table = land_bronze(_warehouse(spark, "retract_source_file").flights_bronze,
                        _t(spark, tables_dir, "flights"), ["MONTH"])
    table.delete_where(F.col("SOURCE_FILE") == F.lit(source_file))
    return table.read()


# -- status reports -------------------------------------------------------------

def flight_updates_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest status report per flight."""
    from contrail.plans.status import latest_reports

    return latest_reports(_t(spark, tables_dir, "flight_updates"))


def flight_status_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights with the latest status reports merged in, stored as a new version."""
    from contrail.plans.pipeline import land_bronze
    from contrail.plans.status import status_upsert

    table = land_bronze(_warehouse(spark, "flight_status_upsert").flights_bronze,
                        _t(spark, tables_dir, "flights"), ["MONTH"])
    merged = status_upsert(table.read(), _t(spark, tables_dir, "flight_updates"))
    table.write_version(merged, "MERGE", ["MONTH"], read_version=table.latest_version(), grouped=True)
    return table.read()


def merge_change_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row of the status upsert labelled update, insert or untouched."""
    from contrail.plans.status import status_change_classes

    return status_change_classes(_t(spark, tables_dir, "flights"),
                                 _t(spark, tables_dir, "flight_updates"))


def status_reports_to_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored gold fact after all status reports went from the flights through silver into it."""
    from contrail.plans.pipeline import apply_status_reports, store_layers

    wh = _warehouse(spark, "status_reports_to_fact")
    store_layers(wh, *(_t(spark, tables_dir, name) for name in ("flights", "airlines", "airports")))
    return apply_status_reports(wh, _t(spark, tables_dir, "flight_updates")).read()


def delay_summaries_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-to-date delay percentiles per carrier, from summaries stored month by month."""
    from contrail.plans.summaries import summarize_month, year_to_date

    flights = _t(spark, tables_dir, "flights")
    table = _warehouse(spark, "delay_summaries").table("delay_summaries")
    for year, month in sorted(map(tuple, flights.select("YEAR", "MONTH").distinct().collect())):
        summarize_month(table, flights, year, month)
    return year_to_date(table)


# -- airport dimension over time ------------------------------------------------

AS_OF_INSTANT = "2025-07-01 00:00:00"


def dim_airports_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airport dimension with type-2 history from the change feed, stored as a versioned table."""
    return _stored(spark, "airports_history_dim", _airport_history(spark, tables_dir))


def _airport_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    from contrail.plans.airports import dim_airports_scd2 as build

    return build(_t(spark, tables_dir, "airports"), _t(spark, tables_dir, "airport_changes"))


def airport_dimension_as_of(spark: SparkSession, tables_dir: str,
                            instant: str = AS_OF_INSTANT) -> DataFrame:
    """The airport dimension as it was valid at ``instant``."""
    import datetime as dt

    from contrail.plans.airports import dimension_as_of

    return dimension_as_of(_airport_history(spark, tables_dir),
                           dt.datetime.fromisoformat(instant))


def fact_point_in_time_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airport keys valid on each silver flight's date."""
    from contrail.plans.airports import point_in_time_keys

    return point_in_time_keys(_t(spark, tables_dir, "flights"),
                              _airport_history(spark, tables_dir))


def stable_airport_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airport keys extended to newly opened airports without renumbering."""
    from contrail.plans.airports import stable_airport_keys as build

    return build(_t(spark, tables_dir, "airports"), _t(spark, tables_dir, "airport_changes"))


# -- raw CSV lines --------------------------------------------------------------

def csv_ingest_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed flight rows parsed from raw delivered CSV lines."""
    from contrail.sources.csv_lines import parse_lines

    return parse_lines(_t(spark, tables_dir, "flight_csv_lines"))


def csv_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed CSV lines set aside with a reason; well-formed rows stored as bronze."""
    from contrail.sources.csv_lines import load_with_quarantine

    wh = _warehouse(spark, "csv_line_quarantine")
    return load_with_quarantine(spark, _t(spark, tables_dir, "flight_csv_lines"), wh.root)


def csv_header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header drift, byte-order marks and repeated headers per delivered file."""
    from contrail.sources.csv_lines import header_report

    return header_report(_t(spark, tables_dir, "flight_csv_lines"))


def bronze_added_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The columns of the stored bronze flights, after files whose headers gained some."""
    from contrail.sources.deliveries import column_report, load_deliveries

    wh = _warehouse(spark, "bronze_added_columns")
    return column_report(load_deliveries(wh.flights_bronze, wh.table("malformed_lines"),
                                         _t(spark, tables_dir, "flight_csv_lines")))


def flight_row_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights failing clock, weekday or code rules, with reasons; clean rows stored apart."""
    from contrail.plans.audits import split_valid_rows

    wh = _warehouse(spark, "flight_row_validation")
    return split_valid_rows(
        _t(spark, tables_dir, "flights"), _t(spark, tables_dir, "airlines"),
        _t(spark, tables_dir, "airports"), wh.root)


# -- network and approximate summaries ------------------------------------------

def route_network_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected parts of the flown route network."""
    from contrail.plans import network

    current = _current(spark, tables_dir, ["DESTINATION_AIRPORT", "CANCELLED"])
    return network.route_network_components(current)


def airport_hub_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted PageRank of airports in the flown network."""
    from contrail.plans import network

    current = _current(spark, tables_dir, ["DESTINATION_AIRPORT", "CANCELLED"])
    return network.airport_hub_rank(current)


def approx_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate arrival-delay percentiles per carrier."""
    from contrail.plans import network

    current = _current(spark, tables_dir, ["ARRIVAL_DELAY"])
    return network.approx_delay_quantiles(current)


def approx_distinct_tails_by_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct aircraft per origin airport."""
    from contrail.plans import network

    return network.approx_distinct_tails(_t(spark, tables_dir, "flights"))


# -- CSV ingestion and stored tables --------------------------------------------

def flights_csv_to_bronze(spark: SparkSession, csv_path: str, root: str) -> DataFrame:
    """Land delivered flight CSV files as bronze under ``root`` and read it back."""
    from contrail.plans.pipeline import Warehouse, ingest_flights_csv

    return ingest_flights_csv(Warehouse(spark, root), csv_path).read()


def lookups_csv_to_bronze(spark: SparkSession, airlines_csv: str, airports_csv: str,
                          root: str) -> DataFrame:
    """Land airline and airport CSV files as bronze lookups under ``root``."""
    from contrail.plans.pipeline import Warehouse, ingest_lookups_csv

    return ingest_lookups_csv(Warehouse(spark, root), airlines_csv, airports_csv)


def flights_parquet_table(spark: SparkSession, csv_path: str, database: str,
                          location: str) -> DataFrame:
    """External Parquet flights table at ``location``, registered as ``database.flights_parquet``."""
    from contrail.plans.pipeline import Warehouse
    from contrail.plans.pipeline import flights_parquet_table as build

    return build(Warehouse(spark, location), csv_path, database, location)


def format_row_counts(spark: SparkSession, csv_path: str, database: str, root: str) -> DataFrame:
    """Flight counts of the CSV copy, the Parquet table and the versioned bronze table."""
    from contrail.plans.pipeline import Warehouse
    from contrail.plans.pipeline import format_row_counts as build

    return build(Warehouse(spark, root), csv_path, database, f"{root}/flights_parquet")


def partition_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, files and bytes per month of the stored bronze flights."""
    from contrail.plans.pipeline import bronze_partition_inventory, land_bronze

    wh = _warehouse(spark, "partition_inventory")
    land_bronze(wh.flights_bronze, _t(spark, tables_dir, "flights"), ["MONTH"])
    return bronze_partition_inventory(wh.flights_bronze)


# -- late-arrival model ---------------------------------------------------------

def arrival_delay_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out flights scored by a late-arrival model trained on earlier months."""
    from contrail.plans.delay_model import train_and_score

    _, scored = train_and_score(_t(spark, tables_dir, "flights"), _t(spark, tables_dir, "airlines"),
                                _t(spark, tables_dir, "airports"))
    return scored


# -- further views ----------------------------------------------------------------

def airport_daily_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily operations view per origin airport."""
    current = _current(spark, tables_dir, ["CANCELLED", "DIVERTED", "DEPARTURE_DELAY",
                                           "ARRIVAL_DELAY"])
    return rp.airport_daily_scorecard(current)


def tail_daily_utilisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legs, block minutes and first/last departure per aircraft and day."""
    current = _current(spark, tables_dir, ["TAIL_NUMBER", "CANCELLED", "SCHEDULED_TIME"])
    return rp.tail_daily_utilisation(current)


def fact_airline_month_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gold fact rolled up per airline and month."""
    airlines_dim = fl.dim_airlines(_t(spark, tables_dir, "airlines"))
    fact = fl.build_fact(fl.build_silver(_t(spark, tables_dir, "flights")),
                         fl.dim_airports(_t(spark, tables_dir, "airports")), airlines_dim)
    return rp.fact_airline_month_rollup(fact, airlines_dim)


def delay_propagation_by_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of delay minutes from late inbound aircraft per carrier and month."""
    current = _current(spark, tables_dir, list(rp.DELAY_CAUSES.values()))
    return rp.delay_propagation_by_carrier(current)
