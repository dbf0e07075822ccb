"""Changes that travel through stored layers, stored summaries, and upkeep of stored tables."""

import bisect
from unittest import mock

import pytest
from pyspark.sql import functions as F

from contrail import jobs
from contrail.plans import flights as fl
from contrail.plans import status as st
from contrail.plans.pipeline import Warehouse, append_new_flights, apply_status_reports, store_layers, table_upkeep
from contrail.plans.summaries import summarize_month, year_to_date
from contrail.sources.tables import read_input
from contrail.sources.versioned import VersionError, VersionedTable
from tests.compare import assert_frames_match, duck_rows


def test_reports_reach_the_fact_also_after_stops(spark, small_dir, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    store_layers(wh, *(read_input(spark, small_dir, t) for t in ("flights", "airlines", "airports")))
    updates = read_input(spark, small_dir, "flight_updates")
    assert_frames_match(wh.table("fact").read(), fl.FACT_FLIGHTS_SQL, small_dir)
    for step in ("flights", "silver", None):
        apply_status_reports(wh, updates, step)
    versions = [wh.table(t).latest_version() for t in ("flights", "silver", "fact")]
    assert versions == [1, 1, 1]
    assert_frames_match(wh.table("fact").read(), st.FACT_AFTER_REPORTS_SQL, small_dir)
    assert_frames_match(wh.table("flights").read(), st.FLIGHT_STATUS_UPSERT_SQL, small_dir)
    assert_frames_match(wh.table("fact").read(0), fl.FACT_FLIGHTS_SQL, small_dir)
    apply_status_reports(wh, updates)
    assert [wh.table(t).latest_version() for t in ("flights", "silver", "fact")] == versions


def test_only_months_with_changed_flights_are_written(spark, small_dir, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    store_layers(wh, *(read_input(spark, small_dir, t) for t in ("flights", "airlines", "airports")))
    march = wh.table("flights").read().where("MONTH = 3").agg(F.min("FLIGHT_ID")).first()[0]
    updates = read_input(spark, small_dir, "flight_updates")
    apply_status_reports(wh, updates.limit(1).withColumns({"FLIGHT_ID": F.lit(march), "ARRIVAL_DELAY": F.lit(999)}))
    for table in ("flights", "silver", "fact"):
        assert wh.table(table).changed_partitions(0) == [{"MONTH": "3"}]


def test_deliveries_that_share_a_moment(spark, small_dir, tmp_path):
    flights = read_input(spark, small_dir, "flights").withColumn(
        "RECEIVED_AT", F.date_trunc("month", "RECEIVED_AT").cast("timestamp_ntz"))
    lookups = [read_input(spark, small_dir, t) for t in ("airlines", "airports")]
    wh = Warehouse(spark, str(tmp_path))
    first = flights.where("RECEIVED_AT < '2025-05-01' OR RECEIVED_AT = '2025-05-01' AND FLIGHT_ID % 2 = 0")
    append_new_flights(wh, first, *lookups)
    append_new_flights(wh, flights, *lookups, stop_after_silver=True)
    for _ in range(2):
        fact = append_new_flights(wh, flights, *lookups)
    assert_frames_match(fact.read(), fl.FACT_FLIGHTS_SQL, small_dir)
    assert fact.latest_version() == 1


def test_year_to_date_percentiles(spark, mid_dir, tmp_path):
    rows = duck_rows(f"SELECT AIRLINE, MONTH, ARRIVAL_DELAY FROM ({fl.LATEST_FLIGHT_RECORDS_SQL}) "
                     "WHERE ARRIVAL_DELAY IS NOT NULL", mid_dir)
    delays = {}
    for r in rows.itertuples():
        delays.setdefault(r.AIRLINE, {}).setdefault(r.MONTH, []).append(r.ARRIVAL_DELAY)
    got = {(r.AIRLINE, r.MONTH): r for r in jobs.delay_summaries_by_month(spark, mid_dir).collect()}
    assert got.keys() == {(a, m) for a, own in delays.items() for m in own}
    for (airline, month), r in got.items():
        values = sorted(v for m, own in delays[airline].items() if m <= month for v in own)
        assert r.NUM_VALUES == len(values)
        for q, value in ((0.5, r.P50), (0.9, r.P90), (0.99, r.P99)):
            assert bisect.bisect_left(values, value) <= (q + 0.01) * len(values)
            assert bisect.bisect_right(values, value) >= (q - 0.01) * len(values)


def test_a_month_again_replaces_its_summaries(spark, small_dir, tmp_path):
    flights, table = read_input(spark, small_dir, "flights"), VersionedTable(spark, str(tmp_path / "t"))
    for month in (1, 2, 1):
        summarize_month(table, flights, 2025, month)
    both = VersionedTable(spark, str(tmp_path / "u"))
    for month in (1, 2):
        summarize_month(both, flights, 2025, month)
    assert sorted(year_to_date(table).collect()) == sorted(year_to_date(both).collect())


def test_upkeep_merges_files_and_drops_old_data(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    rows = spark.range(60).select("id", F.when(F.col("id") % 3 > 0, F.col("id") % 3).cast("int").alias("MONTH"))
    table.create(rows.where("id < 20"), ["MONTH"])
    table.append(rows.where("id BETWEEN 20 AND 39"))
    table.append(rows.where("id >= 40"))
    table.delete_where(F.lit(False))
    got = {r.MONTH: tuple(r)[1:] for r in table_upkeep(table).collect()}
    assert got == {None: (20, 3, 1), 1: (20, 3, 1), 2: (20, 3, 1)}
    assert [r.operation for r in table.history().collect()] == ["COMPACT", "DELETE", "APPEND", "APPEND", "CREATE"]
    assert sorted(r.id for r in table.read(3).collect()) == sorted(r.id for r in table.read().collect()) == list(range(60))
    with pytest.raises(VersionError):
        table.read(2)
    assert {tuple(r)[1:] for r in table_upkeep(table).collect()} == {(20, 1, 1)}
    assert not list((tmp_path / "t").glob("contrail_version=[012]/MONTH=*")) and table.read().count() == 60


def test_upkeep_leaves_files_of_earlier_runs(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    table.create(spark.range(9).withColumn("MONTH", F.lit(1)), ["MONTH"])
    table.append(table.read())
    later = VersionedTable(spark, str(tmp_path / "t"))
    later.compact()
    later.compact()
    assert later.remove_outdated() == ["contrail_version=0/MONTH=1", "contrail_version=1/MONTH=1"]
    assert len(list((tmp_path / "t").glob("contrail_version=[01]/MONTH=1"))) == 2


def test_merging_files_moves_no_rows_between_tasks(spark, tmp_path):
    table, rows = VersionedTable(spark, str(tmp_path / "t")), spark.range(60).selectExpr("id", "cast(id % 6 AS int) AS MONTH")
    table.create(rows, ["MONTH"])
    table.append(rows)
    with mock.patch.object(VersionedTable, "_replace_folders", autospec=True,
                           side_effect=VersionedTable._replace_folders) as stored:
        table.compact()
    assert "Exchange" not in stored.call_args.args[1]._jdf.queryExecution().executedPlan().toString()
    assert len(list((tmp_path / "t").glob("contrail_version=2/MONTH=*/*.parquet"))) == 6
    assert sorted(table.read().collect()) == sorted(rows.union(rows).collect())
