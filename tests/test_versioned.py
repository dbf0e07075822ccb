from unittest import mock

import pytest
from pyspark.sql import functions as F

from contrail import jobs
from contrail.plans import flights as fl
from contrail.plans import status as st
from contrail.plans.pipeline import Warehouse, build_silver_versions, land_bronze
from contrail.schema import FLIGHT_COLUMNS
from contrail.session import work_dir
from contrail.sources.tables import read_input
from contrail.sources.versioned import VersionError, VersionedTable, require_versioned
from tests.compare import assert_frames_match, duck_rows


def test_silver_flights_matches_reference(spark, small_dir):
    assert_frames_match(jobs.silver_flights(spark, small_dir), fl.SILVER_FLIGHTS_SQL, small_dir)


def test_history_and_versions(spark, small_dir):
    h = jobs.table_history(spark, small_dir).collect()
    ops = [(r.TABLE_NAME, r.VERSION, r.OPERATION) for r in h]
    assert ops == [("flights_bronze", 0, "CREATE"), ("flights_silver", 2, "REPLACE"),
                   ("flights_silver", 1, "DELETE"), ("flights_silver", 0, "CLONE")]
    n = duck_rows("SELECT count(*) AS n FROM flights", small_dir).n[0]
    kept = duck_rows("SELECT count(*) AS n FROM flights WHERE DEPARTURE_TIME IS NOT NULL "
                     "AND ARRIVAL_TIME IS NOT NULL", small_dir).n[0]
    counts = {(r.TABLE_NAME, r.VERSION): r.NUM_ROWS for r in h}
    assert counts == {("flights_bronze", 0): n, ("flights_silver", 0): n,
                      ("flights_silver", 1): kept, ("flights_silver", 2): kept}
    silver = [r for r in h if r.TABLE_NAME == "flights_silver"]
    assert silver[0].WRITTEN_AT >= silver[1].WRITTEN_AT >= silver[2].WRITTEN_AT


def test_version_one_has_old_schema(spark, small_dir):
    v1 = jobs.version_as_of(spark, small_dir, 1)
    assert v1.columns == FLIGHT_COLUMNS
    assert_frames_match(v1, "SELECT * FROM flights WHERE DEPARTURE_TIME IS NOT NULL AND "
                        "ARRIVAL_TIME IS NOT NULL", small_dir)


def test_unknown_version_is_an_error(spark, small_dir):
    with pytest.raises(VersionError):
        jobs.version_as_of(spark, small_dir, 7)


def test_delete_keeps_null_predicate_rows(spark, small_dir):
    assert_frames_match(jobs.delete_flights_where(spark, small_dir),
                        "SELECT * FROM flights WHERE NOT coalesce(DEPARTURE_TIME > 1200, false)",
                        small_dir)


def test_delete_refuses_plain_folder(spark, tmp_path):
    plain = str(tmp_path / "plain")
    spark.range(3).write.parquet(plain)
    with pytest.raises(VersionError):
        require_versioned(spark, plain)
    assert spark.read.parquet(plain).count() == 3


def test_delete_matching_nothing_still_records_version(spark, tmp_path):
    t = VersionedTable(spark, str(tmp_path / "t"))
    t.create(spark.range(5).withColumn("MONTH", F.lit(1)), ["MONTH"])
    t.delete_where(F.col("id") > 100)
    assert t.latest_version() == 1 and t.read().count() == 5
    t.delete_where(F.lit(True))
    assert t.read().count() == 0 and t.read().columns == ["id", "MONTH"]
    assert t.read(0).count() == 5


def test_retract_source_file(spark, small_dir):
    f = duck_rows("SELECT SOURCE_FILE FROM flights ORDER BY FLIGHT_ID LIMIT 1", small_dir).iloc[0, 0]
    assert_frames_match(jobs.retract_source_file(spark, small_dir, f),
                        f"SELECT * FROM flights WHERE SOURCE_FILE <> '{f}'", small_dir)


def test_latest_reports(spark, mid_dir):
    assert_frames_match(jobs.flight_updates_latest(spark, mid_dir), st.FLIGHT_UPDATES_LATEST_SQL,
                        mid_dir)


def test_status_upsert(spark, mid_dir):
    assert_frames_match(jobs.flight_status_upsert(spark, mid_dir), st.FLIGHT_STATUS_UPSERT_SQL,
                        mid_dir)


def test_change_classes(spark, mid_dir):
    assert_frames_match(jobs.merge_change_classes(spark, mid_dir), st.MERGE_CHANGE_CLASSES_SQL,
                        mid_dir)


def test_partitioned_delete_rewrites_only_matching_partitions(spark, tmp_path):
    t = VersionedTable(spark, str(tmp_path / "p"))
    df = spark.range(60).select(F.col("id"), (F.col("id") % 6).cast("int").alias("MONTH"),
                                F.when(F.col("id") % 7 == 0, F.lit(None)).otherwise(F.col("id"))
                                .alias("v"))
    t.create(df, ["MONTH"])
    t.delete_where(F.col("v") < 3)  # rows 1 and 2 (row 0 has v NULL and stays)
    e = t.entry()
    assert e["operation"] == "DELETE" and e["num_rows"] == 58
    by_month = {int(p.split("MONTH=")[1]): p.split("/")[0].split("=")[1] for p in e["paths"]}
    assert by_month == {0: "0", 1: "1", 2: "1", 3: "0", 4: "0", 5: "0"}
    assert sorted(r.id for r in t.read().collect()) == [i for i in range(60) if i not in (1, 2)]
    assert t.read(0).count() == 60


def test_delete_reaches_null_and_escaped_partition_values(spark, tmp_path):
    t = VersionedTable(spark, str(tmp_path / "odd"))
    t.create(spark.createDataFrame(
        [(1, None, 1), (2, None, 1), (3, "a:b %x", 1), (4, "a:b %x", 2), (5, "c", 1)], "id int, p string, q int"), ["p", "q"])
    t.delete_where(F.col("id").isin(1, 3))
    assert sorted(r.id for r in t.read().collect()) == [2, 4, 5] and t.entry()["num_rows"] == 3
    t.rebuild_partitions(spark.createDataFrame([(6, None, 1)], "id int, p string, q int"), [{"p": None, "q": 1}])
    assert sorted(r.id for r in t.read().collect()) == [4, 5, 6] and t.entry()["num_rows"] == 3


def test_parquet_table_in_an_existing_empty_folder(spark, tmp_path):
    from contrail.sources.tables import create_parquet_table

    (tmp_path / "t").mkdir()
    for rows in (10, 3):  # the second call finds files and keeps them
        table = create_parquet_table(spark, spark.range(rows), "parquet_tests", "empty_folder", str(tmp_path / "t"))
        assert table.count() == 10
    spark.sql("DROP DATABASE parquet_tests CASCADE")


def test_status_stream_keeps_one_row_per_flight(spark, tmp_path):
    from datetime import datetime

    from contrail.streaming.status_upsert import current_status, upsert_batch

    reports = spark.createDataFrame(
        [(i, f, datetime(2025, 1, d), f"s{i}") for i, f, d in [(1, 1, 1), (2, 1, 3), (3, 2, 1), (4, 1, 2), (5, 3, 1), (6, 2, 1)]],
        "UPDATE_ID long, FLIGHT_ID long, UPDATED_AT timestamp, STATUS string")
    t = VersionedTable(spark, str(tmp_path / "status"))
    for ids in ([1, 3], [2, 5], [4, 6], [1, 3]):  # the first batch comes again
        upsert_batch(t, reports.where(F.col("UPDATE_ID").isin(ids)))
    assert sorted((r.FLIGHT_ID, r.UPDATE_ID) for r in current_status(t).collect()) == [(1, 2), (2, 6), (3, 5)]
    assert t.read().count() == 3


def test_rows_grouped_by_month_are_not_shuffled_again(spark, small_dir):
    """Silver is made from bronze files that each hold one month, so that no version needs a shuffle."""
    wh = Warehouse(spark, work_dir(spark, "grouped"))
    flights = read_input(spark, small_dir, "flights")
    land_bronze(wh.flights_bronze, flights, ["MONTH"])
    with mock.patch("contrail.sources.versioned._balanced", side_effect=AssertionError("shuffled again")):
        build_silver_versions(wh.flights_bronze, wh.flights_silver)
    kept = flights.where("DEPARTURE_TIME IS NOT NULL AND ARRIVAL_TIME IS NOT NULL")
    assert [wh.flights_silver.read(v).count() for v in (0, 1, 2)] == [flights.count(), kept.count(), kept.count()]
    assert wh.flights_silver.read(1).exceptAll(kept).isEmpty()


def test_rows_read_from_files_are_stored_without_a_shuffle(spark, small_dir):
    wh = Warehouse(spark, work_dir(spark, "landed"))
    flights = read_input(spark, small_dir, "flights")
    with mock.patch("contrail.sources.versioned._balanced", side_effect=AssertionError("shuffled")):
        land_bronze(wh.flights_bronze, flights, ["MONTH"])
    assert wh.flights_bronze.read().exceptAll(flights).isEmpty()
    assert wh.flights_bronze.entry()["num_rows"] == flights.count()
