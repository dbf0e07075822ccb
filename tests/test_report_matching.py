"""Status reports matched with flight records, both read as streams."""

import datetime as dt

import pytest

from contrail.streaming.report_matching import matched_reports, start_report_matching, unmatched_reports

REPORTS = "UPDATE_ID bigint, FLIGHT_ID bigint, UPDATED_AT timestamp_ntz, ARRIVAL_DELAY int"
RECORDS = ("FLIGHT_ID bigint, RECEIVED_AT timestamp_ntz, AIRLINE string, FLIGHT_NUMBER int, ORIGIN_AIRPORT string, "
           "DESTINATION_AIRPORT string")
START, MOMENT = dt.datetime(2025, 1, 15), dt.timedelta(microseconds=1)


def day(n):
    return START + dt.timedelta(days=n)


@pytest.mark.parametrize("reports_first", [True, False])
def test_edges_repeats_and_restarts(spark, tmp_path, reports_first):
    # Made-up reports and records; day 60 lies beyond a change of the clock in many places.
    reports = [[(1, 1, day(0), 5), (2, 2, day(0), None), (3, None, day(0), 1), (3, None, day(0), 1), (1, 1, day(0), 5)],
               [(4, 3, day(60), 7), (5, 4, day(60) + MOMENT, 8), (6, 3, day(60), 9)], [(7, 99, day(300), 0)]]
    records = [[(n, day(0), "AA", n, "JFK", "LAX") for n in (3, 3, 4)],
               [(1, day(60), "AA", 1, "JFK", "LAX"), (2, day(60) + MOMENT, "AA", 2, "JFK", "LAX")],
               [(98, day(300), "AA", 98, "JFK", "LAX")]]
    folders = {name: str(tmp_path / name) for name in ("reports", "records")}
    spark.createDataFrame([], REPORTS).write.parquet(folders["reports"])
    spark.createDataFrame([], RECORDS).write.parquet(folders["records"])
    ahead, behind = [("reports", reports, REPORTS), ("records", records, RECORDS)][::1 if reports_first else -1]
    out = str(tmp_path / "out")
    for steps in ([(ahead, 0), (ahead, 1)], [(behind, 0)], [(behind, 1)], [(ahead, 2), (behind, 2)]):
        for (name, rows, schema), i in steps:
            spark.createDataFrame(rows[i], schema).coalesce(1).write.mode("append").parquet(folders[name])
        start_report_matching(spark, folders["reports"], REPORTS, folders["records"], RECORDS, out, str(tmp_path / "ck"),
                              available_now=True, files_per_batch=10).awaitTermination()
    got = sorted((r.UPDATE_ID, r.FLIGHT_ID, r.REPORTED_ARRIVAL_DELAY, r.FLIGHT_NUMBER) for r in matched_reports(spark, out).collect())
    assert got == [(1, 1, 5, 1), (4, 3, 7, 3), (6, 3, 9, 3)]
    assert sorted(r.UPDATE_ID for r in unmatched_reports(spark, out).collect()) == [2, 3, 5]
