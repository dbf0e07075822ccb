import datetime as dt

from contrail.session import list_dir, work_dir
from contrail.streaming import daily_delays

#: The columns of flight records that the stream reads.
DELIVERED = ("FLIGHT_ID bigint, YEAR int, MONTH int, DAY int, ORIGIN_AIRPORT string, DEPARTURE_DELAY int, "
             "RECEIVED_AT timestamp_ntz")


def _deliver(spark, folder, rows):
    """Lands made-up flight records (id, day of March 2025, delay, day of March received) as one file."""
    spark.createDataFrame(
        [(i, 2025, 3, day, "AAA", delay, dt.datetime(2025, 3, got)) for i, day, delay, got in rows],
        DELIVERED).coalesce(1).write.mode("append").parquet(folder)


def test_out_of_order_and_repeated_records_are_never_lost(spark):
    root = work_dir(spark, "delays")
    landed, out, progress = (f"{root}/{n}" for n in ("landed", "out", "progress"))

    def catch_up():
        daily_delays.start_daily_delays(spark, landed, DELIVERED, out, progress, available_now=True).awaitTermination()
        days = {r.FLIGHT_DATE.day: (r.RECORDS, r.AVG_DEPARTURE_DELAY) for r in daily_delays.daily_delays(spark, out).collect()}
        return days, [r.FLIGHT_ID for r in spark.read.parquet(f"{out}/late").collect()]

    _deliver(spark, landed, [(1, 1, 10, 2), (1, 1, 10, 2), (2, 9, 30, 10), (5, 28, 6, 29)])
    assert catch_up() == ({1: (1, 10.0), 9: (1, 30.0), 28: (1, 6.0)}, [])
    # A repeat, one that comes weeks after its turn, and one past its deadline.
    _deliver(spark, landed, [(1, 1, 10, 2), (3, 1, 20, 4), (4, 1, 50, 20)])
    expected = {1: (2, 15.0), 9: (1, 30.0), 28: (1, 6.0)}, [4]
    assert catch_up() == expected
    assert catch_up() == expected


def test_a_replayed_batch_counts_once(spark):
    root = work_dir(spark, "replayed")
    rows = daily_delays.with_deadline(spark.createDataFrame(
        [(1, 2025, 3, 1, "AAA", 10, dt.datetime(2025, 3, 2)), (2, 2025, 3, 1, "AAA", None, dt.datetime(2025, 3, 30))], DELIVERED))
    for _ in range(2):
        daily_delays.write_batch(rows, 0, root)
    assert [tuple(r)[2:] for r in daily_delays.daily_delays(spark, root).collect()] == [(1, 10.0)]
    assert spark.read.parquet(f"{root}/late").count() == 1


def test_late_records_of_a_batch_share_a_file(spark):
    root = work_dir(spark, "late")
    rows = spark.createDataFrame(
        [(i, 2025, 3, 1, "AAA", 10, dt.datetime(2025, 3, 30)) for i in range(80)], DELIVERED).repartition(8)
    daily_delays.write_batch(daily_delays.with_deadline(rows), 0, root)
    assert spark.read.parquet(f"{root}/late").count() == 80
    assert len([n for n in list_dir(spark, f"{root}/late/batch=0") if n.startswith("part-")]) == 1
