import datetime as dt
from collections import Counter
from unittest import mock

import numpy as np

from contrail import jobs
from contrail.plans import connections as cn
from contrail.plans.flights import LATEST_FLIGHT_RECORDS_SQL
from tests.compare import assert_frames_match, duck_rows


def test_missed_connections_equal_listed_pairs(spark, mid_dir):
    assert_frames_match(jobs.missed_connections(spark, mid_dir), cn.MISSED_CONNECTIONS_SQL, mid_dir)


def flights(spark, rows):
    """(carrier, from, to, day, departure, arrival, departure delay, arrival delay) as current records."""
    return spark.createDataFrame(
        [(i, a, o, d, 2025, 3, day, dep, arr, dd, ad, 0) for i, (a, o, d, day, dep, arr, dd, ad) in enumerate(rows)],
        "FLIGHT_ID long, AIRLINE string, ORIGIN_AIRPORT string, DESTINATION_AIRPORT string, YEAR int, MONTH int, DAY int, "
        "SCHEDULED_DEPARTURE int, SCHEDULED_ARRIVAL int, DEPARTURE_DELAY int, ARRIVAL_DELAY int, CANCELLED int")


def test_connection_limits(spark):
    rows = [("AA", "X", "HUB", 1, 2200, 2330, 0, 0), ("AA", "X", "HUB", 1, 2200, 2330, 0, 1),
            ("AA", "HUB", "Y", 1, 2359, 100, 0, 0), ("AA", "HUB", "Y", 2, 5, 100, 0, 0),
            ("AA", "HUB", "Z", 2, 330, 400, 0, 0), ("AA", "HUB", "Z", 2, 331, 400, 0, 0),
            ("AA", "HUB", "X", 2, 130, 400, 0, 0), ("BB", "HUB", "Y", 2, 130, 400, 0, 0)]
    got = [tuple(r) for r in cn.missed_connections(flights(spark, rows)).collect()]
    # 23:59 is 29 minutes after, 03:31 is 241 minutes after, and X is where the arrivals come from.
    assert got == [("HUB", "AA", 4, 0)]
    tight = [("AA", "X", "HUB", 1, 800, 900, 0, 6), ("AA", "HUB", "Y", 1, 935, 1100, 0, 0), ("AA", "HUB", "Y", 1, 935, 1100, 1, 0)]
    assert [tuple(r) for r in cn.missed_connections(flights(spark, tight)).collect()] == [("HUB", "AA", 2, 1)]


def test_many_connections_at_a_hub(spark):
    rows = [("AA", f"S{i % 50}", "HUB", 1, 800, 900 + i % 60, 0, i % 40) for i in range(400)]
    rows += [("AA", "HUB", f"T{i % 50}", 1, 1000 + i % 60, 1300, i % 30, 0) for i in range(400)]
    got = cn.missed_connections(flights(spark, rows)).first()
    pairs = [(1000 + o % 60 - 1000 + 60 - i % 60, o % 30 - i % 40) for i in range(400) for o in range(400)]
    assert (got.CONNECTIONS, got.MISSED_CONNECTIONS) == (
        sum(30 <= wait <= 240 for wait, _ in pairs), sum(30 <= wait and wait + more < 30 for wait, more in pairs))


def test_counts_in_ranges_equal_a_plain_count():
    pick = np.random.default_rng(4)
    for size in (0, 1, 7, 300):
        at, value = pick.integers(0, 50, size), pick.integers(-9, 40, size)
        first, limit = pick.integers(-5, 55, 200), pick.integers(-12, 45, 200)
        end = first + pick.integers(0, 20, 200)
        inside = (at >= first[:, None]) & (at < end[:, None])
        found, later = cn.later_in_range(at, value, first, end, limit)
        assert (found == inside.sum(1)).all() and (later == (inside & (value > limit[:, None])).sum(1)).all()


def test_each_flight_is_shuffled_a_few_times_at_most(spark):
    """Storage for the shuffle stays in proportion to the flights, at any hour."""
    rows = [("AA", f"S{i % 50}", "HUB", 1 + i % 9, i % 24 * 100 + i % 60, (i + 3) % 24 * 100 + i % 60, i % 7, i % 40)
            for i in range(2000)]
    seen = spark.sparkContext.accumulator(0)
    count = cn._count_connections

    def counted(part):
        seen.add(len(part))
        return count(part)

    with mock.patch.object(cn, "_count_connections", counted):
        cn.missed_connections(flights(spark, rows)).collect()
    assert 2000 < seen.value <= 3 * 2000


def test_delay_chains(spark, mid_dir):
    assert_frames_match(jobs.delay_chain_origins(spark, mid_dir), cn.DELAY_CHAIN_ORIGINS_SQL, mid_dir)


def minutes(clock):
    return clock if clock < 60 else clock // 100 * 60 + clock % 100 if 100 <= clock < 2400 else None


def test_earliest_arrivals_equal_a_plain_search(spark, small_dir):
    legs, days = Counter(), {}
    for r in duck_rows(LATEST_FLIGHT_RECORDS_SQL, small_dir).itertuples():
        out, back = minutes(r.SCHEDULED_DEPARTURE), minutes(r.SCHEDULED_ARRIVAL)
        if r.CANCELLED == 0 and out is not None and back is not None:
            legs[r.ORIGIN_AIRPORT] += 1
            days.setdefault(dt.date(r.YEAR, r.MONTH, r.DAY), []).append(
                (out, back + 1440 * (back < out), r.ORIGIN_AIRPORT, r.DESTINATION_AIRPORT))
    start = min(legs, key=lambda a: (-legs[a], a))
    want = {}
    for day, own in days.items():
        at = {start: -10**6}
        for _ in own:
            for out, back, a, b in own:
                if a in at and out >= at[a] + 30 and back < at.get(b, 10**6):
                    at[b] = back
        midnight = dt.datetime.combine(day, dt.time())
        want |= {(day, a): midnight + dt.timedelta(minutes=m) for a, m in at.items() if a != start}
    got = {(r.FLIGHT_DATE, r.AIRPORT_CODE): r.ARRIVES_AT for r in jobs.earliest_arrivals(spark, small_dir).collect()}
    assert got == want and len(got) > 100
