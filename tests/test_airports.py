import datetime as dt

import pandas as pd

from contrail import jobs
from contrail.plans.airports import STABLE_AIRPORT_KEYS_SQL
from contrail.schema import AIRPORT_ATTRIBUTES
from tests.compare import _rows, assert_frames_match, duck_rows

START = dt.datetime(1900, 1, 1)


def _same(a, b):
    return all((x is None and y is None) or x == y for x, y in zip(a, b))


def brute_force_scd2(airports: pd.DataFrame, changes: pd.DataFrame) -> list[tuple]:
    """Replay the change feed one change at a time, per code."""
    airports = airports.astype(object).where(airports.notna(), None)
    changes = changes.astype(object).where(changes.notna(), None)
    versions = []  # [code, attrs, start, end]
    open_by_code: dict = {}
    for row in airports.drop_duplicates().itertuples(index=False):
        v = [row.IATA_CODE, tuple(getattr(row, a) for a in AIRPORT_ATTRIBUTES), START, None]
        versions.append(v)
        open_by_code.setdefault(row.IATA_CODE, []).append(v)
    winners = {}
    for c in changes.itertuples(index=False):
        k = (c.IATA_CODE, c.EFFECTIVE_AT)
        if k not in winners or c.CHANGE_ID > winners[k].CHANGE_ID:
            winners[k] = c
    for (code, at), c in sorted(winners.items(), key=lambda kv: (kv[0][0], kv[0][1])):
        at = pd.Timestamp(at).to_pydatetime()
        current = open_by_code.get(code, [])
        attrs = tuple(getattr(c, a) for a in AIRPORT_ATTRIBUTES)
        if c.CHANGE_TYPE == "DELETE":
            for v in current:
                v[3] = at
            open_by_code[code] = []
            continue
        if len(current) == 1 and _same(current[0][1], attrs):
            continue
        for v in current:
            v[3] = at
        v = [code, attrs, at, None]
        versions.append(v)
        open_by_code[code] = [v]
    versions.sort(key=lambda v: (v[0] is not None, v[0] or "", v[2],
                                 tuple((x is None, x if x is not None else 0) for x in v[1])))
    out = []
    for i, (code, attrs, s, e) in enumerate(versions, start=1):
        out.append((i, code, *attrs, "Y" if e is None else "N", s, e))
    return out


def _versions(tables_dir):
    return (duck_rows("SELECT * FROM airports", tables_dir),
            duck_rows("SELECT * FROM airport_changes", tables_dir))


def test_scd2_matches_replay(spark, mid_dir):
    got = jobs.dim_airports_scd2(spark, mid_dir).toPandas()
    want = pd.DataFrame(brute_force_scd2(*_versions(mid_dir)), columns=got.columns)
    assert _rows(got, list(got.columns)) == _rows(want, list(want.columns))


def test_scd2_odd_rows(spark):
    import os
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    got = jobs.dim_airports_scd2(spark, odd).toPandas()
    want = pd.DataFrame(brute_force_scd2(*_versions(odd)), columns=got.columns)
    key = [c for c in got.columns if c != "IATA_AIRPORT_CODE_SKEY"]
    assert _rows(got, key) == _rows(want, key)
    assert sorted(got.IATA_AIRPORT_CODE_SKEY) == list(range(1, len(got) + 1))


def test_as_of(spark, mid_dir):
    t = dt.datetime(2025, 7, 1)
    got = jobs.airport_dimension_as_of(spark, mid_dir).toPandas()
    allv = jobs.dim_airports_scd2(spark, mid_dir).toPandas()
    want = allv[(allv.START_DATE <= t) & (allv.END_DATE.isna() | (allv.END_DATE > t))]
    assert _rows(got, list(got.columns)) == _rows(want, list(want.columns))
    assert got.IATA_AIRPORT_CODE.notna().all()


def test_point_in_time_keys(spark, small_dir):
    got = jobs.fact_point_in_time_keys(spark, small_dir).toPandas()
    dim = jobs.dim_airports_scd2(spark, small_dir).toPandas()
    fl = duck_rows("SELECT FLIGHT_ID, ORIGIN_AIRPORT, DESTINATION_AIRPORT, make_timestamp(YEAR, "
                   "MONTH, DAY, 0, 0, 0) AS t FROM flights WHERE DEPARTURE_TIME IS NOT NULL "
                   "AND ARRIVAL_TIME IS NOT NULL", small_dir)
    want = []
    for f in fl.itertuples(index=False):
        def valid(code):
            d = dim[dim.IATA_AIRPORT_CODE == code]
            d = d[(d.START_DATE <= f.t) & (d.END_DATE.isna() | (f.t < d.END_DATE))]
            return list(d.IATA_AIRPORT_CODE_SKEY)
        for o in valid(f.ORIGIN_AIRPORT):
            for d in valid(f.DESTINATION_AIRPORT):
                want.append((f.FLIGHT_ID, o, d))
    assert sorted(tuple(r) for r in got.itertuples(index=False, name=None)) == sorted(want)


def test_stable_keys(spark, mid_dir):
    assert_frames_match(jobs.stable_airport_keys(spark, mid_dir), STABLE_AIRPORT_KEYS_SQL, mid_dir)
