import csv

from contrail import jobs
from contrail.plans.audits import FLIGHT_ROW_VALIDATION_SQL
from contrail.schema import CSV_COLUMNS, CSV_STRING_COLUMNS
from tests.compare import assert_frames_match, duck_rows

BOM = "\ufeff"
HEADER = ",".join(CSV_COLUMNS)


def _clean(line):
    if line.endswith("\r"):
        line = line[:-1]
    return line[1:] if line.startswith(BOM) else line


def _fields(c):
    return next(csv.reader([c]))


def _int(v):
    s = v.lstrip("+-")
    return int(v) if v and s.isdigit() and len(v) - len(s) <= 1 else None


def brute_parse(rows):
    out = []
    for r in rows:
        c = _clean(r.LINE)
        if c == "" or c.startswith("YEAR,MONTH,DAY,"):
            continue
        f = _fields(c)
        vals = []
        for i, name in enumerate(CSV_COLUMNS):
            v = f[i] if i < len(f) else None
            v = None if v == "" else v
            vals.append(v if name in CSV_STRING_COLUMNS or v is None else _int(v))
        out.append((r.FILE_NAME, r.LINE_NUMBER, *vals))
    return sorted(out, key=lambda t: (t[0], t[1]))


def test_quarantine_matches_rules(spark, mid_dir):
    lines = spark.read.parquet(f"{mid_dir}/flight_csv_lines.parquet").collect()
    expected = {}
    for r in lines:
        if r.LINE_NUMBER == 1:
            expected[r.FILE_NAME] = len(_clean(r.LINE).split(","))
    want = []
    for r in lines:
        c = _clean(r.LINE)
        if c == "" or c.startswith("YEAR,MONTH,DAY,"):
            continue
        f = _fields(c)
        if len(f) != expected.get(r.FILE_NAME):
            want.append((r.FILE_NAME, r.LINE_NUMBER, r.LINE, "field_count"))
        elif any(v != "" and _int(v) is None for name, v in zip(CSV_COLUMNS, f)
                 if name not in CSV_STRING_COLUMNS):
            want.append((r.FILE_NAME, r.LINE_NUMBER, r.LINE, "bad_integer"))
    got = jobs.csv_line_quarantine(spark, mid_dir).collect()
    assert sorted(tuple(r) for r in got) == sorted(want)
    assert {w[3] for w in want} == {"field_count", "bad_integer"}


def test_header_report(spark, mid_dir):
    lines = spark.read.parquet(f"{mid_dir}/flight_csv_lines.parquet")
    rep = {r.FILE_NAME: r for r in jobs.csv_header_check(spark, mid_dir).collect()}
    files = duck_rows("SELECT DISTINCT FILE_NAME FROM flight_csv_lines", mid_dir).FILE_NAME
    assert set(rep) == set(files)
    for r in lines.where("LINE_NUMBER = 1").collect():
        h = _clean(r.LINE).split(",")
        got = rep[r.FILE_NAME]
        assert got.HAS_BOM == r.LINE.startswith(BOM)
        assert got.HEADER_MATCHES == (h == CSV_COLUMNS)
        assert got.EXTRA_COLUMNS == [x for x in h if x not in CSV_COLUMNS]
        assert got.MISSING_COLUMNS == [x for x in CSV_COLUMNS if x not in h]


def test_flight_row_validation(spark, mid_dir):
    assert_frames_match(jobs.flight_row_validation(spark, mid_dir), FLIGHT_ROW_VALIDATION_SQL,
                        mid_dir)
