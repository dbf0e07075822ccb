"""Deliveries whose headers gain columns."""

from contrail import jobs
from contrail.schema import CSV_COLUMNS, CSV_STRING_COLUMNS
from contrail.sources.deliveries import column_report, load_deliveries
from contrail.sources.versioned import VersionedTable
from tests.test_csv_lines import HEADER, _clean, _fields, _int


def expected_report(lines):
    """The same report, line by line."""
    columns, added, counts = list(CSV_COLUMNS), {}, dict.fromkeys(CSV_COLUMNS, 0)
    for name in sorted({r.FILE_NAME for r in lines}, key=str.encode):
        own = [r for r in lines if r.FILE_NAME == name]
        header = _clean(next(r.LINE for r in own if r.LINE_NUMBER == 1)).split(",")
        known = {c.upper(): c for c in columns}
        for h in header:
            if h.upper() not in known:
                known[h.upper()] = h
                columns.append(h)
                added[h], counts[h] = name, 0
        for r in own:
            line = _clean(r.LINE)
            if line == "" or line.startswith("YEAR,MONTH,DAY,"):
                continue
            fields = _fields(line)
            if len(fields) != len(header) or any(v != "" and _int(v) is None for c, v in zip(CSV_COLUMNS, fields)
                                                 if c not in CSV_STRING_COLUMNS):
                continue
            for h, v in zip(header, fields):
                counts[known[h.upper()]] += v != ""
    return [(c, i, added.get(c), counts[c]) for i, c in enumerate(columns, 1)]


def test_report_matches_reading_line_by_line(spark, mid_dir):
    lines = spark.read.parquet(f"{mid_dir}/flight_csv_lines.parquet").collect()
    got = sorted(map(tuple, jobs.bronze_added_columns(spark, mid_dir).collect()), key=lambda r: r[1])
    assert got == expected_report(lines) and len(got) > len(CSV_COLUMNS)


def test_columns_come_later_and_files_come_again(spark, tmp_path):
    # Made-up deliveries: the second one moves a column, writes one in lower case and adds two.
    values = ",".join(["2025", "1", "2", "5", "AA"] + ["1"] * 26)
    moved = HEADER.replace("AIRLINE,", "", 1).replace("DISTANCE", "distance")
    first = [("a", 1, HEADER), ("a", 2, values), ("a", 3, values), ("a", 4, "1,2")]
    later = [("b", 1, HEADER + ",Gate.No,remarks,REMARKS,"), ("b", 2, values + ",7,x,y,z"), ("b", 3, values + ",,,,"),
             ("c", 1, moved.replace("DAY_OF_WEEK", "DAY_OF_WEEK,AIRLINE") + ",Remarks"), ("c", 2, values + ",late")]
    schema = "FILE_NAME string, LINE_NUMBER bigint, LINE string"
    flights, malformed = (VersionedTable(spark, str(tmp_path / t)) for t in ("flights", "malformed"))
    load_deliveries(flights, malformed, spark.createDataFrame(first, schema))
    assert flights.read().columns == CSV_COLUMNS and flights.read().count() == 2
    for _ in range(2):
        load_deliveries(flights, malformed, spark.createDataFrame(first + later, schema))
    assert flights.latest_version() == malformed.latest_version() == 1
    assert [tuple(r) for r in malformed.read().collect()] == [("a", 4, "1,2", "field_count")]
    report = {r.COLUMN_NAME: tuple(r)[1:] for r in column_report(flights).collect()}
    assert list(report)[31:] == ["Gate.No", "remarks"]
    assert report["Gate.No"] == (32, "b", 1) and report["remarks"] == (33, "b", 2)
    assert report["DISTANCE"] == (CSV_COLUMNS.index("DISTANCE") + 1, None, 5)
    assert sorted(str(r.remarks) for r in flights.read().select("remarks").collect()) == ["None", "None", "None", "late", "x"]
    assert flights.read(0).columns == CSV_COLUMNS
