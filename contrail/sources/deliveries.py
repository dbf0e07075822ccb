"""Deliveries whose headers gain columns over time, loaded into one stored table."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.operators.keys import bounded_broadcast
from contrail.schema import CSV_COLUMNS
from contrail.session import materialize
from contrail.sources.csv_lines import clean_line, line_problems, typed_field
from contrail.sources.versioned import VersionedTable, column


def _not_loaded(lines: DataFrame, table: VersionedTable) -> DataFrame:
    """The lines of files that no version of ``table`` notes."""
    if not table.exists():
        return lines
    loaded = table.history().select(F.explode(F.from_json("note", "array<string>")).alias("FILE_NAME")).distinct()
    return lines.join(bounded_broadcast(materialize(loaded)), "FILE_NAME", "left_anti")


def _store(table: VersionedTable, rows: DataFrame, files: list[str], partition_by=()) -> None:
    """Add rows and any new columns in one version that notes the files they came from."""
    if table.exists():
        table.append(rows, note=json.dumps(files), add_columns=True)
    else:
        table.write_version(rows, "CREATE", partition_by, note=json.dumps(files))


def _headers(lines: DataFrame) -> DataFrame:
    """(FILE_NAME, names): the names in each file's first line."""
    return materialize(lines.where("LINE_NUMBER = 1").dropDuplicates(["FILE_NAME"]).select(
        "FILE_NAME", F.split(clean_line(F.col("LINE")), ",", -1).alias("names")))


def _new_columns(headers: DataFrame, known: list[str]) -> list:
    """(name, added_by) of the names that ``known`` lacks, in the order of files and places."""
    named = headers.select("FILE_NAME", F.posexplode("names").alias("place", "name")).where("trim(name) <> ''")
    first = named.groupBy(F.upper("name").alias("key")).agg(F.min(F.struct("FILE_NAME", "place", "name")).alias("first"))
    return (first.where(~F.col("key").isin([name.upper() for name in known])).orderBy("first")
            .select("first.name", F.col("first.FILE_NAME").alias("added_by")).collect())


def load_deliveries(flights: VersionedTable, malformed: VersionedTable, lines: DataFrame) -> VersionedTable:
    """Load raw lines (FILE_NAME, LINE_NUMBER, LINE) of delivered files into the stored ``flights``.

    Each field goes to the column that its file's header names at that place,
    whatever the case of the name. A name that the table lacks becomes a string
    column at its end, in the order of file names, then of places; rows without
    it hold NULL. Of a name that a header repeats, the first place counts, and
    fields without a name are left out. Malformed lines go to ``malformed``.

    Both tables note the files they hold with every version, so a file that
    comes again, also after a stop between the two, changes nothing. Names of
    files and columns reach Spark's driver, lines do not.
    """
    fresh = _not_loaded(lines, malformed)
    files = sorted(r.FILE_NAME for r in fresh.select("FILE_NAME").distinct().collect())
    if files:
        _store(malformed, line_problems(fresh).where("REASON IS NOT NULL")
               .select("FILE_NAME", "LINE_NUMBER", "LINE", "REASON"), files)

    fresh = _not_loaded(lines, flights)
    files = sorted(r.FILE_NAME for r in fresh.select("FILE_NAME").distinct().collect())
    if not files:
        return flights
    headers = _headers(fresh)
    stored = flights.read().schema.names if flights.exists() else CSV_COLUMNS
    added = {r.name: {"added_by": r.added_by} for r in _new_columns(headers, stored)}
    columns = [*stored, *added]
    # Where each column's field stands is looked up once per file, not per line.
    upper = F.transform("names", F.upper)
    places = headers.select("FILE_NAME", F.array(*[F.array_position(upper, c.upper()).cast("int") for c in columns]).alias("places"))
    rows = line_problems(fresh).where("REASON IS NULL").join(bounded_broadcast(materialize(places)), "FILE_NAME")
    fields = [F.get("_fields", F.get("places", F.lit(i)) - 1) for i in range(len(columns))]
    _store(flights, rows.select(*[typed_field(field, c).alias(c, metadata=added.get(c, {})) for field, c in zip(fields, columns)]),
           files, ["MONTH"])
    return flights


def column_report(flights: VersionedTable) -> DataFrame:
    """Per column of the stored table: its place, the file that brought it, and the rows that have a value."""
    rows, schema = flights.read(), flights.schema()
    counts = rows.agg(*[F.count(column(f.name)).alias(f"n{i}") for i, f in enumerate(schema)])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(f.name).alias("COLUMN_NAME"), F.lit(i + 1).alias("POSITION"),
                 F.lit(f.metadata.get("added_by")).cast("string").alias("ADDED_BY"), F.col(f"n{i}").alias("NUM_VALUES"))
        for i, f in enumerate(schema)])))
