"""Versioned tables: numbered Parquet versions plus an append-only history.

A table lives in one folder. Each write job stores its full result (or, for
partition rebuilds, only the partitions it changes) in ``contrail_version=<n>/`` and then
appends one row to ``_history/``. A version is readable only once its history
row exists, so a job stopped half way leaves an unlisted folder that the next
write of that version replaces. Older versions are never modified, which
gives clone, delete, replace, history and read-by-version on plain Parquet.
Only upkeep removes data, and only what no readable version uses.

Limits, by design: one writer per table at a time.
"""

from __future__ import annotations

import datetime as dt
import json
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.session import list_dir, path_exists, remove_dir
from contrail.sources.tables import partition_inventory, write_parquet

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("written_at", T.TimestampNTZType()),
        T.StructField("operation", T.StringType()),
        T.StructField("read_version", T.LongType()),
        T.StructField("num_rows", T.LongType()),
        T.StructField("schema_json", T.StringType()),
        T.StructField("partition_by", T.ArrayType(T.StringType())),
        T.StructField("paths", T.ArrayType(T.StringType())),
        T.StructField("note", T.StringType()),
    ]
)


# Folder key of a version's data; partition discovery reads it as a column,
# which is dropped again, so it must not be a name a table would use.
VERSION_KEY = "contrail_version"


def column(name: str) -> Column:
    """The column of exactly this name, also if it holds dots."""
    return F.col("`" + name.replace("`", "``") + "`")


class VersionError(ValueError):
    """Raised for a version that was never written or a table without history."""


class VersionedTable:
    """A table stored as numbered Parquet versions under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._cached: list[dict] | None = None
        self._made: set[str] = set()

    def refresh(self) -> None:
        """Forget the cached history (to see versions committed by another writer)."""
        self._cached = None

    # -- history -----------------------------------------------------------
    @property
    def history_path(self) -> str:
        return f"{self.root}/_history"

    def exists(self) -> bool:
        return bool(self._entries())

    def _entries(self) -> list[dict]:
        """Committed versions, oldest first; read once per object and kept until it writes."""
        if self._cached is None:
            self._cached = self._read_entries()
        return self._cached

    def _read_entries(self) -> list[dict]:
        if not path_exists(self.spark, self.history_path):
            return []
        rows = self.spark.read.schema(HISTORY_SCHEMA).parquet(self.history_path).collect()
        # One history row per committed write; a job re-run after a failure
        # may have appended the same version twice, the first commit wins.
        seen: dict[int, dict] = {}
        for r in sorted(rows, key=lambda r: (r["version"], r["written_at"])):
            seen.setdefault(r["version"], r.asDict())
        return [seen[v] for v in sorted(seen)]

    def history(self) -> DataFrame:
        """Recorded writes, newest first."""
        if not self.exists():
            raise VersionError(f"{self.root} has no version history")
        h = self.spark.read.schema(HISTORY_SCHEMA).parquet(self.history_path)
        first = h.groupBy("version").agg(F.min("written_at").alias("written_at"))
        return h.join(first, ["version", "written_at"]).dropDuplicates(["version"]).orderBy(
            F.desc("version")
        )

    def latest_version(self) -> int | None:
        e = self._entries()
        return e[-1]["version"] if e else None

    def entry(self, version: int | None = None) -> dict:
        entries = self._entries()
        if not entries:
            raise VersionError(f"{self.root} has no version history")
        if version is None:
            return entries[-1]
        if version < self._oldest():
            raise VersionError(f"version {version} of {self.root} is outdated; its files may be gone")
        for e in entries:
            if e["version"] == version:
                return e
        raise VersionError(f"{self.root} has no version {version}")

    def _oldest(self) -> int:
        """The first version that can still be read: the one before the latest merge of files."""
        return max((e["read_version"] for e in self._entries() if e["operation"] == "COMPACT"), default=0)

    # -- reading -----------------------------------------------------------
    def schema(self) -> T.StructType:
        """The latest version's columns, with the metadata they were stored with."""
        return T.StructType.fromJson(json.loads(self.entry()["schema_json"]))

    def read(self, version: int | None = None, with_file_metadata: bool = False) -> DataFrame:
        """The rows and schema of one version (the latest by default).

        With ``with_file_metadata`` the file source's hidden ``_metadata``
        column (file path, size, ...) is kept as a last column.
        """
        e = self.entry(version)
        return self._read_folders(e, e["paths"], with_file_metadata)

    def read_added(self, since: int) -> DataFrame:
        """The rows appended after version ``since``, read from their own folders only."""
        e, known = self.entry(), set(self.entry(since)["paths"])
        return self._read_folders(e, [p for p in e["paths"] if p not in known])

    def _read_folders(self, e: dict, folders, with_file_metadata: bool = False) -> DataFrame:
        """The rows of a version that lie in some of its folders."""
        schema = T.StructType.fromJson(json.loads(e["schema_json"]))
        parts = list(e["partition_by"] or [])
        reader = self.spark.read.schema(
            T.StructType(schema.fields + [T.StructField(VERSION_KEY, T.IntegerType())])
            if parts
            else schema
        )
        paths = [f"{self.root}/{p}" for p in folders]
        if not paths:
            empty = self.spark.createDataFrame([], schema)
            return empty.withColumn("_metadata", F.lit(None)) if with_file_metadata else empty
        if parts:
            df = reader.option("basePath", self.root).parquet(*paths)
        else:
            df = reader.parquet(*paths)
        cols = [column(f.name).cast(f.dataType) for f in schema.fields]
        if with_file_metadata:
            cols.append(F.col("_metadata"))
        return df.select(*cols)

    # -- writing -----------------------------------------------------------
    def _count_written(self, folders: list[str], schema: T.StructType, partition_by) -> int:
        """Rows in some of the table's folders, counted from their Parquet files.

        A count reads no column data, only row-group metadata.
        """
        if not folders:
            return 0
        data_cols = [f for f in schema.fields if f.name not in set(partition_by)] or schema.fields
        reader = self.spark.read.schema(T.StructType(data_cols[:1]))
        if partition_by:
            reader = reader.option("recursiveFileLookup", "true")
        return int(reader.parquet(*[f"{self.root}/{f}" for f in folders]).count())

    def _commit(self, version, operation, read_version, num_rows, schema, partition_by, paths,
                note=None) -> int:
        prior = self._entries()
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        if prior and prior[-1]["written_at"] and prior[-1]["written_at"] > now:
            now = prior[-1]["written_at"]
        row = (version, now, operation, read_version, num_rows, schema.json(),
               list(partition_by), list(paths), note)
        self.spark.createDataFrame([row], HISTORY_SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(self.history_path)
        self._cached = None
        return version

    def write_version(
        self,
        df: DataFrame,
        operation: str,
        partition_by: list[str] | tuple[str, ...] = (),
        read_version: int | None = None,
        note: str | None = None,
        grouped: bool = False,
    ) -> int:
        """Store ``df`` in full as the next version and record it.

        ``grouped`` rows come from files, in tasks that hold a good share of each of
        their partitions, and are not shuffled.
        """
        version = (self.latest_version() if self.exists() else None)
        version = 0 if version is None else version + 1
        folder = f"{VERSION_KEY}={version}"
        self._made.add(folder)
        write_parquet(df if grouped else _balanced(df, partition_by), f"{self.root}/{folder}", partition_by)
        num_rows = self._count_written([folder], df.schema, partition_by)
        return self._commit(version, operation, read_version, num_rows, df.schema, partition_by,
                            [folder], note)

    def create(self, df: DataFrame, partition_by=(), operation: str = "CREATE", grouped: bool = False) -> bool:
        """Store ``df`` as version 0 unless the table exists; True if written."""
        if self.exists() and self.latest_version() is not None:
            return False
        self.write_version(df, operation, partition_by, grouped=grouped)
        return True

    def replace(self, df: DataFrame, partition_by=(), read_version=None, grouped: bool = False) -> int:
        """Replace rows and schema; the input may be read from this table."""
        return self.write_version(df, "REPLACE", partition_by, read_version, grouped=grouped)

    def delete_where(self, predicate) -> int:
        """Remove rows whose predicate is TRUE; FALSE and NULL rows stay.

        On a partitioned table only the partitions holding matching rows are
        rewritten (found with one filtered scan; one row per such
        partition reaches the driver); the others keep their files.
        A delete that matches nothing still records a new version.
        """
        e = self.entry()
        parts = list(e["partition_by"] or [])
        matches = F.coalesce(predicate, F.lit(False))
        if not parts:
            return self.write_version(self.read().where(~matches), "DELETE", (), e["version"])
        touched = self._folders_with(matches)
        if not touched:
            return self._commit(e["version"] + 1, "DELETE", e["version"], e["num_rows"],
                                T.StructType.fromJson(json.loads(e["schema_json"])), parts,
                                list(e["paths"]))
        return self._replace_folders(self._read_folders(e, touched).where(~matches), touched, "DELETE", grouped=True)

    def append(self, df: DataFrame, note: str | None = None, add_columns: bool = False) -> int:
        """Add rows as a new version that reuses every earlier data folder.

        With ``add_columns``, columns of ``df`` that the table lacks are added at
        its end, and earlier rows hold NULL there.
        """
        e = self.entry()
        schema = self.schema()
        if add_columns:
            known = {name.lower() for name in schema.names}
            schema = T.StructType(schema.fields + [f for f in df.schema.fields if f.name.lower() not in known])
        parts = list(e["partition_by"] or [])
        version = e["version"] + 1
        folder = f"{VERSION_KEY}={version}"
        self._made.add(folder)
        aligned = df.select(*[column(f.name).cast(f.dataType) for f in schema.fields])
        write_parquet(_balanced(aligned, parts), f"{self.root}/{folder}", parts)
        added = self._count_written([folder], schema, parts)
        return self._commit(version, "APPEND", e["version"], e["num_rows"] + added, schema,
                            parts, list(e["paths"]) + [folder], note)

    def rebuild_partitions(self, df: DataFrame, touched: list[dict],
                           operation: str = "REPLACE PARTITIONS", note: str | None = None,
                           grouped: bool = False) -> int:
        """Replace only the partitions listed in ``touched`` with the rows of ``df``.

        ``df`` holds the complete new content of those partitions. The other
        partitions keep pointing at their existing files, which are not
        rewritten.
        """
        if not self.entry()["partition_by"]:
            raise VersionError("partition rebuild needs a partitioned table")
        listed = F.lit(False)
        for values in touched:
            same = F.lit(True)
            for column, value in values.items():
                same = same & F.col(column).eqNullSafe(F.lit(value))
            listed = listed | same
        return self._replace_folders(df, self._folders_with(listed), operation, note, grouped)

    def _folders_with(self, condition) -> list[str]:
        """Partition folders of the latest version that hold rows meeting ``condition``."""
        folder = F.regexp_extract("_metadata.file_path", f"({VERSION_KEY}=[0-9]+/.*)/[^/]*$", 1)
        rows = self.read(with_file_metadata=True).where(condition).select(folder.alias("folder")).distinct()
        return sorted(unquote(r.folder) for r in rows.collect())

    def _replace_folders(self, df: DataFrame, replaced: list[str], operation: str, note: str | None = None,
                         grouped: bool = False) -> int:
        """Write ``df`` in the place of some partition folders; the others keep their files.

        ``grouped`` rows are written as they are dealt to tasks already.
        """
        e = self.entry()
        parts = list(e["partition_by"])
        schema = T.StructType.fromJson(json.loads(e["schema_json"]))
        folder = f"{VERSION_KEY}={e['version'] + 1}"
        self._made.add(folder)
        aligned = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        write_parquet(aligned if grouped else _balanced(aligned, parts), f"{self.root}/{folder}", parts)
        gone = set(replaced)
        folders = [p for p in self._partition_folders([*e["paths"], folder], len(parts)) if p not in gone]
        rows = (e["num_rows"] - self._count_written(replaced, schema, parts)
                + self._count_written([folder], schema, parts))
        return self._commit(e["version"] + 1, operation, e["version"], rows, schema, parts, folders, note)

    def changed_partitions(self, since: int) -> list[dict]:
        """The partition values, as text, whose files differ between version ``since`` and the latest one."""
        new, old = self.entry(), self.entry(since)
        depth = len(new["partition_by"])
        changed = set(self._partition_folders(new["paths"], depth)) ^ set(self._partition_folders(old["paths"], depth))
        found = {tuple(unquote(x) for x in folder.split("/")[1:]) for folder in changed}
        pairs = ([x.split("=", 1) for x in values] for values in sorted(found))
        return [{k: None if v == "__HIVE_DEFAULT_PARTITION__" else v for k, v in values} for values in pairs]

    # -- upkeep ------------------------------------------------------------
    def compact(self, file_bytes: int = 256 << 20) -> int:
        """Store partitions that lie in needlessly many files again, in files of about ``file_bytes``.

        The result is a new version with the same rows. The version before it
        stays readable, older ones do not. Partitions that lie in few
        files keep them. One row per partition reaches the driver.
        """
        e = self.entry()
        parts = list(e["partition_by"] or [])
        if not parts:
            raise VersionError("merging files needs a partitioned table")
        place = F.regexp_extract("_metadata.file_path", f"{VERSION_KEY}=[0-9]+/(.*)/[^/]*$", 1)
        stored = self.read(with_file_metadata=True).select("_metadata", place.alias("place"))
        listed = partition_inventory(stored, ["place"]).withColumn(
            "files", F.ceil(F.col("NUM_BYTES") / file_bytes)).where("NUM_FILES > files").collect()
        folders: dict[str, list[str]] = {unquote(row.place): [] for row in listed}
        for folder in self._partition_folders(e["paths"], len(parts)):
            folders.get(folder.split("/", 1)[1], []).append(folder)
        # A task reads some files of one partition and writes one, so no rows are shuffled or sorted.
        rows = self._read_folders(e, [])
        for row in listed:
            rows = rows.unionByName(self._read_folders(e, folders[unquote(row.place)]).coalesce(row.files))
        return self._replace_folders(rows, sum(folders.values(), []), "COMPACT", grouped=True)

    def remove_outdated(self) -> list[str]:
        """Delete the data that only outdated versions use, as far as this object wrote it.

        Returns the folders of outdated data that earlier runs wrote. These stay,
        for whoever looks after the storage. Nothing that a readable version names
        is touched, so that this can stop and start again at any time.
        """
        oldest, folders = self._oldest(), {True: set(), False: set()}
        for e in self._entries():
            folders[e["version"] >= oldest].update(self._partition_folders(e["paths"], len(e["partition_by"])))
        outdated = sorted(folders[False] - folders[True])
        for folder in outdated:
            if folder.split("/")[0] in self._made:
                remove_dir(self.spark, f"{self.root}/{folder}")
        return [f for f in outdated if f.split("/")[0] not in self._made]

    def _partition_folders(self, folders: list[str], depth: int) -> list[str]:
        """``folders`` with each version's folder resolved into its partition folders."""
        for level in range(depth):
            folders = [f"{p}/{name}" if name else p for p in folders
                       for name in ([n for n in list_dir(self.spark, f"{self.root}/{p}") if "=" in n]
                                    if p.count("/") == level else [""])]
        return folders


def _balanced(df: DataFrame, partition_by) -> DataFrame:
    """Group rows by output partition so each task writes few partition folders."""
    if partition_by:
        # A rebalance keeps one partition value per task where it fits and
        # lets adaptive execution split a hot partition over several tasks.
        return df.hint("rebalance", *partition_by)
    return df


def require_versioned(spark: SparkSession, root: str) -> VersionedTable:
    """Open a versioned table; a plain folder without history is refused untouched."""
    t = VersionedTable(spark, root)
    if not t.exists():
        raise VersionError(f"{root} is not a versioned table (no history); nothing changed")
    return t
