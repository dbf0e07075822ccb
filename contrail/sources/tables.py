"""Input tables and catalog-registered Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.session import list_dir, path_exists


#: How many partitions a task writes side by side before it sorts the rest of its rows; a year has twelve months.
OPEN_PARTITIONS = 16


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one delivered table, stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def register_views(spark: SparkSession, **frames: DataFrame) -> None:
    """Name DataFrames for SQL; a new registration replaces an older one."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)


def store_checked(df: DataFrame, failed: Column, folder: str) -> None:
    """Store checked rows in one pass: ``STORED_AS=quarantine`` for failing rows, else ``clean``."""
    outcome = F.when(failed, F.lit("quarantine")).otherwise(F.lit("clean"))
    df.withColumn("STORED_AS", outcome).write.mode("overwrite").partitionBy("STORED_AS").parquet(folder)


def read_checked(spark: SparkSession, folder: str, schema: T.StructType, stored_as: str) -> DataFrame:
    """The ``clean`` or ``quarantine`` rows below a folder of ``store_checked``; only their files are read."""
    stored = spark.read.schema(T.StructType([*schema, T.StructField("STORED_AS", T.StringType())]))
    return stored.parquet(folder).where(F.col("STORED_AS") == stored_as).select(*schema.names)


def write_parquet(df: DataFrame, folder: str, partition_by=(), mode: str = "overwrite") -> None:
    """Write rows as they are dealt to tasks, each task with some partitions open at once.

    Otherwise Spark sorts every task's rows by partition first, which takes
    memory for all of them.
    """
    conf, name = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(name)
    conf.set(name, str(OPEN_PARTITIONS))
    try:
        df.write.mode(mode).partitionBy(*partition_by).parquet(folder)
    finally:
        conf.set(name, before)


def create_parquet_table(
    spark: SparkSession,
    df: DataFrame,
    database: str,
    table: str,
    location: str,
    partition_by: list[str] | tuple[str, ...] = (),
) -> DataFrame:
    """Create a database and an external Parquet table at ``location`` unless present.

    Files are written only while the folder holds none, so existing files are
    never rewritten; the location is then registered in the catalog and its
    partitions made visible. Running again, or in a new session whose
    catalog has no entry yet, keeps the stored files and returns them.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    name = f"{database}.{table}"
    if not _has_data(spark, location):
        write_parquet(df, location, partition_by, "append")
    if not spark.catalog.tableExists(name):
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
        parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet{parts} "
            f"LOCATION '{location}'"
        )
        if partition_by:
            spark.catalog.recoverPartitions(name)
    return spark.table(name)


def _has_data(spark: SparkSession, location: str) -> bool:
    return path_exists(spark, location) and any(
        not n.startswith((".", "_")) or n == "_SUCCESS" for n in list_dir(spark, location)
    )


def partition_inventory(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Rows, data files and bytes per partition of a file-backed table.

    Uses the hidden ``_metadata`` column of file sources, so it reports the
    files Spark actually reads rather than a directory listing.
    """
    per_file = df.select(
        *partition_by,
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_size").alias("_size"),
    ).groupBy(*partition_by, "_file").agg(F.count(F.lit(1)).alias("_rows"), F.max("_size").alias("_size"))
    return per_file.groupBy(*partition_by).agg(
        F.sum("_rows").cast("bigint").alias("NUM_ROWS"),
        F.count(F.lit(1)).cast("bigint").alias("NUM_FILES"),
        F.sum("_size").cast("bigint").alias("NUM_BYTES"),
    )
