"""Headered CSV files: reading with a given or inferred schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Reader options that keep values exactly as delivered: no trimming, quotes
# escaped by doubling, empty unquoted fields read as NULL, and timestamps with
# microseconds.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "mode": "PERMISSIVE",
}


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read headered CSV files; a given schema skips the inference pass over the data."""
    reader = spark.read.options(**CSV_OPTIONS)
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    return reader.csv(path)
