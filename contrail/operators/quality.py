"""Data-quality operators: NULL profiles and row counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_count(df: DataFrame) -> DataFrame:
    """One row with the number of rows (NUM_ROWS)."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("NUM_ROWS"))


def null_group_count(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """For each column, one row (COLUMN_NAME, NUM_ROWS) counting its NULLs, or no row if none.

    Gives what grouping the NULL rows on the column gives, for all columns in
    a single scan.
    """
    counts = df.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in columns])
    return _unpivot(counts, columns, "NUM_ROWS").where(F.col("NUM_ROWS") > 0)


def column_null_profile(df: DataFrame) -> DataFrame:
    """NULL count and row count for every column, in one scan."""
    cols = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count(F.when(F.col(c).isNull(), 1)).alias(f"_n{i}") for i, c in enumerate(cols)],
    )
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("COLUMN_NAME"), F.col(f"_n{i}").alias("NULL_ROWS"))
        for i, c in enumerate(cols)
    ])).alias("_r")
    return counts.select(rows, "_total").select(
        "_r.COLUMN_NAME", F.col("_r.NULL_ROWS").cast("bigint").alias("NULL_ROWS"),
        F.col("_total").cast("bigint").alias("TOTAL_ROWS"),
    )


def _unpivot(one_row: DataFrame, columns: Sequence[str], value: str) -> DataFrame:
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("COLUMN_NAME"), F.col(c).cast("bigint").alias(value))
        for c in columns
    ])).alias("_r")
    return one_row.select(rows).select("_r.COLUMN_NAME", f"_r.{value}")


def column_null_profile_sql(table: str, columns: Sequence[str]) -> str:
    """Reference SQL (DuckDB dialect) for ``column_null_profile`` over ``table``."""
    return " UNION ALL ".join(
        f"SELECT '{c}' AS COLUMN_NAME, count(*) FILTER ({c} IS NULL) AS NULL_ROWS, "
        f"count(*) AS TOTAL_ROWS FROM {table}"
        for c in columns
    )
