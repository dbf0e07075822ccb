"""The corpus pipeline: from raw documents to packed training windows.

STAGES lists its steps in order. Each takes (spark, docs, tables_dir) and
returns what the next one works on; all but the last return the columns of
``documents``. ``run`` stores every step's result as Parquet and reads it
again, so that a lost executor costs the current step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.llm.lines import without_repeated_lines
from contrail.llm.packing import pack
from contrail.llm.resampling import importance_sample
from contrail.llm.simhash import one_of_each_group
from contrail.llm.tiling import without_leaks
from contrail.session import work_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def draw_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the documents that look like the good, non-toxic examples in ``labels``."""
    return importance_sample(docs, _table(spark, tables_dir, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes out lines that repeat an earlier line of any document, up to two edits."""
    return without_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each SimHash group."""
    return one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes out documents that hold an item of ``benchmark``, in any order of its parts."""
    return without_leaks(docs, _table(spark, tables_dir, "benchmark"))


def pack_windows(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenizes what is left and cuts it into windows of 2048 tokens."""
    return pack(docs)


STAGES = [
    ("quality classifier", draw_good_text),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_windows),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed windows of all documents that pass every stage."""
    docs, folder = _table(spark, tables_dir, "documents"), work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
