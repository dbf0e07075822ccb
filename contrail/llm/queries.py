"""Ready-to-run corpus jobs, each taking ``(spark, tables_dir)``.

``tables_dir`` holds ``documents``, ``pages``, ``benchmark`` and ``labels`` as
``<name>.parquet``. Jobs that cut lineage write under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.divergence import source_divergence
from contrail.llm.extraction import with_main_text
from contrail.llm.fertility import fertility_rules
from contrail.llm.licenses import license_scan
from contrail.llm.lines import repeated_lines
from contrail.llm.packing import pack
from contrail.llm.resampling import importance_sample
from contrail.llm.sharding import shuffled_shards
from contrail.llm.simhash import near_duplicates
from contrail.llm.tiling import leaked_items
from contrail.llm.token_counts import with_token_counts


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer_fertility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts, tokenizer measures and the verdict of the quality rules per document."""
    return fertility_rules(_table(spark, tables_dir, "documents"))


def packed_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training windows."""
    return pack(_table(spark, tables_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicates(_table(spark, tables_dir, "documents"))


def quality_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents drawn for their likeness to good text, with their log importance."""
    return importance_sample(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"),
                             name="log_importance").select("doc_id", "log_importance")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the matching tiles."""
    return leaked_items(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def line_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of every document: the earliest equal or nearly equal line, and its links."""
    return repeated_lines(_table(spark, tables_dir, "documents"))


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices found in every document."""
    return license_scan(_table(spark, tables_dir, "documents"))


def unigram_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and tokens of every document."""
    return with_token_counts(_table(spark, tables_dir, "documents"))


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return with_main_text(_table(spark, tables_dir, "pages").select("page_id", "url", "html")).withColumn(
        "n_chars", F.length("text").cast("long"))


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 16) -> DataFrame:
    """The shard and place of every document after a full shuffle.

    ``size`` is the bytes of the text and one more. Row counts of shards differ
    by one at most (``law`` is ``rows``), so there is no ``grown_shard``.
    """
    rows = shuffled_shards(_table(spark, tables_dir, "documents"), shards)
    text = F.coalesce("text", F.lit(""))
    return rows.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the sources of each language differ in words, and the words that each favours."""
    return source_divergence(_table(spark, tables_dir, "documents"))
