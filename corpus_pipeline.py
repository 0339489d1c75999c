"""From raw documents to training shards: filter, de-duplicate, decontaminate, mix and shard.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame. ``run``
writes each result as Parquet and gives it to the next stage, so a failed run
loses one stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crewflow.llm import decontamination, mixing, near_duplicates, quality_rules, sharding
from crewflow.session import new_output_dir
from crewflow.sources.tables import table_path

SHARDS = 40


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the rules or are anomalous by their statistics."""
    return quality_rules.keep_good(docs, spark.read.parquet(table_path(tables_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a passage of a benchmark item."""
    tests = decontamination.TestSet(spark.read.parquet(table_path(tables_dir, "benchmark")))
    return decontamination.without_passages(docs, tests)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and thin documents so that the sources meet their target weights."""
    return mixing.mix(docs)


def put_into_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Shard and slot of every document of the mix."""
    return sharding.shard_documents(docs, SHARDS)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_passages", drop_benchmark_passages),
    ("source_mix", mix_sources),
    ("shards", put_into_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    folder = new_output_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
