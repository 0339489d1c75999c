"""Named corpus jobs: ``(spark, tables_dir) -> DataFrame`` over whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewflow.llm import (decontamination, html_text, line_quality, mixing, packing, quality_rules, ranked_search,
                          sharding, warc)
from crewflow.llm.filter_audit import audit_documents
from crewflow.llm.near_duplicates import near_duplicate_groups
from crewflow.llm.repeated_text import remove_repeats
from crewflow.session import new_output_dir
from crewflow.sources.storage import write_version
from crewflow.sources.tables import table_path

SHARDS = 40
GOOD_SCORE = 0.3
FOLDS = 5
VOCABULARY = "word_bpe_49k.json"


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every web page, with its length in code points."""
    pages = _read(spark, tables_dir, "pages")
    return (pages.select("page_id", "url", html_text.extract_text(F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every web page to Zstandard archives, read them back and describe each record."""
    return warc.archive_round_trip(_read(spark, tables_dir, "pages"))


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule statistics of every document and whether the rules keep it."""
    verdicts = quality_rules.with_verdicts(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "labels"))
    return verdicts.select("doc_id", "statistics.*", "base_failed", "kept")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Put all documents into shards with even row counts, equal texts together."""
    return (sharding.shard_documents(_read(spark, tables_dir, "documents"), SHARDS)
            .withColumns({"law": F.lit("rows"), "grown_shard": F.lit(None).cast("int")}))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document is taken so that the sources meet their target weights."""
    return (mixing.with_copies(_read(spark, tables_dir, "documents"))
            .withColumn("taken", F.col("size") * F.col("copies")))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document belong to passages of ten words that a benchmark item has too."""
    tests = decontamination.TestSet(_read(spark, tables_dir, "benchmark"))
    return decontamination.digest(decontamination.find_passages(_read(spark, tables_dir, "documents"), tests))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the documents that share at least 80 % of their five-word shingles."""
    return near_duplicate_groups(_read(spark, tables_dir, "documents"))


def line_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels of four folds in five."""
    docs, labels = _read(spark, tables_dir, "documents"), _read(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0
    field = line_quality.train(docs, labels.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), line_quality.quality_score(F.col("text"), field)
                        .alias("score")).withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int")))


def repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the 100-byte strings that occurred before."""
    return (remove_repeats(_read(spark, tables_dir, "documents"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))


def best_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, by an index written to the work folder."""
    docs = _read(spark, tables_dir, "documents")
    index = write_version(ranked_search.build_index(docs), new_output_dir(spark, "search_index"))
    return ranked_search.best_documents(docs, index, _read(spark, tables_dir, "benchmark"))


def filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove in every order of running them, per language."""
    return audit_documents(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "labels"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens, by the vocabulary in the folder ``TOKENIZER_DIR``."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        pieces = packing.pack(_read(spark, tables_dir, "documents"), file.read())
    return pieces.select(F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
