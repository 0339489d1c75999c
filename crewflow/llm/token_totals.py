"""Token totals by source, language and tokenizer version, kept up to date by changes.

A change inserts a document, deletes it or revises its count. Each becomes a
signed difference, and a batch of changes a few rows of summed differences, so
an update never reads the corpus again. Totals are the sums over all batches.

A batch may be committed again, after a failure or because it was delivered
twice. Every attempt appends all of the batch's rows under a new name, with
their number. Readers take one complete attempt for each batch.
"""

from __future__ import annotations

import base64
import os
import uuid

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# How the rank files' vocabularies split text into pieces.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEYS = ["source", "lang", "tokenizer"]
COMMIT_SCHEMA = ("source string, lang string, tokenizer string, documents long, tokens long, "
                 "batch string, attempt string, parts long")

_ENCODINGS: dict[str, tiktoken.Encoding] = {}


def _encoding(name: str, ranks: bytes) -> tiktoken.Encoding:
    """The encoder of a rank file, built once for each Python process."""
    if name not in _ENCODINGS:
        pairs = (line.split() for line in ranks.splitlines() if line)
        _ENCODINGS[name] = tiktoken.Encoding(name, pat_str=SPLIT_PATTERN, special_tokens={}, mergeable_ranks={
            base64.b64decode(token): int(rank) for token, rank in pairs})
    return _ENCODINGS[name]


def token_count(text: Column, rank_file: str) -> Column:
    """Number of tokens of a text under a vocabulary of byte-pair ranks; 0 for null and empty texts.

    The driver reads the file, about a megabyte, and sends it along.
    """
    with open(rank_file, "rb") as opened:
        ranks = opened.read()
    name = os.path.basename(rank_file)

    @F.arrow_udf(T.LongType())
    def count(texts: pa.Array) -> pa.Array:
        encoding = _encoding(name, ranks)
        return pa.array([len(encoding.encode_ordinary(text)) if text else 0 for text in texts.to_pylist()], pa.int64())

    return count(text)


def differences(changes: DataFrame) -> DataFrame:
    """Summed differences per key from rows of ``KEYS, kind, tokens, old_tokens``.

    ``kind`` is insert, delete or revise. A delete takes ``tokens`` away, and a
    revision replaces ``old_tokens`` by ``tokens``. Null counts are 0, null keys
    are keys of their own, and rows of another kind change nothing.
    """
    kind = F.col("kind")
    tokens, old = (F.coalesce(name, F.lit(0)) for name in ("tokens", "old_tokens"))
    return (changes.where(kind.isin("insert", "delete", "revise"))
            .select(*KEYS, F.when(kind == "insert", 1).when(kind == "delete", -1).otherwise(0).alias("documents"),
                    F.when(kind == "insert", tokens).when(kind == "delete", -tokens).otherwise(tokens - old)
                    .alias("tokens"))
            .groupBy(*KEYS).agg(F.sum("documents").cast("long").alias("documents"),
                                F.sum("tokens").cast("long").alias("tokens")))


def commit(changes: DataFrame, folder: str, batch: str) -> None:
    """Add a batch of changes to the totals in ``folder``. Committing it again changes nothing."""
    summed = differences(changes).withColumn("parts", F.count(F.lit(1)).over(Window.partitionBy()))
    (summed.withColumns({"batch": F.lit(batch), "attempt": F.lit(uuid.uuid4().hex)})
     .select(*(field.split()[0] for field in COMMIT_SCHEMA.split(", "))).write.mode("append").parquet(folder))


def totals(spark: SparkSession, folder: str) -> DataFrame:
    """``source, lang, tokenizer, documents, tokens`` over all committed batches, without keys that are back at 0."""
    rows = spark.read.schema(COMMIT_SCHEMA).parquet(folder)
    complete = (rows.groupBy("batch", "attempt").agg(F.count(F.lit(1)).alias("found"), F.max("parts").alias("parts"))
                .where(F.col("found") == F.col("parts")).groupBy("batch").agg(F.min("attempt").alias("attempt")))
    return (rows.join(F.broadcast(complete), ["batch", "attempt"], "left_semi")
            .groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .where((F.col("documents") != 0) | (F.col("tokens") != 0)))
