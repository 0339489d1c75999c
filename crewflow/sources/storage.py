"""Writers for job outputs: table versions, quarantines and reports.

Parquet files cannot be updated in place, so every job that changes a table
writes a complete new version to a new folder and reads it back from there.
Reading back cuts the lineage: later steps and retries after a lost executor
start from the written files, not from a re-run of the whole plan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_version(df: DataFrame, folder: str, partitions: int | None = None) -> DataFrame:
    """Write ``df`` as one complete table version at ``folder`` and read it back.

    Spark's commit protocol publishes the folder only when every task has
    committed, so a stopped run leaves no partial version behind, and a rerun
    into the same folder replaces it instead of appending.
    """
    out = df.coalesce(partitions) if partitions else df
    out.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def write_report(df: DataFrame, folder: str) -> DataFrame:
    """Write a report or quarantine table; it behaves like ``write_version``."""
    return write_version(df, folder)


def load_table(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Read a table version, or an empty table of ``schema`` if nothing is there yet."""
    try:
        return spark.read.schema(schema).parquet(folder)
    except AnalysisException:
        return spark.createDataFrame([], schema)
