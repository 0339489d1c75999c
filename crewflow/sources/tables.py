"""Schemas and readers for the dispatch tables.

Every table is read with an explicit schema, so a file with a drifted type
fails at the scan instead of deep inside a job, and no job pays for schema
inference. Each table lives at ``<tables_dir>/<name>.parquet``, which may be a
single Parquet file or a folder of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _S, _TS, _D, _I = (T.LongType(), T.StringType(), T.TimestampType(),
                       T.DoubleType(), T.IntegerType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


JOBS = _schema(("id", _L), ("customer_name", _S), ("location", _S),
               ("required_skill", _S), ("status", _S),
               ("assigned_technician_id", _L), ("time_window_start", _TS),
               ("created_seq", _L))

TECHNICIANS = _schema(("id", _L), ("name", _S), ("location", _S),
                      ("skills", _S), ("created_seq", _L))

JOB_REQUESTS = _schema(("seq", _L), ("ts", _TS), ("customer_name", _S),
                       ("location", _S), ("required_skill", _S))

TECHNICIAN_REQUESTS = _schema(("seq", _L), ("ts", _TS), ("name", _S),
                              ("location", _S), ("skills", _S))

COMMANDS = _schema(("seq", _L), ("ts", _TS), ("job_id", _L), ("action", _S),
                   ("technician_id", _L))

POSITIONS = _schema(("seq", _L), ("ts", _TS), ("technician_id", _L),
                    ("lat", _D), ("lon", _D), ("source", _S),
                    ("accuracy_m", _D))

TOGGLES = _schema(("seq", _L), ("ts", _TS), ("user_id", _L), ("facet", _S),
                  ("item", _S))

JOB_CHANGES = _schema(("seq", _L), ("ts", _TS), ("id", _L),
                      ("customer_name", _S), ("location", _S),
                      ("required_skill", _S), ("status", _S),
                      ("assigned_technician_id", _L),
                      ("time_window_start", _TS))

API_CAPTURES = _schema(("capture_id", _L), ("captured_at", _TS),
                       ("endpoint", _S), ("http_status", _I), ("body", _S))

NEW_JOB_COMMANDS = _schema(("seq", _L), ("ts", _TS), ("created_seq", _L),
                           ("action", _S), ("technician_id", _L))

JOB_SITES = _schema(("job_id", _L), ("lat", _D), ("lon", _D))

SCHEMAS: dict[str, T.StructType] = {
    "jobs": JOBS,
    "technicians": TECHNICIANS,
    "job_requests": JOB_REQUESTS,
    "technician_requests": TECHNICIAN_REQUESTS,
    "commands": COMMANDS,
    "positions": POSITIONS,
    "toggles": TOGGLES,
    "job_changes": JOB_CHANGES,
    "api_captures": API_CAPTURES,
    "job_sites": JOB_SITES,
    "new_job_commands": NEW_JOB_COMMANDS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one dispatch table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_stream(spark: SparkSession, tables_dir: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one dispatch table with its declared schema.

    The path is given as a one-name brace glob, which matches exactly that
    name whether it is a single file or a folder of files; the file source
    rejects a bare single-file path.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{tables_dir.rstrip('/')}/{{{name}.parquet}}")


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, d).jobs``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        return read_stream(self.spark, self.tables_dir, name, max_files_per_trigger)
