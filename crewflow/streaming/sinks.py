"""Batch-keyed sinks for ``foreachBatch``: exactly-once writes and upsert logs.

Every micro-batch writes to ``<root>/batch_id=<n>`` with overwrite. A batch
that is re-run after a failure or a restart has the same id and the same
input, so it replaces its own earlier attempt instead of adding to it.

An upsert log is such a folder of keyed rows: the current table is, per
key, the row from the highest batch. Reading it is a partial ``max_by``
aggregation, and a batch reads only the batches before it (partition
pruning on ``batch_id``), so a re-run never sees its own output.

So that reading the current table does not grow with the age of the
stream, an ``UpsertLog`` compacts itself every ``compact_every`` batches:
it writes the current table through batch ``n`` to
``<root>_compacted/through=<n>`` and records ``n`` in ``<root>_marks``.
Readers start from the newest compaction before them and add only the
batches after it. A compaction depends only on batches up to ``n``, so
re-running it rewrites the same rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch_id"
_THROUGH = "through"


def _files(df: DataFrame) -> DataFrame:
    # Evens out the files without narrowing the stages before the write.
    return df.hint("rebalance")


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows, replacing any earlier attempt of it."""
    _files(df).write.mode("overwrite").parquet(f"{root}/{BATCH}={int(batch_id)}")


def _with_batch(schema: T.StructType, name: str = BATCH) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(name, T.LongType(), True)])


def _read_or_empty(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(root)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def read_batches(spark: SparkSession, root: str, schema: T.StructType,
                 before: int | None = None, after: int | None = None) -> DataFrame:
    """Rows written to ``root`` by batches in ``(after, before)``.

    A root nothing was written to yet reads as an empty table.
    """
    df = _read_or_empty(spark, root, _with_batch(schema))
    if before is not None:
        df = df.where(F.col(BATCH) < F.lit(int(before)))
    if after is not None:
        df = df.where(F.col(BATCH) > F.lit(int(after)))
    return df


def latest_by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row written by the highest batch (the upserted table)."""
    values = [c for c in df.columns if c not in keys and c != BATCH]
    picked = F.max_by(F.struct(*values), F.col(BATCH)).alias("_row")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


class UpsertLog:
    """A keyed table kept as per-batch upserts plus periodic compactions."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, keys: list[str],
                 compact_every: int = 20):
        self.spark = spark
        self.root = root
        self.schema = schema
        self.keys = keys
        self.compact_every = compact_every

    def _last_compaction(self, before: int | None) -> int | None:
        marks = _read_or_empty(self.spark, f"{self.root}_marks",
                               T.StructType([T.StructField(_THROUGH, T.LongType(), True)]))
        if before is not None:
            # A compaction through n covers batches up to n, usable by batch n + 1 on.
            marks = marks.where(F.col(_THROUGH) < F.lit(int(before)))
        return marks.agg(F.max(_THROUGH)).first()[0]

    def current(self, before: int | None = None, base_before: int | None = None,
                only: DataFrame | None = None) -> DataFrame:
        """The table as of the batches before ``before`` (all batches if None).

        ``base_before`` limits which compaction may serve as the base. With
        ``only``, a table of keys, other rows are left out before any are shuffled.
        """
        def wanted(rows: DataFrame) -> DataFrame:
            return rows if only is None else rows.join(only, self.keys, "left_semi")

        through = self._last_compaction(before if base_before is None else base_before)
        recent = read_batches(self.spark, self.root, self.schema, before=before, after=through)
        if through is None:
            return latest_by_key(wanted(recent), self.keys)
        base = (self.spark.read.schema(self.schema)
                .parquet(f"{self.root}_compacted/{_THROUGH}={int(through)}")
                .withColumn(BATCH, F.lit(int(through)).cast("long")))
        return latest_by_key(wanted(base.unionByName(recent)), self.keys)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Upsert one batch's rows, compacting every ``compact_every`` batches."""
        write_batch(df, self.root, batch_id)
        if self.compact_every and (int(batch_id) + 1) % self.compact_every == 0:
            self.compact(batch_id)

    def compact(self, through: int) -> None:
        table = self.current(before=int(through) + 1, base_before=int(through))
        _files(table).write.mode("overwrite").parquet(f"{self.root}_compacted/{_THROUGH}={int(through)}")
        mark = self.spark.createDataFrame([(int(through),)], f"{_THROUGH} long")
        mark.write.mode("overwrite").parquet(f"{self.root}_marks/{_THROUGH}_mark={int(through)}")
