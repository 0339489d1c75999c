"""Batch-keyed upsert logs: latest row per key, compaction, re-run batches."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from crewflow.streaming.sinks import UpsertLog

SCHEMA = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())])


def table(log, before=None):
    return sorted(tuple(r) for r in log.current(before=before).collect())


def test_upserts_compaction_and_reruns(spark):
    root = tempfile.mkdtemp(prefix="crewflow-log-", dir="/tmp") + "/log"
    log = UpsertLog(spark, root, SCHEMA, ["k"], compact_every=2)
    batches = [[(1, "a"), (2, "b")], [(2, "c")], [(3, "d"), (1, None)], [(2, "e")], [(4, "f")]]
    for batch_id, rows in enumerate(batches):
        log.write(spark.createDataFrame(rows, SCHEMA), batch_id)
    assert table(log) == [(1, None), (2, "e"), (3, "d"), (4, "f")]
    assert table(log, before=2) == [(1, "a"), (2, "c")]
    assert table(log, before=3) == [(1, None), (2, "c"), (3, "d")]
    # A re-run batch (with its compaction) replaces itself and changes nothing.
    log.write(spark.createDataFrame(batches[3], SCHEMA), 3)
    assert table(log) == [(1, None), (2, "e"), (3, "d"), (4, "f")]
    assert table(log, before=4) == [(1, None), (2, "e"), (3, "d")]


def test_rows_of_other_keys_are_left_out_before_the_shuffle(spark):
    log = UpsertLog(spark, tempfile.mkdtemp(prefix="crewflow-log-", dir="/tmp") + "/log", SCHEMA, ["k"], compact_every=2)
    for batch_id, rows in enumerate([[(1, "a"), (2, "b")], [(2, "c"), (None, "x")], [(3, "d"), (1, None)]]):
        log.write(spark.createDataFrame(rows, SCHEMA), batch_id)
    found = log.current(only=F.broadcast(spark.createDataFrame([(1,), (2,), (9,)], "k long")))
    assert sorted(map(tuple, found.collect())) == [(1, None), (2, "c")]
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert 0 <= plan.index("Aggregate") < plan.index("LeftSemi")
