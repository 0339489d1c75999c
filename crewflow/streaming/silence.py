"""Alerts about devices that fall silent, as the pings stream in.

An alert is raised because nothing arrives, so it cannot wait for the device's
next ping. The clock is the greatest ``ts`` of any ping so far. Pings may be up
to an hour behind it. Those that are wait until the clock is an hour past
them. Then nothing can come before them any more, and each device's pings are taken in order of time.

Between micro-batches the stream keeps the clock, the waiting pings of the last
hour and each device's last ping. All are written under the batch's number, so
a batch that is run again after a stop replaces its own output. Files must
land in the order their pings arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from crewflow.operators.ordering import neighbour_in_group, running_max
from crewflow.operators.positions import clean_positions
from crewflow.session import ensure_checkpoint_dir
from crewflow.sources.tables import read_stream, read_table
from crewflow.streaming import sinks
from crewflow.streaming.streams import COMPACT_EVERY, batch_writer, persisted

HOUR = 3_600_000_000
SILENCE_HOURS, LATE_HOURS = 24, 1

# Times are microseconds since 1970.
_PINGS = T.StructType([T.StructField("technician_id", T.LongType()), T.StructField("at", T.LongType())])
_CLOCK = T.StructType([T.StructField("key", T.IntegerType()), T.StructField("clock", T.LongType())])
_ALERTS = T.StructType([T.StructField("technician_id", T.LongType()), T.StructField("last_at", T.LongType()),
                        T.StructField("back_at", T.LongType())])


def _logs(spark: SparkSession, out_dir: str) -> tuple[sinks.UpsertLog, sinks.UpsertLog, sinks.UpsertLog]:
    """The clock, each device's last ping, and the alerts."""
    return (sinks.UpsertLog(spark, f"{out_dir}/clock", _CLOCK, ["key"], COMPACT_EVERY),
            sinks.UpsertLog(spark, f"{out_dir}/last_pings", _PINGS, ["technician_id"], COMPACT_EVERY),
            sinks.UpsertLog(spark, f"{out_dir}/alerts", _ALERTS, ["technician_id", "last_at"], COMPACT_EVERY))


def _waiting(spark: SparkSession, out_dir: str, batch_id: int) -> DataFrame:
    rows = sinks.read_batches(spark, f"{out_dir}/waiting", _PINGS)
    return rows.where(F.col(sinks.BATCH) == batch_id).drop(sinks.BATCH)


def _silences(pings: DataFrame, silence: int) -> DataFrame:
    """Rows of ``_ALERTS`` for the pauses between neighbouring pings that last longer than ``silence``."""
    return (neighbour_in_group(pings, ["technician_id"], ["at"], "at", "last_at")
            .where(F.col("at") - F.col("last_at") > silence)
            .select("technician_id", "last_at", F.col("at").alias("back_at")))


def _silence_batch(spark: SparkSession, tables_dir: str, out_dir: str, silence: int, late: int):
    def process(batch: DataFrame, batch_id: int) -> None:
        clock_log, last_log, alert_log = _logs(spark, out_dir)
        before = clock_log.current(before=batch_id).agg(F.max("clock")).first()[0]
        newest = batch.agg(F.max(F.unix_micros("ts"))).first()[0]
        clock = max((time for time in (before, newest) if time is not None), default=None)
        if clock is None:
            return
        marked = running_max(batch.withColumn("at", F.unix_micros("ts")), "seq", "at", "high")
        mark = F.greatest("high", F.lit(before).cast("long")) - late
        on_time = marked.where(F.coalesce(F.col("at") >= mark, F.lit(True)))
        counted = (clean_positions(read_table(spark, tables_dir, "technicians"), on_time)
                   .select("technician_id", F.unix_micros("ts").alias("at")))
        pings = _waiting(spark, out_dir, batch_id - 1).unionByName(counted).checkpoint()
        settled = F.col("at") < clock - late
        sinks.write_batch(pings.where(~settled), f"{out_dir}/waiting", batch_id)
        last = last_log.current(before=batch_id).checkpoint()
        track = pings.where(settled).unionByName(last)
        now_last = track.groupBy("technician_id").agg(F.max("at").alias("at"))
        # A device is due once the clock has passed its silence and the time for late pings. It was due
        # before this batch if the clock had done so then already and no ping has come since.
        due = F.col("at") < clock - silence - late
        known = last.where(F.col("at") < before - silence - late) if before is not None else last.limit(0)
        fallen_silent = (now_last.where(due).join(known, ["technician_id", "at"], "left_anti")
                         .select("technician_id", F.col("at").alias("last_at"), F.lit(None).cast("long").alias("back_at")))
        alert_log.write(_silences(track, silence).unionByName(fallen_silent), batch_id)
        last_log.write(now_last.join(last, ["technician_id", "at"], "left_anti"), batch_id)
        clock_log.write(spark.createDataFrame([(0, clock)], _CLOCK), batch_id)
    return process


def start_stream_silence_alerts(spark: SparkSession, tables_dir: str, out_dir: str, trigger: dict | None = None,
                                max_files_per_trigger: int | None = None, silence_hours: int = SILENCE_HOURS,
                                late_hours: int = LATE_HOURS) -> StreamingQuery:
    """Alert once whenever a technician's device sends no usable ping for ``silence_hours``.

    A ping that is over ``late_hours`` behind the clock neither prevents nor
    ends a silence. An alert gets the time of the next ping when that comes.
    """
    ensure_checkpoint_dir(spark)
    pings = read_stream(spark, tables_dir, "positions", max_files_per_trigger).dropDuplicates(["seq"])
    process = _silence_batch(spark, tables_dir, out_dir, silence_hours * HOUR, late_hours * HOUR)
    return batch_writer(pings, out_dir, trigger).foreachBatch(persisted(process)).start()


def read_stream_silence_alerts(spark: SparkSession, out_dir: str, silence_hours: int = SILENCE_HOURS) -> DataFrame:
    """``technician_id, last_ts, back_ts`` of all alerts; the pings still waiting count as well."""
    clock_log, last_log, alert_log = _logs(spark, out_dir)
    batch_id = sinks.read_batches(spark, f"{out_dir}/waiting", _PINGS).agg(F.max(sinks.BATCH)).first()[0]
    track = last_log.current()
    if batch_id is not None:
        track = track.unionByName(_waiting(spark, out_dir, batch_id))
    ended = _silences(track, silence_hours * HOUR).checkpoint()
    alerts = alert_log.current().join(ended, ["technician_id", "last_at"], "left_anti").unionByName(ended)
    return alerts.select("technician_id", F.timestamp_micros("last_at").alias("last_ts"),
                         F.timestamp_micros("back_at").alias("back_ts"))
