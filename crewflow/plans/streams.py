"""Streaming jobs, run until the input present now is drained.

Each job starts its stream with an ``availableNow`` trigger over the tables
folder, waits for it to process every file present, and returns the
drained result. The same ``start_*`` functions in ``crewflow.streaming``
run continuously with any other trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crewflow.session import new_output_dir
from crewflow.streaming import silence, streams


def _run(query) -> None:
    query.awaitTermination()


def stream_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign job rows from the change feed as they arrive, against the technician roster."""
    out = new_output_dir(spark, "stream_assign")
    _run(streams.start_stream_assign(spark, tables_dir, out))
    return streams.read_stream_assign(spark, out)


def stream_assign_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer assign calls as they stream in, against the jobs and technicians snapshot."""
    out = new_output_dir(spark, "stream_assign_outcomes")
    _run(streams.start_stream_assign_outcomes(spark, tables_dir, out))
    return streams.read_stream_assign_outcomes(spark, out)


def stream_current_selections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep each dispatcher's filter selection current as clicks stream in."""
    out = new_output_dir(spark, "stream_current_selections")
    _run(streams.start_stream_current_selections(spark, tables_dir, out))
    return streams.read_stream_current_selections(spark, out)


def stream_latest_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain each technician's latest position as pings stream in."""
    out = new_output_dir(spark, "stream_latest_positions")
    _run(streams.start_stream_latest_positions(spark, tables_dir, out))
    return streams.read_stream_latest_positions(spark, tables_dir, out)


def stream_merge_job_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the jobs table current by upserting the change feed as it streams in."""
    out = new_output_dir(spark, "stream_merge_job_changes")
    _run(streams.start_stream_merge_job_changes(spark, tables_dir, out))
    return streams.read_stream_merge_job_changes(spark, tables_dir, out)


def stream_job_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create pending jobs from the create-job call stream."""
    out = new_output_dir(spark, "stream_job_intake")
    _run(streams.start_stream_job_intake(spark, tables_dir, out))
    return streams.read_stream_job_intake(spark, out)


def stream_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the command stream to jobs, dropping commands over an hour late."""
    out = new_output_dir(spark, "stream_lifecycle")
    _run(streams.start_stream_lifecycle(spark, tables_dir, out))
    streams.finish_stream_lifecycle(spark, tables_dir, out)
    return streams.read_stream_lifecycle(spark, tables_dir, out)


def stream_near_miss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert once when a still-pending job comes within thirty minutes of its start."""
    out = new_output_dir(spark, "stream_near_miss")
    _run(streams.start_stream_near_miss(spark, tables_dir, out))
    return streams.read_stream_near_miss(spark, out)


def stream_late_commands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The commands a streaming lifecycle run dropped as over an hour late."""
    out = new_output_dir(spark, "stream_lifecycle")
    _run(streams.start_stream_lifecycle(spark, tables_dir, out))
    streams.finish_stream_lifecycle(spark, tables_dir, out)
    return streams.read_stream_lifecycle_late(spark, out)


def stream_silence_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert once whenever a technician's device falls silent for a day, as the pings stream in."""
    out = new_output_dir(spark, "stream_silence_alerts")
    _run(silence.start_stream_silence_alerts(spark, tables_dir, out))
    return silence.read_stream_silence_alerts(spark, out)
