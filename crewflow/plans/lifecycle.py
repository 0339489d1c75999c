"""Lifecycle jobs: command hygiene, per-action updates and the full replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewflow.operators import intake, lifecycle
from crewflow.operators import service_levels as service
from crewflow.plans import params
from crewflow.session import new_output_dir
from crewflow.sources.storage import write_report, write_version
from crewflow.sources.tables import Tables


def distinct_commands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The command log without redelivered copies."""
    return lifecycle.distinct_commands(Tables(spark, tables_dir).commands)


def validate_commands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check each command for missing fields; quarantine the ones with a problem."""
    t = Tables(spark, tables_dir)
    bad = (lifecycle.distinct_commands(t.commands).withColumn("problem", lifecycle.command_problem())
           .where(F.col("problem").isNotNull()))
    write_report(bad, new_output_dir(spark, "quarantine/commands"))
    return lifecycle.validate_commands(t.commands)


def command_volume_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commands per UTC day and action."""
    return lifecycle.command_volume_daily(Tables(spark, tables_dir).commands)


def late_commands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commands more than an hour behind the event-time high-water mark."""
    return lifecycle.late_commands(Tables(spark, tables_dir).commands, params.LATE_AFTER_HOURS)


def start_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start the assigned jobs named by start calls."""
    t = Tables(spark, tables_dir)
    return lifecycle.start_jobs(t.jobs, t.commands)


def complete_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete the in-progress jobs named by complete calls."""
    t = Tables(spark, tables_dir)
    return lifecycle.complete_jobs(t.jobs, t.commands)


def cancel_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancel the unfinished jobs named by cancel calls."""
    t = Tables(spark, tables_dir)
    return lifecycle.cancel_jobs(t.jobs, t.commands)


def manual_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Give pending jobs to the technician of their earliest valid manual-assign call."""
    t = Tables(spark, tables_dir)
    return lifecycle.manual_assign(t.jobs, t.technicians, t.commands)


def reassign_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Move assigned jobs to the technician of their latest valid reassign call."""
    t = Tables(spark, tables_dir)
    return lifecycle.reassign_jobs(t.jobs, t.technicians, t.commands)


def _replayed(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    t = Tables(spark, tables_dir)
    return lifecycle.replay(t.jobs, t.technicians, t.commands)


def replay_final_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the command log over the snapshot; publish the outcomes and the new jobs table.

    Commands with code 422 also go to a quarantine folder.
    """
    final, outcomes = _replayed(spark, tables_dir)
    written = write_version(outcomes, new_output_dir(spark, "replay_outcomes"))
    write_report(written.where(F.col("code") == 422), new_output_dir(spark, "quarantine/replay_commands"))
    return write_version(final, new_output_dir(spark, "jobs"))


def replay_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The response code of every command when the log is replayed in seq order."""
    _, outcomes = _replayed(spark, tables_dir)
    return outcomes.drop("ts")


def replay_code_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay outcomes per action and code."""
    _, outcomes = _replayed(spark, tables_dir)
    return lifecycle.replay_code_summary(outcomes)


def job_cycle_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For jobs completed in the replay: time from assignment and start to completion."""
    _, outcomes = _replayed(spark, tables_dir)
    return lifecycle.job_cycle_times(outcomes)


def rejected_request_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty jobs drawing the most rejected commands in the replay."""
    _, outcomes = _replayed(spark, tables_dir)
    return lifecycle.rejected_request_hotspots(outcomes, params.HOTSPOT_TOP)


def replay_daily_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay response codes per UTC day, to watch rejection rates over time."""
    _, outcomes = _replayed(spark, tables_dir)
    return lifecycle.replay_daily_outcomes(outcomes)


def technician_utilisation_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jobs each technician started and completed per UTC day in the replay."""
    _, outcomes = _replayed(spark, tables_dir)
    return lifecycle.technician_utilisation_daily(outcomes)


def rebuild_from_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The jobs table after every logged call, new jobs and technicians included.

    Publishes the jobs and technicians tables and the outcome of every
    command; commands with code 422 also go to a quarantine folder.
    """
    t = Tables(spark, tables_dir)
    technicians = write_version(intake.technician_intake(t.technicians, t.technician_requests),
                                new_output_dir(spark, "technicians"))
    final, outcomes = lifecycle.rebuild_from_calls(t.jobs, intake.new_jobs(t.jobs, t.job_requests), technicians,
                                                   t.commands, t.new_job_commands)
    written = write_version(outcomes, new_output_dir(spark, "call_outcomes"))
    write_report(written.where(F.col("code") == 422), new_output_dir(spark, "quarantine/calls"))
    return write_version(final, new_output_dir(spark, "jobs"))


def assignment_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per job created after the snapshot: time from its create call to its first accepted assign."""
    t = Tables(spark, tables_dir)
    return lifecycle.assignment_latency(intake.new_jobs(t.jobs, t.job_requests), t.job_requests,
                                        intake.technician_intake(t.technicians, t.technician_requests),
                                        t.new_job_commands)


def service_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usual and slow completion times per skill, location and day; the daily parts are written for later reports."""
    _, outcomes = _replayed(spark, tables_dir)
    parts = service.daily_parts(lifecycle.job_cycle_times(outcomes), Tables(spark, tables_dir).jobs)
    return service.service_levels(write_version(parts, new_output_dir(spark, "service_level_parts")))
