"""Change-feed, position and integrity jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crewflow.operators import changes, map_tiles, positions, quality, visits
from crewflow.plans import params
from crewflow.session import new_output_dir
from crewflow.sources.storage import write_report, write_version
from crewflow.sources.tables import Tables


def merge_job_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the change feed into the snapshot and publish the merged jobs table."""
    t = Tables(spark, tables_dir)
    return write_version(changes.merge_job_changes(t.jobs, t.job_changes),
                         new_output_dir(spark, "jobs_merged"))


def jobs_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every job's state at the fixed past instant, from snapshot and feed."""
    t = Tables(spark, tables_dir)
    return changes.jobs_as_of(t.jobs, t.job_changes, params.JOBS_AS_OF)


def invalid_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job changes whose status move breaks the lifecycle."""
    t = Tables(spark, tables_dir)
    return changes.invalid_transitions(t.jobs, t.job_changes)


def integrity_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate ids, orphan technicians and missing values; report and quarantine."""
    t = Tables(spark, tables_dir)
    report = write_report(quality.integrity_violations(t.jobs, t.technicians),
                          new_output_dir(spark, "integrity_violations"))
    write_report(quality.offending_rows(t.jobs, report, "jobs"),
                 new_output_dir(spark, "quarantine/jobs"))
    write_report(quality.offending_rows(t.technicians, report, "technicians"),
                 new_output_dir(spark, "quarantine/technicians"))
    return report


def latest_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each technician's newest usable coordinates."""
    t = Tables(spark, tables_dir)
    return positions.latest_positions(t.technicians, t.positions)


def clean_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The position log without copies, unusable fixes and unknown technicians."""
    t = Tables(spark, tables_dir)
    return positions.clean_positions(t.technicians, t.positions)


def silent_technicians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Technicians without a clean position for a day before the report instant."""
    t = Tables(spark, tables_dir)
    return positions.silent_technicians(t.technicians, t.positions,
                                        params.SILENCE_AS_OF, params.SILENCE_HOURS)


def technician_travel_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pings and kilometres travelled per technician and UTC day."""
    t = Tables(spark, tables_dir)
    return positions.technician_travel_daily(t.technicians, t.positions)


def map_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open jobs and technicians per web-map tile at every zoom level."""
    t = Tables(spark, tables_dir)
    return map_tiles.map_view(t.jobs, t.technicians, t.positions, t.job_sites)


def pending_backlog_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending jobs at the end of each UTC day since the snapshot."""
    t = Tables(spark, tables_dir)
    return changes.pending_backlog_daily(t.jobs, t.job_changes, params.SNAPSHOT_AS_OF.date())


def jobs_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every job with its period of validity; written as a table."""
    t = Tables(spark, tables_dir)
    return write_version(changes.jobs_history(t.jobs, t.job_changes), new_output_dir(spark, "jobs_history"))


def site_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When technicians arrived at and left the job sites, from their pings on the day of each job."""
    t = Tables(spark, tables_dir)
    return visits.site_visits(t.jobs, t.technicians, t.positions, t.job_sites)
