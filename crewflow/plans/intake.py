"""Intake jobs: validating create calls, numbering them, appending rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crewflow.operators import forecasting, intake, locating
from crewflow.session import new_output_dir
from crewflow.sources.storage import write_report, write_version
from crewflow.sources.tables import Tables


def validate_job_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accept (200) or reject (422) each create-job call, naming what it misses."""
    return intake.validate_job_requests(Tables(spark, tables_dir).job_requests)


def validate_technician_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accept (200) or reject (422) each create-technician call."""
    return intake.validate_technician_requests(Tables(spark, tables_dir).technician_requests)


def allocate_job_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New job ids for the valid create-job calls, gap-free, in arrival order."""
    t = Tables(spark, tables_dir)
    return intake.allocate_job_ids(t.jobs, t.job_requests)


def duplicate_job_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated create-job calls with identical content."""
    return intake.duplicate_job_requests(Tables(spark, tables_dir).job_requests)


def job_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the valid create-job calls as pending jobs; quarantine the rest.

    The result depends only on the snapshot and the calls, so a rerun or a
    resumed run writes the same table; each run publishes a complete new
    version, never an append to an earlier one.
    """
    t = Tables(spark, tables_dir)
    write_report(intake.rejected_requests(t.job_requests, intake.JOB_PARAMETERS),
                 new_output_dir(spark, "quarantine/job_requests"))
    return write_version(intake.job_intake(t.jobs, t.job_requests), new_output_dir(spark, "jobs"))


def technician_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the valid create-technician calls; quarantine the rest."""
    t = Tables(spark, tables_dir)
    write_report(intake.rejected_requests(t.technician_requests, intake.TECHNICIAN_PARAMETERS),
                 new_output_dir(spark, "quarantine/technician_requests"))
    return write_version(intake.technician_intake(t.technicians, t.technician_requests),
                         new_output_dir(spark, "technicians"))


def double_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jobs that repeat the job just before them by id: double submissions."""
    return intake.double_submissions(Tables(spark, tables_dir).jobs)


def locate_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinates of every job, also new ones, with what they are based on; written as the completed sites table."""
    t = Tables(spark, tables_dir)
    return write_version(locating.locate_jobs(t.jobs, intake.new_jobs(t.jobs, t.job_requests), t.job_sites),
                         new_output_dir(spark, "job_sites"))


def demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New jobs to expect per skill on each of the next seven days; a report compares last week's error."""
    demand = write_version(forecasting.daily_demand(Tables(spark, tables_dir).job_requests),
                           new_output_dir(spark, "daily_demand"))
    write_report(forecasting.forecast_error(demand), new_output_dir(spark, "forecast_error"))
    return forecasting.forecast_week(demand)
