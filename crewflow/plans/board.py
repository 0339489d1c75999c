"""Dispatch-board jobs: lists, filters, board tables, facets and payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewflow.operators import board, facets
from crewflow.plans import params
from crewflow.session import new_output_dir
from crewflow.sources import payloads
from crewflow.sources.storage import write_report
from crewflow.sources.tables import Tables


def list_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All jobs with their six public columns, as the job list endpoint returns them."""
    return board.list_jobs(Tables(spark, tables_dir).jobs)


def list_technicians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All technicians with their four public columns."""
    return board.list_technicians(Tables(spark, tables_dir).technicians)


def lookup_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The jobs the command log refers to, by id."""
    t = Tables(spark, tables_dir)
    return board.lookup_jobs(t.jobs, t.commands, "job_id")


def assignable_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jobs an assign call would accept."""
    return board.assignable_jobs(Tables(spark, tables_dir).jobs)


def filter_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The board's three quick filters (all, unassigned, soon) at the snapshot instant."""
    return board.filter_jobs(Tables(spark, tables_dir).jobs, params.SNAPSHOT_AS_OF)


def unassigned_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jobs without a technician, in any status."""
    return board.unassigned_jobs(Tables(spark, tables_dir).jobs)


def near_miss_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending jobs starting within thirty minutes of the snapshot, or overdue."""
    return board.near_miss_jobs(Tables(spark, tables_dir).jobs, params.SNAPSHOT_AS_OF)


def near_miss_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-miss jobs per location."""
    return board.near_miss_by_location(Tables(spark, tables_dir).jobs, params.SNAPSHOT_AS_OF)


def job_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The board's job table in id order, status display-cased."""
    return board.job_board(Tables(spark, tables_dir).jobs)


def technician_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The board's technician table in id order."""
    return board.technician_board(Tables(spark, tables_dir).technicians)


def jobs_with_technician(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each job with its assigned technician's details."""
    t = Tables(spark, tables_dir)
    return board.jobs_with_technician(t.jobs, t.technicians)


def technician_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each technician's job ids in any status, with a count."""
    t = Tables(spark, tables_dir)
    return board.technician_jobs(t.technicians, t.jobs)


def job_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jobs per stored status value."""
    return board.job_status_counts(Tables(spark, tables_dir).jobs)


def jobs_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jobs per exact customer name, total and still open."""
    return board.jobs_by_customer(Tables(spark, tables_dir).jobs)


def technician_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Technician names for the filter dialog, in id order, namesakes kept."""
    return facets.technician_options(Tables(spark, tables_dir).technicians)


def namesake_technicians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names shared by several technicians, which make name filters ambiguous."""
    return facets.namesake_technicians(Tables(spark, tables_dir).technicians)


def facet_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct region and job-type values the filter dialog offers."""
    return facets.facet_values(Tables(spark, tables_dir).jobs)


def facet_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jobs passing the saved selection: two regions, two job types, two technicians' names."""
    t = Tables(spark, tables_dir)
    names = (t.technicians.where(F.col("id").isin(params.FACET_TECHNICIAN_IDS))
             .select("name"))
    return facets.facet_filter(t.jobs, t.technicians, params.FACET_REGIONS,
                               params.FACET_JOB_TYPES, names)


def current_selections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each dispatcher's current filter selection, rebuilt from the click log."""
    return facets.current_selections(Tables(spark, tables_dir).toggles)


def user_visible_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many jobs each dispatcher sees under their current selection."""
    t = Tables(spark, tables_dir)
    return facets.user_visible_jobs(t.toggles, t.jobs, t.technicians)


def export_board_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jobs and technicians as list-endpoint JSON; one folder of payloads per endpoint."""
    t = Tables(spark, tables_dir)
    out = payloads.board_payloads(t.jobs, t.technicians)
    folder = new_output_dir(spark, "payloads")
    payloads.write_payloads(out, folder)
    return out


def load_captured_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded job-list responses as job rows; broken bodies go to quarantine."""
    captures = Tables(spark, tables_dir).api_captures
    write_report(payloads.broken_captures(captures, payloads.JOBS_ENDPOINT),
                 new_output_dir(spark, "quarantine/api_captures_jobs"))
    return payloads.captured_jobs(captures)


def load_captured_technicians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded technician-list responses as rows; broken bodies go to quarantine."""
    captures = Tables(spark, tables_dir).api_captures
    write_report(payloads.broken_captures(captures, payloads.TECHNICIANS_ENDPOINT),
                 new_output_dir(spark, "quarantine/api_captures_technicians"))
    return payloads.captured_technicians(captures)


def technician_job_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jobs per technician in any status, as a count only."""
    t = Tables(spark, tables_dir)
    return board.technician_job_counts(t.technicians, t.jobs)
