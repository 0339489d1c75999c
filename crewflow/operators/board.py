"""Dispatch-board views: lists, quick filters, board tables and summaries.

These are scans with projections and filters, so the filters are written
with bare columns against literals and reach the Parquet reader as pushed
filters, and the projections prune the columns read. The summaries are
partial aggregations, so a hot key (one large customer, one busy
technician) costs one row per map task before the shuffle.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewflow.functions import columns as C


def list_jobs(jobs: DataFrame) -> DataFrame:
    """All jobs with the six public columns, as stored."""
    return jobs.select(*C.PUBLIC_JOB_COLUMNS)


def list_technicians(technicians: DataFrame) -> DataFrame:
    """All technicians with the four public columns, as stored."""
    return technicians.select(*C.PUBLIC_TECHNICIAN_COLUMNS)


def lookup_jobs(jobs: DataFrame, ids: DataFrame, id_col: str = "job_id") -> DataFrame:
    """Jobs whose id appears in ``ids[id_col]``; ids without a job give nothing.

    The ids are reduced to distinct values first (a partial aggregation), so
    an id repeated millions of times is one row per map task when shuffled.
    """
    keys = ids.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id")).distinct()
    return list_jobs(jobs).join(keys, "id", "left_semi")


def assignable_jobs(jobs: DataFrame) -> DataFrame:
    """Jobs an assign call accepts: status exactly ``pending``."""
    return list_jobs(jobs.where(F.col("status") == C.PENDING))


def unassigned_jobs(jobs: DataFrame) -> DataFrame:
    """Jobs with no technician id, in any status."""
    return list_jobs(jobs.where(F.col("assigned_technician_id").isNull()))


def near_miss_jobs(jobs: DataFrame, as_of: datetime, minutes: int = C.NEAR_MISS_MINUTES) -> DataFrame:
    """Pending jobs starting by ``as_of + minutes``, overdue ones included."""
    return (jobs.where(C.is_near_miss(as_of, minutes))
            .select("id", "customer_name", "location", "required_skill", "time_window_start"))




def filter_job_ids(jobs: DataFrame, mode: str, as_of: datetime | None = None,
                   minutes: int = C.NEAR_MISS_MINUTES) -> DataFrame:
    """The jobs one board filter shows; an unknown mode shows every job."""
    if mode == "unassigned":
        return unassigned_jobs(jobs)
    if mode == "soon":
        if as_of is None:
            raise ValueError("the 'soon' filter needs as_of")
        return list_jobs(jobs.where(C.is_near_miss(as_of, minutes)))
    return list_jobs(jobs)


def filter_jobs(jobs: DataFrame, as_of: datetime, minutes: int = C.NEAR_MISS_MINUTES) -> DataFrame:
    """``(mode, id)`` for each job each quick filter shows, in one pass over jobs."""
    modes = F.array_compact(F.array(
        F.lit("all"),
        F.when(F.col("assigned_technician_id").isNull(), F.lit("unassigned")),
        F.when(C.is_near_miss(as_of, minutes), F.lit("soon"))))
    return jobs.select(F.explode(modes).alias("mode"), "id")


def job_board(jobs: DataFrame) -> DataFrame:
    """The board's job table in id order, with the display-cased status."""
    return (jobs.select("id", "customer_name", "required_skill", "location",
                        C.display_case("status").alias("status_label"))
            .orderBy("id"))


def technician_board(technicians: DataFrame) -> DataFrame:
    """The board's technician table in id order."""
    return list_technicians(technicians).orderBy("id")


def jobs_with_technician(jobs: DataFrame, technicians: DataFrame) -> DataFrame:
    """Each job with the name, location and skills of its assigned technician."""
    techs = technicians.select(
        F.col("id").alias("assigned_technician_id"),
        F.col("name").alias("technician_name"),
        F.col("location").alias("technician_location"),
        F.col("skills").alias("technician_skills"))
    return (jobs.select("id", "assigned_technician_id")
            .join(techs, "assigned_technician_id", "left")
            .select("id", "assigned_technician_id", "technician_name",
                    "technician_location", "technician_skills"))


def technician_jobs(technicians: DataFrame, jobs: DataFrame) -> DataFrame:
    """Each technician's job ids (ascending, any status) and their count."""
    held = (jobs.where(F.col("assigned_technician_id").isNotNull())
            .groupBy(F.col("assigned_technician_id").alias("technician_id"))
            .agg(F.array_sort(F.collect_list("id")).alias("job_ids")))
    return (technicians.select(F.col("id").alias("technician_id"))
            .join(held, "technician_id", "left")
            .select("technician_id",
                    F.coalesce("job_ids", F.array().cast("array<bigint>")).alias("job_ids"))
            .withColumn("job_count", F.size("job_ids").cast("long")))


def technician_job_counts(technicians: DataFrame, jobs: DataFrame) -> DataFrame:
    """Jobs per technician in any status, as a count only, 0 when none."""
    counts = (jobs.where(F.col("assigned_technician_id").isNotNull())
              .groupBy(F.col("assigned_technician_id").alias("technician_id"))
              .agg(F.count(F.lit(1)).alias("job_count")))
    return (technicians.select(F.col("id").alias("technician_id"))
            .join(counts, "technician_id", "left")
            .select("technician_id", F.coalesce("job_count", F.lit(0)).cast("long").alias("job_count")))


def job_status_counts(jobs: DataFrame) -> DataFrame:
    """Jobs per stored status value (null is a group)."""
    return jobs.groupBy("status").agg(F.count(F.lit(1)).alias("jobs"))


def near_miss_by_location(jobs: DataFrame, as_of: datetime,
                          minutes: int = C.NEAR_MISS_MINUTES) -> DataFrame:
    """Near-miss jobs per location (null is a group)."""
    return (jobs.where(C.is_near_miss(as_of, minutes))
            .groupBy("location").agg(F.count(F.lit(1)).alias("jobs")))


def jobs_by_customer(jobs: DataFrame) -> DataFrame:
    """Jobs per exact customer name, total and still open."""
    return (jobs.groupBy("customer_name")
            .agg(F.count(F.lit(1)).alias("jobs"),
                 F.count(F.when(F.col("status").isin(*C.OPEN_STATUSES), F.lit(1))).alias("open_jobs")))
