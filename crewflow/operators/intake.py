"""Intake of create calls: validation, id allocation and appending new rows.

A create call is valid when its three parameters are present; empty or blank
strings are valid and text is kept byte for byte. Valid calls get ids
``M + 1, M + 2, ...`` in seq order, ``M`` being the largest existing id, and
identical calls make separate rows. Invalid calls (code 422) use no id.

Ids are a gap-free rank over a global order. ``ordering.global_rank`` gives
it without moving every request into one task; the largest existing id is a
scalar subquery, evaluated once and inlined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewflow.functions import columns as C
from crewflow.operators.ordering import global_rank, neighbour_in_group

JOB_PARAMETERS = ["customer_name", "location", "required_skill"]
TECHNICIAN_PARAMETERS = ["name", "location", "skills"]


def _all_present(params: list[str]):
    cond = F.lit(True)
    for p in params:
        cond = cond & F.col(p).isNotNull()
    return cond


def _verdict(params: list[str]) -> list[Column]:
    missing = F.array_compact(F.array(*[F.when(F.col(p).isNull(), F.lit(p)) for p in params]))
    return [F.when(_all_present(params), F.lit(200)).otherwise(F.lit(422)).alias("code"), missing.alias("missing")]


def validate_requests(requests: DataFrame, params: list[str]) -> DataFrame:
    """``(seq, code, missing)``: 200 or 422 and the null parameters in order."""
    return requests.select("seq", *_verdict(params))


def validate_job_requests(job_requests: DataFrame) -> DataFrame:
    return validate_requests(job_requests, JOB_PARAMETERS)


def validate_technician_requests(technician_requests: DataFrame) -> DataFrame:
    return validate_requests(technician_requests, TECHNICIAN_PARAMETERS)


def rejected_requests(requests: DataFrame, params: list[str]) -> DataFrame:
    """Invalid calls with code 422 and what they miss, for the quarantine."""
    return requests.select("*", *_verdict(params)).where(F.col("code") == 422)


def allocate_ids(existing: DataFrame, requests: DataFrame, params: list[str]) -> DataFrame:
    """``(seq, id)`` for each valid request: ``M + rank by seq`` among valid ones."""
    valid = requests.where(_all_present(params)).select("seq")
    top = existing.select(F.coalesce(F.max("id"), F.lit(0)).cast("long")).scalar()
    ranked = global_rank(valid, ["seq"], "_rank")
    return ranked.select("seq", (top + F.col("_rank")).alias("id"))


def allocate_job_ids(jobs: DataFrame, job_requests: DataFrame) -> DataFrame:
    return allocate_ids(jobs, job_requests, JOB_PARAMETERS)


def new_jobs(jobs: DataFrame, job_requests: DataFrame) -> DataFrame:
    """Jobs rows created by the valid requests: pending, no technician, no start time."""
    ids = allocate_job_ids(jobs, job_requests)
    return (job_requests.join(ids, "seq")
            .select("id", "customer_name", "location", "required_skill",
                    F.lit(C.PENDING).alias("status"),
                    F.lit(None).cast("long").alias("assigned_technician_id"),
                    F.lit(None).cast("timestamp").alias("time_window_start"),
                    F.col("seq").alias("created_seq")))


def job_intake(jobs: DataFrame, job_requests: DataFrame) -> DataFrame:
    """The jobs table after intake: every snapshot row plus one row per valid request."""
    return jobs.select(*C.JOB_COLUMNS).unionByName(new_jobs(jobs, job_requests))


def new_technicians(technicians: DataFrame, technician_requests: DataFrame) -> DataFrame:
    """Technician rows created by the valid requests, skills kept verbatim."""
    ids = allocate_ids(technicians, technician_requests, TECHNICIAN_PARAMETERS)
    return (technician_requests.join(ids, "seq")
            .select("id", "name", "location", "skills", F.col("seq").alias("created_seq")))


def technician_intake(technicians: DataFrame, technician_requests: DataFrame) -> DataFrame:
    """The technicians table after intake."""
    return (technicians.select(*C.TECHNICIAN_COLUMNS)
            .unionByName(new_technicians(technicians, technician_requests)))


def duplicate_job_requests(job_requests: DataFrame) -> DataFrame:
    """Groups of two or more valid requests with identical content."""
    return (job_requests.where(_all_present(JOB_PARAMETERS))
            .groupBy(*JOB_PARAMETERS)
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
            .where(F.col("requests") >= 2))


def double_submissions(jobs: DataFrame) -> DataFrame:
    """Jobs repeating the customer, location and skill of the job just before them by id.

    ``(id, previous_id, customer_name, location, required_skill)``; all three
    values must be present and equal exactly. The previous job comes from a
    lag over the whole table in id order, taken across range partitions
    (``ordering.neighbour_in_group`` with one group), so no single task
    holds the table.
    """
    rows = jobs.select("id", *JOB_PARAMETERS, F.lit(0).alias("_all"),
                       F.struct("id", *JOB_PARAMETERS).alias("_this"))
    paired = neighbour_in_group(rows, ["_all"], ["id"], "_this", "_prev")
    same = F.lit(True)
    for p in JOB_PARAMETERS:
        same = same & F.col(p).isNotNull() & (F.col(p) == F.col(f"_prev.{p}"))
    return (paired.where(F.col("_prev").isNotNull() & same)
            .select("id", F.col("_prev.id").alias("previous_id"), *JOB_PARAMETERS))
