"""Integrity checks over the jobs and technicians tables.

Rules, reported as ``(table_name, id, rule)`` without repeats:

* ``duplicate_id``: an id on more than one row of its table.
* ``orphan_technician``: a job whose technician id matches no technician.
* ``null_required``: a row missing a value the list endpoints require
  (jobs: customer_name, location, required_skill, status; technicians:
  name, location, skills). Empty strings are values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

JOB_REQUIRED = ["customer_name", "location", "required_skill", "status"]
TECHNICIAN_REQUIRED = ["name", "location", "skills"]


def _any_null(cols: list[str]):
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def _tagged(df: DataFrame, table: str, rule: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), "id", F.lit(rule).alias("rule"))


def integrity_violations(jobs: DataFrame, technicians: DataFrame) -> DataFrame:
    parts = []
    for name, table, required in (("jobs", jobs, JOB_REQUIRED),
                                  ("technicians", technicians, TECHNICIAN_REQUIRED)):
        dup = table.groupBy("id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
        parts.append(_tagged(dup, name, "duplicate_id"))
        parts.append(_tagged(table.where(_any_null(required)), name, "null_required"))
    known = technicians.select(F.col("id").alias("assigned_technician_id"))
    orphans = (jobs.where(F.col("assigned_technician_id").isNotNull())
               .join(known, "assigned_technician_id", "left_anti"))
    parts.append(_tagged(orphans, "jobs", "orphan_technician"))
    return reduce(DataFrame.unionByName, parts).distinct()


def offending_rows(table: DataFrame, violations: DataFrame, table_name: str) -> DataFrame:
    """Rows of ``table`` named by ``violations``, with their rules, for quarantine."""
    rules = (violations.where(F.col("table_name") == table_name)
             .groupBy("id").agg(F.array_sort(F.collect_set("rule")).alias("rules")))
    return table.join(rules, "id")
