"""Usual and slow completion times, from quantile sketches that are kept per day.

A sketch stands for any number of values in a few kilobytes, and sketches can
be merged. Each day's completed jobs give one for each skill and location and
one for all. Reports merge these parts, so a new day adds its own and no job of an earlier day is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewflow.functions import columns as C

# Size of a sketch. At 1000 a percentile is off by about a third of a percentage point of rank.
SKETCH_SIZE = 1000


def daily_parts(cycle_times: DataFrame, jobs: DataFrame) -> DataFrame:
    """``day, dimension, value, jobs, sketch`` of the completed jobs, for all, per skill and per location.

    ``cycle_times`` are rows of ``lifecycle.job_cycle_times``; those without a
    time to completion are left out.
    """
    done = (cycle_times.where(F.col("minutes_to_complete").isNotNull())
            .join(jobs.select(F.col("id").alias("job_id"), "required_skill", "location"), "job_id"))
    groups = F.array(*[F.struct(F.lit(name).alias("dimension"), value.cast("string").alias("value")) for name, value in (
        ("all", F.lit(None)), ("skill", F.col("required_skill")), ("location", F.col("location")))])
    return (done.select(C.utc_date("completed_ts").alias("day"), "minutes_to_complete", F.inline(groups))
            .groupBy("day", "dimension", "value")
            .agg(F.count(F.lit(1)).alias("jobs"),
                 F.kll_sketch_agg_double("minutes_to_complete", SKETCH_SIZE).alias("sketch")))


def service_levels(parts: DataFrame) -> DataFrame:
    """``dimension, value, jobs, median_minutes, p90_minutes`` over the days of ``daily_parts``, and for each day."""
    days = (parts.where(F.col("dimension") == "all")
            .withColumns({"dimension": F.lit("day"), "value": F.date_format("day", "yyyy-MM-dd")}))
    merged = (parts.unionByName(days).groupBy("dimension", "value")
              .agg(F.sum("jobs").alias("jobs"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch")))
    return merged.select("dimension", "value", "jobs",
                         F.kll_sketch_get_quantile_double("sketch", F.lit(0.5)).alias("median_minutes"),
                         F.kll_sketch_get_quantile_double("sketch", F.lit(0.9)).alias("p90_minutes"))
