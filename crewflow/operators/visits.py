"""Visits to job sites, from the technicians' device pings.

Pings meet sites in space and time: both are put into cubes as wide as the
reach of a site on both sides, so a ping lies in one cube and a site touches
eight at most. They join on day and cube, and distances are measured only for those pairs.

A track is numbered once over all pings of a technician. Pings at a job with
consecutive numbers are one visit, and any gap in the numbers is a ping elsewhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crewflow.functions import columns as C
from crewflow.operators.nearest import AXES, unit_ball, usable_sites
from crewflow.operators.ordering import global_rank
from crewflow.operators.positions import clean_positions

AT_SITE_KM = 0.5


def site_visits(jobs: DataFrame, technicians: DataFrame, positions: DataFrame, job_sites: DataFrame,
                within_km: float = AT_SITE_KM) -> DataFrame:
    """``job_id, technician_id, visit, arrival, departure, pings``: each stay of a technician at a job on its day.

    Late pings take their place by ``ts``. A stay ends with the next ping that
    is not at the job. ``visit`` numbers the stays of a technician at a job.
    """
    # A straight line through the unit ball is shorter than the way along the ground, so no pair is missed.
    reach = within_km / C.EARTH_RADIUS_KM * 1.000001
    cubes = {f"_{axis}": F.floor(F.col(axis) / (2 * reach)) for axis in AXES}
    touched = [F.explode(F.sequence(F.floor((F.col(axis) - reach) / (2 * reach)),
                                    F.floor((F.col(axis) + reach) / (2 * reach)))).alias(f"_{axis}") for axis in AXES]
    sites = (jobs.where(F.col("time_window_start").isNotNull())
             .select(F.col("id").alias("job_id"), C.utc_date("time_window_start").alias("day"))
             .join(usable_sites(job_sites), "job_id").withColumns(unit_ball()))
    for cube in touched:
        sites = sites.select("*", cube)
    sites = sites.select("job_id", "day", F.col("lat").alias("_lat"), F.col("lon").alias("_lon"), *cubes)
    track = global_rank(clean_positions(technicians, positions).select("technician_id", "ts", "seq", "lat", "lon"),
                        ["technician_id", "ts", "seq"], "place")
    pings = track.withColumn("day", C.utc_date("ts")).withColumns(unit_ball()).withColumns(cubes)
    km = C.distance_km(F.col("lat"), F.col("lon"), F.col("_lat"), F.col("_lon"))
    at_job = (pings.join(sites, ["day", *cubes]).where(km <= within_km)
              .select("job_id", "technician_id", "ts", "place"))
    stay = F.col("place") - F.row_number().over(Window.partitionBy("job_id", "technician_id").orderBy("place"))
    return (at_job.withColumn("stay", stay).groupBy("job_id", "technician_id", "stay")
            .agg(F.min("ts").alias("arrival"), F.max("ts").alias("departure"), F.count(F.lit(1)).alias("pings"))
            .withColumn("visit", F.row_number().over(Window.partitionBy("job_id", "technician_id").orderBy("stay")))
            .select("job_id", "technician_id", "visit", "arrival", "departure", "pings"))
