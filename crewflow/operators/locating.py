"""Coordinates for every job, estimated from jobs with the same location text where its own are missing.

Medians are taken from one order over all places: each value has a rank, and a
place asks for the two ranks in its middle. So a place that a third of all
jobs share is spread over many tasks like any other rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewflow.functions import columns as C
from crewflow.operators.nearest import usable_sites
from crewflow.operators.ordering import global_rank


def _filled(text: Column) -> Column:
    return F.nullif(C.normalized_text(text), F.lit(""))


def place_names(location: str = "location") -> dict[str, Column]:
    """The normalised ``address`` and its ``area``, the part after the last comma; null where nothing is written."""
    text = F.regexp_replace(F.col(location), r"(?U)\s+", " ")
    return {"address": _filled(text), "area": _filled(F.substring_index(text, ",", -1))}


def median_places(sites: DataFrame) -> DataFrame:
    """``basis, place, lat, lon`` for each ``address`` and ``area`` of ``sites``, medians of each coordinate."""
    names = F.array(*[F.struct(F.lit(basis).alias("basis"), F.col(basis).alias("place")) for basis in ("address", "area")])
    axes = F.array(*[F.struct(F.lit(axis).alias("axis"), F.col(axis).alias("degrees")) for axis in ("lat", "lon")])
    values = (sites.select("lat", "lon", F.inline(names)).where(F.col("place").isNotNull())
              .select("basis", "place", F.inline(axes)))
    ranked = global_rank(values, ["basis", "place", "axis", "degrees"], "rank")
    low, n = F.min("rank"), F.count(F.lit(1))
    middles = (ranked.groupBy("basis", "place", "axis")
               .agg(F.array(low + F.floor((n - 1) / 2), low + F.floor(n / 2)).alias("ranks"))
               .select("basis", "place", "axis", F.explode("ranks").alias("rank")))
    return (middles.join(ranked.select("rank", "degrees"), "rank").groupBy("basis", "place")
            .agg(*[F.avg(F.when(F.col("axis") == axis, F.col("degrees"))).alias(axis) for axis in ("lat", "lon")]))


def locate_jobs(jobs: DataFrame, new_jobs: DataFrame, job_sites: DataFrame) -> DataFrame:
    """``job_id, basis, lat, lon`` for each row of ``jobs`` and ``new_jobs``.

    ``basis`` tells where the coordinates come from: the job's own ``site``,
    the median of jobs with the same ``address`` or in the same ``area``, or
    ``none``. Sites belong to ``jobs`` only, whatever ids the new ones have.
    """
    own = usable_sites(job_sites).select(F.col("job_id").alias("id"), "lat", "lon")
    known = jobs.select("id", "location").join(own, "id", "left")
    new = new_jobs.select("id", "location", F.lit(None).cast("double").alias("lat"), F.lit(None).cast("double").alias("lon"))
    located = known.unionByName(new).withColumns(place_names())
    places = median_places(known.where(F.col("lat").isNotNull()).withColumns(place_names()))
    for basis in ("address", "area"):
        found = (places.where(F.col("basis") == basis)
                 .select(F.col("place").alias(basis), F.struct("lat", "lon").alias(f"by_{basis}")))
        located = located.join(found, basis, "left")
    own_site = F.when(F.col("lat").isNotNull(), F.struct("lat", "lon"))
    basis = (F.when(F.col("lat").isNotNull(), "site").when(F.col("by_address").isNotNull(), "address")
             .when(F.col("by_area").isNotNull(), "area").otherwise("none"))
    return (located.select(F.col("id").alias("job_id"), basis.alias("basis"),
                           F.coalesce(own_site, "by_address", "by_area").alias("at"))
            .select("job_id", "basis", "at.lat", "at.lon"))
