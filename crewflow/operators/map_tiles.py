"""Open jobs and technicians counted per Web Mercator tile.

Points are counted once, on the tiles of the deepest zoom level. A tile's
parent is found by halving its coordinates, so every level above is summed
from those counts instead of from the points.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewflow.functions import columns as C
from crewflow.operators.positions import latest_positions

DEEPEST_ZOOM = 14


def _tile(share: Column, zoom: int) -> Column:
    """Tile number of a position given as a share of the map's width or height, moved onto the map if outside."""
    tiles = 2 ** zoom
    return F.floor(F.least(F.greatest(share * tiles, F.lit(0.0)), F.lit(tiles - 1.0))).cast("int")


def tile_x(lon: Column, zoom: int) -> Column:
    return _tile((lon + 180) / 360, zoom)


def tile_y(lat: Column, zoom: int) -> Column:
    """Counted from the north. The poles lie outside the map and go to its first and last row."""
    north = F.signum(lat) * F.asinh(F.tan(F.radians(F.abs(lat))))
    return _tile((1 - north / math.pi) / 2, zoom)


def map_view(jobs: DataFrame, technicians: DataFrame, positions: DataFrame, job_sites: DataFrame,
             deepest: int = DEEPEST_ZOOM) -> DataFrame:
    """``zoom, x, y, jobs, technicians`` for each tile with a point, from zoom 0 to ``deepest``.

    Jobs count if they are open and have a usable site, technicians if they
    have a usable latest position; (0, 0) is not usable for either.
    """
    usable = C.is_usable_position() & ~C.is_null_island()
    open_jobs = jobs.where(C.is_one_of("status", C.OPEN_STATUSES)).select(F.col("id").alias("job_id"))
    sites = (job_sites.where(usable).join(open_jobs, "job_id")
             .select("lat", "lon", F.lit(1).alias("job"), F.lit(0).alias("technician")))
    places = (latest_positions(technicians, positions.where(usable)).where(F.col("lat").isNotNull())
              .select("lat", "lon", F.lit(0).alias("job"), F.lit(1).alias("technician")))
    deepest_tiles = (sites.unionByName(places)
                     .groupBy(tile_x(F.col("lon"), deepest).alias("_x"), tile_y(F.col("lat"), deepest).alias("_y"))
                     .agg(F.sum("job").alias("_jobs"), F.sum("technician").alias("_technicians")))
    parent = F.pow(F.lit(2), deepest - F.col("zoom"))
    return (deepest_tiles.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(deepest))))
            .groupBy("zoom", F.floor(F.col("_x") / parent).cast("int").alias("x"),
                     F.floor(F.col("_y") / parent).cast("int").alias("y"))
            .agg(F.sum("_jobs").alias("jobs"), F.sum("_technicians").alias("technicians")))
