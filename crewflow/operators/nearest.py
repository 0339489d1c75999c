"""Finds the nearest technician for each job without pairing every job with every holder of its skill.

Holders are kept in a tree per skill. The earth is taken as a unit ball in a
cube, which is halved along its three axes level by level until a cell has few
holders. In such a cube straight lines order distances as paths along the
ground do, and neither the poles nor the date line need care.

A job descends the trees of its skill one level at a time. Of each cell it
knows the box around the holders in it, and so the least and the greatest
distance they can have. Cells that begin beyond the end of another are left
out, which leaves only those that may hold the nearest. Distances are measured
to the holders in the last ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewflow.functions import columns as C
from crewflow.operators.balancing import with_given_technicians
from crewflow.operators.matching import first_qualified, technician_skills
from crewflow.operators.positions import clean_positions

AXES = ("x", "y", "z")
# Cells with at most so many holders are not divided further. The deepest ones are 50 m wide.
CELL_HOLDERS = 32
DEEPEST = 18
# Slack for rounding when squared distances in the unit ball are compared; about a centimetre at short range.
_ROUNDING = 1e-15


def unit_ball(lat: str = "lat", lon: str = "lon") -> dict[str, Column]:
    """The point of the unit ball's surface at a position given in degrees."""
    lat, lon = F.radians(F.col(lat)), F.radians(F.col(lon))
    return {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}


def cell_number(level: Column) -> Column:
    """Number of the cell of a level that holds a point; cells of different levels have different numbers."""
    cell = F.lit(1).cast("long")
    for axis in AXES:
        along = F.floor((F.col(axis) + 1) / 2 * F.pow(F.lit(2.0), level))
        cell = cell * F.pow(F.lit(2.0), level).cast("long") + F.least(along, F.pow(F.lit(2.0), level).cast("long") - 1)
    return cell


def search_tree(points: DataFrame, group: str, most: int) -> tuple[DataFrame, int]:
    """``points`` with ``leaf``, the level of the cell at which each stops, and the depth of the deepest tree."""
    levels = F.explode(F.sequence(F.lit(0), F.lit(DEEPEST - 1))).alias("level")
    crowded = (points.select(group, *AXES, levels).groupBy(group, "level", cell_number(F.col("level")).alias("cell"))
               .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > most).drop("n").checkpoint())
    depth = crowded.agg(F.max("level")).first()[0]
    if depth is None:
        return points.withColumn("leaf", F.lit(0)), 0
    # A cell is divided when it is crowded, and all cells around it are too.
    divided = (points.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(depth))))
               .withColumn("cell", cell_number(F.col("level"))).join(crowded, [group, "level", "cell"], "left_semi")
               .groupBy(group, "id").agg((F.max("level") + 1).alias("leaf")))
    return points.join(divided, [group, "id"], "left").na.fill(0, ["leaf"]).checkpoint(), depth + 1


def _squared_range(box: str) -> tuple[Column, Column]:
    """Least and greatest squared distance from ``x, y, z`` to the points in a box."""
    near, far = F.lit(0.0), F.lit(0.0)
    for axis in AXES:
        below, above = F.col(f"{box}.low_{axis}") - F.col(axis), F.col(axis) - F.col(f"{box}.high_{axis}")
        outside = F.greatest(below, above, F.lit(0.0))
        near = near + outside * outside
        reach = F.greatest(F.abs(below), F.abs(above))
        far = far + reach * reach
    return near, far


def nearest_in_group(places: DataFrame, points: DataFrame, group: str, most: int = CELL_HOLDERS) -> DataFrame:
    """``id, nearest, km`` for each place: the nearest point of its group, ties to the lower id.

    Both tables have ``id, lat, lon`` and the group's column; places without a
    point in their group are left out. Points at one position count as the one with the lowest id.
    """
    points = (points.groupBy(group, "lat", "lon").agg(F.min("id").alias("id"))
              .select(group, "id", "lat", "lon", *[c.alias(axis) for axis, c in unit_ball().items()]))
    points, depth = search_tree(points, group, most)
    # Where the search of each place stands: at the one cell that holds the whole group.
    searched = places.select(F.col("id").alias("place"), group, "lat", "lon",
                             *[c.alias(axis) for axis, c in unit_ball().items()]).withColumn("cell", F.lit(1).cast("long"))

    def at(level: int) -> Column:
        return cell_number(F.least(F.lit(level), F.col("leaf")))

    for level in range(depth):
        boxes = [f(axis).alias(f"{name}_{axis}") for axis in AXES for name, f in (("low", F.min), ("high", F.max))]
        below = (points.groupBy(group, at(level).alias("cell"), at(level + 1).alias("_below")).agg(*boxes)
                 .select(group, "cell", "_below", F.struct(*[f"{n}_{a}" for n in ("low", "high") for a in AXES]).alias("_box")))
        near, far = _squared_range("_box")
        searched = (searched.join(below, [group, "cell"])
                    .withColumns({"_near": near, "_reach": F.min(far).over(Window.partitionBy("place"))})
                    .where(F.col("_near") <= F.col("_reach") * (1 + 1e-9) + _ROUNDING)
                    .withColumn("cell", F.col("_below")).drop("_below", "_box", "_near", "_reach"))
    held = points.select(group, at(depth).alias("cell"), F.col("id").alias("nearest"),
                         F.col("lat").alias("_lat"), F.col("lon").alias("_lon"))
    km = C.distance_km(F.col("lat"), F.col("lon"), F.col("_lat"), F.col("_lon"))
    return (searched.join(held, [group, "cell"]).groupBy(F.col("place").alias("id"))
            .agg(F.min(F.struct(km.alias("km"), "nearest")).alias("_best"))
            .select("id", "_best.nearest", "_best.km"))


def usable_sites(job_sites: DataFrame) -> DataFrame:
    """Job sites with coordinates in range that are not exactly (0, 0)."""
    return job_sites.where(C.is_usable_position() & ~C.is_null_island())


def nearest_holders(jobs: DataFrame, technicians: DataFrame, positions: DataFrame, job_sites: DataFrame,
                    most: int = CELL_HOLDERS) -> DataFrame:
    """``job_id, technician_id, km`` for each pending job.

    The technician is the holder of the job's skill whose last clean ping is
    nearest to its site. If the site is unknown or no holder has a place, it is
    the holder with the lowest id, without a distance; without holders, null.
    """
    pending = jobs.where(F.col("status") == C.PENDING).select("id", F.col("required_skill").alias("skill"))
    sited = pending.join(usable_sites(job_sites).withColumnRenamed("job_id", "id"), "id")
    last = (clean_positions(technicians, positions).groupBy("technician_id")
            .agg(F.max(F.struct("ts", "seq", "lat", "lon")).alias("_p"))
            .select("technician_id", "_p.lat", "_p.lon"))
    placed = technician_skills(technicians).join(last, "technician_id").withColumnRenamed("technician_id", "id")
    found = nearest_in_group(sited, placed, "skill", most)
    return (pending.join(first_qualified(technicians), "skill", "left").join(found, "id", "left")
            .select(F.col("id").alias("job_id"), F.coalesce("nearest", "technician_id").alias("technician_id"), "km"))


def assign_nearest(jobs: DataFrame, nearest: DataFrame) -> DataFrame:
    """The jobs table after giving each pending job to the technician of ``nearest_holders``."""
    return with_given_technicians(jobs, nearest.select(F.col("job_id").alias("id"), F.col("technician_id").alias("_given")))
