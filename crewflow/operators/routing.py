"""Daily routes: a short visiting order for each technician's jobs of a day.

A route starts at its lowest job id and always goes on to the nearest job
left. Then stretches of it are turned round wherever that makes it shorter.

Routes are planned side by side, each within one task, since every stop
depends on the one before. A route is held as three numbers a stop. Finding
the next stop is one array operation over those left: 100,000 stops take under a minute.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewflow.functions import columns as C
from crewflow.operators.nearest import usable_sites

# Longest stretch that is turned round, and how often the whole route is gone through.
LONGEST_TURN, SWEEPS = 30, 3
# Rounding of the cosine between two points of the unit ball.
_ROUNDING = 2e-15

STOPS = "array<struct<job_id: bigint, stop: int, leg_km: double>>"


def km_between(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Great-circle distance of points given as rows of latitude and longitude in radians."""
    across, along = np.sin((b - a)[..., 0] / 2), np.sin((b - a)[..., 1] / 2)
    chord = across ** 2 + np.cos(a[..., 0]) * np.cos(b[..., 0]) * along ** 2
    return 2 * C.EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(chord, 1)))


def nearest_next(points: np.ndarray) -> np.ndarray:
    """Order that starts at the first point and goes on to the nearest one left, ties to the earlier row."""
    lat, lon = points.T
    ball = np.column_stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])
    order, left, spots = np.zeros(len(points), np.int64), np.arange(1, len(points)), ball[1:].copy()
    for stop in range(1, len(points)):
        here, count = order[stop - 1], len(points) - stop
        cosines = spots[:count] @ ball[here]
        close = np.flatnonzero(cosines >= cosines.max() - _ROUNDING)
        if len(close) > 1:
            km = km_between(points[here], points[left[close]])
            close = close[np.lexsort((left[close], km))]
        order[stop] = left[close[0]]
        left[close[0]], spots[close[0]] = left[count - 1], spots[count - 1]
    return order


def shortened(points: np.ndarray) -> np.ndarray:
    """Order of a route's points after turning round every stretch that is shorter the other way."""
    order, last = np.arange(len(points)), len(points) - 1
    for _ in range(SWEEPS):
        turned = False
        for before in range(last - 1):
            # The stretch from the next stop to each of these ends, and the stop that follows it, if any.
            ends = np.arange(before + 2, min(before + LONGEST_TURN, last) + 1)
            after = np.minimum(ends + 1, last)
            here, first, final, following = (points[order[i]] for i in (before, before + 1, ends, after))
            gain = (km_between(here, first) + km_between(final, following)
                    - km_between(here, final) - np.where(ends < last, km_between(first, following), 0))
            best = int(gain.argmax())
            if gain[best] > 1e-9:
                order[before + 1:ends[best] + 1] = order[before + 1:ends[best] + 1][::-1].copy()
                turned = True
        if not turned:
            break
    return order


def plan_route(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Visiting order of positions in radians, and the kilometres from the stop before each, 0 at the first."""
    order = nearest_next(points)
    order = order[shortened(points[order])]
    return order, np.append(0.0, km_between(points[order[:-1]], points[order[1:]]))


def planned(stops: Column) -> Column:
    """``STOPS`` of each array of ``job_id, lat, lon``."""
    @F.arrow_udf(STOPS)
    def plan(routes: pa.Array) -> pa.Array:
        ends = np.append(0, np.cumsum(routes.value_lengths().to_numpy()))
        jobs, *degrees = (routes.flatten().field(i).to_numpy() for i in range(3))
        points = np.radians(np.column_stack(degrees))
        order, km = np.arange(len(jobs)), np.zeros(len(jobs))
        for start, end in zip(ends[:-1], ends[1:]):
            if end - start > 1:
                own, km[start:end] = plan_route(points[start:end])
                order[start:end] = start + own
        numbers = np.arange(1, len(jobs) + 1) - np.repeat(ends[:-1], np.diff(ends))
        rows = pa.StructArray.from_arrays([pa.array(jobs[order]), pa.array(numbers.astype(np.int32)), pa.array(km)],
                                          ["job_id", "stop", "leg_km"])
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), rows)

    return plan(stops)


def daily_routes(jobs: DataFrame, job_sites: DataFrame) -> DataFrame:
    """``job_id, technician_id, day, stop, leg_km`` for each assigned job.

    ``day`` is the UTC date of its start. A job without technician, start or
    usable site is on no route: its ``stop`` and ``leg_km`` are null.
    """
    assigned = (jobs.where(F.col("status") == C.ASSIGNED)
                .select(F.col("id").alias("job_id"), F.col("assigned_technician_id").alias("technician_id"),
                        C.utc_date("time_window_start").alias("day"))
                .join(usable_sites(job_sites), "job_id", "left"))
    routable = F.col("technician_id").isNotNull() & F.col("day").isNotNull() & F.col("lat").isNotNull()
    routes = (assigned.where(routable).groupBy("technician_id", "day")
              .agg(F.sort_array(F.collect_list(F.struct("job_id", "lat", "lon"))).alias("stops")))
    return (routes.select("technician_id", "day", F.inline(planned(F.col("stops"))))
            .unionByName(assigned.where(~routable).drop("lat", "lon"), allowMissingColumns=True)
            .select("job_id", "technician_id", "day", "stop", "leg_km"))
