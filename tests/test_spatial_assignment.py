"""Nearest and balanced assignment and daily routes, against direct models over real and random tables."""

from __future__ import annotations

import math
import random
import time
from collections import Counter, defaultdict
from datetime import timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import frame, tables_dir, ts
from crewflow.operators import balancing, nearest, routing
from crewflow.plans import dispatch
from crewflow.sources.tables import Tables


def km(a: tuple[float, float], b: tuple[float, float]) -> float:
    (lat_a, lon_a), (lat_b, lon_b) = [(math.radians(x), math.radians(y)) for x, y in (a, b)]
    chord = (math.sin((lat_b - lat_a) / 2) ** 2
             + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2)
    return 2 * 6371.0088 * math.asin(min(1, math.sqrt(chord)))


def usable(row) -> bool:
    return (row.lat is not None and row.lon is not None and abs(row.lat) <= 90 and abs(row.lon) <= 180
            and (row.lat, row.lon) != (0, 0))


def holders_of(technicians) -> dict[str, list[int]]:
    held = defaultdict(list)
    for row in technicians:
        for skill in set((row.skills or "").split(",")) if row.skills is not None else ():
            held[skill].append(row.id)
    return held


# --- nearest ------------------------------------------------------------------

@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_nearest_equals_measuring_every_holder(spark, folder):
    t = Tables(spark, tables_dir(folder))
    technicians = t.technicians.collect()
    held, known, last = holders_of(technicians), {row.id for row in technicians}, {}
    for row in t.positions.collect():
        if usable(row) and row.technician_id in known:
            last[row.technician_id] = max(last.get(row.technician_id, ()), (row.ts, row.seq, row.lat, row.lon))
    sites = {row.job_id: (row.lat, row.lon) for row in t.job_sites.collect() if usable(row)}
    expected = {}
    for job in t.jobs.where("status = 'pending'").collect():
        own = held.get(job.required_skill, [])
        near = [(km(sites[job.id], last[i][2:]), i) for i in own if i in last] if job.id in sites else []
        expected[job.id] = min(near)[::-1] if near else (min(own, default=None), None)
    # Cells of two holders make the search trees several levels deep.
    for most in (nearest.CELL_HOLDERS, 2):
        found = nearest.nearest_holders(t.jobs, t.technicians, t.positions, t.job_sites, most).collect()
        assert len(found) == len(expected)
        for row in found:
            technician, distance = expected[row.job_id]
            assert row.technician_id == technician and row.km == pytest.approx(distance, abs=1e-6)


def test_nearest_point_across_the_date_line_and_the_pole_and_among_copies(spark):
    rng = random.Random(5)
    points = [(i, "a", rng.choice([89.9, -89.9, rng.uniform(-90, 90)]), rng.choice([180.0, -180.0, rng.uniform(-180, 180)]))
              for i in range(400)]
    points += [(i, "a", 10.0, 20.0) for i in range(400, 900)] + [(900, "b", 1.0, 1.0)]
    places = [(i, "a", rng.uniform(-90, 90), rng.choice([179.99, -179.99, rng.uniform(-180, 180)])) for i in range(300)]
    places += [(300, "a", 10.0, 20.0), (301, "b", -1.0, -179.0), (302, "none", 5.0, 5.0)]
    schema = "id long, skill string, lat double, lon double"
    found = nearest.nearest_in_group(spark.createDataFrame(places, schema), spark.createDataFrame(points, schema), "skill", 3)
    expected = {i: min((km((lat, lon), p[2:]), p[0]) for p in points if p[1] == skill)
                for i, skill, lat, lon in places if skill != "none"}
    rows = found.collect()
    assert {row.id for row in rows} == set(expected)
    for row in rows:
        assert row.km == pytest.approx(expected[row.id][0], abs=1e-6)
        assert row.km > expected[row.id][0] - 1e-9 and (row.id != 300 or row.nearest == 400)


def test_a_crowded_town_is_divided_into_cells_of_few_holders(spark):
    rng = np.random.default_rng(1)
    town = [(i, "a", float(lat), float(lon)) for i, (lat, lon) in enumerate(rng.normal(45, 0.1, (10_000, 2)))]
    points = spark.createDataFrame(town, "id long, skill string, lat double, lon double").select(
        "*", *[column.alias(axis) for axis, column in nearest.unit_ball().items()])
    tree, depth = nearest.search_tree(points, "skill", 32)
    assert depth > 8 and tree.count() == len(town)
    sizes = tree.groupBy("leaf", nearest.cell_number(F.col("leaf"))).count()
    assert sizes.agg(F.max("count")).first()[0] <= 32


# --- balanced -----------------------------------------------------------------

def assert_fair(jobs, technicians, given: dict[int, int | None]):
    held, load = holders_of(technicians), Counter()
    for job in jobs:
        if job.status in ("assigned", "in_progress"):
            load[job.assigned_technician_id] += 1
    load.update(technician for technician in given.values() if technician is not None)
    pending = {job.id: job.required_skill for job in jobs if job.status == "pending"}
    assert given.keys() == pending.keys()
    lowest = {skill: min(load[i] for i in own) for skill, own in held.items()}
    for job, skill in pending.items():
        assert (given[job] is None) == (skill not in held)
        if skill in held:
            assert given[job] in held[skill]
            assert load[given[job]] - lowest[skill] <= max(1, 0.05 * lowest[skill])


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_no_job_could_go_to_a_clearly_freer_colleague(spark, folder):
    t = Tables(spark, tables_dir(folder))
    found = {row.job_id: row.technician_id for row in dispatch.balanced_assign(spark, tables_dir(folder)).collect()}
    assert_fair(t.jobs.collect(), t.technicians.collect(), found)


def test_balance_over_many_regions_with_most_jobs_on_one_skill(spark):
    rng = random.Random(2)
    skills = ["hot"] * 6 + [f"s{i}" for i in range(30)]
    technicians = frame(spark, [(i, None, None, ",".join(rng.choices(skills, k=rng.randint(1, 4))), i) for i in range(600)],
                        "technicians")
    jobs = frame(spark, [(i, None, None, rng.choice(skills[:rng.choice([6, 36])]), "pending" if i % 9 else "assigned",
                          i % 20, None, i) for i in range(6000)], "jobs")
    result = balancing.balanced_assign(jobs, technicians, region_size=100).collect()
    pending = {row.id for row in jobs.where("status = 'pending'").collect()}
    assert len(result) == 6000
    assert_fair(jobs.collect(), technicians.collect(),
                {row.id: row.assigned_technician_id if row.status == "assigned" else None for row in result if row.id in pending})


def test_nothing_to_balance_without_jobs_or_technicians(spark, jobs, technicians):
    assert balancing.balanced_assign(jobs.limit(0), technicians).count() == 0
    unchanged = balancing.balanced_assign(jobs, technicians.limit(0))
    assert sorted(unchanged.collect()) == sorted(jobs.collect())


# --- routes -------------------------------------------------------------------

def greedy_length(stops: list[tuple]) -> float:
    """Length of the route that starts at the lowest id and always goes on to the nearest job left."""
    left, total = sorted(stops), 0.0
    here = left.pop(0)
    while left:
        leg, here = min((km(here[1:], stop[1:]), stop) for stop in left)
        left.remove(here)
        total += leg
    return total


def assert_routes(rows, sites):
    routes = defaultdict(list)
    for row in rows:
        routes[row.technician_id, row.day].append(row)
    for route in routes.values():
        route.sort(key=lambda row: row.stop)
        assert [row.stop for row in route] == list(range(1, len(route) + 1))
        legs = [0.0] + [km(sites[a.job_id], sites[b.job_id]) for a, b in zip(route, route[1:])]
        assert [row.leg_km for row in route] == pytest.approx(legs, abs=1e-6)
        assert sum(legs) <= greedy_length([(row.job_id, *sites[row.job_id]) for row in route]) * 1.001 + 0.001


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_routes_are_no_longer_than_going_to_the_nearest_job(spark, folder):
    t = Tables(spark, tables_dir(folder))
    sites = {row.job_id: (row.lat, row.lon) for row in t.job_sites.collect() if usable(row)}
    rows = {row.job_id: row for row in dispatch.autoroute(spark, tables_dir(folder)).collect()}
    on_route = []
    assigned = t.jobs.where("status = 'assigned'").collect()
    assert rows.keys() == {job.id for job in assigned}
    for job in assigned:
        row, start = rows[job.id], job.time_window_start
        assert row.technician_id == job.assigned_technician_id
        assert row.day == (start and start.astimezone(timezone.utc).date())
        if None in (row.technician_id, row.day) or job.id not in sites:
            assert (row.stop, row.leg_km) == (None, None)
        else:
            on_route.append(row)
    assert_routes(on_route, sites)


def test_a_long_route_with_shared_sites(spark):
    rng = random.Random(4)
    spots = [(rng.gauss(40, 0.2), rng.gauss(-90, 0.2)) for _ in range(500)]
    sites = {i: rng.choice(spots) for i in range(1, 901)}
    jobs = frame(spark, [(i, None, None, None, "assigned", 1, ts("2026-03-01 08:00"), i) for i in sites], "jobs")
    rows = routing.daily_routes(jobs, frame(spark, [(i, *site) for i, site in sites.items()], "job_sites")).collect()
    assert len(rows) == 900
    assert_routes(rows, sites)


def test_a_route_of_20_000_stops_takes_seconds():
    points = np.radians(np.random.default_rng(3).normal([40, -90], 0.5, (20_000, 2)))
    started = time.time()
    order, legs = routing.plan_route(points)
    greedy = routing.nearest_next(points)
    assert sorted(order) == list(range(len(points)))
    assert legs.sum() <= routing.km_between(points[greedy[:-1]], points[greedy[1:]]).sum()
    assert time.time() - started < 60
