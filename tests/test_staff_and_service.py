"""Standby crew, spelling suggestions, site visits and service levels, against direct models."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import timedelta, timezone

import pytest

from conftest import frame, tables_dir, ts
from crewflow.operators import lifecycle, service_levels, spelling, staffing, visits
from crewflow.plans import dispatch, records
from crewflow.plans import lifecycle as lifecycle_jobs
from crewflow.sources.tables import Tables
from test_spatial_assignment import holders_of, km, usable

FOLDERS = ["sf0.01", "odd"]


# --- standby crew -------------------------------------------------------------

def greedy_crew(jobs, technicians) -> list[tuple]:
    demand = Counter(job.required_skill for job in jobs if job.status == "pending")
    skills = defaultdict(set)
    for skill, holders in holders_of(technicians).items():
        for technician in holders if demand[skill] else ():
            skills[technician].add(skill)
    crew = []
    while any(skills.values()):
        jobs_of = {i: sum(demand[skill] for skill in own) for i, own in skills.items()}
        best = min(skills, key=lambda i: (-jobs_of[i], i))
        crew.append((len(crew) + 1, best, jobs_of[best]))
        covered = set(skills[best])
        skills = {i: own - covered for i, own in skills.items()}
    return crew


@pytest.mark.parametrize("folder", FOLDERS + ["sf0.1"])
def test_crew_equals_picking_one_at_a_time(spark, folder):
    t = Tables(spark, tables_dir(folder))
    found = sorted(map(tuple, dispatch.standby_crew(spark, tables_dir(folder)).collect()))
    assert found == greedy_crew(t.jobs.collect(), t.technicians.collect())


def test_crew_with_many_ties_and_without_jobs(spark):
    rng = random.Random(8)
    technicians = frame(spark, [(i, None, None, ",".join(rng.choices("abcdefghijklmnop", k=rng.randint(1, 5))), i)
                                for i in range(60)], "technicians")
    jobs = frame(spark, [(i, None, None, rng.choice("abcdefghijklmnopxyz"), "pending", None, None, i) for i in range(90)], "jobs")
    found = sorted(map(tuple, staffing.standby_crew(jobs, technicians).collect()))
    assert found == greedy_crew(jobs.collect(), technicians.collect())
    assert staffing.standby_crew(jobs.limit(0), technicians).collect() == []


# --- spelling -----------------------------------------------------------------

def edits(value: str, alphabet: str) -> set[str]:
    cuts = [(value[:i], value[i:]) for i in range(len(value) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1}
            | {a + c + b[1:] for a, b in cuts if b for c in alphabet} | {a + c + b for a, b in cuts for c in alphabet}) - {value}


def suggestions(values) -> list[tuple]:
    uses = {(row.field, row.value): row.uses for row in values}
    result = []
    for (field, value), count in uses.items():
        alphabet = "".join({c for f, v in uses if f == field for c in v})
        near = [(-uses[field, v], v) for v in edits(value, alphabet) if uses.get((field, v), 0) >= 10 * count]
        if near:
            result.append((field, value, count, min(near)[1], -min(near)[0]))
    return sorted(result)


@pytest.mark.parametrize("folder", FOLDERS)
def test_suggestions_equal_trying_every_edit(spark, folder):
    t = Tables(spark, tables_dir(folder))
    # The model tries all edits, so it leaves out the few very long texts; they have no neighbours.
    values = [row for row in spelling.typed_values(t.jobs, t.technicians).collect() if len(row.value) < 60]
    found = sorted(map(tuple, dispatch.spelling_suggestions(spark, tables_dir(folder)).collect()))
    assert found == suggestions(values) and found


def test_suggestions_on_short_and_long_made_up_words(spark):
    rng = random.Random(3)
    rows = {("skill", "".join(rng.choices("abé😀", k=rng.randint(1, 4)))): rng.choice([1, 2, 9, 10, 20, 100]) for _ in range(300)}
    rows |= {("skill", "x" * 5000): 30, ("skill", "x" * 4999): 1, ("skill", "x" * 2500 + "y" + "x" * 2500): 2, ("city", "ab"): 500}
    values = spark.createDataFrame([(*key, uses) for key, uses in rows.items()], "field string, value string, uses long")
    found = {tuple(row)[:2]: tuple(row)[2:] for row in spelling.spelling_suggestions(values).collect()}
    assert found.pop(("skill", "x" * 4999)) == (1, "x" * 5000, 30)
    assert found.pop(("skill", "x" * 2500 + "y" + "x" * 2500)) == (2, "x" * 5000, 30)
    short = [row for row in values.collect() if len(row.value) < 10]
    assert sorted((*key, *row) for key, row in found.items()) == suggestions(short)


# --- site visits --------------------------------------------------------------

def model_visits(jobs, technicians, positions, sites) -> list[tuple]:
    known = {row.id for row in technicians}
    tracks = defaultdict(set)
    for row in positions:
        if usable(row) and row.technician_id in known:
            tracks[row.technician_id].add((row.ts, row.seq, row.lat, row.lon))
    starts = {job.id: job.time_window_start.astimezone(timezone.utc).date() for job in jobs if job.time_window_start}
    by_day = defaultdict(list)
    for site in sites:
        if usable(site) and site.job_id in starts:
            by_day[starts[site.job_id]].append(site)
    result = []
    for technician, track in tracks.items():
        stays, open_stays = defaultdict(list), {}
        for when, _, lat, lon in sorted(track):
            here = {site.job_id for site in by_day[when.astimezone(timezone.utc).date()]
                    if abs(site.lat - lat) < 0.01 and km((site.lat, site.lon), (lat, lon)) <= 0.5}
            open_stays = {job: open_stays.get(job) or stays[job].append([]) or stays[job][-1] for job in here}
            for stay in open_stays.values():
                stay.append(when)
        result += [(job, technician, number, stay[0], stay[-1], len(stay))
                   for job, own in stays.items() for number, stay in enumerate(own, 1)]
    return sorted(result)


@pytest.mark.parametrize("folder", FOLDERS)
def test_visits_equal_following_each_track(spark, folder):
    t = Tables(spark, tables_dir(folder))
    found = sorted(map(tuple, records.site_visits(spark, tables_dir(folder)).collect()))
    assert found == model_visits(t.jobs.collect(), t.technicians.collect(), t.positions.collect(), t.job_sites.collect())


def test_visits_end_elsewhere_and_take_late_pings_in_time_order(spark):
    rng = random.Random(6)
    day = ts("2026-03-05 00:00")
    jobs = frame(spark, [(i, None, None, None, None, None, day + timedelta(hours=20 * i), i) for i in range(4)], "jobs")
    spots = [(40.0, 180.0), (40.003, -179.999), (40.0, 179.998), (40.1, 179.9)]
    sites = frame(spark, [(i, *spot) for i, spot in enumerate(spots)], "job_sites")
    pings = [(i, day + timedelta(minutes=rng.randint(0, 4000)), rng.choice([1, 2, 9]),
              *(x + rng.uniform(-0.003, 0.003) if abs(x) < 100 else x for x in rng.choice(spots)), "automatic", 5.0) for i in range(1500)]
    positions = frame(spark, pings + pings[:50], "positions")
    technicians = frame(spark, [(1, None, None, None, 1), (2, None, None, None, 2)], "technicians")
    found = sorted(map(tuple, visits.site_visits(jobs, technicians, positions, sites).collect()))
    expected = model_visits(jobs.collect(), technicians.collect(), positions.collect(), sites.collect())
    assert found == expected and max(row[2] for row in found) > 5


# --- service levels -----------------------------------------------------------

def assert_levels(found, rows):
    groups = defaultdict(list)
    for skill, location, done, minutes in rows:
        for key in (("all", None), ("skill", skill), ("location", location), ("day", f"{done:%Y-%m-%d}")):
            groups[key].append(minutes)
    assert {(row.dimension, row.value) for row in found} == groups.keys() and len(found) == len(groups)
    for row in found:
        values = groups[row.dimension, row.value]
        assert row.jobs == len(values)
        for level, share in ((row.median_minutes, 0.5), (row.p90_minutes, 0.9)):
            assert sum(v <= level for v in values) >= (share - 0.01) * len(values)
            assert sum(v >= level for v in values) >= (0.99 - share) * len(values)


@pytest.mark.parametrize("folder", FOLDERS)
def test_levels_are_within_a_percentage_point(spark, folder):
    t = Tables(spark, tables_dir(folder))
    jobs = {job.id: job for job in t.jobs.collect()}
    _, outcomes = lifecycle.replay(t.jobs, t.technicians, t.commands)
    rows = [(jobs[row.job_id].required_skill, jobs[row.job_id].location, row.completed_ts, row.minutes_to_complete)
            for row in lifecycle.job_cycle_times(outcomes).collect() if row.minutes_to_complete is not None]
    assert_levels(lifecycle_jobs.service_levels(spark, tables_dir(folder)).collect(), rows)


def test_a_new_day_adds_its_part_to_those_stored(spark):
    rng = random.Random(1)
    jobs = frame(spark, [(i, None, rng.choice(["x", None]), rng.choice("ab"), None, None, None, i) for i in range(30_000)], "jobs")
    start = ts("2026-03-01 00:00")
    done = [(i, start + timedelta(days=i % 3), rng.lognormvariate(3, 2) - 5) for i in range(30_000)]
    times = spark.createDataFrame(done + [(5, start, None)], "job_id long, completed_ts timestamp, minutes_to_complete double")
    first, last = (service_levels.daily_parts(times.where(f"completed_ts {sign} '2026-03-03'"), jobs) for sign in ("<", ">="))
    skills = {job.id: (job.required_skill, job.location) for job in jobs.collect()}
    assert_levels(service_levels.service_levels(first.unionByName(last)).collect(), [(*skills[i], *row) for i, *row in done])
    assert service_levels.service_levels(first.limit(0)).collect() == []
