"""Estimated job coordinates against a direct model, and forecasts against repeating the last week."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from datetime import date, timedelta
from statistics import median

import pytest

from conftest import frame, tables_dir, ts
from crewflow.operators import forecasting, intake, locating
from crewflow.plans import intake as intake_jobs
from crewflow.sources.tables import Tables
from test_spatial_assignment import usable


def names(location: str | None) -> tuple[str | None, str | None]:
    text = re.sub(r"\s+", " ", location or "").strip().lower()
    return text or None, text.split(",")[-1].strip() or None


def located(jobs, new_jobs, job_sites) -> dict[int, tuple]:
    sites = {row.job_id: (row.lat, row.lon) for row in job_sites if usable(row)}
    places = defaultdict(list)
    for job in jobs:
        for basis, name in zip(("address", "area"), names(job.location)):
            if job.id in sites and name:
                places[basis, name].append(sites[job.id])
    middle = {place: tuple(median(axis) for axis in zip(*points)) for place, points in places.items()}
    rows = {}
    for known, table in ((True, jobs), (False, new_jobs)):
        for job in table:
            address, area = names(job.location)
            found = [("site", sites.get(job.id) if known else None), ("address", middle.get(("address", address))),
                     ("area", middle.get(("area", area))), ("none", (None, None))]
            rows[job.id] = next((basis, *at) for basis, at in found if at)
    return rows


def assert_located(found, expected):
    rows = {row.job_id: (row.basis, row.lat, row.lon) for row in found}
    assert len(found) == len(expected) and {i: row[0] for i, row in rows.items()} == {i: row[0] for i, row in expected.items()}
    for i, (basis, *at) in expected.items():
        assert list(rows[i][1:]) == (at if basis == "none" else pytest.approx(at, abs=1e-9))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_places_equal_a_direct_model(spark, folder):
    t = Tables(spark, tables_dir(folder))
    expected = located(t.jobs.collect(), intake.new_jobs(t.jobs, t.job_requests).collect(), t.job_sites.collect())
    assert_located(intake_jobs.locate_jobs(spark, tables_dir(folder)).collect(), expected)


def test_places_of_odd_locations(spark):
    where = ["1 Elm St, North", " 1  elm st, NORTH ", "2 Oak St,north", None, "  ", "9 Ash St, ", "Harbour", "harbour",
             "1 elm st, north", "Far, away"]
    jobs = frame(spark, [(i, None, place, None, "pending", None, None, i) for i, place in enumerate(where)], "jobs")
    new = frame(spark, [(20, None, "3 Fir St, North", None, "pending", None, None, 20),
                        (21, None, "Harbour", None, "pending", None, None, 21)], "jobs")
    # Row 21 belongs to no job of the snapshot, though a new one has this id.
    sites = frame(spark, [(0, 10.0, 20.0), (8, 12.0, 40.0), (3, 50.0, 50.0), (4, 51.0, 51.0), (6, 0.0, 0.0), (7, 91.0, 5.0),
                          (5, 60.0, 60.0), (21, 1.0, 1.0)], "job_sites")
    found = locating.locate_jobs(jobs, new, sites).collect()
    assert_located(found, located(jobs.collect(), new.collect(), sites.collect()))
    rows = {row.job_id: tuple(row)[1:] for row in found}
    assert rows[1] == ("address", 11.0, 30.0) and rows[2] == rows[20] == ("area", 11.0, 30.0)
    assert rows[6] == rows[21] == ("none", None, None)
    assert locating.locate_jobs(jobs.limit(0), new.limit(0), sites).collect() == []


def errors(spark, demand, start: date) -> tuple[float, float]:
    """Squared errors of the forecast and of repeating a week, over the seven days from ``start``."""
    actual = {(row.required_skill, row.day): row.jobs for row in demand.collect()}
    forecast = {(row.required_skill, row.day): row.expected_jobs for row in
                forecasting.forecast_week(demand.where(f"day < '{start}'"), start - timedelta(1)).collect()}
    week = [start + timedelta(i) for i in range(7)]
    assert {day for _, day in forecast} == set(week) and min(forecast.values()) >= 0
    cells = [(skill, day) for skill in {skill for skill, _ in actual} for day in week]
    return (sum((forecast.get(cell, 0) - actual.get(cell, 0)) ** 2 for cell in cells),
            sum((actual.get((skill, day - timedelta(7)), 0) - actual.get((skill, day), 0)) ** 2 for skill, day in cells))


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_forecast_beats_repeating_the_week(spark, folder):
    demand = forecasting.daily_demand(Tables(spark, tables_dir(folder)).job_requests).cache()
    for start in (date(2026, 3, 15), date(2026, 3, 19), date(2026, 3, 24)):
        forecast, repeated = errors(spark, demand, start)
        assert forecast < repeated
    report = forecasting.forecast_error(demand).first()
    assert tuple(report) == (start, pytest.approx(forecast), repeated)


def test_forecast_follows_weekdays_and_level(spark):
    # Made-up calls: ten each Monday for one skill, one a day for the other, and incomplete ones.
    first = ts("2026-03-02 08:00")
    calls = [(first + timedelta(7 * week), "c", "l", "boilers") for week in range(4) for _ in range(10)]
    calls += [(first + timedelta(day), "c", "l", "locks") for day in range(28)]
    calls += [(first, None, "l", "locks"), (first, "c", "l", None), (first + timedelta(40), "c", None, "locks")]
    demand = forecasting.daily_demand(frame(spark, [(i, *call) for i, call in enumerate(calls)], "job_requests"))
    assert Counter(row.required_skill for row in demand.collect()) == {"boilers": 4, "locks": 28}
    week = {(row.required_skill, row.day.day): row.expected_jobs for row in forecasting.forecast_week(demand).collect()}
    assert len(week) == 14 and week["boilers", 30] > 8 and all(week["boilers", day] < 1 for day in (31, 1, 2, 3, 4, 5))
    assert sum(value for (skill, _), value in week.items() if skill == "locks") == pytest.approx(7)
    assert forecasting.forecast_week(demand.limit(0)).collect() == forecasting.forecast_error(demand.limit(0)).collect() == []
