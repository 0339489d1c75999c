"""Change-feed merges, time travel, transition audit and positions."""

from __future__ import annotations

from datetime import timedelta

from conftest import CLOCK, frame
from crewflow.operators import changes, map_tiles, positions


def change(seq, minutes, job, status, tech=None):
    return (seq, CLOCK + timedelta(minutes=minutes), job, "c", "l", "s", status, tech, None)


def test_newest_commit_wins_even_when_it_arrives_first(spark, jobs):
    feed = frame(spark, [change(1, 10, 1, "assigned", 3), change(2, 5, 1, "cancelled"),
                         change(2, 5, 1, "cancelled"), change(3, 10, 1, "in_progress", 3),
                         change(4, 1, 50, "pending")], "job_changes")
    merged = {r.id: (r.status, r.last_change_seq, r.created_seq)
              for r in changes.merge_job_changes(jobs, feed).collect()}
    assert merged[1] == ("in_progress", 3, 1)
    assert merged[50] == ("pending", 4, None)
    assert merged[2] == ("pending", None, 2)
    as_of = {r.id: r.status for r in changes.jobs_as_of(jobs, feed, CLOCK + timedelta(minutes=6)).collect()}
    assert as_of[1] == "cancelled" and as_of[50] == "pending" and as_of[2] == "pending"


def test_invalid_transitions_follow_commit_order(spark, jobs):
    feed = frame(spark, [change(1, 1, 1, "assigned"), change(2, 2, 1, "completed"),
                         change(3, 3, 1, "completed"), change(4, 1, 60, "assigned"),
                         change(5, 2, 61, "pending"), change(6, 4, 9, "in_progress")], "job_changes")
    got = sorted(tuple(r) for r in changes.invalid_transitions(jobs, feed).collect())
    assert got == [(2, 1, "assigned", "completed"), (4, 60, None, "assigned")]


def ping(seq, minutes, tech, lat, lon, source="automatic"):
    return (seq, CLOCK + timedelta(minutes=minutes), tech, lat, lon, source, None)


def test_latest_clean_and_silent_positions(spark, technicians):
    pings = frame(spark, [ping(1, 10, 1, 40.0, -70.0), ping(2, 5, 1, 41.0, -71.0, "manual"),
                          ping(2, 5, 1, 41.0, -71.0, "manual"), ping(3, 20, 1, None, -70.0),
                          ping(4, 30, 1, 95.0, 10.0), ping(5, 40, 2, 0.0, 0.0),
                          ping(6, 50, 99, 1.0, 1.0), ping(7, -3000, 3, 10.0, 10.0)], "positions")
    latest = {r.technician_id: (r.seq, r.lat) for r in positions.latest_positions(technicians, pings).collect()}
    assert latest[1] == (1, 40.0) and latest[2] == (5, 0.0) and latest[4] == (None, None)
    assert len(latest) == 6
    clean = sorted(r.seq for r in positions.clean_positions(technicians, pings).collect())
    assert clean == [1, 2, 7]
    silent = {r.technician_id for r in positions.silent_technicians(
        technicians, pings, CLOCK + timedelta(hours=2), 24).collect()}
    assert silent == {2, 3, 4, 5, 6}


def test_backlog_counts_the_last_state_of_each_day(spark):
    start = CLOCK.date()
    jobs = frame(spark, [(1, "c", "l", "s", "pending", None, None, 1), (2, "c", "l", "s", "assigned", 3, None, 2)], "jobs")
    day = 24 * 60
    feed = frame(spark, [change(1, -60, 2, "pending"), change(2, day + 5, 1, "assigned"),
                         change(3, day + 9, 1, "pending"), change(4, 3 * day, 1, "cancelled"),
                         change(4, 3 * day, 1, "cancelled"), change(5, day, 70, "pending")], "job_changes")
    got = {(r.day - start).days: r.pending_jobs for r in changes.pending_backlog_daily(jobs, feed, start).collect()}
    assert got == {0: 2, 1: 3, 2: 3, 3: 2}
    none = changes.pending_backlog_daily(jobs, feed.limit(0), start).collect()
    assert [tuple(r) for r in none] == [(start, 1)]


def test_travel_takes_late_pings_in_time_order(spark, technicians):
    day = 24 * 60
    log = frame(spark, [ping(1, 0, 1, 0.0, 1.0), ping(2, day, 1, 0.0, 3.0), ping(3, 10, 1, 0.0, 2.0),
                        ping(3, 10, 1, 0.0, 2.0), ping(4, 20, 1, 0.0, 0.0)], "positions")
    got = sorted(tuple(r) for r in positions.technician_travel_daily(technicians, log).collect())
    degree = 111.19508
    assert [(r[0], r[2], round(r[3] / degree, 5)) for r in got] == [(1, 2, 1.0), (1, 1, 1.0)]


def test_map_places_poles_and_edges_on_the_map(spark, jobs, technicians):
    sites = spark.createDataFrame([(1, 90.0, 180.0), (1, -90.0, -180.0), (1, 0.0, 0.0), (1, None, 5.0)],
                                  "job_id long, lat double, lon double")
    got = {(r.zoom, r.x, r.y): (r.jobs, r.technicians) for r in map_tiles.map_view(
        jobs.where("id = 1"), technicians, frame(spark, [ping(1, 0, 1, 0.0, 10.0)], "positions"), sites, 1).collect()}
    assert got == {(0, 0, 0): (2, 1), (1, 1, 0): (1, 0), (1, 0, 1): (1, 0), (1, 1, 1): (0, 1)}
