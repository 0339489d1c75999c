"""Skill matching and assignment on hand-written rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import TECHNICIAN_ROWS, commands_of, frame
from crewflow.operators import intake, matching


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_tokens_are_exact_untrimmed_and_distinct(technicians):
    pairs = {(r.technician_id, r.skill) for r in matching.technician_skills(technicians).collect()}
    assert (2, " fiber") in pairs and (2, "fiber") not in pairs
    assert (4, "Roofing") in pairs
    assert {p for p in pairs if p[0] == 5} == {(5, "solar"), (5, "")}
    assert (6, "") in pairs


def test_null_skills_hold_nothing(spark):
    techs = frame(spark, [(1, "A", "x", None, 1), (2, "B", "y", "a", 2)], "technicians")
    assert [tuple(r) for r in matching.technician_skills(techs).collect()] == [(2, "a")]


def test_winner_is_lowest_id_holder(technicians):
    winners = as_dict(matching.first_qualified(technicians), "skill", "technician_id")
    assert winners["hvac"] == 1 and winners["fiber"] == 3 and winners[""] == 5


def test_auto_assign_follows_every_rule(jobs, technicians):
    out = matching.auto_assign(jobs, technicians)
    rows = {r.id: (r.status, r.assigned_technician_id) for r in out.collect()}
    assert rows == {
        1: ("assigned", 1), 2: ("assigned", 1), 3: ("assigned", 3), 4: ("pending", None),
        5: ("pending", None), 6: ("pending", None), 7: ("assigned", 5), 8: ("assigned", 5),
        9: ("assigned", 2), 10: ("cancelled", None)}


def test_auto_assign_is_idempotent_and_keeps_rows(jobs, technicians):
    once = matching.auto_assign(jobs, technicians)
    twice = matching.auto_assign(once, technicians)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert once.count() == jobs.count()


def test_auto_assign_without_technicians_changes_nothing(spark, jobs):
    empty = frame(spark, [], "technicians")
    assert sorted(map(tuple, matching.auto_assign(jobs, empty).collect())) == \
        sorted(map(tuple, jobs.collect()))


def test_pending_job_holding_a_stale_technician_is_overwritten(spark, technicians):
    job = frame(spark, [(1, "A", "x", "hvac", "pending", 77, None, 1)], "jobs")
    assert matching.auto_assign(job, technicians).first().assigned_technician_id == 1


def test_candidates_of_one_skill_and_file_are_spread_over_tasks(spark):
    jobs = spark.range(400).coalesce(1).selectExpr("id", "'pending' AS status", "'hvac' AS required_skill")
    technicians = spark.range(5).selectExpr("id", "'hvac,gas' AS skills")
    pairs = matching.assignment_candidates(jobs, technicians).withColumn("task", F.spark_partition_id())
    sizes = [row["count"] for row in pairs.groupBy("task").count().collect()]
    assert sum(sizes) == 2000
    assert max(sizes) < 1000


def test_candidates_and_unmatched(jobs, technicians):
    pairs = {tuple(r) for r in matching.assignment_candidates(jobs, technicians).collect()}
    assert pairs == {(1, 1), (1, 3), (2, 1), (2, 3), (3, 3), (7, 5), (7, 6), (8, 5)}
    assert {r.id for r in matching.unmatched_jobs(jobs, technicians).collect()} == {4, 5, 6}


def test_format_blocked_match_finds_case_only_mismatch(jobs, technicians):
    rows = [tuple(r) for r in matching.format_blocked_matches(jobs, technicians).collect()]
    assert rows == [(4, "roofing", 4)]


def test_format_blocked_match_trims_no_break_space(spark):
    # Made-up skills: a no-break space and a tab around a skill token.
    techs = frame(spark, [(3, "T", "x", "a,\u00a0Solar\t", 1)], "technicians")
    job = frame(spark, [(1, "C", "x", "solar", "pending", None, None, 1)], "jobs")
    assert [tuple(r) for r in matching.format_blocked_matches(job, techs).collect()] == [(1, "solar", 3)]


def test_assign_outcomes_codes(spark, jobs, technicians):
    cmds = commands_of(spark, [(1, 99, "assign", None), (2, 1, "assign", None), (3, 1, "assign", None),
                               (4, 4, "assign", None), (5, 4, "assign", None),
                               (6, 1, "Assign", None), (7, None, "assign", None)])
    out = {r.seq: (r.code, r.detail, r.technician_id)
           for r in matching.assign_outcomes(jobs, technicians, cmds).collect()}
    assert out == {1: (400, "Job not assignable", None), 2: (200, None, 1),
                   3: (400, "Job not assignable", None), 4: (404, "No matching technician", None),
                   5: (404, "No matching technician", None)}


def test_assign_outcomes_as_of_sees_only_earlier_technicians(spark, jobs, technicians):
    requests = frame(spark, [(15, None, "Flo", "east", "roofing")], "technician_requests")
    added = intake.new_technicians(technicians, requests)
    assert [tuple(r)[0] for r in added.collect()] == [7]
    timeline = technicians.select("id", "skills", "created_seq").unionByName(
        added.select("id", "skills", "created_seq"))
    cmds = commands_of(spark, [(12, 4, "assign", None), (16, 4, "assign", None), (17, 4, "assign", None)])
    out = {r.seq: (r.code, r.technician_id)
           for r in matching.assign_outcomes_as_of(jobs, timeline, cmds).collect()}
    assert out == {12: (404, None), 16: (200, 7), 17: (400, None)}


def test_as_of_winner_changes_when_a_lower_id_arrives(spark):
    techs = frame(spark, [(9, "A", "x", "hvac", 10), (2, "B", "y", "hvac", 30)], "technicians")
    job = frame(spark, [(1, "C", "x", "hvac", "pending", None, None, 1),
                        (2, "D", "x", "hvac", "pending", None, None, 2)], "jobs")
    cmds = commands_of(spark, [(20, 1, "assign", None), (40, 2, "assign", None)])
    out = {r.seq: (r.code, r.technician_id)
           for r in matching.assign_outcomes_as_of(job, techs, cmds).collect()}
    assert out == {20: (200, 9), 40: (200, 2)}


def test_skill_first_available(spark):
    techs = frame(spark, [(9, "A", "x", "hvac,roof", 10), (2, "B", "y", "hvac", 5)], "technicians")
    out = {r.skill: (r.first_seq, r.technician_id) for r in matching.skill_first_available(techs).collect()}
    assert out == {"hvac": (5, 2), "roof": (10, 9)}


def test_technician_load_counts_open_jobs(jobs, technicians):
    load = as_dict(matching.technician_load_after_assign(jobs, technicians), "technician_id", "open_jobs")
    assert load == {1: 2, 2: 1, 3: 1, 4: 0, 5: 2, 6: 0}
    assert len(TECHNICIAN_ROWS) == len(load)


def model_as_of(jobs, technicians, calls):
    """Each call sees technicians created before it; first answerable call per job wins."""
    status = {j[0]: j[4] for j in jobs}
    skill = {j[0]: j[3] for j in jobs}
    granted, out = set(), {}
    for seq, job in sorted(calls):
        if status.get(job) != "pending" or job in granted:
            out[seq] = (400, None)
            continue
        holders = [t[0] for t in technicians
                   if t[4] < seq and t[3] is not None and skill[job] in t[3].split(",")]
        if not holders:
            out[seq] = (404, None)
            continue
        granted.add(job)
        out[seq] = (200, min(holders))
    return out


@pytest.mark.parametrize("seed", [21, 22, 23])
def test_as_of_outcomes_equal_a_direct_model(spark, seed):
    import random

    rng = random.Random(seed)
    skills = ["a", "b", "c", " a", ""]
    techs = [(tid, "t", "x", rng.choice([",".join(rng.sample(skills, 2)), "a", None, "c,a"]),
              rng.randrange(0, 200)) for tid in rng.sample(range(1, 60), 25)]
    jobs_rows = [(j, "c", "x", rng.choice(skills + [None, "a,b"]),
                  rng.choice(["pending", "pending", "assigned", None]), None, None, j) for j in range(1, 15)]
    calls = [(seq, rng.choice(list(range(1, 15)) + [99])) for seq in rng.sample(range(1, 250), 80)]
    cmds = commands_of(spark, [(seq, job, "assign", None) for seq, job in calls])
    got = {r.seq: (r.code, r.technician_id) for r in matching.assign_outcomes_as_of(
        frame(spark, jobs_rows, "jobs"), frame(spark, techs, "technicians"), cmds).collect()}
    assert got == model_as_of(jobs_rows, techs, calls)
