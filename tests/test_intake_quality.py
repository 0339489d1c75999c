"""Intake of create calls and integrity checks on hand-written rows."""

from __future__ import annotations

from conftest import CLOCK, frame
from crewflow.operators import intake, quality


def test_valid_requests_get_gap_free_ids_after_the_largest(spark, jobs):
    calls = frame(spark, [(5, CLOCK, "A", "x", "hvac"), (3, CLOCK, "B", None, "hvac"),
                          (9, CLOCK, "A", "x", "hvac"), (7, CLOCK, "C", "", "")], "job_requests")
    ids = {r.seq: r.id for r in intake.allocate_job_ids(jobs, calls).collect()}
    assert ids == {5: 11, 7: 12, 9: 13}
    after = intake.job_intake(jobs, calls)
    new = {r.id: (r.status, r.assigned_technician_id, r.created_seq)
           for r in after.where("id > 10").collect()}
    assert new == {11: ("pending", None, 5), 12: ("pending", None, 7), 13: ("pending", None, 9)}
    checked = {r.seq: (r.code, list(r.missing)) for r in intake.validate_job_requests(calls).collect()}
    assert checked[3] == (422, ["location"]) and checked[7] == (200, [])


def test_ids_start_at_one_for_an_empty_table(spark):
    calls = frame(spark, [(2, CLOCK, "A", "x", "s"), (1, CLOCK, "B", "y", "t")], "job_requests")
    ids = {r.seq: r.id for r in intake.allocate_job_ids(frame(spark, [], "jobs"), calls).collect()}
    assert ids == {1: 1, 2: 2}


def test_many_partitions_keep_ids_gap_free(spark, jobs):
    rows = [(seq, CLOCK, "c", "l" if seq % 7 else None, "s") for seq in range(1000, 0, -1)]
    calls = frame(spark, rows, "job_requests").repartition(13)
    ids = sorted((r.seq, r.id) for r in intake.allocate_job_ids(jobs, calls).collect())
    assert [i for _, i in ids] == list(range(11, 11 + len(ids)))


def test_technician_intake_keeps_skills_verbatim(spark, technicians):
    calls = frame(spark, [(1, CLOCK, "Zed", "x", " a,,B "), (2, CLOCK, "Y", "y", None)],
                  "technician_requests")
    rows = [tuple(r) for r in intake.new_technicians(technicians, calls).collect()]
    assert rows == [(7, "Zed", "x", " a,,B ", 1)]
    bad = intake.rejected_requests(calls, intake.TECHNICIAN_PARAMETERS)
    assert [(r.seq, r.code, list(r.missing)) for r in bad.collect()] == [(2, 422, ["skills"])]


def test_duplicate_requests(spark):
    calls = frame(spark, [(1, CLOCK, "A", "x", "s"), (2, CLOCK, "A", "x", "s"), (3, CLOCK, "A ", "x", "s"),
                          (4, CLOCK, "A", "x", "s"), (5, CLOCK, None, "x", "s"), (6, CLOCK, None, "x", "s")],
                  "job_requests")
    assert [tuple(r) for r in intake.duplicate_job_requests(calls).collect()] == [("A", "x", "s", 3, 1, 4)]


def test_integrity_violations(spark, jobs, technicians):
    extra_jobs = jobs.unionByName(frame(spark, [(1, "Dup", "x", "s", "pending", None, None, 11),
                                                (11, "Orph", "x", "s", "assigned", 77, None, 12),
                                                (12, None, "x", "s", "pending", None, None, 13)], "jobs"))
    extra_techs = technicians.unionByName(frame(spark, [(7, "Nul", "x", None, 70)], "technicians"))
    got = sorted(tuple(r) for r in quality.integrity_violations(extra_jobs, extra_techs).collect())
    assert got == [("jobs", 1, "duplicate_id"), ("jobs", 11, "orphan_technician"),
                   ("jobs", 12, "null_required"), ("technicians", 7, "null_required")]
    offending = quality.offending_rows(extra_jobs, quality.integrity_violations(extra_jobs, extra_techs),
                                       "jobs")
    assert offending.count() == 4
