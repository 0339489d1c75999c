"""Lifecycle commands and the replay, against a sequential model."""

from __future__ import annotations

import random
from datetime import timedelta

import pytest

from conftest import CLOCK, commands_of, frame
from crewflow.operators import lifecycle
from crewflow.operators.ordering import PARTITION, sorted_by_range

OPEN = ("pending", "assigned", "in_progress")


def model_replay(jobs, technicians, commands):
    """Apply distinct commands one by one in seq order; returns (jobs, outcomes)."""
    tokens = {}
    for tid, _, _, skills, _ in technicians:
        if skills is not None:
            for piece in skills.split(","):
                tokens[piece] = min(tokens.get(piece, tid), tid)
    known = {t[0] for t in technicians}
    state = {j[0]: [j[4], j[5]] for j in jobs}
    skill = {j[0]: j[3] for j in jobs}
    outcomes = {}
    for seq, _, job, action, tech in sorted({c[0]: c for c in commands}.values()):
        if job is None or action is None or (action in ("manual_assign", "reassign") and tech is None):
            outcomes[seq] = (422, None)
            continue
        if job not in state:
            outcomes[seq] = (400, None)
            continue
        status, current = state[job]
        code, new = 400, None
        if action == "assign" and status == "pending":
            winner = tokens.get(skill[job]) if skill[job] is not None else None
            code, new = (200, ("assigned", winner)) if winner is not None else (404, None)
        elif action == "manual_assign" and status == "pending":
            code, new = (200, ("assigned", tech)) if tech in known else (404, None)
        elif action == "reassign" and status == "assigned":
            code, new = (200, ("assigned", tech)) if tech in known else (404, None)
        elif action == "start" and status == "assigned":
            code, new = 200, ("in_progress", current)
        elif action == "complete" and status == "in_progress":
            code, new = 200, ("completed", current)
        elif action == "cancel" and status in OPEN:
            code, new = 200, ("cancelled", None)
        if new is not None:
            state[job] = list(new)
        outcomes[seq] = (code, state[job][1] if code == 200 else None)
    final = {j: tuple(v) for j, v in state.items()}
    return final, outcomes


def run_replay(spark, job_rows, tech_rows, cmd_rows):
    jobs = frame(spark, job_rows, "jobs")
    techs = frame(spark, tech_rows, "technicians")
    cmds = frame(spark, cmd_rows, "commands")
    final, outcomes = lifecycle.replay(jobs, techs, cmds)
    got_final = {r.id: (r.status, r.assigned_technician_id) for r in final.collect()}
    got_out = {r.seq: (r.code, r.technician_id) for r in outcomes.collect()}
    return got_final, got_out


def test_documented_sequence(spark, jobs, technicians):
    cmds = commands_of(spark, [(1, 1, "start", None), (2, 1, "assign", None), (3, 1, "start", None),
                               (4, 1, "complete", None), (5, 1, "cancel", None)])
    final, outcomes = lifecycle.replay(jobs, technicians, cmds)
    assert {r.seq: r.code for r in outcomes.collect()} == {1: 400, 2: 200, 3: 200, 4: 200, 5: 400}
    row = final.where("id = 1").first()
    assert (row.status, row.assigned_technician_id) == ("completed", 1)
    assert final.count() == jobs.count()


STATUSES = ["pending", "assigned", "in_progress", "completed", "cancelled", "Pending", None]
ACTIONS = ["assign", "start", "complete", "cancel", "manual_assign", "reassign", "Start", "", None]


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_replay_equals_sequential_model_on_random_logs(spark, seed):
    rng = random.Random(seed)
    tech_rows = [(i, f"t{i}", "x", rng.choice(["a,b", "b", "c, a", "", None, "d"]), i) for i in (3, 5, 8)]
    job_rows = [(j, "c", "x", rng.choice(["a", "b", "c", " a", None, "a,b", ""]),
                 rng.choice(STATUSES), rng.choice([None, 3, 5, 99]), None, j) for j in range(1, 9)]
    cmd_rows = []
    for seq in range(1, 120):
        row = (seq, CLOCK + timedelta(seconds=seq), rng.choice([1, 2, 3, 4, 5, 6, 7, 8, 42, None]),
               rng.choice(ACTIONS), rng.choice([None, 3, 5, 8, 77]))
        cmd_rows.append(row)
        if rng.random() < 0.1:
            cmd_rows.append(row)  # a redelivered copy
    got_final, got_out = run_replay(spark, job_rows, tech_rows, cmd_rows)
    want_final, want_out = model_replay(job_rows, tech_rows, cmd_rows)
    assert got_out == want_out
    assert got_final == want_final


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_commands_of_one_job_are_replayed_over_many_partitions(spark, seed):
    """Half of all commands go to one job, which then fills several whole partitions."""
    rng = random.Random(seed)
    tech_rows = [(i, f"t{i}", "x", "a", i) for i in (3, 5, 8)]
    job_rows = [(j, "c", "x", "a", rng.choice(STATUSES[:3]), rng.choice([None, 3]), None, j) for j in range(1, 40)]
    # Commands that can be accepted are rare, so that states last from one partition to the next.
    cmd_rows = [(seq, CLOCK + timedelta(seconds=seq), rng.choice([20, rng.randint(1, 40)]),
                 rng.choice(ACTIONS[:6] if rng.random() < 0.01 else ["assign", "Start"]), rng.choice([3, 5, 8, 77]))
                for seq in range(1, 3000)]
    commands = frame(spark, cmd_rows, "commands")
    ordered = sorted_by_range(commands.select("job_id", "seq"), ["job_id", "seq"])
    assert ordered.where("job_id = 20").select(PARTITION).distinct().count() >= 4
    got_final, got_out = run_replay(spark, job_rows, tech_rows, cmd_rows)
    want_final, want_out = model_replay(job_rows, tech_rows, cmd_rows)
    assert got_out == want_out
    assert got_final == want_final


@pytest.mark.parametrize("seed", [1, 2])
def test_rebuild_shows_each_call_only_what_existed_by_then(spark, seed):
    """Each call is replayed by the model with the jobs and technicians created before it."""
    rng = random.Random(seed)
    old_techs = [(1, "t1", "x", "a", -2)]
    new_techs = [(2, "t2", "x", "b,a", 30), (3, "t3", "x", "b,c", 60)]
    old_jobs = [(j, "c", "x", rng.choice("abc"), rng.choice(STATUSES), None, None, -9 + j) for j in (1, 2, 3)]
    new_jobs = [(j, "c", "x", rng.choice("abc"), "pending", None, None, 10 * j + 5) for j in (4, 5, 6, 7)]
    seqs = [s for s in range(1, 160) if s not in {r[-1] for r in new_techs + new_jobs}]
    log = [(s, CLOCK + timedelta(seconds=s), rng.choice([1, 2, 3, 4, 45, 55, 65, 75, 99, None]),
            rng.choice(ACTIONS[:6]), rng.choice([1, 2, 3, 9, None])) for s in seqs]
    commands = [c for c in log if c[0] % 2]
    calls = [c for c in log if c[0] % 2 == 0]

    final, outcomes = lifecycle.rebuild_from_calls(
        frame(spark, old_jobs, "jobs"), frame(spark, new_jobs, "jobs"),
        frame(spark, old_techs + new_techs, "technicians"), frame(spark, commands, "commands"),
        frame(spark, calls, "new_job_commands"))

    want_final, want_codes = {}, {}
    for jobs, part in ((old_jobs, commands), ([(j[-1], *j[1:]) for j in new_jobs], calls)):
        state = {j[0]: j for j in jobs}
        for call in part:
            there = [j for j in state.values() if j[-1] < call[0]]
            after, codes = model_replay(there, [t for t in old_techs + new_techs if t[-1] < call[0]], [call])
            want_codes |= codes
            state |= {j[0]: (*j[:4], *after[j[0]], *j[6:]) for j in there}
        want_final |= {j[-1]: j[4:6] for j in state.values()}
    assert {r.seq: (r.code, r.technician_id) for r in outcomes.collect()} == want_codes
    rows = final.collect()
    assert {r.created_seq: (r.status, r.assigned_technician_id) for r in rows} == want_final
    assert {r.id for r in rows} == set(range(1, 8))


def test_simple_actions_judge_each_call_against_the_snapshot(spark, jobs, technicians):
    cmds = commands_of(spark, [(1, 9, "start", None), (2, 9, "start", None), (3, 1, "cancel", None),
                               (4, 10, "cancel", None), (5, 1, "manual_assign", 77),
                               (6, 2, "manual_assign", 4), (7, 2, "manual_assign", 3),
                               (8, 9, "reassign", 3), (9, 9, "reassign", 4), (10, 555, "start", None)])
    started = {r.id: r.status for r in lifecycle.start_jobs(jobs, cmds).collect()}
    assert started[9] == "in_progress" and started[1] == "pending"
    cancelled = {r.id: (r.status, r.assigned_technician_id)
                 for r in lifecycle.cancel_jobs(jobs, cmds).collect()}
    assert cancelled[1] == ("cancelled", None) and cancelled[10] == ("cancelled", None)
    manual = {r.id: (r.status, r.assigned_technician_id)
              for r in lifecycle.manual_assign(jobs, technicians, cmds).collect()}
    assert manual[1] == ("pending", None) and manual[2] == ("assigned", 4)
    moved = {r.id: r.assigned_technician_id for r in lifecycle.reassign_jobs(jobs, technicians, cmds).collect()}
    assert moved[9] == 4
    completed = {r.id: r.status for r in lifecycle.complete_jobs(jobs, cmds).collect()}
    assert completed == {r[0]: r[4] for r in [tuple(x) for x in jobs.collect()]}


def test_validate_commands_names_the_first_missing_field(spark):
    cmds = commands_of(spark, [(1, None, None, None), (2, 4, None, None), (3, 4, "reassign", None),
                               (4, 4, "Reassign", None), (5, 4, "start", None), (5, 4, "start", None)])
    got = {r.seq: (r.valid, r.problem) for r in lifecycle.validate_commands(cmds).collect()}
    assert got == {1: (False, "missing_job_id"), 2: (False, "missing_action"),
                   3: (False, "missing_technician_id"), 4: (True, None), 5: (True, None)}


def test_late_commands_use_the_high_water_mark_of_earlier_seqs(spark):
    base = CLOCK
    rows = [(1, base, 1, "start", None), (2, base + timedelta(hours=3), 1, "start", None),
            (3, base + timedelta(hours=1, seconds=59), 1, "start", None),
            (4, base + timedelta(hours=2), 1, "start", None),
            (5, base + timedelta(hours=1, minutes=59), 1, "start", None)]
    late = lifecycle.late_commands(frame(spark, rows, "commands"), 1)
    got = {r.seq: r.watermark_ts for r in late.collect()}
    assert set(got) == {3, 5}
    assert got[3] == (base + timedelta(hours=2)).replace(tzinfo=None)


def test_cycle_times_and_hotspots(spark, jobs, technicians):
    cmds = commands_of(spark, [(10, 1, "assign", None), (70, 1, "start", None), (190, 1, "complete", None),
                               (200, 7, "assign", None), (201, 7, "reassign", 1), (260, 7, "start", None),
                               (300, 7, "complete", None), (301, 99, "start", None),
                               (302, 99, "start", None), (303, 4, "assign", None)])
    _, outcomes = lifecycle.replay(jobs, technicians, cmds)
    cycle = {r.job_id: r for r in lifecycle.job_cycle_times(outcomes).collect()}
    assert cycle[1].minutes_to_complete == pytest.approx(3.0)
    assert cycle[7].assigned_ts == (CLOCK + timedelta(seconds=201)).replace(tzinfo=None)
    assert cycle[7].minutes_to_complete == pytest.approx(99 / 60)
    hot = [tuple(r) for r in lifecycle.rejected_request_hotspots(outcomes, 2).collect()]
    assert hot == [(1, 99, 2), (2, 4, 1)]
