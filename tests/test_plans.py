"""Plan shape of the batch operators over real tables.

No operator may pair rows without an equi-key (cartesian product or nested
loop join) or evaluate Python per row; matching must never test skill
membership per job-technician pair.
"""

from __future__ import annotations

import pytest

from conftest import tables_dir
from crewflow.operators import board, changes, facets, intake, lifecycle, matching, positions, quality
from crewflow.plans import params
from crewflow.sources.tables import Tables

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")
MATCHING = ("auto_assign", "assignment_candidates", "assign_outcomes", "assign_outcomes_as_of",
            "format_blocked_matches", "skill_coverage", "classify_commands")


def operator_frames(t: Tables):
    jobs, techs, cmds = t.jobs, t.technicians, t.commands
    return {
        "auto_assign": matching.auto_assign(jobs, techs),
        "assignment_candidates": matching.assignment_candidates(jobs, techs),
        "assign_outcomes": matching.assign_outcomes(jobs, techs, cmds),
        "assign_outcomes_as_of": matching.assign_outcomes_as_of(jobs, techs, cmds),
        "format_blocked_matches": matching.format_blocked_matches(jobs, techs),
        "skill_coverage": matching.skill_coverage(jobs, techs),
        "near_miss_jobs": board.near_miss_jobs(jobs, params.SNAPSHOT_AS_OF),
        "filter_jobs": board.filter_jobs(jobs, params.SNAPSHOT_AS_OF),
        "lookup_jobs": board.lookup_jobs(jobs, cmds),
        "technician_jobs": board.technician_jobs(techs, jobs),
        "facet_filter": facets.facet_filter(jobs, techs, params.FACET_REGIONS, params.FACET_JOB_TYPES,
                                            techs.where("id in (1, 2)").select("name")),
        "current_selections": facets.current_selections(t.toggles),
        "user_visible_jobs": facets.user_visible_jobs(t.toggles, jobs, techs),
        "job_intake": intake.job_intake(jobs, t.job_requests),
        # Commands are matched before they are stored in order; the outcomes build on that.
        "classify_commands": lifecycle.classify_commands(jobs, techs, cmds),
        "replay_outcomes": lifecycle.replay_outcomes(jobs, techs, cmds),
        "late_commands": lifecycle.late_commands(cmds, 1),
        "merge_job_changes": changes.merge_job_changes(jobs, t.job_changes),
        "invalid_transitions": changes.invalid_transitions(jobs, t.job_changes),
        "latest_positions": positions.latest_positions(techs, t.positions),
        "integrity_violations": quality.integrity_violations(jobs, techs),
    }


@pytest.fixture(scope="module")
def frames(spark):
    return operator_frames(Tables(spark, tables_dir("sf0.001")))


@pytest.mark.parametrize("name", [
    "auto_assign", "assignment_candidates", "assign_outcomes", "assign_outcomes_as_of",
    "format_blocked_matches", "skill_coverage", "near_miss_jobs", "filter_jobs", "lookup_jobs",
    "technician_jobs", "facet_filter", "current_selections", "user_visible_jobs", "job_intake",
    "classify_commands", "replay_outcomes", "late_commands", "merge_job_changes", "invalid_transitions",
    "latest_positions", "integrity_violations"])
def test_no_pairing_without_keys_and_no_python(frames, name):
    plan = frames[name]._jdf.queryExecution().executedPlan().toString()
    for word in FORBIDDEN:
        assert word not in plan, (name, word)


@pytest.mark.parametrize("name", MATCHING)
def test_matching_never_tests_membership_per_pair(frames, name):
    plan = frames[name]._jdf.queryExecution().executedPlan().toString()
    assert "array_contains" not in plan
    if name == "assign_outcomes":
        # Skills are matched before the stored table of one row per job; the calls then join it once.
        assert plan.count("Join") == 1
    else:
        assert "Generate explode" in plan and "Join" in plan


@pytest.mark.parametrize("name", ["classify_commands", "replay_outcomes"])
def test_replay_aggregates_are_hash_based(frames, name):
    plan = frames[name]._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan
