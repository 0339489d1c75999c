"""Properties over the real tables: agreement between jobs, partition invariance."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import spark_rows, tables_dir
from crewflow.operators import facets, lifecycle, matching
from crewflow.sources.tables import Tables

SIMPLE = {
    "start": lambda j, t, c: lifecycle.start_jobs(j, c),
    "complete": lambda j, t, c: lifecycle.complete_jobs(j, c),
    "cancel": lambda j, t, c: lifecycle.cancel_jobs(j, c),
    "manual_assign": lifecycle.manual_assign,
    "reassign": lifecycle.reassign_jobs,
}


@pytest.mark.parametrize("action", sorted(SIMPLE))
def test_single_action_update_equals_replay_of_that_action(spark, action):
    t = Tables(spark, tables_dir("sf0.01"))
    only = t.commands.where(F.col("action") == action)
    direct = SIMPLE[action](t.jobs, t.technicians, only)
    replayed, _ = lifecycle.replay(t.jobs, t.technicians, only)
    assert spark_rows(direct) == spark_rows(replayed)


def test_assign_only_replay_equals_auto_assign_on_called_jobs(spark):
    t = Tables(spark, tables_dir("sf0.01"))
    calls = t.commands.where((F.col("action") == "assign") & F.col("job_id").isNotNull())
    replayed, _ = lifecycle.replay(t.jobs, t.technicians, calls)
    called = calls.select(F.col("job_id").alias("id")).distinct()
    auto = matching.auto_assign(t.jobs.join(called, "id", "left_semi"), t.technicians)
    assert spark_rows(replayed.join(called, "id", "left_semi")) == spark_rows(auto)


@pytest.mark.parametrize("name", ["auto_assign", "assign_outcomes", "replay", "selections", "visible"])
def test_partitioning_never_changes_a_result(spark, name):
    def run(partitions: int, shuffle: str):
        spark.conf.set("spark.sql.shuffle.partitions", shuffle)
        t = Tables(spark, tables_dir("sf0.01"))
        jobs, techs = t.jobs.repartition(partitions), t.technicians.repartition(partitions)
        cmds, toggles = t.commands.repartition(partitions), t.toggles.repartition(partitions)
        if name == "auto_assign":
            return spark_rows(matching.auto_assign(jobs, techs))
        if name == "assign_outcomes":
            return spark_rows(matching.assign_outcomes(jobs, techs, cmds))
        if name == "replay":
            return spark_rows(lifecycle.replay(jobs, techs, cmds)[1])
        if name == "selections":
            return spark_rows(facets.current_selections(toggles))
        return spark_rows(facets.user_visible_jobs(toggles, jobs, techs))

    try:
        assert run(1, "3") == run(13, "17")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
