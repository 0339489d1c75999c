"""Results do not depend on the session time zone."""

from __future__ import annotations

import pytest

from conftest import spark_rows, tables_dir
from crewflow.plans.registry import JOBS

TIME_SENSITIVE = ["near_miss_jobs", "filter_jobs", "command_volume_daily", "late_commands",
                  "jobs_as_of", "silent_technicians", "job_cycle_times", "replay_daily_outcomes",
                  "technician_utilisation_daily"]


@pytest.mark.parametrize("name", TIME_SENSITIVE)
def test_same_rows_in_any_session_time_zone(spark, name):
    results = []
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(spark_rows(JOBS[name](spark, tables_dir("sf0.001"))))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert results[0] == results[1] == results[2]
