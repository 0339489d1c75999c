"""Jobs that publish tables, reports and quarantines, and their reruns."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from conftest import spark_rows, tables_dir
from crewflow.plans import board, dispatch, intake, lifecycle, records
from crewflow.session import work_dir


def newest_run(spark, job: str) -> str:
    base = work_dir(spark).removeprefix("file:")
    runs = sorted(glob.glob(f"{base}/crewflow/{job}/run-*"))
    assert runs, job
    return runs[-1]


def test_auto_assign_publishes_a_new_jobs_version(spark):
    out = dispatch.auto_assign(spark, tables_dir("sf0.001"))
    folder = newest_run(spark, "jobs")
    assert spark_rows(spark.read.parquet(folder)) == spark_rows(out)


def test_job_intake_rerun_gives_the_same_table_and_quarantines_rejects(spark):
    first = spark_rows(intake.job_intake(spark, tables_dir("sf0.01")))
    second = spark_rows(intake.job_intake(spark, tables_dir("sf0.01")))
    assert first == second
    rejects = spark.read.parquet(newest_run(spark, "quarantine/job_requests"))
    assert rejects.where(F.col("code") != 422).count() == 0
    assert rejects.count() > 0


def test_replay_publishes_outcomes_and_quarantines_422(spark):
    final = lifecycle.replay_final_jobs(spark, tables_dir("sf0.001"))
    outcomes = spark.read.parquet(newest_run(spark, "replay_outcomes"))
    quarantined = spark.read.parquet(newest_run(spark, "quarantine/replay_commands"))
    assert quarantined.count() == outcomes.where(F.col("code") == 422).count()
    assert final.count() == spark.read.parquet(f"{tables_dir('sf0.001')}/jobs.parquet").count()


def test_integrity_report_and_quarantine(spark):
    report = records.integrity_violations(spark, tables_dir("odd"))
    jobs_q = spark.read.parquet(newest_run(spark, "quarantine/jobs"))
    flagged = report.where(F.col("table_name") == "jobs").select("id").distinct()
    assert jobs_q.select("id").distinct().count() == flagged.count()


def test_payload_folders_hold_one_json_object_per_line(spark):
    out = board.export_board_payloads(spark, tables_dir("sf0.001"))
    folder = newest_run(spark, "payloads")
    assert sorted(os.listdir(folder)) == ["jobs", "technicians"]
    lines = spark.read.text(f"{folder}/jobs").count()
    assert lines == out.where(F.col("endpoint") == "/jobs/").count()


def test_absent_table_loads_empty_and_round_trips(spark, tmp_path):
    from crewflow.sources.storage import load_table, write_version
    from crewflow.sources.tables import JOBS

    folder = str(tmp_path / "jobs_v1")
    assert load_table(spark, folder, JOBS).count() == 0
    jobs = spark.read.parquet(f"{tables_dir('sf0.001')}/jobs.parquet")
    written = write_version(jobs, folder)
    assert spark_rows(load_table(spark, folder, JOBS)) == spark_rows(written) == spark_rows(jobs)
