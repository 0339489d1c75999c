"""Streams equal their batch jobs: one micro-batch, many, and after a restart.

The multi-batch runs split a log into files in arrival (seq) order and read
one file per micro-batch; the restart runs stop after half of the files,
add the rest, and resume from the same checkpoint.
"""

from __future__ import annotations

import os
import random
import shutil
import tempfile
from datetime import datetime, timedelta, timezone

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import assert_same, frame, spark_rows, tables_dir
from crewflow.operators import changes, facets, intake, lifecycle, matching, positions
from crewflow.sources.tables import read_table, table_path
from crewflow.streaming import streams

SF = "sf0.01"
STATIC = ["jobs", "technicians", "job_requests", "technician_requests", "commands",
          "positions", "toggles", "job_changes", "api_captures"]


def split_folder(spark, source: str, log: str, parts: int, upto: int | None = None,
                 into: str | None = None, reach=0) -> str:
    """A tables folder whose ``log`` is ``parts`` files in seq order (the first ``upto``).

    With ``reach``, rows up to so many places apart arrive in another order.
    """
    folder = into or tempfile.mkdtemp(prefix="crewflow-split-", dir="/tmp")
    for name in STATIC:
        if name != log and not os.path.exists(table_path(folder, name)):
            os.symlink(table_path(source, name), table_path(folder, name))
    rows = pq.read_table(table_path(source, log))
    rows = rows.take(pc.sort_indices(rows, sort_keys=[("seq", "ascending")]))
    if reach:
        rows = rows.take(sorted(range(rows.num_rows), key=lambda index: jittered(index, reach)))
    target = table_path(folder, log)
    os.makedirs(target, exist_ok=True)
    size = -(-rows.num_rows // parts)
    for i in range(parts if upto is None else upto):
        path = f"{target}/part-{i:04d}.parquet"
        if not os.path.exists(path):
            pq.write_table(rows.slice(i * size, size), path)
            # The file source takes files in modification-time order; parts
            # written within one clock tick would otherwise arrive in any order.
            os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return folder


def run(start, spark, folder, out, **kw):
    query = start(spark, folder, out, **kw)
    query.awaitTermination()


def out_dir() -> str:
    return tempfile.mkdtemp(prefix="crewflow-stream-", dir="/tmp")


def batch_assign_arrivals(spark, folder):
    rows = read_table(spark, folder, "job_changes").dropDuplicates(["seq"])
    return streams.assign_arrivals(rows, read_table(spark, folder, "technicians"))


def batch_selections(spark, folder):
    return facets.current_selections(read_table(spark, folder, "toggles"))


def batch_latest_positions(spark, folder):
    return positions.latest_positions(read_table(spark, folder, "technicians"),
                                      read_table(spark, folder, "positions"))


def batch_merge(spark, folder):
    return changes.merge_job_changes(read_table(spark, folder, "jobs"),
                                     read_table(spark, folder, "job_changes"))


def batch_outcomes(spark, folder):
    return matching.assign_outcomes(read_table(spark, folder, "jobs"),
                                    read_table(spark, folder, "technicians"),
                                    read_table(spark, folder, "commands"))


def batch_lifecycle(spark, folder):
    commands = read_table(spark, folder, "commands")
    late = lifecycle.late_commands(commands, 1).select("seq")
    on_time = lifecycle.distinct_commands(commands).join(late, "seq", "left_anti")
    final, _ = lifecycle.replay(read_table(spark, folder, "jobs"),
                                read_table(spark, folder, "technicians"), on_time)
    return final


def drained_lifecycle(spark, folder, out):
    streams.finish_stream_lifecycle(spark, folder, out)
    return streams.read_stream_lifecycle(spark, folder, out)


CASES = {
    "assign": (streams.start_stream_assign, lambda s, f, o: streams.read_stream_assign(s, o),
               batch_assign_arrivals, "job_changes"),
    "outcomes": (streams.start_stream_assign_outcomes,
                 lambda s, f, o: streams.read_stream_assign_outcomes(s, o), batch_outcomes, "commands"),
    "selections": (streams.start_stream_current_selections,
                   lambda s, f, o: streams.read_stream_current_selections(s, o), batch_selections,
                   "toggles"),
    "positions": (streams.start_stream_latest_positions, streams.read_stream_latest_positions,
                  batch_latest_positions, "positions"),
    "merge": (streams.start_stream_merge_job_changes, streams.read_stream_merge_job_changes,
              batch_merge, "job_changes"),
    "lifecycle": (streams.start_stream_lifecycle, drained_lifecycle, batch_lifecycle,
                  "commands"),
}


@pytest.mark.parametrize("case", sorted(CASES))
def test_single_batch_equals_batch_job(spark, case):
    start, read, batch, _ = CASES[case]
    folder = tables_dir(SF)
    out = out_dir()
    run(start, spark, folder, out)
    assert_same(spark_rows(read(spark, folder, out)), spark_rows(batch(spark, folder)))


@pytest.mark.parametrize("case", sorted(CASES))
def test_many_batches_and_restart_equal_batch_job(spark, case):
    start, read, batch, log = CASES[case]
    parts = 6
    folder = split_folder(spark, tables_dir(SF), log, parts, upto=3)
    out = out_dir()
    run(start, spark, folder, out, max_files_per_trigger=1)
    split_folder(spark, tables_dir(SF), log, parts, into=folder)
    run(start, spark, folder, out, max_files_per_trigger=2)
    assert_same(spark_rows(read(spark, folder, out)), spark_rows(batch(spark, folder)))


def test_job_intake_stream_numbers_every_valid_call_once(spark):
    parts = 5
    folder = split_folder(spark, tables_dir(SF), "job_requests", parts, upto=2)
    out = out_dir()
    run(streams.start_stream_job_intake, spark, folder, out, max_files_per_trigger=1)
    split_folder(spark, tables_dir(SF), "job_requests", parts, into=folder)
    run(streams.start_stream_job_intake, spark, folder, out, max_files_per_trigger=1)
    got = streams.read_stream_job_intake(spark, out)
    table = streams.read_stream_jobs_table(spark, folder, out)
    assert table.columns == read_table(spark, folder, "jobs").columns
    assert table.select("id").distinct().count() == read_table(spark, folder, "jobs").count() + got.count()
    requests = read_table(spark, folder, "job_requests")
    expected = intake.new_jobs(read_table(spark, folder, "jobs"), requests)
    cols = ["created_seq", "customer_name", "location", "required_skill", "status",
            "assigned_technician_id"]
    assert_same(spark_rows(got.select(*cols)), spark_rows(expected.select(*cols)))
    top = read_table(spark, folder, "jobs").agg(F.max("id")).first()[0]
    ids = [r[0] for r in got.select("id").collect()]
    assert len(ids) == len(set(ids))
    assert min(ids) > top
    # A single batch over the same calls gives exactly the batch ids.
    out2 = out_dir()
    run(streams.start_stream_job_intake, spark, tables_dir(SF), out2)
    assert_same(spark_rows(streams.read_stream_job_intake(spark, out2).select("created_seq", "id")),
                spark_rows(expected.select("created_seq", "id")))
    quarantined = spark.read.parquet(f"{out}/quarantine").count()
    assert quarantined == requests.where(
        F.col("customer_name").isNull() | F.col("location").isNull()
        | F.col("required_skill").isNull()).count()


def near_miss_model(rows) -> list[tuple]:
    """Sequential model: walk distinct changes in seq order, alert each job once."""
    import datetime as dt

    seen, clock, state, alerted, out = set(), None, {}, set(), []
    for seq, ts, job, status, start in sorted(rows, key=lambda r: r[0]):
        if seq in seen:
            continue
        seen.add(seq)
        clock = ts if clock is None else max(clock, ts)
        state[job] = (status, start)
        for j, (st, tw) in state.items():
            if j in alerted or st != "pending" or tw is None:
                continue
            if tw <= clock + dt.timedelta(minutes=30):
                alerted.add(j)
                out.append((j, seq, tw))
    return out


def test_near_miss_stream_equals_sequential_model(spark):
    from conftest import rows_of

    parts = 4
    folder = split_folder(spark, tables_dir(SF), "job_changes", parts, upto=2)
    out = out_dir()
    run(streams.start_stream_near_miss, spark, folder, out, max_files_per_trigger=1)
    split_folder(spark, tables_dir(SF), "job_changes", parts, into=folder)
    run(streams.start_stream_near_miss, spark, folder, out, max_files_per_trigger=1)
    feed = read_table(spark, folder, "job_changes").select(
        "seq", "ts", "id", "status", "time_window_start").collect()
    expected = rows_of(near_miss_model([tuple(r) for r in feed]))
    assert_same(spark_rows(streams.read_stream_near_miss(spark, out)), expected)
    single = out_dir()
    run(streams.start_stream_near_miss, spark, tables_dir(SF), single)
    assert_same(spark_rows(streams.read_stream_near_miss(spark, single)), expected)


@pytest.mark.parametrize("case", ["lifecycle", "selections", "merge"])
def test_compacted_logs_give_the_same_result(spark, monkeypatch, case):
    monkeypatch.setattr(streams, "COMPACT_EVERY", 2)
    start, read, batch, log = CASES[case]
    folder = split_folder(spark, tables_dir(SF), log, 7)
    out = out_dir()
    run(start, spark, folder, out, max_files_per_trigger=1)
    assert os.path.isdir(next(p for p in [os.path.join(out, d) for d in os.listdir(out)]
                              if p.endswith("_compacted")))
    assert_same(spark_rows(read(spark, folder, out)), spark_rows(batch(spark, folder)))


def test_compacted_near_miss_state(spark, monkeypatch):
    from conftest import rows_of

    monkeypatch.setattr(streams, "COMPACT_EVERY", 2)
    folder = split_folder(spark, tables_dir(SF), "job_changes", 5)
    out = out_dir()
    run(streams.start_stream_near_miss, spark, folder, out, max_files_per_trigger=1)
    feed = read_table(spark, folder, "job_changes").select(
        "seq", "ts", "id", "status", "time_window_start").collect()
    expected = rows_of(near_miss_model([tuple(r) for r in feed]))
    assert_same(spark_rows(streams.read_stream_near_miss(spark, out)), expected)


def jittered(index: int, reach: int) -> float:
    """A place near ``index``, so that rows up to ``reach`` apart change order."""
    return index + (index * 7919 % 101) / 101 * reach


@pytest.mark.parametrize("case, reach", [("outcomes", 100_000), ("lifecycle", 6)])
def test_calls_that_overtake_each_other_give_the_batch_result(spark, case, reach):
    start, read, batch, log = CASES[case]
    folder = split_folder(spark, tables_dir(SF), log, 6, upto=4, reach=reach)
    out = out_dir()
    run(start, spark, folder, out, max_files_per_trigger=1)
    read(spark, folder, out).count()  # what a drained stream gives must not spoil a later restart
    split_folder(spark, tables_dir(SF), log, 6, into=folder, reach=reach)
    run(start, spark, folder, out, max_files_per_trigger=1)
    assert_same(spark_rows(read(spark, folder, out)), spark_rows(batch(spark, folder)))


def test_late_commands_reported_by_the_stream_equal_the_batch_report(spark):
    from crewflow.operators import lifecycle as batch_lifecycle

    folder = split_folder(spark, tables_dir(SF), "commands", 5)
    out = out_dir()
    run(streams.start_stream_lifecycle, spark, folder, out, max_files_per_trigger=1)
    streams.finish_stream_lifecycle(spark, folder, out)
    got = streams.read_stream_lifecycle_late(spark, out)
    want = batch_lifecycle.late_commands(read_table(spark, folder, "commands"), 1)
    assert spark_rows(got) == spark_rows(want)


def test_refreshed_roster_matches_batch_and_sees_new_technicians(spark):
    import shutil

    import pyarrow as pa

    folder = split_folder(spark, tables_dir(SF), "job_changes", 4, upto=2)
    # Give the folder its own technicians table, as a folder that can grow.
    roster = table_path(folder, "technicians")
    os.remove(roster)
    os.makedirs(roster)
    shutil.copy(table_path(tables_dir(SF), "technicians"), f"{roster}/part-0000.parquet")
    out = out_dir()
    start = streams.start_stream_assign
    run(start, spark, folder, out, max_files_per_trigger=1, refresh_roster=True)
    first = spark_rows(streams.read_stream_assign(spark, out, refresh_roster=True))
    assert first == spark_rows(batch_assign_arrivals(spark, folder))
    # A new technician (made up for the test) holding every pending skill of the next rows.
    later = pq.read_table(table_path(folder, "job_changes"))
    split_folder(spark, tables_dir(SF), "job_changes", 4, into=folder)
    skills = sorted({s for s in pq.read_table(table_path(folder, "job_changes")).column("required_skill")
                     .to_pylist() if s and "," not in s})
    assert later.num_rows > 0 and skills
    extra = pa.table({"id": [1], "name": ["New"], "location": ["x"], "skills": [",".join(skills)],
                      "created_seq": [0]})
    existing = pq.read_table(f"{roster}/part-0000.parquet")
    lowest = min(existing.column("id").to_pylist())
    extra = extra.set_column(0, "id", pa.array([lowest - 1], pa.int64()))
    pq.write_table(extra.cast(existing.schema), f"{roster}/part-0001.parquet")
    run(start, spark, folder, out, max_files_per_trigger=1, refresh_roster=True)
    got = streams.read_stream_assign(spark, out, refresh_roster=True)
    winners = {r.seq: r.assigned_technician_id for r in got.collect()}
    newer = [r["seq"] for r in pq.read_table(f"{table_path(folder, 'job_changes')}/part-0003.parquet")
             .select(["seq", "status", "required_skill"]).to_pylist()
             if r["status"] == "pending" and r["required_skill"] in skills]
    assert newer and all(winners[s] == lowest - 1 for s in newer)


def test_lifecycle_with_late_and_reordered_commands_in_every_file(spark, tmp_path):
    """Commands overtake each other by up to fifty minutes, and each file has some that are hours late."""
    rng = random.Random(7)
    start = datetime(2026, 3, 1, tzinfo=timezone.utc)
    frame(spark, [(i, None, None, "a", rng.choice(["pending", "assigned"]), 1, None, i) for i in range(1, 13)],
          "jobs").write.parquet(table_path(str(tmp_path), "jobs"))
    frame(spark, [(1, None, None, "a", 1), (2, None, None, "a", 2)],
          "technicians").write.parquet(table_path(str(tmp_path), "technicians"))
    actions = ["assign", "start", "complete", "cancel", "manual_assign", "reassign"]
    log = []
    for seq in range(1, 361):
        lag = timedelta(hours=rng.randint(2, 9)) if seq % 11 == 0 else timedelta(0)
        log.append((seq, start + timedelta(minutes=2 * seq) - lag, rng.randint(1, 12), rng.choice(actions), rng.choice([1, 2, 9])))
    log.sort(key=lambda row: 2 * row[0] + rng.randint(0, 50))
    for part in range(6):
        folder = f"{tmp_path}/part-{part}"
        frame(spark, log[60 * part:60 * part + 60], "commands").coalesce(1).write.parquet(folder)
        target = f"{table_path(str(tmp_path), 'commands')}/part-{part}.parquet"
        os.makedirs(os.path.dirname(target), exist_ok=True)
        shutil.copy(next(f"{folder}/{name}" for name in os.listdir(folder) if name.endswith(".parquet")), target)
        os.utime(target, (1_700_000_000 + part, 1_700_000_000 + part))
    out = out_dir()
    run(streams.start_stream_lifecycle, spark, str(tmp_path), out, max_files_per_trigger=1)
    assert_same(spark_rows(drained_lifecycle(spark, str(tmp_path), out)), spark_rows(batch_lifecycle(spark, str(tmp_path))))
    late = streams.read_stream_lifecycle_late(spark, out)
    expected = lifecycle.late_commands(read_table(spark, str(tmp_path), "commands"), 1)
    assert late.count() > 20
    assert_same(spark_rows(late), spark_rows(expected.select(*late.columns)))
