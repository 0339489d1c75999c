"""Silence alerts from streamed pings equal a walk over the whole log."""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import timedelta

from pyspark.sql import functions as F

from conftest import assert_same, frame, rows_of, spark_rows, tables_dir, ts
from crewflow.plans import streams as stream_jobs
from crewflow.sources.tables import read_table, table_path
from crewflow.streaming import silence
from test_spatial_assignment import usable
from test_streams import out_dir, run, split_folder


def model_alerts(technicians, positions) -> list[tuple]:
    known, counted, clock = {row.id for row in technicians}, defaultdict(set), None
    for row in sorted({row.seq: row for row in positions}.values(), key=lambda row: row.seq):
        late = clock is not None and row.ts < clock - timedelta(hours=1)
        if not late and row.technician_id in known and usable(row):
            counted[row.technician_id].add(row.ts)
        clock = row.ts if clock is None else max(clock, row.ts)
    alerts = []
    for technician, times in counted.items():
        times = sorted(times)
        alerts += [(technician, a, b) for a, b in zip(times, times[1:]) if b - a > timedelta(hours=24)]
        if clock - times[-1] > timedelta(hours=25):
            alerts.append((technician, times[-1], None))
    return alerts


def assert_alerts(spark, folder, found):
    assert_same(spark_rows(found), rows_of(model_alerts(read_table(spark, folder, "technicians").collect(),
                                                        read_table(spark, folder, "positions").collect())))


def test_one_batch_over_odd_rows(spark):
    assert_alerts(spark, tables_dir("odd"), stream_jobs.stream_silence_alerts(spark, tables_dir("odd")))


def test_many_batches_and_a_restart_neither_lose_nor_repeat_alerts(spark):
    folder, out = split_folder(spark, tables_dir("sf0.01"), "positions", 6, upto=3), out_dir()
    run(silence.start_stream_silence_alerts, spark, folder, out, max_files_per_trigger=1)
    assert_alerts(spark, folder, silence.read_stream_silence_alerts(spark, out))
    split_folder(spark, tables_dir("sf0.01"), "positions", 6, into=folder)
    run(silence.start_stream_silence_alerts, spark, folder, out, max_files_per_trigger=2)
    assert_alerts(spark, folder, silence.read_stream_silence_alerts(spark, out))


def test_an_alert_does_not_wait_for_the_next_ping(spark, tmp_path):
    """Device 1 stops. The pings of device 2 alone move the clock past its day, and later device 1 is back."""
    folder, out, day = str(tmp_path), out_dir(), ts("2026-03-01 00:00")
    frame(spark, [(i, None, None, None, i) for i in (1, 2)], "technicians").write.parquet(table_path(folder, "technicians"))
    pings = [[(1, 0, 1), (2, 1, 2), (3, 20, 2)], [(4, 26, 2), (5, 24.5, 1)], [(6, 60, 2), (7, 59.5, 1)]]
    raised = []
    for part, rows in enumerate(pings):
        target = f"{table_path(folder, 'positions')}/part-{part}"
        frame(spark, [(seq, day + timedelta(hours=hours), technician, 1.0, 1.0, "automatic", None)
                      for seq, hours, technician in rows], "positions").coalesce(1).write.parquet(f"{folder}/new-{part}")
        os.makedirs(os.path.dirname(target), exist_ok=True)
        name = next(name for name in os.listdir(f"{folder}/new-{part}") if name.endswith(".parquet"))
        os.rename(f"{folder}/new-{part}/{name}", f"{target}.parquet")
        run(silence.start_stream_silence_alerts, spark, folder, out)
        alerts = silence.read_stream_silence_alerts(spark, out).where("technician_id = 1")
        hours = [(F.unix_micros(name) - F.unix_micros(F.lit(day))) / silence.HOUR for name in ("last_ts", "back_ts")]
        raised.append(sorted(map(tuple, alerts.select(*hours).collect())))
    # The ping of hour 24.5 is over an hour late once the clock stands at 26, so the silence goes on.
    assert raised == [[], [(0.0, None)], [(0.0, 59.5)]]
