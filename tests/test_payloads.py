"""JSON payload export round trip and parsing of recorded responses."""

from __future__ import annotations

import json

import pytest

from conftest import CLOCK, frame
from crewflow.functions import columns as C
from crewflow.sources import payloads


def test_payloads_round_trip_exactly(spark, jobs, technicians):
    odd = frame(spark, [(11, 'Qu"ote\\ é 東京', "  x ", None, None, None, None, 11)], "jobs")
    out = payloads.board_payloads(jobs.unionByName(odd), technicians)
    stored = {("/jobs/", r.id): [r[c] for c in C.PUBLIC_JOB_COLUMNS]
              for r in jobs.unionByName(odd).collect()}
    stored.update({("/technicians/", r.id): [r[c] for c in C.PUBLIC_TECHNICIAN_COLUMNS]
                   for r in technicians.collect()})
    for r in out.collect():
        parsed = json.loads(r.payload)
        assert list(parsed.values()) == stored[(r.endpoint, r.id)]
        assert list(parsed) == (C.PUBLIC_JOB_COLUMNS if r.endpoint == "/jobs/"
                                else C.PUBLIC_TECHNICIAN_COLUMNS)
        assert r.payload == json.dumps(parsed, separators=(",", ":"), ensure_ascii=False)
    sample = [r.payload for r in out.where("id = 11").collect()][0]
    assert "東京" in sample and '"required_skill":null' in sample


def captures(spark, rows):
    return frame(spark, [(i, CLOCK, ep, status, body) for i, ep, status, body in rows], "api_captures")


def test_captured_bodies_load_and_broken_ones_are_quarantined(spark):
    # Made-up recorded responses: escaped and raw Unicode, wrong JSON types,
    # extra keys, a truncated body, a plain-text error and a null body.
    body = ('[{"id": 1, "customer_name": "Caf\\u00e9", "location": "x", "required_skill": "hvac",'
            ' "status": "pending", "assigned_technician_id": null, "time_window_start": "2026-03-01"},'
            ' {"id": "2", "customer_name": "Café", "status": 5, "assigned_technician_id": 7.5},'
            ' 17, {"id": 3}]')
    rows = [(1, "/jobs/", 200, body), (2, "/jobs/", 200, "[]"), (3, "/jobs/", 200, '[{"id": 1,'),
            (4, "/jobs/", 500, "Internal Server Error"), (5, "/jobs/", None, None),
            (6, "/jobs/", 200, '{"id": 1}'), (7, "/technicians/", 200, '[{"id": 4, "name": "Ana", "skills": ""}]')]
    df = captures(spark, rows)
    got = sorted(tuple(r) for r in payloads.captured_jobs(df).collect())
    assert got == [(1, 0, 1, "Café", "x", "hvac", "pending", None),
                   (1, 1, None, "Café", None, None, None, None),
                   (1, 3, 3, None, None, None, None, None)]
    broken = {r.capture_id: r.reason for r in payloads.broken_captures(df, payloads.JOBS_ENDPOINT).collect()}
    assert broken == {3: "unparsable_body", 4: "not_ok_status", 5: "null_body", 6: "not_an_array"}
    techs = [tuple(r) for r in payloads.captured_technicians(df).collect()]
    assert techs == [(7, 0, 4, "Ana", None, "")]


def brute_force_captures(rows, endpoint, fields):
    """Parse each recorded body with Python's json module and apply the loading rules."""
    out, broken = [], set()
    for capture_id, _, ep, status, body in rows:
        if ep != endpoint:
            continue
        try:
            doc = json.loads(body) if body is not None else None
        except ValueError:
            doc = None
        if status != 200 or not isinstance(doc, list):
            broken.add(capture_id)
            continue
        for position, element in enumerate(doc):
            if not isinstance(element, dict):
                continue
            values = []
            for key, kind in fields:
                v = element.get(key)
                if kind == "BIGINT":
                    ok = isinstance(v, int) and not isinstance(v, bool) and -2**63 <= v < 2**63
                else:
                    ok = isinstance(v, str)
                values.append(v if ok else None)
            out.append((capture_id, position, *values))
    return out, broken


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_loaders_match_python_json_on_recorded_bodies(spark, folder):
    from conftest import rows_of, spark_rows, tables_dir
    from crewflow.sources.tables import read_table

    captures = read_table(spark, tables_dir(folder), "api_captures")
    rows = [tuple(r) for r in captures.collect()]
    for endpoint, fields, load in ((payloads.JOBS_ENDPOINT, payloads.JOB_FIELDS, payloads.captured_jobs),
                                   (payloads.TECHNICIANS_ENDPOINT, payloads.TECHNICIAN_FIELDS,
                                    payloads.captured_technicians)):
        want, broken = brute_force_captures(rows, endpoint, fields)
        assert spark_rows(load(captures)) == rows_of(want)
        got_broken = {r.capture_id for r in payloads.broken_captures(captures, endpoint).collect()}
        assert got_broken == broken


def test_text_after_the_array_is_quarantined_and_repeated_keys_are_not(spark):
    # Made-up bodies: one with text after the array, one whose object repeats a key.
    rows = [(1, None, "/jobs/", 200, '[{"id":1}] oops'), (2, None, "/jobs/", 200, '[{"id":1,"note":"a","note":"b"},{"id":3}]'),
            (3, None, "/jobs/", 200, '[{"id":1}],2'), (4, None, "/jobs/", 200, "[]")]
    captures = spark.createDataFrame(rows, "capture_id long, captured_at timestamp, endpoint string, http_status int, body string")
    from crewflow.sources import payloads

    assert sorted((r.capture_id, r.id) for r in payloads.captured_jobs(captures).collect()) == [(2, 1), (2, 3)]
    broken = payloads.broken_captures(captures, "/jobs/").collect()
    assert sorted((r.capture_id, r.reason) for r in broken) == [(1, "unparsable_body"), (3, "unparsable_body")]
