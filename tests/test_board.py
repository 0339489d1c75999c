"""Board views and facets on hand-written rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import CLOCK, frame
from crewflow.functions import columns as C
from crewflow.operators import board, facets


def ids(df, col="id"):
    return sorted(r[col] for r in df.collect())


def test_quick_filters(jobs):
    out = board.filter_jobs(jobs, CLOCK)
    by_mode = {}
    for r in out.collect():
        by_mode.setdefault(r.mode, set()).add(r.id)
    assert by_mode["all"] == set(range(1, 11))
    assert by_mode["unassigned"] == {1, 2, 3, 4, 5, 6, 7, 8, 10}
    assert by_mode["soon"] == {1, 3, 8}
    assert ids(board.filter_job_ids(jobs, "no-such-mode")) == list(range(1, 11))


def test_near_miss_boundary_is_inclusive_to_the_microsecond(jobs):
    assert ids(board.near_miss_jobs(jobs, CLOCK)) == [1, 3, 8]


def test_near_miss_filter_reaches_the_scan(spark, tmp_path, jobs):
    path = str(tmp_path / "jobs.parquet")
    jobs.write.parquet(path)
    plan = board.near_miss_jobs(spark.read.parquet(path), CLOCK)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "time_window_start" in plan.split("PushedFilters")[1]


def test_display_case(spark):
    df = spark.createDataFrame([("in_progress",), ("ASSIGNED",), ("on hold",), ("",), (None,),
                                ("  two  spaces",)], "s string")
    got = [r[0] for r in df.select(C.display_case("s")).collect()]
    assert got == ["In_progress", "ASSIGNED", "On Hold", "", None, "  Two  Spaces"]


def test_job_board_is_in_id_order(jobs):
    rows = board.job_board(jobs).collect()
    assert [r.id for r in rows] == list(range(1, 11))
    assert rows[0].status_label == "Pending"


def test_technician_jobs_and_counts(jobs, technicians):
    got = {r.technician_id: (list(r.job_ids), r.job_count)
           for r in board.technician_jobs(technicians, jobs).collect()}
    assert got[2] == ([9], 1) and got[1] == ([], 0) and len(got) == 6
    counts = {r.technician_id: r.job_count for r in board.technician_job_counts(technicians, jobs).collect()}
    assert counts == {k: v[1] for k, v in got.items()}


def test_jobs_with_technician_handles_orphans(spark, technicians):
    job = frame(spark, [(1, "A", "x", "s", "assigned", 77, None, 1),
                        (2, "B", "x", "s", "assigned", 2, None, 2)], "jobs")
    got = {r.id: r.technician_name for r in board.jobs_with_technician(job, technicians).collect()}
    assert got == {1: None, 2: "Ben"}


def test_technician_options_keep_namesakes_in_id_order(technicians):
    rows = [tuple(r) for r in facets.technician_options(technicians).orderBy("position").collect()]
    assert rows == [(1, "Ana"), (2, "Ben"), (3, "Cy"), (4, "Dee"), (5, "Eli"), (6, "Ana")]
    names = {r.name: list(r.ids) for r in facets.namesake_technicians(technicians).collect()}
    assert names == {"Ana": [1, 6]}


def test_facet_filter_or_within_and_across(spark, jobs, technicians):
    got = facets.facet_filter(jobs, technicians, ["south"], ["hvac", "electrical"], [])
    assert ids(got) == [1, 9]
    by_name = facets.facet_filter(jobs, technicians, [], [], ["Ben"])
    assert ids(by_name) == [9]
    names = spark.createDataFrame([("Ben",), (None,)], "name string")
    assert ids(facets.facet_filter(jobs, technicians, [], [], names)) == [9]
    empty = spark.createDataFrame([], "name string")
    assert ids(facets.facet_filter(jobs, technicians, [], [], empty)) == list(range(1, 11))


def test_facet_values_include_empty_strings(jobs):
    rows = {tuple(r) for r in facets.facet_values(jobs).collect()}
    assert ("job_type", "") in rows and ("region", "south") in rows
    assert not any(item is None for _, item in rows)


def toggles_of(spark, rows):
    return frame(spark, [(seq, CLOCK, user, facet, item) for seq, user, facet, item in rows], "toggles")


def test_current_selection_is_odd_clicks_in_last_click_order(spark):
    clicks = toggles_of(spark, [(1, 7, "region", "a"), (2, 7, "region", "b"), (3, 7, "region", "a"),
                                (4, 7, "region", "c"), (5, 7, "region", "a"), (5, 7, "region", "a"),
                                (6, 7, "region", None), (7, 8, "job_type", "x"), (8, 8, "job_type", "x")])
    got = {(r.user_id, r.facet): list(r["items"]) for r in facets.current_selections(clicks).collect()}
    assert got == {(7, "region"): ["b", "c", "a"], (8, "job_type"): []}


def test_user_visible_jobs_matches_brute_force(spark, jobs, technicians):
    clicks = toggles_of(spark, [
        (1, 1, "region", "south"), (2, 1, "job_type", "hvac"),
        (3, 2, "technician", "Ben"),
        (4, 3, "region", "north"), (5, 3, "region", "north"),
        (6, 4, "other", "zzz"),
        (7, 5, "job_type", "hvac"), (8, 5, "technician", "Ana"),
        (9, 6, "region", "nowhere")])
    got = {r.user_id: r.visible_jobs for r in facets.user_visible_jobs(clicks, jobs, technicians).collect()}
    assert got == {1: 1, 2: 1, 3: 10, 4: 10, 5: 0, 6: 0}
    assigned = (jobs.where(F.col("assigned_technician_id").isNotNull()).count())
    assert assigned == 1


def test_user_visible_jobs_random_selections_match_brute_force(spark):
    import random

    rng = random.Random(8)
    regions, skills = ["n", "s", "e", None], ["hvac", "roof", "x", None]
    tech_rows = [(t, rng.choice(["Ana", "Ben", "Cy", None]), "x", "s", t) for t in range(1, 9)]
    job_rows = [(j, "c", rng.choice(regions), rng.choice(skills), "pending",
                 rng.choice([None, 1, 2, 3, 4, 5, 6, 7, 8, 99]), None, j) for j in range(1, 120)]
    items = {"region": ["n", "s", "e", "w"], "job_type": ["hvac", "roof", "x", "zz"],
             "technician": ["Ana", "Ben", "Cy", "Dee"], "other": ["q"]}
    clicks, seq = [], 0
    for user in range(1, 40):
        for _ in range(rng.randrange(0, 9)):
            seq += 1
            facet = rng.choice(list(items))
            clicks.append((seq, user, facet, rng.choice(items[facet] + [None])))
    toggles = toggles_of(spark, clicks)
    got = {r.user_id: r.visible_jobs for r in facets.user_visible_jobs(
        toggles, frame(spark, job_rows, "jobs"), frame(spark, tech_rows, "technicians")).collect()}

    names = {t[0]: t[1] for t in tech_rows}
    want = {}
    for user in {c[1] for c in clicks}:
        counts = {}
        for _, u, facet, item in clicks:
            if u == user and item is not None:
                counts[(facet, item)] = counts.get((facet, item), 0) + 1
        chosen = {f: {i for (ff, i), n in counts.items() if ff == f and n % 2} for f in items}

        def ok(facet, value):
            return not chosen[facet] or (value is not None and value in chosen[facet])

        want[user] = sum(1 for j in job_rows
                         if ok("region", j[2]) and ok("job_type", j[3])
                         and ok("technician", names.get(j[5])))
    assert got == want
