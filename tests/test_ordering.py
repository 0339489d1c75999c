"""Global-order helpers against brute force, over many partitions."""

from __future__ import annotations

import random

from crewflow.operators.ordering import first_at_or_above, global_rank, running_max


def test_global_rank_is_gap_free_in_order(spark):
    rng = random.Random(5)
    keys = rng.sample(range(-10**12, 10**12), 3000)
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(17)
    got = sorted((r.k, r.rank) for r in global_rank(df, ["k"], "rank", partitions=9).collect())
    assert got == [(k, i) for i, k in enumerate(sorted(keys), start=1)]


def test_global_rank_with_skewed_keys(spark):
    keys = [1] * 5 + list(range(10, 2000, 3)) + [10**15 + i for i in range(50)]
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k long, tie long")
    got = sorted(r.rank for r in global_rank(df, ["k", "tie"], "rank", partitions=5).collect())
    assert got == list(range(1, len(keys) + 1))


def test_running_max_matches_brute_force(spark):
    rng = random.Random(9)
    rows = [(seq, rng.randint(0, 10**6)) for seq in rng.sample(range(10**7), 2500)]
    df = spark.createDataFrame(rows, "seq long, v long").repartition(11)
    ordered = sorted(rows)
    best, before, upto = None, {}, {}
    for seq, v in ordered:
        before[seq] = best
        best = v if best is None else max(best, v)
        upto[seq] = best
    got = {r.seq: r.m for r in running_max(df, "seq", "v", "m", partitions=7).collect()}
    assert got == before
    got_incl = {r.seq: r.m for r in running_max(df, "seq", "v", "m", inclusive=True, partitions=7).collect()}
    assert got_incl == upto


def test_first_at_or_above_matches_brute_force(spark):
    rng = random.Random(3)
    clock, records = 0, []
    for seq in range(1, 800):
        clock = max(clock, rng.randint(0, 5000))
        records.append((seq, clock))
    probes = [(i, rng.randint(-100, 5200)) for i in range(400)] + [(900, records[10][1])]
    rec = spark.createDataFrame(records, "seq long, value long")
    prb = spark.createDataFrame(probes, "probe long, threshold long")
    got = {r.probe: r.found for r in first_at_or_above(rec, "value", "seq", prb, "threshold", "found").collect()}
    want = {p: min((s for s, v in records if v >= h), default=None) for p, h in probes}
    assert got == want


def _grouped_rows(rng, groups, n):
    # One group holds about a third of the rows, like a hot key.
    rows = []
    for i in range(n):
        g = 0 if rng.random() < 0.34 else rng.randrange(1, groups)
        rows.append((g, rng.randrange(10**6), i, rng.choice([None, rng.randrange(1000)])))
    return rows


def test_neighbours_in_group_match_lag_and_lead(spark):
    from crewflow.operators.ordering import neighbour_in_group

    rng = random.Random(11)
    rows = _grouped_rows(rng, 40, 3000)
    df = spark.createDataFrame(rows, "g long, t long, i long, v long").repartition(7)
    ordered = sorted(rows, key=lambda r: (r[0], r[1], r[2]))
    prev, nxt = {}, {}
    for a, b in zip(ordered, ordered[1:]):
        if a[0] == b[0]:
            prev[b[2]] = a[3]
            nxt[a[2]] = b[3]
    lag = {r.i: r.p for r in neighbour_in_group(df, ["g"], ["t", "i"], "v", "p", partitions=9).collect()}
    lead = {r.i: r.p for r in neighbour_in_group(df, ["g"], ["t", "i"], "v", "p", following=True,
                                                 partitions=9).collect()}
    assert lag == {r[2]: prev.get(r[2]) for r in rows}
    assert lead == {r[2]: nxt.get(r[2]) for r in rows}


def test_running_min_in_group(spark):
    from crewflow.operators.ordering import running_min_in_group

    rng = random.Random(12)
    rows = [(g, t, i, rng.randrange(10**4)) for g, t, i, _ in _grouped_rows(rng, 30, 2500)]
    df = spark.createDataFrame(rows, "g long, t long, i long, v long")
    best, want = {}, {}
    for g, t, i, v in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        want[i] = best.get(g)
        best[g] = v if g not in best else min(best[g], v)
    got = {r.i: r.m for r in running_min_in_group(df, ["g"], ["t", "i"], "v", "m", partitions=8).collect()}
    assert got == want
