"""Point-in-time windows against hand-worked goldens and a brute-force reading of the rules."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.functions.ranges import range_quantiles
from panelcast.operators.pointintime import (Block, Feature, anchor_positions, own_history_mean,
                                             point_in_time, point_in_time_blocks, population_total)

D = dt.date


@pytest.fixture(scope="module")
def golden(spark):
    panel = spark.createDataFrame(
        [(D(2024, 1, 1), 1, 1.0), (D(2024, 1, 2), 1, 3.0), (D(2024, 1, 4), 2, 5.0), (D(2024, 1, 7), 1, 8.0)],
        "date date, entity bigint, v double")
    universe = spark.createDataFrame([(1,), (2,), (3,)], "entity bigint")
    return panel, universe


CASES = [
    # query date, entity, skip, mean, sum, count, var, lag1, lag2, total1, total2
    (D(2023, 12, 31), 1, 0, -1, -1, -1, -1, -1, -1, -1, -1),
    (D(2024, 1, 1), 1, 0, 1, 1, 1, 0, 1, 1, 1, -1),
    (D(2024, 1, 1), 2, 0, None, 0, 0, None, -1, -1, 1, -1),
    (D(2024, 1, 3), 1, 0, 2, 4, 2, 1, 3, 1, 3, 1),
    (D(2024, 1, 5), 1, 0, 3, 3, 1, 0, -1, 3, 5, 3),
    (D(2024, 1, 7), 1, 0, 8, 8, 1, 0, 8, -1, 8, 5),
    (D(2024, 1, 7), 1, 5, 2, 4, 2, 1, 3, 1, 3, 1),
    (D(2024, 3, 1), 2, 0, 5, 5, 1, 0, -1, 5, 8, 5),
    (D(2024, 1, 7), 3, 0, None, 0, 0, None, -1, -1, 8, 5),
    (D(2024, 1, 7), 9, 0, -1, -1, -1, -1, -1, -1, 8, 5),
]


@pytest.mark.parametrize("case", CASES, ids=[f"{c[0]}-{c[1]}-skip{c[2]}" for c in CASES])
def test_golden_windows(spark, golden, case):
    panel, universe = golden
    q, e, skip, mean, total, count, var, lag1, lag2, tot1, tot2 = case
    spine = spark.createDataFrame([(q, e)], "date date, entity bigint")
    feats = [Feature("v", "mean", 2, -1.0), Feature("v", "sum", 2, -1.0), Feature("v", "count", 2, -1),
             Feature("v", "var", 2, -1.0), Feature("v", "lag", 1, -1.0), Feature("v", "lag", 2, -1.0)]
    row = point_in_time(panel, spine, "entity", feats, skip=skip, universe=universe).first()
    assert row["v_mean2"] == mean
    assert row["v_sum2"] == total
    assert row["v_count2"] == count
    assert row["v_var2"] == var
    assert row["v_lag1"] == lag1
    assert row["v_lag2"] == lag2
    totals = population_total(panel, spine.select("date"), ["v"], n=1, skip=skip, fill=-1.0).first()
    totals2 = population_total(panel, spine.select("date"), ["v"], n=2, skip=skip, fill=-1.0).first()
    assert totals["v_total1"] == tot1
    assert totals2["v_total2"] == tot2


def test_anchor_positions(spark, golden):
    panel, _ = golden
    q = spark.createDataFrame([(D(2023, 12, 31),), (D(2024, 1, 3),), (D(2024, 9, 9),)], "date date")
    got = {r["date"]: (r["_k"], r["anchor_date"]) for r in anchor_positions(panel.select("date"), q, 0).collect()}
    assert got[D(2023, 12, 31)] == (0, None)
    assert got[D(2024, 1, 3)] == (2, D(2024, 1, 2))
    assert got[D(2024, 9, 9)] == (4, D(2024, 1, 7))


def _brute(panel_rows, universe, q, e, skip, n, reducer, fill):
    """Direct reading of the point-in-time rules, one spine row at a time."""
    axis = sorted({d for d, _, _ in panel_rows})
    k = sum(1 for d in axis if d + dt.timedelta(days=skip) <= q)
    if k == 0 or e not in universe:
        return fill
    vals = {(d, ent): v for d, ent, v in panel_rows}
    if reducer == "lag":
        pos = max(1, k - n + 1)
        v = vals.get((axis[pos - 1], e))
        return fill if v is None else v
    window = axis[max(0, k - n):k]
    xs = [vals[(d, e)] for d in window if vals.get((d, e)) is not None]
    if reducer == "changes":
        seq = [vals.get((d, e)) for d in window]
        return sum(1 for a, b in zip(seq, seq[1:]) if a != b)
    if reducer == "lastmean":
        if k < n:
            return vals.get((axis[0], e))
        return sum(xs) / len(xs) if xs else None
    if reducer == "sum":
        return sum(xs)
    if reducer == "count":
        return len(xs)
    if not xs:
        return None
    if reducer == "mean":
        return sum(xs) / len(xs)
    if reducer == "max":
        return max(xs)
    if reducer == "min":
        return min(xs)
    if reducer == "var":
        m = sum(xs) / len(xs)
        return sum((x - m) ** 2 for x in xs) / len(xs)
    if reducer == "median":
        s = sorted(xs)
        h = 0.5 * (len(s) - 1)
        lo, hi = math.floor(h), math.ceil(h)
        return s[lo] + (h - lo) * (s[hi] - s[lo])
    raise ValueError(reducer)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_matches_brute_force(spark, seed):
    rnd = random.Random(seed)
    start = D(2024, 1, 1)
    # A sparse panel with gaps in the axis, NULL values and a few entities.
    days = sorted(rnd.sample(range(120), 45))
    rows = []
    for d in days:
        for e in range(1, 5):
            if rnd.random() < 0.5:
                v = None if rnd.random() < 0.15 else float(rnd.randint(0, 6))
                rows.append((start + dt.timedelta(days=d), e, v))
    universe = {1, 2, 3, 4, 5}
    spine_rows = [(start + dt.timedelta(days=rnd.randint(-5, 130)), rnd.randint(1, 6)) for _ in range(60)]
    spine_rows = sorted(set(spine_rows))
    panel = spark.createDataFrame(rows, "date date, entity bigint, v double")
    spine = spark.createDataFrame(spine_rows, "date date, entity bigint")
    u = spark.createDataFrame([(x,) for x in universe], "entity bigint")
    specs = [("mean", 3), ("mean", 40), ("sum", 5), ("sum", 40), ("count", 4), ("count", 50), ("max", 6),
             ("min", 6), ("var", 5), ("median", 5), ("median", 40), ("var", 40), ("max", 40), ("lag", 1), ("lag", 3), ("changes", 6), ("lastmean", 40)]
    for skip in (0, 3):
        feats = [Feature("v", r, n, -7.0) for r, n in specs]
        got = {(r["date"], r["entity"]): r for r in
               point_in_time(panel, spine, "entity", feats, skip=skip, universe=u).collect()}
        assert len(got) == len(spine_rows)
        for q, e in spine_rows:
            for f in feats:
                want = _brute(rows, universe, q, e, skip, f.n, f.reducer, f.fill)
                have = got[(q, e)][f.out]
                if want is None or have is None:
                    assert want == have, (q, e, skip, f.out, want, have)
                else:
                    assert have == pytest.approx(want, abs=1e-9), (q, e, skip, f.out, want, have)


def test_panels_are_computed_in_one_pass(spark, golden):
    panel, universe = golden
    other = spark.createDataFrame([(D(2024, 1, 3), 1, 2, "a"), (D(2024, 1, 5), 3, 4, None)], "date date, entity bigint, n int, s string")
    spine = spark.createDataFrame([(D(2024, 1, d), e) for d in range(1, 10) for e in (1, 2, 3, 9)], "date date, entity bigint")
    blocks = [Block(panel, [Feature("v", "lag", 1, -1.0), Feature("v", "mean", 3)], 2),
              Block(other, [Feature("n", "sum", 2, 0.0), Feature("n", "lag", 1, 0), Feature("s", "count", 2, 0)])]
    together = point_in_time_blocks(blocks, spine, "entity", universe=universe)
    got = {(r.date, r.entity): tuple(r)[2:] for r in together.collect()}
    apart = [{(r.date, r.entity): tuple(r)[2:] for r in point_in_time(b.panel, spine, "entity", b.features, b.skip, universe=universe).collect()} for b in blocks]
    assert got == {key: apart[0][key] + apart[1][key] for key in apart[0]} and len(got) == 36
    assert together._jdf.queryExecution().optimizedPlan().toString().count("FlatMapGroupsInArrow") == 1


def test_own_history_mean(spark):
    panel = spark.createDataFrame(
        [(D(2024, 1, d), 1, float(d)) for d in range(1, 15)] + [(D(2024, 1, 3), 2, None)],
        "date date, entity bigint, hits double")
    spine = spark.createDataFrame([(D(2024, 1, 1), 1), (D(2024, 1, 5), 1), (D(2024, 1, 14), 1),
                                   (D(2024, 2, 1), 1), (D(2024, 1, 9), 2)], "date date, entity bigint")
    got = {(r["date"], r["entity"]): r["hits_ownmean10"]
           for r in own_history_mean(panel, spine, "entity", "hits", 10).collect()}
    assert got[(D(2024, 1, 1), 1)] is None
    assert got[(D(2024, 1, 5), 1)] == pytest.approx(2.5)
    assert got[(D(2024, 1, 14), 1)] == pytest.approx(sum(range(4, 14)) / 10)
    assert got[(D(2024, 2, 1), 1)] == pytest.approx(sum(range(5, 15)) / 10)
    assert got[(D(2024, 1, 9), 2)] is None


def test_values_of_any_size_at_any_window(spark):
    """Large values leave no trace once they are out of the window, and small ones aren't rounded away."""
    values = [1e30, -3e-11, 4e-11, None, 1e150, 2e-11, 5e-11] + [3e-11 * i for i in range(60)]
    panel = spark.createDataFrame([(D(2024, 1, 1) + dt.timedelta(days=i), 1, v) for i, v in enumerate(values)], "date date, entity bigint, v double")
    rows = panel.collect()
    specs = [(r, n) for r in ("mean", "sum", "count", "max", "min", "var", "median") for n in (1, 2, 31, 32, 33, 60, 1500)]
    got = point_in_time(panel, panel.select("date", "entity"), "entity", [Feature("v", r, n) for r, n in specs]).collect()
    assert len(got) == len(values)
    for row in got:
        for r, n in specs:
            want = _brute([tuple(x) for x in rows], {1}, row["date"], 1, 0, n, r, None)
            assert row[f"v_{r}{n}"] == (None if want is None else pytest.approx(want, rel=1e-9, abs=1e-24)), (row["date"], r, n)


def test_range_quantiles():
    rng = np.random.default_rng(1)
    for size in (0, 1, 2, 7, 300):
        x = rng.integers(0, 40, size).astype(float)
        lo, hi = np.sort(rng.integers(0, size + 1, (2, 200)), axis=0)
        q = rng.choice([0, 0.05, 0.25, 0.5, 0.95, 1], 200)
        want = [np.quantile(x[a:b], p) if b > a else np.nan for a, b, p in zip(lo, hi, q)]
        np.testing.assert_allclose(range_quantiles(x, lo, hi, q), want, atol=1e-12)


def test_players_are_dealt_over_all_tasks(spark):
    panel = spark.range(200).select(F.lit(D(2024, 1, 1)).alias("date"), F.col("id").alias("entity"), F.lit(1.0).alias("v"))
    out = point_in_time(panel, panel.select("date", "entity"), "entity", [Feature("v", "sum", 3, 0.0)])
    tasks = out.groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) == 8 and sum(r["count"] for r in tasks) == 200
