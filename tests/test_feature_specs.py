"""Features from spec rows against a plain computation, on a small panel made up for the test."""

import math
from datetime import date, timedelta

import numpy as np
from pyspark.sql import Row

from panelcast.plans.feature_specs import column_name, panel_block, spec_fault

DAY = date(2024, 3, 1)


def spec(i, reducer, n=1, skip=0, fill=-1.0, panel="p", measure="x"):
    return Row(feature_id=i, panel=panel, measure=measure, reducer=reducer, n=n, skip=skip, fill=fill)


def plain(rows, axis, q, player, s):
    k = sum(d + timedelta(s.skip) <= q for d in axis)
    if s.reducer == "total":
        return s.fill if k < s.n else sum(v for (d, _), v in rows.items() if d == axis[k - s.n] and v is not None)
    if k == 0:
        return s.fill
    if s.reducer in ("lag", "loglag"):
        v = rows.get((axis[max(1, k - s.n + 1) - 1], player))
        v = s.fill if v is None else v
        return v if s.reducer == "lag" or v is None else math.log1p(v)
    own = [v for d in axis[max(1, k - s.n + 1) - 1:k] if (v := rows.get((d, player))) is not None]
    if s.reducer in ("count", "sum"):
        return len(own) if s.reducer == "count" else sum(own)
    reducers = {"mean": np.mean, "median": np.median, "min": min, "max": max,
                "q25": lambda v: np.quantile(v, .25), "q75": lambda v: np.quantile(v, .75)}
    return reducers[s.reducer](own) if own else None


def test_every_reducer_matches_a_plain_computation(spark):
    rng = np.random.default_rng(5)
    rows = {(DAY + timedelta(int(d)), p): None if rng.random() < .2 else float(rng.integers(0, 9))
            for d in (0, 1, 4, 5, 9, 12) for p in (1, 2, 3) if rng.random() < .8}
    axis = sorted({d for d, _ in rows})
    panel = spark.createDataFrame([(d, p, v) for (d, p), v in rows.items()], "date date, playerId long, x double")
    spine = spark.createDataFrame([(DAY + timedelta(d), p) for d in range(-1, 16) for p in (1, 2, 3, 4)], "date date, playerId long")
    for skip, fill in ((0, 0.0), (3, None)):
        specs = [spec(10 * i + n, r, n, skip, fill) for n in (1, 3, 40)
                 for i, r in enumerate(["count", "sum", "mean", "median", "min", "max", "q25", "q75", "lag", "loglag", "total"], 10)]
        got = panel_block(panel, spine, specs, skip).collect() if fill is not None else panel_block(panel, spine, specs[:10], skip).collect()
        assert len(got) == 17 * 4
        for r in got:
            for s in specs if fill is not None else specs[:10]:
                want, value = plain(rows, axis, r.date, r.playerId, s), r[column_name(s)]
                assert (value is None) == (want is None) and (want is None or math.isclose(value, want, abs_tol=1e-9)), (r.date, r.playerId, s, value, want)


def test_faulty_specs_have_a_reason():
    known = {"p": {"x"}, "calendar_phase": {"seasonflag"}}
    assert spec_fault(spec(1, "mean"), known) is None
    assert spec_fault(spec(1, "phase", panel="calendar_phase", measure="seasonflag"), known) is None
    bad = [spec(1, "mean", panel="P"), spec(1, "mean", measure="X"), spec(1, "mode"), spec(1, "phase"), spec(1, "mean", n=0), spec(1, "mean", skip=-1)]
    assert [spec_fault(s, known) for s in bad] == ["unknown panel", "unknown measure", "unknown reducer", "unknown reducer", "window below 1", "negative delay"]
