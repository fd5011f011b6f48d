"""Models that were fitted together score together, and give what each of them gives alone."""

import random
import tempfile

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from panelcast.plans import models as MD
from panelcast.plans import preset as P


def test_shared_vectors_change_no_forecast(spark):
    rng = random.Random(3)
    rows = [(i, None if i % 9 == 0 else rng.random(), float(i % 7), i % 4 == 0, *[None if i % 11 == k else 20 * rng.random() for k in range(4)]) for i in range(400)]
    df = spark.createDataFrame(rows, "playerId long, a double, b double, late boolean, " + ", ".join(f"{t} double" for t in P.TARGETS)).persist()
    with MD._prepared(df, ["a", "b"], F.col("late")) as (stages, vectors, few):
        fitted = MD._fit_prepared(stages, vectors, few, maxIter=2)
        errors = {t: (mae, n) for t, mae, n in MD._validation_errors(fitted, vectors)}
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for t, m in fitted.items():
        m.save(f"{folder}/{t}")
    models = {t: PipelineModel.load(f"{folder}/{t}") for t in P.TARGETS}
    scored = MD.score_models(models, df.select("playerId", "a", "b"))
    assert scored.columns == ["playerId", "a", "b", *P.TARGETS]
    assert scored._jdf.queryExecution().analyzed().toString().count("UDF(struct(") == 1
    got = {r.playerId: r for r in scored.collect()}
    for t in P.TARGETS:
        alone = {r.playerId: (10 * r[f"_p_{t}"]) ** 2 for r in models[t].transform(df.select("playerId", "a", "b")).collect()}
        assert {i: r[t] for i, r in got.items()} == pytest.approx(alone)
        known = [(r[4 + P.TARGETS.index(t)], alone[r[0]]) for r in rows if r[3] and r[4 + P.TARGETS.index(t)] is not None]
        assert errors[t] == (pytest.approx(sum(abs(y - p) for y, p in known) / len(known)), len(known))


def test_vectors_are_made_before_the_fits(spark):
    rows = [(float(i), None if i % 5 == 0 else float("nan") if i % 5 == 1 else 3.0, i % 4 == 0, *[1.0] * 4) for i in range(40)]
    df = spark.createDataFrame(rows, "a double, b double, late boolean, " + ", ".join(f"{t} double" for t in P.TARGETS)).repartition(4)
    cached = lambda: {r.id(): r.numCachedPartitions() for r in spark.sparkContext._jsc.sc().getRDDStorageInfo()}
    before = cached()
    with MD._prepared(df, ["a", "b"], F.col("late")) as (_, vectors, _):
        assert [n for i, n in cached().items() if i not in before] == [4]
        assert {r.features[1] for r in vectors.collect()} == {3.0}


def test_both_modes_come_from_one_pass_over_the_players(spark, small_root):
    both = MD.train_serve_features(spark, small_root)
    assert both._jdf.queryExecution().optimizedPlan().toString().count("FlatMapGroupsInArrow") == 1
    alone = {"train": MD.preset_features(spark, small_root),
             "serve": MD.preset_features(spark, small_root, label_skip=0, cutoff=P.DEFAULT_CUTOFF)}
    some = "date in ('2025-04-30', '2025-05-20') or date = '2022-01-01'"
    for mode, features in alone.items():
        assert both.columns == ["mode", *features.columns]
        got = both.where(F.col("mode") == mode).drop("mode").where(some).collect()
        assert got and sorted(map(repr, got)) == sorted(map(repr, features.where(some).collect()))
