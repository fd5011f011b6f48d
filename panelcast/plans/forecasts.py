"""What past forecasts tell: the best weights of a blend, and where the blend has skill."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.coerce import yyyymmdd_to_date
from panelcast.plans import panels as PP
from panelcast.plans import preset as P
from panelcast.plans.profiling import blend_predictions, merged_forecasts
from panelcast.sources.tables import read_table

KEY = ["date", "playerId"]


def by_target(df: DataFrame, value: str) -> DataFrame:
    """One row per key and target with a value."""
    return df.unpivot(KEY, P.TARGETS, "target", value).where(F.col(value).isNotNull())


# ---------------------------------------------------------------- skill

def skill_by_segment(cases: DataFrame, segments: dict[str, str]) -> DataFrame:
    """Errors of ``forecast`` and ``baseline`` against ``label`` per segment, value and target.

    ``segments`` maps each segment's name to the string column that holds its value.
    """
    pairs = F.array(*[F.struct(F.lit(name).alias("segment"), F.col(c).alias("value")) for name, c in segments.items()])
    errors = cases.select("target", F.abs(F.col("label") - F.col("forecast")).alias("_f"),
                          F.abs(F.col("label") - F.col("baseline")).alias("_b"), F.explode(pairs).alias("_s"))
    report = errors.groupBy("_s.segment", "_s.value", "target").agg(
        F.count(F.lit(1)).alias("n"), F.avg("_f").alias("mae_forecast"), F.avg("_b").alias("mae_baseline"))
    return report.withColumn("skill", F.when(F.col("mae_baseline") != 0, 1 - F.col("mae_forecast") / F.col("mae_baseline")))


def forecast_skill_report(spark: SparkSession, root: str, history: int = 30) -> DataFrame:
    """Where the blended forecast beats each player's median of the last ``history`` label dates before it."""
    labels = PP.engagement_label_panel(spark, root)
    first = read_table(spark, root, "model_forecasts").select(yyyymmdd_to_date(F.min("date"))).scalar()
    past = labels.where(F.col("date") < first)
    since = past.select("date").distinct().orderBy(F.desc("date")).limit(history).select(F.min("date")).scalar()
    baseline = (by_target(past.where(F.col("date") >= since), "value").groupBy("playerId", "target")
                .agg(F.percentile("value", 0.5).alias("baseline")))
    forecasts = by_target(blend_predictions(spark, root).withColumn("date", yyyymmdd_to_date("date")), "forecast")
    status = PP.roster_status_panel(spark, root).select(*KEY, F.col("statusCode").cast("long").cast("string").alias("status"))
    position = PP.players(spark, root).select("playerId", F.col("primaryPositionCode").alias("position"))
    cases = (forecasts.join(by_target(labels, "label"), [*KEY, "target"]).join(baseline, ["playerId", "target"])
             .join(status, KEY, "left").join(position, "playerId", "left")
             .withColumns({"all": F.lit("all"), "month": F.date_format("date", "yyyyMM"), "status": F.coalesce("status", F.lit("none"))}))
    return skill_by_segment(cases, {"all": "all", "month": "month", "position": "position", "status": "status"})


# ---------------------------------------------------------------- blend weights

def best_on_simplex(a: np.ndarray, b: np.ndarray, w: np.ndarray, sweeps: int = 300) -> np.ndarray:
    """Lower w'Aw/2 - b'w over weights >= 0 that sum to 1, by moving weight between two models at a time."""
    w, grad = w.copy(), a @ w - b
    for _ in range(sweeps):
        moved = 0.0
        for i in range(len(w)):
            j = int(np.argmax(np.where(w > 0, grad, -np.inf)))
            curve = a[i, i] + a[j, j] - 2 * a[i, j]
            if i == j or grad[j] <= grad[i]:
                continue
            step = min(w[j], (grad[j] - grad[i]) / curve) if curve > 1e-15 else w[j]
            w[i], w[j] = w[i] + step, w[j] - step
            grad += step * (a[:, i] - a[:, j])
            moved = max(moved, step)
        if moved < 1e-10:
            break
    w = np.maximum(w, 0)
    return w / w.sum()


def blend_sums(cases: DataFrame, w: np.ndarray, smooth: float) -> np.ndarray:
    """Sums over all cases for one step: error, smoothed error, gradient, and the weighted squares of the step.

    Each task adds up its own cases; only sums of a fixed size are shuffled and returned.
    """
    k = len(w)

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(2 + 2 * k + k * k)
        for b in batches:
            if len(b):
                x, share = np.stack(b["forecasts"].to_numpy()), b["share"].to_numpy()
                y = b["label"].to_numpy()
                r = x @ w - y
                size = np.maximum(np.abs(r), smooth)
                pull = x * (share / size)[:, None]
                total += np.concatenate([[share @ np.abs(r), share @ (np.where(np.abs(r) < smooth, r * r / (2 * smooth) + smooth / 2, np.abs(r)))],
                                         pull.T @ r, pull.T @ y, (pull.T @ x).ravel()])
        yield pd.DataFrame({"i": np.arange(len(total)), "v": total})

    parts = cases.select("forecasts", "label", "share").mapInPandas(add, "i int, v double")
    return np.array([r.v for r in parts.groupBy("i").agg(F.sum("v").alias("v")).orderBy("i").collect()])


def least_error_weights(cases: DataFrame, k: int, tolerance: float = 0.003, most_steps: int = 200) -> tuple[np.ndarray, float, float]:
    """Weights >= 0 with sum 1 that give the least mean absolute error, with that error and the one of equal weights.

    ``cases`` has ``forecasts`` (one per model), ``label`` and ``share``, the case's part in the mean. Each
    step solves weighted least squares. The slope of the smoothed error bounds how far any weights could
    still lower it, so the search ends once the best weights so far are within ``tolerance`` of the least error.
    """
    w = np.full(k, 1 / k)
    equal = blend_sums(cases, w, 1.0)[0]
    smooth = max(equal * tolerance / 2, 1e-12)
    best, least, bound = w, equal, 0.0
    for _ in range(most_steps):
        sums = blend_sums(cases, w, smooth)
        error, smoothed, slope = sums[0], sums[1], sums[2:2 + k]
        if error < least:
            best, least = w, error
        bound = max(bound, smoothed - (slope @ w - slope.min()) - smooth / 2)
        if least <= bound * (1 + tolerance) or least <= 1e-12:
            break
        w = best_on_simplex(sums[2 + 2 * k:].reshape(k, k), sums[2 + k:2 + 2 * k], w)
    return best, float(least), float(equal)


def fit_blend_weights(spark: SparkSession, root: str) -> DataFrame:
    """Blend weights learnt from past forecasts and labels, with the error they reach and that of equal weights.

    Where a model has no forecast for a case, the mean of the others stands in. The error is the mean
    absolute error per target, averaged over the targets.
    """
    forecasts = merged_forecasts(spark, root).withColumn("date", yyyymmdd_to_date("date"))
    models = [r.model for r in forecasts.select("model").distinct().orderBy("model").collect()]
    schema = "model string, weight double, blend_error double, equal_error double"
    if not models:
        return spark.createDataFrame([], schema)
    known = forecasts.unpivot([*KEY, "model"], P.TARGETS, "target", "p").where(F.col("p").isNotNull())
    rows = known.groupBy(*KEY, "target").agg(F.avg("p").alias("_mean"), *[F.max(F.when(F.col("model") == m, F.col("p"))).alias(f"_p{i}") for i, m in enumerate(models)])
    cases = rows.join(by_target(PP.engagement_label_panel(spark, root), "label"), [*KEY, "target"]).select(
        "target", "label", F.array(*[F.coalesce(f"_p{i}", "_mean") for i in range(len(models))]).alias("forecasts")).persist()
    try:
        sizes = {r.target: r["count"] for r in cases.groupBy("target").count().collect()}
        if not sizes:
            return spark.createDataFrame([(m, 1 / len(models), None, None) for m in models], schema)
        share = F.create_map(*[F.lit(x) for t, n in sizes.items() for x in (t, 1 / n / len(sizes))])
        w, error, equal = least_error_weights(cases.withColumn("share", share[F.col("target")]), len(models))
    finally:
        cases.unpersist()
    return spark.createDataFrame([(m, float(x), error, equal) for m, x in zip(models, w)], schema)
