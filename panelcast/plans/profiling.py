"""Profiling, encoding, play-by-play and forecast-evaluation jobs of the preset.

Each public function takes ``(spark, root)`` and returns a DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.functions.coerce import date_to_yyyymmdd, sqrt_label, unsqrt_label, yyyymmdd_to_date
from panelcast.functions.encoders import (minmax_bounds, minmax_scale, one_hot_encode,
                                          ordinal_encode, ordinal_vocabulary)
from panelcast.operators import events as EV
from panelcast.operators.profile import (clipped_histogram, exact_group_quantiles,
                                         last_date_at_or_before)
from panelcast.plans import panels as PP
from panelcast.plans import preset as P
from panelcast.sources.tables import read_table


def _events(spark, root):
    return read_table(spark, root, "game_events")


# ---------------------------------------------------------------- play-by-play

def hitter_day_stats(spark, root):
    """Batted-ball statistics per hitter and date, hitters with a sweet-spot row only."""
    return EV.hitter_day_stats(_events(spark, root))


def pitcher_day_stats(spark, root):
    """Pitch statistics and row counts per pitcher and date."""
    return EV.pitcher_day_stats(_events(spark, root))


def event_day_stats(spark, root):
    """Score and incident statistics pooled over all play-by-play rows of each date."""
    return EV.event_day_stats(_events(spark, root))


def event_value_counts(spark, root):
    """Frequency of each play outcome text."""
    return EV.event_value_counts(_events(spark, root))


def daily_distinct_counts(spark, root):
    """Distinct hitters, pitchers and games per play-by-play date."""
    return EV.daily_distinct_counts(_events(spark, root))


# ---------------------------------------------------------------- label profiling

def cohort_summary(spark, root, probs=(0.25, 0.5, 0.75)):
    """Label statistics per coded roster status of the same day (NULL: no roster row).

    Means, deviations and extremes are one grouped aggregate; the exact quartiles come from a
    distributed sort, so a dominant status does not pile its values into one task.
    """
    labels = PP.engagement_label_panel(spark, root)
    roster = PP.roster_status_panel(spark, root).select("date", "playerId", "statusCode")
    rows = labels.join(roster, ["date", "playerId"], "left")
    stats = rows.groupBy("statusCode").agg(
        F.count(F.lit(1)).alias("n"),
        *[a for t in P.TARGETS for a in (F.avg(t).alias(f"{t}_mean"), F.stddev_samp(t).alias(f"{t}_std"),
                                         F.min(t).alias(f"{t}_min"), F.max(t).alias(f"{t}_max"))])
    long = rows.select("statusCode", F.explode(F.array(*[F.struct(F.lit(t).alias("_t"), F.col(t).alias("_v"))
                                                         for t in P.TARGETS])).alias("_r")).select("statusCode", "_r.*")
    qs = exact_group_quantiles(long, ["statusCode", "_t"], "_v", probs)
    names = [f"q{int(p * 100)}" for p in probs]
    wide = qs.groupBy("statusCode").pivot("_t", P.TARGETS).agg(*[F.first(f"q{i}").alias(n) for i, n in enumerate(names)])
    # The NULL status (no roster row) is a group of its own, so the join is null-safe.
    out = stats.join(wide.withColumnRenamed("statusCode", "_sc"), F.col("statusCode").eqNullSafe(F.col("_sc")), "left")
    cols = ["statusCode", "n"]
    for t in P.TARGETS:
        cols += [f"{t}_mean", f"{t}_std", f"{t}_min"] + [f"{t}_{n}" for n in names] + [f"{t}_max"]
    return out.select(*cols)


def feature_profile(spark, root, label="target2"):
    """Missing values per box-score measure and its correlation with ``label``."""
    box = PP.box_score_panel(spark, root, "mean")
    labels = PP.engagement_label_panel(spark, root).select("date", "playerId", label)
    rows = box.join(labels, ["date", "playerId"], "left")
    aggs = []
    for m in P.BOX_MEASURES:
        both = F.col(m).isNotNull() & F.col(label).isNotNull()
        x, y = F.when(both, F.col(m)), F.when(both, F.col(label))
        # Pearson correlation over complete pairs; a constant side or fewer than two pairs is NULL.
        corr = F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))
        aggs += [F.count_if(F.col(m).isNull()).alias(f"{m}__null"), corr.alias(f"{m}__corr")]
    one = rows.agg(*aggs)
    long = one.select(F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"{m}__null").alias("n_null"),
                                                   F.col(f"{m}__corr").alias("corr")) for m in P.BOX_MEASURES])).alias("r"))
    corr = F.col("r.corr")
    return long.select("r.measure", F.col("r.n_null").cast("bigint").alias("n_null"),
                       F.when(~F.isnan(corr), corr).alias("corr"))


def clipped_label_histogram(spark, root):
    """Counts of each label clipped to [0, 10] in ten unit-wide bins."""
    return clipped_histogram(PP.engagement_label_panel(spark, root), P.TARGETS)


def cohort_overlap(spark, root, threshold=10.0):
    """Per day, the share of high-target2 players who had a box score that day."""
    high = PP.engagement_label_panel(spark, root).where(F.col("target2") > threshold).select("date", "playerId")
    active = PP.box_score_panel(spark, root, "mean").select("date", "playerId", F.lit(1).alias("_a"))
    per_day = (high.join(active, ["date", "playerId"], "left").groupBy("date")
               .agg(F.count(F.lit(1)).alias("n_high"), F.count("_a").alias("n_active_high")))
    return per_day.select("date", "n_high", "n_active_high",
                          (F.col("n_active_high") / F.col("n_high")).alias("share"))


def cohort_except(spark, root, threshold=1.0, max_lookback=6):
    """High-target4 players with no box score within the last L days, for L = 0..max_lookback."""
    high = PP.engagement_label_panel(spark, root).where(F.col("target4") > threshold).select("date", "playerId")
    box = PP.box_score_panel(spark, root, "mean").select("date", "playerId")
    last = last_date_at_or_before(box, high, "playerId")
    gap = F.datediff("date", "last_date")
    per_day = last.groupBy("date").agg(
        F.count(F.lit(1)).alias("n_high"),
        *[F.count_if(F.col("last_date").isNull() | (gap > L)).alias(f"_L{L}") for L in range(max_lookback + 1)])
    rows = F.explode(F.array(*[F.struct(F.lit(L).alias("lookback"), F.col(f"_L{L}").alias("n_inactive"))
                               for L in range(max_lookback + 1)]))
    return per_day.select("date", "n_high", rows.alias("r")).select(
        "date", F.col("r.lookback").cast("int").alias("lookback"), "n_high", F.col("r.n_inactive").cast("bigint").alias("n_inactive"))


def top_label_days(spark, root, k=100, target="target2"):
    """The ``k`` tracked player-days with the highest ``target`` (ties: date, then player)."""
    rows = PP.engagement_label_panel(spark, root).where(F.col(target).isNotNull())
    top = rows.orderBy(F.col(target).desc(), "date", "playerId").limit(k).select("date", "playerId", target)
    w = Window.orderBy(F.col(target).desc(), "date", "playerId")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "date", "playerId", target)


def approx_label_quantiles(spark, root, probs=(0.05, 0.25, 0.5, 0.75, 0.95), accuracy=1000):
    """Approximate daily quantiles of each label (rank error within n / ``accuracy``)."""
    labels = PP.engagement_label_panel(spark, root)
    aggs = [F.percentile_approx(t, list(probs), accuracy).alias(t) for t in P.TARGETS]
    per_day = labels.groupBy("date").agg(*aggs)
    cols = [F.col(t)[i].alias(f"{t}_q{int(round(p * 100)):02d}") for t in P.TARGETS for i, p in enumerate(probs)]
    return per_day.select("date", *cols)


# ---------------------------------------------------------------- encoders and transforms

def ordinal_position_code(spark, root):
    """0-based codes of primary position in byte order, learned on tracked players."""
    players = PP.players(spark, root)
    tracked = players.where(F.col("playerForTestSetAndFuturePreds") == F.lit(True))
    vocab = ordinal_vocabulary(tracked, "primaryPositionCode")
    return ordinal_encode(players, "primaryPositionCode", vocab, "position_code").select(
        "playerId", F.col("position_code").cast("int"))


def one_hot_position(spark, root):
    """Indicator array of primary position over the tracked players' vocabulary."""
    players = PP.players(spark, root)
    tracked = players.where(F.col("playerForTestSetAndFuturePreds") == F.lit(True))
    vocab = ordinal_vocabulary(tracked, "primaryPositionCode", null_as=None)
    return one_hot_encode(players, "primaryPositionCode", vocab, "onehot").select("playerId", "onehot")


def minmax_scale_scores(spark, root, measures=("hits", "pitchesThrown", "inningsPitched"),
                        cutoff=P.DEFAULT_CUTOFF):
    """Box-score measures scaled to [0, 1] by bounds of the training period; NULL -> 0 first."""
    box = PP.box_score_panel(spark, root, "mean").select("date", "playerId", *measures)
    bounds = minmax_bounds(box.where(F.col("date") < F.lit(cutoff).cast("date")), measures)
    return minmax_scale(box, measures, bounds, impute=0.0)


def label_transform(spark, root):
    """Labels on the training scale sqrt(y)/10 (the inverse is (10 p)^2)."""
    labels = PP.engagement_label_panel(spark, root)
    return labels.select("date", "playerId", *[sqrt_label(t).alias(f"{t}_sqrt") for t in P.TARGETS])


def label_roundtrip(spark, root):
    """Each label next to its value after the training transform and its inverse."""
    labels = PP.engagement_label_panel(spark, root)
    return labels.select("date", "playerId", *[c for t in P.TARGETS
                                               for c in (F.col(t), unsqrt_label(sqrt_label(t)).alias(f"{t}_back"))])


# ---------------------------------------------------------------- forecasts

def merged_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Model forecasts with repeated (date, player, model) rows merged by mean of non-null values."""
    fc = read_table(spark, root, "model_forecasts")
    return fc.groupBy("date", "playerId", "model").agg(*[F.avg(t).alias(t) for t in P.TARGETS])


def blend(forecasts: DataFrame, weights: DataFrame) -> DataFrame:
    """sum(w p) / sum(w) per (date, player) and target over models with non-null p and w > 0.

    The weight table has one row per model, so it is broadcast; models without a weight
    are ignored and a key where no model qualifies gets NULL.
    """
    w = weights.select("model", F.col("weight").alias("_w"))
    rows = forecasts.join(F.broadcast(w), "model", "left")
    ok = F.col("_w") > 0
    aggs = []
    for t in P.TARGETS:
        use = ok & F.col(t).isNotNull()
        aggs.append((F.sum(F.when(use, F.col("_w") * F.col(t))) / F.sum(F.when(use, F.col("_w")))).alias(t))
    return rows.groupBy("date", "playerId").agg(*aggs)


def blend_predictions(spark, root):
    """Weighted blend of the models' forecasts per player, date and target."""
    fc = merged_forecasts(spark, root)
    return blend(fc, read_table(spark, root, "blend_weights")).select("date", "playerId", *P.TARGETS)


def mae_by_model(forecasts: DataFrame, labels: DataFrame, model_col: str = "model") -> DataFrame:
    """MAE per model and target over pairs where both values exist, and their plain mean."""
    pairs = forecasts.join(labels.select("date", "playerId", *[F.col(t).alias(f"_y_{t}") for t in P.TARGETS]),
                           ["date", "playerId"])
    per = pairs.groupBy(model_col).agg(*[F.avg(F.abs(F.col(f"_y_{t}") - F.col(t))).alias(f"mae_{t}")
                                         for t in P.TARGETS])
    maes = [F.col(f"mae_{t}") for t in P.TARGETS]
    mean = reduce(lambda a, b: a + b, maes) / len(maes)
    return per.select(model_col, *maes, mean.alias("mae_mean"))


def mae_report(spark, root):
    """Mean absolute error of each model's forecasts per target, and their unweighted mean."""
    fc = merged_forecasts(spark, root).withColumn("date", yyyymmdd_to_date("date"))
    return mae_by_model(fc, PP.engagement_label_panel(spark, root))


def top_k_models(spark, root, k=3):
    """The ``k`` models with the lowest mean error (ties by model name)."""
    rep = mae_report(spark, root).where(F.col("mae_mean").isNotNull())
    top = rep.orderBy("mae_mean", "model").limit(k)
    return top.select(F.row_number().over(Window.orderBy("mae_mean", "model")).cast("int").alias("rank"),
                      "model", "mae_mean")


def tracked_grid(dates: DataFrame, universe: DataFrame) -> DataFrame:
    """Every (date, playerId) of the given dates and universe players.

    Dates are folded into one array by a scalar subquery (at most one entry per calendar
    day) and each universe row is expanded with a generator, so no join pairs rows.
    """
    ds = dates.select(F.sort_array(F.collect_set("date"))).scalar()
    return universe.select("playerId").distinct().select(F.explode(ds).alias("date"), "playerId")


def submission_frame(dates: DataFrame, universe: DataFrame, predictions: DataFrame | None) -> DataFrame:
    """One row per (date, tracked player) keyed ``yyyyMMdd_id``; missing predictions are 0.

    ``dates`` and ``predictions`` carry ``date`` as a yyyyMMdd INT.
    """
    grid = tracked_grid(dates, universe)
    out = grid.join(predictions, ["date", "playerId"], "left") if predictions is not None else grid
    key = F.concat_ws("_", F.col("date").cast("string"), F.col("playerId").cast("string"))
    return out.select("date", key.alias("date_playerId"),
                      *[F.coalesce(F.col(t) if predictions is not None else F.lit(None), F.lit(0.0)).cast("double").alias(t)
                        for t in P.TARGETS])


def forecast_frame(spark, root):
    """Submission frame for every forecast date and tracked player from the blended forecast."""
    fc = read_table(spark, root, "model_forecasts").select("date")
    return submission_frame(fc, PP.universe(spark, root), blend_predictions(spark, root))
