"""Feature sets, model training, scoring and evaluation jobs.

Features are point-in-time blocks joined on the spine key. Models are MLlib boosted trees,
one per target, trained on the square-root label scale with absolute-error loss; fitting
aggregates tree statistics from the executors, and scoring is a narrow map over the spine.
Fitted models are saved under a version in the run's folder and reloaded for scoring.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import replace
from datetime import date
from functools import reduce
from itertools import chain, product

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.coerce import sqrt_label, unsqrt_label
from panelcast.operators.calendar import with_season_flag
from panelcast.operators.pointintime import Block, Feature, point_in_time_blocks, population_total
from panelcast.operators.profile import column_medians
from panelcast.plans import features as FT
from panelcast.plans import panels as PP
from panelcast.plans import preset as P
from panelcast.plans.feature_specs import feature_matrix
from panelcast.sources.tables import fingerprint, input_state, materialize, read_table
from panelcast.sources.versions import VersionLog

KEY = ["date", "playerId"]


# ---------------------------------------------------------------- panels

def prepare_panels(spark: SparkSession, root: str, with_labels: bool = True) -> DataFrame:
    """Build and store every daily panel of the preset; returns one row per stored panel.

    The rows list each panel's name, its entity key, row count and date range, read back
    from the stored tables.
    """
    panels = {
        "box_mean": ("playerId", PP.box_score_panel(spark, root, "mean")),
        "box_first": ("playerId", PP.box_score_panel(spark, root, "first")),
        "box_last": ("playerId", PP.box_score_panel(spark, root, "last")),
        "rosters": ("playerId", PP.roster_status_panel(spark, root)),
        "transactions": ("playerId", PP.transaction_panel(spark, root)),
        "followers": ("playerId", PP.follower_panel(spark, root)),
        "awards": ("playerId", PP.award_panel(spark, root)),
        "team_box": ("teamId", PP.team_box_mean_panel(spark, root)),
        "standings": ("teamId", PP.standings_panel(spark, root)),
        "events": ("playerId", FT.event_panel(spark, root)),
    }
    if with_labels:
        panels["labels"] = ("playerId", PP.engagement_label_panel(spark, root))
    parts = [df.agg(F.lit(name).alias("panel"), F.lit(key).alias("entity"), F.count(F.lit(1)).alias("n_rows"),
                    F.min("date").alias("first_date"), F.max("date").alias("last_date"))
             for name, (key, df) in panels.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)


# ---------------------------------------------------------------- the wide preset feature set

def stored_panels(spark: SparkSession, root: str, cutoff: str | None = None) -> dict[str, DataFrame]:
    """The stored panels that the preset's features read (labels frozen at ``cutoff`` if given)."""
    return {"labels": PP.engagement_label_panel(spark, root, cutoff=cutoff), "box": PP.box_score_panel(spark, root, "mean"),
            "awards": PP.award_panel(spark, root), "transactions": PP.transaction_panel(spark, root),
            "rosters": PP.roster_status_panel(spark, root), "followers": PP.follower_panel(spark, root), "events": FT.event_panel(spark, root)}


def _preset_blocks(fs: str, label_skip: int, panels: dict[str, DataFrame]) -> list[Block]:
    w = P.FEATURE_SETS[fs]
    g5 = P.BOX_GROUP5
    label_feats = [Feature(t, "mean", n, 0.0) for t in P.TARGETS for n in w["target"]]
    box_feats = ([Feature(m, "lag", n, -1.0) for m in P.BOX_MEASURES if m != "stolenBasesPitching" for n in (1, 2)]
                 + [Feature(m, "mean", n, 0.0) for m in P.BOX_MEAN_MEASURES for n in w["score"]]
                 + [Feature(m, "mean", n, 0.0) for m in g5 for n in w["group5"]]
                 + [Feature(m, "sum", n, 0.0) for m in P.BOX_COUNT_MEASURES for n in w["score"]]
                 + [Feature(c, "lag", n, -1.0) for c in ("home", "battingOrder") for n in range(3, 15)]
                 + [Feature("home", "count", n, 0) for n in w["group5"]])
    return [
        Block(panels["labels"], label_feats, label_skip),
        Block(panels["awards"], [Feature("awardId", "lag", 1, -1.0), Feature("awardId", "count", 365, 0)]),
        Block(panels["transactions"], [Feature(c, "lag", 1, -1.0) for c in ("typeCode", "toTeamId", "fromTeamId")]),
        Block(panels["rosters"], [Feature("statusCode", "lag", 1, -1.0)]
              + [Feature("statusCode", "count", n, 0) for n in w["score"]]),
        Block(panels["followers"].withColumn("followers_log1p", F.log1p("numberOfFollowers")),
              [Feature("followers_log1p", "lag", 1, 0.0)]),
        Block(panels["box"], box_feats),
        Block(panels["events"], [Feature(m, "lag", n, 0.0) for m in P.EVENT_MEASURES for n in (1, 2)])]


def _day_values(spark: SparkSession, root: str, panels: dict[str, DataFrame], dates: DataFrame) -> DataFrame:
    """The preset's features that depend on the date only: the season phase and totals over all players."""
    totals = population_total(panels["box"], dates, P.BOX_GROUP2 + P.BOX_MEAN_MEASURES[24:], n=1, fill=-1.0)
    phased = with_season_flag(totals, FT.calendar(spark, root))
    return phased.select("date", F.struct("seasonflag", *[c for c in totals.columns if c != "date"]).alias("_day"))


def _wide_features(spark: SparkSession, root: str, spine_df: DataFrame, panels: dict[str, DataFrame], blocks: list[Block],
                   keep: Sequence[str] = ()) -> DataFrame:
    """Key, features of ``blocks``, features of the date and ``keep`` columns of every spine row.

    What belongs to the date is joined to the narrow spine, not to the wide features.
    """
    days = _day_values(spark, root, panels, spine_df.select("date").distinct())
    out = point_in_time_blocks(blocks, spine_df.join(F.broadcast(days), "date"), "playerId",
                               universe=PP.universe(spark, root).select("playerId"), keep=["_day", *keep])
    return out.select(*KEY, *[f.out for b in blocks for f in b.features], "_day.*", *keep)


def preset_features(spark: SparkSession, root: str, fs: str = "f1", label_skip: int = 10,
                    cutoff: str | None = None, spine_df: DataFrame | None = None,
                    panels: dict[str, DataFrame] | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """The wide point-in-time feature table of the preset (639 feature columns).

    ``label_skip`` delays the label block (training mode); ``cutoff`` freezes labels at a date
    (serving mode). All panels' features are computed in one pass by player. ``panels`` replaces the stored
    panels (see ``stored_panels``). The ``keep`` columns of ``spine_df`` follow the features.
    """
    s = spine_df if spine_df is not None else FT.spine(spark, root)
    panels = panels or stored_panels(spark, root, cutoff)
    return _wide_features(spark, root, s, panels, _preset_blocks(fs, label_skip, panels), keep)


def feature_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in KEY + ["split"] + P.TARGETS]


def feature_set(spark: SparkSession, root: str, fs: str = "f1") -> DataFrame:
    """Panels x measures x reducers x windows, expanded into the wide preset feature table."""
    return preset_features(spark, root, fs)


def train_serve_features(spark: SparkSession, root: str, fs: str = "f1", cutoff: str = P.DEFAULT_CUTOFF,
                         train_skip: int = 10) -> DataFrame:
    """The same feature columns in training mode (label block delayed ``train_skip`` days) and in
    serving mode (no delay, labels known only before ``cutoff``); ``mode`` tells them apart."""
    panels = stored_panels(spark, root)
    labels, *others = _preset_blocks(fs, train_skip, panels)
    names = [f.out for f in labels.features]
    known = PP.engagement_label_panel(spark, root, cutoff=cutoff)
    served = Block(known, [replace(f, name=f"_serve_{f.out}") for f in labels.features])
    # The modes differ in the label block only, so all else is computed once.
    both = _wide_features(spark, root, FT.spine(spark, root), panels, [labels, served, *others])
    modes = F.array(*[F.struct(F.lit(mode).alias("mode"), *[F.col(prefix + c).alias(c) for c in names])
                      for mode, prefix in (("train", ""), ("serve", "_serve_"))])
    rest = [c for c in both.columns if c not in {*KEY, *names, *[f.out for f in served.features]}]
    return both.select(*KEY, *rest, F.explode(modes).alias("_m")).select("_m.mode", *KEY, *[f"_m.{c}" for c in names], *rest)


def stored_features(spark: SparkSession, root: str, version: str, fs: str = "f1", label_skip: int = 10,
                    cutoff: str | None = None, path: str | None = None) -> DataFrame:
    """The preset feature table stored under ``version``, which later sessions reuse while the input stays as it is.

    ``path`` is the folder of stored versions (see ``VersionLog``).
    """
    build = lambda: preset_features(spark, root, fs, label_skip, cutoff)
    return VersionLog(spark, path).table("features", input_state(spark, root), version, fs, label_skip, cutoff, build=build)


def materialize_features(spark: SparkSession, root: str, version: str = "v1") -> DataFrame:
    """Store the training feature table under a version; later calls and later sessions read it back."""
    return stored_features(spark, root, version)


# ---------------------------------------------------------------- model features

def model_features(spark: SparkSession, root: str, fs: str = "f1", label_skip: int = 10,
                   cutoff: str | None = None) -> DataFrame:
    """The preset features of every spine row plus its labels, stored for each state of the input."""
    def build():
        feats = preset_features(spark, root, fs, label_skip, cutoff, PP.engagement_label_panel(spark, root), keep=P.TARGETS)
        return feats.select(*KEY, *[F.col(c).cast("double").alias(c) for c in feature_columns(feats)], *P.TARGETS)
    return materialize(spark, "model_features", fingerprint(input_state(spark, root), fs, label_skip, cutoff), build)


def model_inputs(df: DataFrame) -> list[str]:
    """Feature columns in a fixed order (the season phase last)."""
    return [c for c in feature_columns(df) if c != "seasonflag"] + ["seasonflag"]


# ---------------------------------------------------------------- boosted trees

GBT_DEFAULTS = dict(maxIter=30, maxDepth=5, stepSize=0.1, subsamplingRate=0.95, minInstancesPerNode=20,
                    maxBins=64, featureSubsetStrategy="0.6", lossType="absolute", validationTol=0.0005)


def _assembly(medians: dict[str, float]) -> list:
    """Stages that put medians for missing values (trees take none) and assemble the feature vector."""
    filled = ", ".join(f"coalesce(nanvl(`{c}`, NULL), double('{m}')) AS `{c}__imp`" for c, m in medians.items())
    return [SQLTransformer(statement=f"SELECT *, {filled} FROM __THIS__"),
            VectorAssembler(inputCols=[f"{c}__imp" for c in medians], outputCol="features", handleInvalid="keep")]


def _gbt(target: str, seed: int = 0, early_stop: bool = True, **params) -> GBTRegressor:
    """One absolute-error GBT on sqrt(y)/10, stopping early on ``_is_valid`` rows if asked."""
    conf = dict(GBT_DEFAULTS)
    conf.update(params)
    if early_stop:
        conf["validationIndicatorCol"] = "_is_valid"
    return GBTRegressor(featuresCol="features", labelCol="_label", predictionCol=f"_p_{target}", seed=seed, **conf)


def score_models(models: dict[str, PipelineModel], df: DataFrame) -> DataFrame:
    """Predictions of every target model, mapped back by (10 p)^2 and kept >= 0.

    Models that were fitted together share their first stages, so the feature vector is made once for all of them.
    """
    together = defaultdict(list)
    for t, m in models.items():
        together[tuple(stage.uid for stage in m.stages[:-1])].append(t)
    out = df
    for targets in together.values():
        vectors = reduce(lambda d, stage: stage.transform(d), models[targets[0]].stages[:-1], out)
        out = score_trees({t: models[t] for t in targets}, vectors.select(*out.columns, "features")).drop("features")
    return out


def score_trees(models: dict[str, PipelineModel], vectors: DataFrame) -> DataFrame:
    """Predictions for rows that have their ``features`` already."""
    for t, m in models.items():
        vectors = m.stages[-1].transform(vectors)
    mapped = {t: F.greatest(unsqrt_label(F.col(f"_p_{t}")), F.lit(0.0)) for t in models}
    return vectors.withColumns(mapped).drop(*[f"_p_{t}" for t in models])


def _save_models(spark: SparkSession, root: str, version: str, models: dict[str, PipelineModel], mae: DataFrame | None = None) -> None:
    """Enter the fitted models of all targets as one version, with their validation error."""
    def save(folder: str) -> None:
        for t, m in models.items():
            m.save(f"{folder}/{t}")
        if mae is not None:
            mae.write.parquet(f"{folder}/validation_mae")
    VersionLog(spark).enter("models", input_state(spark, root), version, store=save)


# Feature values that fits running side by side may hold in all; each has a copy of its own.
SIDE_BY_SIDE = 2_000_000_000


@contextmanager
def _prepared(train_valid: DataFrame, feats: list[str], valid_flag: F.Column | None) -> Iterator[tuple[list, DataFrame, int]]:
    """The stages that make vectors, these vectors, cached for all fits in here, and how many fits may run side by side."""
    flagged = train_valid.withColumn("_is_valid", valid_flag if valid_flag is not None else F.lit(False))
    medians = column_medians(flagged.where(~F.col("_is_valid")), feats)
    stages = _assembly({c: medians[c] for c in feats if c in medians})  # a feature without any value in training rows tells nothing
    vectors = reduce(lambda d, stage: stage.transform(d), stages, flagged).select("features", "_is_valid", *P.TARGETS).persist()
    try:
        # The fits begin by looking at the first rows; counting makes the vectors of all partitions at once.
        yield stages, vectors, max(1, SIDE_BY_SIDE // max(1, vectors.where(~F.col("_is_valid")).count() * len(feats)))
    finally:
        vectors.unpersist()


def _fit_prepared(stages: list, vectors: DataFrame, at_once: int, seed=0, early_stop=True, rounds: dict[str, int] | None = None,
                  **params) -> dict[str, PipelineModel]:
    """Fit one model per target. Each is a whole pipeline (medians, assembler, trees), so it can be saved and reloaded on its own."""
    def fit(t):
        extra = dict(params)
        if rounds and t in rounds:
            extra["maxIter"] = rounds[t]
        data = vectors.withColumn("_label", sqrt_label(t)).where(F.col("_label").isNotNull())
        return t, PipelineModel(stages=[*stages, _gbt(t, seed=seed, early_stop=early_stop, **extra).fit(data)])
    # The fits are independent Spark jobs; submitting small ones together keeps the cores busy.
    with ThreadPoolExecutor(max_workers=min(at_once, len(P.TARGETS))) as pool:
        return dict(pool.map(fit, P.TARGETS))


def _fit_targets(train_valid: DataFrame, feats: list[str], valid_flag: F.Column | None, **params) -> dict[str, PipelineModel]:
    """Fit one model per target on vectors that all of them share (see ``_fit_prepared``)."""
    with _prepared(train_valid, feats, valid_flag) as (stages, vectors, at_once):
        return _fit_prepared(stages, vectors, at_once, **params)


def _validation_errors(models: dict[str, PipelineModel], vectors: DataFrame) -> list[tuple[str, float, int]]:
    """Target, mean absolute error and number of labelled validation rows, from one pass over the cached vectors."""
    truth = vectors.where("_is_valid").select("features", *[F.col(t).alias(f"_y_{t}") for t in P.TARGETS])
    found = score_trees(models, truth).agg(*[f(t) for t in P.TARGETS for f in (
        lambda t: F.avg(F.abs(F.col(t) - F.col(f"_y_{t}"))).alias(f"mae_{t}"), lambda t: F.count(f"_y_{t}").alias(f"n_{t}"))]).first()
    return [(t, found[f"mae_{t}"], found[f"n_{t}"]) for t in P.TARGETS]


def train_models(spark: SparkSession, root: str, version: str = "v1", cutoff: str = P.DEFAULT_CUTOFF,
                 until: str | None = None, fs: str = "f1", skip: int = 10, seed: int = 0, **params):
    """Fit, save and evaluate one model per target; returns (models, validation predictions).

    Training rows: labelled, in-season rows before ``cutoff``; early stopping watches the
    rows from ``cutoff`` on, up to ``until`` if that is given. Models are saved under ``version``; validation MAE per target is
    written next to them.
    """
    feats_df = model_features(spark, root, fs, skip)
    feats = model_inputs(feats_df)
    cut = F.lit(cutoff).cast("date")
    train = feats_df.where((F.col("date") < cut) & (F.col("seasonflag") > 0))
    valid = feats_df.where(F.col("date") >= cut)
    if until:
        valid = valid.where(F.col("date") < F.lit(until).cast("date"))
    models = _fit_targets(train.unionByName(valid), feats, F.col("date") >= cut, seed=seed, **params)
    preds = score_models(models, valid.select(*KEY, *feats)).select(*KEY, *P.TARGETS)
    truth = valid.select(*KEY, *[F.col(t).alias(f"_y_{t}") for t in P.TARGETS])
    mae = preds.join(truth, KEY).agg(*[F.avg(F.abs(F.col(t) - F.col(f"_y_{t}"))).alias(t) for t in P.TARGETS])
    _save_models(spark, root, version, models, mae)
    return models, preds


def train_per_target(spark: SparkSession, root: str) -> DataFrame:
    """Validation-split predictions of the four per-target models (trained and saved on the way)."""
    return train_models(spark, root)[1]


def load_models(spark: SparkSession, root: str, version: str = "v1", **training) -> dict[str, PipelineModel]:
    """The per-target models saved under ``version`` by this or an earlier session; if there are none for the input as it
    is now, they are trained with ``training`` and saved. A saved model that can't be read is an error."""
    key = (input_state(spark, root), version)
    log = VersionLog(spark)
    if log.find("models", *key) is None:
        train_models(spark, root, version, **training)
    folder = log.find("models", *key)
    return {t: PipelineModel.load(f"{folder}/{t}") for t in P.TARGETS}


def batch_score(spark: SparkSession, root: str, version: str = "v1") -> DataFrame:
    """Predict all four targets for every spine row with the saved models."""
    models = load_models(spark, root, version)
    feats_df = model_features(spark, root)
    feats = model_inputs(feats_df)
    return score_models(models, feats_df.select(*KEY, *feats)).select(*KEY, *P.TARGETS)


DEFAULT_ROUNDS = {"target1": 30, "target2": 40, "target3": 30, "target4": 35}


def refit_full_history(spark: SparkSession, root: str, rounds: dict[str, int] | None = None,
                       version: str = "full") -> DataFrame:
    """Refit on all labelled in-season rows with a fixed round count per target; predict every spine row."""
    feats_df = model_features(spark, root)
    feats = model_inputs(feats_df)
    train = feats_df.where(F.col("seasonflag") > 0)
    models = _fit_targets(train, feats, None, early_stop=False, rounds=rounds or DEFAULT_ROUNDS)
    _save_models(spark, root, version, models)
    return score_models(models, feats_df.select(*KEY, *feats)).select(*KEY, *P.TARGETS)


def train_variants(spark: SparkSession, root: str, seeds=(0, 1, 2), colsamples=(0.6, 0.8),
                   feature_sets=("f1", "f2"), cutoff: str = P.DEFAULT_CUTOFF) -> DataFrame:
    """Validation MAE per (feature set, seed, column-sampling rate, target)."""
    cut = F.lit(cutoff).cast("date")
    rows = []
    for fs in feature_sets:
        feats_df = model_features(spark, root, fs, 10)
        feats = model_inputs(feats_df)
        train = feats_df.where((F.col("date") < cut) & (F.col("seasonflag") > 0))
        valid = feats_df.where(F.col("date") >= cut)
        with _prepared(train.unionByName(valid), feats, F.col("date") >= cut) as (stages, vectors, at_once):
            def compare(variant):
                seed, cs = variant
                models = _fit_prepared(stages, vectors, at_once, seed=seed, featureSubsetStrategy=str(cs))
                return [(fs, seed, float(cs), t, mae) for t, mae, _ in _validation_errors(models, vectors)]
            variants = list(product(seeds, colsamples))
            with ThreadPoolExecutor(max_workers=min(len(variants), max(1, at_once // len(P.TARGETS)))) as pool:
                rows += chain.from_iterable(pool.map(compare, variants))
    return spark.createDataFrame(rows, "feature_set string, seed int, colsample double, target string, mae double")


def backtest(spark: SparkSession, root: str, cutoffs=("2024-06-01", "2024-08-01", "2025-05-01"),
             skips=(3, 10), horizon_days: int = 30) -> DataFrame:
    """Validation MAE per (cutoff, label skip, target) on time-ordered holdouts.

    Each configuration trains on in-season rows before the cutoff and validates on the spine
    rows of the next ``horizon_days`` days only, so no validation row precedes its training.
    """
    rows = []
    for skip in skips:
        feats_df = model_features(spark, root, "f1", skip)
        feats = model_inputs(feats_df)
        for cutoff in cutoffs:
            cut = F.lit(cutoff).cast("date")
            train = feats_df.where((F.col("date") < cut) & (F.col("seasonflag") > 0))
            valid = feats_df.where((F.col("date") >= cut) & (F.col("date") < F.date_add(cut, horizon_days)))
            with _prepared(train.unionByName(valid), feats, F.col("date") >= cut) as (stages, vectors, at_once):
                models = _fit_prepared(stages, vectors, at_once)
                rows += [(date.fromisoformat(cutoff), skip, *error) for error in _validation_errors(models, vectors)]
    return spark.createDataFrame(rows, "cutoff date, skip int, target string, mae double, n long")


# ---------------------------------------------------------------- feed-forward network scoring

def stored_networks(spark: SparkSession, root: str) -> dict[str, dict[str, np.ndarray]]:
    """The stored networks' weights by layer. Their size is fixed, so they are read as a whole."""
    layers = defaultdict(list)
    for r in read_table(spark, root, "network_units").orderBy("network", "layer", "unit").collect():
        layers[r.network, r.layer].append(r)
    nets: dict[str, dict[str, np.ndarray]] = defaultdict(dict)
    for (network, layer), units in layers.items():
        nets[network][layer] = np.array([u.weights for u in units])
        nets[network][f"{layer}_bias"] = np.array([u.bias for u in units])
    return dict(nets)


def network_forward(x: np.ndarray, w: dict[str, np.ndarray]) -> np.ndarray:
    """Outputs of one network for rows of raw inputs.

    Inputs are scaled to [0, 1] by their bounds and standardized; then come a dense layer, a gated layer that
    adds h tanh(W h + b) to its input h, and the output layer.
    """
    low, high, mean, variance, gain = w["input"].T
    x = np.clip((np.nan_to_num(x) - low) / np.where(high > low, high - low, 1.0), 0.0, 1.0)
    x = (x - mean) / np.sqrt(variance + 1e-5) * gain + w["input_bias"]
    h = np.maximum(x @ w["fc1"].T + w["fc1_bias"], 0.0)
    h = np.maximum(h + h * np.tanh(h @ w["h1"].T + w["h1_bias"]), 0.0)
    return h @ w["classifier"].T + w["classifier_bias"]


def network_score(df: DataFrame, inputs: list[str], networks: Sequence[dict[str, np.ndarray]]) -> DataFrame:
    """Score rows with each network and average them, in Arrow batches. Missing inputs count as 0.

    Outputs are on the scale of ``sqrt_label`` and mapped back. The other columns of ``df`` are kept.
    """
    keep = [c for c in df.columns if c not in inputs]

    def score(batches):
        for pdf in batches:
            x = pdf[inputs].to_numpy("float64")
            p = np.mean([network_forward(x, w) for w in networks], axis=0)
            yield pdf[keep].assign(**{t: np.square(10.0 * p[:, i]) for i, t in enumerate(P.TARGETS)})

    schema = df.select(*keep).schema
    for t in P.TARGETS:
        schema = schema.add(t, "double")
    return df.mapInPandas(score, schema)


def network_batch_score(spark: SparkSession, root: str, feature_set: str = "f1") -> DataFrame:
    """Score every player-day with the stored networks, whose inputs are the features of ``feature_set`` in order."""
    feats, inputs = feature_matrix(spark, root, feature_set)
    return network_score(feats.select(*KEY, *inputs), inputs, list(stored_networks(spark, root).values()))
