"""Input vectors for network training: stored features, one-hot codes and play-by-play lags, scaled to [0, 1].

The features are stored under a version and reused. What is learnt from training rows, the known codes and each
entry's bounds, is saved as a fitted pipeline, so that rows scored later get the same entries.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession

from panelcast.functions.stages import Indicators, JoinedEntries, UnitRange
from panelcast.plans import features as FT
from panelcast.plans import preset as P
from panelcast.plans.profiling import one_hot_position
from panelcast.sources.tables import input_state
from panelcast.sources.versions import VersionLog

KEY = ["date", "playerId"]
CODES = ["awardId_lag1", "typeCode_lag1", "statusCode_lag1"]


def base_features(spark: SparkSession, root: str, log: VersionLog) -> DataFrame:
    """Status features and trailing label means of every player-day, stored once for each state of the input."""
    build = lambda: FT.status_features(spark, root).join(FT.trailing_label_mean(spark, root), KEY)
    return log.table("network-base", input_state(spark, root), build=build)


def input_pipeline(numbers: list[str]) -> Pipeline:
    """Unfitted stages: position and code indicators first, then ``numbers``. They learn from rows with split 'train'."""
    training = "split = 'train'"
    return Pipeline(stages=[
        Indicators(inputCols=CODES, outputCol="codes", rows=training),
        JoinedEntries(inputCols=["onehot", "codes", *numbers], outputCol="entries"),
        UnitRange(inputCols=["entries"], outputCol="features", rows=training)])


def network_inputs(spark: SparkSession, root: str, cutoff: str = P.DEFAULT_CUTOFF, path: str | None = None) -> tuple[DataFrame, PipelineModel]:
    """The input matrix of every labelled player-day, and the fitted pipeline that makes it.

    Both are stored as a version under ``path`` (see ``VersionLog``) and loaded from there the next time.
    """
    log, version = VersionLog(spark, path), [input_state(spark, root), cutoff]
    base, events = base_features(spark, root, log), FT.event_lags(spark, root)
    numbers = [c for df in (base, events) for c in df.columns if c not in KEY + CODES]
    rows = (FT.label_spine(spark, root, cutoff).select(*KEY, "split").join(base, KEY).join(events, KEY)
            .join(one_hot_position(spark, root), "playerId", "left"))
    fit = lambda folder: input_pipeline(numbers).fit(rows).save(folder)
    fitted = PipelineModel.load(log.find("network-stages", *version) or log.enter("network-stages", *version, store=fit))
    matrix = log.table("network-matrix", *version, build=lambda: fitted.transform(rows).select(*KEY, "split", "features"))
    return matrix, fitted


def network_input_matrix(spark: SparkSession, root: str) -> DataFrame:
    """``date``, ``playerId``, ``split`` and the scaled ``features`` of every labelled player-day."""
    return network_inputs(spark, root)[0]
