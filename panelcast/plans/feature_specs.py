"""Features listed as rows of a table instead of in code.

A spec names a daily player panel, a measure of it, a reducer, a window in panel dates, a delay in
days and a fill. All specs are computed in one pass over the panels.
The table of specs is a list of settings, so it is read as a whole; the panels never are.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from panelcast.operators.calendar import with_season_flag
from panelcast.operators.pointintime import Block, Feature, point_in_time_blocks, population_total
from panelcast.plans import features as FT
from panelcast.plans import panels as PP
from panelcast.session import run_root
from panelcast.sources.tables import fingerprint, read_table

KEY = ["date", "playerId"]
PLAYER_PANELS = {
    "engagement_label_panel": PP.engagement_label_panel,
    "box_score_mean_panel": lambda spark, root: PP.box_score_panel(spark, root, "mean"),
    "box_score_first_panel": lambda spark, root: PP.box_score_panel(spark, root, "first"),
    "box_score_last_panel": lambda spark, root: PP.box_score_panel(spark, root, "last"),
    "roster_status_panel": PP.roster_status_panel,
    "transaction_panel": PP.transaction_panel,
    "follower_panel": PP.follower_panel,
    "award_panel": PP.award_panel,
    "event_panel": FT.event_panel,
}
WINDOW_REDUCERS = {"count": {}, "sum": {}, "mean": {}, "median": {}, "min": {}, "max": {}, "lag": {},
                   "q25": {"reducer": "quantile", "q": 0.25}, "q75": {"reducer": "quantile", "q": 0.75},
                   "loglag": {"reducer": "lag"}}
SEASON_PANEL, SEASON_MEASURE = "calendar_phase", "seasonflag"


def spec_fault(spec: Row, measures: dict[str, set[str]]) -> str | None:
    """Why a spec can't be computed, or None. ``measures`` holds the known measures of each panel."""
    if spec.panel not in measures:
        return "unknown panel"
    if spec.measure not in measures[spec.panel]:
        return "unknown measure"
    allowed = {"phase"} if spec.panel == SEASON_PANEL else {*WINDOW_REDUCERS, "total"}
    if spec.reducer not in allowed:
        return "unknown reducer"
    if spec.n < 1:
        return "window below 1"
    return "negative delay" if spec.skip < 0 else None


def column_name(spec: Row) -> str:
    return f"f{spec.feature_id}"


def player_features(panel: DataFrame, specs: list[Row], skip: int) -> Block:
    """The specs of a panel that look at a player's own values, all with the same delay."""
    return Block(panel, [Feature(s.measure, n=s.n, fill=s.fill, name=column_name(s), **{"reducer": s.reducer, **WINDOW_REDUCERS[s.reducer]})
                         for s in specs if s.reducer != "total"], skip)


def with_logs_and_totals(features: DataFrame, panel: DataFrame, dates: DataFrame, specs: list[Row], skip: int) -> DataFrame:
    """Turn the lags of ``loglag`` specs into logarithms and add the ``total`` specs, which depend on the date only."""
    # The position of the anchor tells a value that is missing from a row before the panel begins.
    logs = [s for s in specs if s.reducer == "loglag"]
    if logs:
        begin = panel.select(F.date_add(F.min("date"), skip)).scalar()
        features = features.withColumns({column_name(s): F.when(F.col("date") >= begin, F.log1p(column_name(s))).otherwise(F.lit(s.fill))
                                         for s in logs})
    totals = defaultdict(list)
    for s in specs:
        if s.reducer == "total":
            totals[s.n, s.fill].append(s)
    for (n, fill), some in totals.items():
        measures = sorted({s.measure for s in some})
        total = population_total(panel, dates, measures, n=n, skip=skip, fill=fill, suffix="")
        features = features.join(F.broadcast(total.select("date", *[F.col(s.measure).alias(column_name(s)) for s in some])), "date", "left")
    return features


def panel_blocks(panels: list[tuple[DataFrame, list[Row], int]], spine: DataFrame) -> DataFrame:
    """One column per spec for every spine row. Each panel comes with its specs, which have the same delay."""
    blocks = [player_features(*p) for p in panels]
    out = point_in_time_blocks([b for b in blocks if b.features], spine, "playerId")
    for panel, specs, skip in panels:
        out = with_logs_and_totals(out, panel, spine.select("date").distinct(), specs, skip)
    return out


def panel_block(panel: DataFrame, spine: DataFrame, specs: list[Row], skip: int) -> DataFrame:
    """One column per spec of a panel, all with the same delay, for every spine row."""
    return panel_blocks([(panel, specs, skip)], spine)


def spec_features(spark: SparkSession, root: str, feature_set: str) -> tuple[DataFrame, list[Row], list[tuple[Row, str]]]:
    """A table keyed by date and player with one column per computed spec, these specs, and the faulty ones with reasons."""
    specs = read_table(spark, root, "feature_specs").where(F.col("feature_set") == feature_set).orderBy("position", "feature_id").collect()
    panels = {name: PLAYER_PANELS[name](spark, root) for name in sorted({s.panel for s in specs}) if name in PLAYER_PANELS}
    measures = {name: {f.name for f in p.schema if f.name not in KEY and isinstance(f.dataType, NumericType)} for name, p in panels.items()}
    measures[SEASON_PANEL] = {SEASON_MEASURE}
    groups, valid, faulty = defaultdict(list), [], []
    for s in specs:
        fault = spec_fault(s, measures)
        if fault:
            faulty.append((s, fault))
        else:
            valid.append(s)
            groups[s.panel, s.skip].append(s)
    out = panel_blocks([(panels[name], some, skip) for (name, skip), some in groups.items() if name != SEASON_PANEL], FT.spine(spark, root))
    season = [s for s in valid if s.panel == SEASON_PANEL]
    if season:
        out = with_season_flag(out, FT.calendar(spark, root)).withColumns({column_name(s): F.col(SEASON_MEASURE) for s in season})
    return out.select(*KEY, *[F.col(column_name(s)).cast("double").alias(column_name(s)) for s in valid]), valid, faulty


def rejected_specs_path(spark: SparkSession, root: str) -> str:
    return f"{run_root(spark)}/rejected-specs-{fingerprint(root)}"


def custom_feature_set(spark: SparkSession, root: str, feature_set: str = "custom") -> DataFrame:
    """A user's own features, one row per player-day of the label panel and valid spec.

    Specs with unknown names, a window below 1 or a negative delay are written to a rejects table
    (``rejected_specs_path``) with the reason.
    """
    features, specs, faulty = spec_features(spark, root, feature_set)
    rejects = spark.createDataFrame([(s.feature_id, s.panel, s.measure, s.reducer, s.n, s.skip, why) for s, why in faulty],
                                    "feature_id long, panel string, measure string, reducer string, n int, skip int, reason string")
    rejects.write.mode("overwrite").parquet(rejected_specs_path(spark, root))
    values = [F.struct(F.lit(s.feature_id).cast("long").alias("feature_id"), F.col(column_name(s)).alias("value")) for s in specs]
    every = F.array(*values).cast("array<struct<feature_id:bigint,value:double>>")
    return features.select(*KEY, F.explode(every).alias("_f")).select(*KEY, "_f.*")


def feature_matrix(spark: SparkSession, root: str, feature_set: str) -> tuple[DataFrame, list[str]]:
    """A feature set as one wide row per player-day, and its columns in the order of their positions."""
    features, specs, faulty = spec_features(spark, root, feature_set)
    if faulty:
        raise ValueError(f"feature set {feature_set} has specs that can't be computed: " + ", ".join(f"{s.feature_id} ({why})" for s, why in faulty[:10]))
    return features, [column_name(s) for s in specs]
