"""Point-in-time feature jobs over the stored panels.

The spine is every (date, playerId) row of the label panel. Each job asks the point-in-time
operator for a block of features of one panel; the operator shuffles the panel and the spine
once by player and computes the whole block in one pass.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.operators.calendar import calendar_phase as build_calendar
from panelcast.operators.calendar import with_season_flag
from panelcast.operators.events import event_panel as build_event_panel
from panelcast.operators.pointintime import (Block, Feature, anchor_positions, own_history_mean,
                                             point_in_time, point_in_time_blocks, population_total)
from panelcast.plans import panels as PP
from panelcast.plans import preset as P
from panelcast.sources.tables import fingerprint, input_state, materialize, read_table


# ---------------------------------------------------------------- shared inputs

def spine(spark: SparkSession, root: str) -> DataFrame:
    """Every (date, playerId) of the label panel."""
    return PP.engagement_label_panel(spark, root).select("date", "playerId")


def calendar(spark: SparkSession, root: str) -> DataFrame:
    return build_calendar(read_table(spark, root, "seasons"))


def event_panel(spark: SparkSession, root: str) -> DataFrame:
    """Play-by-play turned into one row per tracked player and date (stored by date)."""
    def build():
        return build_event_panel(read_table(spark, root, "game_events"), PP.universe(spark, root))
    return materialize(spark, "events", fingerprint(input_state(spark, root), "events"), build, partition_by=["date"],
                       cluster_by=["playerId"]).select(
        "date", "playerId", *P.EVENT_MEASURES)


def _universe(spark, root):
    return PP.universe(spark, root).select("playerId")


def _pit(spark, root, panel, features, skip=0, spine_df=None, **kw):
    s = spine_df if spine_df is not None else spine(spark, root)
    return point_in_time(panel, s, "playerId", features, skip=skip, universe=_universe(spark, root), **kw)


def _label_block(spark, root, reducer, windows, skip, fill=0.0, panel=None, **kw):
    feats = [Feature(t, reducer, n, fill, **kw) for t in P.TARGETS for n in windows]
    return _pit(spark, root, panel if panel is not None else PP.engagement_label_panel(spark, root), feats, skip)


# ---------------------------------------------------------------- label blocks

def trailing_label_mean(spark, root, windows=(7, 30, 150, 1500), skip=10):
    """Training label block: mean of each label over the last N label dates, delayed ``skip`` days."""
    return _label_block(spark, root, "mean", windows, skip)


def serving_label_mean(spark, root, windows=(7, 30, 150, 1500), cutoff=P.DEFAULT_CUTOFF):
    """Serving label block: no delay, but only labels dated before ``cutoff`` are known."""
    known = PP.engagement_label_panel(spark, root, cutoff=cutoff)
    return _label_block(spark, root, "mean", windows, 0, panel=known)


def trailing_label_max(spark, root, windows=(7, 30), skip=3):
    """Largest value of each label over the last N label dates known ``skip`` days before."""
    return _label_block(spark, root, "max", windows, skip)


def trailing_label_min(spark, root, windows=(7, 30), skip=3):
    """Smallest value of each label over the last N label dates known ``skip`` days before."""
    return _label_block(spark, root, "min", windows, skip)


def trailing_label_variance(spark, root, windows=(30, 150), skip=10):
    """Population variance of each label over the last N label dates."""
    return _label_block(spark, root, "var", windows, skip)


def trailing_label_median(spark, root, windows=(7, 30), skip=3):
    """Exact interpolated median of each label over the last N label dates."""
    return _label_block(spark, root, "median", windows, skip)


def trailing_label_quantiles(spark, root, n=30, skip=3, probs=(0.05, 0.25, 0.75, 0.95)):
    """Interpolated quantiles of each label over the last ``n`` label dates."""
    feats = [Feature(t, "quantile", n, 0.0, q=p) for t in P.TARGETS for p in probs]
    return _pit(spark, root, PP.engagement_label_panel(spark, root), feats, skip)


def daily_rank_features(spark, root, n=30, skip=10):
    """Mean and best of each player's daily rank over the last ``n`` label dates known ``skip`` days before.

    A rank is scaled to 0 (best of the day) .. 1 (last), so it does not depend on how high a day's labels run.
    """
    labels = PP.engagement_label_panel(spark, root)
    day = Window.partitionBy("date")
    scores = {}
    for t in P.TARGETS:
        ranked, place = F.count(t).over(day), F.rank().over(day.orderBy(F.col(t).desc_nulls_last()))
        scores[t] = F.when(F.col(t).isNotNull(), F.when(ranked > 1, (place - 1) / (ranked - 1)).otherwise(0.0))
    ranks = labels.select("date", "playerId", *[x.alias(t) for t, x in scores.items()])
    feats = [Feature(t, r, n, 0.0, name=f"{t}_rank{label}{n}") for t in P.TARGETS for r, label in (("mean", "mean"), ("min", "best"))]
    return _pit(spark, root, ranks, feats, skip)


def full_window_label_mean(spark, root, n=30, skip=10):
    """Label mean over exactly the last ``n`` label dates; while history is shorter, the value
    at the first label date."""
    feats = [Feature(t, "lastmean", n, 0.0, name=f"{t}_lastmean{n}") for t in P.TARGETS]
    return _pit(spark, root, PP.engagement_label_panel(spark, root), feats, skip)


def custom_window_reducer(spark, root, reducer: Callable[[Column, object], Column] | None = None,
                          column="target2", n=30, skip=3, name=None):
    """Any aggregate over each spine row's point-in-time window of the label panel.

    ``reducer(column, window)`` returns a Column made of aggregates placed over ``window``
    (built-in aggregates or grouped-aggregate pandas UDFs). The default is the
    interquartile range, which no built-in reducer of this library gives directly.
    """
    if reducer is None:
        def reducer(c, w):
            return F.percentile(c, 0.75).over(w) - F.percentile(c, 0.25).over(w)
        name = name or f"{column}_iqr{n}"
    feats = [Feature(column, "custom", n, 0.0, name=name or f"{column}_custom{n}", agg=reducer)]
    return _pit(spark, root, PP.engagement_label_panel(spark, root), feats, skip)


# ---------------------------------------------------------------- box-score blocks

def _long(df, keys, specs, name_cols):
    """Wide feature columns to long rows: ``specs`` maps output column -> tuple of labels."""
    rows = F.explode(F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(name_cols, labels)],
                                        F.col(col).alias("value")) for col, labels in specs.items()]))
    return df.select(*keys, rows.alias("_r")).select(*keys, *[F.col(f"_r.{n}").alias(n) for n in name_cols],
                                                       F.col("_r.value").alias("value"))


def trailing_score_sum(spark, root, windows=(10, 30, 150), skip=0):
    """Sums of the 70 box-score counts over the last N box-score dates, one row per measure and N."""
    feats = [Feature(m, "sum", n, 0.0) for m in P.BOX_COUNT_MEASURES for n in windows]
    wide = _pit(spark, root, PP.box_score_panel(spark, root, "mean"), feats, skip)
    specs = {f.out: (f.column, f.n) for f in feats}
    out = _long(wide, ["date", "playerId"], specs, ["measure", "n"])
    return out.select("date", "playerId", "measure", F.col("n").cast("int").alias("n"), "value")


def score_lags(spark, root, lags=(1, 2), skip=0, fill=-1.0):
    """Box-score values at the anchor date and the axis date before it, for all 76 measures."""
    feats = [Feature(m, "lag", n, fill) for m in P.BOX_MEASURES for n in lags]
    wide = _pit(spark, root, PP.box_score_panel(spark, root, "mean"), feats, skip)
    specs = {f.out: (f.column, f.n) for f in feats}
    out = _long(wide, ["date", "playerId"], specs, ["measure", "lag"])
    return out.select("date", "playerId", "measure", F.col("lag").cast("int").alias("lag"), "value")


def trailing_appearance_count(spark, root, windows=(30, 150), skip=0):
    """Number of box-score dates with a non-null ``home`` among the last N box-score dates."""
    feats = [Feature("home", "count", n, 0) for n in windows]
    out = _pit(spark, root, PP.box_score_panel(spark, root, "mean"), feats, skip)
    return out.select("date", "playerId", *[F.col(f.out).cast("bigint").alias(f.out) for f in feats])


def appearance_features(spark, root, lags=range(3, 15), windows=(30, 150)):
    """Home flag and batting order at lags 3 to 14, and appearance counts."""
    feats = ([Feature("home", "lag", n, -1.0) for n in lags]
             + [Feature("battingOrder", "lag", n, -1.0) for n in lags]
             + [Feature("home", "count", n, 0) for n in windows])
    out = _pit(spark, root, PP.box_score_panel(spark, root, "mean"), feats, 0)
    return out.select("date", "playerId", *[F.col(f.out).cast("double").alias(f.out) for f in feats])


def population_lag_total(spark, root, n=1, skip=0, fill=-1.0):
    """Sum over all tracked players of each batting and pitching count at the anchor box-score date."""
    dates = spine(spark, root).select("date").distinct()
    return population_total(PP.box_score_panel(spark, root, "mean"), dates,
                            P.BOX_GROUP2 + P.BOX_GROUP4, n=n, skip=skip, fill=fill)


def own_history_mean_job(spark, root, column="hits", n=10):
    """Mean of a player's own last ``n`` box-score values strictly before each spine date."""
    return own_history_mean(PP.box_score_panel(spark, root, "mean"), spine(spark, root), "playerId", column, n)


def share_of_total(spark, root, column="hits"):
    """A player's share of all tracked players' ``column`` on the anchor box-score date."""
    box = PP.box_score_panel(spark, root, "mean")
    s = spine(spark, root)
    v = _pit(spark, root, box, [Feature(column, "lag", 1, None, name="_v")], 0, spine_df=s)
    totals = population_total(box, s.select("date").distinct(), [column], n=1, fill=None, suffix="_total")
    anchors = anchor_positions(box.select("date"), s.select("date"), 0).select("date", "_k")
    out = v.join(totals, "date").join(anchors, "date")
    share = F.when((F.col("_k") > 0) & F.col("_v").isNotNull(),
                   F.col("_v") / (F.lit(0.000001) + F.col(f"{column}_total")))
    return out.select("date", "playerId", share.alias(f"{column}_share1"))


# ---------------------------------------------------------------- status blocks

def log_followers_lag(spark, root):
    """ln(1 + followers) at the anchor follower date; absent gives 0."""
    panel = PP.follower_panel(spark, root).withColumn("followers_log1p", F.log1p("numberOfFollowers"))
    return _pit(spark, root, panel, [Feature("followers_log1p", "lag", 1, 0.0)], 0)


def status_change_count(spark, root, n=30):
    """Changes of coded roster status between adjacent roster dates among the last ``n``."""
    out = _pit(spark, root, PP.roster_status_panel(spark, root),
               [Feature("statusCode", "changes", n, -1, name=f"statusCode_changes{n}")], 0)
    return out.select("date", "playerId", F.col(f"statusCode_changes{n}").cast("bigint"))


def status_features(spark, root, roster_windows=(10, 30, 150)):
    """Latest award, transaction and roster codes, award and roster counts, and log followers."""
    followers = PP.follower_panel(spark, root).withColumn("followers_log1p", F.log1p("numberOfFollowers"))
    out = point_in_time_blocks([
        Block(PP.award_panel(spark, root), [Feature("awardId", "lag", 1, -1.0), Feature("awardId", "count", 365, 0)]),
        Block(PP.transaction_panel(spark, root), [Feature(c, "lag", 1, -1.0) for c in ("typeCode", "toTeamId", "fromTeamId")]),
        Block(PP.roster_status_panel(spark, root), [Feature("statusCode", "lag", 1, -1.0)] + [Feature("statusCode", "count", n, 0) for n in roster_windows]),
        Block(followers, [Feature("followers_log1p", "lag", 1, 0.0)])], spine(spark, root), "playerId", universe=_universe(spark, root))
    cols = (["awardId_lag1", "typeCode_lag1", "toTeamId_lag1", "fromTeamId_lag1", "statusCode_lag1", "awardId_count365"]
            + [f"statusCode_count{n}" for n in roster_windows] + ["followers_log1p_lag1"])
    return out.select("date", "playerId", *[F.col(c).cast("double").alias(c) for c in cols])


def asof_team_standing(spark, root, measures=("wins", "pct", "divisionRank"), fill=-1.0):
    """Standings of the player's rostered team, both looked up as of the spine date."""
    s = spine(spark, root)
    team = _pit(spark, root, PP.roster_status_panel(spark, root), [Feature("teamId", "lag", 1, None)], 0, spine_df=s)
    team = team.select("date", "playerId", F.col("teamId_lag1").cast("bigint").alias("teamId"))
    team_spine = team.where(F.col("teamId").isNotNull()).select("date", "teamId").distinct()
    feats = [Feature(m, "lag", 1, fill, name=f"team_{m}_lag1") for m in measures]
    standing = point_in_time(PP.standings_panel(spark, root), team_spine, "teamId", feats, 0,
                             universe=PP.team_universe(spark, root))
    out = team.join(standing, ["date", "teamId"], "left")
    return out.select("date", "playerId", *[F.coalesce(F.col(f.out), F.lit(fill)).alias(f.out) for f in feats])


# ---------------------------------------------------------------- anchors, dates, spines

def asof_anchor(spark, root, skips=(0, 10)):
    """Per distinct spine date and delay: the latest label date known by then and its position."""
    axis = PP.engagement_label_panel(spark, root).select("date")
    dates = spine(spark, root).select("date").distinct()
    parts = [anchor_positions(axis, dates, s).select("date", F.lit(s).alias("skip"),
                                                     F.col("_k").alias("k"), "anchor_date") for s in skips]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def date_parts(spark, root):
    """Weekday (Monday 0), day of month, month and year of every spine date."""
    d = spine(spark, root).select("date").distinct()
    return d.select("date", F.weekday("date").alias("weekday"), F.dayofmonth("date").alias("day"),
                    F.month("date").alias("month"), F.year("date").alias("year"))


def days_since_debut(spark, root):
    """Signed days from each player's debut to the spine date; NULL when the debut is unknown."""
    debut = PP.players(spark, root).select("playerId", "mlbDebutDate")
    return (spine(spark, root).join(debut, "playerId", "left")
            .select("date", "playerId", F.datediff("date", "mlbDebutDate").alias("days_since_debut")))


def entity_index(spark, root):
    """Dense 0-based index of players in order of their first label date (ties by id)."""
    from panelcast.functions.encoders import dense_index
    first = PP.engagement_label_panel(spark, root).groupBy("playerId").agg(F.min("date").alias("_first"))
    return dense_index(first, ["_first", "playerId"], "idx").select("playerId", "idx")


def calendar_phase(spark, root):
    """One row per day of each season year with its phase and the season's key dates."""
    return calendar(spark, root)


def label_spine(spark, root, cutoff=P.DEFAULT_CUTOFF):
    """Labelled spine of tracked player-days, split into 'train' and 'valid' at ``cutoff``."""
    labels = PP.engagement_label_panel(spark, root)
    split = F.when(F.col("date") < F.lit(cutoff).cast("date"), "train").otherwise("valid")
    return labels.select("date", "playerId", *P.TARGETS, split.alias("split"))


def in_season_spine(spark, root):
    """Spine rows whose date lies in an active season phase, with the phase."""
    flagged = with_season_flag(spine(spark, root), calendar(spark, root))
    return flagged.where(F.col("seasonflag") > 0).select("date", "playerId", "seasonflag")


def event_lags(spark, root, lags=(1, 2), fill=0.0):
    """Play-by-play measures at the two latest event-panel dates, plus the spine date's phase."""
    feats = [Feature(m, "lag", n, fill) for m in P.EVENT_MEASURES for n in lags]
    out = _pit(spark, root, event_panel(spark, root), feats, 0)
    return with_season_flag(out, calendar(spark, root)).select(
        "date", "playerId", *[f.out for f in feats], "seasonflag")


def event_panel_job(spark, root):
    """Event panel: one row per tracked player and date with hitter, pitcher and day measures."""
    return event_panel(spark, root)
