"""Play-by-play statistics per role (hitter, pitcher) and per day.

Every statistic is a grouped aggregate with map-side combining, so a pitcher who appears in
a large share of rows is reduced inside each input partition before the shuffle. Repeated
rows are counted each time, as delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.coerce import map_values, yyyymmdd_to_date
from panelcast.plans import preset as P


def hitter_day_stats(events: DataFrame, min_sweet_spot: int = 1) -> DataFrame:
    """Per (date, hitterId): batted-ball means and maxima, the first game type and the count
    of sweet-spot rows (8 < launchAngle < 32). Hitters below ``min_sweet_spot`` drop."""
    lo, hi = P.SWEET_SPOT_ANGLES
    angle = F.col("launchAngle")
    first_type = F.min_by("gameType", F.struct("gamePk", "seq"))
    out = (events.where(F.col("hitterId").isNotNull())
           .groupBy(yyyymmdd_to_date("date").alias("date"), "hitterId")
           .agg(F.avg("launchSpeed").alias("avg_exit_velocity"),
                F.max("launchSpeed").alias("max_exit_velocity"),
                F.avg("launchAngle").alias("avg_launch_angle"),
                F.max("totalDistance").alias("max_distance"),
                map_values(first_type, P.GAME_TYPE_CODES, None).cast("int").alias("game_type"),
                F.count_if((angle > lo) & (angle < hi)).alias("sweet_spot_count")))
    return out.where(F.col("sweet_spot_count") >= min_sweet_spot)


def pitcher_day_stats(events: DataFrame) -> DataFrame:
    """Per (date, pitcherId): spin means and maxima, top start speed and the row count."""
    return (events.where(F.col("pitcherId").isNotNull())
            .groupBy(yyyymmdd_to_date("date").alias("date"), "pitcherId")
            .agg(F.avg("spinRate").alias("avg_spin_rate"),
                 F.max("spinRate").alias("max_spin_rate"),
                 F.max("startSpeed").alias("max_start_speed"),
                 F.avg("spinDirection").alias("avg_spin_direction"),
                 F.count(F.lit(1)).alias("n_rows")))


def event_day_stats(events: DataFrame) -> DataFrame:
    """Per date over all rows: final score difference, mean and sample deviation of the running
    difference, and counts of ejections, injuries and umpire substitutions (exact text)."""
    diff = F.col("homeScore") - F.col("awayScore")
    return (events.groupBy(yyyymmdd_to_date("date").alias("date"))
            .agg((F.max("homeScore") - F.max("awayScore")).cast("double").alias("final_score_diff"),
                 F.avg(diff).alias("mean_score_diff"),
                 F.stddev_samp(diff).alias("std_score_diff"),
                 F.count_if(F.col("event") == P.EJECTION).alias("num_ejection"),
                 F.count_if(F.col("event") == P.INJURY).alias("num_injury"),
                 F.count_if(F.col("event") == P.UMPIRE_SUB).alias("num_ump_sub")))


def event_panel(events: DataFrame, universe: DataFrame) -> DataFrame:
    """One row per (date, tracked player) with hitter, pitcher and day-level measures.

    A player who both hit and pitched on a date keeps the pitcher row, hitter columns NULL.
    Role rows are restricted to the universe before aggregating; day statistics use all rows.
    """
    u = universe.select("playerId")
    hitters = hitter_day_stats(events.join(u.withColumnRenamed("playerId", "hitterId"), "hitterId", "left_semi"))
    pitchers = pitcher_day_stats(events.join(u.withColumnRenamed("playerId", "pitcherId"), "pitcherId", "left_semi"))
    h = hitters.withColumnRenamed("hitterId", "playerId")
    p = pitchers.withColumnRenamed("pitcherId", "playerId").drop("n_rows")
    h_only = h.join(p.select("date", "playerId"), ["date", "playerId"], "left_anti")
    roles = p.unionByName(h_only, allowMissingColumns=True)
    days = event_day_stats(events)
    out = roles.join(days, "date", "left")
    return out.select("date", "playerId", *[F.col(m).cast("double").alias(m) for m in P.EVENT_MEASURES])


def event_value_counts(events: DataFrame) -> DataFrame:
    """Frequency of each event text (exact match; NULL is its own group)."""
    return events.groupBy("event").agg(F.count(F.lit(1)).alias("n"))


def daily_distinct_counts(events: DataFrame) -> DataFrame:
    """Distinct hitters, pitchers and games, and all rows, per date."""
    return (events.groupBy(yyyymmdd_to_date("date").alias("date"))
            .agg(F.count_distinct("hitterId").alias("n_hitters"),
                 F.count_distinct("pitcherId").alias("n_pitchers"),
                 F.count_distinct("gamePk").alias("n_games"),
                 F.count(F.lit(1)).alias("n_rows")))
