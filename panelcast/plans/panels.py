"""Ingest jobs: from the delivery envelope to stored daily panels.

Each public function takes ``(spark, root)``, where ``root`` is the folder holding the input
tables, and returns a DataFrame. Panels are written partitioned by date under the run's
folder in the shared checkpoint root, and read back from there by every later job of the
same run, so the JSON is parsed once per feed and run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.coerce import coerce_numeric, map_values, parse_whole_id
from panelcast.operators.panels import (densify, first_known, first_last_nonnull, last_record, mean_record, reduce_records,
                                        restrict_to_universe, to_long, tracked_universe)
from panelcast.plans import preset as P
from panelcast.sources.envelope import (current_envelope, explode_feed, numbers_as_text, screen_cells,
                                        winning_deliveries, without_quotes)
from panelcast.sources.tables import fingerprint, input_state, materialize, read_table
from panelcast.session import run_root


# ---------------------------------------------------------------- inputs

def envelope(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "envelope")


def players(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "players")


def universe(spark: SparkSession, root: str) -> DataFrame:
    return tracked_universe(players(spark, root))


def team_universe(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "teams", ["id"]).select(F.col("id").alias("teamId"))


def feed_records(spark: SparkSession, root: str, feed: str, fields, latest: bool = True,
                 as_map: bool = False, as_written: bool = False) -> DataFrame:
    """Records of ``feed`` from the current delivery of each (date, shard).

    ``as_written`` keeps the spelling of numbers, for jobs that show the feed's text.
    """
    env = current_envelope(envelope(spark, root), [feed], latest=latest)
    if as_written:
        env = env.withColumn(feed, numbers_as_text(F.col(feed)))
    return explode_feed(env, feed, fields, as_map=as_map)


def tracked_records(recs: DataFrame, universe_ids: DataFrame, key: str = "playerId") -> DataFrame:
    """Records whose id reads as a whole number and belongs to the universe."""
    recs = recs.withColumn(key, parse_whole_id(key)).where(F.col(key).isNotNull())
    return restrict_to_universe(recs, universe_ids.select(F.col(universe_ids.columns[0]).alias(key)), key)


def _player_records(spark, root, feed, fields, latest=True, key="playerId"):
    recs = feed_records(spark, root, feed, [key] + [f for f in fields if f != key], latest=latest)
    return tracked_records(recs, universe(spark, root).select("playerId"), key)


def label_panel_from_records(recs: DataFrame) -> DataFrame:
    """Label panel from tracked label records: the whole last record of a day wins."""
    return last_record(recs, ["date", "playerId"], {t: coerce_numeric(t) for t in P.TARGETS})


def roster_panel_from_records(recs: DataFrame) -> DataFrame:
    """Roster panel from tracked roster records: coded status and team, last record wins."""
    return last_record(recs, ["date", "playerId"], {
        "statusCode": map_values("statusCode", P.ROSTER_STATUS_CODES, 0).cast("double"),
        "teamId": coerce_numeric("teamId")})


def transaction_panel_from_records(recs: DataFrame) -> DataFrame:
    return last_record(recs, ["date", "playerId"], {
        "typeCode": map_values("typeCode", P.TRANSACTION_TYPE_CODES, 0).cast("double"),
        "toTeamId": coerce_numeric("toTeamId"),
        "fromTeamId": coerce_numeric("fromTeamId")})


def follower_panel_from_records(recs: DataFrame) -> DataFrame:
    return last_record(recs, ["date", "playerId"], {"numberOfFollowers": coerce_numeric("numberOfFollowers")})


def award_codes_from_records(recs: DataFrame) -> DataFrame:
    from panelcast.functions.encoders import frequency_codes
    return frequency_codes(recs.where(F.col("awardId").isNotNull()), "awardId", P.AWARD_MIN_COUNT)


def award_panel_from_records(recs: DataFrame, codes: DataFrame) -> DataFrame:
    coded = recs.join(F.broadcast(codes.select("awardId", F.col("code").alias("_code"))), "awardId", "left")
    return last_record(coded, ["date", "playerId"], {
        "awardId": F.when(F.col("awardId").isNull(), F.lit(0)).otherwise(F.col("_code")).cast("double")})


def team_box_panel_from_records(recs: DataFrame) -> DataFrame:
    return mean_record(recs, ["date", "teamId"], {m: coerce_numeric(m) for m in P.TEAM_BOX_MEASURES})


def standings_panel_from_records(recs: DataFrame) -> DataFrame:
    return last_record(recs, ["date", "teamId"], {m: coerce_numeric(m) for m in P.STANDINGS_MEASURES})


def _store(spark, root, name, build, entity="playerId", **params):
    """Store a panel once per run, one folder per date, and read it back."""
    return materialize(spark, name, fingerprint(input_state(spark, root), params), build, partition_by=["date"], cluster_by=[entity])


# ---------------------------------------------------------------- delivery bookkeeping

def winning_deliveries_job(spark: SparkSession, root: str) -> DataFrame:
    """Current delivery of each (date, shard), with the number of deliveries and first arrival."""
    return winning_deliveries(envelope(spark, root))


def screen_envelope_cells(spark: SparkSession, root: str) -> DataFrame:
    """Status of every feed cell of every delivery; malformed cells go to a rejects table."""
    screened = screen_cells(envelope(spark, root), P.FEEDS)
    key = fingerprint(root, "screen")
    path = f"{run_root(spark)}/screened-{key}"
    screened.write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    (stored.where(F.col("status") == "malformed").select("delivery_id", "feed", "raw")
     .write.mode("overwrite").parquet(f"{run_root(spark)}/rejects-{key}"))
    return stored.drop("raw")


def rejects_path(spark: SparkSession, root: str) -> str:
    return f"{run_root(spark)}/rejects-{fingerprint(root, 'screen')}"


def explode_roster_records(spark: SparkSession, root: str) -> DataFrame:
    """Roster records of current deliveries, fields kept as their JSON text."""
    return feed_records(spark, root, "rosters", ["playerId", "teamId", "statusCode"], as_written=True).select(
        "delivery_id", "pos", "date", "shard", *[without_quotes(F.col(c)).alias(c) for c in ("playerId", "teamId", "statusCode")])


def coerce_label_values(spark: SparkSession, root: str) -> DataFrame:
    """Each raw target1 of the label feed next to the number it reads as."""
    recs = feed_records(spark, root, P.LABEL_FEED, ["target1"], as_map=True, as_written=True)
    raw = F.when(F.map_contains_key("rec", "target1"),
                 F.coalesce(without_quotes(F.col("rec")["target1"]), F.lit("null")))
    value = coerce_numeric(F.col("rec")["target1"])
    return recs.select("delivery_id", "pos", raw.alias("raw"), value.alias("value"))


# ---------------------------------------------------------------- feed checks

def feed_daily_reduce(spark: SparkSession, root: str) -> DataFrame:
    """Sum, largest value and mean of every box-score count per player and day.

    All players count, tracked or not, and every record of the day, repeats included.
    """
    counts = P.BOX_GROUP2 + P.BOX_GROUP3 + P.BOX_GROUP4 + P.BOX_GROUP5
    recs = feed_records(spark, root, "playerBoxScores", ["playerId"] + counts)
    recs = recs.select("date", parse_whole_id("playerId").alias("playerId"), *[coerce_numeric(c).alias(c) for c in counts])
    return reduce_records(recs.where(F.col("playerId").isNotNull()), ["date", "playerId"], counts)


def lookup_attribute(spark: SparkSession, root: str) -> DataFrame:
    """Every row of the label panel with its player's first known team."""
    recs = feed_records(spark, root, "rosters", ["playerId", "teamId"])
    recs = recs.select(parse_whole_id("playerId").alias("playerId"), "date", "shard", "pos", coerce_numeric("teamId").alias("teamId"))
    labels = engagement_label_panel(spark, root).select("date", "playerId")
    return labels.join(first_known(recs, "playerId", "teamId"), "playerId", "left").select("date", "playerId", "teamId")


# ---------------------------------------------------------------- player panels

def engagement_label_panel(spark: SparkSession, root: str, cutoff: str | None = None,
                           latest: bool = True) -> DataFrame:
    """Daily label panel: four next-day targets per tracked player and envelope date.

    Stored under the envelope date (one day before the labels' own date). The whole last
    record of a day wins. ``cutoff`` keeps only dates before it (serving mode), and
    ``latest=False`` builds from each slot's first delivery instead of its current one.
    """
    def build():
        recs = _player_records(spark, root, P.LABEL_FEED, P.TARGETS, latest=latest)
        panel = label_panel_from_records(recs)
        if cutoff:
            panel = panel.where(F.col("date") < F.lit(cutoff).cast("date"))
        return panel
    return _store(spark, root, "labels", build, cutoff=cutoff, latest=latest).select(
        "date", "playerId", *P.TARGETS)


def box_values():
    """Box-score measures as DOUBLE, with the position type coded."""
    vals = {m: coerce_numeric(m) for m in P.BOX_MEASURES}
    vals["positionType"] = map_values("positionType", P.POSITION_TYPE_CODES, 0).cast("double")
    return vals


def box_score_records(spark: SparkSession, root: str) -> DataFrame:
    """Box-score records of tracked players with every measure typed, stored once per run.

    The box-score feed is the widest one; the mean, first and last panels all start from
    this one parse instead of unnesting the JSON three times.
    """
    def build():
        recs = _player_records(spark, root, "playerBoxScores", P.BOX_MEASURES)
        vals = box_values()
        return recs.select("date", "playerId", "shard", "pos", *[vals[m].alias(m) for m in P.BOX_MEASURES])
    return materialize(spark, "box_records", fingerprint(input_state(spark, root), "box_records"), build, sort_by=["date"])


def box_score_panel(spark: SparkSession, root: str, reducer: str = "mean") -> DataFrame:
    """Wide daily box-score panel per tracked player: one column per measure.

    ``reducer`` decides a two-game day: ``mean`` of non-null values, or the ``first`` /
    ``last`` non-null value in record order.
    """
    def build():
        recs = box_score_records(spark, root)
        vals = {m: F.col(m) for m in P.BOX_MEASURES}
        keys = ["date", "playerId"]
        if reducer == "mean":
            return mean_record(recs, keys, vals)
        return first_last_nonnull(recs, keys, vals, last=(reducer == "last"))
    return _store(spark, root, f"box_{reducer}", build).select("date", "playerId", *P.BOX_MEASURES)


def box_score_long(spark: SparkSession, root: str, reducer: str) -> DataFrame:
    return to_long(box_score_panel(spark, root, reducer), ["date", "playerId"], P.BOX_MEASURES)


def box_score_mean_panel(spark, root):
    """Box-score panel, two games on one day averaged, as (date, playerId, measure, value)."""
    return box_score_long(spark, root, "mean")


def box_score_first_panel(spark, root):
    """Box-score panel keeping each measure's first non-null value of the day, long form."""
    return box_score_long(spark, root, "first")


def box_score_last_panel(spark, root):
    """Box-score panel keeping each measure's last non-null value of the day, long form."""
    return box_score_long(spark, root, "last")


def roster_status_panel(spark: SparkSession, root: str) -> DataFrame:
    """Daily roster panel: coded status and team per tracked player."""
    def build():
        recs = _player_records(spark, root, "rosters", ["teamId", "statusCode"])
        return roster_panel_from_records(recs)
    return _store(spark, root, "rosters", build).select("date", "playerId", "statusCode", "teamId")


def transaction_panel(spark: SparkSession, root: str) -> DataFrame:
    """Daily transactions panel: coded type and the two teams per tracked player."""
    def build():
        recs = _player_records(spark, root, "transactions", ["typeCode", "toTeamId", "fromTeamId"])
        return transaction_panel_from_records(recs)
    return _store(spark, root, "transactions", build).select(
        "date", "playerId", "typeCode", "toTeamId", "fromTeamId")


def follower_panel(spark: SparkSession, root: str) -> DataFrame:
    """Daily follower-count panel per tracked player."""
    def build():
        recs = _player_records(spark, root, "playerTwitterFollowers", ["numberOfFollowers"])
        return follower_panel_from_records(recs)
    return _store(spark, root, "followers", build).select("date", "playerId", "numberOfFollowers")


def award_code_table(spark: SparkSession, root: str) -> DataFrame:
    """Frequency codes for award ids over all award records, tracked players or not.

    Ids seen at least ``AWARD_MIN_COUNT`` times get 1..K by falling count (ties by id in
    byte order); rarer ids share K+1. The table has one row per distinct id, so the rank
    window runs over a small table.
    """
    return award_codes_from_records(feed_records(spark, root, "awards", ["awardId"]))


def award_panel(spark: SparkSession, root: str) -> DataFrame:
    """Daily award panel per tracked player with award ids replaced by their frequency code."""
    def build():
        return award_panel_from_records(_player_records(spark, root, "awards", ["awardId"]), award_code_table(spark, root))
    return _store(spark, root, "awards", build).select("date", "playerId", "awardId")


# ---------------------------------------------------------------- team panels

def known_team_records(recs: DataFrame, teams: DataFrame) -> DataFrame:
    recs = recs.withColumn("teamId", parse_whole_id("teamId")).where(F.col("teamId").isNotNull())
    return recs.join(teams, "teamId", "left_semi")


def _team_records(spark, root, feed, fields):
    return known_team_records(feed_records(spark, root, feed, ["teamId"] + fields), team_universe(spark, root))


def team_box_mean_panel(spark: SparkSession, root: str) -> DataFrame:
    """Daily team box-score panel, a team's games on one day averaged."""
    def build():
        recs = _team_records(spark, root, "teamBoxScores", P.TEAM_BOX_MEASURES)
        return team_box_panel_from_records(recs)
    return _store(spark, root, "team_box", build, entity="teamId").select("date", "teamId", *P.TEAM_BOX_MEASURES)


def standings_panel(spark: SparkSession, root: str) -> DataFrame:
    """Daily standings panel per team; the whole last record of the day wins."""
    def build():
        recs = _team_records(spark, root, "standings", P.STANDINGS_MEASURES)
        return standings_panel_from_records(recs)
    return _store(spark, root, "standings", build, entity="teamId").select("date", "teamId", *P.STANDINGS_MEASURES)


# ---------------------------------------------------------------- derived views

def player_universe(spark: SparkSession, root: str) -> DataFrame:
    """Tracked players that every panel and spine is restricted to."""
    return universe(spark, root)


def densify_roster_panel(spark: SparkSession, root: str) -> DataFrame:
    """Every roster-panel date x every tracked player, with the day's status where known."""
    return densify(roster_status_panel(spark, root), universe(spark, root), "playerId",
                   values=["statusCode", "teamId"])


def label_panel_diff(spark: SparkSession, root: str) -> DataFrame:
    """Rows that differ between the label panel of first deliveries and of current ones."""
    first = engagement_label_panel(spark, root, latest=False)
    latest = engagement_label_panel(spark, root)
    return (first.exceptAll(latest).select(F.lit("first_only").alias("side"), "*")
            .unionByName(latest.exceptAll(first).select(F.lit("latest_only").alias("side"), "*")))
