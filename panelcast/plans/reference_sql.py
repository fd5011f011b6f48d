"""Reference SQL (DuckDB dialect) for the jobs whose result plain SQL can state.

Each constant computes the same rows as the job of the same name, written independently of
the Spark plan, over the input tables registered as views under their table names. The
test suite runs both and compares them.
"""

from __future__ import annotations

# Per date over all play-by-play rows: score statistics and incident counts.
EVENT_DAY_STATS_SQL = """
SELECT strptime(CAST(date AS VARCHAR), '%Y%m%d')::DATE AS date,
       CAST(max(homeScore) - max(awayScore) AS DOUBLE) AS final_score_diff,
       avg(homeScore - awayScore) AS mean_score_diff,
       stddev_samp(homeScore - awayScore) AS std_score_diff,
       count(*) FILTER (WHERE event = 'Ejection') AS num_ejection,
       count(*) FILTER (WHERE event = 'Injury') AS num_injury,
       count(*) FILTER (WHERE event = 'Umpire Substitution') AS num_ump_sub
FROM game_events GROUP BY 1
"""

# Per hitter and date: batted-ball statistics, first game type, sweet-spot rows.
HITTER_DAY_STATS_SQL = """
SELECT strptime(CAST(date AS VARCHAR), '%Y%m%d')::DATE AS date, hitterId,
       avg(launchSpeed) AS avg_exit_velocity, max(launchSpeed) AS max_exit_velocity,
       avg(launchAngle) AS avg_launch_angle, max(totalDistance) AS max_distance,
       CASE arg_min(gameType, (gamePk, seq))
            WHEN 'R' THEN 1 WHEN 'F' THEN 2 WHEN 'D' THEN 3 WHEN 'L' THEN 4 WHEN 'W' THEN 5 END AS game_type,
       count(*) FILTER (WHERE launchAngle > 8 AND launchAngle < 32) AS sweet_spot_count
FROM game_events WHERE hitterId IS NOT NULL
GROUP BY 1, 2
HAVING count(*) FILTER (WHERE launchAngle > 8 AND launchAngle < 32) > 0
"""

# Per pitcher and date: spin and speed statistics and the row count.
PITCHER_DAY_STATS_SQL = """
SELECT strptime(CAST(date AS VARCHAR), '%Y%m%d')::DATE AS date, pitcherId,
       avg(spinRate) AS avg_spin_rate, max(spinRate) AS max_spin_rate,
       max(startSpeed) AS max_start_speed, avg(spinDirection) AS avg_spin_direction,
       count(*) AS n_rows
FROM game_events WHERE pitcherId IS NOT NULL GROUP BY 1, 2
"""

# Frequency of each event text, NULL as its own group.
EVENT_VALUE_COUNTS_SQL = "SELECT event, count(*) AS n FROM game_events GROUP BY event"

# Distinct hitters, pitchers and games, and rows, per date.
DAILY_DISTINCT_COUNTS_SQL = """
SELECT strptime(CAST(date AS VARCHAR), '%Y%m%d')::DATE AS date,
       count(DISTINCT hitterId) AS n_hitters, count(DISTINCT pitcherId) AS n_pitchers,
       count(DISTINCT gamePk) AS n_games, count(*) AS n_rows
FROM game_events GROUP BY 1
"""

# Tracked players and their debut dates.
PLAYER_UNIVERSE_SQL = """
SELECT playerId, mlbDebutDate AS debut FROM players WHERE playerForTestSetAndFuturePreds
"""

# Current delivery per (date, shard).
WINNING_DELIVERIES_SQL = """
SELECT strptime(CAST(date AS VARCHAR), '%Y%m%d')::DATE AS date, shard,
       arg_max(delivery_id, (sent_at, delivery_id)) AS delivery_id,
       max(sent_at) AS sent_at, CAST(count(*) AS INTEGER) AS n_deliveries,
       min(sent_at) AS first_sent_at
FROM envelope GROUP BY date, shard
"""

# Calendar days of each season year with the highest active phase.
CALENDAR_PHASE_SQL = """
WITH days AS (
  SELECT s.*, CAST(d AS DATE) AS day
  FROM seasons s, generate_series(make_date(seasonId, 1, 1), make_date(seasonId, 12, 31), INTERVAL 1 DAY) t(d))
SELECT day AS date,
       CAST(CASE WHEN day = allStarDate THEN 4
            WHEN day BETWEEN postSeasonStartDate AND postSeasonEndDate THEN 3
            WHEN day BETWEEN seasonStartDate AND seasonEndDate THEN 2
            WHEN day BETWEEN preSeasonStartDate AND preSeasonEndDate THEN 1
            ELSE 0 END AS INTEGER) AS seasonflag,
       seasonStartDate AS season_start, seasonEndDate AS season_end, allStarDate AS all_star
FROM days
"""

# Ordinal codes of primary position learned on tracked players (NULL read as 'nan').
ORDINAL_POSITION_CODE_SQL = """
WITH vocab AS (
  SELECT v, CAST(row_number() OVER (ORDER BY encode(v)) - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT coalesce(primaryPositionCode, 'nan') AS v FROM players
        WHERE playerForTestSetAndFuturePreds))
SELECT p.playerId, CAST(coalesce(vocab.code, -1) AS INTEGER) AS position_code
FROM players p LEFT JOIN vocab ON coalesce(p.primaryPositionCode, 'nan') = vocab.v
"""

# Weighted blend of merged model forecasts.
BLEND_PREDICTIONS_SQL = """
WITH merged AS (
  SELECT date, playerId, model, avg(target1) AS target1, avg(target2) AS target2,
         avg(target3) AS target3, avg(target4) AS target4
  FROM model_forecasts GROUP BY ALL),
j AS (SELECT m.*, w.weight FROM merged m LEFT JOIN blend_weights w USING (model))
SELECT date, playerId,
  sum(CASE WHEN weight > 0 AND target1 IS NOT NULL THEN weight * target1 END)
    / sum(CASE WHEN weight > 0 AND target1 IS NOT NULL THEN weight END) AS target1,
  sum(CASE WHEN weight > 0 AND target2 IS NOT NULL THEN weight * target2 END)
    / sum(CASE WHEN weight > 0 AND target2 IS NOT NULL THEN weight END) AS target2,
  sum(CASE WHEN weight > 0 AND target3 IS NOT NULL THEN weight * target3 END)
    / sum(CASE WHEN weight > 0 AND target3 IS NOT NULL THEN weight END) AS target3,
  sum(CASE WHEN weight > 0 AND target4 IS NOT NULL THEN weight * target4 END)
    / sum(CASE WHEN weight > 0 AND target4 IS NOT NULL THEN weight END) AS target4
FROM j GROUP BY date, playerId
"""

# The daily label panel: winning delivery per (date, shard), valid JSON arrays of objects only,
# whole-number ids of tracked players, loose numeric text read as DOUBLE, last record per day
# in (shard, position) order.
ENGAGEMENT_LABEL_PANEL_SQL = r"""
WITH win AS (
  SELECT arg_max(delivery_id, (sent_at, delivery_id)) AS delivery_id
  FROM envelope GROUP BY date, shard),
cells AS (
  SELECT e.date, e.shard, e.nextDayPlayerEngagement AS cell
  FROM envelope e JOIN win USING (delivery_id)
  WHERE json_valid(e.nextDayPlayerEngagement) AND json_type(e.nextDayPlayerEngagement) = 'ARRAY'),
elems AS (
  SELECT date, shard, pos, json_extract(cell, '$[' || pos || ']') AS rec
  FROM (SELECT date, shard, cell, unnest(range(CAST(json_array_length(cell) AS BIGINT))) AS pos FROM cells)),
recs AS (
  SELECT strptime(CAST(date AS VARCHAR), '%Y%m%d')::DATE AS date, shard, pos,
         json_extract_string(rec, '$.playerId') AS pid,
         json_extract_string(rec, '$.target1') AS t1, json_extract_string(rec, '$.target2') AS t2,
         json_extract_string(rec, '$.target3') AS t3, json_extract_string(rec, '$.target4') AS t4
  FROM elems WHERE json_type(rec) = 'OBJECT'),
typed AS (
  SELECT date, shard, pos,
         CAST(regexp_extract(pid, '^\s*([+-]?\d+)', 1) AS BIGINT) AS playerId,
         CASE WHEN t1 = 'true' THEN 1.0 WHEN t1 = 'false' THEN 0.0
              WHEN regexp_full_match(t1, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN CAST(trim(t1) AS DOUBLE) END AS target1,
         CASE WHEN t2 = 'true' THEN 1.0 WHEN t2 = 'false' THEN 0.0
              WHEN regexp_full_match(t2, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN CAST(trim(t2) AS DOUBLE) END AS target2,
         CASE WHEN t3 = 'true' THEN 1.0 WHEN t3 = 'false' THEN 0.0
              WHEN regexp_full_match(t3, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN CAST(trim(t3) AS DOUBLE) END AS target3,
         CASE WHEN t4 = 'true' THEN 1.0 WHEN t4 = 'false' THEN 0.0
              WHEN regexp_full_match(t4, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN CAST(trim(t4) AS DOUBLE) END AS target4
  FROM recs WHERE regexp_full_match(pid, '\s*[+-]?\d+(\.0*)?\s*'))
SELECT date, playerId,
       arg_max(target1, (shard, pos)) AS target1, arg_max(target2, (shard, pos)) AS target2,
       arg_max(target3, (shard, pos)) AS target3, arg_max(target4, (shard, pos)) AS target4
FROM typed WHERE playerId IN (SELECT playerId FROM players WHERE playerForTestSetAndFuturePreds)
GROUP BY date, playerId
"""


def _trailing_label_sql(agg: str, name: str, windows, skip: int, fill: float = 0.0,
                        cutoff: str | None = None, probs=None) -> str:
    """Trailing label statistics per label-panel row, by an as-of join and a range join.

    ``agg`` is an aggregate template over ``{x}`` (and ``{q}`` for quantiles). Positions are
    numbered over the panel's distinct dates; the anchor is the last axis date at least
    ``skip`` days before the row's date.
    """
    nmax = max(windows)
    if probs:
        specs = [(t, windows[0], agg.format(x=f"p.target{t}", q=q), f"target{t}_q{int(round(q * 100)):02d}_{windows[0]}")
                 for t in (1, 2, 3, 4) for q in probs]
    else:
        specs = [(t, n, agg.format(x=f"p.target{t}"), f"target{t}_{name}{n}") for t in (1, 2, 3, 4) for n in windows]
    cols = ",\n       ".join(
        f"CASE WHEN s.k = 0 THEN {fill} ELSE {expr} FILTER (WHERE p.k > s.k - {n}) END AS {out}"
        for t, n, expr, out in specs)
    axis_source = f"(SELECT * FROM panel WHERE date < DATE '{cutoff}')" if cutoff else "panel"
    return f"""
WITH panel AS ({ENGAGEMENT_LABEL_PANEL_SQL}),
axis AS (SELECT date, row_number() OVER (ORDER BY date) AS k FROM (SELECT DISTINCT date FROM {axis_source})),
pk AS (SELECT h.*, axis.k FROM {axis_source} h JOIN axis USING (date)),
sk AS (SELECT s.date, s.playerId, coalesce(a.k, 0) AS k
       FROM panel s ASOF LEFT JOIN axis a ON s.date >= a.date + INTERVAL {skip} DAY)
SELECT s.date, s.playerId,
       {cols}
FROM sk s LEFT JOIN pk p ON p.playerId = s.playerId AND p.k <= s.k AND p.k > s.k - {nmax}
GROUP BY s.date, s.playerId, s.k
"""


# Label means over the last 7, 30, 150 and 1500 label dates known 10 days before each row.
TRAILING_LABEL_MEAN_SQL = _trailing_label_sql("avg({x})", "mean", (7, 30, 150, 1500), skip=10)
# The same means with no delay, from labels dated before the 2025-05-01 cutoff only.
SERVING_LABEL_MEAN_SQL = _trailing_label_sql("avg({x})", "mean", (7, 30, 150, 1500), skip=0, cutoff="2025-05-01")
# Label extremes over the last 7 and 30 label dates known 3 days before.
TRAILING_LABEL_MAX_SQL = _trailing_label_sql("max({x})", "max", (7, 30), skip=3)
TRAILING_LABEL_MIN_SQL = _trailing_label_sql("min({x})", "min", (7, 30), skip=3)
# Population variance over the last 30 and 150 label dates known 10 days before.
TRAILING_LABEL_VARIANCE_SQL = _trailing_label_sql("var_pop({x})", "var", (30, 150), skip=10)
# Interpolated median over the last 7 and 30 label dates known 3 days before.
TRAILING_LABEL_MEDIAN_SQL = _trailing_label_sql("quantile_cont({x}, 0.5)", "median", (7, 30), skip=3)
# Interpolated quantiles .05, .25, .75, .95 over the last 30 label dates known 3 days before.
TRAILING_LABEL_QUANTILES_SQL = _trailing_label_sql("quantile_cont({x}, {q})", "q", (30,), skip=3,
                                                   probs=(0.05, 0.25, 0.75, 0.95))

# Label mean over exactly the last 30 label dates known 10 days before; while fewer than 30
# dates are known, the row's value at the first label date.
FULL_WINDOW_LABEL_MEAN_SQL = f"""
WITH panel AS ({ENGAGEMENT_LABEL_PANEL_SQL}),
axis AS (SELECT date, row_number() OVER (ORDER BY date) AS k FROM (SELECT DISTINCT date FROM panel)),
pk AS (SELECT h.*, axis.k FROM panel h JOIN axis USING (date)),
sk AS (SELECT s.date, s.playerId, coalesce(a.k, 0) AS k
       FROM panel s ASOF LEFT JOIN axis a ON s.date >= a.date + INTERVAL 10 DAY)
SELECT s.date, s.playerId,
""" + ",\n".join(
    f"""       CASE WHEN s.k = 0 THEN 0.0 WHEN s.k < 30 THEN max(p.target{t}) FILTER (WHERE p.k = 1)
            ELSE avg(p.target{t}) FILTER (WHERE p.k > s.k - 30) END AS target{t}_lastmean30"""
    for t in (1, 2, 3, 4)) + """
FROM sk s LEFT JOIN pk p ON p.playerId = s.playerId AND p.k <= s.k AND p.k > s.k - 30
GROUP BY s.date, s.playerId, s.k
"""

# For each distinct label-panel date and delay 0 or 10 days: the number of label dates known
# by then and the latest of them.
ASOF_ANCHOR_SQL = f"""
WITH panel AS ({ENGAGEMENT_LABEL_PANEL_SQL}),
axis AS (SELECT date, row_number() OVER (ORDER BY date) AS k FROM (SELECT DISTINCT date FROM panel)),
skips AS (SELECT * FROM (VALUES (0), (10)) s(skip)),
known AS (SELECT axis.*, skips.skip, axis.date + to_days(CAST(skips.skip AS INTEGER)) AS known_on FROM axis, skips),
q AS (SELECT DISTINCT p.date, skips.skip FROM panel p, skips)
SELECT q.date, CAST(q.skip AS INTEGER) AS skip, CAST(coalesce(a.k, 0) AS INTEGER) AS k, a.date AS anchor_date
FROM q ASOF LEFT JOIN known a ON q.skip = a.skip AND q.date >= a.known_on
"""

# The label panel with a train / valid split at 2025-05-01.
LABEL_SPINE_SQL = f"""
SELECT *, CASE WHEN date < DATE '2025-05-01' THEN 'train' ELSE 'valid' END AS split
FROM ({ENGAGEMENT_LABEL_PANEL_SQL})
"""

# Weekday (Monday 0), day of month, month and year of every label-panel date.
DATE_PARTS_SQL = f"""
SELECT DISTINCT date, CAST(isodow(date) - 1 AS INTEGER) AS weekday, CAST(day(date) AS INTEGER) AS day,
       CAST(month(date) AS INTEGER) AS month, CAST(year(date) AS INTEGER) AS year
FROM ({ENGAGEMENT_LABEL_PANEL_SQL})
"""

# Label-panel rows whose date lies in an active season phase, with that phase.
IN_SEASON_SPINE_SQL = f"""
SELECT p.date, p.playerId, c.seasonflag
FROM ({ENGAGEMENT_LABEL_PANEL_SQL}) p JOIN ({CALENDAR_PHASE_SQL}) c USING (date)
WHERE c.seasonflag > 0
"""

# The daily roster panel: the last roster record per tracked player and day, status coded
# (A 1, RM 2, D60 3, D10 4, D7 5, PL 6, SU 7, BRV 8, FME 9, RES 10, DEC 11, else 0) and the team
# id read as a number.
ROSTER_STATUS_PANEL_SQL = r"""
WITH win AS (
  SELECT arg_max(delivery_id, (sent_at, delivery_id)) AS delivery_id
  FROM envelope GROUP BY date, shard),
cells AS (
  SELECT e.date, e.shard, e.rosters AS cell
  FROM envelope e JOIN win USING (delivery_id)
  WHERE json_valid(e.rosters) AND json_type(e.rosters) = 'ARRAY'),
elems AS (
  SELECT date, shard, pos, json_extract(cell, '$[' || pos || ']') AS rec
  FROM (SELECT date, shard, cell, unnest(range(CAST(json_array_length(cell) AS BIGINT))) AS pos FROM cells)),
recs AS (
  SELECT strptime(CAST(date AS VARCHAR), '%Y%m%d')::DATE AS date, shard, pos,
         json_extract_string(rec, '$.playerId') AS pid,
         json_extract_string(rec, '$.statusCode') AS status,
         json_extract_string(rec, '$.teamId') AS team
  FROM elems WHERE json_type(rec) = 'OBJECT'),
typed AS (
  SELECT date, shard, pos,
         CAST(regexp_extract(pid, '^\s*([+-]?\d+)', 1) AS BIGINT) AS playerId,
         CAST(CASE status WHEN 'A' THEN 1 WHEN 'RM' THEN 2 WHEN 'D60' THEN 3 WHEN 'D10' THEN 4
              WHEN 'D7' THEN 5 WHEN 'PL' THEN 6 WHEN 'SU' THEN 7 WHEN 'BRV' THEN 8 WHEN 'FME' THEN 9
              WHEN 'RES' THEN 10 WHEN 'DEC' THEN 11 ELSE 0 END AS DOUBLE) AS statusCode,
         CASE WHEN team = 'true' THEN 1.0 WHEN team = 'false' THEN 0.0
              WHEN regexp_full_match(team, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN CAST(trim(team) AS DOUBLE) END AS teamId
  FROM recs WHERE regexp_full_match(pid, '\s*[+-]?\d+(\.0*)?\s*'))
SELECT date, playerId, arg_max(statusCode, (shard, pos)) AS statusCode, arg_max(teamId, (shard, pos)) AS teamId
FROM typed WHERE playerId IN (SELECT playerId FROM players WHERE playerForTestSetAndFuturePreds)
GROUP BY date, playerId
"""

REFERENCE_SQL = {
    "event_day_stats": EVENT_DAY_STATS_SQL,
    "hitter_day_stats": HITTER_DAY_STATS_SQL,
    "pitcher_day_stats": PITCHER_DAY_STATS_SQL,
    "event_value_counts": EVENT_VALUE_COUNTS_SQL,
    "daily_distinct_counts": DAILY_DISTINCT_COUNTS_SQL,
    "player_universe": PLAYER_UNIVERSE_SQL,
    "winning_deliveries": WINNING_DELIVERIES_SQL,
    "calendar_phase": CALENDAR_PHASE_SQL,
    "ordinal_position_code": ORDINAL_POSITION_CODE_SQL,
    "blend_predictions": BLEND_PREDICTIONS_SQL,
    "engagement_label_panel": ENGAGEMENT_LABEL_PANEL_SQL,
    "trailing_label_mean": TRAILING_LABEL_MEAN_SQL,
    "serving_label_mean": SERVING_LABEL_MEAN_SQL,
    "trailing_label_max": TRAILING_LABEL_MAX_SQL,
    "trailing_label_min": TRAILING_LABEL_MIN_SQL,
    "trailing_label_variance": TRAILING_LABEL_VARIANCE_SQL,
    "trailing_label_median": TRAILING_LABEL_MEDIAN_SQL,
    "trailing_label_quantiles": TRAILING_LABEL_QUANTILES_SQL,
    "full_window_label_mean": FULL_WINDOW_LABEL_MEAN_SQL,
    "asof_anchor": ASOF_ANCHOR_SQL,
    "label_spine": LABEL_SPINE_SQL,
    "date_parts": DATE_PARTS_SQL,
    "in_season_spine": IN_SEASON_SPINE_SQL,
    "roster_status_panel": ROSTER_STATUS_PANEL_SQL,
}
