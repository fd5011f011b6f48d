"""The baseball engagement preset: feed fields, code tables and feature windows.

These are the values the feeds use; they are stated here once and read by every job.
"""

from __future__ import annotations

# Feed columns of the envelope table, each a JSON array of records per delivery.
FEEDS = ["nextDayPlayerEngagement", "playerBoxScores", "teamBoxScores", "rosters", "awards",
         "transactions", "playerTwitterFollowers", "standings"]

LABEL_FEED = "nextDayPlayerEngagement"
TARGETS = ["target1", "target2", "target3", "target4"]

# Player box-score measures in feed order, split into the five column groups.
BOX_GROUP1 = ["home", "jerseyNum", "positionCode", "positionType", "battingOrder"]
BOX_GROUP2 = ["flyOuts", "groundOuts", "runsScored", "doubles", "triples", "homeRuns",
              "strikeOuts", "baseOnBalls", "intentionalWalks", "hits", "hitByPitch", "atBats",
              "caughtStealing", "stolenBases", "groundIntoDoublePlay", "groundIntoTriplePlay",
              "plateAppearances", "totalBases", "rbi", "leftOnBase", "sacBunts", "sacFlies",
              "catchersInterference", "pickoffs"]
BOX_GROUP3 = ["gamesPlayedBatting", "gamesPlayedPitching", "gamesStartedPitching",
              "completeGamesPitching", "shutoutsPitching", "winsPitching", "lossesPitching",
              "saveOpportunities", "saves", "holds", "blownSaves"]
BOX_GROUP4 = ["flyOutsPitching", "airOutsPitching", "groundOutsPitching", "runsPitching",
              "doublesPitching", "triplesPitching", "homeRunsPitching", "strikeOutsPitching",
              "baseOnBallsPitching", "intentionalWalksPitching", "hitsPitching",
              "hitByPitchPitching", "atBatsPitching", "caughtStealingPitching",
              "stolenBasesPitching"]
BOX_GROUP5 = ["inningsPitched", "earnedRuns", "battersFaced", "outsPitching", "pitchesThrown",
              "balls", "strikes", "hitBatsmen", "balks", "wildPitches", "pickoffsPitching",
              "rbiPitching", "inheritedRunners", "inheritedRunnersScored",
              "catchersInterferencePitching", "sacBuntsPitching", "sacFliesPitching", "assists",
              "putOuts", "errors", "chances"]
BOX_MEASURES = BOX_GROUP1 + BOX_GROUP2 + BOX_GROUP3 + BOX_GROUP4 + BOX_GROUP5
BOX_RECORD_FIELDS = ["playerId", "gameDate", "gamePk", "teamId"] + BOX_MEASURES
# Counts summed over trailing windows: groups 2 to 5 without the last pitching count.
BOX_COUNT_MEASURES = BOX_GROUP2 + BOX_GROUP3 + [m for m in BOX_GROUP4 if m != "stolenBasesPitching"] + BOX_GROUP5
# Measures averaged over trailing windows: groups 2 and 4 (again without the last one).
BOX_MEAN_MEASURES = BOX_GROUP2 + [m for m in BOX_GROUP4 if m != "stolenBasesPitching"]

# Team box-score measures: 24 batting, 14 pitching and 14 workload counts, one column per name.
TEAM_BOX_MEASURES = [
    "flyOuts", "groundOuts", "runsScored", "doubles", "triples", "homeRuns", "strikeOuts",
    "baseOnBalls", "intentionalWalks", "hits", "hitByPitch", "atBats", "caughtStealing",
    "stolenBases", "groundIntoDoublePlay", "groundIntoTriplePlay", "plateAppearances",
    "totalBases", "rbi", "leftOnBase", "sacBunts", "sacFlies", "catchersInterference",
    "pickoffs", "airOutsPitching", "groundOutsPitching", "runsPitching", "doublesPitching",
    "triplesPitching", "homeRunsPitching", "strikeOutsPitching", "baseOnBallsPitching",
    "intentionalWalksPitching", "hitsPitching", "hitByPitchPitching", "atBatsPitching",
    "caughtStealingPitching", "stolenBasesPitching", "inningsPitched", "earnedRuns",
    "battersFaced", "outsPitching", "hitBatsmen", "balks", "wildPitches", "pickoffsPitching",
    "rbiPitching", "inheritedRunners", "inheritedRunnersScored", "catchersInterferencePitching",
    "sacBuntsPitching", "sacFliesPitching"]

# Standings fields kept per team and day.
STANDINGS_MEASURES = [
    "divisionRank", "leagueRank", "wildCardRank", "leagueGamesBack", "sportGamesBack",
    "divisionGamesBack", "wins", "losses", "pct", "runsAllowed", "runsScored", "divisionChamp",
    "divisionLeader", "wildCardLeader", "eliminationNumber", "wildCardEliminationNumber",
    "homeWins", "homeLosses", "awayWins", "awayLosses", "lastTenWins", "lastTenLosses",
    "extraInningWins", "extraInningLosses", "oneRunWins", "oneRunLosses", "dayWins",
    "dayLosses", "nightWins", "nightLosses", "grassWins", "grassLosses", "turfWins",
    "turfLosses", "divWins", "divLosses", "alWins", "alLosses", "nlWins", "nlLosses",
    "xWinLossPct"]

# Code tables: feed text -> small integer. Unknown or null text takes the default code.
POSITION_TYPE_CODES = {"Pitcher": 1, "Infielder": 2, "Outfielder": 3, "Hitter": 4,
                       "Catcher": 5, "Runner": 6}
ROSTER_STATUS_CODES = {"A": 1, "RM": 2, "D60": 3, "D10": 4, "D7": 5, "PL": 6, "SU": 7,
                       "BRV": 8, "FME": 9, "RES": 10, "DEC": 11}
TRANSACTION_TYPE_CODES = {"SFA": 1, "TR": 2, "NUM": 3, "ASG": 4, "DES": 5, "CLW": 6, "OUT": 7,
                          "REL": 8, "SC": 9, "OPT": 10, "RTN": 11, "SGN": 12, "SE": 13, "CU": 14,
                          "DFA": 15, "RET": 16}
GAME_TYPE_CODES = {"R": 1, "F": 2, "D": 3, "L": 4, "W": 5}
# Award ids seen at least this often get their own frequency code.
AWARD_MIN_COUNT = 10

# Play-by-play incident events counted per day (exact text).
EJECTION, INJURY, UMPIRE_SUB = "Ejection", "Injury", "Umpire Substitution"
# Launch-angle band of a well-struck ball, exclusive bounds in degrees.
SWEET_SPOT_ANGLES = (8.0, 32.0)

# Event-panel measures, hitter then pitcher then day level.
HITTER_MEASURES = ["avg_exit_velocity", "max_exit_velocity", "avg_launch_angle", "max_distance",
                   "game_type", "sweet_spot_count"]
PITCHER_MEASURES = ["avg_spin_rate", "max_spin_rate", "max_start_speed", "avg_spin_direction"]
DAY_MEASURES = ["final_score_diff", "mean_score_diff", "std_score_diff", "num_ejection",
                "num_injury", "num_ump_sub"]
EVENT_MEASURES = HITTER_MEASURES + PITCHER_MEASURES + DAY_MEASURES

# Feature windows of the two feature sets: label windows, box-score windows, group-5 windows.
FEATURE_SETS = {
    "f1": {"target": [7, 30, 150, 1500], "score": [10, 30, 150], "group5": [30, 150]},
    "f2": {"target": [7, 30, 90, 500], "score": [7, 21, 90], "group5": [21, 90]},
}

# Date that separates training labels from validation and serving.
DEFAULT_CUTOFF = "2025-05-01"
