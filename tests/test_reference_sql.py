"""Jobs with reference SQL return the same rows as that SQL over the same input tables.

The SQL is written independently of the Spark plans (DuckDB, as-of and range joins in
place of windows), so agreement checks the plan, not a restatement of it.
"""

import os

import pytest

from panelcast.plans import features as FT
from panelcast.plans import panels as PP
from panelcast.plans import profiling as PR
from panelcast.plans import reference_sql as RS
from tests.rowcompare import compare, duck_rows

JOBS = {
    "event_day_stats": PR.event_day_stats,
    "hitter_day_stats": PR.hitter_day_stats,
    "pitcher_day_stats": PR.pitcher_day_stats,
    "event_value_counts": PR.event_value_counts,
    "daily_distinct_counts": PR.daily_distinct_counts,
    "player_universe": PP.player_universe,
    "winning_deliveries": PP.winning_deliveries_job,
    "calendar_phase": FT.calendar_phase,
    "ordinal_position_code": PR.ordinal_position_code,
    "blend_predictions": PR.blend_predictions,
    "engagement_label_panel": PP.engagement_label_panel,
    "trailing_label_mean": FT.trailing_label_mean,
    "serving_label_mean": FT.serving_label_mean,
    "trailing_label_max": FT.trailing_label_max,
    "trailing_label_min": FT.trailing_label_min,
    "trailing_label_variance": FT.trailing_label_variance,
    "trailing_label_median": FT.trailing_label_median,
    "trailing_label_quantiles": FT.trailing_label_quantiles,
    "full_window_label_mean": FT.full_window_label_mean,
    "asof_anchor": FT.asof_anchor,
    "label_spine": FT.label_spine,
    "date_parts": FT.date_parts,
    "in_season_spine": FT.in_season_spine,
    "roster_status_panel": PP.roster_status_panel,
}


def test_every_reference_sql_has_a_job():
    assert set(RS.REFERENCE_SQL) == set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    rows = [tuple(r) for r in JOBS[name](spark, root).collect()]
    assert compare(rows, duck_rows(root, RS.REFERENCE_SQL[name])) is None
