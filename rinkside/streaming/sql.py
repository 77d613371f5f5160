"""DuckDB reference queries used by tests to verify the final output of the streaming jobs."""

from rinkside.features.sql import (
    SUMMARY_COLUMNS,
    REST_DIFF,
    snapshot_json_sql,
    matchups_sql,
    per_side_sql,
    streak_sql,
)
from rinkside.ingest.sql import MERGED_OUTCOMES, LATEST_BOXSCORES
from rinkside.models.sql import STORED_MODEL_FORECASTS
from rinkside.plans.sql import LOADED_TABLES_CTE
from rinkside.tracking.sql import EFFECTIVE_PREDICTIONS_SQL

CURRENT_STANDINGS = f"""
SELECT team_id, stat_id, stat_date, games_played, points, league_sequence, streak_code,
       streak_count, {streak_sql("streak_code", "coalesce(streak_count, 0)")} AS streak
FROM team_stats
QUALIFY row_number() OVER (
    PARTITION BY team_id ORDER BY stat_date DESC, created_at DESC, stat_id DESC
) = 1
"""

LIVE_SNAPSHOT_METRICS = (
    f"SELECT game_id, cutoff AS as_of_ts_utc, {SUMMARY_COLUMNS} FROM {matchups_sql()}"
)

LATEST_MODEL_FORECASTS = f"""
SELECT game_id, as_of_ts_utc, * EXCLUDE (game_id, as_of_ts_utc) FROM ({STORED_MODEL_FORECASTS})
WHERE model_id = (
    SELECT arg_max(model_id, (trained_at, model_id)) FROM model_runs WHERE model_kind = 'logistic'
)
"""

DAILY_SCOREBOARD = f"""
SELECT model_id, game_day, count(*) AS games, count(*) FILTER (c.correct) AS correct,
       avg(loss) AS log_loss
FROM ({EFFECTIVE_PREDICTIONS_SQL}) c GROUP BY model_id, game_day
"""

GAME_BOARD = f"""
{LOADED_TABLES_CTE},
feature_snapshots AS MATERIALIZED (SELECT 0 AS snapshot_id, * FROM ({snapshot_json_sql()}))
SELECT game_id, status, game_date, cutoff AS as_of_ts_utc,
       {per_side_sql(points="$.points", roll_pts="$.roll_pts")}, {REST_DIFF}, home_win, model_id,
       home_win_probability
FROM {matchups_sql()}
JOIN games USING (game_id)
LEFT JOIN outcomes USING (game_id)
LEFT JOIN ({LATEST_MODEL_FORECASTS}) USING (game_id)
"""

SETTLED_PREDICTIONS = f"""
SELECT model_id, game_id, prediction_id, p AS home_win_probability,
       CASE WHEN o.home_win IS NULL THEN 'pending'
            WHEN o.home_win != held.home_win THEN 'overturned' ELSE 'settled' END AS state,
       response_id, o.home_win, (p > 0.5) = o.home_win AS correct,
       CASE WHEN o.home_win IS NOT NULL
            THEN -ln(least(greatest(if(o.home_win, p, 1 - p), pow(2, -52)), 1 - pow(2, -52)))
       END AS log_loss
FROM (SELECT *, home_win_probability AS p FROM predictions) JOIN games USING (game_id)
LEFT JOIN ({MERGED_OUTCOMES}) o USING (game_id)
LEFT JOIN outcomes held USING (game_id)
LEFT JOIN ({LATEST_BOXSCORES}) USING (game_id)
WHERE predicted_at < game_date AND p BETWEEN 0 AND 1
QUALIFY row_number() OVER (
    PARTITION BY model_id, game_id ORDER BY predicted_at DESC, prediction_id DESC
) = 1
"""

MODEL_PERFORMANCE = f"""
SELECT model_id, count(*) AS games, avg(correct::INTEGER) AS accuracy, avg(log_loss) AS log_loss
FROM ({SETTLED_PREDICTIONS}) WHERE state != 'pending' GROUP BY model_id
"""
