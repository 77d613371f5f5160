"""DuckDB reference queries that the tests use to verify the tracking reports."""

from rinkside.defaults import NOW

EFFECTIVE_PREDICTIONS_SQL = """
SELECT *, home_win_probability AS p, (p > 0.5) = home_win AS correct,
       2 * abs(p - 0.5) AS confidence,
       -ln(least(greatest(if(home_win, p, 1 - p), pow(2, -52)), 1 - pow(2, -52))) AS loss,
       game_date::DATE AS game_day, month(game_date)::INTEGER AS game_month
FROM predictions JOIN games USING (game_id) JOIN outcomes USING (game_id)
WHERE predicted_at < game_date AND home_win_probability BETWEEN 0 AND 1
QUALIFY row_number() OVER (
    PARTITION BY model_id, game_id ORDER BY predicted_at DESC, prediction_id DESC
) = 1
"""
_FROM_RECENT_PREDICTIONS = f"""
FROM ({EFFECTIVE_PREDICTIONS_SQL})
WHERE game_date >= TIMESTAMP '{NOW}' - INTERVAL 30 DAY AND game_date < TIMESTAMP '{NOW}'
"""


def _scores(group_key: str, predictions_sql: str = EFFECTIVE_PREDICTIONS_SQL) -> str:
    """Build the metrics query. AUC uses the rank sum of home wins, with average ranks for ties."""
    return f"""
    SELECT {group_key}, count(*) AS games, avg(correct::INTEGER) AS accuracy, avg(loss) AS log_loss,
           (avg(mid_rank) FILTER (home_win) - (count(*) FILTER (home_win) + 1) / 2)
               / nullif(count(*) FILTER (NOT home_win), 0) AS auc,
           avg(home_win::INTEGER) AS always_home_accuracy
    FROM (
        SELECT *, rank() OVER (PARTITION BY {group_key} ORDER BY p)
                  + (count(*) OVER (PARTITION BY {group_key}, p) - 1) / 2 AS mid_rank
        FROM ({predictions_sql})
    ) GROUP BY {group_key}
    """


def _scores_by_period(period: str, game_count_threshold: int) -> str:
    return f"""
    SELECT * EXCLUDE (always_home_accuracy),
           avg(accuracy) OVER (PARTITION BY model_id) AS mean_accuracy
    FROM ({_scores(f"model_id, {period}")}) WHERE games > {game_count_threshold}
    """


MODEL_SCORES = f"""
SELECT *, accuracy - always_home_accuracy AS improvement FROM ({_scores("model_id")})
"""
RECENT_SCORES = _scores("model_id", _FROM_RECENT_PREDICTIONS)
SCORES_BY_SEASON = _scores_by_period("season", 0)
SCORES_BY_MONTH = _scores_by_period("game_month", 50)

ACCURACY_BY_CONFIDENCE = f"""
SELECT model_id, least(floor(10 * confidence), 9)::INTEGER AS confidence_bin, count(*) AS games,
       avg(confidence) AS mean_confidence, avg(greatest(p, 1 - p)) AS expected_accuracy,
       avg(correct::INTEGER) AS accuracy
FROM ({EFFECTIVE_PREDICTIONS_SQL}) GROUP BY ALL
"""

MOST_CONFIDENT = f"""
SELECT model_id,
       row_number() OVER (PARTITION BY model_id ORDER BY confidence DESC, game_id)::INTEGER
           AS place,
       game_id, home_team_name AS home_team, away_team_name AS away_team, home_win_probability,
       confidence AS prediction_confidence, home_win, correct
FROM ({_FROM_RECENT_PREDICTIONS}) QUALIFY place <= 20
"""

TRAILING_SCORES = f"""
WITH counted AS ({EFFECTIVE_PREDICTIONS_SQL})
SELECT d.model_id, d.game_day, count(*) AS games, avg(correct::INTEGER) AS accuracy,
       avg(loss) AS log_loss
FROM (SELECT DISTINCT model_id, game_day FROM counted) d
JOIN counted c ON c.model_id = d.model_id AND c.game_day BETWEEN d.game_day - 29 AND d.game_day
GROUP BY ALL
"""

HEAD_TO_HEAD = f"""
WITH counted AS ({EFFECTIVE_PREDICTIONS_SQL})
SELECT a.model_id AS model_a, b.model_id AS model_b, count(*) AS games,
       count(*) FILTER (a.correct AND b.correct) AS both_right,
       count(*) FILTER (a.correct AND NOT b.correct) AS only_a_right,
       count(*) FILTER (b.correct AND NOT a.correct) AS only_b_right,
       avg(a.loss) AS log_loss_a, avg(b.loss) AS log_loss_b
FROM counted a JOIN counted b ON a.game_id = b.game_id AND a.model_id < b.model_id GROUP BY ALL
"""

CALIBRATED_PREDICTIONS = """
SELECT prediction_id, model_id, game_id, is_calibrated, p AS raw_probability,
       q AS home_win_probability, 1 - q AS away_win_probability,
       2 * abs(q - 0.5) AS prediction_confidence
FROM (
    SELECT *, home_win_probability AS p, cal_a IS NOT NULL AND cal_b IS NOT NULL AS is_calibrated,
           if(is_calibrated, 1 / (1 + exp(cal_a * p + cal_b)), p) AS q
    FROM (SELECT DISTINCT * FROM predictions) LEFT JOIN model_runs USING (model_id)
) WHERE p BETWEEN 0 AND 1
"""
