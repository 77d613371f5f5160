"""DuckDB reference SQL for testing the modelling queries that do not fit a model."""

from dataclasses import asdict

from rinkside.features.sql import (
    CATALOGUE,
    FEATURE_VALUES,
    IS_TRAINING,
    MODELING_DATASET,
)
from rinkside.models.params import DEFAULT_PARAMS, FULL_GRID
from rinkside.tables import FIT_SCORES, PARAMETER_TYPES

_ORDER_BY_TIME = "ORDER BY game_date, game_id, as_of_ts_utc"

TIME_SERIES_FOLDS = f"""
SELECT fold::INTEGER AS fold, game_id, as_of_ts_utc, row_index,
       if(row_index < n - (5 - fold) * (n // 6), 'train', 'test') AS role
FROM (
    SELECT *, row_number() OVER ({_ORDER_BY_TIME}) - 1 AS row_index, count(*) OVER () AS n
    FROM ({MODELING_DATASET}) WHERE {IS_TRAINING}
), range(5) f(fold)
WHERE n >= 6 AND row_index < n - (4 - fold) * (n // 6)
"""

ROLLING_SPLIT_RANGES = f"""
WITH placed AS (
    SELECT *, n // 5 AS t, row_index - (split - 1) * (t // 5) AS place, place >= n - t AS tests
    FROM (
        SELECT *, row_number() OVER ({_ORDER_BY_TIME}) - 1 AS row_index, count(*) OVER () AS n
        FROM ({MODELING_DATASET})
    ), range(1, 6) s(split)
)
SELECT split::INTEGER AS split, count(*) FILTER (NOT tests) AS train_games,
       count(*) FILTER (tests) AS test_games, test_games = t AS complete,
       arg_min(game_date, place) AS train_from,
       arg_min(game_date, place) FILTER (tests) AS test_from,
       arg_min(game_id, place) FILTER (tests) AS first_test_game_id,
       count(*) FILTER (tests AND home_win) AS test_home_wins
FROM placed WHERE place >= 0 AND n >= 5 GROUP BY split, t
"""

STRATIFIED_FOLDS = f"""
SELECT game_id, as_of_ts_utc, home_win, row_number() OVER same_label - 1 AS label_index,
       (ntile(3) OVER same_label - 1)::INTEGER AS fold
FROM ({MODELING_DATASET}) WHERE {IS_TRAINING}
WINDOW same_label AS (PARTITION BY home_win {_ORDER_BY_TIME})
"""

_PARAMETERS = ", ".join(PARAMETER_TYPES)
_SUCCEEDED = " AND ".join(f"isfinite({name})" for name in FIT_SCORES)
LEADERBOARD = f"""
SELECT run_id, {_PARAMETERS},
       {", ".join(f"avg({s}) AS mean_{s}, stddev_pop({s}) AS std_{s}" for s in FIT_SCORES)},
       rank() OVER (PARTITION BY run_id ORDER BY round(avg(test_neg_log_loss), 9) DESC)::INTEGER
           AS score_rank
FROM (
    FROM tuning_scores WHERE {_SUCCEEDED} AND fold BETWEEN 0 AND 4
    QUALIFY row_number() OVER (
        PARTITION BY run_id, {_PARAMETERS}, fold ORDER BY finished_at DESC, score_id DESC
    ) = 1
) GROUP BY run_id, {_PARAMETERS} HAVING count(*) = 5
"""

BEST_PARAMS = f"""
SELECT run_id, {_PARAMETERS}, mean_test_neg_log_loss AS neg_log_loss, mean_test_roc_auc AS roc_auc,
       mean_test_accuracy AS accuracy,
       count(*) OVER (PARTITION BY run_id) AS n_parameter_combinations
FROM ({LEADERBOARD})
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY score_rank, {_PARAMETERS}) = 1
"""

_GRID = ", ".join(
    f"(SELECT unnest({list(values)})::{PARAMETER_TYPES[name]} AS {name})"
    for name, values in FULL_GRID.items()
)
PENDING_FITS = f"""
SELECT run_id, {_PARAMETERS}, fold, count(score_id) AS failed_attempts
FROM (
    FROM (SELECT DISTINCT run_id FROM tuning_scores), {_GRID},
         (SELECT unnest([0, 1, 2, 3, 4]) AS fold)
)
LEFT JOIN tuning_scores USING (run_id, {_PARAMETERS}, fold)
GROUP BY ALL HAVING count(*) FILTER ({_SUCCEEDED}) = 0
"""


def _parameter_sql(name: str, default: float) -> str:
    path = f"'$.best_params.{name}'"
    is_number = f"json_type(config, {path}) IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    value = f"if({is_number}, TRY_CAST(config ->> {path} AS DOUBLE), {default})"
    return f"trunc({value})::INTEGER" if PARAMETER_TYPES[name] == "int" else value


_RESOLVED_COLUMNS = ", ".join(
    f"{_parameter_sql(name, default)} AS {name}"
    for name, default in asdict(DEFAULT_PARAMS).items()
)
RESOLVED_PARAMS = f"""
SELECT model_id, coalesce(len(json_keys(config, '$.best_params')) > 0, false) AS tuned,
       {_RESOLVED_COLUMNS}
FROM (
    SELECT *, CASE WHEN json_valid(config_json) THEN config_json END::JSON AS config FROM model_runs
)
"""

_TERMS = "SELECT model_id, unnest(features, recursive := true) FROM model_runs"
IMPORTANCE_SHARES = f"""
WITH gains AS (
    SELECT m.model_id, feature, feature_group, coalesce(sum(t.gain), 0) AS gain
    FROM model_runs m CROSS JOIN ({CATALOGUE})
    LEFT JOIN ({_TERMS}) t ON t.model_id = m.model_id AND t.name = feature
    WHERE model_kind != 'logistic' GROUP BY ALL
),
shares AS (
    SELECT *, sum(gain) OVER (PARTITION BY model_id) AS total,
           if(total > 0, gain / total, gain) AS importance,
           row_number() OVER (PARTITION BY model_id ORDER BY gain DESC, feature)::INTEGER AS place
    FROM gains
)
SELECT model_id, feature, feature_group, importance,
       sum(importance) OVER (PARTITION BY model_id, feature_group) AS group_importance, place,
       CASE WHEN place <= 20 THEN 'top' WHEN place >= 88 THEN 'bottom' ELSE 'middle' END AS band
FROM shares
"""

STORED_MODEL_FORECASTS = f"""
SELECT m.model_id, s.game_id, s.as_of_ts_utc,
       1 / (1 + exp(-coalesce(intercept, 0) - sum(
           coalesce(weight, 0) * (coalesce(value, 0) - coalesce(center, 0))
           / coalesce(nullif(spread, 0), 1)
       ))) AS home_win_probability,
       1 - home_win_probability AS away_win_probability,
       2 * abs(home_win_probability - 0.5) AS prediction_confidence
FROM (SELECT game_id, as_of_ts_utc FROM feature_snapshots) s
CROSS JOIN (SELECT model_id, intercept FROM model_runs WHERE model_kind = 'logistic') m
LEFT JOIN ({_TERMS}) t ON t.model_id = m.model_id
LEFT JOIN ({FEATURE_VALUES}) v
       ON v.game_id = s.game_id AND v.as_of_ts_utc = s.as_of_ts_utc AND v.feature = t.name
GROUP BY m.model_id, intercept, s.game_id, s.as_of_ts_utc
"""
