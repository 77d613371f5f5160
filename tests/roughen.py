"""A copy of the tables that is corrupted on purpose, in every way that their rules allow."""

import json
import random
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq

from tests.league import write_input_tables

# Non-nullable columns for each table. The first column is the row ID.
NON_NULL_COLUMNS = {
    "api_responses": "response_id endpoint league_id request_path fetched_at",
    "team_codes": "team_abbrev team_id",
    "teams": "team_id team_name team_abbrev conference division",
    "games": "game_id season home_team_id home_team_name away_team_id away_team_name status "
    "game_type game_date",
    "team_stats": "stat_id stat_date team_id created_at",
    "rosters": "roster_id team_id player_id",
    "outcomes": "game_id home_score away_score home_id away_id home_win",
    "feature_snapshots": "snapshot_id game_id as_of_ts_utc feature_json",
    "snapshot_requests": "request_id requested_at",
    "predictions": "prediction_id game_id model_id predicted_at",
    "tuning_scores": "score_id run_id colsample_bytree gamma learning_rate max_depth "
    "min_child_weight n_estimators reg_alpha reg_lambda subsample fold finished_at",
    "model_runs": "model_id model_kind trained_at",
}
TABLES_WITH_DUPLICATES = ("api_responses", "predictions")
JSON_COLUMNS = ("body", "feature_json", "config_json")
MISTYPED_VALUES = (None, "", "7", "x", 7, -2.5, True, [], [1], {}, {"default": 1})


def _corrupt_json(value, rng: random.Random, rate: float):
    """Recursively drop random keys and replace random values with mistyped ones."""
    if rng.random() < rate:
        return rng.choice(MISTYPED_VALUES)
    if isinstance(value, dict):
        retained_keys = (key for key in value if rng.random() >= rate)
        return {key: _corrupt_json(value[key], rng, rate) for key in retained_keys}
    if isinstance(value, list):
        return [_corrupt_json(item, rng, rate) for item in value]
    return value


def _corrupt_value(value, column: str, rng: random.Random):
    if isinstance(value, datetime):
        return value.replace(
            hour=value.hour // 12 * 12, minute=0, second=0, microsecond=0
        )
    if column in JSON_COLUMNS:
        try:
            return json.dumps(_corrupt_json(json.loads(value), rng, 0.03))
        except (TypeError, ValueError):
            return value
    return value


def write_dirty_copy(source_dir: Path, data_dir: str, seed: int) -> None:
    """Copy the tables with nulls, duplicates, swapped values, mistyped JSON and tied timestamps."""
    rng = random.Random(seed)
    for table, columns in NON_NULL_COLUMNS.items():
        required_cols = columns.split()
        preserved_cols = (
            required_cols[:3] if table == "feature_snapshots" else required_cols[:1]
        )
        source_rows = pq.read_table(source_dir / f"{table}.parquet").to_pylist()
        # Rows sharing an ID must stay identical, so deduplicate first and re-add duplicates later.
        rows = list({row[required_cols[0]]: row for row in source_rows}.values())
        for row in rows:
            for column in [column for column in row if column not in preserved_cols]:
                value = rng.choice(rows)[column] if rng.random() < 0.03 else row[column]
                inject_null = column not in required_cols and rng.random() < 0.05
                row[column] = (
                    None if inject_null else _corrupt_value(value, column, rng)
                )
        if table in TABLES_WITH_DUPLICATES:
            rows += rng.choices(rows, k=len(rows) // 2)
        rng.shuffle(rows)
        for part in range(3):
            write_input_tables(data_dir, **{table: rows[part::3]})
