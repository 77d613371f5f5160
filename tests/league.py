"""Builders for small test tables. All teams, players, games and feed responses are synthetic."""

import json
import math
import random
import uuid
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rinkside import tables

at = datetime.fromisoformat
day = date.fromisoformat

CODES = {1: "AAA", 2: "BBB", 3: "CCC"}
TEAM_CODES = [
    {"team_abbrev": code, "team_id": id_, "league_id": 7} for id_, code in CODES.items()
]

_ids = count(1)


def write_input_tables(data_dir: str, **rows_by_table: list[dict]) -> None:
    """Append one Parquet file to each named input table, filling missing columns with null."""
    for name, rows in rows_by_table.items():
        table = getattr(tables, name.upper())
        assert all(row.keys() <= table.columns.keys() for row in rows)
        table_dir = Path(data_dir) / f"{name}.parquet"
        table_dir.mkdir(exist_ok=True)
        fields = [
            field
            for field in StructType.fromDDL(table.schema)
            if field.name != "origin"
        ]
        schema = to_arrow_schema(StructType(fields))
        pq.write_table(
            pa.Table.from_pylist(rows, schema), table_dir / f"{uuid.uuid4()}.parquet"
        )


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as a sorted list of tuples."""
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def team(team_id: int, **overrides) -> dict:
    names = {"team_name": f"Team {team_id}", "team_abbrev": CODES.get(team_id, "ZZZ")}
    return {
        "team_id": team_id,
        **names,
        "conference": "East",
        "division": "North",
        **overrides,
    }


def game(game_id: int, start: str, home: int = 1, away: int = 2, **overrides) -> dict:
    return {
        "game_id": game_id,
        "season": "20242025",
        "home_team_id": home,
        "home_team_name": CODES.get(home, "ZZZ"),
        "away_team_id": away,
        "away_team_name": CODES.get(away, "ZZZ"),
        "status": "OFF",
        "game_type": "REGULAR",
        "game_date": at(start),
        **overrides,
    }


def outcome(game_id: int, home_score: int, away_score: int, **overrides) -> dict:
    scores = {"home_score": home_score, "away_score": away_score}
    team_ids = {"home_id": 1, "away_id": 2}
    return {
        "game_id": game_id,
        **scores,
        **team_ids,
        "home_win": home_score > away_score,
        **overrides,
    }


def standing(team_id: int, stat_date: str, **overrides) -> dict:
    metadata = {"stat_id": next(_ids), "created_at": at(stat_date) + timedelta(hours=6)}
    return {"team_id": team_id, "stat_date": day(stat_date), **metadata, **overrides}


def snapshot(
    game_id: int, as_of: str, features: dict | str = "{}", **overrides
) -> dict:
    feature_json = features if isinstance(features, str) else json.dumps(features)
    key = {"snapshot_id": next(_ids), "game_id": game_id, "as_of_ts_utc": at(as_of)}
    return {**key, "feature_json": feature_json, **overrides}


def prediction(
    model_id: int, game_id: int, probability: float | None, predicted_at: str
) -> dict:
    key = {"prediction_id": next(_ids), "model_id": model_id, "game_id": game_id}
    return {
        **key,
        "predicted_at": at(predicted_at),
        "home_win_probability": probability,
    }


def response(
    endpoint: str, body: dict | str | None, fetch_time: str = "2025-01-25", **overrides
) -> dict:
    return {
        "response_id": next(_ids),
        "endpoint": endpoint,
        "league_id": 7,
        "request_date": day("2024-10-15"),
        "request_path": f"/v1/{endpoint}",
        "fetched_at": at(fetch_time),
        "body": json.dumps(body) if isinstance(body, dict) else body,
        **overrides,
    }


def standings_entry(code: str, **fields) -> dict:
    names = {"teamAbbrev": {"default": code}, "teamName": {"default": f"The {code}"}}
    return {**names, "conferenceName": "West", "divisionName": "South", **fields}


def schedule_entry(game_id: int, home: int = 1, away: int = 2, **fields) -> dict:
    return {
        "id": game_id,
        "season": 20242025,
        "gameType": 2,
        "gameState": "FUT",
        "startTimeUTC": "2024-10-16T19:00:00Z",
        "homeTeam": {"id": home, "abbrev": "HOM"},
        "awayTeam": {"id": away, "abbrev": "AWY"},
        **fields,
    }


def schedule(*entries: dict) -> dict:
    return {"gameWeek": [{"games": list(entries)}]}


def boxscore(
    home_score, away_score, state: str = "OFF", home_code: str = "AAA"
) -> dict:
    return {
        "gameState": state,
        "homeTeam": {"abbrev": home_code, "score": home_score},
        "awayTeam": {"abbrev": "BBB", "score": away_score},
    }


def labelled_games(
    num_games: int, first_start: str, first_id: int = 0
) -> dict[str, list[dict]]:
    """Generate games, snapshots and outcomes; the team with the better goal rate tends to win."""
    rng = random.Random(first_id)
    rows = {"games": [], "outcomes": [], "feature_snapshots": []}
    for index in range(num_games):
        game_id = first_id + index
        start = at(first_start) + timedelta(hours=index // 2)
        home_goal_diff = rng.gauss(0, 1)
        away_goal_diff = rng.gauss(0, 1)
        home_win = rng.random() < 1 / (
            1 + math.exp(-2 * (home_goal_diff - away_goal_diff))
        )
        features = {
            "home_goal_diff_pct": home_goal_diff,
            "away_goal_diff_pct": away_goal_diff,
            "home_rest_days": rng.randrange(4),
            "home_team_id": 1,
        }
        rows["games"].append(game(game_id, start.isoformat(), season=f"{start.year}"))
        rows["outcomes"].append(outcome(game_id, int(home_win), int(not home_win)))
        as_of = (start - timedelta(days=1)).isoformat()
        rows["feature_snapshots"].append(snapshot(game_id, as_of, features))
    return rows
