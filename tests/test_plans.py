"""End-to-end pipeline and CLI tests on a synthetic league."""

import json
import logging

import pytest

from rinkside import cli
from rinkside.models import forecast
from rinkside.models.params import BoostingParams
from tests.league import (
    TEAM_CODES,
    at,
    boxscore,
    day,
    labelled_games,
    write_input_tables,
    response,
    schedule,
    schedule_entry,
    standings_entry,
    values,
)

NOW = at("2025-02-01")
SMALL_PARAMS = BoostingParams(n_estimators=3, max_depth=2)
PLAYED = 9001
STRONG_AT_HOME = 9002
WEAK_AT_HOME = 9003


@pytest.fixture
def warehouse(warehouse_with):
    """Build a warehouse with labelled past games and only raw API responses for the new season."""
    standings = [
        standings_entry("AAA", points=8, goalDifferentialPctg=1.5),
        standings_entry("BBB", points=2, goalDifferentialPctg=-1.5),
    ]
    games = schedule(
        schedule_entry(PLAYED, gameState="OFF"),
        schedule_entry(STRONG_AT_HOME, startTimeUTC="2025-02-03T19:00:00Z"),
        schedule_entry(
            WEAK_AT_HOME, home=2, away=1, startTimeUTC="2025-02-04T19:00:00Z"
        ),
    )
    responses = [
        response("standings", {"standings": standings}),
        response("schedule", games),
        response(
            "schedule", schedule(schedule_entry(9004)), request_date=day("2024-09-30")
        ),
        response("boxscore", boxscore(4, 1), game_id=PLAYED),
    ]
    history = labelled_games(120, "2023-01-01")
    return warehouse_with(api_responses=responses, team_codes=TEAM_CODES, **history)


def test_skips_training_without_upcoming_games(warehouse, monkeypatch):
    monkeypatch.setattr(
        forecast, "fit_boosted", lambda *_: pytest.fail("a model was trained")
    )
    assert forecast.forecast_upcoming(warehouse, NOW).collect() == []


@pytest.fixture
def command(spark, warehouse, monkeypatch, caplog):
    """Provide a function that runs the CLI on the warehouse directories and returns its logs."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    caplog.set_level(logging.INFO, logger="rinkside")

    def run(*args):
        caplog.clear()
        cli.main(
            ["--data", warehouse.data_dir, "--output", warehouse.output_dir, *args]
        )
        return caplog.text

    return run


def test_cli_tracks_forecasts_from_daily_run(warehouse, command, tmp_path):
    config = tmp_path / "config.json"
    config.write_text(json.dumps({"best_params": {"n_estimators": 3, "max_depth": 2}}))
    assert str(WEAK_AT_HOME) in command(
        "--now", "2025-02-01", "--params", str(config), "daily"
    )

    completed_game = schedule_entry(
        STRONG_AT_HOME, gameState="OFF", startTimeUTC="2025-02-03T19:00:00Z"
    )
    responses = [
        response("schedule", schedule(completed_game), "2025-02-04"),
        response("boxscore", boxscore(3, 0), "2025-02-04", game_id=STRONG_AT_HOME),
    ]
    write_input_tables(warehouse.data_dir, api_responses=responses)
    command("stream", "schedule")
    command("stream", "outcomes")
    output = command("--now", "2025-02-05", "track", "--days", "7")
    assert str(STRONG_AT_HOME) in output and str(WEAK_AT_HOME) not in output


@pytest.mark.parametrize(
    ("arguments", "reported"),
    [
        (["status"], "feature_snapshots"),
        (["check"], "home_team_id"),
        (["backfill", "--season", "2024", "--dry-run"], "2025-06-30"),
        (["--now", "2025-01-26", "changes", "--since", "2025-01-25"], "inserted"),
        (["publish"], "published_rows"),
        (["upgrade", "--season", "2024"], "Rebuilt 0 snapshots"),
        (["replay", "--days", "2"], "Replayed forecasts"),
    ],
)
def test_cli_commands_log_results(command, arguments, reported):
    assert reported in command(*arguments)
