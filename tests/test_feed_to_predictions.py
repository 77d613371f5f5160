"""Tests for the feed-to-predictions and settlement streams on synthetic league data."""

import math

import pytest

from rinkside.defaults import NOW
from rinkside.streaming import settle
from rinkside.streaming.chain import follow_feed_to_predictions, game_board
from tests.comparing import assert_same_rows
from tests.league import (
    TEAM_CODES,
    at,
    boxscore,
    day,
    game,
    outcome,
    prediction,
    response,
    schedule,
    schedule_entry,
    standings_entry,
    values,
)


def model(model_id, weight):
    features = [{"name": "home_points", "weight": weight}]
    return {
        "model_id": model_id,
        "model_kind": "logistic",
        "trained_at": NOW,
        "features": features,
    }


def standings_response(date, **points_by_team):
    entries = [
        standings_entry(code, points=points) for code, points in points_by_team.items()
    ]
    return response("standings", {"standings": entries}, request_date=day(date))


def schedule_response(game_id, state, game_date, home=1):
    entry = schedule_entry(
        game_id, home, gameState=state, startTimeUTC=f"{game_date}T19:00:00Z"
    )
    return response("schedule", schedule(entry), request_date=day(game_date))


def test_each_batch_emits_only_changed_settlements(warehouse_with):
    initial = [prediction(1, game_id, 0.8, "2025-01-08") for game_id in (1, 2, 3)]
    stale_and_late = [
        prediction(1, 1, 0.1, date) for date in ("2025-01-07", "2025-01-10")
    ]
    boxscores = [
        response("boxscore", boxscore(1, 3), game_id=game_id) for game_id in (1, 2, 4)
    ]
    warehouse = warehouse_with(
        team_codes=TEAM_CODES,
        games=[game(game_id, "2025-01-10") for game_id in (1, 2, 3, 4)],
        outcomes=[outcome(1, 2, 1)],
    )
    for batch_inputs in (
        {"predictions": initial},
        {"api_responses": boxscores},
        {
            "predictions": [
                *initial,
                *stale_and_late,
                prediction(1, 4, 0.2, "2025-01-09"),
            ]
        },
    ):
        settle.follow_settlements(
            warehouse_with(**batch_inputs), lambda: at("2025-01-30")
        )

    assert values(
        warehouse.read(settle.SETTLEMENT_UPDATES), "batch", "game_id", "state"
    ) == [
        (0, 1, "settled"),
        (0, 2, "pending"),
        (0, 3, "pending"),
        (1, 1, "overturned"),
        (1, 2, "settled"),
        (2, 4, "settled"),
    ]
    log_loss = -(2 * math.log(0.2) + math.log(0.8)) / 3
    assert_same_rows(
        settle.summarize_model_performance(warehouse).collect(),
        [(1, 3, 1 / 3, log_loss)],
    )
