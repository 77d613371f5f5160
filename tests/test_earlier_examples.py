"""Tests for loading only the examples before a cutoff time."""

from rinkside.features.matrix import with_feature_array
from rinkside.models import examples
from tests.league import at, game, outcome, snapshot


def test_snapshots_for_games_after_cutoff_are_not_parsed(warehouse_with, monkeypatch):
    game_dates = {1: "2023-01-05", 2: "2023-02-05", 3: "2024-01-05"}
    warehouse = warehouse_with(
        games=[game(game_id, game_date) for game_id, game_date in game_dates.items()],
        outcomes=[outcome(game_id, 2 * game_id, 3) for game_id in game_dates],
        feature_snapshots=[
            snapshot(n, "2023-01-01", {"rest_diff": n}) for n in game_dates
        ],
    )
    expected_df, _ = examples.split_in_time(
        examples.load_examples(warehouse), at("2023-07-01")
    )
    parsed_game_ids = []

    def spy_with_feature_array(snapshots_df):
        parsed_game_ids.extend(row.game_id for row in snapshots_df.collect())
        return with_feature_array(snapshots_df)

    monkeypatch.setattr(examples, "with_feature_array", spy_with_feature_array)
    actual_df = examples.load_examples(warehouse, before=at("2023-07-01"))
    assert sorted(parsed_game_ids) == [1, 2]
    assert actual_df.schema == expected_df.schema
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())
