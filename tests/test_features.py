import json
from collections import Counter

import numpy as np
import pytest

from rinkside.features import datasets, queries
from rinkside.features.catalogue import (
    FEATURE_GROUPS,
    FEATURE_NAMES,
    FEATURES,
    SNAPSHOT_KEYS,
)
from rinkside.features.matrix import align_features, with_features
from rinkside.features.sql import FEATURE_VALUES
from rinkside.ingest.standings import merge_standings
from rinkside.session import create_local_df
from tests.comparing import run_sql
from tests.league import (
    at,
    game,
    labelled_games,
    write_input_tables,
    outcome,
    snapshot,
    standing,
    values,
)

NOW = at("2025-02-01")
# This game's cutoff is noon on November 21, and its lagged cutoff is noon on November 1.
GAME = game(1, "2024-11-22 19:00")
LAST_FOUR_GAMES_STATS = {"l10_games_played": 4, "l10_points": 5, "l10_goal_diff": -2}


def parse_feature_rows(spark, *payloads):
    df = create_local_df(spark, enumerate(payloads), "number int, feature_json string")
    return with_features(df).orderBy("number").drop("number").collect()


def test_catalogue_has_97_features_in_ten_groups():
    assert len(set(SNAPSHOT_KEYS)) == 100
    assert [len(names) for names in FEATURE_GROUPS.values()] == [
        2,
        5,
        20,
        6,
        6,
        12,
        2,
        18,
        18,
        8,
    ]
    assert Counter(spec.data_type for spec in FEATURES.values()) == {
        "bigint": 75,
        "double": 22,
    }


def test_feature_values_are_cast_to_numeric_or_default_to_zero(spark):
    cases = {
        "3": (3, 3.0),
        "-2.7": (-2, -2.7),
        '"3.9"': (3, 3.9),
        '"1e2"': (100, 100.0),
        "9007199254740993": (9007199254740993, 9007199254740992.0),
        **dict.fromkeys(
            ['""', '"n/a"', '"NaN"', '"Infinity"', '"1d"', '"0x1p3"'], (0, 0.0)
        ),
        **dict.fromkeys(["null", "true", "[1]", '{"rest_diff": 1}', "1e999"], (0, 0.0)),
    }
    payloads = (
        f'{{"rest_diff": {raw}, "home_points": {raw}, "b2b_home": 1}}' for raw in cases
    )
    rows = parse_feature_rows(spark, *payloads)
    assert [(row.rest_diff, row.home_points, row.b2b_home) for row in rows] == [
        (*expected, 1) for expected in cases.values()
    ]


def test_invalid_feature_json_yields_all_zero_features(spark):
    # These payloads are intentionally invalid.
    payloads = [
        '{"b2b_home": 1',
        '{"b2b_home": 1} x',
        '[{"b2b_home": 1}]',
        '{"B2B_HOME": 1}',
        "",
    ]
    assert parse_feature_rows(spark, *payloads) == [(0,) * len(FEATURE_NAMES)] * len(
        payloads
    )


def test_streak_code_determines_sign(spark):
    cases = {("W", 5): 5, ("L", "4"): -4, ("SOW", 2.5): 1.25}
    cases |= dict.fromkeys([("w", 5), ("L", None), (1, 5)], 0)
    payloads = (
        json.dumps({"away_streak_code": code, "away_streak_count": n})
        for code, n in cases
    )
    assert [row.away_streak for row in parse_feature_rows(spark, *payloads)] == list(
        cases.values()
    )


def test_align_features_fills_drops_and_reorders_columns(spark):
    df = create_local_df(spark, [(1, 2.5, 3)], "a int, b double, extra int")
    assert df.select(align_features(df, ["b", "missing", "a"])).first()[0] == [
        2.5,
        0,
        1,
    ]


def test_known_standings_exclude_rows_loaded_at_cutoff(spark, data_dir):
    standings = [
        standing(1, "2024-11-19", points=1, created_at=at("2024-11-21 11:59:59")),
        standing(1, "2024-11-20", points=2, created_at=at("2024-11-21 12:00")),
        standing(2, "2024-11-20", points=3),
        standing(2, "2024-11-01", points=4, created_at=at("2024-11-21 08:00")),
        standing(2, "2024-11-22", points=5, created_at=at("2024-11-01")),
    ]
    write_input_tables(data_dir, games=[GAME], team_stats=standings)
    audit_df = queries.standings_known_at_cutoff(spark, data_dir)
    assert values(audit_df, "points", "known_points", "hindsight") == [
        (2, 1, True),
        (3, 3, False),
    ]


def test_last_ten_handles_many_games_on_same_day(spark, data_dir):
    same_day_games = [
        game(game_id, "2024-11-21 11:59", away=3) for game_id in range(10, 35)
    ]
    write_input_tables(
        data_dir,
        games=[
            GAME,
            game(2, "2024-11-21 12:00"),
            game(3, "2024-11-02", home=3),
            *same_day_games,
        ],
        outcomes=[
            outcome(game_id, game_id, 30) for game_id in (1, 2, 3, *range(10, 35))
        ],
    )
    last_ten_df = queries.last_ten_from_outcomes(spark, data_dir).filter("game_id = 1")
    assert values(last_ten_df, "side", "games", "wins", "goals_for") == [
        ("away", 1, 1, 30),
        ("home", 10, 4, sum(range(25, 35))),
    ]


def test_new_split_overwrites_train_and_validation_tables(spark, warehouse_with):
    warehouse = warehouse_with(**labelled_games(10, "2023-01-01"))
    for train_before in ("2023-01-01 01:00", "2023-01-01 04:00"):
        datasets.write_modeling_split(warehouse, at(train_before))
    assert values(warehouse.read(datasets.MODELING_TRAIN), "game_id") == [
        (n,) for n in range(8)
    ]
    assert values(warehouse.read(datasets.MODELING_VAL), "game_id") == [(8,), (9,)]
    datasets.publish_modeling_view(warehouse)
    assert spark.sql("SELECT count(*) FROM modeling_dataset").first()[0] == 10


def test_layouts_ignore_key_order_and_nested_keys(spark, data_dir):
    payloads = [
        '{"rest_diff": 1, "x": {"y": 1}}',
        '{"x": null, "rest_diff": 2, "x": 3}',
        "{}",
        "[1]",
    ]
    write_input_tables(
        data_dir,
        feature_snapshots=[
            snapshot(n, "2024-01-01", p) for n, p in enumerate(payloads)
        ],
    )
    layouts_df = queries.snapshot_layouts(spark, data_dir)
    assert values(layouts_df, "layout", "missing_keys", "extra_keys", "snapshots") == [
        ("", 100, 0, 2),
        ("rest_diff,x", 99, 1, 2),
    ]


def test_approx_quantiles_are_within_rank_tolerance(spark, test_data):
    data_dir = test_data / "sf0.01"
    _, groups = run_sql(
        f"SELECT season, feature, list(value ORDER BY value) FROM ({FEATURE_VALUES}) "
        "JOIN games USING (game_id) GROUP BY ALL",
        data_dir,
    )
    exact = {
        (season, feature): np.array(ordered) for season, feature, ordered in groups
    }
    estimates = queries.approx_feature_quantiles(spark, str(data_dir)).collect()
    assert len(estimates) == len(exact)
    for row in estimates:
        ordered, tolerance = exact[row.season, row.feature], 0.01 * row.snapshots + 1
        assert (row.snapshots, row.min_value, row.max_value) == (
            len(ordered),
            *ordered[[0, -1]],
        )
        for quantile, value in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            ranks = np.flatnonzero(ordered == value) + 1
            assert np.abs(ranks - quantile * len(ordered)).min() <= tolerance
