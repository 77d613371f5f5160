"""Tests for the loaders on synthetic API responses, including intentionally malformed ones."""

import hashlib
import json
from decimal import Decimal

import pytest

from rinkside.ingest import cache, queries
from rinkside.ingest.entries import get_quarantine_table
from rinkside.ingest.standings import (
    compute_field_coverage,
    merge_standings,
    merge_teams,
)
from rinkside.measures import FEED_FIELDS
from rinkside.sources.warehouse import Warehouse
from rinkside.tables import API_RESPONSES, TEAM_STATS, TEAMS
from tests.comparing import assert_same_rows
from tests.league import (
    TEAM_CODES,
    at,
    boxscore,
    day,
    response,
    standing,
    standings_entry,
    team,
    values,
)

NOW = at("2025-02-01")


def load(warehouse, merge, table):
    merge(warehouse, warehouse.read(API_RESPONSES), NOW)
    return warehouse.read(table), warehouse.read(get_quarantine_table(table))


def test_feed_fields_map_columns_to_source_field_names():
    assert len(set(FEED_FIELDS.values())) == 69
    assert FEED_FIELDS.items() >= {
        ("goals_for", "goalFor"),
        ("goals_for_pct", "goalsForPctg"),
        ("home_goal_against", "homeGoalsAgainst"),
        ("away_games_played", "roadGamesPlayed"),
        ("l10_ot_losses", "l10OtLosses"),
        ("league_l10_sequence", "leagueL10Sequence"),
        ("goal_diff_pct", "goalDifferentialPctg"),
    }


def test_missing_measures_use_defaults_and_nulls_are_preserved(warehouse_with):
    entries = [
        standings_entry("AAA", goalFor=7, goalAgainst=9),
        standings_entry(
            "BBB", goalDifferential=None, otLosses="2", streakCode=None, winPctg=0.25
        ),
    ]
    responses = [response("standings", {"standings": entries})]
    warehouse = warehouse_with(api_responses=responses, team_codes=TEAM_CODES)
    stats_df, quarantine_df = load(warehouse, merge_standings, TEAM_STATS)
    assert values(
        stats_df, "team_id", "goal_diff", "ot_losses", "streak_code", "win_pct"
    ) == [
        (1, -2, 0, "", Decimal(0)),
        (2, None, None, None, Decimal("0.25")),
    ]
    assert quarantine_df.isEmpty()


def test_invalid_standings_are_quarantined_once_with_reason(warehouse_with):
    entries = [
        standings_entry("aaa"),
        standings_entry("XXX", points=None),
        "no entry",
        None,
        standings_entry("AAA", teamName="not an object"),
        standings_entry("BBB"),
    ]
    mixed = response("standings", {"standings": entries})
    responses = [mixed, mixed, response("standings", '{"standings": []} trailing')]
    warehouse = warehouse_with(api_responses=responses, team_codes=TEAM_CODES)
    stats_df, quarantine_df = load(warehouse, merge_standings, TEAM_STATS)
    assert values(stats_df, "team_id") == [(2,)]
    assert values(quarantine_df, "entry_no", "reason") == [
        (0, "bad_body"),
        (1, "unknown_team"),
        *((entry_no, "missing_field") for entry_no in (2, 3, 4, 5)),
    ]
    assert (
        quarantine_df.filter("entry_no = 0").first().raw == '{"standings": []} trailing'
    )


def test_upsert_uses_latest_valid_fetch_and_preserves_id_and_created_at(warehouse_with):
    def make_response(fetched_at, *points):
        entries = [standings_entry("AAA", points=value) for value in points]
        return response("standings", {"standings": entries}, fetched_at)

    warehouse = warehouse_with(
        api_responses=[
            make_response("2025-01-28", 5, 6),
            make_response("2025-01-27", 4),
            make_response("2025-01-29", None),
        ],
        team_codes=TEAM_CODES,
        team_stats=[
            standing(1, "2024-10-15", stat_id=9, created_at=at("2024-10-16")),
            standing(1, "2024-10-15", stat_id=8, created_at=at("2024-10-17")),
        ],
    )
    stats_df, _ = load(warehouse, merge_standings, TEAM_STATS)
    assert values(stats_df, "stat_id", "created_at", "points") == [
        (9, at("2024-10-16"), 6)
    ]


def test_teams_are_loaded_from_latest_october_15_standings(warehouse_with):
    def make_response(request_date, fetched_at, *codes):
        entries = [
            standings_entry(code, divisionName=request_date, wins=None)
            for code in codes
        ]
        body = {"standings": entries}
        return response("standings", body, fetched_at, request_date=day(request_date))

    responses = [
        make_response("2024-10-15", "2025-01-22", "AAA"),
        make_response("2023-10-15", "2025-01-30", "AAA", "BBB"),
        make_response("2024-10-16", "2025-01-31", "AAA", "CCC"),
    ]
    warehouse = warehouse_with(
        api_responses=responses, team_codes=TEAM_CODES, teams=[team(1)]
    )
    teams_df, _ = load(warehouse, merge_teams, TEAMS)
    assert values(teams_df, "team_id", "division", "created_at", "updated_at") == [
        (1, "2024-10-15", None, None),
        (2, "2023-10-15", NOW, NOW),
    ]


@pytest.mark.parametrize(
    ("merge", "table"),
    [
        (merge_teams, TEAMS),
        (merge_standings, TEAM_STATS),
    ],
)
def test_merge_is_idempotent(spark, test_data, tmp_path, merge, table):
    warehouse = Warehouse(spark, str(test_data / "sf0.001"), str(tmp_path))
    initial_rows, initial_quarantined = (
        df.collect() for df in load(warehouse, merge, table)
    )
    merge(warehouse, warehouse.read(API_RESPONSES), at("2025-06-01"))
    assert_same_rows(warehouse.read(table).collect(), initial_rows)
    assert_same_rows(
        warehouse.read(get_quarantine_table(table)).collect(), initial_quarantined
    )
    assert len({row[0] for row in initial_rows} - {None}) == len(initial_rows)


PLAYER = {
    "id": 1,
    "firstName": {"default": "A"},
    "lastName": {"default": "B"},
    "positionCode": "G",
}


def test_field_coverage_counts_objects_and_distinguishes_missing_from_null(
    warehouse_with,
):
    entries = [{"wins": 1}, {"wins": "x"}, {"wins": None}, {"Wins": 1}, {"Wins": 1}, 5]
    api_response = response("standings", {"standings": entries})
    responses_df = warehouse_with(api_responses=[api_response, api_response]).read(
        API_RESPONSES
    )
    assert compute_field_coverage(responses_df).filter("field = 'wins'").first()[
        1:
    ] == (2, 1, 2)


def test_cache_serves_earliest_parseable_response(warehouse_with):
    cached = response("boxscore", {}, "2025-01-23", request_params="{}")
    malformed = response("boxscore", "<html>", "2025-01-22")
    responses = [
        response("boxscore", boxscore(1, 0), "2025-01-24"),
        cached,
        cached,
        malformed,
    ]
    index_df = cache.index_responses(
        warehouse_with(api_responses=responses).read(API_RESPONSES)
    )
    key = hashlib.sha256(b"/v1/boxscore?{}").hexdigest()[:24]
    assert index_df.collect() == [
        (key, "/v1/boxscore", 3, cached["response_id"], at("2025-01-23"))
    ]
