import pytest

from rinkside.quality import queries
from tests.comparing import run_sql
from tests.league import (
    day,
    game,
    write_input_tables,
    outcome,
    snapshot,
    standing,
    values,
)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            '{"bb": null, "é": 1, "ccc": {"a": 1}, "a": 1, "a": 2, "dddd": 1, "B": 1}',
            (6, "B,a,é,bb,ccc"),
        ),
        ("{}", (0, "")),
        ("[1]", (None, None)),
    ],
)
def test_data_status_describes_snapshot_with_lowest_id(spark, data_dir, text, expected):
    snapshots = [
        snapshot(1, "2024-01-01", '{"other": 1}', snapshot_id=9),
        snapshot(2, "2024-01-02", text, snapshot_id=3),
    ]
    write_input_tables(data_dir, feature_snapshots=snapshots)
    status_df = queries.data_status(spark, data_dir)
    assert values(
        status_df, "table_name", "row_count", "feature_count", "sample_keys"
    ) == [
        ("feature_snapshots", 2, *expected),
        ("team_stats", 0, None, None),
    ]


def test_standings_gaps_include_season_boundaries_and_break_ties_by_earliest(
    spark, data_dir
):
    dates = {
        1: ["2023-02-14", "2023-02-14", "2023-07-01"],
        2: ["2023-10-01", "2024-06-30"],
    }
    write_input_tables(
        data_dir,
        team_stats=[standing(id_, date) for id_ in dates for date in dates[id_]],
    )
    gaps_df = queries.standings_gaps(spark, data_dir)
    assert values(gaps_df, *gaps_df.columns) == [
        (1, "20222023", 273, 1, 2, 136, day("2022-10-01")),
        (2, "20232024", 274, 2, 1, 272, day("2023-10-02")),
    ]


def test_reconcile_outcomes_reports_first_failed_check_per_game(spark, data_dir):
    statuses = {1: "OFF", 2: "FINAL", 3: "OFF ", 4: "OFF", 6: "FUT"}
    write_input_tables(
        data_dir,
        games=[
            game(id_, "2024-01-01", status=status) for id_, status in statuses.items()
        ],
        outcomes=[
            outcome(1, 1, 0),
            *(outcome(id_, 1, 0, home_id=2) for id_ in (3, 4, 5)),
        ],
    )
    assert values(
        queries.reconcile_outcomes(spark, data_dir), "game_id", "problem"
    ) == [
        (2, "no_outcome"),
        (3, "not_completed"),
        (4, "teams_differ"),
        (5, "no_game"),
    ]


def test_reconcile_standings_resets_running_totals_on_july_first(spark, data_dir):
    write_input_tables(
        data_dir,
        games=[game(1, "2024-06-30 23:00"), game(2, "2024-07-01 23:00")],
        outcomes=[outcome(1, 5, 0), outcome(2, 2, 2)],
        team_stats=[
            standing(1, "2024-06-30", games_played=1, wins=1, goals_for=5),
            standing(1, "2024-07-01", games_played=1, wins=None, goals_for=2),
        ],
    )
    mismatches_df = queries.reconcile_standings(spark, data_dir)
    assert mismatches_df.collect() == [(1, day("2024-07-01"), 1, None, 2, 1, 0, 2)]


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(
    spark, data_dir
):
    rows = [
        standing(team_id, f"2024-01-0{n}")
        for team_id in range(20_000)
        for n in (1, 2, 3)
    ]
    write_input_tables(data_dir, team_stats=rows)
    (initial,) = queries.approx_standings_coverage(spark, data_dir).collect()
    assert (initial.teams, initial.team_days) == pytest.approx(
        (20_000, 60_000), rel=0.03
    )

    write_input_tables(data_dir, team_stats=rows[::-2])
    (after_reload,) = queries.approx_standings_coverage(spark, data_dir).collect()
    assert after_reload == (day("2024-01-01"), 90_000, initial.teams, initial.team_days)


def test_approx_coverage_is_exact_for_low_cardinality_months(spark, test_data):
    data_dir = test_data / "sf0.01"
    _, exact = run_sql(
        "SELECT date_trunc('month', stat_date)::DATE, count(*), count(DISTINCT team_id), "
        "count(DISTINCT (team_id, stat_date)) FROM team_stats GROUP BY ALL",
        data_dir,
    )
    estimates = queries.approx_standings_coverage(spark, str(data_dir)).collect()
    assert sorted(estimates) == sorted(exact)
