"""Cross-table reconciliation checks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rinkside.features.catalogue import prefix_with_sides
from rinkside.features.history import get_team_results
from rinkside.features.lookups import CURRENT_LOOKUP, LOAD_ORDER, join_standings_as_of
from rinkside.features.matrix import with_features
from rinkside.features.sides import unpivot_sides, pivot_sides
from rinkside.functions.dates import season_start_year
from rinkside.session import spread
from rinkside.tables import COMPLETED_STATUSES

AUDITED_MEASURES = ("games_played", "points")


def find_label_problems(games_df: DataFrame, outcomes_df: DataFrame) -> DataFrame:
    """Return games whose outcome is orphaned, missing or premature, or has mismatched teams."""
    is_completed = F.col("status").isin(*COMPLETED_STATUSES)
    has_label = F.col("home_win").isNotNull()
    has_team_mismatch = (F.col("home_id") != F.col("home_team_id")) | (
        F.col("away_id") != F.col("away_team_id")
    )
    problem = (
        F.when(F.col("status").isNull(), "no_game")
        .when(is_completed & ~has_label, "no_outcome")
        .when(has_label & ~is_completed, "not_completed")
        .when(has_team_mismatch, "teams_differ")
    )
    return (
        games_df.join(outcomes_df, "game_id", "full")
        .select("game_id", problem.alias("problem"), "season", "status", "home_win")
        .filter(F.col("problem").isNotNull())
    )


def miscounted_standings(
    team_stats_df: DataFrame, games_df: DataFrame, outcomes_df: DataFrame
) -> DataFrame:
    """Return team-days whose games, wins or goals differ from season totals derived from outcomes.

    Standings and results are aggregated together to one row per team and day, so each window
    partition holds at most a year of rows.
    """
    reported_df = team_stats_df.select(
        "team_id",
        "stat_date",
        F.struct(*LOAD_ORDER, "games_played", "wins", "goals_for").alias("stated"),
    )
    results_df = get_team_results(games_df, outcomes_df).select(
        "team_id",
        F.col("game_date").cast("date").alias("stat_date"),
        "won",
        "goals_for",
    )
    daily_aggs = {
        "counted_games": F.count("won"),
        "counted_wins": F.count_if("won"),
        "counted_goals": F.coalesce(F.sum("goals_for"), F.lit(0)),
    }
    season_to_date = Window.partitionBy(
        "team_id", season_start_year(F.col("stat_date"))
    ).orderBy("stat_date")
    reported_cols = ("games_played", "wins", "goals_for")
    return (
        reported_df.unionByName(results_df, allowMissingColumns=True)
        .groupBy("team_id", "stat_date")
        .agg(
            F.max("stated").alias("stated"),
            *(expr.alias(name) for name, expr in daily_aggs.items()),
        )
        .withColumns({name: F.sum(name).over(season_to_date) for name in daily_aggs})
        .filter(F.col("stated").isNotNull())
        .select(
            "team_id",
            "stat_date",
            *(f"stated.{name}" for name in reported_cols),
            *daily_aggs,
        )
        .filter(~F.array(*reported_cols).eqNullSafe(F.array(*daily_aggs)))
    )


def audit_snapshots(
    snapshots_df: DataFrame, games_df: DataFrame, team_stats_df: DataFrame
) -> DataFrame:
    """Return each stored snapshot's `verdict` and its number of mismatched values (`differing`).

    Both teams' games played and points are compared with the standings as of the snapshot's cutoff.
    """
    targets_df = snapshots_df.join(games_df, "game_id").select(
        "snapshot_id",
        F.col("as_of_ts_utc").alias("cutoff"),
        (F.col("as_of_ts_utc") >= F.col("game_date")).alias("after_start"),
        "home_team_id",
        "away_team_id",
    )
    standings_df = join_standings_as_of(
        unpivot_sides(targets_df),
        team_stats_df,
        {"recent": CURRENT_LOOKUP},
        AUDITED_MEASURES,
    )
    expected_cols = {
        f"{name}_due": F.coalesce(f"recent.{name}", F.lit(0))
        for name in AUDITED_MEASURES
    }
    expected_df = pivot_sides(
        standings_df.withColumns(expected_cols),
        ["snapshot_id", "after_start"],
        list(expected_cols),
    )

    audited_cols = prefix_with_sides(AUDITED_MEASURES)
    stored_df = spread(snapshots_df.select("snapshot_id", "game_id", "feature_json"))
    actual_df = with_features(stored_df, audited_cols)
    mismatch_count = sum(
        (F.col(name) != F.col(f"{name}_due")).cast("int") for name in audited_cols
    )
    verdict = (
        F.when(F.col("after_start").isNull(), "unknown_game")
        .when(F.col("after_start"), "after_start")
        .when(mismatch_count > 0, "stale")
        .otherwise("current")
    )
    return actual_df.join(expected_df, "snapshot_id", "left").select(
        "snapshot_id",
        "game_id",
        mismatch_count.alias("differing"),
        verdict.alias("verdict"),
    )
