"""Features computed directly from the schedule and outcomes, without the standings feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rinkside.features.datasets import filter_regular_season
from rinkside.features.sides import (
    with_default_cutoff,
    unpivot_sides,
    rest_comparison_columns,
    pivot_sides,
)
from rinkside.functions.dates import midnight, next_cutoff_day
from rinkside.operators.asof import AsOfLookup, as_of_join

FORM_GAMES = 10


def get_team_results(games_df: DataFrame, outcomes_df: DataFrame) -> DataFrame:
    """Return one row per team and completed regular-season game, with goals for and against."""
    completed_df = (
        filter_regular_season(games_df)
        .filter(F.col("home_team_id") != F.col("away_team_id"))
        .join(outcomes_df.select("game_id", "home_score", "away_score"), "game_id")
    )
    is_home = F.col("side") == "home"
    goals_for = F.when(is_home, F.col("home_score")).otherwise(F.col("away_score"))
    goals_against = F.when(is_home, F.col("away_score")).otherwise(F.col("home_score"))
    return unpivot_sides(completed_df).select(
        "team_id",
        "game_id",
        "game_date",
        goals_for.alias("goals_for"),
        goals_against.alias("goals_against"),
        (goals_for > goals_against).alias("won"),
    )


def compute_rest_days(games_df: DataFrame) -> DataFrame:
    """Compute the days since each team's previous game day, counting games of any type."""
    game_day = midnight(F.col("game_date")).alias("game_day")
    sides_df = unpivot_sides(
        games_df.select("game_id", game_day, "home_team_id", "away_team_id")
    )
    joined_df = as_of_join(
        sides_df,
        sides_df.select("team_id", F.col("game_day").cast("date").alias("day")),
        by="team_id",
        at="game_day",
        day="day",
        order=["day"],
        lookups={"previous": AsOfLookup(inclusive=True, lag_days=1)},
    )
    rest_days_df = joined_df.withColumn(
        "rest_days", F.datediff("game_day", "previous.day")
    )
    return pivot_sides(rest_days_df, ["game_id"], ["rest_days"]).select(
        "*", *rest_comparison_columns()
    )


def aggregate_recent_results(
    games_df: DataFrame, outcomes_df: DataFrame, num_games: int = FORM_GAMES
) -> DataFrame:
    """Aggregate each side's last `num_games` games that started before the default cutoff.

    Only the last `num_games` games between consecutive noon cutoffs can affect the result.
    Filtering each team and day to those first bounds the window partition size by the number of
    days, regardless of how often a team plays.
    """
    results_df = get_team_results(games_df, outcomes_df).withColumn(
        "day", next_cutoff_day(F.col("game_date"))
    )
    recency_window = Window.partitionBy("team_id", "day").orderBy(
        F.desc("game_date"), F.desc("game_id")
    )
    rolling_window = (
        Window.partitionBy("team_id")
        .orderBy("game_date", "game_id")
        .rowsBetween(1 - num_games, 0)
    )
    rolling_aggs = {
        "games": F.count("*").over(rolling_window).cast("int"),
        "wins": F.count_if("won").over(rolling_window).cast("int"),
        "goals_for": F.sum("goals_for").over(rolling_window),
        "goals_against": F.sum("goals_against").over(rolling_window),
    }
    daily_df = (
        results_df.withColumn("recency", F.row_number().over(recency_window))
        .filter(F.col("recency") <= num_games)
        .withColumns(rolling_aggs)
        .filter(F.col("recency") == 1)
        .select("team_id", "day", *rolling_aggs)
    )
    joined_df = as_of_join(
        unpivot_sides(with_default_cutoff(games_df)),
        daily_df,
        by="team_id",
        at="cutoff",
        day="day",
        order=["day"],
        lookups={"record": AsOfLookup(inclusive=True)},
    )
    filled_cols = (
        F.coalesce(f"record.{name}", F.lit(0)).alias(name) for name in rolling_aggs
    )
    goal_diff_per_game = (F.col("goals_for") - F.col("goals_against")) / F.greatest(
        "games", F.lit(1)
    )
    return joined_df.select("game_id", "side", "team_id", *filled_cols).withColumn(
        "goal_diff_pct", goal_diff_per_game
    )
