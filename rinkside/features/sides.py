"""Reshape between one row per game and one row per side, so one lookup covers both teams."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinkside.features.catalogue import SIDES
from rinkside.functions.dates import default_cutoff


def with_default_cutoff(games: DataFrame) -> DataFrame:
    """Select the game and team IDs, with `cutoff` set to noon on the day before the game."""
    cutoff = default_cutoff(F.col("game_date")).alias("cutoff")
    return games.select("game_id", cutoff, "home_team_id", "away_team_id")


def unpivot_sides(games: DataFrame) -> DataFrame:
    """Unpivot the home and away team IDs into two rows with `side` and `team_id` columns."""
    side_structs = (
        F.struct(F.lit(side).alias("side"), F.col(f"{side}_team_id").alias("team_id"))
        for side in SIDES
    )
    return games.select("*", F.inline(F.array(*side_structs))).drop(
        "home_team_id", "away_team_id"
    )


def pivot_sides(
    sides: DataFrame, key_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Pivot to one row per key, with each of `value_cols` as `home_<col>` and `away_<col>`."""
    packed = sides.selectExpr(
        *key_cols, "side", f"struct({', '.join(value_cols)}) AS _values"
    )
    # Each key has only two rows, so partial aggregation before the shuffle has no benefit.
    pivoted = (
        packed.repartition(*key_cols)
        .groupBy(*key_cols)
        .agg(
            *(
                F.any_value(
                    F.when(F.col("side") == side, F.col("_values")), True
                ).alias(f"_{side}")
                for side in SIDES
            )
        )
    )
    return pivoted.selectExpr(
        *key_cols,
        *(f"_{side}.{name} AS {side}_{name}" for name in value_cols for side in SIDES),
    )


def filter_games_by_either_side(sides: DataFrame, condition: Column) -> DataFrame:
    """Keep both sides of each game and cutoff where either side satisfies `condition`."""
    any_side_matches = F.bool_or(condition).over(
        Window.partitionBy("game_id", "cutoff")
    )
    return (
        sides.withColumn("_either", any_side_matches).filter("_either").drop("_either")
    )


def rest_comparison_columns() -> list[Column]:
    """Return `rest_diff` and the back-to-back flags, treating null rest days as 0."""
    rest_days = {side: F.coalesce(f"{side}_rest_days", F.lit(0)) for side in SIDES}
    b2b_flags = (
        (rest_days[side] == 1).cast("int").alias(f"b2b_{side}") for side in SIDES
    )
    return [(rest_days["home"] - rest_days["away"]).alias("rest_diff"), *b2b_flags]
