"""Compact views of snapshots and the feature matrix, with related columns packed into arrays."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rinkside.features.catalogue import FEATURE_GROUPS, REST_KEYS, SIDES
from rinkside.features.datasets import EXAMPLE_KEY

# Maps each array column to its feature groups. Features selected as separate columns are excluded.
_ARRAY_GROUPS = {
    "rolling_form": ("rolling_form",),
    "ranks": ("rolling_sequences", "current_standings", "home_road_sequences"),
    "home_stats": ("home_stats",),
    "road_stats": ("road_stats",),
}
_OVERVIEW_COLUMNS = ("games_played", "points", "win_pct", "goal_diff_pct")


def _per_side_exprs(output_keys: Sequence[str]) -> list[str]:
    def build_expr(side: str, key: str) -> str:
        if key not in _ARRAY_GROUPS:
            return f"{side}_{key}"
        element_cols = (
            name
            for group in _ARRAY_GROUPS[key]
            for name in FEATURE_GROUPS[group]
            if name.startswith(side)
            and name.removeprefix(f"{side}_") not in output_keys
        )
        return f"array({', '.join(element_cols)}) AS {side}_{key}"

    return [build_expr(side, key) for key in output_keys for side in SIDES]


def pack_snapshots(snapshots_df: DataFrame) -> DataFrame:
    output_keys = (
        *("roll_pts", "rolling_form", "roll_goal_diff_pct", "ranks"),
        *("streak_code", "streak_count", "home_stats", "road_stats"),
        *_OVERVIEW_COLUMNS,
    )
    return snapshots_df.selectExpr(
        *EXAMPLE_KEY,
        "cutoff_utc",
        *_per_side_exprs(["team_id"]),
        *REST_KEYS,
        *_per_side_exprs(output_keys),
    )


def pack_matrix(matrix_df: DataFrame) -> DataFrame:
    output_keys = (
        *("roll_pts", "rolling_form", "roll_goal_diff", "roll_goal_diff_pct", "ranks"),
        *("home_stats", "home_points", "home_goal_diff"),
        *("road_stats", "road_points", "road_goal_diff"),
        *_OVERVIEW_COLUMNS,
        "streak",
    )
    return matrix_df.selectExpr(
        *EXAMPLE_KEY,
        *_per_side_exprs(["team_id"]),
        *REST_KEYS,
        *_per_side_exprs(output_keys),
    )
