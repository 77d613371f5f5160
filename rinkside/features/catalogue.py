"""Catalogue of the 100 snapshot keys and 97 model features, organized by group.

Most features exist once per side and are defined here without the `home_` or `away_` prefix.
"""

from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession

from rinkside.session import create_local_df

SIDES = ("home", "away")

_SCOPES = {"league": "league", "conf": "conference", "div": "division"}

# Maps each recent-form key to the standings measure it is derived from.
FORM_TOTALS = {
    "roll_pts": "points",
    "roll_w": "wins",
    "roll_l": "losses",
    "roll_ot_l": "ot_losses",
    "roll_gf": "goals_for",
    "roll_ga": "goals_against",
    "roll_goal_diff": "goal_diff",
    "roll_reg_wins": "regulation_wins",
    "roll_reg_ot_wins": "regulation_plus_ot_wins",
}
FORM_RANKS = {f"roll_{abbrev}_seq": scope for abbrev, scope in _SCOPES.items()}


def _venue_column_mapping(
    venue: str, goals_for_col: str, goals_against_col: str
) -> dict[str, str]:
    unchanged_cols = (
        f"{venue}_{name}"
        for name in ("wins", "losses", "ot_losses", "points", "goal_diff")
    )
    return {
        **{name: name for name in unchanged_cols},
        f"{venue}_gf": goals_for_col,
        f"{venue}_ga": goals_against_col,
        f"{venue}_reg_wins": f"{venue}_regulation_wins",
        f"{venue}_reg_ot_wins": f"{venue}_regulation_plus_ot_wins",
    }


# For each group, maps snapshot keys to the columns copied from the current standings row.
PASSTHROUGH_COLUMNS_BY_GROUP = {
    "current_standings": {
        f"{abbrev}_seq": f"{scope}_sequence" for abbrev, scope in _SCOPES.items()
    },
    "home_road_sequences": {
        f"{abbrev}_{venue}_seq": f"{scope}_{venue}_sequence"
        for abbrev, scope in _SCOPES.items()
        for venue in ("home", "road")
    },
    "streaks": {name: name for name in ("streak_code", "streak_count")},
    "home_stats": _venue_column_mapping("home", "home_goal_for", "home_goal_against"),
    "road_stats": _venue_column_mapping("road", "road_goals_for", "road_goals_against"),
    "season_overview": {
        name: name for name in ("games_played", "points", "win_pct", "goal_diff_pct")
    },
}
PASSTHROUGH_COLUMNS = {
    key: column
    for mapping in PASSTHROUGH_COLUMNS_BY_GROUP.values()
    for key, column in mapping.items()
}

# Per-game weight of each streak code; any other code has a weight of 0.
STREAK_VALUES = {"W": 1.0, "L": -1.0, "OTL": -0.5, "SOL": -0.5, "SOW": 0.5}


def prefix_with_sides(keys: Iterable[str]) -> list[str]:
    return [f"{side}_{key}" for key in keys for side in SIDES]


REST_KEYS = (*prefix_with_sides(["rest_days"]), "rest_diff", "b2b_home", "b2b_away")
SIDE_KEYS = (*FORM_TOTALS, "roll_goal_diff_pct", *FORM_RANKS, *PASSTHROUGH_COLUMNS)
SNAPSHOT_KEYS = (
    "cutoff_utc",
    *prefix_with_sides(["team_id"]),
    *REST_KEYS,
    *prefix_with_sides(SIDE_KEYS),
)


@dataclass(frozen=True)
class Feature:
    name: str
    group: str
    description: str

    @property
    def data_type(self) -> str:
        """The SQL type: double for points, goal differences, rates and streaks, else bigint."""
        double_suffixes = ("_pts", "_points", "_goal_diff", "_pct", "_streak")
        return "double" if self.name.endswith(double_suffixes) else "bigint"


_DISPLAY_WORDS = {
    "ot": "overtime",
    "diff": "difference",
    "pct": "rate",
    "sequence": "rank",
}


def _humanize_measure(measure: str) -> str:
    return " ".join(
        _DISPLAY_WORDS.get(word, word) for word in measure.split("_")
    ).capitalize()


def _generate_features() -> Iterator[Feature]:
    def build_side_features(key: str, group: str, description: str) -> list[Feature]:
        return [
            Feature(f"{side}_{key}", group, f"{description}, {side} team")
            for side in SIDES
        ]

    yield from build_side_features("team_id", "basic_info", "Team id")
    rest_group = "rest_back_to_back"
    yield from build_side_features(
        "rest_days", rest_group, "Days since the latest standings"
    )
    yield Feature(
        "rest_diff", rest_group, "The home team's rest days less the away team's"
    )
    for side in SIDES:
        yield Feature(
            f"b2b_{side}", rest_group, f"1 after exactly one rest day, {side} team"
        )
    for key, measure in {**FORM_TOTALS, "roll_goal_diff_pct": "goal_diff_pct"}.items():
        yield from build_side_features(
            key, "rolling_form", f"{_humanize_measure(measure)} in recent games"
        )
    for key, scope in FORM_RANKS.items():
        yield from build_side_features(
            key, "rolling_sequences", f"{_humanize_measure(scope)} rank by recent games"
        )
    for group, mapping in PASSTHROUGH_COLUMNS_BY_GROUP.items():
        if group == "streaks":
            yield from build_side_features(
                "streak", group, "Length of the current streak, negative if losing"
            )
            continue
        for key, column in mapping.items():
            yield from build_side_features(
                key, group, f"{_humanize_measure(column)} this season"
            )


FEATURES = {feature.name: feature for feature in _generate_features()}
FEATURE_NAMES = tuple(FEATURES)
FEATURE_GROUPS = {
    group: tuple(name for name, feature in FEATURES.items() if feature.group == group)
    for group in dict.fromkeys(feature.group for feature in FEATURES.values())
}


def build_catalogue_df(spark: SparkSession) -> DataFrame:
    """Build a DataFrame of the 97 features, each with its `feature_index` in the model input."""
    return create_local_df(
        spark,
        (
            (index, *astuple(feature), feature.data_type)
            for index, feature in enumerate(FEATURES.values())
        ),
        "feature_index int, feature string, feature_group string, description string, type string",
    )
