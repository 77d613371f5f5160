"""Column names, types and feed field names for the 69 measures in a daily standings row."""

TOTALS = (
    "games_played",
    "wins",
    "losses",
    "ot_losses",
    "ties",
    "points",
    "goals_for",
    "goals_against",
    "goal_diff",
    "regulation_wins",
    "regulation_plus_ot_wins",
)
RATES = (
    "win_pct",
    "point_pct",
    "goals_for_pct",
    "goals_against_pct",
    "goal_diff_pct",
    "regulation_win_pct",
    "regulation_plus_ot_win_pct",
)
# Measures that must be non-null in a standings row.
REQUIRED_MEASURES = ("points", "wins", "losses", "goals_for", "goals_against")
# Measures absent from early loads; missing values default to 0.
LATE_ADDED_MEASURES = (
    "ot_losses",
    "regulation_wins",
    "regulation_plus_ot_wins",
    "league_sequence",
    "conference_sequence",
    "division_sequence",
)

# Columns and feed fields that do not follow the naming convention.
_COLUMN_NAME_OVERRIDES = {
    "home_goals_for": "home_goal_for",
    "home_goals_against": "home_goal_against",
    "road_games_played": "away_games_played",
}
_FEED_NAME_OVERRIDES = {"goals_for": "goalFor", "goals_against": "goalAgainst"}
_FEED_WORDS = {"diff": "differential", "pct": "pctg"}

# The same totals for the home, road and last-ten-games splits.
SPLIT_TOTALS = {
    split: tuple(
        _COLUMN_NAME_OVERRIDES.get(f"{split}_{total}", f"{split}_{total}")
        for total in TOTALS
    )
    for split in ("home", "road", "l10")
}
RANKS = {
    scope: tuple(f"{scope}_{split}sequence" for split in ("", "home_", "road_", "l10_"))
    for scope in ("league", "conference", "division")
}

MEASURES = {
    **dict.fromkeys(TOTALS, "int"),
    **{column: "int" for columns in SPLIT_TOTALS.values() for column in columns},
    "shootout_wins": "int",
    "shootout_losses": "int",
    **{column: "int" for columns in RANKS.values() for column in columns},
    "wildcard_sequence": "int",
    "waivers_sequence": "int",
    **dict.fromkeys(RATES, "decimal(10,6)"),
    "streak_code": "string",
    "streak_count": "int",
}


def _to_feed_field(measure: str) -> str:
    canonical = {column: name for name, column in _COLUMN_NAME_OVERRIDES.items()}.get(
        measure, measure
    )
    first, *rest = (_FEED_WORDS.get(word, word) for word in canonical.split("_"))
    return _FEED_NAME_OVERRIDES.get(
        measure, first + "".join(word.capitalize() for word in rest)
    )


FEED_FIELDS = {measure: _to_feed_field(measure) for measure in MEASURES}
