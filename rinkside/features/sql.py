"""DuckDB reference SQL that produces the expected results for the feature query tests."""

from rinkside.defaults import NOW, PREVIOUS_BUILD, TRAIN_BEFORE
from rinkside.features.catalogue import (
    PASSTHROUGH_COLUMNS,
    FEATURES,
    FORM_RANKS,
    FORM_TOTALS,
    SIDE_KEYS,
    SIDES,
    SNAPSHOT_KEYS,
)

DEFAULT_TARGETS = "SELECT *, game_date::DATE - INTERVAL 12 HOUR AS cutoff FROM games"

_NEWEST_FIRST = "stat_date DESC, created_at DESC, stat_id DESC"
_ZERO_IF_NULL = ("ot_losses", "regulation_wins", "regulation_plus_ot_wins")


def latest_loads_sql(condition: str = "true") -> str:
    return f"""
    SELECT *, stat_date::TIMESTAMP AS since FROM team_stats WHERE {condition}
    QUALIFY row_number() OVER (PARTITION BY team_id, stat_date ORDER BY {_NEWEST_FIRST}) = 1
    """


def _sides_sql(targets: str = DEFAULT_TARGETS, key: str = "game_id") -> str:
    return " UNION ALL ".join(
        f"SELECT {key}, '{side}' AS side, {side}_team_id AS team_id, cutoff, "
        f"cutoff - INTERVAL 20 DAY AS lag_cutoff FROM ({targets})"
        for side in SIDES
    )


def _as_of_join_sql(alias: str, condition: str, row_filter: str = "true") -> str:
    same_team = f"s.team_id = {alias}.team_id"
    return f"ASOF LEFT JOIN ({latest_loads_sql(row_filter)}) {alias} ON {same_team} AND {condition}"


_CURRENT_STANDINGS_JOIN = _as_of_join_sql("r", "cutoff > r.since")
_LAGGED_STANDINGS_JOIN = _as_of_join_sql("o", "lag_cutoff >= o.since")


def _total_sql(alias: str, measure: str) -> str:
    return (
        f"coalesce({alias}.{measure}, 0)"
        if measure in _ZERO_IF_NULL
        else f"{alias}.{measure}"
    )


def _rolling_form_sql(targets: str = DEFAULT_TARGETS) -> str:
    totals = (
        f"CASE branch WHEN 'l10' THEN r.l10_{name} WHEN 'season' THEN {_total_sql('r', name)} "
        f"WHEN 'delta' THEN {_total_sql('r', name)} - {_total_sql('o', name)} END AS {key}"
        for key, name in FORM_TOTALS.items()
    )
    ranks = (
        f"CASE branch WHEN 'none' THEN NULL WHEN 'l10' THEN r.{scope}_l10_sequence "
        f"ELSE coalesce(r.{scope}_sequence, 0) END AS {key}"
        for key, scope in FORM_RANKS.items()
    )
    return f"""
    SELECT s.*, r.* EXCLUDE (team_id), o AS old, (cutoff::DATE - r.stat_date)::INTEGER AS rest_days,
           CASE WHEN r.since IS NULL THEN 'none' WHEN r.l10_games_played > 0 THEN 'l10'
                WHEN o.since IS NULL THEN 'season' ELSE 'delta' END AS branch,
           {", ".join([*totals, *ranks])}, abs(roll_w) + abs(roll_l) + abs(roll_ot_l) AS decided,
           CASE branch WHEN 'l10' THEN r.l10_goal_diff / r.l10_games_played
                WHEN 'season' THEN r.goal_diff_pct::DOUBLE
                ELSE roll_goal_diff / (decided + (decided = 0)::INTEGER) END AS roll_goal_diff_pct
    FROM ({_sides_sql(targets)}) s {_CURRENT_STANDINGS_JOIN} {_LAGGED_STANDINGS_JOIN}
    """


def matchups_sql(targets: str = DEFAULT_TARGETS) -> str:
    """Build a FROM clause joining both sides' standings and form, aliased `home` and `away`."""
    home, away = (
        f"(FROM ({_rolling_form_sql(targets)}) WHERE side = '{side}') {side}"
        for side in SIDES
    )
    return f"{home} JOIN {away} USING (game_id, cutoff)"


def per_side_sql(**columns: str) -> str:
    """Expand each template into home and away columns, replacing `$` with the side."""
    return ", ".join(
        f"{template.replace('$', side)} AS {side}_{name}"
        for name, template in columns.items()
        for side in SIDES
    )


REST_DIFF = "coalesce(home.rest_days, 0) - coalesce(away.rest_days, 0) AS rest_diff"
_REST_COLUMNS = f"""
{per_side_sql(rest_days="$.rest_days")}, {REST_DIFF},
if(home.rest_days = 1, 1, 0) AS b2b_home, if(away.rest_days = 1, 1, 0) AS b2b_away
"""

STANDINGS_AS_OF = f"""
SELECT game_id, side, s.team_id, cutoff, stat_id, stat_date, COLUMNS('_sequence$'), streak_code,
       streak_count, COLUMNS('^(home|road)_(wins|losses|ot_losses|points|goal|regulation)'),
       games_played, points, win_pct::DOUBLE AS win_pct, goal_diff_pct::DOUBLE AS goal_diff_pct
FROM ({_sides_sql()}) s {_CURRENT_STANDINGS_JOIN}
"""

_LAGGED_TOTALS = ", ".join(
    f"if(stat_id IS NULL, NULL, {_total_sql('o', name)}) AS {name}"
    for name in FORM_TOTALS.values()
)
LAGGED_STANDINGS = f"""
SELECT game_id, side, s.team_id, lag_cutoff, stat_id, stat_date,
       {_LAGGED_TOTALS}
FROM ({_sides_sql()}) s {_LAGGED_STANDINGS_JOIN}
"""

STANDINGS_ON_CUTOFF_DAY = f"""
SELECT game_id, side, team_id, stat_date, points, wins, losses, goals_for, goals_against
FROM ({_sides_sql()}) JOIN ({latest_loads_sql()}) USING (team_id) WHERE stat_date = cutoff::DATE
"""

_REQUESTS = (
    "SELECT *, cutoff_ts AS cutoff FROM snapshot_requests JOIN games USING (game_id)"
)
STANDINGS_AT_REQUESTED_CUTOFFS = f"""
SELECT request_id, side, s.team_id, r.stat_id AS strict_stat_id, i.stat_id AS inclusive_stat_id,
       if(cutoff <= r.since + INTERVAL 168 HOUR, r.stat_id, NULL) AS fresh_stat_id
FROM ({_sides_sql(f"{_REQUESTS} WHERE cutoff_ts IS NOT NULL", "request_id")}) s
{_CURRENT_STANDINGS_JOIN} {_as_of_join_sql("i", "cutoff >= i.since")}
"""

STANDINGS_KNOWN_AT_CUTOFF = f"""
WITH known AS (
    SELECT game_id, side, arg_max(stat_id, (stat_date, created_at, stat_id)) AS known_stat_id
    FROM ({_sides_sql()}) JOIN team_stats USING (team_id)
    WHERE stat_date <= cutoff::DATE AND created_at < cutoff GROUP BY ALL
)
SELECT game_id, side, s.team_id, r.stat_id, r.points, known_stat_id, k.points AS known_points,
       r.stat_id IS DISTINCT FROM known_stat_id AS hindsight
FROM ({_sides_sql()}) s {_CURRENT_STANDINGS_JOIN}
LEFT JOIN known USING (game_id, side) LEFT JOIN team_stats k ON k.stat_id = known_stat_id
"""

REST_DAYS = f"SELECT game_id, cutoff, {_REST_COLUMNS} FROM {matchups_sql()}"

ROLLING_FORM = f"""
SELECT game_id, side, branch, {", ".join([*FORM_TOTALS, "roll_goal_diff_pct", *FORM_RANKS])}
FROM ({_rolling_form_sql()})
"""

LEGACY_ROLLING_FORM = f"""
SELECT game_id, side, branch, roll_reg_wins, roll_reg_ot_wins,
       coalesce(regulation_plus_ot_wins, 0) - if(branch = 'delta', old.home_regulation_wins, 0)
           AS legacy_reg_wins,
       home_regulation_wins - if(branch = 'delta', old.home_regulation_plus_ot_wins, 0)
           AS legacy_reg_ot_wins,
       coalesce(legacy_reg_wins != roll_reg_wins OR legacy_reg_ot_wins != roll_reg_ot_wins, true)
           AS differs
FROM ({_rolling_form_sql()}) WHERE branch IN ('season', 'delta')
"""

REST_DAYS_FROM_SCHEDULE = f"""
WITH sides AS (SELECT *, cutoff::DATE AS day FROM ({_sides_sql()})),
rests AS (
    SELECT game_id, side, (s.day - p.day)::INTEGER AS rest_days
    FROM sides s ASOF LEFT JOIN (SELECT DISTINCT team_id, day FROM sides) p
    ON s.team_id = p.team_id AND s.day > p.day
)
SELECT game_id, {_REST_COLUMNS} FROM rests home JOIN rests away USING (game_id)
WHERE home.side = 'home' AND away.side = 'away'
"""

TEAM_RESULTS = " UNION ALL ".join(
    f"SELECT {side}_team_id AS team_id, game_id, game_date, {side}_score AS scored, "
    f"{opponent_side}_score AS conceded FROM games JOIN outcomes USING (game_id) "
    "WHERE game_type = 'REGULAR' AND home_team_id != away_team_id"
    for side, opponent_side in (SIDES, reversed(SIDES))
)

LAST_TEN_RESULTS = f"""
SELECT game_id, side, team_id, count(scored)::INTEGER AS games,
       count(*) FILTER (scored > conceded)::INTEGER AS wins,
       coalesce(sum(scored), 0)::BIGINT AS goals_for,
       coalesce(sum(conceded), 0)::BIGINT AS goals_against,
       (goals_for - goals_against) / greatest(count(scored), 1) AS goal_diff_pct
FROM (
    SELECT s.*, scored, conceded FROM ({_sides_sql()}) s
    LEFT JOIN ({TEAM_RESULTS}) h ON s.team_id = h.team_id AND h.game_date < s.cutoff
    QUALIFY row_number() OVER (
        PARTITION BY s.game_id, side ORDER BY game_date DESC, h.game_id DESC
    ) <= 10
) GROUP BY game_id, side, team_id
"""

_PACKED_SNAPSHOT = per_side_sql(
    roll_pts="$.roll_pts",
    rolling_form="""[$.roll_w, $.roll_l, $.roll_ot_l, $.roll_gf, $.roll_ga, $.roll_goal_diff,
        $.roll_reg_wins, $.roll_reg_ot_wins]""",
    roll_goal_diff_pct="$.roll_goal_diff_pct",
    ranks="""[$.roll_league_seq, $.roll_conf_seq, $.roll_div_seq, $.league_sequence,
        $.conference_sequence, $.division_sequence, $.league_home_sequence, $.league_road_sequence,
        $.conference_home_sequence, $.conference_road_sequence, $.division_home_sequence,
        $.division_road_sequence]""",
    streak_code="$.streak_code",
    streak_count="$.streak_count",
    home_stats="""[$.home_wins, $.home_losses, $.home_ot_losses, $.home_points, $.home_goal_diff,
        $.home_goal_for, $.home_goal_against, $.home_regulation_wins,
        $.home_regulation_plus_ot_wins]""",
    road_stats="""[$.road_wins, $.road_losses, $.road_ot_losses, $.road_points, $.road_goal_diff,
        $.road_goals_for, $.road_goals_against, $.road_regulation_wins,
        $.road_regulation_plus_ot_wins]""",
    games_played="$.games_played",
    points="$.points",
    win_pct="$.win_pct::DOUBLE",
    goal_diff_pct="$.goal_diff_pct::DOUBLE",
)
SNAPSHOTS = f"""
SELECT game_id, cutoff AS as_of_ts_utc, strftime(cutoff, '%Y-%m-%dT%H:%M:%S+00:00') AS cutoff_utc,
       {per_side_sql(team_id="$.team_id")}, {_REST_COLUMNS}, {_PACKED_SNAPSHOT}
FROM {matchups_sql()}
"""


def snapshot_json_sql(targets: str = DEFAULT_TARGETS) -> str:
    """Build SQL for the targets' snapshots as stored, except for the format of `cutoff_utc`."""
    side_cols = per_side_sql(
        **{
            key: f"$.{PASSTHROUGH_COLUMNS.get(key, key)}"
            for key in ("team_id", *SIDE_KEYS)
        }
    )
    return f"""
    SELECT game_id, cutoff AS as_of_ts_utc,
           to_json(struct_pack(cutoff_utc := cutoff, {", ".join(SNAPSHOT_KEYS[1:])}))::VARCHAR
               AS feature_json
    FROM (SELECT game_id, cutoff, {_REST_COLUMNS}, {side_cols} FROM {matchups_sql(targets)})
    """


REQUEST_VALIDATION_RESULTS = """
SELECT request_id, r.game_id, cutoff_ts, game_date, home_team_id, away_team_id,
       CASE WHEN r.game_id IS NULL OR cutoff_ts IS NULL THEN 'incomplete'
            WHEN g.game_id IS NULL THEN 'unknown_game'
            WHEN cutoff_ts >= game_date THEN 'too_late' ELSE 'ok' END AS verdict
FROM snapshot_requests r LEFT JOIN games g ON r.game_id = g.game_id
"""

_VALID_REQUESTS = f"""
SELECT DISTINCT game_id, cutoff, home_team_id, away_team_id FROM ({_REQUESTS})
WHERE cutoff < game_date
"""
SUMMARY_COLUMNS = per_side_sql(
    points="$.points", rest_days="$.rest_days", roll_pts="$.roll_pts"
)
REQUESTED_SNAPSHOTS = f"""
SELECT game_id, cutoff AS as_of_ts_utc, if(snapshot_id IS NULL, 'inserted', 'updated') AS action,
       {SUMMARY_COLUMNS}, TIMESTAMP '{NOW}' AS created_at
FROM {matchups_sql(_VALID_REQUESTS)}
LEFT JOIN (SELECT *, as_of_ts_utc AS cutoff FROM feature_snapshots) USING (game_id, cutoff)
"""

_LOADED_BEFORE_PREVIOUS_BUILD = f"created_at < TIMESTAMP '{PREVIOUS_BUILD}'"
CHANGED_SNAPSHOTS = f"""
WITH sides AS (
    SELECT game_id, side,
           r.stat_id IS DISTINCT FROM r0.stat_id OR o.stat_id IS DISTINCT FROM o0.stat_id AS changed
    FROM ({_sides_sql()}) s {_CURRENT_STANDINGS_JOIN} {_LAGGED_STANDINGS_JOIN}
    {_as_of_join_sql("r0", "cutoff > r0.since", _LOADED_BEFORE_PREVIOUS_BUILD)} {_as_of_join_sql("o0", "lag_cutoff >= o0.since", _LOADED_BEFORE_PREVIOUS_BUILD)}
),
changes AS (
    SELECT game_id, {per_side_sql(changed="bool_or(changed AND side = '$')")} FROM sides GROUP BY ALL
)
SELECT game_id, cutoff AS as_of_ts_utc, home_changed, away_changed,
       {per_side_sql(points="$.points", roll_pts="$.roll_pts")}
FROM {matchups_sql()} JOIN changes USING (game_id) WHERE home_changed OR away_changed
"""


def _json_number_sql(key: str) -> str:
    value = f"TRY_CAST(feature_json ->> '$.{key}' AS DOUBLE)"
    return f"if(isfinite({value}), {value}, 0)"


def streak_sql(code: str, count: str) -> str:
    return (
        f"{count} * CASE {code} WHEN 'W' THEN 1 WHEN 'L' THEN -1 WHEN 'OTL' THEN -0.5 "
        "WHEN 'SOL' THEN -0.5 WHEN 'SOW' THEN 0.5 ELSE 0 END::DOUBLE"
    )


def _feature_sql(name: str) -> str:
    if name.endswith("_streak"):
        return streak_sql(
            f"(feature_json ->> '$.{name}_code')", _json_number_sql(f"{name}_count")
        )
    is_integer = FEATURES[name].data_type == "bigint"
    return (
        f"trunc({_json_number_sql(name)})::BIGINT"
        if is_integer
        else _json_number_sql(name)
    )


FLAT_MATRIX = f"""
SELECT snapshot_id, game_id, as_of_ts_utc, {", ".join(f"{_feature_sql(n)} AS {n}" for n in FEATURES)}
FROM feature_snapshots
"""
FEATURE_VALUES = f"""
SELECT game_id, as_of_ts_utc, unnest({list(FEATURES)}) AS feature,
       unnest([{", ".join(FEATURES)}]::DOUBLE[]) AS value
FROM ({FLAT_MATRIX})
"""
CATALOGUE = f"""
FROM (VALUES {", ".join(str((f.name, f.group)) for f in FEATURES.values())})
     c(feature, feature_group)
"""

_PACKED_MATRIX = per_side_sql(
    roll_pts="$_roll_pts",
    rolling_form="""[$_roll_w, $_roll_l, $_roll_ot_l, $_roll_gf, $_roll_ga, $_roll_reg_wins,
        $_roll_reg_ot_wins]""",
    roll_goal_diff="$_roll_goal_diff",
    roll_goal_diff_pct="$_roll_goal_diff_pct",
    ranks="""[$_roll_league_seq, $_roll_conf_seq, $_roll_div_seq, $_league_seq, $_conf_seq,
        $_div_seq, $_league_home_seq, $_league_road_seq, $_conf_home_seq, $_conf_road_seq,
        $_div_home_seq, $_div_road_seq]""",
    home_stats="""[$_home_wins, $_home_losses, $_home_ot_losses, $_home_gf, $_home_ga,
        $_home_reg_wins, $_home_reg_ot_wins]""",
    home_points="$_home_points",
    home_goal_diff="$_home_goal_diff",
    road_stats="""[$_road_wins, $_road_losses, $_road_ot_losses, $_road_gf, $_road_ga,
        $_road_reg_wins, $_road_reg_ot_wins]""",
    road_points="$_road_points",
    road_goal_diff="$_road_goal_diff",
    games_played="$_games_played",
    points="$_points",
    win_pct="$_win_pct",
    goal_diff_pct="$_goal_diff_pct",
    streak="$_streak",
)
FEATURE_MATRIX = f"""
SELECT game_id, as_of_ts_utc, home_team_id, away_team_id, home_rest_days, away_rest_days, rest_diff,
       b2b_home, b2b_away, {_PACKED_MATRIX}
FROM ({FLAT_MATRIX})
"""

MODELING_DATASET = """
SELECT game_id, season, game_date, as_of_ts_utc, feature_json, home_win
FROM feature_snapshots JOIN games USING (game_id) JOIN outcomes USING (game_id)
WHERE game_type = 'REGULAR'
"""

IS_TRAINING = f"game_date < TIMESTAMP '{TRAIN_BEFORE}'"
MODELING_SPLIT = f"""
SELECT game_id, as_of_ts_utc, season, game_date, home_win,
       if({IS_TRAINING}, 'train', 'val') AS split
FROM ({MODELING_DATASET})
"""

UPCOMING_SNAPSHOTS = f"""
SELECT game_id, as_of_ts_utc, season, game_date, home_team_id, away_team_id, home_team_name,
       away_team_name, feature_json
FROM feature_snapshots JOIN games USING (game_id) ANTI JOIN outcomes USING (game_id)
WHERE game_type = 'REGULAR' AND game_date > TIMESTAMP '{NOW}'
"""

COMBINED_DATASETS = f"""
SELECT 'modeling' AS dataset, * FROM ({MODELING_DATASET})
UNION ALL
SELECT 'upcoming', game_id, season, game_date, as_of_ts_utc, feature_json, NULL
FROM ({UPCOMING_SNAPSHOTS})
"""

_OUTDATED_TARGETS = """
SELECT DISTINCT game_id, as_of_ts_utc AS cutoff, home_team_id, away_team_id
FROM judged WHERE action = 'rebuilt'
"""
UPGRADED_SNAPSHOTS = f"""
WITH judged AS MATERIALIZED (
    SELECT s.*, season, home_team_id, away_team_id,
           CASE WHEN list_has_all(json_keys(feature_json), {list(SNAPSHOT_KEYS)}) THEN 'complete'
                WHEN game_date IS NULL THEN 'unknown_game'
                WHEN as_of_ts_utc >= game_date THEN 'after_start' ELSE 'rebuilt' END AS action
    FROM main.feature_snapshots s LEFT JOIN games USING (game_id)
),
feature_snapshots AS MATERIALIZED (
    SELECT snapshot_id, game_id, as_of_ts_utc,
           if(action = 'rebuilt', built.feature_json, judged.feature_json) AS feature_json,
           if(action = 'rebuilt', TIMESTAMP '{NOW}', created_at) AS created_at
    FROM judged LEFT JOIN ({snapshot_json_sql(_OUTDATED_TARGETS)}) built USING (game_id, as_of_ts_utc)
)
SELECT snapshot_id, game_id, as_of_ts_utc, season, action, created_at,
       len(list_distinct(json_keys(feature_json)))::INTEGER AS key_count, rest_diff,
       {per_side_sql(points="$_points", roll_pts="$_roll_pts", league_seq="$_league_seq")},
       home_home_wins, away_road_wins, home_streak, away_streak, dataset
FROM feature_snapshots
JOIN ({FLAT_MATRIX}) USING (snapshot_id, game_id, as_of_ts_utc)
JOIN (SELECT snapshot_id, season, action FROM judged) USING (snapshot_id)
LEFT JOIN (SELECT DISTINCT game_id, dataset FROM ({COMBINED_DATASETS})) USING (game_id)
"""

LATEST_SNAPSHOTS = """
SELECT game_id, snapshot_id, as_of_ts_utc, feature_json,
       count(*) OVER (PARTITION BY game_id) AS candidates
FROM feature_snapshots JOIN games USING (game_id) WHERE as_of_ts_utc < game_date
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY as_of_ts_utc DESC) = 1
"""

SNAPSHOT_LAYOUTS = f"""
SELECT coalesce(array_to_string(keys, ','), '') AS layout, len(keys)::INTEGER AS key_count,
       (100 - shared)::INTEGER AS missing_keys, (len(keys) - shared)::INTEGER AS extra_keys,
       count(*) AS snapshots, min(as_of_ts_utc) AS first_as_of, max(as_of_ts_utc) AS last_as_of
FROM (
    SELECT *, list_sort(list_distinct(json_keys(feature_json))) AS keys,
           len(list_intersect(keys, {list(SNAPSHOT_KEYS)})) AS shared
    FROM feature_snapshots
) GROUP BY keys, shared
"""

FEATURE_PROFILE = f"""
SELECT feature, feature_group, avg(value) FILTER ({IS_TRAINING}) AS train_mean,
       CASE WHEN count(DISTINCT value) FILTER ({IS_TRAINING}) = 1 THEN 1
            ELSE stddev_pop(value) FILTER ({IS_TRAINING}) END AS train_scale,
       avg(value) FILTER (NOT {IS_TRAINING}) AS val_mean,
       (val_mean - train_mean) / train_scale AS shift
FROM ({CATALOGUE})
LEFT JOIN (
    FROM ({FEATURE_VALUES}) JOIN ({MODELING_DATASET}) USING (game_id, as_of_ts_utc)
) USING (feature)
GROUP BY feature, feature_group
"""
