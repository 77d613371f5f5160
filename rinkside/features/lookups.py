"""Point-in-time lookups in the standings log.

Each side row has a `team_id` and a `cutoff`. The log may contain multiple rows per team and day;
the most recently loaded one is used. Lookups can match rows of any age or season.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkside.functions.dates import midnight, next_cutoff_day
from rinkside.measures import RATES
from rinkside.operators.asof import AsOfLookup, as_of_join
from rinkside.operators.merge import last_per_key
from rinkside.session import MAX_BROADCAST_ROWS, disable_broadcast

LOAD_ORDER = ("created_at", "stat_id")
STANDINGS_ORDER = ("stat_date", *LOAD_ORDER)

# Ten games take about twenty days.
FORM_DAYS = 20

CURRENT_LOOKUP = AsOfLookup()
LAGGED_LOOKUP = AsOfLookup(inclusive=True, lag_days=FORM_DAYS)


def join_standings_as_of(
    sides_df: DataFrame,
    team_stats_df: DataFrame,
    lookups: Mapping[str, AsOfLookup],
    columns: Sequence[str] = (),
) -> DataFrame:
    """Add one struct per lookup with the matched `stat_date`, `created_at`, `stat_id` and `columns`."""
    history_df = team_stats_df.select("team_id", *STANDINGS_ORDER, *columns)
    return as_of_join(
        sides_df,
        history_df,
        by="team_id",
        at="cutoff",
        day="stat_date",
        order=STANDINGS_ORDER,
        lookups=lookups,
    )


def prune_standings(team_stats_df: DataFrame, sides_df: DataFrame) -> DataFrame:
    """Filter standings to the rows that a current or `FORM_DAYS`-lagged lookup could match.

    Keeps rows for the teams in `sides_df` up to the latest cutoff. Of the dates on or before the
    earliest lookup date, only each team's most recent one is kept.
    """
    stat_date = F.col("stat_date")
    cutoff_date = F.col("cutoff").cast("date")
    # Spark would merge a second aggregate with `max_date`, and then push neither down to the scan.
    lookback_dates_df = sides_df.select(
        F.date_sub(cutoff_date, FORM_DAYS).alias("horizon")
    ).dropna()
    min_date = lookback_dates_df.orderBy("horizon").limit(1).scalar()
    max_date = sides_df.select(F.max(cutoff_date)).scalar()
    start_dates_df = (
        team_stats_df.filter(stat_date <= min_date)
        .groupBy("team_id")
        .agg(F.max(stat_date))
    )
    teams_df = (
        sides_df.select("team_id").distinct().join(start_dates_df, "team_id", "left")
    )
    join_condition = F.expr(
        "team_id = _team_id AND (_start IS NULL OR stat_date >= _start)"
    )
    return team_stats_df.filter(stat_date <= max_date).join(
        teams_df.toDF("_team_id", "_start"), join_condition, "left_semi"
    )


def get_matched_standings(
    joined_df: DataFrame, team_stats_df: DataFrame, lookup_cols: Sequence[str]
) -> DataFrame:
    """Return the standings matched by the lookups, using a single scan of their date range."""
    matches_df = joined_df.select(F.inline(F.array(*lookup_cols))).dropna(
        subset="stat_id"
    )
    match_count, *date_range = matches_df.agg(
        F.count("*"), F.min("stat_date"), F.max("stat_date")
    ).first()
    ids_df = matches_df.select("stat_id")
    ids_df = (
        F.broadcast(ids_df) if match_count <= MAX_BROADCAST_ROWS else ids_df.distinct()
    )
    return team_stats_df.filter(F.col("stat_date").between(*date_range)).join(
        ids_df, "stat_id", "left_semi"
    )


def join_measures(
    joined_df: DataFrame,
    team_stats_df: DataFrame,
    lookup_col: str,
    measures: Sequence[str],
    key_col: str = "stat_id",
) -> DataFrame:
    """Add the matched standings row's `measures` to the `lookup_col` struct.

    For more than a few measures this is cheaper than including them in the as-of join, because
    they are shuffled only once. Rates are cast to double. `key_col` must be unique within a team.
    """
    measure_exprs = (
        f"CAST({name} AS double) AS {name}" if name in RATES else name
        for name in measures
    )
    measures_df = team_stats_df.selectExpr(
        "team_id",
        f"{key_col} AS _row",
        f"struct(stat_id, stat_date, created_at, {', '.join(measure_exprs)}) AS {lookup_col}",
    )
    # Include the team in the join key so that unmatched sides do not cause null-key skew.
    return (
        joined_df.withColumn("_row", F.col(lookup_col)[key_col])
        .drop(lookup_col)
        .join(measures_df.hint("merge"), ["team_id", "_row"], "left")
        .drop("_row")
    )


def join_standings_date(sides_df: DataFrame, team_stats_df: DataFrame) -> DataFrame:
    """Add a `recent` struct with only the current row's `stat_date`, which reloads cannot change."""
    return as_of_join(
        sides_df,
        team_stats_df.select("team_id", "stat_date"),
        by="team_id",
        at="cutoff",
        day="stat_date",
        order=["stat_date"],
        lookups={"recent": CURRENT_LOOKUP},
    )


def join_known_standings(
    sides_df: DataFrame, team_stats_df: DataFrame, columns: Sequence[str] = ()
) -> DataFrame:
    """Add a `known` struct with the latest row that was already loaded before each noon cutoff."""
    visible_from = F.greatest("stat_date", next_cutoff_day(F.col("created_at"))).alias(
        "visible"
    )
    history_df = team_stats_df.select(
        "team_id", *STANDINGS_ORDER, *columns, visible_from
    )
    return as_of_join(
        sides_df,
        history_df,
        by="team_id",
        at="cutoff",
        day="visible",
        order=STANDINGS_ORDER,
        lookups={"known": AsOfLookup(inclusive=True)},
    )


def join_standings_on_cutoff_day(
    sides_df: DataFrame, team_stats_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Inner join each side to its team's standings on the exact cutoff date, adding `columns`."""
    daily_df = last_per_key(team_stats_df, ["team_id", "stat_date"], LOAD_ORDER)
    # A derived join key forces a separate shuffle, which Spark needs to split a skewed date.
    day_key = midnight(F.col("stat_date")).alias("_day")
    daily_df = daily_df.select("team_id", day_key, "stat_date", *columns)
    keyed_sides_df = sides_df.withColumn("_day", midnight(F.col("cutoff")))
    return (
        disable_broadcast(keyed_sides_df)
        .join(daily_df, ["team_id", "_day"])
        .drop("_day")
    )
