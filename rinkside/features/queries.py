"""Predefined feature queries over the tables in a data directory.

Queries that write output use a new directory under `spark.checkpoint.dir`.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkside.defaults import NOW, PREVIOUS_BUILD, TRAIN_BEFORE
from rinkside.features import datasets, display, history, lookups, profile, upgrade
from rinkside.features.catalogue import (
    FORM_RANKS,
    FORM_TOTALS,
    prefix_with_sides,
    build_catalogue_df,
)
from rinkside.features.datasets import EXAMPLE_KEY
from rinkside.features.matrix import with_features
from rinkside.features.sides import (
    with_default_cutoff,
    unpivot_sides,
    rest_comparison_columns,
    pivot_sides,
)
from rinkside.functions.documents import top_level_keys
from rinkside.measures import LATE_ADDED_MEASURES, RANKS, SPLIT_TOTALS
from rinkside.operators.asof import AsOfLookup
from rinkside.session import disable_broadcast, spread
from rinkside.sources.bucketed import BucketedTables
from rinkside.sources.warehouse import Warehouse
from rinkside.tables import (
    FEATURE_SNAPSHOTS,
    GAMES,
    OUTCOMES,
    SNAPSHOT_REQUESTS,
    TEAM_STATS,
)

# Standings measures that describe a team's position before a game.
CONTEXT_MEASURES = (
    *(rank for ranks in RANKS.values() for rank in ranks),
    "wildcard_sequence",
    "waivers_sequence",
    "streak_code",
    "streak_count",
    *(
        total
        for total in SPLIT_TOTALS["home"] + SPLIT_TOTALS["road"]
        if not total.endswith(("_games_played", "_ties"))
    ),
    "games_played",
    "points",
    "win_pct",
    "goal_diff_pct",
)
FRESH_DAYS = 7


def _load_sides_and_standings(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    warehouse = Warehouse(spark, data_dir)
    return unpivot_sides(with_default_cutoff(warehouse.read(GAMES))), warehouse.read(
        TEAM_STATS
    )


def standings_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest standings before the cutoff for each game and side."""
    sides, team_stats = _load_sides_and_standings(spark, data_dir)
    joined = lookups.join_standings_as_of(
        sides, team_stats, {"recent": lookups.CURRENT_LOOKUP}
    )
    joined = lookups.join_measures(joined, team_stats, "recent", CONTEXT_MEASURES)
    return joined.select("game_id", "side", "team_id", "cutoff", "recent.*").drop(
        "created_at"
    )


def standings_lagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return season totals as of 20 days before the cutoff for each game and side."""
    sides, team_stats = _load_sides_and_standings(spark, data_dir)
    measures = list(FORM_TOTALS.values())
    joined = lookups.join_standings_as_of(
        sides, team_stats, {"old": lookups.LAGGED_LOOKUP}
    )
    joined = lookups.join_measures(
        joined, team_stats.fillna(0, LATE_ADDED_MEASURES), "old", measures
    )
    lag_cutoff = F.expr(f"cutoff - INTERVAL {lookups.FORM_DAYS} DAYS AS lag_cutoff")
    return joined.select("game_id", "side", "team_id", lag_cutoff, "old.*").drop(
        "created_at"
    )


def standings_on_cutoff_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return season totals for sides with standings dated exactly one day before the game."""
    sides, team_stats = _load_sides_and_standings(spark, data_dir)
    totals = ["points", "wins", "losses", "goals_for", "goals_against"]
    joined = lookups.join_standings_on_cutoff_day(sides, team_stats, totals)
    return joined.select("game_id", "side", "team_id", "stat_date", *totals)


def standings_at_requested_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the strict, inclusive and 7-day-tolerance as-of matches for each request and side."""
    warehouse = Warehouse(spark, data_dir)
    targets = (
        warehouse.read(SNAPSHOT_REQUESTS)
        .filter(F.col("cutoff_ts").isNotNull())
        .join(warehouse.read(GAMES), "game_id")
        .select(
            "request_id",
            F.col("cutoff_ts").alias("cutoff"),
            "home_team_id",
            "away_team_id",
        )
    )
    lookup_specs = {
        "strict": AsOfLookup(),
        "inclusive": AsOfLookup(inclusive=True),
        "fresh": AsOfLookup(max_age_days=FRESH_DAYS),
    }
    joined = lookups.join_standings_as_of(
        unpivot_sides(targets), warehouse.read(TEAM_STATS), lookup_specs
    )
    stat_ids = (
        F.col(name)["stat_id"].alias(f"{name}_stat_id") for name in lookup_specs
    )
    return joined.select("request_id", "side", "team_id", *stat_ids)


def standings_known_at_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit leakage: `hindsight` flags sides whose rebuild uses a row loaded after the cutoff."""
    sides, team_stats = _load_sides_and_standings(spark, data_dir)
    join_keys = ["game_id", "side", "team_id"]
    rebuilt = lookups.join_standings_as_of(
        sides, team_stats, {"recent": lookups.CURRENT_LOOKUP}, ["points"]
    )
    known = lookups.join_known_standings(sides, team_stats, ["points"])
    return rebuilt.join(known, join_keys).select(
        *join_keys,
        "recent.stat_id",
        "recent.points",
        F.col("known.stat_id").alias("known_stat_id"),
        F.col("known.points").alias("known_points"),
        (~F.col("recent.stat_id").eqNullSafe(F.col("known.stat_id"))).alias(
            "hindsight"
        ),
    )


def rest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate both teams' rest days per game from the age of their latest standings."""
    sides, team_stats = _load_sides_and_standings(spark, data_dir)
    joined = lookups.join_standings_date(sides, team_stats)
    rest_by_side = joined.withColumn(
        "rest_days", F.datediff("cutoff", "recent.stat_date")
    )
    games = pivot_sides(rest_by_side, ["game_id", "cutoff"], ["rest_days"])
    return games.select("*", *rest_comparison_columns())


def rest_days_from_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both teams' actual rest per game, in days since their previous game."""
    return history.compute_rest_days(Warehouse(spark, data_dir).read(GAMES))


def last_ten_from_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the outcomes of the team's last ten games for each game and side."""
    warehouse = Warehouse(spark, data_dir)
    return history.aggregate_recent_results(
        warehouse.read(GAMES), warehouse.read(OUTCOMES)
    )


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the 97 model features from every stored snapshot."""
    snapshots = (
        Warehouse(spark, data_dir)
        .read(FEATURE_SNAPSHOTS)
        .select(*EXAMPLE_KEY, "feature_json")
    )
    return display.pack_matrix(with_features(spread(snapshots)))


def modeling_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled regular-season snapshots and publish them as the `modeling_dataset` view."""
    return datasets.publish_modeling_view(Warehouse(spark, data_dir))


def modeling_split(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Write the training and validation tables and return their examples with a `split` column."""
    warehouse = Warehouse(spark, data_dir)
    datasets.write_modeling_split(warehouse, train_before)
    train = warehouse.read(datasets.MODELING_TRAIN).withColumn("split", F.lit("train"))
    val = warehouse.read(datasets.MODELING_VAL).withColumn("split", F.lit("val"))
    return train.union(val).select(
        *EXAMPLE_KEY, "season", "game_date", "home_win", "split"
    )


def upcoming_games(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return the snapshots of upcoming games for scoring."""
    return datasets.get_upcoming_snapshots(Warehouse(spark, data_dir), now)


def bucketed_datasets(
    spark: SparkSession, data_dir: str, buckets: int | None = None
) -> DataFrame:
    """Return labelled and upcoming snapshots, joining bucketed table copies to avoid a shuffle.

    `buckets` defaults to the session's number of shuffle partitions.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    bucketed_tables = BucketedTables(Warehouse(spark, data_dir), buckets)
    bucketed_tables.copy([FEATURE_SNAPSHOTS, GAMES, OUTCOMES])
    return datasets.publish_datasets(bucketed_tables, NOW)


def upgrade_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild outdated snapshots and return every snapshot with its upgrade action and dataset."""
    warehouse = Warehouse(spark, data_dir)
    upgrade.upgrade_store(warehouse, NOW)
    published = (
        datasets.publish_datasets(warehouse, NOW)
        .select(*EXAMPLE_KEY, "dataset")
        .distinct()
    )

    feature_cols = [
        "rest_diff",
        *prefix_with_sides(["points", "roll_pts", "league_seq"]),
    ]
    feature_cols += ["home_home_wins", "away_road_wins", *prefix_with_sides(["streak"])]
    key_count = F.size(F.array_distinct(top_level_keys(F.col("feature_json"))))
    join_keys = ["snapshot_id", *EXAMPLE_KEY]
    return (
        with_features(
            warehouse.read(FEATURE_SNAPSHOTS).withColumn("key_count", key_count),
            feature_cols,
        )
        .join(disable_broadcast(warehouse.read(upgrade.UPGRADE_LOG)), join_keys, "left")
        .join(published, list(EXAMPLE_KEY), "left")
        .join(
            disable_broadcast(warehouse.read(GAMES).select("game_id", "season")),
            "game_id",
            "left",
        )
        .select(
            *join_keys,
            "season",
            "action",
            "created_at",
            "key_count",
            *feature_cols,
            "dataset",
        )
        .fillna({"action": "complete"})
    )


def latest_snapshot_per_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest pre-game snapshot per game, so analyses do not double-count games."""
    warehouse = Warehouse(spark, data_dir)
    return datasets.get_latest_pregame_snapshots(
        warehouse.read(FEATURE_SNAPSHOTS), warehouse.read(GAMES)
    )


def snapshot_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feature store's JSON key layouts and compare each with the current layout."""
    return profile.profile_layouts(
        spread(Warehouse(spark, data_dir).read(FEATURE_SNAPSHOTS))
    )


def feature_group_profile(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Write the feature catalogue and return each feature's training mean, scale and drift."""
    warehouse = Warehouse(spark, data_dir)
    catalogue_path = warehouse.folder("feature_catalogue").next_version()
    build_catalogue_df(spark).coalesce(1).write.csv(catalogue_path, header=True)
    examples = datasets.get_labelled_snapshots(
        warehouse, spread(warehouse.read(FEATURE_SNAPSHOTS))
    )
    return profile.compute_feature_drift(examples, datasets.starts_before(train_before))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's range and approximate quantiles per season."""
    warehouse = Warehouse(spark, data_dir)
    snapshots = spread(warehouse.read(FEATURE_SNAPSHOTS))
    return profile.compute_season_quantiles(snapshots, warehouse.read(GAMES))
