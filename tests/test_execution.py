"""Tests for query execution: scan pruning, shuffles, broadcasts and data skew."""

import re

import pytest
from pyspark.sql import functions as F

from rinkside.features import queries as features
from rinkside.features.datasets import get_labelled_games
from rinkside.features.lookups import prune_standings
from rinkside.features.sides import with_default_cutoff, unpivot_sides
from rinkside.operators.asof import AsOfLookup, as_of_join
from rinkside.operators.merge import upsert
from rinkside.operators.metrics import evaluate, with_quantile_bands
from rinkside.sources.warehouse import Warehouse
from rinkside.streaming import standings as streamed
from rinkside.tables import FEATURE_SNAPSHOTS, GAMES, TEAM_STATS
from rinkside.tracking import queries as tracking
from rinkside.tracking.performance import compare_model_pairs
from tests import league
from tests.league import game, write_input_tables, outcome, prediction, standing, values


@pytest.fixture
def small(test_data):
    return str(test_data / "sf0.001")


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.debug.maxToStringFields": "1000"})

    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def tiny_is_large(many_partitions, configure):
    """Lower the AQE skew join thresholds so that Spark splits test-sized partitions."""
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )


@pytest.mark.parametrize(
    "query",
    [
        features.standings_known_at_cutoff,
        features.last_ten_from_outcomes,
        features.feature_matrix,
        tracking.model_metrics,
        tracking.compare_models,
        tracking.most_confident_predictions,
    ],
)
def test_core_queries_avoid_cross_joins_single_partitions_and_python_udfs(
    spark, small, plan_of, query
):
    plan = plan_of(query(spark, small))
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Python", plan)


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small, plan_of):
    assert "struct<stat_date:date,team_id:bigint>" in plan_of(
        features.rest_days(spark, small)
    )
    assert "GreaterThan(game_date," in plan_of(features.upcoming_games(spark, small))


def test_upsert_partially_deduplicates_before_shuffle(spark, small, plan_of):
    stats_df = Warehouse(spark, small).read(TEAM_STATS)
    assert "row_number(), 1, Partial" in plan_of(
        upsert(stats_df, stats_df, TEAM_STATS.key)
    )


def test_as_of_join_spreads_skewed_key_across_partitions(spark, tiny_is_large):
    skewed_df = spark.range(0, 80_000, 1, 16).selectExpr(
        "id",
        "if(id % 2 = 0, 0, id % 500) AS key",
        "date_add(DATE '2024-01-01', if(id % 2 = 0, 0, int(id % 97))) AS day",
    )
    joined_df = as_of_join(
        skewed_df.select(
            "id", "key", F.col("day").cast("timestamp_ntz").alias("moment")
        ),
        skewed_df,
        by="key",
        at="moment",
        day="day",
        order=["day", "id"],
        lookups={"row": AsOfLookup(inclusive=True)},
    )
    partitions = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("row"), F.max("id"))
        .collect()
    )
    assert sum(num_rows for _, num_rows, _ in partitions) == 80_000
    assert max(num_rows for _, num_rows, _ in partitions) < 12_000


def test_clustered_probabilities_yield_balanced_bands_and_exact_auc(
    spark, many_partitions
):
    scored_df = spark.range(40_000).selectExpr(
        "0.5 + id * 1e-12 AS home_win_probability", "id % 4 = 3 AS home_win"
    )
    sizes = [
        size
        for _, size in with_quantile_bands(scored_df, [])
        .groupBy("_band")
        .count()
        .collect()
    ]
    assert len(sizes) == 8 and max(sizes) < 7_500
    assert evaluate(scored_df).first().auc == pytest.approx(10_001 / 20_000, abs=1e-12)


def test_compares_hundreds_of_models_without_collecting_predictions_per_game(
    spark, many_partitions, plan_of
):
    predictions_df = spark.range(300 * 20).selectExpr(
        "id % 300 AS model_id",
        "id DIV 300 AS game_id",
        "if(game_id < model_id % 21, 0.9D, 0.1D) AS home_win_probability",
        "true AS home_win",
    )
    pairs_df = compare_model_pairs(predictions_df)
    has_expected_counts = (
        "games = 20 AND both_right = least(model_a % 21, model_b % 21)"
    )
    assert pairs_df.filter(has_expected_counts).count() == 300 * 299 // 2
    assert "collect_list" not in plan_of(pairs_df)


def test_game_with_many_predictions_triggers_skew_join(
    spark, data_dir, tiny_is_large, plan_of
):
    write_input_tables(
        data_dir, games=[game(1, "2025-01-10")], outcomes=[outcome(1, 2, 1)]
    )
    for _ in range(4):
        write_input_tables(
            data_dir,
            predictions=[prediction(1, 1, 0.6, "2025-01-09") for _ in range(2000)],
        )
    report_df = tracking.calibration_report(spark, data_dir)
    assert [row.games for row in report_df.collect()] == [1]
    assert "skew=true" in plan_of(report_df)


def test_snapshot_partitioning_upsert_and_labelling_avoid_broadcasts(
    spark, small, plan_of
):
    warehouse = Warehouse(spark, small)
    snapshots_df = warehouse.read(FEATURE_SNAPSHOTS)
    for df in (
        warehouse.with_partition(FEATURE_SNAPSHOTS, snapshots_df),
        upsert(snapshots_df, snapshots_df, FEATURE_SNAPSHOTS.key),
        get_labelled_games(warehouse),
    ):
        assert "Broadcast" not in plan_of(df)


def test_prunes_standings_superseded_for_every_lookup(warehouse_with):
    dates = {
        1: ("2023-01-01", "2024-10-10", "2024-10-11", "2024-10-12"),
        2: ("2024-10-12",),
    }
    warehouse = warehouse_with(
        games=[game(1, "2024-11-01")],
        team_stats=[
            standing(team_id, date) for team_id in dates for date in dates[team_id]
        ],
    )
    sides_df = unpivot_sides(with_default_cutoff(warehouse.read(GAMES)))
    actual = values(
        prune_standings(warehouse.read(TEAM_STATS), sides_df), "team_id", "stat_date"
    )
    expected = [(1, "2024-10-11"), (1, "2024-10-12"), (2, "2024-10-12")]
    assert actual == [(team_id, league.day(date)) for team_id, date in expected]


def test_cutoff_day_lookup_avoids_broadcasts(spark, small, plan_of):
    assert "Broadcast" not in plan_of(features.standings_on_cutoff_day(spark, small))


def test_streaming_lookup_shuffles_standings_payload_once(spark, small, plan_of):
    warehouse = Warehouse(spark, small)
    plan = plan_of(
        streamed._look_up_standings(
            streamed._read_game_sides(warehouse), warehouse.read(TEAM_STATS)
        )
    )
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert (
        sum(
            "streak_code" in columns or "recent#" in columns
            for columns in shuffle_inputs
        )
        == 1
    )
