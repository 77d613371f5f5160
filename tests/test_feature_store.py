"""Tests for per-season feature store upgrades and bucketed joins on synthetic league data."""

import json
from pathlib import Path

import pytest

from rinkside.defaults import NOW
from rinkside.features import datasets, upgrade
from rinkside.features.catalogue import SNAPSHOT_KEYS
from rinkside.sources.bucketed import BucketedTables
from rinkside.sources.warehouse import Warehouse
from rinkside.tables import FEATURE_SNAPSHOTS, GAMES, OUTCOMES
from tests.comparing import assert_same_rows
from tests.league import game, snapshot, standing, values

OLD, NEW = "20232024", "20242025"


def test_upgrade_resumes_after_interruption_and_rewrites_only_changed_season(
    warehouse_with, monkeypatch
):
    complete_json = json.dumps(dict.fromkeys(SNAPSHOT_KEYS))
    original_snapshots = [
        snapshot(1, "2023-11-01 08:00", {"home_points": 99, "retired": 1}),
        snapshot(1, "2023-11-01 08:00", complete_json),
        snapshot(2, "2024-11-01", complete_json.replace("rest_diff", "Rest_diff")),
        snapshot(2, "2024-11-02"),
        snapshot(3, "2024-12-01", "not an object"),
    ]
    warehouse = warehouse_with(
        games=[game(1, "2023-11-02", season=OLD), game(2, "2024-11-02")],
        team_stats=[
            standing(1, "2023-11-01", points=4),
            standing(1, "2024-11-01", points=7),
        ],
        feature_snapshots=original_snapshots,
    )
    upgrade_season = upgrade._upgrade_season
    attempted_seasons = []

    def interrupt_once(target_warehouse, season, now):
        attempted_seasons.append(season)
        if attempted_seasons == [OLD, NEW]:
            raise InterruptedError
        return upgrade_season(target_warehouse, season, now)

    monkeypatch.setattr(upgrade, "_upgrade_season", interrupt_once)
    with pytest.raises(InterruptedError):
        upgrade.upgrade_store(warehouse, NOW)
    season_dfs = (
        warehouse.read_season(FEATURE_SNAPSHOTS, season) for season in (OLD, NEW, None)
    )
    assert [df.count() for df in season_dfs] == [2, 2, 1]
    assert upgrade.upgrade_store(warehouse, NOW) == 1
    assert attempted_seasons == [OLD, NEW, NEW, None]

    rows = values(
        warehouse.read(FEATURE_SNAPSHOTS), "snapshot_id", "feature_json", "created_at"
    )
    assert [created_at for *_, created_at in rows] == [NOW, None, NOW, None, None]
    for (_, text, created_at), original in zip(rows, original_snapshots, strict=True):
        if created_at is None:
            assert text == original["feature_json"]
        else:
            assert (
                tuple(json.loads(text)) == SNAPSHOT_KEYS
                and json.loads(text)["home_points"] == 4
            )
    assert values(warehouse.read(upgrade.UPGRADE_LOG), "game_id", "action") == [
        (1, "rebuilt"),
        (2, "after_start"),
        (2, "rebuilt"),
        (3, "unknown_game"),
    ]

    table_dir = Path(warehouse.output_dir, FEATURE_SNAPSHOTS.name)
    old_season_files = set(table_dir.glob(f"*/*={OLD}/*/*.parquet"))
    updated_warehouse = warehouse_with(games=[game(3, "2024-12-02")])
    assert [upgrade.upgrade_store(updated_warehouse, NOW, [NEW]) for _ in range(2)] == [
        1,
        0,
    ]
    assert updated_warehouse.read_season(FEATURE_SNAPSHOTS, None).isEmpty()
    assert set(table_dir.glob(f"*/*={OLD}/*/*.parquet")) == old_season_files


def test_bucketed_tables_join_without_shuffle_after_catalog_reset(
    spark, test_data, tmp_path, many_partitions, capsys
):
    warehouse = Warehouse(spark, str(test_data / "sf0.001"), str(tmp_path))
    bucketed = BucketedTables(warehouse, buckets=5)
    tables_before = set(spark.sql("SHOW TABLES").collect())
    with pytest.raises(FileNotFoundError):
        bucketed.read(GAMES)
    bucketed.copy([FEATURE_SNAPSHOTS, GAMES, OUTCOMES])
    for new_table in set(spark.sql("SHOW TABLES").collect()) - tables_before:
        spark.sql(f"DROP TABLE {new_table.tableName}")

    bucketed_df, unbucketed_df = (
        datasets.publish_datasets(tables, NOW) for tables in (bucketed, warehouse)
    )
    for df, is_shuffled in ((bucketed_df, False), (unbucketed_df, True)):
        df.explain()
        assert ("Exchange" in capsys.readouterr().out) == is_shuffled
    assert_same_rows(bucketed_df.collect(), unbucketed_df.collect())
