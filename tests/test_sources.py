import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rinkside.ingest.standings import summarize_documents
from rinkside.session import (
    run_concurrently,
    create_local_df,
    materialize,
    get_shared_folder,
)
from rinkside.sources import warehouse as warehouses
from rinkside.sources.files import (
    read_document_folder,
    read_mixed_standings,
    write_document_folder,
)
from rinkside.sources.warehouse import Warehouse
from rinkside.tables import (
    FEATURE_SNAPSHOTS,
    GAMES,
    OUTCOMES,
    ROSTERS,
    TEAM_CODES,
    TEAM_STATS,
    TEAMS,
)
from tests.league import at, day, game, snapshot, standing, team, values

NOW = at("2025-02-01")


def create_snapshots_df(spark, *rows):
    schema = "game_id bigint, as_of_ts_utc timestamp_ntz, feature_json string"
    return create_local_df(
        spark, ((game, at(as_of), text) for game, as_of, text in rows), schema
    )


def latest_version_path(warehouse, table):
    return max(Path(warehouse.output_dir, table.name).iterdir())


def test_only_job_output_tables_may_be_missing(spark, warehouse_with, tmp_path):
    assert warehouse_with().read(TEAMS).collect() == []
    with pytest.raises(FileNotFoundError, match="team_codes"):
        warehouse_with().read(TEAM_CODES)
    with pytest.raises(FileNotFoundError):
        Warehouse(spark, str(tmp_path / "mistyped"))


def test_failed_write_preserves_previous_version(warehouse_with):
    warehouse = warehouse_with(teams=[team(1), team(2)])
    warehouse.write(TEAMS, warehouse.read(TEAMS).withColumn("division", F.lit("kept")))
    with pytest.raises(PySparkException):
        warehouse.write(
            TEAMS, warehouse.read(TEAMS).withColumn("team_id", F.col("division") + 1)
        )
    assert values(warehouse.read(TEAMS), "division") == [("kept",)] * 2

    warehouse.write(TEAMS, warehouse.read(TEAMS).filter("team_id = 2"))
    assert values(warehouse.read(TEAMS), "team_id") == [(2,)]


def test_read_ignores_uncommitted_version(spark, warehouse_with):
    warehouse = warehouse_with()
    for text in ("complete", "unfinished"):
        warehouse.merge(
            FEATURE_SNAPSHOTS, create_snapshots_df(spark, (1, "2024-10-01", text)), NOW
        )
    Path(warehouse.output_dir, "feature_snapshots/version=00000002/_SUCCESS").unlink()
    assert values(warehouse.read(FEATURE_SNAPSHOTS), "feature_json") == [("complete",)]


@pytest.mark.parametrize("broadcast_limit", [10**6, 0], ids=["broadcast", "shuffled"])
def test_incremental_merge_upserts_rows_and_assigns_ids_above_current_max(
    spark, warehouse_with, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(warehouses, "MAX_BROADCAST_ROWS", broadcast_limit)
    existing_rows = [
        snapshot(1, "2023-11-01", "old", snapshot_id=1),
        snapshot(2, "2024-11-01", "neighbour", snapshot_id=10**9),
        snapshot(3, "2024-12-01", "stale", snapshot_id=3),
    ]
    warehouse = warehouse_with(feature_snapshots=existing_rows)
    for changes in ([], [(3, "2024-12-01", "x")], [(3, "2024-12-01", "renewed")]):
        warehouse.merge(FEATURE_SNAPSHOTS, create_snapshots_df(spark, *changes), NOW)
    warehouse.merge(
        FEATURE_SNAPSHOTS, create_snapshots_df(spark, (4, "2025-01-05", "new")), NOW
    )

    latest_version_df = spark.read.parquet(
        str(latest_version_path(warehouse, FEATURE_SNAPSHOTS))
    )
    assert values(latest_version_df, "game_id") == [(4,)]
    merged_df = warehouse.read(FEATURE_SNAPSHOTS)
    *retained, inserted = values(merged_df, "snapshot_id", "feature_json", "created_at")
    assert retained == [
        (1, "old", None),
        (3, "renewed", NOW),
        (10**9, "neighbour", None),
    ]
    assert inserted[0] > 10**9 and inserted[1:] == ("new", NOW)


@pytest.mark.parametrize(
    "table", [GAMES, OUTCOMES, ROSTERS, TEAM_STATS], ids=lambda t: t.name
)
def test_single_row_merge_rewrites_only_one_partition(
    spark, test_data, tmp_path, table
):
    warehouse = Warehouse(spark, str(test_data / "sf0.001"), str(tmp_path))
    warehouse.merge(table, warehouse.read(table).limit(0), NOW)
    before_df = warehouse.read(table)
    origin = F.expr("(DATE '2025-01-01', TIMESTAMP_NTZ '2025-01-02', 1L, 1)")
    updates_df = materialize(before_df.limit(1)).withColumn(
        "origin", origin.cast(table.columns["origin"])
    )
    updates_df = updates_df.withColumn("player_id", F.lit(-1).cast("bigint"))
    for _ in range(2):
        warehouse.merge(table, updates_df, NOW)

    after_df = warehouse.read(table)
    initial_partitions, rewritten_partitions = (
        {path.parent for path in version.rglob("*.parquet")}
        for version in sorted(Path(warehouse.output_dir, table.name).iterdir())
    )
    assert len(initial_partitions) >= 4 and len(rewritten_partitions) == 1
    assert after_df.exceptAll(before_df).count() == 1
    assert after_df.count() == before_df.count() + table.insert_only


def test_read_season_prunes_other_partitions(warehouse_with, capsys):
    warehouse = warehouse_with(
        games=[game(1, "2023-11-01", season="20232024"), game(2, "2024-11-01")],
        feature_snapshots=[snapshot(game_id, "2023-10-31") for game_id in (1, 2, 3)],
    )
    assert values(warehouse.read_season(FEATURE_SNAPSHOTS, None), "game_id") == [(3,)]
    warehouse.write(FEATURE_SNAPSHOTS, warehouse.read(FEATURE_SNAPSHOTS))
    assert values(warehouse.read_season(FEATURE_SNAPSHOTS, None), "game_id") == [(3,)]

    for path in latest_version_path(warehouse, FEATURE_SNAPSHOTS).glob(
        "*=20232024/*/*.parquet"
    ):
        path.write_text("corrupted on purpose")
    season_df = warehouse.read_season(FEATURE_SNAPSHOTS, "20242025")
    season_df.explain("formatted")
    assert re.search(
        r"PartitionFilters: .*game_season.*20242025", capsys.readouterr().out
    )
    assert values(season_df, "game_id") == [(2,)]


def test_rows_move_between_partitions_and_earlier_reads_stay_valid(warehouse_with):
    seasons = ["20232024", "", "007", "a/b=c" * 99]
    warehouse = warehouse_with(games=[game(1, "2024-11-01")])
    original_df = warehouse.read(GAMES)
    version_dfs = []
    for season in seasons:
        warehouse.merge(GAMES, original_df.withColumn("season", F.lit(season)))
        version_dfs.append(warehouse_with().read(GAMES))
    assert [values(df, "season") for df in version_dfs] == [
        [(season,)] for season in seasons
    ]
    assert [warehouse.read_season(GAMES, season).count() for season in seasons] == [
        0,
        0,
        0,
        1,
    ]

    warehouse.restore(GAMES, original_df)
    assert values(warehouse.read(GAMES), "season") == [("20242025",)]
    warehouse.write(GAMES, original_df.limit(0))
    assert warehouse.read(GAMES).isEmpty()


def test_merge_emits_and_logs_only_value_changes(spark, warehouse_with):
    warehouse = warehouse_with(feature_snapshots=[snapshot(1, "2024-10-01", "a")])
    emitted = []

    def record_changes(changes_df):
        emitted.extend(
            changes_df.select("before.feature_json", "feature_json").collect()
        )

    for day_of_month, text in enumerate("abb", start=1):
        updates_df = create_snapshots_df(spark, (1, "2024-10-01", text))
        warehouse.merge(
            FEATURE_SNAPSHOTS,
            updates_df,
            at(f"2025-01-0{day_of_month}"),
            record_changes,
        )
    assert emitted == [("a", "b")]
    assert values(warehouse.history(FEATURE_SNAPSHOTS), "feature_json") == [
        ("a",),
        ("b",),
    ]
    assert values(warehouse.read(FEATURE_SNAPSHOTS), "created_at") == [
        (at("2025-01-03"),)
    ]


def test_cluster_requires_checkpoint_dir():
    def make_cluster_session(conf):
        checkpoint_dirs = []
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=checkpoint_dirs.append,
        )
        return SimpleNamespace(conf=conf, sparkContext=context), checkpoint_dirs

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_cluster_session({})[0])
    session, checkpoint_dirs = make_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert [get_shared_folder(session)] == checkpoint_dirs == ["hdfs:///shared"]


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(5000).count, spark.range(3).count]) == [
        5000,
        3,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(3).count, lambda: 1 / 0])


def test_reads_one_cached_document_per_file(spark, tmp_path):
    # Synthetic documents; the last one is intentionally truncated.
    bodies = {
        1: '{\n "date": "1999-01-01",\n "standings": [{"points": 4}, {"points": null}, {}]\n}',
        2: "{}",
        3: '{"standings": [{"points": 4}',
    }
    for league_id, body in bodies.items():
        partition_dir = tmp_path / f"league_id={league_id}" / "request_date=2024-10-15"
        partition_dir.mkdir(parents=True)
        (partition_dir / "standings.json").write_text(body)
    summary_df = summarize_documents(read_document_folder(spark, str(tmp_path)))
    assert values(summary_df, *summary_df.columns) == [
        (1, day("2024-10-15"), True, 3, 4),
        (2, day("2024-10-15"), True, 0, 0),
        (3, day("2024-10-15"), False, 0, 0),
    ]


@pytest.mark.parametrize(
    "bodies", [[], ["", '{\n "team": "Montréal"\n}']], ids=["none", "some"]
)
def test_writes_one_file_per_cached_document(spark, tmp_path, bodies):
    rows = [
        (league_id, day("2024-10-15"), body) for league_id, body in enumerate(bodies)
    ]
    cache_dir = tmp_path / "cache"
    schema = "league_id bigint, request_date date, body string"
    write_document_folder(create_local_df(spark, rows, schema), str(cache_dir))
    assert len(list(cache_dir.glob("*/*/*"))) == len(rows)
    actual = values(
        read_document_folder(spark, str(cache_dir)), "league_id", "request_date", "body"
    )
    assert actual == [(*request_key, f"{body}\n") for *request_key, body in rows]


def test_columns_missing_from_old_standings_schema_default_to_zero(
    spark, warehouse_with, tmp_path
):
    df = warehouse_with(team_stats=[standing(1, "2022-01-01", ot_losses=3)]).read(
        TEAM_STATS
    )
    paths = [str(tmp_path / name) for name in ("older", "newer")]
    df.drop("ot_losses").write.parquet(paths[0])
    df.write.parquet(paths[1])
    merged_df = read_mixed_standings(spark, paths)
    assert values(merged_df, "ot_losses", "league_sequence", "points") == [
        (0, 0, None),
        (3, 0, None),
    ]


def test_initial_merge_upserts_once_and_commits_only_after_callback_succeeds(
    spark, warehouse_with, monkeypatch
):
    existing_rows = [
        snapshot(game_id, "2024-10-01", text)
        for game_id, text in zip((1, 1, 2, 3), "xabc")
    ]
    warehouse = warehouse_with(feature_snapshots=existing_rows)
    upsert_calls = []
    emitted = []
    updates_df = create_snapshots_df(
        spark, *((game_id, "2024-10-01", "a") for game_id in (1, 2, 4))
    )
    upsert = warehouses.upsert
    monkeypatch.setattr(
        warehouses, "upsert", lambda *args: upsert_calls.append(args) or upsert(*args)
    )

    def fail_on_first_call(changes_df):
        emitted.append(values(changes_df, "game_id", "before.feature_json"))
        if len(emitted) == 1:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        warehouse.merge(FEATURE_SNAPSHOTS, updates_df, NOW, fail_on_first_call)
    assert not warehouse.is_written(FEATURE_SNAPSHOTS)
    upsert_calls.clear()
    warehouse.merge(FEATURE_SNAPSHOTS, updates_df, NOW, fail_on_first_call)
    assert len(upsert_calls) == 1 and emitted == [[(2, "b"), (4, None)]] * 2
    history_df = warehouse.history(FEATURE_SNAPSHOTS).filter("created_at IS NOT NULL")
    assert values(history_df, "game_id", "feature_json") == [(2, "a"), (4, "a")]
    change_log_df = spark.read.parquet(
        f"{warehouse.output_dir}/feature_snapshots_changes"
    )
    # The interrupted attempt consumed change number 1.
    assert values(change_log_df, warehouses.CHANGE_NO) == [(2,), (2,)]
