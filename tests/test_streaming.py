"""Test that streaming matches batch regardless of ordering, batching, duplicates and restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rinkside.defaults import NOW
from rinkside.ingest.standings import pack_standings
from rinkside.sources.warehouse import Warehouse
from rinkside.streaming import scores, settle, sql, standings
from tests.league import at, game, standing, values


def delete_last_commit(warehouse):
    """Simulate a stream stopping just before it commits its last micro-batch to the checkpoint."""
    (commits_dir,) = Path(warehouse.output_dir).glob("stream_progress/*/commits")
    last_commit = max(commits_dir.glob("[0-9]*"))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.fixture
def source(test_data):
    return test_data / "sf0.001"


@pytest.fixture
def deliver(source, warehouse_with):
    """Stream a table as three shuffled, overlapping files, restarting before the last one."""

    def read_rows(table_name):
        return pq.read_table(source / f"{table_name}.parquet").to_pylist()

    def run(stream, table_name, static_tables=(), with_duplicates=True):
        rows = read_rows(table_name)
        random.Random(1).shuffle(rows)
        warehouse_with(
            **{table: read_rows(table) for table in static_tables},
            **{table_name: rows[0::3]},
        )
        warehouse = warehouse_with(**{table_name: rows[1::3]})
        stream(warehouse)
        delete_last_commit(warehouse)
        restarted = warehouse_with(
            **{table_name: rows[2::3] + (rows[::4] if with_duplicates else [])}
        )
        stream(restarted)
        return restarted

    return run


def test_keyed_state_emits_only_changed_teams(warehouse_with, monkeypatch):
    merged_batches = []
    monkeypatch.setattr(Warehouse, "read", lambda *_: pytest.fail("a table was read"))
    monkeypatch.setattr(
        Warehouse, "merge", lambda *args: merged_batches.append(args[-1].collect())
    )
    first_batch = [
        standing(team_id, "2024-10-05", points=1) for team_id in (1, 2, 3, 4)
    ]
    second_batch = [
        first_batch[0],
        standing(2, "2024-10-04", points=2),
        standing(3, "2024-10-05", points=3),
    ]
    for rows in (first_batch, second_batch):
        standings.follow_current_standings(warehouse := warehouse_with(team_stats=rows))
    delete_last_commit(warehouse)
    standings.follow_current_standings(warehouse)
    assert [[row.points for row in batch] for batch in merged_batches] == [
        [1, 1, 1, 1],
        [3],
        [3],
    ]


def test_standings_correction_rebuilds_only_dependent_snapshots(warehouse_with):
    start_dates = {
        1: "2024-10-01",
        2: "2024-10-03",
        3: "2024-10-12",
        4: "2024-10-25",
        5: "2024-12-01",
    }
    warehouse = warehouse_with(
        games=[game(id_, start) for id_, start in start_dates.items()],
        team_stats=[standing(1, "2024-10-02"), standing(1, "2024-10-10")],
    )
    standings.follow_snapshots(warehouse, lambda: at("2025-01-01"))
    warehouse_with(team_stats=[standing(1, "2024-10-02", created_at=at("2025-01-15"))])
    standings.follow_snapshots(warehouse, lambda: NOW)
    snapshots = values(
        warehouse.read(standings.LIVE_SNAPSHOTS), "game_id", "created_at"
    )
    assert [game_id for game_id, created_at in snapshots if created_at == NOW] == [2, 4]
    assert len(snapshots) == 5
