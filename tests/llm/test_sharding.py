import re
import struct
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from rinkside.llm import sharding
from rinkside.llm.sharding import (
    TABLE_SLOTS,
    build_slot_table,
    with_shard,
    write_shards,
)
from tests.llm.corpus import create_documents_df, collect_sorted, with_clashing_columns


def test_assigns_slots_round_robin_in_preference_order(monkeypatch):
    preferences = {
        0: [3, 0, 4, 1, 5, 2, 6],
        1: [0, 2, 4, 6, 1, 3, 5],
        2: [3, 4, 5, 6, 0, 1, 2],
    }
    monkeypatch.setattr(
        sharding, "_preferences", lambda shard, _: iter(preferences[shard])
    )
    assert build_slot_table([2, 0, 1], 7) == [1, 0, 1, 0, 2, 2, 0]


@pytest.mark.parametrize(
    ("shards", "slots"), [([4], 2), ([9, 2, 5], 13), (range(17), 211)]
)
def test_slot_table_matches_full_permutation_reference(shards, slots):
    preferences, expected = {}, [None] * slots
    for shard in sorted(shards):
        offset, step = struct.unpack(">QQ", sha256(str(shard).encode()).digest()[:16])
        preferences[shard] = [
            (offset + n * (step % (slots - 1) + 1)) % slots for n in range(slots)
        ]
        assert sorted(preferences[shard]) == list(range(slots))
    while None in expected:
        for shard, permutation in preferences.items():
            if free_slots := [slot for slot in permutation if expected[slot] is None]:
                expected[free_slots[0]] = shard
    assert build_slot_table(shards, slots) == expected


def test_slots_are_balanced_across_shards():
    assert set(Counter(build_slot_table(range(100))).values()) == {655, 656}


def test_removing_shard_reassigns_few_slots_among_remaining_shards():
    before = build_slot_table(range(100))
    after = build_slot_table(set(range(100)) - {37})
    n_reassigned = sum(
        old != new for old, new in zip(before, after, strict=True) if old != 37
    )
    assert 37 not in after
    assert n_reassigned < 0.01 * TABLE_SLOTS


@pytest.mark.parametrize(
    ("shards", "slots"), [(3, 9), (3, 1), (0, 7), (8, 7), (3, 2**31 - 1)]
)
def test_rejects_invalid_shard_or_slot_counts(shards, slots):
    with pytest.raises(ValueError):
        build_slot_table(range(shards), slots)


def test_assigns_rows_to_shards_by_hash_slot(spark, tmp_path):
    rows = [(n, "text") for n in range(2000)] + [
        (5, "x" * 10**6),
        (5, ""),
        (None, None),
    ] * 2
    docs_df = with_clashing_columns(create_documents_df(spark, rows))
    sharded_df = with_shard(docs_df, F.col("doc_id"), range(4), slots=401)
    assert sharded_df.columns == docs_df.columns

    table = build_slot_table(range(4), 401)
    slot_col = F.pmod(F.xxhash64("doc_id"), F.lit(401))
    actual = sharded_df.select(slot_col, "shard", "slot").collect()
    assert len(actual) == len(rows)
    assert all(
        (shard, passthrough) == (table[slot], "mine")
        for slot, shard, passthrough in actual
    )
    assert all(
        420 < size < 580 for size in Counter(shard for _, shard, _ in actual).values()
    )

    write_shards(sharded_df.select("doc_id", "shard"), path := str(tmp_path / "shards"))
    assert collect_sorted(spark.read.parquet(path)) == collect_sorted(
        sharded_df, "doc_id", "shard"
    )
    assert (
        with_shard(create_documents_df(spark, []), F.col("doc_id"), [1]).collect() == []
    )


def test_shard_assignment_uses_broadcast_join_without_udf_or_shuffle(spark, capsys):
    with_shard(spark.range(10), F.col("id"), range(3)).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan
    assert not re.search("Python|Arrow|RDD|partitioning", plan)
