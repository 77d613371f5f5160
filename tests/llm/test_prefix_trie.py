"""Tests for building prefix tries from synthetic conversations."""

import random

import pytest

from rinkside.llm import prefix_trie
from rinkside.llm.prefix_trie import build_trie
from rinkside.llm.turns import number_turns
from rinkside.session import create_local_df
from tests.llm.corpus import collect_sorted, with_clashing_columns
from tests.llm.dialogues import (
    create_conversations_df,
    digest,
    group_sorted_turns,
    random_turns,
    expected_trie_nodes,
)

NODE_COLUMNS = (
    "conv_id depth parent_conv_id n_convs n_children n_leaves saved_chars".split()
)


@pytest.mark.parametrize(("block_turns", "segment_turns"), [(2, 7), (8, 1024)])
def test_nodes_match_reference_trie(
    spark, many_partitions, monkeypatch, block_turns, segment_turns
):
    monkeypatch.setattr(prefix_trie, "BAND_BLOCKS", 3)
    monkeypatch.setattr(prefix_trie, "RUN_BITS", 3)
    rng = random.Random(1)
    convs = {-5: [(n, "user", f"Step {n % 3}") for n in range(90)]}
    for conv_id in range(-4, 140):
        prefix = rng.choice([convs[-5], *convs.values()])[
            : rng.choice([0, 2, 8, 16, 41, 99])
        ]
        suffix = random_turns(rng, conv_id, rng.choice([0, 0, 1, 3]))
        convs[conv_id] = prefix + [
            (n and n + len(prefix), *message) for _, n, *message in suffix
        ]
    convs[200] = convs[201] = [(0, "a", "b" + "😀" * 100_000)] * 2
    convs[202] = [(0, "ab", "😀" * 100_000)]
    rows = [(conv_id, *turn) for conv_id, turns in convs.items() for turn in turns]
    rows.append((None, 0, "user", "Whose?"))

    turns_df = number_turns(
        create_conversations_df(spark, rows), segment_turns
    ).together()
    conv_ids_df = create_local_df(
        spark, [(conv_id,) for conv_id in [*convs, None]], "conv_id bigint"
    )
    trie = build_trie(with_clashing_columns(turns_df), conv_ids_df, block_turns)
    nodes_df = trie.nodes.join(trie.end_digests(), "node_id", "left").fillna(digest(""))
    sorted_turns = group_sorted_turns(rows)
    paths = {conv_id: [turn[1:] for turn in sorted_turns[conv_id]] for conv_id in convs}
    assert collect_sorted(
        nodes_df, *NODE_COLUMNS, "ends_sha256"
    ) == expected_trie_nodes(paths)


def test_conversations_with_common_prefix_share_nodes(spark):
    convs = {1: ["Hi", "Yes"], 2: ["Hi", "No"], 3: ["Hi"]}
    rows = [
        (n, turn, "user", text)
        for n, texts in convs.items()
        for turn, text in enumerate(texts)
    ]
    turns_df = number_turns(create_conversations_df(spark, rows)).together()
    assert collect_sorted(
        build_trie(turns_df).with_last_turns(turns_df), *NODE_COLUMNS, "text"
    ) == [
        (1, 0, None, 3, 1, 2, 4, None),
        (1, 1, 1, 3, 2, 2, 4, "Hi"),
        (1, 2, 1, 1, 0, 1, 0, "Yes"),
        (2, 2, 1, 1, 0, 1, 0, "No"),
    ]


def test_empty_input_produces_no_nodes(spark):
    trie = build_trie(number_turns(create_conversations_df(spark, [])).together())
    assert trie.nodes.collect() == trie.end_digests().collect() == []
