import logging
import random

import pytest

from rinkside.llm import chosen_path, tiles
from rinkside.llm.chosen_path import SearchConfig
from rinkside.llm.components import connected_components
from rinkside.llm.jaccard import drop_near_duplicates, jaccard_classes
from rinkside.session import create_local_df
from tests.llm.corpus import (
    create_documents_df,
    replace_random_words,
    random_text,
    collect_sorted,
    with_clashing_columns,
    random_words,
)


def shingles(text):
    words = text.lower().split()
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def brute_force_jaccard(texts):
    """Return each text's index, class ID and link count using an all-pairs comparison."""
    shingle_sets = list(map(shingles, texts))
    neighbours = [
        [
            n
            for n, right in enumerate(shingle_sets)
            if 5 * len(left & right) >= 4 * len(left | right)
        ]
        for left in shingle_sets
    ]
    classes = list(range(len(texts)))
    while classes != (
        updated := [min(classes[n] for n in adjacent) for adjacent in neighbours]
    ):
        classes = updated
    return [(n, classes[n], len(neighbours[n]) - 1) for n in range(len(texts))]


def test_classes_and_links_match_brute_force(spark, monkeypatch, caplog):
    """Use small limits to force deep splits, a second search round, dense buckets and many tiles."""
    monkeypatch.setattr(tiles, "BLOCK_TEXTS", 16)
    monkeypatch.setattr(chosen_path, "EXPECTED_DEPTH", 1)
    caplog.set_level(logging.INFO, "rinkside")
    rng = random.Random(1)
    texts, hot_text, shared_prefix = (
        [random_text(rng, 10) for _ in range(60)],
        random_text(rng, 20),
        random_text(rng, 3),
    )
    texts += [replace_random_words(rng, text, rng.randrange(5)) for text in texts[:40]]
    texts += [replace_random_words(rng, hot_text, rng.randrange(4)) for _ in range(130)]
    texts += [f"{shared_prefix} {random_text(rng, 8)}" for _ in range(120)]
    for _ in range(30):
        texts.append(replace_random_words(rng, texts[-1], 2))
    rng.shuffle(texts)

    result_df = jaccard_classes(
        create_documents_df(spark, enumerate(texts)), SearchConfig(bucket_limit=40)
    )
    assert collect_sorted(result_df) == brute_force_jaccard(texts)
    assert caplog.text.count("recall") > 1


def test_links_large_near_duplicate_cluster_without_pairwise_comparison(
    spark, monkeypatch
):
    rng = random.Random(5)
    build_tiles = tiles._tiles
    tile_row_counts = []
    base_text = random_text(rng, 12)
    texts = [f"{base_text} no{n // 2}" for n in range(6000)] + [
        random_text(rng, 3) for _ in range(100)
    ]
    texts.append(replace_random_words(rng, base_text, 2))

    def tiles_spy(*dfs):
        tile_row_counts.append(build_tiles(*dfs).count())
        return build_tiles(*dfs)

    monkeypatch.setattr(tiles, "_tiles", tiles_spy)
    actual = collect_sorted(
        jaccard_classes(create_documents_df(spark, enumerate(texts)))
    )
    assert actual == [
        (n, n, 0) if 6000 <= n < 6100 else (n, 0, 6000) for n in range(6101)
    ]
    assert tile_row_counts[0] < 2 * 3000


def test_compares_cell_with_many_groups_without_collect_aggregates(spark, capsys):
    """Each text shares a cell with its neighbour, and all share another with a higher leader ID."""
    rng = random.Random(6)
    originals = [random_text(rng, 10) for _ in range(7)]
    texts = [
        replace_random_words(rng, originals[n % 7], rng.randrange(4))
        for n in range(120)
    ]
    memberships = [(n, leader) for n in range(120) for leader in (n - n % 2, 500)]
    cells = create_local_df(spark, memberships, "text_id bigint, leader bigint")
    texts_df = create_local_df(
        spark,
        [(n, 1, len(shingles(text)), text) for n, text in enumerate(texts)],
        "text_id bigint, copies bigint, shingles bigint, text string",
    )
    links = tiles.compute_exact_links(cells, texts_df, 0.8, 5)
    expected = [(n, count) for n, _, count in brute_force_jaccard(texts) if count]
    assert collect_sorted(links.groupBy("text_id").sum("links")) == expected
    links.explain()
    assert "collect_" not in capsys.readouterr().out


def test_meets_target_recall_at_similarity_threshold(spark):
    rng, texts = random.Random(2), []
    for i in range(600):
        words = random_words(rng, 54)
        texts += [" ".join(words), " ".join(words[: 44 if i < 500 else 43])]
    result_df = jaccard_classes(
        create_documents_df(spark, enumerate(texts)), SearchConfig(recall=0.95)
    )
    linked_ids = [doc_id for doc_id, _, links in collect_sorted(result_df) if links]
    assert len(linked_ids) >= 0.95 * 1000
    assert max(linked_ids) < 1000


def test_recall_bound_decreases_with_depth_and_increases_with_runs():
    config = SearchConfig()
    assert config.recall_after([]) == 0
    assert config.recall_after([1]) == pytest.approx(0.75 * 0.8 + 0.25 * 0.96, abs=1e-3)
    assert (
        config.recall_after([9])
        < config.recall_after([3])
        < config.recall_after([3, 3])
        < 1
    )
    with pytest.raises(ValueError):
        SearchConfig(recall=1)


def test_handles_edge_case_rows(spark):
    rng = random.Random(3)
    text = random_text(rng, 10)
    long_text = random_text(rng, 20_000)
    cases = [
        (None, "nobody else", None, 0),
        (None, text, 4, 3),
        (1, None, 1, 2),
        (2, "", 1, 2),
        (3, " \n", 1, 2),
        (4, "same id", 4, 0),
        (4, text, 4, 3),
        (4, text, 4, 3),
        (5, text.upper().replace(" ", "\n"), 4, 3),
        (6, long_text, 6, 1),
        (7, replace_random_words(rng, long_text, 500), 6, 1),
        (8, long_text[: len(long_text) // 2], 8, 0),
    ]
    docs = with_clashing_columns(
        create_documents_df(spark, (case[:2] for case in cases))
    )
    assert collect_sorted(jaccard_classes(docs)) == [
        (id_, *result) for id_, _, *result in cases
    ]
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert set(collect_sorted(deduped_df, "doc_id", "text")) == {
        cases[n][:2] for n in (0, 2, 5, 6, 9, 11)
    }
    assert deduped_df.count() == 6


def test_empty_input_produces_no_classes(spark):
    assert jaccard_classes(create_documents_df(spark, [])).collect() == []


def test_connected_components_handles_chains_stars_and_self_loops(spark):
    rng = random.Random(4)
    chain = rng.sample(range(-50, 50), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 400)),
        (900, 900),
    ]
    roots = connected_components(
        create_local_df(spark, edges * 2, "a bigint, b bigint")
    )
    expected = [(node, -50) for node in range(-49, 50)]
    assert collect_sorted(roots) == expected + [
        (node, 100) for node in [*range(101, 400), 500]
    ]
