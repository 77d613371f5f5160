import math

import numpy as np
import pytest

from rinkside.llm import neighbours
from rinkside.llm.hnsw import DEGREE, NO_NODE, Graph
from rinkside.llm.neighbours import (
    build_index,
    find_exact_nearest,
    measure_recall,
    find_nearest,
)
from rinkside.llm.searching import search_routes
from rinkside.session import create_local_df
from tests.llm.corpus import collect_sorted, with_clashing_columns


def create_vectors_df(spark, rows):
    return create_local_df(
        spark, rows, "vec_id bigint, embedding array<float>"
    ).repartition(3)


def brute_force_neighbours(matrix, query_ids, k):
    hits = []
    for query_id in query_ids:
        scores = (matrix.astype(float) * matrix[query_id]).sum(axis=1)
        top_k = [
            n for n in np.argsort(-scores, kind="stable").tolist() if n != query_id
        ][:k]
        hits += [
            (query_id, rank, n, scores[n]) for rank, n in enumerate(top_k, start=1)
        ]
    return hits


def test_hnsw_has_nested_layers_and_high_recall_with_narrow_beam():
    points = np.random.default_rng(1).standard_normal((3100, 12), np.float32)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    graph = Graph.build(points[:3000])
    queries = points[3000:]
    assert [layer.shape for layer in graph.layers] == [
        (11, DEGREE),
        (187, DEGREE),
        (3000, DEGREE),
    ]
    for layer in graph.layers:
        assert layer.max() < len(layer)
        for node, row in enumerate(layer.tolist()):
            adjacent = [neighbour for neighbour in row if neighbour != NO_NODE]
            assert (
                adjacent
                and node not in adjacent
                and len(set(adjacent)) == len(adjacent)
            )

    expected = np.argsort(-(queries @ graph.points.T), axis=1)[:, :10, None]
    assert (expected == graph.search(queries, 20)[:, None]).any(axis=2).mean() > 0.98


def test_recall_with_varying_norms_and_heavily_duplicated_vector(spark, tmp_path):
    rng = np.random.default_rng(2)
    matrix = (
        rng.standard_normal((6000, 32)) * rng.lognormal(0, 0.5, (6000, 1))
    ).astype("f4")
    matrix[::3] = 3 * matrix[0]
    vectors = create_vectors_df(spark, enumerate(matrix.tolist()))
    queries = vectors.filter("vec_id % 50 = 0")
    expected = brute_force_neighbours(matrix, range(0, 6000, 50), 20)
    build_index(vectors).write.parquet(path := str(tmp_path / "index"))
    index = spark.read.parquet(path)

    actual = collect_sorted(find_nearest(index, queries, 20))
    assert [hit[:2] for hit in actual] == [hit[:2] for hit in expected]
    assert actual == sorted(actual, key=lambda hit: (hit[0], -hit[3], hit[2]))
    true_positives = {(q, *hit) for q, _, *hit in actual} & {
        (q, *hit) for q, _, *hit in expected
    }
    recall = len(true_positives) / len(expected)
    assert recall >= 0.95
    assert collect_sorted(find_exact_nearest(index, queries, 20)) == expected
    assert measure_recall(index, queries, 20) == pytest.approx(recall)


def test_recall_with_nearly_identical_vectors(spark):
    rng = np.random.default_rng(3)
    matrix = (1 + 1e-6 * rng.standard_normal((3000, 16))).astype("f4")
    vectors = create_vectors_df(spark, enumerate(matrix.tolist()))
    actual = collect_sorted(
        find_nearest(build_index(vectors), vectors.filter("vec_id < 10"), 20)
    )
    expected = brute_force_neighbours(matrix, range(10), 20)
    assert len(
        {hit[::2] for hit in actual} & {hit[::2] for hit in expected}
    ) >= 0.9 * len(expected)


def test_recall_when_easy_queries_have_lowest_ids(spark):
    rng = np.random.default_rng(4)
    matrix = (1 + 1e-6 * rng.standard_normal((3000, 16))).astype("f4")
    matrix[:600] = rng.standard_normal((600, 16)) - 1
    vectors = create_vectors_df(spark, enumerate(matrix.tolist()))
    queries = vectors.filter("vec_id < 60 OR vec_id BETWEEN 600 AND 699")
    actual = collect_sorted(find_nearest(build_index(vectors), queries, 20))
    expected = brute_force_neighbours(matrix, range(600, 700), 20)
    assert len(
        {hit[::2] for hit in actual} & {hit[::2] for hit in expected}
    ) >= 0.9 * len(expected)


def test_routes_queries_only_to_nearby_shards(spark, monkeypatch):
    rng = np.random.default_rng(5)
    centroids = rng.standard_normal((40, 24))
    matrix = (
        centroids[rng.integers(40, size=6000)] + rng.normal(0, 0.2, (6000, 24))
    ).astype("f4")
    vectors = create_vectors_df(spark, enumerate(matrix.tolist()))
    index = build_index(vectors, shard_numbers=30_000)
    route_counts = []

    def search_routes_spy(shards, routes, *args):
        route_counts.append(routes.count())
        return search_routes(shards, routes, *args)

    monkeypatch.setattr(neighbours, "search_routes", search_routes_spy)
    hits = find_nearest(index, vectors.filter("vec_id % 5 = 0"), 20)
    actual = collect_sorted(hits)
    expected = brute_force_neighbours(matrix, range(0, 6000, 5), 20)
    assert [hit[:2] for hit in actual] == [hit[:2] for hit in expected]
    assert len(
        {hit[::2] for hit in actual} & {hit[::2] for hit in expected}
    ) >= 0.95 * len(expected)
    assert route_counts[0] < 0.2 * 1200 * index.count()
    assert (
        "CartesianProduct" not in hits._jdf.queryExecution().executedPlan().toString()
    )


def test_splits_oversized_cell_and_returns_k_neighbours_for_outlier_query(
    spark, monkeypatch
):
    rng = np.random.default_rng(6)
    matrix = np.zeros((1500, 4), "f4")
    matrix[:, 0] = rng.uniform(1, 2, 1500)
    matrix[0] = [-1, 1, 0, 0]
    vectors = create_vectors_df(spark, enumerate(matrix.tolist()))
    index = build_index(vectors)
    assert max(len(row.ids) for row in index.select("ids").collect()) < 350

    monkeypatch.setattr(neighbours, "BLOCK_NUMBERS", 400)
    actual = collect_sorted(find_nearest(index, vectors.filter("vec_id % 5 = 0"), 20))
    assert actual == brute_force_neighbours(matrix, range(0, 1500, 5), 20)


def test_handles_edge_case_rows(spark):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [-math.inf, 1.0]]
    valid = [
        [1.0, 0.0],
        [2.0, 5.0],
        [2.0, -5.0],
        [-3.0, 0.0],
        [1.0, 1.0, 1.0],
        [2.0, 2.0, 2.0],
    ]
    rows = [*enumerate(valid + invalid), (1, valid[1]), (None, [9.0, 9.0])]
    vectors = with_clashing_columns(create_vectors_df(spark, rows))
    index = build_index(vectors)
    assert collect_sorted(
        find_nearest(index, vectors.filter("vec_id NOT IN (1, 2, 3, 5)"), 20)
    ) == [
        (0, 1, 1, 2.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, -3.0),
        (4, 1, 5, 6.0),
    ]
    empty_df = create_vectors_df(spark, [])
    assert find_nearest(index, empty_df, 20).collect() == []
    assert find_nearest(build_index(empty_df), vectors, 20).collect() == []
    duplicates_index = build_index(create_vectors_df(spark, [(7, [3.0, 1.0])] * 50_000))
    assert collect_sorted(
        find_nearest(duplicates_index, vectors.filter("vec_id = 0"), 20)
    ) == [(0, 1, 7, 3.0)]
