import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from rinkside.llm import bm25
from rinkside.llm.searching import search_routes
from rinkside.llm.wand import PostingLists
from tests.llm.corpus import (
    create_documents_df,
    random_text,
    collect_sorted,
    with_clashing_columns,
)


def brute_force_bm25(rows, queries, k):
    docs = [
        (id_, Counter(re.findall(r"\w+", (text or "").lower()))) for id_, text in rows
    ]
    doc_freqs = Counter(term for _, term_freqs in docs for term in term_freqs)
    mean_length = sum(term_freqs.total() for _, term_freqs in docs) / len(docs)

    def score(terms, term_freqs):
        length_norm = 1.2 * (0.25 + 0.75 * term_freqs.total() / mean_length)
        return math.fsum(
            math.log(1 + (len(docs) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5))
            * (term_freqs[term] * 2.2 / (term_freqs[term] + length_norm))
            for term in terms & term_freqs.keys()
        )

    hits = []
    for query_id, text in queries:
        terms = set(re.findall(r"\w+", (text or "").lower()))
        top_docs = sorted((-score(terms, term_freqs), id_) for id_, term_freqs in docs)[
            :k
        ]
        hits += [
            (query_id, n + 1, id_, -neg_score)
            for n, (neg_score, id_) in enumerate(top_docs)
            if neg_score
        ]
    return hits


def search(spark, rows, queries, k, **options):
    index = bm25.build_index(
        with_clashing_columns(create_documents_df(spark, rows)), **options
    )
    queries_df = with_clashing_columns(
        create_documents_df(spark, queries).toDF("query_id", "text")
    )
    return collect_sorted(bm25.search_top_k(index, queries_df, k))


def assert_same_hits(actual, expected):
    assert [hit[:3] for hit in actual] == [hit[:3] for hit in expected]
    assert [hit[3] for hit in actual] == pytest.approx([hit[3] for hit in expected])


@pytest.mark.parametrize(("terms", "most_read"), [(1, 0.5), (3, 0.5), (40, 0.9)])
def test_pruning_skips_postings_without_changing_results(terms, most_read):
    rng = np.random.default_rng(terms)
    term_probs = 0.9 / np.arange(1, 61)[:, None]
    scores = np.ceil(-np.log(term_probs) * rng.integers(8, 17, (60, 20_000)))
    scores *= rng.random(scores.shape) < term_probs
    term_ids, doc_ids = np.nonzero(scores)
    posting_lists = PostingLists(
        doc_ids, scores[term_ids, doc_ids], np.bincount(term_ids), 20_000
    )

    total_postings = 0
    for _ in range(30):
        query_terms = rng.choice(60, terms, replace=False)
        doc_scores = scores[query_terms].sum(axis=0)
        top_docs = np.argsort(-doc_scores, kind="stable")[:10]
        assert np.array_equal(
            posting_lists.top(query_terms, 10), (top_docs, doc_scores[top_docs])
        )
        total_postings += np.count_nonzero(scores[query_terms])
    assert posting_lists.postings_read < most_read * total_postings


@pytest.mark.parametrize(("copies", "most_read"), [(0, 0.15), (900, 1)])
def test_long_queries_skip_common_term_postings_without_losing_hits(copies, most_read):
    rng = np.random.default_rng(copies)
    term_probs = np.minimum(12 / np.arange(1, 1501)[:, None], 0.95)
    scores = np.ceil(-np.log(term_probs) * rng.integers(800, 1700, (1500, 4000)))
    scores *= rng.random(scores.shape) < term_probs
    scores[:, :copies] = scores[:, :1]
    term_ids, doc_ids = np.nonzero(scores)
    posting_lists = PostingLists(
        doc_ids, scores[term_ids, doc_ids], np.bincount(term_ids), 4000
    )

    total_postings = 0
    for query_doc_id in range(0, 4000, 200):
        query_terms = np.flatnonzero(scores[:, query_doc_id])
        doc_scores = scores[query_terms].sum(axis=0)
        top_docs = np.argsort(-doc_scores, kind="stable")[:10]
        for threshold in (
            0,
            doc_scores[top_docs[4]] - 1,
            doc_scores[top_docs[4]],
            doc_scores.max(),
        ):
            expected = top_docs[doc_scores[top_docs] > threshold]
            assert np.array_equal(
                posting_lists.top(query_terms, 10, threshold),
                (expected, doc_scores[expected]),
            )
            total_postings += np.count_nonzero(scores[query_terms])
    assert posting_lists.postings_read < most_read * total_postings


def test_results_match_brute_force_regardless_of_sharding(spark, monkeypatch):
    rng = random.Random(1)
    duplicate_text = random_text(rng, 4)
    rows = [
        (n, duplicate_text if n % 3 == 2 else random_text(rng, rng.randint(1, 9)))
        for n in range(2400)
    ]
    queries = [*rows[:12], (50, "BA"), (51, "ba, ce; ba")]
    actual = search(spark, rows, queries, 10)
    assert_same_hits(actual, brute_force_bm25(rows, queries, 10))
    monkeypatch.setattr(bm25, "BLOCK_TERMS", 200)
    assert search(spark, rows, queries, 10, shard_postings=1) == actual


def test_rare_term_queries_prune_shards_without_losing_hits(spark, monkeypatch):
    rng = random.Random(3)
    rows = [
        (n, random_text(rng, rng.randint(1, 6)) + f" name{n // 4}" * rng.randint(1, 3))
        for n in range(800)
    ]
    most_common = Counter(
        re.findall(r"\w+", " ".join(text for _, text in rows).lower())
    ).most_common(1)
    queries = [
        (n, f"name{n} {most_common[0][0]}" if n % 2 else f"name{n}") for n in range(60)
    ]
    index = bm25.build_index(create_documents_df(spark, rows).repartition(16))
    shard_visits = []

    def search_routes_spy(shards, routes, *args):
        shard_visits.extend(routes.select("query_id", "shard").distinct().collect())
        return search_routes(shards, routes, *args)

    monkeypatch.setattr(bm25, "search_routes", search_routes_spy)
    queries_df = create_documents_df(spark, queries).toDF("query_id", "text")
    assert_same_hits(
        collect_sorted(bm25.search_top_k(index, queries_df, 2)),
        brute_force_bm25(rows, queries, 2),
    )
    shards_per_query = Counter(query_id for query_id, _ in shard_visits)
    assert len(shards_per_query) >= 25 and max(shards_per_query.values()) <= 4
    assert any(query_id % 2 for query_id in shards_per_query)


def test_handles_edge_case_documents_and_queries(spark):
    long_text = random_text(random.Random(2), 20_000) + " puck"
    rows = [
        (1, None),
        (2, ""),
        (3, "Puck, ice"),
        (3, "Puck, ice"),
        (4, "ÉTÉ—中文 ice"),
        (5, long_text),
    ]
    queries = [
        (1, None),
        (2, "?!"),
        (3, "unheard"),
        (4, "puck"),
        (5, "été ice"),
        (6, long_text),
    ]
    split_queries = [
        *queries[:4],
        (5, "été"),
        (5, "ice"),
        (5, "ice"),
        queries[5],
        (None, "puck"),
    ]
    actual = search(spark, [*rows, (None, "puck")], split_queries, 5)
    assert_same_hits(actual, brute_force_bm25(rows, queries, 5))
    assert search(spark, [], queries[:4], 5) == search(spark, rows[:4], [], 5) == []
    assert search(spark, rows[:2], queries[:4], 5) == []
