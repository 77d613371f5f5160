"""Tests for the built-in queries and the pipeline, using sample tables and edge-case rows."""

import html
import random
import re
import struct
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from rinkside.llm import queries, recipe, sql
from rinkside.session import create_local_df, materialize
from tests.comparing import assert_matches_sql
from tests.llm.corpus import (
    create_documents_df,
    replace_random_words,
    random_text,
    collect_sorted,
    with_clashing_columns,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.fixture(scope="module")
def sample_dir(test_data):
    return str(test_data / "sf0.01")


def column_by_id(sample_dir, table, id_col, value_col):
    columns = pq.read_table(f"{sample_dir}/{table}.parquet").to_pydict()
    return dict(zip(columns[id_col], columns[value_col], strict=True))


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.near_duplicate_classes, sql.NEAR_DUPLICATE_CLASSES),
        (queries.best_matching_documents, sql.BEST_MATCHES),
    ],
    ids=["near duplicates", "best matches"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    assert_matches_sql(query(spark, sample_dir), statement, sample_dir)


def test_pack_documents_preserves_tokens_with_minimal_padding(spark, sample_dir):
    tokenizer = Tokenizer.from_file(recipe.tokenizer_path(recipe.PACKING_TOKENIZER))
    expected = []
    for doc_id, text in sorted(
        column_by_id(sample_dir, "documents", "doc_id", "text").items()
    ):
        token_ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for start in range(0, len(token_ids), 2048):
            piece = token_ids[start : start + 2048]
            checksum = zlib.crc32(struct.pack(f"<{len(piece)}I", *piece))
            expected.append((doc_id, start, len(piece), checksum))
    packed_df = queries.pack_documents(spark, sample_dir)
    assert (
        collect_sorted(packed_df, "doc_id", "start", "length", "ids_crc32") == expected
    )
    min_sequences = sum(length for _, _, length, _ in expected) / 2048
    assert (
        packed_df.select("sequence_id").distinct().count() <= 1.01 * min_sequences + 1
    )


def test_nearest_embeddings_meets_recall_target(spark, sample_dir):
    vectors = column_by_id(sample_dir, "embeddings", "vec_id", "embedding")
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))

    def rank_by_similarity(query_id):
        return ids[np.argsort(-matrix @ vectors[query_id])]

    expected = {
        (query_id, vec_id)
        for query_id in ids[ids % 20 == 0]
        for vec_id in [n for n in rank_by_similarity(query_id) if n != query_id][:20]
    }
    actual = collect_sorted(
        queries.nearest_embeddings(spark, sample_dir), "query_id", "vec_id"
    )
    assert len(actual) == len(expected)
    assert len(expected.intersection(actual)) >= 0.95 * len(expected)


def test_page_articles_extracts_only_article_text(spark, sample_dir):
    expected = []
    for page_id, page in sorted(
        column_by_id(sample_dir, "pages", "page_id", "html").items()
    ):
        parts = re.split(
            "<[^>]*>", page.partition("<article>")[2].partition("</article>")[0]
        )
        text = "\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        expected.append((page_id, text, len(text)))
    articles_df = queries.page_articles(spark, sample_dir)
    assert collect_sorted(articles_df, "page_id", "text", "n_chars") == expected


def test_quality_scores_predict_held_out_labels(spark, sample_dir):
    labels = column_by_id(sample_dir, "labels", "doc_id", "quality")
    rows = queries.quality_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    confusion = Counter(
        (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    for label in (0, 1):
        assert confusion[label, label] >= 9 * confusion[label, 1 - label]


def test_mixture_weights_languages_by_sqrt_token_count(spark, sample_dir):
    draws = queries.mixture_draws(spark, sample_dir).toPandas()
    weights = np.sqrt(draws.groupby("lang").tokens.sum())
    shares = (draws.tokens * draws.probability).groupby(
        draws.lang
    ).sum() / draws.tokens.sum()
    assert shares.to_dict() == pytest.approx(
        (0.5 * weights / weights.sum()).to_dict(), rel=1e-3
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.texts_without_repeats,
        queries.shard_documents,
        queries.document_token_counts,
    ],
)
def test_query_returns_one_row_per_document(spark, sample_dir, query):
    ids = sorted(column_by_id(sample_dir, "documents", "doc_id", "text"))
    assert collect_sorted(query(spark, sample_dir), "doc_id") == [
        (doc_id,) for doc_id in ids
    ]


def test_pipeline_stages_handle_edge_cases_and_extra_columns(spark, tmp_path):
    rng = random.Random(1)
    texts, passage = [random_text(rng, 15) for _ in range(200)], random_text(rng, 7)
    original = texts[11]
    texts[10:12] = f"{texts[10]} {passage}", f"{passage} {original}"
    texts += [
        texts[0],
        replace_random_words(rng, texts[1], 1),
        None,
        "",
        random_text(rng, 3000),
    ]
    # Synthetic low-quality documents.
    texts += [" | ".join(random_text(rng, 9).upper().split()) for _ in range(40)]
    langs = ("en", "en", "de", None)
    sources = ("hot", "hot", "hot", "cold", None)
    rows = [
        (n, t, langs[n % 4], sources[n % 5], t and len(t) or None)
        for n, t in enumerate(texts)
    ]
    rows += [rows[5], (None, random_text(rng, 15), None, None, None)]
    labels_df = create_local_df(
        spark, [(n, 1) for n in range(150)], "doc_id bigint, quality int"
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))

    stage_dfs = [with_clashing_columns(create_local_df(spark, rows, DOCUMENTS_SCHEMA))]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], str(tmp_path))))
    docs_df, filtered_df, deduped_df, cleaned_df, mixed_df, packed_df = stage_dfs
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])

    def collect_ids(df):
        return [doc_id for (doc_id,) in collect_sorted(df, "doc_id")]

    assert collect_ids(filtered_df) == [None, *sorted([5, *range(202), 204])]
    assert (
        collect_ids(deduped_df) == collect_ids(cleaned_df) == [None, *range(200), 204]
    )
    diff_df = cleaned_df.where("doc_id IS NOT NULL").exceptAll(deduped_df)
    assert collect_sorted(diff_df, "doc_id", "text", "n_chars") == [
        (11, original, len(original))
    ]
    assert mixed_df.exceptAll(cleaned_df).isEmpty() and 60 < mixed_df.count() < 190
    assert collect_ids(packed_df.where(F.col("piece") == 0)) == collect_ids(mixed_df)


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        (corpus_pipeline.deduplicate, [1, 4]),
        (corpus_pipeline.remove_repeats, [4]),
        (corpus_pipeline.pack, [None, 1, 1, 2, 3, 4]),
    ],
)
def test_standalone_stage_handles_null_and_empty_texts(spark, stage, kept):
    rows = [(None, None), (1, None), (1, None), (2, ""), (3, " \n"), (4, "Some words.")]
    result_df = stage(
        spark, docs_df := with_clashing_columns(create_documents_df(spark, rows)), ""
    )
    assert collect_sorted(result_df, "doc_id") == [(doc_id,) for doc_id in kept]
    assert stage is corpus_pipeline.pack or result_df.dtypes == docs_df.dtypes


def test_mix_sources_samples_half_of_tokens_with_null_and_empty_texts(spark):
    rows = [(n, [None, "", "word"][n % 3], None, None, None) for n in range(300)]
    sampled = collect_sorted(
        corpus_pipeline.mix_sources(
            spark, create_local_df(spark, rows, DOCUMENTS_SCHEMA), ""
        )
    )
    assert set(sampled) < set(rows)
    assert 35 < sum(text == "word" for _, text, *_ in sampled) < 65


@pytest.mark.parametrize("text", ["NULL", "X'61FF62'"], ids=["null", "not UTF-8"])
def test_counts_and_packs_single_null_or_invalid_utf8_text(spark, tmp_path, text):
    docs_df = spark.sql(f"SELECT 1L AS doc_id, CAST({text} AS string) AS text")
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    for query in (queries.document_token_counts, queries.pack_documents):
        assert len(query(spark, str(tmp_path)).collect()) == 1


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    for name, schema in (
        ("documents", DOCUMENTS_SCHEMA),
        ("labels", "doc_id bigint, quality int"),
    ):
        create_local_df(spark, [], schema).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect() == []
