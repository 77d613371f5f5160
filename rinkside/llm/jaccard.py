"""Near-duplicate clustering using a Jaccard similarity self-join on word shingles.

Exact duplicates are collapsed first. Chosen Path search then groups candidate texts into cells,
which are compared exactly in tiles. Clusters are the connected components of the resulting links.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkside.llm.arrays import as_binary
from rinkside.llm.batches import Columns, map_texts
from rinkside.llm.chosen_path import SearchConfig, find_cells
from rinkside.llm.components import connected_components
from rinkside.llm.frames import (
    MAX_DOC_ID,
    wrap_rows_in_struct,
    doc_keys,
    doc_order,
    aggregate_by_key,
    text_hash,
    sanitize_text,
)
from rinkside.llm.shingles import compute_minhash_signatures, hash_shingles
from rinkside.llm.tiles import compute_exact_links
from rinkside.session import broadcast_if_small, materialize

SHINGLE_WORDS = 5
SAMPLES_SCHEMA = (
    "doc_order bigint, text_id bigint, shingles bigint, tokens binary, sketch binary"
)


def jaccard_classes(
    docs_df: DataFrame,
    config: SearchConfig = SearchConfig(),
    shingle_size: int = SHINGLE_WORDS,
) -> DataFrame:
    """Cluster near-duplicates and return `doc_id`, `class_id` and `n_links` for each document.

    Two documents are linked if their shingle sets have a Jaccard similarity of at least
    `config.threshold`. Every link is verified exactly, and each is found with probability at least
    `config.recall`. `n_links` counts a document's links, including those to exact duplicates.
    `class_id` is the smallest id in the document's connected component, including its own.

    Text is split on whitespace and lowercased. A text shorter than a shingle forms one shingle, so
    null, empty and blank texts are exact duplicates of each other, as are repeated rows.
    A cluster with only null ids has a null `class_id`. Long texts are not truncated, other columns
    are ignored, and empty input produces empty output.
    """
    clusters_df = _cluster_texts(docs_df, config, shingle_size)
    keys_df = docs_df.select(
        F.col("doc_id").cast("bigint"), text_hash().alias("text_id")
    )
    return keys_df.join(clusters_df, "text_id", "left").select(
        "doc_id",
        F.coalesce(F.nullif("first.doc_order", F.lit(MAX_DOC_ID)), "doc_id").alias(
            "class_id"
        ),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    config: SearchConfig = SearchConfig(),
    shingle_size: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep one row per `jaccard_classes` cluster, preserving all columns.

    The row with the smallest `doc_id` (nulls last) is kept, with ties broken by smallest text hash.
    """
    clusters_df = _cluster_texts(docs_df, config, shingle_size)
    duplicates_df = clusters_df.filter("text_id != first.text_id").select("text_id")
    return (
        wrap_rows_in_struct(docs_df, doc_keys())
        .groupBy("text_id")
        .agg(F.min_by("row", "doc_order").alias("row"))
        .join(duplicates_df.withColumn("is_later", F.lit(True)), "text_id", "left")
        .filter("is_later IS NULL")
        .select("row.*")
    )


def _cluster_texts(
    docs_df: DataFrame, config: SearchConfig, shingle_size: int
) -> DataFrame:
    """Return `n_links` and the canonical document (`first`) per exact or near-duplicate text."""
    keyed_df = docs_df.select(
        doc_order().alias("doc_order"),
        text_hash().alias("text_id"),
        sanitize_text().alias("text"),
    )
    signatures_df = materialize(
        map_texts(
            keyed_df,
            lambda batch: _compute_signatures(batch, shingle_size),
            SAMPLES_SCHEMA,
        )
        .groupBy("text_id")
        .agg(
            F.min("doc_order").alias("doc_order"),
            F.count("*").alias("copies"),
            *(F.first(name).alias(name) for name in ("shingles", "tokens", "sketch")),
        )
    )
    cells_df = materialize(find_cells(signatures_df, config))
    texts_df = materialize(_get_candidate_texts(cells_df, signatures_df, keyed_df))
    links_df = materialize(
        compute_exact_links(cells_df, texts_df, config.threshold, shingle_size)
    )

    roots_df = connected_components(links_df.select("text_id", "linked_to")).toDF(
        "text_id", "root"
    )
    linked_df = (
        signatures_df.select("text_id", "doc_order", "copies")
        .join(
            links_df.groupBy("text_id").agg(F.sum("links").alias("links")),
            "text_id",
            "left",
        )
        .withColumn("n_links", F.col("copies") - 1 + F.coalesce("links", F.lit(0)))
        .filter("n_links > 0")
        .join(roots_df, "text_id", "left")
        .withColumn("root", F.coalesce("root", "text_id"))
    )
    canonical_df = aggregate_by_key(
        linked_df, "root", F.min(F.struct("doc_order", "text_id")).alias("first")
    )
    clusters_df = linked_df.join(canonical_df, "root").select(
        "text_id", "n_links", "first"
    )
    return materialize(clusters_df.repartition("text_id"))


def _compute_signatures(batch: pa.RecordBatch, shingle_size: int) -> Columns:
    shingles, counts = hash_shingles(batch["text"], shingle_size)
    signatures = compute_minhash_signatures(shingles, counts)
    sketches = signatures.astype(np.uint8)
    return (
        batch["doc_order"],
        batch["text_id"],
        counts,
        as_binary(signatures),
        as_binary(sketches),
    )


def _get_candidate_texts(
    cells_df: DataFrame, signatures_df: DataFrame, docs_df: DataFrame
) -> DataFrame:
    """Return the distinct texts assigned to a cell, with their `copies` and `shingles` counts."""
    candidates_df = signatures_df.join(cells_df, "text_id", "left_semi")
    counts_df = materialize(candidates_df.select("text_id", "copies", "shingles"))
    matched_df = docs_df.join(broadcast_if_small(counts_df), "text_id")
    aggregates = (F.first(name).alias(name) for name in ("copies", "shingles", "text"))
    return aggregate_by_key(matched_df, "text_id", *aggregates)
