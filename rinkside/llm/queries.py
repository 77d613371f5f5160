"""Predefined queries that run each corpus operator on a directory of Parquet tables.

They read `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality), `pages`
(page_id, url, html), `embeddings` (vec_id, embedding) and `benchmark` (item_id, text).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkside.llm import bm25, neighbours, recipe
from rinkside.llm.decontamination import find_contamination
from rinkside.llm.extraction import extract_main_text
from rinkside.llm.jaccard import jaccard_classes
from rinkside.llm.packing import pack_pieces
from rinkside.llm.pieces import tokenize_pieces
from rinkside.llm.quality import MIN_SCORE, quality_score
from rinkside.llm.recipe import read_table, tokenizer_path
from rinkside.llm.sharding import with_shard
from rinkside.llm.spans import remove_repeated_spans
from rinkside.llm.token_counts import count_tokens
from rinkside.session import spread

SHARDS = 256
NEIGHBOURS = 20
MATCHES = 10
# Vectors and documents with ids divisible by these steps are the queries; all rows are indexed.
VECTOR_QUERY_STEP = 20
TEXT_QUERY_STEP = 100


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "documents"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2048-token sequences, replacing their token ids with a checksum."""
    pieces = tokenize_pieces(
        _read_documents(spark, data_dir), tokenizer_path(recipe.PACKING_TOKENIZER)
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and links (Jaccard 0.8, five-word shingles)."""
    return jaccard_classes(_read_documents(spark, data_dir))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each `vec_id` divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % VECTOR_QUERY_STEP == 0)
    return neighbours.find_nearest(neighbours.build_index(vectors), queries, NEIGHBOURS)


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen spans from each document's text and report how much was removed."""
    return remove_repeated_spans(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 256 shards by its id, or by its text if the id is null."""
    shard_key = F.coalesce(F.col("doc_id").cast("string"), "text")
    return with_shard(
        read_table(spark, data_dir, "documents"), shard_key, range(SHARDS)
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length."""
    articles = extract_main_text(spread(read_table(spark, data_dir, "pages")))
    return articles.withColumn("n_chars", F.length("text").cast("bigint"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unigram tokens in each document."""
    return count_tokens(
        _read_documents(spark, data_dir), tokenizer_path(recipe.COUNTING_VOCABULARY)
    )


def best_matching_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 BM25 matches for the full text of each `doc_id` divisible by 100."""
    docs = _read_documents(spark, data_dir)
    query_docs = docs.filter(F.col("doc_id") % TEXT_QUERY_STEP == 0)
    queries = query_docs.select(F.col("doc_id").alias("query_id"), "text")
    return bm25.search_top_k(bm25.build_index(docs), queries, MATCHES)


def mixture_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's source, language, topic, size, sampling probability and outcome."""
    return recipe.sample_balanced_mixture(_read_documents(spark, data_dir)).drop(
        "text_id"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction, and whether its label was held out."""
    docs = _read_documents(spark, data_dir)
    model = recipe.fit_from_labels(docs, read_table(spark, data_dir, "labels"))
    scored_df = docs.select(
        "doc_id",
        recipe.is_held_out().alias("held_out"),
        quality_score(spark, model).alias("score"),
    )
    return scored_df.withColumn("predicted", (F.col("score") >= MIN_SCORE).cast("int"))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's word 10-gram overlap with the benchmark and the matched items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return find_contamination(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
