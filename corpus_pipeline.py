"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve the input columns, including any extra ones.
Texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkside.llm import recipe
from rinkside.llm.frames import wrap_rows_in_struct, doc_keys, doc_order
from rinkside.llm.jaccard import drop_near_duplicates
from rinkside.llm.packing import pack_pieces
from rinkside.llm.pieces import tokenize_pieces
from rinkside.llm.publishing import publish_sequences
from rinkside.llm.quality import filter_by_quality
from rinkside.llm.spans import remove_repeated_spans
from rinkside.session import new_run_folder, spread

TRAINING_SHARDS = 64


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality model fitted on the trusted documents in `labels`.

    Texts with no words are also dropped. The filter depends only on the text, so duplicate rows
    are kept or dropped together, whether or not they have an id.
    """
    docs = spread(docs)
    return filter_by_quality(
        docs, recipe.fit_from_labels(docs, recipe.read_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id in each group (nulls last).

    Identical rows count as duplicates, as do all texts with no words.
    """
    return drop_near_duplicates(spread(docs))


def remove_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen spans, recompute `n_chars`, and drop documents left without text.

    Null and empty texts are therefore dropped too. Null ids sort last, and rows that share an id
    are not deduplicated against each other.
    """
    deduped_df = remove_repeated_spans(
        wrap_rows_in_struct(
            spread(docs), {"doc_id": doc_order(), "text": F.col("text")}
        )
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length("text").cast("bigint"))
    return (
        deduped_df.filter(F.col("text").rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, balancing across sources, languages and topics.

    A null source or language is its own category, and duplicate rows are kept or dropped together.
    Null and empty texts have zero weight and use the sampling probability of their source,
    language and topic.
    """
    sampled_df = recipe.sample_balanced_mixture(spread(docs)).filter("sampled")
    keys_df = sampled_df.select(doc_order().alias("doc_order"), "text_id")
    return (
        wrap_rows_in_struct(docs, doc_keys())
        .join(keys_df, keys_df.columns, "left_semi")
        .select("row.*")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents: one row per piece, with token `ids`, `sequence_id` and `offset`.

    All rows are packed, including duplicates. A null text produces only the end token.
    """
    tokenizer = recipe.tokenizer_path(recipe.PACKING_TOKENIZER)
    return pack_pieces(tokenize_pieces(spread(docs), tokenizer))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("repeated_spans", remove_repeats),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each output to a new folder in the shared directory."""
    run_dir = new_run_folder(spark)
    docs = recipe.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{run_dir}/{name}")
        docs = spark.read.parquet(f"{run_dir}/{name}")
    return docs


def build_training_shards(
    spark: SparkSession, sf_dir: str, path: str | None = None
) -> DataFrame:
    """Run all stages, write the sequences as training shards, and return per-shard totals.

    If `path` is omitted, the shards are written to a new folder in the shared directory.
    """
    path = path or f"{new_run_folder(spark)}/shards"
    return publish_sequences(run_pipeline(spark, sf_dir), path, range(TRAINING_SHARDS))
