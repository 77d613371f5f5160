"""Tables, files and settings shared by the built-in queries and the corpus pipeline."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkside.llm.mixing import sample_mixture, compute_tempered_targets
from rinkside.llm.positive_unlabelled import LinearModel
from rinkside.llm.quality import fit_quality_model
from rinkside.llm.topics import describe_documents

PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"
MIXED_COLUMNS = ("topic", "lang", "source")
LABEL_FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout whose labels are excluded from training."""
    fold = F.crc32(F.col("doc_id").cast("string")) % LABEL_FOLDS
    return fold.eqNullSafe(0)


def fit_from_labels(docs: DataFrame, labels: DataFrame) -> LinearModel:
    """Fit the quality model, using non-holdout documents whose labels are all 1 as positives."""
    min_labels = (
        labels.filter(~is_held_out())
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    positives = docs.join(
        min_labels.filter("quality = 1").select("doc_id"), "doc_id", "left_semi"
    )
    return fit_quality_model(positives, docs)


def sample_balanced_mixture(docs: DataFrame) -> DataFrame:
    """Sample half of the tokens, weighting sources, languages and topics by sqrt(share)."""
    doc_metadata = describe_documents(docs, tokenizer_path(PACKING_TOKENIZER))
    return sample_mixture(
        doc_metadata,
        compute_tempered_targets(doc_metadata, MIXED_COLUMNS),
        keys=("doc_id", "text_id"),
    )
