"""Document quality scoring with positive-unlabelled learning from trusted examples."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkside.llm.arrays import as_binary, as_matrix
from rinkside.llm.batches import Columns, map_texts, text_slices
from rinkside.llm.frames import uniform, sanitize_text
from rinkside.llm.positive_unlabelled import LinearModel, fit
from rinkside.llm.text_features import WordFeatures, extract_text_features
from rinkside.llm.words import split_lowercase_words
from rinkside.session import materialize, ship_package

SAMPLE_SIZE = 10_000
MIN_SCORE = 0.3
# A word is discriminative if its relative document frequency differs between the trusted and
# unlabelled samples by at least MIN_EVIDENCE standard errors. All such words are used; if there
# are more than WORD_FEATURES, words with similar z-scores share a feature.
MIN_EVIDENCE = 4.0
WORD_FEATURES = 192


@dataclass(frozen=True)
class QualityModel:
    telling_words: WordFeatures
    classifier: LinearModel


UNINFORMED = QualityModel(
    WordFeatures.of([], 1), LinearModel(np.zeros(1), 0.0, prior=0.5)
)


def fit_quality_model(
    trusted_df: DataFrame, unlabelled_df: DataFrame, sample_size: int = SAMPLE_SIZE
) -> QualityModel:
    """Fit a model on the `text` of trusted and unlabelled documents, without negative labels.

    Samples at most `sample_size` distinct texts from each input by hash, so duplicates count once.
    Only their features are collected to the driver. If either sample has fewer than two texts,
    returns a fallback model that scores every text 0.5.
    """
    samples = [
        _sample_texts(df, sample_size, seed)
        for seed, df in enumerate((trusted_df, unlabelled_df))
    ]
    sample_counts = [sample_df.count() for sample_df in samples]
    if min(sample_counts) < 2:
        return UNINFORMED
    word_features = _select_discriminative_words(*samples, *sample_counts)

    def featurize_batch(batch: pa.RecordBatch) -> Columns:
        return batch["draw"], as_binary(
            extract_text_features(batch["text"], word_features).astype(np.float32)
        )

    def collect_features(sample_df: DataFrame) -> np.ndarray:
        features_df = map_texts(
            sample_df, featurize_batch, "draw double, features binary"
        )
        features_table = features_df.orderBy("draw").limit(sample_size).toArrow()
        return as_matrix(features_table["features"].combine_chunks(), np.float32)

    return QualityModel(word_features, fit(*map(collect_features, samples)))


def quality_score(spark: SparkSession, model: QualityModel) -> Column:
    """Return a column with the probability, from 0 to 1, that a document is high quality.

    Scores the full `text` and reads no other columns. Null, empty and blank texts score 0.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        scores = np.zeros(len(texts))
        for row_slice in text_slices(texts):
            features = extract_text_features(texts[row_slice], model.telling_words)
            scores[row_slice] = np.where(
                features[:, -1] > 0, model.classifier.score(features), 0
            )
        return pa.array(scores)

    ship_package(spark)
    # Marked nondeterministic only to stop the optimizer from re-evaluating the UDF per reference.
    return F.arrow_udf(score_batch, "double").asNondeterministic()(sanitize_text())


def filter_by_quality(
    docs_df: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return rows that score at least `min_score`, preserving all columns. Does not shuffle."""
    return docs_df.filter(quality_score(docs_df.sparkSession, model) >= min_score)


def _sample_texts(docs_df: DataFrame, size: int, seed: int) -> DataFrame:
    texts_df = docs_df.select(sanitize_text().alias("text")).withColumn(
        "draw", uniform(F.lit(seed), "text")
    )
    return materialize(
        texts_df.filter(F.col("draw") < size / max(docs_df.count(), 1)).distinct()
    )


def _select_discriminative_words(
    trusted_df: DataFrame, unlabelled_df: DataFrame, known: int, unlabelled_count: int
) -> WordFeatures:
    """Select words that distinguish trusted from unlabelled texts, using a two-proportion z-test.

    `known` and `unlabelled_count` are the sizes of the trusted and unlabelled samples.
    """

    def explode_labelled_words(sample_df: DataFrame, is_trusted: bool) -> DataFrame:
        def hash_distinct_words(batch: pa.RecordBatch) -> Columns:
            words = split_lowercase_words(batch["text"])
            return [words.hashes().view(np.int64)[words.frequencies()[1]]]

        return map_texts(sample_df, hash_distinct_words, "word bigint").select(
            "*", F.lit(is_trusted)
        )

    words_df = (
        explode_labelled_words(trusted_df, True)
        .union(explode_labelled_words(unlabelled_df, False))
        .toDF("word", "is_trusted")
    )
    pooled_proportion = F.count("*") / (known + unlabelled_count)
    proportion_diff = (
        F.count_if("is_trusted") / known
        - F.count_if(~F.col("is_trusted")) / unlabelled_count
    )
    standard_error = F.sqrt(
        pooled_proportion * (1 - pooled_proportion) * (1 / known + 1 / unlabelled_count)
    )
    discriminative_words_df = (
        words_df.groupBy("word")
        .agg(F.try_divide(proportion_diff, standard_error).alias("evidence"))
        .filter(F.abs("evidence") >= MIN_EVIDENCE)
        .select("evidence", "word")
    )
    return WordFeatures.of(
        [word for _, word in sorted(discriminative_words_df.collect())], WORD_FEATURES
    )
