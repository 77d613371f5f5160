"""Builders for small test corpora. All texts, pages and vectors are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkside.session import create_local_df

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va wé xi yo zü".split()
# Column names that the operators use internally.
INTERNAL_NAMES = (
    "row text_id doc_order cuts span start end path size slot shard serial position level_0 "
    "probability sampled score rank id host tokens topic removed_chars offset sequence_id _key "
    "segment band block count window words place shingle target_miss"
).split()


def random_words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def random_sentence(rng: random.Random, num_words: int | None = None) -> str:
    return (
        " ".join(random_words(rng, num_words or rng.randint(4, 16))).capitalize() + "."
    )


def random_text(rng: random.Random, num_sentences: int) -> str:
    return " ".join(random_sentence(rng) for _ in range(num_sentences))


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words in `text`."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from (`doc_id`, `text`) tuples."""
    return create_local_df(spark, rows, "doc_id bigint, text string").repartition(
        num_partitions
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    names = [name for name in [*INTERNAL_NAMES, "odd.name"] if name not in df.columns]
    return df.select("*", *(F.lit("mine").alias(name) for name in names))


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=nulls_first)


def nulls_first(row: tuple) -> list[tuple]:
    return [(value is not None, value) for value in row]
