"""Key and join helpers that handle null or duplicate ids and skewed keys."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_DOC_ID = 2**63 - 1


def doc_order() -> Column:
    """Return `doc_id` as a non-null sort key that orders missing ids last."""
    return F.coalesce(F.col("doc_id").cast("bigint"), F.lit(MAX_DOC_ID))


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def text_hash() -> Column:
    """Return the 64-bit content hash that identifies a text."""
    return F.xxhash64(sanitize_text())


def doc_keys() -> dict[str, Column]:
    """Return a composite key that identifies a document even if ids are null or duplicated."""
    return {"doc_order": doc_order(), "text_id": text_hash()}


def wrap_rows_in_struct(df: DataFrame, keys: Mapping[str, Column]) -> DataFrame:
    """Nest all columns in a `row` struct and add the key columns, avoiding name collisions."""
    return df.select(
        F.struct("*").alias("row"), *(key.alias(name) for name, key in keys.items())
    )


def join_lookup(
    left_df: DataFrame,
    keys: Mapping[str, Column],
    lookup_df: DataFrame,
    **columns: Column
) -> DataFrame:
    """Left-join `lookup_df` on computed keys and add `columns`, replacing any of the same name.

    The expressions can reference columns of `lookup_df` directly, and columns of `left_df` as
    fields of the `row` struct.
    """
    row = F.col("row")
    for name, value in columns.items():
        row = row.withField(name, value)
    joined_df = wrap_rows_in_struct(left_df, keys).join(lookup_df, list(keys), "left")
    return joined_df.select(row.alias("row")).select("row.*")


def aggregate_by_key(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate by a possibly skewed key, for joining back to the input.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
    Returning the key as an aggregate forces the join to reshuffle this small side.
    """
    aggregated_df = df.groupBy(key).agg(F.min(key).alias("_key"), *aggregates)
    return aggregated_df.drop(key).withColumnRenamed("_key", key)


def uniform(*keys: Column | str) -> Column:
    """Hash the keys to a deterministic, uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(2**53)
