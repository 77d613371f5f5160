"""Key-based deduplication and merges on plain DataFrames.

Spark keeps only the top-ranked row per key in each map task, so hot keys are deduplicated before
the shuffle.
"""

import math
from collections.abc import Sequence
from itertools import accumulate, chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinkside.operators.diff import BEFORE, mark_as_inserted
from rinkside.session import disable_broadcast

ID_BUCKETS = 1 << 14
# Target rows per partition in `first_per_key_with_facts`, small enough to sort in memory.
ROWS_PER_PARTITION = 50_000
# Number of hash buckets in which each table partition's rows are counted to detect hot keys.
SAMPLED_BUCKETS = 64
BLOOM_FILTER_WORDS = 1 << 18
# Flag column indicating whether a merged row's values came from the incoming side.
INCOMING = "_incoming"


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the first row per key by `order_by`, with nulls first by default."""
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn("_turn", row_number).filter("_turn = 1").drop("_turn")


def last_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by `order_by`, without filling its nulls from earlier rows."""
    return first_per_key(df, key, [F.desc(name) for name in order_by])


def first_per_key_with_facts(
    df: DataFrame,
    facts_df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str | Column],
    partition_expr: Column,
) -> DataFrame:
    """Return the first row per key by `order_by`, enriched with its row in `facts_df`, if any.

    `facts_df` must have at most one row per key, and `partition_expr` must be a low-cardinality
    function of the key. Rows are shuffled only once, into bounded shards that each belong to one
    table partition, so they can be written without another shuffle.
    """
    bucket = F.pmod(F.xxhash64(*key), F.lit(SAMPLED_BUCKETS))
    bucket_counts_df = df.groupBy(partition_expr.alias("division"), bucket).count()
    stats = (
        bucket_counts_df.groupBy("division")
        .agg(F.sum("count"), F.max("count"))
        .collect()
    )
    if any(
        max_bucket_size > ROWS_PER_PARTITION + 2 * size / SAMPLED_BUCKETS
        for _, size, max_bucket_size in stats
    ):
        # Deduplicate first so that a hot key does not skew its shard.
        df = first_per_key(df, key, order_by)

    shard_counts = {
        name or "": math.ceil(size / ROWS_PER_PARTITION) for name, size, _ in stats
    } or {"": 1}
    shard_offsets = dict(
        zip(shard_counts, accumulate(shard_counts.values(), initial=0))
    )
    offset, num_shards = (
        F.create_map(*map(F.lit, chain(*mapping.items())))[
            F.coalesce(partition_expr, F.lit(""))
        ]
        for mapping in (shard_offsets, shard_counts)
    )
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    total_shards = sum(shard_counts.values())
    num_tasks = min(
        max(sum(size for _, size, _ in stats) // ROWS_PER_PARTITION, parallelism),
        total_shards,
    )
    task_id = F.pmod(
        offset + F.pmod(F.xxhash64(*key), num_shards), F.lit(num_tasks)
    ).cast("int")

    fact_cols = [name for name in facts_df.columns if name not in key]
    fact_structs_df = facts_df.select(*key, F.struct(*fact_cols).alias("_facts"))
    union_df = df.unionByName(fact_structs_df, allowMissingColumns=True).withColumn(
        "_task", task_id
    )
    facts_first_window = Window.partitionBy("_task", *key).orderBy(
        F.col("_facts").isNull(), *order_by
    )
    lacks_facts = F.col("_facts").isNull() & (
        F.row_number().over(facts_first_window) == 1
    )

    def resolve_column(name: str) -> Column:
        fallback = F.col(name) if name in df.columns else None
        return F.when(F.col("_lacks_facts"), fallback).otherwise(F.col("_facts")[name])

    return (
        union_df.repartitionById(num_tasks, "_task")
        .withColumns(
            {
                "_lacks_facts": lacks_facts,
                "_facts": F.lag("_facts").over(facts_first_window),
            }
        )
        .filter(F.col("_lacks_facts") | F.col("_facts").isNotNull())
        .withColumns({name: resolve_column(name) for name in fact_cols})
        .drop("_task", "_facts", "_lacks_facts")
    )


def filter_by_keys(
    df: DataFrame, other_df: DataFrame, key: Sequence[str], present: bool = True
) -> DataFrame:
    """Semi-join to `other_df` on `key`, or anti-join if not `present`, preserving column order."""
    keys_df = other_df.selectExpr(*(f"{name} AS _other_{name}" for name in key))
    join_condition = F.expr(" AND ".join(f"{name} = _other_{name}" for name in key))
    return df.join(keys_df, join_condition, "left_semi" if present else "left_anti")


def bloom_filter_by_keys(
    df: DataFrame, other_df: DataFrame, key: Sequence[str], present: bool = True
) -> DataFrame:
    """Return all rows whose key is in `other_df`, plus false positives, without shuffling `df`.

    The keys of `other_df` are broadcast as a Bloom filter of at most `BLOOM_FILTER_WORDS` words.
    If `present` is false, return the exact complement, whose keys are guaranteed to be absent.
    """
    hash_sql = f"xxhash64({', '.join(key)})"
    word_idx = F.expr(f"pmod({hash_sql}, {BLOOM_FILTER_WORDS})")
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(({hash_sql} >> {n}) & 63))" for n in (40, 46, 52)
        )
    )
    bloom_df = other_df.groupBy(word_idx.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_idx == F.col("_word")) & (
        bitmask.bitwiseAND(F.col("_bits")) == bitmask
    )
    return df.join(
        F.broadcast(bloom_df), might_contain, "left_semi" if present else "left_anti"
    )


def union_with_source_flag(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Union the existing and incoming rows, flagging which side each came from."""
    return existing_df.withColumn(INCOMING, F.lit(False)).unionByName(
        incoming_df.withColumn(INCOMING, F.lit(True))
    )


def upsert_priority_order(version: Sequence[str], kept: Sequence[str]) -> list[Column]:
    """Return the sort order for a key's unioned rows; `upsert` takes its values from the first."""
    is_versioned = F.col(version[0]).isNotNull() if version else F.lit(False)
    tiebreaker = F.col(INCOMING) != is_versioned
    return [*map(F.desc, version), tiebreaker.desc(), *map(F.desc, kept)]


def upsert(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    key: Sequence[str],
    version: Sequence[str] = (),
    kept: Sequence[str] = (),
) -> DataFrame:
    """Insert new keys and update existing ones, returning one row per key.

    An incoming row overwrites the existing one unless that has an equal or greater `version`, so
    late and replayed rows have no effect. The `kept` columns retain their original values, even if
    null. Either side may have duplicate keys; existing duplicates are ordered by `kept`, and the
    last one is returned in the `before` struct.
    """
    merged_df = first_per_key(
        union_with_source_flag(existing_df, incoming_df),
        key,
        upsert_priority_order(version, kept),
    )
    identity = F.struct(*key, *kept)
    previous_df = existing_df.groupBy(*key).agg(
        F.min(identity).alias("_original"),
        F.max_by(F.struct("*"), identity).alias(BEFORE),
    )
    original = F.coalesce("_original", identity)
    return (
        merged_df.join(disable_broadcast(previous_df), list(key), "left")
        .withColumns({name: original[name] for name in kept})
        .selectExpr(*existing_df.columns, INCOMING, BEFORE)
    )


def insert_missing(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Insert only new keys, deduplicating to the first row per key by `order_by`."""
    return mark_as_inserted(
        first_per_key(
            union_with_source_flag(existing_df, incoming_df), key, [INCOMING, *order_by]
        )
    )


def allocate_ids(df: DataFrame, key: Sequence[str], last_id: Column) -> DataFrame:
    """Return the distinct keys of `df`, each with a unique `new_id` greater than `last_id`.

    Keys are hashed into buckets that are numbered independently, and the sequences are interleaved.
    The IDs therefore have gaps, but they need no global sort and are deterministic across task
    retries.
    """
    bucket = F.pmod(F.xxhash64(*key), F.lit(ID_BUCKETS))
    row_idx = (
        F.row_number().over(Window.partitionBy(bucket).orderBy(*key)).cast("bigint") - 1
    )
    return (
        df.select(*key)
        .distinct()
        .withColumn("new_id", last_id + 1 + row_idx * ID_BUCKETS + bucket)
    )
