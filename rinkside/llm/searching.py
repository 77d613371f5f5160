"""Search a sharded index with blocks of queries and merge the per-shard results."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from rinkside.llm.batches import Batches, Columns, map_partitions
from rinkside.session import broadcast_if_small, materialize, ship_package

HITS_SCHEMA = "query_id bigint, id bigint, score double"
_HITS_ARROW_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "id": pa.int64(), "score": pa.float64()}
)
# Number of tasks whose hits are merged together before the final per-query merge.
MERGE_FAN_IN = 4096
# Partitions per block of routed queries. Over-partitioning makes blocks unlikely to share a task.
PARTITIONS_PER_BLOCK = 4

Arrays = dict[str, np.ndarray]


def hash_partition(df: DataFrame, key: Column, num_partitions: int) -> DataFrame:
    """Repartition by the hash of `key` into exactly `num_partitions` partitions."""
    return df.repartitionById(
        num_partitions, F.pmod(F.xxhash64(key), F.lit(num_partitions)).cast("int")
    )


def row_to_arrays(row: pa.StructScalar) -> Arrays:
    """Return a row's array columns as NumPy arrays, keyed by column name."""
    list_fields = (
        (name, value) for name, value in row.items() if isinstance(value, pa.ListScalar)
    )
    return {name: value.values.to_numpy() for name, value in list_fields}


def search_routes(
    shards: DataFrame,
    routes: DataFrame,
    block_fraction: Column,
    search: Callable[[Arrays, pa.RecordBatch], Columns],
) -> DataFrame:
    """Run `search` on each query's routed shards and return `query_id`, `id` and `score` per hit.

    Each row of `routes` maps a `query_id` to a `shard` and takes up `block_fraction` of a block.
    Hot shards are replicated to one task per block; shards with no queries are not shuffled.
    """

    def search_cogroup(shard_table: pa.Table, query_table: pa.Table) -> pa.Table:
        hits = []
        if len(shard_table) and len(query_table):
            block = pa.concat_batches(
                query_table.drop_columns(["shard", "block"]).to_batches()
            )
            block = block.sort_by("query_id")
            hits = [
                search(row_to_arrays(row), block)
                for row in shard_table.to_struct_array()
            ]
        return pa.Table.from_batches(
            [pa.record_batch(list(columns), _HITS_ARROW_SCHEMA) for columns in hits],
            _HITS_ARROW_SCHEMA,
        )

    ship_package(shards.sparkSession)
    routes = materialize(routes)
    block_counts = materialize(
        routes.groupBy("shard").agg(F.ceil(F.sum(block_fraction)).alias("blocks"))
    )
    num_partitions = PARTITIONS_PER_BLOCK * (
        block_counts.agg(F.sum("blocks")).first()[0] or 1
    )
    block_counts = broadcast_if_small(block_counts)

    def group_by_block(df: DataFrame, block: Column) -> GroupedData:
        with_block = (
            df.join(block_counts, "shard").withColumn("block", block).drop("blocks")
        )
        return with_block.repartition(num_partitions, "shard", "block").groupBy(
            "shard", "block"
        )

    shard_replicas = group_by_block(
        shards, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    query_blocks = group_by_block(routes, F.pmod(F.xxhash64("query_id"), "blocks"))
    return shard_replicas.cogroup(query_blocks).applyInArrow(
        search_cogroup, HITS_SCHEMA
    )


def search_shards(
    shards: DataFrame,
    query_blocks: DataFrame,
    search: Callable[[Arrays, Arrays], Columns],
) -> DataFrame:
    """Run `search` on every shard and return `query_id`, `id` and `score` per hit.

    Each shard and each query block is stored as one row of flat arrays. A task reads one of each
    directly from its partition, so neither side is shuffled or broadcast.
    """

    def search_partition(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for shard, block in zip(batch["shard"], batch["block"], strict=True):
                yield search(row_to_arrays(shard), row_to_arrays(block))

    shard_block_pairs = shards.select(F.struct("*").alias("shard")).join(
        query_blocks.select(F.struct("*").alias("block")).hint("shuffle_replicate_nl")
    )
    return map_partitions(shard_block_pairs, search_partition, HITS_SCHEMA)


def get_top_k_hits(hits: DataFrame, k: int, *columns: str) -> DataFrame:
    """Return each query's top `k` hits with 1-based `rank` and `columns`. Smaller ids win ties."""
    hits = hits.withColumn("tasks", F.floor(F.spark_partition_id() / MERGE_FAN_IN))
    for partition_keys in (["query_id", "tasks"], ["query_id"]):
        rank_window = Window.partitionBy(*partition_keys).orderBy(F.desc("score"), "id")
        hits = hits.withColumn("rank", F.row_number().over(rank_window)).filter(
            F.col("rank") <= k
        )
    return hits.select("query_id", "rank", "id", "score", *columns)
