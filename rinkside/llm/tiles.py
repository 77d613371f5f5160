"""Compute exact similarity links between texts in the same bucket, without a row per pair.

Texts are split into blocks of bounded size, and each tile compares two blocks. A tile returns each
text's link count and one representative link. In a large group of near-duplicates, the texts close
enough to the leader form a core: the triangle inequality guarantees that they are linked to each
other, so they are never compared.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkside.llm.arrays import merge_labels
from rinkside.llm.batches import Columns, map_texts
from rinkside.llm.frames import aggregate_by_key
from rinkside.llm.shingles import hash_shingles, compute_pairwise_jaccard
from rinkside.session import materialize

# Approximate block size, in texts or, for long texts, in shingles.
BLOCK_TEXTS = 256
BLOCK_SHINGLES = 400_000
LINKS_SCHEMA = "text_id bigint, linked_to bigint, links bigint"


def compute_exact_links(
    buckets: DataFrame, contents: DataFrame, threshold: float, shingle_size: int
) -> DataFrame:
    """Return edges that connect all linked texts, with `links` summing to each text's link count.

    `buckets` has `text_id` and `leader`. For each of those texts, `contents` has the `text`, the
    number of `shingles` and the number of `copies`. Each copy counts as a linked document.
    """
    members = _assign_groups(buckets, contents, threshold, shingle_size)
    tile_links = (
        _tiles(buckets, members, contents)
        .repartitionByRange("tile")
        .groupBy("tile")
        .applyInArrow(
            lambda tile: _compare_tile(tile, threshold, shingle_size), LINKS_SCHEMA
        )
    )
    core_links = members.filter("is_core").selectExpr(
        "text_id", "first", "group_copies - copies"
    )
    return tile_links.union(core_links)


def _blocks() -> Column:
    """Return an aggregate expression for the number of blocks that a group of texts needs."""
    weight = F.greatest("shingles", F.lit(BLOCK_SHINGLES // BLOCK_TEXTS))
    return F.ceil(F.sum(weight) / BLOCK_SHINGLES).alias("blocks")


def _assign_groups(
    buckets: DataFrame, contents: DataFrame, threshold: float, shingle_size: int
) -> DataFrame:
    """Assign each text a `group` by its smallest leader and whether it is in that leader's core."""

    def flag_core_members(batch: pa.RecordBatch) -> Columns:
        pairs = (
            pa.array(pair) for pair in zip(batch["text"], batch["leader"], strict=True)
        )
        similarities = [
            compute_pairwise_jaccard(*hash_shingles(pair, shingle_size))[0, 1]
            for pair in pairs
        ]
        return batch["text_id"], np.array(similarities) > (1 + threshold) / 2

    primary_buckets = buckets.groupBy("text_id").agg(F.min("leader").alias("home"))
    primary_buckets = materialize(
        primary_buckets.join(contents.drop("text"), "text_id")
    )
    large_buckets = aggregate_by_key(primary_buckets, "home", _blocks()).filter(
        "blocks > 1"
    )
    leaders = contents.selectExpr("text_id AS home", "text AS leader").join(
        large_buckets, "home", "semi"
    )
    leaders = aggregate_by_key(leaders, "home", F.first("leader").alias("leader"))
    pairs = primary_buckets.join(contents.select("text_id", "text"), "text_id").join(
        leaders, "home"
    )
    core_flags = map_texts(pairs, flag_core_members, "text_id bigint, is_core boolean")

    members = primary_buckets.join(core_flags, "text_id", "left").fillna(
        {"is_core": False}
    )
    members = materialize(members.withColumn("group", F.xxhash64("home", "is_core")))
    aggregations = (
        _blocks(),
        F.min("text_id").alias("first"),
        F.sum("copies").alias("group_copies"),
    )
    members = members.join(aggregate_by_key(members, "group", *aggregations), "group")
    return materialize(members.repartition("text_id"))


def _tiles(buckets: DataFrame, members: DataFrame, contents: DataFrame) -> DataFrame:
    """Replicate each text to every block of the groups it shares a bucket with, except its own core.

    Each pair is therefore compared in at most one tile, however many buckets it shares. A bucket's
    groups are kept as separate rows so that Spark can split the skewed join on a hot bucket.
    """
    groups = members.selectExpr("text_id", "group AS other", "blocks AS other_blocks")
    bucket_groups = buckets.join(groups, "text_id").drop("text_id").distinct()
    candidate_groups = (
        buckets.join(bucket_groups, "leader")
        .drop("leader")
        .repartition("text_id")
        .distinct()
    )
    return (
        members.join(candidate_groups, "text_id")
        .join(contents.select("text_id", "text"), "text_id")
        .filter("NOT is_core OR other != group")
        .withColumn(
            "number", F.explode(F.sequence(F.lit(0), F.col("other_blocks") - 1))
        )
        .selectExpr(
            "text_id",
            "copies",
            "text",
            "xxhash64(group, pmod(text_id, blocks)) AS block",
            "xxhash64(other, number) AS partner",
            "xxhash64(least(block, partner), greatest(block, partner)) AS tile",
        )
    )


def _compare_tile(tile: pa.Table, threshold: float, shingle_size: int) -> pa.Table:
    """Return each linked text's link count and the smallest id in its component within a tile."""
    tile = tile.sort_by("text_id")
    ids, copies, block, partner = (
        tile[name].to_numpy() for name in ("text_id", "copies", "block", "partner")
    )
    is_similar = (
        compute_pairwise_jaccard(
            *hash_shingles(tile["text"].combine_chunks(), shingle_size)
        )
        >= threshold
    )
    adjacency = is_similar & (partner[:, None] == block)
    component_labels = np.arange(len(ids))
    merge_labels(component_labels, *np.nonzero(adjacency))
    links = pa.table(
        {
            "text_id": ids,
            "linked_to": ids[component_labels],
            "links": adjacency @ copies,
        }
    )
    return links.filter(adjacency.any(axis=1))
