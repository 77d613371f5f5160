"""A trie of conversation turns, for finding shared prefixes and measuring deduplication savings.

A turn's id is a 96-bit hash of its position, role and text, and a node's id is the sum of the ids
on its path. Each conversation is pivoted into blocks with one turn id column per position, keyed
by the last node of the previous block. A single ROLLUP over those columns then groups every prefix
of every conversation, with no iteration regardless of the trie's depth.

Subtree sums need a second ROLLUP. Each node's value is first attributed to its lowest `conv_id`.
A subtree's sum is then the total attributed to its root's conversations from that depth onwards.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkside.llm.batches import fold_groups
from rinkside.llm.frames import sanitize_text
from rinkside.llm.turns import with_running_sums
from rinkside.session import materialize

BLOCK_TURNS = 8
BAND_BLOCKS = 1024
# Number of salt values for the parent join key, to limit skew from nodes with many children.
SALTS = 256
# A node's conversation ids are serialized in runs of ids that differ only in this many low bits.
RUN_BITS = 14


@dataclass(frozen=True)
class Trie:
    """A trie's `nodes`, plus `ends`, which maps each `conv_id` to its terminal `node_id`.

    A node has `node_id`, `parent_id`, `depth`, its lowest `conv_id` and that of its parent,
    `n_convs`, `n_children`, and `n_chars` (the length of its last turn). Its subtree aggregates are
    `n_leaves` and `saved_chars`, the number of characters saved by deduplicating shared prefixes.
    """

    nodes: DataFrame
    ends: DataFrame

    def with_last_turns(self, turns: DataFrame) -> DataFrame:
        """Add the `role` and `text` of each node's last turn, from the trie's source `turns`."""
        turns_by_depth = turns.selectExpr(
            "conv_id", "position + 1 AS depth", "role", "text"
        )
        return self.nodes.join(turns_by_depth, ["conv_id", "depth"], "left")

    def end_digests(self) -> DataFrame:
        """Hash the sorted, comma-joined conversation ids ending at each node as `ends_sha256`.

        Hashing is sequential, so each terminal node's ids are streamed in runs of bounded size.
        """
        ids = F.array_join(F.sort_array(F.collect_list("conv_id")), ",").cast("binary")
        run = F.shiftright("conv_id", RUN_BITS).alias("run")
        runs = self.ends.groupBy("node_id", run).agg(ids.alias("ids"))
        sorted_runs = runs.repartition("node_id").sortWithinPartitions("node_id", "run")
        return fold_groups(sorted_runs, _compute_digest, "ends_sha256 string")


def build_trie(
    turns: DataFrame, conv_ids: DataFrame | None = None, block_turns: int = BLOCK_TURNS
) -> Trie:
    """Build a trie from `turns` with `conv_id`, `role`, `text` and a contiguous `position` from 0.

    `number_turns` produces such rows and documents how ties, duplicates and null ids are handled.
    Conversations that appear only in `conv_ids` have no turns and end at the root. A null role or
    text is treated as empty, texts are hashed without truncation, and other columns are ignored.
    If there are no conversations, the trie is empty and has no root.
    """
    levels = range(1, block_turns + 1)
    blocks = materialize(_blocks(turns, conv_ids, block_turns))
    blocks = materialize(with_running_sums(blocks, ["block"], ["stride", "turns"]))

    is_leaf = f"max(turns + turns_after) = {_rollup_level_sql(block_turns)} AS is_leaf"
    saved_chars = (F.col("n_convs") - 1) * F.col("n_chars")
    contributions = (
        _aggregate_prefixes(blocks, block_turns, is_leaf)
        .filter("is_leaf OR n_convs > 1")
        .groupBy("conv_id", "block")
        .agg(
            F.count_if("is_leaf").alias("leaves"),
            F.sum(saved_chars).alias("saved"),
            *(
                F.sum(F.when(F.col("level") >= n, saved_chars)).alias(f"saved_{n}")
                for n in levels
            ),
        )
    )
    enriched_blocks = blocks.join(
        materialize(contributions), ["conv_id", "block"], "left"
    )
    level_sums = ", ".join(["sum(saved)", *(f"sum(saved_{n})" for n in levels)])
    nodes = _aggregate_prefixes(
        with_running_sums(enriched_blocks, ["block"], ["leaves", "saved"]),
        block_turns,
        "sum(zeroifnull(leaves) + leaves_after) AS n_leaves",
        f"zeroifnull(array({level_sums})[{_rollup_level_sql(block_turns)}]) + sum(saved_after) AS saved_chars",
    )
    last_blocks = blocks.filter("turns_after = 0")
    ends = last_blocks.selectExpr("conv_id", "stride_before + stride AS node_id")
    return Trie(_link_nodes(materialize(nodes.drop("block", "level"))), ends)


def _blocks(turns: DataFrame, conv_ids: DataFrame | None, width: int) -> DataFrame:
    """Pivot to one row per conversation and `block`, with turn ids, lengths, count and id sum."""
    position = F.col("position").cast("bigint")
    hash_cols = position, sanitize_text("role"), sanitize_text()
    turn_id = F.xxhash64(*hash_cols).cast("decimal(19)") * 2**32 + F.hash(*hash_cols)
    hashed_turns = turns.select(
        "conv_id",
        position.alias("position"),
        turn_id.alias("turn"),
        F.length(sanitize_text()).alias("chars"),
    )
    if conv_ids is not None:
        placeholders = conv_ids.select("conv_id", F.lit(0).alias("position")).dropna()
        hashed_turns = hashed_turns.unionByName(placeholders, allowMissingColumns=True)
    pivot_cols = (
        F.max(F.when(position % width == level - 1, F.col(name))).alias(
            f"{name}_{level}"
        )
        for name in ("turn", "chars")
        for level in range(1, width + 1)
    )
    return (
        hashed_turns.groupBy("conv_id", F.expr(f"position DIV {width}").alias("block"))
        .agg(
            *pivot_cols,
            F.count("turn").alias("turns"),
            F.zeroifnull(F.sum("turn")).alias("stride"),
        )
        .withColumn("band", F.expr(f"block DIV {BAND_BLOCKS}"))
    )


def _rollup_level_sql(width: int) -> str:
    """Return a SQL expression for the number of turn columns in the current grouping set."""
    return f"({width} - bit_count(grouping_id()))"


def _aggregate_prefixes(blocks: DataFrame, width: int, *aggregates: str) -> DataFrame:
    """Return one row per node, with the SQL `aggregates` computed over its conversations' blocks.

    Drops groups that extend past their last turn or duplicate the previous block's last node.
    """
    turn_cols = [f"turn_{n}" for n in range(1, width + 1)]
    level = _rollup_level_sql(width)
    chars = ", ".join(f"max(chars_{n})" for n in range(1, width + 1))
    groups = blocks.sparkSession.sql(
        f"""
        SELECT block, {level} AS level, block * {width} + {level} AS depth,
               {" + ".join(f"int({name} IS NOT NULL)" for name in turn_cols)} AS filled,
               stride_before + {" + ".join(f"zeroifnull({name})" for name in turn_cols)} AS node_id,
               coalesce({", ".join(reversed(turn_cols))}) AS last_turn,
               min(conv_id) AS conv_id, count(*) AS n_convs, array(0, {chars})[{level}] AS n_chars,
               {", ".join(aggregates)}
        FROM {{blocks}}
        GROUP BY block, stride_before, ROLLUP({", ".join(turn_cols)})
        """,
        blocks=blocks,
    )
    nodes = groups.filter("filled = level AND (level > 0 OR block = 0)")
    return nodes.withColumn("parent_id", F.expr("node_id - last_turn")).drop(
        "filled", "last_turn"
    )


def _link_nodes(nodes: DataFrame) -> DataFrame:
    """Add `n_children` and `parent_conv_id`, using salting and pre-aggregation to limit skew."""
    salted_nodes = nodes.withColumn("salt", F.pmod(F.xxhash64("conv_id"), F.lit(SALTS)))
    salted_counts = salted_nodes.groupBy("parent_id", "salt").count()
    parents = nodes.selectExpr("node_id AS parent_id", "conv_id AS parent_conv_id")
    salted_parents = salted_counts.join(parents, "parent_id").drop("count")
    child_counts = (
        salted_counts.groupBy("parent_id").sum("count").toDF("node_id", "n_children")
    )
    return (
        salted_nodes.join(salted_parents, ["parent_id", "salt"], "left")
        .join(child_counts, "node_id", "left")
        .fillna({"n_children": 0})
        .drop("salt")
    )


def _compute_digest(runs: Iterator[dict]) -> Iterator[tuple]:
    digest = sha256(next(runs)["ids"])
    for run in runs:
        digest.update(b"," + run["ids"])
    yield (digest.hexdigest(),)
