"""Repair the structure of conversations and record an audit trail of every edit.

Spark sorts the turns, detects faults and applies the edits; Python receives only two characters per
turn. Long conversations are split into segments that are processed in parallel. Each segment
reports its cost for every pair of entry and exit states, the boundary states are chosen from those
costs, and the segments are then edited independently. The result is identical to planning the whole
conversation at once.
"""

from collections import Counter
from collections.abc import Callable, Iterator
from functools import cache
from hashlib import sha256
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from rinkside.llm.batches import fold_groups
from rinkside.llm.edit_plans import (
    END,
    START,
    SegmentPath,
    find_best_segment_paths,
    passages,
    plan_edits,
)
from rinkside.llm.turns import SEGMENT_TURNS, number_turns
from rinkside.session import materialize, ship_package

FAULTS = ("blank", "duplicate", "truncated")
WHITE_SPACE = " \t\n\v\f\r"
TERMINAL_PUNCTUATION = (".", "!", "?")
# Allowed pairs of consecutive roles, by initial.
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")

_PLAN_TYPE = "struct<cost:bigint,audit:string,states:string,places:array<int>>"
_TRANSITIONS_TYPE = (
    "array<struct<entry:string,exit:string,cost:bigint,rank:int,turns_left:int>>"
)
_ROUTE_SCHEMA = "segment bigint, entry string, exit string, first_turn bigint"
_COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")
_MAX_BIGINT = 2**63 - 1


def repair_conversations(
    turns: DataFrame, segment_turns: int = SEGMENT_TURNS
) -> DataFrame:
    """Find the minimum-cost edits that make each conversation `system? (user assistant)+` or empty.

    A turn gets the first fault that applies: `blank`, `duplicate` (same role and text as an earlier
    turn) or `truncated` (no terminal punctuation). Turns can be kept, assigned another role or
    deleted, and empty turns can be inserted. Blank and duplicate turns are always deleted. See
    `edit_plans` for the costs and tie-breaking rule.

    Returns one row per `conv_id` and `segment`, with `cost`, `is_whole` (the conversation was not
    split), `first_turn` (its first turn number after repair) and `edits`. Each edit holds the
    operation's initial as `edit`, the turn's `turn`, `fault`, `old_role` and `text`, and the new
    `role`, which is null for deletions.

    Turns are ordered by `turn` (nulls first), then by role and text. Null roles and texts are
    treated as empty, repeated rows count as duplicates, and texts are compared in full regardless
    of length. Rows with a null `conv_id` and extra columns are ignored. Empty input returns no rows.
    """
    ship_package(turns.sparkSession)
    short_convs, long_convs = number_turns(turns, segment_turns)
    default_route = {
        "entry": F.lit(START),
        "exit": F.lit(END),
        "first_turn": F.lit(0).cast("bigint"),
    }
    unsplit = _with_faults(
        _group_into_segments(short_convs), F.array().cast("array<int>")
    ).withColumns(default_route)
    repairs = _plan_edits(unsplit, is_whole=True)
    if long_convs is None:
        return repairs

    join_keys = ["conv_id", "segment"]
    segments = materialize(_group_into_segments(long_convs))
    annotated = _with_faults(
        segments.join(_find_cross_segment_duplicates(segments), join_keys, "left"),
        F.col("echoes"),
    )
    return repairs.union(
        _plan_edits(annotated.join(_plan_routes(annotated), join_keys), is_whole=False)
    )


def apply_repairs(repairs: DataFrame) -> DataFrame:
    """Return the repaired conversations as rows of `conv_id`, 0-based `turn`, `role` and `text`."""
    retained_edits = F.posexplode(_non_delete_edits()).alias("place", "edit")
    turn = (F.col("first_turn") + F.col("place")).alias("turn")
    return repairs.select("*", retained_edits).select(
        "conv_id", turn, "edit.role", "edit.text"
    )


def build_repair_report(repairs: DataFrame) -> DataFrame:
    """Report each conversation's fault counts, `cost`, `audit` and a digest of the repaired text.

    `gaps` counts missing turn numbers between the first and last turn, and `illegal` counts invalid
    role transitions between adjacent turns. `repaired_sha256` is the hash of the `role:text` lines.
    Hashing is order-dependent, so long conversations are streamed one segment at a time.
    """

    def count_fault(fault: str) -> Column:
        return F.size(F.filter("old", lambda edit: edit["fault"] == fault)).alias(fault)

    lines = F.transform(
        _non_delete_edits(), lambda edit: F.concat_ws(":", edit["role"], edit["text"])
    )
    initials = F.transform("old", lambda edit: F.rpad(edit["old_role"], 1, "?"))
    summaries = repairs.withColumn(
        "old", F.filter("edits", lambda edit: edit["edit"] != "I")
    ).select(
        "conv_id",
        "segment",
        "is_whole",
        "cost",
        *map(count_fault, FAULTS),
        F.array_compact("old.turn").alias("turns"),
        F.array_join(initials, "").alias("initials"),
        F.array_join("edits.edit", "").alias("audit"),
        F.array_join(lines, "\n").cast("binary").alias("lines"),
    )
    long_convs = summaries.where("NOT is_whole").repartition("conv_id")
    sorted_summaries = summaries.where("is_whole").union(
        long_convs.sortWithinPartitions("conv_id", "segment")
    )
    counts_schema = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
    return fold_groups(
        sorted_summaries,
        _summarize_conversation,
        f"{counts_schema}, audit string, repaired_sha256 string",
    )


def _group_into_segments(turns: DataFrame) -> DataFrame:
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("position", "turn", "role", "text"))
    )
    return turns.groupBy("conv_id", "segment").agg(sorted_turns.alias("turns"))


def _find_cross_segment_duplicates(segments: DataFrame) -> DataFrame:
    """Return, per segment, the first index of each role and text seen in an earlier segment."""
    content_hash = F.sha2(F.concat(F.sha2("said.role", 256), "said.text"), 256).alias(
        "content"
    )
    first_segment = F.min("segment").over(Window.partitionBy("conv_id", "content"))
    return (
        segments.select(
            "conv_id", "segment", F.posexplode("turns").alias("place", "said")
        )
        .groupBy("conv_id", "segment", content_hash)
        .agg(F.min("place").alias("place"))
        .withColumn("first_segment", first_segment)
        .where("segment > first_segment")
        .groupBy("conv_id", "segment")
        .agg(F.collect_list("place").alias("echoes"))
    )


def _with_faults(segments: DataFrame, duplicate_indices: Column) -> DataFrame:
    """Add per-turn `faults`, plus one-character codes in `role_marks` and `fault_marks`."""

    def classify_fault(content: Column, index: Column) -> Column:
        last_char = F.substring(F.rtrim(content["text"], F.lit(WHITE_SPACE)), -1, 1)
        is_repeated = F.array_position("contents", content) <= index
        return (
            F.when(last_char == "", "blank")
            .when(is_repeated | F.array_contains(duplicate_indices, index), "duplicate")
            .when(~last_char.isin(*TERMINAL_PUNCTUATION), "truncated")
        )

    def concat_initials(column: str) -> Column:
        return F.array_join(
            F.transform(column, lambda name: F.rpad(name, 1, "-")), "", "-"
        )

    contents = F.transform("turns", lambda turn: turn.dropFields("position", "turn"))
    return (
        segments.withColumn("contents", contents)
        .withColumn("faults", F.transform("contents", classify_fault))
        .withColumns(
            {
                "role_marks": concat_initials("turns.role"),
                "fault_marks": concat_initials("faults"),
            }
        )
        .drop("contents")
    )


def _apply_arrow_udf(
    function: Callable, result_type: str, *columns: Column | str
) -> Column:
    """Apply a function of a few small values as an Arrow UDF, once per distinct row in a batch."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            map(cache(function), *(array.to_pylist() for array in arrays)), arrow_type
        )

    return F.arrow_udf(apply, result_type)(*columns)


def _plan_routes(annotated: DataFrame) -> DataFrame:
    """Return each segment's entry state, exit state and `first_turn` under the optimal plan.

    The task that routes a conversation holds at most 16 small tuples per segment, and no text.
    """

    def route_conversation(segments: Iterator[dict]) -> Iterator[tuple]:
        first_turn = 0
        candidate_paths = [
            [SegmentPath(**path) for path in row["ways"]] for row in segments
        ]
        for segment, path in enumerate(find_best_segment_paths(candidate_paths)):
            yield segment, path.entry, path.exit, first_turn
            first_turn += path.turns_left

    keys = ["conv_id", "segment"]
    last_segments = (
        annotated.groupBy("conv_id")
        .agg(F.max("segment"), F.lit(True))
        .toDF(*keys, "ends")
    )
    paths = _apply_arrow_udf(
        passages, _TRANSITIONS_TYPE, "role_marks", "fault_marks", F.isnotnull("ends")
    )
    candidates = materialize(
        annotated.join(last_segments, keys, "left").select(*keys, paths.alias("ways"))
    )
    sorted_candidates = candidates.repartition("conv_id").sortWithinPartitions(keys)
    return fold_groups(sorted_candidates, route_conversation, _ROUTE_SCHEMA)


def _plan_edits(segments: DataFrame, is_whole: bool) -> DataFrame:
    def build_edit(turn_index: Column, edit_index: Column) -> Column:
        original = F.get("turns", turn_index)
        operation, state = (
            F.substring(f"plan.{name}", edit_index + 1, 1)
            for name in ("audit", "states")
        )
        expected_role = F.when(state == "u", "user").otherwise("assistant")
        return F.struct(
            operation.alias("edit"),
            original["turn"].alias("turn"),
            F.get("faults", turn_index).alias("fault"),
            original["role"].alias("old_role"),
            F.when(operation == "K", original["role"])
            .when(operation != "D", expected_role)
            .alias("role"),
            F.coalesce(original["text"], F.lit("")).alias("text"),
        )

    plan = _apply_arrow_udf(
        plan_edits, _PLAN_TYPE, "role_marks", "fault_marks", "entry", "exit"
    )
    return segments.withColumn("plan", plan).select(
        "conv_id",
        "segment",
        "plan.cost",
        F.lit(is_whole).alias("is_whole"),
        "first_turn",
        F.transform("plan.places", build_edit).alias("edits"),
    )


def _non_delete_edits() -> Column:
    return F.filter("edits", lambda edit: edit["edit"] != "D")


def _summarize_conversation(segments: Iterator[dict]) -> Iterator[tuple]:
    counts, audit, digest = Counter(), [], sha256()
    initials, turns, separator = "", [], b""
    for segment in segments:
        for name in (*FAULTS, "cost"):
            counts[name] += segment[name]
        initials, turns = (
            initials[-1:] + segment["initials"],
            turns[-1:] + segment["turns"],
        )
        counts["illegal"] += sum(
            a + b not in VALID_ROLE_TRANSITIONS for a, b in pairwise(initials)
        )
        counts["gaps"] += sum(
            max(next_turn - turn - 1, 0) for turn, next_turn in pairwise(turns)
        )
        audit.append(segment["audit"])
        if segment["lines"]:
            digest.update(separator + segment["lines"])
            separator = b"\n"
    yield *(min(counts[name], _MAX_BIGINT) for name in _COUNT_COLUMNS), "".join(
        audit
    ), digest.hexdigest()
