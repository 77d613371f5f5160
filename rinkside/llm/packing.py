"""Bin packing of document pieces into as few training sequences as possible.

A sequence holds at most two pieces longer than a third of its capacity, so those are paired first
by greedy matching. The shorter pieces are then placed using best-fit decreasing.

Pieces of equal length are interchangeable, so packing is planned on the length histogram, whose
size is bounded by the capacity. The plan is global and independent of partitioning. Each piece is
matched to its placement by its position among the pieces of the same length.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkside.llm.frames import wrap_rows_in_struct
from rinkside.llm.pieces import SEQUENCE_TOKENS
from rinkside.operators.positions import with_position
from rinkside.session import create_local_df, materialize

PLACEMENT_SCHEMA = (
    "length bigint, first_position bigint, pieces bigint, "
    "first_sequence bigint, per_sequence bigint, first_offset bigint"
)


class Placement(NamedTuple):
    """A range of equal-length pieces assigned to consecutive sequences, `per_sequence` to each."""

    length: int
    first_position: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _SequenceRun(NamedTuple):
    """Consecutive sequences with the same remaining capacity (`gap`)."""

    gap: int
    first: int
    count: int


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with a `doc_id`, a `piece` and a `length`.

    Sequences are numbered from 0, and their pieces are contiguous from offset 0. Pieces of equal
    length are placed in order of `doc_id` (nulls first) and `piece`; duplicate rows are placed
    separately. Existing `sequence_id` and `offset` columns are overwritten, and all others are
    preserved. Raises ValueError if a length is null or outside 1 to `capacity`. Empty input
    returns no rows.
    """
    wrapped_df = materialize(
        wrap_rows_in_struct(pieces, {"serial": F.monotonically_increasing_id()})
    )
    order_cols = ["doc_id", "piece", "serial"]
    keys_df = wrapped_df.select("row.length", "row.doc_id", "row.piece", "serial")
    numbered_df = with_position(keys_df, order_cols, by=["length"])
    histogram = dict(keys_df.groupBy("length").count().collect())
    plan_df = create_local_df(
        pieces.sparkSession, plan_packing(histogram, capacity), PLACEMENT_SCHEMA
    )
    assignments_df = (
        numbered_df.join(F.broadcast(plan_df), "length")
        .withColumn("nth", F.col("position") - F.col("first_position"))
        .filter("nth >= 0 AND nth < pieces")
        .selectExpr(
            "serial",
            "first_sequence + nth DIV per_sequence AS sequence_id",
            "first_offset + nth % per_sequence * length AS offset",
        )
    )
    row = F.col("row").withField("sequence_id", F.col("sequence_id"))
    row = row.withField("offset", F.col("offset"))
    return (
        wrapped_df.join(assignments_df, "serial")
        .select(row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one training row per sequence, with its `ids` and its pieces' start `offsets`."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed_df.groupBy("sequence_id").agg(
        F.aggregate(
            parts["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        parts["offset"].alias("offsets"),
    )


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Compute placements from a histogram of piece lengths.

    Each length opens or splits only a few sequence runs, and any other placement at least halves a
    run's remaining capacity, so the plan has `O(capacity * log(capacity))` entries.
    """
    if not all(length is not None and 1 <= length <= capacity for length in histogram):
        raise ValueError(f"every length must be from 1 to {capacity}")
    planner = _PackingPlanner(histogram, capacity)
    planner.match(sorted(length for length in histogram if 3 * length > capacity))
    for length in sorted(
        (length for length in histogram if 3 * length <= capacity), reverse=True
    ):
        planner.best_fit(length)
    return planner.placements


class _PackingPlanner:
    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.histogram = histogram
        self.capacity = capacity
        self.left = dict(histogram)
        self.placements: list[Placement] = []
        self.by_gap: list[_SequenceRun] = []
        self.opened = 0

    def match(self, lengths: list[int]) -> None:
        """Place pieces of these lengths by pairing the longest with the longest that still fits."""
        while lengths:
            longest = lengths[-1]
            candidates = lengths if self.left[longest] > 1 else lengths[:-1]
            num_fitting = bisect_right(candidates, self.capacity - longest)
            pair = [longest, candidates[num_fitting - 1]] if num_fitting else [longest]
            sequences = self._open(
                min(self.left[length] // pair.count(length) for length in pair)
            )
            for length in pair:
                sequences = self._place(length, sequences, 1)
            insort(self.by_gap, sequences)
            lengths = [length for length in lengths if self.left[length]]

    def best_fit(self, length: int) -> None:
        """Place each piece of this length in the smallest gap that fits, or in a new sequence."""
        while remaining := self.left[length]:
            best_idx = bisect_left(self.by_gap, length, key=attrgetter("gap"))
            if best_idx < len(self.by_gap):
                gap, first, count = self.by_gap.pop(best_idx)
            else:
                gap, first, count = self._open(
                    max(remaining // (self.capacity // length), 1)
                )
            per_sequence = min(gap // length, remaining)
            used = min(count, remaining // per_sequence)
            insort(
                self.by_gap,
                self._place(length, _SequenceRun(gap, first, used), per_sequence),
            )
            if used < count:
                insort(self.by_gap, _SequenceRun(gap, first + used, count - used))

    def _open(self, count: int) -> _SequenceRun:
        self.opened += count
        return _SequenceRun(self.capacity, self.opened - count, count)

    def _place(
        self, length: int, sequences: _SequenceRun, per_sequence: int
    ) -> _SequenceRun:
        gap, first, count = sequences
        position = self.histogram[length] - self.left[length]
        self.placements.append(
            Placement(
                length,
                position,
                count * per_sequence,
                first,
                per_sequence,
                self.capacity - gap,
            )
        )
        self.left[length] -= count * per_sequence
        return _SequenceRun(gap - per_sequence * length, first, count)
