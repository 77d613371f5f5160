"""Find the minimum-cost edits that make a conversation's roles alternate.

A conversation is valid if its role initials match `(s?(ua)+)?`. The dynamic programming state is
the role initial of the last retained turn. Each turn is represented only by the initials of its
role and its fault. Ties in cost are broken by the ASCII order of the plans' edit codes.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

from rinkside.llm.audits import EMPTY_PATH, Path, update_best_path, relax_edge

KEEP, REROLE, DELETE, INSERT = b"KRDI"
EDIT_COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
# Extra cost of retaining a turn, by fault code; blank and duplicate turns must be deleted.
SELF_TRANSITION_COSTS = {"-": 0, "t": 3}

START, END = "^", "$"
# Required next role per state. Ordered so that one pass finds every useful insertion sequence.
NEXT_ROLE = {START: "u", "s": "u", "a": "u", "u": "a"}


class EditPlan(NamedTuple):
    """The total cost and each edit's code, resulting state and turn index (-1 for insertions)."""

    cost: int
    audit: str
    states: str
    places: list[int]


class SegmentPath(NamedTuple):
    """A segment's best path between two states; `rank` orders paths with the same `entry`."""

    entry: str
    exit: str
    cost: int
    rank: int
    turns_left: int


def find_min_cost_paths(
    initials: str, faults: str, entry: str, is_last: bool
) -> dict[str, Path]:
    """Return the minimum-cost path through the turns to each state, or only to `END` if `is_last`.

    Non-final paths never end with an insertion, so that none is a prefix of another.
    """
    paths = {entry: EMPTY_PATH}
    for role, fault in zip(initials, faults, strict=True):
        prev_paths, paths = _with_insertions(paths), {}
        for state, path in prev_paths.items():
            relax_edge(paths, state, path, DELETE, EDIT_COSTS[DELETE])
            if fault not in SELF_TRANSITION_COSTS:
                continue
            edit = KEEP if role == NEXT_ROLE[state] else REROLE
            relax_edge(
                paths,
                NEXT_ROLE[state],
                path,
                edit,
                EDIT_COSTS[edit] + SELF_TRANSITION_COSTS[fault],
            )
            if (state, role) == (START, "s"):
                relax_edge(
                    paths,
                    role,
                    path,
                    KEEP,
                    EDIT_COSTS[KEEP] + SELF_TRANSITION_COSTS[fault],
                )
    if not is_last:
        return paths
    final_paths = {}
    for state, path in _with_insertions(paths).items():
        if state in (START, "a"):
            update_best_path(final_paths, END, path)
    return final_paths


def _with_insertions(paths: dict[str, Path]) -> dict[str, Path]:
    for state, next_state in NEXT_ROLE.items():
        if state in paths:
            relax_edge(paths, next_state, paths[state], INSERT, EDIT_COSTS[INSERT])
    return paths


def plan_edits(
    initials: str, faults: str, entry: str = START, exit_state: str = END
) -> EditPlan:
    """Return the minimum-cost edit plan for a conversation, or for a segment between two states."""
    path = find_min_cost_paths(initials, faults, entry, exit_state == END)[exit_state]
    edits = path.audit.symbols()
    states = []
    turn_indices = []
    state = entry
    turn_index = 0
    for edit in edits:
        if edit != DELETE:
            state = initials[turn_index] if edit == KEEP else NEXT_ROLE[state]
        states.append(state)
        turn_indices.append(-1 if edit == INSERT else turn_index)
        turn_index += edit != INSERT
    return EditPlan(path.cost, edits.decode(), "".join(states), turn_indices)


def passages(initials: str, faults: str, is_last: bool) -> list[SegmentPath]:
    """Return a segment's minimum-cost paths from every possible entry state."""
    segment_paths = []
    for entry in NEXT_ROLE:
        paths = find_min_cost_paths(initials, faults, entry, is_last)
        sorted_paths = sorted(
            (path.audit.symbols(), state, path.cost) for state, path in paths.items()
        )
        for rank, (edits, state, cost) in enumerate(sorted_paths):
            segment_paths.append(
                SegmentPath(entry, state, cost, rank, len(edits) - edits.count(DELETE))
            )
    return segment_paths


def find_best_segment_paths(
    segments: Sequence[Sequence[SegmentPath]],
) -> Iterator[SegmentPath]:
    """Yield each segment's path in the optimal plan, using the same dynamic program over ranks."""
    paths = {START: EMPTY_PATH}
    for candidates in segments:
        prev_paths, paths = paths, {}
        for candidate in candidates:
            if candidate.entry in prev_paths:
                relax_edge(
                    paths,
                    candidate.exit,
                    prev_paths[candidate.entry],
                    candidate.rank,
                    candidate.cost,
                )
    state = START
    for candidates, rank in zip(segments, paths[END].audit.symbols(), strict=True):
        yield (
            selected := next(
                path for path in candidates if (path.entry, path.rank) == (state, rank)
            )
        )
        state = selected.exit
