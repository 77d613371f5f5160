"""Synthetic conversations and brute-force reference implementations of repair and trie building."""

import random
import re
from collections import defaultdict
from collections.abc import Iterable
from hashlib import sha256
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from rinkside.session import create_local_df
from tests.llm.corpus import nulls_first, with_clashing_columns

ROLES = ["user", "assistant"] * 4 + ["system", "tool", "User", "", None]
TEXTS = ["Hi.", "Why?", "Because! \n", "And then", "é😀.", " ", " \t\v", "", None]
# Maps a valid prefix of role initials to the shortest prefix with the same valid continuations.
CANONICAL_ROLE_PREFIXES = {
    "": "",
    "s": "s",
    "u": "u",
    "su": "u",
    "ua": "ua",
    "uau": "u",
}


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def random_turns(
    rng: random.Random, conv_id: int, num_turns: int, num_extra_texts: int = 0
) -> list[tuple]:
    texts = TEXTS + [f"Point {number}." for number in range(num_extra_texts)]
    turn_numbers = (rng.choice([n, n, n, n + 3, None]) for n in range(num_turns))
    return [
        (conv_id, turn, rng.choice(ROLES), rng.choice(texts)) for turn in turn_numbers
    ]


def create_conversations_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    df = create_local_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return with_clashing_columns(df.repartition(3))


def group_sorted_turns(rows: Iterable[tuple]) -> dict[int, list[tuple]]:
    """Group rows by conversation ID into sorted lists of (turn number, role, text) tuples."""
    turns_by_conv = defaultdict(list)
    normalized_rows = (
        (conv_id, turn, role or "", text or "") for conv_id, turn, role, text in rows
    )
    for conv_id, *turn in sorted(normalized_rows, key=nulls_first):
        if conv_id is not None:
            turns_by_conv[conv_id].append(tuple(turn))
    return turns_by_conv


def find_violations(turns: list[tuple]) -> list[str | None]:
    violations, seen = [], set()
    for _, role, text in turns:
        chars = re.findall(r"[^\x20\x09-\x0D]", text)
        violation = "truncated" if chars and chars[-1] not in ".!?" else None
        violations.append(
            "blank" if not chars else "duplicate" if (role, text) in seen else violation
        )
        seen.add((role, text))
    return violations


def brute_force_repair(turns: list[tuple]) -> tuple[int, str, list[tuple]]:
    """Return the best repair's cost, audit string and turns by comparing fully built plans."""

    def select_best_plans(candidates):
        best = {}
        for prefix, plan in sorted(candidates, key=lambda candidate: candidate[1]):
            if prefix in CANONICAL_ROLE_PREFIXES:
                best.setdefault(CANONICAL_ROLE_PREFIXES[prefix], plan)
        return best

    def extend_plans(plans, edits):
        return [
            (
                prefix + "".join(role[:1] or "?" for role, _ in added),
                (total + cost, audit + op, repaired + added),
            )
            for prefix, (total, audit, repaired) in plans.items()
            for cost, op, added in edits
        ]

    def apply_insertions(plans):
        insertions = [(3, "I", [(role, "")]) for role in ("user", "assistant")]
        for _ in range(3):
            plans = select_best_plans(
                [*plans.items(), *extend_plans(plans, insertions)]
            )
        return plans

    plans = apply_insertions({"": (0, "", [])})
    for (_, role, text), violation in zip(turns, find_violations(turns), strict=True):
        edits, penalty = [(4, "D", [])], 3 * (violation == "truncated")
        if violation not in ("blank", "duplicate"):
            edits += [
                (3 + penalty, "R", [(new_role, text)])
                for new_role in ("user", "assistant")
            ]
            edits.append((penalty, "K", [(role, text)]))
        plans = apply_insertions(select_best_plans(extend_plans(plans, edits)))
    return min(
        plan for prefix, plan in plans.items() if re.fullmatch("(s?(ua)+)?", prefix)
    )


def expected_report(turns: list[tuple]) -> tuple:
    turn_numbers = {turn for turn, _, _ in turns} - {None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    violation_counts = map(
        find_violations(turns).count, ("blank", "duplicate", "truncated")
    )
    invalid_transitions = sum(
        a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)
    )
    cost, audit, repaired = brute_force_repair(turns)
    return (
        gaps,
        *violation_counts,
        invalid_transitions,
        cost,
        audit,
        digest("\n".join(map(":".join, repaired))),
    )


def expected_trie_nodes(paths: dict[int, list[tuple]]) -> list[tuple]:
    """Return the expected row for each trie node.

    Each row holds the minimum conversation ID, depth, parent's minimum conversation ID, counts of
    conversations, children and leaves, characters saved by prefix sharing, and a digest of the
    IDs of the conversations that end at the node.
    """
    members = defaultdict(list)
    children = defaultdict(set)
    for conv_id, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append(conv_id)
        for depth in range(len(path)):
            children[tuple(path[:depth])].add(tuple(path[: depth + 1]))
    leaf_counts, saved_chars, nodes = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        conv_ids, child_nodes = members[node], children[node]
        leaf_counts[node] = sum(leaf_counts[child] for child in child_nodes) or 1
        saved_chars[node] = sum(saved_chars[child] for child in child_nodes)
        saved_chars[node] += (len(conv_ids) - 1) * len(node[-1][1]) if node else 0
        terminal_digest = digest(
            ",".join(str(id_) for id_ in conv_ids if len(paths[id_]) == len(node))
        )
        parent_id = members[node[:-1]][0] if node else None
        stats = len(conv_ids), len(child_nodes), leaf_counts[node], saved_chars[node]
        nodes.append((conv_ids[0], len(node), parent_id, *stats, terminal_digest))
    return sorted(nodes)
