"""Prefix-sharing audit trails for lexicographic tie-breaking in dynamic programming.

A trail stores a pointer to its prefix plus one symbol, so appending requires no copying. It also
stores a rolling hash and pointers to the ancestors 2, 4, 8, ... symbols back (binary lifting). Two
trails are compared by finding the end of their longest common prefix in O(log n) steps.
"""

from typing import NamedTuple

HASH_BASE = 1_000_003
HASH_MODULUS = 2**61 - 1


class Audit:
    """A sequence of small integer symbols. All sequences are rooted at `EMPTY_AUDIT`."""

    __slots__ = ("ancestors", "digest", "length", "symbol")

    def __init__(self, prefix: "Audit | None", symbol: int):
        self.symbol = symbol
        self.length = 0
        self.digest = 0
        self.ancestors = []
        if prefix is not None:
            self.length = prefix.length + 1
            self.digest = (prefix.digest * HASH_BASE + symbol + 1) % HASH_MODULUS
            self.ancestors.append(prefix)
            for level in range(self.length.bit_length() - 1):
                self.ancestors.append(self.ancestors[level].ancestors[level])

    def symbols(self) -> bytes:
        reversed_symbols, node = bytearray(), self
        while node.length:
            reversed_symbols.append(node.symbol)
            node = node.ancestors[0]
        return bytes(reversed(reversed_symbols))

    def precedes(self, other: "Audit") -> bool:
        """Return whether this sequence is strictly before `other` in lexicographic order."""
        length = min(self.length, other.length)
        left = self._prefix(length)
        right = other._prefix(length)
        for level in reversed(range(length.bit_length())):
            if level < len(left.ancestors):
                ancestor_pair = left.ancestors[level], right.ancestors[level]
                if ancestor_pair[0].digest != ancestor_pair[1].digest:
                    left, right = ancestor_pair
        # The remaining prefixes have equal hashes, but only node identity guarantees equality.
        # Reaching the common ancestor takes a single step unless there is a hash collision.
        is_less = self.length < other.length
        while left is not right:
            if left.symbol != right.symbol:
                is_less = left.symbol < right.symbol
            left = left.ancestors[0]
            right = right.ancestors[0]
        return is_less

    def _prefix(self, length: int) -> "Audit":
        node = self
        while node.length > length:
            node = node.ancestors[(node.length - length).bit_length() - 1]
        return node


EMPTY_AUDIT = Audit(None, 0)


class Path(NamedTuple):
    cost: int
    audit: Audit


EMPTY_PATH = Path(0, EMPTY_AUDIT)


def update_best_path(best_paths: dict[str, Path], state: str, path: Path) -> None:
    """Store `path` if it has the lowest cost for `state`, breaking ties by audit trail order."""
    current = best_paths.get(state)
    is_cheaper = current is None or path.cost < current.cost
    if is_cheaper or (path.cost == current.cost and path.audit.precedes(current.audit)):
        best_paths[state] = path


def relax_edge(
    best_paths: dict[str, Path], state: str, path: Path, symbol: int, cost: int
) -> None:
    """Extend `path` by one edge as a candidate for `state`, unless it exceeds the best cost."""
    if state not in best_paths or path.cost + cost <= best_paths[state].cost:
        update_best_path(
            best_paths, state, Path(path.cost + cost, Audit(path.audit, symbol))
        )
