"""Block-max WAND over one shard's posting lists (Ding and Suel, 2011).

The cursors of a query's posting lists advance together in document order, and the current k-th
best score is the threshold that later documents must exceed. To vectorize the search, each step
processes all pivots in a window of blocks rather than one pivot at a time.

A full-document query has so many common terms that their block maxima sum to more than any
threshold. Such queries bound the long lists with fine-grained, per-document maxima, quantized
upward to one byte (Dimopoulos et al., 2013). All long lists can then be treated as trailing
(non-essential), and very few pivots are false positives.
"""

from functools import cached_property

import numpy as np

from rinkside.llm.arrays import sizes_to_offsets, concat_ranges, run_offsets

BLOCK_DOCS = 512
# Windows start small, unless an initial threshold is given, and grow as the threshold stabilizes.
WINDOW_GROWTH = 4
# Lists can be trailing while their maxima sum to at most the threshold. Each costs one cursor seek
# per pivot, so as their number grows, their score budget approaches this fraction of the threshold.
TRAILING_FRACTION = 0.2
# A list is long if it covers at least 1 in N documents, which caps the maxima stored per posting.
LONG_SPACING = 24
# Queries with at least this many long lists use the per-document maxima.
MANY_LISTS = 24
# Largest quantized maximum, chosen so that a sum over LISTS_PER_BYTE lists fits in one byte.
FINE_STEPS = 63
LISTS_PER_BYTE = 4


class PostingLists:
    """Posting lists of (document, score) in document order, with per-block maximum scores.

    `docs` and `scores` hold the concatenated lists, and `sizes` holds their lengths. Scores must
    be positive and sum without rounding error, so that bounds and ties are exact.
    """

    def __init__(
        self, docs: np.ndarray, scores: np.ndarray, sizes: np.ndarray, doc_count: int
    ):
        self.postings_read = 0
        self._docs = docs.astype(np.intp)
        self._scores = scores
        self._blocks = -(-doc_count // BLOCK_DOCS)
        self._stride = self._blocks * BLOCK_DOCS
        self._keys = np.repeat(np.arange(len(sizes)) * self._stride, sizes) + docs
        # A run is the slice of one posting list that falls within one block.
        self._run_bounds = run_offsets(self._keys // BLOCK_DOCS)
        run_lists, self._run_blocks = np.divmod(
            self._keys[self._run_bounds[:-1]] // BLOCK_DOCS, self._blocks
        )
        self._run_maxima = np.maximum.reduceat(scores, self._run_bounds[:-1])
        self._first_runs = np.searchsorted(run_lists, np.arange(len(sizes) + 1))
        self._maxima = np.maximum.reduceat(self._run_maxima, self._first_runs[:-1])
        self._starts = sizes_to_offsets(sizes)[:-1]
        self._sizes = sizes
        self._is_long = sizes >= doc_count / LONG_SPACING
        self._long_numbers = np.cumsum(self._is_long)

    def top(
        self, lists: np.ndarray, k: int, min_score: float = 0.0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` documents above `min_score` and their scores. Lower IDs win ties."""
        is_long = self._is_long[lists]
        if np.count_nonzero(is_long) >= MANY_LISTS:
            docs, scores = self._fine_step(
                lists[~is_long], lists[is_long], k, min_score
            )
            order = np.argsort(-scores, kind="stable")[:k]
            return docs[order], scores[order]

        lists = lists[np.argsort(self._maxima[lists])]
        runs, maxima = self._block_table(lists)
        cum_max = np.cumsum(maxima, axis=0)

        top_docs = np.empty(0, np.int64)
        top_scores = np.empty(0)
        start = 0
        end = WINDOW_GROWTH**2 if min_score else 1
        while len(lists) and start < self._blocks:
            threshold = top_scores[-1] if len(top_docs) == k else min_score
            window = np.s_[:, start:end]
            docs, scores = self._step(
                lists, runs[window], cum_max[window], start, threshold
            )
            top_docs = np.append(top_docs, docs)
            top_scores = np.append(top_scores, scores)
            order = np.argsort(-top_scores, kind="stable")[:k]
            top_docs = top_docs[order]
            top_scores = top_scores[order]
            start, end = end, end * WINDOW_GROWTH
        return top_docs, top_scores

    def _block_table(self, lists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the run index (-1 if absent) and maximum score for each list and block."""
        counts = self._first_runs[lists + 1] - self._first_runs[lists]
        run_ids = concat_ranges(self._first_runs[lists], counts)
        cells = (
            np.repeat(np.arange(len(lists)) * self._blocks, counts)
            + self._run_blocks[run_ids]
        )
        runs = np.full((len(lists), self._blocks), -1)
        maxima = np.zeros((len(lists), self._blocks))
        runs.ravel()[cells], maxima.ravel()[cells] = run_ids, self._run_maxima[run_ids]
        return runs, maxima

    def _read(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the documents and scores in `runs`, reading adjacent runs as one range."""
        range_offsets = run_offsets(runs - np.arange(len(runs)))
        starts = self._run_bounds[runs[range_offsets[:-1]]]
        postings = concat_ranges(
            starts, self._run_bounds[runs[range_offsets[1:] - 1] + 1] - starts
        )
        return self._docs.take(postings), self._scores.take(postings)

    def _step(
        self,
        lists: np.ndarray,
        runs: np.ndarray,
        cum_max: np.ndarray,
        block: int,
        threshold: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the documents and scores above `threshold` in the window starting at `block`.

        `cum_max` is the cumulative sum of block maxima, lowest-scoring list first. A block whose
        total cannot exceed the threshold is skipped in every list. In other blocks, lists before
        the pivot list are trailing: they cannot put a document above the threshold on their own,
        so their cursors seek only to pivots.
        """
        fractions = np.minimum(TRAILING_FRACTION + 1 / np.arange(1, len(lists) + 1), 1)
        trailing = cum_max <= fractions[:, None] * threshold
        leading_runs = runs[~trailing & (cum_max[-1] > threshold) & (runs >= 0)]
        docs, scores = self._read(leading_runs)
        first_doc = block * BLOCK_DOCS
        end_doc = (block + runs.shape[1]) * BLOCK_DOCS
        partial_scores = np.bincount(docs, scores, end_doc)[first_doc:].reshape(
            -1, BLOCK_DOCS
        )

        prefix = slice(trailing.any(axis=1).sum())
        upper_bounds = (
            partial_scores
            + (cum_max[prefix] * trailing[prefix]).max(axis=0, initial=0)[:, None]
        )
        pivots = np.flatnonzero(upper_bounds > threshold)
        list_idx, pivot_idx = np.nonzero(
            (trailing[prefix] & (runs[prefix] >= 0))[:, pivots // BLOCK_DOCS]
        )
        seek_keys = lists[list_idx] * self._stride + first_doc + pivots[pivot_idx]
        cursors = np.minimum(
            np.searchsorted(self._keys, seek_keys), len(self._keys) - 1
        )
        trailing_scores = self._scores[cursors] * (self._keys[cursors] == seek_keys)
        self.postings_read += len(docs) + len(seek_keys)
        totals = partial_scores.ravel()[pivots] + np.bincount(
            pivot_idx, trailing_scores, len(pivots)
        )
        return first_doc + pivots[totals > threshold], totals[totals > threshold]

    def _sum(self, lists: np.ndarray) -> np.ndarray:
        """Return each document's total score from a full scan of the given lists."""
        postings = concat_ranges(self._starts[lists], self._sizes[lists])
        self.postings_read += len(postings)
        return np.bincount(
            self._docs.take(postings), self._scores.take(postings), self._stride
        )

    @cached_property
    def _long_lists(self) -> "_LongLists":
        mask = np.repeat(self._is_long, self._sizes)
        sizes = self._sizes[self._is_long]
        return _LongLists(self._docs[mask], self._scores[mask], sizes, self._stride)

    def _fine_step(
        self, leading: np.ndarray, trailing: np.ndarray, k: int, min_score: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a superset of the top `k` documents above `min_score`, with their scores."""
        long_lists = self._long_lists
        list_ids = self._long_numbers[trailing]
        partial_scores = self._sum(leading)
        upper_bounds = long_lists.bounds(list_ids)
        upper_bounds += partial_scores

        # Both comparisons allow one quantization step for rounding error in the bounds.
        pivots = np.flatnonzero(upper_bounds > max(min_score - long_lists.step, 0))
        if len(pivots) > k:
            bounds = upper_bounds[pivots]
            pivots = pivots[
                bounds
                >= np.partition(bounds, -k)[-k] - (len(list_ids) + 1) * long_lists.step
            ]
        if not len(pivots):
            return pivots, np.empty(0)
        if (num_postings := long_lists.counts[pivots].sum()) < self._sizes[
            trailing
        ].sum():
            totals = partial_scores[pivots] + long_lists.scores(list_ids, pivots)
            self.postings_read += num_postings
        else:
            totals = partial_scores[pivots] + self._sum(trailing)[pivots]
        return pivots[totals > min_score], totals[totals > min_score]


class _LongLists:
    """Quantized maxima and a forward index for a shard's long lists, whose IDs start at 1."""

    def __init__(
        self, docs: np.ndarray, scores: np.ndarray, sizes: np.ndarray, doc_count: int
    ):
        list_ids = np.repeat(np.arange(1, len(sizes) + 1, dtype=np.int32), sizes)
        self.step = scores.max() / (FINE_STEPS - 1)
        self._steps = np.zeros((len(sizes) + 1, doc_count), np.uint8)
        self._steps[list_ids, docs] = (scores / self.step).astype(np.uint8) + 1

        doc_order = np.argsort(
            docs.astype(np.min_scalar_type(doc_count)), kind="stable"
        )
        self._numbers = list_ids[doc_order]
        self._scores = scores[doc_order]
        self.counts = np.bincount(docs, minlength=doc_count)
        self._starts = sizes_to_offsets(self.counts)

    def bounds(self, list_ids: np.ndarray) -> np.ndarray:
        """Return each document's score upper bound, at most one `step` too high per list."""
        padded = np.zeros(-(-len(list_ids) // LISTS_PER_BYTE) * LISTS_PER_BYTE, np.intp)
        padded[: len(list_ids)] = list_ids
        first_group, *other_groups = padded.reshape(LISTS_PER_BYTE, -1)
        steps = self._steps[first_group]
        for group in other_groups:
            steps += self._steps[group]
        return (
            steps.sum(axis=0, dtype=np.min_scalar_type(FINE_STEPS * len(list_ids)))
            * self.step
        )

    def scores(self, list_ids: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Return the exact scores of `docs`, summed over the given lists."""
        in_query = np.zeros(len(self._steps), bool)
        in_query[list_ids] = True
        postings = concat_ranges(self._starts[docs], self.counts[docs])
        scores = self._scores.take(postings) * in_query.take(
            self._numbers.take(postings)
        )
        return np.bincount(
            np.repeat(np.arange(len(docs)), self.counts[docs]), scores, len(docs)
        )
