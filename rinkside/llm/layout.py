"""Locate a page's main content and the surrounding boilerplate. Nothing is removed here."""

from collections import Counter
from collections.abc import Collection, Iterable, Sequence
from itertools import accumulate

from rinkside.llm.markup import HEADINGS, Element, BoilerplateSignal, Page


def count_covering_elements(page: Page, elements: Iterable[Element]) -> list[int]:
    """Count how many of the given elements contain each block."""
    deltas = [0] * (len(page.blocks) + 1)
    for element in elements:
        deltas[element.start] += 1
        deltas[element.end] -= 1
    return list(accumulate(deltas[:-1]))


class _BlockSums:
    """Prefix sums for totalling a per-block value over an element's blocks."""

    def __init__(self, values: Iterable[float]):
        self._before = [0, *accumulate(values)]

    def __call__(self, element: Element) -> float:
        return self._before[element.end] - self._before[element.start]


class Layout:
    """A page's main content: the blocks from its headline through the slot with the most body text.

    `weights` scores each block as body text and defaults to its non-link character count. The
    detected range is not a strict boundary, since text outside it may also belong to the article.
    """

    def __init__(self, page: Page, weights: Sequence[float] | None = None):
        self._page, blocks = page, page.blocks
        self._unlinked = _BlockSums(block.own_chars for block in blocks)
        self._paragraphs = _BlockSums(b.own_chars * (b.tag.name == "p") for b in blocks)
        base_weights = (
            [block.own_chars for block in blocks] if weights is None else weights
        )
        visible_weights = self._without(
            base_weights, (e for e in page.elements if e.tag.is_unseen)
        )
        content_weights = self._without_marked(
            visible_weights, BoilerplateSignal.PLAIN, ["h1"]
        )
        body_weights = self._without_marked(
            content_weights, BoilerplateSignal.VAGUE, HEADINGS
        )

        body_indices = self._heaviest_slot(body_weights)
        self.anchors = (
            [max(body_indices, key=body_weights.__getitem__)] if body_indices else []
        )
        if (
            body_indices
            and (headline := self._headline(content_weights, body_weights)) is not None
        ):
            self.anchors.append(headline)
        spans = [self._home(index) for index in (*body_indices, *self.anchors)]
        if not spans:
            spans = [
                (e.start, e.end)
                for e in page.elements
                if e.tag.is_article and not e.tag.mark
            ]
        self._start = min((start for start, _ in spans), default=0)
        self._end = max((end for _, end in spans), default=0)
        self._stated = self._stated_around(self.anchors)
        self._in_articles = _BlockSums(
            count_covering_elements(
                page, (e for e in page.elements if e.tag.is_article)
            )
        )

    def is_vital(self, element: Element) -> bool:
        """Check if the element contains the headline or longest body block, and so must be kept."""
        return any(element.holds(index) for index in self.anchors)

    def is_outside(self, element: Element) -> bool:
        """Check if the element is outside the main content and any enclosing article or main."""
        return self._is_beside(element) and not (
            self._stated and self._stated.holds(element.start)
        )

    def may_be_frame(self, element: Element) -> bool:
        """Check if the element is outside the main content and has no paragraph text.

        A fixed structure is enough to identify such an element as part of the site template.
        """
        return self.is_outside(element) and not self._paragraphs(element)

    def looks_like_furniture(self, element: Element) -> bool:
        """Detect boilerplate from markup signals, link-only text or placement outside articles."""
        if self.is_vital(element):
            return False
        if element.tag.mark == BoilerplateSignal.PLAIN or (
            element.tag.mark and self._is_beside(element)
        ):
            return True
        is_outside_articles = self._stated is not None and not self._in_articles(
            element
        )
        return self.is_outside(element) and (
            is_outside_articles or not self._unlinked(element)
        )

    def _home(self, index: int) -> tuple[int, int]:
        """Return the span of a block's container, or its own span if the container is the page."""
        container = self._page.blocks[index].container
        return (
            (container.start, container.end) if container.depth else (index, index + 1)
        )

    def _is_beside(self, element: Element) -> bool:
        return element.end <= self._start or element.start >= self._end

    def _without(
        self, weights: Sequence[float], elements: Iterable[Element]
    ) -> list[float]:
        coverage = count_covering_elements(self._page, elements)
        return [
            0 if count else weight
            for weight, count in zip(weights, coverage, strict=True)
        ]

    def _without_marked(
        self,
        weights: Sequence[float],
        signal: BoilerplateSignal,
        heading_tags: Collection[str],
    ) -> list[float]:
        """Zero the weights in elements marked with `signal`, unless they wrap the main content.

        An element is exempt if it contains the top-weighted body block along with either one of
        `heading_tags` or the page's only prose.
        """
        blocks = self._page.blocks
        marked = [e for e in self._page.elements if e.tag.mark == signal]
        top_index = max(
            self._heaviest_slot(weights), key=weights.__getitem__, default=-1
        )
        masked_weights = self._without(weights, marked)
        if not any(element.holds(top_index) for element in marked):
            return masked_weights
        other_blocks = (
            b for w, b in zip(masked_weights, blocks) if w and not b.container.tag.mark
        )
        has_other_prose = any(block.tag.name in ("p", "h1") for block in other_blocks)
        count_headings = _BlockSums(block.tag.name in heading_tags for block in blocks)

        def wraps_main_content(element: Element) -> bool:
            is_only_prose = self._paragraphs(element) and not has_other_prose
            return element.holds(top_index) and bool(
                count_headings(element) or is_only_prose
            )

        return self._without(weights, (e for e in marked if not wraps_main_content(e)))

    def _heaviest_slot(self, weights: Sequence[float]) -> list[int]:
        """Return indices of nonzero-weight blocks in the container slot with the highest total."""
        slots = [block.container.slot for block in self._page.blocks]
        totals = Counter()
        for slot, weight in zip(slots, weights, strict=True):
            totals[slot] += weight
        top_slot = max(totals, key=totals.get, default=None)
        return [
            index
            for index, slot in enumerate(slots)
            if slot == top_slot and weights[index]
        ]

    def _stated_around(self, indices: Sequence[int]) -> Element | None:
        """Return the innermost article or main element containing all the given blocks."""
        semantic_elements = (
            e for e in self._page.elements if e.tag.is_article or e.tag.is_main
        )
        return next(
            (e for e in semantic_elements if indices and all(map(e.holds, indices))),
            None,
        )

    def _headline(
        self, content_weights: Sequence[float], body_weights: Sequence[float]
    ) -> int | None:
        """Return the index of the highest-level heading at or before the main text block.

        Ties go to the nearest heading. Site-level headings are excluded.
        """
        blocks = self._page.blocks
        ancestor = self._stated_around(self.anchors)

        def is_content_block(index: int) -> bool:
            if body_weights[index]:
                return True
            return (
                ancestor.holds(index) if ancestor else blocks[index].container.depth > 1
            )

        headings = (
            i
            for i in reversed(range(self.anchors[0] + 1))
            if blocks[i].tag.name in HEADINGS
            and content_weights[i]
            and is_content_block(i)
        )
        scope = ancestor or self._page.elements[-1]
        return min(
            headings,
            key=lambda i: (not scope.holds(i), blocks[i].tag.name),
            default=None,
        )
