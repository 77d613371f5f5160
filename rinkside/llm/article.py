"""Hash page elements for site template detection, and strip the template to extract article text.

An element can recur on a site in three ways, each with its own hash: as an identical subtree,
including text; as the same shape with different text, such as an ad; or just in the same page slot,
provided it also looks like boilerplate, such as a comment list.
"""

from collections.abc import Set
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

from rinkside.llm.layout import Layout, count_covering_elements
from rinkside.llm.markup import HEADINGS, Element, Page

PROSE_KINDS = frozenset([*HEADINGS, *"p li td th dd dt pre blockquote".split()])
# Weight given to text that recurs on the site when locating the main content.
RECURRING_WEIGHT = 0.01


class SiteTemplate(NamedTuple):
    """A site's `recurring` hashes and their `sitewide` subset.

    `is_well_known` is false if the site has too few pages for all its boilerplate to recur.
    """

    recurring: Set[int] = frozenset()
    sitewide: Set[int] = frozenset()
    is_well_known: bool = True


UNKNOWN_SITE_TEMPLATE = SiteTemplate(is_well_known=False)


def page_hashes(page: Page) -> tuple[int, list[int]]:
    """Return a fingerprint shared by an article's copies and revisions, and the hashes to count."""
    layout = Layout(page)
    fingerprint_text = "\n".join(page.blocks[index].text for index in layout.anchors)
    hashes = {element.subtree for element in page.elements}
    hashes.update(e.shape for e in page.elements if layout.may_be_frame(e))
    hashes.update(e.slot for e in page.elements if layout.looks_like_furniture(e))
    return xxh3_64_intdigest(fingerprint_text.encode()) >> 1, list(hashes)


def extract_article_text(
    page: Page, template: SiteTemplate = UNKNOWN_SITE_TEMPLATE
) -> str:
    """Return the visible blocks of a page, one per line, with the site template removed.

    Articles can quote each other, so a repeated body paragraph is removed only if it is sitewide.
    On a site with too few pages, likely boilerplate is removed even if it does not recur.
    Neither rule removes the headline or the longest body text.
    """
    blocks, (recurring, sitewide, is_well_known) = page.blocks, template
    recurring_counts = count_covering_elements(
        page, (e for e in page.elements if e.subtree in recurring)
    )
    frame_counts = count_covering_elements(
        page, (e for e in page.elements if e.shape in sitewide)
    )
    weights = (
        0 if frame_count else RECURRING_WEIGHT if n else 1
        for frame_count, n in zip(frame_counts, recurring_counts)
    )
    layout = Layout(
        page, [block.own_chars * weight for block, weight in zip(blocks, weights)]
    )
    prose_kinds = PROSE_KINDS | {
        block.tag.kind for block, n in zip(blocks, recurring_counts) if not n
    }

    def is_template(element: Element) -> bool:
        if layout.is_vital(element):
            return False
        is_prose = element.tag.kind in prose_kinds and not layout.is_outside(element)
        if element.subtree in (sitewide if is_prose else recurring):
            return True
        if element.shape in sitewide and layout.may_be_frame(element):
            return True
        is_candidate = element.slot in recurring or not is_well_known
        return is_candidate and layout.looks_like_furniture(element)

    removal_counts = count_covering_elements(
        page, (e for e in page.elements if e.tag.is_unseen or is_template(e))
    )
    return "\n".join(
        block.text
        for block, count in zip(blocks, removal_counts, strict=True)
        if not count
    )
