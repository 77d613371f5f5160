"""Parse HTML into text blocks and their enclosing elements, with hashes for frequency counting."""

import re
from dataclasses import dataclass, field
from enum import IntEnum
from functools import lru_cache
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# Elements that delimit a text block.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Block elements that define page sections rather than paragraphs.
CONTAINER_TAGS = frozenset(
    "article aside body center dialog div footer form header html main nav section td".split()
)
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
# Elements that have no content.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Elements whose text is not rendered as page content.
INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Open elements that each start tag implicitly closes, in addition to a paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags, roles and class or id keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
ADVERT_WORDS = frozenset(
    "ad ads advert advertisement adverts promo sponsor sponsored".split()
)
COMMENT_WORDS = frozenset("comment comments replies reply".split())
BOILERPLATE_WORDS = (ADVERT_WORDS | COMMENT_WORDS).union(
    "breadcrumb breadcrumbs complementary consent contentinfo cookie cookies dialog disclaimer "
    "discussion footer gdpr menu modal nav navbar navigation newsletter notice pagination popup "
    "related search share sharing sidebar social subscribe toolbar".split()
)
# Keywords also used for article content, and keywords that only describe position or layout.
AMBIGUOUS_WORDS = frozenset("alert banner header masthead widget".split())
LAYOUT_WORDS = AMBIGUOUS_WORDS.union(
    "area articles bar block bottom box buttons container inline item left links list main page "
    "posts primary reader right section site slot thread top user wrap wrapper".split()
)

# Matches a comment, raw-text element, tag or declaration. An unterminated match extends to the
# end of the input, so no part of a page is scanned twice.
MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
        | (script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)
        | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
        | [!?][^>]*+>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# References with thousands of digits would exceed Python's integer string conversion limit.
OVERLONG_CHAR_REFERENCE = re.compile("&#[0-9]{100,};?")
# Modifier classes such as "has-sidebar" or "tag-cookies" do not describe the element's role.
MODIFIER = re.compile(r"\b(?:category|has|no|tag|with|without)[-_]\S*")
NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
NUMBER = re.compile("[0-9]+")
HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class BoilerplateSignal(IntEnum):
    """How strongly an element's tag or attributes indicate boilerplate."""

    NONE = 0
    VAGUE = 1
    PLAIN = 2


class Tag(NamedTuple):
    """A parsed start tag. `kind` is the tag name plus its classes with digits removed."""

    name: str
    kind: str
    mark: BoilerplateSignal
    is_unseen: bool
    is_advert: bool
    is_article: bool
    is_main: bool


@dataclass(slots=True, eq=False)
class Element:
    """An element spanning `blocks[start:end]`, nested `depth` levels below the body.

    `slot` hashes its DOM path (its own `kind` and those of its ancestors). `shape` also includes
    the slots of its descendants. `subtree` hashes its tags and text, ignoring attributes.
    """

    tag: Tag
    start: int
    depth: int = 0
    slot: int = 0
    end: int = 0
    shape: int = 0
    subtree: int = 0
    content: list[str] = field(default_factory=list)

    def holds(self, block_index: int) -> bool:
        return self.start <= block_index < self.end


class Block(NamedTuple):
    """A text block with its non-link character count, enclosing tag and container."""

    text: str
    own_chars: int
    tag: Tag
    container: Element


class Page:
    """A parsed page, with `blocks` in document order and non-empty `elements` in post-order.

    Any string can be parsed: missing end tags are inferred and unmatched ones are ignored.
    """

    def __init__(self, html: str):
        self.blocks: list[Block] = []
        self.elements: list[Element] = []
        self._open = [Element(read_tag("", ""), 0)]
        self._containers = self._open.copy()
        self._open_names: dict[str, int] = {}
        self._text: list[str] = []
        self._link_chars, self._in_link = 0, False
        self._muted_by: list[str] = []
        self._muted_depth = 0

        offset = 0
        for match in MARKUP.finditer(html):
            if match.start() > offset:
                self._add_text(html[offset : match.start()])
            offset = match.end()
            _, is_end_tag, name, attributes = match.groups()
            if is_end_tag:
                self._end(name.lower())
            elif name:
                self._start(read_tag(name, attributes), attributes.endswith("/"))
        self._add_text(html[offset:])
        self._end_block()
        while self._open:
            self._close()

    def _add_text(self, raw: str) -> None:
        if not self._muted_by:
            self._text.append(
                unescape(OVERLONG_CHAR_REFERENCE.sub("\ufffd", raw))
                if "&" in raw
                else raw
            )
            if self._in_link:
                self._link_chars += sum(map(len, self._text[-1].split()))

    def _start(self, tag: Tag, is_self_closing: bool) -> None:
        name = tag.name
        if name in BLOCK_TAGS:
            self._end_block()
            implied = IMPLIED_END_TAGS.get(name, ())
            while name != "br" and (
                (last := self._open[-1].tag.name) == "p" or last in implied
            ):
                self._close()
            if name not in VOID_TAGS:
                self._enter(tag)
        elif name in VOID_TAGS or (is_self_closing and name != "a"):
            return
        elif tag.is_unseen or tag.is_advert or name in self._muted_by[-1:]:
            if not self._muted_by:
                self._muted_depth = len(self._open)
            self._muted_by.append(name)
        elif name == "a":
            self._in_link = True

    def _enter(self, tag: Tag) -> None:
        parent = self._open[-1]
        depth = parent.depth + (tag.name not in ("html", "body"))
        slot = _hash(tag.kind, parent.slot) if depth else 0
        self._open.append(
            Element(tag, len(self.blocks), depth, slot, shape=_hash("", slot))
        )
        self._open_names[tag.name] = self._open_names.get(tag.name, 0) + 1
        if tag.name in CONTAINER_TAGS:
            self._containers.append(self._open[-1])

    def _end(self, name: str) -> None:
        if name in BLOCK_TAGS:
            self._end_block()
            if self._open_names.get(name):
                while self._close() != name:
                    pass
        elif name in self._muted_by[-1:]:
            self._muted_by.pop()
        elif name == "a":
            self._in_link = False

    def _end_block(self) -> None:
        if self._text:
            if text := " ".join("".join(self._text).split()):
                non_link_chars = len(text) - text.count(" ") - self._link_chars
                self.blocks.append(
                    Block(
                        text, non_link_chars, self._open[-1].tag, self._containers[-1]
                    )
                )
                self._open[-1].content.append(text)
            self._text, self._link_chars, self._in_link = [], 0, False

    def _close(self) -> str:
        element = self._open.pop()
        name = element.tag.name
        self._open_names[name] = self._open_names.get(name, 0) - 1
        if element is self._containers[-1]:
            self._containers.pop()
        if self._muted_by and len(self._open) < self._muted_depth:
            self._muted_by.clear()
        if element.content:
            element.end = len(self.blocks)
            element.subtree = _hash("\n".join([name, *element.content]))
            self.elements.append(element)
            if self._open:
                parent = self._open[-1]
                parent.content.append(f" {element.subtree}")
                parent.shape = _hash(str(element.shape), parent.shape)
        return name


def _hash(text: str, seed: int = 0) -> int:
    return xxh3_64_intdigest(text.encode(), seed) >> 1


@lru_cache(maxsize=1024)
def read_tag(name: str, raw_attrs: str) -> Tag:
    name = name.lower()
    attrs = {
        key.lower(): value.strip("\"'") for key, value in ATTRIBUTE.findall(raw_attrs)
    }
    classes = attrs.get("class", "")
    role = attrs.get("role", "")
    is_article = "article" in (name, role)
    is_main = "main" in (name, role)
    label_words = [
        _words(label) for label in MODIFIER.sub("", f"{classes} {role}").split()
    ]
    # Ids are often heading slugs such as "related-work", especially on sections.
    id_words = _words(attrs.get("id", ""))
    signal = BoilerplateSignal.NONE
    if (
        _classify_boilerplate(id_words) == BoilerplateSignal.PLAIN
        or id_words <= LAYOUT_WORDS
    ):
        is_slug = name == "section" and not id_words & COMMENT_WORDS
        signal = min(
            _classify_boilerplate(id_words),
            BoilerplateSignal.VAGUE if is_slug else BoilerplateSignal.PLAIN,
        )
    signal = max([signal, *map(_classify_boilerplate, label_words)])
    # Page-level and article-level classes describe layout rather than boilerplate.
    if (
        name in ("html", "body", *HEADINGS)
        or is_main
        or (is_article and signal == BoilerplateSignal.VAGUE)
    ):
        signal = BoilerplateSignal.NONE
    return Tag(
        name=name,
        kind=f"{name} {NUMBER.sub('', classes)}".strip(),
        mark=(
            BoilerplateSignal.PLAIN
            if name in BOILERPLATE_TAGS
            else max(signal, _classify_boilerplate({name} & AMBIGUOUS_WORDS))
        ),
        is_unseen=name in INVISIBLE_TAGS
        or "hidden" in attrs
        or bool(HIDING_STYLE.search(attrs.get("style", ""))),
        is_advert=signal == BoilerplateSignal.PLAIN
        and any(words & ADVERT_WORDS for words in [id_words, *label_words]),
        is_article=is_article,
        is_main=is_main,
    )


def _words(label: str) -> set[str]:
    return {word.lower() for word in NAME_WORD.findall(label)}


def _classify_boilerplate(words: set[str]) -> BoilerplateSignal:
    """Classify a label, returning `PLAIN` only if unambiguous (`share-bar`, not `share-price`)."""
    if words & BOILERPLATE_WORDS and words <= BOILERPLATE_WORDS | LAYOUT_WORDS:
        return BoilerplateSignal.PLAIN
    return (
        BoilerplateSignal.VAGUE
        if words & (BOILERPLATE_WORDS | AMBIGUOUS_WORDS)
        else BoilerplateSignal.NONE
    )
