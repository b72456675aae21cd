"""Parse an HTML page into leaf blocks: runs of visible text with their enclosing elements."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg "
    "template textarea title video".split()
)
_PROSE_TAGS = set(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre".split()
)
_BLOCK_TAGS = _PROSE_TAGS | set(
    "address article aside body center details dialog div dl fieldset figure footer form header "
    "hgroup hr legend main menu nav ol search section summary table tbody td tfoot th thead tr "
    "ul".split()
)
# Open elements that each start tag implicitly closes. Any block tag closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dd": {"p", "dd", "dt"},
    "dt": {"p", "dd", "dt"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
    "tbody": {"p", "td", "th", "tr", "thead", "caption"},
}

# Tags, and keywords in a class, id or role, that sites use to mark boilerplate and content.
_BOILERPLATE_TAGS = set("aside dialog footer form menu nav search".split())
BOILERPLATE_WORDS = set(
    "ad ads adsbygoogle advert advertisement advertising adverts aside banner breadcrumb "
    "breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies "
    "copyright disclaimer discussion foot footer gdpr login masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo recommended related replies reply "
    "respond share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar "
    "widget".split()
)
_CONTENT_WORDS = set("article content entry main post story".split())
_HINT_ATTRIBUTES = ("role", "class", "itemprop", "id")
# Modifier classes like "has-sidebar" or "tag-social" describe the content, not the element's role.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<![a-z])(?:has|with|no|tag|category)[-_]\S*")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class ElementHint(NamedTuple):
    """A hint about an element's role: its boilerplate keyword (``word``), if any, and ``source``."""

    word: str = ""
    source: str = ""
    is_content: bool = False


@dataclass(slots=True, eq=False)
class Box:
    """A block element spanning the page's blocks from ``first`` to ``end`` (exclusive).

    Among this element and its ancestors, ``tags`` holds all tag names, ``name`` is the nearest
    non-empty hint, ``furniture`` is the nearest boilerplate element, ``doubts`` is the number of
    boilerplate elements, and ``in_content`` is true if any is marked as content. ``look`` is the
    element's (tag, class) signature, and ``child_looks`` counts its children by signature.
    """

    tag: str
    look: tuple[str, str | None] = ("", None)
    parent: "Box | None" = None
    depth: int = 0
    tags: frozenset[str] = frozenset()
    name: ElementHint = ElementHint()
    furniture: "Box | None" = None
    doubts: int = 0
    in_content: bool = False
    first: int = 0
    end: int = 0
    child_looks: dict = field(default_factory=dict)

    @property
    def alike(self) -> int:
        """The number of siblings with the same tag and class, including this element."""
        return self.parent.child_looks[self.look] if self.parent else 1


class Block(NamedTuple):
    """Text between block tags, with entities decoded and whitespace collapsed to single spaces."""

    text: str
    link_chars: int
    box: Box


def parse_leaf_blocks(html: str) -> list[Block]:
    """Return a page's blocks in document order, tolerating missing and unmatched end tags."""
    parser = _BlockParser()
    parser.feed(html.removeprefix("\N{BYTE ORDER MARK}"))
    parser.close()
    return parser.blocks


class _OpenElement(NamedTuple):
    tag: str
    box: Box
    is_link: bool
    is_unseen: bool


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks = []
        self._open = [_OpenElement("", Box(""), False, False)]
        self._places = defaultdict(list)
        self._parts, self._link_chars = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        parent = self._open[-1]
        if tag in _BLOCK_TAGS and not parent.is_unseen:
            self._end_block()
            while parent.box.tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self._close_from(self._places[parent.box.tag][-1])
                parent = self._open[-1]
        elif tag == "br":
            self.handle_data(" ")
        if tag in _VOID_TAGS:
            return

        attributes = dict(attrs)
        box = parent.box
        is_hidden = (
            parent.is_unseen or tag in _NON_TEXT_TAGS or _is_hidden(tag, attributes)
        )
        if not is_hidden and (
            tag in _BLOCK_TAGS or attributes and box.tag not in _PROSE_TAGS
        ):
            hint = _get_element_hint(tag, attributes, box)
            if tag in _BLOCK_TAGS or hint.word:
                self._end_block()
                box = self._new_box(tag, attributes.get("class"), box, hint)
        self._places[tag].append(len(self._open))
        self._open.append(
            _OpenElement(tag, box, parent.is_link or "href" in attributes, is_hidden)
        )

    def handle_endtag(self, tag: str) -> None:
        if stack_indices := self._places.get(tag):
            # An inline element's end tag doesn't close the blocks that were opened inside it.
            if (
                tag in _BLOCK_TAGS
                or self._open[stack_indices[-1]].box is self._open[-1].box
            ):
                self._close_from(stack_indices[-1])

    def handle_data(self, data: str) -> None:
        parent = self._open[-1]
        if not parent.is_unseen:
            self._parts.append(data)
            if parent.is_link:
                self._link_chars += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip the section as a comment, like browsers. The base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._close_from(1)
        self._end_block()
        self._open[0].box.end = len(self.blocks)

    def _new_box(
        self, tag: str, classes: str | None, parent: Box, hint: ElementHint
    ) -> Box:
        tags = parent.tags if tag in parent.tags else parent.tags | {tag}
        box = Box(
            tag, (tag, classes), parent, parent.depth + 1, tags, first=len(self.blocks)
        )
        box.name = hint if any(hint) else parent.name
        box.furniture = box if hint.word else parent.furniture
        box.doubts = parent.doubts + bool(hint.word)
        box.in_content = parent.in_content or hint.is_content
        parent.child_looks[box.look] = parent.child_looks.get(box.look, 0) + 1
        return box

    def _close_from(self, stack_index: int) -> None:
        while len(self._open) > stack_index:
            if self._open[-1].box is not self._open[-2].box:
                self._end_block()
                self._open[-1].box.end = len(self.blocks)
            self._places[self._open.pop().tag].pop()

    def _end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                link_chars = min(self._link_chars, len(text))
                self.blocks.append(Block(text, link_chars, self._open[-1].box))
            self._parts, self._link_chars = [], 0


def _is_hidden(tag: str, attributes: dict[str, str | None]) -> bool:
    if not attributes or tag in ("html", "body"):
        return False
    style = (attributes.get("style") or "").replace(" ", "").lower()
    return (
        "hidden" in attributes
        or "display:none" in style
        or "visibility:hidden" in style
    )


def _get_element_hint(
    tag: str, attributes: dict[str, str | None], parent: Box
) -> ElementHint:
    words = set()
    matches = [(tag, "tag")] if tag in _BOILERPLATE_TAGS else []
    for attribute in (
        _HINT_ATTRIBUTES if attributes and tag not in ("html", "body") else ()
    ):
        value = _MODIFIER_CLASS_PATTERN.sub("", attributes.get(attribute) or "")
        attribute_words = {word.lower() for word in _WORD.findall(value)}
        source = attribute if len(attribute_words) == 1 else f"part of {attribute}"
        matches += [
            (word, source) for word in sorted(attribute_words & BOILERPLATE_WORDS)
        ]
        words |= attribute_words
    # A content header holds the title; any other header is site boilerplate.
    if "header" in (tag, *words) and not (
        parent.in_content or words & _CONTENT_WORDS - {"main"}
    ):
        matches.append(("header", "tag"))
    is_content = tag in ("article", "main") or not words.isdisjoint(_CONTENT_WORDS)
    return ElementHint(*(matches[0] if matches else ()), is_content=is_content)
