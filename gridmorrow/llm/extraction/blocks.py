"""Parse HTML pages into leaf blocks and extract their model features.

A leaf block is the text between two block-level tags. The parser accepts any input and runs in linear time:
unclosed elements are closed with their parent, and unmatched end tags are ignored.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# HTML tags grouped by how they affect text. Any tag that is not inline is treated as block-level.
INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s samp
    small span strike strong sub sup time tt u var wbr""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HIDDEN_TAG_PATTERN = "script|style|title|textarea|noscript|template|iframe|svg"
# The open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
    "body": {"head"},
}
PAGE_LEVEL_TAGS = frozenset({"html", "head", "body"})

MARKUP_PATTERN = re.compile(
    rf"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | (?P<unseen>{HIDDEN_TAG_PATTERN})(?=[\s/>])[^>]*+(?:(?<=/)>|.*?(?:</(?P=unseen)\b[^>]*+>?|\Z))
      | (?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
NAME_PART_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python rejects integer strings with thousands of digits. Eight digits already exceed the Unicode range.
NUMERIC_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
# Ancestor markers are only inherited while their count is below this limit, which bounds the cost per element.
MAX_MARKERS = 64


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element with its own and inherited markers (tags and name parts) and its nearest block ancestor."""

    tag: str
    marks: frozenset[str]
    hidden: bool = False
    container: "Element | None" = None

    @property
    def block(self) -> "Element":
        return self.container if self.tag in INLINE_TAGS else self


class Block(NamedTuple):
    text: str
    element: Element
    link_share: float


def leaf_blocks(html: str) -> list[Block]:
    """Return the visible blocks in document order, with character references decoded and whitespace collapsed."""
    parser, position = _BlockParser(), 0
    for match in MARKUP_PATTERN.finditer(html):
        if match.start() > position:
            parser.add_text(html[position : match.start()])
        position = match.end()
        if match["closing"]:
            parser.close(match["tag"].lower())
        elif match["tag"]:
            parser.open(match["tag"].lower(), match["attributes"])
    parser.add_text(html[position:])
    parser.end_block()
    return parser.blocks


def block_features(blocks: list[Block]) -> list[list[str]]:
    """Return each block's feature names, derived from its ancestors, text and position in the page."""
    non_link_chars: Counter[Element | None] = Counter()
    for block in blocks:
        non_link_chars[block.element.container] += len(block.text) * (
            1 - block.link_share
        )
    total = max(non_link_chars.total(), 1)
    headline_idx = next(
        (i for i, block in enumerate(blocks) if block.element.tag == "h1"), None
    )
    features_by_block = []
    for i, (text, element, link_density) in enumerate(blocks):
        features = [
            "block",
            *element.marks,
            f"leaf:{element.tag}",
            f"length:{min(len(text).bit_length(), 10)}",
            f"links:{round(3 * link_density)}",
            f"sentence:{text[-1] in '.!?。'}",
            f"legal:{'©' in text}",
            f"siblings:{int(4 * non_link_chars[element.container] / total)}",
        ]
        if headline_idx is not None:
            is_headline_sibling = (
                element.container is blocks[headline_idx].element.container
            )
            features.append(
                "headline:before"
                if i < headline_idx
                else f"headline:beside:{is_headline_sibling}"
            )
        features_by_block.append(features)
    return features_by_block


class _BlockParser:
    """Tracks the stack of open elements and the current block while parsing a page."""

    def __init__(self):
        self.blocks: list[Block] = []
        self._path = [Element("", frozenset())]
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = 0

    def add_text(self, raw: str) -> None:
        if not self._path[-1].hidden:
            text = (
                unescape(NUMERIC_CHAR_REF_PATTERN.sub(r"&#\1", raw))
                if "&" in raw
                else raw
            )
            self._pieces.append(text)
            if self._open.get("a"):
                self._linked += len(text.strip())

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    Block(text, self._path[-1].block, min(self._linked / len(text), 1))
                )
            self._pieces, self._linked = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._pieces.append(" ")
        elif tag not in INLINE_TAGS:
            self.end_block()
            while (
                enclosing_tag := self._path[-1].block.tag
            ) == "p" or enclosing_tag in IMPLIED_END_TAGS.get(tag, ()):
                self._pop_through(enclosing_tag)
        if tag not in VOID_TAGS:
            parent = self._path[-1]
            names, hidden = _parse_attributes(attributes) if attributes else ((), False)
            markers = parent.marks
            if tag not in INLINE_TAGS and tag not in PAGE_LEVEL_TAGS:
                markers = (
                    markers if len(markers) < MAX_MARKERS else frozenset()
                ).union(names, [f"in:{tag}"])
            self._path.append(
                Element(tag, markers, hidden or parent.hidden, parent.block)
            )
            self._open[tag] += 1

    def close(self, tag: str) -> None:
        if tag not in INLINE_TAGS:
            self.end_block()
        if self._open.get(tag):
            # An inline end tag cannot close its enclosing block, unless it ends a link that wraps the block.
            if tag == "a" and self._path[-1].tag not in INLINE_TAGS:
                self.end_block()
                self._pop_through(tag)
            elif tag in INLINE_TAGS:
                while self._path[-1].tag in INLINE_TAGS and self._pop() != tag:
                    continue
            else:
                self._pop_through(tag)

    def _pop_through(self, tag: str) -> None:
        while self._pop() != tag:
            continue

    def _pop(self) -> str:
        tag = self._path.pop().tag
        self._open[tag] -= 1
        return tag


def _parse_attributes(attributes: str) -> tuple[list[str], bool]:
    """Return markers for the parts of an element's class, id and role, and whether the element is hidden."""
    values = {
        name.lower(): value for name, value in ATTRIBUTE_PATTERN.findall(attributes)
    }
    identifiers = (
        f"{values.get('class', '')} {values.get('id', '')} {values.get('role', '')}"
    )
    hidden = "hidden" in values or (
        "style" in values and bool(HIDDEN_STYLE_PATTERN.search(values["style"]))
    )
    return [
        f"name:{part.lower()}" for part in NAME_PART_PATTERN.findall(identifiers)
    ], hidden
