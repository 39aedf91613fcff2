"""Parse a web page into leaf blocks of visible text, each with its ancestors' tags and class words.

The parser makes a single pass over the tags and tolerates malformed markup. A path is a bitmask with one
bit for each known tag or class word, one for each page part those words identify, and a few hash buckets
shared by all other names.
"""

import re
import zlib
from collections import Counter
from collections.abc import Iterable
from html import unescape
from typing import NamedTuple

BLOCK_TAGS = frozenset(
    """address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html label legend li main menu nav ol option p pre section
    select summary table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INVISIBLE_TAGS = frozenset("audio canvas datalist object svg template video".split())
# Open elements that each start tag implicitly closes, innermost first, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": ["li"],
    "dt": ["dt", "dd"],
    "dd": ["dt", "dd"],
    "td": ["td", "th"],
    "th": ["td", "th"],
    "tr": ["td", "th", "tr"],
    "option": ["option"],
}

# The words that sites use in class, id and role attributes for each part of a page.
PART_KEYWORDS = {
    "content": "article body content entry main post story text".split(),
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pagination toolbar".split(),
    "header": "header masthead topbar".split(),
    "footer": "colophon contentinfo copyright footer legal".split(),
    "sidebar": "complementary popular recommended related side sidebar widget".split(),
    "notice": "alert consent cookie cookies dialog gdpr modal notice popup".split(),
    "advert": "ad ads advert advertisement banner promo sponsor sponsored".split(),
    "form": "login newsletter search signup subscribe".split(),
    "sharing": "share sharing social tags".split(),
    "comments": "comment comments discussion replies reply".split(),
}
KNOWN_NAMES = [
    *sorted(BLOCK_TAGS),
    "a",
    *(f".{word}" for words in PART_KEYWORDS.values() for word in words),
]
HASHED_BITS = 16
PATH_BITS = len(KNOWN_NAMES) + HASHED_BITS + len(PART_KEYWORDS)
BIT_BY_NAME = {name: 1 << index for index, name in enumerate(KNOWN_NAMES)}
PART_BIT_BY_CLASS = {
    f".{word}": 1 << index
    for index, words in enumerate(
        PART_KEYWORDS.values(), len(KNOWN_NAMES) + HASHED_BITS
    )
    for word in words
}

MARKUP_PATTERN = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:-->|\Z))
          | (script|style|title|textarea|noscript|iframe)(?=[\s/>]) .*? (?:</\1\s*>|\Z)
          | (/?) ([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+) (?:>|\Z)
          | [!?/][^>]*+(?:>|\Z) )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(r"""([\w:-]++)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
# Modifier classes such as "has-sidebar" and "tag-cookies" do not describe the element's own role.
MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|with|no|category|tag)[-_][\w-]+")
CLASS_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def path_bits(names: Iterable[str]) -> int:
    """Encode tag names and dot-prefixed class words as a path bitmask."""
    bits = 0
    for name in names:
        bits |= BIT_BY_NAME.get(name) or 1 << (
            len(KNOWN_NAMES) + zlib.crc32(name.encode()) % HASHED_BITS
        )
        bits |= PART_BIT_BY_CLASS.get(name, 0)
    return bits


class Block(NamedTuple):
    """A leaf block of text.

    ``path`` encodes all enclosing elements, and ``inner_path`` only those inside the nearest ``<article>`` or
    ``<main>``. ``levels_left`` is the number of the previous block's ancestors that closed before this block.
    """

    text: str
    path: int
    inner_path: int
    depth: int
    link_share: float
    tags_before: int
    levels_left: int


class _Element(NamedTuple):
    tag: str
    block_tag: str
    path: int
    inner_path: int
    depth: int
    hidden: bool


class _BlockParser:
    def __init__(self):
        self.blocks: list[Block] = []
        self._stack = [_Element("", "", 0, 0, 0, False)]
        self._n_open: Counter[str] = Counter()
        self._runs: list[str] = []
        self._holder: _Element | None = None
        self._link_chars = self._tags_before = self._last_depth = self._lowest_depth = 0

    def text(self, run: str) -> None:
        element = self._stack[-1]
        if element.hidden:
            return
        self._runs.append(
            unescape(OVERLONG_CHARREF_PATTERN.sub("\ufffd", run)) if "&" in run else run
        )
        if not run.isspace():
            if self._holder is None or element.depth < self._holder.depth:
                self._holder = element
            if self._n_open["a"]:
                self._link_chars += len(run)

    def end_block(self) -> None:
        if self._holder and (text := " ".join("".join(self._runs).split())):
            _, _, path, inner_path, depth, _ = self._holder
            link_density = min(1, self._link_chars / len(text))
            levels_closed = self._last_depth - self._lowest_depth
            self.blocks.append(
                Block(
                    text,
                    path,
                    inner_path,
                    depth,
                    link_density,
                    self._tags_before,
                    levels_closed,
                )
            )
            self._tags_before, self._last_depth, self._lowest_depth = 0, depth, depth
        self._runs, self._holder, self._link_chars = [], None, 0
        self._tags_before += 1

    def close(self, tag: str) -> None:
        while self._n_open[tag]:
            closed_tag = self._stack.pop().tag
            self._n_open[closed_tag] -= 1
            if closed_tag == tag:
                break
        self._lowest_depth = min(self._lowest_depth, self._stack[-1].depth)

    def open(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            for implied_end_tag in ("p", *IMPLIED_END_TAGS.get(tag, ())):
                if self._stack[-1].block_tag == implied_end_tag:
                    self.close(implied_end_tag)
        elif tag == "br":
            self.text(" ")
        if tag in VOID_TAGS or (tag in INVISIBLE_TAGS and attributes.endswith("/")):
            return

        parent, names = self._stack[-1], [tag]
        hidden = parent.hidden or tag in INVISIBLE_TAGS
        # Skip page-level classes, which carry no information about individual blocks.
        for name, value in (
            ATTRIBUTE_PATTERN.findall(attributes) if tag not in ("html", "body") else ()
        ):
            name = name.lower()
            if name in ("class", "id", "role"):
                names += [
                    f".{word.lower()}"
                    for word in CLASS_WORD_PATTERN.findall(
                        MODIFIER_CLASS_PATTERN.sub("", value)
                    )
                ]
            hidden = (
                hidden
                or name == "hidden"
                or (name == "style" and bool(HIDDEN_STYLE_PATTERN.search(value)))
            )
        element_bits = path_bits(names)
        inner_path = (
            0 if tag in ("article", "main") else parent.inner_path | element_bits
        )
        block_tag = tag if tag in BLOCK_TAGS else parent.block_tag
        self._stack.append(
            _Element(
                tag,
                block_tag,
                parent.path | element_bits,
                inner_path,
                parent.depth + 1,
                hidden,
            )
        )
        self._n_open[tag] += 1


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return the leaf blocks in document order, with character references decoded and whitespace collapsed.

    Comments, scripts, styles and hidden elements are skipped. Line breaks are treated as whitespace.
    """
    parser = _BlockParser()
    position = 0
    for markup in MARKUP_PATTERN.finditer(html):
        if markup.start() > position:
            parser.text(html[position : markup.start()])
        position = markup.end()
        _, is_end_tag, tag, attributes = markup.groups()
        if not tag:
            continue
        tag = tag.lower()
        if tag in BLOCK_TAGS:
            parser.end_block()
        if is_end_tag:
            parser.close(tag)
        else:
            parser.open(tag, attributes)
    parser.text(html[position:] or " ")
    parser.end_block()
    return parser.blocks
