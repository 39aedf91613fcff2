"""Build training data for the block labeller without manual annotation.

Crawled pages get weak labels wherever their markup distinguishes the article from boilerplate. Their text
is also used to fill synthetic layouts, where every label is known. Many synthetic pages have no semantic
tags or classes, which trains the labeller to rely on text length, links and neighbouring blocks.
"""

import random
from collections.abc import Sequence
from html import escape

from tianguis.llm.bilstm import UNLABELLED
from tianguis.llm.html_blocks import (
    PART_KEYWORDS,
    Block,
    extract_leaf_blocks,
    path_bits,
)

PART_TAGS = {
    "content": ["article", "main"],
    "menu": ["nav", "menu"],
    "header": ["header"],
    "footer": ["footer"],
    "sidebar": ["aside"],
    "notice": ["dialog"],
    "form": ["form"],
}
ARTICLE_MASK = path_bits(PART_TAGS["content"])
BOILERPLATE_MASK = path_bits(
    [
        *(tag for part, tags in PART_TAGS.items() if part != "content" for tag in tags),
        *(
            f".{word}"
            for part, words in PART_KEYWORDS.items()
            if part != "content"
            for word in words
        ),
        *("button", "label", "select"),
    ]
)
# Unlike a form or a class such as "with-sidebar", these never enclose the article.
DEFINITE_BOILERPLATE_MASK = path_bits(
    [
        "aside",
        "dialog",
        "footer",
        "nav",
        *(f".{word}" for word in PART_KEYWORDS["advert"]),
    ]
)
HEADLINE_MASK = path_bits(["h1"])

# Article markup templates. Common ones are repeated to increase their sampling weight. SHORT_BLOCKS entries are
# (container tag, item tag, maximum consecutive items).
PARAGRAPH_TEMPLATES = ["<p>{}</p>"] * 5 + ["<div>{}</div>"] * 2 + ["<p><em>{}</em></p>"]
HEADLINE_TEMPLATES = ["<h1>{}</h1>"] * 5 + [
    "",
    "<h2>{}</h2>",
    "<header><h1>{}</h1></header>",
    *(
        f'<{tag} class="{word}-header"><h1>{{}}</h1></{tag}>'
        for tag, word in (("header", "entry"), ("div", "post"))
    ),
]
SHORT_BLOCKS = [
    ("ul", "li", 4),
    ("ol", "li", 4),
    ("blockquote", "p", 2),
    ("table", "td", 4),
    ("dl", "dd", 2),
    ("section", "p", 3),
    *(("", tag, 1) for tag in ("h2", "h2", "h3", "h4", "pre", "blockquote", "p")),
]
# Containers that can wrap both the article and its adjacent columns.
MAIN_CONTAINER_TEMPLATES = [
    "<main>{}</main>",
    '<div class="main">{}</div>',
    '<div class="content">{}</div>',
]

# Unicode private-use character that marks article text in a synthetic page.
ARTICLE_MARKER = "\ue000"


def infer_labels_from_markup(blocks: Sequence[Block]) -> list[int]:
    """Label each block 1 (main content), 0 (boilerplate) or ``UNLABELLED`` if its markup is ambiguous."""

    def infer_label(block: Block) -> int:
        if block.path & DEFINITE_BOILERPLATE_MASK:
            return 0
        if not block.path & ARTICLE_MASK:
            return 0 if has_article and not block.path & HEADLINE_MASK else UNLABELLED
        if block.inner_path & BOILERPLATE_MASK:
            return int(bool(block.inner_path & HEADLINE_MASK))
        return (
            UNLABELLED if block.path & BOILERPLATE_MASK or block.link_share > 0.5 else 1
        )

    has_article = any(
        block.path & ARTICLE_MASK and not block.path & BOILERPLATE_MASK
        for block in blocks
    )
    return [infer_label(block) for block in blocks]


class SyntheticPageGenerator:
    """Generates labelled pages by filling random layouts with random spans of the given words."""

    def __init__(self, words: Sequence[str], seed: int = 0):
        self._words = [
            escape(word.replace(ARTICLE_MARKER, "")) or "-" for word in words
        ] or ["word"]
        self._draw = random.Random(seed)
        self._telling = 1.0

    def _chance(self, probability: float) -> bool:
        return self._draw.random() < probability

    def _text(self, min_words: int, max_words: int) -> str:
        start = self._draw.randrange(len(self._words))
        length = self._draw.randint(min_words, max_words)
        return " ".join(
            self._words[(start + i) % len(self._words)] for i in range(length)
        )

    def _some(
        self, template: str, repeat_range: tuple[int, int], word_range: tuple[int, int]
    ) -> str:
        return "".join(
            template.format(self._text(*word_range))
            for _ in range(self._draw.randint(*repeat_range))
        )

    def _links(self, max_words: int) -> str:
        if self._chance(0.7):
            return (
                f"<ul>{self._some('<li><a>{}</a></li>', (2, 7), (1, max_words))}</ul>"
            )
        return self._some(
            self._draw.choice(["<a>{}</a> | ", "<p><a>{}</a></p>"]),
            (2, 6),
            (1, max_words),
        )

    def _meaningless_class(self) -> str:
        return " ".join(
            "".join(self._draw.choices("bcdfgkxz", k=3))
            for _ in range(self._draw.choice([0, 0, 1, 3]))
        )

    def _wrap(self, part: str, inner_html: str, telling: bool = False) -> str:
        """Wrap a page part in an element with a semantic tag, a semantic class, both or neither.

        Setting ``telling`` guarantees at least one of the two.
        """
        tag = self._draw.choice(["div", "div", "section"])
        class_names = self._meaningless_class()
        if telling or self._chance(self._telling):
            use_semantic_tag = part in PART_TAGS and self._chance(0.5)
            tag = self._draw.choice(PART_TAGS[part]) if use_semantic_tag else tag
            if not use_semantic_tag or self._chance(0.2):
                class_names += " " + self._draw.choice(PART_KEYWORDS[part])
        return f'<{tag} class="{class_names}">{inner_html}</{tag}>'

    def _comment(self) -> str:
        author = self._some(
            self._draw.choice(["<b>{}</b>", "<div><a>{}</a></div>"]),
            (self._telling < 1, 1),
            (1, 3),
        )
        body = self._some("<p>{}</p>", (1, 2), (3, 70))
        body = self._wrap("content", body) if self._chance(0.2) else body
        return self._draw.choice(
            ["<div>{}</div>", "<li>{}</li>", "<article>{}</article>", "{}"]
        ).format(author + body)

    def _furniture(self, part: str, telling: bool = False) -> str:
        heading = self._some(
            self._draw.choice(["<h2>{}</h2>", "<h3>{}</h3>", "<h4>{}</h4>"]),
            (0, 1),
            (1, 4),
        )
        line = self._draw.choice(["{}", "<p>{}</p>"]).format(
            self._text(2, 60 if telling or self._telling == 1 else 16)
        )
        if part in ("menu", "sharing"):
            inner_html = self._links(2) if self._chance(0.9) else line
        elif part == "header":
            inner_html = (
                self._some(
                    self._draw.choice(["<h1>{}</h1>", "<a>{}</a>"]), (0, 1), (1, 3)
                )
                + line
            )
        elif part == "sidebar":
            teasers = [
                self._links(9),
                line,
                line + self._links(9),
                f"<article>{line}</article>",
            ]
            inner_html = heading + self._draw.choice(teasers)
        elif part == "form":
            inner_html = (
                heading
                + line
                + self._some(
                    "<label>{0}</label><input><button>{0}</button>", (0, 2), (1, 3)
                )
            )
        elif part == "comments":
            inner_html = heading + "".join(
                self._comment() for _ in range(self._draw.randint(1, 4))
            )
        else:
            inner_html = line + self._draw.choice(
                ["", "", self._links(3), f"<button>{self._text(1, 2)}</button>"]
            )
        return self._wrap(part, inner_html, telling)

    def _passage(self, template: str) -> str:
        marker = ARTICLE_MARKER
        link = f" <a>{self._text(1, 4)}</a> " if self._chance(0.25) else ""
        if self._chance(0.7):
            return template.format(
                marker
                + (
                    self._text(5, 120) + link
                    if self._chance(0.75)
                    else self._text(1, 8)
                )
            )
        container_tag, item_tag, max_items = self._draw.choice(SHORT_BLOCKS)
        items = self._some(
            f"<{item_tag}>{marker}{{}}</{item_tag}>", (1, max_items), (1, 14)
        )
        items = (
            f"<tbody><tr>{items}</tr></tbody>" if container_tag == "table" else items
        )
        return f"<{container_tag}>{items}</{container_tag}>" if container_tag else items

    def _article(self) -> str:
        template = self._draw.choice(
            [
                *PARAGRAPH_TEMPLATES,
                f'<div class="{self._meaningless_class()}">{{}}</div>',
            ]
        )
        passages = [self._passage(template) for _ in range(self._draw.randint(1, 9))]
        for _ in range(self._draw.choice([0, 0, 1, 2, 3])):
            part = self._draw.choice(
                [part for part in PART_KEYWORDS if part not in ("content", "header")]
            )
            passages.insert(
                self._draw.randint(0, len(passages)),
                self._furniture(part, telling=True),
            )
        body = (
            self._wrap("content", "".join(passages))
            if self._chance(0.3)
            else "".join(passages)
        )
        article = (
            self._draw.choice([*HEADLINE_TEMPLATES, template]).format(
                ARTICLE_MARKER + self._text(2, 12)
            )
            + body
        )
        return article if self._chance(0.15) else self._wrap("content", article)

    def _layout_table(self, top: str, columns: Sequence[str], bottom: str) -> str:
        """Render a table-based page layout. Non-article cells may contain text or links with no wrapper element."""
        top, bottom = (
            self._draw.choice([part, self._text(2, 10), self._links(2)])
            for part in (top, bottom)
        )
        rows = [top] * self._chance(0.6) + [
            "<td>".join([self._links(2)] * self._chance(0.5) + list(columns)),
            bottom,
        ]
        return f"<table><tr><td>{'<tr><td>'.join(rows)}</table>"

    def page(self) -> tuple[list[Block], list[int]]:
        """Generate a page and return its blocks and their labels."""
        self._telling = self._draw.choice([1.0, 1.0, 0.7, 0.0])

        def sample_parts(*parts: str) -> str:
            return "".join(self._furniture(part) for part in parts if self._chance(0.5))

        top = sample_parts("notice", "header", "menu")
        bottom = sample_parts("form", "footer", "notice")
        columns = (
            sample_parts("sidebar", "advert"),
            self._article(),
            sample_parts("sharing", "comments", "sidebar"),
        )
        middle = "".join(columns)
        body = self._draw.choice(
            [top + middle + bottom] * 4
            + [
                top
                + self._draw.choice(MAIN_CONTAINER_TEMPLATES).format(middle)
                + bottom,
                f'<div class="{self._meaningless_class()}">{top}<div>{middle}</div>{bottom}</div>',
                self._layout_table(top, columns, bottom),
                f"<form>{top}{middle}{bottom}</form>",
                self._draw.choice(["", top])
                + columns[1]
                + self._draw.choice(["", bottom]),
            ]
        )
        blocks = extract_leaf_blocks(
            f"<html><body>{body}" if self._chance(0.7) else body
        )
        labels = [int(ARTICLE_MARKER in block.text) for block in blocks]
        return [
            block._replace(text=block.text.replace(ARTICLE_MARKER, ""))
            for block in blocks
        ], labels
