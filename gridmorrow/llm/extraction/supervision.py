"""Weak supervision for main-content extraction.

Pages with semantic article markup are labelled from that markup, and supply the class names used by the
crawled sites. They do not represent pages without such markup, so they are supplemented with synthetic
pages that use common layouts and filler text, and whose main text is known by construction.
"""

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmorrow.llm.batches import map_text_batches
from gridmorrow.llm.extraction.blocks import Element, leaf_blocks
from gridmorrow.llm.frames import sample_by_hash

# Maps each page section to its semantic HTML tags and commonly used class names.
PAGE_SECTIONS = {
    "article": (
        "article main",
        "article content post entry story main post-body entry-content article-text",
    ),
    "menu": (
        "nav",
        "nav navbar navigation menu breadcrumb breadcrumbs pagination pager topbar toolbar tags",
    ),
    "header": ("header", "header masthead site-header branding logo top"),
    "footer": (
        "footer",
        "footer site-footer foot copyright legal colophon contentinfo bottom",
    ),
    "sidebar": (
        "aside",
        "sidebar side aside widget related recommended popular trending complementary rail",
    ),
    "notice": (
        "dialog",
        "notice cookie cookies consent gdpr alert popup modal overlay disclaimer paywall",
    ),
    "advert": (
        "",
        "ad ads advert advertisement adsbygoogle sponsor sponsored promo banner share social",
    ),
    "form": ("form", "newsletter subscribe signup login search form"),
    "comments": (
        "",
        "comments comment comment-list replies reply discussion responses disqus",
    ),
}
WRAPPER_NAMES = "page wrapper container row col inner layout box".split()
FILLER_WORDS = "a an of the and with every market river winter council morning evidence neighbour particular".split()


def _get_section_markers(section: str) -> frozenset[str]:
    tags, class_names = PAGE_SECTIONS[section]
    return frozenset(
        [
            *(f"in:{tag}" for tag in tags.split()),
            *(f"name:{name}" for name in class_names.split()),
        ]
    )


ARTICLE_TAGS = frozenset(
    marker for marker in _get_section_markers("article") if marker.startswith("in:")
)
BOILERPLATE_MARKERS = frozenset().union(
    *(_get_section_markers(name) for name in PAGE_SECTIONS if name != "article")
)


def generate_weak_labels(
    pages: DataFrame, max_tagged: int = 400, num_synthetic: int = 1_200, seed: int = 0
) -> DataFrame:
    """Return ``html`` and ``main_text`` for a hash-based sample of tagged pages plus random synthetic pages."""
    tagged = pages.select("html").filter(
        F.col("html").contains("<article") | F.col("html").contains("<main")
    )
    main_text = map_text_batches("html", "string", lambda: _extract_tagged_articles)
    sample = sample_by_hash(tagged, F.xxhash64("html", F.lit(seed)), max_tagged)
    rng = Random(seed)
    synthetic_pages = [SyntheticPage(rng).page() for _ in range(num_synthetic)]
    return sample.select("html", main_text.alias("main_text")).union(
        pages.sparkSession.createDataFrame(
            synthetic_pages, "html string, main_text string"
        )
    )


def _extract_tagged_articles(htmls: pa.Array) -> pa.Array:
    def is_content(element: Element) -> bool:
        # An article's h1 counts as content even when it is inside a header.
        allowed_markers = (
            _get_section_markers("header") if element.tag == "h1" else frozenset()
        )
        return (
            bool(element.marks & ARTICLE_TAGS)
            and element.marks & BOILERPLATE_MARKERS <= allowed_markers
        )

    pages = map(leaf_blocks, htmls.to_pylist())
    return pa.array(
        [
            " ".join(block.text for block in page if is_content(block.element))
            for page in pages
        ],
        pa.string(),
    )


class SyntheticPage:
    """Generator for one random page, with sections marked by semantic tags, by class names, or not at all."""

    def __init__(self, rng: Random):
        self._random = rng
        self._style = rng.choices(["elements", "names", "bare"], [4, 5, 2])[0]
        self._content: list[str] = []

    def page(self) -> tuple[str, str]:
        """Generate the page and return its HTML and main text."""
        has_chrome = self._chance(0.93)
        above = (
            self._some(
                header=0.6, menu=0.8, notice=0.3, advert=0.4, sidebar=0.2, form=0.1
            )
            if has_chrome
            else ""
        )
        main = self._article() if self._chance(0.94) else ""
        below = (
            self._some(comments=0.5, advert=0.3, form=0.3, sidebar=0.4)
            if has_chrome
            else ""
        )
        main = (
            self._declared("article", main + below)
            if main and self._chance(0.3)
            else main + below
        )
        body = (
            f"<table><tr><td>{above}<td>{main}</table>"
            if self._chance(0.1)
            else above + main
        )
        body += self._some(footer=0.85, notice=0.2) if has_chrome else ""
        if self._chance(0.3):
            body = f'<div class="{self._random.choice(WRAPPER_NAMES)}">{body}</div>'
        return f"<html><body>{body}</body></html>", " ".join(self._content)

    def _article(self) -> str:
        parts = [self._kept("h1", self._words(2, 12))] if self._chance(0.8) else []
        if parts and self._style == "elements" and self._chance(0.15):
            parts = [f"<header>{parts[0]}</header>"]
        paragraph_tag = "p" if self._chance(0.85) else "div"
        for _ in range(self._random.choice([1, 1, 2, 3, 5, 8, 12])):
            parts.append(self._kept(paragraph_tag, self._prose()))
            if self._chance(0.25):
                parts.append(self._structured_content())
            if self._style != "bare":
                parts.append(
                    self._some(advert=0.06, sidebar=0.02, form=0.02, notice=0.02)
                )
        if self._style != "bare":
            parts.append(self._some(comments=0.15, footer=0.1, menu=0.1))
        return (
            self._declared("article", "".join(parts))
            if self._chance(0.9)
            else "".join(parts)
        )

    def _structured_content(self) -> str:
        tag = self._random.choice(
            ["h2", "h2", "h3", "blockquote", "pre", "ul", "ol", "table", "section"]
        )
        if tag in ("ul", "ol", "table"):
            items = "".join(
                self._kept("td" if tag == "table" else "li", self._words(1, 12))
                for _ in range(3)
            )
            return (
                f"<table><tr>{items}</tr></table>"
                if tag == "table"
                else f"<{tag}>{items}</{tag}>"
            )
        if tag == "section":
            return f"<section>{self._kept('h2', self._words(1, 6))}{self._kept('p', self._prose())}</section>"
        return self._kept(
            tag, self._words(1, 8) if tag.startswith("h") else self._prose()
        )

    def _kept(self, tag: str, text: str) -> str:
        self._content.append(text)
        first, space, rest = text.partition(" ")
        inner_html = (
            f'<a href="/">{first}</a>{space}{rest}'
            if len(rest) > 20 and self._chance(0.2)
            else text
        )
        return f"<{tag}>{inner_html}</{tag}>"

    def _some(self, **probabilities: float) -> str:
        sections = [
            section
            for section, probability in probabilities.items()
            if self._chance(probability)
        ]
        return "".join(
            self._declared(section, self._boilerplate(section)) for section in sections
        )

    def _boilerplate(self, section: str) -> str:
        # Without section markup, boilerplate is distinguishable from an article only if it is short or linked.
        text = self._words(3, 10) if self._style == "bare" else self._prose()
        heading = f"<h3>{self._words(1, 3)}</h3>"
        button = f"<button>{self._words(1, 2)}</button>"
        comment = f'<div><a href="/">{self._words(1, 2)}</a><p>{text}</p></div>'
        variants = {
            "menu": [self._links()],
            "header": [
                self._words(1, 5),
                f"<h1>{self._words(1, 3)}</h1>{self._links()}",
                f"<p>{text}</p>",
            ],
            "footer": [
                f"&copy; {text}",
                f"{self._links()}<p>&copy; {text}</p>",
                f"<p>{text}</p>",
            ],
            "sidebar": [
                heading + self._links(),
                f"{heading}<p>{text}</p>",
                f"<p>{text}</p>",
            ],
            "notice": [text, f"<p>{text}</p>", f"<p>{text}</p>{button}"],
            "advert": [text, f"<p>{text}</p>", f'<a href="/">{text}</a>'],
            "form": [
                f"<label>{self._words(1, 4)}</label><input>{button}",
                f"<p>{text}</p><input>{button}",
            ],
            "comments": [
                heading + comment * 3,
                comment,
                f"<p>{text}</p>" * 2,
                f"<article><p>{text}</p></article>",
            ],
        }[section]
        return self._random.choice(variants[:2] if self._style == "bare" else variants)

    def _declared(self, section: str, inner_html: str) -> str:
        tags, class_names = (options.split() for options in PAGE_SECTIONS[section])
        if self._style == "elements" and tags:
            tag = self._random.choice(tags)
            return f"<{tag}>{inner_html}</{tag}>"
        tag = "section" if self._chance(0.15) else "div"
        class_name = self._random.choice(
            WRAPPER_NAMES if self._style == "bare" else class_names
        )
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def _links(self) -> str:
        links = [
            f'<a href="/">{self._words(1, self._random.choice([1, 2, 9]))}</a>'
            for _ in range(4)
        ]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self._chance(0.6)
            else " | ".join(links)
        )

    def _prose(self) -> str:
        return self._words(1, self._random.choice([4, 15, 40, 120, 200])) + (
            "." if self._chance(0.85) else ""
        )

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self._random.choices(
                FILLER_WORDS, k=self._random.randint(min_words, max_words)
            )
        )

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
