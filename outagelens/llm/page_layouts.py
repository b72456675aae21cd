"""Generate synthetic training pages for the extractor, with varied layouts and known main text.

Few crawls include labelled pages, and pages that mark up their article all look alike. Instead,
random layouts are filled with words from a bounded sample of pages. The layouts use semantic tags,
descriptive class names, no names at all, or misleading names.
"""

import random
from collections.abc import Callable, Iterator
from html import escape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from outagelens.llm.html_blocks import BOILERPLATE_WORDS, parse_leaf_blocks
from outagelens.llm.rows import bounded_sample, utf8_bytes
from outagelens.plans.reuse import materialize

NUM_LAYOUTS = 1000
MAX_SOURCE_PAGES = 100
MAX_WORD_LETTERS = 40

# Maps each page section to its semantic tag and its common CSS class names.
_PAGE_SECTIONS = {
    "header": ("header", ["header", "site-header", "masthead", "topbar"]),
    "menu": ("nav", ["nav", "menu", "navbar", "breadcrumbs"]),
    "notice": ("div", ["cookie-banner", "notice", "consent"]),
    "advert": ("div", ["ad", "advert", "sponsored", "promo"]),
    "share": ("div", ["share", "social-links", "related"]),
    "sidebar": ("aside", ["sidebar", "widget", "related-posts"]),
    "comments": (
        "section",
        ["comments", "discussion", "comment-list", "post-comments"],
    ),
    "comment": ("article", ["comment", "reply", "comment-body"]),
    "footer": ("footer", ["footer", "site-footer", "copyright"]),
    "main": ("main", ["main", "content", "container"]),
    "article": ("article", ["post", "entry-content", "article-body", "story", "text"]),
}
# Suffixes that sites append to a class name without changing its meaning.
_FILLER_CLASSES = [
    "area",
    "box",
    "enabled",
    "inner",
    "layout",
    "left",
    "open",
    "page",
    "top",
    "wrap",
]


def generate_labelled_layouts(
    pages: DataFrame,
    num_layouts: int = NUM_LAYOUTS,
    seed: int = 0,
    max_source_pages: int = MAX_SOURCE_PAGES,
    max_word_letters: int = MAX_WORD_LETTERS,
) -> DataFrame:
    """Generate about ``num_layouts`` rows of ``html`` and ``main_text`` using words from ``pages``.

    Words no longer than ``max_word_letters`` are taken from at most ``max_source_pages`` pages.
    Pages with no such words, such as null or empty ones, are skipped. Empty input gives empty output.
    """
    sample = bounded_sample(
        pages.select("page_id", "html"), col("page_id"), max_source_pages
    )
    page_seed = xxhash64(lit(seed), "page_id").alias("seed")
    source_pages = materialize(
        sample.select(page_seed, utf8_bytes("html").alias("html"))
    )
    layouts_per_page = max(num_layouts // max(source_pages.count(), 1), 1)

    def generate_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            blocks = parse_leaf_blocks(row["html"].decode(errors="replace"))
            words = [
                word for block in blocks for word in block.text.split() if word != "©"
            ]
            words = [word for word in words if len(word) <= max_word_letters]
            if words:
                rng = random.Random(row["seed"])
                yield pa.RecordBatch.from_pylist(
                    [SyntheticSite(words, rng).page() for _ in range(layouts_per_page)]
                )

    return source_pages.mapInArrow(generate_pages, "html string, main_text string")


class SyntheticSite:
    """A random layout whose sections are marked by semantic tags, class names, both or neither."""

    def __init__(self, words: list[str], rng: random.Random):
        self.words = words
        self.chance = rng
        self.main = []
        self.tagged, self.classed = self.one_of(
            (1, 1), (1, 0.5), (1, 0), (0, 1), (0.5, 0.7), (0, 0.5), (0, 0), (0, 0)
        )
        self.bare, self.misleading = self.maybe(0.4), self.one_of(0, 0, 0.45)
        self.openings = {}

    def page(self) -> dict[str, str]:
        body = self.article() if self.maybe(0.08) else self.furnished()
        html = f"<!DOCTYPE html><html><head><title>{self.say(2, 8)}</title></head><body>{body}"
        return {
            "html": body if self.maybe(0.1) else html,
            "main_text": "\n\n".join(self.main),
        }

    def furnished(self) -> str:
        top = self.some(notice=0.3, header=0.7, menu=0.8, advert=0.4)
        middle = self.some(article=0.95, share=0.2, comments=0.45)
        columns = [
            self.part("main", middle) if self.maybe(0.5) else middle,
            self.some(sidebar=0.6),
        ]
        if self.maybe(0.35):
            columns.reverse()
        if self.maybe(0.1):
            cells = [self.some(links=0.4), *columns, self.some(line=0.2, link=0.3)]
            middle = f"<table><tr><td>{'<td>'.join(cells)}</table>"
        else:
            middle = self.wrapped("".join(columns), "<div>{}</div>")
        bottom = self.some(advert=0.15, form=0.2, footer=0.9, notice=0.2)
        return self.wrapped(top + middle + bottom, '<div id="page">{}</div>')

    def wrapped(self, inner: str, plain_template: str) -> str:
        if not self.maybe(self.misleading):
            return self.one_of("{}", "{}", plain_template).format(inner)
        if self.maybe(0.3):
            return f"<form>{inner}</form>"
        return f'<div class="{self.one_of("", "content-", "main ")}{self.decoy()}">{inner}</div>'

    def decoy(self) -> str:
        """Return a name that suggests boilerplate, often sharing a word with real boilerplate classes."""
        class_words = {
            word
            for _, names in _PAGE_SECTIONS.values()
            for name in names
            for word in name.split("-")
        }
        words = sorted(self.one_of(BOILERPLATE_WORDS, BOILERPLATE_WORDS & class_words))
        return f"{self.one_of(*words)}-{self.one_of(*_FILLER_CLASSES)}"

    def section(self) -> str:
        """Render an article section whose ``id`` misleadingly suggests boilerplate."""
        inner = self.some(subtitle=0.85) + self.several(
            1, 4, lambda: self.block("p", 10, 90)
        )
        tag = self.one_of("section", "section", "section", "div")
        return f'<{tag} id="{self.decoy()}">{inner}</{tag}>'

    def article(self) -> str:
        title = self.some(title=0.88)
        tag = "div" if self.maybe(0.12) else "p"
        paragraphs = []
        for _ in range(self.one_of(1, 1, 2, 3, 4, 5, 6, 8, 12, 16)):
            if paragraphs:
                paragraphs[-1] += self.some(
                    advert=0.07, share=0.02, form=0.01, sidebar=0.01
                )
                paragraphs[-1] += self.some(notice=0.01)
            text = self.some(subtitle=0.12) + self.block(
                tag, 1, self.one_of(4, 25, 60, 60, 140)
            )
            paragraphs.append(
                text + self.some(insert=0.15, section=self.misleading / 4)
            )
        if self.maybe(0.1):
            wrapper = self.one_of("section", "section", "div")
            groups = (
                "".join(paragraphs[i : i + 3]) for i in range(0, len(paragraphs), 3)
            )
            paragraphs = [f"<{wrapper}>{group}</{wrapper}>" for group in groups]
        elif self.maybe(0.1):
            paragraphs = [
                p.replace("<p>", "", 1).replace("</p>", "<hr>", 1) for p in paragraphs
            ]
        body = self.one_of("{}", "{}", "{}", "<div>{}</div>").format(
            "".join(paragraphs)
        )
        if self.maybe(0.1):
            return "<hr>" + title + body
        return self.part(
            "article", title + body + self.some(share=0.2, advert=0.05, comments=0.12)
        )

    def title(self) -> str:
        title = self.block("h1" if self.maybe(0.85) else "h2", 2, 12)
        return (
            f'<header class="entry-header">{title}</header>'
            if self.maybe(0.05)
            else title
        )

    def subtitle(self) -> str:
        return self.block(self.one_of("h2", "h2", "h3", "h4"), 2, 8)

    def insert(self) -> str:
        tag = self.one_of("ul", "ul", "ol", "blockquote", "pre", "table", "figure")
        if tag in ("ul", "ol"):
            return (
                f"<{tag}>{self.several(2, 6, lambda: self.block('li', 2, 16))}</{tag}>"
            )
        if tag == "table":
            return f"<table>{self.several(2, 4, self.table_row)}</table>"
        if tag == "figure":
            return (
                f'<figure><img src="a.png">{self.block("figcaption", 3, 14)}</figure>'
            )
        if tag == "blockquote" and self.maybe(0.5):
            return f"<blockquote>{self.block('p', 5, 50)}</blockquote>"
        return self.block(tag, 4, 50)

    def table_row(self) -> str:
        return "<tr>" + self.several(
            2, 3, lambda: self.block(self.one_of("td", "td", "th"), 2, 4)
        )

    def block(self, tag: str, min_words: int, max_words: int) -> str:
        """Render a block, possibly containing a number or a link, and record it as main text."""
        words = self.pick(min_words, max_words)
        if self.maybe(0.1):
            words.insert(1, self.one_of("2024", "12", "3.5", "7", "©"))
        if len(words) == 1 or tag in ("p", "div") and self.maybe(0.85):
            words[-1] = words[-1].rstrip(".,") + self.one_of("!", "?")
        self.main.append(" ".join(words))
        html_words = [escape(word) for word in words]
        if self.maybe(0.2):
            link_start = self.chance.randrange(len(html_words))
            link_end = min(link_start + self.chance.randrange(6), len(html_words) - 1)
            html_words[link_start] = f'<a href="/more">{html_words[link_start]}'
            html_words[link_end] += "</a>"
        return f"<{tag}>{' '.join(html_words)}</{tag}>"

    def header(self) -> str:
        site_name = self.one_of("<h1>{}</h1>", "<div>{}</div>", "{}", "{}").format(
            self.link()
        )
        return self.part("header", site_name + self.some(line=0.5, menu=0.3))

    def menu(self) -> str:
        return self.part("menu", self.links(2))

    def notice(self) -> str:
        return self.part("notice", self.line(8, 40) + self.some(link=0.5))

    def advert(self) -> str:
        return self.part(
            "advert", self.link(12) if self.maybe(0.4) else self.line(3, 25)
        )

    def share(self) -> str:
        return self.part(
            "share", self.some(heading=0.4) + self.links(self.one_of(1, 9))
        )

    def form(self) -> str:
        return f'<form>{self.line(3, 25)}<input name="q"><button>{self.say(1, 2)}</button></form>'

    def sidebar(self) -> str:
        def render_widget() -> str:
            inner = self.some(heading=0.8)
            inner += self.links(9) if self.maybe(0.6) else self.line(8, 60)
            return f"<div>{inner}</div>" if self.maybe(0.4) else inner

        return self.part("sidebar", self.several(1, 3, render_widget))

    def comments(self) -> str:
        has_author = self.maybe(0.8)
        has_reply_link = self.maybe(0.5)
        author_template = self.one_of(
            '<div><a href="/u">{}</a></div>', "<b>{}</b>", "<p>{} 12:30</p>"
        )

        def render_comment() -> str:
            text = self.several(
                1, self.one_of(1, 1, 2), lambda: f"<p>{self.say(4, 80)}.</p>"
            )
            byline = author_template.format(self.say(1, 2)) * has_author
            return self.part("comment", byline + text + self.link(1) * has_reply_link)

        inner = self.some(heading=0.75) + self.several(
            1, self.one_of(3, 6, 14), render_comment
        )
        return self.part("comments", inner + self.some(form=0.3))

    def footer(self) -> str:
        template = self.one_of("<p>&copy; 2024 {}</p>", "&copy; {}.", "<p>{}.</p>")
        return self.part(
            "footer", self.some(links=0.5) + template.format(self.say(3, 30))
        )

    def part(self, name: str, inner: str) -> str:
        if name not in self.openings:
            tag, classes = _PAGE_SECTIONS[name]
            opaque_attr = "" if self.bare else f' class="x{self.chance.randrange(999)}"'
            class_name = self.one_of(*classes) + self.one_of(
                "", "", f"-{self.one_of(*_FILLER_CLASSES)}"
            )
            descriptive_attr = (
                f' {self.one_of("class", "class", "class", "id")}="{class_name}"'
            )
            if name == "article" and self.maybe(self.misleading):
                descriptive_attr = opaque_attr = f' class="{class_name} {self.decoy()}"'
            self.openings[name] = (
                (
                    tag
                    if self.maybe(self.tagged / (2 if name == "comment" else 1))
                    else "div"
                ),
                descriptive_attr if self.maybe(self.classed) else opaque_attr,
            )
        tag, attributes = self.openings[name]
        return f"<{tag}{attributes}>{inner}</{tag}>"

    def heading(self) -> str:
        return self.one_of("<h2>{}</h2>", "<h3>{}</h3>", "<h4>{}</h4>").format(
            self.say(1, 3)
        )

    def line(self, min_words: int = 3, max_words: int = 12) -> str:
        return self.one_of("<p>{}.</p>", "{}.", "{}").format(
            self.say(min_words, max_words)
        )

    def link(self, max_words: int = 3) -> str:
        return f'<a href="/x">{self.say(1, max_words)}</a> '

    def links(self, max_words: int = 2) -> str:
        if self.maybe(0.35):
            return self.several(2, 7, lambda: self.link(max_words))
        return (
            f"<ul>{self.several(2, 7, lambda: f'<li>{self.link(max_words)}</li>')}</ul>"
        )

    def pick(self, min_words: int, max_words: int) -> list[str]:
        return self.chance.choices(
            self.words, k=self.chance.randint(min_words, max_words)
        )

    def say(self, min_words: int, max_words: int) -> str:
        return escape(" ".join(self.pick(min_words, max_words)))

    def several(self, min_count: int, max_count: int, render: Callable[[], str]) -> str:
        return "".join(
            render() for _ in range(self.chance.randint(min_count, max_count))
        )

    def some(self, **probabilities: float) -> str:
        """Render the named sections in order, including each with its given probability."""
        return "".join(
            getattr(self, name)()
            for name, probability in probabilities.items()
            if self.maybe(probability)
        )

    def one_of(self, *options):
        return self.chance.choice(options)

    def maybe(self, probability: float) -> bool:
        return self.chance.random() < probability
