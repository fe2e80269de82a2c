"""Generate a small labelled dataset of synthetic web pages to train the default block tree.

Each page combines an article with common boilerplate sections. Depending on the markup style,
sections are identified by HTML5 tags, by CSS classes, only partially or not at all; flat pages also
omit the content wrappers. The tree uses word counts rather than the words themselves, so the text
is filler. For a real crawl, prefer training on labelled pages from that crawl.
"""

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# The HTML5 tag and CSS class that identify each page section.
_TAG_AND_CLASS_BY_SECTION = {
    "advert": ("div", "advert"),
    "article": ("article", "post"),
    "column": ("main", "content"),
    "comments": ("section", "comments"),
    "footer": ("footer", "footer"),
    "form": ("form", "newsletter"),
    "header": ("header", "header"),
    "menu": ("nav", "menu"),
    "notice": ("div", "cookie-notice"),
    "sidebar": ("aside", "sidebar"),
}
_USUALLY_NAMED_SECTIONS = ("comments", "form", "notice", "sidebar")
_MARKUP_STYLES = ("tags", "classes", "partly", "unnamed", "flat")


class _PageGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)
        self.style = _MARKUP_STYLES[seed % len(_MARKUP_STYLES)]
        self.main_text = []

    def part(self, section: str, *content: str) -> str:
        tag, css_class = _TAG_AND_CLASS_BY_SECTION[section]
        if self.style == "flat" and section in ("article", "column"):
            return "".join(content)
        tag = tag if self.style == "tags" else "div"
        has_class = self.style in ("tags", "classes") and tag in ("div", "section")
        has_class |= (
            self.style in ("partly", "flat") and section in _USUALLY_NAMED_SECTIONS
        )
        return f"<{tag}{f' class={css_class}' * has_class}>{''.join(content)}</{tag}>"

    def sometimes(self, probability: float, markup: str) -> str:
        return markup if self.random.random() < probability else ""

    def words(self, min_words: int, max_words: int, filler: str = "other") -> str:
        return " ".join(
            [filler]
            * round(min_words * (max_words / min_words) ** self.random.random())
        )

    def line(self, min_words: int, max_words: int, tags: str = "p div") -> str:
        tag = self.random.choice(tags.split())
        return f"<{tag}>{self.words(min_words, max_words)} {self.sometimes(0.3, self.link(3))}</{tag}>"

    def link(self, max_words: int) -> str:
        return f'<a href="/">{self.words(1, max_words)}</a>'

    def links(self, max_words: int) -> str:
        links = [self.link(max_words) for _ in range(self.random.randint(2, 6))]
        if self.random.random() < 0.3:
            return f"<div>{' | '.join(links)}</div>"
        return f"<ul>{''.join(f'<li>{link}</li>' for link in links)}</ul>"

    def main_block(self, tag: str, min_words: int, max_words: int) -> str:
        text = self.words(min_words, max_words, "story")
        link_text = self.sometimes(
            0.2, self.words(1, min(len(text.split()), 8), "story")
        )
        self.main_text.append(f"{text} {link_text}".strip())
        return f'<{tag}>{text} <a href="/">{link_text}</a></{tag}>'

    def article(self, section: str) -> str:
        paragraph_tag = "p" if self.random.random() < 0.85 else "div"
        headline = self.main_block("h1", 1, 16) if self.random.random() < 0.9 else ""
        # An article may be very short, wrap its body separately from its headline, or have sections.
        is_brief, has_body_wrapper, has_sections = (
            self.random.random() < 0.25 for _ in range(3)
        )
        is_brief &= self.style != "flat"
        has_sections &= self.style in ("tags", "classes") or not is_brief
        content = []
        for _ in range(self.random.choice([1, 1, 2, 3, 5, 8, 12])):
            content.append("</div><div>" * has_sections)
            content.append(
                self.main_block(paragraph_tag, *((1, 12) if is_brief else (12, 250)))
            )
            random_value = self.random.random()
            if random_value < 0.25:
                content.append(self.main_block(paragraph_tag, 1, 12))
            elif random_value < 0.35:
                content += [
                    self.main_block("h2", 1, 8),
                    self.main_block(paragraph_tag, 5, 120),
                ]
            elif random_value < 0.42:
                content += [
                    "<ul>",
                    *(self.main_block("li", 1, 20) for _ in range(3)),
                    "</ul>",
                ]
            elif random_value < 0.48:
                content.append(self.advert())
            elif random_value < 0.52:
                content.append(self.part("sidebar", self.line(8, 50)))
        content = (
            ["<div>", *content, "</div>"]
            if has_body_wrapper or has_sections
            else content
        )
        return self.part(
            section, headline, *content, self.sometimes(0.2, self.links(6))
        )

    def advert(self) -> str:
        return self.part(
            "advert", self.random.choice([self.words(2, 20), self.line(2, 20)])
        )

    def comments(self) -> str:
        count = self.random.randint(1, 4)
        entries = [
            f"<div>{self.line(1, 5)}{self.line(4, 70)}</div>" for _ in range(count)
        ]
        return self.part("comments", self.line(1, 3, "h2 h3"), *entries)

    def page(self) -> str:
        maybe = self.sometimes
        part = self.part
        line = self.line
        section = self.random.choice(["article", "article", "column"])
        main_column = self.article(section) + maybe(0.4, self.comments())
        if section == "article" and self.random.random() < 0.5:
            main_column = part(
                "column",
                maybe(0.3, self.links(2)),
                main_column,
                maybe(0.3, line(2, 12)),
            )
        sidebar = part(
            "sidebar", line(1, 3, "h3 h4"), self.links(9), maybe(0.5, line(8, 50))
        )
        body = [
            maybe(0.3, part("notice", line(8, 45))),
            maybe(0.6, part("header", line(1, 8, "div p h1"))),
            maybe(0.9, part("menu", self.links(2))),
            maybe(0.4, self.advert()),
            maybe(0.2, line(1, 25, "div")),
            *self.random.sample([main_column, maybe(0.5, sidebar)], 2),
            maybe(0.3, part("form", line(3, 20), "<input><button>other</button>")),
            maybe(0.9, part("footer", maybe(0.5, self.links(3)), self.words(3, 30))),
        ]
        return f"<html><body>{''.join(body)}</body></html>"


def generate_labelled_pages(spark: SparkSession, n_pages: int = 600) -> DataFrame:
    """Return a deterministic DataFrame of page ``html`` and its expected main ``text``."""
    generators = [_PageGenerator(seed) for seed in range(n_pages)]
    html = [generator.page() for generator in generators]
    texts = ["\n".join(generator.main_text) for generator in generators]
    return spark.createDataFrame(pa.table({"html": html, "text": texts}))
