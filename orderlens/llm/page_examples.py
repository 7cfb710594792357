"""Synthetic labelled pages for bootstrapping a model when no labelled data is available.

Each page combines an article with typical boilerplate, so its main text is known. The words are
random and carry no signal about their region. The markup varies as it does on the web: semantic
tags, descriptive class names, or opaque class names.
"""

import re
from collections.abc import Iterator
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from orderlens.llm.html_blocks import REGION_KEYWORDS
from orderlens.llm.runtime import prepare_session

_SEMANTIC_TAGS = {
    "content": "article",
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}
_COLUMN_TEMPLATES = (
    "{}{}",
    "{}{}",
    "<div><div>{}</div>{}</div>",
    "<table><td>{}<td>{}</table>",
)
_SECTION_TEMPLATES = (
    "<section>{}</section>",
    '<div class="row"><div class="col">{}</div></div>',
)
_CONTAINER_END = r"(</(div|section)>)+$"
_SYLLABLES = "ka lo mi ren tu vas el ori dun pe sha wi bo na ist".split()


def generate_synthetic_pages(spark: SparkSession, num_pages: int = 2000) -> DataFrame:
    """Generate deterministic synthetic pages with ``html`` and ``main_text`` columns."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            html, main_text = zip(*map(composed_page, batch["id"].to_pylist()))
            yield pa.record_batch({"html": html, "main_text": main_text})

    seeds = prepare_session(spark).range(num_pages, numPartitions=4)
    return seeds.mapInArrow(generate_batches, "html string, main_text string")


def composed_page(seed: int) -> tuple[str, str]:
    """Return the HTML and main text of the page generated from ``seed``."""
    generator = _PageGenerator(seed)
    return generator.page(), "\n".join(generator.main)


class _PageGenerator(Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        self.main = []
        self.semantic, self.named = self.choice(
            [(1, 1), (0.6, 1), (0, 1), (0.5, 0.6), (0, 0)]
        )
        self.is_bare = self.random() < 0.3
        self.wordiness = self.choice([4, 15, 40, 40, 80])

    def page(self) -> str:
        if self.random() < 0.06:
            tag = self.choice(["p", "p", "div", "body"])
            return "".join(
                self.paragraph(tag) for _ in range(self.choice([1, 1, 2, 4]))
            )
        headline = self.words(1, 12) + self.maybe(0.2, ".")
        title = self.choice(
            [headline, headline, f"{headline} | {self.words(1, 2)}", "Home"]
        )
        top = self.some(self.notice, self.header, self.menu, self.menu, self.advert)
        sidebar = self.some(self.sidebar)
        if self.random() < 0.94 or self.named < 1:
            content = self.article(headline) + self.some(
                self.sidebar, self.advert, self.comments
            )
            content = "".join(
                self.sample([content, self.some(self.teasers, chance=0.2)], 2)
            )
            content = (
                f"<main>{content}</main>"
                if self.random() < self.semantic / 3
                else content
            )
        else:
            content = ""
        columns = self.sample([content, sidebar], 2)
        template = self.choice(_COLUMN_TEMPLATES)
        bottom = self.some(self.form, self.notice) + self.maybe(0.9, self.footer())
        body = (
            top + template.format(*columns) + bottom
            if self.random() < 0.95
            else content
        )
        if content and self.random() < 0.08:
            # Drop the trailing closing tags so the footer appears nested inside the article.
            body = f"{self.menu()}{re.sub(_CONTAINER_END, '', content)}<p>&copy; {self.words(1, 6)}"
        wrapper = self.choice(["{}", "{}", "{}", "<div>{}</div>", "<form>{}</form>"])
        return f"<html><head><title>{title}</title></head><body>{wrapper.format(body)}</body>"

    def article(self, headline: str) -> str:
        header = ""
        if self.random() < 0.8:
            header = self.kept(self.choice(["h1", "h1", "h2"]), headline)
            header = self.choice(["{}", "{}", "<div>{}</div>"]).format(header)
            if not self.is_bare and self.random() < 0.15:
                header += self.region(
                    "content", self.several(lambda: self.paragraph("p"))
                )
        header += self.maybe(
            0.25, self.region("byline", f"By {self.link()} 3 May 2021")
        )
        header = (
            self.region("header", header)
            if self.random() < 0.15 * self.semantic
            else header
        )
        tag = self.choice(["p", "p", "p", "p", "div"])
        parts = [self.paragraph(tag)]
        parts += (self.passage(tag) for _ in range(self.choice([0, 1, 2, 4, 6, 9, 14])))
        if self.random() < 0.25:
            template = self.choice(_SECTION_TEMPLATES)
            parts = [
                template.format("".join(parts[i : i + 3])) for i in range(0, 15, 3)
            ]
        if len(parts) > 2 and not self.is_bare and self.random() < 0.12:
            template, midpoint = self.region("content", "{}"), len(parts) // 2
            separator = self.advert() if self.named == 1 else self.banner()
            halves = header + "".join(parts[:midpoint]), "".join(parts[midpoint:])
            return separator.join(map(template.format, halves))
        body = "".join(parts)
        body = self.region("content", body) if self.random() < 0.35 else body
        ending = self.some(
            self.sharing, self.further_links, self.sidebar, self.footer, chance=0.1
        )
        ending += self.some(self.comments, chance=0.25)
        if self.random() < 0.1:
            return header + self.region("content", body + ending)
        return self.region("content", header + body + ending)

    def passage(self, tag: str) -> str:
        draw = self.random()
        if draw < 0.1:
            extra = self.kept(self.choice(["h2", "h3"]), self.words(1, 7))
        elif draw < 0.16:
            extra = (
                f"<ul>{self.several(lambda: self.kept('li', self.words(2, 14)))}</ul>"
            )
        elif draw < 0.2:
            extra = self.kept(self.choice(["blockquote", "pre"]), self.prose(30))
        elif draw < 0.22:
            rows = (
                self.several(lambda: self.kept(c, self.words(2, 4)))
                for c in ("th", "td")
            )
            extra = "<table><tr>{}<tr>{}</table>".format(*rows)
        elif draw < 0.32 and self.named == 1:
            extra = self.choice(
                [self.advert, self.advert, self.sidebar, self.form, self.notice]
            )()
        elif draw < 0.32:
            extra = self.banner()
        else:
            extra = ""
        return extra + (
            "" if 0.1 < draw < 0.22 and self.random() < 0.5 else self.paragraph(tag)
        )

    def paragraph(self, tag: str) -> str:
        text = self.prose(self.wordiness)
        anchor_text = self.words(1, 3)
        text += self.maybe(
            0.04, self.choice([" Copyright 2020.", " No comment", " Privacy."])
        )
        if self.random() < 0.8:
            return self.kept(tag, text)
        self.main.append(f"{anchor_text} {text}")
        return f'<{tag}><a href="/">{anchor_text}</a> {text}</{tag}>'

    def kept(self, tag: str, text: str) -> str:
        self.main.append(text)
        return f"<{tag}>{text}</{tag}>"

    def header(self) -> str:
        site_name = self.choice(["<h1>{}</h1>", "<div>{}</div>"])
        site_name = site_name.format(self.choice([self.link(), self.words(2, 3)]))
        return self.region(
            "header", site_name + self.maybe(0.5, f"<p>{self.prose(6)}</p>")
        )

    def menu(self) -> str:
        if self.random() < 0.3:
            return self.region("menu", self.several(lambda: f"{self.link()} | "))
        return self.region(
            "menu", f"<ul>{self.several(lambda: f'<li>{self.link()}')}</ul>"
        )

    def sidebar(self) -> str:
        def make_teaser() -> str:
            return (
                f"<li>{self.link(9)}{f'<p>{self.prose(20)}</p>' * with_summaries}</li>"
            )

        def make_blurb() -> str:
            return f"<p>{self.prose(30)}</p>"

        with_summaries = self.random() < 0.4
        body = f"<ul>{self.several(make_teaser)}</ul>"
        body = self.choice([body, body, make_blurb(), self.several(make_blurb)])
        return self.region(
            "sidebar", self.maybe(0.5, f"<h3>{self.words(1, 3)}</h3>") + body
        )

    def teasers(self) -> str:
        def make_teaser() -> str:
            return template.format(f"<h2>{self.link(8)}</h2><p>{self.prose(30)}</p>")

        template = self.choice(["<article>{}</article>", "<div>{}</div>"])
        return f"<div>{self.several(make_teaser)}</div>"

    def banner(self) -> str:
        return self.region("advert", f'<a href="/">{self.prose(10)}</a>')

    def comments(self) -> str:
        def make_comment() -> str:
            author = self.choice([self.link(), self.words(1, 2)]) + self.maybe(
                0.4, " says:"
            )
            text = f"<p>{self.prose(mean_words)}</p>"
            text = self.region("content", text) if is_nested else text
            return f"<{tag}>{f'<div>{author}</div>' * show_author}{text}{reply}</{tag}>"

        tag = self.choice(["div", "div", "li"])
        mean_words = self.choice([10, 30, 80])
        is_nested = self.random() < 0.3 and self.named == 1
        show_author = self.random() < 0.8
        reply = self.maybe(0.4, '<a href="#">Reply</a>')
        if self.random() < 0.15:
            return f"<section><h2>Comments</h2>{self.several(make_comment)}</section>"
        heading = self.maybe(
            0.5, f"<h3>{self.choice(['3 comments', self.words(1, 2)])}</h3>"
        )
        return self.region("comments", heading + self.several(make_comment))

    def advert(self) -> str:
        text = self.choice(
            [self.prose(12), self.prose(30), self.link(8), "Advertisement"]
        )
        return self.region("advert", self.choice(["{}", "<p>{}</p>"]).format(text))

    def notice(self) -> str:
        text = self.maybe(0.6, "We use cookies. ") + self.prose(20)
        return self.region("notice", f"<p>{text} {self.maybe(0.5, self.link())}</p>")

    def form(self) -> str:
        text = self.maybe(0.5, "Subscribe. ") + self.prose(12)
        return self.region(
            "form", f"<p>{text}</p><label>{self.words(1, 2)}</label><input>"
        )

    def sharing(self) -> str:
        return self.region("byline", self.several(lambda: f"{self.link()} "))

    def further_links(self) -> str:
        return f"<h3>{self.words(1, 3)}</h3><ul>{self.several(lambda: f'<li>{self.link(8)}')}</ul>"

    def footer(self) -> str:
        text = self.maybe(0.7, "&copy; 2021 ") + self.prose(self.choice([8, 30]))
        return self.region(
            "footer", self.some(self.menu) + self.choice([text, f"<p>{text}</p>"])
        )

    def region(self, kind: str, inner_html: str) -> str:
        if kind in _SEMANTIC_TAGS and self.random() < self.semantic:
            return f"<{_SEMANTIC_TAGS[kind]}>{inner_html}</{_SEMANTIC_TAGS[kind]}>"
        tag = self.choice(["div", "div", "div", "section"])
        name = "" if self.is_bare else f"x{self.randrange(1000)}"
        name = (
            self.choice(REGION_KEYWORDS[kind].split())
            if self.random() < self.named
            else name
        )
        return f'<{tag} class="{name}">{inner_html}</{tag}>'

    def link(self, max_words: int = 2) -> str:
        return f'<a href="/">{self.words(1, max_words)}</a>'

    def prose(self, mean_words: int) -> str:
        count = 1 + int(self.expovariate(1 / mean_words))
        return self.words(count, count) + self.maybe(0.85, ".")

    def words(self, min_words: int, max_words: int) -> str:
        count = self.randint(min_words, max_words)
        return " ".join(
            map("".join, zip(*(self.choices(_SYLLABLES, k=count) for _ in range(3))))
        )

    def maybe(self, chance: float, text: str) -> str:
        return text if self.random() < chance else ""

    def several(self, factory) -> str:
        return "".join(factory() for _ in range(self.randint(2, 5)))

    def some(self, *factories, chance: float = 0.45) -> str:
        return "".join(factory() for factory in factories if self.random() < chance)
