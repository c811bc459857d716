"""Generate the small labelled dataset used to train the default block classifier.

The pages are synthetic: filler text in common site layouts, with elements identified by HTML5 semantic tags, by
class names, or not at all. Some markup is deliberately misleading: wrappers are named after the sidebar next to the
article, sections are named after their topics, and teasers are marked up as articles. Hand-labelled pages from a
real crawl can replace or supplement this dataset.
"""

import itertools
import random
import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallymill.sources.literals import create_literal_df

_SEMANTIC_TAGS = {
    "article": "article",
    "main": "main",
    "menu": "nav",
    "sidebar": "aside",
    "header": "header",
}

# Irregular article layouts. The title, subtitle, heading, paragraph and text placeholders are main content.
_LAYOUTS = (
    "{title}{text}",
    "<article class=comments-open>{title}{text}</article>",
    "<div class=sidebar-layout><article>{text}</article></div>",
    "<div class=sidebar-layout><article>{heading}{text}</article><aside>{other}</aside></div>",
    "<div class=sidebar-layout><div>{title}{text}</div><div class=sidebar>{other}</div></div>",
    "<div class=sidebar-layout><aside>{links}{other}</aside><article>{title}{paragraph}</article></div>{teaser}",
    "<div class=nav-content><main><section id=search>{title}{text}<section id=legal>{heading}{paragraph}</main></div>",
    "<main>{title}<section>{heading}{text}</section><section id=search>{heading}{paragraph}</section></main>",
    "<main><div class=content>{title}{text}</div>{teaser}</main>",
    "<main><div class=content>{title}{text}</div></main>{teaser}",
    "<main><article>{title}{text}</article><section class=recommended><h2>{words}</h2>{teaser}</section></main>",
    "<article>{title}{paragraph}</article><section>{teaser}{teaser}</section>",
    "<div class=content>{title}<div class=entry>{text}</div>{other}</div>",
    "<div>{title}{paragraph}<div class=story>{text}</div></div>",
    "<main><article>{heading}{text}{paragraph}</article><article>{heading}{text}{paragraph}</article></main>",
    "<main><article>{title}{text}{paragraph}</article><article>{title}{text}{paragraph}</article></main>",
    "<article>{title}{text}</article><div>{thread}</div>",
    "<div>{other}</div><div>{title}{text}</div><div>{thread}</div>",
    "<div>{title}<div>{heading}{text}</div><div>{heading}{text}</div><div>{heading}{paragraph}</div></div>",
    "<main>{title}{text}<div class=comments>{thread}</div></main>",
    "<article>{title}{text}</article><section class=comments><h1>{words}</h1>{thread}</section>",
    "<article>{title}{text}<section class=comments><article>{other}</article></section></article>",
    "<div><div>{title}{subtitle}</div><div>{text}{paragraph}</div></div>",
    "<div>{title}{text}</div><footer><h1>{words}</h1>{thread}</footer>",
    "<article>{title}{text}<form>{other}<button>{words}</button></form></article>",
    "<article>{title}<div>{text}</div><div class=ad>{words}</div><div>{paragraph}{paragraph}</div></article>",
    "<table><tr><td>{links}<td>{title}{text}<tr><td>{words}</table>",
)


def generate_example_pages(
    spark: SparkSession, num_pages: int = 2400, seed: int = 0
) -> DataFrame:
    """Generate ``num_pages`` pages with columns ``html`` and ``main_blocks`` (the article's block texts, in order)."""
    generators = [
        _PageGenerator(random.Random(f"{seed} {page_idx}"), page_idx % 3)
        for page_idx in range(num_pages)
    ]
    rows = [(generator.page(), generator.main_blocks) for generator in generators]
    return create_literal_df(spark, rows, "html string, main_blocks array<string>")


class _PageGenerator:
    """Generate a single page. ``naming`` selects the markup: 0 for plain divs, 1 for class names, 2 for HTML5 tags."""

    def __init__(self, rng: random.Random, naming: int):
        self.draw, self.naming = rng, naming
        self.clutter = rng.choice([0, 0.1, 0.3, 0.6, 0.9])
        # A very short article can only be distinguished from boilerplate by its markup.
        self.brief = naming and rng.random() < 0.25
        # Some sites give every named container its own h1.
        self.caption = (
            "h1" if naming and not self.brief and rng.random() < 0.2 else "h2"
        )
        self.main_blocks: list[str] = []
        self.serial = itertools.count()

    def page(self) -> str:
        if not self.naming and self.draw.random() < 0.25:
            return self.flat_page()
        menu = self.part("menu", self.links())
        advert = self.box("ad", "span")
        header = self.some(
            self.box(self.pick("cookie", "notice"), "p"),
            self.box("header", "h1", "small"),
            menu,
            menu,
        )
        extras = (
            self.box("related", "h2", "ul"),
            self.teasers(),
            self.comments(),
            self.box("form", "h2", "label"),
        )
        article_fn = (
            self.arrangement
            if self.naming and not self.brief and self.draw.random() < 0.5
            else self.article
        )
        main_column = (
            self.some(advert)
            + (article_fn() if self.draw.random() < 0.97 else "")
            + self.some(*extras)
        )
        main_column = self.wrapped(main_column, "main", 0.5)
        sidebars = [
            self.box(self.pick("sidebar", "side"), "h2", "p", "ul", "li"),
            self.titled_box("newsletter"),
        ]
        content = (
            self.some(sidebars.pop(self.draw.randrange(2)))
            + main_column
            + self.some(*sidebars)
        )
        if not self.brief and self.caption != "h1":
            content = self.wrapped(
                content,
                self.pick("content-sidebar", "right-sidebar", "social-page", "form"),
                0.3,
            )
        content = self.wrapped(content, self.pick("page", "page", "content"), 0.3)
        footer = self.pick(
            self.box("footer", "ul", "p", "small"), self.titled_box("footer")
        )
        return f"<html><body>{header}{content}{self.some(footer)}</body></html>"

    def flat_page(self) -> str:
        """Generate same-tag sibling blocks, distinguishable only by their own and their neighbours' metrics."""
        tag = self.pick("p", "div")

        def make_boilerplate() -> str:
            lines = (
                f"<a href='/'>{self.filler(1, 6)}</a>",
                self.filler(1, 9),
                f"<a href='/'>{self.filler(1, 9)}</a>",
            )
            return "".join(
                f"<{tag}>{line}</{tag}>" for line in lines[self.draw.randrange(3) :]
            )

        def make_passage() -> str:
            return (
                self.block(tag, 1, 12) if self.draw.random() < 0.5 else ""
            ) + self.block(tag, 20, 120)

        text = "".join(make_passage() for _ in range(self.draw.randint(1, 4)))
        return f"<body>{make_boilerplate()}{text}{make_boilerplate()}{make_boilerplate()}<{tag}>{self.filler(1, 12)}</{tag}></body>"

    def article(self) -> str:
        title_tag = self.pick("h1", "h1", "h1", "h2", None)
        body_tag = self.pick("p", "p", "p", "div")
        parts = [self.block(title_tag, 1, 12)] if title_tag else []
        if title_tag and self.draw.random() < 0.25:
            parts[0] += self.block(self.pick("p", "div", "h2"), 1, 15)
        if not self.brief and self.draw.random() < 0.15:
            parts.append(self.section(body_tag) + self.section(body_tag))
        else:
            parts.append(
                self.block(
                    self.pick(body_tag, body_tag, "span"),
                    *((1, 12) if self.brief else (25, 150)),
                )
            )
        block_specs = [
            *[(body_tag, 15, 90)] * 4,
            (body_tag, 90, 300),
            *[(body_tag, 1, 14)] * 2,
        ]
        block_specs += [("h2", 1, 8), ("blockquote", 4, 50)]
        for _ in range(0 if self.brief else self.pick(0, 1, 2, 3, 5, 7, 9)):
            match self.pick(
                *["block"] * 12,
                "list",
                "table",
                "section",
                "section",
                "section",
                "box",
                "box",
                "links",
            ):
                case "list":
                    parts.append(
                        f"<ul>{''.join(self.block('li', 1, 15) for _ in range(3))}</ul>"
                    )
                case "table":
                    parts.append(
                        f"<table><tr>{self.block('td', 1, 4)}{self.block('td', 1, 30)}</table>"
                    )
                case "section":
                    parts.append(self.section(body_tag))
                case "box" if self.naming:
                    parts.append(
                        self.box(
                            self.pick("ad", "sidebar", "notice", "form"),
                            "h2",
                            "p",
                            "label",
                            named=1,
                        )
                    )
                case "links":
                    parts.append(self.links())
                case _:
                    parts.append(self.block(*self.pick(*block_specs)))
        if title_tag and self.draw.random() < 0.35:
            body = self.wrapped(
                "".join(parts[1:]), self.pick("entry-content", "text"), 0.7
            )
            parts = [self.part(self.pick("header", "title"), parts[0]), body]
        # Link lists and their headings often share the article's container, so only their structure identifies them.
        parts.append(self.maybe(f"<h3>{self.filler(1, 3)}</h3>{self.links()}", 0.25))
        related = (
            self.maybe(f"<h3>{self.filler(1, 3)}</h3>", 0.5)
            + f"<p><a href='/'>{self.filler(1, 12)}</a></p>"
        )
        trailing_parts = self.part("related", related), self.comments()
        parts += [
            self.maybe(part, 0.15 if self.naming else 0) for part in trailing_parts
        ]
        if not self.naming and self.draw.random() < 0.25:
            parts = [
                self.filler(1, 8),
                self.links(),
                *parts,
                self.links(),
                self.filler(2, 12),
            ]
        name = self.pick(
            "article",
            "article",
            "content",
            "article" if self.brief else "post social-topic",
        )
        return self.part(
            name,
            "".join(parts),
            named=0.85 if title_tag == "h1" and not self.brief else 1,
        )

    def arrangement(self) -> str:
        def repeat(factory: Callable[[], str], *counts: int) -> Callable[[], str]:
            return lambda: "".join(factory() for _ in range(self.pick(*counts)))

        tag = self.pick("p", "p", "div")
        make_short_lines = repeat(lambda: self.block(tag, 1, 14), 0, 0, 1)
        factories = {
            "title": lambda: self.block("h1", 1, 12),
            "subtitle": lambda: self.block("div", 1, 8),
            "heading": lambda: self.block("h2", 1, 8),
            "paragraph": lambda: self.block(tag, 15, 60),
            "text": repeat(
                lambda: self.block(tag, 35, 110) + make_short_lines(), 1, 1, 2, 2, 4
            ),
            "words": lambda: self.filler(1, 8),
            "other": lambda: f"<p>{self.filler(3, 60)}</p>",
            "thread": repeat(lambda: f"<p>{self.filler(5, 150)}</p>", 1, 2, 4, 9),
            "teaser": self.teaser,
            "links": self.links,
        }
        return re.sub(
            r"\{(\w+)}",
            lambda placeholder: factories[placeholder[1]](),
            self.pick(*_LAYOUTS),
        )

    def section(self, body_tag: str) -> str:
        """Generate an article section whose id may be a topic name that looks like boilerplate."""
        inner_html = self.block("h2", 1, 8) if self.draw.random() < 0.8 else ""
        inner_html += "".join(
            self.block(body_tag, 12, 100) for _ in range(self.draw.randint(1, 3))
        )
        return f"<section id='{self.pick('legal', 'more') if self.naming else ''}'>{inner_html}</section>"

    def block(self, tag: str, min_words: int, max_words: int) -> str:
        """Generate an article block and record its text in ``main_blocks``.

        Some blocks start with a link. On pages without named elements, at most half of a paragraph is linked,
        because a link-only block would look like a menu item.
        """
        words = self.filler(min_words, max_words).split()
        self.main_blocks.append(" ".join(words))
        n_link_words = (
            self.draw.randint(1, 8)
            if tag in ("p", "h1") and self.draw.random() < 0.2
            else 0
        )
        if tag == "p" and not self.naming:
            n_link_words = min(n_link_words, len(words) // 2)
        return f"<{tag}><a href='/'>{' '.join(words[:n_link_words])}</a> {' '.join(words[n_link_words:])}</{tag}>"

    def teaser(self) -> str:
        title_template = self.pick(
            "<h2><a href='/'>{}</a></h2>",
            "<h2><a href='/'>{}</a></h2>",
            "<h2>{}</h2>",
            "",
        )
        return self.part(
            "article",
            f"{title_template.format(self.filler(2, 9))}<p>{self.filler(4, 30)}</p>",
        )

    def teasers(self) -> str:
        return "".join(
            self.teaser() for _ in range(0 if self.brief else self.pick(0, 0, 1, 1, 3))
        )

    def comments(self) -> str:
        author_template = self.pick(
            "<div><a href='/'>{}</a></div>", "<div>{}</div>", ""
        )
        item_name = self.pick("item", "comment", "article", None)
        name = self.pick("comments", "comments", "discussion")
        long_thread_size = 9 if self.naming and name == "comments" else 2
        texts = (
            self.filler(2, self.pick(30, 30, 150))
            for _ in range(self.pick(0, 1, 2, 3, long_thread_size))
        )
        comments = (
            f"{author_template.format(self.filler(1, 4))}<p>{text}</p>"
            for text in texts
        )
        comments = (
            self.part(item_name, comment) if item_name else comment
            for comment in comments
        )
        tag = self.caption if name == "comments" else "h3"
        return self.part(
            name,
            self.maybe(f"<{tag}>{self.filler(1, 3)}</{tag}>", 0.5) + "".join(comments),
        )

    def titled_box(self, name: str) -> str:
        paragraphs = (
            f"<p>{self.filler(3, 60)}</p>"
            for _ in range(self.pick(1, 1, 4 if self.naming else 1))
        )
        return self.part(
            name,
            f"<{self.caption}>{self.filler(1, 6)}</{self.caption}>{''.join(paragraphs)}",
        )

    def box(self, name: str, *tags: str, named: float = 0.85) -> str:
        """Generate a boilerplate container with a random subset of ``tags``.

        ``named`` is the probability that it gets a class name or semantic tag, as not every site names them all.
        """

        def make_element(tag: str) -> str:
            max_words = 50 if tag in ("p", "span") else 8
            return (
                self.links()
                if tag == "ul"
                else f"<{tag}>{self.filler(1, max_words)}</{tag}>"
            )

        return self.part(
            name, "".join(self.maybe(make_element(tag), 0.7) for tag in tags), named
        )

    def links(self) -> str:
        items = [
            f"<a href='/'>{self.filler(1, 5)}</a>"
            for _ in range(self.draw.randint(2, 5))
        ]
        return (
            f"<ul><li>{'<li>'.join(items)}</ul>"
            if self.draw.random() < 0.75
            else f"<div>{' | '.join(items)}</div>"
        )

    def part(self, name: str, inner_html: str, named: float = 1.0) -> str:
        if not self.naming or self.draw.random() > named:
            return f"<div>{inner_html}</div>"
        if self.naming == 2 and name in _SEMANTIC_TAGS:
            return f"<{_SEMANTIC_TAGS[name]}>{inner_html}</{_SEMANTIC_TAGS[name]}>"
        return f"<div class='{name}'>{inner_html}</div>"

    def wrapped(self, inner_html: str, name: str, probability: float) -> str:
        return (
            self.part(name, inner_html)
            if self.draw.random() < probability
            else inner_html
        )

    def some(self, *parts: str) -> str:
        return "".join(self.maybe(part, self.clutter) for part in parts)

    def maybe(self, markup: str, probability: float) -> str:
        return markup if self.draw.random() < probability else ""

    def pick(self, *choices):
        return self.draw.choice(choices)

    def filler(self, min_words: int, max_words: int) -> str:
        """Generate placeholder text. Only its word count and its uniqueness within the page matter."""
        return " ".join(
            [f"{next(self.serial):03d}"] * self.draw.randint(min_words, max_words)
        )
