"""Synthetic labelled pages for training the block labeller when no labelled data is available.

Generated text is inserted into random layouts modelled on real sites: semantic tags, descriptive class names,
opaque markup, and tables. The article text is known by construction, so no manual annotation is needed.
"""

import random
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tastemill.llm.pii_examples import generate_prose
from tastemill.sources.storage import create_local_df

# Maps each page section to its semantic tags and its common class or id names.
PAGE_SECTIONS = {
    "wrapper": (
        "div",
        "wrapper container page site layout row col inner wrap grid outer",
    ),
    "main": (
        "main",
        "main content primary main-content site-content content-area maincol",
    ),
    "article": (
        "article",
        "article post entry story content hentry blog-post main-text news-item",
    ),
    "body": (
        "div section",
        "article-body entry-content post-content story-body text body prose articleBody",
    ),
    "heading": ("header", "entry-header post-header headline title article-head"),
    "header": (
        "header",
        "header header head masthead site-header site-title topbar top banner brand logo tagline",
    ),
    "menu": (
        "nav",
        "nav menu navbar navigation main-menu topnav breadcrumbs crumbs pagination pager links toolbar",
    ),
    "notice": (
        "dialog div",
        "cookie-banner cookies consent notice gdpr alert popup modal overlay paywall disclaimer",
    ),
    "advert": (
        "aside div ins",
        "ad ad ad ads advert advertisement adbox sponsor sponsored promo banner adsbygoogle",
    ),
    "share": (
        "aside footer",
        "share social sharing tags post-meta tools actions follow",
    ),
    "form": ("form", "newsletter subscribe signup search login form contact"),
    "related": (
        "aside",
        "related recommended more-stories teasers popular trending read-next",
    ),
    "sidebar": (
        "aside",
        "sidebar side widget rail secondary aside side-col infobox author-bio",
    ),
    "comments": (
        "section",
        "comments comments comment-list commentlist discussion responses replies disqus feedback",
    ),
    "comment": (
        "article li",
        "comment comment comment-body reply response user-comment review",
    ),
    "footer": (
        "footer",
        "footer footer site-footer foot bottom colophon legal copyright imprint credits site-info",
    ),
}
BOILERPLATE_PHRASES = {
    "notice": "We use cookies to improve your experience.|By using this site you accept our privacy policy.|Accept all",
    "advert": "Advertisement|Sponsored|Buy now and save!",
    "share": "Share this article|Follow us|Tags:",
    "form": "Subscribe to our newsletter.|Your email|Sign in|Search",
    "related": "Related articles|You may also like|Read more",
    "comments": "Comments|3 comments|Leave a reply|Reader comments",
    "footer": "&copy; 2020 All rights reserved.|Copyright|Terms of use|Privacy policy",
}


def generate_labelled_pages(
    spark: SparkSession, count: int = 1600, seed: int = 0
) -> DataFrame:
    """Generate ``count`` synthetic pages with their ``html`` and main content ``text``."""
    rng = random.Random(seed)
    words = generate_prose(rng, 20_000).split()
    return create_local_df(
        spark,
        (_PageGenerator(rng, words).build() for _ in range(count)),
        "html string, text string",
    )


class _PageGenerator:
    def __init__(self, rng: random.Random, words: list[str]):
        self.chance = rng
        self.words = words
        self.content = []
        self.style = rng.choice(["semantic", "named", "mixed", "opaque"])
        self.is_table = self.often({"named": 0.2, "opaque": 0.4}.get(self.style, 0))
        self.paragraph_tag = rng.choices(["p", "div", "br"], [80, 12, 8])[0]

    def build(self) -> tuple[str, str]:
        top = self.some(
            {
                self.header: 0.6,
                self.menu: 0.7,
                self.notice: 0.3,
                self.advert: 0.35,
                self.form: 0.1,
            }
        )
        main = self.article() if self.often(0.96) else ""
        if main.startswith("<article"):
            main = self.some({self.stray: 0.15}) + main + self.some({self.stray: 0.25})
        main += self.some(
            {
                self.share: 0.15,
                self.related: 0.25,
                self.advert: 0.15,
                self.comments: 0.4,
                self.form: 0.1,
            }
        )
        main = (
            self.part("main", self.some({self.menu: 0.15, self.advert: 0.1}) + main)
            if self.often(0.5)
            else main
        )
        columns = [
            self.some({self.sidebar: 0.2}),
            main,
            self.some({self.sidebar: 0.45}),
        ]
        middle = "".join(columns)
        bottom = self.some({self.footer: 0.85, self.notice: 0.15, self.advert: 0.1})
        if self.often(0.4):
            middle = self.part(
                self.chance.choice(["wrapper", "wrapper", "main"]), middle
            )
        page = (
            self.table([top], columns, [bottom])
            if self.is_table
            else top + middle + bottom
        )
        if self.often(0.08):
            page = f'<div class="layout {self.chance.choice(["has-sidebar", "with-sidebar", "has-ads"])}">{page}</div>'
        page = self.part("wrapper", page) if self.often(0.3) else page
        page = f'<form id="pageForm">{page}</form>' if self.often(0.05) else page
        return f"<html><body>{page}</body></html>", "\n".join(self.content)

    def table(self, *rows: list[str]) -> str:
        """Render sections as table cells. A cell may replace the section's own ``div``."""
        unwrap_divs = self.often(0.6)

        def render_cell(inner: str) -> str:
            if (
                unwrap_divs
                and inner.startswith("<div")
                and inner.endswith("</div>")
                and inner.count("<div") == 1
            ):
                return f"<td{inner.removeprefix('<div').removesuffix('</div>')}</td>"
            return self.line(inner, "td")

        return self.line(
            "".join(self.line("".join(map(render_cell, row)), "tr") for row in rows),
            "table",
        )

    def often(self, probability: float) -> bool:
        return self.chance.random() < probability

    def some(self, probabilities: dict[Callable[[], str], float]) -> str:
        """Select each renderer with its given probability and concatenate their output in random order."""
        selected = [
            render
            for render, probability in probabilities.items()
            if self.often(probability)
        ]
        return "".join(
            render() for render in self.chance.sample(selected, len(selected))
        )

    def repeat(self, render: Callable[[], str], min_count: int, max_count: int) -> str:
        return "".join(
            render() for _ in range(self.chance.randint(min_count, max_count))
        )

    def part(self, kind: str, inner: str, marked: bool = False) -> str:
        """Wrap ``inner`` in an element that identifies its ``kind`` if the page style or ``marked`` requires it."""
        tag, name = (
            self.chance.choice(options.split()) for options in PAGE_SECTIONS[kind]
        )
        style = (
            self.chance.choice(["semantic", "named", "both", "opaque"])
            if self.style == "mixed"
            else self.style
        )
        attribute = self.chance.choice(["class", "class", "id"])
        if style == "semantic" and tag not in ("div", "section"):
            return f"<{tag}>{inner}</{tag}>"
        if style in ("semantic", "both"):
            return f'<{tag} {attribute}="{name}">{inner}</{tag}>'
        if style == "named" or marked:
            tag = (
                "p"
                if "<" not in inner and self.often(0.3)
                else self.chance.choice(["div", "div", "div", "section"])
            )
            return f'<{tag} {attribute}="{name}">{inner}</{tag}>'
        return f"<div>{inner}</div>"

    def stray(self) -> str:
        """Generate boilerplate blocks that differ from content only by being outside the page's article element."""

        def render_block() -> str:
            return self.line(
                self.line(self.text(3, self.chance.choice([20, 80])), "p bare"),
                "div div section",
            )

        return self.repeat(render_block, 1, 2)

    def text(self, min_words: int, max_words: int) -> str:
        start = self.chance.randrange(len(self.words) - max_words)
        length = self.chance.randint(min_words, max_words)
        return " ".join(self.words[start : start + length]).rstrip(
            ",."
        ) + "." * self.often(0.8 if max_words > 9 else 0.2)

    def phrase(self, kind: str, max_words: int) -> str:
        return (
            self.chance.choice(BOILERPLATE_PHRASES[kind].split("|"))
            if self.often(0.4)
            else self.text(1, max_words)
        )

    def line(self, inner: str, tags: str = "") -> str:
        tag = self.chance.choice(tags.split() or [self.paragraph_tag])
        return {"bare": inner, "br": f"<br><br>{inner}<br><br>"}.get(
            tag, f"<{tag}>{inner}</{tag}>"
        )

    def link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self.text(1, max_words)}</a> '

    def links(self, max_words: int = 3) -> str:
        if self.often(0.7):
            return self.line(
                self.repeat(lambda: self.line(self.link(max_words), "li"), 1, 7), "ul"
            )
        return self.repeat(
            lambda: self.link(max_words) + self.chance.choice(["", "| "]), 2, 6
        )

    def said(self, min_words: int, max_words: int) -> str:
        """Generate article text, record it as main content, and randomly add inline markup."""
        self.content.append(text := self.text(min_words, max_words))
        words = text.split()
        if len(words) > 5 and self.often(0.3):
            start = self.chance.randrange(len(words))
            length = self.chance.randint(1, len(words) // 2)
            words[start : start + length] = [
                self.line(" ".join(words[start : start + length]), "a a b em span code")
            ]
        return self.line(
            " ".join(words), "b strong em i span font" if self.often(0.12) else "bare"
        )

    def passage(self) -> str:
        def render_row() -> str:
            return self.line(
                self.repeat(lambda: self.line(self.said(1, 4), "td td th"), 2, 3), "tr"
            )

        renderer_weights = {
            lambda: self.line(self.said(15, 90)): 10,
            lambda: self.line(self.said(1, 14)): 3,
            lambda: self.line(self.said(1, 3)): 1.5,
            lambda: self.repeat(lambda: self.line(self.said(1, 8)), 3, 15): 0.2,
            lambda: self.line(self.said(1, 9), "h2 h2 h3 h4")
            + self.line(self.said(5, 60)): 2,
            lambda: self.line(
                self.repeat(lambda: self.line(self.said(1, 16), "li"), 2, 5), "ul ol"
            ): 1.2,
            lambda: self.line(self.line(self.said(4, 40), "p bare"), "blockquote"): 0.7,
            lambda: self.line(self.line(self.said(3, 20), "code bare"), "pre"): 0.3,
            lambda: self.line(
                self.line(self.repeat(render_row, 1, 3), "tbody bare"), "table"
            ): 0.4,
            lambda: self.line(
                self.line(self.said(1, 3), "dt") + self.line(self.said(3, 20), "dd"),
                "dl",
            ): 0.15,
            lambda: self.line(
                "<img>" + self.line(self.said(3, 14), "figcaption"), "figure"
            ): 0.3,
        }
        return self.chance.choices(list(renderer_weights), renderer_weights.values())[
            0
        ]()

    def article(self) -> str:
        boilerplate_probs = {
            self.advert: 0.07,
            self.related: 0.03,
            self.form: 0.02,
            self.share: 0.02,
            self.notice: 0.01,
        }

        def render_section() -> str:
            return self.repeat(
                lambda: self.passage() + self.some(boilerplate_probs),
                1,
                self.chance.choice([1, 3, 5, 8]),
            )

        title = self.line(self.said(1, 14), "h1 h1 h1 h2") if self.often(0.9) else ""
        title = self.part("heading", title) if self.often(0.25) else title
        wrapper_tags = "section div" if self.often(0.2) else "bare"
        body = self.repeat(
            lambda: self.line(render_section(), wrapper_tags),
            0 if title and self.often(0.1) else 1,
            3,
        )
        body = self.part("body", body) if self.often(0.35) else body
        trailing = self.some({self.share: 0.2, self.comments: 0.12, self.sidebar: 0.04})
        return self.part("article", title + body + trailing)

    def header(self) -> str:
        site_name = self.line(
            self.link() if self.often(0.5) else self.text(1, 4), "h1 div div span bare"
        )
        site_name = self.part("header", site_name) if self.often(0.2) else site_name
        return self.part(
            "header",
            site_name
            + self.some({lambda: self.line(self.text(3, 20)): 0.4, self.menu: 0.5}),
        )

    def menu(self) -> str:
        return self.part("menu", self.links())

    def notice(self) -> str:
        text = self.phrase("notice", 45) + self.some({self.link: 0.4})
        return self.part("notice", self.line(text, "p bare"), marked=True)

    def advert(self) -> str:
        text = self.line(
            self.phrase("advert", self.chance.choice([12, 60])), "p bare bare a span"
        )
        return self.part("advert", text + self.some({self.link: 0.2}), marked=True)

    def share(self) -> str:
        label = (
            self.line(self.phrase("share", 8), "h4 p bare") if self.often(0.5) else ""
        )
        return self.part(
            "share", label + self.some({self.links: 0.8}), marked=bool(label)
        )

    def form(self) -> str:
        fields = self.repeat(
            lambda: self.line(self.phrase("form", 25), "p label h3") + "<input>", 1, 3
        )
        return self.part("form", self.line(fields, "form form bare"), marked=True)

    def related(self) -> str:
        def render_teaser() -> str:
            return self.line(
                self.line(self.link(9), "h3 h4 div") + self.line(self.text(8, 30)),
                "article div",
            )

        items = self.links(10) if self.often(0.7) else self.repeat(render_teaser, 1, 3)
        return self.part(
            "related",
            self.line(self.phrase("related", 4), "h2 h3 h4 p") * self.often(0.7)
            + items,
        )

    def sidebar(self) -> str:
        def render_widget() -> str:
            inner = (
                self.links(7)
                if self.often(0.5)
                else self.repeat(lambda: self.line(self.text(6, 60)), 1, 2)
            )
            return self.line(
                self.line(self.text(1, 3), "h2 h3 h4") * self.often(0.7) + inner,
                "div section bare",
            )

        if self.often(0.1):
            return self.part("sidebar", self.text(3, 60), marked=True)
        return self.part(
            "sidebar",
            self.repeat(render_widget, 1, 2)
            + self.some({self.advert: 0.2, self.related: 0.2}),
        )

    def comments(self) -> str:
        has_author = self.often(0.75)
        has_reply_link = self.often(0.4)
        author_tag = self.chance.choice(
            ["div", "p", "b", "span", "h4", "cite", "footer"]
        )
        wrap_comments = self.often(0.8)

        def render_comment() -> str:
            inner = self.line(self.text(1, 4), author_tag) * has_author
            inner += (
                self.repeat(lambda: self.line(self.text(3, 70)), 1, 2)
                + self.link(1) * has_reply_link
            )
            return (
                self.part("comment", inner, marked=not (has_author or has_reply_link))
                if wrap_comments
                else inner
            )

        thread = self.line(self.phrase("comments", 3), "h2 h3") * self.often(
            0.7
        ) + self.repeat(render_comment, 1, 5)
        thread += self.some({self.form: 0.25})
        if wrap_comments and self.style == "named" and self.often(0.2):
            return thread
        return self.part("comments", thread, marked=not wrap_comments)

    def footer(self) -> str:
        def render_legal_text() -> str:
            return "&copy; " * self.often(0.3) + self.phrase(
                "footer", self.chance.choice([12, 24, 60])
            )

        lines = self.repeat(lambda: self.line(render_legal_text(), "p div small"), 1, 2)
        inner = (
            render_legal_text()
            if self.often(0.35)
            else self.some({self.links: 0.6, lambda: lines: 0.9})
        )
        return self.part("footer", inner)
