"""A small synthetic dataset for training the block classifier when no labelled data is available.

Pages contain the usual sections in one of three styles: semantic elements, ``div`` elements with a
descriptive class or id, and bare ``div`` elements. Only the structure matters, so all words are
placeholders.
"""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Opening tag for each page section in the semantic, named and bare styles.
_WRAPPERS = {
    "header": ("header", 'div id="header"', "div"),
    "menu": ("nav", 'div class="main-menu"', "div"),
    "notice": ("dialog", 'div class="cookie-notice"', "div"),
    "advert": ('div class="ad"', 'div class="sponsored"', "div"),
    "article": ("article", 'div class="post-content"', "div"),
    "sidebar": ("aside", 'div id="sidebar"', "div"),
    "comments": ('section id="comments"', 'div class="comment-list"', "div"),
    "form": ("form", "form", "form"),
    "footer": ("footer", 'div class="site-footer"', "div"),
}
_BARE = 2


def generate_training_pages(
    spark: SparkSession, num_pages: int = 1000, seed: int = 0
) -> DataFrame:
    """Generate ``num_pages`` synthetic pages with their ``html`` and expected main ``text``."""
    rng = random.Random(seed)
    pages = [_PageBuilder(rng, style=min(i % 6, _BARE)) for i in range(num_pages)]
    columns = {
        "html": [page.html for page in pages],
        "text": [page.text for page in pages],
    }
    return spark.createDataFrame(pa.table(columns))


class _PageBuilder:
    def __init__(self, rng: random.Random, style: int) -> None:
        self._rng, self._style = rng, style
        self._lines: list[str] = []
        self._paragraph = rng.choice(["p", "p", "div"])
        above = [
            self._part("header", self._link(1, 3) + f"<p>{self._words(2, 7)}</p>"),
            self._part("notice", self._blurb(6, 35)),
            self._part("menu", self._links(1, 2)),
            self._part("advert", self._blurb(2, 20)),
        ]
        below = [
            self._part("sidebar", f"<h3>{self._words(1, 3)}</h3>{self._links(2, 9)}"),
            self._part(
                "comments", "".join(self._comment() for _ in range(rng.randint(1, 4)))
            ),
            self._part("form", f"<p>{self._words(2, 20)}<input></p>"),
            f"<div>{self._words(1, 7)}</div>",
            self._part(
                "footer", rng.choice(["", self._links(1, 2)]) + self._blurb(3, 25)
            ),
        ]
        keep_prob = rng.choice([0.2, 0.7, 0.9])
        above, below = (
            [part for part in parts if rng.random() < keep_prob]
            for parts in (above, below)
        )
        rng.shuffle(above)
        self.html = "".join(
            ["<html><body>", *above, self._article(), *below, "</body></html>"]
        )
        self.text = "\n".join(self._lines)

    def _article(self) -> str:
        factories = [
            lambda: self._content(self._paragraph, 15, 120),
            lambda: self._content(self._paragraph, 15, 80, linked=4),
            lambda: self._content(self._paragraph, 1, 14),
            lambda: self._content("h2", 1, 8) + self._content(self._paragraph, 15, 120),
            lambda: "<ul>"
            + "".join(self._content("li", 2, 16) for _ in range(3))
            + "</ul>",
            lambda: self._rng.choice(["{}", "{}", "<div>{}</div>"]).format(
                self._links(1, 6)
            ),
        ]
        if self._style != _BARE:
            factories.append(lambda: self._content(self._paragraph, 1, 3, linked=8))
            factories.append(lambda: self._part("advert", self._words(2, 40)))
            factories.append(lambda: f"<table><tr>{self._content('td', 1, 4)}</table>")
            factories.append(lambda: self._content("p", 0, 0, linked=6))
        weights = [6, 3, self._rng.choice([1, 4, 16])] + [1] * (len(factories) - 3)

        def build_section() -> str:
            sampled = self._rng.choices(factories, weights, k=self._rng.randint(1, 8))
            return "".join(factory() for factory in sampled)

        title = self._content("h1", 1, 12) if self._rng.random() < 0.8 else ""
        if self._rng.random() < 0.75:
            return self._part("article", title + build_section())
        sections = (
            f"<div>{build_section()}</div>" for _ in range(self._rng.randint(1, 3))
        )
        return self._part("article", title + "".join(sections))

    def _content(
        self, tag: str, min_words: int, max_words: int, linked: int = 0
    ) -> str:
        text = self._words(min_words, max_words)
        link_text = self._words(1, linked) if linked else ""
        self._lines.append(f"{text} {link_text}".strip())
        return f'<{tag}>{text} <a href="/">{link_text}</a></{tag}>'

    def _comment(self) -> str:
        author = self._rng.choice([self._link, self._words])(1, 4)
        reply = self._rng.choice(["", self._link(1, 1)])
        return f"<div><div>{author}</div><p>{self._words(3, 50)}</p>{reply}</div>"

    def _blurb(self, min_words: int, max_words: int) -> str:
        text = f"{self._words(min_words, max_words)} {self._rng.choice(['', self._link(1, 4)])}"
        return self._rng.choice([text, f"<p>{text}</p>"])

    def _part(self, name: str, inner_html: str) -> str:
        opening_tag = _WRAPPERS[name][self._style]
        return f"<{opening_tag}>{inner_html}</{opening_tag.split()[0]}>"

    def _links(self, min_words: int, max_words: int) -> str:
        items = (
            f"<li>{self._link(min_words, max_words)}</li>"
            for _ in range(self._rng.randint(2, 6))
        )
        return f"<ul>{''.join(items)}</ul>"

    def _link(self, min_words: int, max_words: int) -> str:
        return f'<a href="/">{self._words(min_words, max_words)}</a>'

    def _words(self, min_words: int, max_words: int) -> str:
        word_ids = self._rng.choices(
            range(100_000), k=self._rng.randint(min_words, max_words)
        )
        return " ".join(f"w{word_id}" for word_id in word_ids)
