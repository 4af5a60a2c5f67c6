"""Generate a small training set of labelled text blocks from synthetic pages with common site layouts.

The classifier only uses counts and markup, so the text is a placeholder that encodes the label.
"""

import random
from collections.abc import Iterator

from cellmeter.llm.html_blocks import BlockFeatures, extract_text_blocks

_MAIN, _OTHER = "article", "padding"

# Markup variants for each page section: semantic tags, descriptive class names, or a plain div.
_MARKUP = {
    "menu": ("nav", 'div class="menu"', "div"),
    "header": ("header", 'div id="header"', "div"),
    "notice": ('div role="alert"', 'div class="cookie-notice"', "div"),
    "advert": ('div class="ad"', 'div class="sponsored"', "div"),
    "sidebar": ("aside", 'div class="sidebar"', "div"),
    "comments": ('section id="comments"', 'div class="comments"', "div"),
    "footer": ("footer", 'div class="footer"', "div"),
    "column": ("main", "div", "div"),
    "article": ("article", 'div class="post-content"', "div"),
}
_SEMANTIC, _NAMED, _BARE = range(3)
# Pairs of (article style, boilerplate style).
_STYLES = ((_SEMANTIC, _SEMANTIC), (_NAMED, _NAMED), (_BARE, _NAMED), (_BARE, _BARE))


def generate_example_blocks(
    pages: int = 600, seed: int = 0
) -> Iterator[tuple[BlockFeatures, bool]]:
    """Yield ``(features, is_main)`` for every block of ``pages`` synthetic pages."""
    rng = random.Random(seed)
    for index in range(pages):
        for text, features in extract_text_blocks(
            _SyntheticPage(rng, *_STYLES[index % len(_STYLES)]).html()
        ):
            yield features, text.startswith(_MAIN)


class _SyntheticPage:
    """A random page. Sections identified by markup can be any length; the rest are separable by length."""

    def __init__(self, rng: random.Random, article_style: int, boilerplate_style: int):
        self._draw = rng
        self._article_style = article_style
        self._other_style = boilerplate_style
        self._is_marked = article_style != _BARE

    def html(self) -> str:
        top = self._some(
            self._aside(
                "notice", self._remark() + self._some(self._link(_OTHER, 2, 4))
            ),
            self._aside("header", self._some("<h1>") + self._words(_OTHER, 1, 6)),
            self._aside("menu", self._links(1, 2)),
            self._aside("advert", self._remark()),
        )
        bottom = self._some(
            self._aside(
                "sidebar",
                f"<h3>{_OTHER}</h3>" + self._some(self._links(3, 9), self._remark()),
            ),
            self._aside("advert", self._remark()),
            f"<form>{self._remark()}</form>",
            self._aside("footer", self._some(self._links(1, 2)) + self._remark()),
        )
        if self._is_marked and self._draw.random() < 0.25:
            return self._article()
        column = self._article() + self._some(self._comments())
        return top + self._draw.choice([column, self._part("column", column)]) + bottom

    def _article(self) -> str:
        headline = self._some(f"<h1>{self._words(_MAIN, 1, 14)}</h1>")
        body = self._paragraphs()
        content = self._draw.choices(
            [
                headline + body,
                f"{headline}<div>{body}</div>",
                f"<div>{body}</div><div>{body}</div>",
            ],
            [8, 3, 1],
        )[0]
        return (
            self._part("article", content)
            if self._is_marked or self._draw.random() < 0.8
            else content
        )

    def _paragraphs(self) -> str:
        intro_word_range = (
            self._draw.choice([(1, 8), (1, 90)]) if self._is_marked else (40, 90)
        )
        parts = [f"<p>{self._words(_MAIN, *intro_word_range)}</p>"]
        for _ in range(self._draw.randint(0, 8)):
            choices = [
                f"<p>{self._words(_MAIN, 1, 25)}</p>",
                f"<p>{self._words(_MAIN, 10, 150)}{self._link(_MAIN, 1, 5)}</p>",
                f"<h2>{self._words(_MAIN, 1, 8)}</h2><p>{self._words(_MAIN, 10, 120)}</p>",
                f"<ul><li>{self._words(_MAIN, 1, 12)}<li>{self._words(_MAIN, 1, 12)}</ul>",
                f"<div>{self._words(_MAIN, 1 if self._is_marked else 25, 80)}</div>",
                self._part(
                    "advert",
                    (
                        self._link(_OTHER, 2, 9)
                        if self._other_style == _BARE
                        else self._remark()
                    ),
                ),
            ]
            if self._is_marked:
                choices.append(
                    f"<p>{self._words(_MAIN, 0, 3)}{self._link(_MAIN, 1, 6)}</p>"
                )
            parts.append(self._draw.choice(choices))
        return "".join(parts)

    def _comments(self) -> str:
        render_author = self._draw.choice([self._link, self._words])
        comments = (
            f"<div><div>{render_author(_OTHER, 1, 3)}</div>{self._remark()}</div>"
            for _ in range(3)
        )
        return self._aside("comments", "".join(comments))

    def _remark(self) -> str:
        max_words = self._draw.choice([12, 40 if self._other_style == _BARE else 150])
        return self._some("<p>") + self._words(_OTHER, 2, max_words)

    def _aside(self, name: str, content: str) -> str:
        """Render a boilerplate section. Even pages that mark up their article leave some of these unmarked."""
        return (
            f"<div>{content}</div>"
            if self._is_marked and self._draw.random() < 0.3
            else self._part(name, content)
        )

    def _part(self, name: str, content: str) -> str:
        start_tag = _MARKUP[name][
            self._article_style if name in ("article", "column") else self._other_style
        ]
        return f"<{start_tag}>{content}</{start_tag.split()[0]}>"

    def _some(self, *parts: str) -> str:
        return "".join(part for part in parts if self._draw.random() < 0.5)

    def _links(self, min_words: int, max_words: int) -> str:
        items = (
            f"<li>{self._link(_OTHER, min_words, max_words)}"
            for _ in range(self._draw.randint(2, 5))
        )
        return f"<ul>{''.join(items)}</ul>"

    def _link(self, word: str, min_words: int, max_words: int) -> str:
        return f'<a href="/">{self._words(word, min_words, max_words)}</a>'

    def _words(self, word: str, min_words: int, max_words: int) -> str:
        return f"{word} " * self._draw.randint(min_words, max_words)
