"""Labelled web pages made by rule, to train the extraction of main text on.

Each page is an article in one of several layouts, among the things that stand around articles: menus, headers, footers,
sidebars, notices, adverts, forms and reader comments. The text is made of random syllables, so that only markup and the
shape of a text tell them apart.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

SYLLABLES = "ba de fi go ku la me ni po ru sa te vi zo an er is on ul".split()
ARTICLES = ("<article>", '<article class="post">', '<div class="article-body">', '<div id="content">', '<main>', "<section>",
            '<div class="entry-content">', '<div class="story">', "<div>", '<main role="main"><div>', '<div class="post-content">')
ADS = ("ad", "ads", "advert", "advertisement", "banner", "sponsored", "promo")
NOTICES = ("cookie-notice", "notice", "consent", "alert", "popup", "newsletter", "gdpr", "paywall", "subscribe", "disclaimer", "modal")
SIDES = ("sidebar", "widget", "related", "share", "social", "trending", "recommended", "popular", "tags", "breadcrumb", "author-box",
         "more", "bio", "author-bio", "about-author", "byline")
COMMENTS = ("comments", "comment-list", "replies", "discussion", "responses", "comment", "disqus_thread", "respond",
            "reader-comments", "feedback", "thread")


class Writer:
    """Writes pages and keeps each block's label by its text."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.labels: dict[str, bool] = {}

    def words(self, low: int, high: int, label: bool) -> str:
        word = lambda: "".join(self.random.choices(SYLLABLES, k=self.random.randint(1, 4)))
        text = " ".join(word() for _ in range(self.random.randint(low, high))).capitalize()
        text += self.random.choice((".", ".", ".", "", "!")) if high > 8 else ""
        self.labels[text] = label
        return text

    def item(self, label: bool = False) -> str:
        return f'<li><a href="/x">{self.words(1, 4, label)}</a></li>'

    def menu(self) -> str:
        items = "".join(self.item() for _ in range(self.random.randint(2, 9)))
        return self.random.choice((f"<nav><ul>{items}</ul></nav>", f'<ul class="menu">{items}</ul>', f'<div id="nav"><ul>{items}</ul></div>',
                                   f"<ul>{items}</ul>"))

    def header(self) -> str:
        inner = f"<h1>{self.words(1, 5, False)}</h1><p>{self.words(2, 9, False)}</p>"
        return self.random.choice((f"<header>{inner}</header>", f'<div class="header">{inner}{self.menu()}</div>',
                                   f'<header class="site-header">{self.menu()}</header>'))

    def footer(self) -> str:
        inner = self.words(2, 30, False)
        self.labels[f"© {inner}"] = False
        return self.random.choice((f"<footer>&copy; {inner}</footer>", f'<div class="footer"><p>&copy; {inner}</p></div>',
                                   f'<footer id="footer"><p>{inner}</p>{self.menu()}</footer>'))

    def aside(self) -> str:
        name = self.random.choice(ADS + NOTICES + SIDES)
        inner = self.random.choice((self.words(2, 40, False), f"<p>{self.words(2, 40, False)}</p><p>{self.words(2, 12, False)}</p>",
                                    f"<h3>{self.words(1, 4, False)}</h3><ul>{self.item()}{self.item()}{self.item()}</ul>"))
        tag = self.random.choice(("div", "div", "aside", "section"))
        return f"<aside>{inner}</aside>" if self.random.random() < 0.2 else f'<{tag} class="{name}">{inner}</{tag}>'

    def form(self) -> str:
        return f'<form><p>{self.words(2, 20, False)}</p><label>{self.words(1, 4, False)}</label><input name="q"></form>'

    def comments(self) -> str:
        name = self.random.choice(COMMENTS)
        one = lambda: self.random.choice(("<li><p>{}</p></li>", '<div class="comment"><b></b><p>{}</p></div>', "<article><p>{}</p></article>")
                                         ).format(self.words(2, 60, False))
        inner = f"<h3>{self.words(1, 3, False)}</h3>" + "".join(one() for _ in range(self.random.randint(1, 5)))
        return self.random.choice((f'<section class="{name}">{inner}</section>', f'<div id="{name}">{inner}</div>'))

    def article(self) -> str:
        parts = [self.random.choice(("<h1>{}</h1>", "<h1>{}</h1>", "<header><h1>{}</h1></header>")).format(self.words(2, 12, True))]
        for _ in range(self.random.randint(1, 14)):
            kind = self.random.random()
            if kind < 0.72:
                text = self.words(*self.random.choice(((1, 4), (5, 25), (20, 120))), True)
                parts.append(self.random.choice(("<p>{}</p>", "<p>{}</p>", "<p>{}", "<p><b>{}<br>")).format(text))
            elif kind < 0.8:
                parts.append(f"<h2>{self.words(1, 7, True)}</h2>")
            elif kind < 0.86:
                parts.append("<ul>" + "".join(f"<li>{self.words(1, 20, True)}</li>" for _ in range(3)) + "</ul>")
            elif kind < 0.9:
                parts.append(f"<blockquote>{self.words(4, 40, True)}</blockquote>")
            elif kind < 0.93:
                parts.append(f"<table><tr><td>{self.words(1, 5, True)}</td><td>{self.words(1, 5, True)}</td></tr></table>")
            else:
                parts.append(self.random.choice((self.aside, self.form))())
        start = self.random.choice(ARTICLES)
        late = self.comments() if self.random.random() < 0.2 else ""
        return start + "".join(parts) + late + "".join(f"</{x.split()[0]}>" for x in reversed(start.replace(">", " ").split("<")[1:]))

    def page(self) -> str:
        maybe = lambda make, chance: make() if self.random.random() < chance else ""
        before = [maybe(self.header, 0.4), maybe(self.menu, 0.7), maybe(self.aside, 0.6), maybe(self.form, 0.2)]
        after = [maybe(self.comments, 0.5), maybe(self.aside, 0.5), maybe(self.form, 0.3), maybe(self.aside, 0.3)]
        self.random.shuffle(before)
        body = "".join(before) + self.article() + "".join(after) + maybe(self.footer, 0.9)
        return f"<!DOCTYPE html><html><head><title>x</title><style>p{{}}</style></head><body>{body}</body></html>"


def labelled_pages(count: int, seed: int = 7) -> Iterator[tuple[str, dict[str, bool]]]:
    """Pages, each with the text of its blocks and whether that is part of the article."""
    for k in range(count):
        writer = Writer(seed * 1_000_003 + k)
        yield writer.page(), writer.labels
