"""Compose labelled web pages of many layouts to learn main-text extraction from.

Each page has an article among menus, notices, adverts, sidebars, forms and
reader comments. Elements of the article carry the attribute ``data-keep``.
Layout, element names, class names and lengths vary at random; the words are
random letters, since only form matters to the model.
"""

from __future__ import annotations

import random

MARK = "data-keep"
#: Class and id words by the part of the page that they usually name.
NAMES = {
    "article": "article post entry content story text body main single page prose".split(),
    "wrap": "container wrapper page site layout row col inner main content grid".split(),
    "nav": "nav menu navbar navigation breadcrumb breadcrumbs links topbar tabs pagination".split(),
    "header": "header masthead banner branding top logo".split(),
    "footer": "footer bottom copyright legal colophon".split(),
    "aside": "sidebar aside widget related recommended popular trending secondary rail".split(),
    "notice": "cookie cookies consent notice gdpr popup modal overlay alert paywall newsletter subscribe".split(),
    "ad": "ad ads advert advertisement sponsored sponsor promo promotion banner".split(),
    "comments": "comments comment replies reply respond discussion disqus thread reader".split(),
    "share": "share sharing social tags meta byline tools".split(),
    "form": "form search login signup contact newsletter".split(),
}
#: Elements that name a part of the page by themselves.
ELEMENTS = {"nav": "nav", "header": "header", "footer": "footer", "aside": "aside", "form": "form", "article": "article"}


class PageMaker:
    """Makes one random page at a time."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def words(self, low: int, high: int) -> str:
        """A sentence or more."""
        r, out = self.random, []
        for _ in range(r.randint(low, high)):
            word = "".join(r.choices("etaoinshrdlu", k=r.randint(1, 9)))
            out.append(word + r.choices(("", ",", "."), (12, 1, 1))[0])
        return " ".join(out).capitalize() + r.choice((".", ".", ""))

    def box(self, part: str, inner: str, keep: bool = False) -> str:
        """``inner`` in an element that is named by its tag, its class, its id or, rarely, not at all."""
        r = self.random
        tag = ELEMENTS.get(part, "div") if r.random() < 0.6 else r.choice(("div", "div", "section"))
        named = "" if tag not in ("div", "section") and r.random() < 0.6 or r.random() < 0.04 else (
            f' {r.choice(("class", "class", "id"))}="{r.choice(("", "", "site-", "js-", "c-"))}{r.choice(NAMES[part])}"')
        return f"<{tag}{named}{f' {MARK}' if keep else ''}>{inner}</{tag}>"

    def links(self) -> str:
        """A list of links."""
        items = [f'<a href="/x">{self.words(1, 3)}</a>' for _ in range(self.random.randint(2, 12))]
        return f"<ul>{''.join(f'<li>{x}</li>' for x in items)}</ul>" if self.random.random() < 0.7 else " | ".join(items)

    def prose(self, keep: bool, low: int = 1, high: int = 12) -> str:
        """Paragraphs, with now and then a heading, list, quotation or table."""
        r, mark, out = self.random, f" {MARK}" if keep else "", []
        for _ in range(r.randint(low, high)):
            kind, text = r.random(), self.words(2, r.choice((8, 40, 120)))
            if kind < 0.8:
                link = f' <a href="/y">{self.words(1, 3)}</a>' if r.random() < 0.15 else ""
                out.append(f"<p{mark}>{text}{link}</p>")
            elif kind < 0.88:
                out.append(f"<h2{mark}>{self.words(2, 7)}</h2>")
            elif kind < 0.94:
                out.append(f"<ul{mark}>{''.join(f'<li{mark}>{self.words(2, 15)}</li>' for _ in range(r.randint(2, 6)))}</ul>")
            elif kind < 0.97:
                out.append(f"<blockquote{mark}><p{mark}>{text}</p></blockquote>")
            else:
                row = "".join(f"<td{mark}>{self.words(1, 4)}</td>" for _ in range(3))
                out.append(f"<table{mark}>{f'<tr{mark}>{row}</tr>' * r.randint(2, 4)}</table>")
        return "".join(out)

    def clutter(self, part: str) -> str:
        """One part of the page that is not main text."""
        r = self.random
        if part == "comments":
            inner = "".join(self.box("comments", f"<p>{self.words(3, 60)}</p>") for _ in range(r.randint(1, 8)))
            return self.box(part, f"<h3>{self.words(1, 2)}</h3>{inner}")
        if part == "form":
            return self.box(part, f"<label>{self.words(1, 4)}</label><input><p>{self.words(2, 12)}</p>")
        if part in ("nav", "share"):
            return self.box(part, self.links())
        if part == "aside":
            return self.box(part, f"<h3>{self.words(1, 4)}</h3>" + (self.links() if r.random() < 0.6 else self.prose(False, 1, 3)))
        inner = self.words(3, r.choice((10, 40)))
        return self.box(part, inner if r.random() < 0.5 else f"<p>{inner}</p>" + (self.links() if r.random() < 0.3 else ""))

    def page(self) -> str:
        """A whole page."""
        r = self.random

        def some(parts: str, share: float) -> str:
            return "".join(self.clutter(p) for p in parts.split() if r.random() < share)

        title = f"<h1 {MARK}>{self.words(2, 12)}</h1>"
        inside = [some("ad share notice", 0.15), self.prose(True), some("ad aside", 0.1), self.prose(True, 0, 8),
                  some("share form comments", 0.12)]
        middle = self.box("article", title + "".join(inside), True)
        if r.random() < 0.4:
            middle = middle + some("comments aside share ad", 0.4)
            middle = f'<{r.choice(("div", "main", "section"))} class="{r.choice(NAMES["wrap"])}" {MARK}>{middle}</div>'
        return (f"<html><body {MARK}>{some('notice header nav ad', 0.6)}{middle}"
                f"{some('comments aside ad form nav notice footer', 0.45)}</body></html>")
