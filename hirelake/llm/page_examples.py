"""Labelled pages to learn from, laid out by rules.

Every element carries its label in an attribute that no real page has: "1" for the
article and what it lies in, "0" for all else.  The words in them are made up."""

from __future__ import annotations

import random

LABEL = "data-is-content"

# Names that sites give to parts outside the article, by kind.
OUTSIDE = {
    "menu": "nav navbar navigation menu topbar breadcrumb breadcrumbs toc pagination pager tabs skip toolbar",
    "header": "header masthead site-header page-header banner logo branding top",
    "footer": "footer site-footer page-footer copyright legal colophon bottom",
    "sidebar": "sidebar side-bar aside rail widget widgets related recommended more-stories popular trending tags",
    "notice": "notice cookie cookies cookie-banner consent gdpr alert popup modal overlay paywall message disclaimer warning",
    "advert": "ad ads advert advertisement adsense ad-slot sponsor sponsored promo promotion promoted banner-ad commercial",
    "form": "form newsletter subscribe signup search search-form login contact-form subscription",
    "comments": "comments comment comment-list comment-body discussion replies reply reader-comments responses disqus respond",
    "share": "share sharing social social-links share-buttons follow byline-links print",
}
TAGS = {
    "menu": ("nav", "div", "ul"), "header": ("header", "div"), "footer": ("footer", "div"), "sidebar": ("aside", "div", "section"),
    "notice": ("div", "section", "p"), "advert": ("div", "aside", "section", "p", "span"), "form": ("form", "div"),
    "comments": ("section", "div", "ol"), "share": ("div", "ul", "p"),
}
ARTICLE = "article content post entry post-content entry-content article-body story story-body main-content text body-text page-content"
WRAPPERS = "wrapper container page site main row col layout inner outer grid"


def _words(rng: random.Random, least: int, most: int) -> str:
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(rng.randint(least, most)))


def _element(tag: str, label: int, inside: str, name: str = "", rng: random.Random | None = None) -> str:
    attribute = f' {rng.choice(("class", "class", "id"))}="{name}"' if name and rng else ""
    return f'<{tag}{attribute} {LABEL}="{label}">{inside}</{tag}>'


def _outside(rng: random.Random, kind: str) -> str:
    tag = rng.choice(TAGS[kind])
    telling = tag in ("nav", "header", "footer", "aside", "form")
    name = "" if telling and rng.random() < 0.5 else rng.choice(OUTSIDE[kind].split())
    links = [f'<a href="/x">{_words(rng, 1, 3)}</a>' for _ in range(rng.randint(1, 8))]
    prose = [_words(rng, 2, 50) for _ in range(rng.randint(1, 4))]
    if kind == "header" and rng.random() < 0.6:  # a site's name above its menu
        inside = _element(rng.choice(("h1", "h1", "h2", "p", "div")), 0, _words(rng, 1, 4)) + _outside(rng, "menu")
    elif kind in ("menu", "share") or kind in ("sidebar", "footer", "header") and rng.random() < 0.5:
        inside = "".join(_element("li", 0, x) for x in links)
        inside = inside if tag in ("ul", "ol") else _element("ul", 0, inside) if rng.random() < 0.7 else " ".join(links)
    elif tag in ("p", "span") or rng.random() < 0.4:
        inside = prose[0]
    else:
        inside = "".join(_element(rng.choice(("p", "p", "div", "li", "h1", "h2", "h3")), 0, x) for x in prose)
    return _element(tag, 0, inside, name, rng)


def _article(rng: random.Random) -> str:
    parts = [_element(rng.choice(("h1", "h1", "h2")), 1, _words(rng, 2, 14))]
    for _ in range(rng.choice((0, 1, 2, 4, 8, 14))):
        kind = rng.random()
        if kind < 0.75:
            text = _words(rng, 1, 90)
            parts.append(_element("p", 1, f'{text} <a href="/y">{_words(rng, 1, 4)}</a>' if rng.random() < 0.2 else text))
        elif kind < 0.83:
            parts.append(_element(rng.choice(("h2", "h3", "h4")), 1, _words(rng, 1, 8)))
        elif kind < 0.9:
            items = "".join(_element("li", 1, _words(rng, 1, 15)) for _ in range(rng.randint(2, 6)))
            parts.append(_element(rng.choice(("ul", "ol")), 1, items))
        elif kind < 0.94:
            parts.append(_element(rng.choice(("blockquote", "pre", "figure")), 1, _words(rng, 3, 40)))
        elif kind < 0.97:
            cells = "".join(_element("td", 1, _words(rng, 1, 4)) for _ in range(3))
            parts.append(_element("table", 1, _element("tr", 1, cells)))
        else:
            parts.append(_element(rng.choice(("div", "section")), 1, _element("p", 1, _words(rng, 5, 60))))
    for _ in range(rng.choice((0, 0, 1, 2))):
        parts.insert(rng.randint(1, len(parts)), _outside(rng, rng.choice(("advert", "form", "share", "sidebar", "comments", "notice"))))
    tag = rng.choice(("article", "article", "div", "main", "section"))
    name = rng.choice(ARTICLE.split()) if tag != "article" or rng.random() < 0.3 else ""
    return _element(tag, 1, "".join(parts), name, rng)


def example_pages(number: int = 500, seed: int = 11) -> list[str]:
    """Pages of many layouts, the same at every call."""
    rng = random.Random(seed)
    pages = []
    for _ in range(number):
        kinds = list(OUTSIDE)
        before = [_outside(rng, rng.choice(("menu", "header", "notice", "advert", "menu"))) for _ in range(rng.randint(1, 3))]
        after = [_outside(rng, rng.choice(kinds)) for _ in range(rng.randint(0, 4))]
        body = "".join((*before, _article(rng), *after))
        for _ in range(rng.choice((0, 0, 1, 2))):
            body = _element(rng.choice(("div", "div", "main")), 1, body, rng.choice(("", *WRAPPERS.split())), rng)
        pages.append(f'<html {LABEL}="1"><body {LABEL}="1">{body}</body></html>')
    return pages
