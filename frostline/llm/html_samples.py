"""Generated web pages with a known main text, to train and test the extraction.

The layouts vary as real sites do: semantic or plain elements, wrappers, menus,
notices, adverts, sidebars, forms, share bars, related links and reader comments
in changing order. The text is made up of random syllables.
"""

from __future__ import annotations

import random

# Attribute that marks an element which does not belong to the article.
DROPPED = "data-unwanted"

SYLLABLES = ["ra", "ten", "lo", "mi", "sor", "ka", "ve", "du", "pen", "ist", "or", "an", "el", "gu", "ti", "no"]
ARTICLE = ["article", "post", "entry", "content", "story", "main", "text", "body", "page", "single"]
UNWANTED = {
    "menu": ["nav", "menu", "navigation", "breadcrumb", "topbar", "navbar"],
    "header": ["header", "masthead", "branding", "logo"],
    "footer": ["footer", "copyright", "legal", "colophon"],
    "side": ["sidebar", "widget", "aside", "rail", "toc"],
    "notice": ["cookie", "notice", "consent", "alert", "banner", "gdpr", "popup"],
    "advert": ["ad", "ads", "advert", "advertisement", "sponsor", "promo", "sponsored"],
    "form": ["newsletter", "subscribe", "search", "login", "signup", "contact"],
    "share": ["share", "social", "follow", "tags", "meta"],
    "related": ["related", "recommended", "trending", "more", "popular"],
    "comments": ["comments", "comment", "discussion", "replies", "respond", "disqus"],
}
TAGS = {"menu": "nav", "header": "header", "footer": "footer", "side": "aside", "form": "form"}


def _words(rng: random.Random, low: int, high: int) -> str:
    words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(rng.randint(low, high))]
    return " ".join(w + ("." if rng.random() < 0.08 else "," if rng.random() < 0.08 else "") for w in words)


def _link(rng: random.Random, words: int = 2) -> str:
    return f'<a href="/{rng.randint(1, 99)}">{_words(rng, 1, words)}</a>'


def _links(rng: random.Random) -> str:
    return "<ul>" + "".join(f"<li>{_link(rng, 3)}</li>" for _ in range(rng.randint(3, 9))) + "</ul>"


def _inside(rng: random.Random, kind: str) -> str:
    if kind in ("menu", "related") or kind == "side" and rng.random() < 0.6:
        return (f"<h3>{_words(rng, 1, 3)}</h3>" if kind != "menu" and rng.random() < 0.7 else "") + _links(rng)
    if kind == "header":
        return f"{_link(rng)}<p>{_words(rng, 2, 8)}</p>"
    if kind == "form":
        return f"<label>{_words(rng, 1, 4)}</label><input name=q><button>{_words(rng, 1, 2)}</button>"
    if kind == "comments":
        return f"<h3>{_words(rng, 1, 3)}</h3>" + "".join(
            f'<div class="{rng.choice(["comment", "reply"])}"><b>{_words(rng, 1, 2)}</b><p>{_words(rng, 3, 60)}</p></div>' for _ in range(rng.randint(1, 6))
        )
    if kind == "share":
        return " ".join(_link(rng, 1) for _ in range(rng.randint(2, 5)))
    text = _words(rng, 3, 40)
    return rng.choice([text, f"<p>{text}</p>", f"{text} {_link(rng)}"])


def _unwanted(rng: random.Random, kind: str) -> str:
    semantic = kind in TAGS and rng.random() < 0.6
    tag = TAGS[kind] if semantic else rng.choice(["div", "div", "section"])
    name = "" if semantic and rng.random() < 0.7 else f' {rng.choice(["class", "class", "id"])}="{_name(rng, UNWANTED[kind])}"'
    return f"<{tag}{name} {DROPPED}>{_inside(rng, kind)}</{tag}>"


def _name(rng: random.Random, names: list[str]) -> str:
    return rng.choice(["", "", "site-", "js-", "col-"]) + rng.choice(names) + rng.choice(["", "", "-box", "-wrap", "-inner"])


def _article(rng: random.Random) -> str:
    parts = [f"<h1>{_words(rng, 2, 12)}</h1>"] if rng.random() < 0.85 else []
    for _ in range(rng.choice([0, 1, 1, 2, 4, 8, 15, 30])):
        kind = rng.random()
        text = _words(rng, 1, rng.choice([3, 20, 60, 150]))
        if kind < 0.75:
            parts.append(f"<p>{text}</p>" if kind < 0.6 else f"<p><b>{text}<br>")
        elif kind < 0.82:
            parts.append(f"<h2>{_words(rng, 1, 6)}</h2>")
        elif kind < 0.88:
            parts.append("<ul>" + "".join(f"<li>{_words(rng, 2, 20)}</li>" for _ in range(rng.randint(2, 5))) + "</ul>")
        elif kind < 0.92:
            parts.append(f"<blockquote>{text}</blockquote>")
        elif kind < 0.95:
            parts.append(f"<p>{text} {_link(rng)} {_words(rng, 2, 20)}</p>")
        else:
            parts.append("<table>" + "".join(f"<tr><td>{_words(rng, 1, 3)}</td><td>{_words(rng, 1, 3)}</td></tr>" for _ in range(3)) + "</table>")
        if rng.random() < 0.04:
            parts.append(_unwanted(rng, rng.choice(["advert", "form", "related", "share"])))
    return "".join(parts)


def sample_pages(count: int, seed: int) -> list[str]:
    """``count`` pages of different layout; the same seed gives the same pages."""
    rng, pages = random.Random(seed), []
    for _ in range(count):
        tag = rng.choice(["article", "article", "main", "div", "section"])
        name = f' class="{_name(rng, ARTICLE)}"' if tag in ("div", "section") or rng.random() < 0.4 else ""
        core = f"<{tag}{name}>{_article(rng)}</{tag}>"
        around = [k for k in UNWANTED if rng.random() < 0.5]
        before = [k for k in around if k in ("menu", "header", "notice") or k in ("advert", "side", "form", "share") and rng.random() < 0.5]
        core = "".join(_unwanted(rng, k) for k in before) + core + "".join(_unwanted(rng, k) for k in around if k not in before)
        for _ in range(rng.choice([0, 0, 1, 2])):
            core = f'<div class="{_name(rng, ["wrapper", "container", "row", "layout", "site"])}">{core}</div>'
        pages.append(f"<html><head><title>{_words(rng, 2, 6)}</title></head><body>{core}</body></html>")
    return pages
