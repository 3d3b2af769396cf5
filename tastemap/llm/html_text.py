"""Main text of web pages by line-block distribution.

Markup is stripped to one line of text for each block of the page. Summed over
a sliding window of lines, text lengths surge where the article begins and
dive where it ends; the text between is kept. Lines of menus, adverts and
other page furniture count as empty and never return. Once the dense text is found,
everything between the article's first and last line belongs to it, such as a
list of links between two paragraphs. Elements that the page marks as its
article weigh more, but text outside them is measured all the same.
Lines whose names only hint at furniture weigh less and must be dense themselves.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.llm.texts import map_texts

# Lines summed together. Shorter gaps do not end an article.
WINDOW = 3
# A stretch of text belongs to the article if its densest window has this share of the page's densest.
SURGE_SHARE = 0.25
# Characters inside an element marked as the article count this many times.
ARTICLE_WEIGHT = 2
# Characters inside an element whose name makes it likely furniture are divided by this.
DOUBT = 2

# What these hold is no markup; without an end tag it runs to the end of the page.
_RAW = "script|style|textarea|title"
# Skipped up to their end tag. Without one, only the tag itself is.
_EMBEDDED = frozenset("noscript template select button iframe object svg math canvas audio video".split())
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|(?P<open_comment>\Z))|<(?P<raw>{_RAW})\b(?:\"[^\"]*\"|'[^']*'|[^'\">])*+>.*?(?:</(?P=raw)\b[^>]*>|(?P<open_raw>\Z))"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>|<[!?/][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"([a-z-]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)

_BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table tbody tfoot "
    "thead tr ul".split()
)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_SPACES = frozenset("br td th".split())
# Elements that hold the blocks of one piece of writing side by side.
_HOLDERS = frozenset("article blockquote center div main section td".split())
_FURNITURE = frozenset("nav aside footer form menu dialog head fieldset".split())
_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar form".split())
# A class or id made up of these words names page furniture.
_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising adsense breadcrumb breadcrumbs comment comments consent cookie "
    "cookies copyright disqus footer gdpr login masthead menu nav navbar navigation newsletter pager pagination popup "
    "sidebar".split()
)
# These, and those above as a part of a longer name, only make it likely.
_DOUBTFUL_NAMES = frozenset(
    "banner discussion donate form modal notice notices notification promo promoted promotion recommended related replies "
    "reply respond search share sharing signup social sponsor sponsored subscribe subscription toolbar topbar widget".split()
)
_PLACES = frozenset("area block bottom box container inner item list main outer page section site slot top unit wrap wrapper".split())
_ARTICLE_NAMES = frozenset({"articlebody", "article-body", "article-content", "post-content", "entry-content", "post-body"})
_STATES = ("has-", "with-", "no-", "without-", "is-")


class Line(NamedTuple):
    """One block of a page."""

    text: str
    weight: int  # characters outside links; 0 for furniture
    furniture: bool
    doubtful: bool  # inside an element whose name hints at furniture
    article: int  # number of the element around it that the page itself marks as an article, or 0
    holder: int  # number of the innermost element around it that holds blocks, or 0


def _kind(tag: str, attributes: str, inside_article: bool) -> tuple[bool, bool, bool]:
    """Whether an element is furniture, whether its name hints at that, and whether it holds the article."""
    found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(attributes)} if attributes.strip() else {}
    names = f"{found.get('class', '')} {found.get('id', '')}".split()
    clear = _NAMES if inside_article or tag == "article" else _NAMES | {"header"}
    named = doubtful = False
    for name in names if tag not in ("html", "body", "main") else ():
        words = {w.lower() for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)}
        if not name.lower().startswith(_STATES) and words & (clear | _DOUBTFUL_NAMES):
            whole = bool(words & clear) and words <= clear | _DOUBTFUL_NAMES | _PLACES
            named, doubtful = named or whole, doubtful or not whole
    article = tag in ("article", "main") or bool({n.lower() for n in names} & _ARTICLE_NAMES) or found.get("itemprop") == "articleBody"
    furniture = (
        tag in _FURNITURE
        or tag == "header" and not inside_article
        or found.get("role", "").lower() in _ROLES
        or found.get("aria-hidden") == "true"
        or re.search(r"(?:^|\s)hidden(?:\s|$)", attributes) is not None
        or re.search(r"display\s*:\s*none", found.get("style", "")) is not None
        or named
    )
    return furniture, doubtful, article and not furniture


def _embedded_ends(tags: list[re.Match]) -> dict[int, int]:
    """For each embedded element that is closed, the places of its two tags in the list."""
    ends: dict[int, int] = {}
    open_: dict[str, list[int]] = {}
    for i, found in enumerate(tags):
        tag = (found["tag"] or "").lower()
        if tag not in _EMBEDDED:
            continue
        begun = open_.setdefault(tag, [])
        if not found["close"]:
            if tag not in ("svg", "math") or not found["attributes"].endswith("/"):
                begun.append(i)
        elif begun:
            ends[begun.pop()] = i
    return ends


def page_lines(page: str) -> list[Line]:
    """The blocks of a page in order, each with its white space turned into single spaces."""
    lines: list[Line] = []
    # Open elements: name, whether they or an outer one are furniture or doubtful, and the numbers of the article and holder they are in.
    open_: list[tuple[str, bool, bool, int, int]] = [("", False, False, 0, 0)]
    names: Counter[str] = Counter()
    articles = holders = 0
    parts: list[str] = []
    linked, links, at = 0, 0, 0

    def end_line() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            _, furniture, doubtful, article, holder = open_[-1]
            lines.append(Line(text, 0 if furniture else max(0, len(text) - linked), furniture, doubtful, article, holder))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        parts.append(text)
        if links:
            linked += len(" ".join(text.split()))

    def close() -> str:
        name = open_.pop()[0]
        names[name] -= 1
        return name

    # No tag ends behind the last ">", so unclosed ones there are not looked for.
    tags = list(_MARKUP.finditer(page, 0, page.rfind(">") + 1))
    embedded, last = _embedded_ends(tags), -1
    for i, found in enumerate(tags):
        if i <= last:
            continue
        add(page[at : found.start()])
        tag = (found["tag"] or "").lower()
        last = embedded.get(i, i)
        at = tags[last].end()
        if not tag or tag in _EMBEDDED:
            continue
        if tag in _SPACES:
            parts.append(" ")
        if tag == "a":
            links = 0 if found["close"] else 1
        block = tag in _BLOCKS
        if found["close"]:
            if block or names[tag]:
                if block or open_[-1][1] or open_[-1][2]:
                    end_line()
                while names[tag] and close() != tag:
                    pass
            continue
        if block:
            end_line()
            if open_[-1][0] == "p" or tag == "li" and open_[-1][0] == "li":
                close()
        if tag in _VOID:
            continue
        _, furniture, doubtful, article, holder = open_[-1]
        if block or found["attributes"].strip():
            own_furniture, own_doubt, own_article = _kind(tag, found["attributes"], article > 0)
            # The parts of an article belong to it; an article inside another is one of its own.
            if own_article and (tag == "article" or not article):
                articles += 1
                article = articles
            if block or own_furniture or own_doubt:
                if not block:
                    end_line()
                if tag in _HOLDERS:
                    holders += 1
                    holder = holders
                open_.append((tag, furniture or own_furniture, doubtful or own_doubt, article, holder))
                names[tag] += 1
    if not tags or tags[-1]["open_comment"] is None and tags[-1]["open_raw"] is None:
        add(page[at:].partition("<!--")[0])
    end_line()
    return lines


def surges(weights: np.ndarray) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Stretches of lines between a surge and a dive, and the weight of the densest window of each."""
    # sums[i] covers the lines from i - WINDOW + 1 to i.
    sums = np.convolve(weights, np.ones(WINDOW, np.int64))
    edges = np.flatnonzero(np.diff(np.concatenate([[False], sums > 0, [False]])))
    # The last windows before a dive only look back at the text.
    stretches = [(int(surge), int(dive) - WINDOW + 1) for surge, dive in zip(edges[::2], edges[1::2])]
    return stretches, np.array([sums[surge:dive].max() for surge, dive in zip(edges[::2], edges[1::2])])


def whole_articles(lines: list[Line], text: np.ndarray, dense: np.ndarray) -> np.ndarray:
    """The dense lines and all between the first and last line of the articles that they belong to.

    An article is an element marked as one, or the element that holds dense
    lines side by side with others. Where the page has neither, it reaches from
    the first dense line to the last. ``text`` marks lines with text of their own.
    """
    whole = dense.copy()
    articles = np.array([line.article for line in lines])
    for groups in (articles, np.array([line.holder for line in lines])):
        places = np.flatnonzero(text & (dense | (groups > 0)))
        first, last = np.full(groups.max() + 1, len(lines)), np.zeros(groups.max() + 1, np.int64)
        np.minimum.at(first, groups[places], places)
        np.maximum.at(last, groups[places], places + 1)
        for group in np.unique(groups[text & dense]):
            a, b = first[group], last[group]
            whole[a:b] |= articles[a:b] == articles[a]
    return whole


def main_text(page: str) -> str:
    """Text between the surges and dives of a page's line lengths, one block a line."""
    lines = page_lines(page)
    weights = np.array([line.weight * (ARTICLE_WEIGHT if line.article else 1) * (1 if line.doubtful else DOUBT) for line in lines], np.int64)
    if not weights.any():
        return ""
    stretches, densest = surges(weights)
    shown = np.array([not line.furniture for line in lines])
    doubtful = np.array([line.doubtful for line in lines])
    if doubtful.any():
        # Doubtful lines must surge without the help of the lines around them.
        thin = doubtful.copy()
        for (a, b), most in zip(*surges(np.where(doubtful, weights, 0))):
            if most >= SURGE_SHARE * densest.max():
                thin[a:b] = False
        shown &= ~thin
        stretches, densest = surges(np.where(thin, 0, weights))
    dense = np.zeros(len(lines), bool)
    for (a, b), most in zip(stretches, densest):
        dense[a:b] = most >= SURGE_SHARE * densest.max()
    kept = shown & whole_articles(lines, shown & (weights > 0), dense)
    return "\n".join(line.text for line, keep in zip(lines, kept) if keep)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, the article's ``text`` and its length ``n_chars`` for every page.

    A page that is null, empty or without an article has an empty text. Pages
    that repeat are each extracted; an empty table gives an empty table.
    """

    def rows(keys: list, texts: list[str]) -> list:
        found = [main_text(text) for text in texts]
        return [[k["page_id"] for k in keys], [k["url"] for k in keys], found, [len(text) for text in found]]

    keyed = pages.select(F.struct("page_id", "url").alias("page"), "html")
    return map_texts(keyed, "page", "html", "page_id bigint, url string, text string, n_chars bigint", rows)
