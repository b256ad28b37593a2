"""The main text of web pages, by two passes over their blocks.

A page is cut into blocks at block-level tags. The first pass decides what it
can: blocks in menus, adverts and the like, or mostly of link text, are
boilerplate; blocks of some length with as many stop words as prose has are
text. On pages in another language than those whose stop words are known, long
blocks with few links are text. Blocks that stay undecided, mostly short ones,
take the label of the nearest decided block of their part of the page in the
second pass. Where the
name of an element only hints at a menu or the like, its own blocks decide.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections import Counter
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_LENGTH = 70  # characters from which stop words decide
MIN_STOP_WORDS = 0.2
MAX_LINKS = 0.5  # share of link text from which a block is boilerplate

# Frequent words of English, German, French and Spanish prose.
STOP_WORDS = frozenset(
    """the of and to in is it that for on with as was be by this are at from or an not have which
    der die und das den von zu mit sich des auf für ist im dem nicht ein eine als auch
    le la les de du et un une des en que qui est dans pour par sur pas au avec
    el los las y del se con por una para su al lo como más o pero sus""".split()
)
RAW = "script|style|noscript|template|textarea|svg|math|iframe|object|title"
# What may stand in a tag after its name. A quote opens only behind an equals sign, so a stray one ends with the tag.
QUOTED = r"""(?:=\s*+(?:"[^"]*+"|'[^']*+')|[^<>])*+(?=>)"""
# Each piece is read once: no part of it gives back what it took, and the search ends with the last tag that ends.
PART = re.compile(
    rf"<!--.*?(?:-->|(?P<comment>\Z))|<(?P<raw>{RAW})\b(?:{QUOTED}|[^>]*+)>(?:.*?</(?P=raw)\s*+>|(?P<rest>.*\Z))"
    rf"|<(?P<end>/?)(?P<tag>[a-z][^\s/<>]*+)(?P<attributes>{QUOTED}|[^>]*+)>|<[!?/][^>]*+>",
    re.S | re.I,
)
UNFINISHED = re.compile(r"<[a-z/!?]", re.I)
WIDE = re.compile("[\u2e80-\uffdc\U00020000-\U0003ffff]")  # letters of scripts that write a word in one to three of them
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup "
    "time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
MAIN = frozenset({"article", "main"})
ASIDE = frozenset("nav header footer aside form button select dialog menu".split())
CLOSED_BY_ARTICLE = frozenset("nav header form button select menu".split())  # left open if an article begins inside
NAMED = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 dt".split())
# Words in a class, id or role that hint at parts beside the article.
HINTS = frozenset(
    """ad ads advert adverts advertisement advertising sponsor sponsored promo banner nav navbar navigation menu
    sidebar breadcrumb breadcrumbs footer header masthead comment comments disqus reply replies cookie cookies consent
    notice popup modal newsletter subscribe share sharing social related widget toolbar pagination complementary
    contentinfo search alert dialog""".split()
)
# Those of parts that can read like the article.
COMMENTS = frozenset("comment comments disqus reply replies".split())
PROSE = COMMENTS.union(
    """ad ads advert adverts advertisement advertising sponsor sponsored promo sidebar cookie cookies consent newsletter
    subscribe related complementary""".split()
)
# Words that names of such parts have besides.
PLAIN = frozenset(
    """area article articles author bar block body bottom box button buttons container content entry facebook fb form
    gdpr global google group icon icons info inner item items js law left link links list main media meta mobile module
    outer page panel policy post posts primary respond right secondary section signup site slot text thread title top
    unit wrap wrapper""".split()
)


BESIDE, DOUBTFUL = 2, 1


def _standing(tag: str, attributes: str, in_main: bool) -> int:
    """BESIDE if an element holds something other than the article, DOUBTFUL if its text must tell, else 0."""
    if tag in ("main", "html", "body"):
        return 0
    if tag in ASIDE:
        return 0 if in_main and tag == "header" else BESIDE  # an article's own header holds its title
    standing = 0
    for kind, *values in NAMED.findall(attributes) if "=" in attributes else ():
        kind = kind.lower()
        if kind == "id" and (tag in HEADINGS or tag in INLINE):
            continue  # a place to link to
        for name in "".join(values).lower().split():
            words = frozenset(re.findall("[a-z]+", name))
            hints = words & HINTS - ({"header"} if in_main else set())
            if not hints:
                continue
            # Ids of sections are often made from their headings, so only whole names of such parts count.
            known = words <= HINTS | PLAIN
            if kind == "id" and (in_main or tag == "section"):
                known = known and not hints.isdisjoint(COMMENTS)
            elif in_main:
                known = known and not hints.isdisjoint(PROSE)
            if known:
                return BESIDE
            if tag != "article" and tag not in INLINE:  # an article's classes may name its subjects, as in tag-search
                standing = DOUBTFUL
    return standing


class Element(NamedTuple):
    """An open element, with what holds for the text inside."""

    tag: str
    beside: str = ""  # the tag of the element around it that stands beside the main text
    part: str = ""  # "main" or "article", if it lies in one
    doubt: int = 0  # the number of the doubtful element that it lies in


class Block(NamedTuple):
    text: str
    links: float  # share of link text
    beside: bool
    part: str
    doubt: int


# Elements that a new one ends if their end tag was left out, up to the list or table they belong to.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr"}}
LISTS = frozenset("ul ol menu dl table".split())


class Elements:
    """The elements open at a place of a page; end tags may be missing or stray."""

    def __init__(self) -> None:
        self.open = [Element("")]
        self.times: Counter[str] = Counter()
        self.doubts = 0

    def standing(self, tag: str, attributes: str) -> int:
        """How an element that starts here stands to the article; names in program listings tell of the program."""
        return 0 if self.times["pre"] > 0 else _standing(tag, attributes, bool(self.open[-1].part))

    def cut(self, at: int) -> None:
        """Ends the elements from number ``at`` on."""
        self.times.subtract(e.tag for e in self.open[at:])
        del self.open[at:]

    def end(self, tag: str) -> None:
        if self.times[tag] > 0:
            at = len(self.open) - 1
            while self.open[at].tag != tag:
                at -= 1
            self.cut(at)

    def start(self, tag: str, attributes: str) -> None:
        at = len(self.open) - 1
        if tag not in INLINE and self.times["p"] > 0:  # paragraphs hold no blocks
            while self.open[at].tag in INLINE:
                at -= 1
            if self.open[at].tag == "p":
                self.cut(at)
        ended = ENDS.get(tag, frozenset())
        if any(self.times[t] > 0 for t in ended):
            at = len(self.open) - 1
            while at and self.open[at].tag not in ended | LISTS:
                at -= 1
            if self.open[at].tag in ended:
                self.cut(at)
        around = self.open[-1].beside
        if around and (tag == "main" or tag == "article" and around in CLOSED_BY_ARTICLE):
            self.cut(next(i for i, e in enumerate(self.open) if e.beside))
        _, around, part, doubt = self.open[-1]
        if not around:
            standing = self.standing(tag, attributes)
            if standing == BESIDE:
                around = tag
            elif standing == DOUBTFUL:
                self.doubts += 1
                doubt = self.doubts
            elif tag in MAIN:
                part, doubt = "main" if part == "main" else tag, 0
        self.open.append(Element(tag, around, part, doubt))
        self.times[tag] += 1


def blocks(html: str) -> list[Block]:
    """The blocks with text, in page order."""
    found, parts = [], []
    elements = Elements()
    links = linked = at = 0

    def close() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            inside = elements.open[-1]
            found.append(Block(text, linked / len(text), bool(inside.beside), inside.part, inside.doubt))
        parts.clear()
        linked = 0

    def read(text: str) -> None:
        nonlocal linked
        parts.append(text)
        if links:
            linked += len(text)

    for m in PART.finditer(html, 0, html.rfind(">") + 1):
        read(html[at : m.start()])
        at = len(html) if m["comment"] is not None or m["rest"] is not None else m.end()  # left open, it takes the rest
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        ends = bool(m["end"])
        if tag == "a":
            links = 0 if ends else 1
        if tag == "br":
            read(" ")
            continue
        # Inline elements matter only if they stand beside the text, or lie in one of their kind that does.
        if tag in INLINE and not elements.times[tag]:
            if ends or tag in VOID or elements.standing(tag, m["attributes"]) != BESIDE:
                continue
        close()
        if ends:
            elements.end(tag)
        elif tag not in VOID:
            elements.start(tag, m["attributes"])
    read(UNFINISHED.split(html[at:], maxsplit=1)[0])
    close()
    return found


def _first_labels(page: list[Block]) -> list[bool | None]:
    """Whether each block is text, None if that stays open."""
    labels: list[bool | None] = []
    long = []  # blocks that only their language leaves open
    known = unknown = 0
    for i, (text, links, *_) in enumerate(page):
        words = text.lower().split()
        length = len(text) + 2 * len(WIDE.findall(text))
        labels.append(None)
        if links > MAX_LINKS:
            labels[i] = False
        elif length >= MIN_LENGTH:
            if sum(w in STOP_WORDS for w in words) >= MIN_STOP_WORDS * len(words):
                labels[i] = True
                known += length
            else:
                long.append(i)
                unknown += length
    if unknown > known:
        for i in long:
            labels[i] = True
    return labels


def main_text(html: str | None) -> str:
    """The main text's blocks in page order, joined by spaces; empty for null or if there is none.

    A main element holds all of it, if it has any text. An article need not:
    text around it is judged like that of pages without one.
    """
    page = [b for b in blocks(html or "") if not b.beside]
    if any(b.part == "main" and b.links <= MAX_LINKS for b in page):
        page = [b for b in page if b.part == "main"]
    labels = _first_labels(page)
    everywhere = [i for i, label in enumerate(labels) if label is not None]
    in_article = [i for i in everywhere if page[i].part == "article"]
    in_doubt: dict[int, list[int]] = {}
    for i in everywhere:
        in_doubt.setdefault(page[i].doubt, []).append(i)
    kept = []
    for i, label in enumerate(labels):
        if label is None:
            # An article's blocks follow its own, if some are decided. Without any neighbour, a block is text.
            decided = in_article if in_article and page[i].part == "article" else everywhere
            if page[i].doubt:
                decided = in_doubt.get(page[i].doubt)
                if not decided:
                    continue  # nothing in a doubtful element reads like text
            after = bisect(decided, i)
            near = decided[max(0, after - 1) : after + 1]
            closest = min((abs(j - i) for j in near), default=0)
            label = not near or any(labels[j] for j in near if abs(j - i) == closest)
        if label:
            kept.append(page[i].text)
    return " ".join(kept)


def extract(html: Column) -> Column:
    """``main_text`` of a column of whole pages."""

    @F.pandas_udf("string")
    def of(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p) for p in pages], dtype=object)

    return of(html)
