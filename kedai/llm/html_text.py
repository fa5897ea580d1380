"""Main text of web pages by two-pass rules over their blocks."""

from __future__ import annotations

import re
from collections import defaultdict
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple
from unicodedata import east_asian_width

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kedai.llm.text import in_small_batches

# Elements that end the block before them; all others, such as b or span, stay inside it.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol option p pre section summary table tbody td tfoot th thead "
    "tr ul".split())
# Elements whose text is never shown as running text.
HIDDEN_TAGS = frozenset("head script style noscript template svg math iframe object select textarea button".split())
# Elements around the main text rather than of it; a header counts only outside an article.
SIDE_TAGS = frozenset("nav footer aside form dialog menu".split())
MAIN_TAGS = frozenset(["article", "main"])
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# A new list item or table part ends the open ones named first, unless an element named second lies between.
ENDS = {tag: (ended.split(), around.split()) for tags, ended, around in [
    ("li", "li", "ul ol menu table"), ("dt dd", "dt dd", "dl table"), ("td th", "td th", "table"), ("tr", "tr", "table"),
    ("tbody thead tfoot", "tbody thead tfoot", "table")] for tag in tags.split()}
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Words of class, id and role values that mark the same parts where plain elements are used.
SIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer menu modal nav navbar navigation newsletter notice notices pagination "
    "popup promo promoted related replies search share sharing sidebar social sponsor sponsored subscribe "
    "widget".split())
# Words that only tell where or in what such a part stands; "site-footer" is a footer, but "has-sidebar" is no sidebar.
PLACE_WORDS = frozenset(
    "area bar block body bottom box container inner item left links list main page primary right secondary section site "
    "top".split())
# How sure it is that a part is none of the main text: an article inside a mere hint is main text all the same.
HINT, CERTAIN = 1, 2
# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be but by for from has have in is it not of on or that the this to was with "
    "auf aus das dem den der des die ein eine für ist im mit nicht sich sie und von zu "
    "au aux avec ce dans du elle en est et il la le les mais ne pas pour que qui sur un une "
    "al como con de del el lo los las más no para por se su y".split())


class Rules(NamedTuple):
    """Limits of the first pass."""

    short_chars: int = 70
    stop_density: float = 0.2
    link_density: float = 0.5


class Block(NamedTuple):
    text: str
    link_chars: int
    links: int
    tag: str  # the innermost element that it fills, "li" anywhere in a list item
    side: bool
    main: int  # which article or main element it is in, 0 for none


@lru_cache(4096)
def _side_name(value: str) -> bool:
    """Whether one of the names in a class, id or role value marks a side part as a whole."""
    names = [{w for w in re.split("[^a-z]+", name) if w} for name in value.lower().split()]
    return any(words & SIDE_WORDS and words <= SIDE_WORDS | PLACE_WORDS for words in names)


class _Open(NamedTuple):
    """An open element and what held before it."""

    tag: str
    hidden: bool
    side: int
    main: int


class _Blocks(HTMLParser):
    """Cuts a page into blocks and notes where each stands."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[_Open] = []
        self.places: defaultdict[str, list[int]] = defaultdict(list)  # where in ``open`` each tag stands
        self.hidden, self.side, self.main, self.mains = False, 0, 0, 0
        self.parts: list[str] = []
        self.link: int | None = None  # how many elements were open where the current link began
        self.link_chars = self.links = 0

    def last(self, *tags: str) -> int:
        """The place of the innermost open element of these, -1 for none."""
        return max(self.places[tag][-1] if self.places[tag] else -1 for tag in tags)

    def end_block(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            listed = self.last("li") > self.last(*MAIN_TAGS)
            tag = "li" if listed else self.open[-1].tag if self.open else ""
            self.blocks.append(Block(text, self.link_chars, self.links, tag, self.side > 0, self.main))
        self.parts, self.link_chars, self.links = [], 0, int(self.link is not None)

    def close_from(self, place: int) -> None:
        """Ends the open element at ``place`` and all that were left open inside it, links too."""
        _, self.hidden, self.side, self.main = self.open[place]
        while len(self.open) > place:
            self.places[self.open.pop().tag].pop()
        if self.link is not None and self.link > place:
            self.link = None

    def end_implied(self, tag: str) -> None:
        """Ends what ``tag`` ends by starting: a paragraph, or the item or cell before it."""
        if self.open and self.open[-1].tag == "p":
            self.close_from(len(self.open) - 1)
        if tag in ENDS:
            ended, around = ENDS[tag]
            if (place := self.last(*ended)) > self.last(*around):
                self.close_from(place)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.parts.append(" ")
        if tag == "a":
            names = {k for k, _ in attrs}  # without an address it is a place to link to, or works by script
            self.link = len(self.open) if "href" in names or not names & {"name", "id"} else None
            self.links += self.link is not None
        if tag in BLOCK_TAGS or tag in HIDDEN_TAGS:
            if tag in BLOCK_TAGS:
                if self.link == len(self.open) and self.link_chars:
                    self.link = None  # left open after its own text; one around whole blocks has none before them
                self.end_block()
                self.end_implied(tag)
            if tag in VOID_TAGS:
                return
            in_article = tag in MAIN_TAGS and bool(self.places["article"])
            self.places[tag].append(len(self.open))
            self.open.append(_Open(tag, self.hidden, self.side, self.main))
            if tag in MAIN_TAGS and not self.main:
                self.mains += 1
                self.main = self.mains
            self.hidden |= tag in HIDDEN_TAGS or any(k == "hidden" for k, _ in attrs)
            named = tag not in ("html", "body") and any(
                _side_name(v) for k, v in attrs if v and k in ("class", "id", "role"))
            if tag in MAIN_TAGS:
                if self.side == HINT and not named and not in_article:
                    self.side = 0
            elif tag in SIDE_TAGS:
                self.side = max(self.side, HINT if tag == "form" else CERTAIN)  # some sites put whole pages in a form
            elif named or (tag == "header" and not self.main):
                self.side = max(self.side, HINT)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.link = None
        if tag in BLOCK_TAGS or tag in HIDDEN_TAGS:
            if tag in BLOCK_TAGS:
                self.end_block()
            if self.places[tag]:
                self.close_from(self.places[tag][-1])

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)
            if self.link is not None:
                self.link_chars += len(data.strip())


def _is_long(text: str, rules: Rules) -> bool:
    """Characters of Chinese, Japanese and Korean count as two, since they say more each."""
    return len(text) >= rules.short_chars or (
        not text.isascii() and len(text) + sum(east_asian_width(c) in "WF" for c in text) >= rules.short_chars)


def _linked(block: Block, rules: Rules) -> bool:
    return block.link_chars > rules.link_density * len(block.text)


def _first_pass(blocks: list[Block], at: int, rules: Rules) -> bool | None:
    """Whether a block is main text on its own evidence; None where it stays open.

    Links speak against a block, but inside an article they leave open a heading, and a
    paragraph that is one link unless the block before or after it is a side part or mostly
    links too.
    """
    block = blocks[at]
    if block.side:
        return False
    if _linked(block, rules):
        beside = [b for b in blocks[max(0, at - 1):at + 2] if b is not block and b.main == block.main]
        alone = block.tag == "p" and block.links == 1 and not any(
            b.side or (b.tag not in HEADINGS and _linked(b, rules)) for b in beside)
        return None if block.main and (alone or block.tag in HEADINGS) else False
    if not _is_long(block.text, rules):
        return None
    words = re.findall(r"\w+", block.text.lower())
    return True if sum(w in STOP_WORDS for w in words) >= rules.stop_density * max(1, len(words)) else None


def _without_stop_words(blocks: list[Block], labels: list[bool | None], rules: Rules) -> list[bool | None]:
    """``labels`` with long open blocks as main text, if the page's language has no stop words here.

    That is so where most of the long text lacks them.  Pages with an article or main
    element say themselves where their main text is.
    """
    if any(b.main for b in blocks):
        return labels
    long = [label is not False and _is_long(b.text, rules) for b, label in zip(blocks, labels)]
    chars = [sum(len(b.text) for b, is_long, label in zip(blocks, long, labels) if is_long and label is kind)
             for kind in (True, None)]
    if chars[0] >= chars[1]:
        return labels
    return [True if is_long else label for is_long, label in zip(long, labels)]


def _second_pass(blocks: list[Block], labels: list[bool | None]) -> list[bool]:
    """Open blocks take the label of the nearest decided block of their own article, or of the page outside any.

    Links and side parts decide nothing inside an article: they say what they are, not
    what stands beside them.  At equal distance main text wins.  With no decided block
    an article is main text and the rest of the page is not.
    """
    n = len(blocks)
    reach: list[list[tuple[int, bool] | None]] = [[None] * n, [None] * n]
    for way, order in enumerate((range(n), range(n - 1, -1, -1))):
        last: dict[int, tuple[int, bool]] = {}
        for i in order:
            own = blocks[i].main
            if labels[i] or (labels[i] is False and not own):
                last[own] = (i, bool(labels[i]))
            reach[way][i] = last.get(own)
    out = []
    for i, label in enumerate(labels):
        near = [(abs(i - at), not good) for at, good in filter(None, (reach[0][i], reach[1][i]))]
        out.append(label if label is not None else not min(near)[1] if near else bool(blocks[i].main))
    return out


def main_text(html: str | None, rules: Rules = Rules()) -> str:
    """The blocks of main text in page order, one per line."""
    page = _Blocks()
    page.feed(html or "")
    page.close()
    page.end_block()
    first = [_first_pass(page.blocks, i, rules) for i in range(len(page.blocks))]
    labels = _without_stop_words(page.blocks, first, rules)
    return "\n".join(b.text for b, good in zip(page.blocks, _second_pass(page.blocks, labels)) if good)


def extract_text(pages: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """``page_id, url, text``: the article of each whole page without what surrounds it.

    The first pass decides blocks by place in the page, link density, length and the
    density of stop words, or without the last where the language has no list of them;
    blocks it leaves open inherit from their nearest decided neighbours.  Character
    references are decoded and white space inside a block becomes one space.  Null, empty
    and text-free pages give an empty text.  Elements left open end where browsers end them.  Each page is read on its own, so nothing is shuffled.
    """

    @F.pandas_udf("string")
    def text(html: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, rules) for h in html], dtype=object)

    return in_small_batches(pages).select("page_id", "url", text("html").alias("text"))
