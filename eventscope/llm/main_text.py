"""Main text of web pages by two passes of block rules.

A page is cut into blocks, runs of text between block-level tags.  The first
pass decides blocks that speak for themselves: blocks of links or inside menus,
notices and the like are boilerplate, long blocks rich in stop words are
content.  The second pass lets the remaining, mostly short blocks take the
label of their nearest decided neighbour in the same article.
"""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventscope.llm.arrow_tasks import map_slices
from eventscope.sources.tables import table_path

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he her his i in is it
    its not of on or she that the their they this to was we were which with you
    auf aus bei das dem den der des die ein eine einen er es für hat ich im ist
    mit nicht sich sie sind und von war wie wir zu zum zur
    au aux avec ce cette dans de du elle en est et il je la le les mais ne nous
    ou par pas plus pour qui que se son sont sur un une vous
    al como con del el ella esta las lo los más no para pero por se sin su sus
    una y
""".split())

# Elements whose content is never text of the page.
_SKIPPED = ("script|style|title|noscript|template|textarea|select|button|svg"
            "|iframe|object")
# Elements that hold boilerplate, and words in a class, id or role that say so.
_ASIDE_TAGS = {"nav", "footer", "aside", "form", "menu", "dialog"}
_COMMENTS = r"comments?(?:area|box|form|list|section|thread)?"
_ASIDE_NAMES = re.compile(
    rf"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|{_COMMENTS}|consent"
    r"|cookies?|disqus|footer|login|masthead|menu|modal|nav\w*|newsletter"
    r"|notice|notification|pagination|popup|promo\w*|related|replies|share"
    r"|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.I)
# Names that tell what an element lacks or stands beside, not what it is.
_OTHER_NAMES = re.compile(r"(?:^|(?<=[\s_-]))(?:has|no|with|without)[_-]\S*",
                          re.I)
# Names of elements whose articles are not the page's own.
_GUEST_NAMES = re.compile(
    rf"(?:^|[\s_-])(?:ads?|advert\w*|{_COMMENTS}|disqus|promo\w*|related|replies"
    r"|sponsor\w*)(?:$|[\s_-])", re.I)
_ARTICLE_TAGS = {"article", "main"}
# Elements that can hold blocks; their ends are tracked.
_HOLDERS = _ASIDE_TAGS | _ARTICLE_TAGS | {
    "body", "div", "section", "header", "ul", "ol", "dl", "table", "figure",
    "blockquote", "details", "fieldset"}
_BREAKS = _HOLDERS | {
    "p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "tr", "td",
    "th", "pre", "hr", "html", "head", "address", "figcaption", "caption",
    "summary", "option", "legend", "thead", "tbody", "tfoot"}

# The rest of a tag; a quoted value may hold ">".
_REST = r"""(?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')|=)*+"""
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<svg\b[^>]*/>|<({_SKIPPED})\b{_REST}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-zA-Z][a-zA-Z0-9]*)({_REST})>|<[!?/][^>]*>|([^<]+|<)",
    re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""",
                    re.I)

MAX_LINK_DENSITY = 0.3
MIN_STOP_DENSITY = 0.15
# Content has at least so many characters to be decided on its own.
MIN_LENGTH = 100


class Block(NamedTuple):
    text: str
    link_chars: int  # letters and digits inside links
    article: int  # number of the enclosing article, 0 outside any
    aside: bool   # inside an element that holds boilerplate


class Named:
    """An element whose names say that it holds boilerplate.

    Layouts carry such names too, so they do not count for an element that is
    or holds the page's main part or one of its articles.  Comments and teasers
    are often articles as well: an element named so keeps its mark, unless no
    article elsewhere on the page has content.
    """

    def __init__(self, guest: bool):
        self.guest = guest
        self.main = self.article = False

    def aside(self, content_elsewhere: bool) -> bool:
        return not (self.main or self.article and not (
            self.guest and content_elsewhere))


class Place(NamedTuple):
    tag: str
    article: int
    aside: bool
    named: tuple[Named, ...]  # enclosing elements with names of boilerplate


def _letters(text: str) -> int:
    return sum(map(str.isalnum, text))


def blocks_of(html: str) -> list[Block]:
    """Blocks of a page in order, character references decoded."""
    found_blocks: list[tuple[Block, tuple[Named, ...]]] = []
    places = [Place("", 0, False, ())]
    parts: list[str] = []
    articles = link_chars = links = 0

    def close():
        nonlocal link_chars
        text = " ".join("".join(parts).split())
        if text:
            place = places[-1]
            found_blocks.append((Block(text, link_chars, place.article,
                                       place.aside), place.named))
        parts.clear()
        link_chars = 0

    for found in _TOKEN.finditer(html):
        _, end, tag, attributes, text = found.groups()
        if text:
            text = unescape(text)
            parts.append(text)
            if links:
                link_chars += _letters(text)
            continue
        tag = (tag or "").lower()
        if tag == "a":
            links = 0 if end else 1
        elif tag == "br":
            parts.append(" ")
        if tag not in _BREAKS:
            continue
        close()
        links = 0
        if tag not in _HOLDERS:
            continue
        if end:
            depth = max((i for i, place in enumerate(places)
                         if place.tag == tag), default=0)
            if depth:
                del places[depth:]
            continue
        _, article, aside, named = places[-1]
        names = _OTHER_NAMES.sub("", " ".join(
            n.strip("\"'") for n in _NAMES.findall(attributes)))
        if tag != "body" and _ASIDE_NAMES.search(names):
            named += (Named(bool(_GUEST_NAMES.search(names))),)
        aside = aside or tag in _ASIDE_TAGS or tag == "header" and not article
        if tag in _ARTICLE_TAGS:
            articles += 1
            article = articles
            if not aside:
                for element in named:
                    element.main |= tag == "main"
                    element.article = True
        places.append(Place(tag, article, aside, named))
    close()
    elsewhere = any(
        element.guest and element.article
        for _, named in found_blocks for element in named) and any(
        block.article and decide(block) and not any(
            element.guest for element in named)
        for block, named in found_blocks)
    return [block._replace(aside=True) if any(
        element.aside(elsewhere) for element in named) else block
        for block, named in found_blocks]


def decide(block: Block) -> bool | None:
    """Whether a block is content; None when it does not say by itself.

    Articles link to what they tell of, and so do short sentences, so links
    decide neither.
    """
    if block.aside:
        return False
    if block.link_chars > MAX_LINK_DENSITY * len(block.text):
        sentence = (len(block.text) < MIN_LENGTH
                    and block.link_chars < _letters(block.text))
        return None if block.article or sentence else False
    if len(block.text) < MIN_LENGTH:
        return None
    words = re.findall(r"\w+", block.text.lower())
    stops = sum(word in STOP_WORDS for word in words)
    return True if stops >= MIN_STOP_DENSITY * len(words) else None


def settle(blocks: list[Block], labels: list[bool | None]) -> list[bool]:
    """Give undecided blocks the label of the nearest decided neighbour.

    Only blocks of the same article that are no asides are neighbours.  At
    equal distance content wins.  Where nothing is decided, text inside an
    article is content and text outside is not, unless the page has no article.
    """
    whole = not any(block.article for block in blocks)
    nearest: list[list[tuple[int, bool]]] = [[] for _ in blocks]
    for order in (range(len(blocks)), range(len(blocks) - 1, -1, -1)):
        last: dict[int, tuple[int, bool]] = {}
        for i in order:
            block, label = blocks[i], labels[i]
            if label is None:
                if block.article in last:
                    at, value = last[block.article]
                    nearest[i].append((abs(i - at), not value))
            elif not block.aside:
                last[block.article] = i, label
    return [label if label is not None else
            not min(near)[1] if near else bool(block.article) or whole
            for block, label, near in zip(blocks, labels, nearest)]


def main_text(html: str) -> str:
    """Content blocks of a page, joined by one space."""
    blocks = blocks_of(html)
    kept = settle(blocks, [decide(block) for block in blocks])
    return " ".join(block.text for block, keep in zip(blocks, kept) if keep)


def extract(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` per page; a null page gives an empty text."""
    def start():
        def work(page_ids, urls, htmls):
            yield {"page_id": page_ids, "url": urls,
                   "text": [main_text(html or "") for html in htmls]}
        return work

    return map_slices(pages.select("page_id", "url", "html"), start,
                      "page_id long, url string, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every row of ``pages``."""
    return extract(spark.read.parquet(table_path(tables_dir, "pages"))).select(
        "page_id", "url", "text",
        F.char_length("text").cast("long").alias("n_chars"))
