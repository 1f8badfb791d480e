"""The main text of web pages, by a minimum cut between article and boilerplate.

A page becomes a row of text blocks. A small classifier turns what a block
looks like (the elements around it, their class names, its links, length and
punctuation) into the cost of calling it article or boilerplate. Blocks that
follow each other or share a parent element are tied together, the tighter
the closer they are in the document tree; the cheapest labelling is the cut
(:mod:`parlance.llm.mincut`). A one-word paragraph thus follows its
neighbours, and a menu entry stays out however long it is.

A class name can also speak of the page and not of the text, as "no-sidebar"
does, and a form can hold a whole page. Names on html and body therefore say
nothing, nor does a name or form around the page's lead: most of its text,
with its first heading if it has one. Beyond that, the article or main element
with the fewest such names around it is judged without them. Articles in a
sidebar or among comments have more around them and stay out.

Defined results: a null or empty page, or one of boilerplate only, has the
empty text; unclosed, stray and nested tags are read as browsers would
roughly do; repeated rows are treated alike; columns other than the page's
html pass through.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from parlance.llm.mincut import cheapest_labels

#: Elements whose content is never text of the page.
SILENT = "script style noscript template title textarea select svg math iframe object canvas audio video"
#: Elements that stay within a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: What an element says about the text in it; more is more like an article.
ELEMENT_SCORE = {"article": 4, "main": 3, "h1": 1, "p": 1, "blockquote": 1, "pre": 1, "nav": -9, "header": -9, "footer": -9,
                 "aside": -9, "form": -9, "menu": -9, "dialog": -9, "button": -9, "head": -9}
#: Words in class, id and role values, with their scores.
NAME_SCORE = dict.fromkeys(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter notice notices pager pagination "
    "popup promo promoted promotion related replies reply respond search share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar widget "
    "anzeige anzeigen werbung kommentare navigationsleiste fusszeile publicite commentaires anuncio anuncios publicidad comentarios".split(), -9) | dict.fromkeys("article content entry main post story".split(), 2)

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(" + SILENT.replace(" ", "|") + r")\b[^>]*>(?:.*?</\1\s*>|.*\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|</?[a-zA-Z][^>]*>|<[!?][^>]*>""", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_WORD = re.compile(r"[a-z]+")
#: Words that also count at the end of a longer one, as in "topnav".
_ENDING = re.compile(r"(?:nav|menu|navigation|sidebar|footer|navbar|toolbar|banner|cookies?|newsletter|comments|widget|breadcrumbs?)\Z")
#: Share of the page's unlinked text that makes an element its lead: with the first heading, and on a page without one.
LEAD_WITH_HEADING, LEAD = 1 / 2, 2 / 3
#: Weight of a tie between neighbouring blocks, and the unit of all costs.
TIE, UNIT = 1.0, 100


@dataclass
class Element:
    tag: str
    parent: Element | None
    #: What the element by itself says about its text.
    says: int
    depth: int
    #: The same with everything around it.
    score: int = 0
    #: The score without what stands around the outermost article or main element, if there is one.
    own_score: int = 0
    #: Elements around that one whose names speak against their text; infinite within a nav, aside or the like.
    doubts: float = 0
    in_article: bool = False
    #: Whether the page's first heading is in the element, and whether its text is beside the point.
    heading: bool = False
    aside: bool = False
    #: Unlinked characters in the element.
    size: int = 0


@dataclass
class Block:
    parent: Element
    parts: list[str] = field(default_factory=list)
    linked: int = 0


def _score(tag: str, attributes: str) -> int:
    own = [ELEMENT_SCORE.get(tag, 0)]
    for value in _NAMES.findall(attributes) if "=" in attributes and tag not in ("html", "body") else ():
        for word in _WORD.findall(re.sub("([a-z])([A-Z])", r"\1 \2", value).lower()):
            own.append(NAME_SCORE.get(word) or (-9 if _ENDING.search(word) else 0))
    return _joint(*own)


def _joint(*scores: int) -> int:
    return min(scores) if min(scores) < 0 else max(scores)


def _judge(elements: list[Element], blocks: list[Block], texts: list[str]) -> None:
    """Fill in what each element is worth, from the page's outermost one (first in ``elements``) inwards."""
    first = holder = next((block.parent for block in blocks if block.parent.tag == "h1"), None)
    while holder:
        holder.heading, holder = True, holder.parent
    # With a heading elsewhere, text under a name that speaks against it does not weigh.
    for element in elements[1:]:
        element.aside = element.parent.aside or (first is not None and element.says < 0 and not element.heading)
    for block, text in zip(blocks, texts):
        block.parent.size += 0 if block.parent.aside else max(0, len(text) - block.linked)
    for element in reversed(elements[1:]):
        element.parent.size += element.size
    page = elements[0]
    for element in elements[1:]:
        outer, says, boilerplate = element.parent, element.says, ELEMENT_SCORE.get(element.tag, 0) < 0 and element.tag != "form"
        lead = element.size >= (LEAD_WITH_HEADING if element.heading else 1 if first else LEAD) * page.size > 0
        if lead and not boilerplate:
            says = max(says, 0)
        starts = element.tag in ("article", "main") and says >= 0 and not outer.in_article
        element.score = _joint(outer.score, says)
        element.own_score = says if starts else _joint(outer.own_score, says)
        element.doubts = outer.doubts + ((math.inf if boilerplate else 1) if says < 0 and not outer.in_article else 0)
        element.in_article = starts or outer.in_article


def blocks_of(page: str) -> tuple[list[Block], list[Element]]:
    """The page's runs of text between block elements, in page order, and all elements, outer ones first."""
    root = here = Element("", None, 0, 0)
    elements, opened = [root], Counter([""])
    found, block, links, at = [], Block(root), 0, 0
    # Open inline elements from the outermost one with an Element on: tag, the Element around it, whether it has its own.
    inline: list[tuple[str, Element, bool]] = []

    def add(text: str) -> None:
        if text:
            block.parts.append(text)
            if links:
                block.linked += len(text)

    def enter(tag: str, says: int) -> Element:
        opened[tag] += 1
        elements.append(Element(tag, here, says, here.depth + 1))
        return elements[-1]

    def leave(outer: Element) -> Element:
        """Close everything open inside ``outer``."""
        inner = here
        while inner is not outer:
            opened[inner.tag] -= 1
            inner = inner.parent
        return outer

    for token in _TOKEN.finditer(page):
        add(page[at:token.start()])
        at = token.end()
        closing, tag, attributes = token[2], (token[3] or "").lower(), token[4] or ""
        if not tag:
            continue
        if tag in INLINE:
            if tag == "a":
                links = 0 if closing else 1
            score = 0 if closing or not attributes or tag in VOID else _score(tag, attributes)
            left = None
            if inline and (closing or tag == "a"):  # a link also ends where the next one starts
                last = next((i for i in reversed(range(len(inline))) if inline[i][0] == tag), None)
                if last is not None:
                    _, outer, has_element = inline[last]
                    if has_element:
                        left = outer
                        del inline[last:]
                    else:
                        del inline[last]
            if left or score < 0:
                if block.parts:
                    found.append(block)
                here = leave(left or here)
            if score < 0:
                inline.append((tag, here, True))
                here = enter(tag, score)
            elif inline and not closing and tag not in VOID:
                inline.append((tag, here, False))
            if left or score < 0:
                block = Block(here)
            continue
        if block.parts:
            found.append(block)
        if closing and opened[tag]:
            match = here
            while match.tag != tag:
                match = match.parent
            here = leave(match.parent)
        elif closing:
            pass
        elif tag not in VOID:
            outer = here
            while outer.tag in INLINE:
                outer = outer.parent
            if outer.tag == tag and tag in ("p", "li", "dt", "dd", "tr", "td", "th", "option"):
                here = leave(outer.parent)
        while inline and inline[-1][1].depth > here.depth:
            inline.pop()
        if not closing and tag not in VOID:
            here = enter(tag, _score(tag, attributes))
        block = Block(here)
    add(page[at:])
    return [*found, block] if block.parts else found, elements


def _steps(a: Element, b: Element) -> int:
    """Moves from one element to the other along the document tree."""
    steps = 0
    while a is not b:
        if a.depth >= b.depth:
            a = a.parent
        else:
            b = b.parent
        steps += 1
    return steps


def article_text(page: str | None) -> str:
    """Text of the page's article blocks, joined by single spaces."""
    blocks, texts = [], []
    found, elements = blocks_of(page or "")
    for block in found:
        text = " ".join(html.unescape("".join(block.parts)).split())
        if text:
            blocks.append(block)
            texts.append(text)
    _judge(elements, blocks, texts)
    fewest = min((block.parent.doubts for block in blocks if block.parent.in_article), default=math.inf)
    gain, edges, last_child = [], [], {}
    for i, (block, text) in enumerate(zip(blocks, texts)):
        looks = min(len(text), 200) / 200 + (text[-1] in ".!?:") - 3 * min(1.0, block.linked / len(text)) - 0.5
        judged_alone = block.parent.in_article and block.parent.doubts == fewest < math.inf
        gain.append(round(UNIT * ((block.parent.own_score if judged_alone else block.parent.score) + looks)))
        if i:
            edges.append((i - 1, i, round(UNIT * TIE / (1 + _steps(blocks[i - 1].parent, block.parent)))))
        family = id(block.parent.parent)
        if (sibling := last_child.get(family)) is not None and sibling < i - 1:
            edges.append((sibling, i, round(UNIT * TIE / 3)))
        last_child[family] = i
    return " ".join(text for text, keep in zip(texts, cheapest_labels(gain, edges)) if keep)


def with_article_text(pages: DataFrame, name: str = "text") -> DataFrame:
    """``pages`` with column ``name``: the main text of their html."""
    @F.pandas_udf("string")
    def extract(column: pd.Series) -> pd.Series:
        return column.map(article_text, na_action=None)

    return pages.withColumn(name, extract("html"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text and its length for every row of the ``pages`` table."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html")
    return with_article_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
