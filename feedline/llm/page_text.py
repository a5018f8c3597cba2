"""The main text of web pages.

Tree scoring: every paragraph earns points for its length and its commas and
passes them to the elements around it, in full to its parent and by half to
the one above. An element's points are discounted by the share of its text
that is link text. The element with the most points is the article's container,
and neighbours of it that score well too are kept with it. Where an ``article``
or ``main`` element stands around the container, all of that element is kept.

Elements that cannot hold article text (scripts, forms, navigation and the
like) and those whose class or id names furniture (advertisements, notices,
comments) are left out with all they contain. A layout such as ``with-sidebar``
names furniture too, so names do not count on ``main``, and on an ``article`` outside
others or an element with most of the page's points only where a whole name is that
of furniture: comments can be longer than the article, and each an ``article`` too.
Ids of headings and sections repeat the words of the heading, so ``related-work`` hides
nothing there. A page of which nothing would be left is read without regard to names.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Container, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.llm.tables import table

#: A comment, declaration or tag; raw text elements are matched with their content.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"
    r"|<(?P<raw>script|style|noscript|template|svg|textarea|iframe|title)\b[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>",
    re.S | re.I,
)
FURNITURE_TAGS = frozenset("nav header footer aside form button select menu dialog object canvas head".split())
FURNITURE_WORDS = (
    r"""(?:ads?|adverts?|advertisement|sponsor(?:ed)?|promo|banner|"""
    r"""sidebar|side-bar|comments?|replies|disqus|menu|nav(?:bar|igation)?|breadcrumbs?|header|footer|cookies?|"""
    r"""consent|notice|alert|popup|modal|newsletter|subscribe|share|sharing|social|related|recommended|widget)"""
)


def named_like_furniture(attributes: str, letters: str) -> re.Pattern:
    """Finds furniture words in these attributes; ``letters`` cannot stand next to them."""
    return re.compile(rf"""\b(?:{attributes})\s*=\s*["']?[^"'>]*?(?<![{letters}]){FURNITURE_WORDS}(?![{letters}])""", re.I)


#: Furniture words as part of a name, and as a whole one.
FURNITURE_NAMES = named_like_furniture("class|id|role", "a-z")
WHOLE_NAMES = named_like_furniture("class|id|role", r"\w-")
#: Site generators make the ids of headings and sections from the words of the heading.
FURNITURE_CLASSES = named_like_furniture("class|role", "a-z")
HEADED_TAGS = frozenset("section h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = frozenset(
    "html body article section main div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th "
    "caption blockquote pre figure figcaption address details summary fieldset hr center".split()
) | FURNITURE_TAGS
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An opening tag that ends an open element of its own kind.
CLOSES_ITSELF = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Paragraphs shorter than this earn no points.
SCORING_LENGTH = 25
#: Share of the best score from which a neighbour of the container is kept.
NEIGHBOUR_SHARE = 0.2


class Element:
    """A block element: the spans of blocks inside it and its points. ``held`` are
    the points of all paragraphs inside, those left out for a name included."""

    __slots__ = ("tag", "parent", "hidden", "first", "last", "points", "text", "linked", "held", "named", "furniture")

    def __init__(self, tag: str, parent: Element | None, hidden: bool, first: int):
        self.tag, self.parent, self.hidden, self.first, self.last = tag, parent, hidden, first, first
        self.points, self.text, self.linked, self.held = 0.0, 0, 0, 0.0
        #: The attributes if they name furniture, and whether a tag makes it furniture.
        self.named, self.furniture = "", False

    def score(self) -> float:
        return self.points * (1 - self.linked / self.text) if self.text else 0.0


def names_furniture(tag: str, attributes: str, open_tags: Counter[str]) -> bool:
    """Whether an element's class, id or role says that it is no part of the article."""
    if tag == "article" and not open_tags[tag]:
        return bool(WHOLE_NAMES.search(attributes))
    if tag in HEADED_TAGS:
        whole_id = tag == "section" and WHOLE_NAMES.search(attributes)
        return bool(whole_id or FURNITURE_CLASSES.search(attributes))
    return bool(FURNITURE_NAMES.search(attributes))


def read_blocks(page: str, shown: Container[int] = ()) -> tuple[list[str], list[Element]]:
    """The text blocks of a page outside furniture, and its block elements. Those
    whose numbers are in ``shown`` are not left out for their names."""
    root = Element("", None, False, 0)
    elements, blocks, current = [root], [], root
    inline: list[str] = []
    open_tags: Counter[str] = Counter()
    links = link_text = at = 0

    def flush() -> None:
        nonlocal link_text
        raw = "".join(inline)
        text = " ".join((html.unescape(raw) if "&" in raw else raw).split())
        inline.clear()
        points = 0.0
        if len(text) >= SCORING_LENGTH and not current.furniture:
            points = 1 + text.count(",") + min(len(text) / 100, 3)
            current.held += points
        if text and not current.hidden:
            around = current.parent if current.tag == "p" and current.parent else current
            around.points += points
            if around.parent:
                around.parent.points += points / 2
            blocks.append(text)
            current.text += len(text)
            current.linked += min(link_text, len(text))
        link_text = 0

    def close(element: Element) -> Element:
        around = element.parent or root
        element.last = len(blocks)
        around.text += element.text
        around.linked += element.linked
        around.held += element.held
        open_tags[element.tag] -= 1
        return around

    for tag in MARKUP.finditer(page):
        if tag.start() > at:
            inline.append(page[at : tag.start()])
            link_text += (tag.start() - at) if links else 0
        at = tag.end()
        name = (tag["name"] or "").lower()
        if name == "a":
            links = 0 if tag["end"] else 1
        elif name == "br":
            inline.append(" ")
        elif name in BLOCK_TAGS:
            flush()
            links = 0
            if tag["end"]:
                while open_tags[name]:
                    closed, current = current.tag, close(current)
                    if closed == name:
                        break
            elif name not in VOID_TAGS:
                if current.tag in CLOSES_ITSELF.get(name, ()) or current.tag == "p":
                    current = close(current)
                furniture = current.furniture or name in FURNITURE_TAGS
                named = not furniture and name not in ("html", "body", "main") and names_furniture(name, tag["attributes"], open_tags)
                hidden = current.hidden or furniture or (named and len(elements) not in shown)
                current = Element(name, current, hidden, len(blocks))
                current.furniture, current.named = furniture, tag["attributes"] if named else ""
                elements.append(current)
                open_tags[name] += 1
    inline.append(page[at:])
    flush()
    while current.parent:
        current = close(current)
    root.last = len(blocks)
    return blocks, elements


def wrongly_named(elements: list[Element]) -> set[int]:
    """The numbers of elements named like furniture that hold most of the page's
    points, and are not furniture by a whole name or hold the article's element."""
    most = [i for i, e in enumerate(elements) if 2 * e.held > elements[0].held]  # each inside the one before
    whole = {i for i in most if WHOLE_NAMES.search(elements[i].named)}
    article = max((i for i in most if elements[i].tag in ("article", "main") and i not in whole), default=0)
    return {i for i in most if elements[i].named and (i < article or i not in whole)}


def article_around(element: Element) -> Element:
    """The outermost ``article`` that holds an element, else its ``main``, else the element itself."""
    around = [element]
    while around[-1].parent:
        around.append(around[-1].parent)
    for tag in ("article", "main"):
        for outer in reversed(around):
            if outer.tag == tag:
                return outer
    return element


def main_text(page: str | None) -> str:
    """The blocks of the article, or of the best container and its good neighbours, one per line."""
    blocks, elements = read_blocks(page or "")
    shown = wrongly_named(elements)
    if shown:
        blocks, elements = read_blocks(page, shown)
    if not blocks and any(e.named for e in elements):
        blocks, elements = read_blocks(page, range(len(elements)))
    if not blocks:
        return ""
    best = max(elements, key=Element.score)
    kept = [article_around(best)] + [
        e
        for e in elements
        if e is not best and e.parent is best.parent and not e.hidden and e.score() >= max(NEIGHBOUR_SHARE * best.score(), 1)
    ]
    places = sorted({i for element in kept for i in range(element.first, element.last)})
    return "\n".join(blocks[i] for i in places)


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``<id_col>, <url_col>, text, n_chars`` for every row of ``pages``.

    Character references are decoded, white space inside a block becomes one
    space, and blocks stand in page order, one per line. A null, empty or
    text-free page has an empty text. Repeated rows and rows without an id are
    read like any other; other columns are ignored.
    """

    @F.pandas_udf("string")
    def text_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([main_text(page) for page in texts], dtype=object)

    found = pages.select(F.col(id_col), F.col(url_col), text_of(html_col).alias("text"))
    return found.select("*", F.length("text").cast("bigint").alias("n_chars"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all pages."""
    return extract_text(table(spark, folder, "pages"))
