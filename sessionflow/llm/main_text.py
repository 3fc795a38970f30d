"""Main text of web pages by the distribution of text over lines.

Markup is stripped so that each block element starts a line, and elements
that never belong to an article (menus, footers, scripts, forms and the
like) are left out; those that frame one leave a gap of blank lines, and so
do the edges of an outermost article.  Outside an article a line that is mostly
links holds no text either, and is as many lines as it has links.  The text
lengths in a sliding window of lines then show where text begins to surge and
where it dives to nothing.  The main text is the stretch between such a surge
and its dive that holds the most text, one inside an article before all others.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

#: Lines per window; a gap of as many blank lines lets a window's sum dive to 0.
WINDOW = 3

#: Elements whose content is never shown or never text of an article.
SKIPPED = frozenset(
    "script style noscript template head title svg math iframe object canvas audio video map button select textarea".split()
)
#: Elements beside the main text, even if they hold articles.
BESIDE = frozenset("nav footer aside dialog menu".split())
#: Elements within a line.  All others start a new line.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark meter nobr output q rp rt ruby"
    " s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements around the main text.  Inside another one they are its parts and leave no gap.
SECTIONS = frozenset("article main".split())
#: Furniture that stands around an article; other furniture may interrupt one.
FRAME = frozenset("nav header footer menu".split())
#: Words in class, id or role that mark page furniture.
FURNITURE = re.compile(
    r"ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu\w*|breadcrumbs?|sidebar|side|footer|header|masthead"
    r"|comment(?:s|list)?|respond|disqus|repl(?:y|ies)|cookies?|consent|notices?|gdpr|newsletter|subscribe|subscription|signup|login|popup|modal"
    r"|social|shar(?:e|ing)|related|recommend\w*|widget|toolbar|pagination|pager|search|contentinfo|complementary|alert|hidden"
)
#: Words after one of these that only say which part or form of the furniture it is.
PARTS = re.compile(
    r"\d*|area|articles?|bar|blocks?|body|bottom|box|buttons?|cards?|container|content|cta|desktop|form|group|holder|icons?|inner|items?"
    r"|label|left|links?|lists?|media|message|mobile|overlay|panel|posts?|primary|right|row|secondary|section|slot|stories|text|this"
    r"|thread|title|top|units?|wrap|wrapper|xs|sm|md|lg|xl"
)
#: Words that make a name tell about the layout around furniture: has-sidebar, no-ads.
LAYOUT = frozenset("has with no without".split())
#: Words before "header" that make it the page's; any other header is that of a text.
PAGE = frozenset("site page main global top".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Start tags that end an open paragraph, unless one of the elements in SCOPE lies between.
ENDS_P = HEADINGS | frozenset(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form header hgroup"
    " hr li main menu nav ol p pre search section summary table ul".split()
)
SCOPE = ("table", "caption", "td", "th", "button", "object")
#: Start tags that end an open element of these names, unless a list or table lies between.
ENDS = {
    "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"), "tr": ("tr",),
    **dict.fromkeys(("thead", "tbody", "tfoot"), ("thead", "tbody", "tfoot")),
}
LISTS = ("ul", "ol", "menu", "dl", "table")
#: Elements that may stand in a head; any other one ends it.
IN_HEAD = frozenset("base link meta title style script noscript template".split())
TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?:!|\?)[^>]*>?|<(/?)([A-Za-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.DOTALL
)
NAMED = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
HIDDEN = re.compile(r"\shidden(?:[\s=]|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.IGNORECASE)
RAW = {name: re.compile(rf"</{name}\s*>", re.IGNORECASE) for name in ("script", "style", "textarea", "title", "noscript")}


@lru_cache(1 << 16)
def _names_furniture(names: str, inside: bool) -> bool:
    """Whether one of the names, by its last word that says what it is, means furniture."""
    for name in names.lower().split():
        words = re.split("[_-]+", name)
        while len(words) > 1 and PARTS.fullmatch(words[-1]) and not FURNITURE.fullmatch(words[-1]):
            words.pop()
        if FURNITURE.fullmatch(words[-1]) and LAYOUT.isdisjoint(words):
            if words[-1] != "header" or not (inside or set(words[:-1]) - PAGE):
                return True
    return False


def _marked(name: str, attributes: str, inside: bool) -> bool:
    """Whether the attributes hide an element or name it as furniture."""
    if not attributes:
        return False
    if HIDDEN.search(attributes):
        return True
    heading = name in HEADINGS  # its id repeats its words
    named = [(m[0].lower(), "".join(m[1:])) for m in NAMED.findall(attributes)]
    return any(_names_furniture(value, inside or heading) for kind, value in named if not (heading and kind == "id"))


def _is_furniture(name: str, attributes: str, inside: bool, holds: int) -> bool:
    if name in SKIPPED:
        return True
    if holds > (name in BESIDE) or name in ("html", "body"):
        return False
    return name in BESIDE or name == "form" or (name == "header" and not inside) or _marked(name, attributes, inside)


def _parse(html: str) -> tuple[list[tuple[int, int, str, bool, str]], list[int], list[int]]:
    """The tags of a page, where their elements end, and what these hold.

    A tag is its start, end, name (empty for a comment), whether it closes,
    and its attributes.  An element ends at the tag of the number given, which
    may be one that ends it implicitly; 0 stands for no content.  It holds 2
    for a main element, 1 for an article that may be the main text, 0 for none.
    """
    tags: list[tuple[int, int, str, bool, str]] = []
    ends: list[int] = []
    holds: list[int] = []
    opened: list[int] = []  # tags of the open elements
    depths: dict[str, list[int]] = defaultdict(list)  # where in `opened` each name stands; "" for all that are no INLINE
    led: set[int] = set()  # main elements, and -1 for the page, that have had an article
    at = 0

    def last(names: tuple[str, ...]) -> int:
        return max([depths[n][-1] for n in names if depths[n]], default=-1)

    def close(depth: int, by: int) -> None:
        while len(opened) > depth:
            i = opened.pop()
            ends[i] = ends[i] or by
            for key in (tags[i][2], ""):
                if depths[key] and depths[key][-1] == len(opened):
                    depths[key].pop()

    while tag := TAG.search(html, at):
        at, name, closing, attributes = tag.end(), (tag[2] or "").lower(), bool(tag[1]), tag[3] or ""
        if name in RAW and not closing:
            end = RAW[name].search(html, at)
            at = end.end() if end else len(html)
        number = len(tags)
        tags.append((tag.start(), at, name, closing, attributes))
        ends.append(0)
        holds.append(0)
        if not name:
            continue
        if closing:
            if depths[name]:
                depth = depths[name][-1]
                if name in INLINE and depth < last(("",)):
                    ends[opened[depth]] = number  # the blocks that began in it go on
                    depths[name].pop()
                else:
                    close(depth, number)
            continue
        if depths["head"] and name not in IN_HEAD:
            close(depths["head"][-1], number)
        if name in ENDS_P and last(("p",)) > last(SCOPE):
            close(depths["p"][-1], number)
        if name in ENDS and last(ENDS[name]) > last(LISTS):
            close(last(ENDS[name]), number)
        if name in SECTIONS:
            around = last(("main", "article"))
            around = opened[around] if around >= 0 else -1
            first = around not in led and (around < 0 or tags[around][2] == "main")
            if name == "main" or first or (around < 0 and not _marked(name, attributes, True)):
                level = 2 if name == "main" else 1
                holds[number] = level
                for i in reversed(opened):
                    if holds[i] >= level:
                        break
                    holds[i] = level
            if name == "article":
                led.add(around)
        if name not in VOID and name not in RAW and not attributes.endswith("/"):
            depths[name].append(len(opened))
            if name not in INLINE:
                depths[""].append(len(opened))
            opened.append(number)
    close(0, len(tags))
    return tags, ends, holds


class Line(NamedTuple):
    text: str = ""
    length: int = 0  # of the text; 0 for a line of links
    article: bool = False


def page_lines(html: str) -> list[Line]:
    """The page's text by line, with WINDOW blank lines where a frame stood or an outermost article begins or ends."""
    lines: list[Line] = []
    line: list[str] = []
    links: list[str] = []  # the parts of the line that are links
    gap = [Line()] * WINDOW
    link_end = -1  # tag that ends the link
    tags, ends, holds = _parse(html)
    i, at = 0, 0
    article_end = -1  # tag that ends the outermost article

    def end_line() -> None:
        text = " ".join(unescape("".join(line)).split())
        if text and article_end < 0 and 2 * sum(map(len, links)) > len(text):
            lines.append(Line(text))
            lines.extend([Line()] * (len(links) - 1))
        elif text:
            lines.append(Line(text, len(text), article_end >= 0))
        line.clear()
        links.clear()

    while i < len(tags):
        start, end, name, closing, attributes = tags[i]
        line.append(html[at:start])
        if i <= link_end and (link := html[at:start].strip()):
            links.append(unescape(link))
        at = end
        if i >= article_end >= 0:
            end_line()
            lines += gap
            article_end = -1
        inside = article_end >= 0
        if name == "a" and not closing:
            link_end = ends[i]
        if name and name not in INLINE:
            end_line()
        if not name or closing:
            i += 1
        elif name in SECTIONS and not inside:
            lines += gap
            article_end = ends[i] or -1
            i += 1
        elif _is_furniture(name, attributes, inside, holds[i]):
            end_line()
            if name in FRAME and not inside:
                lines += gap
            if ends[i]:
                i = ends[i]
                at = tags[i][0] if i < len(tags) else len(html)
            else:
                i += 1
        else:
            i += 1
    line.append(html[at:])
    end_line()
    return lines


def main_text(html: str | None) -> str:
    """The main text of a page: its blocks in order, joined by one space; empty without any."""
    lines = page_lines(html or "")
    window = sum(x.length for x in lines[:WINDOW])
    best, most, surge, held = (0, 0), (False, 0), None, 0
    for i, line in enumerate([*lines, *[Line()] * WINDOW]):
        # `window` sums the lines from i on
        if surge is None and line.length:
            surge, held = i, 0
        if surge is not None:
            held += line.length
            if not window:
                if (lines[surge].article, held) > most:
                    best, most = (surge, i), (lines[surge].article, held)
                surge = None
        window += (lines[i + WINDOW].length if i + WINDOW < len(lines) else 0) - line.length
    return " ".join(x.text for x in lines[slice(*best)] if x.text)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text, n_chars (code points of the text).

    `pages` needs page_id, url and html.  NULL or empty html, and a page of
    furniture only, give empty text; NULL ids and urls stay; repeated pages
    give a row each.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column("html")]
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"]
            )

    pages = pages.select("page_id", "url", "html")
    kinds = dict(pages.dtypes)
    return pages.mapInArrow(extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long")
