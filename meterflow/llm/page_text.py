"""Main text of web pages, with each site's template removed.

Every page is parsed into elements.  The hash of each container element's
markup is counted per host, over pages with different texts, and elements
that recur on many pages of their host are that site's template, wherever they
stand.  They are deleted.  What differs from page to page, such as adverts and
reader comments, and the template of sites with few pages, is told by tags and
by classes that name nothing else.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.common import stored

_TOKEN = re.compile(
    r"<!--(?:>|.*?(?:-->|\Z))"
    r"|<(?P<raw>script|style|noscript|template|iframe|textarea|title|svg|object)\b[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attrs>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"|<(?=[a-z/!?])[^>]*+(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = set(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
CONTAINERS = set("aside div dl footer form header menu nav ol section table ul".split())
# Elements that end when the next one of their kind begins in the same parent.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
DROPPED_TAGS = set("nav footer aside form button select dialog menu head".split())
DROPPED_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer masthead menu modal nav navbar navigation newsletter notice popup promo related share "
    "sharing sidebar social sponsored subscribe widget".split()
)
HEADER_NAMES = frozenset(["header"])
# Words that say nothing about what an element holds: "ad-box" is an advert, but "share-price" isn't for sharing.
PLAIN_NAMES = set(
    "area articles bar block bottom box button buttons container content form group icons inner items left link links list "
    "module outer overlay page panel posts right row section signup site stories top wrap wrapper".split()
)


@lru_cache(maxsize=10_000)
def names_only(name: str, kinds: frozenset[str]) -> bool:
    """Whether a class or id names one of ``kinds`` and nothing else but its place."""
    parts = set(re.split("[_-]+", name))
    return not kinds.isdisjoint(parts) and parts <= kinds | PLAIN_NAMES


class Element:
    """An element: its tag, its place in the markup and its parts, which are texts and elements."""

    __slots__ = ("tag", "names", "start", "end", "parts", "parent")

    def __init__(self, tag: str, attrs: str, start: int, parent: Element | None):
        found = " ".join(a or b or c for a, b, c in _NAMES.findall(attrs)).lower() if attrs else ""
        self.tag, self.names = tag, found.split()
        self.start, self.end, self.parts, self.parent = start, start, [], parent

    def elements(self) -> Iterator[Element]:
        """This element and all below it, in page order."""
        stack = [self]
        while stack:
            element = stack.pop()
            yield element
            stack += [p for p in reversed(element.parts) if isinstance(p, Element)]


def parse_page(page: str) -> Element:
    """Element tree of a page; unclosed and misplaced tags are settled much as browsers do."""
    root = current = Element("", "", 0, None)
    at = 0

    def close(upto: Element, end: int) -> Element:
        element = current
        while element is not upto.parent:
            element.end, element = end, element.parent
        return element

    def opened(tags: set[str], barrier: set[str]) -> Element | None:
        element = current
        while element is not root and element.tag not in tags:
            if element.tag in barrier:
                return None
            element = element.parent
        return None if element is root else element

    for token in _TOKEN.finditer(page):
        if token.start() > at:
            current.parts.append(page[at : token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if token["close"]:
            match = opened({tag}, set() if tag in BLOCKS else BLOCKS)
            if match:
                current = close(match, at)
            continue
        if tag in BLOCKS and (paragraph := opened({"p"}, BLOCKS - {"p"})):
            current = close(paragraph, token.start())
        if tag in SIBLINGS and (sibling := opened(SIBLINGS[tag], {"ul", "ol", "menu", "dl", "table", "select"})):
            current = close(sibling, token.start())
        element = Element(tag, token["attrs"], token.start(), current)
        current.parts.append(element)
        if tag in VOID:
            element.end = at
        else:
            current = element
    if at < len(page):
        current.parts.append(page[at:])
    while current is not None:
        current.end, current = len(page), current.parent
    return root


def _dropped(element: Element) -> bool:
    return element.tag in DROPPED_TAGS or any(names_only(name, DROPPED_NAMES) for name in element.names)


def _is_header(element: Element) -> bool:
    return element.tag == "header" or any(names_only(name, HEADER_NAMES) for name in element.names)


def main_elements(root: Element) -> list[Element]:
    """The page's articles outside dropped elements, or else its main part, or else all of it."""
    found: dict[str, list[Element]] = {"article": [], "main": []}

    def visit(parent: Element) -> None:
        stack = [parent]
        while stack:
            element = stack.pop()
            kind = "main" if element.tag != "body" and any("main" in re.split("[_-]", name) for name in element.names) else element.tag
            # A wrapper named after its sidebar, say, still holds the article; an article named a comment doesn't.
            if element.tag in DROPPED_TAGS or element.tag == "article" and _dropped(element):
                continue
            if kind in found:
                found[kind].append(element)
            if kind != "article":
                stack += [p for p in reversed(element.parts) if isinstance(p, Element)]

    visit(root)
    mains = [m for m in found["main"] if not any(_inside(m, other) for other in found["main"] if other is not m)]
    return found["article"] or mains or [root]


def _inside(element: Element, other: Element) -> bool:
    return other.start <= element.start and element.end <= other.end


def _hash(page: str, element: Element) -> int:
    markup = " ".join(page[element.start : element.end].split())
    return int.from_bytes(hashlib.blake2b(markup.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True)


def element_hashes(page: str) -> tuple[list[int], int]:
    """Hashes of the page's container elements that hold no main part, and one of all its text."""
    root = parse_page(page)
    mains = [m for m in main_elements(root) if m is not root]
    text, hashes = [], set()
    for element in root.elements():
        text += [p for p in element.parts if isinstance(p, str)]
        if element.tag in CONTAINERS and not any(_inside(m, element) for m in mains):
            hashes.add(_hash(page, element))
    digest = hashlib.blake2b("".join(text).encode("utf-8", "surrogatepass"), digest_size=8).digest()
    return sorted(hashes), int.from_bytes(digest, "big", signed=True)


def main_text(page: str, template: set[int]) -> str:
    """Text of the main elements without template and dropped elements, one line for each block."""
    root = parse_page(page)
    blocks: list[list[str]] = [[]]
    mains = main_elements(root)
    stack: list[Element | str | None] = list(reversed(mains))
    while stack:
        part = stack.pop()
        if isinstance(part, str):
            blocks[-1].append(html.unescape(part))
        elif part is None:
            blocks.append([])
        elif part.tag in ("br", "td", "th") and not part.parts:
            blocks[-1].append(" ")
        elif part not in mains and (
            (_dropped(part) or root in mains and _is_header(part)) and not any(_inside(m, part) for m in mains if m is not root)
            or template and part.tag in CONTAINERS and _hash(page, part) in template
        ):
            continue
        else:
            edge = [None] if part.tag in BLOCKS or part is root else [" "] if part.tag in ("td", "th") else []
            stack += [*edge, *reversed(part.parts), *edge]
    lines = (" ".join("".join(block).split()) for block in blocks)
    return "\n".join(line for line in lines if line)


def extract_text(pages: DataFrame, least_pages: int = 5, least_share: float = 0.5, spread: int = 32) -> DataFrame:
    """Main text of every page: page_id, url, text and n_chars (its code points).

    An element is template if it recurs on at least ``least_pages`` pages of
    its host and on ``least_share`` of them, pages with equal texts
    counting once.  NULL or empty html gives an empty text; a page without a
    host is cleaned by tags and classes alone; repeated rows are extracted
    each; other columns are ignored.  The pages of a host are dealt to
    ``spread`` tasks.
    """
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    hosted = pages.select("page_id", "url", F.col("html").alias("page"), F.nullif(host, F.lit("")).alias("host"))

    def hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = [element_hashes(p or "") for p in b["page"]]
            yield pd.DataFrame({"host": b["host"], "element": [h for h, _ in found], "body": [t for _, t in found]})

    seen = hosted.where("host IS NOT NULL").select("host", "page").mapInPandas(
        hashes, "host string, element array<long>, body long"
    )
    # The element NULL stands for the page itself, so one pass counts pages and elements.
    counted = (
        seen.select("host", "body", F.explode(F.concat("element", F.array(F.lit(None).cast("long")))).alias("element"))
        .distinct()
        .groupBy("host", "element")
        .count()
    )
    wide = stored(counted.where(F.col("count") >= least_pages), "elements")
    sizes = wide.where("element IS NULL").select("host", F.col("count").alias("pages"))
    # Elements on a given share of all pages are at most so many times as many as one page has.
    template = (
        wide.where("element IS NOT NULL").join(sizes, "host").where(F.col("count") >= least_share * F.col("pages"))
        .groupBy("host").agg(F.collect_list("element").alias("template"))
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
    )

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            texts = [main_text(p or "", set() if t is None else set(t)) for p, t in zip(b["page"], b["template"])]
            yield pd.DataFrame({"page_id": b["page_id"], "url": b["url"], "text": texts, "n_chars": [len(t) for t in texts]})

    dealt = hosted.withColumn("part", F.pmod(F.xxhash64("page_id"), F.lit(spread)).cast("int"))
    return dealt.join(template, ["host", "part"], "left").select("page_id", "url", "page", "template").mapInPandas(
        extract, "page_id long, url string, text string, n_chars long"
    )
