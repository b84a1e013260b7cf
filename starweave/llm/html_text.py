"""Main text of web pages, after removing what a site repeats on its pages.

1. Hash every element with all it holds, and count in Spark on how many different
   pages of its host each hash occurs. Elements that recur are template. Copies of a
   page, which share their longest blocks, count once, so a copied text stays.
2. Delete those, and elements that are menus, forms, notices and the like by tag,
   class, id or role, and write out the article's blocks.

Inside an article only boxes, whole lists and whole tables can be template: its
paragraphs, headings, list items and cells are content even where they recur. No
single template element holds most of a page's text.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field
from itertools import accumulate, pairwise

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.session import ensure_checkpoint_dir

MIN_PAGES = 5
MIN_SHARE = 0.2
COPY_BLOCKS = 3
BROADCAST_TEMPLATES = 100_000

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|noscript|template|textarea|svg|iframe|select|title|object)\b[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+[^>]*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.X | re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_HIDDEN = re.compile(r"""(?<![\w-])hidden(?![\w-])|display\s*:\s*none""", re.I)

# HTML's elements without content, and those that stay inside a line of text.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var".split()
)
# What an opening tag ends when it is still open, and where the search for it stops.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
HOLDERS = frozenset("article aside body div dl footer header main nav ol section table ul".split())
# Parts of a list, table or section, whose words recur in content too, and an article's own text.
PIECES = frozenset("caption dd dt figcaption h1 h2 h3 h4 h5 h6 li summary tbody td tfoot th thead tr".split())
PASSAGES = frozenset("address blockquote p pre".split())

BOILERPLATE_TAGS = frozenset("aside button dialog footer form head header menu nav".split())
# Words in class, id and role values that name parts other than the article.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer form gdpr login masthead menu modal nav navbar navigation newsletter "
    "notice notices overlay pagination popup promo promoted recommended related reply replies search share sharing "
    "sidebar signup skip social sponsor sponsored subscribe subscription toolbar widget widgets".split()
)


@dataclass(slots=True)
class Element:
    """A closed element: its pieces of text, a hash of all it holds, and what it seems to be."""

    tag: str
    first: int
    boilerplate: bool
    main: bool
    hasher: xxhash.xxh64 = field(repr=False)
    opening: str = ""
    parent: Element | None = field(default=None, repr=False)
    inside: bool = False  # an article holds it
    piece: bool = False  # it is, or is in, a part of a list or table
    row: list[Element] | None = field(default=None, repr=False)  # neighbours that open alike, such as cells
    newest: Element | None = field(default=None, repr=False)
    last: int = 0
    digest: int = 0


def _open(tag: str, attributes: str, first: int, parent: Element | None = None) -> Element:
    names: set[str] = set()
    hidden = False
    if attributes:
        values = " ".join("".join(found) for found in _NAMES.findall(attributes)).lower()
        names = set(re.split(r"[^a-z]+", values))
        hidden = bool(_HIDDEN.search(attributes))
    boilerplate = hidden or tag in BOILERPLATE_TAGS or not names.isdisjoint(BOILERPLATE_NAMES)
    main = tag in ("article", "main") or ("main" in names and tag != "body")
    opening = f"{tag} {attributes}"
    element = Element(tag, first, boilerplate, main, xxhash.xxh64(opening.encode("utf-8", "surrogatepass")), opening, parent)
    if parent is not None:
        element.inside = parent.inside or parent.main
        element.piece = tag in PIECES or (parent.piece and not parent.main)
        if tag not in INLINE:
            before, parent.newest = parent.newest, element
            # Outside articles, elements without attributes are too common to be a row.
            if before is not None and before.opening == opening and tag not in PASSAGES and (attributes or element.inside):
                before.row = before.row or [before]
                before.row.append(element)
                element.row = before.row
    return element


def parse(source: str) -> tuple[list[str | None], list[Element]]:
    """The page's pieces of text, with None between blocks, and its elements that aren't inline."""
    parts: list[str | None] = []
    elements: list[Element] = []
    stack = [_open("", "", 0)]

    def close(depth: int) -> None:
        while len(stack) > depth:
            element = stack.pop()
            element.newest = None
            element.digest = element.hasher.intdigest()
            stack[-1].hasher.update(element.digest.to_bytes(8, "little"))
            if element.tag not in INLINE:
                parts.append(None)
                element.last = len(parts)
                elements.append(element)

    def find(tags: set[str] | frozenset[str], stop: frozenset[str]) -> int:
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in tags:
                return depth
            if stack[depth].tag in stop:
                break
        return 0

    def text(start: int, end: int) -> None:
        if start < end:
            piece = html.unescape(source[start:end])
            parts.append(piece)
            stack[-1].hasher.update(piece.encode("utf-8", "surrogatepass"))

    at = 0
    for token in _TOKEN.finditer(source):
        text(at, token.start())
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if token["end"]:
            stop = frozenset(("article", "main")) if tag not in INLINE else HOLDERS
            if depth := find({tag}, stop):
                close(depth)
        elif tag in VOID:
            parts.append(None if tag == "hr" else " ")
        else:
            if tag not in INLINE:
                if depth := find(ENDS.get(tag, {"p"}) | {"p"}, HOLDERS):
                    close(depth)
                parts.append(None)
            stack.append(_open(tag, token["attributes"].strip(), len(parts), stack[-1]))
    text(at, len(source))
    close(1)
    return parts, elements


def _covered(spans: list[tuple[int, int]], size: int) -> list[int]:
    """For each piece of text, how many of the spans hold it."""
    steps = [0] * (size + 1)
    for first, last in spans:
        steps[first] += 1
        steps[last] -= 1
    return list(accumulate(steps))


def _chars_before(parts: list[str | None]) -> list[int]:
    return [0, *accumulate(len(p.strip()) if p else 0 for p in parts)]


def _in_row(element: Element) -> bool:
    while (element := element.parent) is not None:
        if element.row:
            return True
    return False


def _repeatable(elements: list[Element], chars: list[int]) -> list[tuple[int, int, int]]:
    """(key, first, last) of what may be template: elements with text, and rows of alike elements as a whole.

    Keys are signed hashes. Odd ones belong to parts of lists, tables and rows.
    """
    found = []
    for e in elements:
        if e.main:
            continue
        if not e.inside or not (e.piece or e.row or e.tag in PASSAGES):
            found.append((e.digest & ~1 | bool(e.piece or e.row), e.first, e.last))
        if e.row and e is e.row[0] and not e.piece and not _in_row(e):
            # Text between the elements isn't in their hashes.
            if all(chars[a.last] == chars[b.first] for a, b in pairwise(e.row)):
                digests = b"".join(x.digest.to_bytes(8, "little") for x in e.row)
                found.append((xxhash.xxh64_intdigest(digests) & ~1, e.first, e.row[-1].last))
    most = chars[-1] / 2
    return [(key - (key >> 63 << 64), a, b) for key, a, b in found if 0 < chars[b] - chars[a] <= most]


def _blocks(
    parts: list[str | None], elements: list[Element], chars: list[int], templates: frozenset[int] | set[int] = frozenset()
) -> list[str]:
    """The article's blocks without boilerplate and without what has its key in ``templates``."""
    size = lambda e: chars[e.last] - chars[e.first]
    unwanted = [e for e in elements if e.boilerplate]
    aside = _covered([(e.first, e.last) for e in unwanted], len(parts))
    # Comments and teasers may be articles too, inside other parts of the page or shorter.
    articles = [e for e in elements if e.main and not aside[e.first]]
    chosen = max(articles, key=lambda e: (e.tag == "article", size(e)), default=None)
    first, last = (chosen.first, chosen.last) if chosen else (0, len(parts))
    removed = [
        (e.first, e.last)
        for e in unwanted
        # An article's own header holds its title, and a misnamed wrapper most of the page.
        if not (chosen and e.tag == "header" and first <= e.first < last)
        and (e.tag in BOILERPLATE_TAGS or size(e) <= chars[-1] / 2)
    ]
    if templates:
        removed += [(a, b) for key, a, b in _repeatable(elements, chars) if key in templates]
    gone = _covered(removed, len(parts))
    blocks, line = [], []
    for i in range(first, last):
        if parts[i] is None:
            blocks.append(" ".join("".join(line).split()))
            line = []
        elif not gone[i]:
            line.append(parts[i])
    blocks.append(" ".join("".join(line).split()))
    return [b for b in blocks if b]


def template_candidates(source: str | None) -> tuple[int, list[int]]:
    """What copies of the page have in common, as a hash of its longest blocks, and the keys of its possible template."""
    parts, elements = parse(source or "")
    chars = _chars_before(parts)
    longest = sorted(_blocks(parts, elements, chars), key=lambda b: (len(b), b))[-COPY_BLOCKS:]
    copy = xxhash.xxh64_intdigest("\n".join(longest).encode("utf-8", "surrogatepass"))
    return copy - (copy >> 63 << 64), sorted({key for key, _, _ in _repeatable(elements, chars)})


def main_text(source: str | None, templates: frozenset[int] | set[int] = frozenset()) -> str:
    """The article's blocks, one per line, without elements whose key is in ``templates``."""
    parts, elements = parse(source or "")
    return "\n".join(_blocks(parts, elements, _chars_before(parts), templates))


def page_host(url: Column) -> Column:
    """The host of a URL in lower case; empty when there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1))


def _elements(pages: DataFrame, *columns: Column) -> DataFrame:
    """``columns``, and (host, copy, element) for each possible template element of pages with a host.

    The page itself is a row with a null element.
    """

    @F.pandas_udf("copy long, elements array<long>")
    def candidates(sources: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([template_candidates(s) for s in sources], columns=["copy", "elements"])

    known = pages.select(page_host(F.col("url")).alias("host"), "html", *columns).where(F.col("host") != "")
    found = known.withColumn("found", candidates("html")).drop("html")
    with_page = F.array_append("found.elements", F.lit(None).cast("long"))
    return found.select("*", "found.copy", F.explode(with_page).alias("element")).drop("found")


def site_templates(pages: DataFrame) -> DataFrame:
    """(host, element): keys of elements on five or more different pages of a host.

    Parts of lists and tables must also be on a fifth of the host's pages, because words
    such as "Yes" recur in the tables of a large site.
    """
    counts = _elements(pages).groupBy("host", "element").agg(F.count_distinct("copy").alias("pages"))
    ensure_checkpoint_dir(pages.sparkSession)
    counts = counts.where(F.col("pages") >= MIN_PAGES).checkpoint(eager=True)
    total = counts.where(F.col("element").isNull()).select("host", F.col("pages").alias("all_pages"))
    often = counts.where(F.col("element").isNotNull()).join(total, "host")
    whole = F.col("element").bitwiseAND(F.lit(1)) == 0
    return often.where(whole | (F.col("pages") >= MIN_SHARE * F.col("all_pages"))).select("host", "element")


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages``, from its whole ``html``.

    Null and empty pages have an empty text. Pages without a host lose no template.
    """
    templates = site_templates(pages).checkpoint(eager=True)
    host = page_host(F.col("url"))
    if templates.count() <= BROADCAST_TEMPLATES:
        listed: dict[str, set[int]] = {}
        for row in templates.collect():
            listed.setdefault(row.host, set()).add(row.element)

        @F.pandas_udf("string")
        def text(sources: pd.Series, hosts: pd.Series) -> pd.Series:
            return pd.Series([main_text(s, listed.get(h, frozenset())) for s, h in zip(sources, hosts, strict=True)], dtype=object)

        extracted = pages.select("page_id", "url", text("html", host).alias("text"))
    else:
        # Too many to send everywhere: each page gets the few that it holds.

        @F.pandas_udf("string")
        def text(sources: pd.Series, known: pd.Series) -> pd.Series:
            found = [main_text(s, frozenset() if t is None else frozenset(t)) for s, t in zip(sources, known, strict=True)]
            return pd.Series(found, dtype=object)

        held = _elements(pages, F.md5("html").alias("digest")).join(templates, ["host", "element"], "left_semi")
        held = held.groupBy("host", "digest").agg(F.collect_set("element").alias("templates"))
        keyed = pages.select("page_id", "url", "html", host.alias("host"), F.md5("html").alias("digest"))
        joined = keyed.join(held, ["host", "digest"], "left")
        extracted = joined.select("page_id", "url", text("html", "templates").alias("text"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))
