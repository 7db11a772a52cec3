"""The main text of web pages, without what a site repeats around it.

A page is read into a tree of elements. What the markup itself declares to be
furniture (navigation, asides, forms, adverts, comments and the like) is left
out at once. A class such as ``has-sidebar`` that only mentions furniture declares
nothing, and a form or named element around the page's main part is opened.
Sites also repeat elements that carry no such sign. Every remaining
element is hashed with everything below it, Spark counts on how many pages of a
host each hash occurs, and elements that recur across many of them are deleted.

An element counts once for all pages that have the same longest text outside it,
and not at all on pages of which it makes up more than half. Near copies of an
article, such as those that differ in the headline, have the rest of their text in
common, so what they share is not taken for a template. Inside an article little is
deleted by count: never a heading or list item, as many recipes have "2 eggs", and
a paragraph or table row only if it stands on most pages or on very many.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from regmarket.llm.texts import as_bytes, each_text, stored
from regmarket.sources.tables import read_table

MIN_PAGES = 3
MIN_SHARE = 0.1
MIN_ARTICLE_SHARE = 0.5
ENOUGH_PAGES = 20
# Shorter cells of an article's tables are values, such as "Yes" or a year, and go only with their row.
MIN_CELL_CHARS = 16

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"'=]++|=\s*+"[^"]*"|=\s*+'[^']*'|["'=])*+)(?:>|\Z)""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"']+))?""")
_RAW = {"script", "style", "textarea", "title", "xmp", "iframe", "noembed", "noframes"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i",
           "ins", "kbd", "label", "mark", "nobr", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike",
           "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "img"}
_CELLS = {"td", "th", "dd"}
_KEPT_IN_ARTICLES = {"h1", "h2", "h3", "h4", "h5", "h6", "hgroup", "header", "li", "dt", "caption"}
_PROSE = {"p", "tr", "blockquote", "pre", "figure", "figcaption"} | _CELLS
_TEASERS = re.compile(r"(?:^|[\s_-])(?:teasers?|cards?|excerpts?|previews?|summary)(?=$|[\s_-])", re.I)
_FURNITURE = {"head", "script", "style", "noscript", "template", "title", "nav", "aside", "footer", "button",
              "select", "textarea", "iframe", "svg", "object", "dialog", "menu", "canvas", "audio", "video"}
_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "menu"}
_SIGNS = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisements?|advertising|sponsor(?:ed)?|promo(?:tion)?s?|banner|nav(?:bar|igation)?|menu|"
    r"breadcrumbs?|sidebar|side-?bar|footer|cookies?|consent|gdpr|notices?|newsletter|subscribe|subscription|signup|popup|"
    r"modal|overlay|share|sharing|social|related|recommended|comments?|disqus|replies|widget|toolbar|pagination|pager|skip-link)"
    r"(?=$|[\s_-])", re.I)
# What differs from page to page and is named by the last word of a class, as in "reader-comments".
_LAST_WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "advertisements", "comments", "disqus", "newsletter", "consent"}
_STATES = {"has", "with", "without", "no", "is", "show", "hide"}
_CLOSED_BY = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
              "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_SCOPES = {"ul", "ol", "dl", "table", "article", "section", "div", "body", "main", "blockquote"}


def names_furniture(names: str) -> bool:
    """Whether one of the names in a class or id stands for furniture, not just for something near it."""
    if not _SIGNS.search(names):
        return False
    for name in names.lower().split():
        words = re.split("[_-]", name)
        if name != "widget" and _SIGNS.fullmatch(name) or words[-1] in _LAST_WORDS and words[0] not in _STATES:
            return True
    return False


class Element:
    """An element with its texts and children in page order."""

    __slots__ = ("children", "furniture", "hash", "holds_main", "in_article", "main", "named", "size", "tag", "teaser")

    def __init__(self, tag: str, attributes: str, parent: Element | None):
        self.tag, self.children, self.hash, self.size = tag, [], 0, 0
        self.in_article = parent is not None and (parent.in_article or parent.tag == "article")
        found = {name.lower(): value.strip("\"'") for name, value in _ATTRIBUTE.findall(attributes)} if attributes else {}
        role = found.get("role", "").lower()
        self.main = tag in ("article", "main") or role == "main"
        self.teaser = tag == "article" and bool(_TEASERS.search(found.get("class", "")) or _SIGNS.search(found.get("class", "")))
        declared = (
            tag in _FURNITURE or tag == "header" and not self.in_article or role in _ROLES
            or "hidden" in found or found.get("aria-hidden", "").lower() == "true"
            or "display:none" in found.get("style", "").replace(" ", "")
            or tag == "article" and self.in_article and bool(_SIGNS.search(found.get("class", ""))))
        signs = found.get("class", ""), found.get("id", "")
        self.named = not declared and not self.main and tag not in ("html", "body") and (
            tag == "form" or role == "form" or any(map(names_furniture, signs)))
        self.furniture = declared or self.named
        # Readers' comments are often articles too, and they don't make their surroundings worth reading.
        self.holds_main = self.main and not declared and not _SIGNS.search(signs[0])


def parse(html: str) -> Element:
    """The tree of a page. Unclosed and stray tags are put right roughly as browsers do.

    A tag that the page breaks off in is dropped, but a last ``a<b`` is text.
    """
    root = Element("html", "", None)
    stack, at, opened, around = [root], 0, Counter(), []

    def close(depth: int) -> None:
        opened.subtract(one.tag for one in stack[depth:])
        del stack[depth:]
    while match := _TAG.search(html, at):
        if match[2] and match[0][-1] != ">" and not match[1] and "=" not in match[3]:
            break
        if match.start() > at:
            stack[-1].children.append(html[at:match.start()])
        at = match.end()
        closing, tag = match[1], (match[2] or "").lower()
        if not tag:
            continue
        if closing:
            depth = next((n for n in range(len(stack) - 1, 0, -1) if stack[n].tag == tag), 0) if opened[tag] > 0 else 0
            if depth and (tag not in _INLINE or all(one.tag in _INLINE for one in stack[depth:])):
                close(depth)
            continue
        closes = _CLOSED_BY.get(tag, {"p"} if tag not in _INLINE and tag not in _VOID else ())
        for depth in range(len(stack) - 1, 0, -1) if any(opened[one] > 0 for one in closes) else ():
            if stack[depth].tag in closes:
                close(depth)
                break
            if stack[depth].tag in _SCOPES:
                break
        element = Element(tag, match[3], stack[-1])
        stack[-1].children.append(element)
        for one in reversed(stack) if element.holds_main else ():
            if one.holds_main:
                break
            one.holds_main = True
            around += [one] if one.named else []
        if tag in _RAW:
            end = re.compile(rf"</{tag}[\s/>]", re.I).search(html, at)
            at = end.start() if end else len(html)
        if tag not in _VOID and not match[3].endswith("/"):
            stack.append(element)
            opened[tag] += 1
    if at < len(html):
        stack[-1].children.append(html[at:])
    if around:
        open_around_main(root, around)
    return root


def open_around_main(root: Element, around: list[Element]) -> None:
    """Keeps the furniture ``around`` main parts if they are longer than what the page has outside."""
    measure(root)
    outside = main_element(root).size
    for element in around:
        element.furniture = False
    measure(root)
    if main_element(root).size <= outside:
        for element in around:
            element.furniture = True


def elements(root: Element) -> Iterator[Element]:
    """The element and all below it that are no furniture, each after what it contains."""
    waiting = [(root, False)]
    while waiting:
        element, done = waiting.pop()
        if done:
            yield element
        elif not element.furniture:
            waiting.append((element, True))
            waiting += [(child, False) for child in reversed(element.children) if isinstance(child, Element)]


def measure(root: Element) -> None:
    """Sets the hash and text length of each element that is no furniture."""
    for element in elements(root):
        parts, element.size = [element.tag], 0
        for child in element.children:
            if isinstance(child, str):
                text = " ".join(child.split())
                parts.append(text)
                element.size += len(text)
            elif not child.furniture:
                parts.append(f"<{child.hash}")
                element.size += child.size
        element.hash = xxhash.xxh64_intdigest("\0".join(parts).encode("utf-8", "replace"))


def main_element(root: Element) -> Element:
    """The page's articles, else its longest main part, else the whole page.

    Articles that their class calls teasers or comments count only where there
    are no others; then the longest is taken, as in a page without articles.
    """
    parts = [element for element in elements(root) if element.main and element.size]
    articles = [element for element in parts if element.tag == "article"]
    whole = [element for element in articles if not element.teaser and not element.in_article]
    if len(whole) < 2:
        return max(whole or articles or parts or [root], key=lambda element: element.size)
    together = Element("body", "", None)
    together.children, together.size = whole, sum(element.size for element in whole)
    together.hash = xxhash.xxh64_intdigest(str([element.hash for element in whole]))
    return together


def visible_text(root: Element) -> str:
    """The text below an element: white space becomes one space, blocks are joined by one."""
    parts, waiting = [], [root]
    while waiting:
        item = waiting.pop()
        if isinstance(item, str):
            parts.append(item)
        elif not item.furniture:
            if item.tag not in _INLINE:
                parts.append(" ")
                waiting.append(" ")
            waiting += reversed(item.children)
    return " ".join(unescape("".join(parts)).split())


def text_elsewhere(main: Element) -> dict[Element, int]:
    """For each element of a page's main part, a hash of the longest text in that part outside the element."""
    texts, spans, waiting = [], [], [(main, -1)]
    while waiting:
        item, start = waiting.pop()
        if isinstance(item, str):
            text = " ".join(item.split())
            texts.append((len(text), xxhash.xxh64_intdigest(text.encode("utf-8", "replace"))))
        elif start >= 0:
            spans.append((item, start, len(texts)))
        elif not item.furniture:
            waiting.append((item, len(texts)))
            waiting += [(child, -1) for child in reversed(item.children)]
    before = list(accumulate(texts, max, initial=(0, 0)))
    after = list(accumulate(reversed(texts), max, initial=(0, 0)))[::-1]
    return {element: max(before[start], after[end])[1] for element, start, end in spans}


def candidates(html: str) -> tuple[int, dict[int, tuple[int, bool]]]:
    """A hash of the page's main part, and its elements that may be templates.

    Each comes with a hash of its page's other text and whether it is prose of
    an article. What is outside the main part doesn't count, so lists of whole
    articles say nothing against these.
    """
    root = parse(html)
    measure(root)
    main = main_element(root)
    elsewhere = text_elsewhere(main)
    return main.hash, {
        element.hash: (elsewhere[element], element.in_article and element.tag in _PROSE) for element in elements(main)
        if element.size and element.tag not in ("html", "body") and not element.main
        and element.tag not in _INLINE
        and 2 * element.size <= main.size
        and not (element.in_article and (element.tag in _KEPT_IN_ARTICLES or element.tag in _CELLS and element.size < MIN_CELL_CHARS))}


def main_text(html: str, templates: set[int]) -> str:
    """The text of the page's main part without the elements whose hashes are ``templates``."""
    root = parse(html)
    if templates:
        measure(root)
        for element in elements(root):
            element.furniture = element.hash in templates
    measure(root)
    return visible_text(main_element(root))


def host(url: str) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1))


def section(url: str) -> Column:
    """The first folder of an address, empty for pages right below the host."""
    return F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]*/([^/?#]+)/", 1)


def site_templates(pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE,
                   enough_pages: int = ENOUGH_PAGES, min_article_share: float = MIN_ARTICLE_SHARE) -> DataFrame:
    """(key, templates): for every page with any, the hashes of its elements that its host repeats.

    ``pages`` has key, host, section and html. An element is a template when it
    occurs on ``enough_pages`` pages of the host that differ in their other text,
    however large the host is. On at least ``min_pages`` such pages it is one too if
    these are ``min_share`` of the pages with different main parts, of the host or
    of one of its sections; for paragraphs and the like of articles, more than ``min_article_share``.
    """
    part = pa.struct([("part", pa.int64()), ("other", pa.int64()), ("inside", pa.bool_())])
    kind = pa.struct([("main", pa.int64()), ("parts", pa.list_(part))])

    @arrow_udf("main long, parts array<struct<part:long,other:long,inside:boolean>>")
    def hashed(texts: pa.Array) -> pa.Array:
        found = [candidates(one.decode("utf-8", "replace")) for one in each_text(texts)]
        return pa.array([{"main": _signed(main), "parts": [
            {"part": _signed(part), "other": _signed(other), "inside": inside} for part, (other, inside) in parts.items()]} for main, parts in found], kind)

    seen = stored(pages.select("key", "host", "section", hashed(as_bytes("html")).alias("hashes"))
                  .select("key", "host", "section", "hashes.*"), "elements")
    parts = seen.select("key", "host", "section", F.inline("parts"))
    # Most elements stand on one page alone. They are sorted out before other texts are compared.
    place = F.xxhash64("host", "part").alias("place")
    often = stored(parts.groupBy(place).agg(F.count("*").alias("pages")).where(F.col("pages") >= min_pages).select("place"), "recurring")
    recurring = parts.withColumn("place", place).join(often, "place", "left_semi")

    def repeated_in(*place: str, enough: int | None = None) -> DataFrame:
        counts = recurring.groupBy(*place, "part").agg(
            F.countDistinct("other").alias("pages"), F.max("inside").alias("inside")).where(F.col("pages") >= min_pages)
        sizes = seen.groupBy(*place).agg(F.countDistinct("main").alias("of"))
        many = F.lit(False) if enough is None else F.col("pages") >= enough
        share = F.col("pages") / F.col("of")
        common = F.when(F.col("inside"), share > min_article_share).otherwise(share >= min_share)
        return counts.join(sizes, [*place]).where(many | common).select("host", "part")
    repeated = repeated_in("host", enough=enough_pages).union(repeated_in("host", "section")).distinct()
    return parts.join(repeated, ["host", "part"]).groupBy("key").agg(F.collect_set("part").alias("templates"))


def extracted(pages: DataFrame, html: str = "html", url: str = "url", **options) -> DataFrame:
    """The pages with their main text in column ``text`` in place of ``html``; every row stays.

    A NULL or empty page has the text "". Pages without a readable host in
    their address share one.
    """
    keyed = pages.select(F.xxhash64(url, html).alias("key"), host(url).alias("host"), section(url).alias("section"),
                         F.col(html).alias("html"))
    templates = site_templates(keyed, **options)

    @arrow_udf("string")
    def text_of(texts: pa.Array, found: pa.Array) -> pa.Array:
        return pa.array([main_text(one.decode("utf-8", "replace"), {part & (1 << 64) - 1 for part in parts.as_py() or ()})
                         for one, parts in zip(each_text(texts), found, strict=True)], pa.string())
    others = [name for name in pages.columns if name not in (html, "text")]
    joined = pages.join(templates, F.xxhash64(pages[url], pages[html]) == templates["key"], "left")
    return joined.select(*[pages[name] for name in others], text_of(
        F.coalesce(pages[html].cast("binary"), F.lit(b"")), templates["templates"]).alias("text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extracted(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value
