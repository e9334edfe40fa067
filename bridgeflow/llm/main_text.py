"""Main text of web pages, found by a style tree for each site.

All pages of a host are merged into one tree, whose nodes are paths of elements
with their classes. A node has two kinds of importance. That of its
presentation follows from the markup: the parts of an article count fully,
other elements half, and so do parts of an article whose id may name a
template's part or the subject of the text. That of its content is the entropy
of its texts over the site's pages: 0 if all pages show the same text, 1 if no
two do. Branches of low combined importance are removed from every page of the
site: outside an article those that repeat more than they differ, within one
those that say the same on nearly all of many pages, as an unmarked notice does.
Copies of a page count once there.

Menus, adverts and the like are cut off each page before it joins the tree, as
they go whatever they say. So do their ids, which may differ from page to page.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgeflow.sources.tables import Scratch

#: Elements that never belong to an article's text.
TEMPLATE_ELEMENTS = frozenset(
    "head nav footer aside form button select dialog noscript template svg iframe object canvas script style title textarea".split()
)
#: Words in classes, ids and roles of a page's template.
TEMPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies disqus footer menu modal nav navbar navigation newsletter notice notices pagination popup promo related search share "
    "sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Those that are removed even from within a line of text.
ADVERT_NAMES = frozenset("ad ads advert advertisement adverts promo sponsor sponsored".split())
#: Those that the ids of headings and sections also hold, as in "related-work", where a word for a layout's part is missing.
SUBJECT_NAMES = frozenset("banner cookie cookies menu navigation notice notices related search share sharing social subscribe".split())
LAYOUT_NAMES = frozenset(
    "article articles bar block bottom box button container content entries form head header heading icon image inner item items left link "
    "links list main more outer page pages post posts right section site stories text title top wrap wrapper".split()
)
#: Inline elements, which don't end a block of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup "
    "time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end an open one of these when they begin.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_RAW = re.compile(r"</(script|style|title|textarea)\b[^>]*>", re.I)
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[!?/a-zA-Z][^>]*+>|[^<]++|<""", re.S
)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HOST = re.compile(r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", re.I)

#: Share of the presentation in a node's importance, and what a node needs to stay.
PRESENTATION, LEAST = 0.48, 0.5
#: Elements of an article that may say the same on every page, as the heading "Ingredients" does.
LABELS = frozenset("h1 h2 h3 h4 h5 h6 th dt caption figcaption".split())
#: As many pages with differing texts are added to every node: few pages prove little.
PRIOR_PAGES = 2


def page_blocks(html: str) -> list[tuple[str, float, str]]:
    """The blocks of text of a page in order, as (path, importance of its presentation, text).

    Character references are decoded and white space becomes one space.
    """
    blocks: list[list] = []  # path, value, parts of the text, whether in an article
    stack: list[tuple[str, str, float | None]] = []  # element, its name in the path, importance that it sets
    fresh, at, articles = True, 0, False
    advert: int | None = None  # depth of an advert within the line
    while at < len(html):
        token = _TOKEN.match(html, at)
        at = token.end()
        closing, element, attributes = token.groups()
        if element is None:
            text = token[0]
            if text[0] == "<" and len(text) > 1:
                continue  # a comment or declaration
            if advert is not None or fresh and text.isspace():
                continue
            # A block that begins with template text, as a link to share it, may go on with other text.
            if fresh or blocks[-1][1] == 0 and not text.isspace():
                values = [v for _, _, v in stack if v is not None]
                value, inside = min(values, default=0.5), 1.0 in values
                articles |= inside and value > 0
                if fresh:
                    blocks.append(["/".join(n for e, n, _ in stack if e not in INLINE), value, [], inside])
                blocks[-1][1], fresh = value, False
            blocks[-1][2].append(text)
            continue
        element = element.lower()
        if element == "br":
            if not fresh:
                blocks[-1][2].append(" ")
            continue
        if element not in INLINE:
            fresh, advert = True, None
        if closing:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == element:
                    del stack[depth:]
                    break
            if advert is not None and len(stack) <= advert:
                advert = None
            continue
        if element in ("script", "style", "title", "textarea"):
            end = next((m for m in _RAW.finditer(html, at) if m[1].lower() == element), None)
            at = end.end() if end else len(html)
            continue
        if element in _VOID:
            continue
        ended = _ENDS.get(element, set() if element in INLINE else {"p"})
        for depth in range(len(stack) - 1, -1, -1):
            if stack[depth][0] in ended:
                del stack[depth:]
                break
            if stack[depth][0] in ("ul", "ol", "dl", "table", "div", "article", "section", "body", "button"):
                break
        name, value = _presentation(element, attributes, any(v == 1 for _, _, v in stack))
        if advert is None and element in INLINE and not ADVERT_NAMES.isdisjoint(name.split(".")[1:]):
            advert = len(stack)
        stack.append((element, name, value))
    # Beside an article, other text isn't the page's main one.
    return [
        ("article page/" * articles + path, 0.0 if articles and not inside else value, " ".join(unescape("".join(parts)).split()))
        for path, value, parts, inside in blocks
    ]


def _presentation(element: str, attributes: str, in_article: bool) -> tuple[str, float | None]:
    given = [(m[1].lower(), set(re.findall("[a-z]+", (m[2] or m[3] or m[4] or "").lower()))) for m in _NAMES.finditer(attributes)]
    names = sorted({w for _, words in given for w in words})
    name = ".".join([element, *names])
    if element in ("article", "main") or "main" in names and element != "body":
        return name, 1.0
    if element in ("html", "body"):
        return name, None
    page_header = not in_article and (element == "header" or "header" in names)
    if element in TEMPLATE_ELEMENTS or page_header:
        return name, 0.0
    template = [kind == "id" and _may_name_a_subject(words) for kind, words in given if not TEMPLATE_NAMES.isdisjoint(words)]
    return name, None if not template else 0.5 if all(template) else 0.0


def _may_name_a_subject(words: set[str]) -> bool:
    """Whether an id with a template's word may come from a heading: it has another word, not a layout's or a number's."""
    others = [w for w in words - TEMPLATE_NAMES - LAYOUT_NAMES if len(w) > 3 and not set(w) <= set("abcdef")]
    return bool(others) and words & TEMPLATE_NAMES <= SUBJECT_NAMES


def main_texts(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Main text of each page: its id, ``url``, ``text`` (blocks joined by line feeds) and ``n_chars``.

    Null and empty pages, and pages without main text, give an empty text. Pages
    without a host in their url form one site. Every row of ``pages`` gives one.
    The paths that a site loses are stored first. As long as they are small, Spark sends
    them to all tasks and the pages stay where they are.
    """
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.col(html_column).alias("html"))
    nodes = rows.select("url", "html").mapInArrow(_nodes, "host string, path string, presentation double, content long, page long")
    texts = nodes.distinct().groupBy("host", "path", "content").agg(F.max("presentation").alias("presentation"), F.count("page").alias("pages"))
    # Entropy of n texts, of which one occurs c times, over its highest value log n: 1 - sum(c log c) / (n log n).
    sites = texts.groupBy("host", "path").agg(
        F.max("presentation").alias("presentation"),
        (F.sum("pages") + PRIOR_PAGES).alias("n"),
        F.sum(F.col("pages") * F.log("pages")).alias("repeated"),
    )
    importance = PRESENTATION * F.col("presentation") + (1 - PRESENTATION) * (1 - F.col("repeated") / (F.col("n") * F.log("n")))
    removed = sites.where(importance < LEAST).groupBy("host").agg(F.collect_set("path").alias("removed"))
    removed = Scratch(pages.sparkSession, "main_text").store(removed, "removed")
    hosted = rows.withColumn("host", F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), _HOST.pattern.replace("^", "(?i)^", 1), 1)))
    schema = f"`{id_column}` {rows.schema['id'].dataType.simpleString()}, url string, text string, n_chars long"
    return hosted.join(removed, "host", "left").select("id", "url", "html", "removed").mapInArrow(_kept(id_column), schema)


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        seen: set[tuple[str, str, float, int, int]] = set()
        for url, html in zip(batch.column("url").to_pylist(), batch.column("html").to_pylist()):
            host = _HOST.match(url or "")
            host = host[1].lower() if host else ""
            nodes = [(path, value, _text_code(text)) for path, value, text in page_blocks(html or "") if value and not _is_label(path, value)]
            if nodes:
                page = _text_code(html)
                seen.update((host, *node, page) for node in nodes)
        columns = list(zip(*seen)) or [()] * 5
        types = [pa.string(), pa.string(), pa.float64(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types)], names=["host", "path", "presentation", "content", "page"]
        )


def _is_label(path: str, presentation: float) -> bool:
    return presentation == 1 and path.rsplit("/", 1)[-1].split(".", 1)[0] in LABELS


def _text_code(text: str) -> int:
    """The same number for the same text in every process."""
    import zlib

    data = text.encode("utf-8", "replace")
    return zlib.crc32(data) << 31 | zlib.adler32(data) >> 1


def _kept(id_column: str):
    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, removed in zip(batch.column("html").to_pylist(), batch.column("removed").to_pylist()):
                removed = set(removed or ())
                texts.append("\n".join(text for path, value, text in page_blocks(html or "") if text and value and path not in removed))
            lengths = np.array([len(t) for t in texts], np.int64)
            columns = [batch.column("id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(lengths)]
            yield pa.RecordBatch.from_arrays(columns, names=[id_column, "url", "text", "n_chars"])

    return kept
