"""Main text of web pages by template deduction.

Pages of one host share a template. Each sectioning element has a role, its
place below its parents. Roles that occur equally often on every page have
equal occurrence vectors and form an equivalence class; classes with several
roles on several pages belong to the template, and their roles nest as the
elements do. Template roles with the same text on all their pages are fixed
parts. All others are slots, which hold what differs from page to page. The
text of every slot is taken in page order, without parts that serve
navigation, advertising, forms or comments.

Vectors are compared by checksums that Spark adds up over all pages, so a
host with a third of the pages needs no task of its own.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewlens.llm.texts import sliced
from viewlens.llm.url_rules import url_host
from viewlens.session import work_root
from viewlens.sources.tables import read_table

SECTIONS = {"html", "body", "main", "article", "section", "div", "nav", "aside", "header", "footer", "form"}
BLOCKS = SECTIONS | {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "ul", "ol", "dl", "dt", "dd", "tr", "table", "pre",
                     "blockquote", "figure", "figcaption", "hr", "address", "details", "summary", "caption"}
SPACES = {"br", "td", "th", "img"}
CHROME_TAGS = {"nav", "aside", "footer", "form"}
# Words of classes, ids and roles that mark parts around the article.
CHROME_WORDS = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
                "consent", "cookie", "cookies", "footer", "menu", "nav", "navbar", "navigation", "newsletter", "notice",
                "popup", "promo", "related", "share", "sharing", "sidebar", "social", "sponsored", "subscribe", "widget"}
# Words that may stand beside them in a name, as in "site-footer".
NEUTRAL_WORDS = {"", "area", "bar", "block", "bottom", "box", "buttons", "left", "links", "list", "main", "page", "posts",
                 "primary", "right", "secondary", "section", "site", "top", "container", "group", "holder", "inner", "item",
                 "panel", "wrap", "wrapper"}
# Chrome words that often stand in names beside any other, as in "post-comments" or "entry-share", and then decide if
# only neutral words follow. The rest also name parts of articles, as in "text-widget" or "editor-notice".
DECIDING_WORDS = CHROME_WORDS - {"ad", "ads", "banner", "notice", "widget"}
# First words of names that describe the page's layout, as in "no-sidebar" or "has-menu".
LAYOUT_WORDS = {"has", "hide", "is", "no", "not", "show", "with", "without"}
# Parts that often are longer than the article itself.
LONG_CHROME = {"comment", "comments", "footer", "menu", "nav", "navbar", "navigation"}
# Hosts whose templates are sent to all executors, a few hundred bytes each; more are joined by a shuffle.
BROADCAST_HOSTS = 100_000
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|noscript|template|iframe|svg|select|textarea|button)\b[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*+)((?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[!?/a-z][^>]*+(?:>|\Z)", re.I | re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


@dataclass(slots=True)
class Section:
    """A sectioning element; ``size`` counts the characters in it, and ``marks`` say why it may be chrome.

    ``article`` tells whether it is, or lies in, an article or main element.
    """

    tag: str
    role: int
    parent: Section | None
    marks: set[str]
    article: bool
    size: int = 0
    chrome: bool = False

    def around(self) -> Iterator[Section]:
        """The section and all that it lies in."""
        section: Section | None = self
        while section:
            yield section
            section = section.parent


def _marks(tag: str, names: str, inside: bool) -> set[str]:
    """Chrome words of the tag and of names that say nothing else, or end in such a word."""
    if tag in ("html", "body"):
        return set()
    found = {tag} if tag in CHROME_TAGS or tag == "header" and not inside else set()
    for name in names.split():
        words = re.split(r"[^a-z]+", name)
        if words[0] in LAYOUT_WORDS:
            continue
        telling = [word for word in words if word not in NEUTRAL_WORDS]
        if CHROME_WORDS.issuperset(telling):
            found.update(telling)
        elif telling[-1] in DECIDING_WORDS:
            found.add(telling[-1])
    return found


def _find_chrome(sections: list[Section], total: int) -> None:
    """Set ``size`` and ``chrome`` of a page's sections, which are in page order and hold their own size."""
    plain = total
    for section in sections:
        section.chrome = bool(section.marks or section.parent and section.parent.chrome)
        plain -= section.size if section.chrome else 0
    for section in reversed(sections):
        if section.parent:
            section.parent.size += section.size
    articles = [s for s in sections if s.tag in ("article", "main") and s.size]
    if articles and all(s.chrome for s in articles):
        largest = max(articles, key=lambda s: s.size)
        if largest.size > plain:
            for section in largest.around():
                section.marks = set()
    for section in sections:
        if 2 * section.size > total and not section.marks & LONG_CHROME:
            section.marks = set()
        section.chrome = bool(section.marks or section.parent and section.parent.chrome)


def read_page(page: str) -> tuple[list[Section], list[tuple[str | None, Section | None]]]:
    """(sections, steps) of a page; a step is a text and its innermost section, or None where a block begins or ends.

    An end tag closes the sections left open inside it; one without a start is
    ignored. Sections named like chrome are none if they hold the article or
    most of the page's text.
    """
    sections: list[Section] = []
    steps: list[tuple[str | None, Section | None]] = []
    stack: list[Section] = []
    opened: defaultdict[str, int] = defaultdict(int)
    at = total = 0

    def add(text: str) -> int:
        size = len(text.strip())
        if stack:
            stack[-1].size += size
        steps.append((text, stack[-1] if stack else None))
        return size

    for mark in _MARKUP.finditer(page):
        if mark.start() > at:
            total += add(page[at:mark.start()])
        at = mark.end()
        tag = (mark[3] or "").lower()
        if tag in SPACES:
            add(" ")
        elif tag in BLOCKS:
            steps.append((None, None))
            if tag in SECTIONS and mark[2]:
                while opened[tag]:
                    last = stack.pop().tag
                    opened[last] -= 1
                    if last == tag:
                        break
            elif tag in SECTIONS:
                names = " ".join("".join(found) for found in _NAMES.findall(mark[4])).lower()
                parent = stack[-1] if stack else None
                inside = bool(parent and parent.article)
                role = crc32(f"{tag} {names}".encode(), parent.role if parent else 0)
                stack.append(Section(tag, role, parent, _marks(tag, names, inside), inside or tag in ("article", "main")))
                sections.append(stack[-1])
                opened[tag] += 1
    if at < len(page):
        total += add(page[at:])
    _find_chrome(sections, total)
    return sections, steps


def page_roles(page: str) -> dict[int, list]:
    """role: [times, checksum of the text directly in it, is chrome] for the sections of a page; 0 is no text."""
    roles: dict[int, list] = {}
    sections, steps = read_page(page)
    for section in sections:
        entry = roles.setdefault(section.role, [0, 0, True])
        entry[0] += 1
        entry[2] &= section.chrome
    for text, section in steps:
        if section and text and (text := text.strip()):
            roles[section.role][1] = crc32(text.encode(), roles[section.role][1])
    return roles


def main_text(page: str, fixed: Collection[int] | None) -> str:
    """Blocks outside chrome and outside the roles ``fixed``, joined by empty lines.

    Parts of an article stay, even if all pages of the host have them.
    If fixed parts are most of the text, as on copies of one page, they stay.
    Where all is chrome, only navigation, asides and footers go.
    """
    def joined_blocks(wanted: Callable[[Section | None], bool]) -> str:
        blocks: list[list[str]] = [[]]
        for text, section in steps:
            if text is None:
                blocks.append([])
            elif wanted(section):
                blocks[-1].append(html.unescape(text))
        lines = (" ".join("".join(block).split()) for block in blocks)
        return "\n\n".join(line for line in lines if line)

    steps = read_page(page)[1]
    plain = joined_blocks(lambda s: not (s and s.chrome))
    if plain and fixed:
        roles = frozenset(fixed)
        slots = joined_blocks(lambda s: not (s and (s.chrome or s.role in roles and not s.article)))
        return slots if 2 * len(slots) >= len(plain) else plain
    return plain or joined_blocks(lambda s: not s or all(a.tag not in ("nav", "aside", "footer") for a in s.around()))


def deduce_templates(pages: DataFrame, least_pages: int = 2) -> DataFrame:
    """(host, fixed): the template's roles with the same text on all pages (host, page) of a host."""
    def roles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "page"):
            found = [(host, crc32(page.encode()), role, *values)
                     for host, page in zip(batch.column("host").to_pylist(), batch.column("page").to_pylist())
                     if page for role, values in page_roles(page).items()]
            if found:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*found))),
                                                 ["host", "page", "role", "times", "text", "chrome"])

    seen = (pages.select("host", "page")
            .mapInArrow(roles, "host string, page long, role long, times long, text long, chrome boolean")
            .groupBy("host", "role")
            .agg(F.every("chrome").alias("chrome"), F.count("*").alias("pages"),
                 F.sum((F.xxhash64("page", "times") % 2**31)).alias("vector"),
                 F.min("text").alias("least"), F.max("text").alias("most")))
    members = F.count("*").over(Window.partitionBy("host", "pages", "vector"))
    same = (F.col("least") == F.col("most")) & (F.col("most") != 0)
    return (seen.withColumn("members", members)
            .where((F.col("members") > 1) & (F.col("pages") >= least_pages) & same & ~F.col("chrome"))
            .groupBy("host").agg(F.collect_list("role").alias("fixed")))


def extract_pages(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """(key, url, text, n_chars): the main text of every page, empty if it has none.

    A null page is empty; pages without host share one group. Character
    references are decoded, and white space in a block is one space. Other
    columns are ignored.
    """
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(page).alias("page"),
                        url_host(F.col(url)).alias("host"))
    kind = rows.schema["key"].dataType.simpleString()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "page"):
            texts = [main_text(text or "", fixed) for text, fixed in
                     zip(batch.column("page").to_pylist(), batch.column("fixed").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("url"), pa.array(texts, pa.string()),
                                              pa.array(map(len, texts), pa.int64())], ["key", "url", "text", "n_chars"])

    work_root(pages.sparkSession)
    templates = deduce_templates(rows).checkpoint()
    if templates.count() <= BROADCAST_HOSTS:
        templates = F.broadcast(templates)
    return (rows.join(templates, "host", "left").select("key", "url", "page", "fixed")
            .mapInArrow(extract, f"key {kind}, url string, text string, n_chars long")
            .withColumnsRenamed({"key": key, "url": url}))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every crawled page."""
    return extract_pages(read_table(spark, folder, "pages"))
