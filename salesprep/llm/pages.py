"""The main text of web pages, without what a site repeats on its pages.

Every page is read into its elements, and each subtree is hashed. Spark counts on
how many different pages of a host a subtree recurs: what a good part of them
share is the site's template and is deleted. Menus, footers and other short boxes
around the story are hashed by their structure (tags and names, not words), as
their words differ from page to page; other subtrees by all they hold. Prose
(headings, paragraphs, quotations, lists, tables, code) and what stands around it
is the author's and is kept even if other pages repeat it; outside an article,
what consists mostly of links is not prose. Copies of a whole page count as one.

Sites with few pages have nothing to count, so elements whose tag, role or class
names them as menus, adverts, forms, comments and the like go as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesprep.llm.common import saved, table, text_slices

TEMPLATE_PAGES = 5  # different pages of a host, at least, that share a part of its template
TEMPLATE_SHARE = 0.25  # and their least share of the host's different pages
BROADCAST_PARTS = 1_000_000  # template parts of all hosts whose hashes may go to every task
BOX_LETTERS = 300  # most text of a box that is known by its structure, if it isn't a menu
DEEPEST = 512  # open elements beyond which those within a line are not told apart

# Elements whose text is never shown as text of the page.
LEFT_OUT = set("button canvas head iframe input noscript object script select style svg template textarea title".split())
# Elements that stand around main text; a header does too, outside an article.
AROUND = set("aside dialog footer menu nav".split())
# Classes, ids and roles that name such elements, alone or with words for a place or a box.
NAMED = set(
    "ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies disclaimer disqus footer form login menu modal nav navbar navigation newsletter notice "
    "pagination popup promo promoted promotion related respond share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar widget".split()
)
BOX = set(
    "area bar block body bottom box button buttons container content desktop fixed global group header icon icons inner "
    "item items left link links list main mobile outer page panel post posts primary reader readers right row secondary section site "
    "slot sticky text thread title top unit user users visitor visitors wrap wrapper".split()
)
MAIN = {"article", "main"}
PROSE = set("h1 h2 h3 h4 h5 h6 p blockquote pre ul ol dl table figure".split())
NEVER_NAMED = MAIN | set("html body h1 h2 h3 h4 h5 h6 p blockquote pre".split())  # whatever their class
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements within a line of text; all others begin and end a block.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
# A start tag that ends an open element, and where the search for that element stops.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}}
CLOSES |= {"th": {"td", "th"}, "option": {"option"}}
# What may stand in a head; anything else ends it, as its end tag can be left out.
IN_HEAD = set("base basefont bgsound link meta noframes noscript script style template title".split())
HOLDERS = set("ul ol dl table tr article main section div body html".split())
NO_TEMPLATE = MAIN | INLINE | {"html", "body"}
SPACE = re.compile(r"\s+")
WORD = re.compile(r"[^\W\d_]+")
DIGITS = re.compile(r"\d+")


def named_away(names: str) -> bool:
    """Whether one of the names is that of a menu, an advert or the like.

    Every word of it counts: "cookie-bar" is one, "with-sidebar" and
    "category-social" are not.
    """
    for name in names.lower().split():
        words = set(WORD.findall(name))
        if words & NAMED and words <= NAMED | BOX:
            return True
    return False


class Element:
    """An element and the blocks it holds, as numbers of the page's blocks."""

    __slots__ = (
        "tag", "left_out", "around", "named", "digest", "shape", "last_shape", "first", "last",
        "in_main", "in_prose", "in_link", "letters", "linked", "has_prose",
    )

    def __init__(self, tag: str, parent: Element | None, left_out: bool, around: bool, named: bool, names: str, first: int):
        self.tag, self.around, self.named, self.first, self.last = tag, around, named, first, first
        self.left_out = left_out or bool(parent and parent.left_out)
        self.in_main = tag in MAIN or bool(parent and parent.in_main)
        self.in_prose = tag in PROSE or bool(parent and parent.in_prose)
        self.in_link = tag == "a" or bool(parent and parent.in_link)
        self.letters = self.linked = 0  # of the text inside, and of its links
        self.has_prose = False
        self.digest = xxhash.xxh64(tag)
        self.shape = xxhash.xxh64(f"{tag} {DIGITS.sub('', names)}", seed=1)
        self.last_shape = b""  # of the last element inside

    def add(self, child: Element) -> None:
        """Take in an element that has ended."""
        self.digest.update(child.digest.digest())
        self.letters += child.letters
        self.linked += child.linked
        self.has_prose |= child.has_prose and not child.around
        if not child.in_main and (child.tag == "a" or child.tag not in INLINE):
            shape = child.shape.digest()
            if shape != self.last_shape:  # menus have the same structure however many items they hold
                self.shape.update(shape)
                self.last_shape = shape

    def is_menu(self) -> bool:
        """Whether most of the text is links, outside an article."""
        return not self.in_main and 2 * self.linked > self.letters


class Page(HTMLParser):
    """Reads a page into ``elements`` and ``blocks`` of text.

    Without ``by_name`` no menu, footer or the like goes by its tag or names.
    """

    def __init__(self, html: str, by_name: bool = True):
        super().__init__(convert_charrefs=True)
        self.by_name = by_name
        self.open = [Element("", None, False, False, False, "", 0)]
        self.elements: list[Element] = []
        self.blocks: list[tuple[bool, str]] = []  # inside an article or main; text
        self.line: list[str] = []
        self.feed(html)
        self.close()
        self._end(0)
        self.away = self._named_blocks() if by_name else set()
        self.boxes = self._boxes()

    def _finish_block(self) -> None:
        text = SPACE.sub(" ", "".join(self.line)).strip()
        self.line = []
        if text:
            self.blocks.append((self.open[-1].in_main, text))

    def _end(self, depth: int) -> None:
        """Close all open elements from ``depth`` on."""
        if any(e.tag not in INLINE for e in self.open[depth:]):
            self._finish_block()
        while len(self.open) > depth:
            element = self.open.pop()
            element.last = len(self.blocks)
            element.has_prose |= element.tag in PROSE | MAIN and element.letters > 0 and not element.is_menu()
            if self.open:
                self.open[-1].add(element)
                self.elements.append(element)

    def _end_head(self) -> None:
        for depth, element in enumerate(self.open):
            if element.tag == "head":
                self._end(depth)
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or (self.open[-1].tag == "head" and tag not in IN_HEAD):
            self._end_head()
        if tag not in INLINE:
            self._finish_block()
            ends = CLOSES.get(tag, {"p"})
            for depth in range(len(self.open) - 1, 0, -1):
                if self.open[depth].tag in ends:
                    self._end(depth)
                    break
                if self.open[depth].tag in HOLDERS:
                    break
        if tag in VOID:
            if tag in ("br", "hr"):
                self.line.append(" ")
            return
        names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        parent = self.open[-1]
        named = tag == "form" or (tag not in NEVER_NAMED and named_away(names))
        around = tag in AROUND or (tag == "header" and not parent.in_main)
        hidden = any(name == "hidden" for name, _ in attrs)
        left_out = tag in LEFT_OUT or (self.by_name and named and tag in INLINE) or hidden
        if left_out or tag not in INLINE or len(self.open) < DEEPEST:
            self.open.append(Element(tag, parent, left_out, around, named, names, len(self.blocks)))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # a slash at the end of a start tag means nothing in HTML

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                self._end(depth)
                return
            if self.open[depth].tag in HOLDERS and tag in INLINE | {"p"}:
                return

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and not data.isspace():
            self._end_head()
        self.open[-1].digest.update(data.encode("utf-8", "replace"))
        if not self.open[-1].left_out:
            self.line.append(data)
            letters = len(data.strip())
            self.open[-1].letters += letters
            self.open[-1].linked += letters * self.open[-1].in_link

    def _length(self, blocks: Iterable[int]) -> int:
        return sum(len(self.blocks[i][1]) for i in blocks)

    def _largest_main(self, dropped: set[int]) -> tuple[int, Element | None]:
        """The article or main with the most text outside ``dropped``, and how much it has."""
        found: tuple[int, Element | None] = (0, None)
        for e in self.elements:
            if e.tag in MAIN:
                length = self._length(i for i in range(e.first, e.last) if i not in dropped)
                if length > found[0]:
                    found = length, e
        return found

    def _named_blocks(self) -> set[int]:
        """Blocks in elements that their tags or names leave out.

        An element around the page's article stays whatever its name. That is
        the longest article, if all text outside named elements is shorter. Forms
        go as well, but for one around most of the page, as some sites have it.
        """
        around = {i for e in self.elements if e.around for i in range(e.first, e.last)}
        rest = [i for i in range(len(self.blocks)) if i not in around]
        whole = self._length(rest)
        named = [
            e for e in self.elements
            if e.named and e.last > e.first
            and not (e.tag == "form" and e.has_prose and 2 * self._length(i for i in rest if e.first <= i < e.last) > whole)
        ]
        away = {i for e in named for i in range(e.first, e.last)}
        length, article = self._largest_main(around) if away else (0, None)
        if article and length > self._length(i for i in rest if i not in away):
            named = [e for e in named if not (e.first <= article.first and article.last <= e.last)]
            away = {i for e in named for i in range(e.first, e.last)}
        return away | around

    def own_text(self) -> str:
        """All text but that of named elements, to tell pages apart."""
        return "\n".join(t for i, (_, t) in enumerate(self.blocks) if i not in self.away)

    def _boxes(self) -> list[tuple[int, Element]]:
        """Menus, and short boxes before or after all prose: the outermost of each.

        The hash before each stands for its structure and its side of the prose.
        """
        prose = [e for e in self.elements if e.has_prose and e.tag in PROSE | MAIN and not e.around]
        start = min((e.first for e in prose), default=0)
        end = max((e.last for e in prose), default=len(self.blocks))
        found: list[tuple[int, Element]] = []
        first = len(self.blocks)
        for e in reversed(self.elements):  # an element comes before those inside it
            if e.last > first or e.last == e.first or e.has_prose or e.in_main or e.tag in NO_TEMPLATE:
                continue
            if e.is_menu() or (e.letters <= BOX_LETTERS and (e.last <= start or e.first >= end)):
                e.shape.update("before" if e.last <= start else "after" if e.first >= end else "between")
                found.append((e.shape.intdigest() - (1 << 63), e))
                first = e.first
        return found

    def candidates(self) -> set[int]:
        """Hashes of the subtrees that would be template if the site repeats them."""
        whole = {
            e.digest.intdigest() - (1 << 63)
            for e in self.elements
            if e.tag not in NO_TEMPLATE
            and not e.has_prose
            and (e.is_menu() or not e.in_prose)
            and any(i not in self.away for i in range(e.first, e.last))
        }
        return whole | {shape for shape, _ in self.boxes}

    def _template_blocks(self, template: Iterable[int]) -> set[int]:
        """Blocks in subtrees of the site's template.

        Those known by their structure alone go only if they are shorter than what
        stays, as a page may consist of links or of one short text in a box.
        """
        known = set(template)
        if not known:
            return set()
        same = [e for e in self.elements if e.digest.intdigest() - (1 << 63) in known]
        dropped = {i for e in same for i in range(e.first, e.last)}
        alike = [e for shape, e in self.boxes if shape in known]
        boxes = {i for e in alike for i in range(e.first, e.last)} - dropped
        gone = dropped | self.away | boxes
        stays = (i for i in range(len(self.blocks)) if i not in gone)
        return dropped | boxes if self._length(boxes - self.away) < self._length(stays) else dropped

    def text(self, template: Iterable[int] = ()) -> str:
        """The blocks that are left, those in articles alone if one is longer than all text outside.

        Otherwise the story may stand outside, with articles as teasers around it.
        """
        dropped = self._template_blocks(template) | self.away
        left = [i for i in range(len(self.blocks)) if i not in dropped]
        inside = [i for i in left if self.blocks[i][0]]
        if self._largest_main(dropped)[0] > self._length(left) - self._length(inside):
            left = inside
        return "\n\n".join(self.blocks[i][1] for i in left)


def host(url: str) -> Column:
    """The host of an address, in lower case; empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1))


def _parts(pages: DataFrame, key: str, url: str, html: str, by_name: bool) -> DataFrame:
    """Page, host, hash of the page's text, and the hash of each part that may be template.

    Every page with text also has a row without a part, so that pages can be counted.
    """
    schema = T.StructType(
        [pages.schema[key], *T._parse_datatype_string("host string, content long, part long")]
    )

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            out: list[list] = [[], [], [], []]
            for value, site, source in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                page = Page(source or "", by_name)
                if page.blocks:
                    parts = [None, *page.candidates()]
                    content = xxhash.xxh64_intdigest(page.own_text()) - (1 << 63)
                    for column, values in zip(out, ([value], [site], [content], parts), strict=True):
                        column += values if values is parts else values * len(parts)
            types = [batch.schema.field(0).type, pa.string(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(out, types, strict=True)], names=schema.names)

    return pages.select(key, host(url).alias("host"), F.col(html).alias("html")).mapInArrow(read, schema)


def _template(parts: DataFrame) -> DataFrame:
    """Host and hash of the subtrees that a good part of the host's different pages share."""
    different = parts.select("host", "part", "content").distinct().groupBy("host", "part").count()
    different = saved(different.where(F.col("part").isNull() | (F.col("count") >= TEMPLATE_PAGES)))
    least = different.where("part is null").select("host", (F.col("count") * TEMPLATE_SHARE).alias("least"))
    shared = different.where("part is not null").join(least, "host")
    return saved(shared.where(F.col("count") >= F.col("least")).select("host", "part"))


def main_text(
    pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html", by_name: bool = True
) -> DataFrame:
    """The main text of every page.

    Returns ``key``, ``url`` and ``text``: blocks in page order with an empty
    line between them, white space inside a block made one space. NULL, empty
    and textless pages give an empty text. Pages without a host share one.
    Equal rows stay; an empty table gives no rows. Without ``by_name`` only what
    the pages of a site share is deleted, whatever its tags and names.
    """
    parts = saved(_parts(pages, key, url, html, by_name))
    template = _template(parts)
    read = pages.select(key, F.col(url).alias("url"), F.col(html).alias("html"), host(url).alias("host"))
    if template.count() <= BROADCAST_PARTS:
        of_host = template.groupBy("host").agg(F.collect_set("part").alias("__template"))
        read = read.join(F.broadcast(of_host), "host", "left")
    else:  # joined by page, as one host may have a good part of all pages
        marked = parts.join(template, ["host", "part"]).groupBy(key).agg(F.collect_set("part").alias("__template"))
        read = read.join(marked, key, "left")
    schema = T.StructType([pages.schema[key], T.StructField("url", T.StringType()), T.StructField("text", T.StringType())])

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            sources = zip(batch.column("html").to_pylist(), batch.column("__template").to_pylist(), strict=True)
            texts = pa.array([Page(source or "", by_name).text(parts or ()) for source, parts in sources], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(key), batch.column("url"), texts], names=schema.names)

    return read.select(key, "url", "html", "__template").mapInArrow(extract, schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page of the folder and its length in characters."""
    return main_text(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
