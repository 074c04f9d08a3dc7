"""Main text of web pages by wrapper induction.

Pages of one host are made from one layout.  Each page is aligned with a reference
page of its host by simple tree matching, which pairs the children of equal elements
in order.  Spark then counts, over all pages of the host, in how many different
articles the same text stands at the same place.  Text that most of them have is
template; what varies fills the template's slots, and a page's article is the text in
its slots.  An article that many pages share is no template, however often it occurs.

Elements that can't hold the article, such as menus, forms and scripts, are left out
first.  A page that marks its article or main part is read only there.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructField, StructType
from xxhash import xxh64_intdigest

from labourlens.llm.batches import add_columns, written

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup "
    "time tt u var wbr".split()
)
#: Left out, but what stands before and after them is one text.
_WITHIN_TEXT = _INLINE | frozenset("script style noscript template button select option textarea input object svg canvas".split())
#: Elements that never hold article text.
_OTHER_ELEMENTS = frozenset(
    "head script style noscript template nav header footer aside form button select textarea input iframe object svg canvas menu dialog".split()
)
_OTHER_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu menubar toolbar".split())
#: Words in class and id names of page parts that aren't the article.
_OTHER_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner nav navbar navigation menu breadcrumb breadcrumbs sidebar "
    "aside footer header masthead cookie cookies consent gdpr notice newsletter subscribe signup popup modal overlay comment comments reply "
    "replies disqus share sharing social related recommended widget pagination pager toolbar login search".split()
)
#: Of these, the parts that readers write, which can hold articles of their own.
_READERS_NAMES = frozenset("comment comments reply replies disqus".split())
_MAIN = frozenset("html body main article".split())
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: An element's start closes these open ones, up to the nearest of the second set.
_CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"})}
_CLOSES |= {"tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
_ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()
)


#: Why an element's text may not belong to the article: for its name alone, or for what it is.
_NAMED, _OTHER = 1, 2


class Page(HTMLParser):
    """A page's elements in page order, and its texts with the element that each stands in.

    Element 0 is the page itself.  What the page leaves open is closed as
    browsers do.  Where a block begins or ends, ``texts`` has a space of element -1.
    """

    def __init__(self, html: str | None) -> None:
        super().__init__(convert_charrefs=True)
        self.tags, self.labels, self.parents, self.doubts = [""], [""], [0], [0]
        self.texts: list[tuple[int, str]] = []
        self._open = [0]
        self.feed(html or "")
        self.close()

    def _space(self) -> None:
        if self.texts and self.texts[-1][0] >= 0:
            self.texts.append((-1, " "))

    def _end(self, depth: int) -> None:
        if not all(self.tags[e] in _WITHIN_TEXT for e in self._open[depth:]):
            self._space()
        del self._open[depth:]

    def _close(self, tags: set[str], within: set[str] | frozenset[str]) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            tag = self.tags[self._open[depth]]
            if tag in within:
                return
            if tag in tags:
                self._end(depth)
                if tags == {"p"}:
                    return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _CLOSES:
            self._close(*_CLOSES[tag])
        if tag in _ENDS_PARAGRAPH:
            self._close({"p"}, _ENDS_PARAGRAPH - {"p"})
        named = {k: v or "" for k, v in attrs}
        names = {w.lower() for k in ("class", "id") for w in _NAME_WORD.findall(named.get(k, ""))} if tag not in _MAIN else set()
        other = tag in _OTHER_ELEMENTS or "hidden" in named or named.get("aria-hidden") == "true" or bool(names & _READERS_NAMES)
        other = other or tag not in _MAIN and named.get("role") in _OTHER_ROLES
        self.parents.append(self._open[-1])
        self.tags.append(tag)
        self.labels.append(f"{tag}.{named.get('class', '')}")
        self.doubts.append(_OTHER if other else _NAMED if names & _OTHER_NAMES else 0)
        if tag not in _WITHIN_TEXT:
            self._space()
        if tag not in _VOID:
            self._open.append(len(self.tags) - 1)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # the slash means nothing in HTML

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            if self.tags[self._open[depth]] == tag:
                self._end(depth)
                return

    def handle_data(self, data: str) -> None:
        self.texts.append((self._open[-1], data))

    def layout(self) -> list[int]:
        """The elements without their texts: each one's parent and a hash of its tag and class."""
        hashes = {label: _hash(label) for label in set(self.labels)}
        return [n for parent, label in zip(self.parents, self.labels) for n in (parent, hashes[label])]


def _hash(text: str) -> int:
    return xxh64_intdigest(text.encode("utf-8", "surrogatepass")) - (1 << 63)


class Tree:
    """A layout with each element's children, number of elements and shape; equal subtrees have equal shapes."""

    def __init__(self, layout: list[int]) -> None:
        parents, self.labels = layout[::2], layout[1::2]
        self.children: list[list[int]] = [[] for _ in parents]
        for element in range(1, len(parents)):
            self.children[parents[element]].append(element)
        self.sizes, self.shapes = [1] * len(parents), [0] * len(parents)
        for element in range(len(parents) - 1, -1, -1):
            below = self.children[element]
            self.sizes[element] += sum(self.sizes[c] for c in below)
            self.shapes[element] = hash((self.labels[element], *(self.shapes[c] for c in below)))


def align(reference: Tree, tree: Tree) -> dict[int, int]:
    """Elements of ``tree`` with the element of ``reference`` that each matches.

    The roots match.  The children of matching elements are paired in order, only
    with equals in tag and class, for the greatest weight: a pair of equal
    subtrees weighs all its elements, any other pair one.
    """
    matches, left = {0: 0}, [(0, 0)]
    while left:
        x, y = left.pop()
        for pair in _pair_children(reference, tree, reference.children[x], tree.children[y]):
            matches[pair[1]] = pair[0]
            left.append(pair)
    return matches


def _pair_children(reference: Tree, tree: Tree, xs: list[int], ys: list[int]) -> list[tuple[int, int]]:
    # Equal subtrees at either end can always be paired, so long lists of equal rows need no search.
    start, stop = 0, min(len(xs), len(ys))
    while start < stop and reference.shapes[xs[start]] == tree.shapes[ys[start]]:
        start += 1
    end = 0
    while end < stop - start and reference.shapes[xs[-1 - end]] == tree.shapes[ys[-1 - end]]:
        end += 1
    pairs = list(zip(xs[:start], ys[:start])) + list(zip(xs[len(xs) - end :], ys[len(ys) - end :]))
    xs, ys = xs[start : len(xs) - end], ys[start : len(ys) - end]
    if not xs or not ys:
        return pairs
    labels, shapes = np.array([tree.labels[y] for y in ys]), np.array([tree.shapes[y] for y in ys])
    best = np.zeros(len(ys) + 1, np.int64)
    skips: list[tuple[np.ndarray, np.ndarray]] = []
    for x in xs:
        weights = np.where(shapes == reference.shapes[x], reference.sizes[x], labels == reference.labels[x])
        row = np.zeros_like(best)
        np.maximum.accumulate(np.maximum(best[1:], best[:-1] + weights), out=row[1:])
        skips.append((np.packbits(row[1:] == best[1:]), np.packbits(row[1:] == row[:-1])))
        best = row
    i, j = len(xs) - 1, len(ys) - 1
    while i >= 0 and j >= 0:
        skip_x, skip_y = (bits[j >> 3] >> (7 - (j & 7)) & 1 for bits in skips[i])
        if skip_x:
            i -= 1
        elif skip_y:
            j -= 1
        else:
            pairs.append((xs[i], ys[j]))
            i, j = i - 1, j - 1
    return pairs


def _marked(page: Page) -> list[int]:
    """The elements that the page marks as its article or main part, the outermost ones, in page order.

    Parts that are left out for their name are searched only if there is none elsewhere.
    """
    for enter in (0, _NAMED):
        for tag in ("article", "main"):
            found, searched = [], [True] * len(page.tags)
            for element in range(1, len(page.tags)) if tag in page.tags else ():
                searched[element] = searched[page.parents[element]] and page.doubts[element] <= (_NAMED if page.tags[element] == tag else enter)
                if searched[element] and page.tags[element] == tag:
                    found.append(element)
                    searched[element] = False
            if found:
                return found
    return []


@dataclass
class Pieces:
    """Texts that may belong to a page's article, in page order.

    ``keys`` hash a text and its place in the host's layout; they are 0 for white
    space.  ``doubtful`` texts stand in a part that is named like something else but
    holds most of the page's text.  ``main`` tells articles apart: it hashes the text
    of the page's longest part and its main headings.
    """

    keys: list[int] = field(default_factory=list)
    doubtful: list[bool] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    main: int = 0


def read_pieces(html: str | None, reference: Tree | None = None) -> Pieces:
    """The texts of a page that aren't left out for what their elements are."""
    page = Page(html)
    count, parents, doubts = len(page.tags), page.parents, page.doubts
    own: dict[int, list[str]] = {}
    for element, text in page.texts:
        if element >= 0:
            own.setdefault(element, []).append(text)
    own_text = {element: " ".join(" ".join(texts).split()) for element, texts in own.items()}

    marked = set(_marked(page))
    kept, linked, last = [not marked] * count, [False] * count, list(range(count))
    for element in range(1, count):
        kept[element] = element in marked or kept[parents[element]] and doubts[element] < (_NAMED if marked else _OTHER)
        linked[element] = linked[parents[element]] or page.tags[element] == "a"
    sizes = [len(own_text.get(e, "")) if kept[e] and not linked[e] else 0 for e in range(count)]
    for element in range(count - 1, 0, -1):
        sizes[parents[element]] += sizes[element]
        last[parents[element]] = max(last[parents[element]], last[element])

    doubtful, main = [False] * count, 0
    for element in range(1, count):
        most = 2 * sizes[element] > sizes[0]
        if not marked:
            kept[element] = kept[element] and kept[parents[element]] and (most or doubts[element] < _NAMED)
            doubtful[element] = doubtful[parents[element]] or doubts[element] == _NAMED
        if most and parents[element] == main:
            main = element

    places = align(reference, Tree(page.layout())) if reference else {0: 0}
    for element in range(1, count):
        if element not in places:  # the reference has no such element: name it by the way to it
            places[element] = _hash(f"{places[parents[element]]}/{page.labels[element]}")
    keys = {e: _hash(f"{places[e]}\n{text}") or 1 for e, text in own_text.items() if text and kept[e]}
    pieces = Pieces(main=_hash(" ".join(own_text[e] for e in sorted(keys) if main <= e <= last[main] or page.tags[e] == "h1")))
    for element, text in page.texts:
        if element < 0 or kept[element]:
            pieces.keys.append(keys.get(element, 0))
            pieces.doubtful.append(element >= 0 and doubtful[element])
            pieces.texts.append(text)
    return pieces


def article_text(html: str | None) -> str:
    """The article of a page whose host isn't known, so without a template."""
    pieces = read_pieces(html)
    return " ".join("".join(t for t, doubtful in zip(pieces.texts, pieces.doubtful) if not doubtful).split())


def host(url: Column) -> Column:
    """Host name in lower case; empty for a URL that is null or has none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]*)", 1), F.lit("")))


_PIECES = StructType(
    [StructField("key", LongType()), StructField("doubtful", BooleanType()), StructField("text", StringType())]
)


def _layouts(hosted: DataFrame, candidates: int) -> DataFrame:
    """The layout of a reference page for each host: of some pages picked by hash, a short one, but not the shortest."""
    part = F.pmod(F.xxhash64("html"), F.lit(candidates)).alias("part")
    picked = hosted.where("html IS NOT NULL").groupBy("site", part).agg(F.min_by("html", F.xxhash64("html")).alias("html"))
    by_length = F.array_sort(F.collect_list(F.struct(F.length("html").alias("length"), "html")))
    second = F.least(F.lit(2), F.size("pages"))
    reference = picked.groupBy("site").agg(by_length.alias("pages")).select("site", F.element_at("pages", second)["html"].alias("html"))

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([Page(html).layout() for html in batch.column("html").to_pylist()], pa.list_(pa.int64()))]

    return add_columns(reference, compute, StructType([StructField("layout", ArrayType(LongType()))]), "html").drop("html")


def _read_pages(batch: pa.RecordBatch) -> list[pa.Array]:
    """Columns ``main`` and ``pieces`` of the pages in ``batch``."""
    trees: dict[str, Tree | None] = {}
    mains, ends, keys, doubtful, texts = [], [0], [], [], []
    sites, layouts = batch.column("site").to_pylist(), batch.column("layout")
    for row, html in enumerate(batch.column("html").to_pylist()):
        if sites[row] not in trees:
            layout = layouts[row].as_py()
            trees[sites[row]] = Tree(layout) if layout else None
        page = read_pieces(html, trees[sites[row]])
        mains.append(page.main)
        keys += page.keys
        doubtful += page.doubtful
        texts += page.texts
        ends.append(len(keys))
    pieces = pa.StructArray.from_arrays([pa.array(keys, pa.int64()), pa.array(doubtful, pa.bool_()), pa.array(texts, pa.string())], _PIECES.names)
    return [pa.array(mains, pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pieces)]


def _templates(read: DataFrame, least: int) -> DataFrame:
    """Keys of the texts that belong to each host's template, for hosts with ``least`` different articles or more.

    More than half of a host's articles have each of them, so a template has at most
    twice as many texts as the host's average page.
    """
    keys = F.array_distinct(F.transform(F.filter("pieces", lambda p: p["key"] != 0), lambda p: p["key"]))
    articles = read.select("site", "main").distinct().groupBy("site").agg(F.count("*").alias("articles")).where(F.col("articles") >= least)
    holding = read.select("site", "main", F.explode(keys).alias("key")).distinct().groupBy("site", "key").agg(F.count("*").alias("holding"))
    shared = holding.where(F.col("holding") >= least).join(articles, "site").where("2 * holding > articles")
    return articles.select("site").join(shared.groupBy("site").agg(F.collect_list("key").alias("template")), "site", "left")


def extract_articles(pages: DataFrame, url: str = "url", html: str = "html", candidates: int = 6, least: int = 3) -> DataFrame:
    """``pages`` with ``text``, the article of each page, in place of the HTML.

    Null and empty pages have an empty text; pages without a host form a host of their
    own.  Every row is kept, repeated ones too, and so are all other columns; one called
    ``text`` is replaced.  ``candidates`` is the number of pages of a host among which
    its reference page is chosen.  A host with fewer than ``least`` different articles
    has no template.  Then parts named like something else, such as ``sidebar``, are left out;
    otherwise one that holds most of its page's text stays, without the template's text.
    """
    others = F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in pages.columns if c not in (html, "text")])
    hosted = pages.select(host(F.col(url)).alias("site"), F.col(html).alias("html"), others.alias("page"))
    layouts = written(_layouts(hosted, candidates), "page-layouts")
    fields = StructType([StructField("main", LongType()), StructField("pieces", ArrayType(_PIECES))])
    read = written(add_columns(hosted.join(layouts, "site", "left"), _read_pages, fields, "html").drop("html", "layout"), "page-pieces")

    templates = written(_templates(read, least).withColumn("known", F.lit(True)), "page-templates")
    template = F.coalesce("template", F.array().cast("array<bigint>"))
    slots = F.filter("pieces", lambda p: (~p["doubtful"] | F.col("known").isNotNull()) & ~F.array_contains(template, p["key"]))
    text = F.array_join(F.transform(slots, lambda p: p["text"]), "")
    text = F.trim(F.regexp_replace(text, r"(?U)[\s\x1c-\x1f]+", " "))
    kept = [F.col(f"page.`{c}`") for c in pages.columns if c not in (html, "text")]
    # In two steps: a page's own column called "template" must not stand in for the host's.
    return read.join(templates, "site", "left").select("page", text.alias("text")).select(*kept, "text")
