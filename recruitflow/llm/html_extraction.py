"""Extract each page's main text, guided by what works on its whole host.

Every page scores its containers by the running text they hold.  Per host, pages vote
on the generalised path (tags and classes, numbers masked) of their best container,
and every page is then read again at the winning path.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from recruitflow.llm.spans import slices
from recruitflow.llm.tables import keyed_texts, read, stored

#: Comments, declarations and tags.  A tag cut off by the page's end counts as one.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z))*)(?:>|\Z)", re.S)
_NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_RAW = {name: re.compile(rf"</{name}\b[^>]*(?:>|\Z)", re.I) for name in
        ("script", "style", "textarea", "title", "noscript", "template", "iframe", "svg")}
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo big cite code del dfn em font i ins kbd label mark q s samp small "
                    "span strike strong sub sup time tt u var wbr".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_WORD_LIKE = re.compile(r"\w")
_CONTAINERS = frozenset("article blockquote body center div main section table tbody td tr".split())
#: Elements that never hold an article's text.
_DROPPED = frozenset("head nav footer aside form button select dialog menu object canvas audio video".split())
#: Class, id and role words of parts around an article, ...
_AROUND = frozenset(
    "ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs "
    "complementary consent contentinfo cookie cookies disqus footer gdpr login menu "
    "modal nav navbar navigation newsletter notice notices popup promo promoted recommended related "
    "respond search share sharing sidebar signup skip social sponsor sponsored subscribe "
    "subscription teaser toolbar widget".split())
#: ... of readers' comments, whatever word stands before them, ...
_COMMENTS = frozenset("comment comments replies reply".split())
#: ... and of a page's head, which in an article is the article's own.
_HEAD = frozenset("header masthead".split())
#: Words that may stand beside those above without changing what they name.
_QUALIFIERS = frozenset(
    "area bar bottom box button buttons container desktop first global icons inner item items last left link "
    "links list main mobile module outer page panel posts primary right row secondary section site slot sticky "
    "top unit user users wrap wrapper".split())
#: Words of names that tell how a page is laid out, such as "has-sidebar" or "no-comments".
_FLAGS = frozenset("has have hide is no not with without".split())
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _names_surroundings(name: str, within: bool) -> bool:
    words = [word.lower() for word in _WORD.findall(name)]
    if not words or not _FLAGS.isdisjoint(words):
        return False
    around = _AROUND | _COMMENTS if within else _AROUND | _COMMENTS | _HEAD
    return words[-1] in _COMMENTS or not around.isdisjoint(words) and around | _QUALIFIERS >= set(words)


class _Element:
    __slots__ = ("tag", "main", "path", "parent", "container", "article", "link", "around", "read", "headed", "title",
                 "score", "own", "size")

    def __init__(self, tag: str, attributes: str, parent: _Element | None):
        self.tag, self.parent, self.read = tag, parent, True
        self.score, self.own, self.size = 0.0, 0, 0
        self.headed = self.title = False
        names = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _NAMES.finditer(attributes)}
        self.main = tag == "main" or names.get("role") == "main" and tag in _CONTAINERS
        #: The article or main element that this is in, or is.
        self.article = self if tag == "article" or self.main else parent.article if parent else None
        self.around = tag not in ("html", "body") and not self.main and any(
            _names_surroundings(name, self.article is not None or tag in _HEADINGS)
            for value in names.values() for name in value.split())
        self.link = tag == "a" or bool(parent and parent.link)
        self.path = parent.path if parent else "/html"
        self.container = parent.container if parent else self
        if tag in _CONTAINERS:
            kinds = sorted(re.sub(r"\d+", "0", kind) for kind in names.get("class", "").split())
            self.path += f"/{tag}" + "".join(f".{kind}" for kind in kinds)
            self.container = self

    def settle(self) -> None:
        """Decide whether this is read, once its parent is settled."""
        kept = self.tag not in _DROPPED and (self.tag != "header" or self.article is not None)
        self.read = kept and not self.around and (self.parent is None or self.parent.read)


def text_parts(html: str) -> list[tuple[_Element, str]]:
    """The page's text in order, each piece with its element; a block's edge is a space.

    Parts around the article are left out.  An element that is only named after one is
    read after all if it holds the page's main element or headline.
    """
    root = _Element("html", "", None)
    stack, elements, parts, place = [root], [root], [], 0

    def add(text: str) -> None:
        if text:
            parts.append((stack[-1], text))

    while found := _MARKUP.search(html, place):
        add(unescape(html[place:found.start()]))
        place = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if tag not in _INLINE:
            add(" ")
        if found[1]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    break
            if tag not in _INLINE:
                add(" ")
        elif tag in _RAW:
            end = _RAW[tag].search(html, place)
            place = end.end() if end else len(html)
        elif tag not in _VOID:
            # A new block ends an open paragraph, and an item ends the one before it.
            ends = {"li": ("li",), "td": ("td",), "tr": ("tr", "td")}.get(tag, ()) + (
                ("p",) if tag not in _INLINE else ())
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag in ends:
                    del stack[depth:]
                    break
                if stack[depth].tag in _CONTAINERS or stack[depth].tag in ("ul", "ol"):
                    break
            stack.append(_Element(tag, found[3], stack[-1]))
            elements.append(stack[-1])
            if tag in _HEADINGS:
                stack[-1].container.title |= tag == "h1"
                for holder in stack:
                    holder.headed = True
                    holder.around &= tag != "h1"
            elif stack[-1].main:
                for holder in stack:
                    holder.around = False
    add(unescape(html[place:]))
    for element in elements:  # parents come first
        element.settle()
    parts = [(element, text) for element, text in parts if element.read]
    for element, text in parts:
        if not element.link and _WORD_LIKE.search(text):
            element.container.own += len(text.strip())
    return parts


def _whole(container: _Element) -> _Element:
    """The article that ``container`` belongs to.

    That is the outermost article element around it, or else the main element.  On pages
    without either, a parent with running text of its own belongs to the article, and so
    does a parent with the headline that an article lacks.
    """
    article = container.article
    while article and (outer := article.parent and article.parent.article) and (not outer.main or article.main):
        article = outer
    container = article or container
    while container.parent and not container.main:
        outer = container.parent.container
        if not (outer.title and not container.headed if article else outer.own):
            break
        container = outer
    return container


def best_path(parts: list[tuple[_Element, str]]) -> str:
    """The path of the page's article.

    It is around the container with most text outside links, where parents count a
    container's text by half, unless an article or main element elsewhere holds more.
    """
    scored: dict[int, _Element] = {}
    articles: dict[int, _Element] = {}
    for element, text in parts:
        size, container = len(text.strip()), element.container
        if not size:
            continue
        if element.article:
            articles[id(element.article)] = element.article
            element.article.size += size
        points = -float(size) if element.link else float(size)
        for _ in range(3):
            scored[id(container)] = container
            container.score += points
            points /= 2
            if container.parent is None:
                break
            container = container.parent.container
    best = max(scored.values(), key=lambda c: (c.score, len(c.path)), default=None)
    largest = max(articles.values(), key=lambda a: a.size, default=None)
    if largest and (best.score <= 0 or not best.article and largest.size >= best.score):
        best = largest
    return _whole(best).path if best and (best.score > 0 or best is largest) else ""


def _is_at(path: str, outer: str) -> bool:
    return path == outer or path.startswith(outer + "/")


def text_at(parts: list[tuple[_Element, str]], path: str) -> str:
    """The whole article at ``path``, white space as single spaces."""
    paths = {path}
    for container in {id(element.container): element.container for element, _ in parts}.values():
        if _is_at(container.path, path):
            while container.path != path:
                container = container.parent.container
            paths.add(_whole(container).path)
    return " ".join("".join(text for element, text in parts
                            if any(_is_at(element.path, each) for each in paths)).split())


def _vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        found = [best_path(text_parts(html or "")) for html in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("host"), pa.array(found, pa.string())], names=["host", "path"])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        texts = []
        for html, path in zip(batch.column("text").to_pylist(), batch.column("path").to_pylist()):
            parts = text_parts(html or "")
            text = text_at(parts, path) if path else ""
            if not text and (own := best_path(parts)):
                text = text_at(parts, own)
            texts.append(text)
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())],
                                         names=["row", "main_text"])


def extract_main_text(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``row`` (a struct of all input columns but the html) and ``main_text``, for every row.

    The text has no menus, headers, footers, sidebars, notices, adverts, forms or
    comments, character references are decoded, and white space is single spaces.  A page
    without the host's winning container is read at its own best one; a page without
    text, or a null one, gives an empty string.  Pages without a host stand alone.
    """
    host = F.lower(F.regexp_extract(F.col(f"row.`{url}`"), r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1))
    texts = keyed_texts(pages, html).select("row", "text", F.nullif(host, F.lit("")).alias("host"))
    votes = (texts.where("host is not null").select("host", "text").mapInArrow(_vote, "host string, path string")
             .where("path <> ''").groupBy("host", "path").count())
    winners = stored(votes.groupBy("host").agg(F.max(F.struct("count", "path")).alias("best"))
                     .select("host", "best.path"), "winning-paths")
    schema = StructType([texts.schema["row"], StructField("main_text", StringType())])
    return (texts.join(winners, "host", "left").select("row", "text", "path")
            .mapInArrow(_extract, schema))


def html_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page, and its length."""
    found = extract_main_text(read(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("row.page_id", "row.url", F.col("main_text").alias("text"),
                        F.length("main_text").cast("long").alias("n_chars"))
