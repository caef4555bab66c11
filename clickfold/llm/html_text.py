"""Main text of web pages, without the templates around it.

Pages of one site repeat the same menus, notices and footers. Every element of
a page is hashed with all it holds, Spark counts the hashes per host, and
elements that recur on a large part of a host's pages are deleted. Parts whose
tag or class already says that they are not the article go first.
"""

from __future__ import annotations

import hashlib
import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfold.llm.url_filters import host_of

# Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements that never hold article text.
NOT_TEXT = {"head", "title", "script", "style", "noscript", "template", "nav", "header", "footer", "aside", "form", "button", "select",
            "textarea", "iframe", "svg", "object", "canvas", "dialog", "menu"}
# Elements inside a line of text.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q",
          "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var"}
# Elements that an open paragraph ends before.
ENDS_P = {"address", "article", "aside", "blockquote", "details", "div", "dl", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2",
          "h3", "h4", "h5", "h6", "header", "hr", "main", "menu", "nav", "ol", "p", "pre", "section", "table", "ul"}
# Elements that part the text around them. All others, such as images, scripts and <wbr>, add no space.
BLOCK = ENDS_P | {"html", "body", "br", "caption", "center", "dd", "dir", "dt", "legend", "li", "option", "summary", "table", "tbody", "td", "tfoot",
                  "th", "thead", "tr"}
# Elements of prose; inside an article they are content however often they recur.
PROSE = INLINE | {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "li", "dl", "dt", "dd", "blockquote", "pre", "table", "thead", "tbody",
                  "tr", "td", "th", "caption", "figure", "figcaption"}
# Words in a class, id or role that mark a part as no article text.
MARKS = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
         "cookie", "cookies", "disqus", "footer", "header", "masthead", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "notices",
         "popup", "promo", "related", "replies", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
         "contentinfo", "complementary", "search"}


class Element:
    __slots__ = ("tag", "marked", "named", "parts", "digest")

    def __init__(self, tag: str, marked: bool = False, named: bool = False):
        self.tag, self.marked, self.named, self.parts, self.digest = tag, marked, named, [], b""


class TreeBuilder(HTMLParser):
    """A tree of elements and texts; end tags that are missing or misplaced do no harm."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("html")
        self.open = [self.root]

    def handle_starttag(self, tag, attrs):
        if tag in ENDS_P:
            self.end("p", {"article", "blockquote", "body", "div", "li", "main", "section", "td", "th"})
        elif tag == "li":
            self.end("li", {"ul", "ol", "menu"})
        elif tag in ("td", "th", "tr"):
            for name in {"td", "th", tag}:
                self.end(name, {"table"})
        elif tag in ("dt", "dd"):
            for name in ("dt", "dd"):
                self.end(name, {"dl"})
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower()
        whole = " ".join(v for k, v in attrs if v and k in ("class", "role")).lower().split()
        element = Element(tag, bool(names) and not MARKS.isdisjoint(re.split(r"[\s_-]+", names)), not MARKS.isdisjoint(whole))
        self.open[-1].parts.append(element)
        if tag not in VOID:
            self.open.append(element)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag not in ("p", "div", "span"):
            self.open.pop()

    def handle_endtag(self, tag):
        self.end(tag, set())

    def end(self, tag: str, within: set[str]):
        """End the innermost open ``tag``, unless one of ``within`` was opened inside it."""
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag == tag:
                del self.open[at:]
                return
            if self.open[at].tag in within:
                return

    def handle_data(self, data):
        self.open[-1].parts.append(data)


def parse(html: str | None) -> Element:
    """The page as a tree, with the hash of its subtree on every element."""
    builder = TreeBuilder()
    builder.feed(html or "")
    HTMLParser.close(builder)
    order = [builder.root]
    for element in order:
        order += [x for x in element.parts if isinstance(x, Element)]
    for element in reversed(order):
        digest = hashlib.blake2b(element.tag.encode(), digest_size=8)
        for x in element.parts:
            digest.update(x.digest if isinstance(x, Element) else " ".join(x.split()).encode("utf-8", "surrogatepass"))
        element.digest = digest.digest()
    return builder.root


def is_noise(element: Element, inside: bool = False) -> bool:
    """Whether tag or names say that this is no article text. Inside an article, ids and
    parts of names tell what the text is about, so only a whole class or role counts,
    and headings and parts of a line always stay."""
    if element.tag in NOT_TEXT:
        return True
    if inside:
        return element.named and element.tag not in INLINE | {"article", "main", "h1", "h2", "h3", "h4", "h5", "h6"}
    return element.marked and element.tag not in ("html", "body", "article", "main")


def article_of(root: Element) -> list[Element]:
    """The outermost article or main elements outside menus and the like; without one, the whole page."""
    for wanted in ("article", "main"):
        found, left = [], [root]
        while left:
            element = left.pop()
            if is_noise(element):
                continue
            if element.tag == wanted:
                found.append(element)
            else:
                left += [x for x in reversed(element.parts) if isinstance(x, Element)]
        if found:
            return found
    return [root]


def candidates(root: Element) -> set[int]:
    """Hashes of the subtrees that may be part of a template: those holding
    text, but no plain prose of an article."""
    found, left = set(), [(x, x.tag != "html") for x in article_of(root)]
    while left:
        element, inside = left.pop()
        if is_noise(element, inside):
            continue
        if element.tag not in ("html", "body", "article", "main") and not (inside and element.tag in PROSE):
            found.add(int.from_bytes(element.digest, "big", signed=True))
        left += [(x, inside) for x in element.parts if isinstance(x, Element)]
    return found


def text_of(root: Element, template: set[int]) -> str:
    """The article's blocks joined by one space, white space inside them made one space."""
    pieces: list[str] = []
    for article in article_of(root):
        inside = article.tag != "html"
        left: list[Element | str] = [article]
        while left:
            x = left.pop()
            if isinstance(x, str):
                pieces.append(x)
                continue
            prose = inside and x.tag in PROSE or x.tag in ("html", "body", "article", "main")
            gap = [" "] if x.tag in BLOCK else []
            if is_noise(x, inside) or not prose and int.from_bytes(x.digest, "big", signed=True) in template:
                left += gap
                continue
            left += gap + x.parts[::-1] + gap
    return " ".join("".join(pieces).split())


def site_templates(pages: DataFrame, min_pages: int = 5) -> DataFrame:
    """The recurring subtrees of every host: host, template (an array of hashes).

    A subtree is part of the template if it is on at least ``min_pages``
    different pages. Copies of one page count once. Only hashes are exchanged,
    and each page is parsed once.
    """
    def hashes(parts):
        for part in parts:
            trees = [parse(html) for html in part["html"]]
            yield pd.DataFrame({"host": part["host"], "page": [int.from_bytes(t.digest, "big", signed=True) for t in trees],
                                "subtrees": [list(candidates(t)) for t in trees]})

    seen = pages.select("host", "html").mapInPandas(hashes, "host string, page long, subtrees array<long>")
    different = seen.select("host", "page", F.explode("subtrees").alias("subtree")).distinct()
    common = different.groupBy("host", "subtree").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_pages)
    return common.groupBy("host").agg(F.collect_list("subtree").alias("template"))


def extract_text(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url, text, n_chars.

    Null and empty pages give an empty text. Repeated rows give repeated
    results. Unclosed and misnested tags are read as browsers read them.
    """
    def extract(parts):
        for part in parts:
            texts = [text_of(parse(html), set() if t is None else set(t)) for html, t in zip(part["html"], part["template"])]
            yield pd.DataFrame({"page_id": part["page_id"], "url": part["url"], "text": texts, "n_chars": [len(t) for t in texts]})

    return (pages.select("host", "page_id", "url", "html").join(templates, "host", "left").select("page_id", "url", "html", "template")
            .mapInPandas(extract, "page_id long, url string, text string, n_chars long"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page of the crawl."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html", host_of(F.col("url")).alias("host"))
    return extract_text(pages, site_templates(pages))
