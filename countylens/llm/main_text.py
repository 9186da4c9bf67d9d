"""Extract the main text of web pages by container paths that pages of a host agree on.

Each page's containers are scored by the running text they hold. Every page
votes for the path of its best container, written without numbers so that it
fits other pages of the site; Spark adds up the votes of each host. Pages are
then extracted again from the container that their host elected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countylens.llm.url_filter import host_and_path
from countylens.session import table_path

# A comment, declaration or tag, quoted attribute values included; unfinished ones run to the end.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"""
                    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)(?:>|\Z)""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

# Elements whose content is not text of the page.
RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
        "source", "track", "wbr"}
# Elements that begin and end a block of text.
BLOCKS = {"address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details",
          "dialog", "div", "dl", "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1",
          "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "html", "legend", "li", "main",
          "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot",
          "th", "thead", "tr", "ul"}
# Elements that an opening tag of the same kind, or of any block for p, closes.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
# Elements, and words in class names, ids and roles, that mark what surrounds an article.
ASIDE = {"aside", "button", "dialog", "footer", "form", "head", "menu", "nav", "select"}
ASIDE_NAMES = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs",
               "comment", "comments", "cookie", "cookies", "consent", "disqus", "footer", "menu",
               "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo",
               "promoted", "related", "share", "sharing", "sidebar", "social", "sponsor",
               "sponsored", "subscribe", "toolbar", "widget"}

# Words that may stand beside those in a name and leave its meaning: site-footer, left-sidebar, ad-slot.
PLACE_WORDS = {"area", "bar", "bottom", "box", "container", "content", "footer", "form", "global", "header", "inner",
               "item", "left", "links", "list", "main", "page", "post", "posts", "primary", "right", "secondary",
               "section", "site", "slot", "top", "unit", "user", "wrap", "wrapper"}
# Shares that the pages of one host are dealt out in.
HOST_SHARES = 256
# Elements that hold the article itself. Their names describe the page, as in <body class="sidebar">.
HOLDERS = {"html", "body", "main", "article"}


class Block(NamedTuple):
    """A run of text between block borders: its text and the paths of its containers."""

    text: str
    containers: tuple[str, ...]
    linked: int


def _path(parent: str, tag: str, names: list[str]) -> str:
    plain = sorted({re.sub(r"\d+", "", name) for name in names} - {""})
    return f"{parent}/{'.'.join([tag, *plain])}"


def is_aside(name: str) -> bool:
    """Whether a class, id or role names something beside the article.

    The whole name must say so: ``has-sidebar`` or ``social-history`` do not.
    """
    words = set(re.split(r"[-_]+", name)) - {""}
    return not words.isdisjoint(ASIDE_NAMES) and words <= ASIDE_NAMES | PLACE_WORDS


def text_blocks(html: str) -> Iterator[Block]:
    """The blocks of a page outside menus, notices, adverts, comments and the like, in order."""
    # Open elements: tag, path of the container, whether inside something aside.
    open_: list[tuple[str, str, bool]] = [("", "", False)]
    text: list[str] = []
    links, linked, at = 0, 0, 0

    def finished() -> Iterator[Block]:
        nonlocal linked
        joined = " ".join(unescape("".join(text)).split())
        if joined:
            paths = tuple(dict.fromkeys(path for _, path, _ in open_ if path))
            yield Block(joined, paths, linked)
        text.clear()
        linked = 0

    while at < len(html):
        found = MARKUP.search(html, at)
        run = html[at:found.start() if found else len(html)]
        if not open_[-1][2]:
            text.append(run)
            linked += len(run) if links else 0
        if not found:
            break
        at, tag = found.end(), (found[2] or "").lower()
        if not tag:
            continue
        if tag == "a":
            links = 0 if found[1] else 1
        if found[1]:
            if any(tag == name for name, _, _ in open_[1:]):
                if tag in BLOCKS:
                    yield from finished()
                while open_.pop()[0] != tag:
                    pass
            continue
        if tag in RAW:
            end = re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag in VOID:
            if tag == "br":
                text.append(" ")
            elif tag in BLOCKS:
                yield from finished()
            continue
        if tag in BLOCKS:
            yield from finished()
            ended = CLOSES.get(tag, set()) | ({"p"} if tag not in CLOSES else set())
            for k in range(len(open_) - 1, 0, -1):
                if open_[k][0] in ended:
                    del open_[k:]
                    break
                if open_[k][0] in BLOCKS:
                    break
        _, parent, aside = open_[-1]
        names = [n for m in NAMES.findall(found[3]) for n in "".join(m).lower().split()]
        aside = aside or tag in ASIDE or tag == "header" and "article" not in parent or (
            tag not in HOLDERS and any(map(is_aside, names)))
        path = _path(parent, tag, names) if tag in BLOCKS and tag != "p" else parent
        if not found[3].rstrip().endswith("/") or tag in BLOCKS:
            open_.append((tag, path, aside))
    yield from finished()


def container_scores(blocks: list[Block]) -> dict[str, float]:
    """Score of each container: unlinked text directly inside counts whole, deeper text less."""
    scores: dict[str, float] = {}
    for block in blocks:
        worth = len(block.text) - 2 * min(block.linked, len(block.text))
        for depth, path in enumerate(reversed(block.containers)):
            scores[path] = scores.get(path, 0) + worth * 0.7 ** depth
    return scores


def best_container(blocks: list[Block]) -> str | None:
    """The path with the highest score; the first in order of text where scores tie."""
    scores = container_scores(blocks)
    return min(scores, key=lambda path: (-scores[path], path)) if scores else None


def main_text(html: str | None, elected: str | None = None) -> str:
    """The blocks of the elected container, or else of the page's own best, two line ends between."""
    blocks = list(text_blocks(html or ""))
    inside = [b.text for b in blocks if elected in b.containers] if elected else []
    if not inside:
        own = best_container(blocks)
        inside = [b.text for b in blocks if own is None or own in b.containers]
    return "\n\n".join(inside)


def vote(html: Column) -> Column:
    """The generalised path of each page's best container; null for pages without text."""

    @F.arrow_udf("string")
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array((best_container(list(text_blocks(x or ""))) for x in column.to_pylist()),
                           pa.string())

    return run(html)


def extract(html: Column, elected: Column) -> Column:
    """Main text of each page from its elected container; empty for pages without text."""

    @F.arrow_udf("string")
    def run(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for pages, paths in columns:
            yield pa.array(map(main_text, pages.to_pylist(), paths.to_pylist()), pa.string())

    return run(html, elected)


def elect_paths(pages: DataFrame) -> DataFrame:
    """One row per host: the path that most of its pages vote for, the first of equals."""
    votes = (pages.select(host_and_path(F.col("url"))[0].alias("host"), vote(F.col("html")).alias("elected"))
             .where("elected is not null").groupBy("host", "elected").agg(F.count("*").alias("votes")))
    return votes.groupBy("host").agg(F.min_by("elected", F.struct(-F.col("votes"), "elected")).alias("elected"))


def extract_pages(pages: DataFrame) -> DataFrame:
    """Add ``main_text`` to each page, read from the container its host's pages agree on.

    Pages without a url share one host. Null, empty and textless pages get an
    empty text; a page without the elected container uses its own best one.
    Repeated rows and other columns are kept.
    """
    # A host may hold a third of all pages, so they are dealt out in shares that each get the elected path.
    share = F.pmod(F.xxhash64("url", "html"), F.lit(HOST_SHARES)).cast("int")
    own = pages.withColumns({"_host": host_and_path(F.col("url"))[0], "_share": share})
    elected = elect_paths(pages).select(F.col("host").alias("_host"), F.col("elected").alias("_elected"),
                                        F.explode(F.sequence(F.lit(0), F.lit(HOST_SHARES - 1))).alias("_share"))
    return (own.join(elected, ["_host", "_share"], "left")
            .withColumn("main_text", extract(F.col("html"), F.col("_elected")))
            .drop("_host", "_share", "_elected"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page and its number of characters."""
    pages = spark.read.parquet(table_path(root, "pages")).select("page_id", "url", "html")
    return extract_pages(pages).select("page_id", "url", F.col("main_text").alias("text"),
                                       F.length("main_text").cast("long").alias("n_chars"))
