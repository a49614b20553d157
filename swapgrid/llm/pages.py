"""Main text of web pages, without the parts that a site repeats.

A part of a page that stands unchanged on a good share of its host's pages belongs
to the site's template.  Element subtrees are hashed, the hashes counted for each
host, and recurring subtrees deleted.  Copies of a page count as one page.  Articles
and all that stands in them are content even if they recur; menus, adverts and the
like are known there by their tags and names.
"""

from __future__ import annotations

import html
import re

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapgrid.functions.frames import bounded_broadcast
from swapgrid.llm.text import map_rows
from swapgrid.session import Scratch

#: Different pages of a host on which a subtree must stand to count as template: so many, and such a share of all.
MIN_PAGES = 10
MIN_SHARE = 0.1
#: Elements that start and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body br center dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is neither text of the page nor markup.
RAW = frozenset("script style template noscript iframe svg title textarea".split())
DROPPED = frozenset("nav footer aside form button select dialog menu head".split())
#: Words in a class or id that mark menus, notices, adverts, sidebars and comments.
MARKS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer menu modal nav navbar navigation newsletter notice popup promo promoted related share sidebar "
    "social sponsor sponsored subscribe widget".split())
#: Elements that close no paragraph or list item outside of them.
CONTAINERS = frozenset("aside div dl fieldset footer form header nav ol section table ul".split())
ARTICLES = frozenset(["article", "main"])
#: Subtrees that can be template.
PARTS = BLOCKS - ARTICLES - {"body", "html"}
#: Before a mark these say what a page has, such as has-sidebar, instead of naming a part of it.
STATES = frozenset("has no with without is js".split())
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)(?:>|\Z)", re.S)
_MARKED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


class _Element:
    __slots__ = ("tag", "drop", "block", "token")

    def __init__(self, tag: str, drop: bool, block: int, token: int):
        self.tag, self.drop, self.block, self.token = tag, drop, block, token


def _is_marked(attributes: str) -> bool:
    """Whether a class, id or role names a part of the page that isn't its text."""
    if not attributes:
        return False
    names = " ".join("".join(filter(None, m.groups())) for m in _MARKED.finditer(attributes)).lower().split()
    parts = (re.split(r"[^a-z0-9]+", name) for name in names)
    return any(words[0] not in STATES and not MARKS.isdisjoint(words) for words in parts)


def read_page(source: str, templates: frozenset[int] = frozenset()) -> tuple[list[str], set[int], int]:
    """Text blocks of the page's main part, the hashes of its subtrees, and that of the whole page.

    Subtrees whose hash is in ``templates`` are left out.  If the page marks its
    article, the main part is that; otherwise it is the body.  Hashes cover text and
    tags, so pages that differ in addresses or scripts only have the same hash.
    """
    blocks: list[tuple[bool, str]] = []
    tokens: list[str] = []
    hashes: set[int] = set()
    stack: list[_Element] = []
    pieces: list[str] = []
    dropping = articles = 0
    last_article = -1

    def flush() -> None:
        if pieces:
            line = " ".join(html.unescape("".join(pieces)).split())
            if line:
                blocks.append((articles > 0, line))
            pieces.clear()

    def tree_hash(first: int) -> int:
        return xxhash.xxh64_intdigest("\0".join(tokens[first:]).encode("utf-8", "replace")) >> 1

    def close(count: int) -> None:
        nonlocal dropping, articles
        for element in reversed(stack[count:]):
            dropping -= element.drop
            articles -= element.tag in ARTICLES
            if element.tag in PARTS and not articles and element.token > last_article:
                mark = tree_hash(element.token)
                hashes.add(mark)
                if mark in templates:
                    flush()
                    del blocks[element.block:]
        del stack[count:]

    def text(value: str) -> None:
        if value:
            tokens.append(value)
            if not dropping:
                pieces.append(value)

    at = 0
    while found := _TOKEN.search(source, at):
        text(source[at:found.start()])
        at = found.end()
        ending, tag, attributes = found.groups()
        if not tag:
            continue
        tag = tag.lower()
        if tag in BLOCKS:
            flush()
        if ending:
            depth = next((n for n in range(len(stack) - 1, -1, -1) if stack[n].tag == tag), None)
            if depth is not None:
                close(depth)
            continue
        if tag == "svg" and attributes.rstrip().endswith("/"):
            continue
        if tag in RAW:
            end = re.compile(f"</{tag}[^>]*>", re.I).search(source, at)
            at = end.end() if end else len(source)
            continue
        # A paragraph ends where the next block starts, a list item at the next item of its list.
        ends = {"li": ("li", "p")}.get(tag, ("p",)) if tag in BLOCKS and tag != "br" else ()
        for n in range(len(stack) - 1, -1, -1):
            if stack[n].tag in ends:
                close(n)
                break
            if stack[n].tag in CONTAINERS:
                break
        tokens.append(f"<{tag}")
        if tag not in VOID:
            drop = tag in DROPPED or tag == "header" and not articles or _is_marked(attributes)
            if tag in ("html", "body"):
                drop = False
            if tag in ARTICLES:              # whatever holds the article is no sidebar, whatever its name
                for outer in stack:
                    if outer.drop and outer.tag not in DROPPED:
                        outer.drop = False
                        dropping -= 1
            stack.append(_Element(tag, drop, len(blocks), len(tokens) - 1))
            dropping += drop
            if tag in ARTICLES:
                articles += 1
                last_article = len(tokens) - 1
    text(source[at:])
    flush()
    close(0)
    marked = any(inside for inside, _ in blocks)
    return [line for inside, line in blocks if inside or not marked], hashes, tree_hash(0)


def _trees(page_id: int | None, host: str, source: str) -> list[tuple]:
    _, hashes, whole = read_page(source)
    return [(page_id, host, whole, sorted(hashes))]


def extract_main_text(pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE) -> DataFrame:
    """``(page_id, url, text)`` for every row of ``pages``: blocks joined by an empty line.

    NULL and empty pages have an empty text.  A page without a host in its ``url``
    has no template.  A subtree is template if it stands on ``min_pages`` different
    pages of the host and on ``min_share`` of all its different pages.
    """
    scratch = Scratch(pages.sparkSession, "pages")
    source = F.coalesce("html", F.lit(""))
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1))
    trees = map_rows(pages.select("page_id", host.alias("host"), source.alias("html")).where("host <> ''"),
                     _trees, "page_id long, host string, page long, trees array<long>")
    trees = scratch.save(trees, "trees")
    sizes = trees.groupBy("host").agg(F.count_distinct("page").alias("pages"))
    trees = trees.select("page_id", "host", "page", F.explode("trees").alias("tree"))
    template = trees.groupBy("host", "tree").agg(F.count_distinct("page").alias("n")).where(F.col("n") >= min_pages)
    template = template.join(sizes, "host").where(F.col("n") >= min_share * F.col("pages")).select("host", "tree")
    template = bounded_broadcast(scratch.save(template, "template"))
    in_page = trees.join(template, ["host", "tree"]).groupBy("page_id").agg(F.collect_set("tree").alias("template"))
    in_page = bounded_broadcast(scratch.save(in_page, "in-page").withColumnRenamed("page_id", "of"))
    known = pages.select("page_id", "url", source.alias("html")).join(
        in_page, F.col("page_id").eqNullSafe(F.col("of")), "left").drop("of")
    return map_rows(known, lambda i, url, page, template: [
        (i, url, "\n\n".join(read_page(page, frozenset(template or ()))[0]))], "page_id long, url string, text string")
