"""Main text of web pages, by wrappers induced from all pages of a host.

Every task aligns the element trees of the pages it reads with those of the same
host by simple tree matching and adds them up; the partial trees of a host are
then merged the same way. A node whose text stays the same while the pages
around it change belongs to the host's template, and so does one that holds mostly
links. What varies is content. Then each page is aligned with its host's tree and
gives back the text of its content nodes.

Trees stay small however long or many the pages are: repeated paragraphs are one
node, and differing texts are counted by a sketch. So a host with a third of all
pages is one short row per task until its last merge.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.page_trees import ARTICLES, FLOW, Node, Page, distinct, matched_children, merge
from quarry.llm.shingles import sorted_groups
from quarry.session import materialize
from quarry.sources.tables import load

# A template text has had at most one wording per this many different pages.
PAGES_PER_WORDING = 20
# Share of linked characters from which a node outside an article is a menu.
LINK_SHARE = 0.6
# An element that holds this share of its parent's text is where the content lies.
CONTENT_SHARE = 0.8
# Nodes that a task holds before it hands over its partial trees.
HELD_NODES = 200_000


def host(url: Column) -> Column:
    """The host name of an address in lower case; empty if there is none."""
    return F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))


def kept_chars(node: Node) -> int:
    return node.keep * node.chars + sum(map(kept_chars, node.children))


def mark_template(tree: Node) -> Node:
    """Set ``keep`` of every node of a site's tree: False for its template and for
    all that lies outside the element that holds the content."""
    nodes = tree.every()
    main = max(nodes, key=lambda node: node.chars)
    articles = {id(node) for top in nodes if top.tag in ARTICLES for node in top.every()}
    for node in nodes:
        repeated = distinct(node.texts) * PAGES_PER_WORDING <= distinct(node.pages)
        menu = id(node) not in articles and node.link_chars > LINK_SHARE * node.chars
        node.keep = node is main or not (repeated or menu)
    if articles and any(node.keep and node.chars for node in nodes if id(node) in articles):
        inside = articles
    else:
        top = tree
        while heavy := [c for c in top.children if c.tag not in FLOW and kept_chars(c) >= CONTENT_SHARE * kept_chars(top) > 0]:
            top = heavy[0]
        inside = {id(node) for node in top.every()}
    for node in nodes:
        node.keep = node.keep and id(node) in inside
    return tree


def content(page: Page, site: Node) -> str:
    """The text of the page's nodes that ``site`` keeps. A node that the site's
    tree lacks is kept if the one around it is."""
    kept = {}

    def follow(node: Node, known: Node | None, keep: bool) -> None:
        kept[id(node)] = keep = keep if known is None else known.keep
        partner = dict((j, i) for i, j in matched_children(known.children, node.children)[1]) if known and node.children else {}
        for j, child in enumerate(node.children):
            follow(child, known.children[partner[j]] if j in partner else None, keep)

    follow(page.root, site, True)
    return "\n".join(text for node, text in page.blocks if kept[id(node)])


def site_trees(pages: DataFrame) -> DataFrame:
    """``site`` and ``tree``: all pages (``site``, ``html``) of each site as one tree."""

    def rows(trees: dict[int, Node]) -> pa.RecordBatch:
        packed = [json.dumps(tree.packed()) for tree in trees.values()]
        return pa.RecordBatch.from_arrays([pa.array(list(trees), pa.int64()), pa.array(packed, pa.string())], names=["site", "tree"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees: dict[int, Node] = {}
        held = 0
        for batch in batches:
            for site, html in zip(batch.column(0).to_pylist(), batch.column(1)):
                root = Page(html.as_py()).root
                if site in trees:
                    merge(trees[site], root)
                else:
                    trees[site] = root
                    held += len(root.every())
                if held > HELD_NODES:
                    yield rows(trees)
                    trees, held = {}, 0
        yield rows(trees)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches):
            first, *others = (Node.unpacked(json.loads(tree.as_py())) for tree in group["tree"])
            for other in others:
                merge(first, other)
            for node in mark_template(first).every():
                node.texts, node.pages = [], []
            yield rows({group["site"][0].as_py(): first})

    schema = "site long, tree string"
    partial = materialize(pages.select("site", "html").where(F.col("site").isNotNull()).mapInArrow(gather, schema), "trees")
    return partial.repartition("site").sortWithinPartitions("site", "tree").mapInArrow(join, schema)


def extract_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``pages`` without ``html_col`` and with ``text``, the main text of each
    page, and ``n_chars``, its length in code points.

    Blocks follow each other in page order, one per line, with single blanks
    inside. Pages without a host are judged by themselves. NULL, empty and
    textless pages give an empty text, an empty table no rows. Columns that are
    called ``text`` or ``n_chars`` are replaced.
    """
    kept = [c for c in pages.columns if c not in (html_col, "text", "n_chars")]
    site = F.when(host(F.col(url_col)) != "", F.xxhash64(host(F.col(url_col))))
    located = pages.select(F.struct(*kept).alias("row"), site.alias("site"), F.col(html_col).alias("html"))
    trees = materialize(site_trees(located), "sites")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, known = [], {}
            for html, tree in zip(batch.column(1), batch.column(2).to_pylist()):
                page = Page(html.as_py())
                if tree is None:
                    site = mark_template(Page(html.as_py()).root)
                elif tree in known:
                    site = known[tree]
                else:
                    site = known[tree] = Node.unpacked(json.loads(tree))
                texts.append(content(page, site))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["row", "text"])

    joined = located.join(trees, "site", "left").select("row", "html", "tree")
    found = joined.mapInArrow(extract, located.select("row", F.lit("").alias("text")).schema)
    return found.select(*(F.col("row")[c].alias(c) for c in kept), "text", F.length("text").cast("long").alias("n_chars"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page of the ``pages`` table."""
    return extract_text(load(spark, base_dir, "pages").select("page_id", "url", "html"))
