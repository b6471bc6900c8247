"""Main text of web pages, told from the boilerplate of their site by a site style tree.

The pages of a host are merged into one tree of elements, each known by the tags
and classes on its path. An element whose texts recur from page to page, in the
same layout, is part of the site's frame: its content and presentation have low
importance, measured by entropy over the pages. Such branches are cut from every
page of the host, and so are single texts that nearly all pages show in the same
place. Standing in an article adds to importance. Elements that say what they are,
such as menus or adverts, go in any case.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.work import saved, with_computed
from ledgerflow.sources.tables import read_table

LEAST_IMPORTANCE = 0.3
PRESENTATION_SHARE = 0.1
ARTICLE_IMPORTANCE = 0.1
LEAST_PAGES = 4
# Pages of a host are dealt over so many join keys, so that no task gets them all.
HOST_PARTS = 64

# Elements that never belong to an article, and words of class, id or role that
# mark an element as something else than the article.
FRAME_TAGS = frozenset(
    "nav footer aside form script style noscript template iframe svg button select textarea "
    "dialog object head".split())
FRAME_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments "
    "consent cookie cookies disqus footer header menu modal nav navbar navigation newsletter "
    "notice notices pagination popup promo promotion related replies reply search share sharing "
    "sidebar social sponsor sponsored subscribe toolbar widget widgets".split())
ARTICLE_TAGS = frozenset(("article", "main"))
# Elements that hold the article whatever their class says of the page's layout.
WHOLE_TAGS = ARTICLE_TAGS | {"html", "body"}
# What a head may hold; anything else ends a head that is still open.
HEAD_TAGS = frozenset("base link meta title style script noscript template".split())
EMPTY_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split())
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol option p pre "
    "section summary table tbody td tfoot th thead title tr ul".split())
# A start tag of the key closes an open element of these kinds.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"),
          "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}


@dataclass
class Element:
    tag: str
    path: int
    frame: bool
    article: bool
    parents: tuple[int, ...]
    children: list[str] = field(default_factory=list)


@dataclass
class Block:
    text: str
    article: bool
    paths: tuple[int, ...]


class Page(HTMLParser):
    """The text blocks of one page outside of frames, with the style nodes they lie under."""

    def __init__(self, html: str | None):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.elements: list[Element] = []
        self.open = [Element("", 0, False, False, ())]
        self.parts: list[str] = []
        if html:
            self.feed(html)
            self.close()
        self.end_block()

    def end_block(self) -> None:
        if self.parts:
            if text := " ".join("".join(self.parts).split()):
                at = next(e for e in reversed(self.open) if not e.frame)
                self.blocks.append(Block(text, at.article, (*at.parents, at.path)))
            self.parts.clear()

    def close_down_to(self, depth: int) -> None:
        if any(e.tag in BLOCK_TAGS for e in self.open[depth:]):
            self.end_block()
        del self.open[depth:]

    def end_head(self) -> None:
        """Close a head whose end tag is left out."""
        if self.open[-1].tag == "head":
            self.close_down_to(len(self.open) - 1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body":
            self.handle_endtag("head")
        elif tag not in HEAD_TAGS:
            self.end_head()
        if tag == "br":
            self.parts.append(" ")
        if tag in EMPTY_TAGS:
            if tag == "hr":
                self.end_block()
            return
        if tag in BLOCK_TAGS:
            self.end_block()
            closed = CLOSES.get(tag, ()) + ("p",)
            for depth in range(len(self.open) - 1, 0, -1):
                if self.open[depth].tag in closed:
                    self.close_down_to(depth)
                    break
                if self.open[depth].tag in BLOCK_TAGS:
                    break
        up = self.open[-1]
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower().split()
        article = up.article or tag in ARTICLE_TAGS
        frame = (up.frame or tag in FRAME_TAGS or (tag == "header" and not up.article)
                 or (tag not in WHOLE_TAGS and not FRAME_WORDS.isdisjoint(names)))
        style = next((v for k, v in attrs if k == "class" and v), "")
        up.children.append(tag)
        path = xxhash.xxh64_intdigest(f"{up.path} {tag} {style}") >> 1
        element = Element(tag, path, frame, article, (*up.parents, up.path) if up.path else ())
        self.elements.append(element)
        self.open.append(element)

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                self.close_down_to(depth)
                break

    def handle_data(self, data: str) -> None:
        if not data.isspace():
            self.end_head()
        if not self.open[-1].frame:
            self.parts.append(data)

    def features(self) -> Iterator[tuple[int, int, bool, list[int] | None]]:
        """What the page shows at each style node, each thing once.

        Tuples of node, hash, whether the node lies in an article, and branch. For a
        text right below the node the branch is None. Each node also has one tuple
        for its layout, the tags of its children, with the nodes from the root down
        to it as the branch.
        """
        texts = {(b.paths[-1], xxhash.xxh64_intdigest(b.text) >> 1, b.article)
                 for b in self.blocks if b.paths[-1]}
        yield from ((*t, None) for t in texts)
        nodes: dict[int, tuple[Element, dict[str, None]]] = {}
        for e in self.elements:
            if not e.frame:
                nodes.setdefault(e.path, (e, {}))[1].update(dict.fromkeys(e.children))
        for e, tags in nodes.values():
            yield e.path, xxhash.xxh64_intdigest(" ".join(tags)) >> 1, e.article, [*e.parents, e.path]

    def main_text(self, cut: frozenset[int]) -> str:
        """The blocks that are left without the branches and texts in ``cut``.

        Where most of what is left stands in the page's article, the rest goes too.
        An article of which nothing is left is a copy of others, not a frame, and is
        kept.
        """
        left = [b for b in self.blocks if cut.isdisjoint(b.paths)
                and b.paths[-1] ^ xxhash.xxh64_intdigest(b.text) >> 1 not in cut]
        article = [b for b in left if b.article]
        if 2 * sum(len(b.text) for b in article) >= sum(len(b.text) for b in left):
            left = article or [b for b in self.blocks if b.article]
        return "\n".join(b.text for b in left)


def host_of(url: str) -> F.Column:
    """Host of a URL column in lower case; the whole text where it has none, empty for null."""
    host = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)
    return F.lower(F.when(host != "", host).otherwise(F.coalesce(F.col(url), F.lit(""))))


def frame_nodes(pages: DataFrame) -> DataFrame:
    """What has low importance: ``host`` and ``cut``, hashes of style nodes and of texts in them.

    ``pages`` has ``host`` and ``html``. The importance of content is 1 less the
    mean entropy of the texts in a node's branch over the pages that have the node:
    1 when each text stands on one page, 0 when all pages share them. That of
    presentation is the entropy of the layouts of its children. The importance of a
    single text is the share of its node's pages that lack it. Articles add
    ``ARTICLE_IMPORTANCE``. Nodes on fewer than ``LEAST_PAGES`` pages are kept.

    Texts are counted at their own node, and only sums go up the branch. Counts are
    combined before every shuffle, so a host may hold any share of the pages.
    """
    shown = with_computed(
        pages, ["host"],
        "shown array<struct<node: long, what: long, article: boolean, branch: array<long>>>",
        lambda batch: [[[dict(zip(("node", "what", "article", "branch"), f)) for f in Page(h).features()]
                        for h in batch.column("html").to_pylist()]])
    counts = shown.select("host", F.explode("shown").alias("f")).groupBy(
        "host", "f.node", "f.article", "f.branch", "f.what").agg(F.count(F.lit(1)).alias("n"))
    n, is_text = F.col("n"), F.col("branch").isNull()
    sums = saved(counts.withColumn("what", F.when(is_text & (n >= LEAST_PAGES), F.col("what"))).groupBy(
        "host", "node", "article", "branch", "what").agg(
        F.count(F.lit(1)).alias("kinds"), F.sum("n").alias("n"), F.sum(F.ln("n")).alias("logs"),
        F.sum(n * F.ln("n")).alias("layout")), "site-styles")
    nodes = sums.where(~is_text).select("host", "node", "article", "branch", "layout", n.alias("pages"))
    texts = sums.where(is_text).select("host", "node", "what", "kinds", "logs", "n")
    shared = texts.groupBy("host", "node").agg(
        F.sum("kinds").alias("kinds"), F.sum("logs").alias("logs")).join(
        nodes.select("host", "node", "branch"), ["host", "node"]).select(
        "host", F.explode("branch").alias("node"), "kinds", "logs").groupBy("host", "node").agg(
        (F.sum("logs") / F.sum("kinds")).alias("shared"))
    common = nodes.where(F.col("pages") >= LEAST_PAGES).withColumn(
        "least", LEAST_IMPORTANCE - F.when(F.col("article"), ARTICLE_IMPORTANCE).otherwise(0))
    spread = F.ln("pages")
    importance = (PRESENTATION_SHARE * (spread - F.col("layout") / F.col("pages"))
                  + (1 - PRESENTATION_SHARE) * (spread - F.col("shared"))) / spread
    branches = common.join(shared, ["host", "node"]).where(importance < F.col("least"))
    repeated = common.join(texts.where("what is not null"), ["host", "node"]).where(
        1 - n / F.col("pages") < F.col("least"))
    low = branches.select("host", "node").union(
        repeated.select("host", F.col("node").bitwiseXOR(F.col("what"))))
    return low.groupBy("host").agg(F.collect_set("node").alias("cut"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for every row of ``pages``.

    ``pages`` has ``page_id``, ``url`` and ``html``. Character references are
    decoded, white space within a block becomes one blank and blocks are joined
    by line feeds. A null or empty page, and one without an article's text, has
    the empty text. Pages with a null URL count as one host.
    """
    sited = pages.select("page_id", "url", "html", host_of("url").alias("host"))
    frames = frame_nodes(sited.select("host", "html")).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))))
    parted = sited.withColumn("part", F.pmod(F.xxhash64("page_id"), F.lit(HOST_PARTS)).cast("int"))
    marked = parted.join(frames, ["host", "part"], "left")

    def extract(batch: pa.RecordBatch) -> list[list]:
        texts = [Page(html).main_text(frozenset(cut or ())) for html, cut in zip(
            batch.column("html").to_pylist(), batch.column("cut").to_pylist())]
        return [texts, list(map(len, texts))]

    return with_computed(marked, ["page_id", "url"], "text string, n_chars long", extract)


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all pages."""
    return extract_main_text(read_table(spark, data_dir, "pages"))
