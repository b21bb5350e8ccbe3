"""Main text of web pages by wrapper induction.

Pages of one host come from the same templates. The element trees of all its pages are laid
over each other: elements with the same labels from the root down share a position. A text
that recurs at its position on many different pages is template, what varies is content.
Siblings are aligned too: a recurring text between varying ones, such as the heading
"Ingredients" in every recipe, belongs to them. Text in an article is never template.
Menus, adverts and other page furniture also vary, so elements that their markup names as
such are left out.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container, Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from xxhash import xxh64_intdigest

from sieve.session import cut_lineage

#: Elements that end a block of text.
BLOCKS = frozenset("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
                   "footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td "
                   "tfoot th thead tr ul".split())
#: Elements without content, and elements whose text is never part of an article.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
FURNITURE = frozenset("aside button canvas datalist dialog footer form head iframe menu nav object select svg".split())
#: Parts of lists and tables.
LISTS = frozenset("dd dl dt li ol table tbody td tfoot th thead tr ul".split())
#: Elements that hold a page's content, whatever they are called.
CONTENT = frozenset(("html", "body", "main", "article"))
#: Classes, ids and roles that name page furniture: one such word, or several joined like "site-footer" and
#: "cookie-banner". "has-sidebar" and "comments-open" describe a page and name no part of it.
WORDS = (r"(?:ads?|adsby\w+|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|menu|modal|nav|navbar|"
         r"navigation|newsletter|notices?|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)")
PLACES = r"(?:site|main|global|top|bottom|primary|secondary|user|reader|google)"
ENDINGS = r"(?:area|bar|block|box|buttons?|container|form|icons?|inner|items?|links?|list|posts?|section|slots?|threads?|unit|wrap|wrapper)"
NAMED = re.compile(rf"(?:{PLACES}[_-])?{WORDS}(?:[_-]+{WORDS})*(?:[_-]+{ENDINGS})*", re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Comments, elements with raw text, tags, declarations.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|noscript|template|textarea|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>
    |</?[a-z!?][^>]*>?""", re.I | re.S | re.X)
#: A template text is on at least so many different pages of a host, or on all if it has fewer,
#: and on at least this share of those that have its position.
LEAST_PAGES, LEAST_SHARE = 5, 0.25
#: Key of the page as a whole, which is template on every host with more than one page.
PAGE = 0
HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)"


class Node:
    """An element: its label for matching, its text blocks and child elements in page order."""

    __slots__ = ("tag", "label", "parts", "furniture")

    def __init__(self, tag: str, names: str = ""):
        self.tag, self.label, self.parts = tag, f"{tag}.{names}" if names else tag, []
        self.furniture = tag not in CONTENT and (tag in FURNITURE or any(map(NAMED.fullmatch, names.split())))


def parse(html: str) -> Node:
    """The tree of a page's block elements; inline elements leave only their text.

    Missing end tags are made up for: a block ends an open paragraph, and an end tag closes
    all that is open within its element. A header element is furniture outside articles.
    """
    root = Node("root")
    stack, at = [root], 0
    within: Counter[str] = Counter()

    def text(raw: str) -> None:
        if raw:
            parts = stack[-1].parts
            if parts and isinstance(parts[-1], str):
                parts[-1] += raw
            else:
                parts.append(raw)

    for m in MARKUP.finditer(html):
        text(html[at:m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if tag == "br":
            text(" ")
        if tag not in BLOCKS and tag not in FURNITURE:
            continue
        if m["end"]:
            while within[tag]:
                closed = stack.pop().tag
                within[closed] -= 1
                if closed == tag:
                    break
            continue
        if tag in BLOCKS and stack[-1].tag == "p" or tag == "li" == stack[-1].tag:
            within[stack.pop().tag] -= 1
        names = " ".join(x for found in NAMES.findall(m["attributes"]) for x in found if x) if m["attributes"] else ""
        node = Node(tag, names)
        if tag == "header" and not within["article"] and not within["main"]:
            node.furniture = True
        stack[-1].parts.append(node)
        if tag not in VOID:
            stack.append(node)
            within[tag] += 1
    text(html[at:])
    spare_content(root)
    return root


def spare_content(root: Node) -> None:
    """Undo the mark of furniture on elements that hold the content of the page.

    These are the elements around articles if no article is outside furniture (comments and
    teasers are often articles too), and a form with more than half of the page's text.
    """
    # Furniture around the current element, innermost first: (element, what is around it).
    around: set[int] = set()
    furniture: list[Node] = []
    forms: list[tuple[Node, int, int]] = []
    outside, length = False, 0
    # Forms come up twice: before and after what they hold.
    todo: list[tuple[Node | str, tuple | None, int]] = [(root, None, -1)]
    while todo:
        part, marked, start = todo.pop()
        if isinstance(part, str):
            length += len(part)
        elif start >= 0:
            forms.append((part, start, length))
        else:
            if part.tag in ("article", "main"):
                outside |= marked is None
                above = marked
                while above and id(above[0]) not in around:
                    around.add(id(above[0]))
                    furniture.append(above[0])
                    above = above[1]
            if part.furniture:
                marked = (part, marked)
                if part.tag == "form":
                    todo.append((part, marked, length))
            todo += [(p, marked, -1) for p in reversed(part.parts)]
    for node in () if outside else furniture:
        node.furniture = False
    for node, start, end in forms:
        if 2 * (end - start) > length:
            node.furniture = False


def clean(raw: str) -> str:
    return " ".join(unescape(raw).split())


class Block(NamedTuple):
    """A text block: the keys of its text at its position and of the position, and the element around its own."""

    key: int
    position: int
    inside: bool
    parent: int
    text: str


def blocks(tree: Node) -> list[Block]:
    """The text blocks outside furniture in page order; ``inside`` tells whether an article or main element holds them."""
    found: list[Block] = []
    # Per element: what it is, its position, whether it is in an article, and the numbers of the elements around it.
    todo: list[tuple[Node | str, int, bool, int, int]] = [(tree, 0, False, 0, 0)]
    number = 0
    while todo:
        part, position, inside, own, parent = todo.pop()
        if isinstance(part, str):
            if text := clean(part):
                found.append(Block(xxh64_intdigest(text, position) - 2 ** 63, position - 2 ** 63, inside, parent, text))
        elif not part.furniture:
            # Names with digits, such as "post-123", are often of one page only.
            label = " ".join(n for n in part.label.split() if not any(map(str.isdigit, n)))
            position, inside = xxh64_intdigest(label, position), inside or part.tag in ("article", "main")
            number += 1
            # Elements right below the body are parts of the page, not of one text. Lists belong to the text around them.
            around = 0 if part.tag in ("root", "html", "body") else own if part.tag in LISTS else number
            todo += [(p, position, inside, around, own) for p in reversed(part.parts)]
    return found


def main_text(html: str, template: Container[int] | None) -> str:
    """The text blocks of a page's content, joined by an empty line.

    ``template`` has the keys of the blocks to leave out. A recurring block stays in an
    article, and between varying blocks of the element around it. Without a template (the
    only page of a host) an article, if there is one, is all that counts.
    """
    found = blocks(parse(html))
    if template is None:
        articles = [b.text for b in found if b.inside]
        return "\n\n".join(articles or [b.text for b in found])
    varying = [i for i, b in enumerate(found) if b.inside or b.key not in template]
    first, last = {found[i].parent: i for i in reversed(varying)}, {found[i].parent: i for i in varying}
    return "\n\n".join(b.text for i, b in enumerate(found) if b.inside or b.key not in template or (
        b.parent and first.get(b.parent, i) < i < last.get(b.parent, i)))


def outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page's distinct blocks outside articles, and a digest of all its blocks."""
    for batch in batches:
        pages, found = [], []
        for html in batch.column(2):
            own = blocks(parse(html.as_py()))
            pages.append(xxh64_intdigest(",".join(str(b.key) for b in own)) - 2 ** 63)
            outer = {b.key: b.position for b in own if not b.inside}
            # A row without a text stands for a position.
            found.append([{"block": PAGE, "position": PAGE}, *({"block": b, "position": p} for b, p in outer.items()),
                          *({"block": None, "position": p} for p in {PAGE, *outer.values()})])
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(pages, pa.int64()), pa.array(found, BLOCK_LIST)],
                                         names=["host", "content", "page", "blocks"])


BLOCK_LIST = pa.list_(pa.struct([("block", pa.int64()), ("position", pa.int64())]))


def templates(rows: DataFrame) -> DataFrame:
    """The template keys that occur on each page: ``content`` and ``template``, from ``host``, ``content`` and ``html``.

    Pages with the same blocks count once, so copies of a page do not make its text template.
    A host with one page has no template.
    """
    spark = rows.sparkSession
    pages = cut_lineage(spark, rows.where("host <> ''").select("host", "content", "html").mapInArrow(
        outlines, "host string, content string, page long, blocks array<struct<block: long, position: long>>"), "page-blocks")
    # What is on one page only is most of it, and no template.
    counts = cut_lineage(spark, pages.dropDuplicates(["host", "page"]).select("host", F.inline("blocks")).groupBy(
        "host", "position", "block").agg(F.count("*").alias("pages")).where("pages > 1"), "host-blocks")
    places = counts.where("block is null").select("host", "position", F.col("pages").alias("with_position"))
    hosts = places.where(F.col("position") == PAGE).select("host", F.col("with_position").alias("all_pages"))
    least = F.least(F.lit(LEAST_PAGES), F.col("all_pages"))
    recurring = (counts.where("block is not null").join(places, ["host", "position"]).join(hosts, "host")
                 .where((F.col("pages") >= least) & (F.col("pages") >= LEAST_SHARE * F.col("with_position"))))
    # Written first: a join straight from the aggregation could not split a block of very many pages.
    recurring = cut_lineage(spark, recurring.select("host", "block").distinct(), "host-templates")
    own = pages.dropDuplicates(["content"]).select("host", "content", F.explode("blocks.block").alias("block"))
    return own.join(recurring, ["host", "block"]).groupBy("content").agg(F.collect_set("block").alias("template"))


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page: the id and url columns and ``text``.

    The only page of a host, and a page without a host, is read by its markup alone. Null
    and empty pages have an empty text. Repeated rows are kept; other columns are left out.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"),
                        F.coalesce(F.col(html_col).cast("string"), F.lit("")).alias("html")).withColumn(
        "host", F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), HOST, 1))).withColumn(
        "content", F.md5(F.concat_ws(" ", "host", "html")))
    joined = rows.join(cut_lineage(pages.sparkSession, templates(rows), "page-templates"), "content", "left").select(
        "id", "url", "html", "template")
    schema = StructType([StructField(id_col, pages.schema[id_col].dataType), StructField(url_col, StringType()),
                         StructField("text", StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py(), None if (own := t.as_py()) is None else set(own))
                     for h, t in zip(batch.column(2), batch.column(3), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=schema.names)

    return joined.mapInArrow(run, schema)
