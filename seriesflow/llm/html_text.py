"""Main text of web pages, without what a site repeats around it.

Navigation, forms, adverts and the like are known by their tags and names.
What else belongs to a site's template shows by repetition: every element's
subtree is hashed, the hashes are counted per host, and subtrees that recur
on many pages of a host are deleted.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.common import text_or_empty

#: Elements whose content is not markup, comments, and tags.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe|select|title)\b[^>]*+>.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?/][^>]*+>""", re.S | re.I)
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: What a head may hold besides scripts, styles and titles; anything else ends it.
HEAD = frozenset("base link meta".split())
#: Elements that never hold the article.
ASIDE = frozenset("aside button dialog footer form head menu nav".split())
ATTRIBUTE = re.compile(r"""([^\s"'=/]+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|([^\s"'>]+)))?""")
#: Class names, ids and roles of such elements. A name counts as a whole, or
#: together with words that only say where or how it stands: ``site-footer`` is
#: one, ``has-footer`` is not.
NAMES = re.compile(
    r"""ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|login|menu|modal|nav\w*"""
    r"""|newsletter|notice|pagination|popup|promo\w*|related|replies|search|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget""", re.I)
PLACES = frozenset("area bar block bottom box container global left list main page primary right secondary section site top wrapper".split())
HIDDEN = re.compile(r"display\s*:\s*none", re.I)
ARTICLE = frozenset(("article", "main"))
#: An article may use the same heading or sentence as others of its site.
SENTENCES = frozenset("blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split())


def set_apart(attributes: str, named: bool = True) -> bool:
    """Whether an element is hidden or, if ``named``, called like one that does
    not belong to the article."""
    for attribute in ATTRIBUTE.finditer(attributes):
        key, value = attribute[1].lower(), attribute[2] or attribute[3] or attribute[4] or ""
        if key == "hidden" or key == "style" and HIDDEN.search(value):
            return True
        if named and key in ("class", "id", "role"):
            for name in value.split():
                parts = [part for part in re.split("[-_]+", name) if part.lower() not in PLACES]
                if parts and all(map(NAMES.fullmatch, parts)):
                    return True
    return False


def page_blocks(page: str) -> tuple[list[str], list[tuple[int, int, int, bool]]]:
    """The text blocks of a page, and (hash, first block, end, whether it is a
    single heading or sentence) of every element that holds any of them. If the
    page has an article or a main element, only blocks in there count."""
    blocks: list[str] = []
    central: list[bool] = []
    subtrees: list[tuple[int, int, int, bool]] = []
    # name, left out, inside an article, first block
    stack: list[tuple[str, bool, bool, int]] = [("", False, False, 0)]
    pending: list[str] = []

    def add(text: str) -> None:
        if stack[-1][0] in BLOCKS or not stack[-1][1]:  # not in a part of a sentence that is left out
            pending.append(text)

    def flush() -> None:
        text = "".join(pending)
        pending.clear()
        text = " ".join((html.unescape(text) if "&" in text else text).split())
        _, out, inside, _ = next(e for e in reversed(stack) if e[0] in BLOCKS or not e[0])
        if text and not out:
            blocks.append(text)
            central.append(inside)

    def close() -> None:
        name, _, _, first = stack.pop()
        if len(blocks) > first:
            content = "\n".join((name, *blocks[first:]))
            subtrees.append((xxhash.xxh3_64_intdigest(content) - (1 << 63), first, len(blocks),
                             name in SENTENCES and len(blocks) == first + 1))

    at = 0
    for tag in MARKUP.finditer(page):
        add(page[at:tag.start()])
        at = tag.end()
        if not tag[3]:
            continue
        name = tag[3].lower()
        if name == "br":
            add(" ")
        if stack[-1][0] == "head" and name not in HEAD and not tag[2]:
            flush()
            close()
        if name not in BLOCKS:
            # Links and the like are part of their sentence, whatever their names.
            if name not in VOID and not tag[2] and tag[4] and set_apart(tag[4], named=name != "a"):
                stack.append((name, True, stack[-1][2], len(blocks)))
            elif tag[2] and stack[-1][0] == name:
                stack.pop()
            continue
        flush()
        if tag[2]:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == name), 0)
            while depth and len(stack) > depth:
                close()
        elif name not in VOID:
            while stack[-1][0] == name and name in ("p", "li") or stack[-1][0] == "p":
                close()
            _, out, inside, _ = stack[-1]
            out = out or name in ASIDE or name == "header" and not inside or name != "body" and bool(tag[4]) and set_apart(tag[4])
            stack.append((name, out, inside or name in ARTICLE, len(blocks)))
    add(page[at:])
    flush()
    while len(stack) > 1:
        close()
    if any(central):
        blocks = [b if c else "" for b, c in zip(blocks, central)]
    return blocks, subtrees


def without_template(blocks: list[str], subtrees: list[tuple[int, int, int, bool]], known: set[int]) -> list[str]:
    """The blocks outside the subtrees whose hashes are ``known``. A single
    heading or sentence between other blocks stays: it belongs to the article."""
    repeated = set()
    for tree, first, end, single in subtrees:
        if tree in known:
            if single:
                repeated.add(first)
            else:
                blocks[first:end] = [""] * (end - first)
    for order in (range(len(blocks)), reversed(range(len(blocks)))):
        for k in order:
            if blocks[k] and k not in repeated:
                break
            blocks[k] = ""
    return [b for b in blocks if b]


def host(url: str) -> F.Column:
    """The host of a URL in lower case; empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(F.col(url).cast("string"), F.lit("")), r"^[A-Za-z][\w+.-]*://(?:[^/@?#]*@)?([^/:?#]*)", 1))


def template_subtrees(pages: DataFrame, share: float, min_pages: int) -> DataFrame:
    """(host, hashes): the subtrees that recur on many pages of a host.

    Pages with the same text count once, so that copies of one article don't
    make a template of it.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for site, page in zip(batch.column(0).to_pylist(), batch.column(1)):
                blocks, subtrees = page_blocks(page.as_py())
                if any(blocks):
                    body = xxhash.xxh3_64_intdigest("\n".join(blocks)) - (1 << 63)
                    rows += [(site, body, tree) for tree in {0, *(t for t, *_ in subtrees)}]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 3, (pa.string(), pa.int64(), pa.int64()))],
                ["host", "body", "tree"])

    seen = pages.select("host", "html").mapInArrow(find, "host string, body long, tree long").distinct()
    counts = seen.groupBy("host", "tree").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    totals = counts.where("tree = 0").select(F.col("host").alias("site"), F.col("n").alias("pages"))
    common = counts.where((F.col("n") >= min_pages) & (F.col("tree") != 0)).join(totals, F.col("host") == F.col("site"))
    return common.where(F.col("n") >= share * F.col("pages")).groupBy("host").agg(F.collect_list("tree").alias("trees"))


def extract_text(pages: DataFrame, share: float = 0.3, min_pages: int = 5, broadcast_rows: int = 100_000,
                 id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(id, url, text, n_chars) of every page.

    ``text`` joins the blocks of the article by line ends; it is empty if none
    are left, as for a null page. Subtrees on at least ``min_pages`` pages and
    a ``share`` of a host's pages are deleted. A host has at most (elements of
    a page / share) of them. They are broadcast up to ``broadcast_rows`` hosts
    and joined by host beyond that.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"),
                        text_or_empty(html_col).alias("html")).withColumn("host", host("url"))
    templates = template_subtrees(rows, share, min_pages).withColumnRenamed("host", "site").checkpoint()
    if templates.count() <= broadcast_rows:
        templates = F.broadcast(templates)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page, trees in zip(batch.column(2), batch.column(3)):
                blocks, subtrees = page_blocks(page.as_py())
                texts.append("\n".join(without_template(blocks, subtrees, set(trees.as_py() or ()))))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                [id_col, "url", "text", "n_chars"])

    return (rows.join(templates, F.col("host") == F.col("site"), "left").select("id", "url", "html", "trees")
            .mapInArrow(extract, f"`{id_col}` long, url string, text string, n_chars long"))
