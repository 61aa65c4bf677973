"""Main text of web pages, with a style tree for each site.

The different pages of a host are merged into one tree whose nodes are the
element paths of their text blocks, with the single texts as leaves.  A text's
importance falls from 1, on one page only, to 0, on all pages that have its
element; that of an element is the mean over its texts.  Texts of low importance
are removed from each page, together with parts whose element or name says what
they are.  A text that few pages have always stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)>|<[a-zA-Z!?/][^>]*+>", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Elements whose content is no text of the page.
RAW = {"script", "style", "noscript", "template", "textarea", "title", "svg", "iframe", "object", "canvas"}
#: Elements that are never part of the article.
ASIDE = {"nav", "header", "footer", "aside", "form", "head", "menu", "button", "select", "dialog"}
#: Words in a class, id or role that name such a part.
ASIDE_NAMES = {
    "ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "consent", "cookie", "cookies", "disclaimer", "footer", "header", "menu", "nav", "navbar", "navigation",
    "newsletter", "notice", "popup", "promo", "related", "replies", "share", "sidebar", "social", "sponsor",
    "sponsored", "subscribe", "widget",
}
#: Elements of running text, which only a whole name marks as such a part: an article-header is none.
TEXT = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
    "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
#: Names that mark an inline element as an advert.
ADVERTS = {"ad", "ads", "advert", "advertisement", "adverts", "promo", "sponsor", "sponsored"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: An element that begins ends an open one of these just above it.
ENDS = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
        "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}
MAIN = {"article", "main"}

#: Below this importance a text is boilerplate, if so many different pages have it.
IMPORTANCE = 0.5
PAGES = 5
#: An article with a smaller share of important blocks is a copy.
COPIED = 0.25
#: Tasks that the pages of one host are spread over.
SHARES = 32


def _names(attributes: str) -> set[str]:
    return {n.lower() for m in NAMES.findall(attributes) for n in "".join(m).split()} if "=" in attributes else set()


def _signature(tag: str, attributes: str) -> tuple[str, bool]:
    """An element's step in the path, and whether it is named as no part of the article."""
    if "=" not in attributes:
        return tag, tag in ASIDE
    names = sorted(_names(attributes))
    words = set(names) if tag in TEXT else {w for n in names for w in re.split(r"[-_:]+", n)}
    return ".".join([tag, *(re.sub(r"\d+", "0", n) for n in names)]), tag in ASIDE or (
        not words.isdisjoint(ASIDE_NAMES) and tag not in ("html", "body") and tag not in MAIN)


def text_blocks(html: str | None) -> list[tuple[str, str]]:
    """Blocks of a page in order: path and text.

    Blocks in named menus, headers, adverts and the like are left out, and so are
    adverts within a block.
    """
    html = html or ""
    blocks: list[tuple[str, str]] = []
    open_tags: list[tuple[str, str, bool]] = []
    parts: list[str] = []
    hidden, at = 0, 0

    def finish() -> None:
        while in_advert():  # it ends with its block at the latest
            close(len(open_tags) - 1)
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            blocks.append(("/".join(s for _, s, _ in open_tags), text))

    def in_advert() -> bool:
        return bool(open_tags) and open_tags[-1][0] in INLINE

    def close(n: int) -> None:
        nonlocal hidden
        hidden -= sum(aside for _, _, aside in open_tags[n:])
        del open_tags[n:]

    while (m := MARKUP.search(html, at)) is not None:
        if not hidden:
            parts.append(html[at:m.start()])
        at = m.end()
        if m[2] is None:
            continue
        tag = m[2].lower()
        if tag in RAW:
            if not m[1] and not m[3].endswith("/"):
                end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(html, at)
                at = end.end() if end else len(html)
            continue
        if tag in INLINE:
            # Only adverts are followed, with the elements of the same kind inside them.
            same = in_advert() and open_tags[-1][0] == tag
            if m[1]:
                n = len(open_tags)
                while n and open_tags[n - 1][0] in INLINE and open_tags[n - 1][0] != tag:
                    n -= 1
                if n and open_tags[n - 1][0] == tag:
                    close(n - 1)
            elif tag not in VOID and (same or not _names(m[3]).isdisjoint(ADVERTS)):
                open_tags.append((tag, tag, not same))
                hidden += not same
            continue
        if tag == "br":
            parts.append(" ")
            continue
        finish()
        if m[1]:
            n = next((k for k in range(len(open_tags) - 1, -1, -1) if open_tags[k][0] == tag), None)
            if n is not None:
                close(n)
        elif tag not in VOID:
            ended = ENDS.get(tag, {"p"})
            while open_tags and open_tags[-1][0] in ended:
                close(len(open_tags) - 1)
            signature, aside = _signature(tag, m[3])
            open_tags.append((tag, signature, aside))
            hidden += aside
    if not hidden:
        parts.append(html[at:])
    finish()
    return blocks


def _in_article(path: str) -> bool:
    return any(step.split(".")[0] in MAIN for step in path.split("/"))


def article_blocks(html: str | None) -> list[tuple[str, str]]:
    """The blocks inside article elements; a page without one is taken whole."""
    blocks = text_blocks(html)
    return [b for b in blocks if _in_article(b[0])] or blocks


def _digest(*parts: str) -> int:
    return xxhash.xxh64_intdigest("\0".join(parts)) >> 1


def main_text(html: str | None, unimportant: frozenset[int] = frozenset()) -> str:
    """Blocks of the article joined by empty lines, without the site's unimportant texts.

    An article that would lose nearly all its blocks is an edited copy of others, and stays whole.
    """
    blocks = article_blocks(html)
    kept = [b for b in blocks if _digest(*b) not in unimportant] if unimportant else blocks
    if len(kept) < COPIED * len(blocks) and _in_article(blocks[0][0]):
        kept = blocks
    return "\n\n".join(text for _, text in kept)


def site(url: Column) -> Column:
    """Lower-case host of a URL; NULL where there is none."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1))
    return F.when(host != "", host)


def unimportant_texts(pages: DataFrame) -> DataFrame:
    """For each host, the digests of texts that its pages repeat.

    Pages with the same article are one page, and a text counts once a page.  The
    more the texts of an element vary, the more pages must have one to remove it.
    """
    def merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for host, html in zip(batch["host"], batch["html"]):
                blocks = article_blocks(html)
                texts = {(_digest(path), _digest(path, text)) for path, text in blocks}
                if texts:
                    texts |= {(node, node) for node, _ in texts}  # counts the pages that have the element
                    nodes, digests = zip(*texts)
                    rows.append((host, _digest(*(part for block in blocks for part in block)), nodes, digests))
            yield pd.DataFrame(rows, columns=["host", "page", "nodes", "digests"])

    texts = (pages.select(site(F.col("url")).alias("host"), "html").filter("host IS NOT NULL")
             .mapInPandas(merged, "host string, page bigint, nodes array<bigint>, digests array<bigint>")
             .dropDuplicates(["host", "page"])
             .select("host", F.inline(F.arrays_zip(F.col("nodes").alias("node"), F.col("digests").alias("digest"))))
             .groupBy("host", "node", "digest").agg(F.count(F.lit(1)).alias("n")))
    single = F.col("digest") != F.col("node")
    elements = texts.groupBy("host", "node").agg(
        F.max(F.when(~single, F.col("n"))).alias("pages"),
        (F.sum(F.when(single, F.col("n") * F.log("n"))) / F.sum(F.when(single, F.col("n")))).alias("repeated"),
        F.collect_list(F.when(single & (F.col("n") >= PAGES), F.struct("digest", "n"))).alias("texts"))
    importance = 1 - F.col("repeated") / F.log("pages")
    return (elements.filter(F.size("texts") > 0)
            .select("host", F.log("pages").alias("most"), importance.alias("importance"), F.inline("texts"))
            .filter(1 - F.log("n") / F.col("most") < 1 - F.greatest("importance", F.lit(IMPORTANCE)))
            .groupBy("host").agg(F.collect_list("digest").alias("unimportant")))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add text, the page's article, and n_chars, its code points.

    Character references are decoded and white space within a block is one
    space; blocks follow each other in page order, two line feeds apart.  A page
    that is NULL or has no text gets an empty one; a page without a host is
    judged by its own elements alone.
    """
    @F.pandas_udf("string")
    def extract(html: pd.Series, unimportant: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, frozenset(() if u is None else u)) for h, u in zip(html, unimportant)], dtype=object)

    kept = [c for c in pages.columns if c not in ("text", "n_chars")]
    return (pages.withColumn("_host", site(F.col("url")))
            .withColumn("_share", F.pmod(F.xxhash64("page_id", "url"), F.lit(SHARES)))
            .join(unimportant_texts(pages).select(F.col("host").alias("_host"), "unimportant", F.explode(
                F.sequence(F.lit(0).cast("bigint"), F.lit(SHARES - 1).cast("bigint"))).alias("_share")), ["_host", "_share"], "left")
            .withColumn("text", extract("html", "unimportant"))
            .select(*kept, "text", F.length("text").cast("bigint").alias("n_chars")))
