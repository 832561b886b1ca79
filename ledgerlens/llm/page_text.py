"""Main text of raw web pages by the distribution of text over blocks.

Markup is stripped into one block per paragraph-like element, menus and footers included.  The lengths of
the blocks' text, without that of links, are summed over a sliding window: main text begins where the sums
surge and ends where they dive.  Elements only give weight: an article's blocks count more, and those of
navigation, notices or comments count nothing.  Between the two points all blocks stay but the latter.
Short blocks beside main text in the same element belong to it.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

#: Blocks summed at each place.
WINDOW = 3

#: Characters that a window needs to begin main text, and those below which main text ends.
SURGE = 120
DIVE = 60

#: How much more a character counts in an article element, and what a block counts there however short it is.
ARTICLE_WEIGHT = 4
ARTICLE_BLOCK = DIVE

#: Elements without text that is read, and elements whose text is never main text.
SILENT = frozenset("head title script style noscript template button select textarea svg iframe object canvas dialog".split())
MARKED = frozenset("nav header footer aside menu".split())

#: Elements that end one block and begin another.
BLOCKS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr html "
    "legend li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Elements that hold text themselves; the element around them is the one that blocks share.
LINES = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote".split())

#: Whole names in an element's class, id or role that mark it as something else than main text.
ASIDE = re.compile(
    r"(?:(?:site|page|main|global|top|bottom|left|right|primary|secondary|cookie)[-_])?"
    r"(?:ads?|advert\w*|banner|breadcrumbs?|consent|contentinfo|cookies?|footer|header|menu|modal|nav|navbar|navigation|newsletter|notice|"
    r"popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)"
    r"(?:[-_](?:area|bar|box|links|list|menu|posts|buttons|\d+))?",
    re.I,
)

#: The same for readers' comments, which can be longer than the main text.
COMMENTS = re.compile(r"(?:comments?|disqus|replies|respond)(?:[-_](?:area|body|box|form|list|section|thread|\d+))?", re.I)

#: Lines about rights that stand below main text.
RIGHTS = re.compile(r"\s*(?:©|\(c\)|copyright\b)|.*\ball rights reserved\b", re.I)

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>", re.S)
_MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
_RAW = {name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "textarea", "title", "noscript", "iframe")}


class Block(NamedTuple):
    text: str
    plain: int  # characters outside links
    article: int  # number of the outermost article element around it, or 0
    parent: int  # number of the element that it shares with its neighbours
    item: bool  # whether it is an item of a list
    marked: bool  # whether an element around it never holds main text
    asides: tuple[int, ...]  # numbers of the elements around it that look like something else than main text


def _marks(name: str, attributes: str, in_article: bool) -> tuple[bool, bool, bool]:
    """Whether an element isn't read, never holds main text, and is an aside unless it holds most of the text."""
    if name in SILENT:
        return True, False, False
    if name in MARKED and not (name == "header" and in_article):
        return False, True, False
    if name in ("html", "body", "article", "main") or not attributes:
        return False, False, name == "form"
    names = [x for marks in _MARKS.findall(attributes) for x in " ".join(marks).split()]
    return bool(_HIDDEN.search(attributes)), any(map(COMMENTS.fullmatch, names)), name == "form" or any(map(ASIDE.fullmatch, names))


def blocks_of(page: str) -> list[Block]:
    """All blocks of a page that a reader sees."""
    out: list[Block] = []
    parts: list[str] = []
    links: list[str] = []
    open_: list[tuple[str, bool, bool, int, bool]] = []  # name, whether it is silent or an aside, its number, and whether it is marked
    skipped = at = number = 0
    linked = False

    def close_block() -> None:
        if parts:
            if text := " ".join(html.unescape("".join(parts)).split()):
                plain = len(text) - len(" ".join(html.unescape("".join(links)).split()))
                article = next((x[3] for x in open_ if x[0] in ("article", "main")), 0)
                parent = next((x[3] for x in reversed(open_) if x[0] in BLOCKS and x[0] not in LINES), 0)
                item, marked = any(x[0] == "li" for x in open_), any(x[4] for x in open_)
                out.append(Block(text, max(plain, 0), article, parent, item, marked, tuple(x[3] for x in open_ if x[2])))
            parts.clear()
            links.clear()

    while at < len(page):
        tag = _TAG.search(page, at)
        if not skipped:
            parts.append(page[at : tag.start() if tag else len(page)])
            if linked:
                links.append(parts[-1])
        if not tag:
            break
        at, name = tag.end(), (tag[2] or "").lower()
        if not name:
            continue
        if name == "br" and not skipped:
            parts.append("\n")
        if name in BLOCKS or name in SILENT or name in MARKED or name == "form":
            close_block()
        if name == "a":
            linked = not tag[1] and "href" in tag[3].lower()
        if tag[1]:
            linked = linked and name not in BLOCKS  # a link without an end tag ends with its block
            depth = next((k for k in range(len(open_) - 1, -1, -1) if open_[k][0] == name), None)
            if depth is not None:
                skipped -= sum(x[1] for x in open_[depth:])
                del open_[depth:]
        elif name in _RAW:
            end = _RAW[name].search(page, at)
            at = end.end() if end else len(page)
        elif name not in VOID and not tag[3].endswith("/"):
            if name in BLOCKS and open_ and open_[-1][0] == "p":  # a paragraph ends where the next block begins
                skipped -= open_.pop()[1]
            number += 1
            in_article = name == "header" and any(x[0] in ("article", "main") for x in open_)
            silent, marked, aside = _marks(name, tag[3], in_article)
            open_.append((name, silent, aside, number, marked))
            skipped += silent
    close_block()
    return out


def _may_be_main(blocks: list[Block]) -> np.ndarray:
    """Which blocks aren't asides; one that holds most of the longest article's text, or of a page's without one, is none."""
    articles: dict[int, int] = {}
    for b in blocks:
        if b.article and not b.marked:
            articles[b.article] = articles.get(b.article, 0) + b.plain
    longest = max(articles, key=articles.__getitem__, default=0)
    core = [b for b in blocks if b.article == longest and not b.marked]
    held: dict[int, int] = {}
    for b in core:
        for n in b.asides:
            held[n] = held.get(n, 0) + b.plain
    most = {n for n, size in held.items() if 2 * size > sum(b.plain for b in core)}
    return np.array([not b.marked and most.issuperset(b.asides) for b in blocks], bool)


def main_text(page: str | None) -> str:
    """The main text's blocks, one per line; empty if there is none."""
    blocks = blocks_of(page or "")
    own = _may_be_main(blocks)
    size = np.array([b.plain for b in blocks], np.int64) * own
    if not size.any():  # nothing but links
        size = np.array([len(b.text) for b in blocks], np.int64) * own
    if not size.any():
        return ""
    inside = np.array([b.article > 0 for b in blocks])
    if ARTICLE_WEIGHT * size[inside].sum() >= size[~inside].sum():
        # Lists of links can stand in an article, too.
        size = inside * (size * ARTICLE_WEIGHT + ARTICLE_BLOCK * np.array([n > 0 or not b.item for b, n in zip(blocks, size)]))
    else:  # mere teasers
        size *= ~inside
    size *= own
    sums = np.convolve(size, np.ones(WINDOW, np.int64))[WINDOW - 1 :]  # of each block and those after it
    surge, main, on = min(SURGE, int(sums.max())), np.zeros(len(blocks), bool), False
    for k, total in enumerate(sums.tolist()):
        on = total >= min(DIVE, surge) if on else total >= surge and size[k] > 0
        main[k] = on
    shared = {b.parent for b, yes in zip(blocks, main & own) if yes}
    beside = [b.parent in shared and n > 0 and not RIGHTS.match(b.text) for b, n in zip(blocks, size)]
    return "\n".join(b.text for b, yes in zip(blocks, own & (main | beside)) if yes)


def extract_pages(pages: DataFrame, column: str = "html") -> DataFrame:
    """Add ``text`` (the main text) and ``n_chars`` to every page; a null page has an empty text."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch[column]]
            new = {"text": pa.array(texts, pa.string()), "n_chars": pa.array(map(len, texts), pa.int64())}
            yield pa.RecordBatch.from_pydict({c: batch[c] for c in batch.schema.names if c not in new} | new)

    rows = pages.drop("text", "n_chars")
    return rows.mapInArrow(extract, rows.withColumns({"text": F.lit(""), "n_chars": F.lit(0).cast("long")}).schema)


def page_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every stored page."""
    return extract_pages(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")).drop("html")
