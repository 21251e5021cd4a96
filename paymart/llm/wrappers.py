"""Main text of web pages, by wrappers inferred for each host.

A page is a stream of text blocks, each under its path of container elements. The pages
of a host are aligned one after another into a wrapper, a regular expression without
unions: a block that repeats becomes a repeated group, a block that some pages lack
becomes optional, and where texts differ stands a text slot. Each page is then matched
against its host's wrapper, and what fills the slots and groups is its main text; texts
that stand unchanged on several different pages are not. Inside an article or main
element all text counts, and only that.

Wrappers merge like pages do. Each task aligns its own pages first, so a host with very
many pages sends one small wrapper per task and never gathers its pages.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from html import unescape
from itertools import groupby

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.llm.storage import stored

# Wrappers up to this many bytes in all are broadcast, larger tables are joined by shuffle.
BROADCAST_BYTES = 32 << 20

# Elements that hold no page text at all.
SILENT = "script|style|noscript|template|svg|iframe|object|canvas|select|textarea|title"
# Elements whose content is navigation, page furniture or input.
FURNITURE = frozenset("nav footer aside form menu dialog button header head".split())
ARTICLE = frozenset(("article", "main"))
# Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure"
    " footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody"
    " td tfoot th thead tr ul".split()
)
# Block elements that stay on the path; the others only separate blocks.
CONTAINERS = frozenset(
    "article aside body details dialog div dl fieldset figure footer form head header main menu nav ol section table ul".split()
)
# Elements that need no end tag, and the elements whose start ends them.
ENDED_BY = {
    "p": BLOCKS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
# Elements other than containers that are left out if they are marked; buttons always are.
SMALL = frozenset("a b em font h1 h2 h3 h4 h5 h6 i ins label small span strong".split()) | ENDED_BY.keys()
# Marks that mean something else on a heading, a paragraph or part of a line: the header of
# a section, or a comment in a program.
ONLY_ON_CONTAINERS = frozenset(("header", "comment", "comments", "related"))
# Words in a class, id or role that mark furniture, adverts, notices and reader comments. They
# end a name or stand before a word for a part of the page: "related-posts" is marked,
# "related-work" isn't, nor is a layout such as "has-sidebar".
MARKED = re.compile(
    r"(?:^|\s|(?<!\bhas)(?<!\bwith)(?<!\bwithout)(?<!\bno)[_-])(?:ad|ads|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|gdpr|header|menu"
    r"|masthead|modal|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo\w*|related|replies|respond"
    r"|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widgets?)(?=$|\s|[_-]+(?:$|\s|\d|(?:area|banner|bar|block|box|buttons?|container|content"
    r"|form|icons?|inner|items?|left|links?|list|media|menu|notice|overlay|panel|popup|posts?|right|section|slot|text|top|unit|widget|wrap|wrapper)\b))",
    re.I,
)
TOKENS = re.compile(
    rf"<!--.*?(?:-->|$)|<svg\b[^>]*/>|<({SILENT})\b[^>]*>.*?(?:</\1\s*>|$)|<(/?)([a-zA-Z][a-zA-Z0-9]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)>|<[!?][^>]*>",
    re.S | re.I,
)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


@lru_cache(1 << 16)
def furniture_marks(attributes: str) -> tuple[str, ...]:
    """The words in an element's class, id and role that mark it as furniture."""
    names = " ".join(next(filter(None, m), "") for m in NAMED.findall(attributes))
    return tuple(sorted({m.strip(" _-").lower() for m in MARKED.findall(names)}))


# An element is its name, then the words that mark it as furniture.
Element = list[str]


def blocks(html: str | None) -> list[tuple[str, str]]:
    """Path and text of each text block of a page, in page order.

    Character references are decoded, white space inside a block becomes one space and
    blocks without text are left out. Elements that were never closed end with the
    element around them. A path names the furniture marks of its elements, except those of
    the body and of elements that hold the article.
    """
    html = html or ""
    found: list[tuple[tuple[Element, ...], str]] = []
    path: list[Element] = []
    text: list[str] = []
    marked_article = False
    # A marked paragraph, cell or part of a line whose text is left out: its name, how many
    # such elements are open in each other, and the length of the path around it.
    hidden, nested, around = "", 0, 0

    def end_block() -> None:
        joined = " ".join(unescape("".join(text)).split())
        if joined:
            found.append((tuple(path), joined))
        text.clear()

    at = 0
    for token in TOKENS.finditer(html):
        if not hidden:
            text.append(html[at : token.start()])
        at = token.end()
        name, closing = (token[3] or "").lower(), token[2]
        if hidden and name in ARTICLE and not closing:  # no advert, but the layout around the article
            hidden = ""
        if hidden and len(path) == around:
            if not closing and name in ENDED_BY.get(hidden, ()):
                hidden = ""
            elif name == hidden:
                nested += -1 if closing else 1
                hidden = hidden if nested else ""
        if name == "br":
            text.append(" ")
        if not (closing or hidden or (token[4] or "").endswith("/")) and (
            name == "button" or name in SMALL and set(furniture_marks(token[4])) - ONLY_ON_CONTAINERS
        ):
            if name in BLOCKS:
                end_block()
            hidden, nested, around = name, 1, len(path)
        if name not in BLOCKS:
            continue
        end_block()
        if name not in CONTAINERS:
            continue
        if closing:
            opened = next((i for i in range(len(path) - 1, -1, -1) if path[i][0] == name), None)
            if opened is not None:
                del path[opened:]
            if hidden and len(path) < around:  # the element around a hidden one ends it
                hidden = ""
        elif not token[4].endswith("/"):
            path.append([name, *(furniture_marks(token[4]) if name != "body" else ())])
            marked_article = marked_article or name in ARTICLE and any(len(element) > 1 for element in path)
    if not hidden:
        text.append(html[at:])
    end_block()
    if marked_article:
        for element in article_elements(found):
            del element[1:]
    return [("/".join(map(".".join, steps)), joined) for steps, joined in found]


def article_elements(found: list[tuple[tuple[Element, ...], str]]) -> tuple[Element, ...]:
    """The article or main element with the most text of its own and all elements around it.

    There is none if the page has more text outside such elements, as when only its reader
    comments are article elements.
    """
    sizes: dict[int, int] = {0: 0}
    holders: dict[int, tuple[Element, ...]] = {0: ()}
    for steps, text in found:
        depth = next((i for i in range(len(steps), 0, -1) if steps[i - 1][0] in ARTICLE), 0)
        if is_furniture("/".join(".".join(element if not depth else element[:1]) for element in steps)):
            continue
        holder = id(steps[depth - 1]) if depth else 0
        holders[holder] = steps[:depth]
        sizes[holder] = sizes.get(holder, 0) + len(text)
    return holders[max(sizes, key=sizes.__getitem__)]


@lru_cache(1 << 16)
def is_furniture(path: str) -> bool:
    steps = path.split("/")
    inside = False
    for step in steps:
        name, *marks = step.split(".")
        signs = {*marks, name} if name in FURNITURE else {*marks}
        if signs - {"header"} if inside else signs:  # an article's own header holds its headline
            return True
        inside = inside or name in ARTICLE
    return False


@lru_cache(1 << 16)
def in_article(path: str) -> bool:
    return any(step.split(".")[0] in ARTICLE for step in path.split("/"))


# A wrapper is a list of items [path, text or None for a slot, optional, repeated, *pages].
# ``pages`` marks up to two different pages that have the text.
Wrapper = list[list]


def groups(found: list[tuple[str, str]]) -> Iterator[tuple[str, str, list[str]]]:
    """Neighbouring blocks under one path: the path, a short form of their text, and the texts.

    Long texts are shortened to a digest, so that wrappers stay small.
    """
    for path, members in groupby(found, key=lambda block: block[0]):
        texts = [text for _, text in members]
        whole = "\n".join(dict.fromkeys(texts))
        yield path, whole if len(whole) <= 32 else xxhash.xxh3_128_hexdigest(whole.encode("utf-8", "replace")), texts


def page_mark(found: list[tuple[str, str]]) -> int:
    """Equal for pages that differ in markup and furniture only."""
    whole = "\n".join(text for path, text in found if not is_furniture(path))
    return xxhash.xxh3_64_intdigest(whole.encode("utf-8", "replace"))


def page_wrapper(found: list[tuple[str, str]], *pages: int) -> Wrapper:
    """The wrapper of one page: neighbouring blocks under one path form a repeated group."""
    return [[path, short, False, len(texts) > 1, *pages] for path, short, texts in groups(found)]


def merge_items(x: list, y: list, optional: bool, repeated: bool) -> list:
    """One item for two under the same path; a text that both have keeps the pages of both."""
    if x[1] is None or x[1] != y[1]:
        return [x[0], None, optional, repeated]
    return [x[0], x[1], optional, repeated, *sorted({*x[4:], *y[4:]})[:2]]


def align(a: Wrapper, b: Wrapper) -> Wrapper:
    """The smallest wrapper of this form that fits whatever ``a`` or ``b`` fits."""
    if a == b:
        return a
    paths_a, paths_b = [i[0] for i in a], [i[0] for i in b]
    merged: Wrapper = []
    for kind, a0, a1, b0, b1 in SequenceMatcher(None, paths_a, paths_b, autojunk=False).get_opcodes():
        if kind == "equal":
            for x, y in zip(a[a0:a1], b[b0:b1], strict=True):
                merged.append(merge_items(x, y, x[2] or y[2], x[3] or y[3]))
        else:
            merged.extend([i[0], i[1], True, *i[3:]] for i in a[a0:a1] + b[b0:b1])
    return fold(merged)


def fold(items: Wrapper) -> Wrapper:
    """Turn a run of items that follows itself into one repeated run, so wrappers stay short."""
    out: Wrapper = []
    for item in items:
        out.append(item)
        for size in (1, 2, 3):
            one, two = out[-2 * size : -size], out[-size:]
            if len(one) == size and [i[0] for i in one] == [i[0] for i in two]:
                both = [merge_items(x, y, x[2] and y[2], True) for x, y in zip(one, two, strict=True)]
                out[-2 * size :] = both
                break
    return out


def match(page: list[tuple[str, str, list[str]]], wrapper: Wrapper) -> list[list | None]:
    """The wrapper's item for each group of a page, None for what the wrapper doesn't have.

    Further turns of a repeated group take the item of the turn before.
    """
    items: list[list | None] = [None] * len(page)
    paths = SequenceMatcher(None, [path for path, _, _ in page], [item[0] for item in wrapper], autojunk=False)
    for at, start, size in paths.get_matching_blocks():
        items[at : at + size] = wrapper[start : start + size]
    turns: dict[str, list] = {}
    for i, (path, _, _) in enumerate(page):
        if items[i] is None:
            items[i] = turns.get(path)
        elif items[i][3]:
            turns[path] = items[i]
    return items


def main_text(found: list[tuple[str, str]], wrapper: Wrapper) -> list[str]:
    """The blocks of a page that fill the slots and groups of its host's wrapper.

    Furniture is left out. Where an article or main element has text, only its blocks
    count, with those that the wrapper holds unchanged. A page with nothing of its own
    keeps all its blocks.
    """
    open_blocks = [text for path, text in found if not is_furniture(path)]
    article = [text for path, text in found if in_article(path) and not is_furniture(path)]
    if article or not open_blocks:
        return article
    page = list(groups(found))
    own: list[str] = []
    for (path, short, texts), item in zip(page, match(page, wrapper), strict=True):
        unchanged = item is not None and item[1] == short and len(item) > 5  # on several pages
        if not unchanged and not is_furniture(path):
            own += texts
    return own or open_blocks


def host_of(url: Column) -> Column:
    """Host of an address in lower case, empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """One wrapper for each host, as JSON, from the columns ``host`` and ``html`` of all pages."""

    def align_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wrappers: dict[str, Wrapper] = {}
        for batch in batches:
            for host, html in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found = blocks(html.as_py())
                page = page_wrapper(found, page_mark(found))
                wrappers[host] = align(wrappers[host], page) if host in wrappers else page
            if len(wrappers) > 20_000:  # bounds the memory of a task that meets very many hosts
                yield as_batch(wrappers)
                wrappers = {}
        yield as_batch(wrappers)

    def as_batch(wrappers: dict[str, Wrapper]) -> pa.RecordBatch:
        texts = [json.dumps(w) for w in wrappers.values()]
        return pa.RecordBatch.from_arrays([pa.array(list(wrappers), pa.string()), pa.array(texts, pa.string())], ["host", "wrapper"])

    def merge_host(rows: pd.DataFrame) -> pd.DataFrame:
        merged = None
        for text in sorted(rows["wrapper"]):
            wrapper = json.loads(text)
            merged = wrapper if merged is None else align(merged, wrapper)
        return pd.DataFrame({"host": [rows["host"].iloc[0]], "wrapper": [json.dumps(merged)]})

    parts = pages.select("host", F.col("html").cast("string")).mapInArrow(align_task, "host string, wrapper string")
    return parts.groupBy("host").applyInPandas(merge_host, "host string, wrapper string")


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: page_id, url, text, n_chars.

    Blocks stand in page order, one a line. Pages without text, null and empty ones
    included, have an empty text. Pages without a host share one wrapper. Each row gives
    a row, repeated ones too.
    """
    pages = pages.select("page_id", "url", F.col("html").cast("string"), host_of(F.col("url")).alias("host"))
    wrappers = stored(infer_wrappers(pages), "wrappers")
    size = wrappers.agg(F.sum(F.octet_length("wrapper") + F.octet_length("host"))).first()[0] or 0
    joined = pages.join(F.broadcast(wrappers) if size <= BROADCAST_BYTES else wrappers, "host")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, Wrapper] = {}
        for batch in batches:
            texts = []
            for html, wrapper in zip(batch.column(2), batch.column(3), strict=True):
                text = wrapper.as_py()
                if text not in known:
                    if len(known) > 20_000:
                        known.clear()
                    known[text] = json.loads(text)
                texts.append("\n".join(main_text(blocks(html.as_py()), known[text])))
            columns = [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    key = pages.schema["page_id"].dataType.simpleString()
    return joined.select("page_id", "url", "html", "wrapper").mapInArrow(run, f"page_id {key}, url string, text string, n_chars long")
