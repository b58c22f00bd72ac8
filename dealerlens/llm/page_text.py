"""Main text of web pages, with each host's template deduced from its own pages.

A token is a piece of text at its place in the page.  Its occurrence vector says how often it
stands on each of the host's different pages; tokens with equal vectors form an equivalence class.
Classes that cover most of the pages nest in the class of the page's root, which all pages have,
and make up the template.  What lies between its tokens are the slots, which hold the article.

Template text goes, but for what belongs to the article's own flow: a heading that leads into a slot,
and text beside slots that has others before and after it.  Elements that stand for menus, adverts,
comments and the like take their contents with them, slots too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from hashlib import blake2b
from html import unescape
from typing import NamedTuple
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerlens.llm.frames import stored

#: A class on fewer pages is no template: two pages that share text may as well be copies.
LEAST_PAGES = 3
#: Elements whose contents are never shown as text.
_HIDDEN = "script|style|noscript|template|iframe|svg|textarea|title|object|canvas"
#: Elements beside the article.
_ASIDE = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "select", "head"}
#: Words in an element's class, id or role that say the same.
_ASIDE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
    "contentinfo", "cookie", "cookies", "disqus", "footer", "gdpr", "header", "masthead", "menu", "modal", "nav", "navbar", "navigation",
    "newsletter", "notice", "popup", "promo", "related", "replies", "search", "share", "sharing", "sidebar", "social", "sponsor",
    "sponsored", "subscribe", "toolbar", "widget",
}
#: Those for readers' comments, which may be longer than the article.
_COMMENT_WORDS = {"comment", "comments", "disqus", "replies"}
#: Names that tell what the page has or lacks, such as has-sidebar, and not what the element is.
_LAYOUT = re.compile(r"(?:has|no|with|without)[-_]")
_INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
    "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "td", "th", "time", "tt", "u", "var", "wbr",
}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_GAPS = {"br", "td", "th", "img"}
_CONTENT = {"article", "main"}
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_HIDDEN})\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)",
    re.S | re.I,
)
_HEADING = re.compile(r"/h[1-6]\Z")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)


class Block(NamedTuple):
    """A run of text and the elements around it."""

    place: str
    text: str
    aside: bool
    content: int  # 2 in an article, 1 in the main element, 0 elsewhere
    parent: int  # number of the element around the text's own

    @property
    def token(self) -> int:
        return crc32(self.place.encode()) << 32 | crc32(self.text.encode("utf-8", "surrogatepass"))

    @property
    def heading(self) -> bool:
        return _HEADING.search(self.place) is not None


class _Doubt(NamedTuple):
    """An element that seems to stand beside the article, unless it holds most of the page's text."""

    around: int  # the next such element around it, or 0
    plain: bool  # its names say nothing else, or it holds readers' comments: aside if an article stands elsewhere


def _surely_aside(tag: str, inside: int) -> bool:
    return tag in _ASIDE and tag != "form" and not (tag == "header" and inside)  # an article's own header holds its title


def _maybe_aside(tag: str, attributes: str, inside: int) -> bool | None:
    """None if nothing says that the element is aside, else whether its names say it plainly."""
    if tag == "form":
        return False
    if tag == "header" or tag in _CONTENT and not inside or tag in ("html", "body") or not attributes:
        return None
    names = [name for found in _NAMES.findall(attributes) for name in found.strip("\"'").lower().split()]
    words = {word for name in names if not _LAYOUT.match(name) for word in re.split(r"[^a-z]+", name) if word}
    telling = words & _ASIDE_WORDS
    return (telling == words or telling <= _COMMENT_WORDS) if telling else None


def _settled(found: list[tuple[Block, int]], doubts: list[_Doubt]) -> list[Block]:
    """The blocks, with those in doubtful elements aside unless the element holds most of the text."""
    held, content = [0] * len(doubts), [0] * len(doubts)
    for block, doubt in found:
        if not block.aside:
            held[doubt] += len(block.text)
            content[doubt] += len(block.text) if block.content else 0
    for k in range(len(doubts) - 1, 0, -1):  # elements follow those around them
        held[doubts[k].around] += held[k]
        content[doubts[k].around] += content[k]
    aside = [False] * len(doubts)
    for k in range(1, len(doubts)):
        beside_article = doubts[k].plain and content[0] > content[k]
        aside[k] = aside[doubts[k].around] or 2 * held[k] <= held[0] or beside_article
    return [block._replace(aside=block.aside or aside[doubt]) for block, doubt in found]


def blocks(html: str) -> list[Block]:
    """The page's text blocks in order, with character references decoded and white space joined."""
    found: list[tuple[Block, int]] = []
    doubts = [_Doubt(0, False)]  # the first is the page
    stack: list[tuple[str, str, bool, int, int]] = [("", "", False, 0, 0)]
    numbers = [0]  # of the elements in the stack
    words: list[str] = []
    at = opened = 0

    def close() -> None:
        text = " ".join(unescape("".join(words)).split())
        words.clear()
        if text:
            _, place, aside, content, doubt = stack[-1]
            found.append((Block(place, text, aside, content, numbers[-2] if len(numbers) > 1 else -1), doubt))

    for m in _MARKUP.finditer(html):
        words.append(html[at : m.start()])
        at = m.end()
        if not m[3]:
            continue
        tag = m[3].lower()
        if tag in _GAPS:
            words.append(" ")
        if tag in _VOID and tag != "hr":
            continue
        _, place, aside, content, doubt = stack[-1]
        if tag in _INLINE:
            if m[2] or _maybe_aside(tag, m[4], content) is None:
                if not (m[2] and any(x[0] == tag for x in stack)):
                    continue
        close()
        if tag == "hr":
            continue
        if m[2]:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == tag), None)
            if depth:
                del stack[depth:], numbers[depth:]
            continue
        if stack[-1][0] == "p" or tag in ("li", "tr", "dt", "dd") and stack[-1][0] == tag:
            stack.pop()
            numbers.pop()
            _, place, aside, content, doubt = stack[-1]
        inside = max(content, 2 if tag == "article" else 1 if tag == "main" else 0)
        if (plain := _maybe_aside(tag, m[4], content)) is not None:
            doubts.append(_Doubt(doubt, plain))
            doubt = len(doubts) - 1
        stack.append((tag, f"{place}/{tag}", aside or _surely_aside(tag, content), inside, doubt))
        opened += 1
        numbers.append(opened)
    words.append(html[at:])
    close()
    return _settled(found, doubts)


def _without_template(found: Sequence[Block], template: frozenset[int]) -> list[Block]:
    """The slots' blocks, and the template's that belong to the article's flow.

    An article element that would lose more than half of its blocks keeps them all: its host's
    pages are then near copies of each other.
    """
    slots = [b.token not in template for b in found]
    if all(slots) or not any(slots):
        return [b for b, slot in zip(found, slots, strict=True) if slot or b.content]
    first, last = slots.index(True), len(slots) - 1 - slots[::-1].index(True)
    beside = {b.parent for b, slot in zip(found, slots, strict=True) if slot}
    stays = [slot or first < k < last and b.parent in beside and not b.heading for k, (b, slot) in enumerate(zip(found, slots, strict=True))]
    for k in range(last - 1, -1, -1):
        b = found[k]
        if b.heading and not slots[k] and (k > first or b.content == 2):
            stays[k] = stays[k + 1] and found[k + 1].place.startswith(b.place[:-2])
    article = [stay for b, stay in zip(found, stays, strict=True) if b.content]
    copies = 2 * sum(article) < len(article)
    return [b for b, stay in zip(found, stays, strict=True) if stay or copies and b.content]


def main_text(html: str | None, template: frozenset[int] = frozenset()) -> str:
    """The article's blocks, two line feeds apart; empty if there are none.

    Text outside the article or main element is left out if that element holds most of what is left.
    """
    kept = [b for b in blocks(html or "") if not b.aside]
    if template:
        kept = _without_template(kept, template)
    for level in (2, 1):
        inside = [b for b in kept if b.content >= level]
        if inside and 2 * sum(len(b.text) for b in inside) >= sum(len(b.text) for b in kept):
            kept = inside
            break
    return "\n\n".join(b.text for b in kept)


def host_templates(pages: DataFrame) -> DataFrame:
    """(host, template): the tokens of each host's template, for hosts that have one.

    Of n different pages with text, a class of k tokens has to cover n / 2 + sqrt(n) / k: the fewer
    pages a host has, the less likely is a majority that comes by chance to be told from a template,
    while texts that always come together support each other.
    """

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, found, times, marks = [], [], [], []
            for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist(), strict=True):
                held = Counter(b.token for b in blocks(html or "") if not b.aside)
                if held:
                    page = blake2b(repr(sorted(held.items())).encode(), digest_size=8).digest()
                    held[0] = 1  # the page's root
                    hosts += [host] * len(held)
                    found += held.keys()
                    times += held.values()
                    marks += [int.from_bytes(page, "little", signed=True)] * len(held)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hosts, pa.string()), pa.array(found, pa.uint64()).cast(pa.int64(), safe=False), pa.array(times, pa.int64()), pa.array(marks, pa.int64())],
                names=["host", "token", "times", "page"],
            )

    held = pages.select("host", "html").mapInArrow(tokens, "host string, token long, times long, page long")
    entries = held.select("host", "token", F.xxhash64("page", "times").alias("entry"))  # of the occurrence vectors
    vectors = entries.groupBy("host", "token").agg(F.count_distinct("entry").alias("pages"), F.expr("bit_xor(DISTINCT entry)").alias("vector"))
    vectors = stored(vectors.where(F.col("pages") >= LEAST_PAGES), "page-tokens")
    roots = vectors.where("token = 0").select(F.col("host").alias("_host"), F.col("pages").alias("_all"))
    common = vectors.where("token != 0").join(roots, F.col("host") == F.col("_host")).where(2 * F.col("pages") > F.col("_all"))
    classes = common.groupBy("host", "_all", "pages", "vector").agg(F.collect_list("token").alias("tokens"))  # at most a page's texts
    nested = classes.where(F.col("pages") >= F.col("_all") / 2 + F.sqrt("_all") / F.size("tokens"))
    return nested.groupBy("host").agg(F.flatten(F.collect_list("tokens")).alias("template"))  # at most twice a page's texts


def extract_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every page; pages without html or an article get an empty text.

    Pages whose url names no host are taken as one host's.
    """
    named = pages.select("page_id", "url", "html", F.coalesce(F.lower(F.try_parse_url("url", F.lit("HOST"))), F.lit("")).alias("host"))
    templates = stored(host_templates(named), "page-templates")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = [frozenset(x % (1 << 64) for x in t or ()) for t in batch["template"].to_pylist()]
            texts = [main_text(html, t) for html, t in zip(batch["html"].to_pylist(), known, strict=True)]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    found = named.join(templates, "host", "left").select(F.col("page_id").cast("long"), "url", "html", "template")
    return found.mapInArrow(extract, "page_id long, url string, text string").withColumn("n_chars", F.char_length("text").cast("long"))
