"""Main text of web pages by two-pass block rules.

A page is cut into blocks of text. The first pass labels blocks by where they
stand and by their length, link density and stop-word density. Short blocks
without a clear label then take that of the nearest labelled block.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.sources.tables import table_path

TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^>]*>")
COMMENT = re.compile(r"<!--.*?(?:-->|\Z)", re.S)
UNSEEN = re.compile(r"<svg\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+(?<=/)>|<(script|style|noscript|template|svg|annotation|annotation-xml|iframe|object|title|select|textarea|canvas|audio|video)(?=[\s/>])(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</\1\s*>|\Z)", re.S | re.I)
NAMED = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?=[\s=/]|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCK = frozenset(
    "address article aside blockquote body br caption center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form frameset h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol optgroup option p pre section summary "
    "table tbody td tfoot th thead tr ul".split()
) - {"br"}
#: Elements that end when another one of the same kind begins, and those that they cannot reach across.
ENDS_ITSELF = {"p": "p", "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}
HOLDERS = frozenset("article aside body div dl footer form header main nav ol section table ul td th".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ASIDE = frozenset("aside button dialog footer head menu nav".split())
#: Names of elements beside the main text. They also hold if they hold most of a page's text.
ASIDE_NAMES = frozenset(
    "ad ads adv advert advertisement advertising comment comments consent contentinfo cookie cookies disqus footer "
    "nav navbar navigation newsletter reply replies respond sponsor sponsored".split()
)
#: Names that often stand on an element around the main text, too.
LOOSE_NAMES = frozenset(
    "alert banner breadcrumb breadcrumbs complementary dialog form login masthead menu modal notice notification pager "
    "pagination popup promo promoted promotion related search share sharing sidebar signup social subscribe toolbar "
    "widget".split()
)
#: Words that may stand beside these in one name, as in ``site-footer``; ``with-sidebar`` names something else.
FILLERS = frozenset(
    "area bar block body box buttons column container content group inner item items left links list main message module page panel "
    "post posts primary right secondary section site slot text top bottom unit wrap wrapper".split()
)
STOP_WORDS = frozenset(
    "a an and are as at be by for from has he in is it of on or she that the they this to was were which with you "
    "au aux avec ce dans de des du elle en est et il la le les mais ne ou par pas pour que qui se sur un une "
    "aber als auch auf aus bei das dem den der die ein eine er es für im ist mit nicht sich sie und von war wie zu "
    "al como con del el ella lo los las más no o para pero por se son su una y".split()
)
SHORT, LONG = 70, 200
#: Scripts that say in one character what others need about three for.
DENSE = re.compile("[\u0e00-\u0eff\u3040-\u30ff\u3400-\u9fff\uac00-\ud7af\U00020000-\U0003ffff]")


@lru_cache(maxsize=4096)
def _name_kind(name: str) -> str:
    """``named`` for the name of an aside, ``loose`` for a loose one, else empty. All words of the name count."""
    words = {w for w in re.split(r"[^a-z]+", name) if w}
    if not words <= ASIDE_NAMES | LOOSE_NAMES | FILLERS:
        return ""
    return "named" if words & ASIDE_NAMES else "loose" if words & LOOSE_NAMES else ""


def _aside_kind(name: str, attributes: str, inside: bool) -> str:
    """Whether an element is an aside: by its own kind (``element``) or its names (``named``, ``loose``), or empty.

    A loose one may as well stand around the main text, as forms and headers do.
    """
    names = " ".join(a or b or c for a, b, c in NAMED.findall(attributes)).lower().split() if attributes else []
    kinds = {_name_kind(n) for n in names}
    if "named" in kinds:
        return "named"
    if name in ASIDE:
        return "element"
    return "loose" if "loose" in kinds or name == "form" or name == "header" and not inside else ""


def page_blocks(page: str) -> list[tuple[str, int, str]]:
    """Blocks of a page in order: text, characters within links, and place (``in``, ``heading``, ``aside`` or ``open``).

    ``in`` is inside an article or main element, ``heading`` in a heading there,
    ``aside`` inside a menu, footer, form, advert or the like. A loosely
    named one is no aside if it holds most of the page's text, or long text
    within an article; others are none if there is hardly any text besides.
    Hidden text is left out.
    """
    page = UNSEEN.sub(" ", COMMENT.sub("", page))
    blocks: list[tuple[str, int, str, int]] = []
    stack: list[tuple[str, str, bool, int]] = []
    opened: defaultdict[str, list[int]] = defaultdict(list)  # places in the stack of the elements of each name
    holders = [-1]  # and of those that others cannot reach across
    kinds = [""]  # of each aside, by its number; 0 is the rest of the page
    parts: list[str] = []
    linked: list[str] = []

    def close() -> None:
        text = " ".join(unescape("".join(parts)).split())
        if text:
            blocks.append((text, len(" ".join(unescape("".join(linked)).split())), *((stack[-1][1], stack[-1][3]) if stack else ("open", 0))))
        parts.clear()
        linked.clear()

    def add(text: str) -> None:
        if text and not (stack and stack[-1][1] == "hidden"):
            parts.append(text)
            if stack and stack[-1][2]:
                linked.append(text)

    def end(i: int) -> None:
        for name, *_ in stack[i:]:
            opened[name].pop()
            if name in HOLDERS:
                holders.pop()
        del stack[i:]

    at = 0
    for tag in TAG.finditer(page):
        add(page[at:tag.start()])
        at = tag.end()
        if not tag[2]:
            continue
        name, attributes = tag[2].lower(), tag[3]
        if name in BLOCK:
            close()
        if name == "br":
            add(" ")
        if tag[1]:
            i = opened[name][-1] if opened[name] else -1
            if i > (-1 if name in BLOCK else holders[-1]):
                if name not in BLOCK and stack[i][3] != (stack[i - 1][3] if i else 0):
                    close()
                end(i)
            continue
        if name in VOID:
            continue
        if name in BLOCK:
            i = max((opened[n][-1] for n in ENDS_ITSELF.get(name, "p").split() if opened[n]), default=-1)
            if i >= max(holders[-1], 0):
                end(i)
        if name == "body":
            end(0)
        _, place, link, aside = stack[-1] if stack else ("", "open", False, 0)
        if place != "hidden" and name not in ("html", "body"):
            kind = _aside_kind(name, attributes, place != "open")
            if attributes and HIDDEN.search(attributes):
                place = "hidden"
            elif kind:
                close()
                kinds.append("inner" if kind == "loose" and place != "open" and not aside else kind)
                aside = len(kinds) - 1
            elif name == "main" and place == "open":
                place, aside = "in", 0
            elif name == "article" and place == "open" or "articlebody" in attributes.lower():
                place = "in"
                if kinds[aside] in ("element", "loose"):
                    kinds.append("loose")
                    aside = len(kinds) - 1
            elif place == "in" and name in HEADINGS:
                place = "heading"
        opened[name].append(len(stack))
        if name in HOLDERS:
            holders.append(len(stack))
        stack.append((name, place, link or name == "a", aside))
    add(page[at:])
    close()
    plain, long = Counter(), Counter()
    for text, linked, _, aside in blocks:
        if linked <= len(text) / 3:
            plain[aside] += len(text)
            long[aside] += len(text) * (len(text) >= LONG)
    misnamed = {
        a for a in plain
        if kinds[a] in ("loose", "inner") and plain[a] > plain[0] or long[a] and (kinds[a] == "inner" or plain[0] < SHORT)
    }
    return [(text, linked, place if not aside or aside in misnamed else "aside") for text, linked, place, aside in blocks]


def _stop_words(text: str) -> tuple[int, int]:
    """Number of stop words and of all words."""
    words = text.lower().split()
    return sum(w.strip(".,;:!?") in STOP_WORDS for w in words), len(words)


def label_blocks(blocks: list[tuple[str, int, str]]) -> list[bool]:
    """Whether each block belongs to the main text.

    Standing in an article or main element is one sign among others: such a
    block may hold more links and fewer stop words, and its short neighbours
    count as one text with it. Blocks of middle length need as many stop words
    as text usually has; where the page's language has few or none of the list,
    they need half of what the page has on average.
    """
    inside = [place in ("in", "heading") for _, _, place in blocks]
    sizes = [len(text) + 2 * len(DENSE.findall(text)) for text, _, _ in blocks]
    counts = [_stop_words(text) for (text, linked, place), size in zip(blocks, sizes) if size >= SHORT and place != "aside" and linked <= len(text) / 3]
    usual = sum(n for n, _ in counts) / max(1, sum(n for _, n in counts))
    needed = 0.3 if usual >= 0.25 else usual / 2
    labels: list[bool | None] = []
    for (text, linked, place), marked, size in zip(blocks, inside, sizes):
        if place == "aside":
            labels.append(False)
        elif linked > len(text) / (2 if marked else 3):
            labels.append(None if place == "heading" else False)
        elif size < SHORT or size >= LONG:
            labels.append(size >= LONG or None)
        else:
            stops, words = _stop_words(text)
            labels.append(stops / words >= (min(0.15, needed) if marked else needed) or None)
    decided = [i for i, label in enumerate(labels) if label is not None]
    # adverts and the like interrupt an article, but say nothing about the text around them
    judged = [i for i in decided if blocks[i][2] != "aside"]
    runs: Counter[int] = Counter()
    for i, label in enumerate(labels):
        if label is None and inside[i]:
            runs[bisect(judged, i)] += sizes[i]
    any_good = any(labels)
    out = []
    for i, label in enumerate(labels):
        if label is None:
            known = judged if inside[i] else decided
            at = bisect(known, i)
            near = known[max(at - 1, 0):at + 1]
            least = min((abs(i - j) for j in near), default=0)
            # a good block in an article says nothing about short ones outside
            label = not near or any(labels[j] and inside[j] <= inside[i] for j in near if abs(i - j) == least)
            label = label or inside[i] and (not any_good or runs[at] >= SHORT)
        out.append(label)
    return out


def extract_text(page: str | None) -> str:
    """Main text of one page: its blocks in order, joined by single spaces."""
    blocks = page_blocks(page or "")
    return " ".join(text for (text, _, _), good in zip(blocks, label_blocks(blocks)) if good)


def main_text(html: Column | str) -> Column:
    """Main text of a column of whole pages; a null, empty or text-free page gives an empty text."""

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            yield pa.array([extract_text(p.as_py()) for p in pages], pa.string())

    return extract(html)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = spark.read.parquet(table_path(root, "pages"))
    return pages.select("page_id", "url", main_text("html").alias("text")).withColumn("n_chars", F.length("text"))
