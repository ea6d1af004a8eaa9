"""Main text of web pages as the contiguous region with the highest score.

Words score positive and tags negative. How much a tag costs is learned from labelled pages:
those whose main text the page itself marks with an ``article`` or ``main`` element. One
linear scan over a page finds the region; embedded adverts, forms, comments and the like
are left out of its text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstar.llm.tables import read

# Comments, elements without readable text, tags, text.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<dead>script|style|noscript|template|svg|iframe|textarea|select|title)\b[^>]*+>.*?(?:</(?P=dead)[^>]*+>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>(?:\"[^\"]*+\"|'[^']*+'|[^>\"'])*+|[^>]*+)>|<[!?/][^>]*+>|(?P<text>[^<]++|<)",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
MARKED = ("article", "main")
"""Elements that label a page's main text."""
ASIDE = frozenset("nav aside form footer button menu dialog".split())
"""Elements that never belong to the main text."""
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts advertising alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies dialog disqus footer login menu modal nav navbar navigation newsletter notice notices popup promo promotion related "
    "reply replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
"""Words in a class, id or role that say the same."""
WRAPPER_SHARE = 0.8
"""An element with more of the page's words is a wrapper, whatever its names say."""
DEFAULT_COST = 0.1
WORDS_AFTER = 3.0
"""A tag of the surroundings costs this many times the words that usually follow it."""


def events(page: str, wrappers: frozenset[int] = frozenset()) -> Iterator[tuple[str, str, int, bool]]:
    """(tag key, text, aside, inside a marked element) in page order.

    The key is empty for text; text is a space where a tag separates blocks. ``aside`` is 0
    outside aside elements, -1 in one known by its tag and else the number of the outermost
    one known by its names; those numbered in ``wrappers`` are none.
    """
    stack: list[tuple[str, int, bool]] = [("", 0, False)]
    for number, m in enumerate(_TOKEN.finditer(page), 1):
        _, aside, marked = stack[-1]
        if m["text"]:
            yield "", html.unescape(m["text"]), aside, marked
        elif m["tag"]:
            tag = m["tag"].lower()
            gap = "" if tag in INLINE else " "
            if m["close"]:
                for k in range(len(stack) - 1, 0, -1):
                    if stack[k][0] == tag:
                        del stack[k:]
                        break
                yield "/" + tag, gap, aside, marked
                continue
            names = {x for a in _ATTRIBUTE.findall(m["rest"]) for x in re.split("[^a-z]+", a.lower())} if "=" in m["rest"] else set()
            if tag in ASIDE or tag == "header" and not marked:
                beside = -1
            else:
                beside = number if tag != "body" and number not in wrappers and names & ASIDE_NAMES else 0
            # A marked element ends asides that were left open before it.
            if aside and tag not in MARKED:
                beside = aside
            marks = not beside and (marked or tag in MARKED)
            yield tag, gap, beside, marks
            if tag not in VOID and not m["rest"].endswith("/"):
                stack.append((tag, beside, marks))
        else:
            yield "", " " if m["dead"] else "", aside, marked


def page_events(page: str) -> list[tuple[str, str, int, bool]]:
    """The events of a page, elements around nearly all of its words not taken for asides.

    ``<div class="content has-sidebar">`` names what stands beside the text it holds.
    """
    wrappers: frozenset[int] = frozenset()
    while True:
        found = list(events(page, wrappers))
        words: Counter = Counter()
        for key, text, aside, _ in found:
            if not key:
                words[aside] += len(text.split())
        most = WRAPPER_SHARE * (words.total() - words[-1])
        new = {aside for aside, n in words.items() if aside > 0 and n > most}
        if not new:
            return found
        wrappers |= new


def tag_counts(page: str) -> Counter:
    """(key, inside) -> tags, (key, None) -> words that follow them outside. Only of labelled pages."""
    counts: Counter = Counter()
    last = ""
    if re.search("<(?:article|main)[ >]", page, re.I):
        for key, text, aside, marked in events(page):
            if key and not aside:
                last = key
                counts[key, marked] += 1
            elif not key and not aside and not marked:
                counts[last, None] += len(text.split())
    return counts


def learn_costs(pages: DataFrame) -> dict[str, float]:
    """What each kind of tag costs, from all labelled pages.

    The driver gets one row for each kind; kinds seen on fewer than one in a thousand
    labelled pages keep the default, so invented tag names do not pile up.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for page in batch.column("html").to_pylist():
                own = tag_counts(page or "")
                total.update(own)
                total["", True] += bool(own)
        rows = [(key, total[key, True], total[key, False], total[key, None]) for key in {k for k, _ in total}]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], pa.string()), *(pa.array([r[k] for r in rows], pa.int64()) for k in (1, 2, 3))],
            names=["tag", "inside", "outside", "words"],
        )

    sums = pages.select("html").mapInArrow(count, "tag string, inside long, outside long, words long").groupBy("tag").agg(
        *(F.sum(c).alias(c) for c in ("inside", "outside", "words"))
    )
    labelled = F.max(F.when(F.col("tag") == "", F.col("inside")))
    least = (sums.agg(labelled).first()[0] or 0) / 1000
    rows = sums.filter(F.col("inside") + F.col("outside") > least).filter("tag != ''").collect()
    return {
        r["tag"]: 0.001 + r["outside"] / (r["inside"] + r["outside"]) * (1 + WORDS_AFTER * r["words"] / max(r["outside"], 1)) for r in rows
    }


def main_text(page: str | None, costs: dict[str, float]) -> str:
    """Text of the best region; white space, also between blocks, is one space.

    Aside elements count as nothing, unless they hold nearly all of the page. On a page that marks its main text, words outside the
    mark count against a region.
    """
    found = page_events(page or "")
    outside = -1 if any(marked and text.strip() for key, text, _, marked in found if not key) else 1
    best, best_span = 0.0, (0, 0)
    score, start = 0.0, 0
    for k, (key, text, aside, marked) in enumerate(found):
        if not aside:
            score += -costs.get(key, DEFAULT_COST) if key else len(text.split()) * (1 if marked else outside)
        if score <= 0:
            score, start = 0.0, k + 1
        elif score > best:
            best, best_span = score, (start, k + 1)
    return " ".join("".join(text if not aside else " " for _, text, aside, _ in found[slice(*best_span)]).split())


def extract_main_text(pages: DataFrame, costs: dict[str, float] | None = None) -> DataFrame:
    """``pages`` with ``text``, the main text of ``html``.

    A null or empty page, and one without words, gives an empty text. Rows are read one by
    one, so repeated rows get equal texts; an older column ``text`` is replaced. ``costs``
    default to those learned from ``pages``; without labelled pages every tag costs alike.
    """
    costs = learn_costs(pages) if costs is None else costs

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page, costs) for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "text"])

    pages = pages.drop("text")
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in pages.schema), "text string"])
    return pages.mapInArrow(extract, schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    texts = extract_main_text(read(spark, folder, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
