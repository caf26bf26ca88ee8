"""Main text of web pages by what their site has in common.

The pages of a host are merged into one tree of styles: a branch is the path of
elements, with their classes, down to a text block.  A branch whose texts and
number of blocks hardly differ from page to page belongs to the site and not to
the article; its importance, by entropy, is low and it goes from every page.
Branches whose markup says that they are no article (menus, forms, adverts,
comments and so on) go without asking.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingkit.llm.url_filter import host
from filingkit.llm.words import passes, with_columns
from filingkit.session import new_run_dir, ship_package, stored

# A branch is judged once so many pages of its host have it.
FEWEST_PAGES = 8
# It goes if its importance is below this share of the host's most important branch.
LEAST_IMPORTANCE = 0.3

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*+)>|<[!?][^>]*>""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Elements whose content is no markup.
_RAW = frozenset("script style textarea title noscript iframe noembed noframes xmp".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong "
                    "sub sup time tt u var".split())
# Elements, roles and words of class names or ids that are no part of an article.
_OTHER_TAGS = frozenset("head nav footer aside form button select dialog menu template svg canvas object audio video datalist map".split())
_OTHER_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alertdialog alert menu menubar toolbar".split())
_OTHER_NAMES = frozenset(
    "ad ads advert adverts advertisement advertisements advertising adsense sponsor sponsored promo promotion nav navbar navigation menu breadcrumb "
    "breadcrumbs sidebar footer masthead topbar cookie cookies consent gdpr notice notices popup modal overlay newsletter subscribe subscription "
    "signup login comment comments disqus replies reply respond discussion share sharing social related recommended recommendations widget widgets "
    "pagination pager banner skip".split())
_CLOSED_BY = {"li": frozenset(["ul", "ol"]), "dt": frozenset(["dl"]), "dd": frozenset(["dl"]), "tr": frozenset(["table"]),
              "td": frozenset(["tr", "table"]), "th": frozenset(["tr", "table"])}


@lru_cache(maxsize=20_000)
def _style(tag: str, attributes: str) -> tuple[str, str]:
    """The style of an element and its part: ``other`` (no article), ``named``
    (none by its names, which may also tell what else a wrapper holds), ``head``
    (no article unless inside one), ``main`` or none."""
    given = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(attributes)} if attributes.strip(" /") else {}
    names = [x.lower() for x in _NAME_PART.findall(f"{given.get('class', '')} {given.get('id', '')}")]
    style = ".".join([tag, *sorted(set(names))])
    hidden = "hidden" in given or given.get("aria-hidden") == "true" or re.search(r"display\s*:\s*none", given.get("style", ""), re.I)
    if tag in _OTHER_TAGS or hidden or given.get("role", "").lower() in _OTHER_ROLES:
        return style, "other"
    if tag not in ("body", "html") and _OTHER_NAMES.intersection(names):
        return style, "named"
    if tag == "header" or (tag == "div" and "header" in names):
        return style, "head"
    return style, "main" if tag in ("article", "main") or given.get("role") == "main" else ""


# What happens to text: it stays, its element's names speak against it, it is an
# article inside such an element and stays if the page has no other, or it goes.
_STAYS, _NAMED, _HELD, _GOES = range(4)


def _fate(part: str, outside: int, inside: bool) -> int:
    """The fate of the text of an element in one whose text fares ``outside``."""
    if part == "other" or (part == "head" and not inside):
        return _GOES
    if part == "named":
        return max(outside, _GOES if inside else _NAMED)
    return _HELD if part == "main" and outside == _NAMED else outside


def blocks(html: str) -> list[tuple[str, str]]:
    """The text blocks that may belong to the article, in page order, each with
    its branch.  If the page marks an article, only what is inside counts."""
    found: list[tuple[str, str, bool]] = []
    held: list[tuple[str, str]] = []
    stack: list[tuple[str, str, int, bool]] = [("", "", _STAYS, False)]  # tag, branch, fate, inside an article
    text: list[str] = []
    dropped: list[int] = []  # the open inline element that is no article: its place in the stack, where its text begins
    at = 0

    def end_dropped() -> None:
        if dropped:
            del text[dropped[1]:]
            dropped.clear()

    def end_block() -> None:
        end_dropped()
        if text:
            words = " ".join("".join(text).split())
            _, branch, fate, inside = stack[-1]
            if words and fate == _STAYS:
                found.append((branch, words, inside))
            elif words and fate == _HELD:
                held.append((branch, words))
            text.clear()

    while at < len(html):
        m = _TAG.search(html, at)
        piece = html[at:m.start() if m else len(html)]
        if piece:
            text.append(unescape(piece) if "&" in piece else piece)
        if not m:
            break
        at = m.end()
        if not m[2]:
            continue
        tag, closing = m[2].lower(), m[1] == "/"
        if tag in _VOID:
            if tag in ("br", "hr"):
                text.append(" ")
            continue
        if closing:
            if tag in _INLINE and all(tag != x[0] for x in stack):
                continue
            if tag not in _INLINE:
                end_block()
            for k in range(len(stack) - 1, 0, -1):
                if stack[k][0] == tag:
                    if dropped and k <= dropped[0]:
                        end_dropped()
                    del stack[k:]
                    break
                if tag == "p" and stack[k][0] not in _INLINE:
                    break
            continue
        if tag in _RAW:
            end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        style, part = _style(tag, m[3])
        if tag in _INLINE:
            if part in ("other", "named") and not dropped:
                dropped[:] = len(stack), len(text)
                stack.append((tag, *stack[-1][1:]))
            continue
        end_block()
        while len(stack) > 1 and (stack[-1][0] == "p" or stack[-1][0] in _INLINE):  # a block ends an open paragraph
            stack.pop()
        if tag in _CLOSED_BY:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k][0] == tag:
                    del stack[k:]
                    break
                if stack[k][0] in _CLOSED_BY[tag]:
                    break
        _, branch, fate, inside = stack[-1]
        stack.append((tag, f"{branch}>{style}", _fate(part, fate, inside), inside or part == "main"))
    end_block()
    marked = any(inside for _, _, inside in found)
    if held and not marked:
        return held
    return [(branch, words) for branch, words, inside in found if words and (inside or not marked)]


def branch_importance(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``site``, ``branch``, ``pages`` that have it, and ``importance``: the mean
    of how far its number of blocks varies over the pages (the entropy of the
    presentation) and how few pages share its texts (one less the entropy of
    the content), both 0 to 1."""
    ship_package(pages.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in passes(batches, "html"):
            rows = []
            for site, page in zip(batch.column("site").to_pylist(), batch.column("html").to_pylist()):
                found = blocks(page or "")
                rows += [(site, branch, True, str(n)) for branch, n in Counter(b for b, _ in found).items()]
                rows += [(site, branch, False, words) for branch, words in set(found)]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)] if rows else [pa.array([], t) for t in types],
                                             ["site", "branch", "shape", "feature"])

    types = [pa.string(), pa.string(), pa.bool_(), pa.string()]
    seen = (pages.select(host(F.col(url)).alias("site"), F.col(html).alias("html"))
            .mapInArrow(run, "site string, branch string, shape boolean, feature string")
            .groupBy("site", "branch", "shape", F.xxhash64("feature").alias("feature")).agg(F.count("*").alias("n")))
    sums = seen.groupBy("site", "branch").agg(
        F.sum(F.when(F.col("shape"), F.col("n"))).alias("pages"), F.sum(F.when(~F.col("shape"), F.col("n"))).alias("texts"),
        F.sum(F.when(F.col("shape"), F.col("n") * F.ln("n"))).alias("shape_logs"),
        F.sum(F.when(~F.col("shape"), F.col("n") * F.ln("n"))).alias("text_logs"))
    most = F.greatest(F.ln("pages"), F.lit(1e-9))
    varied, own = 1 - F.col("shape_logs") / F.col("pages") / most, 1 - F.col("text_logs") / F.col("texts") / most
    return sums.select("site", "branch", "pages", F.when(F.col("pages") < 2, 1.0).otherwise((varied + own) / 2).alias("importance"))


def main_text(pages: DataFrame, url: str = "url", html: str = "html", keep: list[str] | None = None) -> DataFrame:
    """``pages`` (or its columns ``keep``) with ``text``: the article, with
    character references decoded and one blank for all white space.

    Null and empty pages have an empty text.  Pages without a host are taken as
    one site.  A branch on fewer than ``FEWEST_PAGES`` pages of a host stays."""
    path = new_run_dir(pages.sparkSession, "branches")
    judged = stored(branch_importance(pages, url, html).where(F.col("pages") >= FEWEST_PAGES), path)
    best = judged.groupBy("site").agg(F.max("importance").alias("best"))
    common = (judged.join(best, "site").where(F.col("importance") < LEAST_IMPORTANCE * F.col("best"))
              .groupBy("site").agg(F.collect_set("branch").alias("site_branches")))
    given = pages.drop("site_branches").withColumn("page_site", host(F.col(url))).join(common.withColumnRenamed("site", "page_site"), "page_site", "left")

    def compute(batch: pa.RecordBatch) -> list:
        out = []
        for page, dropped in zip(batch.column(html).to_pylist(), batch.column("site_branches").to_pylist()):
            gone = set(dropped or ())
            out.append(" ".join(words for branch, words in blocks(page or "")
                                if not gone or not any(branch == g or branch.startswith(g + ">") for g in gone)))
        return [np.array(out, object)]

    kept = [c for c in pages.columns if c != "site_branches"] if keep is None else keep
    return with_columns(given, html, "text string", compute, ("site_branches",), kept)
