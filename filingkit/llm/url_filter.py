"""URL rules whose decisions reach the aliases of a page.

A page that redirects to another address, or names one as its canonical
address, is the same page under another name.  Addresses so linked form
components; a page without a rule of its own takes the decision of its
component, where one allowed address outweighs any number of blocked ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingkit.llm.columns import bind
from filingkit.operators.components import connected_components

ALLOW, BLOCK = "allow", "block"


def host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``, A-Z in lower
    case; empty for a null url or one without ``://``."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def address(url: Column) -> Column:
    """A url without its scheme and fragment, the same for all spellings of the
    host; null if it has no host."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1)
    return F.when(host(url) != "", F.concat(host(url), F.when(path(url) == "", "/").otherwise(path(url)), query))


def matching_rule(site: Column, page: Column, rules: list[tuple[str, str, str]]) -> Column:
    """A struct of ``rule`` (host and path) and ``verdict`` of the longest rule
    that fits, or null.  A rule is (verdict, host, path) and fits its host and
    all subdomains where the page's path begins with the rule's."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, domain, start in sorted(rules, key=lambda r: (len(r[1] + r[2]), r[0] == ALLOW)):
        fits = ((site == domain) | site.endswith("." + domain)) & page.startswith(start)
        found = F.when(fits, F.struct(F.lit(domain + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def page_aliases(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Links from each page to the address it redirects to or calls canonical
    (``src``, ``dst``).  Relative addresses are completed from the page's own;
    those of other schemes, such as ``mailto:``, are none.  What stands in
    comments and scripts is no link."""
    markup = F.regexp_replace(F.coalesce(html, F.lit("")), r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)", " ")
    tags = F.regexp_extract_all(markup, F.lit(r"(?is)<(?:link|meta)\b[^>]*>"), F.lit(0))
    canonical = r"""(?is)^<link\b.*\srel\s*=\s*(?:"(?:[^"]*\s)?canonical[\s"]|'(?:[^']*\s)?canonical[\s']|canonical[\s/>])"""
    attribute = r"""(?is)\shref\s*=\s*["']?\s*([^"'\s>]+)"""
    refresh = r"""(?is)\scontent\s*=\s*["']?[^"'>]*?url\s*=\s*['"]?([^"'\s>]+)"""

    def target(tag: Column) -> Column:
        return (F.when(tag.rlike(canonical), F.regexp_extract(tag, attribute, 1))
                .when(tag.rlike(r"""(?is)^<meta\b.*\shttp-equiv\s*=\s*["']?refresh\b"""), F.regexp_extract(tag, refresh, 1)).otherwise(""))

    found = pages.select(F.col(url).alias("url"), F.explode(F.transform(tags, target)).alias("to")).where("to != ''")
    return (found.select(address(F.col("url")).alias("src"), address(completed(F.regexp_replace("to", "&amp;", "&"), F.col("url"))).alias("dst"))
            .where("src != dst"))


def completed(to: Column, base: Column) -> Column:
    """The whole url that a reference ``to`` means on the page ``base``; null
    for schemes without a host."""
    own = F.regexp_extract(to, r"(?s)^[^?#]*", 0)
    folder = F.concat(F.lit("/"), F.regexp_extract(path(base), r"(?s)^/?(.*/)?", 1))
    full = (F.when(own == "", path(base)).when(own.startswith("/"), own).otherwise(F.concat(folder, own)))
    return (F.when(to.rlike(r"(?i)^[a-z][a-z0-9+.-]*://"), to)
            .when(to.startswith("//"), F.concat(F.lit("http:"), to))
            .when(to.rlike(r"(?i)^[a-z][a-z0-9+.-]*:"), F.lit(None).cast("string"))
            .when(to.startswith("#"), base)
            .otherwise(F.concat(F.lit("http://"), host(base), _without_dots(full), F.regexp_extract(to, r"(?s)^[^?#]*(.*)$", 1))))


def _without_dots(page: Column) -> Column:
    """A path with its ``.`` and ``..`` steps taken."""
    def step(taken: Column, name: Column) -> Column:
        return (F.when(name == "..", F.slice(taken, F.lit(1), F.greatest(F.size(taken) - 1, F.lit(1))))
                .when(name == ".", taken).otherwise(F.concat(taken, F.array(name))))

    walked = F.aggregate(F.split(F.regexp_replace(page, r"/(\.\.?)$", "/$1/"), "/"), F.array().cast("array<string>"), step)
    return F.when(page.contains("/."), F.array_join(walked, "/")).otherwise(page)


def judge_pages(pages: DataFrame, rules: list[tuple[str, str, str]], aliases: DataFrame | None = None, url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``from_alias``.

    ``aliases`` (``src``, ``dst`` addresses, see :func:`address`) defaults to
    those that the pages' own html states.  The page's own rule decides; else
    an allowed alias allows it, a blocked one blocks it, and otherwise it is
    allowed.  Null and malformed urls have no rule and no aliases."""
    links = page_aliases(pages, url) if aliases is None else aliases.select("src", "dst")
    groups = connected_components(links)
    full = F.concat(F.lit("http://"), F.col("node"))
    decided = (groups.withColumn("verdict", matching_rule(host(full), path(full), rules)["verdict"])
               .groupBy("component").agg(F.min("verdict").alias("inherited")).where("inherited IS NOT NULL"))  # allow sorts before block
    inherited = groups.join(decided, "component").select(F.col("node").alias("alias_of"), "inherited")
    kept = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict", "from_alias", "alias_of", "inherited", "own")]
    return (pages.select(*(f"`{c}`" for c in kept)).withColumns({"host": host(F.col(url)), "path": path(F.col(url)), "alias_of": address(F.col(url))})
            .withColumn("own", bind(F.struct("host", "path"), lambda u: matching_rule(u["host"], u["path"], rules)))
            .join(inherited, "alias_of", "left")
            .withColumns({"rule": F.col("own.rule"), "verdict": F.coalesce("own.verdict", "inherited", F.lit(ALLOW)),
                          "from_alias": F.col("own").isNull() & F.col("inherited").isNotNull()})
            .drop("alias_of", "own", "inherited"))
