"""Archive planning: where each listed filing's archive comes from, under
which name the mirror stores it, and which archives are still missing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingkit.functions.columns import drop_extension, last_path_segment

ENCLOSURE = "enclosure"
LEGACY = "legacy"
PLAN_KEY = ["year", "month", "filing_id"]


def archive_route() -> tuple[Column, Column, Column]:
    """(route, source_url, filing_id) of a feed item, as column expressions.

    With an enclosure: its first URL, stored as ``{cik}-{URL file name}``;
    without: the index link, stored as ``{cik}-{link file name without
    extension}-xbrl.zip``.  The CIK is used as listed; a NULL CIK gives a NULL
    filing_id."""
    has_enclosure = F.size("enclosures") > 0
    first = F.get(F.col("enclosures"), 0)
    source = F.when(has_enclosure, first).otherwise(F.col("link"))
    name = F.when(has_enclosure, last_path_segment(first)) \
        .otherwise(F.concat(drop_extension(last_path_segment(F.col("link"))), F.lit("-xbrl.zip")))
    route = F.when(has_enclosure, F.lit(ENCLOSURE)).otherwise(F.lit(LEGACY))
    return route, source, F.concat(F.col("cik"), F.lit("-"), name)


def plan_archives(items: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Route every item with a CIK (see ``archive_route``).  One row per item
    occurrence."""
    route, source, filing_id = archive_route()
    return items.where(F.col("cik").isNotNull()).select(
        "feed_id", "year", "month", "cik",
        route.alias("route"), source.alias("source_url"), filing_id.alias("filing_id"),
        *extra,
    )


def legacy_members(plan: DataFrame) -> DataFrame:
    """Loose files of legacy items that end in .xml or .xsd (case-sensitive),
    with their 1-based position in the item's whole file list."""
    legacy = plan.where(F.col("route") == LEGACY)
    files = legacy.select("filing_id", F.posexplode("files").alias("i", "url"))
    wanted = files.where(F.col("url").endswith(".xml") | F.col("url").endswith(".xsd"))
    return wanted.select(
        "filing_id", (F.col("i") + 1).cast("int").alias("member_pos"),
        last_path_segment(F.col("url")).alias("member_name"), "url",
    ).dropDuplicates(["filing_id", "member_pos"])


def planned_keys(plan: DataFrame) -> DataFrame:
    """One row per planned (year, month, filing_id); if items with one key
    differ, the smallest source URL and its route win."""
    return plan.groupBy(*PLAN_KEY).agg(F.min_by("route", "source_url").alias("route"),
                                       F.min("source_url").alias("source_url"))


def held_keys(archives: DataFrame) -> DataFrame:
    return archives.select(*PLAN_KEY).distinct()


def pending_downloads(plan: DataFrame, archives: DataFrame) -> DataFrame:
    """Planned archives the mirror does not hold under the same month and name."""
    return planned_keys(plan).join(held_keys(archives), PLAN_KEY, "left_anti") \
        .select("year", "month", "filing_id", "route", "source_url")
