"""Bring the archive mirror up to date for a year range or a month.

calendar -> fetch feeds -> items -> plan -> pending (against the mirror as
stored) -> fetch enclosure archives, or fetch and pack the loose files of
legacy items -> append the complete archives to the mirror table,
partitioned by feed year and month.  Fetched feeds are written once to the
run folder before anything branches off them, so no URL is requested twice
in a run.  Archives are fetched and stored a few feed months at a time: a run
that stops halfway keeps the months it finished, and the next fetches the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingkit.operators import pack as pk
from filingkit.operators import plan as pl
from filingkit.plans.index_reports import DEFAULT_BASE_URL, calendar
from filingkit.session import new_run_dir
from filingkit.session import stored as stored_table
from filingkit.sources import feeds, mirror_files, versioned
from filingkit.sources.fetch import fetch_urls, rewrite_prefix

MIRROR_COLUMNS = ["filing_id", "cik", "year", "month", "source_url", "stored_at", "content"]


def read_mirror(spark: SparkSession, mirror_path: str) -> DataFrame | None:
    """The mirror table at ``mirror_path``, or None when it does not exist yet."""
    if not versioned.exists(spark, mirror_path):
        return None
    return mirror_files.read_mirror_table(spark, mirror_path)


def month_groups(pending: DataFrame, size: int) -> list[tuple[int, int]]:
    """First and last month (year * 12 + month) of each run of feed months that
    together have about ``size`` pending archives; a month is never cut."""
    months = pending.groupBy((F.col("year") * 12 + F.col("month")).alias("month")).count().orderBy("month").collect()
    groups, first, held = [], None, 0
    for month, count in months:
        first, held = first or month, held + count
        if held >= size or month == months[-1][0]:
            groups.append((first, month))
            first, held = None, 0
    return groups


def _fetched_archives(pending: DataFrame, plan: DataFrame, resolve: dict[str, str], fetching: dict) -> DataFrame:
    """Each pending archive with its ``content``, or the ``error``."""
    enclosures = pending.where(F.col("route") == pl.ENCLOSURE)
    got = fetch_urls(enclosures.withColumn("fetch_url", rewrite_prefix(F.col("source_url"), resolve)),
                     "fetch_url", **fetching)
    enclosure_rows = got.select(*pl.PLAN_KEY, "route", "source_url", "content", "error")

    legacy = pending.where(F.col("route") == pl.LEGACY)
    members = pl.legacy_members(plan.join(legacy.select(*pl.PLAN_KEY), pl.PLAN_KEY, "left_semi"))
    member_keys = plan.join(legacy.select(*pl.PLAN_KEY), pl.PLAN_KEY, "left_semi").select(*pl.PLAN_KEY).distinct()
    fetched_members = fetch_urls(members.withColumn("fetch_url", rewrite_prefix(F.col("url"), resolve)),
                                 "fetch_url", **fetching)
    packed = pk.pack_archives(fetched_members)
    legacy_rows = legacy.join(member_keys, pl.PLAN_KEY).join(packed, "filing_id", "left").select(
        *pl.PLAN_KEY, "route", "source_url", "content",
        F.coalesce("error", F.when(F.col("content").isNull(), F.lit("no loose files to fetch"))).alias("error"))
    return enclosure_rows.unionByName(legacy_rows)


def mirror_filings(spark: SparkSession, from_year: int | None, to_year: int | None, mirror_path: str,
                   month: int | None = None, base_url: str = DEFAULT_BASE_URL, resolve: dict[str, str] | None = None,
                   run_dir: str | None = None, archives_per_commit: int = 100_000, **fetching) -> DataFrame:
    """Returns one status row per pending archive: stored or failed (and why).
    A month whose feed can't be fetched gives a failed row of route ``feed``.
    ``fetching`` goes to ``fetch_urls``."""
    run_dir = run_dir or new_run_dir(spark, "mirror-run")
    resolve = resolve or {}
    cal = calendar(spark, from_year, to_year, month, base_url)
    fetched = fetch_urls(cal.withColumn("fetch_url", rewrite_prefix(F.col("feed_url"), resolve)), "fetch_url",
                         **fetching)
    fetched.select("year", "month", "feed_url", "content", "n_attempts", "error") \
        .withColumn("fetched_at", F.current_timestamp()).write.parquet(f"{run_dir}/feeds")
    feeds_read = spark.read.parquet(f"{run_dir}/feeds")
    feed_docs = feeds_read.where(F.col("content").isNotNull()) \
        .withColumn("feed_id", F.xxhash64("feed_url", "fetched_at"))
    plan = stored_table(pl.plan_archives(feeds.feed_items(feed_docs), ("link", "files")), f"{run_dir}/plan")
    mirror = read_mirror(spark, mirror_path)
    held = mirror.select(*pl.PLAN_KEY) if mirror is not None else plan.select(*pl.PLAN_KEY).where(F.lit(False))
    pending = pl.pending_downloads(plan, held)
    pending.write.parquet(f"{run_dir}/pending")
    pending = spark.read.parquet(f"{run_dir}/pending")
    cik_of = plan.groupBy(*pl.PLAN_KEY).agg(F.min("cik").alias("cik"))

    done = []
    for months in month_groups(pending, archives_per_commit):
        part = pending.where((F.col("year") * 12 + F.col("month")).between(*months))
        got = stored_table(_fetched_archives(part, plan, resolve, fetching), f"{run_dir}/outcome-{len(done)}")
        new = got.where(F.col("content").isNotNull()).join(cik_of, pl.PLAN_KEY, "left") \
            .withColumn("stored_at", F.current_timestamp()).select(*MIRROR_COLUMNS)
        mirror_files.write_mirror_table(new, mirror_path)
        done.append(f"{run_dir}/outcome-{len(done)}")
    missing = feeds_read.where(F.col("content").isNull()).select(
        "year", "month", F.lit(None).cast("string").alias("filing_id"), F.lit("feed").alias("route"), F.col("feed_url").alias("source_url"),
        F.lit(None).cast("binary").alias("content"), "error")
    outcome = spark.read.parquet(*done).unionByName(missing) if done else missing
    return outcome.select(*pl.PLAN_KEY, "route", "source_url",
                          F.when(F.col("content").isNotNull(), "stored").otherwise("failed").alias("status"),
                          F.octet_length("content").cast("bigint").alias("n_bytes"), "error")
