"""The archive mirror against the feeds: plans, gaps, orphans and storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingkit.functions.columns import month_end, utc_date
from filingkit.operators import plan as pl
from filingkit.operators.latest import latest_by
from filingkit.sources import feeds, mirror_files, tables


def plan_of(feed_docs: DataFrame, with_listing: bool = False) -> DataFrame:
    """Archive plan rows for every item of the given feed documents."""
    extra = ("formtype", "companyname", "link", "files") if with_listing else ("link", "files")
    items = feeds.feed_items(feed_docs)
    return pl.plan_archives(items, extra)


def plan_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route, source URL and mirror file name of every listed filing with a CIK."""
    return plan_of(tables.feed_docs(spark, data_dir)).select(
        "feed_id", "year", "month", "cik", "route", "source_url", "filing_id")


def legacy_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loose .xml and .xsd files each legacy item needs fetched."""
    return pl.legacy_members(plan_of(tables.feed_docs(spark, data_dir)))


def pending_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned archives the mirror does not hold under their month yet."""
    return pl.pending_downloads(plan_of(tables.feed_docs(spark, data_dir)), tables.filing_archives(spark, data_dir))


def index_mirror_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned, held, missing and orphaned archives per feed month."""
    planned = plan_of(tables.feed_docs(spark, data_dir)).select(*pl.PLAN_KEY).distinct().withColumn("p", F.lit(1))
    held = pl.held_keys(tables.filing_archives(spark, data_dir)).withColumn("h", F.lit(1))
    both = planned.join(held, pl.PLAN_KEY, "full_outer")
    return both.groupBy("year", "month").agg(
        F.count("p").alias("n_planned"),
        F.count(F.when(F.col("p").isNotNull() & F.col("h").isNotNull(), 1)).alias("n_held"),
        (F.count("p") - F.count(F.when(F.col("p").isNotNull() & F.col("h").isNotNull(), 1))).alias("n_missing"),
        F.count(F.when(F.col("p").isNull(), 1)).alias("n_orphans"))


def orphan_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held (year, month, filing_id) keys that no feed item plans under that
    month; ``planned_elsewhere`` when the filing is planned under another.
    One left join on filing_id answers both questions."""
    planned = plan_of(tables.feed_docs(spark, data_dir)).select(
        F.col("year").alias("py"), F.col("month").alias("pm"), "filing_id").distinct()
    archives = tables.filing_archives(spark, data_dir).select(*pl.PLAN_KEY, "cik", "stored_at")
    held = archives.groupBy(*pl.PLAN_KEY).agg(F.max_by("cik", "stored_at").alias("cik"))
    joined = held.join(planned, "filing_id", "left")
    same = (F.col("py") == F.col("year")) & (F.col("pm") == F.col("month"))
    per_key = joined.groupBy(*pl.PLAN_KEY, "cik").agg(
        F.max(F.coalesce(same, F.lit(False))).alias("here"), F.max(F.col("py").isNotNull()).alias("anywhere"))
    return per_key.where(~F.col("here")).select(
        "year", "month", "filing_id", "cik", F.col("anywhere").alias("planned_elsewhere"))


def mirror_storage_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, archives, repeats and bytes per feed month of the mirror."""
    a = tables.filing_archives(spark, data_dir).select(
        *pl.PLAN_KEY, "stored_at", F.octet_length("content").cast("bigint").alias("n_bytes"))
    per_key = a.groupBy(*pl.PLAN_KEY).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("n_bytes").alias("bytes"),
        F.max_by("n_bytes", "stored_at").alias("latest_bytes"), F.max("stored_at").alias("last_stored"))
    out = per_key.groupBy("year", "month").agg(
        F.sum("rows").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_archives"),
        F.sum("bytes").cast("bigint").alias("bytes"), F.sum("latest_bytes").cast("bigint").alias("unique_bytes"),
        F.max("last_stored").alias("last_stored"))
    return out.select("year", "month", "n_rows", "n_archives", (F.col("n_rows") - F.col("n_archives")).alias("n_repeats"),
                      "bytes", "unique_bytes", "last_stored")


def latest_per_key(archives: DataFrame) -> DataFrame:
    """The latest stored row of every (year, month, filing_id), reduced
    map-side (see ``operators.latest``)."""
    return latest_by(archives, pl.PLAN_KEY, "stored_at")


def mirror_to_files(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the mirror as ``YYYY/MM/filing_id`` files under ``root`` (a new
    folder under the shared folder when not given) and list what is there."""
    from filingkit.session import new_run_dir
    root = root or new_run_dir(spark, "mirror-files")
    archives = tables.filing_archives(spark, data_dir).select(*pl.PLAN_KEY, "stored_at", "content")
    mirror_files.write_mirror_files(latest_per_key(archives), root)
    return mirror_files.list_mirror_files(spark, root)


def read_mirror_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lay the stored mirror out as folders (``mirror_to_files``), then read
    that folder tree back into an archive table."""
    from filingkit.session import new_run_dir
    root = new_run_dir(spark, "mirror-files")
    archives = tables.filing_archives(spark, data_dir).select(*pl.PLAN_KEY, "stored_at", "content")
    mirror_files.write_mirror_files(latest_per_key(archives), root)
    return mirror_files.read_mirror_files(spark, root)


def archive_store_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed month of the mirror: rows and how many days after the month's
    end they were stored, with the rows back-filled more than a year late.
    Reads keys and timestamps only, never archive bytes."""
    a = tables.filing_archives(spark, data_dir).select("year", "month", "stored_at")
    lag = F.datediff(utc_date(F.col("stored_at")), month_end(F.col("year"), F.col("month"))).cast("int")
    return a.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min(lag).alias("min_lag_days"), F.max(lag).alias("max_lag_days"),
        F.count(F.when(lag > 365, 1)).alias("n_backfilled"))
