"""Filing index and facts straight from the network, without a stored mirror.

Feeds and archives are fetched by URL, each URL once, and written to the run
folder before anything branches off them.  Whatever cannot be fetched or read
becomes an error row; one failure never stops the rest.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingkit.operators import facts as fx
from filingkit.operators.index import INDEX_COLUMNS
from filingkit.plans.jobs import build_index
from filingkit.session import stored
from filingkit.sources import csv_files
from filingkit.sources.archives import parse_instances
from filingkit.sources.fetch import fetch_urls

NOT_FETCHED = "not fetched"
NOT_A_FEED = "not a feed"
NO_ID = "no id"
LISTING_COLUMNS = ["year", "month", "id", "cik", "formtype", "filingdate"]


def _only(rows: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``rows`` with the named columns (name -> type); those it lacks are null."""
    return rows.select(*(F.col(c) if c in rows.columns else F.lit(None).cast(kind).alias(c) for c, kind in columns.items()))


def fetch_filing_index(feed_urls: DataFrame, out_dir: str, **fetching) -> DataFrame:
    """The index of the feeds at ``feed_urls`` (``year``, ``month``, ``feed_url``,
    such as ``index_reports.calendar`` gives), and a row with ``error`` for each
    feed that cannot be fetched or is none.

    Writes the fetched documents and all that ``jobs.build_index`` writes, the
    index as headerless CSV included.  ``fetching`` goes to ``fetch_urls``."""
    got = stored(fetch_urls(feed_urls.select("year", "month", "feed_url"), "feed_url", **fetching)
                 .withColumns({"feed_id": F.monotonically_increasing_id(), "fetched_at": F.current_timestamp()}), f"{out_dir}/feeds")
    index = build_index(got.where(F.col("content").isNotNull()).drop("error"), out_dir).select(*INDEX_COLUMNS)
    columns = dict(index.dtypes) | {"error": "string"}
    other = got.sparkSession.read.parquet(f"{out_dir}/feed_quality").where(~F.col("is_feed")).select("feed_id")
    failed = got.where(F.col("content").isNull()).select("year", "month", F.lit(NOT_FETCHED).alias("error"))
    no_feed = got.join(other, "feed_id", "left_semi").select("year", "month", F.lit(NOT_A_FEED).alias("error"))
    return _only(index, columns).unionByName(_only(failed, columns)).unionByName(_only(no_feed, columns))


def fetch_filing_facts(feed_urls: DataFrame, out_dir: str, locate: Callable[[Column], Column] = lambda url: url, **fetching) -> DataFrame:
    """Index the feeds, fetch the archive at every index row's id and give its
    custom facts with the row's month, id, CIK, form and date.

    ``locate`` maps an id to the URL to ask, for instance a mirror's.  A filing
    listed twice is fetched once and gives its facts twice.  Writes the facts
    as Parquet and as headerless CSV."""
    index = stored(fetch_filing_index(feed_urls, f"{out_dir}/index-run", **fetching), f"{out_dir}/listing")
    listed = index.where(F.col("error").isNull()).select(*LISTING_COLUMNS)
    has_id = F.coalesce(F.col("id") != "", F.lit(False))
    urls = listed.where(has_id).select("id").distinct().withColumn("url", locate(F.col("id")))
    got = stored(fetch_urls(urls, "url", **fetching).select("id", "content"), f"{out_dir}/archives")

    archives = got.where(F.col("content").isNotNull()).select(
        F.col("id").alias("filing_id"), F.current_timestamp().alias("stored_at"), F.lit(None).cast("int").alias("year"),
        F.lit(None).cast("int").alias("month"), F.lit(None).cast("string").alias("cik"), "content")
    facts = fx.explode_facts(fx.fact_records(parse_instances(archives))).withColumnRenamed("filing_id", "id")
    fact_columns = {c: kind for c, kind in facts.dtypes if c != "id"}
    columns = dict(listed.dtypes) | fact_columns
    found = listed.join(facts, "id")
    failed = listed.join(got.where(F.col("content").isNull()).select("id"), "id", "left_semi").withColumn("error", F.lit(NOT_FETCHED))
    unnamed = listed.where(~has_id).withColumn("error", F.lit(NO_ID))
    passed_on = index.where(F.col("error").isNotNull()).select(*LISTING_COLUMNS, "error")
    rows = found.select(*columns)
    for errors in (failed, unnamed, passed_on):
        rows = rows.unionByName(_only(errors, columns))
    out = stored(rows, f"{out_dir}/facts")
    csv_files.write_facts_csv(out, f"{out_dir}/facts_csv")
    return out
