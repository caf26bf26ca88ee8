"""Reports on the amounts and notes that filings report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingkit.operators import index as ix
from filingkit.operators import plan as pl
from filingkit.operators import reported
from filingkit.operators.financials import company_financials
from filingkit.session import new_run_dir
from filingkit.sources import feeds, tables


def reported_facts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every fact of every mirrored filing, written as a table (``facts``)
    beside the list of filings that cannot be read (``rejected``)."""
    out_dir = out_dir or new_run_dir(spark, "reported-facts")
    reported.reported_facts(tables.filing_archives(spark, data_dir)).write.mode("errorifexists").parquet(f"{out_dir}/facts")
    stored = spark.read.parquet(f"{out_dir}/facts")
    stored.where("error IS NOT NULL").select("filing_id", "year", "month", F.col("error").alias("reason")).write.parquet(f"{out_dir}/rejected")
    return stored.where("error IS NULL").select(*reported.REPORTED_COLUMNS)


def quarterly_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each company's revenue and profit by quarter, last quarters derived from the annual report."""
    return reported.quarterly_results(tables.filing_archives(spark, data_dir))


def custom_metric_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company-specific measures compared across all companies that report them."""
    return reported.compared_metrics(tables.filing_archives(spark, data_dir))


def text_block_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each narrative note changed since the company's report before."""
    return reported.note_changes(tables.filing_archives(spark, data_dir))


def industry_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, profit, assets and the typical margin by industry and year."""
    reports = company_financials(tables.filing_archives(spark, data_dir), ("year", "month"))
    return reported.industry_financials(reports, tables.registrants(spark, data_dir))


def financials_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main figures that were public on the date of each company look-up."""
    items = feeds.feed_items(tables.feed_docs(spark, data_dir))
    listings = ix.filing_index(items.withColumn("filing_id", pl.archive_route()[2]), ("filing_id",))
    return reported.financials_as_of(tables.lookup_requests(spark, data_dir), company_financials(tables.filing_archives(spark, data_dir)), listings)
