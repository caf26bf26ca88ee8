"""End-to-end jobs that write their outputs: the filing index, the fact table,
CSV exports, the index-then-facts job for a year range and the catalog.

Each job materializes what it fetched or parsed once (Parquet under its
output folder) and derives every further output from that copy, so bytes are
read and parsed once however many outputs there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingkit.operators import catalog as cat
from filingkit.operators import facts as fx
from filingkit.operators import index as ix
from filingkit.operators import plan as pl
from filingkit.operators.likely import with_likely_keys
from filingkit.session import new_run_dir
from filingkit.sources import csv_files, feeds, tables, versioned


def build_index(feed_docs: DataFrame, out_dir: str) -> DataFrame:
    """Index every feed document; writes ``index`` (Parquet, with feed_id),
    ``index_csv`` (headerless, six columns, refusing an existing target) and
    ``feed_quality`` (items lost to malformed markup, per document).

    The documents are decoded and their items parsed once: the parsed
    occurrences are persisted for the two outputs and released at the end
    (a lost block is recomputed from the stored feeds)."""
    from pyspark import StorageLevel
    spark = feed_docs.sparkSession
    keep = ["feed_id", "year", "month", "is_feed", "n_item_tags"]
    occ = feeds.item_occurrences(feeds.decoded_feed_docs(feed_docs), keep, outer=True, parse=True) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    try:
        items = feeds.parse_items(occ, ["feed_id", "year", "month"])
        ix.filing_index(items, ("feed_id",)).write.mode("errorifexists").parquet(f"{out_dir}/index")
        feeds.quality_from_occurrences(occ).write.mode("errorifexists").parquet(f"{out_dir}/feed_quality")
    finally:
        occ.unpersist()
    stored = spark.read.parquet(f"{out_dir}/index")
    csv_files.write_index_csv(stored, f"{out_dir}/index_csv")
    return stored


def build_filing_index(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The typed filing index of every stored feed document, one row per listed item, written with its
    CSV and per-document quality counts."""
    out_dir = out_dir or new_run_dir(spark, "filing-index")
    return build_index(tables.feed_docs(spark, data_dir), out_dir).select(*ix.INDEX_COLUMNS)


def export_index_csv(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the index as headerless CSV to a new folder and read it back."""
    path = path or new_run_dir(spark, "index-csv")
    index = ix.filing_index(feeds.feed_items(tables.feed_docs(spark, data_dir)))
    csv_files.write_index_csv(index, path)
    return csv_files.read_index_csv(spark, path)


def extract_facts(archives: DataFrame, out_dir: str) -> DataFrame:
    """Parse every archive once into ``facts`` (Parquet, error rows kept);
    then write ``facts_csv`` (nine columns, good rows) and ``rejected``
    (filings that yield no instance, with the reason) from that copy."""
    spark = archives.sparkSession
    facts = fx.extract_custom_facts(archives, ("year", "month", "cik", "stored_at"))
    facts.write.mode("errorifexists").parquet(f"{out_dir}/facts")
    stored = spark.read.parquet(f"{out_dir}/facts")
    csv_files.write_facts_csv(stored, f"{out_dir}/facts_csv")
    rejected = stored.where(F.col("pos").isNull() & F.col("error").isNotNull()).select(
        "filing_id", "cik", "year", "month", "stored_at", F.col("error").alias("reason"))
    rejected.write.mode("errorifexists").parquet(f"{out_dir}/rejected")
    return stored


def extract_custom_facts_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every mirrored filing's custom facts (error rows kept), written as Parquet, headerless CSV and a
    rejected list; returns the fact table."""
    out_dir = out_dir or new_run_dir(spark, "facts")
    return extract_facts(tables.filing_archives(spark, data_dir), out_dir).select(*fx.FACT_COLUMNS)


def export_facts_csv(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Good custom facts written as headerless nine-column CSV to a new folder and read back as text."""
    path = path or new_run_dir(spark, "facts-csv")
    csv_files.write_facts_csv(fx.extract_custom_facts(tables.filing_archives(spark, data_dir)), path)
    return csv_files.read_facts_csv(spark, path)


NOT_MIRRORED = "not mirrored"


def facts_for_index(feed_docs: DataFrame, archives: DataFrame, from_year: int | None, to_year: int | None,
                    out_dir: str) -> DataFrame:
    """The whole index-then-facts job for a year range: index the feeds of those years, then
    give every indexed filing's facts (error rows included) with its CIK, form
    and date; index rows whose archive is not held give a 'not mirrored' row.

    Only feeds of those years are read.  Archives are looked up by filing_id in
    any month, and stay where they are read: a bitmap of the indexed ids picks
    those to parse, and only the facts they yield are joined with the index."""
    spark = feed_docs.sparkSession
    if from_year is None and to_year is None:
        raise ValueError("give from_year, to_year or both")
    years = [y for y in (from_year, to_year) if y is not None]
    docs = feed_docs.where(F.col("year").between(years[0], years[-1]) & F.col("month").between(1, 12))
    items = feeds.feed_items(docs, ["feed_id", "year", "month"])
    _route, _source, filing_id = pl.archive_route()
    keyed = items.withColumn("filing_id", filing_id)
    index = ix.filing_index(keyed, ("feed_id", "filing_id"))
    index.write.mode("errorifexists").parquet(f"{out_dir}/index")
    listing = spark.read.parquet(f"{out_dir}/index").select("filing_id", "cik", "formtype", "filingdate")
    facts = fx.extract_custom_facts(with_likely_keys(archives, listing, "filing_id"))
    found = facts.join(listing, "filing_id")
    missing = listing.join(archives.select("filing_id"), "filing_id", "left_anti")
    null_cols = [F.lit(None).cast(f.dataType).alias(f.name) for f in facts.schema.fields
                 if f.name not in ("filing_id", "error")]
    missing = missing.select("filing_id", *null_cols, F.lit(NOT_MIRRORED).alias("error"), "cik", "formtype", "filingdate")
    out = found.unionByName(missing).select(*fx.FACT_COLUMNS, "cik", "formtype", "filingdate")
    out.write.mode("errorifexists").parquet(f"{out_dir}/facts")
    return spark.read.parquet(f"{out_dir}/facts")


def facts_for_indexed_filings(spark: SparkSession, data_dir: str, from_year: int | None = 2018,
                              to_year: int | None = 2019, out_dir: str | None = None) -> DataFrame:
    """Index the feeds of a year range (2018-2019 by default), then give each indexed filing's facts or
    a 'not mirrored' row."""
    out_dir = out_dir or new_run_dir(spark, "indexed-facts")
    return facts_for_index(tables.feed_docs(spark, data_dir), tables.filing_archives(spark, data_dir),
                           from_year, to_year, out_dir)


def upsert_catalog(feed_docs: DataFrame, existing: DataFrame, root: str) -> DataFrame:
    """Merge all listed filings into the catalog and write it, sorted by key,
    as a new version under ``root``; the previous version stays current until
    the write has committed."""
    spark = feed_docs.sparkSession
    items = feeds.feed_items(feed_docs, ["feed_id", "year", "month"], keep_xml=True)
    merged = cat.upsert(existing, items)
    path = versioned.write_version(merged, root, sort_by=cat.CATALOG_KEY)
    return spark.read.parquet(path)


def catalog_upsert(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The catalog after merging every listed filing into the stored catalog (one row per company and
    filing date)."""
    root = root or new_run_dir(spark, "catalog")
    current = versioned.current_version(spark, root)
    existing = spark.read.parquet(current) if current else tables.catalog_snapshot(spark, data_dir)
    out = upsert_catalog(tables.feed_docs(spark, data_dir), existing, root)
    return out.select(*cat.CATALOG_COLUMNS)
