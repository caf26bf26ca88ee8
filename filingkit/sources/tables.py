"""The six stored tables of the filing warehouse, read as Parquet.

Reads are lazy: Catalyst prunes the columns each job selects, so a job that
needs only keys never reads archive or feed bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED_DOCS = "feed_docs"
FILING_ARCHIVES = "filing_archives"
REGISTRANTS = "registrants"
PRIMARY_DOCS = "primary_docs"
CATALOG_SNAPSHOT = "catalog_snapshot"
LOOKUP_REQUESTS = "lookup_requests"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def feed_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FEED_DOCS)


def filing_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FILING_ARCHIVES)


def registrants(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, REGISTRANTS)


def primary_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PRIMARY_DOCS)


def catalog_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CATALOG_SNAPSHOT)


def lookup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LOOKUP_REQUESTS)
