"""Incremental jobs: grow the filing index with new feed documents and the
fact table with newly mirrored filings, each exactly once.

State lives in a folder of committed runs (``sources.versioned``).  A run
writes its rows and the keys it covered into its own run folder and marks it
committed last, so a run stopped midway leaves no trace that counts: the next
run sees the same keys as uncovered and does them again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filingkit.operators import facts as fx
from filingkit.operators import index as ix
from filingkit.operators.likely import with_likely_keys
from filingkit.session import new_run_dir, stored
from filingkit.sources import feeds, tables, versioned

INCREMENTAL_INDEX_COLUMNS = [*ix.INDEX_COLUMNS, "feed_id"]


def _covered(spark: SparkSession, root: str, key: str, key_type: T.DataType) -> DataFrame:
    runs = versioned.committed_runs(spark, root)
    if not runs:
        return spark.createDataFrame([], T.StructType([T.StructField(key, key_type)]))
    return spark.read.parquet(*[f"{r}/covered" for r in runs])


def stored_rows(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The rows of every committed run under ``root``."""
    runs = versioned.committed_runs(spark, root)
    if not runs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{r}/rows" for r in runs])


def _commit(spark: SparkSession, run: str) -> None:
    versioned.touch(spark, f"{run}/{versioned.COMMITTED}")


def index_new_feeds(feed_docs: DataFrame, root: str) -> int:
    """Index feed documents whose feed_id is not covered yet; returns the
    number of documents this run covered."""
    spark = feed_docs.sparkSession
    covered = _covered(spark, root, "feed_id", T.LongType())
    new_docs = feed_docs.join(covered, "feed_id", "left_anti")
    run = f"{root.rstrip('/')}/{versioned.new_run_name()}"
    new_docs.select("feed_id").distinct().write.parquet(f"{run}/covered")
    ids = spark.read.parquet(f"{run}/covered")
    if ids.limit(1).count() == 0:
        return 0
    docs = feed_docs.join(ids, "feed_id", "left_semi")
    rows = ix.filing_index(feeds.feed_items(docs, ["feed_id", "year", "month"]), ("feed_id",))
    rows.select(*INCREMENTAL_INDEX_COLUMNS).write.parquet(f"{run}/rows")
    _commit(spark, run)
    return ids.count()


def incremental_index_schema(spark: SparkSession) -> T.StructType:
    """Schema of the incrementally stored filing index."""
    return T.StructType([
        T.StructField("companyname", T.StringType()), T.StructField("formtype", T.StringType()),
        T.StructField("filingdate", T.DateType()), T.StructField("cik", T.StringType()),
        T.StructField("period", T.DateType()), T.StructField("id", T.StringType()),
        T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType()),
        T.StructField("link", T.StringType()), T.StructField("feed_id", T.LongType()),
    ])


def incremental_filing_index(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Run the incremental index over the stored feeds (a second run finds
    nothing new) and return the stored index."""
    root = root or new_run_dir(spark, "incremental-index")
    docs = tables.feed_docs(spark, data_dir)
    index_new_feeds(docs, root)
    index_new_feeds(docs, root)
    return stored_rows(spark, root, incremental_index_schema(spark))


FACT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in fx.FACT_COLUMNS[:7]]
    + [T.StructField("pos", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in ["xbrl", "period_date", "context_end", "value_raw", "decimals"]]
    + [T.StructField("value_num", T.DoubleType()), T.StructField("value_text", T.StringType()),
       T.StructField("error", T.StringType())]
)


COPY_SCHEMA = "filing_id string, stored_at timestamp, run string"


def write_facts(archives: DataFrame, copies: DataFrame, run: str) -> None:
    """The facts of ``archives`` as the part ``run`` of a fact table, with the
    ``copies`` (``filing_id``, ``stored_at``) that they come from."""
    spark, name = archives.sparkSession, run.rsplit("/", 1)[-1]
    copies.select("filing_id", "stored_at", F.lit(name).alias("run")).write.mode("overwrite").parquet(f"{run}/covered")
    ids = spark.read.schema(COPY_SCHEMA).parquet(f"{run}/covered").select(F.col("filing_id").alias("covered_id"))
    facts = fx.extract_custom_facts(archives).join(ids, F.col("filing_id").eqNullSafe(F.col("covered_id")), "left_semi")
    facts.select(*fx.FACT_COLUMNS, F.lit(name).alias("run")).write.mode("overwrite").parquet(f"{run}/rows")
    _commit(spark, run)


def current_facts(spark: SparkSession, runs: list[str]) -> DataFrame:
    """The fact table made of ``runs``: of every filing, the rows of the part
    that extracted its latest copy, even if that has none."""
    if not runs:
        return spark.createDataFrame([], FACT_SCHEMA)
    copies = spark.read.schema(COPY_SCHEMA).parquet(*(f"{r}/covered" for r in runs))
    latest = copies.groupBy("filing_id").agg(F.max_by("run", F.struct("stored_at", "run")).alias("run"))
    rows = spark.read.schema(T.StructType([*FACT_SCHEMA, T.StructField("run", T.StringType())])).parquet(*(f"{r}/rows" for r in runs))
    same = rows["filing_id"].eqNullSafe(latest["filing_id"]) & (rows["run"] == latest["run"])
    return rows.join(latest, same, "left_semi").select(*fx.FACT_COLUMNS)


def extract_new_filings(archives: DataFrame, root: str) -> int:
    """Extract the filings whose latest stored copy no committed run has
    extracted; their new facts take the place of older ones.  Returns the number
    of filings this run extracted."""
    spark = archives.sparkSession
    runs = versioned.committed_runs(spark, root)
    held = (spark.read.schema(COPY_SCHEMA).parquet(*(f"{r}/covered" for r in runs)) if runs else spark.createDataFrame([], COPY_SCHEMA))
    held = held.groupBy(F.col("filing_id").alias("held_id")).agg(F.max("stored_at").alias("held_at"))
    newest = archives.groupBy("filing_id").agg(F.max("stored_at").alias("stored_at"))
    is_new = F.col("held_at").isNull() & (F.col("stored_at").isNotNull() | F.col("held").isNull()) | (F.col("stored_at") > F.col("held_at"))
    new = newest.join(held.withColumn("held", F.lit(True)), F.col("filing_id").eqNullSafe(F.col("held_id")), "left").where(is_new)
    new = stored(new.select("filing_id", "stored_at"), new_run_dir(spark, "new-filings"))
    if n := new.count():
        write_facts(with_likely_keys(archives, new, "filing_id"), new, f"{root.rstrip('/')}/{versioned.new_run_name()}")
    return n


def incremental_fact_extraction(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Run the incremental fact extraction over the stored mirror (a rerun adds nothing) and return the
    fact table."""
    root = root or new_run_dir(spark, "incremental-facts")
    archives = tables.filing_archives(spark, data_dir)
    extract_new_filings(archives, root)
    extract_new_filings(archives, root)
    return current_facts(spark, versioned.committed_runs(spark, root))
