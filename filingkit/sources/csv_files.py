"""Headerless CSV exports of the filing index and the facts, and their
read-back.

Text facts can hold quotes, commas and line breaks, so quotes are doubled
(RFC 4180), blanks are kept as written, and files are read back with
``multiLine``.  Writing refuses an existing folder.  CSV cannot tell an empty
string from a missing value, so empty strings come back as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filingkit.operators.index import CSV_INDEX_COLUMNS

WRITE_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "nullValue": "",
    # an explicit separator keeps the parser from rewriting CR and CRLF inside
    # quoted values into LF
    "lineSep": "\n",
}
READ_OPTIONS = {**WRITE_OPTIONS, "multiLine": "true", "mode": "FAILFAST"}

INDEX_CSV_SCHEMA = T.StructType([
    T.StructField("companyname", T.StringType()),
    T.StructField("formtype", T.StringType()),
    T.StructField("filingdate", T.DateType()),
    T.StructField("cik", T.StringType()),
    T.StructField("period", T.DateType()),
    T.StructField("id", T.StringType()),
])

# The fact file layout: nine columns in this order.
FACT_CSV_COLUMNS = ["company_name", "doc_type", "fiscal_year", "period_date", "period_end", "symbol",
                    "amendment_flag", "xbrl", "value"]
FACT_CSV_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in FACT_CSV_COLUMNS])


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").options(**WRITE_OPTIONS).csv(path)


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    df = spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
    return df.select(*[F.nullif(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, T.StringType)
                       else F.col(f.name) for f in schema.fields])


def write_index_csv(index: DataFrame, path: str) -> None:
    """The six index columns, dates as yyyy-MM-dd, NULL as an empty field."""
    _write(index.select(*CSV_INDEX_COLUMNS), path)


def read_index_csv(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, INDEX_CSV_SCHEMA)


def fact_csv_rows(facts: DataFrame) -> DataFrame:
    """Good facts in the nine CSV columns; the value is the text, else the
    number written as a numeral that reads back to the same double."""
    value = F.coalesce(F.col("value_text"), F.col("value_num").cast("string"))
    return facts.where(F.col("error").isNull()).select(
        *[c for c in FACT_CSV_COLUMNS if c != "value"], value.alias("value"))


def write_facts_csv(facts: DataFrame, path: str) -> None:
    _write(fact_csv_rows(facts), path)


def read_facts_csv(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, FACT_CSV_SCHEMA)
