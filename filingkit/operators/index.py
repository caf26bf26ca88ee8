"""The filing index: typed feed items, one row per listed item, and its
de-duplicated form (one row per filing link) that look-ups and counts use."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filingkit.functions.columns import normalize_cik, strict_date

INDEX_COLUMNS = ["companyname", "formtype", "filingdate", "cik", "period", "id", "year", "month", "link"]
CSV_INDEX_COLUMNS = ["companyname", "formtype", "filingdate", "cik", "period", "id"]


def filing_index(items: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Project and type feed items: filing date read strictly as MM/dd/yyyy,
    period as yyyyMMdd (other layouts give NULL), the GUID as ``id``.
    Nothing is filtered or de-duplicated."""
    return items.select(
        "companyname",
        "formtype",
        strict_date(F.col("filingdate"), "MM/dd/yyyy").alias("filingdate"),
        "cik",
        strict_date(F.col("period"), "yyyyMMdd").alias("period"),
        F.col("guid").alias("id"),
        "year",
        "month",
        "link",
        *extra,
    )


def distinct_filings(index: DataFrame, require_cik: bool = True) -> DataFrame:
    """One row per filing link among index rows with a CIK and a filing date.

    Among rows sharing a link the greatest by (filingdate, id, formtype,
    companyname) wins, NULL lowest; ``n_listings`` counts the rows with that
    link.  The CIK is normalized; filings whose CIK does not normalize are
    dropped (unless ``require_cik`` is false).  The aggregation is partial, so repeated listings collapse
    before the shuffle.
    """
    order = F.struct("filingdate", "id", "formtype", "companyname", "cik", "period")
    best = F.max_by(F.struct("cik", "companyname", "formtype", "filingdate", "period", "id"), order)
    reduced = (
        index.where(F.col("cik").isNotNull() & F.col("filingdate").isNotNull())
        .groupBy("link")
        .agg(best.alias("b"), F.count(F.lit(1)).alias("n_listings"))
    )
    out = reduced.select(
        "link",
        (normalize_cik(F.col("b.cik")) if require_cik else F.col("b.cik")).alias("cik"),
        F.col("b.companyname").alias("companyname"),
        F.col("b.formtype").alias("formtype"),
        F.col("b.filingdate").alias("filingdate"),
        F.col("b.period").alias("period"),
        F.col("b.id").alias("id"),
        "n_listings",
    )
    return out.where(F.col("cik").isNotNull()) if require_cik else out


def newest_first() -> list:
    """Look-up order: filing date descending, id descending with NULL last,
    then form type and link ascending."""
    return [F.col("filingdate").desc(), F.col("id").desc_nulls_last(), F.col("formtype").asc(), F.col("link").asc()]


def latest_filings(filings: DataFrame, n: int = 10) -> DataFrame:
    """The newest ``n`` filings of every company, ranked from 1.

    ``row_number() <= n`` lets Catalyst insert a group limit before the
    shuffle, so a filer holding a large share of all filings sends at most
    ``n`` rows per map task."""
    w = Window.partitionBy("cik").orderBy(*newest_first())
    return (
        filings.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("cik", F.col("rank").cast("int").alias("rank"), "companyname", "formtype", "filingdate", "id", "link")
    )
