"""Reports over the filing index built from the stored monthly feeds.

"Filings" below are the de-duplicated index (``operators.index.distinct_filings``):
rows with a CIK and filing date, one per link, CIK normalized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filingkit.functions.columns import month_end, normalize_cik, strip_blanks, utc_date
from filingkit.operators import index as ix
from filingkit.sources import feeds, tables

DEFAULT_FIRST_YEAR = 2012
DEFAULT_LAST_YEAR = 2019
DEFAULT_BASE_URL = "https://filings.example/Archives/monthly/"


def index_of(feed_docs: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The typed filing index of the given feed documents, with extra item columns."""
    keep = ["feed_id", "year", "month", *[c for c in extra if c not in ("feed_id", "year", "month")]]
    return ix.filing_index(feeds.feed_items(feed_docs, keep), tuple(c for c in extra))


def filing_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed filing index of the stored feeds, one row per listed item."""
    return index_of(tables.feed_docs(spark, data_dir))


def filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The de-duplicated index: one row per filing link, CIK normalized."""
    return ix.distinct_filings(filing_index(spark, data_dir))


def read_feed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every well-formed item of the stored feeds as raw strings."""
    return feeds.read_feed_items(tables.feed_docs(spark, data_dir))


def feed_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel title with each item's summary, title and publication string."""
    return feeds.feed_listing(tables.feed_docs(spark, data_dir))


def feed_quality_report(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Per feed document: feed or not, usable and flawed items.  The report is
    written once; documents that are not feeds are written to a quarantine
    table (their id, URL, month and fetch time) for refetching."""
    from filingkit.session import new_run_dir
    docs = tables.feed_docs(spark, data_dir)
    report_dir = new_run_dir(spark, "feed-quality")
    feeds.feed_quality(docs).write.parquet(report_dir)
    report = spark.read.parquet(report_dir)
    bad = report.where(~F.col("is_feed")).select("feed_id")
    refetch = docs.select("feed_id", "feed_url", "year", "month", "fetched_at").join(bad, "feed_id", "left_semi")
    refetch.write.mode("errorifexists").parquet(quarantine or new_run_dir(spark, "feed-quarantine"))
    return report


def distinct_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per filing link with its normalized CIK and how often it was listed."""
    return filings(spark, data_dir)


def latest_filings(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The newest ``n`` filings of every filer, ranked from 1."""
    return ix.latest_filings(filings(spark, data_dir), n)


def _filing_month(df: DataFrame) -> DataFrame:
    return df.withColumn("year", F.year("filingdate")).withColumn("month", F.month("filingdate"))


def active_filers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct filers, filings and first-time filers per filing month."""
    f = _filing_month(filings(spark, data_dir)).select("cik", "year", "month", "filingdate")
    per_month = f.groupBy("year", "month").agg(
        F.countDistinct("cik").alias("n_filers"), F.count(F.lit(1)).alias("n_filings"))
    first = (f.groupBy("cik").agg(F.min("filingdate").alias("first"))
             .groupBy(F.year("first").alias("year"), F.month("first").alias("month"))
             .agg(F.count(F.lit(1)).alias("n_new_filers")))
    return per_month.join(first, ["year", "month"], "left").select(
        "year", "month", "n_filers", "n_filings", F.coalesce("n_new_filers", F.lit(0)).alias("n_new_filers"))


def amendment_rate_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filings, amendments (form ends in '/A') and their share per filing year."""
    f = filings(spark, data_dir)
    out = f.groupBy(F.year("filingdate").alias("year")).agg(
        F.count(F.lit(1)).alias("n_filings"),
        F.count(F.when(F.col("formtype").endswith("/A"), 1)).alias("n_amendments"))
    return out.withColumn("amendment_share", F.col("n_amendments") / F.col("n_filings"))


def approx_distinct_filers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct filers per filing month over the raw
    index rows (no de-duplication).  Its sketches merge map-side; they are exact
    for small months and take at most some kilobytes for large ones."""
    idx = filing_index(spark, data_dir)
    rows = idx.where(F.col("cik").isNotNull() & F.col("filingdate").isNotNull()) \
        .withColumn("ncik", normalize_cik(F.col("cik"))).where(F.col("ncik").isNotNull())
    return rows.groupBy(F.year("filingdate").alias("year"), F.month("filingdate").alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("ncik", F.lit(14))).cast("double").alias("n_filers_est"),
        F.count(F.lit(1)).alias("n_rows"))


def _lagged(spark: SparkSession, data_dir: str, drop_bad_cik: bool = True) -> DataFrame:
    idx = filing_index(spark, data_dir)
    f = ix.distinct_filings(idx) if drop_bad_cik else ix.distinct_filings(idx, require_cik=False)
    return f.where(F.col("period").isNotNull()).withColumn(
        "lag_days", F.datediff("filingdate", "period").cast("int"))


def filing_lag_by_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from period end to filing per form type: count, least, greatest, mean, negatives."""
    f = _lagged(spark, data_dir)
    return f.groupBy("formtype").agg(
        F.count(F.lit(1)).alias("n_filings"),
        F.min("lag_days").alias("min_days"),
        F.max("lag_days").alias("max_days"),
        F.avg("lag_days").alias("avg_days"),
        F.count(F.when(F.col("lag_days") < 0, 1)).alias("n_negative"))


def approx_filing_lag_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of filing lag per form type from a
    mergeable quantile sketch (rank error about 1/accuracy)."""
    f = _lagged(spark, data_dir, drop_bad_cik=False)
    q = F.percentile_approx("lag_days", [0.5, 0.9, 0.99], accuracy)
    out = f.groupBy("formtype").agg(F.count(F.lit(1)).alias("n_filings"), q.alias("q"))
    return out.select("formtype", "n_filings", F.col("q")[0].cast("int").alias("p50"),
                      F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99"))


def filing_counts_by_month_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filings and distinct filers per filing month and form type."""
    f = _filing_month(filings(spark, data_dir))
    return f.groupBy("year", "month", "formtype").agg(
        F.count(F.lit(1)).alias("n_filings"), F.countDistinct("cik").alias("n_filers"))


def form_mix_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each filer's filings per form type with its share of the filer's filings."""
    counts = filings(spark, data_dir).groupBy("cik", "formtype").agg(F.count(F.lit(1)).alias("n_filings"))
    total = F.sum("n_filings").over(Window.partitionBy("cik"))
    return counts.withColumn("share", F.col("n_filings") / total)


def top_filers(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Filers ranked by number of filings, with the name of their newest filing.

    Counting is a partial aggregation and the newest filing per filer a
    row_number() = 1 that Catalyst turns into a map-side group limit, so the
    largest filer never concentrates its rows in one task."""
    f = filings(spark, data_dir)
    counts = f.groupBy("cik").agg(F.count(F.lit(1)).alias("n_filings"))
    w = Window.partitionBy("cik").orderBy(F.col("filingdate").desc(), F.col("id").desc_nulls_last(), F.col("link").asc())
    newest = f.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).select("cik", "companyname")
    top = counts.orderBy(F.col("n_filings").desc(), F.col("cik").asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("n_filings").desc(), F.col("cik").asc())).cast("int"))
    return ranked.join(newest, "cik", "left").select("rank", "cik", "companyname", "n_filings")


def company_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names each filer was listed under, with filings and first and last filing date."""
    f = filings(spark, data_dir).withColumn("companyname", strip_blanks(F.col("companyname")))
    return f.groupBy("cik", "companyname").agg(
        F.count(F.lit(1)).alias("n_filings"), F.min("filingdate").alias("first_filed"),
        F.max("filingdate").alias("last_filed"))


def company_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registrant's filing count, first and last filing, form types and latest form."""
    f = filings(spark, data_dir)
    stats = f.groupBy("cik").agg(
        F.count(F.lit(1)).alias("n_filings"), F.min("filingdate").alias("first_filed"),
        F.max("filingdate").alias("last_filed"), F.countDistinct("formtype").alias("n_form_types"))
    last = ix.latest_filings(f, 1).select("cik", F.col("formtype").alias("last_form"))
    reg = tables.registrants(spark, data_dir).select("cik", "conformed_name")
    return (reg.join(stats, "cik", "left").join(last, "cik", "left")
            .select("cik", "conformed_name", F.coalesce("n_filings", F.lit(0)).alias("n_filings"),
                    "first_filed", "last_filed", F.coalesce("n_form_types", F.lit(0)).alias("n_form_types"),
                    "last_form"))


# Annual report form types checked against the declared fiscal year end.
ANNUAL_FORMS = ["10-K", "10-K/A", "10-KT", "20-F", "40-F"]


def fiscal_year_end_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual filings whose period end (MMdd) differs from the registrant's declared fiscal year end."""
    f = filings(spark, data_dir).where(F.col("formtype").isin(ANNUAL_FORMS) & F.col("period").isNotNull())
    obs = f.select("cik", F.date_format("period", "MMdd").alias("observed"))
    reg = tables.registrants(spark, data_dir).select("cik", F.col("fiscal_year_end").alias("declared"))
    joined = obs.join(reg, "cik", "inner").where(
        F.col("declared").isNull() | (F.col("observed") != F.col("declared")))
    return joined.groupBy("cik", "declared", "observed").agg(F.count(F.lit(1)).alias("n_filings")) \
        .select("cik", "declared", "observed", "n_filings")


def duplicate_feed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filing links listed more than once, with documents, months and fetch times."""
    items = feeds.feed_items(tables.feed_docs(spark, data_dir), ["feed_id", "year", "month", "fetched_at"])
    listed = items.where(F.col("link").isNotNull())
    out = listed.groupBy("link").agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.countDistinct("feed_id").alias("n_documents"),
        F.countDistinct("year", "month").alias("n_months"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"))
    return out.where(F.col("n_listings") >= 2)


def calendar(spark: SparkSession, from_year: int | None, to_year: int | None, month: int | None = None,
             base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Monthly feed URLs for a year range (one bound alone means that year)
    or one month of each year; a reversed range is empty."""
    if from_year is None and to_year is None:
        raise ValueError("give from_year, to_year or both")
    first = from_year if from_year is not None else to_year
    last = to_year if to_year is not None else from_year
    if month is not None and not 1 <= month <= 12:
        raise ValueError("month must be 1-12")
    months_per_year = 1 if month is not None else 12
    n = max(0, (last - first + 1) * months_per_year)
    cal = spark.range(n).select(
        (F.lit(first) + (F.col("id") / months_per_year).cast("int")).cast("int").alias("year"),
        (F.lit(month).cast("int") if month is not None else (F.col("id") % 12 + 1).cast("int")).alias("month"))
    return cal.withColumn("feed_url", F.format_string(base_url + "xbrlrss-%04d-%02d.xml", "year", "month"))


def feed_calendar(spark: SparkSession, data_dir: str, from_year: int | None = DEFAULT_FIRST_YEAR,
                  to_year: int | None = DEFAULT_LAST_YEAR, month: int | None = None,
                  base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Monthly feed URLs for a year range (2012-2019 by default), marking months with a stored document."""
    cal = calendar(spark, from_year, to_year, month, base_url)
    stored = tables.feed_docs(spark, data_dir).select("year", "month").distinct().withColumn("stored", F.lit(True))
    return cal.join(stored, ["year", "month"], "left").select(
        "year", "month", "feed_url", F.coalesce("stored", F.lit(False)).alias("stored"))


def feed_entry_counts(spark: SparkSession, data_dir: str, from_year: int = DEFAULT_FIRST_YEAR,
                      to_year: int = DEFAULT_LAST_YEAR) -> DataFrame:
    """Items and documents per calendar month, zero for months without any."""
    cal = calendar(spark, from_year, to_year).select("year", "month")
    return entry_counts_over(cal, tables.feed_docs(spark, data_dir))


def entry_counts_over(cal: DataFrame, feed_docs: DataFrame) -> DataFrame:
    """Items and documents per calendar month of ``cal``, zero where none."""
    per_doc = feeds.feed_quality_by_month(feed_docs)
    counts = per_doc.groupBy("year", "month").agg(
        F.sum("n_items").cast("bigint").alias("n_items"), F.count(F.lit(1)).alias("n_documents"))
    return cal.join(counts, ["year", "month"], "left").select(
        "year", "month", F.coalesce("n_items", F.lit(0).cast("bigint")).alias("n_items"),
        F.coalesce("n_documents", F.lit(0).cast("bigint")).alias("n_documents"))


def documents_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filings whose primary page was never fetched with status 200."""
    f = filings(spark, data_dir)
    docs = tables.primary_docs(spark, data_dir).groupBy("doc_url").agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.max_by("http_status", "fetched_at").alias("last_status"),
        F.max(F.when(F.col("http_status") == 200, True).otherwise(False)).alias("ok"))
    joined = f.join(docs, f["link"] == docs["doc_url"], "left")
    return joined.where(~F.coalesce(F.col("ok"), F.lit(False))).select(
        "link", "cik", "filingdate", F.coalesce("n_fetches", F.lit(0)).alias("n_fetches"), "last_status")


def feed_fetch_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed month: stored documents and how many days after the month's
    end they were first and last fetched.  Reads only keys and timestamps;
    the document bytes are never scanned."""
    d = tables.feed_docs(spark, data_dir).select("year", "month", "fetched_at")
    lag = F.datediff(utc_date(F.col("fetched_at")), month_end(F.col("year"), F.col("month"))).cast("int")
    return d.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("n_documents"), F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"), F.min(lag).alias("first_lag_days"),
        F.max(lag).alias("last_lag_days"))


def filing_counts_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filings per filing year and state of incorporation; filers that are not in the directory, or
    have no state there, count under NULL."""
    per_filer = (filings(spark, data_dir).groupBy("cik", F.year("filingdate").alias("year"))
                 .agg(F.count(F.lit(1)).alias("n")))
    states = (tables.registrants(spark, data_dir).groupBy("cik")
              .agg(F.max(F.struct("updated_at", "state_of_incorporation"))["state_of_incorporation"].alias("state")))
    return per_filer.join(states, "cik", "left").groupBy("state", "year").agg(F.sum("n").alias("n_filings"))


def legacy_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each feed year's filings that are listed without an archive.  A filing, known by its
    link, counts once a year; items without a link count one each."""
    items = feeds.feed_items(tables.feed_docs(spark, data_dir), ["year"])
    per_link = items.groupBy("year", "link").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.size("enclosures") == 0).alias("n_bare"))
    named = F.coalesce(F.col("link") != "", F.lit(False))
    return (per_link.groupBy("year")
            .agg(F.sum(F.when(named, 1).otherwise(F.col("n"))).alias("n_filings"),
                 F.sum(F.when(named, (F.col("n") == F.col("n_bare")).cast("long")).otherwise(F.col("n_bare"))).alias("n_legacy"))
            .withColumn("legacy_share", F.col("n_legacy") / F.col("n_filings")))


def amendment_originals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every amendment with the filing it amends: the filer's latest one of the amended form for the
    same period, filed no later than the amendment.

    Both sides pass one window per filer, period and form, so no amendment is paired with every
    candidate."""
    f = filings(spark, data_dir).select("link", "cik", "formtype", "filingdate", "period")
    amendments = f.where(F.col("formtype").endswith("/A")).select(
        "*", F.expr("left(formtype, length(formtype) - 2)").alias("form"), F.lit(True).alias("amends"))
    both = amendments.where("period IS NOT NULL").unionByName(
        f.where("period IS NOT NULL").select("*", F.col("formtype").alias("form"), F.lit(False).alias("amends")))
    until = (Window.partitionBy("cik", "period", "form").orderBy("filingdate")
             .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    original = F.max(F.when(~F.col("amends"), F.struct("filingdate", "link"))).over(until)
    found = both.withColumn("original", original).where("amends")
    undated = amendments.where("period IS NULL").withColumn("original", F.lit(None).cast(found.schema["original"].dataType))
    return found.unionByName(undated).select(
        "link", "cik", "formtype", "filingdate", "period", F.col("original.link").alias("original_link"),
        F.col("original.filingdate").alias("original_filingdate"),
        F.datediff("filingdate", "original.filingdate").alias("days_after"))


def periodic_report_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarters without an annual or quarterly report between a filer's first and last one, with the
    periods reported before and after."""
    reports = filings(spark, data_dir).where("period IS NOT NULL AND (startswith(formtype, '10-K') OR startswith(formtype, '10-Q'))")
    covered = (reports.groupBy("cik", (F.year("period") * 4 + F.quarter("period") - 1).alias("q"))
               .agg(F.min("period").alias("least"), F.max("period").alias("previous_period")))
    after = Window.partitionBy("cik").orderBy("q")
    return (covered.withColumns({"next_q": F.lead("q").over(after), "next_period": F.lead("least").over(after)})
            .where("next_q > q + 1").withColumn("missing", F.explode(F.expr("sequence(q + 1, next_q - 1)")))
            .select("cik", F.expr("int(missing div 4)").alias("year"), (F.col("missing") % 4 + 1).alias("quarter"),
                    "previous_period", "next_period"))
