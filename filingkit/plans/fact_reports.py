"""Reports over the archive mirror: instances, cover pages and custom facts.

"Facts" below are the good rows of ``extract_custom_facts`` (error NULL); the
filer of a fact is the part of its filing_id before the first '-', padded to
ten digits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filingkit.functions.columns import cik_of_filing_id, strip_blanks
from filingkit.functions.text import fold_text, name_key
from filingkit.operators import facts as fx
from filingkit.operators import financials
from filingkit.operators import members as mb
from filingkit.sources import archives as ar
from filingkit.sources import tables

DEFAULT_SEARCH_WORDS = ("repurchase", "dividend")


def _archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.filing_archives(spark, data_dir)


def all_facts(spark: SparkSession, data_dir: str, extra: tuple[str, ...] = (), fields: tuple[str, ...] | None = None) -> DataFrame:
    """Every row of the custom-fact extraction over the stored mirror, error rows
    included.  A report names the ``fields`` it needs; the rest is never shuffled."""
    return fx.extract_custom_facts(_archives(spark, data_dir), extra, fields=fields)


def good_facts(spark: SparkSession, data_dir: str, extra: tuple[str, ...] = (), fields: tuple[str, ...] | None = None) -> DataFrame:
    """Facts without error, with the filer (``fcik``) taken from the filing id."""
    f = all_facts(spark, data_dir, extra, fields).where(F.col("error").isNull())
    return f.withColumn("fcik", cik_of_filing_id(F.col("filing_id")))


def extract_custom_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every mirrored filing's custom facts with cover fields, period and typed value."""
    return all_facts(spark, data_dir)


def unpack_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members of every filing's latest archive with their bytes."""
    return ar.unpack_archives(_archives(spark, data_dir))


def select_instance(spark: SparkSession, data_dir: str, require_xml: bool = False) -> DataFrame:
    """Each filing's instance member (first candidate, or first .xml with ``require_xml``)."""
    return mb.select_instance(_archives(spark, data_dir), require_xml)


def instance_selection_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives whose first candidate is not an .xml member, with the .xml choice."""
    return mb.instance_selection_audit(_archives(spark, data_dir))


def archive_member_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members, archives and uncompressed bytes per member kind."""
    return mb.archive_member_inventory(_archives(spark, data_dir))


def scan_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every element of every well-formed instance in document order."""
    return fx.scan_elements(_archives(spark, data_dir))


def cover_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cover-page fields of every filing with a well-formed instance."""
    return fx.cover_pages(_archives(spark, data_dir))


def company_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, profit, assets, liabilities, equity and cash of every filing for its own period."""
    return financials.company_financials(_archives(spark, data_dir))


def filing_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every context of every instance with its period and end dates."""
    return fx.filing_contexts(_archives(spark, data_dir))


def rejected_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filings whose latest archive yields no instance to read, and why."""
    rec = fx.cover_records(_archives(spark, data_dir))
    return rec.where(F.col("error").isNotNull()).select(
        "filing_id", "cik", "year", "month", "stored_at", F.col("error").alias("reason"))


def filings_without_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filings with a readable cover page but no custom facts, with their element count."""
    rec = fx.cover_records(_archives(spark, data_dir))
    return rec.where(F.col("error").isNull() & (F.col("n_custom_facts") == 0)).select(
        "filing_id", "doc_type", "company_name", F.col("n_elements").cast("bigint").alias("n_elements"))


def fact_value_typing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The value rule applied to every custom fact's raw text and decimals."""
    f = all_facts(spark, data_dir).where(F.col("pos").isNotNull())
    num, txt, err = fx.typed_value(F.col("value_raw"), F.col("decimals"))
    return f.select("filing_id", "pos", "value_raw", "decimals", num.alias("value_num"),
                    txt.alias("value_text"), err.alias("error"))


def fact_errors_by_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extraction error rows and filings per feed month and kind of error."""
    f = all_facts(spark, data_dir, ("year", "month"), fields=()).where(F.col("error").isNotNull())
    return f.groupBy("year", "month", "error").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("filing_id").alias("n_filings"))


def custom_tag_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts, filings, companies and numeric facts per custom tag.

    Two levels: per (tag, filing) first, which collapses a filing's facts
    map-side (a filing's company is a function of its id), then per tag with
    a single distinct count, instead of expanding every fact row for three
    distinct counts."""
    f = good_facts(spark, data_dir, fields=("xbrl", "value_num"))
    per_filing = f.groupBy("xbrl", "filing_id").agg(
        F.count(F.lit(1)).alias("n"), F.count("value_num").alias("n_num"), F.first("fcik").alias("fcik"))
    return per_filing.groupBy("xbrl").agg(
        F.sum("n").cast("bigint").alias("n_facts"), F.count(F.lit(1)).alias("n_filings"),
        F.countDistinct("fcik").alias("n_companies"), F.sum("n_num").cast("bigint").alias("n_numeric"))


def top_custom_tags_by_year(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` custom tags used by the most filings in each fiscal year."""
    f = good_facts(spark, data_dir, fields=("xbrl", "fiscal_year")).withColumn("fy", strip_blanks(F.col("fiscal_year"))) \
        .where(F.col("fy").isNotNull() & (F.col("fy") != ""))
    counts = f.groupBy(F.col("fy").alias("fiscal_year"), "xbrl").agg(F.countDistinct("filing_id").alias("n_filings"))
    w = Window.partitionBy("fiscal_year").orderBy(F.col("n_filings").desc(), F.col("xbrl").asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k) \
        .select("fiscal_year", "rank", "xbrl", "n_filings")


def tag_first_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last fiscal year each filer used each custom tag, with its filings."""
    f = good_facts(spark, data_dir, fields=("xbrl", "fiscal_year")).withColumn("fy", strip_blanks(F.col("fiscal_year"))) \
        .where(F.col("fy").rlike(r"^[0-9]{4}$")).withColumn("fy", F.col("fy").cast("int"))
    return f.groupBy(F.col("fcik").alias("cik"), "xbrl").agg(
        F.min("fy").alias("first_fiscal_year"), F.max("fy").alias("last_fiscal_year"),
        F.countDistinct("filing_id").alias("n_filings"))


def fact_period_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric custom facts as series per (filer, tag) over period ends.

    A point's value comes from the latest-filed archive reporting it (greatest
    feed year, month, then filing_id), smallest position within it; the
    choice is one partial aggregation, and the change is a lag over each
    series' few points."""
    f = good_facts(spark, data_dir, ("year", "month"), fields=("pos", "xbrl", "context_end", "value_num")).where(
        F.col("value_num").isNotNull() & F.col("context_end").isNotNull())
    order = F.struct("year", "month", "filing_id", (-F.col("pos")).alias("npos"))
    points = f.groupBy(F.col("fcik").alias("cik"), "xbrl", "context_end").agg(
        F.max_by(F.struct("value_num", "filing_id"), order).alias("p"))
    as_date = F.call_function("try_to_date", F.col("context_end"))
    w = Window.partitionBy("cik", "xbrl").orderBy(as_date.asc_nulls_first(), F.col("context_end"))
    out = points.select("cik", "xbrl", "context_end", F.col("p.value_num").alias("value_num"),
                        F.col("p.filing_id").alias("filing_id"))
    return out.withColumn("prev_context_end", F.lag("context_end").over(w)) \
        .withColumn("prev_value", F.lag("value_num").over(w)) \
        .withColumn("change", F.col("value_num") - F.col("prev_value"))


def restated_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filer, tag and period combinations reported with different numeric values."""
    f = good_facts(spark, data_dir, fields=("xbrl", "period_date", "context_end", "value_num")).where(F.col("value_num").isNotNull())
    g = f.groupBy(F.col("fcik").alias("cik"), "xbrl", "period_date", "context_end").agg(
        F.countDistinct("filing_id").alias("n_filings"), F.countDistinct("value_num").alias("n_values"),
        F.min("value_num").alias("min_value"), F.max("value_num").alias("max_value"))
    return g.where(F.col("n_values") >= 2)


def text_fact_search(spark: SparkSession, data_dir: str, words: Sequence[str] = DEFAULT_SEARCH_WORDS) -> DataFrame:
    """Text facts containing every word, compared after NFC and case folding."""
    f = good_facts(spark, data_dir, fields=("pos", "xbrl", "value_text")).where(F.col("value_text").isNotNull())
    folded = fold_text(F.col("value_text"))
    cond: Column | None = None
    for w in words:
        hit = F.instr(folded, F.lit(_fold(w))) > 0
        cond = hit if cond is None else (cond & hit)
    if cond is not None:
        f = f.where(cond)
    return f.select("filing_id", "pos", "xbrl", F.length("value_text").cast("int").alias("n_chars"))


def _fold(word: str) -> str:
    import unicodedata
    return unicodedata.normalize("NFC", unicodedata.normalize("NFC", word).casefold())


def fact_value_stats_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per custom tag: facts by kind and the range, total and mean of numeric values."""
    f = good_facts(spark, data_dir, fields=("xbrl", "value_raw", "value_num", "value_text"))
    return f.groupBy("xbrl").agg(
        F.count(F.lit(1)).alias("n_facts"), F.count("value_num").alias("n_numeric"),
        F.count("value_text").alias("n_text"), F.count(F.when(F.col("value_raw") == "", 1)).alias("n_empty"),
        F.min("value_num").alias("min_value"), F.max("value_num").alias("max_value"),
        F.sum("value_num").alias("sum_value"), F.avg("value_num").alias("avg_value"))


def latest_cover_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each filer's cover page with the latest period end."""
    c = cover_pages(spark, data_dir).withColumn("cik", cik_of_filing_id(F.col("filing_id")))
    best = F.max_by(F.struct("filing_id", "doc_type", "company_name", "symbol", "period_end"),
                    F.struct("period_end", "filing_id"))
    return c.groupBy("cik").agg(best.alias("b")).select(
        "cik", "b.filing_id", "b.doc_type", "b.company_name", "b.symbol", "b.period_end")


def ticker_to_cik(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading symbols on cover pages per filer, with filings and the span of period ends."""
    c = cover_pages(spark, data_dir).withColumn("symbol", F.upper(strip_blanks(F.col("symbol")))) \
        .where(F.col("symbol").isNotNull() & (F.col("symbol") != "")) \
        .withColumn("cik", cik_of_filing_id(F.col("filing_id")))
    return c.groupBy("symbol", "cik").agg(
        F.count(F.lit(1)).alias("n_filings"), F.min("period_end").alias("first_period_end"),
        F.max("period_end").alias("last_period_end"))


def approx_distinct_tags_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct custom tags and exact facts per feed month of the archive."""
    f = good_facts(spark, data_dir, ("year", "month"), fields=("xbrl",))
    return f.groupBy("year", "month").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("xbrl", F.lit(14))).cast("double").alias("n_tags_est"),
        F.count(F.lit(1)).alias("n_facts"))


def approx_top_tags(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Tags carrying at least ``share`` of all custom facts.

    Counting per tag is a partial aggregation (one small row per tag and task),
    so the counts are exact; the total is a scalar subquery over those counts."""
    counts = good_facts(spark, data_dir, fields=("xbrl",)).groupBy("xbrl").agg(F.count(F.lit(1)).alias("n_facts_est"))
    total = counts.select(F.sum("n_facts_est")).scalar()
    return counts.where(F.col("n_facts_est") >= F.lit(share) * total)


def header_index_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cover pages that disagree with their feed listing on form or name.

    One join of cover pages with the listed (form, name) pairs; both checks
    come out of one generator, so archives and feeds are each parsed once."""
    from filingkit.plans.mirror_reports import plan_of
    covers = cover_pages(spark, data_dir).select("filing_id", "doc_type", "company_name")
    listed = plan_of(tables.feed_docs(spark, data_dir), with_listing=True) \
        .select("filing_id", "formtype", "companyname").distinct()
    pairs = listed.join(covers, "filing_id")
    checks = F.array(
        F.struct(F.lit("form").alias("field"), F.col("formtype").alias("index_value"),
                 F.col("doc_type").alias("header_value"),
                 (strip_blanks(F.col("formtype")) == strip_blanks(F.col("doc_type"))).alias("same")),
        F.struct(F.lit("name").alias("field"), F.col("companyname").alias("index_value"),
                 F.col("company_name").alias("header_value"),
                 (name_key(F.col("companyname")) == name_key(F.col("company_name"))).alias("same")),
    )
    out = pairs.select("filing_id", F.inline(checks)).where(~F.coalesce(F.col("same"), F.lit(False)))
    return out.select("filing_id", "field", "index_value", "header_value").distinct()
