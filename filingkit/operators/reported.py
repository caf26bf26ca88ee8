"""Everything that filings report, standard and company-specific facts alike,
and what follows from it across filings: quarterly series, figures as they were
known on a day, comparisons between companies and changes of notes.

Of several filings that report the same thing the latest filed counts: the
greatest feed year, month and filing id, then the first in the document.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingkit.functions.columns import cik_of_filing_id, strip_blanks
from filingkit.functions.text import fold_text
from filingkit.operators.facts import NUMBER_PATTERN, STANDARD_PREFIX_FRAGMENTS, context_map, cover_fields, is_custom_fact, let
from filingkit.operators.financials import AMOUNTS
from filingkit.operators.lookup import FILER_PARTS, cik_requests
from filingkit.sources.archives import latest_archives, latest_per_filing, parse_instances

REPORTED_COLUMNS = ["filing_id", "pos", "xbrl", "period_date", "context_end", "dimensions", "unit", "value_raw", "amount"]
# Form types of annual reports.
ANNUAL_FORMS = ["10-K", "10-K/A", "10-KT", "20-F", "40-F"]
# Standard tags with an amount for a period, of which quarterly series are made.
FLOW_TAGS = ["us-gaap:revenues", "us-gaap:operatingincomeloss", "us-gaap:netincomeloss"]
QUARTER_DAYS = (80, 100)
YEAR_DAYS = (350, 380)


def reported_facts(archives: DataFrame, wanted: Callable[[Column], Column] | None = None) -> DataFrame:
    """One row per fact (``REPORTED_COLUMNS``) with its filing's ``year``,
    ``month``, ``doc_type`` and ``period_end``; a filing that cannot be read
    gives one row with its ``error``.

    ``amount`` is the number as written, never scaled by ``decimals``.  A
    context that is not declared gives null dates and dimensions.  ``wanted``
    picks elements; the few that are left are then what is shuffled to keep the
    latest copy of a filing.  All facts are larger than their archives, so
    without it the latest copy is chosen before parsing."""
    parsed = parse_instances(archives if wanted else latest_archives(archives))
    chosen = F.filter("elements", lambda e: is_custom_fact(e, ()) & (wanted(e) if wanted else F.lit(True)))

    def placed(contexts: Column) -> Column:
        found = F.transform(chosen, lambda e: F.struct(e.alias("e"), F.try_element_at(contexts, e["context_ref"]).alias("c")))
        return F.transform(found, lambda x: F.struct(
            x["e"]["pos"].alias("pos"), x["e"]["name"].alias("xbrl"), x["c"]["period_date"].alias("period_date"),
            x["c"]["context_end"].alias("context_end"), x["c"]["dimensions"].alias("dimensions"), x["e"]["unit"].alias("unit"),
            x["e"]["text"].alias("value_raw"),
            F.when(x["e"]["text"].rlike(NUMBER_PATTERN), strip_blanks(x["e"]["text"]).try_cast("double")).alias("amount")))

    filings = parsed.select("filing_id", "stored_at", "year", "month", "error", *cover_fields(F.col("elements")),
                            let(context_map(F.col("contexts")), placed).alias("facts"))
    filings = filings.select("filing_id", "stored_at", "year", "month", "doc_type", "period_end", "error", "facts")
    filings = latest_per_filing(filings) if wanted else filings
    none = F.array(F.lit(None).cast(filings.schema["facts"].dataType.elementType))
    rows = filings.withColumn("fact", F.explode(F.when(F.col("error").isNull(), F.col("facts")).otherwise(none)))
    return rows.select("filing_id", *(f"fact.{c}" for c in REPORTED_COLUMNS[1:]), "year", "month", "doc_type", "period_end", "error")


def valid_date(text: Column) -> Column:
    """The date that a text writes as yyyy-MM-dd, else null."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.call_function("try_to_date", text, F.lit("yyyy-MM-dd")))


def latest_filed(facts: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """``columns`` of the latest-filed fact of each key, reduced before the shuffle."""
    order = F.struct("year", "month", "filing_id", (-F.col("pos")).alias("first"))
    return facts.groupBy(*keys).agg(F.max_by(F.struct(*columns), order).alias("_latest")).select(*keys, "_latest.*")


def _whole_company(facts: DataFrame) -> DataFrame:
    return (facts.where(F.col("amount").isNotNull() & (F.size("dimensions") == 0))
            .withColumn("cik", cik_of_filing_id(F.col("filing_id"))))


def quarterly_results(archives: DataFrame) -> DataFrame:
    """Revenue and profit of each company by quarter.  A last quarter that only
    the annual report covers is the year less its three other quarters
    (``derived``)."""
    facts = _whole_company(reported_facts(archives, lambda e: e["name"].isin(FLOW_TAGS)))
    facts = facts.withColumns({"since": valid_date(F.col("period_date")), "until": valid_date(F.col("context_end"))})
    days = F.datediff("until", "since") + 1
    facts = facts.withColumn("span", F.when(days.between(*QUARTER_DAYS), "quarter").when(days.between(*YEAR_DAYS), "year")).where("span IS NOT NULL")
    periods = latest_filed(facts, ["cik", "xbrl", "until", "span"], ["since", "amount"])
    quarters = periods.where("span = 'quarter'").select("cik", "xbrl", "until", "since", "amount")
    parts = quarters.select("cik", "xbrl", F.col("until").alias("q_until"), F.col("since").alias("q_since"), F.col("amount").alias("q_amount"))
    within = (F.col("q_since") >= F.col("since")) & (F.col("q_until") <= F.col("until"))
    last = (periods.where("span = 'year'").join(parts, ["cik", "xbrl"]).groupBy("cik", "xbrl", "until", "amount").agg(
                F.count_if(within).alias("n"), F.count_if(F.col("q_until") == F.col("until")).alias("n_last"),
                F.sum(F.when(within, F.col("q_amount"))).alias("others"), F.max(F.when(within, F.col("q_until"))).alias("before"))
            .where("n = 3 AND n_last = 0"))
    out = quarters.withColumn("derived", F.lit(False)).unionByName(last.select(
        "cik", "xbrl", "until", F.date_add("before", 1).alias("since"), (F.col("amount") - F.col("others")).alias("amount"), F.lit(True).alias("derived")))
    return out.select("cik", "xbrl", F.col("until").alias("context_end"), F.col("since").alias("period_date"), "amount", "derived")


def compared_metrics(archives: DataFrame) -> DataFrame:
    """Company-specific measures by their name without the company's prefix,
    ranked among the companies that report them for the same fiscal year."""
    facts = _whole_company(reported_facts(archives, lambda e: is_custom_fact(e, STANDARD_PREFIX_FRAGMENTS) & e["text"].rlike(NUMBER_PATTERN)))
    own_period = valid_date(F.col("context_end")).isNotNull() & (F.col("context_end") == strip_blanks(F.col("period_end")))
    facts = facts.where(F.col("doc_type").isin(ANNUAL_FORMS) & own_period).withColumns(
        {"metric": F.expr("substr(xbrl, instr(xbrl, ':') + 1)"), "fiscal": F.year(valid_date(F.col("context_end")))})
    points = latest_filed(facts, ["metric", "fiscal", "cik"], ["amount"])
    shared = points.groupBy("metric", "fiscal").agg(F.count(F.lit(1)).alias("n_companies"), F.percentile("amount", F.lit(0.5)).alias("median_amount")).where("n_companies > 1")
    rank = F.rank().over(Window.partitionBy("metric", "fiscal").orderBy(F.col("amount").desc()))
    return points.join(shared, ["metric", "fiscal"]).select(
        "metric", F.col("fiscal").alias("year"), "cik", "amount", rank.cast("int").alias("rank"), "n_companies", "median_amount")


def note_changes(archives: DataFrame) -> DataFrame:
    """How alike each narrative note of a company and the one before it are:
    the share of three-word sequences that both have.  Markup, case and
    punctuation do not matter."""
    facts = reported_facts(archives, lambda e: e["name"].endswith("textblock"))
    facts = facts.withColumns({"until": valid_date(F.col("context_end")), "cik": cik_of_filing_id(F.col("filing_id")),
                               "form": strip_blanks(F.col("doc_type"))}).where("until IS NOT NULL")
    notes = latest_filed(facts, ["cik", "form", "xbrl", "until"], ["filing_id", "value_raw"])
    plain = fold_text(F.regexp_replace("value_raw", "<[^>]*>", " "))
    read = notes.select("cik", "form", "xbrl", "until", "filing_id", F.regexp_extract_all(plain, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)).alias("words"))

    def triples(words: Column) -> Column:
        return F.array_distinct(F.transform(F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))), lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))))

    hashed = read.select("cik", "form", "xbrl", "until", "filing_id", F.size("words").alias("n_words"), let(F.col("words"), triples).alias("triples"))
    series = Window.partitionBy("cik", "form", "xbrl").orderBy("until")
    paired = hashed.withColumns({"prev_context_end": F.lag("until").over(series), "before": F.lag("triples").over(series)})
    either = F.size(F.array_union("triples", "before"))
    return paired.select("cik", F.col("form").alias("doc_type"), "xbrl", F.col("until").alias("context_end"), "filing_id", "prev_context_end", "n_words",
                         F.when(F.col("before").isNotNull() & (either > 0), F.size(F.array_intersect("triples", "before")) / either).alias("similarity"))


def industry_financials(reports: DataFrame, registrants: DataFrame) -> DataFrame:
    """Revenue, profit and assets by industry (the first two digits of the SIC
    code) and year.  ``reports`` are company financials with their feed year
    and month; a company counts once a year, with its latest annual report."""
    ends = valid_date(strip_blanks(F.col("period_end")))
    annual = reports.where(F.col("doc_type").isin(ANNUAL_FORMS)).withColumns({"fiscal": F.year(ends), "pos": F.lit(0)}).where("fiscal IS NOT NULL")
    latest = latest_filed(annual, ["cik", "fiscal"], ["revenues", "net_income", "assets"])
    codes = registrants.select("cik", F.when(F.col("sic_code").between(1, 9999), F.substring(F.lpad(F.col("sic_code").cast("string"), 4, "0"), 1, 2)).alias("industry"))
    margin = F.when(F.col("revenues") > 0, F.col("net_income") / F.col("revenues"))
    return latest.join(codes, "cik", "left").groupBy("industry", F.col("fiscal").alias("year")).agg(
        F.count(F.lit(1)).alias("n_companies"), F.sum("revenues").alias("total_revenues"), F.sum("net_income").alias("total_net_income"),
        F.sum("assets").alias("total_assets"), F.percentile(margin, F.lit(0.5)).alias("median_margin"))


def financials_as_of(requests: DataFrame, reports: DataFrame, listings: DataFrame) -> DataFrame:
    """The main figures of a company that were public on the date of each CIK
    request: those of its report for the latest period, of the form asked for.

    ``listings`` (``filing_id``, ``filingdate``) say when a filing was public;
    reports never listed do not count.  Equal requests are answered once, and
    the reports of one filer are dealt over several parts."""
    amounts = [name for name, _ in AMOUNTS]
    filed = listings.where("filingdate IS NOT NULL").groupBy("filing_id").agg(F.min("filingdate").alias("filed"))
    known = reports.where(F.coalesce(*amounts).isNotNull()).join(filed, "filing_id").withColumn("part", F.pmod(F.xxhash64("filing_id"), F.lit(FILER_PARTS)).cast("int"))
    asked = cik_requests(requests).select("request_id", F.struct(
        F.col("ncik").alias("cik"), F.upper(strip_blanks(F.col("form_type"))).alias("form"), F.col("before_date").alias("day")).alias("question"))
    questions = (asked.select("question").distinct().select("question", "question.*")
                 .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(FILER_PARTS - 1)))))
    fits = ((F.col("form").isNull() | F.coalesce(strip_blanks(F.col("doc_type")).startswith(F.col("form")), F.lit(False)))
            & (F.col("day").isNull() | (F.col("filed") <= F.col("day"))))
    shown = ["cik", "filing_id", "doc_type", "filed", "period_end", *amounts]
    newest = F.struct(strip_blanks(F.col("period_end")), "filed", "filing_id")
    answers = questions.join(known, ["cik", "part"]).where(fits).groupBy("question").agg(F.max_by(F.struct(*shown), newest).alias("report"))
    same = [asked["question"][c].eqNullSafe(F.col("answered")[c]) for c in ("cik", "form", "day")]
    return asked.join(answers.withColumnRenamed("question", "answered"), same).select("request_id", "report.*")
