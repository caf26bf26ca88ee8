"""The main reported amounts of each filing, for the period that it covers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingkit.functions.columns import cik_of_filing_id, strip_blanks
from filingkit.operators.facts import NUMBER_PATTERN, context_map, cover_fields, let
from filingkit.sources.archives import latest_per_filing, parse_instances

# Output column and the standard tag that reports it, in lower case.
AMOUNTS = [
    ("revenues", "us-gaap:revenues"),
    ("operating_income", "us-gaap:operatingincomeloss"),
    ("net_income", "us-gaap:netincomeloss"),
    ("assets", "us-gaap:assets"),
    ("liabilities", "us-gaap:liabilities"),
    ("equity", "us-gaap:stockholdersequity"),
    ("cash", "us-gaap:cashandcashequivalentsatcarryingvalue"),
]


def _amount(found: Column, tag: str) -> Column:
    return F.array_min(F.filter(found, lambda x: x["name"] == tag))["amount"]


def company_financials(archives: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per filing with a well-formed instance: document type, company,
    period end and the amounts as written (``decimals`` says how precise they
    are and never scales them).

    An amount is taken from a context that ends with the filing's period and is
    for the whole company (no segment or scenario).  Of several, the one that
    began first counts, which is the year to date, then the first in the
    document.  All of it happens inside the filing's own row; what is shuffled
    to keep the latest copy is one short row per archive.  ``extra`` archive
    columns (year, month) can be carried along."""
    covers = parse_instances(archives).select("filing_id", "stored_at", *extra, "error", "elements", "contexts", *cover_fields(F.col("elements")))
    period = strip_blanks(F.col("period_end"))
    tagged = F.filter("elements", lambda e: e["name"].isin([tag for _, tag in AMOUNTS]) & e["text"].rlike(NUMBER_PATTERN))

    def of_the_period(contexts: Column) -> Column:
        placed = F.transform(tagged, lambda e: F.struct(e.alias("e"), F.try_element_at(contexts, e["context_ref"]).alias("c")))
        own = F.filter(placed, lambda x: (x["c"]["context_end"] == period) & ~x["c"]["segmented"])
        return F.transform(own, lambda x: F.struct(
            x["c"]["period_date"].isNull().alias("undated"), x["c"]["period_date"].alias("since"), x["e"]["pos"].alias("pos"),
            x["e"]["name"].alias("name"), strip_blanks(x["e"]["text"]).try_cast("double").alias("amount")))

    found = covers.withColumn("found", let(context_map(F.col("contexts")), of_the_period))
    rows = found.select("filing_id", "stored_at", *extra, "error", "doc_type", "company_name", "period_end", *(_amount(F.col("found"), tag).alias(name) for name, tag in AMOUNTS))
    return latest_per_filing(rows).where(F.col("error").isNull()).select(
        "filing_id", cik_of_filing_id(F.col("filing_id")).alias("cik"), "doc_type", "company_name", "period_end", *(name for name, _ in AMOUNTS), *extra)
