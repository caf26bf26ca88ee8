"""Cover pages, contexts and company-specific facts, as column expressions
over parsed instances (one row per archive with arrays of element and context
records, see ``sources.archives``).  Nothing here shuffles: each filing's
rules are evaluated inside its own row by higher-order functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingkit.sources.archives import latest_archives, latest_per_filing, parse_instances

# Cover-page fields and the lower-case name fragment that finds each: the first
# element whose lower-cased name contains the fragment gives the field.  The
# period-end fragment has no prefix and is cut short on purpose, so variant
# spellings of the tag still match.
COVER_FIELDS = [
    ("doc_type", "dei:documenttype"),
    ("company_name", "dei:entityregistrantname"),
    ("symbol", "dei:tradingsymbol"),
    ("amendment_flag", "dei:amendmentflag"),
    ("fiscal_year", "dei:documentfiscalyearfocus"),
    ("period_end", "documentperiodenddat"),
]
COVER_COLUMNS = [name for name, _ in COVER_FIELDS]

# Prefix fragments that mark standard (non-company) taxonomies: a prefix that
# contains any of them is not a company-specific fact.
STANDARD_PREFIX_FRAGMENTS = ("us-gaap", "dei", "xbrll", "xbrldi")

# A numeral: ASCII decimal or scientific notation, blanks around allowed.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
DECIMALS_PATTERN = r"^[+-]?[0-9]+$"

MISSING_CONTEXT = "missing context"
BAD_DECIMALS = "bad decimals"
BAD_VALUE = "bad value"

FACT_COLUMNS = [
    "filing_id", "doc_type", "company_name", "symbol", "amendment_flag", "fiscal_year", "period_end",
    "pos", "xbrl", "period_date", "context_end", "value_raw", "decimals", "value_num", "value_text", "error",
]


def _first_text(elements: Column, fragment: str) -> Column:
    hits = F.filter(elements, lambda e: F.instr(e["name"], fragment) > 0)
    return F.get(hits, 0)["text"]


def cover_fields(elements: Column) -> list[Column]:
    return [_first_text(elements, fragment).alias(name) for name, fragment in COVER_FIELDS]


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (a column function).

    Binding through a one-element array keeps Catalyst from copying the
    expression into a lambda, where it would be evaluated once per element."""
    return F.get(F.transform(F.array(value), body), 0)


def context_map(contexts: Column) -> Column:
    """id -> (period_date, context_end, segmented, dimensions); the first context of an id wins.

    Contexts are sorted by (id, pos) so the first of each id is the one whose
    predecessor has another id; the map then has unique keys."""
    def firsts(ordered: Column) -> Column:
        return F.filter(ordered, lambda c, i: (i == 0) | (F.get(ordered, i - 1)["id"] != c["id"]))

    unique = let(F.array_sort(contexts), firsts)
    return F.map_from_entries(F.transform(unique, lambda c: F.struct(
        c["id"],
        F.struct(F.coalesce(c["start_date"], c["instant"]).alias("period_date"),
                 F.coalesce(c["end_date"], c["instant"]).alias("context_end"), c["segmented"].alias("segmented"),
                 c["dimensions"].alias("dimensions")),
    )))


def context_rows(instances: DataFrame) -> DataFrame:
    """Every context with its start-or-instant date and end-or-instant date."""
    ctx = F.explode(F.map_entries(context_map(F.col("contexts")))).alias("c")
    return instances.where(F.col("error").isNull()).select("filing_id", ctx).select(
        "filing_id",
        F.col("c.key").alias("context_id"),
        F.col("c.value.period_date").alias("period_date"),
        F.col("c.value.context_end").alias("context_end"),
    )


def is_custom_fact(e: Column, exclude: tuple[str, ...] = STANDARD_PREFIX_FRAGMENTS) -> Column:
    """A prefixed element with a contextRef whose prefix contains none of the
    ``exclude`` fragments (an empty ``exclude`` keeps every prefixed fact)."""
    prefix = F.substring_index(e["name"], ":", 1)
    cond = e["context_ref"].isNotNull() & (F.instr(e["name"], ":") > 0)
    for fragment in exclude:
        cond = cond & (F.instr(prefix, fragment) == 0)
    return cond


def typed_value(text: Column, decimals: Column) -> tuple[Column, Column, Column]:
    """(value_num, value_text, error) for a fact's raw text and decimals.

    With decimals present and not exactly INF, the decimal point is moved:
    ``cut = length(text) - |decimals|``; if cut > 0 and the text has no '.',
    a '.' is inserted after ``cut`` characters (blanks count).  The result must
    be a numeral.  Otherwise empty text is 0.0, a numeral is its value, and
    anything else stays text.  This is the index's long-standing arithmetic,
    so ``value_num`` is not the reported amount when decimals is a precision;
    ``value_raw`` keeps the text as reported.
    """
    scaled = decimals.isNotNull() & (decimals != "INF")
    decimals_ok = decimals.rlike(DECIMALS_PATTERN)
    magnitude = F.regexp_replace(decimals, r"^[+-]", "").try_cast("bigint")
    cut = F.length(text) - magnitude
    at = F.least(F.greatest(cut, F.lit(0)), F.lit(2147483646)).cast("int")
    spliced = F.when((cut > 0) & (F.instr(text, ".") == 0),
                     F.concat(text.substr(F.lit(1), at), F.lit("."), text.substr(at + 1, F.lit(2147483647)))
                     ).otherwise(text)

    def number(s: Column) -> Column:
        return F.regexp_replace(s, r"^\s+|\s+$", "").try_cast("double")

    num = F.when(scaled & decimals_ok & spliced.rlike(NUMBER_PATTERN), number(spliced)) \
        .when(~scaled & (text == ""), F.lit(0.0)) \
        .when(~scaled & text.rlike(NUMBER_PATTERN), number(text))
    txt = F.when(~scaled & (text != "") & ~text.rlike(NUMBER_PATTERN), text)
    err = F.when(scaled & ~decimals_ok, F.lit(BAD_DECIMALS)) \
        .when(scaled & ~spliced.rlike(NUMBER_PATTERN), F.lit(BAD_VALUE))
    return num, txt, err


def fact_records(instances: DataFrame, exclude: tuple[str, ...] = STANDARD_PREFIX_FRAGMENTS) -> DataFrame:
    """Per archive row: cover fields and the array of typed custom facts.

    The context map is built once per filing and each fact's context is
    looked up once; an unreadable archive keeps its error and no facts."""
    custom = F.filter(F.col("elements"), lambda e: is_custom_fact(e, exclude))

    def typed(x: Column) -> Column:
        e, period = x["e"], x["p"]
        num, txt, err = typed_value(e["text"], e["decimals"])
        missing = period.isNull()
        return F.struct(
            e["pos"].alias("pos"),
            e["name"].alias("xbrl"),
            period["period_date"].alias("period_date"),
            period["context_end"].alias("context_end"),
            e["text"].alias("value_raw"),
            e["decimals"].alias("decimals"),
            F.when(missing, F.lit(None).cast("double")).otherwise(num).alias("value_num"),
            F.when(missing, F.lit(None).cast("string")).otherwise(txt).alias("value_text"),
            F.when(missing, F.lit(MISSING_CONTEXT)).otherwise(err).alias("error"),
        )

    def with_contexts(ctx: Column) -> Column:
        paired = F.transform(custom, lambda e: F.struct(e.alias("e"), F.try_element_at(ctx, e["context_ref"]).alias("p")))
        return F.transform(paired, typed)

    return instances.select(
        "filing_id", "stored_at", "year", "month", "cik", "error",
        *cover_fields(F.col("elements")),
        let(context_map(F.col("contexts")), with_contexts).alias("facts"),
    )


def explode_facts(records: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per fact; an unreadable archive gives one error row and a
    filing without custom facts gives none.  ``extra`` archive columns (year,
    month, cik, stored_at) can be carried along.  One generator over one
    input, so the archives behind ``records`` are parsed once."""
    null_fact = F.array(F.lit(None).cast(records.schema["facts"].dataType.elementType))
    rows = records.select(
        "filing_id", *extra, *COVER_COLUMNS, F.col("error").alias("archive_error"),
        F.explode(F.when(F.col("error").isNull(), F.col("facts")).otherwise(null_fact)).alias("f"))
    f = F.col("f")
    ok = F.col("archive_error").isNull()
    return rows.select(
        "filing_id", *extra,
        *[F.when(ok, F.col(c)).alias(c) for c in COVER_COLUMNS],
        f["pos"].alias("pos"), f["xbrl"].alias("xbrl"),
        f["period_date"].alias("period_date"), f["context_end"].alias("context_end"),
        f["value_raw"].alias("value_raw"), f["decimals"].alias("decimals"),
        f["value_num"].alias("value_num"), f["value_text"].alias("value_text"),
        F.coalesce(F.col("archive_error"), f["error"]).alias("error"))


def latest_fact_records(archives: DataFrame, exclude: tuple[str, ...] = STANDARD_PREFIX_FRAGMENTS,
                        require_xml: bool = False, fields: tuple[str, ...] | None = None) -> DataFrame:
    """Fact records of the latest archive of every filing.  With ``fields``,
    all other cover and fact fields but the error are null.

    Archives are parsed where they are stored; only the per-filing records
    (cover fields and custom facts, not the whole element list) are shuffled to
    keep the latest copy of each filing_id."""
    records = fact_records(parse_instances(archives, require_xml), exclude)
    if fields is not None:
        kinds = records.schema["facts"].dataType.elementType
        records = records.withColumns({c: F.lit(None).cast("string") for c in COVER_COLUMNS if c not in fields} | {
            "facts": F.transform("facts", lambda f: F.struct(*[
                (f[k.name] if k.name in (*fields, "error") else F.lit(None).cast(k.dataType)).alias(k.name) for k in kinds]))})
    return latest_per_filing(records)


def extract_custom_facts(archives: DataFrame, extra: tuple[str, ...] = (),
                         exclude: tuple[str, ...] = STANDARD_PREFIX_FRAGMENTS, require_xml: bool = False,
                         fields: tuple[str, ...] | None = None) -> DataFrame:
    """Every mirrored filing's company-specific facts with cover fields,
    context period and typed value; unreadable filings become error rows.
    ``exclude`` lists the prefix fragments of standard taxonomies;
    ``require_xml`` makes the instance choice demand an .xml member; ``fields``
    names the cover and fact columns that are needed, the others come as null."""
    return explode_facts(latest_fact_records(archives, exclude, require_xml, fields), extra).select(*FACT_COLUMNS, *extra)


def cover_records(archives: DataFrame) -> DataFrame:
    """Per filing (latest archive): error, cover fields, element and custom
    fact counts.  Element arrays are reduced to counts before the shuffle."""
    inst = parse_instances(archives)
    per_archive = inst.select(
        "filing_id", "stored_at", "year", "month", "cik", "error", "member_pos", "member_name",
        *cover_fields(F.col("elements")),
        F.size(F.col("elements")).alias("n_elements"),
        F.size(F.filter(F.col("elements"), lambda e: is_custom_fact(e))).alias("n_custom_facts"),
    )
    return latest_per_filing(per_archive)


def cover_pages(archives: DataFrame) -> DataFrame:
    """One row per filing with a well-formed instance: its cover fields."""
    return cover_records(archives).where(F.col("error").isNull()).select("filing_id", *COVER_COLUMNS)


def filing_contexts(archives: DataFrame) -> DataFrame:
    inst = parse_instances(archives).select("filing_id", "stored_at", "error", "contexts")
    return context_rows(latest_per_filing(inst))


def scan_elements(archives: DataFrame) -> DataFrame:
    """Every element of every (latest) well-formed instance in document order;
    a malformed instance gives one 'bad xml' row."""
    inst = parse_instances(latest_archives(archives)).select("filing_id", "stored_at", "error", "elements")
    inst = inst.where(F.col("error").isNull() | (F.col("error") == "bad xml"))
    null_element = F.array(F.lit(None).cast(inst.schema["elements"].dataType.elementType))
    rows = inst.select("filing_id", "error", F.explode(
        F.when(F.col("error").isNull(), F.col("elements")).otherwise(null_element)).alias("e"))
    e = F.col("e")
    return rows.select(
        "filing_id", e["pos"].alias("pos"), e["name"].alias("name"), e["text"].alias("text"),
        e["context_ref"].alias("context_ref"), e["decimals"].alias("decimals"),
        e["in_context"].alias("in_context"), "error")
