"""Company look-ups answered in batch over the filing index and the filer
directory: by CIK (newest filings of a form type before a date) and by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filingkit.functions.columns import normalize_cik, strip_blanks
from filingkit.functions.text import name_key
from filingkit.operators.index import newest_first

# Insider ownership reports, never returned by a filing look-up.
OWNERSHIP_FORMS = ["3", "4", "5", "3/A", "4/A", "5/A"]


def cik_requests(requests: DataFrame) -> DataFrame:
    return requests.where(F.col("kind") == "cik").withColumn("ncik", normalize_cik(F.col("cik"))) \
        .where(F.col("ncik").isNotNull())


# Parts that the filings of one filer are dealt over; each keeps its newest ones.
FILER_PARTS = 32
QUESTION = ["ncik", "want_form", "before_date"]


def lookup_filings(requests: DataFrame, filings: DataFrame, default_rows: int = 10) -> DataFrame:
    """Each CIK request's newest filings: form type by prefix (trimmed,
    upper-cased), filing date on or before ``before_date``, ownership forms
    excluded, newest first, at most ``max_rows`` (default ``default_rows``).

    Requests that ask the same are answered once.  One filer may hold a large
    share of all filings, so these are dealt over ``FILER_PARTS`` parts, each
    part keeps the newest that match, and only those are ranked together; L, the
    largest row limit asked for, is one scalar, so Catalyst limits each part
    before its shuffle too."""
    req = cik_requests(requests).select(
        "request_id", "ncik", F.upper(strip_blanks(F.col("form_type"))).alias("want_form"),
        "before_date", F.coalesce(F.col("max_rows"), F.lit(default_rows)).alias("limit_rows"))
    largest = int(req.agg(F.max("limit_rows")).first()[0] or default_rows)
    questions = req.select(*QUESTION).distinct().withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(FILER_PARTS - 1))))
    f = filings.where(~F.col("formtype").isin(OWNERSHIP_FORMS) | F.col("formtype").isNull()) \
        .select(F.col("cik").alias("ncik"), F.pmod(F.xxhash64("link"), F.lit(FILER_PARTS)).cast("int").alias("part"),
                "companyname", "formtype", "filingdate", "id", "link")
    matching = questions.join(f, ["ncik", "part"]).where(
        (F.col("want_form").isNull() | F.col("formtype").startswith(F.col("want_form")))
        & (F.col("before_date").isNull() | (F.col("filingdate") <= F.col("before_date"))))
    for group in ([*QUESTION, "part"], QUESTION):
        newest = Window.partitionBy(*group).orderBy(*newest_first())
        matching = matching.withColumn("rank", F.row_number().over(newest)).where(F.col("rank") <= largest)
    answers = matching.select(*(F.col(c).alias(f"asked_{c}") for c in QUESTION), "rank", "companyname", "formtype", "filingdate", "id", "link")
    same = [F.col(c).eqNullSafe(F.col(f"asked_{c}")) for c in QUESTION]
    return req.join(answers, same).where(F.col("rank") <= F.col("limit_rows")).select(
        "request_id", F.col("rank").cast("int").alias("rank"), F.col("ncik").alias("cik"),
        "companyname", "formtype", "filingdate", "id", "link")


def matching_requests(index: DataFrame, requests: DataFrame) -> DataFrame:
    """Each index row with each CIK request that it fits, by the rules of
    ``lookup_filings`` but without a limit.  Works on a stream of index rows."""
    asked = cik_requests(requests).select("request_id", F.col("ncik").alias("cik"), F.upper(strip_blanks(F.col("form_type"))).alias("want_form"), "before_date")
    listed = index.where(F.col("link").isNotNull() & F.col("filingdate").isNotNull()
                         & (~F.col("formtype").isin(OWNERSHIP_FORMS) | F.col("formtype").isNull())) \
        .select("link", normalize_cik(F.col("cik")).alias("cik"), "companyname", "formtype", "filingdate")
    return listed.join(asked, "cik").where(
        (F.col("want_form").isNull() | F.col("formtype").startswith(F.col("want_form")))
        & (F.col("before_date").isNull() | (F.col("filingdate") <= F.col("before_date")))) \
        .select("request_id", "link", "cik", "companyname", "formtype", "filingdate")


def company_filings(filings: DataFrame, companies: DataFrame, form_type: str | None = None,
                    before=None, exclude_ownership: bool = True) -> DataFrame:
    """Filings of the given companies (a DataFrame with a ``cik`` column,
    normalized here): form type by prefix (``10-K`` also matches ``10-K/A``),
    filing date on or before ``before``, ownership reports excluded unless
    asked for.  A semi-join, so each filing appears once however often its
    company is listed."""
    wanted = companies.select(normalize_cik(F.col("cik")).alias("cik")).where(F.col("cik").isNotNull())
    out = filings.join(wanted, "cik", "left_semi")
    if form_type is not None:
        out = out.where(F.col("formtype").startswith(form_type.strip().upper()))
    if before is not None:
        out = out.where(F.col("filingdate") <= F.lit(before))
    if exclude_ownership:
        out = out.where(~F.col("formtype").isin(OWNERSHIP_FORMS) | F.col("formtype").isNull())
    return out


def index_directory(filings: DataFrame) -> DataFrame:
    """The distinct (cik, companyname) pairs of the filing index, as a
    company directory for name search."""
    return filings.select("cik", F.col("companyname").alias("name")).where(F.col("name").isNotNull()).distinct()


def search_companies(directory: DataFrame, terms: DataFrame) -> DataFrame:
    """``directory``: (cik, name); ``terms``: (term_id, term).  Returns
    (term_id, term, cik, name) for every name containing all words of the term
    (NFC, case folding, blank collapsing), with the same gram-index join as
    ``name_search``."""
    reg = directory.select("cik", F.col("name").alias("conformed_name"),
                           F.array().cast("array<string>").alias("former_names"))
    req = terms.select(F.col("term_id").alias("request_id"), F.lit("name").alias("kind"),
                       F.col("term").alias("name_term"))
    hits = name_search(req, reg)
    return hits.join(terms.withColumnRenamed("term_id", "request_id"), "request_id").select(
        F.col("request_id").alias("term_id"), "term", "cik", F.col("conformed_name").alias("name"))


def registrant_names(registrants: DataFrame) -> DataFrame:
    """(cik, conformed_name, keys): the name keys of the current and every former name."""
    names = registrants.select(
        "cik", "conformed_name",
        F.array_union(F.array("conformed_name"), F.coalesce("former_names", F.array().cast("array<string>"))).alias("names"))
    return names.select("cik", "conformed_name", F.explode("names").alias("name")) \
        .where(F.col("name").isNotNull()).withColumn("key", name_key(F.col("name"))) \
        .groupBy("cik", "conformed_name").agg(F.collect_set("key").alias("keys"))


# Longest gram indexed for name search; shorter words are indexed whole.
GRAM = 3
# Parts that the names with one gram are dealt over.
NAME_PARTS = 32


def _grams(key):
    """All substrings of length 1..GRAM of a name key, as an array column."""
    n = F.length(key)
    sizes = F.sequence(F.lit(1), F.lit(GRAM))
    per_size = F.transform(sizes, lambda k: F.when(
        n >= k, F.transform(F.sequence(F.lit(1), F.greatest(n - k + 1, F.lit(1))), lambda i: F.substring(key, i, k)))
        .otherwise(F.array().cast("array<string>")))
    return F.array_distinct(F.flatten(per_size))


def _probe_grams(word):
    """The grams a name must contain to contain ``word``: its GRAM-long
    substrings, or the word itself when shorter."""
    n = F.length(word)
    return F.when(n <= GRAM, F.array(word)).otherwise(
        F.array_distinct(F.transform(F.sequence(F.lit(1), n - GRAM + 1), lambda i: F.substring(word, i, GRAM))))


def _has_words(keys, words):
    """Whether one of the name keys contains every word."""
    return F.exists(keys, lambda key: F.forall(words, lambda word: F.instr(key, word) > 0))


def name_search(requests: DataFrame, registrants: DataFrame) -> DataFrame:
    """Registrants whose current or former name contains every word of a
    name request (after NFC, case folding and blank collapsing).

    Exact and join-based: registrants are indexed by the short grams of their
    names; each request is joined only to those with the rarest gram of its
    words (a name containing every word contains that gram), and the
    candidates are then verified word by word.  No request is paired with
    names that cannot match.  The index is many times larger than the table it
    is made from, by whose size Spark would judge it, so the joins ask for a
    merge and nothing is broadcast; a frequent gram is dealt over ``NAME_PARTS``
    parts."""
    terms = requests.where(F.col("kind") == "name").select(
        "request_id", name_key(F.col("name_term")).alias("term")) \
        .where(F.col("term").isNotNull() & (F.col("term") != "")) \
        .select("request_id", F.array_distinct(F.split("term", " ")).alias("words"))
    names = registrant_names(registrants)
    grams = F.explode(F.array_distinct(F.flatten(F.transform("keys", _grams)))).alias("gram")
    part = F.pmod(F.xxhash64("cik", "conformed_name"), F.lit(NAME_PARTS)).cast("int").alias("part")
    index = names.select("cik", "conformed_name", "keys", part, grams)
    freq = names.select(grams).groupBy("gram").agg(F.count(F.lit(1)).alias("df"))
    probes = terms.select("request_id", "words", F.explode("words").alias("word")) \
        .select("request_id", "words", F.explode(_probe_grams(F.col("word"))).alias("gram"))
    rated = probes.join(freq.hint("merge"), "gram", "left").withColumn("df", F.coalesce("df", F.lit(0)))
    chosen = rated.groupBy("request_id", "words").agg(F.min_by("gram", F.struct("df", "gram")).alias("gram"))
    # a request id with several terms gets each registrant once, for the first term that fits
    asked = chosen.groupBy("request_id").agg(F.array_sort(F.collect_list(F.struct("words", "gram"))).alias("asked")) \
        .select("request_id", "asked", F.posexplode("asked").alias("i", "ask")) \
        .select("request_id", "ask.*", F.slice("asked", F.lit(1), F.col("i"))["words"].alias("before"),
                F.explode(F.sequence(F.lit(0), F.lit(NAME_PARTS - 1))).alias("part"))
    candidates = asked.join(index.hint("merge"), ["gram", "part"])
    keys = F.col("keys")
    first = _has_words(keys, F.col("words")) & ~F.exists("before", lambda words: _has_words(keys, words))
    return candidates.where(first).select("request_id", "cik", "conformed_name")
