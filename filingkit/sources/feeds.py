"""Monthly filing feeds: decode the stored RSS documents and split them into items.

A feed document is decoded by the encoding its prolog declares, with built-in
functions for the charsets feeds use (a vectorized helper covers any other),
then split at ``<item>`` start tags.  The items are dealt out over the cluster
and each is parsed on its own by ``from_xml`` with a declared schema, so one
broken item never voids the others; items whose markup is malformed or cut off
are recognised through the corrupt-record column and dropped.  Stored feed
files can instead be read with the XML file source (``read_feed_files``).
"""

from __future__ import annotations

import codecs
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filingkit.functions.columns import once

_PROLOG_ENCODING = re.compile(rb"""^\s*<\?xml[^>]*?encoding\s*=\s*["']([A-Za-z0-9._:-]+)["']""")

# The declared shape of one feed <item>.  Reading with a declared schema keeps
# CIKs as text (inference would turn 0000000042 into a number).
ITEM_SCHEMA = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("link", T.StringType()),
    T.StructField("guid", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("pubDate", T.StringType()),
    T.StructField("enclosure", T.ArrayType(T.StructType([T.StructField("_url", T.StringType())]))),
    T.StructField("xbrlFiling", T.StructType([
        T.StructField("companyName", T.StringType()),
        T.StructField("formType", T.StringType()),
        T.StructField("filingDate", T.StringType()),
        T.StructField("cikNumber", T.StringType()),
        T.StructField("period", T.StringType()),
        T.StructField("xbrlFiles", T.StructType([
            T.StructField("xbrlFile", T.ArrayType(T.StructType([T.StructField("_url", T.StringType())]))),
        ])),
    ])),
    T.StructField("_corrupt_record", T.StringType()),
])

_CHANNEL_SCHEMA = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("_corrupt_record", T.StringType()),
])

XML_OPTIONS = {
    "ignoreNamespace": "true",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
}

ITEM_OPEN = "<item>"
ITEM_CLOSE = "</item>"

FEED_ITEM_COLUMNS = [
    "feed_id", "year", "month", "title", "link", "guid", "description", "pub_date", "enclosures",
    "companyname", "formtype", "filingdate", "cik", "period", "files",
]


def _decode_one(raw):
    if raw is None:
        return None
    raw = bytes(raw)
    if raw[:2] in (b"\xff\xfe", b"\xfe\xff"):
        return raw.decode("utf-16", errors="replace")
    match = _PROLOG_ENCODING.match(raw[:raw.find(b"?>") + 2])
    encoding = match.group(1).decode("ascii") if match else "utf-8"
    try:
        codecs.lookup(encoding)
    except LookupError:
        encoding = "utf-8"
    text = raw.decode(encoding, errors="replace")
    return text[1:] if text.startswith("\ufeff") else text


@F.pandas_udf(T.StringType())
def _decode_udf(content: pd.Series) -> pd.Series:
    return content.map(_decode_one, na_action="ignore")


# Windows-1252 code points for the bytes 0x80 to 0x9F, in byte order; the
# other bytes equal Latin-1.  Bytes the code page leaves undefined (0x81,
# 0x8D, 0x8F, 0x90, 0x9D) become U+FFFD, the replacement character.
_C1_CONTROLS = "".join(chr(c) for c in range(0x80, 0xA0))
_CP1252_HIGH = ("\u20ac\ufffd\u201a\u0192\u201e\u2026\u2020\u2021\u02c6\u2030\u0160\u2039\u0152\ufffd\u017d\ufffd"
                "\ufffd\u2018\u2019\u201c\u201d\u2022\u2013\u2014\u02dc\u2122\u0161\u203a\u0153\ufffd\u017e\u0178")

_UTF8 = ["utf-8", "utf8", ""]
_LATIN1 = ["iso-8859-1", "iso8859-1", "latin-1", "latin1", "l1"]
_CP1252 = ["windows-1252", "cp1252", "x-cp1252"]
_ASCII = ["us-ascii", "ascii"]


def declared_encoding(content: Column) -> Column:
    """The encoding named in the XML prolog, lower-cased ('' if none)."""
    end = F.instr(content.cast("string"), "?>")
    head = F.decode(F.substring(content, F.lit(1), end + 1), "ISO-8859-1")
    return F.lower(F.regexp_extract(head, r"""^\s*<\?xml[^>]*?encoding\s*=\s*["']([A-Za-z0-9._:-]+)["']""", 1))


def decode_declared(content: Column) -> Column:
    """Decode XML bytes by the encoding their prolog declares (UTF-8 if none).

    UTF-8, Latin-1, Windows-1252 and ASCII are decoded JVM-side: Latin-1 maps
    bytes to code points one to one, Windows-1252 is Latin-1 with the bytes
    0x80-0x9F translated through the code page (only in documents that hold
    such bytes, a quick scan first), and UTF-8 is a byte cast (no
    failure on a document cut mid-character).  Any other declared charset is
    decoded by a vectorized Python helper that only receives those documents'
    bytes."""
    bom16 = F.hex(F.substring(content, 1, 2)).isin("FFFE", "FEFF")
    enc = F.when(bom16, F.lit("utf-16")).otherwise(declared_encoding(content))
    latin1 = F.decode(content, "ISO-8859-1")
    utf8 = F.regexp_replace(content.cast("string"), "^\ufeff", "")
    known = enc.isin(_UTF8 + _LATIN1 + _CP1252 + _ASCII)
    other = _decode_udf(F.when(~known, content))
    return (F.when(enc.isin(_UTF8), utf8)
            .when(enc.isin(_LATIN1) | enc.isin(_ASCII), latin1)
            .when(enc.isin(_CP1252) & latin1.rlike("[\\x{80}-\\x{9F}]"), F.translate(latin1, _C1_CONTROLS, _CP1252_HIGH))
            .when(enc.isin(_CP1252), latin1)
            .otherwise(other))


def plain_items(text: Column) -> Column:
    """The same document with every item tag written ``<item>`` or ``</item>``:
    comments are left out, and CDATA sections become escaped text, so that tags
    inside them are no tags.  Documents without either are only searched."""

    def escaped(part: Column, i: Column) -> Column:
        inside = F.substring_index(part, "]]>", 1)
        safe = F.replace(F.replace(F.replace(inside, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;")), F.lit(">"), F.lit("&gt;"))
        return F.when(i == 0, part).otherwise(F.concat(safe, F.substring(part, F.length(inside) + 4, F.length(part))))

    def rewritten(t: Column) -> Column:
        bare = F.regexp_replace(t, r"(?s)<!--.*?-->|(<!\[CDATA\[.*?\]\]>)", "$1")
        plain = F.array_join(F.transform(F.split(bare, r"<!\[CDATA\["), escaped), "")
        return F.regexp_replace(F.regexp_replace(F.regexp_replace(plain, r"<item(\s[^>]*)?/>", "<item></item>"), r"<item\s[^>]*>", ITEM_OPEN),
                                r"</item\s+>", ITEM_CLOSE)

    return once(text, lambda t: F.when(t.rlike(r"<(?:item[\s/]|/item\s|!--|!\[CDATA\[)"), rewritten(t)).otherwise(t))


def _is_rss_channel(text: Column) -> Column:
    return text.rlike(r"(?s)<rss\b[^>]*>.*<channel\b")


def _root_namespaces(text: Column) -> Column:
    """Namespace declarations of the <rss> element, re-declared on each item so
    an item parsed alone still knows the prefixes the document bound."""
    rss_attrs = F.regexp_extract(text, r"<rss\b([^>]*)>", 1)
    decls = F.regexp_extract_all(rss_attrs, F.lit(r"""(xmlns(:[A-Za-z0-9_.-]+)?\s*=\s*("[^"]*"|'[^']*'))"""), F.lit(1))
    return F.array_join(decls, " ")


def decoded_feed_docs(feed_docs: DataFrame) -> DataFrame:
    """feed_docs with ``text`` (decoded), ``is_feed``, ``pieces`` (the text
    split at ``<item>`` tags, once) and ``n_item_tags``."""
    from filingkit.session import ship_package
    ship_package(feed_docs.sparkSession)
    text = plain_items(decode_declared(F.col("content")))
    return (
        feed_docs.withColumn("text", text)
        .withColumn("is_feed", F.coalesce(_is_rss_channel(F.col("text")), F.lit(False)))
        .withColumn("pieces", F.split(F.col("text"), ITEM_OPEN))
        .withColumn("n_item_tags", (F.size(F.col("pieces")) - 1).cast("int"))
    )


def _item_markup(piece: Column, opener: Column) -> Column:
    return F.when(F.instr(piece, ITEM_CLOSE) > 0,
                  F.concat(opener, F.substring_index(piece, ITEM_CLOSE, 1), F.lit(ITEM_CLOSE)))


def _with_openers(decoded: DataFrame, keep: list[str]) -> DataFrame:
    """Per document: the item start tag to use (with the document's namespace
    declarations) and the text pieces after each ``<item>`` (none unless the
    document is RSS).  Computed once per document, before the explode."""
    header = F.substring_index(F.col("text"), ITEM_OPEN, 1)
    ns = _root_namespaces(header)
    opener = F.when(ns == "", F.lit(ITEM_OPEN)).otherwise(F.concat(F.lit("<item "), ns, F.lit(">")))
    pieces = F.col("pieces")
    after_first = F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0)))
    return decoded.select(
        *keep, opener.alias("opener"),
        F.when(F.col("is_feed"), after_first).otherwise(F.array().cast("array<string>")).alias("pieces"))


def item_occurrences(decoded: DataFrame, keep: list[str] | None = None, outer: bool = False,
                     parse: bool = False) -> DataFrame:
    """One row per ``<item>`` start tag of an RSS document (``item_pos`` is
    its position in the document).

    ``item_xml`` is the item's markup (with the document's namespace
    declarations) or NULL when the item is cut off before its end tag; with
    ``parse`` the parsed item ``it`` comes along.  Documents that are not RSS
    give no rows, or with ``outer`` one row with NULL ``item_pos`` and
    ``item_xml``.
    """
    keep = keep or ["feed_id", "year", "month"]
    docs = _with_openers(decoded, keep)
    explode = F.posexplode_outer if outer else F.posexplode
    markup = F.transform(F.col("pieces"), lambda piece: _item_markup(piece, F.col("opener")))
    occ = docs.select(*keep, explode(markup).alias("item_pos", "item_xml"))
    if not parse:
        return occ
    # One document may hold a large share of all items: its items are dealt
    # out (a rebalance, sized by AQE) before parsing, and each is parsed inside
    # a generator so the parse runs exactly once per item.
    dealt = occ if decoded.isStreaming else occ.hint("rebalance")
    parsed = F.array(F.struct(F.from_xml("item_xml", ITEM_SCHEMA, XML_OPTIONS).alias("it")))
    return dealt.select(*keep, "item_pos", "item_xml", F.inline(parsed))


def _urls(arr: Column) -> Column:
    return F.coalesce(F.transform(arr, lambda e: e["_url"]), F.array().cast("array<string>"))


def _well_formed() -> Column:
    return F.col("item_xml").isNotNull() & F.col("it._corrupt_record").isNull()


def parse_items(occurrences: DataFrame, keep: list[str] | None = None, keep_xml: bool = False) -> DataFrame:
    """Fields of well-formed parsed items (``item_occurrences(parse=True)``)."""
    keep = keep or ["feed_id", "year", "month"]
    good = occurrences.where(_well_formed())
    filing = F.col("it.xbrlFiling")
    cols = [
        *keep,
        "item_pos",
        F.col("it.title").alias("title"),
        F.col("it.link").alias("link"),
        F.col("it.guid").alias("guid"),
        F.col("it.description").alias("description"),
        F.col("it.pubDate").alias("pub_date"),
        _urls(F.col("it.enclosure")).alias("enclosures"),
        filing["companyName"].alias("companyname"),
        filing["formType"].alias("formtype"),
        filing["filingDate"].alias("filingdate"),
        filing["cikNumber"].alias("cik"),
        filing["period"].alias("period"),
        _urls(filing["xbrlFiles"]["xbrlFile"]).alias("files"),
    ]
    if keep_xml:
        cols.append("item_xml")
    return good.select(*cols)


def feed_items(feed_docs: DataFrame, keep: list[str] | None = None, keep_xml: bool = False) -> DataFrame:
    """Every well-formed item of every RSS feed document, repeats kept."""
    keep = keep or ["feed_id", "year", "month"]
    return parse_items(item_occurrences(decoded_feed_docs(feed_docs), keep, parse=True), keep, keep_xml)


def read_feed_items(feed_docs: DataFrame) -> DataFrame:
    """The raw item table: one string row per listed item, with its filing
    block, enclosure URLs and file URLs (both in document order)."""
    return feed_items(feed_docs).select(*FEED_ITEM_COLUMNS)


def feed_listing(feed_docs: DataFrame) -> DataFrame:
    """Channel title with each item's summary, title and publication string."""
    decoded = decoded_feed_docs(feed_docs)
    header = F.substring_index(F.col("text"), ITEM_OPEN, 1)
    inner = F.regexp_extract(header, r"(?s)<channel\b[^>]*>(.*?)(</channel>|$)", 1)
    channel_xml = F.concat(F.lit("<channel>"), inner, F.lit("</channel>"))
    with_title = decoded.withColumn(
        "channel_title", F.from_xml(channel_xml, _CHANNEL_SCHEMA, XML_OPTIONS)["title"])
    keep = ["feed_id", "channel_title"]
    items = parse_items(item_occurrences(with_title, keep, parse=True), keep)
    return items.select("feed_id", "channel_title", "description", "title", "pub_date")


def feed_quality(feed_docs: DataFrame) -> DataFrame:
    """Per feed document: whether it is a feed, and how many items are usable
    or flawed.  One pass over the bytes: every document yields its item
    occurrences (or one empty row), and the per-item flags are summed with a
    partial (map-side) aggregation, one small row per document."""
    keep = ["feed_id", "is_feed", "n_item_tags"]
    return quality_from_occurrences(item_occurrences(decoded_feed_docs(feed_docs), keep, outer=True, parse=True))


def quality_from_occurrences(parsed: DataFrame) -> DataFrame:
    """Per-document quality counts from parsed outer item occurrences."""
    keep = ["feed_id", "is_feed", "n_item_tags"]
    good = _well_formed()
    filing = F.col("it.xbrlFiling")
    filing_date = filing["filingDate"]
    cik = filing["cikNumber"]
    date_ok = F.call_function("try_to_date", filing_date, F.lit("MM/dd/yyyy")).isNotNull()

    def count_good(cond: Column) -> Column:
        return F.sum(F.when(good & cond, 1).otherwise(0)).cast("int")

    out = parsed.groupBy(*keep).agg(
        count_good(F.lit(True)).alias("n_items"),
        count_good(F.coalesce(F.size(F.col("it.enclosure")), F.lit(0)) <= 0).alias("n_legacy"),
        count_good(F.col("it.guid").isNull()).alias("n_no_guid"),
        count_good(filing_date.isNotNull() & ~date_ok).alias("n_bad_date"),
        count_good(cik.isNull()).alias("n_no_cik"),
        count_good(cik.isNotNull() & ~cik.rlike(r"^[0-9]{10}$")).alias("n_short_cik"),
    )
    return out.select(
        "feed_id", "is_feed", "n_item_tags", "n_items",
        (F.col("n_item_tags") - F.col("n_items")).cast("int").alias("n_lost"),
        "n_legacy", "n_no_guid", "n_bad_date", "n_no_cik", "n_short_cik",
    )


def feed_quality_by_month(feed_docs: DataFrame) -> DataFrame:
    """Per feed document: its year, month and number of well-formed items
    (0 for HTML pages, empty channels and unparseable documents)."""
    decoded = decoded_feed_docs(feed_docs)
    keep = ["feed_id", "year", "month"]
    parsed = item_occurrences(decoded, keep, outer=True, parse=True)
    good = _well_formed()
    return parsed.groupBy(*keep).agg(F.sum(F.when(good, 1).otherwise(0)).cast("bigint").alias("n_items"))


_FILE_MONTH = r"xbrlrss-([0-9]{4})-([0-9]{2})\.xml$"


def read_feed_files(spark, path: str) -> "DataFrame":
    """Feed items straight from stored feed files (``xbrlrss-YYYY-MM.xml``),
    read by Spark's XML file source with the declared item schema.

    The file source splits large documents across tasks and drops a
    malformed item (corrupt-record column) without losing its neighbours; the
    feed month comes from the file name.  Columns as in ``read_feed_items``
    with ``source_file`` in place of ``feed_id``.
    """
    raw = (spark.read.schema(ITEM_SCHEMA).option("rowTag", "item").option("recursiveFileLookup", "true")
           .options(**XML_OPTIONS)
           .xml(path).withColumn("source_file", F.col("_metadata.file_path")))
    good = raw.where(F.col("_corrupt_record").isNull())
    filing = F.col("xbrlFiling")
    return good.select(
        "source_file",
        F.regexp_extract("source_file", _FILE_MONTH, 1).cast("int").alias("year"),
        F.regexp_extract("source_file", _FILE_MONTH, 2).cast("int").alias("month"),
        "title", "link", "guid", "description", F.col("pubDate").alias("pub_date"),
        _urls(F.col("enclosure")).alias("enclosures"),
        filing["companyName"].alias("companyname"), filing["formType"].alias("formtype"),
        filing["filingDate"].alias("filingdate"), filing["cikNumber"].alias("cik"),
        filing["period"].alias("period"), _urls(filing["xbrlFiles"]["xbrlFile"]).alias("files"),
    )
