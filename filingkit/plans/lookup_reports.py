"""Look-ups, filer directory reports and filing pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingkit.functions.columns import normalize_cik, strip_blanks, utc_wall_clock
from filingkit.functions.text import name_key
from filingkit.operators import entities, html_pages
from filingkit.operators import lookup as lk
from filingkit.operators.latest import latest_by
from filingkit.plans.index_reports import filing_index, filings
from filingkit.sources import tables


def company_filing_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each CIK look-up's newest filings of a form type before a date, ownership forms excluded."""
    return lk.lookup_filings(tables.lookup_requests(spark, data_dir), filings(spark, data_dir), 10)


def latest_ok_pages(primary_docs: DataFrame) -> DataFrame:
    """The latest status-200 fetch of every page URL."""
    ok = primary_docs.where(F.col("http_status") == 200).select("doc_url", "fetched_at", "html")
    return latest_by(ok, ["doc_url"], "fetched_at")


def parse_filing_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root element, title and text of the latest successful fetch of every filing page."""
    pages = latest_ok_pages(tables.primary_docs(spark, data_dir))
    return pages.select("doc_url", "fetched_at", html_pages.parsed_page(F.col("html")).alias("p")) \
        .select("doc_url", "fetched_at", "p.root_tag", "p.title", "p.text")


def company_document_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each CIK request's newest filings (up to 100 by default) with their
    stored primary page parsed.  Every needed page is parsed once, however
    many requests return its filing."""
    hits = lk.lookup_filings(tables.lookup_requests(spark, data_dir), filings(spark, data_dir), 100)
    needed = hits.select(F.col("link").alias("doc_url")).distinct()
    pages = latest_ok_pages(tables.primary_docs(spark, data_dir)).join(needed, "doc_url", "left_semi")
    parsed = pages.select(F.col("doc_url").alias("link"), html_pages.parsed_page(F.col("html")).alias("p"))
    return hits.join(parsed, "link").select("request_id", "rank", "link", "p.root_tag", "p.title", "p.text")


def company_name_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrants whose current or former name contains every word of each name look-up."""
    return lk.name_search(tables.lookup_requests(spark, data_dir), tables.registrants(spark, data_dir))


LOOKUP_KINDS = ["cik", "name"]


def validated_requests(requests: DataFrame, registrants: DataFrame) -> DataFrame:
    """Normalize each request, give it a status and flag repeats."""
    known = registrants.select(F.col("cik").alias("norm_cik")).distinct().withColumn("known", F.lit(True))
    term = name_key(F.col("name_term"))
    r = requests.select(
        "request_id", "requested_at", "kind", "before_date", "max_rows",
        normalize_cik(F.col("cik")).alias("norm_cik"), term.alias("norm_term"),
        F.upper(strip_blanks(F.col("form_type"))).alias("norm_form"))
    r = r.join(known, "norm_cik", "left")
    status = (F.when(~F.col("kind").isin(LOOKUP_KINDS), "unknown kind")
              .when((F.col("kind") == "cik") & F.col("norm_cik").isNull(), "bad cik")
              .when(F.col("norm_cik").isNotNull() & F.col("known").isNull(), "unknown cik")
              .when((F.col("kind") == "name") & (F.col("norm_term").isNull() | (F.col("norm_term") == "")), "empty term")
              .otherwise("ok"))
    # a repeat is any request that is not the earliest with its normalized
    # content; the earliest per content is an aggregate, joined back NULL-safely
    key = ["kind", "norm_cik", "norm_term", "norm_form", "before_date", "max_rows"]
    r = r.withColumn("status", status).withColumn("_when", F.struct("requested_at", "request_id"))
    first = r.groupBy(*key).agg(F.min("_when").alias("_first"))
    first = first.select(*[F.col(k).alias("_k_" + k) for k in key], "_first")
    cond = [r[k].eqNullSafe(first["_k_" + k]) for k in key]
    joined = r.join(first, cond, "left")
    return joined.select("request_id", "norm_cik", "norm_term", "norm_form", "status",
                         (F.col("_when") != F.col("_first")).alias("is_repeat"))


def lookup_request_validation(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Validated requests; those whose status is not 'ok' are also written
    to a quarantine table (a new folder under the shared folder by default)."""
    from filingkit.session import new_run_dir
    out = validated_requests(tables.lookup_requests(spark, data_dir), tables.registrants(spark, data_dir))
    target = quarantine or new_run_dir(spark, "lookup-quarantine")
    stored = new_run_dir(spark, "lookup-validated")
    out.write.parquet(stored)
    result = spark.read.parquet(stored)
    result.where(F.col("status") != "ok").write.mode("errorifexists").parquet(target)
    return result


def company_entity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrants grouped by shared names (current, former, or as listed in
    the feeds); group_id is the smallest CIK of the group."""
    reg = tables.registrants(spark, data_dir)
    own = reg.select("cik", F.explode(F.array_union(
        F.array("conformed_name"), F.coalesce("former_names", F.array().cast("array<string>")))).alias("name"))
    listed = filing_index(spark, data_dir).where(F.col("cik").isNotNull()).select(
        normalize_cik(F.col("cik")).alias("cik"), F.col("companyname").alias("name")).where(F.col("cik").isNotNull())
    listed = listed.join(reg.select("cik"), "cik", "left_semi")
    edges = own.unionByName(listed).where(F.col("name").isNotNull()).distinct() \
        .withColumn("key", name_key(F.col("name"))).where(F.col("key") != "")
    groups = entities.name_components(edges.select("cik", "key"))
    out = reg.select("cik").join(groups, "cik", "left").withColumn("group_id", F.coalesce("group_id", "cik"))
    sizes = out.groupBy("group_id").agg(F.count(F.lit(1)).alias("n_members"))
    return out.join(sizes, "group_id").select("cik", "group_id", "n_members")


def page_fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filing-page fetches per fetch month: how many, by outcome, and over
    how many distinct pages.  Reads no page bodies."""
    d = tables.primary_docs(spark, data_dir).select("doc_url", utc_wall_clock(F.col("fetched_at")).alias("utc"), "http_status")
    status = F.col("http_status")
    return d.groupBy(F.year("utc").alias("year"), F.month("utc").alias("month")).agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.count(F.when(status == 200, 1)).alias("n_ok"),
        F.count(F.when((status >= 400) & (status <= 499), 1)).alias("n_client_errors"),
        F.count(F.when(status >= 500, 1)).alias("n_server_errors"),
        F.countDistinct("doc_url").alias("n_pages"))
