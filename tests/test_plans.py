"""Physical-plan properties the jobs rely on at scale."""

from filingkit.plans import fact_reports, index_reports, mirror_reports
from filingkit.sources import feeds, tables


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_archives_parsed_once_and_contexts_mapped_once(spark, small_dir):
    plan = _plan(fact_reports.extract_custom_facts(spark, small_dir))
    assert plan.count("MapInArrow") == 1
    assert plan.count("map_from_entries") == 1
    assert plan.count("array_sort") == 1


def test_feed_items_decoded_and_parsed_once(spark, small_dir):
    plan = _plan(feeds.feed_items(tables.feed_docs(spark, small_dir)))
    assert plan.count("ArrowEvalPython") == 1
    assert plan.count("from_xml") == 1


def test_top_n_is_limited_before_the_shuffle(spark, small_dir):
    plan = _plan(index_reports.latest_filings(spark, small_dir))
    assert "WindowGroupLimit" in plan


def test_key_only_reports_do_not_read_document_bytes(spark, small_dir):
    plan = _plan(mirror_reports.pending_downloads(spark, small_dir))
    archive_scans = [line for line in plan.split("\n") if "filing_archives.parquet" in line]
    assert archive_scans and not any("content" in line for line in archive_scans)
    lag = _plan(index_reports.feed_fetch_lag(spark, small_dir))
    assert "content" not in lag


def test_latest_copy_is_reduced_before_the_shuffle(spark, small_dir):
    plan = _plan(fact_reports.extract_custom_facts(spark, small_dir))
    assert "partial_max_by" in plan
    assert "Window" not in plan


def test_items_are_dealt_out_before_parsing(spark, small_dir):
    plan = _plan(feeds.feed_items(tables.feed_docs(spark, small_dir)))
    before_parse = plan.split("from_xml")[-1]
    assert "RoundRobinPartitioning" in before_parse
