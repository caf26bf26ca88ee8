"""Spark reports against the DuckDB statements that restate them."""

import os

import duckdb
import pytest

from filingkit.plans import index_reports, lookup_reports, mirror_reports
from filingkit.plans.statements import statement

REPORTS = {"mirror_storage_by_month": mirror_reports.mirror_storage_by_month,
           "feed_fetch_lag": index_reports.feed_fetch_lag,
           "page_fetch_outcomes": lookup_reports.page_fetch_outcomes,
           "archive_store_lag": mirror_reports.archive_store_lag}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_matches_statement(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in ("filing_archives", "feed_docs", "primary_docs"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    expected = con.execute(statement(name)).fetchdf()
    got = REPORTS[name](spark, data_dir).toPandas()
    key = ["year", "month"]
    expected = expected.sort_values(key).reset_index(drop=True)
    got = got[list(expected.columns)].sort_values(key).reset_index(drop=True)
    assert len(got) == len(expected)
    for col in expected.columns:
        if "fetched" in col or "stored" in col:
            a = [x.tz_localize(None) if getattr(x, "tzinfo", None) else x for x in got[col]]
            b = [x.tz_localize(None) if getattr(x, "tzinfo", None) else x for x in expected[col]]
            assert a == b, col
        else:
            assert got[col].astype("int64").tolist() == expected[col].astype("int64").tolist(), col


def test_utc_reports_do_not_depend_on_session_zone(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    before = sorted(map(tuple, lookup_reports.page_fetch_outcomes(spark, data_dir).collect()))
    lag_before = sorted(map(tuple, mirror_reports.archive_store_lag(spark, data_dir).collect()))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        assert sorted(map(tuple, lookup_reports.page_fetch_outcomes(spark, data_dir).collect())) == before
        assert sorted(map(tuple, mirror_reports.archive_store_lag(spark, data_dir).collect())) == lag_before
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
