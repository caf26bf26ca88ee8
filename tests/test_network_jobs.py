"""Reported amounts, and index and facts fetched by URL, on filings made up for the tests."""

from datetime import datetime

import pytest
from builders import make_zip

from filingkit.operators.financials import company_financials
from filingkit.plans.fetch_jobs import fetch_filing_facts
from filingkit.plans.mirror_job import mirror_filings, read_mirror
from filingkit.sources.fetch import fetch_urls

INSTANCE = """<xbrl xmlns:dei="d" xmlns:us-gaap="g" xmlns:abc="a">
<context id="year"><period><startDate>2019-01-01</startDate><endDate>2019-06-30</endDate></period></context>
<context id="quarter"><period><startDate>2019-04-01</startDate><endDate>2019-06-30</endDate></period></context>
<context id="part"><entity><segment/></entity><period><startDate>2018-01-01</startDate><endDate>2019-06-30</endDate></period></context>
<context id="day"><period><instant>2019-06-30</instant></period></context>
<context id="before"><period><instant>2018-12-31</instant></period></context>
<dei:DocumentType contextRef="year">10-Q</dei:DocumentType>
<dei:DocumentPeriodEndDate contextRef="year"> 2019-06-30 </dei:DocumentPeriodEndDate>
<us-gaap:Revenues contextRef="quarter" decimals="-3">40000</us-gaap:Revenues>
<us-gaap:Revenues contextRef="part" decimals="-3">1</us-gaap:Revenues>
<us-gaap:Revenues contextRef="year" decimals="-3">90000</us-gaap:Revenues>
<us-gaap:Revenues contextRef="year" decimals="-3">90001</us-gaap:Revenues>
<us-gaap:Assets contextRef="before">7</us-gaap:Assets>
<us-gaap:Assets contextRef="day">unknown</us-gaap:Assets>
<us-gaap:Assets contextRef="day">8.5</us-gaap:Assets>
<us-gaap:Liabilities contextRef="gone">9</us-gaap:Liabilities>
<abc:Stores contextRef="day">12</abc:Stores>
</xbrl>"""
ARCHIVE = make_zip([("abc.xml", INSTANCE.encode())])
ARCHIVES = "filing_id string, cik string, year int, month int, source_url string, stored_at timestamp, content binary"


def test_amounts_of_the_filings_own_period(spark):
    rows = [("7-abc.zip", None, 2019, 7, None, datetime(2019, 7, 1), ARCHIVE),
            ("7-abc.zip", None, 2019, 7, None, datetime(2019, 6, 1), b"an older broken copy"),
            ("8-abc.zip", None, 2019, 7, None, datetime(2019, 7, 1), b"no archive")]
    (found,) = company_financials(spark.createDataFrame(rows, ARCHIVES)).collect()
    assert (found.filing_id, found.cik, found.doc_type, found.period_end) == ("7-abc.zip", "0000000007", "10-Q", " 2019-06-30 ")
    assert (found.revenues, found.assets) == (90000.0, 8.5)
    assert found.liabilities is None and found.cash is None


def test_facts_by_url_and_a_row_for_each_failure(spark, tmp_path):
    def item(guid):
        return f"<item><link>l</link><guid>{guid}</guid></item>"

    web = {"feed-1": f"<rss><channel>{item('a.zip')}{item('a.zip')}{item('')}{item('lost.zip')}</channel></rss>".encode(),
           "feed-2": b"<html>busy</html>", "mirror/a.zip": ARCHIVE}
    asked = spark.createDataFrame([(2019, 1, "feed-1"), (2019, 2, "feed-2"), (2019, 3, "feed-3")], "year int, month int, feed_url string")

    def locate(url):
        from pyspark.sql import functions as F
        return F.concat(F.lit("mirror/"), url)

    out = fetch_filing_facts(asked, str(tmp_path / "run"), locate, opener=lambda url, timeout: web[url]).collect()
    assert sorted((r.month, r.id or "", r.xbrl or "", r.value_num or 0, r.error or "") for r in out) == [
        (1, "", "", 0, "no id"), (1, "a.zip", "abc:stores", 12.0, ""), (1, "a.zip", "abc:stores", 12.0, ""),
        (1, "lost.zip", "", 0, "not fetched"), (2, "", "", 0, "not a feed"), (3, "", "", 0, "not fetched")]
    assert len((tmp_path / "run" / "facts_csv" / "_SUCCESS").read_bytes()) == 0


def test_downloads_overlap_but_keep_the_pace_of_each_host(spark, tmp_path):
    urls = [f"http://{host}.example/{i}" for i in range(6) for host in "ab"]
    log = str(tmp_path)

    def opener(url, timeout):  # a made-up host that takes a while to answer
        import time
        import uuid
        begin = time.time()
        time.sleep(0.5)
        with open(f"{log}/{uuid.uuid4().hex}", "w") as out:
            out.write(f"{url} {begin} {time.time()}")
        return url.encode()

    rows = spark.createDataFrame([(u,) for u in urls] + [(None,)], "url string")
    got = fetch_urls(rows, "url", opener=opener, partitions=1, at_once=4, host_interval_s=0.2).collect()
    assert {r.url: r.content for r in got} == {u: u.encode() for u in urls} | {None: None}
    calls = [f.read_text().split() for f in tmp_path.iterdir()]
    spans = sorted((float(a), float(b)) for _, a, b in calls)
    assert max(sum(a <= t < b for a, b in spans) for t, _ in spans) in (2, 3, 4)
    for host in "ab":
        begins = sorted(float(a) for u, a, _ in calls if f"//{host}." in u)
        assert min(y - x for x, y in zip(begins, begins[1:])) > 0.15


def test_a_stopped_mirror_run_keeps_its_finished_months(spark, tmp_path):
    log, mirror = tmp_path / "log", str(tmp_path / "mirror")
    log.mkdir()

    def web(stops):
        def opener(url, timeout):  # made-up feeds with one archive a month
            import re
            import uuid
            (log / uuid.uuid4().hex).write_text(url)
            if month := re.search(r"xbrlrss-2019-(\d\d)", url):
                n = month[1]
                return (f"<rss xmlns:e='x'><channel><item><link>http://h.example/{n}-index.htm</link><guid>g{n}</guid><enclosure url='http://h.example/{n}.zip'/>"
                        f"<e:xbrlFiling><e:cikNumber>0000000001</e:cikNumber></e:xbrlFiling></item></channel></rss>").encode()
            if stops and url.endswith("07.zip"):
                raise SystemExit("the machine goes away")
            return ARCHIVE
        return opener

    def run(stops):
        for f in log.iterdir():
            f.unlink()
        out = mirror_filings(spark, 2019, None, mirror, opener=web(stops), partitions=2, archives_per_commit=3).collect()
        return out, sorted(t for f in log.iterdir() if (t := f.read_text()).endswith(".zip"))

    with pytest.raises(Exception):
        run(True)
    assert sorted(r.month for r in read_mirror(spark, mirror).collect()) == [1, 2, 3, 4, 5, 6]
    out, asked = run(False)
    assert asked == [f"http://h.example/{n:02}.zip" for n in range(7, 13)]
    assert sorted((r.month, r.status) for r in out) == [(n, "stored") for n in range(7, 13)]
    assert read_mirror(spark, mirror).count() == 12 and run(False) == ([], [])
