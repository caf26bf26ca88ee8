"""Reported facts and what follows from them, on made-up archives and against
plain-Python versions on stored tables with odd rows."""

import collections
import datetime as dt
import os
import re
import statistics
import unicodedata

import pytest
from builders import make_zip

from filingkit.operators import reported
from filingkit.plans import amount_reports, fact_reports
from filingkit.sources import tables

SCHEMA = "filing_id string, stored_at timestamp, year int, month int, cik string, content binary"


def archive(facts, doc_type="10-K", period_end="2018-12-31", axes=""):
    """ZIP bytes of a made-up filing; facts are (name, start, end, text)."""
    spans = sorted({(a, b) for _, a, b, _ in facts})
    contexts = "".join(f'<context id="c{i}"><entity>{axes}</entity><period><startDate>{a}</startDate><endDate>{b}</endDate></period></context>'
                       for i, (a, b) in enumerate(spans))
    body = "".join(f'<{n} contextRef="c{spans.index((a, b))}" unitRef="usd" decimals="-3">{t}</{n}>' for n, a, b, t in facts)
    cover = f"<dei:DocumentType>{doc_type}</dei:DocumentType><dei:DocumentPeriodEndDate>{period_end}</dei:DocumentPeriodEndDate>"
    return make_zip([("a.xml", f"<xbrl>{contexts}{cover}{body}</xbrl>".encode())])


@pytest.fixture
def mirror(spark):
    def build(*filings):
        return spark.createDataFrame([(f"{cik}-{i}.zip", dt.datetime(2019, 1, 1), 2019, i + 1, None, content) for i, (cik, content) in enumerate(filings)], SCHEMA)
    return build


def test_last_quarter_is_derived_from_the_year(mirror):
    tag = "us-gaap:Revenues"
    quarters = [(tag, "2018-01-01", "2018-03-31", "10"), (tag, "2018-04-01", "2018-06-30", "20"), (tag, "2018-07-01", "2018-09-30", "30")]
    year = (tag, "2018-01-01", "2018-12-31", "100")
    amended = (tag, "2018-07-01", "2018-09-30", "35")
    rows = mirror((7, archive(quarters)), (7, archive([year, amended])), (8, archive([*quarters[:2], year])), (9, b"no archive"))
    got = {(r.cik[-1], str(r.context_end)): (str(r.period_date), r.amount, r.derived) for r in reported.quarterly_results(rows).collect()}
    assert got == {("7", "2018-03-31"): ("2018-01-01", 10, False), ("7", "2018-06-30"): ("2018-04-01", 20, False),
                   ("7", "2018-09-30"): ("2018-07-01", 35, False), ("7", "2018-12-31"): ("2018-10-01", 35, True),
                   ("8", "2018-03-31"): ("2018-01-01", 10, False), ("8", "2018-06-30"): ("2018-04-01", 20, False)}


def test_dimensions_and_units(mirror):
    axes = '<segment><xbrldi:explicitMember dimension="a:X"> a:One </xbrldi:explicitMember><typedMember dimension="a:Y"><a:Id>7</a:Id></typedMember></segment>'
    (row,) = reported.reported_facts(mirror((7, archive([("a:Shops", "2018-01-01", "2018-12-31", " 12 ")], axes=axes)))).collect()
    assert (row.xbrl, row.dimensions, row.unit, row.value_raw, row.amount) == ("a:shops", ["a:X=a:One", "a:Y=7"], "usd", " 12 ", 12.0)


def test_measures_compare_without_their_prefix(mirror):
    def shops(prefix, n):
        return archive([(f"{prefix}:Shops", "2018-01-01", "2018-12-31", n)])

    rows = mirror((1, shops("a", "5")), (1, shops("renamed", "8")), (2, shops("b", "8")), (3, shops("c", "2")), (4, archive([("d:Other", "2018-01-01", "2018-12-31", "1")])))
    got = {r.cik[-1]: (r.metric, r.amount, r.rank, r.n_companies, r.median_amount) for r in reported.compared_metrics(rows).collect()}
    assert got == {"1": ("shops", 8, 1, 3, 8), "2": ("shops", 8, 1, 3, 8), "3": ("shops", 2, 3, 3, 8)}


def test_markup_and_case_do_not_change_a_note(mirror):
    def note(end, text):
        return archive([("a:PolicyTextBlock", "2018-01-01", end, text)], doc_type="10-Q")

    rows = mirror((1, note("2018-03-31", "&lt;p&gt;We sell STRASSE maps.&lt;/p&gt;")), (1, note("2018-06-30", "we sell, straße maps")),
                  (1, note("2018-09-30", "we sell straße maps now")), (1, note("2018-12-31", "")))
    got = {str(r.context_end): (r.n_words, r.similarity) for r in reported.note_changes(rows).collect()}
    assert got == {"2018-03-31": (4, None), "2018-06-30": (4, 1.0), "2018-09-30": (5, pytest.approx(2 / 3)), "2018-12-31": (0, 0.0)}


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_facts_hold_the_custom_ones(spark, odd):
    prefixes = re.compile("us-gaap|dei|xbrll|xbrldi")
    facts = amount_reports.reported_facts(spark, odd).collect()
    got = {(r.filing_id, r.pos) for r in facts if not prefixes.search(r.xbrl.split(":")[0])}
    custom = [r for r in fact_reports.extract_custom_facts(spark, odd).collect() if r.pos is not None]
    assert got == {(r.filing_id, r.pos) for r in custom} and len(facts) > len(custom)


def _cik(filing_id):
    return filing_id.split("-")[0].zfill(10)


def test_industry_totals_match_a_loop(spark, odd):
    months = collections.defaultdict(list)
    for r in tables.filing_archives(spark, odd).select("filing_id", "stored_at", "year", "month").collect():
        months[r.filing_id].append((r.stored_at, r.year, r.month))
    latest = {}
    for r in fact_reports.company_financials(spark, odd).collect():
        end = (r.period_end or "").strip()
        if r.doc_type in ("10-K", "10-K/A", "10-KT", "20-F", "40-F") and re.fullmatch(r"\d{4}-\d\d-\d\d", end):
            key = (r.cik, int(end[:4]))
            latest[key] = max(latest.get(key, ((),)), (max(months[r.filing_id])[1:] + (r.filing_id,), r), key=lambda x: x[0])
    codes = {r.cik: r.sic_code for r in tables.registrants(spark, odd).collect()}
    groups = collections.defaultdict(list)
    for (cik, year), (_, r) in latest.items():
        code = codes.get(cik)
        groups[f"{code:04d}"[:2] if code and 1 <= code <= 9999 else None, year].append(r)

    def total(values):
        values = [v for v in values if v is not None]
        return pytest.approx(sum(values)) if values else None

    got = {(r.industry, r.year): tuple(r)[2:] for r in amount_reports.industry_financials(spark, odd).collect()}
    assert set(got) == set(groups)
    for key, rows in groups.items():
        margins = [r.net_income / r.revenues for r in rows if r.revenues and r.revenues > 0 and r.net_income is not None]
        assert got[key] == (len(rows), total(r.revenues for r in rows), total(r.net_income for r in rows), total(r.assets for r in rows),
                            pytest.approx(statistics.median(margins)) if margins else None)


def test_figures_as_of_a_day(spark):
    """A report filed after the day of a request does not answer it."""
    amounts = "revenues double, operating_income double, net_income double, assets double, liabilities double, equity double, cash double"
    empty = (None,) * 6
    reports = spark.createDataFrame([
        ("7-a", "0000000007", " 10-K", "A", "2017-12-31", 1.0, *empty), ("7-b", "0000000007", "10-K/A", "A", "2017-12-31 ", 2.0, *empty),
        ("7-c", "0000000007", "10-Q", "A", "2018-03-31", 3.0, *empty), ("7-d", "0000000007", None, "A", "2019-03-31", None, *empty),
        ("7-e", "0000000007", None, "A", "2019-06-30", 5.0, *empty)],
        "filing_id string, cik string, doc_type string, company_name string, period_end string, " + amounts)
    listings = spark.createDataFrame([("7-a", dt.date(2018, 2, 1)), ("7-b", dt.date(2018, 5, 1)), ("7-b", dt.date(2018, 6, 1)), ("7-c", dt.date(2018, 4, 1)), ("7-d", dt.date(2019, 4, 1))],
                                     "filing_id string, filingdate date")
    asked = [("7", None, None), (" 7 ", "10-k", dt.date(2018, 4, 30)), ("7", "10-K", None), ("7", None, dt.date(2018, 1, 1)), ("x", None, None), ("7", None, None)]
    requests = spark.createDataFrame([(i, "cik", *a) for i, a in enumerate(asked)], "request_id long, kind string, cik string, form_type string, before_date date")
    got = {r.request_id: (r.filing_id, str(r.filed), r.revenues) for r in reported.financials_as_of(requests, reports, listings).collect()}
    assert got == {0: ("7-c", "2018-04-01", 3.0), 1: ("7-a", "2018-02-01", 1.0), 2: ("7-b", "2018-05-01", 2.0), 5: ("7-c", "2018-04-01", 3.0)}


def test_notes_match_a_loop(spark, odd):
    notes = {}
    filed = collections.defaultdict(list)
    for r in tables.filing_archives(spark, odd).select("filing_id", "stored_at", "year", "month").collect():
        filed[r.filing_id].append((r.stored_at, r.year, r.month))
    types = {r.filing_id: r.doc_type for r in fact_reports.cover_pages(spark, odd).collect()}
    for r in amount_reports.reported_facts(spark, odd).collect():
        if r.xbrl.endswith("textblock") and re.fullmatch(r"\d{4}-\d\d-\d\d", r.context_end or ""):
            key = (_cik(r.filing_id), types[r.filing_id] and types[r.filing_id].strip(), r.xbrl, r.context_end)
            notes[key] = max(notes.get(key, ((),)), ((*max(filed[r.filing_id])[1:], r.filing_id, -r.pos), r.value_raw), key=lambda x: x[0])
    want, before = {}, {}
    for key in sorted(notes, key=lambda k: (k[0], k[1] or "", k[2], k[3])):
        text = unicodedata.normalize("NFC", re.sub("<[^>]*>", " ", notes[key][1])).casefold()
        words = re.findall(r"[^\W_]+", text)
        own = {tuple(words[i:i + 3]) for i in range(len(words) - 2)}
        last = before.get(key[:3])
        want[key] = (len(words), len(own & last) / len(own | last) if last is not None and own | last else None)
        before[key[:3]] = own
    got = {(r.cik, r.doc_type, r.xbrl, str(r.context_end)): (r.n_words, r.similarity) for r in amount_reports.text_block_changes(spark, odd).collect()}
    assert got == want
