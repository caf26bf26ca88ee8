"""Fact reports on the odd tables against plain-Python aggregations of the
extracted facts (the extraction itself is checked against brute force)."""

import collections
import datetime as dt
import os
import re
import unicodedata

import pytest

from filingkit.plans import fact_reports as fr


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def facts(spark, odd):
    return [r for r in fr.extract_custom_facts(spark, odd).collect() if r.error is None]


def _cik(fid):
    head = fid.split("-", 1)[0]
    return head.zfill(10) if head.isdigit() and len(head) <= 10 else head


def test_custom_tag_usage(spark, odd, facts):
    acc = collections.defaultdict(lambda: [0, set(), set(), 0])
    for f in facts:
        a = acc[f.xbrl]
        a[0] += 1
        a[1].add(f.filing_id)
        a[2].add(_cik(f.filing_id))
        a[3] += f.value_num is not None
    got = {r.xbrl: (r.n_facts, r.n_filings, r.n_companies, r.n_numeric) for r in fr.custom_tag_usage(spark, odd).collect()}
    assert got == {k: (a[0], len(a[1]), len(a[2]), a[3]) for k, a in acc.items()}


def test_restated_and_first_use(spark, odd, facts):
    groups = collections.defaultdict(list)
    for f in facts:
        if f.value_num is not None:
            groups[(_cik(f.filing_id), f.xbrl, f.period_date, f.context_end)].append(f)
    expected = {k: (len({f.filing_id for f in v}), len({f.value_num for f in v}))
                for k, v in groups.items() if len({f.value_num for f in v}) >= 2}
    got = {(r.cik, r.xbrl, r.period_date, r.context_end): (r.n_filings, r.n_values)
           for r in fr.restated_facts(spark, odd).collect()}
    assert got == expected
    years = collections.defaultdict(lambda: [9999, 0, set()])
    for f in facts:
        fy = (f.fiscal_year or "").strip()
        if re.fullmatch(r"[0-9]{4}", fy):
            a = years[(_cik(f.filing_id), f.xbrl)]
            a[0], a[1] = min(a[0], int(fy)), max(a[1], int(fy))
            a[2].add(f.filing_id)
    got = {(r.cik, r.xbrl): (r.first_fiscal_year, r.last_fiscal_year, r.n_filings)
           for r in fr.tag_first_use(spark, odd).collect()}
    assert got == {k: (a[0], a[1], len(a[2])) for k, a in years.items()}


def test_period_changes(spark, odd, facts):
    from filingkit.sources import tables
    month = {r.filing_id: (r.year, r.month) for r in tables.filing_archives(spark, odd).select(
        "filing_id", "year", "month", "stored_at").orderBy("stored_at").collect()}
    points = {}
    for f in facts:
        if f.value_num is None or f.context_end is None:
            continue
        key = (_cik(f.filing_id), f.xbrl, f.context_end)
        rank = (*month[f.filing_id], f.filing_id, -f.pos)
        if key not in points or rank > points[key][0]:
            points[key] = (rank, f.value_num)
    series = collections.defaultdict(list)
    for (cik, tag, end), (_rank, v) in points.items():
        series[(cik, tag)].append((end, v))
    expected = {}
    for (cik, tag), pts in series.items():
        def as_date(s):
            try:
                return (1, dt.date.fromisoformat(s))
            except ValueError:
                return (0, dt.date.min)
        prev = None
        for end, v in sorted(pts, key=lambda p: (as_date(p[0]), p[0])):
            expected[(cik, tag, end)] = (v, None if prev is None else prev[0], None if prev is None else v - prev[1])
            prev = (end, v)
    got = {(r.cik, r.xbrl, r.context_end): (r.value_num, r.prev_context_end, r.change)
           for r in fr.fact_period_changes(spark, odd).collect()}
    assert set(got) == set(expected)
    for k, (v, pe, ch) in expected.items():
        assert got[k][0] == v and got[k][1] == pe
        assert (got[k][2] is None and ch is None) or got[k][2] == pytest.approx(ch)


def test_text_search(spark, odd, facts):
    def fold(s):
        return unicodedata.normalize("NFC", unicodedata.normalize("NFC", s).casefold())
    expected = {(f.filing_id, f.pos) for f in facts
                if f.value_text is not None and all(w in fold(f.value_text) for w in ("repurchase", "dividend"))}
    got = {(r.filing_id, r.pos) for r in fr.text_fact_search(spark, odd).collect()}
    assert got == expected


def test_heavy_hitters(spark, odd, facts):
    counts = collections.Counter(f.xbrl for f in facts)
    n = len(facts)
    got = {r.xbrl: r.n_facts_est for r in fr.approx_top_tags(spark, odd).collect()}
    assert {t for t, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[t] >= 0.009 * n and abs(counts[t] - c) <= 0.001 * n for t, c in got.items())


def test_period_changes_tolerate_odd_period_text(spark, tmp_path):
    import datetime as dt

    from builders import make_zip
    from filingkit.plans import fact_reports
    # a made-up instance whose contexts carry unusual period text
    doc = (b'<x xmlns:c="urn:c"><context id="A"><period><instant>2019-12-31</instant></period></context>'
           b'<context id="B"><period><instant>not a date</instant></period></context>'
           b'<context id="C"><period><instant>2018-13-45</instant></period></context>'
           b'<c:V contextRef="A">1</c:V><c:V contextRef="B">2</c:V><c:V contextRef="C">3</c:V></x>')
    folder = tmp_path / "tables"
    folder.mkdir()
    spark.createDataFrame([("0000000001-a.zip", "0000000001", 2020, 1, dt.datetime(2020, 1, 1), "u", make_zip([("a.xml", doc)]))],
                          "filing_id string, cik string, year int, month int, stored_at timestamp, source_url string, content binary") \
        .write.parquet(str(folder / "filing_archives.parquet"))
    rows = fact_reports.fact_period_changes(spark, str(folder)).orderBy("value_num").collect()
    assert [(r.context_end, r.value_num) for r in rows] == [("2019-12-31", 1.0), ("not a date", 2.0), ("2018-13-45", 3.0)]
    assert rows[0].prev_context_end in ("not a date", "2018-13-45")
