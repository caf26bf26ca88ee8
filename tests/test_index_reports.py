"""Index reports on the odd tables against plain-Python aggregations of the
de-duplicated filings (themselves checked against brute force elsewhere)."""

import collections
import os

import pytest

from filingkit.plans import index_reports as ir
from filingkit.sources import feeds, tables


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def filings(spark, odd):
    return ir.distinct_filings(spark, odd).collect()


def test_active_filers_by_month(spark, odd, filings):
    per = collections.defaultdict(set)
    count = collections.Counter()
    first = {}
    for f in filings:
        key = (f.filingdate.year, f.filingdate.month)
        per[key].add(f.cik)
        count[key] += 1
        first[f.cik] = min(first.get(f.cik, f.filingdate), f.filingdate)
    new = collections.Counter((d.year, d.month) for d in first.values())
    expected = {k: (len(per[k]), count[k], new.get(k, 0)) for k in per}
    got = {(r.year, r.month): (r.n_filers, r.n_filings, r.n_new_filers)
           for r in ir.active_filers_by_month(spark, odd).collect()}
    assert got == expected


def test_form_mix_and_counts(spark, odd, filings):
    by_cik = collections.Counter(f.cik for f in filings)
    pair = collections.Counter((f.cik, f.formtype) for f in filings)
    got = {(r.cik, r.formtype): (r.n_filings, r.share) for r in ir.form_mix_by_company(spark, odd).collect()}
    assert set(got) == set(pair)
    for k, n in pair.items():
        assert got[k][0] == n and got[k][1] == pytest.approx(n / by_cik[k[0]])
    months = collections.defaultdict(list)
    for f in filings:
        months[(f.filingdate.year, f.filingdate.month, f.formtype)].append(f.cik)
    got = {(r.year, r.month, r.formtype): (r.n_filings, r.n_filers)
           for r in ir.filing_counts_by_month_form(spark, odd).collect()}
    assert got == {k: (len(v), len(set(v))) for k, v in months.items()}


def test_amendments_lag_and_names(spark, odd, filings):
    years = collections.defaultdict(lambda: [0, 0])
    for f in filings:
        years[f.filingdate.year][0] += 1
        years[f.filingdate.year][1] += int((f.formtype or "").endswith("/A"))
    got = {r.year: (r.n_filings, r.n_amendments) for r in ir.amendment_rate_by_year(spark, odd).collect()}
    assert got == {y: tuple(v) for y, v in years.items()}
    lags = collections.defaultdict(list)
    for f in filings:
        if f.period is not None:
            lags[f.formtype].append((f.filingdate - f.period).days)
    got = {r.formtype: (r.n_filings, r.min_days, r.max_days, r.n_negative)
           for r in ir.filing_lag_by_form(spark, odd).collect()}
    assert got == {k: (len(v), min(v), max(v), sum(x < 0 for x in v)) for k, v in lags.items()}
    names = collections.defaultdict(list)
    for f in filings:
        names[(f.cik, f.companyname.strip() if f.companyname else f.companyname)].append(f.filingdate)
    got = {(r.cik, r.companyname): (r.n_filings, r.first_filed, r.last_filed)
           for r in ir.company_name_history(spark, odd).collect()}
    assert got == {k: (len(v), min(v), max(v)) for k, v in names.items()}


def test_top_filers(spark, odd, filings):
    counts = collections.Counter(f.cik for f in filings)
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:100]
    got = [(r.rank, r.cik, r.n_filings) for r in ir.top_filers(spark, odd).orderBy("rank").collect()]
    assert got == [(i, c, n) for i, (c, n) in enumerate(ranked, 1)]


def test_approximate_reports_within_bounds(spark, odd, filings):
    lags = collections.defaultdict(list)
    for f in filings:
        if f.period is not None:
            lags[f.formtype].append((f.filingdate - f.period).days)
    for r in ir.approx_filing_lag_quantiles(spark, odd).collect():
        values = sorted(lags.get(r.formtype, []))
        if not values:
            continue
        n = len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_duplicates_and_legacy_members(spark, odd):
    import pyarrow.parquet as pq

    from filingkit.plans import mirror_reports as mr
    from filingkit.sources import tables
    fetched = {r["feed_id"]: r["fetched_at"] for r in pq.read_table(
        tables.table_path(odd, tables.FEED_DOCS), columns=["feed_id", "fetched_at"]).to_pylist()}
    items = ir.read_feed_items(spark, odd).collect()
    by_link = collections.defaultdict(list)
    for it in items:
        if it.link is not None:
            by_link[it.link].append(it)
    expected = {}
    for link, its in by_link.items():
        if len(its) >= 2:
            times = [fetched[i.feed_id] for i in its]
            expected[link] = (len(its), len({i.feed_id for i in its}), len({(i.year, i.month) for i in its}),
                              min(times).replace(tzinfo=None), max(times).replace(tzinfo=None))
    got = {r.link: (r.n_listings, r.n_documents, r.n_months, r.first_fetched.replace(tzinfo=None),
                    r.last_fetched.replace(tzinfo=None)) for r in ir.duplicate_feed_items(spark, odd).collect()}
    assert got == expected
    want = set()
    for it in items:
        if it.cik is None or it.enclosures:
            continue
        fid = f"{it.cik}-{it.link.rsplit('/', 1)[-1].rsplit('.', 1)[0]}-xbrl.zip"
        for pos, url in enumerate(it.files, 1):
            if url.endswith(".xml") or url.endswith(".xsd"):
                want.add((fid, pos, url.rsplit("/", 1)[-1], url))
    got = {(r.filing_id, r.member_pos, r.member_name, r.url) for r in mr.legacy_members(spark, odd).collect()}
    assert got == want


def test_orphans_mismatches_and_listing(spark, odd):
    import pyarrow.parquet as pq
    import unicodedata

    from filingkit.plans import fact_reports as fr
    from filingkit.plans import mirror_reports as mr
    from filingkit.sources import tables
    plan = mr.plan_archives(spark, odd).collect()
    planned_here = {(p.year, p.month, p.filing_id) for p in plan}
    planned_ids = {p.filing_id for p in plan}
    arch = pq.read_table(tables.table_path(odd, tables.FILING_ARCHIVES),
                         columns=["filing_id", "cik", "year", "month", "stored_at"]).to_pylist()
    latest = {}
    for a in arch:
        k = (a["year"], a["month"], a["filing_id"])
        if k not in latest or a["stored_at"] > latest[k]["stored_at"]:
            latest[k] = a
    want = {k: (v["cik"], k[2] in planned_ids) for k, v in latest.items() if k not in planned_here}
    got = {(r.year, r.month, r.filing_id): (r.cik, r.planned_elsewhere) for r in mr.orphan_archives(spark, odd).collect()}
    assert got == want

    def key(s):
        return None if s is None else " ".join(unicodedata.normalize("NFC", unicodedata.normalize("NFC", s).casefold()).split())

    covers = {c.filing_id: c for c in fr.cover_pages(spark, odd).collect()}
    items = ir.read_feed_items(spark, odd).collect()
    listed = set()
    for it in items:
        if it.cik is None:
            continue
        if it.enclosures:
            fid = f"{it.cik}-{it.enclosures[0].rsplit('/', 1)[-1]}"
        else:
            fid = f"{it.cik}-{it.link.rsplit('/', 1)[-1].rsplit('.', 1)[0]}-xbrl.zip"
        listed.add((fid, it.formtype, it.companyname))
    want = set()
    for fid, form, name in listed:
        c = covers.get(fid)
        if c is None:
            continue
        if form is None or c.doc_type is None or form.strip() != c.doc_type.strip():
            want.add((fid, "form", form, c.doc_type))
        if name is None or c.company_name is None or key(name) != key(c.company_name):
            want.add((fid, "name", name, c.company_name))
    got = {(r.filing_id, r.field, r.index_value, r.header_value) for r in fr.header_index_mismatch(spark, odd).collect()}
    assert got == want
    titles = {r.feed_id: r.channel_title for r in ir.feed_listing(spark, odd).collect()}
    assert len(titles) == len({it.feed_id for it in items})
    assert all(t is not None and t.startswith("Filings") for t in titles.values())


def test_sketched_distinct_counts_within_five_percent(spark, odd):
    from filingkit.plans import fact_reports as fr
    from pyspark.sql import functions as F
    idx = ir.filing_index(spark, odd).where("cik is not null and filingdate is not null")
    exact = {(r.y, r.m): r.n for r in idx.withColumn("c", F.lpad(F.trim("cik"), 10, "0")).where(F.trim("cik").rlike("^[0-9]{1,10}$"))
             .groupBy(F.year("filingdate").alias("y"), F.month("filingdate").alias("m")).agg(F.countDistinct("c").alias("n")).collect()}
    for r in ir.approx_distinct_filers_by_month(spark, odd).collect():
        assert abs(r.n_filers_est - exact[(r.year, r.month)]) <= 0.05 * exact[(r.year, r.month)]
    facts = fr.good_facts(spark, odd, ("year", "month"))
    exact = {(r.year, r.month): r.n for r in facts.groupBy("year", "month").agg(F.countDistinct("xbrl").alias("n")).collect()}
    for r in fr.approx_distinct_tags_by_month(spark, odd).collect():
        assert abs(r.n_tags_est - exact[(r.year, r.month)]) <= 0.05 * exact[(r.year, r.month)]


def test_counts_by_state(spark, odd, filings):
    directory = {}
    for r in tables.registrants(spark, odd).collect():
        directory.setdefault(r.cik, set()).add(r.state_of_incorporation)
    rows = ir.filing_counts_by_state(spark, odd).collect()
    assert sum(r.n_filings for r in rows) == len(filings)
    if all(len(states) == 1 for states in directory.values()):
        expected = collections.Counter((min(directory.get(f.cik, {None})), f.filingdate.year) for f in filings)
        assert {(r.state, r.year): r.n_filings for r in rows} == expected


def test_legacy_share(spark, odd):
    bare = collections.defaultdict(list)
    for n, i in enumerate(feeds.feed_items(tables.feed_docs(spark, odd)).collect()):
        bare[i.year, i.link or n].append(not i.enclosures)
    expected = collections.defaultdict(lambda: [0, 0])
    for (year, _), listed in bare.items():
        expected[year][0] += 1
        expected[year][1] += all(listed)
    got = {r.year: [r.n_filings, r.n_legacy] for r in ir.legacy_share_by_year(spark, odd).collect()}
    assert got == expected


def test_amendments_find_their_originals(spark, odd, filings):
    expected = {}
    for a in filings:
        if (a.formtype or "").endswith("/A"):
            fits = [(f.filingdate, f.link) for f in filings if a.period and (f.cik, f.period, f.formtype) == (a.cik, a.period, a.formtype[:-2])
                    and f.filingdate <= a.filingdate]
            best = max(fits, default=(None, None))
            expected[a.link] = (best[1], best[0], (a.filingdate - best[0]).days if fits else None)
    got = {r.link: (r.original_link, r.original_filingdate, r.days_after) for r in ir.amendment_originals(spark, odd).collect()}
    assert got == expected


def test_report_gaps(spark, odd, filings):
    periods = collections.defaultdict(set)
    for f in filings:
        if f.period and (f.formtype or "").startswith(("10-K", "10-Q")):
            periods[f.cik].add(f.period)
    expected = set()
    for cik, dates in periods.items():
        quarters = {d.year * 4 + (d.month - 1) // 3 for d in dates}
        for q in set(range(min(quarters), max(quarters))) - quarters:
            before = max(d for d in dates if d.year * 4 + (d.month - 1) // 3 < q)
            expected.add((cik, q // 4, q % 4 + 1, before, min(d for d in dates if d > before)))
    assert {tuple(r) for r in ir.periodic_report_gaps(spark, odd).collect()} == expected
