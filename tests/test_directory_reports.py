"""Directory, page and request reports on the odd tables against plain
Python over the same rows."""

import collections
import os
import unicodedata

import pyarrow.parquet as pq
import pytest

from filingkit.plans import index_reports as ir
from filingkit.plans import lookup_reports as lr
from filingkit.sources import tables


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def _rows(odd, name):
    return pq.read_table(tables.table_path(odd, name)).to_pylist()


def _norm(c):
    if c is None:
        return None
    s = c.strip()
    return s.zfill(10) if s.isdigit() and len(s) <= 10 else None


def _key(s):
    if s is None:
        return None
    return " ".join(unicodedata.normalize("NFC", unicodedata.normalize("NFC", s).casefold()).split())


def test_lookup_request_validation(spark, odd):
    reqs = _rows(odd, tables.LOOKUP_REQUESTS)
    known = {r["cik"] for r in _rows(odd, tables.REGISTRANTS)}
    expected, seen = {}, set()
    for r in sorted(reqs, key=lambda r: (r["requested_at"], r["request_id"])):
        nc, nt = _norm(r["cik"]), _key(r["name_term"])
        nf = r["form_type"].strip().upper() if r["form_type"] is not None else None
        if r["kind"] not in ("cik", "name"):
            status = "unknown kind"
        elif r["kind"] == "cik" and nc is None:
            status = "bad cik"
        elif nc is not None and nc not in known:
            status = "unknown cik"
        elif r["kind"] == "name" and not nt:
            status = "empty term"
        else:
            status = "ok"
        k = (r["kind"], nc, nt, nf, r["before_date"], r["max_rows"])
        expected[r["request_id"]] = (nc, nt, nf, status, k in seen)
        seen.add(k)
    got = {r.request_id: (r.norm_cik, r.norm_term, r.norm_form, r.status, r.is_repeat)
           for r in lr.lookup_request_validation(spark, odd).collect()}
    assert got == expected


def test_profile_and_fiscal_year_end(spark, odd):
    filings = ir.distinct_filings(spark, odd).collect()
    by = collections.defaultdict(list)
    for f in filings:
        by[f.cik].append(f)
    regs = _rows(odd, tables.REGISTRANTS)
    got = {r.cik: (r.n_filings, r.first_filed, r.last_filed, r.n_form_types) for r in ir.company_profile(spark, odd).collect()}
    for reg in regs:
        fs = by.get(reg["cik"], [])
        want = (len(fs), min((f.filingdate for f in fs), default=None), max((f.filingdate for f in fs), default=None),
                len({f.formtype for f in fs if f.formtype is not None}))
        assert got[reg["cik"]] == want
    annual = {"10-K", "10-K/A", "10-KT", "20-F", "40-F"}
    declared = {r["cik"]: r["fiscal_year_end"] for r in regs}
    counts = collections.Counter()
    for f in filings:
        if f.formtype in annual and f.period is not None and f.cik in declared:
            obs = f.period.strftime("%m%d")
            if declared[f.cik] is None or obs != declared[f.cik]:
                counts[(f.cik, declared[f.cik], obs)] += 1
    got = {(r.cik, r.declared, r.observed): r.n_filings for r in ir.fiscal_year_end_check(spark, odd).collect()}
    assert got == dict(counts)


def test_documents_missing_and_pages(spark, odd):
    docs = _rows(odd, tables.PRIMARY_DOCS)
    ok = {d["doc_url"] for d in docs if d["http_status"] == 200}
    fetches = collections.defaultdict(list)
    for d in docs:
        fetches[d["doc_url"]].append(d)
    expected = {}
    for f in ir.distinct_filings(spark, odd).collect():
        if f.link not in ok:
            fs = fetches.get(f.link, [])
            last = max(fs, key=lambda d: d["fetched_at"])["http_status"] if fs else None
            expected[f.link] = (len(fs), last)
    got = {r.link: (r.n_fetches, r.last_status) for r in ir.documents_missing(spark, odd).collect()}
    assert got == expected
    pages = {r.doc_url: r for r in lr.parse_filing_documents(spark, odd).collect()}
    assert set(pages) == ok
    for url, r in pages.items():
        latest = max((d for d in fetches[url] if d["http_status"] == 200), key=lambda d: d["fetched_at"])
        assert r.fetched_at.replace(tzinfo=None) == latest["fetched_at"].replace(tzinfo=None)
        assert r.title is None or ("  " not in r.title and r.title == r.title.strip() and "&ndash;" not in r.title)
        assert r.text is not None and "<script" not in r.text.lower()


def test_page_parser_golden():
    from filingkit.operators.html_pages import parse_page
    # an invented filing page with the awkward parts of real ones
    page = ("<!DOCTYPE html><HTML><Head><TITLE>  Acme &ndash; 10-K\n &#8211; 2018 </TITLE>"
            "<script>var s = '</p>'; if (a < b) {}</script><style>p {color: red}</style></head>"
            "<BODY><p>First &amp; second<p>Third<br>line</BODY></HTML>")
    r = parse_page(page)
    assert r["root_tag"] == "html"
    assert r["title"] == "Acme – 10-K – 2018"
    assert "var s" not in r["text"] and "color" not in r["text"]
    assert r["text"].split() == ["Acme", "–", "10-K", "–", "2018", "First", "&", "second", "Third", "line"]
    assert parse_page("<p>no title") == {"root_tag": "p", "title": None, "text": "no title"}


def test_company_document_lookup(spark, odd):
    from filingkit.operators.html_pages import parse_page
    filings = ir.distinct_filings(spark, odd).collect()
    ownership = {"3", "4", "5", "3/A", "4/A", "5/A"}

    def newest_first(fs):
        fs = sorted(fs, key=lambda f: f.link)
        fs = sorted(fs, key=lambda f: (f.formtype is not None, f.formtype or ""))
        fs = sorted([f for f in fs if f.id is not None], key=lambda f: f.id, reverse=True) + [f for f in fs if f.id is None]
        return sorted(fs, key=lambda f: f.filingdate, reverse=True)

    pages = {}
    for d in _rows(odd, tables.PRIMARY_DOCS):
        if d["http_status"] == 200 and (d["doc_url"] not in pages or d["fetched_at"] > pages[d["doc_url"]]["fetched_at"]):
            pages[d["doc_url"]] = d
    expected = {}
    for r in _rows(odd, tables.LOOKUP_REQUESTS):
        c = _norm(r["cik"])
        if r["kind"] != "cik" or c is None:
            continue
        want = r["form_type"].strip().upper() if r["form_type"] is not None else None
        cand = [f for f in filings if f.cik == c and f.formtype not in ownership
                and (want is None or (f.formtype or "").startswith(want) and f.formtype is not None)
                and (r["before_date"] is None or f.filingdate <= r["before_date"])]
        for rank, f in enumerate(newest_first(cand)[: r["max_rows"] or 100], 1):
            if f.link in pages:
                expected[(r["request_id"], rank)] = (f.link, parse_page(pages[f.link]["html"])["title"])
    got = {(r.request_id, r.rank): (r.link, r.title) for r in lr.company_document_lookup(spark, odd).collect()}
    assert got == expected


def test_catalog_upsert_matches_brute_force(spark, odd):
    import datetime as dt

    from filingkit.plans import jobs
    from filingkit.sources import feeds

    def instant(pub):
        if pub is None:
            return None
        try:
            body = pub.split(",", 1)[1].strip() if "," in pub else pub.strip()
            stamp, zone = body.rsplit(" ", 1)
            offsets = {"EST": -5, "EDT": -4, "UTC": 0, "GMT": 0}
            t = dt.datetime.strptime(stamp, "%d %b %Y %H:%M:%S")
            return t - dt.timedelta(hours=offsets[zone])
        except (ValueError, KeyError):
            return None

    def date(s):
        try:
            return dt.datetime.strptime(s, "%m/%d/%Y").date() if s and len(s) == 10 else None
        except ValueError:
            return None

    items = feeds.read_feed_items(tables.feed_docs(spark, odd)).collect()
    best = {}
    for it in items:
        key = (it.companyname, date(it.filingdate))
        if key[0] is None or key[1] is None:
            continue
        rank = (instant(it.pub_date) is not None, instant(it.pub_date) or dt.datetime.min, it.link or "")
        if key not in best or rank > best[key][0]:
            best[key] = (rank, it.link)
    expected = {k: v[1] for k, v in best.items()}
    for r in _rows(odd, tables.CATALOG_SNAPSHOT):
        expected.setdefault((r["company"], r["published"]), r["rss_link"])
    got = {(r.company, r.published): r.rss_link for r in jobs.catalog_upsert(spark, odd).collect()}
    assert got == expected


def test_entity_groups_match_union_find(spark, odd):
    from filingkit.sources import feeds
    regs = _rows(odd, tables.REGISTRANTS)
    names = collections.defaultdict(set)
    for r in regs:
        for n in [r["conformed_name"], *(r["former_names"] or [])]:
            if n is not None and _key(n):
                names[r["cik"]].add(_key(n))
    known = {r["cik"] for r in regs}
    for it in feeds.read_feed_items(tables.feed_docs(spark, odd)).collect():
        c = _norm(it.cik)
        if c in known and it.companyname is not None and _key(it.companyname):
            names[c].add(_key(it.companyname))
    parent = {c: c for c in known}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for c, keys in names.items():
        for k in keys:
            if k in owner:
                a, b = find(c), find(owner[k])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owner[k] = c
    groups = collections.defaultdict(list)
    for c in known:
        groups[find(c)].append(c)
    expected = {c: (min(g), len(g)) for g in groups.values() for c in g}
    got = {r.cik: (r.group_id, r.n_members) for r in lr.company_entity_groups(spark, odd).collect()}
    assert got == expected
