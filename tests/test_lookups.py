"""Look-ups and index reports against brute-force Python on built rows."""

import datetime as dt
import random
import unicodedata

import pytest

from filingkit.operators import index as ix
from filingkit.operators import lookup as lk

FORMS = ["10-K", "10-K/A", "10-Q", "8-K", "4", "4/A", "20-F", None]


def _index_rows(n=400, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        cik = rnd.choice(["42", "0000000042", " 43 ", "0000000044", "abc", None, "0000000101", "0000000101"])
        date = None if rnd.random() < 0.05 else dt.date(2015, 1, 1) + dt.timedelta(days=rnd.randrange(600))
        link = f"https://filings.example/{rnd.randrange(300)}-index.htm"
        gid = None if rnd.random() < 0.2 else f"g{rnd.randrange(50)}"
        rows.append((f"Co {rnd.randrange(3)}", rnd.choice(FORMS), date, cik, None, gid, 2018, 1, link))
    return rows


def _norm(c):
    if c is None:
        return None
    s = c.strip()
    return s.zfill(10) if s.isdigit() and len(s) <= 10 else None


def _brute_distinct(rows):
    best, counts = {}, {}
    key = lambda r: tuple((v is not None, v) for v in (r[2], r[5], r[1], r[0], r[3], r[4]))
    for r in rows:
        if r[3] is None or r[2] is None:
            continue
        counts[r[8]] = counts.get(r[8], 0) + 1
        if r[8] not in best or key(r) > key(best[r[8]]):
            best[r[8]] = r
    out = {}
    for link, r in best.items():
        c = _norm(r[3])
        if c is not None:
            out[link] = (c, r[0], r[1], r[2], r[5], counts[link])
    return out


@pytest.fixture(scope="module")
def index(spark):
    return spark.createDataFrame(_index_rows(), "companyname string, formtype string, filingdate date, cik string, "
                                                "period date, id string, year int, month int, link string")


def test_distinct_filings_matches_brute_force(index):
    got = {r.link: (r.cik, r.companyname, r.formtype, r.filingdate, r.id, r.n_listings)
           for r in ix.distinct_filings(index).collect()}
    assert got == _brute_distinct(_index_rows())


def _newest_first(fs):
    """Date desc, id desc with NULL last, form asc, link asc (stable passes)."""
    fs = sorted(fs, key=lambda f: f[6])
    fs = sorted(fs, key=lambda f: (f[2] is not None, f[2] or ""))
    with_id = sorted([f for f in fs if f[4] is not None], key=lambda f: f[4], reverse=True)
    fs = with_id + [f for f in fs if f[4] is None]
    return sorted(fs, key=lambda f: f[3], reverse=True)


def test_latest_filings_matches_brute_force(index):
    flt = [(v[0], v[1], v[2], v[3], v[4], v[5], link) for link, v in _brute_distinct(_index_rows()).items()]
    expected = {}
    for cik in {f[0] for f in flt}:
        ranked = _newest_first([f for f in flt if f[0] == cik])[:5]
        for i, f in enumerate(ranked, 1):
            expected[(cik, i)] = f[6]
    got = {(r.cik, r.rank): r.link for r in ix.latest_filings(ix.distinct_filings(index), 5).collect()}
    assert got == expected


def test_cik_lookup_matches_brute_force(spark, index):
    reqs = [(1, "cik", "42", "10-k", dt.date(2016, 1, 1), 3), (2, "cik", " 0000000101 ", None, None, None),
            (3, "cik", "999", None, None, 10), (4, "name", None, None, None, None), (5, "cik", "x1", None, None, 5),
            (6, "cik", "44", "10-Q", None, 100)]
    rdf = spark.createDataFrame(reqs, "request_id long, kind string, cik string, form_type string, "
                                      "before_date date, max_rows int").withColumn("name_term", lk.F.lit(None).cast("string"))
    got = {(r.request_id, r.rank): r.link for r in lk.lookup_filings(rdf, ix.distinct_filings(index), 10).collect()}
    flt = [(v[0], v[1], v[2], v[3], v[4], v[5], link) for link, v in _brute_distinct(_index_rows()).items()]
    expected = {}
    for rid, kind, cik, form, before, rows in reqs:
        c = _norm(cik)
        if kind != "cik" or c is None:
            continue
        cand = [f for f in flt if f[0] == c and f[2] not in lk.OWNERSHIP_FORMS
                and (form is None or (f[2] or "").startswith(form.strip().upper()) and f[2] is not None)
                and (before is None or f[3] <= before)]
        for i, f in enumerate(_newest_first(cand)[: rows or 10], 1):
            expected[(rid, i)] = f[6]
    assert got == expected


def test_name_search_laws(spark):
    # invented filer directory and look-up terms
    reg = spark.createDataFrame([
        ("0000000001", "STRASSE HOLDINGS INC", ["Straße Holdings"]),
        ("0000000002", "CAFÉ  CORP ", None),
        ("0000000003", "NORTHWIND BANCORP", []),
    ], "cik string, conformed_name string, former_names array<string>")
    decomposed = unicodedata.normalize("NFD", "café")
    reqs = spark.createDataFrame([
        (1, "name", "  strasse   holdings "), (2, "name", "STRAßE"), (3, "name", decomposed),
        (4, "name", "corp café"), (5, "name", "   "), (6, "name", "nobody"), (7, "cik", "x"),
    ], "request_id long, kind string, name_term string")
    got = sorted((r.request_id, r.cik) for r in lk.name_search(reqs, reg).collect())
    assert got == [(1, "0000000001"), (2, "0000000001"), (3, "0000000002"), (4, "0000000002")]


def test_name_search_matches_brute_force(spark):
    # invented names and terms, including short words, repeats and blanks
    rnd = random.Random(3)
    alphabet = "abcé ßx"
    names = []
    for i in range(60):
        cur = "".join(rnd.choice(alphabet) for _ in range(rnd.randrange(0, 12)))
        former = ["".join(rnd.choice(alphabet) for _ in range(rnd.randrange(0, 8))) for _ in range(rnd.randrange(0, 3))]
        names.append((f"{i:010d}", cur.upper(), former if rnd.random() < 0.8 else None))
    terms = [(j, "name", "".join(rnd.choice(alphabet) for _ in range(rnd.randrange(0, 7)))) for j in range(80)]
    reg = spark.createDataFrame(names, "cik string, conformed_name string, former_names array<string>")
    req = spark.createDataFrame(terms, "request_id long, kind string, name_term string")

    def key(s):
        return " ".join(unicodedata.normalize("NFC", unicodedata.normalize("NFC", s).casefold()).split())

    expected = set()
    for rid, _kind, term in terms:
        words = key(term).split(" ") if key(term) else []
        if not words:
            continue
        for cik, cur, former in names:
            if any(all(w in key(n) for w in words) for n in [cur, *(former or [])]):
                expected.add((rid, cik))
    got = {(r.request_id, r.cik) for r in lk.name_search(req, reg).collect()}
    assert got == expected


def test_name_search_broadcasts_no_index_and_repeats_no_answer(spark):
    # made-up names; the second request id stands for two terms that both fit
    reg = spark.createDataFrame([("1", "ALPHA STEEL", ["BETA STEEL", "ALPHA"]), ("2", "BETA", None)], "cik string, conformed_name string, former_names array<string>")
    req = spark.createDataFrame([(1, "name", "steel"), (2, "name", "alpha"), (2, "name", "beta")], "request_id long, kind string, name_term string")
    found = lk.name_search(req, reg)
    assert sorted((r.request_id, r.cik) for r in found.collect()) == [(1, "1"), (2, "1"), (2, "2")]
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_company_filings_and_directory_search(spark, index):
    filings = ix.distinct_filings(index)
    comps = spark.createDataFrame([(" 42 ",), ("0000000042",), ("zzz",)], "cik string")
    got = {r.link for r in lk.company_filings(filings, comps, "10-k", dt.date(2016, 1, 1)).collect()}
    flt = [(v[0], v[1], v[2], v[3], v[4], v[5], link) for link, v in _brute_distinct(_index_rows()).items()]
    assert got == {f[6] for f in flt if f[0] == "0000000042" and f[2] is not None and f[2].startswith("10-K")
                   and f[2] not in lk.OWNERSHIP_FORMS and f[3] <= dt.date(2016, 1, 1)}
    # invented directory names and search terms
    directory = spark.createDataFrame([("1", "Hortonworks Inc"), ("2", "HORTON WORKS"), ("3", "Other")], "cik string, name string")
    terms = spark.createDataFrame([(1, "hortonworks"), (2, "works horton")], "term_id long, term string")
    found = sorted((r.term_id, r.cik) for r in lk.search_companies(directory, terms).collect())
    assert found == [(1, "1"), (2, "1"), (2, "2")]


def test_equal_requests_and_a_hot_filer_get_the_newest_filings(spark):
    # made-up filings, nearly all of one filer
    rows = [("0000000007" if i % 50 else "0000000008", "A", "10-K" if i % 3 else None, dt.date(2015, 1, 1) + dt.timedelta(days=i * 37 % 900), f"id{i}" if i % 4 else None, f"l{i}")
            for i in range(1500)]
    filings = spark.createDataFrame(rows, "cik string, companyname string, formtype string, filingdate date, id string, link string")
    asked = [(k, "cik", "7", form, before, n) for k, (form, before, n) in enumerate(
        [(None, None, 40), (None, None, 3), ("10-K", None, None), ("10-k ", None, 5), (None, dt.date(2016, 1, 1), 5), (None, None, None)])] + [(9, "cik", "8", None, None, 100)]
    requests = spark.createDataFrame(asked, "request_id long, kind string, cik string, form_type string, before_date date, max_rows int")
    got = {(r.request_id, r.rank): r.link for r in lk.lookup_filings(requests, filings).collect()}
    want = {}
    for k, _, cik, form, before, n in asked:
        found = [(r[0], r[1], r[2], r[3], r[4], None, r[5]) for r in rows if r[0].endswith(cik) and (form is None or r[2] == "10-K") and (before is None or r[3] <= before)]
        want |= {(k, i): f[6] for i, f in enumerate(sorted(found, key=lambda f: (-f[3].toordinal(), f[4] is None, [-ord(c) for c in f[4] or ""] + [0], f[2] or "", f[6]))[:n or 10], 1)}
    assert got == want
