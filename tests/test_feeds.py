"""Feed documents built by the test (invented companies and hosts), with the
dirty cases a real feed archive has: HTML error pages, empty channels,
repeated and broken items, impossible dates and unpadded CIKs."""

import datetime as dt

import pytest

from filingkit.operators import index as ix
from filingkit.operators import plan as pl
from filingkit.sources import feeds


def item(title="Acme &amp; Sons (0000000042) (Filer)", link="https://filings.example/42/a1-index.htm",
         guid="https://filings.example/42/a1-xbrl.zip", enclosures=("https://filings.example/42/a1-xbrl.zip",),
         form="10-K", date="01/31/2018", cik="0000000042", period="20171231", name="Acme &amp; Sons",
         files=(), pub="Wed, 31 Jan 2018 17:30:00 EST"):
    enc = "".join(f'<enclosure url="{u}" type="application/zip"/>' for u in enclosures)
    g = f"<guid>{guid}</guid>" if guid is not None else ""
    p = f"<edgar:period>{period}</edgar:period>" if period is not None else ""
    c = f"<edgar:cikNumber>{cik}</edgar:cikNumber>" if cik is not None else ""
    fl = ""
    if files:
        fl = "<edgar:xbrlFiles>" + "".join(f'<edgar:xbrlFile edgar:url="{u}"/>' for u in files) + "</edgar:xbrlFiles>"
    return (f"<item>\n<title>{title}</title>\n<link>{link}</link>\n{g}{enc}<description>{form}</description>"
            f"<pubDate>{pub}</pubDate>\n"
            f'<edgar:xbrlFiling xmlns:edgar="urn:example:edgar"><edgar:companyName> {name} </edgar:companyName>'
            f"<edgar:formType>{form}</edgar:formType><edgar:filingDate>{date}</edgar:filingDate>{c}{p}{fl}"
            f"</edgar:xbrlFiling>\n</item>\n")


def feed(items, title="Filings for 2018-01", encoding="windows-1252"):
    text = (f'<?xml version="1.0" encoding="{encoding}"?>\n<rss version="2.0">\n<channel>\n<title>{title}</title>\n'
            + "".join(items) + "</channel>\n</rss>\n")
    return text.encode(encoding)


LEGACY = item(title="Café Corp (0000000043) (Filer)", link="https://filings.example/43/b2-index.htm", guid=None,
              enclosures=(), form="10-Q", date="01/05/2018", cik="0000000043", period=None, name="Café Corp",
              files=("https://filings.example/43/cafe.htm", "https://filings.example/43/cafe.xml",
                     "https://filings.example/43/cafe.xsd", "https://filings.example/43/CAFE.XML"))

DOCS = [
    (1, 2018, 1, feed([item(), LEGACY])),
    (2, 2018, 1, b"<html><head><title>503</title></head><body><p>busy</p></body></html>"),
    (3, 2018, 2, feed([])),
    (4, 2018, 2, feed([item(link="https://filings.example/44/x-index.htm", cik="44", date="02/30/2018",
                            enclosures=("https://filings.example/44/x-xbrl.zip", "https://filings.example/44/y.zip")),
                       item(title="Bad & Co", link="https://filings.example/45/z-index.htm"),
                       item(), item(period="2018-01-31", date="")], encoding="utf-8")),
    (5, 2018, 3, feed([item(link="https://filings.example/46/t-index.htm")])[:-60]),
]


@pytest.fixture(scope="module")
def docs(spark):
    at = dt.datetime(2018, 3, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame(
        [(fid, f"https://filings.example/Archives/monthly/xbrlrss-{y}-{m:02d}.xml", y, m, at, c) for fid, y, m, c in DOCS],
        "feed_id long, feed_url string, year int, month int, fetched_at timestamp, content binary")


def test_items_and_index(docs):
    items = feeds.read_feed_items(docs).orderBy("feed_id", "link", "filingdate").collect()
    assert [(r.feed_id, r.link.rsplit("/", 1)[-1]) for r in items] == [
        (1, "a1-index.htm"), (1, "b2-index.htm"),
        (4, "a1-index.htm"), (4, "a1-index.htm"), (4, "x-index.htm")]
    first = items[0]
    assert first.companyname == "Acme & Sons" and first.title == "Acme & Sons (0000000042) (Filer)"
    legacy = items[1]
    assert legacy.companyname == "Café Corp" and legacy.enclosures == [] and legacy.guid is None
    assert legacy.files[1] == "https://filings.example/43/cafe.xml"
    index = {(r.feed_id, r.link.rsplit("/", 1)[-1], r.filingdate): r
             for r in ix.filing_index(feeds.feed_items(docs), ("feed_id",)).collect()}
    a1 = index[(1, "a1-index.htm", dt.date(2018, 1, 31))]
    assert a1.period == dt.date(2017, 12, 31) and a1.cik == "0000000042" and a1.id.endswith("a1-xbrl.zip")
    assert index[(4, "x-index.htm", None)].cik == "44"
    assert index[(4, "a1-index.htm", None)].period is None


def test_quality_report(docs):
    q = {r.feed_id: r for r in feeds.feed_quality(docs).collect()}
    assert (q[1].is_feed, q[1].n_item_tags, q[1].n_items, q[1].n_legacy, q[1].n_no_guid) == (True, 2, 2, 1, 1)
    assert (q[2].is_feed, q[2].n_item_tags, q[2].n_items, q[2].n_lost) == (False, 0, 0, 0)
    assert (q[3].is_feed, q[3].n_items) == (True, 0)
    assert (q[4].n_item_tags, q[4].n_items, q[4].n_lost, q[4].n_bad_date, q[4].n_short_cik) == (4, 3, 1, 2, 1)
    assert (q[5].n_item_tags, q[5].n_items, q[5].n_lost) == (1, 0, 1)


def test_listing(docs):
    rows = feeds.feed_listing(docs).where("feed_id = 1").collect()
    assert {r.channel_title for r in rows} == {"Filings for 2018-01"}
    assert sorted(r.description for r in rows) == ["10-K", "10-Q"]


def test_plan_and_legacy_members(docs):
    plan = pl.plan_archives(feeds.feed_items(docs), ("files", "link"))
    got = sorted((r.feed_id, r.route, r.filing_id) for r in plan.collect())
    assert (1, "enclosure", "0000000042-a1-xbrl.zip") in got
    assert (1, "legacy", "0000000043-b2-index-xbrl.zip") in got
    assert (4, "enclosure", "44-x-xbrl.zip") in got
    members = sorted((r.filing_id, r.member_pos, r.member_name) for r in pl.legacy_members(plan).collect())
    assert members == [("0000000043-b2-index-xbrl.zip", 2, "cafe.xml"), ("0000000043-b2-index-xbrl.zip", 3, "cafe.xsd")]


def test_parse_count_does_not_depend_on_partitioning(docs):
    one = feeds.read_feed_items(docs.coalesce(1)).count()
    many = feeds.read_feed_items(docs.repartition(5)).count()
    assert one == many == 5


def test_feed_files_read_like_stored_documents(spark, docs, tmp_path):
    # the same invented documents, stored as feed files (one folder per fetch)
    for fid, year, month, content in DOCS:
        if fid in (1, 3, 4):
            folder = tmp_path / str(fid)
            folder.mkdir()
            (folder / f"xbrlrss-{year}-{month:02d}.xml").write_bytes(content)
    from_files = feeds.read_feed_files(spark, str(tmp_path))
    cols = ["year", "month", "link", "guid", "companyname", "cik", "filingdate", "period"]
    got = sorted(tuple(r) for r in from_files.select(*cols).collect())
    stored = feeds.read_feed_items(docs.where("feed_id in (1, 3, 4)"))
    assert got == sorted(tuple(r) for r in stored.select(*cols).collect())


def test_declared_charsets_decode_like_python(spark):
    # invented company names that use the bytes where Windows-1252 and Latin-1 differ
    name = "Café € “Quote” – Škoda Ÿ"
    at = dt.datetime(2018, 3, 1, tzinfo=dt.timezone.utc)
    rows = []
    for fid, enc in enumerate(["windows-1252", "utf-8", "utf-16", "iso-8859-15", "latin-1"]):
        value = name if enc not in ("latin-1",) else "Café üß"
        if enc == "iso-8859-15":
            value = "Café € Škoda"
        rows.append((fid, "u", 2018, 1, at, feed([item(name=escape_xml(value))], encoding=enc)))
        rows[-1] = rows[-1] + (value,)
    df = spark.createDataFrame([r[:6] for r in rows],
                               "feed_id long, feed_url string, year int, month int, fetched_at timestamp, content binary")
    got = {r.feed_id: r.companyname for r in feeds.read_feed_items(df).collect()}
    assert got == {r[0]: r[6] for r in rows}


def escape_xml(v):
    return v.replace("&", "&amp;").replace("<", "&lt;")


def test_index_operators_take_file_items(spark, docs, tmp_path):
    for fid, year, month, content in DOCS:
        if fid in (1, 4):
            folder = tmp_path / str(fid)
            folder.mkdir()
            (folder / f"xbrlrss-{year}-{month:02d}.xml").write_bytes(content)
    from_files = ix.distinct_filings(ix.filing_index(feeds.read_feed_files(spark, str(tmp_path))))
    stored = ix.distinct_filings(ix.filing_index(feeds.feed_items(docs.where("feed_id in (1, 4)"))))
    cols = ["link", "cik", "filingdate", "n_listings"]
    assert sorted(map(tuple, from_files.select(*cols).collect())) == sorted(map(tuple, stored.select(*cols).collect()))
