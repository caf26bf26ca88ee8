"""Instance parsing, instance choice, cover pages, contexts and custom facts,
on archives built by the test."""

import datetime as dt

import pytest

from builders import make_zip
from filingkit.operators import facts as fx
from filingkit.operators import members as mb
from filingkit.sources import archives as ar

INSTANCE = b"""<?xml version="1.0" encoding="utf-8"?>
<xbrli:xbrl xmlns:xbrli="urn:i" xmlns:dei="urn:dei" xmlns:us-gaap="urn:g" xmlns:acme="urn:acme" xmlns:madeira="urn:m">
  <xbrli:context id="FY">
    <xbrli:entity><xbrli:identifier>0000000042</xbrli:identifier></xbrli:entity>
    <xbrli:period>
      <xbrli:startDate>2017-01-01</xbrli:startDate>
      <xbrli:endDate>2017-12-31</xbrli:endDate>
    </xbrli:period>
  </xbrli:context>
  <xbrli:context id="END">
    <xbrli:entity><xbrli:identifier>0000000042</xbrli:identifier></xbrli:entity>
    <xbrli:period>
      <xbrli:instant>2017-12-31</xbrli:instant>
    </xbrli:period>
  </xbrli:context>
  <dei:DocumentType contextRef="FY">10-K</dei:DocumentType>
  <dei:EntityRegistrantName contextRef="FY">Acme &amp; Sons</dei:EntityRegistrantName>
  <dei:AmendmentFlag contextRef="FY">false</dei:AmendmentFlag>
  <dei:DocumentFiscalYearFocus contextRef="FY">2017</dei:DocumentFiscalYearFocus>
  <dei:DocumentPeriodEndDate contextRef="FY">2017-12-31</dei:DocumentPeriodEndDate>
  <us-gaap:Revenues contextRef="FY" decimals="-3">9000000</us-gaap:Revenues>
  <madeira:Casks contextRef="END" decimals="0">7</madeira:Casks>
  <acme:WidgetSales contextRef="FY" decimals="-3">1234000</acme:WidgetSales>
  <acme:Plants contextRef="END" decimals="INF">12</acme:Plants>
  <acme:HomeState contextRef="FY">Delaware</acme:HomeState>
  <acme:Pending contextRef="END"></acme:Pending>
  <acme:Note>no context, so not a fact</acme:Note>
</xbrli:xbrl>
"""

# Unprefixed contexts, a duplicate id (the first wins), a forever period, an
# unknown context reference, two trading symbols and a srt fact.
VARIANT = b"""<xbrl xmlns="urn:i" xmlns:dei="urn:dei" xmlns:srt="urn:srt" xmlns:zed="urn:z" xmlns:xdei="urn:x"><context id="C"><period><startDate>2018-01-01</startDate><endDate>2018-03-31</endDate></period></context><context id="C"><period><instant>1999-01-01</instant></period></context><context id="F"><period><forever/></period></context><dei:TradingSymbol contextRef="C">ZED</dei:TradingSymbol><dei:TradingSymbol contextRef="C">ZZZ</dei:TradingSymbol><zed:A contextRef="C" decimals="2">1234</zed:A><zed:B contextRef="F">x</zed:B><zed:C contextRef="NOPE" decimals="x">1</zed:C><srt:D contextRef="C">5</srt:D><zed:DeiLike contextRef="C">7</zed:DeiLike><xdei:Q contextRef="C">1</xdei:Q></xbrl>"""

TS = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)


def archive_rows(spark, rows):
    return spark.createDataFrame(
        [(fid, TS + dt.timedelta(days=i), 2018, 1, fid.split("-")[0], content) for fid, i, content in rows],
        "filing_id string, stored_at timestamp, year int, month int, cik string, content binary")


def test_scan_xml_records():
    elements, contexts = ar.scan_xml(INSTANCE)
    assert elements[0]["pos"] == 1 and elements[0]["name"] == "xbrli:xbrl"
    by_name = {e["name"]: e for e in elements}
    assert by_name["acme:widgetsales"]["text"] == "1234000"
    assert by_name["acme:widgetsales"]["decimals"] == "-3"
    assert by_name["acme:pending"]["text"] == ""
    assert by_name["xbrli:startdate"]["in_context"] == "FY"
    assert by_name["dei:entityregistrantname"]["text"] == "Acme & Sons"
    assert by_name["xbrli:period"]["text"] is None
    assert [(c["id"], c["start_date"], c["end_date"], c["instant"]) for c in contexts] == [
        ("FY", "2017-01-01", "2017-12-31", None), ("END", None, None, "2017-12-31")]


def test_scan_xml_rejects_bad_documents():
    with pytest.raises(Exception):
        ar.scan_xml(INSTANCE[:300])
    with pytest.raises(Exception):
        ar.scan_xml(b'<!DOCTYPE x [<!ENTITY a "b">]><x>&a;</x>')


def test_custom_facts_golden(spark):
    df = archive_rows(spark, [("0000000042-a1-xbrl.zip", 0, make_zip([
        ("a.xsd", b"<schema/>"), ("a_lab.xml", b"<l/>"), ("a.xml", INSTANCE)]))])
    rows = fx.extract_custom_facts(df).orderBy("pos").collect()
    got = [(r.xbrl, r.period_date, r.context_end, r.value_raw, r.value_num, r.value_text, r.error) for r in rows]
    assert got == [
        ("acme:widgetsales", "2017-01-01", "2017-12-31", "1234000", 1234.0, None, None),
        ("acme:plants", "2017-12-31", "2017-12-31", "12", 12.0, None, None),
        ("acme:homestate", "2017-01-01", "2017-12-31", "Delaware", None, "Delaware", None),
        ("acme:pending", "2017-12-31", "2017-12-31", "", 0.0, None, None),
    ]
    r = rows[0]
    assert (r.doc_type, r.company_name, r.symbol, r.amendment_flag, r.fiscal_year, r.period_end) == (
        "10-K", "Acme & Sons", None, "false", "2017", "2017-12-31")


def test_variant_instance(spark):
    df = archive_rows(spark, [("0000000007-v-xbrl.zip", 0, make_zip([("v.xml", VARIANT)]))])
    facts = {r.xbrl: r for r in fx.extract_custom_facts(df).collect()}
    assert set(facts) == {"zed:a", "zed:b", "zed:c", "srt:d", "zed:deilike"}
    assert facts["zed:a"].period_date == "2018-01-01" and facts["zed:a"].value_num == pytest.approx(12.34)
    assert facts["zed:b"].period_date is None and facts["zed:b"].error is None and facts["zed:b"].value_text == "x"
    assert facts["zed:c"].error == "missing context" and facts["zed:c"].value_num is None
    assert facts["srt:d"].symbol == "ZED"
    ctx = {r.context_id: (r.period_date, r.context_end) for r in fx.filing_contexts(df).collect()}
    assert ctx == {"C": ("2018-01-01", "2018-03-31"), "F": (None, None)}


def test_archive_errors_and_latest_copy(spark):
    df = archive_rows(spark, [
        ("1-html.zip", 0, b"<html><body>404</body></html>"),
        ("2-schema-only.zip", 0, make_zip([("s.xsd", b"<s/>")])),
        ("3-bad.zip", 0, make_zip([("b.xml", INSTANCE[:200])])),
        ("4-twice.zip", 0, make_zip([("old.xml", b"<x/>")])),
        ("4-twice.zip", 5, make_zip([("new.xml", INSTANCE)])),
        ("5-empty.zip", 0, make_zip([("e.xml", b"<x xmlns:a='u'><a:b>1</a:b></x>")])),
        ("6-truncated.zip", 0, make_zip([("t.xml", INSTANCE)])[:60]),
    ])
    facts = fx.extract_custom_facts(df).collect()
    errors = {r.filing_id: r.error for r in facts if r.pos is None}
    assert errors == {"1-html.zip": "not a zip", "2-schema-only.zip": "no instance", "3-bad.zip": "bad xml",
                      "6-truncated.zip": "not a zip"}
    assert {r.filing_id for r in facts if r.pos is not None} == {"4-twice.zip"}
    assert sum(1 for r in facts if r.filing_id == "4-twice.zip") == 4
    picked = {r.filing_id: (r.member_name, r.error) for r in mb.select_instance(df).collect()}
    assert picked["4-twice.zip"] == ("new.xml", None)
    assert picked["2-schema-only.zip"] == (None, "no instance")
    assert picked["1-html.zip"] == (None, "not a zip")


def test_instance_choice_is_first_candidate(spark):
    df = archive_rows(spark, [
        ("1-a.zip", 0, make_zip([(n, b"<x/>") for n in ["a.xsd", "a_cal.xml", "a_def.xml", "a_lab.xml", "a_pre.xml", "a.xml"]])),
        ("2-b.zip", 0, make_zip([("b.xml", b"<x/>"), ("a.xml", b"<x/>")])),
        ("3-c.zip", 0, make_zip([("a.htm", b"<x/>"), ("a.xml", b"<x/>")])),
    ])
    default = {r.filing_id: r.member_name for r in mb.select_instance(df).collect()}
    strict = {r.filing_id: r.member_name for r in mb.select_instance(df, require_xml=True).collect()}
    assert default == {"1-a.zip": "a.xml", "2-b.zip": "b.xml", "3-c.zip": "a.htm"}
    assert strict["3-c.zip"] == "a.xml"
    audit = [(r.filing_id, r.selected_member, r.xml_member) for r in mb.instance_selection_audit(df).collect()]
    assert audit == [("3-c.zip", "a.htm", "a.xml")]


def test_unpack_round_trip(spark):
    members = [("a.xml", b"<x>1</x>"), ("B.XSD", b"schema"), ("c_lab.xml", b"")]
    df = archive_rows(spark, [("9-z.zip", 0, make_zip(members))])
    rows = ar.unpack_archives(df).orderBy("member_pos").collect()
    assert [(r.member_pos, r.member_name, r.content, r.size) for r in rows] == [
        (i + 1, n, c, len(c)) for i, (n, c) in enumerate(members)]


def test_exclude_and_require_xml_options(spark):
    df = archive_rows(spark, [("0000000042-a1-xbrl.zip", 0, make_zip([("a.htm", b"<html/>"), ("a.xml", INSTANCE)]))])
    assert fx.extract_custom_facts(df).where("pos is not null").count() == 0
    strict = fx.extract_custom_facts(df, require_xml=True)
    assert strict.count() == 4
    everything = {r.xbrl for r in fx.extract_custom_facts(df, exclude=(), require_xml=True).collect()}
    assert {"us-gaap:revenues", "madeira:casks", "dei:documenttype"} <= everything


def test_many_copies_of_one_filing(spark):
    old = make_zip([("a.xml", VARIANT)])
    new = make_zip([("a.xml", INSTANCE)])
    rows = [("0000000042-hot.zip", i, old) for i in range(60)] + [("0000000042-hot.zip", 100, new)]
    rows += [("0000000042-hot.zip", 100, new)] * 5
    df = archive_rows(spark, rows).repartition(6)
    facts = fx.extract_custom_facts(df).collect()
    assert sorted(r.xbrl for r in facts) == sorted(["acme:widgetsales", "acme:plants", "acme:homestate", "acme:pending"])


def test_corrupt_member_data_is_unreadable_everywhere(spark):
    good = make_zip([("a.xml", INSTANCE), ("a.xsd", b"<s/>")])
    start = good.index(b"PK\x03\x04") + 30 + len("a.xml")
    corrupt = good[:start + 5] + bytes(b ^ 0xFF for b in good[start + 5:start + 15]) + good[start + 15:]
    df = archive_rows(spark, [("1-c.zip", 0, corrupt)])
    assert [(r.member_name, r.error) for r in mb.select_instance(df).collect()] == [(None, "not a zip")]
    assert [r.error for r in ar.unpack_archives(df).collect()] == ["not a zip"]
    assert [r.error for r in fx.extract_custom_facts(df).collect()] == ["not a zip"]


def test_output_batches_are_bounded_and_aligned(monkeypatch):
    import pyarrow as pa

    import filingkit.session as session
    monkeypatch.setattr(session, "OUTPUT_BATCH_ROWS", 2)
    ids = [f"{i}-f.zip" for i in range(5)]
    contents = [make_zip([("a.xml", INSTANCE)]) if i != 3 else b"not a zip" for i in range(5)]
    ts = pa.array([dt.datetime(2020, 1, 1)] * 5, pa.timestamp("us", tz="UTC"))
    batch = pa.RecordBatch.from_arrays(
        [pa.array(ids), ts, pa.array([2018] * 5, pa.int32()), pa.array([1] * 5, pa.int32()),
         pa.array(["x"] * 5), pa.array(contents, pa.binary())],
        names=["filing_id", "stored_at", "year", "month", "cik", "content"])
    out = list(ar._instances(iter([batch]), False))
    assert [b.num_rows for b in out] == [2, 2, 1]
    rows = [r for b in out for r in b.to_pylist()]
    assert [r["filing_id"] for r in rows] == ids
    assert [r["error"] for r in rows] == [None, None, None, "not a zip", None]
    assert all(len(r["elements"]) == 24 for r in rows if r["error"] is None)


def test_many_small_archives_are_parsed_in_small_batches():
    import pyarrow as pa
    n, content = 1500, make_zip([("a.xml", INSTANCE)])
    batch = pa.RecordBatch.from_pydict({
        "filing_id": [f"{i}-f.zip" for i in range(n)], "stored_at": [dt.datetime(2020, 1, 1)] * n, "year": [2018] * n, "month": [1] * n,
        "cik": ["x"] * n, "content": [content] * n})
    for out in (ar._instances([batch], False), ar._members([batch], True)):
        sizes = [b.num_rows for b in out]
        assert sum(sizes) == n and max(sizes) <= 600


def test_scan_details():
    doc = b"""<?xml version="1.0"?>
<?some-processing instruction?>
<x:xbrl xmlns:x="urn:x" xmlns:co="urn:co" xmlns:xsi="urn:xsi" xmlns:xbrldi="urn:d">
  <!-- a comment between elements -->
  <x:Context id="S"><x:entity><x:segment><xbrldi:explicitMember dimension="co:Axis">co:Member</xbrldi:explicitMember></x:segment></x:entity>
    <x:period><x:startDate> 2019-01-01 </x:startDate><x:endDate>2019-06-30</x:endDate></x:period></x:Context>
  <co:Text CONTEXTREF="S" Decimals="INF"><![CDATA[<b>bold</b> & more]]> and &lt;tail&gt;</co:Text>
  <co:Nil contextRef="S" xsi:nil="true"/>
</x:xbrl>"""
    elements, contexts = ar.scan_xml(doc)
    by = {e["name"]: e for e in elements}
    assert by["co:text"]["context_ref"] == "S" and by["co:text"]["decimals"] == "INF"
    assert by["co:text"]["text"] == "<b>bold</b> & more and <tail>"
    assert by["co:nil"]["text"] == ""
    assert by["xbrldi:explicitmember"]["in_context"] == "S"
    assert contexts == [{"id": "S", "pos": 2, "start_date": "2019-01-01", "end_date": "2019-06-30", "instant": None,
                         "segmented": True, "dimensions": ["co:Axis=co:Member"]}]
