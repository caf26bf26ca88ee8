"""Properties: ZIP packing round trips, and extraction is independent of
layout (indentation) and agrees with facts computed from generated
instances."""

import datetime as dt
import io
import zipfile

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from builders import make_zip
from filingkit.operators import facts as fx
from filingkit.operators import pack
from test_tables import _value

names = st.text(alphabet="abcdefghij_", min_size=1, max_size=8).map(lambda s: s + ".xml")
payloads = st.binary(max_size=200)


@given(st.lists(st.tuples(names, payloads), min_size=1, max_size=6, unique_by=lambda m: m[0]))
def test_pack_then_unpack_is_identity(members):
    data = pack.pack_members(members)
    zf = zipfile.ZipFile(io.BytesIO(data))
    assert [(i.filename, zf.read(i)) for i in zf.infolist()] == members
    assert pack.pack_members(members) == data


values = st.one_of(
    st.integers(-10**9, 10**9).map(str),
    st.sampled_from(["", " 42 ", "1e3", "12.5", "nan", "n/a", "true", "1,000", "½", "-0.5", ".5"]),
)
decimals = st.sampled_from([None, "INF", "inf", "0", "2", "-3", "-6", "x"])
facts_strategy = st.lists(
    st.tuples(st.sampled_from(["acme", "srt", "us-gaap", "zdei", "q"]), st.sampled_from(["A", "B", "Rate"]),
              values, decimals, st.sampled_from(["D", "I", "NOPE"])),
    min_size=0, max_size=8)


def render(facts, pretty):
    nl, ind = ("\n", "  ") if pretty else ("", "")
    parts = ['<x:xbrl xmlns:x="urn:x" xmlns:acme="urn:a" xmlns:srt="urn:s" xmlns:us-gaap="urn:g" '
             'xmlns:zdei="urn:z" xmlns:q="urn:q" xmlns:dei="urn:d">', nl,
             ind, '<x:context id="D"><x:period>', nl, ind * 2, "<x:startDate>2018-01-01</x:startDate>",
             "<x:endDate>2018-12-31</x:endDate>", nl, ind, "</x:period></x:context>", nl,
             ind, '<x:context id="I"><x:period><x:instant>2018-12-31</x:instant></x:period></x:context>', nl,
             ind, '<dei:DocumentType contextRef="D">10-K</dei:DocumentType>', nl]
    for prefix, local, value, dec, ctx in facts:
        attr = f' decimals="{dec}"' if dec is not None else ""
        parts += [ind, f'<{prefix}:{local} contextRef="{ctx}"{attr}>{value}</{prefix}:{local}>', nl]
    parts.append("</x:xbrl>")
    return "".join(parts).encode("utf-8")


def expected(facts):
    out = []
    for i, (prefix, local, value, dec, ctx) in enumerate(facts):
        if any(s in prefix for s in ("us-gaap", "dei", "xbrll", "xbrldi")):
            continue
        pos = 10 + i  # root, seven context elements, one cover element
        periods = {"D": ("2018-01-01", "2018-12-31"), "I": ("2018-12-31", "2018-12-31")}
        if ctx not in periods:
            out.append((pos, f"{prefix}:{local}".lower(), None, None, value, None, None, "missing context"))
            continue
        num, txt, err = _value(value, dec)
        out.append((pos, f"{prefix}:{local}".lower(), *periods[ctx], value,
                    None if num is None else round(num, 6), txt, err))
    return sorted(out)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture],
          phases=[Phase.explicit, Phase.reuse, Phase.generate])
@given(st.lists(facts_strategy, min_size=1, max_size=4))
def test_extraction_matches_generated_facts_in_any_layout(spark, filings):
    rows = []
    ts = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    for i, facts in enumerate(filings):
        for pretty in (False, True):
            fid = f"{i}-{'p' if pretty else 'c'}.zip"
            rows.append((fid, ts, 2018, 1, str(i), make_zip([("f.xml", render(facts, pretty))])))
    df = spark.createDataFrame(rows, "filing_id string, stored_at timestamp, year int, month int, cik string, content binary")
    got = {}
    for r in fx.extract_custom_facts(df).collect():
        got.setdefault(r.filing_id, []).append(
            (r.pos, r.xbrl, r.period_date, r.context_end, r.value_raw,
             None if r.value_num is None else round(r.value_num, 6), r.value_text, r.error))
    for i, facts in enumerate(filings):
        want = expected(facts)
        assert sorted(got.get(f"{i}-c.zip", [])) == want
        assert sorted(got.get(f"{i}-p.zip", [])) == want
