"""Property: items parsed from generated feed documents equal the values the
generator put in (trimmed, entities resolved, NULL when absent), and a
broken item never affects the others."""

import datetime as dt
from xml.sax.saxutils import escape

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from filingkit.sources import feeds

# invented company names and form values, with characters that need escaping
texts = st.text(alphabet="Ab &<>é'\"ß-/9", min_size=0, max_size=12)
maybe = st.one_of(st.none(), texts)


@st.composite
def items(draw):
    return {
        "title": draw(maybe), "link": draw(maybe), "guid": draw(maybe),
        "companyname": draw(maybe), "formtype": draw(maybe), "cik": draw(maybe),
        "enclosures": draw(st.lists(st.text(alphabet="abc/:.", min_size=1, max_size=8), max_size=2)),
        "pad": draw(st.sampled_from(["", " ", "\n  "])),
        "broken": draw(st.booleans()),
    }


def render_item(it):
    pad = it["pad"]

    def el(tag, v):
        return "" if v is None else f"<{tag}>{pad}{escape(v)}{pad}</{tag}>"

    enc = "".join(f'<enclosure url="{escape(u, {chr(34): "&quot;"})}"/>' for u in it["enclosures"])
    body = (el("title", it["title"]) + el("link", it["link"]) + el("guid", it["guid"]) + enc
            + '<edgar:xbrlFiling xmlns:edgar="urn:example:edgar">'
            + el("edgar:companyName", it["companyname"]) + el("edgar:formType", it["formtype"])
            + el("edgar:cikNumber", it["cik"]) + "</edgar:xbrlFiling>")
    if it["broken"]:
        body += "<oops>"
    return f"<item>{body}</item>\n"


def expect(v):
    if v is None:
        return None
    return v.strip(" \n")


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture],
          phases=[Phase.explicit, Phase.reuse, Phase.generate])
@given(st.lists(st.lists(items(), max_size=5), min_size=1, max_size=3))
def test_items_round_trip(spark, documents):
    at = dt.datetime(2018, 3, 1, tzinfo=dt.timezone.utc)
    rows = []
    for fid, its in enumerate(documents):
        text = ('<?xml version="1.0" encoding="utf-8"?>\n<rss version="2.0"><channel><title>t</title>'
                + "".join(render_item(i) for i in its) + "</channel></rss>")
        rows.append((fid, "u", 2018, 1, at, text.encode("utf-8")))
    df = spark.createDataFrame(rows, "feed_id long, feed_url string, year int, month int, fetched_at timestamp, content binary")
    got = sorted([(r.feed_id, r.title, r.link, r.guid, r.companyname, r.formtype, r.cik, tuple(r.enclosures))
                  for r in feeds.read_feed_items(df).collect()], key=repr)
    want = sorted([(fid, expect(i["title"]), expect(i["link"]), expect(i["guid"]), expect(i["companyname"]),
                    expect(i["formtype"]), expect(i["cik"]), tuple(i["enclosures"]))
                   for fid, its in enumerate(documents) for i in its if not i["broken"]], key=repr)
    assert got == want
