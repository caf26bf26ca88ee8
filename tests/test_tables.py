"""Cross-checks on the stored tables: the fact extraction against an
independent brute-force extractor (minidom, plain Python), and invariants of
the feed, mirror and look-up reports."""

import io
import os
import re
import zipfile
from xml.dom import minidom

import pyarrow.parquet as pq
import pytest

from filingkit.operators import facts as fx
from filingkit.plans import index_reports, mirror_reports
from filingkit.sources import tables

NUMBER = re.compile(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")
EXCLUDED = ("xsd", "_cal.xml", "_def.xml", "_lab.xml", "_pre.xml")


def _text(node, with_children):
    if not with_children and any(c.nodeType == c.ELEMENT_NODE for c in node.childNodes):
        return None
    out = []

    def walk(n):
        for c in n.childNodes:
            if c.nodeType in (c.TEXT_NODE, c.CDATA_SECTION_NODE):
                out.append(c.data)
            elif c.nodeType == c.ELEMENT_NODE:
                walk(c)
    walk(node)
    return "".join(out)


def _value(t, d):
    if d is not None and d != "INF":
        if not re.match(r"^[+-]?[0-9]+$", d):
            return None, None, "bad decimals"
        cut = len(t) - abs(int(d))
        s = t[:cut] + "." + t[cut:] if cut > 0 and "." not in t else t
        return (float(s), None, None) if NUMBER.match(s) else (None, None, "bad value")
    if t == "":
        return 0.0, None, None
    return (float(t), None, None) if NUMBER.match(t) else (None, t, None)


def brute_facts(path):
    rows = pq.read_table(path, columns=["filing_id", "stored_at", "content"]).to_pylist()
    latest = {}
    for r in rows:
        if r["filing_id"] not in latest or r["stored_at"] > latest[r["filing_id"]]["stored_at"]:
            latest[r["filing_id"]] = r
    out = set()
    for fid, r in latest.items():
        try:
            zf = zipfile.ZipFile(io.BytesIO(r["content"]))
            names = [i.filename for i in zf.infolist()]
            cands = [n for n in names if not n.endswith(EXCLUDED)]
            if not cands:
                out.add((fid, None, None, None, None, None, None, None, "no instance"))
                continue
            data = zf.read(cands[0])
        except Exception:
            out.add((fid, None, None, None, None, None, None, None, "not a zip"))
            continue
        try:
            doc = minidom.parseString(data)
        except Exception:
            out.add((fid, None, None, None, None, None, None, None, "bad xml"))
            continue
        elems = [doc.documentElement] + list(doc.documentElement.getElementsByTagName("*"))
        ctx = {}
        for e in elems:
            if e.tagName.split(":")[-1].lower() == "context" and e.hasAttribute("id") and e.getAttribute("id") not in ctx:
                parts = {}
                for d in e.getElementsByTagName("*"):
                    local = d.tagName.split(":")[-1].lower()
                    if local in ("startdate", "enddate", "instant") and local not in parts:
                        parts[local] = _text(d, True).strip()
                ctx[e.getAttribute("id")] = (parts.get("startdate", parts.get("instant")),
                                             parts.get("enddate", parts.get("instant")))
        for pos, e in enumerate(elems, 1):
            attrs = {k.lower(): v for k, v in e.attributes.items()}
            name = e.tagName.lower()
            if "contextref" not in attrs or ":" not in name:
                continue
            prefix = name.split(":", 1)[0]
            if any(x in prefix for x in ("us-gaap", "dei", "xbrll", "xbrldi")):
                continue
            t = _text(e, True)
            if attrs["contextref"] not in ctx:
                out.add((fid, pos, name, None, None, t, None, None, "missing context"))
                continue
            num, txt, err = _value(t, attrs.get("decimals"))
            pd_, ce = ctx[attrs["contextref"]]
            out.add((fid, pos, name, pd_, ce, t, None if num is None else round(num, 9), txt, err))
    return out


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_extraction_matches_brute_force(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = set()
    for r in fx.extract_custom_facts(tables.filing_archives(spark, data_dir)).collect():
        num = None if r.value_num is None else round(r.value_num, 9)
        got.add((r.filing_id, r.pos, r.xbrl, r.period_date, r.context_end, r.value_raw, num, r.value_text, r.error))
    assert got == brute_facts(tables.table_path(data_dir, tables.FILING_ARCHIVES))


def test_feed_and_mirror_invariants(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    quality = index_reports.feed_quality_report(spark, data_dir)
    items = index_reports.read_feed_items(spark, data_dir)
    assert quality.agg({"n_items": "sum"}).first()[0] == items.count()
    counts = index_reports.feed_entry_counts(spark, data_dir)
    assert counts.agg({"n_items": "sum"}).first()[0] == items.count()
    assert counts.agg({"n_documents": "sum"}).first()[0] == tables.feed_docs(spark, data_dir).count()
    rec = mirror_reports.index_mirror_reconciliation(spark, data_dir).collect()
    planned = mirror_reports.plan_archives(spark, data_dir).select("year", "month", "filing_id").distinct().count()
    assert sum(r.n_planned for r in rec) == planned
    assert all(r.n_missing == r.n_planned - r.n_held for r in rec)
    pending = mirror_reports.pending_downloads(spark, data_dir).count()
    assert pending == sum(r.n_missing for r in rec)


def test_distinct_filings_unique_links(spark, data_root):
    f = index_reports.distinct_filings(spark, os.path.join(data_root, "odd"))
    assert f.count() == f.select("link").distinct().count()
    assert f.where("cik is null or length(cik) != 10").count() == 0


COVER = [("doc_type", "dei:documenttype"), ("company_name", "dei:entityregistrantname"),
         ("symbol", "dei:tradingsymbol"), ("amendment_flag", "dei:amendmentflag"),
         ("fiscal_year", "dei:documentfiscalyearfocus"), ("period_end", "documentperiodenddat")]


def brute_instances(path):
    """Per latest archive: (member list, chosen instance dom or error)."""
    rows = pq.read_table(path, columns=["filing_id", "stored_at", "content"]).to_pylist()
    latest = {}
    for r in rows:
        if r["filing_id"] not in latest or r["stored_at"] > latest[r["filing_id"]]["stored_at"]:
            latest[r["filing_id"]] = r
    out = {}
    for fid, r in latest.items():
        try:
            zf = zipfile.ZipFile(io.BytesIO(r["content"]))
            members = [(i.filename, len(zf.read(i))) for i in zf.infolist()]
        except Exception:
            out[fid] = (None, "not a zip")
            continue
        cands = [n for n, _ in members if not n.endswith(EXCLUDED)]
        if not cands:
            out[fid] = (members, "no instance")
            continue
        try:
            out[fid] = (members, minidom.parseString(zf.read(cands[0])))
        except Exception:
            out[fid] = (members, "bad xml")
    return out


@pytest.fixture(scope="module")
def odd_instances(data_root):
    return brute_instances(tables.table_path(os.path.join(data_root, "odd"), tables.FILING_ARCHIVES))


def test_cover_pages_and_elements_match_brute_force(spark, data_root, odd_instances):
    data_dir = os.path.join(data_root, "odd")
    archives = tables.filing_archives(spark, data_dir)
    expected_cover, expected_counts = {}, {}
    for fid, (_members, doc) in odd_instances.items():
        if isinstance(doc, str):
            continue
        elems = [doc.documentElement] + list(doc.documentElement.getElementsByTagName("*"))
        expected_counts[fid] = len(elems)
        row = []
        for _field, frag in COVER:
            hit = next((e for e in elems if frag in e.tagName.lower()), None)
            has_child = hit is not None and any(c.nodeType == c.ELEMENT_NODE for c in hit.childNodes)
            wants = hit is not None and (not has_child or any(k.lower() == "contextref" for k in hit.attributes.keys()))
            row.append(_text(hit, True) if wants else None)
        expected_cover[fid] = tuple(row)
    got = {r.filing_id: tuple(r[f] for f, _ in COVER) for r in fx.cover_pages(archives).collect()}
    assert got == expected_cover
    counts = {r.filing_id: r["count"] for r in fx.scan_elements(archives).where("error is null").groupBy("filing_id").count().collect()}
    assert counts == expected_counts
    bad = {r.filing_id for r in fx.scan_elements(archives).where("error is not null").collect()}
    assert bad == {fid for fid, (_m, d) in odd_instances.items() if d == "bad xml"}


def test_contexts_and_members_match_brute_force(spark, data_root, odd_instances):
    from filingkit.operators import members as mb
    from filingkit.sources import archives as ar
    data_dir = os.path.join(data_root, "odd")
    archives = tables.filing_archives(spark, data_dir)
    expected = set()
    for fid, (_m, doc) in odd_instances.items():
        if isinstance(doc, str):
            continue
        seen = set()
        for e in [doc.documentElement] + list(doc.documentElement.getElementsByTagName("*")):
            if e.tagName.split(":")[-1].lower() != "context" or not e.hasAttribute("id") or e.getAttribute("id") in seen:
                continue
            seen.add(e.getAttribute("id"))
            parts = {}
            for d in e.getElementsByTagName("*"):
                local = d.tagName.split(":")[-1].lower()
                if local in ("startdate", "enddate", "instant") and local not in parts:
                    parts[local] = _text(d, True).strip()
            expected.add((fid, e.getAttribute("id"), parts.get("startdate", parts.get("instant")),
                           parts.get("enddate", parts.get("instant"))))
    got = {(r.filing_id, r.context_id, r.period_date, r.context_end) for r in fx.filing_contexts(archives).collect()}
    assert got == expected
    members = {(r.filing_id, r.member_pos, r.member_name, r.size) for r in ar.unpack_archives(archives).collect()
               if r.error is None}
    assert members == {(fid, i, n, size) for fid, (m, _d) in odd_instances.items() if m
                       for i, (n, size) in enumerate(m, 1)}
    picks = {r.filing_id: (r.member_name, r.error) for r in mb.select_instance(archives).collect()}
    for fid, (m, doc) in odd_instances.items():
        if m is None:
            assert picks[fid] == (None, "not a zip")
        elif doc == "no instance":
            assert picks[fid] == (None, "no instance")
        else:
            assert picks[fid][0] == next(n for n, _ in m if not n.endswith(EXCLUDED))


def test_mirror_folder_round_trip(spark, data_root, tmp_path):
    from filingkit.plans.mirror_reports import latest_per_key
    from filingkit.sources import mirror_files
    data_dir = os.path.join(data_root, "odd")
    archives = tables.filing_archives(spark, data_dir)
    root = str(tmp_path / "mirror")
    chosen = latest_per_key(archives.select("year", "month", "filing_id", "stored_at", "content"))
    first = mirror_files.write_mirror_files(chosen, root)
    assert first == chosen.count()
    assert mirror_files.write_mirror_files(chosen, root) == 0
    # a stray file at the wrong depth and a non-numeric folder are skipped
    os.makedirs(os.path.join(root, "notes"), exist_ok=True)
    open(os.path.join(root, "notes", "x"), "w").write("made up for the test")
    open(os.path.join(root, "2015", "readme.txt"), "w").write("made up for the test")
    back = {(r.year, r.month, r.filing_id): r.content for r in mirror_files.read_mirror_files(spark, root).collect()}
    assert back == {(r.year, r.month, r.filing_id): r.content for r in chosen.collect()}


def test_mirror_files_are_read_by_as_many_tasks_however_many_there_are(spark, tmp_path):
    from filingkit.sources import mirror_files
    tasks = []
    for count in (3, 1500):
        root = tmp_path / str(count)
        (root / "2015" / "02").mkdir(parents=True)
        for i in range(count):
            (root / "2015" / "02" / f"a b%20{i}").write_bytes(b"x" * (i % 7))
        (root / "2015" / "02" / ".half.tmp").write_bytes(b"x")
        back = mirror_files.read_mirror_files(spark, str(root))
        tasks.append(back.rdd.getNumPartitions())
        assert {(r.year, r.month, r.filing_id, bytes(r.content), r.n_bytes) for r in back.collect()} == {
            (2015, 2, f"a b%20{i}", b"x" * (i % 7), i % 7) for i in range(count)}
    assert tasks[0] == tasks[1]
    (tmp_path / "none").mkdir()
    assert mirror_files.list_mirror_files(spark, str(tmp_path / "none")).collect() == []


def test_a_batch_of_mirror_files_waits_once_for_the_disk(tmp_path, monkeypatch):
    import pyarrow as pa

    from filingkit.sources import mirror_files
    seen = []
    monkeypatch.setattr(os, "sync", lambda: seen.append([p.name[0] for p in tmp_path.rglob("*") if p.is_file()]))
    batch = pa.RecordBatch.from_pydict({"year": [2015] * 3, "month": [2, 2, 3], "filing_id": ["a", "b", "a"], "content": [b"1", b"", b"333"]})
    for written in (True, False):
        out, = mirror_files._write_batches([batch], str(tmp_path))
        assert out.to_pydict() == {"path": ["2015/02/a", "2015/02/b", "2015/03/a"], "n_bytes": [1, 0, 3], "written": [written] * 3}
    assert seen == [["."] * 3]
    assert {str(p.relative_to(tmp_path)): p.read_bytes() for p in tmp_path.rglob("*") if p.is_file()} == {
        "2015/02/a": b"1", "2015/02/b": b"", "2015/03/a": b"333"}


def test_archive_reports_match_brute_force(spark, data_root, odd_instances):
    import collections

    from filingkit.plans import fact_reports as fr
    data_dir = os.path.join(data_root, "odd")
    rows = pq.read_table(tables.table_path(data_dir, tables.FILING_ARCHIVES),
                         columns=["filing_id", "cik", "year", "month", "stored_at"]).to_pylist()
    latest = {}
    for r in rows:
        if r["filing_id"] not in latest or r["stored_at"] > latest[r["filing_id"]]["stored_at"]:
            latest[r["filing_id"]] = r
    # rejected filings and filings without facts
    rejected = {fid: doc for fid, (_m, doc) in odd_instances.items() if isinstance(doc, str)}
    got = {r.filing_id: (r.reason, r.cik, r.year, r.month) for r in fr.rejected_filings(spark, data_dir).collect()}
    assert got == {fid: (why, latest[fid]["cik"], latest[fid]["year"], latest[fid]["month"]) for fid, why in rejected.items()}
    facts = brute_facts(tables.table_path(data_dir, tables.FILING_ARCHIVES))
    with_facts = {f[0] for f in facts}
    no_facts = {fid for fid, (_m, doc) in odd_instances.items() if not isinstance(doc, str) and fid not in with_facts}
    assert {r.filing_id for r in fr.filings_without_facts(spark, data_dir).collect()} == no_facts
    # member inventory and selection audit
    kinds = collections.defaultdict(lambda: [0, set(), 0])

    def kind(n):
        for suffix, k in (("xsd", "schema"), ("_cal.xml", "calculation"), ("_def.xml", "definition"),
                          ("_lab.xml", "label"), ("_pre.xml", "presentation"), (".xml", "instance")):
            if n.endswith(suffix):
                return k
        return "inline" if n.endswith((".htm", ".html")) else "other"

    audit = {}
    for fid, (members, _doc) in odd_instances.items():
        if not members:
            continue
        for n, size in members:
            k = kinds[kind(n)]
            k[0] += 1
            k[1].add(fid)
            k[2] += size
        picks = [n for n, _ in members if not n.endswith(EXCLUDED)]
        if picks and not picks[0].endswith(".xml"):
            audit[fid] = (picks[0], next((n for n in picks if n.endswith(".xml")), None))
    got = {r.kind: (r.n_members, r.n_archives, r.total_size) for r in fr.archive_member_inventory(spark, data_dir).collect()}
    assert got == {k: (v[0], len(v[1]), v[2]) for k, v in kinds.items()}
    got = {r.filing_id: (r.selected_member, r.xml_member) for r in fr.instance_selection_audit(spark, data_dir).collect()}
    assert got == audit
    # value statistics and error counts
    stats = collections.defaultdict(list)
    errors = collections.Counter()
    for f in facts:
        if f[8] is None:
            stats[f[2]].append(f)
        key = (latest[f[0]]["year"], latest[f[0]]["month"], f[8])
        if f[8] is not None:
            errors[key] += 1
    got = {r.xbrl: (r.n_facts, r.n_numeric, r.n_text, r.n_empty) for r in fr.fact_value_stats_by_tag(spark, data_dir).collect()}
    assert got == {k: (len(v), sum(f[6] is not None for f in v), sum(f[7] is not None for f in v),
                       sum(f[5] == "" for f in v)) for k, v in stats.items()}
    got = {(r.year, r.month, r.error): r.n_rows for r in fr.fact_errors_by_kind(spark, data_dir).collect()}
    assert got == dict(errors)


def test_cover_based_reports(spark, data_root):
    from filingkit.plans import fact_reports as fr
    data_dir = os.path.join(data_root, "odd")
    covers = fr.cover_pages(spark, data_dir).collect()

    def cik(fid):
        head = fid.split("-", 1)[0]
        return head.zfill(10) if head.isdigit() and len(head) <= 10 else head

    best = {}
    for c in covers:
        key = cik(c.filing_id)
        rank = (c.period_end is not None, c.period_end or "", c.filing_id)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, c.filing_id)
    got = {r.cik: r.filing_id for r in fr.latest_cover_page(spark, data_dir).collect()}
    assert got == {k: v[1] for k, v in best.items()}
    tick = {}
    for c in covers:
        sym = c.symbol.strip().upper() if c.symbol is not None else ""
        if sym:
            tick.setdefault((sym, cik(c.filing_id)), []).append(c.period_end)
    got = {(r.symbol, r.cik): r.n_filings for r in fr.ticker_to_cik(spark, data_dir).collect()}
    assert got == {k: len(v) for k, v in tick.items()}
