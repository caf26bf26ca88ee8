"""Jobs with outputs: CSV round trips, the catalog merge, connected
components, incremental runs and streaming restarts."""

import datetime as dt

import pytest
from filingkit.operators import entities
from filingkit.plans import incremental
from filingkit.sources import csv_files
from test_feeds import DOCS


def test_index_csv_round_trip(spark, tmp_path):
    rows = [("Quote \"Co\", Inc", "10-K", dt.date(2018, 1, 31), "0000000042", None, "line1\nline2"),
            ("", None, None, " 7 ", dt.date(2017, 12, 31), "g")]
    df = spark.createDataFrame(rows, str(csv_files.INDEX_CSV_SCHEMA.simpleString())[7:-1].replace(":", " "))
    path = str(tmp_path / "idx")
    csv_files.write_index_csv(df, path)
    back = sorted(csv_files.read_index_csv(spark, path).collect(), key=lambda r: str(r.companyname))
    assert [tuple(r) for r in back] == sorted(
        [tuple(None if v == "" else v for v in r) for r in rows], key=lambda r: str(r[0]))
    with pytest.raises(Exception):
        csv_files.write_index_csv(df, path)


def test_facts_csv_keeps_numbers_and_text(spark, tmp_path):
    df = spark.createDataFrame(
        [("A", "10-K", "2017", "2017-01-01", "2017-12-31", None, "false", "a:x", None, 0.1 + 0.2, None),
         ("A", "10-K", "2017", "2017-01-01", "2017-12-31", None, "false", "a:y", "<p>say \"hi\",\nok</p>", None, None),
         ("A", "10-K", "2017", None, None, None, "false", "a:z", None, None, "missing context")],
        "company_name string, doc_type string, fiscal_year string, period_date string, period_end string, "
        "symbol string, amendment_flag string, xbrl string, value_text string, value_num double, error string")
    path = str(tmp_path / "facts")
    csv_files.write_facts_csv(df, path)
    back = {r.xbrl: r.value for r in csv_files.read_facts_csv(spark, path).collect()}
    assert set(back) == {"a:x", "a:y"}
    assert float(back["a:x"]) == 0.1 + 0.2
    assert back["a:y"] == "<p>say \"hi\",\nok</p>"


def test_name_components_match_union_find(spark):
    edges = [("1", "a"), ("2", "a"), ("2", "b"), ("3", "b"), ("4", "c"), ("5", "d"), ("5", "c"), ("6", "e")]
    got = {r.cik: r.group_id for r in entities.name_components(spark.createDataFrame(edges, "cik string, key string")).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for c, k in edges:
        a, b = find("c" + c), find("k" + k)
        if a != b:
            parent[a] = b
    groups = {}
    for c, _ in edges:
        groups.setdefault(find("c" + c), set()).add(c)
    expected = {c: min(g) for g in groups.values() for c in g}
    assert got == expected


def _docs_df(spark, ids):
    at = dt.datetime(2018, 3, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame(
        [(fid, "u", y, m, at, c) for fid, y, m, c in DOCS if fid in ids],
        "feed_id long, feed_url string, year int, month int, fetched_at timestamp, content binary")


def _index_bag(df):
    return sorted((r.feed_id, r.link, str(r.filingdate)) for r in df.collect())


def _archives_df(spark, rows):
    from test_instances import archive_rows
    return archive_rows(spark, rows)


def _fact_bag(df):
    return sorted((r.filing_id, r.pos if r.pos is not None else -1, str(r.error)) for r in df.collect())


def test_build_index_writes_three_outputs(spark, tmp_path):
    from filingkit.plans import jobs
    from filingkit.sources import feeds
    docs = _docs_df(spark, {1, 2, 3, 4, 5})
    out = str(tmp_path / "run")
    stored = jobs.build_index(docs, out)
    assert stored.count() == feeds.read_feed_items(docs).count() == 5
    quality = {r.feed_id: (r.n_items, r.n_lost) for r in spark.read.parquet(f"{out}/feed_quality").collect()}
    assert quality == {1: (2, 0), 2: (0, 0), 3: (0, 0), 4: (3, 1), 5: (0, 1)}
    assert csv_files.read_index_csv(spark, f"{out}/index_csv").count() == 5
    with pytest.raises(Exception):
        jobs.build_index(docs, out)


def test_csv_round_trip_property(spark, tmp_path):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    values = st.one_of(st.none(), st.text(alphabet='ab ,"\n\r\té;', max_size=12))
    counter = iter(range(10**6))

    @settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(st.lists(st.tuples(values, values), min_size=1, max_size=6))
    def check(rows):
        df = spark.createDataFrame(
            [(a, "10-K", dt.date(2018, 1, 31), "0000000042", None, b) for a, b in rows], csv_files.INDEX_CSV_SCHEMA)
        path = str(tmp_path / f"csv{next(counter)}")
        csv_files.write_index_csv(df, path)
        back = sorted([(r.companyname, r.id) for r in csv_files.read_index_csv(spark, path).collect()], key=repr)
        assert back == sorted([(a or None, b or None) for a, b in rows], key=repr)

    check()


def test_facts_for_index_job(spark, tmp_path):
    from builders import make_zip
    from filingkit.plans import jobs
    from test_instances import INSTANCE
    docs = _docs_df(spark, {1, 2, 3, 4, 5})
    archives = _archives_df(spark, [("0000000042-a1-xbrl.zip", 0, make_zip([("a.xml", INSTANCE)]))])
    out = jobs.facts_for_index(docs, archives, 2018, None, str(tmp_path / "run"))
    rows = out.collect()
    held = [r for r in rows if r.filing_id == "0000000042-a1-xbrl.zip"]
    assert len(held) == 4 * 3  # four facts, item listed three times
    missing = sorted((r.filing_id, r.error) for r in rows if r.error == "not mirrored")
    assert missing == [("0000000043-b2-index-xbrl.zip", "not mirrored"), ("44-x-xbrl.zip", "not mirrored")]
    assert {r.cik for r in held} == {"0000000042"}
    none = jobs.facts_for_index(docs, archives, 2019, 2019, str(tmp_path / "empty"))
    assert none.count() == 0
