"""Near-duplicates, repeated lines, url aliases, line rules and mixing on made-up rows."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from filingkit.llm import line_rules, mixing, trie_join, url_filter
from filingkit.operators.components import connected_components


def words(seed, n):
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=5)) for _ in range(n)]


def edited(text, seed, changes):
    rng, out = random.Random(seed), list(text)
    for k in rng.sample(range(len(out)), changes):
        out[k] = f"new{seed}x{k}"
    return out


def components(texts):
    """The smallest index linked with each text, by comparing all pairs."""
    sets = [{tuple(t[i:i + 5]) for i in range(max(1, len(t) - 4))} if t else set() for t in texts]
    least = list(range(len(texts)))
    for _ in texts:
        before = list(least)
        for a in range(len(texts)):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    least[a] = least[b] = min(least[a], least[b])
        if least == before:
            return least


def test_near_duplicates_match_all_pairs(docs, monkeypatch):
    monkeypatch.setattr(trie_join, "BLOCK_SETS", 10)
    monkeypatch.setattr(trie_join, "PIVOTS", 3)
    base, passage = words(1, 90), words(2, 60)
    texts = [base, list(base)] + [edited(base, s, 1 + s % 3) for s in range(24)]
    texts += [passage + words(50 + s, 30) for s in range(6)] + [words(90, 400), edited(words(90, 400), 5, 12)]
    texts += [[], [], ["a"], ["a"], ["a", "b"], words(91, 5)]
    rows = [(i, " ".join(t) if t or i % 2 else None) for i, t in enumerate(texts)]
    got = trie_join.near_duplicates(docs(rows)).orderBy("doc_id").collect()
    assert [r.component_id for r in got] == components(texts)
    kept = trie_join.one_of_each(docs(rows + [rows[0]]))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(components(texts)))
    assert kept.columns == ["doc_id", "text", "score"]


def test_near_duplicates_around_the_sketch_size(docs):
    texts = [words(200 + s, 164)[:n] for s in range(12) for n in (132 - s % 3, 164 - s % 3 - s % 4)]
    found = trie_join.near_duplicates(docs([(i, " ".join(t)) for i, t in enumerate(texts)])).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(components(texts)))


def test_trie_finds_every_link():
    rng = np.random.default_rng(3)
    shingles = [np.unique(rng.integers(0, 14, 10)).astype(np.uint64) for _ in range(60)]
    keys, yes = np.arange(60), np.ones(60, bool)
    group = list(range(60))
    for a, b in trie_join.join_sets(keys, shingles, yes, yes):
        group = [group[a] if g == group[b] else g for g in group]
    sets = [set(x) for x in shingles]
    for a in range(60):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                assert group[a] == group[b]


def test_chain_of_links(spark):
    n = 300
    links = spark.range(n).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst")).union(spark.createDataFrame([(900, 901), (5, None)], "a long, b long"))
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(n + 1)}, 900: 900, 901: 900}
    assert connected_components(links.limit(0)).count() == 0


def shingles(line):
    """From the start of each word on, and from each character on while a whole shingle fits into a long word."""
    at = [i for i, c in enumerate(line) if c not in " \t" and (i == 0 or line[i - 1] in " \t" or len(line[i:i + 16]) == 16 and not set(line[i:i + 16]) & set(" \t"))]
    return {line[i:i + 16] for i in at}


def test_documents_keep_their_new_short_lines(spark, docs):
    line = " ".join(words(1, 40))
    given = docs([(1, line), (2, f"{line}\nNew and short."), (3, f"{line}\n \n"), (4, "")]).withColumn("n_chars", F.length("text").cast("long"))
    got = corpus_pipeline.new_lines(spark, given, "").collect()
    assert {r.doc_id: (r.text, r.n_chars) for r in got} == {1: (line, len(line)), 2: ("New and short.", 14), 4: ("", 0)}


def test_line_rules(docs):
    good = "A sentence that ends as it should."
    rows = [(1, f"{good}\nHome | News | Sport | More\n{good}"), (2, f"{good}\nno end of the sentence that goes on and on and on"), (3, None), (4, "\n \n")]
    got = line_rules.clean_lines(docs(rows)).orderBy("doc_id").collect()
    assert [r.clean_text for r in got] == [f"{good}\n{good}", good, "", ""]
    assert [r.kept for r in got] == [True, False, True, True]


def test_site_phrases_and_prose(docs):
    bad = ["We use cookies on this site.", "Copyright 2019 Some Shop.", "Alle Rechte vorbehalten.", "TOUS DROITS RÉSERVÉS.", "Haga clic aquí.", "Subscribe to our paper!"]
    good = ["JavaScript is a programming language.", "He read the newsletter of 1890.", "She baked cookies.", "Copyright is an old idea.", "Er las die Rechte vor."]
    rows = docs(list(enumerate(bad + good))).select("doc_id", line_rules.failed_rule(F.col("text")).alias("rule")).orderBy("doc_id").collect()
    assert [r.rule for r in rows] == ["boilerplate"] * len(bad) + [None] * len(good)


def test_repeated_windows(docs):
    texts = [words(1, 30) + words(1, 12), ["a"] * 20, words(2, 8), [], words(3, 9) + words(4, 3) + words(3, 9)]
    got = docs([(i, " ".join(t)) for i, t in enumerate(texts)]).select("doc_id", line_rules.text_statistics(F.col("text"))["n_repeat_words"].alias("n"))
    for i, n in got.collect():
        places = defaultdict(list)
        for k in range(len(texts[i]) - 7):
            places[tuple(texts[i][k:k + 8])].append(k)
        assert n == len({k + j for at in places.values() if len(at) > 1 for k in at for j in range(8)})


def test_block_reaches_aliases(spark):
    link = '<head><link rel="canonical" href="{}"></head>'
    rows = [(1, "http://bad.net/x", ""), (2, "http://new.org/a", link.format("https://bad.net/x#top")), (3, "https://good.org/p", ""),
            (4, "http://m.org/", '<meta http-equiv="refresh" content="0; url=http://bad.net/y">'), (5, "http://bad.net/y", link.format("//good.org/p")),
            (6, None, None), (7, "no host", link.format("/x")), (8, "http://free.org", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("verdict", F.lit("old"))
    found = url_filter.judge_pages(pages, [("block", "bad.net", "/"), ("allow", "good.org", "/")]).collect()
    assert {r.page_id: r.verdict for r in found} == {1: "block", 2: "block", 3: "allow", 4: "allow", 5: "block", 6: "allow", 7: "allow", 8: "allow"}


@pytest.mark.parametrize("html, alias", [
    ('<link rel="canonical" href="story.html">', "a.org/x/story.html"),
    ('<link href="?id=3" rel="nofollow canonical">', "a.org/x/page?id=3"),
    ("<LINK REL=canonical HREF='../y/./z?a=1&amp;b=2#top'>", "a.org/y/z?a=1&b=2"),
    ('<meta http-equiv="refresh" content="0; URL=\'/go?to=http://b.org/\'">', "a.org/go?to=http://b.org/"),
    ('<link rel="canonical" href="../../..">', "a.org/"),
    ('<!-- <link rel="canonical" href="/old"> --><script>"<link rel=canonical href=/js>"</script>', None),
    ('<link rel="non-canonical" href="/other"><link rel="canonical" href="mailto:me"><link rel="canonical" href="#part">', None),
])
def test_links_are_completed(spark, html, alias):
    pages = spark.createDataFrame([("http://A.org/x/page?id=2", html), (None, html)], "url string, html string")
    assert [tuple(r) for r in url_filter.page_aliases(pages).collect()] == ([("a.org/x/page?id=2", alias)] if alias else [])


def test_mix_meets_its_targets(spark):
    rng = random.Random(4)
    rows = [(i, "s%d" % (i % 4) if i % 5 else None, int(rng.lognormvariate(4, 1))) for i in range(1500)] + [(9999, "none", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    weights = docs.select("source").distinct().withColumn("weight", F.when(F.col("source") == "s1", 9).otherwise(1))
    mixed = mixing.mix(docs, weights, 1.5).collect()
    total, sizes, taken, targets = sum(r[2] for r in rows), defaultdict(int), defaultdict(int), {}
    for r in mixed:
        assert 0 <= r.copies <= 2
        sizes[r.source] += r["size"]
        taken[r.source] += r["size"] * r.copies
        targets[r.source] = r.target
    assert len(mixed) == len(rows) and targets["s1"] == pytest.approx(2 * sizes["s1"])
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    for source, target in targets.items():
        assert taken[source] == pytest.approx(target, rel=0.01)
