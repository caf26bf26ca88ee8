"""Every stage of the corpus pipeline on made-up documents with columns named
like those that the operators add."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from filingkit.llm import mixing

CLASHING = ["times", "target", "size", "copies", "copy", "n_words", "score", "key", "id", "others", "leaks", "n_removed", "lang"]


@pytest.fixture
def tables(spark, tmp_path):
    """Made-up labels and a benchmark of one passage."""
    spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("q1", text(99, 12))], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def text(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_columns_of_any_name_come_through(spark, tables, name, stage):
    rows = [(i, text(i, 60) if i % 9 else (None, "", "Short.")[i % 3], "abc"[i % 3]) for i in range(60)]
    rows += [(60, rows[1][1], None), (61, text(61, 30) + " " + text(99, 12), "a"), (None, text(62, 30), "b"), rows[2]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("n_chars", F.length("text").cast("long"))
    docs = docs.withColumns({c: F.concat(F.lit(c), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) for c in CLASHING})
    out = stage(spark, docs, tables)
    assert sorted(out.columns) == sorted(docs.columns)
    if name != "mixing":
        assert out.columns == docs.columns
    got = out.collect()
    assert got
    for r in got:
        for c in CLASHING:
            assert r[c] == f"{c}{'' if r.doc_id is None else r.doc_id}" or (c == "copy" and name == "mixing" and r[c] in (1, 2))
    ids = [r.doc_id for r in got]
    if name == "near-duplicates":
        assert 60 not in ids and ids.count(2) == 1
    if name == "decontamination":
        assert set(range(61)) <= set(ids) and 61 not in ids
    assert stage(spark, docs.where("false"), tables).count() == 0


def test_equal_ids_and_sizes_in_several_sources_are_rounded_apart(spark):
    docs = spark.createDataFrame([(i, s, 10 + i % 7) for i in range(60) for s in "abc"], "doc_id long, source string, size long")
    weights = spark.createDataFrame([("a", 3), ("b", 1), ("c", 2)], "source string, weight int")
    got = mixing.mix(docs, weights, 1.5).collect()
    assert len(got) == 180 and {r.copies for r in got} <= {0, 1, 2}
    for s in "abc":
        taken, target = sum(r.size * r.copies for r in got if r.source == s), next(r.target for r in got if r.source == s)
        assert abs(taken - target) <= 0.01 * target
