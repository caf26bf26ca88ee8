"""From crawled documents to a training mix, in five stages.

Each stage takes the documents that the one before kept and is stored before
the next reads it, so a run can be followed, and resumed, stage by stage.

Stages take any columns besides those of ``READ`` and hand them on unchanged,
whatever their names.  Documents without text count as empty ones.  An empty
table stays empty.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingkit.llm import decontamination, line_dedup, quality_model, queries, trie_join
from filingkit.llm.columns import BLANKS, words
from filingkit.session import new_run_dir, stored
from filingkit.sources.tables import read_table


READ = ["doc_id", "text", "source", "n_chars"]
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_other_columns(stage: Stage) -> Stage:
    """``stage`` for tables with more columns than it reads.  Those travel in
    one struct, so none clashes with what the operators add.  A stage may get
    fewer columns than ``READ`` if it needs no others."""

    @functools.wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        others = [c for c in docs.columns if c not in READ]
        if not others:
            return stage(spark, docs, sf_dir)
        out = stage(spark, docs.select(*(c for c in READ if c in docs.columns), F.struct(*(f"`{c}`" for c in others)).alias("others")), sf_dir)
        added = [c for c in out.columns if c not in (*READ, "others")]
        return out.select(*(F.col(c) if c in READ else F.col("others").getField(c).alias(c) for c in docs.columns if c not in added), *added)

    return run


@_with_other_columns
def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality model rejects.  Repeated rows are
    judged alike."""
    scored = queries.score_quality(docs, read_table(spark, sf_dir, "labels"), keep=docs.columns)
    return scored.where(F.col("score") >= quality_model.GOOD_SCORE).select(docs.columns)


@_with_other_columns
def new_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts lines that an earlier document has; a document of which nothing but
    blank lines is left is a copy and goes."""
    cut = line_dedup.drop_repeated_lines(docs)
    says = F.trim("text", F.lit(BLANKS)) != ""
    return (cut.where((F.col("n_removed") == 0) | says)
            .withColumn("n_chars", F.when(F.col("n_removed") == 0, F.col("n_chars")).otherwise(F.length("text")).cast("long")).select(docs.columns))


@_with_other_columns
def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates, and one of rows that
    repeat id and text.  Empty texts are near nothing: each stays."""
    return trie_join.one_of_each(docs)


@_with_other_columns
def unseen_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark; an empty benchmark
    drops none."""
    found = decontamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return found.where(F.size("leaks") == 0).select(docs.columns)


@_with_other_columns
def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats and drops documents until each source has its share of words;
    ``copy`` counts a document's copies from 1 and replaces a column of that name.
    Documents without words stay once; no source is a source too."""
    mixed = queries.mix_sources(docs.withColumn("size", F.size(words(F.col("text"))).cast("long")))
    return (mixed.where(F.col("copies") > 0).withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
            .select(*docs.columns, "copy"))


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", new_lines),
    ("near-duplicates", distinct_documents),
    ("decontamination", unseen_documents),
    ("mixing", mixed_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix of the stored documents."""
    docs, path = read_table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, sf_dir), f"{path}/stage-{k}")
    return docs
