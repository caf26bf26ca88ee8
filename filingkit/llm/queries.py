"""The operators applied to whole stored tables, each a function of the
session and the folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filingkit.llm import (decontamination, fill_in_middle, language, line_rules, mixing, quality_model, site_style, subword_model, token_files,
                           trie_join, url_filter)
from filingkit.llm.columns import lines, words
from filingkit.llm.sampling import hash_sample
from filingkit.session import new_run_dir
from filingkit.sources.tables import read_table


def _fold(folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds, F.lit(0))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that belong to a passage of a benchmark item."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_leaks(docs, read_table(spark, data_dir, "benchmark"), keep=["doc_id"])
    return found.select(
        "doc_id", "n_words",
        F.expr("aggregate(leaks, 0L, (n, run) -> n + run.last - run.first + 1)").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("leaks") > 0).alias("contaminated"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good each document is, learnt from the labelled ones outside the
    held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_quality(docs.withColumn("held_out", _fold(5) == 0), read_table(spark, data_dir, "labels"), ["doc_id", "held_out"])
    return scored.withColumn("predicted", (F.col("score") >= quality_model.GOOD_SCORE).cast("int"))


def score_quality(docs: DataFrame, labels: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` and the ``score`` of each document by a machine fitted to the
    labels outside the held-out fold."""
    docs = docs.withColumn("size_class", F.floor(F.log2(F.greatest("n_chars", F.lit(1)))))
    known = labels.where((_fold(5) != 0) & F.col("quality").isNotNull()).groupBy("doc_id").agg(F.max("quality").alias("label"))
    labelled = docs.join(hash_sample(known, ["doc_id"], quality_model.FIT_TEXTS), "doc_id")
    machine = quality_model.fit(labelled, metadata=("size_class",))
    return quality_model.score(docs, machine, metadata=("size_class",), keep=keep)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learnt from those outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", (_fold(4) == 2).alias("held_out"))
    model = language.fit(docs.where(~F.col("held_out")))
    return language.identify(docs, model, keep=["doc_id", "held_out"])


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability of each document by the subword model and by plain word
    counts, both learnt outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = subword_model.score_texts(docs, _fold(5) != 1, subword_model.load_pieces())
    return scored.select("doc_id", (_fold(5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that have four fifths of their 5-word shingles in common."""
    return trie_join.near_duplicates(read_table(spark, data_dir, "documents"))


def line_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition statistics of each document, and whether it passes them and
    keeps enough text once its bad lines are gone."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    judged = line_rules.clean_lines(docs).select("doc_id", line_rules.text_statistics(F.col("text")).alias("s"), "lost", F.col("kept").alias("passed"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (judged.select("doc_id", "s.*", "lost", "passed").withColumn("base_failed", failed)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & F.col("passed")).alias("kept"), "lost"))


SITE_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be used, by its address or that of an alias."""
    judged = url_filter.judge_pages(read_table(spark, data_dir, "pages").select("page_id", "url", "html"), SITE_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "from_alias")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size"))
    mixed = mix_sources(docs)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def mix_sources(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``source``, ``size``) in the mix: sources in order
    weigh 3, 1 and 2, again and again, and share 150 % of all words."""
    order = mixing.ranked(docs.select("source").distinct(), "source")
    weights = order.select("source", F.element_at(F.array(F.lit(3), F.lit(1), F.lit(2)), (F.col("rank") % 3 + 1).cast("int")).alias("weight"))
    return mixing.mix(docs, weights, total_share=1.5)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every page, without what surrounds it."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return site_style.main_text(pages, keep=["page_id", "url"]).withColumn("n_chars", F.length("text").cast("long"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's token ids lie in the corpus's token files, and
    their checksum, read back from the files."""
    path = new_run_dir(spark, "tokens")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1, by_word=True)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", F.expr("length(ids) div 4").cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def middle_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document is cut into a fill-in-the-middle example, with digests
    of the example and of the text put together from it again."""
    made = fill_in_middle.fill_in_middle(read_table(spark, data_dir, "documents"), seed=7, keep=["doc_id"])
    digests = {"output_sha256": F.col("example"), "restored_sha256": fill_in_middle.restored(F.col("example"), F.col("form"))}
    return made.select("doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars",
                       *(F.sha2(text.cast("binary"), 256).alias(name) for name, text in digests.items()))
