"""A language model over all subword segmentations of a text.

A fixed piece vocabulary spans a lattice over the text; pieces never cross the
start of a word.  The forward recursion, in log space, adds up the probability
of all paths through it, so a word never seen still has a probability, and the
words' sums add up to that of the text.  The vocabulary's own scores weigh the
paths first; expectation-maximisation over the words of the training texts
then fits the pieces' probabilities to the corpus, while the vocabulary stays
as it is.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingkit.llm.words import SPACED, find_words, passes
from filingkit.session import new_run_dir, ship_package, stored

ROUNDS = 3
# Words whose lattices one task builds.
TASK_WORDS = 100_000
# A word with at least this share of all tokens is known to every task; there
# are at most 1 / SHARED_SHARE such words, whatever the corpus.
SHARED_SHARE = 1 / 50_000
_STEP = np.uint64(0x9E3779B97F4A7C15)
# Spans of words that are looked up at once, of 8 bytes each.
_SPANS = 2_000_000
# The piece that ends a text; no word holds this byte.
END = b"\n"


@dataclass
class Pieces:
    """Pieces by the hash of their bytes; a leading blank marks a word's start."""

    keys: np.ndarray
    log_p: np.ndarray
    longest: int


def load_pieces(model_file: str | None = None) -> Pieces:
    """The lower-cased pieces of a SentencePiece model (default: the 32k model
    in the folder TOKENIZER_DIR) and every single byte, so that all texts have
    a path.  Scores that are merge ranks rather than log probabilities count
    as probabilities in proportion to 1 / rank."""
    from sentencepiece import SentencePieceProcessor

    given = SentencePieceProcessor(model_file=model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ids = [i for i in range(len(given)) if not (given.IsControl(i) or given.IsUnknown(i) or given.IsByte(i))]
    scores = np.array([given.GetScore(i) for i in ids])
    ranked = (scores == np.round(scores)).all()
    weights = 1 / (10 - scores) if ranked else np.exp(scores)
    table: dict[bytes, float] = {bytes([b]): float(weights.min()) / 10 for b in range(256)}
    for i, w in zip(ids, weights):
        piece = given.IdToPiece(i).replace("▁", " ").encode().lower()
        if piece.strip() and b" " not in piece[1:]:
            table[piece] = table.get(piece, 0.0) + float(w)
    keys = np.array([_key(p) for p in table], np.uint64)
    order = np.argsort(keys)
    p = np.array(list(table.values()))[order]
    return Pieces(keys[order], np.log(p / p.sum()), max(map(len, table)))


def _key(piece: bytes) -> int:
    key = 0
    for b in piece:
        key = (key * int(_STEP) + b + 1) % 2**64
    return key


def word_log_p(words: list[bytes], pieces: Pieces, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The log probability of every word over all its segmentations and, with
    ``counts``, how often each piece is expected in that many of each word."""
    out, expected = np.zeros(len(words)), np.zeros(len(pieces.keys))
    slots = np.zeros(1 << 20, bool)  # few spans are pieces: this rules out nearly all others before the search
    slots[_slot(pieces.keys)] = True
    lengths = np.array([len(w) for w in words])
    for n in np.unique(lengths):
        same = np.flatnonzero(lengths == n)
        spans = int(n + 1) * min(int(n + 1), pieces.longest)
        for at in np.array_split(same, -(-len(same) * spans // _SPANS)):
            if len(at):
                text = np.frombuffer(b"".join(b" " + words[i] for i in at), np.uint8).reshape(len(at), n + 1).T
                out[at] = _lattice(text, pieces, slots, expected, None if counts is None else counts[at])
    return out, expected


def _slot(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(44)).astype(np.int64)


def _lattice(text: np.ndarray, pieces: Pieces, slots: np.ndarray, expected: np.ndarray, counts: np.ndarray | None) -> np.ndarray:
    """The log probability of each column of ``text``, words of one length."""
    size, n = text.shape
    longest = min(size, pieces.longest)
    ending = np.full((size + 1, longest, n), -np.inf)  # log p of the piece that ends at a place, by longest - length
    arcs = []
    key = np.zeros((size, n), np.uint64)
    for length in range(1, longest + 1):
        key = key[:size - length + 1] * _STEP + text[length - 1:] + np.uint64(1)
        start, word = np.nonzero(slots[_slot(key)])
        at = np.minimum(np.searchsorted(pieces.keys, key[start, word]), len(pieces.keys) - 1)
        same = pieces.keys[at] == key[start, word]
        start, word, at = start[same], word[same], at[same]
        ending[start + length, longest - length, word] = pieces.log_p[at]
        if counts is not None:
            arcs.append((length, start, word, at))
    forward = np.full((longest + size + 1, n), -np.inf)  # begins with places before the text, which no path reaches
    forward[longest] = 0
    for j in range(1, size + 1):
        forward[longest + j] = _log_sum(forward[j:longest + j] + ending[j])
    forward = forward[longest:]
    if counts is not None:
        backward = np.full((size + longest + 1, n), -np.inf)
        backward[size] = 0
        steps = np.arange(longest)
        for i in range(size - 1, -1, -1):
            reach = min(longest, size - i)
            backward[i] = _log_sum(backward[i + 1:i + reach + 1] + ending[i + 1 + steps[:reach], longest - 1 - steps[:reach]])
        for length, start, word, at in arcs:
            path = forward[start, word] + pieces.log_p[at] + backward[start + length, word] - forward[size, word]
            expected += np.bincount(at, counts[word] * np.exp(path), len(expected))
    return forward[size]


def _log_sum(x: np.ndarray) -> np.ndarray:
    top = np.maximum(x.max(0), -1e300)
    with np.errstate(divide="ignore"):
        return top + np.log(np.exp(x - top).sum(0))


def count_words(docs: DataFrame, text: str, training: Column) -> DataFrame:
    """Every word of the corpus (``key``, ``word``) with its count in the
    training texts, ``seen``, and in all texts, ``times``."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in passes(batches, "text"):
            words = find_words(batch.column("text"), SPACED)
            keys, at, which, times = np.unique(words.hashes(), return_index=True, return_inverse=True, return_counts=True)
            learn = np.array(batch.column("training").to_pylist(), bool)
            seen = np.bincount(which, learn[words.row], len(keys)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), words.texts(at),
                                              pa.array(seen), pa.array(times.astype(np.int64))], ["key", "word", "seen", "times"])

    given = docs.select(F.col(text).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    return given.mapInArrow(run, "key long, word binary, seen long, times long").groupBy("key").agg(
        F.min("word").alias("word"), F.sum("seen").alias("seen"), F.sum("times").alias("times"))


def fit_pieces(vocabulary: DataFrame, pieces: Pieces, ends: int, rounds: int = ROUNDS) -> Pieces:
    """The pieces with probabilities fitted to the training texts: ``seen``
    times each word of ``vocabulary``, and ``ends`` ends of a text."""
    for _ in range(rounds):
        shared = vocabulary.sparkSession.sparkContext.broadcast(pieces)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(shared.value.keys))
            for batch in batches:
                total += word_log_p(batch.column("word").to_pylist(), shared.value, batch.column("seen").to_numpy().astype(float))[1]
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["piece", "expected"])

        found = (vocabulary.where("seen > 0").select("word", "seen").mapInArrow(run, "piece long, expected double")
                 .groupBy("piece").agg(F.sum("expected").alias("expected")).toArrow())
        shared.unpersist()
        p = np.full(len(pieces.keys), 1e-3)
        p[found.column("piece").to_numpy()] += found.column("expected").to_numpy()
        p[np.searchsorted(pieces.keys, np.uint64(_key(END)))] += ends
        pieces = Pieces(pieces.keys, np.log(p / p.sum()), pieces.longest)
    return pieces


def score_texts(docs: DataFrame, training: Column, pieces: Pieces, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_tokens`` (words and one
    end), ``n_known`` (tokens that the training texts have), ``train_tokens``,
    ``base_score`` (log10 of the add-half unigram probability) and ``score``
    (log10 of the sum over all segmentations).  ``training`` marks the texts to learn from; a
    null text is an empty one and has its end only.

    Counts of frequent words go to every task.  The other words of each text
    meet theirs in a shuffled join, so nothing that grows with the corpus is
    held in one place.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "words")
    counted = stored(count_words(docs, text, training), path + "/counted")
    words = counted.agg(F.sum("seen"), F.expr("count_if(seen > 0)"), F.sum("times")).first()
    ends = docs.where(F.coalesce(training, F.lit(False))).count()
    n, kinds, all_words = (words[0] or 0) + ends, words[1] + (ends > 0), words[2] or 0
    counted = counted.repartition(max(1, counted.count() // TASK_WORDS))
    pieces = fit_pieces(counted, pieces, ends)
    fitted = spark.sparkContext.broadcast(pieces)

    def plain(seen: np.ndarray) -> np.ndarray:
        return np.log10((seen + 0.5) / (n + 0.5 * (kinds + 1)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = batch.column("seen").to_numpy()
            own = word_log_p(batch.column("word").to_pylist(), fitted.value)[0] / np.log(10)
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("times"), pa.array((seen > 0).astype(np.int32)),
                                              pa.array(plain(seen)), pa.array(own)], ["key", "times", "known", "base", "own"])

    weighed = stored(counted.mapInArrow(weigh, "key long, times long, known int, base double, own double"), path + "/weighed")
    frequent = weighed.where(F.col("times") >= max(all_words * SHARED_SHARE, 1)).orderBy("key").toArrow()
    table = np.stack([frequent.column(c).to_numpy().astype(float) for c in ("known", "base", "own")], axis=1)
    common = spark.sparkContext.broadcast((frequent.column("key").to_numpy(), table))
    end_base, end_own = float(plain(np.array(ends))), float(pieces.log_p[np.searchsorted(pieces.keys, np.uint64(_key(END)))] / np.log(10))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each text a row with the sums over its frequent words, and a row
        for each of its other words."""
        keys, values = common.value
        for batch in passes(batches, "text"):
            found = find_words(batch.column("text"), SPACED)
            hashes, size = found.hashes().view(np.int64), batch.num_rows
            at = np.minimum(np.searchsorted(keys, hashes), max(len(keys) - 1, 0))
            is_common = keys[at] == hashes if len(keys) else np.zeros(len(hashes), bool)
            sums = [np.bincount(found.row[is_common], values[at[is_common], k], size) for k in range(3)]
            rows, rest = found.row[~is_common], hashes[~is_common]
            order = np.lexsort((rest, rows))
            rows, rest = rows[order], rest[order]
            new = np.flatnonzero(np.concatenate(([True], (np.diff(rows) > 0) | (np.diff(rest) != 0)))[:len(rows)])
            times = np.diff(np.append(new, len(rows)))
            ids = batch.column("row").to_numpy()
            one = np.ones(size, bool)
            yield _rows(batch.column("id"), ids, ids, np.zeros(size), np.diff(found.first) + one, sums[0] + (ends > 0),
                        sums[1] + end_base, sums[2] + end_own)
            if len(new):
                none = np.zeros(len(new))
                yield _rows(pa.nulls(len(new), batch.column("id").type), ids[rows[new]], rest[new], times, none, none, none, none)

    given = docs.select(F.col(doc_id).alias("id"), F.monotonically_increasing_id().alias("row"), F.col(text).alias("text"))
    kind = given.schema["id"].dataType.simpleString()
    tokens = given.mapInArrow(split, f"id {kind}, row long, key long, times int, n_tokens long, known double, base0 double, own0 double")
    return (tokens.join(weighed.select("key", F.col("known").alias("k"), "base", "own"), "key", "left")
            .groupBy("row").agg(
                F.max("id").alias(doc_id), F.sum("n_tokens").alias("n_tokens"),
                F.round(F.sum(F.col("known") + F.coalesce(F.col("k") * F.col("times"), F.lit(0)))).cast("long").alias("n_known"),
                F.lit(n).cast("long").alias("train_tokens"),
                F.sum(F.col("base0") + F.coalesce(F.col("base") * F.col("times"), F.lit(0.0))).alias("base_score"),
                F.sum(F.col("own0") + F.coalesce(F.col("own") * F.col("times"), F.lit(0.0))).alias("score")).drop("row"))


def _rows(ids: pa.Array, row: np.ndarray, key: np.ndarray, times: np.ndarray, n_tokens: np.ndarray, *sums: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [ids, pa.array(row), pa.array(key), pa.array(times.astype(np.int32)), pa.array(n_tokens.astype(np.int64)),
         *(pa.array(x.astype(float)) for x in sums)], ["id", "row", "key", "times", "n_tokens", "known", "base0", "own0"])
