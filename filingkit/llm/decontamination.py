"""Finds and removes benchmark passages in training texts.

The benchmark's word windows (10 words, or a whole shorter item) form a hash
set that every task holds; training texts are scanned window by window and a
hit counts only when its words are the same.  Sets beyond ``SET_WINDOWS`` are
scanned in several passes with a stored table between them, so the memory of
a task is bounded whatever the size of the benchmark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingkit.llm.words import ALPHANUMERIC, Words, find_words, passes, utf8, windows, with_columns
from filingkit.session import new_run_dir, ship_package, stored

WINDOW_WORDS = 10
# Windows that one pass broadcasts: about 100 bytes each.
SET_WINDOWS = 500_000
_BITS = 22
FOUND = "n_words long, leaks array<struct<first:int,last:int>>, items array<string>"


def item_windows(items: DataFrame, item_id: str = "item_id", text: str = "text", size: int = WINDOW_WORDS) -> DataFrame:
    """Every window of every item: ``hash``, ``n_words``, ``phrase``, ``item``."""
    ship_package(items.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in passes(batches, "text"):
            words = find_words(batch.column("text"), ALPHANUMERIC)
            hashes, counts = words.hashes(), np.diff(words.first)
            for n in np.unique(np.minimum(counts, size)):
                if n:
                    keys, at = windows(hashes, words.row, int(n))
                    whole = (counts[words.row[at]] == n) | (n == size)
                    keys, at = keys[whole], at[whole]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys.view(np.int64)), pa.array(np.full(len(at), n, np.int32)),
                         pa.array([_phrase(words, i, n) for i in at], pa.binary()),
                         batch.column("item").take(pa.array(words.row[at]))], ["hash", "n_words", "phrase", "item"])

    given = items.select(F.col(item_id).cast("string").alias("item"), F.col(text).alias("text"))
    return given.mapInArrow(run, "hash long, n_words int, phrase binary, item string").distinct()


def find_leaks(docs: DataFrame, items: DataFrame, text: str = "text", size: int = WINDOW_WORDS,
               set_windows: int = SET_WINDOWS, keep: list[str] | None = None) -> DataFrame:
    """``docs`` (or its columns ``keep``) with ``n_words``, ``leaks`` (runs of word positions, ``last``
    included, that belong to benchmark windows) and ``items`` (ids of the items
    found).  Null and empty texts have no words and no leaks; an empty
    benchmark leaks nothing; an item without id leaks but is not named."""
    spark = docs.sparkSession
    path = new_run_dir(spark, "benchmark")
    known_windows = stored(item_windows(items, size=size), path + "/windows")
    parts = max(1, -(-known_windows.count() // set_windows))
    for part in range(parts):
        if part:
            docs = stored(docs, f"{path}/pass-{part}")
        rows = known_windows.where(F.pmod("hash", F.lit(parts)) == part).toArrow()
        known = spark.sparkContext.broadcast(_window_set(rows))
        reads = ("leaks", "items") if part else ()
        docs = with_columns(docs, text, FOUND, lambda batch, known=known, part=part: _scan(batch, text, known.value, part > 0), reads,
                            keep if part == parts - 1 else None)
    return docs


def cut_leaks(found: DataFrame, text: str = "text") -> DataFrame:
    """The result of :func:`find_leaks` with the leaked words, and what stands
    between them, cut out of the text."""

    def compute(batch: pa.RecordBatch) -> list:
        column = batch.column(text)
        words, (raw, _) = find_words(column, ALPHANUMERIC), utf8(column)
        out = column.to_pylist()
        for r, runs in enumerate(batch.column("leaks").to_pylist()):
            if runs:
                at, kept = words.offsets[r], []
                for run in runs:
                    kept.append(raw[at:words.start[words.first[r] + run["first"]]].tobytes())
                    at = words.end[words.first[r] + run["last"]]
                out[r] = b"".join([*kept, raw[at:words.offsets[r + 1]].tobytes()]).decode()
        return [out]

    order = found.columns
    return with_columns(found, text, f"`{text}` string", compute).select(*(f"`{c}`" for c in order))


def _phrase(words: Words, at: int, n: int) -> bytes:
    return b" ".join(words.text(i) for i in range(at, at + n))


def _window_set(rows: pa.Table) -> dict:
    """Per window length: sorted hashes, a bit table of their first bits, and
    the phrases with their items."""
    known: dict[int, dict[int, dict[bytes, list[str]]]] = {}
    for key, n, phrase, item in zip(*(rows.column(c).to_pylist() for c in ("hash", "n_words", "phrase", "item"))):
        known.setdefault(n, {}).setdefault(key % 2**64, {}).setdefault(phrase, []).append(item)
    out = {}
    for n, phrases in known.items():
        hashes = np.array(sorted(phrases), np.uint64)
        bits = np.zeros(1 << _BITS, bool)
        bits[hashes >> np.uint64(64 - _BITS)] = True
        out[n] = (hashes, bits, phrases)
    return out


def _scan(batch: pa.RecordBatch, text: str, known: dict, again: bool) -> list:
    words = find_words(batch.column(text), ALPHANUMERIC)
    hashes = words.hashes()
    hit = np.zeros(len(hashes), bool)
    items: list[set] = [set() for _ in range(batch.num_rows)]
    if again:
        for r, (runs, named) in enumerate(zip(batch.column("leaks").to_pylist(), batch.column("items").to_pylist())):
            items[r].update(named)
            for run in runs:
                hit[words.first[r] + run["first"]:words.first[r] + run["last"] + 1] = True
    for n, (sorted_hashes, bits, phrases) in known.items():
        keys, at = windows(hashes, words.row, n)
        maybe = np.flatnonzero(bits[keys >> np.uint64(64 - _BITS)])
        near = np.minimum(np.searchsorted(sorted_hashes, keys[maybe]), len(sorted_hashes) - 1)
        for i in maybe[sorted_hashes[near] == keys[maybe]]:
            named = phrases[int(keys[i])].get(_phrase(words, at[i], n))
            if named is not None:
                hit[at[i]:at[i] + n] = True
                items[words.row[at[i]]].update(x for x in named if x is not None)
    leaks: list[list] = [[] for _ in range(batch.num_rows)]
    at = np.flatnonzero(hit)
    if len(at):
        new = np.flatnonzero((np.diff(at) > 1) | (np.diff(words.row[at]) > 0)) + 1
        for run in np.split(at, new):
            r = words.row[run[0]]
            leaks[r].append({"first": int(run[0] - words.first[r]), "last": int(run[-1] - words.first[r])})
    return [np.diff(words.first), leaks, [sorted(x) for x in items]]
