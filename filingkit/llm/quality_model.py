"""Text quality by a factorisation machine.

A text is a sparse vector: shares of its hashed words, scaled statistics of
its structure, and hashed metadata values.  The machine adds low-rank weights
for every pair of features; by the sum-of-squares identity

    sum_{i<j} <v_i, v_j> x_i x_j = 1/2 sum_f [(sum_i v_if x_i)^2 - sum_i v_if^2 x_i^2]

a text is scored in time linear in its features.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingkit.llm.sampling import hash_sample
from filingkit.llm.words import GAP, LINES, SPACED, find_words, mix, utf8, with_columns

WORD_FEATURES = 1 << 15
META_FEATURES = 1 << 10
RANK = 8
# Labelled texts that the machine is fitted on.
FIT_TEXTS = 8000
# Scores from here on count as good.
GOOD_SCORE = 0.3
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>{}[]\\/=+~^_@"))
_MARKS = np.isin(np.arange(256), list(b"!?"))
_STOPS = np.isin(np.arange(256), list(b".,;:"))
_DIGITS = np.isin(np.arange(256), list(b"0123456789"))
_CAPITALS = np.isin(np.arange(256), list(range(65, 91)))
STATISTICS = 12
FEATURES = WORD_FEATURES + META_FEATURES + STATISTICS


@dataclass
class Machine:
    mean: np.ndarray  # of the statistics
    scale: np.ndarray
    bias: float
    linear: np.ndarray
    factors: np.ndarray


def features(column: pa.Array, metadata: list[pa.Array]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Rows, feature numbers and values of the sparse part (each pair once, by
    row), and the unscaled statistics of every text."""
    n = len(column)
    words = find_words(column, SPACED)
    hashes = words.hashes()
    counts = np.diff(words.first)
    cells, times = np.unique(words.row * WORD_FEATURES + (hashes >> np.uint64(49)).astype(np.int64), return_counts=True)
    rows, ids = cells // WORD_FEATURES, cells % WORD_FEATURES
    values = np.sqrt(times / np.maximum(counts, 1)[rows])
    for k, extra in enumerate(metadata):
        known = [(r, x) for r, x in enumerate(extra.to_pylist()) if x is not None]
        codes = find_words(pa.array([f"{k}={x}" for _, x in known], pa.string()), LINES)
        meta = mix(codes.hashes()) >> np.uint64(54)
        rows = np.concatenate([rows, np.array([r for r, _ in known], np.int64)[codes.row]])
        ids = np.concatenate([ids, WORD_FEATURES + meta.astype(np.int64)])
        values = np.concatenate([values, np.full(len(meta), 0.3)])
    order = np.argsort(rows, kind="stable")
    raw, offsets = utf8(column)
    size = np.maximum(np.diff(offsets), 1)

    def share(of: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(of[raw])))
        return (sums[offsets[1:]] - sums[offsets[:-1]]) / size

    lines = find_words(column, LINES)
    line_counts = np.diff(lines.first)
    kinds = np.bincount(np.unique(np.stack([lines.row.astype(np.uint64), lines.hashes()]), axis=1)[0].astype(np.int64),
                        minlength=n) if len(lines.row) else np.zeros(n)
    bins = np.bincount(cells // WORD_FEATURES, minlength=n)
    squares = np.bincount(cells // WORD_FEATURES, times.astype(float) ** 2, minlength=n)
    some = np.maximum(counts, 1)
    statistics = np.stack([
        np.log1p(counts), np.diff(offsets) / some, share(SPACED == GAP), share(_SYMBOLS), share(_MARKS), share(_STOPS),
        share(_DIGITS), share(_CAPITALS), np.log(np.maximum(bins, 1) / some), np.log(np.maximum(squares, 1) / some**2.0),
        np.log1p(some / np.maximum(line_counts, 1)), 1 - kinds / np.maximum(line_counts, 1)], axis=1)
    return rows[order], ids[order], values[order], statistics


def fit(labelled: DataFrame, text: str = "text", label: str = "label", metadata: tuple[str, ...] = (),
        max_texts: int = FIT_TEXTS) -> Machine:
    """A machine for the 0/1 column ``label``, fitted on about ``max_texts`` of
    the rows, picked by the hash of their text.  Rows without a label are left
    out; without any label the machine scores everything 0.5."""
    names = [f"meta_{k}" for k in range(len(metadata))]
    rows = hash_sample(labelled.where(F.col(label).isNotNull()).select(
        F.coalesce(F.col(text), F.lit("")).alias("text"), F.col(label).cast("double").alias("label"),
        *(F.col(c).cast("string").alias(a) for c, a in zip(metadata, names))), ["text"], max_texts)

    def compute(batch: pa.RecordBatch) -> list:
        row, ids, values, statistics = features(batch.column("text"), [batch.column(a) for a in names])
        cuts = np.searchsorted(row, np.arange(1, batch.num_rows))
        return [[x.astype(np.int32).tobytes() for x in np.split(ids, cuts)],
                [x.astype(np.float32).tobytes() for x in np.split(values, cuts)], [x.tobytes() for x in statistics]]

    found = with_columns(rows, "text", "ids binary, shares binary, statistics binary", compute, tuple(names),
                         ["label"]).toArrow()
    if not found.num_rows:
        return Machine(np.zeros(STATISTICS), np.ones(STATISTICS), 0.0, np.zeros(FEATURES), np.zeros((FEATURES, RANK)))
    statistics = np.stack([np.frombuffer(x) for x in found.column("statistics").to_pylist()])
    ids = [np.frombuffer(x, np.int32) for x in found.column("ids").to_pylist()]
    shares = [np.frombuffer(x, np.float32) for x in found.column("shares").to_pylist()]
    order = np.lexsort((*statistics.T, [len(x) for x in ids]))  # the rows arrive in any order
    mean, scale = statistics.mean(0), statistics.std(0) + 1e-6
    return _train(np.array(found.column("label").to_pylist())[order], [ids[i] for i in order], [shares[i] for i in order],
                  _scaled(statistics, mean, scale)[order], mean, scale)


def _scaled(statistics: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    return np.clip((statistics - mean) / scale, -4, 4)


def _train(labels: np.ndarray, ids: list, shares: list, statistics: np.ndarray, mean: np.ndarray, scale: np.ndarray,
           epochs: int = 20, batch: int = 128, rate: float = 0.02, decay: float = 1e-4) -> Machine:
    """Adam on the logistic loss; both labels weigh the same in total."""
    rng = np.random.default_rng(7)
    ones = min(max(labels.mean(), 1e-3), 1 - 1e-3)
    weights = np.where(labels > 0.5, 0.5 / ones, 0.5 / (1 - ones))
    table = np.concatenate([np.zeros((FEATURES, 1)), rng.normal(0, 0.02, (FEATURES, RANK))], axis=1).T.copy()
    place = np.zeros(FEATURES, np.int64)
    bias, first, second, step = 0.0, np.zeros_like(table), np.zeros_like(table), 0
    own_ids = [np.append(row, np.arange(WORD_FEATURES + META_FEATURES, FEATURES)) for row in ids]
    own_values = [np.append(row, extra) for row, extra in zip(shares, statistics)]
    for _ in range(epochs):
        for some in np.array_split(rng.permutation(len(labels)), -(-len(labels) // batch)):
            sizes = np.array([len(own_ids[i]) for i in some])
            rows, starts = np.repeat(np.arange(len(some)), sizes), np.cumsum(sizes) - sizes
            ids_here, x = np.concatenate([own_ids[i] for i in some]), np.concatenate([own_values[i] for i in some])
            used = np.flatnonzero(np.bincount(ids_here, minlength=FEATURES))
            place[used] = np.arange(len(used))
            cols, own = place[ids_here], table[:, used]
            terms = x * own[:, cols]
            sums = np.add.reduceat(terms, starts, axis=1)
            raw = bias + sums[0] + 0.5 * (sums[1:]**2 - np.add.reduceat(terms[1:]**2, starts, axis=1)).sum(0)
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[some]) * weights[some] / len(some)
            pull = error[rows] * x
            slope = np.stack([np.bincount(cols, pull, len(used)),
                              *(np.bincount(cols, pull * (sums[f, rows] - terms[f]), len(used)) for f in range(1, RANK + 1))])
            slope += decay * own
            step += 1
            first[:, used] = 0.9 * first[:, used] + 0.1 * slope
            second[:, used] = 0.99 * second[:, used] + 0.01 * slope**2
            table[:, used] -= rate * (first[:, used] / (1 - 0.9**step)) / (np.sqrt(second[:, used] / (1 - 0.99**step)) + 1e-8)
            bias -= rate * error.sum()
    return Machine(mean, scale, float(bias), table[0].astype(np.float32), table[1:].T.astype(np.float32))


def score(docs: DataFrame, machine: Machine, text: str = "text", metadata: tuple[str, ...] = (),
          keep: list[str] | None = None) -> DataFrame:
    """``docs`` (or its columns ``keep``) with ``score``: how likely label 1 is,
    0 to 1.  A null text scores as an empty one; missing metadata adds nothing."""
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def compute(batch: pa.RecordBatch) -> list:
        m = shared.value
        rows, ids, values, statistics = features(batch.column(text), [batch.column(c) for c in metadata])
        scaled = _scaled(statistics, m.mean, m.scale)
        base = WORD_FEATURES + META_FEATURES
        raw = m.bias + scaled @ m.linear[base:] + np.bincount(rows, values * m.linear[ids], minlength=len(scaled))
        for f in range(m.factors.shape[1]):
            v = m.factors[:, f]
            x = values * v[ids]
            sums = np.bincount(rows, x, minlength=len(scaled)) + scaled @ v[base:]
            raw += 0.5 * (sums**2 - np.bincount(rows, x * x, minlength=len(scaled)) - scaled**2 @ v[base:] ** 2)
        return [1 / (1 + np.exp(-np.clip(raw, -30, 30)))]

    return with_columns(docs, text, "score double", compute, metadata, keep)
