"""Language identification by the nearest centroid.

A text is a vector of hashed three-byte grams, weighted by TF-IDF and scaled
to length one.  Each language has several centroids (spherical k-means), as
one language holds several kinds of text; the closest by cosine wins, and a
text farther from it than nearly all training texts of that language is
marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingkit.llm.words import GAP, SPACED, passes, utf8, with_columns
from filingkit.session import ship_package

GRAMS = 4096
CENTROIDS = 3
# Different texts that centroids are fitted on, in equal parts for each
# language, chosen by the hash of their content.
FIT_TEXTS = 6000
# Share of training texts of a language that lie beyond its rejection distance.
REJECTED_SHARE = 0.005
_ROWS = 256


@dataclass
class Centroids:
    idf: np.ndarray
    vectors: np.ndarray  # one row per centroid
    languages: list[str]  # of each centroid
    least: np.ndarray  # smallest cosine accepted, of each centroid


def gram_counts(column: pa.Array) -> np.ndarray:
    """Counts of hashed byte trigrams, one row per text; ASCII letters are
    lower-cased and white space counts as one kind of blank."""
    raw, offsets = utf8(column)
    data = SPACED[raw].astype(np.uint32)
    data[data == GAP] = 32
    rows = np.repeat(np.arange(len(column)), np.diff(offsets))
    if len(data) < 3:
        return np.zeros((len(column), GRAMS), np.float32)
    codes = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761) >> np.uint32(20)
    inside = rows[:-2] == rows[2:]
    cells = rows[:-2][inside] * GRAMS + codes[inside]
    return np.bincount(cells, minlength=len(column) * GRAMS).reshape(-1, GRAMS).astype(np.float32)


def _vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    out = np.log1p(counts) * idf
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def fit(labelled: DataFrame, text: str = "text", language: str = "lang", max_texts: int = FIT_TEXTS,
        per_language: int = CENTROIDS) -> Centroids:
    """Centroids of the texts with a language.  Each language gives its share
    of about ``max_texts`` different texts, picked by hash, so the centroids
    cost the same at any size and a rare language is learnt like a frequent
    one.  How many texts have a gram is counted over all of them."""
    known = (labelled.where(F.col(language).isNotNull() & F.col(text).isNotNull())
             .select(F.col(text).alias("text"), F.col(language).alias("lang"), F.xxhash64(text).alias("hash")))
    sizes = {r["lang"]: r["texts"] for r in known.groupBy("lang").agg(F.approx_count_distinct("hash").alias("texts")).collect()}
    if not sizes:
        return Centroids(np.ones(GRAMS, np.float32), np.zeros((0, GRAMS), np.float32), [], np.zeros(0))
    share = max(max_texts // len(sizes), per_language)
    limits = known.sparkSession.createDataFrame([(k, int((1 << 40) * min(1.0, share / n))) for k, n in sizes.items()], "lang string, below long")
    chosen = (known.join(F.broadcast(limits), "lang").where(F.pmod("hash", F.lit(1 << 40)) < F.col("below"))
              .groupBy("lang", "hash").agg(F.min("text").alias("text")))

    def compute(batch: pa.RecordBatch) -> list:
        return [[np.minimum(gram_counts(batch.column("text").slice(i, 1))[0], 65535).astype(np.uint16).tobytes()
                 for i in range(batch.num_rows)]]

    rows = with_columns(chosen, "text", "grams binary", compute).select("lang", "grams").toArrow()
    names = np.array(rows.column("lang").to_pylist(), object)
    counts = np.stack([np.frombuffer(x, np.uint16) for x in rows.column("grams").to_pylist()]).astype(np.float32)
    order = np.lexsort((counts @ np.arange(1, GRAMS + 1), names))
    names, counts, idf = names[order], counts[order], gram_weights(known)
    vectors, centres, languages, least = _vectors(counts, idf), [], [], []
    for name in sorted(set(names)):
        own = vectors[names == name]
        means = _cluster(own, min(per_language, len(own)))
        near = (own @ means.T).max(1)
        centres.append(means)
        languages += [name] * len(means)
        least += [float(np.quantile(near, REJECTED_SHARE))] * len(means)
    return Centroids(idf, np.concatenate(centres), languages, np.array(least))


def gram_weights(texts: DataFrame) -> np.ndarray:
    """The inverse document frequency of each gram over all ``texts``."""
    ship_package(texts.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        having = np.zeros(GRAMS + 1, np.int64)  # the last one counts texts
        for batch in passes(batches, "text"):
            for i in range(0, batch.num_rows, _ROWS):
                having[:GRAMS] += (gram_counts(batch.column("text").slice(i, _ROWS)) > 0).sum(0)
            having[GRAMS] += batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(GRAMS + 1)), pa.array(having)], ["gram", "texts"])

    found = texts.select("text").mapInArrow(run, "gram long, texts long").groupBy("gram").agg(F.sum("texts").alias("texts")).toArrow()
    having = np.zeros(GRAMS + 1)
    having[found.column("gram").to_numpy()] = found.column("texts").to_numpy()
    return (np.log((1 + having[GRAMS]) / (1 + having[:GRAMS])) + 1).astype(np.float32)


def _cluster(own: np.ndarray, k: int, steps: int = 15) -> np.ndarray:
    """Spherical k-means; each start is the text farthest from those before."""
    means = own.mean(0, keepdims=True)
    means /= np.maximum(np.linalg.norm(means), 1e-9)
    while len(means) < k:
        means = np.concatenate([means, own[(own @ means.T).max(1).argmin()][None]])
    for _ in range(steps):
        near = (own @ means.T).argmax(1)
        for c in range(k):
            if (near == c).any():
                total = own[near == c].sum(0)
                means[c] = total / max(np.linalg.norm(total), 1e-9)
    return means.astype(np.float32)


def identify(docs: DataFrame, model: Centroids, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` (or its columns ``keep``) with ``lang_pred``, ``score`` (cosine to the nearest centroid,
    0 to 1) and ``rejected`` (farther than the model accepts).  A text that is
    null or has no letter is ``und`` with score 0 and rejected, as is every
    text when the model knows no language."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(batch: pa.RecordBatch) -> list:
        m, column = shared.value, batch.column(text)
        best, score = [], []
        for i in range(0, batch.num_rows if m.languages else 0, _ROWS):
            near = _vectors(gram_counts(column.slice(i, _ROWS)), m.idf) @ m.vectors.T
            best.append(near.argmax(1))
            score.append(near.max(1))
        if not best:
            return [["und"] * batch.num_rows, [0.0] * batch.num_rows, [True] * batch.num_rows]
        best, score = np.concatenate(best), np.clip(np.concatenate(score).astype(float), 0, 1)
        known = _has_letter(column)
        return [np.where(known, np.array(m.languages, object)[best], "und"), np.where(known, score, 0.0),
                ~known | (score < m.least[best])]

    return with_columns(docs, text, "lang_pred string, score double, rejected boolean", compute, keep=keep)


def _has_letter(column: pa.Array) -> np.ndarray:
    raw, offsets = utf8(column)
    latin = SPACED[raw]
    sums = np.concatenate(([0], np.cumsum((latin >= 97) & (latin <= 122))))
    found = sums[offsets[1:]] > sums[offsets[:-1]]
    for i in np.flatnonzero(~found):
        found[i] = any(c.isalpha() for c in column[int(i)].as_py() or "")
    return found
