"""Near-duplicate documents by an exact Jaccard join in prefix trees.

A document is its set of distinct 5-word shingles.  Equal sets collapse into
one class.  A class can have a partner only if enough of its shingles occur in
another class; shingles are ordered from rare to common, and two similar sets
share one of the first few, so only classes that do are compared.  What is
compared sits in a trie: sets in one global order share their common beginnings,
a query adds up its overlap once per branch, and leaves a branch as soon as
what remains of it and of the query can't reach the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingkit.llm.words import SPACED, find_words, mix, windows, with_columns
from filingkit.operators.components import connected_components
from filingkit.session import new_run_dir, stored

SHINGLE_WORDS = 5
SIMILARITY = 80  # per cent
# Shingles that stand for a set in the search for partners: those with the
# smallest hashes.  Smaller sets are complete.  Of the first 128 shingles of the
# union of two similar sets, each is in both with a chance of 0.8 or more; that
# fewer than 64 are has a chance below 1e-12, as rare as equal 64-bit hashes.
SKETCH = 128
SKETCH_SHARED = 64
# Sets that one task puts into its trie.
BLOCK_SETS = 500
PIVOTS = 24


def shingle_sets(column: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The row and hash of every distinct shingle, ordered by both.  A text of
    fewer words has one shingle, all of it; one without words has none."""
    words = find_words(column, SPACED)
    hashes, counts = words.hashes(), np.diff(words.first)
    found = [(keys, words.row[at]) for keys, at in [windows(hashes, words.row, size)]]
    for n in range(1, size):
        keys, at = windows(hashes, words.row, n)
        whole = counts[words.row[at]] == n
        found.append((keys[whole], words.row[at][whole]))
    keys, rows = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((keys, rows))
    keys, rows = keys[order], rows[order]
    new = np.concatenate(([True], (np.diff(rows) > 0) | (keys[1:] != keys[:-1])))[:len(keys)]
    return rows[new], keys[new]


def _set_keys(rows: np.ndarray, keys: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of shingles and one hash of the whole set, of each text."""
    cuts = np.searchsorted(rows, np.arange(n + 1))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(keys), dtype=np.uint64)))
    return np.diff(cuts), mix(sums[cuts[1:]] - sums[cuts[:-1]])


def _sketch(batch: pa.RecordBatch) -> list:
    rows, keys = shingle_sets(batch.column("text"))
    sizes, ids = _set_keys(rows, keys, batch.num_rows)
    cuts = np.cumsum(sizes) - sizes
    first = np.arange(len(rows)) - cuts[rows] < SKETCH
    ends = np.concatenate(([0], np.cumsum(np.minimum(sizes, SKETCH)))).astype(np.int32)
    return [sizes, ids.view(np.int64), pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[first].view(np.int64)))]


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest id reachable over links of similar texts.

    Null and empty texts have no shingles and link with nothing; equal texts
    always link; rows that share an id are compared each by its own text."""
    path = new_run_dir(docs.sparkSession, "shingles")
    given = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    sets = stored(with_columns(given, "text", "n_shingles long, key long, sketch array<long>", _sketch, keep=["id"]), path + "/sets")
    classes = stored(sets.where("n_shingles > 0").groupBy("key").agg(
        F.min("id").alias("id"), F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch")), path + "/classes")
    candidates = _candidates(classes)
    texts = (given.join(candidates.join(classes.select("key", "id"), "key"), "id")
             .select("key", "component", "size", "text"))
    links = _compare(stored(_wanted_sets(texts), path + "/compared"), path)

    joined = connected_components(links, "a", "b").withColumnsRenamed({"node": "key", "component": "root"})
    named = joined.join(classes.select("key", "id"), "key")
    roots = named.groupBy("root").agg(F.min("id").alias("linked_id"))
    linked = named.join(roots, "root").select("key", "linked_id")
    answers = classes.select("key", "id").join(linked, "key", "left").select("key", F.coalesce("linked_id", "id").alias("component_id"))
    return (sets.select("id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("key")).alias("key")).join(answers, "key", "left")
            .select(F.col("id").alias(doc_id), "n_shingles", F.coalesce("component_id", "id").alias("component_id")))


def one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: that with the
    smallest id.  Of rows that share this id, those that differ in text stay."""
    kept = (near_duplicates(docs, doc_id, text).where(F.col(doc_id).eqNullSafe(F.col("component_id")))
            .groupBy(F.col(doc_id).alias("kept_id")).agg(F.count("*").alias("times")))
    rows = docs.join(kept, F.col(doc_id).eqNullSafe(F.col("kept_id")))
    once = rows.where("times = 1").select(docs.columns)
    return once.unionByName(rows.where("times > 1").dropDuplicates([doc_id, text]).select(docs.columns))


def _candidates(classes: DataFrame) -> DataFrame:
    """Classes that may have a partner: ``key``, ``component`` (classes that
    may be linked, directly or not, are in one) and its ``size``."""
    tokens = classes.select("key", "n", F.explode("sketch").alias("token"))
    shared = tokens.groupBy("token").agg(F.count("*").alias("classes")).where("classes > 1")
    held = F.least("n", F.lit(SKETCH))
    # A partner has at most this many shingles that the set lacks; a partner with
    # more than a sketch may show all of them in its sketch.
    foreign = F.floor(F.col("n") * (100 - SIMILARITY) / SIMILARITY)
    needed = F.when(F.col("n") <= SKETCH, F.least(F.ceil(F.col("n") * SIMILARITY / 100), SKETCH - foreign)).otherwise(SKETCH_SHARED)
    first = (tokens.join(shared, "token").groupBy("key", "n")
             .agg(F.sort_array(F.collect_list(F.struct("classes", "token"))).alias("shared"))
             .withColumn("spare", (F.size("shared") - needed + 1).cast("int")).where("spare > 0")
             .select("key", F.explode(F.expr("slice(shared.token, 1, spare)")).alias("token")))
    nearest = first.groupBy("token").agg(F.min("key").alias("least"), F.count("*").alias("classes")).where("classes > 1")
    found = connected_components(first.join(nearest, "token").select("key", "least").distinct(), "key", "least")
    sizes = found.groupBy("component").agg(F.count("*").alias("size"))
    return found.withColumnRenamed("node", "key").join(sizes, "component").select("key", "component", "size")


def _wanted_sets(texts: DataFrame) -> DataFrame:
    """Shingles of the texts to compare; of texts that share an id, only the
    one whose set is wanted."""

    def compute(batch: pa.RecordBatch) -> list:
        rows, keys = shingle_sets(batch.column("text"))
        _, ids = _set_keys(rows, keys, batch.num_rows)
        cuts = np.searchsorted(rows, np.arange(1, batch.num_rows))
        return [[x.tobytes() for x in np.split(keys, cuts)], ids.view(np.int64) == batch.column("key").to_numpy()]

    return with_columns(texts, "text", "shingles binary, own boolean", compute, keep=["key", "component", "size"]).where("own").drop("own")


def _compare(sets: DataFrame, path: str) -> DataFrame:
    """Links (``a``, ``b``) that connect every class with all it is linked to.

    A candidate component that fits one trie is joined with itself.  A larger
    one is dealt over blocks; a few pivots look through all blocks first, and
    then only the classes that they left outside the largest group do, so a
    group of thousands of near copies costs no pair of each with each."""
    small = sets.where(F.col("size") <= BLOCK_SETS).select(
        "component", F.lit(0).alias("block"), F.lit(0).alias("asked"), "key", "shingles", F.lit(True).alias("stored"), F.lit(True).alias("asks"))
    large = sets.where(F.col("size") > BLOCK_SETS).withColumn("blocks", F.ceil(F.col("size") / BLOCK_SETS).cast("int"))
    draw = F.pmod(F.xxhash64("key"), F.lit(1 << 40)) * F.col("size") < F.lit(PIVOTS * (1 << 40))
    links = stored(_links(small.unionByName(_blocks(large, large.where(draw)))), path + "/links-0")
    if large.isEmpty():
        return links
    groups = connected_components(links, "a", "b").withColumnsRenamed({"node": "key", "component": "root"})
    placed = large.select("key", "component").join(groups, "key", "left").select("key", "component", F.coalesce("root", "key").alias("root"))
    largest = (placed.groupBy("component", "root").agg(F.count("*").alias("n"))
               .groupBy("component").agg(F.max_by("root", F.struct("n", "root")).alias("main")))
    outside = placed.join(largest, "component").where("root != main").select("key")
    return links.unionByName(stored(_links(_blocks(large, large.join(outside, "key", "left_semi"))), path + "/links-1"))


def _blocks(stored: DataFrame, queries: DataFrame) -> DataFrame:
    """Each stored set in its block, and each query in every block of its
    component, itself in groups of at most about a block."""
    block = F.pmod(F.xxhash64("key", F.lit(1)), F.col("blocks")).cast("int")
    asked = queries.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("parts"))
    members = (stored.join(asked, "component").withColumn("asked", F.explode(F.expr("sequence(0, parts - 1)")))
               .select("component", block.alias("block"), "asked", "key", "shingles", F.lit(True).alias("stored"), F.lit(False).alias("asks")))
    asking = (queries.join(asked, "component").withColumn("block", F.explode(F.expr("sequence(0, blocks - 1)")))
              .select("component", "block", F.pmod(F.xxhash64("key", F.lit(2)), F.col("parts")).cast("int").alias("asked"), "key", "shingles",
                      F.lit(False).alias("stored"), F.lit(True).alias("asks")))
    return members.unionByName(asking)


def _links(rows: DataFrame) -> DataFrame:
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        found = join_sets(table.column("key").to_numpy(), [np.frombuffer(x, np.uint64) for x in table.column("shingles").to_pylist()],
                          np.array(table.column("stored").to_pylist(), bool), np.array(table.column("asks").to_pylist(), bool))
        yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    return rows.groupBy("component", "block", "asked").applyInArrow(join, "a long, b long")


class _Node:
    """A branch: the codes on the way to it and the sets that end in it."""

    __slots__ = ("codes", "below", "ends", "shortest", "longest")

    def __init__(self, codes: np.ndarray):
        self.codes, self.below, self.ends = codes, [], []
        self.shortest, self.longest = 1 << 60, 0


def _trie(sets: list[np.ndarray], which: list[int]) -> _Node:
    """The sets, as ascending codes, merged where they begin alike."""
    root = _Node(np.zeros(0, np.int64))
    path, depths, before = [root], [0], np.zeros(0, np.int64)
    for i in sorted(which, key=lambda i: sets[i].astype(">i8").tobytes()):
        own = sets[i]
        n = min(len(own), len(before))
        unlike = np.flatnonzero(own[:n] != before[:n])
        alike = int(unlike[0]) if len(unlike) else n
        last = None
        while depths[-1] > alike:
            last = path.pop()
            depths.pop()
        if depths[-1] < alike:  # the branch of the set before forks here
            fork = _Node(last.codes[:alike - depths[-1]])
            last.codes = last.codes[alike - depths[-1]:]
            path[-1].below[-1] = fork
            fork.below.append(last)
            fork.shortest, fork.longest = last.shortest, last.longest
            path.append(fork)
            depths.append(alike)
        if len(own) > alike:
            leaf = _Node(own[alike:])
            path[-1].below.append(leaf)
            path.append(leaf)
            depths.append(len(own))
        path[-1].ends.append(i)
        for node in path:
            node.shortest, node.longest = min(node.shortest, len(own)), max(node.longest, len(own))
        before = own
    return root


def join_sets(keys: np.ndarray, shingles: list[np.ndarray], stored: np.ndarray, asks: np.ndarray,
              similarity: int = SIMILARITY) -> list[tuple[int, int]]:
    """Links between asking and stored sets with at least ``similarity`` per
    cent in common; those that would join two already joined are left out."""
    if not len(keys):
        return []
    tokens, codes, times = np.unique(np.concatenate(shingles), return_inverse=True, return_counts=True)
    rank = np.empty(len(tokens), np.int64)
    rank[np.argsort(-times, kind="stable")] = np.arange(len(tokens))  # common ones first: longer shared beginnings
    sets = [np.sort(x) for x in np.split(rank[codes], np.cumsum([len(x) for x in shingles])[:-1])]
    root, group, links = _trie(sets, list(np.flatnonzero(stored))), {int(k): int(k) for k in keys}, []
    apart = len(group)

    def top(k: int) -> int:
        while group[k] != k:
            group[k] = k = group[group[k]]
        return k

    has = np.zeros(len(tokens), bool)
    for q in np.flatnonzero(asks):
        if apart == 1:
            break
        own, size = sets[q], len(sets[q])
        has[own] = True
        todo = [(node, 0, 0) for node in root.below]
        while todo:
            node, depth, common = todo.pop()
            common += int(np.count_nonzero(has[node.codes]))
            depth += len(node.codes)
            left = size - int(np.searchsorted(own, node.codes[-1], "right"))
            for i in node.ends:
                if 100 * common >= similarity * (size + depth - common) and top(int(keys[i])) != top(int(keys[q])):
                    group[top(int(keys[i]))] = top(int(keys[q]))
                    links.append((int(keys[q]), int(keys[i])))
                    apart -= 1
            most = common + min(left, node.longest - depth)
            if (100 + similarity) * most >= similarity * (size + node.shortest):
                todo += [(below, depth, common) for below in node.below]
        has[own] = False
    return links
