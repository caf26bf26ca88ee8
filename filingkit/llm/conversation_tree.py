"""The tree of all beginnings that conversations have in common.

Conversations that begin with the same turns can be trained on, or answered,
with that beginning computed once.  Every distinct sequence of first turns is a
node; a conversation is a member of every node on its way.

A conversation is laid out in blocks of ``BLOCK_TURNS`` turn-id columns, each
with the node that its block continues.  One ROLLUP over these columns then
aggregates the members of all nodes together, however long conversations are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingkit.llm.columns import words
from filingkit.session import new_run_dir, ship_package, stored

BLOCK_TURNS = 8
# Conversation ids that are digested as one piece of text.
CHUNK_IDS = 1 << 13

_TURNS = [f"t{k}" for k in range(1, BLOCK_TURNS + 1)]


def _blocks(turns: DataFrame) -> DataFrame:
    """Conversations cut into blocks: ``conv_id``; the node that the block
    continues, as its ``depth``, its ``node`` and its number of ``words``; ids
    of the block's turns; ``reach``, how many follow (one more than the block
    holds if the conversation goes on).

    A turn's id is a 128-bit hash of its place, role and text, with its number
    of words.  A node is the exclusive or of its turns' hashes."""
    text = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, -1)
    placed = (turns.where("conv_id IS NOT NULL").select("conv_id", "turn", text[0].alias("role"), text[1].alias("text"))
              .withColumn("place", F.row_number().over(order) - 1)
              .withColumn("id", F.struct(F.xxhash64("place", "role", "text").alias("a"), F.xxhash64("text", "role", "place").alias("b"),
                                         F.size(words(F.col("text"))).cast("long").alias("words"))))
    before = [F.coalesce(of("id." + part).over(so_far), F.lit(0)) for of, part in ((F.bit_xor, "a"), (F.bit_xor, "b"), (F.sum, "words"))]
    ahead = [F.lead("id", k).over(order) for k in range(BLOCK_TURNS + 1)]
    return (placed.select("conv_id", F.col("place").cast("long").alias("depth"), F.struct(before[0].alias("a"), before[1].alias("b")).alias("node"),
                          before[2].alias("words"), *(id.alias(t) for id, t in zip(ahead, _TURNS)), F.isnotnull(ahead[-1]).cast("int").alias("more"))
            .where(F.col("depth") % BLOCK_TURNS == 0)
            .withColumn("reach", F.size(F.array_compact(F.array(*_TURNS))) + F.col("more")).drop("more"))


def _node(origin: Column, path: Column) -> Column:
    """The node that the turns of ``path`` lead to from ``origin``."""
    return F.aggregate(path, origin, lambda n, t: F.struct(n["a"].bitwiseXOR(t["a"]).alias("a"), n["b"].bitwiseXOR(t["b"]).alias("b")))


def _rolled_up(blocks: DataFrame, aggregates: str) -> DataFrame:
    """One row per node: ``depth``, ``node``, its ``parent`` (both hashes),
    ``before`` (words of all its turns but the last) and the aggregates over
    its members."""
    columns = ", ".join(_TURNS)
    levels = blocks.sparkSession.sql(
        f"SELECT depth AS start, node AS origin, words, array_compact(array({columns})) AS path, {BLOCK_TURNS} - bit_count(grouping_id()) AS level, "
        f"{aggregates} FROM {{blocks}} GROUP BY depth, node, words, ROLLUP ({columns})", blocks=blocks)
    # Shorter conversations lack the last columns, and a later block begins with a node of the one before.
    nodes = levels.where("size(path) = level AND (level > 0 OR start = 0)")
    above = F.expr("slice(path, 1, greatest(level - 1, 0))")
    return nodes.select(
        (F.col("start") + F.col("level")).alias("depth"), _node(F.col("origin"), F.col("path")).alias("node"), _node(F.col("origin"), above).alias("parent"),
        F.aggregate(above, F.col("words"), lambda n, t: n + t["words"]).alias("before"), "level",
        *(c for c in levels.columns if c not in ("start", "origin", "words", "path", "level")))


def prefix_tree(turns: DataFrame, silent: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns``
    (``conv_id``, ``turn``, ``role``, ``text``), the empty one included.

    ``conv_id``, the node's smallest member, and ``depth`` name a node;
    ``parent_conv_id`` is its parent's smallest member (null at the root).
    ``n_convs`` counts members, ``n_children`` the nodes right below,
    ``n_leaves`` the childless ones below or at it, and ``saved_tokens`` the
    words that its members need not repeat from here on, each distinct turn
    being kept once.  ``ends_sha256`` is the digest of the members that end here
    (ids in ascending order, joined by commas).

    Turns are ordered by ``turn`` (null first), then role and text.  A null role
    or text is empty, and repeated rows are repeated turns.  Rows without a
    ``conv_id`` belong to no conversation and are left out.  ``silent``
    (``conv_id``) names conversations without turns, which belong to the root
    only.  Without any conversation there is no node."""
    path = new_run_dir(turns.sparkSession, "prefixes")
    blocks = _blocks(turns)
    if silent is not None:
        root = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
        no_turn = F.lit(None).cast(blocks.schema["t1"].dataType)
        blocks = blocks.unionByName(silent.where("conv_id IS NOT NULL").select(
            "conv_id", F.lit(0).cast("long").alias("depth"), root.alias("node"), F.lit(0).cast("long").alias("words"),
            *(no_turn.alias(t) for t in _TURNS), F.lit(0).alias("reach")))
    blocks = stored(blocks, path + "/blocks")

    # A conversation is the first of its nodes from some depth on: ``own``.  The words before are known from others.
    firsts = (_rolled_up(blocks, "min(conv_id) AS conv_id, max(reach) AS reach")
              .groupBy("conv_id").agg(F.min("depth").alias("own"), F.min("before").alias("known"), F.max((F.col("reach") == F.col("level")).cast("long")).alias("leaf")))
    whole = blocks.groupBy("conv_id").agg(F.max(F.col("words") + F.aggregate(F.array_compact(F.array(*_TURNS)), F.lit(0).cast("long"), lambda n, t: n + t["words"])).alias("all"))
    facts = whole.join(firsts, "conv_id", "left").select(
        "conv_id", F.coalesce("own", F.lit(1 << 40)).alias("own"), F.coalesce("known", "all").alias("known"), F.coalesce("leaf", F.lit(0)).alias("leaf"))
    # Of a node's members, its first one has the smallest ``own`` and ``known``.
    nodes = stored(
        _rolled_up(blocks.join(facts, "conv_id"), "count(*) AS n_convs, min(conv_id) AS conv_id, min(own) AS own, sum(known) - min(known) AS known, sum(leaf) AS n_leaves")
        .select("depth", "node", "parent", "conv_id", "own", "n_convs", "n_leaves", (F.col("known") - (F.col("n_convs") - 1) * F.col("before")).alias("saved_tokens")),
        path + "/nodes")

    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    known = nodes.join(children, ["depth", "node"], "left").join(_ends(blocks), ["depth", "node"], "left")
    # Below its topmost node, a conversation is also the first member of the parent.
    branches = nodes.where("own = depth AND depth > 0").select("conv_id", "depth", "parent")
    parents = branches.join(nodes.select((F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), ["depth", "parent"])
    return (known.join(parents.select("conv_id", "depth", "parent_conv_id"), ["conv_id", "depth"], "left")
            .select("conv_id", "depth", F.when(F.col("depth") > F.col("own"), F.col("conv_id")).otherwise(F.col("parent_conv_id")).alias("parent_conv_id"),
                    "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256")))


def _ends(blocks: DataFrame) -> DataFrame:
    """``ends_sha256`` of each node at which conversations end.  Ids are joined
    in ranges of ``CHUNK_IDS``; a digest then runs over its node's ranges in
    order, so no list of all ids is ever held."""
    ship_package(blocks.sparkSession)
    ends = blocks.where(F.col("reach") <= BLOCK_TURNS).select(
        "conv_id", (F.col("depth") + F.col("reach")).alias("depth"), _node(F.col("node"), F.array_compact(F.array(*_TURNS))).alias("node")).select("conv_id", "depth", "node.*")
    chunks = (ends.groupBy("depth", "a", "b", F.floor(F.col("conv_id") / CHUNK_IDS).alias("chunk"))
              .agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, running = None, None
        for batch in batches:
            keys, found = list(zip(*(batch.column(c).to_pylist() for c in ("depth", "a", "b")))), []
            for key, ids in zip(keys, batch.column("ids").to_pylist()):
                if key == at:
                    running.update(b"," + ids.encode())
                    continue
                if at:
                    found.append((*at, running.hexdigest()))
                at, running = key, hashlib.sha256(ids.encode())
            yield rows(found)
        if at:
            yield rows([(*at, running.hexdigest())])

    def rows(found: list[tuple]) -> pa.RecordBatch:
        types = (pa.int64(), pa.int64(), pa.int64(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], t) for k, t in enumerate(types)], ["depth", "a", "b", "ends_sha256"])

    return (chunks.repartition("depth", "a", "b").sortWithinPartitions("depth", "a", "b", "chunk")
            .mapInArrow(digest, "depth long, a long, b long, ends_sha256 string").select("depth", F.struct("a", "b").alias("node"), "ends_sha256"))
