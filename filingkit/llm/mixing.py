"""Mixes sources to target sizes by entropy balancing.

Every document gets a rate between 0 and ``most`` copies.  Among all rates
that give each source its target number of words, the chosen ones have the
highest entropy; they tilt exponentially with the document's size,

    odds(rate / most) = exp(tilt * size),

and the tilts solve the convex dual, by Newton steps over sums that Spark
takes per source.  Rates are then rounded to whole copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from filingkit.session import new_run_dir, stored

MOST_COPIES = 2
NEWTON_STEPS = 40
# A source is balanced when its expected words are this close to the target.
CLOSE = 1e-4
# Documents per magnitude of size that rounding may turn to meet a target.
CANDIDATES = 8


def ranked(values: DataFrame, column: str) -> DataFrame:
    """``values`` with ``rank``, from 0, in ascending order, null last; each
    part of the sorted table is numbered by itself, after those before it."""
    path = new_run_dir(values.sparkSession, "ranks")
    local = F.monotonically_increasing_id()
    numbered = stored(values.orderBy(F.col(column).asc_nulls_last())
                      .select(column, F.shiftright(local, 33).alias("part"), local.bitwiseAND((1 << 33) - 1).alias("at")), path)
    sizes = numbered.groupBy("part").agg(F.count("*").alias("n"))
    before = (sizes.alias("s").join(sizes.alias("p"), F.col("p.part") < F.col("s.part"), "left")
              .groupBy("s.part").agg(F.coalesce(F.sum("p.n"), F.lit(0)).alias("before")))
    return numbered.join(before, "part").select(column, (F.col("before") + F.col("at")).alias("rank"))


def capped_targets(sources: DataFrame, total: float, most: int = MOST_COPIES) -> DataFrame:
    """``sources`` (``source``, ``source_size``, ``weight``) with ``target``: its
    share of ``total`` by weight, but at most ``most`` times its size; what is
    over goes to the others by weight until none is above."""
    level = 0.0
    while True:
        full = F.col("weight") * level >= most * F.col("source_size")
        left = sources.agg(F.sum(F.when(full, most * F.col("source_size"))).alias("full"), F.sum(F.when(~full, F.col("weight"))).alias("open")).first()
        higher = (total - (left["full"] or 0)) / left["open"] if left["open"] else float("inf")
        if not higher > level * (1 + 1e-12):
            break
        level = higher
    return sources.withColumn("target", F.least(F.col("weight") * F.lit(level), (most * F.col("source_size")).cast("double")))


def _rate(size: Column, tilt: Column, most: int) -> Column:
    return most / (1 + F.exp(-F.greatest(F.least(tilt * size, F.lit(500.0)), F.lit(-500.0))))


def balance(sizes: DataFrame, targets: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """The ``tilt`` of every row of ``targets`` (``source``, ``source_size``,
    ``target``).  ``sizes`` has ``source``, ``size`` and ``docs``, the number of
    documents of that size.  Newton steps stay inside the bracket known so far
    and halve it where they would leave it."""
    path = new_run_dir(sizes.sparkSession, "tilts")
    full = F.col("target") >= most * F.col("source_size") * (1 - 1e-12)
    state = targets.select("source", "source_size", "target", F.lit(0.0).alias("tilt"), F.lit(float("-inf")).alias("low"),
                           F.lit(float("inf")).alias("high"), (full | (F.col("target") <= 0)).alias("done"))
    state = state.withColumn("tilt", F.when(full, float("inf")).when(F.col("target") <= 0, float("-inf")).otherwise(0.0))
    for step in range(NEWTON_STEPS):
        open_sources = Observation()
        state = stored(state.observe(open_sources, F.expr("count_if(NOT done)").alias("n")), f"{path}/step-{step}")
        if not open_sources.get["n"]:
            break
        rate = _rate(F.col("size"), F.col("tilt"), most)
        sums = (sizes.join(state.where("NOT done").select(F.col("source").alias("s"), "tilt"), F.col("source").eqNullSafe(F.col("s")))
                .groupBy("s").agg(F.sum(F.col("docs") * F.col("size") * rate).alias("words"),
                                  F.sum(F.col("docs") * F.col("size") * F.col("size") * rate * (1 - rate / most)).alias("slope")))
        over = F.col("words") - F.col("target")
        low, high = F.when(over < 0, F.col("tilt")).otherwise(F.col("low")), F.when(over > 0, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") - F.when(F.col("slope") > 0, over / F.col("slope"))
        halved = (F.when(low == float("-inf"), 2 * high - F.abs(high) - 1e-6).when(high == float("inf"), 2 * low + F.abs(low) + 1e-6)
                  .otherwise((low + high) / 2))
        moved = F.when((newton > low) & (newton < high), newton).otherwise(halved)
        close = F.abs(over) <= CLOSE * F.col("target")
        state = (state.join(sums, F.col("source").eqNullSafe(F.col("s")), "left")
                 .select("source", "source_size", "target", F.when(F.col("done") | close, F.col("tilt")).otherwise(moved).alias("tilt"),
                         low.alias("low"), high.alias("high"), (F.col("done") | close).alias("done")))
    return state.select("source", "source_size", "target", "tilt")


def mix(docs: DataFrame, weights: DataFrame, total_share: float, size: str = "size", source: str = "source", most: int = MOST_COPIES,
        by: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` (its source's) and ``copies``, 0
    to ``most``.  ``weights`` has every source, null too, with its ``weight``;
    together the targets are ``total_share`` of all sizes.

    Rounding goes by the hash of the columns ``by``, source and size, so reruns
    agree and rows that repeat them are treated alike.  Documents of size 0 add
    nothing and stay once."""
    path = new_run_dir(docs.sparkSession, "mix")
    sizes = docs.groupBy(F.col(source).alias("source"), F.col(size).cast("double").alias("size")).agg(F.count("*").alias("docs"))
    sizes = stored(sizes, path + "/sizes")
    totals = sizes.groupBy("source").agg(F.sum(F.col("docs") * F.col("size")).cast("long").alias("source_size"))
    weighed = stored(totals.join(weights.select(F.col("source").alias("s"), "weight"), F.col("source").eqNullSafe(F.col("s"))).drop("s"),
                     path + "/weighed")
    everything = totals.agg(F.sum("source_size")).first()[0] or 0
    tilts = stored(balance(sizes, capped_targets(weighed, total_share * everything, most), most), path + "/tilts")

    ticket = F.xxhash64(*by, source, size)
    rate = _rate(F.col("size"), F.col("tilt"), most)
    rates = stored(
        docs.select(F.col(source).alias("source"), F.col(size).cast("long").alias("size"), ticket.alias("ticket"))
        .join(tilts.select(F.col("source").alias("s"), "tilt"), F.col("source").eqNullSafe(F.col("s")))
        .where("size > 0").groupBy("source", "size", "ticket", "tilt").agg(F.count("*").alias("rows"))
        .select("source", "size", "ticket", "rows", rate.alias("rate")), path + "/rates")
    flips = _corrections(rates, tilts)
    joined = (docs.withColumn("mix_ticket", ticket)
              .join(tilts.withColumnRenamed("source", "mix_source"), F.col(source).eqNullSafe(F.col("mix_source")), "left")
              .join(flips.select(F.col("ticket").alias("mix_ticket"), "flip"), "mix_ticket", "left"))
    copies = _rounded(_rate(F.col(size), F.col("tilt"), most), F.col("mix_ticket")) + F.coalesce("flip", F.lit(0))
    return joined.withColumn("copies", F.when(F.col(size) > 0, copies).otherwise(1).cast("int")).drop("mix_ticket", "mix_source", "tilt", "flip")


def _rounded(rate: Column, ticket: Column) -> Column:
    return F.floor(rate + F.pmod(F.xxhash64(ticket), F.lit(1 << 40)) / F.lit(float(1 << 40)))


def _corrections(rates: DataFrame, tilts: DataFrame) -> DataFrame:
    """Documents to round the other way (``ticket``, ``flip`` of 1 or -1).

    Of each source a few documents of every magnitude are candidates; from the
    largest on, each is taken that brings the source nearer to its target."""
    rounded = _rounded(F.col("rate"), F.col("ticket"))
    taken = rates.groupBy("source").agg(F.sum(rounded * F.col("size") * F.col("rows")).alias("taken"))
    lacks = (taken.withColumnRenamed("source", "s").join(tilts.select("source", "target"), F.col("source").eqNullSafe(F.col("s")))
             .select("s", (F.col("target") - F.col("taken")).cast("double").alias("lack")))
    words = F.col("size") * F.col("rows")
    some = (rates.where("rate > floor(rate)")
            .groupBy("source", F.floor(F.log2(words)).alias("magnitude"), (rounded > F.floor("rate")).alias("up"),
                     F.pmod(F.xxhash64("ticket", F.lit(1)), F.lit(CANDIDATES)).alias("slot"))
            .agg(F.min(F.struct("ticket", words.alias("words"))).alias("one"))
            .groupBy("source").agg(F.sort_array(F.collect_list(F.struct("one.words", "one.ticket", F.when(F.col("up"), -1).otherwise(1).alias("flip"))), False)
                                   .alias("candidates")))

    def take(state: Column, one: Column) -> Column:
        nearer = (one["flip"] * state["lack"] > 0) & (one["words"] < 2 * F.abs(state["lack"]))
        return F.when(nearer, F.struct((state["lack"] - one["flip"] * one["words"]).alias("lack"), F.concat(state["flips"], F.array(
            F.struct(one["ticket"].alias("ticket"), one["flip"].alias("flip")))).alias("flips"))).otherwise(state)

    start = F.struct(F.col("lack"), F.array().cast("array<struct<ticket:bigint,flip:int>>").alias("flips"))
    return (some.join(lacks, F.col("source").eqNullSafe(F.col("s")))
            .select(F.explode(F.aggregate("candidates", start, take, lambda state: state["flips"])).alias("f")).select("f.*"))
