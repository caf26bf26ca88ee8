"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from filingkit.session import new_run_dir, stored


def connected_components(links: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Each linked node with the smallest node it can reach.

    ``links`` is undirected and may repeat; links to itself or with a null end
    count for nothing, so a node that has no other link is absent from the
    result (``node``, ``component``).  Nodes may be of any type that orders.

    Large-star/small-star rounds (Kiveris et al. 2014): each round hangs the
    larger neighbours of every node, then the smaller ones, on the smallest
    neighbour, until all components are stars.  The rounds grow with the
    logarithm of the longest chain.  Minima are reduced before the shuffle, and
    a hub's links meet its minimum in a join that AQE can split.  Every round
    is a table in the shared folder, so a lost executor costs no earlier round.
    """
    base = new_run_dir(links.sparkSession, "components")
    stars = links.select(F.greatest(src, dst).alias("hi"), F.least(src, dst).alias("lo")).where(
        F.col(src).isNotNull() & F.col(dst).isNotNull() & (F.col("hi") != F.col("lo"))).distinct()
    seen, step = None, 0
    while True:
        found = Observation()
        marked = stars.observe(found, F.count(F.lit(1)).alias("n"), F.expr("bit_xor(xxhash64(hi, lo))").alias("links"))
        stars = stored(marked, f"{base}/round-{step}")
        mark = found.get
        if not mark["n"] or mark == seen:
            break
        seen, step = mark, step + 1
        stars = _small_star(_large_star(stars))
    roots = stars.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return stars.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(roots)


def _large_star(stars: DataFrame) -> DataFrame:
    ends = stars.select(F.explode(F.array(
        F.struct(F.col("hi").alias("lo"), F.col("lo").alias("near")),
        F.struct(F.col("lo").alias("lo"), F.col("hi").alias("near")))).alias("e")).select("e.*")
    least = ends.groupBy("lo").agg(F.min("near").alias("near")).select("lo", F.least("lo", "near").alias("least"))
    return stars.join(least, "lo").select("hi", F.col("least").alias("lo")).distinct()


def _small_star(stars: DataFrame) -> DataFrame:
    least = stars.groupBy("hi").agg(F.min("lo").alias("least"))
    return (stars.join(least, "hi")
            .select(F.explode(F.array(F.struct("hi", F.col("least").alias("lo")),
                                      F.struct(F.col("lo").alias("hi"), F.col("least").alias("lo")))).alias("e"))
            .select("e.*").where("hi != lo").distinct())
