"""Filers that share a name, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingkit.operators.components import connected_components


def name_components(edges: DataFrame) -> DataFrame:
    """``edges``: (cik, key) pairs.  Returns (cik, group_id) with group_id the
    smallest CIK of the component.  Filers and names are the nodes of one
    graph; the prefixes keep them apart and let filers sort first."""
    links = edges.select(F.concat(F.lit("0"), "cik").alias("src"), F.concat(F.lit("1"), "key").alias("dst"))
    groups = connected_components(links).where(F.col("node").startswith("0"))
    return groups.select(F.substring("node", 2, 1 << 30).alias("cik"), F.substring("component", 2, 1 << 30).alias("group_id"))
