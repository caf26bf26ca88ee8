"""Keep the latest row per key without concentrating a key in one task.

A window over the key would send every copy of a key to one task, and a key
may hold a large share of all rows (a filing stored again and again, a page
fetched many times).  ``max_by`` is an aggregate, so Spark reduces the copies
inside each task before the shuffle and moves at most one row per key and
task; ties (identical copies) keep any one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order``."""
    others = [c for c in df.columns if c not in keys]
    reduced = df.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(order)).alias("_latest"))
    return reduced.select(*keys, *[F.col("_latest")[c].alias(c) for c in others]).select(*df.columns)
