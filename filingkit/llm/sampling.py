"""Bounded samples for models that are fitted on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hash_sample(rows: DataFrame, by: list[str], about: int) -> DataFrame:
    """About ``about`` of the rows, or all if there are fewer: those whose
    hash of the columns ``by`` is small.  Reruns pick the same rows, and
    nothing is sorted or sent to one task."""
    total = rows.count()
    if total <= about:
        return rows
    return rows.where(F.pmod(F.xxhash64(*by), F.lit(1 << 40)) < int((1 << 40) * about / total))
