"""DuckDB statements that compute some reports straight from the stored
tables (registered as views under their table names), kept beside the Spark
code they restate so the two can be compared."""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def statement(name: str) -> str:
    """The DuckDB statement stored beside the reports under ``name``."""
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


STATEMENT_NAMES = ["mirror_storage_by_month", "feed_fetch_lag", "page_fetch_outcomes", "archive_store_lag"]
