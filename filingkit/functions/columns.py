"""Scalar column expressions: CIKs, blanks, dates and URL parts.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A filer id: one to ten digits, zero-padded to ten.
CIK_DIGITS = r"^[0-9]{1,10}$"


def strip_blanks(col: Column) -> Column:
    """Remove white space at both ends (spaces, tabs, line breaks)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def normalize_cik(col: Column) -> Column:
    """Trim blanks; an all-digit value of at most 10 digits is left-padded
    with zeros to 10.  Anything else does not normalize and gives NULL."""
    trimmed = strip_blanks(col)
    return F.when(trimmed.rlike(CIK_DIGITS), F.lpad(trimmed, 10, "0"))


def cik_of_filing_id(filing_id: Column) -> Column:
    """The filer part of a mirror file name (before the first '-'), padded."""
    head = F.substring_index(filing_id, "-", 1)
    return F.when(head.rlike(r"^[0-9]+$") & (F.length(head) <= 10), F.lpad(head, 10, "0")).otherwise(head)


def strict_date(col: Column, pattern: str) -> Column:
    """Parse text with a fixed layout; empty, impossible or other layouts
    give NULL instead of failing the job."""
    return F.call_function("try_to_date", col, F.lit(pattern))


def last_path_segment(url: Column) -> Column:
    return F.substring_index(url, "/", -1)


def drop_extension(name: Column) -> Column:
    """Drop the final '.ext' of a file name, if any."""
    return F.regexp_replace(name, r"\.[^./]*$", "")


def collapse_blanks(col: Column) -> Column:
    return strip_blanks(F.regexp_replace(col, r"\s+", " "))


def utc_wall_clock(ts: Column) -> Column:
    """A timestamp shifted so that date and field functions, which use the
    session time zone, see its UTC wall-clock time."""
    return F.to_utc_timestamp(ts, F.current_timezone())


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.to_date(utc_wall_clock(ts))


def month_end(year: Column, month: Column) -> Column:
    """Last day of a (year, month); NULL when the month is out of range."""
    ok = month.between(1, 12) & year.between(1, 9999)
    return F.when(ok, F.last_day(F.make_date(year, month, F.lit(1))))


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often
    ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)
