"""Turns texts into fill-in-the-middle examples.

A text is cut at two of its line ends; prefix and suffix come first, so that a
model learns to write what lies between.  The cuts are drawn in lines and made
in characters: an indexable skip list over the lines translates one to the other.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingkit.llm.columns import bind
from filingkit.llm.words import with_columns

# Links of one lane that the link above them spans.
STRIDE = 8


@dataclass(frozen=True)
class Marks:
    """What stands before each part of an example."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def all(self) -> tuple[str, str, str]:
        return self.prefix, self.suffix, self.middle


class LineIndex:
    """An indexable skip list over the lines of a text.

    Every link carries two widths, in lines and in code points.  Links of the
    lowest lane span one line, those of each express lane ``STRIDE`` links of
    the lane below."""

    def __init__(self, text: str):
        points = [len(line) + 1 for line in text.split("\n")]
        points[-1] -= 1  # no line break after the last line
        if not points[-1]:
            points.pop()
        self.n_lines = len(points)
        self.lanes = [([1] * len(points), points)]
        while len(self.lanes[-1][0]) > STRIDE:
            starts = np.arange(0, len(self.lanes[-1][0]), STRIDE)
            self.lanes.append(tuple(np.add.reduceat(widths, starts).tolist() for widths in self.lanes[-1]))

    def points_before(self, rank: int) -> int:
        """Code points in the first ``rank`` lines: each lane is followed as far
        as its links stay within the rank, then the next lane down."""
        link = lines = points = 0
        for line_widths, point_widths in reversed(self.lanes):
            link *= STRIDE
            while link < len(line_widths) and lines + line_widths[link] <= rank:
                lines += line_widths[link]
                points += point_widths[link]
                link += 1
        return points


def arrange(text: str, key: str, marks: Marks, rate: int, suffix_first: int) -> tuple[str, int, str, int | None, int | None]:
    """The example made of ``text``, its number of lines, its form (``plain``,
    ``psm`` or ``spm``) and the code points of prefix and middle.

    ``key`` alone decides where and how: the SHA-256 of it gives four numbers,
    for the two cuts, for whether to cut (``rate`` per cent) and for whether the
    suffix comes first (``suffix_first`` per cent)."""
    index = LineIndex(text)
    digest = hashlib.sha256(key.encode()).hexdigest()
    draws = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or draws[2] % 100 >= rate or any(mark in text for mark in marks.all()):
        return text, index.n_lines, "plain", None, None
    first, last = (index.points_before(rank) for rank in sorted(d % (index.n_lines + 1) for d in draws[:2]))
    prefix, middle, suffix = text[:first], text[first:last], text[last:]
    if draws[3] % 100 < suffix_first:
        made, form = f"{marks.suffix}{suffix}{marks.prefix}{prefix}{marks.middle}{middle}", "spm"
    else:
        made, form = f"{marks.prefix}{prefix}{marks.suffix}{suffix}{marks.middle}{middle}", "psm"
    return made, index.n_lines, form, first, last - first


def fill_in_middle(docs: DataFrame, seed: int = 0, rate: int = 100, suffix_first: int = 50, marks: Marks = Marks(),
                   doc_id: str = "doc_id", text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` (or its columns ``keep``) with the example in ``example`` and
    ``n_lines``, ``form``, ``prefix_chars`` and ``middle_chars``.

    Seed and id decide about a row, so reruns agree and rows that repeat an id
    are cut at ranks drawn alike; rows without an id are drawn by the seed alone.
    A null text counts as empty.  Empty texts, and those that contain a mark,
    stay as they are (``plain``, without widths).  Columns of ``docs`` that bear
    one of the new names are replaced."""

    def compute(batch: pa.RecordBatch) -> list:
        ids = batch.column(doc_id).to_pylist()
        rows = [arrange(t or "", f"{seed}:{'' if i is None else i}", marks, rate, suffix_first)
                for i, t in zip(ids, batch.column(text).to_pylist())]
        return [list(column) for column in zip(*rows)]

    return with_columns(docs, text, "example string, n_lines long, form string, prefix_chars long, middle_chars long", compute, (doc_id,), keep)


def restored(example: Column, form: Column, marks: Marks = Marks()) -> Column:
    """The text that an example was made of."""
    pattern = "|".join(re.escape(mark) for mark in marks.all())
    return F.when(form == "plain", example).otherwise(bind(F.split(example, pattern), lambda part: F.when(
        form == "psm", F.concat(part[1], part[3], part[2])).otherwise(F.concat(part[2], part[3], part[1]))))
