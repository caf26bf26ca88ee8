"""Words of Arrow text columns as numpy arrays, without a Python object per word."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from filingkit.session import ship_package

# Text bytes that one numpy pass takes, with some 60 times as much memory; a
# longer text is a pass of its own.
PASS_BYTES = 1024 * 1024


# Stands for every byte between words; it occurs in no UTF-8 text.
GAP = 255


def _letters(separators: bytes) -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[np.frombuffer(separators, np.uint8)] = GAP
    return table


# Byte -> lower-cased byte, or GAP.
SPACED = _letters(b" \t\n\x0b\x0c\r")
LINES = _letters(b"\n")
ALPHANUMERIC = _letters(bytes(b for b in range(128) if not (48 <= b < 58 or 65 <= b < 91 or 97 <= b < 123)))


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that every bit depends on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, PASS_BYTES + 1), base % 2**64, np.uint64)
        steps[0] = 1
        have = np.cumprod(steps)
        if n <= 2 * PASS_BYTES:
            _POWERS[base] = have
    return have


@dataclass
class Words:
    """Words in text order; ``data`` holds the lower-cased bytes of all texts."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    first: np.ndarray  # index of each text's first word, and the number of words at the end
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        if not len(self.start):
            return np.zeros(0, np.uint64)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[self.data] * _powers(_BASE, len(self.data))[:len(self.data)], out=sums[1:])
        back = _powers(pow(_BASE, -1, 2**64), len(self.data))
        return mix((sums[self.end] - sums[self.start]) * back[self.start])

    def text(self, i: int) -> bytes:
        return self.data[self.start[i]:self.end[i]].tobytes()

    def texts(self, chosen: np.ndarray) -> pa.Array:
        """The bytes of the chosen words as a binary column."""
        sizes = self.end[chosen] - self.start[chosen]
        ends = np.cumsum(sizes)
        at = np.arange(sizes.sum()) + np.repeat(self.start[chosen] - ends + sizes, sizes)
        offsets = np.concatenate(([0], ends)).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(chosen), [None, pa.py_buffer(offsets), pa.py_buffer(self.data[at])])


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and where each row begins; null is empty."""
    column = column.cast(pa.string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int32)
    whole = column.buffers()[2] if len(column) else None
    data = np.frombuffer(whole, np.uint8)[offsets[0]:offsets[-1]] if whole is not None and whole.size else np.zeros(0, np.uint8)
    return data, (offsets - offsets[0]).astype(np.int64)


def find_words(column: pa.Array, letters: np.ndarray = SPACED) -> Words:
    raw, offsets = utf8(column)
    data = letters[raw]
    inside = data != GAP
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    start = np.flatnonzero(inside & (edge[:-1] | np.concatenate(([True], ~inside[:-1]))[:len(data)]))
    end = np.flatnonzero(inside & (edge[1:] | np.concatenate((~inside[1:], [True]))[:len(data)])) + 1
    first = np.searchsorted(start, offsets)
    return Words(data, start, end, np.repeat(np.arange(len(column)), np.diff(first)), first, offsets)


def windows(hashes: np.ndarray, row: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words of one text, and where each begins."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    at = np.flatnonzero(row[:n] == row[size - 1:])
    total = np.zeros(n, np.uint64)
    for j in range(size):
        total = total * np.uint64(_BASE) + hashes[j:j + n]
    return mix(total[at]), at


def passes(batches: Iterator[pa.RecordBatch], text: str, size: int = PASS_BYTES) -> Iterator[pa.RecordBatch]:
    """Arrow batches cut so that each holds about ``size`` bytes of text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = utf8(batch.column(text))
        begin = 0
        while begin < batch.num_rows:
            end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + size, "right")) - 1)
            yield batch.slice(begin, end - begin)
            begin = end


def with_columns(df: DataFrame, text: str, fields: str, compute: Callable[[pa.RecordBatch], list],
                 reads: tuple[str, ...] = (), keep: list[str] | None = None) -> DataFrame:
    """``df`` (or its columns ``keep``) and the columns of ``fields`` (DDL) that
    ``compute`` makes from each batch.  Columns of ``df`` that bear one of those
    names are replaced; ``compute`` sees the old ones named in ``reads``."""
    ship_package(df.sparkSession)
    new = T.StructType.fromDDL(fields)
    names = {f.name.lower() for f in new}
    out = [c for c in (df.columns if keep is None else keep) if c.lower() not in names]
    given = df.select(*(f"`{c}`" for c in dict.fromkeys([*out, text, *reads])))
    schema = T.StructType([given.schema[c] for c in out] + list(new))
    types = [to_arrow_type(f.dataType) for f in new]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in passes(batches, text):
            made = compute(batch)
            made = [x if isinstance(x, pa.Array) else pa.array(x, t) for x, t in zip(made, types)]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in out] + made, names=schema.names)

    return given.mapInArrow(run, schema)
