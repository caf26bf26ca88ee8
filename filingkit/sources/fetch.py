"""Download a column of URLs on the executors.

Each URL gets up to ``attempts`` requests (one request per attempt) with a
socket timeout; the outcome is reported per row (``content``, ``n_attempts``,
``error``) and never fails the job.  ``file://`` URLs work like any other, and
an ``opener(url, timeout) -> bytes`` can be injected (tests, signed clients).
Rows are spread over ``partitions`` tasks, and each task keeps up to ``at_once``
downloads running, so one slow answer holds up no other.  Between two requests
to one host a run leaves at least ``host_interval_s`` on average.
"""

from __future__ import annotations

import threading
import time
import urllib.request
from collections import deque
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

USER_AGENT = "filingkit/0.1 (bulk filing mirror)"


def default_opener(url: str, timeout: float) -> bytes:
    req = urllib.request.Request(url, headers={"User-Agent": USER_AGENT})
    with urllib.request.urlopen(req, timeout=timeout) as resp:
        return resp.read()


class HostPace:
    """Spaces out the requests that one task sends to each host."""

    def __init__(self, interval_s: float):
        self.interval_s = interval_s
        self._next: dict[str, float] = {}
        self._lock = threading.Lock()

    def wait(self, url: str) -> None:
        """Returns when it is this request's turn."""
        host = urlsplit(url).netloc
        if not self.interval_s or not host:
            return
        with self._lock:
            turn = max(time.monotonic(), self._next.get(host, 0.0))
            self._next[host] = turn + self.interval_s
        time.sleep(max(0.0, turn - time.monotonic()))


def fetch_one(url, attempts: int, timeout_s: float, opener, pause_s: float = 0.0, pace: HostPace | None = None):
    if url is None:
        return None, 0, "no url"
    error = None
    for n in range(1, attempts + 1):
        try:
            if pace:
                pace.wait(url)
            return opener(url, timeout_s), n, None
        except Exception as exc:
            error = f"{type(exc).__name__}: {exc}"
            if pause_s and n < attempts:
                time.sleep(pause_s * n)
    return None, attempts, error


def in_order(items: list, work, at_once: int):
    """``work(item)`` of each item, in order, with up to ``at_once`` under way."""
    with ThreadPoolExecutor(at_once) as pool:
        running: deque = deque()
        for item in items:
            if len(running) == at_once:
                yield running.popleft().result()
            running.append(pool.submit(work, item))
        while running:
            yield running.popleft().result()


def fetch_urls(df: DataFrame, url_col: str, attempts: int = 3, timeout_s: float = 10.0, opener=None,
               partitions: int | None = None, pause_s: float = 0.0, at_once: int = 8, host_interval_s: float = 0.0) -> DataFrame:
    """``df`` plus ``content`` (binary), ``n_attempts`` and ``error``.

    ``opener`` is called from several threads.  A task holds at most ``at_once``
    documents besides those of its output batch.  Every task keeps its share of
    ``host_interval_s``: as if each of the ``partitions`` were asking all the time."""
    from filingkit.session import ship_package
    spark = df.sparkSession
    ship_package(spark)
    opener = opener or default_opener
    partitions = partitions or spark.sparkContext.defaultParallelism
    fields = df.schema.fields
    out_schema = T.StructType([*fields, T.StructField("content", T.BinaryType()),
                               T.StructField("n_attempts", T.IntegerType()), T.StructField("error", T.StringType())])

    def run(batches):
        from filingkit.session import OUTPUT_BATCH_BYTES, OUTPUT_BATCH_ROWS
        names = [f.name for f in out_schema.fields]
        pace = HostPace(host_interval_s * partitions)
        for batch in batches:
            urls = batch.column(url_col).to_pylist()
            start, budget = 0, 0
            contents, tries, errors = [], [], []
            for idx, (c, n, e) in enumerate(in_order(urls, lambda url: fetch_one(url, attempts, timeout_s, opener, pause_s, pace), at_once)):
                contents.append(c)
                tries.append(n)
                errors.append(e)
                budget += len(c) if c is not None else 0
                if budget >= OUTPUT_BATCH_BYTES or len(contents) >= OUTPUT_BATCH_ROWS or idx == len(urls) - 1:
                    part = batch.slice(start, idx + 1 - start)
                    yield pa.RecordBatch.from_arrays(
                        list(part.columns) + [pa.array(contents, pa.binary()), pa.array(tries, pa.int32()),
                                              pa.array(errors, pa.string())], names=names)
                    start, budget = idx + 1, 0
                    contents, tries, errors = [], [], []

    return df.repartition(partitions).mapInArrow(run, out_schema)


def rewrite_prefix(col, prefix_map: dict[str, str]):
    """Map URL prefixes (e.g. a remote host to a local mirror of it)."""
    out = col
    for old, new in prefix_map.items():
        out = F.when(out.startswith(old), F.concat(F.lit(new), out.substr(len(old) + 1, 1 << 30))).otherwise(out)
    return out
