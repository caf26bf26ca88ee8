"""The mirror as a folder tree: ``root/YYYY/MM/<filing_id>`` files.

Files are written by the executors, each under a hidden temporary name in its
target folder and then renamed, so a reader never sees a partial file and a
rerun (or a retried task) skips every file that already exists.  The root must
be a folder every executor can reach (a shared mount).  The executors also list
it, month by month, and read it back: a mirror has millions of small files,
too many to go through the driver or to be planned one by one.
"""

from __future__ import annotations

import os
import re
import uuid

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WRITE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("n_bytes", T.LongType()),
    T.StructField("written", T.BooleanType()),
])


def _plain(path: str) -> str:
    for prefix in ("file://", "file:"):
        if path.startswith(prefix):
            return path[len(prefix):]
    if "://" in path:
        raise ValueError(f"the files layout needs a mounted folder, not {path}; use the table layout there")
    return path


def _write_batches(batches, root: str):
    """Writes each batch under temporary names, waits once until all of it is on
    disk, and only then gives the files their names."""
    for batch in batches:
        contents = batch.column("content")
        keys = zip(*(batch.column(k).to_pylist() for k in ("year", "month", "filing_id")))
        paths = [f"{int(year):04d}/{int(month):02d}/{name}" for year, month, name in keys]
        written = [False] * len(paths)
        for folder in {os.path.dirname(path) for path in paths}:
            os.makedirs(os.path.join(root, folder), exist_ok=True)
        waiting = {}
        try:
            for i, path in enumerate(paths):
                target = os.path.join(root, path)
                if not os.path.exists(target):
                    folder, name = os.path.split(target)
                    waiting[i] = os.path.join(folder, f".{name}.{uuid.uuid4().hex}.tmp")
                    with open(waiting[i], "wb") as fh:
                        fh.write(contents[i].as_buffer())
            if waiting:
                os.sync()
            for i in list(waiting):
                target = os.path.join(root, paths[i])
                if not os.path.exists(target):
                    os.replace(waiting.pop(i), target)
                    written[i] = True
        finally:
            for unused in waiting.values():
                if os.path.exists(unused):
                    os.unlink(unused)
        yield pa.RecordBatch.from_arrays(
            [pa.array(paths, pa.string()), pc.binary_length(contents).cast(pa.int64()), pa.array(written, pa.bool_())],
            names=["path", "n_bytes", "written"])


def write_mirror_files(archives: DataFrame, root: str) -> int:
    """Write (year, month, filing_id, content) rows as files; returns the
    number of files written by this run (existing files are skipped)."""
    from filingkit.session import ship_package
    spark = archives.sparkSession
    ship_package(spark)
    plain_root = os.path.abspath(_plain(root))
    os.makedirs(plain_root, exist_ok=True)
    out = archives.select("year", "month", "filing_id", "content").mapInArrow(
        lambda it: _write_batches(it, plain_root), WRITE_SCHEMA)
    return int(out.agg(F.count(F.when(F.col("written"), 1))).first()[0])


def _month_folders(root: str) -> list[str]:
    """The folders ``YYYY/MM`` under the root, those with other names left out."""
    def numbered(folder: str) -> list[str]:
        return [e.name for e in os.scandir(folder) if re.fullmatch("[0-9]+", e.name) and e.is_dir()]

    return [f"{year}/{month}" for year in numbered(root) for month in numbered(os.path.join(root, year))]


def _list_batches(batches, root: str):
    from filingkit.session import OUTPUT_BATCH_ROWS

    def listed(rows: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(rows, schema=pa.schema([
            ("path", pa.string()), ("year", pa.int32()), ("month", pa.int32()), ("filing_id", pa.string()), ("n_bytes", pa.int64())]))

    for batch in batches:
        for folder in batch.column("folder").to_pylist():
            year, month = map(int, folder.split("/"))
            rows = []
            with os.scandir(os.path.join(root, folder)) as entries:
                for entry in entries:
                    if entry.name.startswith((".", "_")) or not entry.is_file():
                        continue
                    rows.append({"path": f"{folder}/{entry.name}", "year": year, "month": month,
                                 "filing_id": entry.name, "n_bytes": entry.stat().st_size})
                    if len(rows) == OUTPUT_BATCH_ROWS:
                        yield listed(rows)
                        rows = []
            yield listed(rows)


def _read_batches(batches, root: str):
    from filingkit.session import OUTPUT_BATCH_BYTES
    for batch in batches:
        contents, start, held = [], 0, 0
        for end, path in enumerate(batch.column("path").to_pylist(), 1):
            with open(os.path.join(root, path), "rb") as fh:
                contents.append(fh.read())
            held += len(contents[-1])
            if held >= OUTPUT_BATCH_BYTES or end == batch.num_rows:
                part = batch.slice(start, end - start)
                sizes = pa.array([len(c) for c in contents], pa.int64())
                yield pa.RecordBatch.from_arrays([*(part.column(k) for k in ("year", "month", "filing_id")), pa.array(contents, pa.binary()), sizes],
                                                 names=["year", "month", "filing_id", "content", "n_bytes"])
                contents, start, held = [], end, 0


def list_mirror_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per file at depth YYYY/MM/name with numeric folders; hidden files are left out."""
    from filingkit.session import ship_package
    ship_package(spark)
    plain_root = os.path.abspath(_plain(root))
    folders = spark.createDataFrame(pa.table({"folder": pa.array(_month_folders(plain_root), pa.string())}))
    return folders.repartition(spark.sparkContext.defaultParallelism).mapInArrow(lambda it: _list_batches(it, plain_root), "path string, year int, month int, filing_id string, n_bytes bigint")


def read_mirror_files(spark: SparkSession, root: str) -> DataFrame:
    """The files that ``list_mirror_files`` lists, with their bytes.  They are
    dealt evenly over the tasks, however many one month has."""
    plain_root = os.path.abspath(_plain(root))
    files = list_mirror_files(spark, root).repartition(4 * spark.sparkContext.defaultParallelism)
    return files.mapInArrow(lambda it: _read_batches(it, plain_root), "year int, month int, filing_id string, content binary, n_bytes bigint")


MIRROR_TABLE_COLUMNS = ["filing_id", "cik", "year", "month", "source_url", "stored_at", "content"]


def write_mirror_table(archives: DataFrame, path: str) -> None:
    """Append archives to the mirror kept as a Parquet table partitioned by
    feed year and month; the job commit makes each run's files appear at once."""
    archives.select(*MIRROR_TABLE_COLUMNS).write.mode("append").partitionBy("year", "month").parquet(path)


def read_mirror_table(spark: SparkSession, path: str) -> DataFrame:
    """The mirror table; filters on year and month prune partitions."""
    return spark.read.parquet(path).select(*MIRROR_TABLE_COLUMNS)
