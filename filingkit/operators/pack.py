"""Pack fetched loose files into one ZIP archive per legacy filing.

Members are grouped by filing (``applyInArrow``), sorted by their listed
position and stored deflated under their base names with a fixed timestamp,
so a rerun produces the same bytes.  A filing is packed only when every one
of its members was fetched; otherwise it gets an error and no archive, so an
incomplete archive is never stored.
"""

from __future__ import annotations

import io
import zipfile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

FIXED_TIME = (1980, 1, 1, 0, 0, 0)

PACKED_SCHEMA = T.StructType([
    T.StructField("filing_id", T.StringType()),
    T.StructField("n_members", T.IntegerType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("error", T.StringType()),
])


def pack_members(members):
    """(name, bytes) pairs, already ordered, to deterministic ZIP bytes."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, data in members:
            info = zipfile.ZipInfo(name, date_time=FIXED_TIME)
            info.compress_type = zipfile.ZIP_DEFLATED
            info.external_attr = 0o644 << 16
            zf.writestr(info, data)
    return buf.getvalue()


def _pack_group(table: pa.Table) -> pa.Table:
    rows = sorted(table.to_pylist(), key=lambda r: r["member_pos"])
    fid = rows[0]["filing_id"]
    failed = [r["member_name"] for r in rows if r["content"] is None]
    if failed:
        return pa.table({"filing_id": [fid], "n_members": [len(rows)], "content": pa.array([None], pa.binary()),
                         "error": [f"missing members: {', '.join(failed)}"]},
                        schema=pa.schema([("filing_id", pa.string()), ("n_members", pa.int32()),
                                          ("content", pa.binary()), ("error", pa.string())]))
    data = pack_members([(r["member_name"], r["content"]) for r in rows])
    return pa.table({"filing_id": [fid], "n_members": [len(rows)], "content": [data], "error": [None]},
                    schema=pa.schema([("filing_id", pa.string()), ("n_members", pa.int32()),
                                      ("content", pa.binary()), ("error", pa.string())]))


def pack_archives(members: DataFrame) -> DataFrame:
    """``members``: filing_id, member_pos, member_name, content (NULL when the
    fetch failed).  One row per filing with its ZIP or an error."""
    from filingkit.session import ship_package
    ship_package(members.sparkSession)
    cols = members.select("filing_id", "member_pos", "member_name", "content")
    return cols.groupBy("filing_id").applyInArrow(_pack_group, PACKED_SCHEMA)
