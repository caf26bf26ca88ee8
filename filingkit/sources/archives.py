"""Filing archives: unzip and parse instance documents on the executors.

Spark has no ZIP codec and its XML functions need a fixed schema, which custom
facts (open-ended tag names) do not have.  So one Arrow-batched Python pass per
archive row opens the ZIP, picks the instance member and flattens it with
expat into arrays of element and context records.  Each output row holds one
whole archive, so every per-filing rule downstream (cover page, context
look-up, value typing) is a column expression on that row and needs no
shuffle.  The pass emits data only; the rules live in ``operators.facts``.
"""

from __future__ import annotations

import io
import re
import zipfile
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Member names that are not instances: the schema and the four linkbases
# (suffixes compared case-sensitively, as the feed lists them).
EXCLUDED_MEMBER_SUFFIXES = ("xsd", "_cal.xml", "_def.xml", "_lab.xml", "_pre.xml")

NOT_A_ZIP = "not a zip"
NO_INSTANCE = "no instance"
BAD_XML = "bad xml"

# Local names of the period parts inside a context.
_DATE_PARTS = {"startdate": 0, "enddate": 1, "instant": 2}
# Local names of the dimension members inside a context.
_DIMENSION_PARTS = ("explicitmember", "typedmember")

ELEMENT_TYPE = T.StructType([
    T.StructField("pos", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("context_ref", T.StringType()),
    T.StructField("decimals", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("in_context", T.StringType()),
    T.StructField("unit", T.StringType()),
])

CONTEXT_TYPE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("end_date", T.StringType()),
    T.StructField("instant", T.StringType()),
    T.StructField("segmented", T.BooleanType()),  # for a part of the company or a scenario
    T.StructField("dimensions", T.ArrayType(T.StringType())),  # "axis=member", in document order
])

MEMBER_TYPE = T.StructType([
    T.StructField("member_pos", T.IntegerType()),
    T.StructField("member_name", T.StringType()),
    T.StructField("size", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

ARCHIVE_KEYS = ["filing_id", "stored_at", "year", "month", "cik"]

_KEY_FIELDS = [
    T.StructField("filing_id", T.StringType()),
    T.StructField("stored_at", T.TimestampType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("cik", T.StringType()),
]

MEMBERS_SCHEMA = T.StructType(_KEY_FIELDS + [
    T.StructField("error", T.StringType()),
    T.StructField("members", T.ArrayType(MEMBER_TYPE)),
])

INSTANCE_SCHEMA = T.StructType(_KEY_FIELDS + [
    T.StructField("error", T.StringType()),
    T.StructField("member_pos", T.IntegerType()),
    T.StructField("member_name", T.StringType()),
    T.StructField("elements", T.ArrayType(ELEMENT_TYPE)),
    T.StructField("contexts", T.ArrayType(CONTEXT_TYPE)),
])


class _Rejected(Exception):
    pass


def is_candidate(name: str, require_xml: bool = False) -> bool:
    if name.endswith(EXCLUDED_MEMBER_SUFFIXES):
        return False
    return name.endswith(".xml") if require_xml else True


class ScannedXml:
    """Element and context records of one document, as parallel columns."""

    __slots__ = ("names", "texts", "refs", "decimals", "ids", "in_context", "units", "contexts")

    def __init__(self):
        self.names: list[str] = []
        self.texts: list = []
        self.refs: list = []
        self.decimals: list = []
        self.ids: list = []
        self.in_context: list = []
        self.units: list = []
        self.contexts: list[dict] = []

    def element_dicts(self) -> list[dict]:
        return [{"pos": i + 1, "name": n, "text": t, "context_ref": r, "decimals": d, "id": k, "in_context": c, "unit": u}
                for i, (n, t, r, d, k, c, u) in enumerate(zip(self.names, self.texts, self.refs, self.decimals,
                                                            self.ids, self.in_context, self.units))]


def scan_xml_columns(data) -> ScannedXml:
    """Flatten one XML document into parallel element columns and context
    records.  Names keep their prefix as written and are lower-cased; text is
    given to elements without child elements and to elements with a
    contextRef.  Raises on malformed documents and on entity declarations."""
    out = ScannedXml()
    names, texts, refs, decs, ids, in_ctx = out.names, out.texts, out.refs, out.decimals, out.ids, out.in_context
    units, contexts = out.units, out.contexts
    chunks: list[str] = []
    stack: list[list] = []      # [element index, first chunk, has child, local name]
    open_contexts: list[dict] = []
    open_members: list[tuple] = []  # (dimensions of the context, place, axis)

    def start(name, attrs):
        ref = dec = ident = unit = None
        for j in range(0, len(attrs), 2):
            low = attrs[j].lower()
            if low == "contextref":
                ref = attrs[j + 1]
            elif low == "decimals":
                dec = attrs[j + 1]
            elif low == "id":
                ident = attrs[j + 1]
            elif low == "unitref":
                unit = attrs[j + 1]
        local = name.rpartition(":")[2].lower()
        idx = len(names)
        names.append(name.lower())
        texts.append(None)
        refs.append(ref)
        decs.append(dec)
        ids.append(ident)
        units.append(unit)
        in_ctx.append(open_contexts[-1]["id"] if open_contexts else None)
        if stack:
            stack[-1][2] = True
        stack.append([idx, len(chunks), False, local])
        if local in ("segment", "scenario"):
            for ctx in open_contexts:
                ctx["segmented"] = True
        if local in _DIMENSION_PARTS and open_contexts:
            axis = next((attrs[j + 1] for j in range(0, len(attrs), 2) if attrs[j].lower() == "dimension"), "")
            members = open_contexts[-1]["dimensions"]
            open_members.append((members, len(members), axis))
            members.append(None)
        if local == "context":
            ctx = {"id": ident, "pos": idx + 1, "start_date": None, "end_date": None, "instant": None,
                   "segmented": False, "dimensions": [], "_seen": [False, False, False]}
            open_contexts.append(ctx)
            if ident is not None:
                contexts.append(ctx)

    def end(_name):
        idx, first, has_child, local = stack.pop()
        wants_text = not has_child or refs[idx] is not None
        if wants_text or local in _DATE_PARTS:
            text = "".join(chunks[first:])
            if wants_text:
                texts[idx] = text
            if local in _DATE_PARTS and open_contexts:
                ctx = open_contexts[-1]
                slot = _DATE_PARTS[local]
                if not ctx["_seen"][slot]:
                    ctx["_seen"][slot] = True
                    ctx[("start_date", "end_date", "instant")[slot]] = text.strip()
        if local in _DIMENSION_PARTS and open_contexts:
            members, place, axis = open_members.pop()
            members[place] = f"{axis}={''.join(chunks[first:]).strip()}"
        if local == "context" and open_contexts:
            open_contexts.pop()
        if not stack:
            chunks.clear()

    def reject_entities(*_args):
        raise _Rejected("entity declarations are not accepted")

    parser = expat.ParserCreate()
    parser.buffer_text = True
    parser.ordered_attributes = True
    parser.StartElementHandler = start
    parser.EndElementHandler = end
    parser.CharacterDataHandler = chunks.append
    parser.EntityDeclHandler = reject_entities
    if isinstance(data, (bytes, bytearray, memoryview)):
        parser.Parse(data, True)
    else:
        parser.ParseFile(data)
    for ctx in contexts:
        del ctx["_seen"]
    return out


def _scan_member(zf: zipfile.ZipFile, info: zipfile.ZipInfo, member) -> ScannedXml:
    """Scans a member in chunks.  The parser knows no multi-byte encodings but
    Unicode ones; a document that declares another is decoded first."""
    try:
        return scan_xml_columns(member)
    except ValueError:
        raw = zf.read(info)
        declared = re.match(rb"""\s*<\?xml[^>]*?encoding\s*=\s*["']([A-Za-z0-9._:-]+)["'][^>]*\?>""", raw)
        try:
            text = raw[declared.end():].decode(declared[1].decode())
        except (AttributeError, LookupError, UnicodeDecodeError) as error:
            raise _Rejected("undecodable text") from error
        return scan_xml_columns(text.encode())


def scan_xml(data: bytes):
    """(elements, contexts) of one document as lists of dicts."""
    scanned = scan_xml_columns(data)
    return scanned.element_dicts(), scanned.contexts


def _open_zip(content):
    zf = zipfile.ZipFile(io.BytesIO(content))
    return zf, zf.infolist()


def _keys(batch: pa.RecordBatch) -> dict:
    return {name: batch.column(name) for name in ARCHIVE_KEYS}


def _element_lists(docs: list) -> pa.Array:
    """One list<struct> Arrow array for a batch of scanned documents (None
    for archives without a readable instance), built column by column."""
    offsets, valid = [0], []
    cols = {"pos": [], "name": [], "text": [], "context_ref": [], "decimals": [], "id": [], "in_context": [], "unit": []}
    for doc in docs:
        if doc is None:
            offsets.append(offsets[-1])
            valid.append(False)
            continue
        n = len(doc.names)
        cols["pos"].extend(range(1, n + 1))
        cols["name"].extend(doc.names)
        cols["text"].extend(doc.texts)
        cols["context_ref"].extend(doc.refs)
        cols["decimals"].extend(doc.decimals)
        cols["id"].extend(doc.ids)
        cols["in_context"].extend(doc.in_context)
        cols["unit"].extend(doc.units)
        offsets.append(offsets[-1] + n)
        valid.append(True)
    fields = [pa.array(cols["pos"], pa.int32())] + [
        pa.array(cols[k], pa.string()) for k in ("name", "text", "context_ref", "decimals", "id", "in_context", "unit")]
    values = pa.StructArray.from_arrays(fields, fields=list(_ELEMENT_PA))
    mask = pa.array([not v for v in valid], pa.bool_())
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values, type=pa.list_(_ELEMENT_PA), mask=mask)


def _instances(batches, require_xml: bool):
    from filingkit.session import OUTPUT_BATCH_BYTES, OUTPUT_BATCH_ROWS
    for batch in batches:
        schema = _out_schema(batch, _INSTANCE_FIELDS)
        contents = batch.column("content")
        start = 0
        errors, positions, names, docs, contexts = [], [], [], [], []
        budget = 0

        def flush(end):
            arrays = [batch.column(k).slice(start, end - start) for k in ARCHIVE_KEYS] + [
                pa.array(errors, pa.string()), pa.array(positions, pa.int32()), pa.array(names, pa.string()),
                _element_lists(docs), pa.array(contexts, type=pa.list_(_CONTEXT_PA))]
            return pa.RecordBatch.from_arrays(arrays, schema=schema)

        for idx, content in enumerate(contents):
            error = pos = name = doc = None
            try:
                zf, infos = _open_zip(content.as_py())
                chosen = next(((i, info) for i, info in enumerate(infos, 1) if is_candidate(info.filename, require_xml)), None)
                if chosen is None:
                    error = NO_INSTANCE
                else:
                    pos, info = chosen
                    name = info.filename
            except Exception:
                error, pos, name = NOT_A_ZIP, None, None
            if error is None:
                # the member is inflated and parsed in chunks, never held whole
                try:
                    with zf.open(info) as member:
                        doc = _scan_member(zf, info, member)
                except (expat.ExpatError, _Rejected):
                    error, doc = BAD_XML, None
                except Exception:
                    # inflating failed (bad checksum, cut-off data, unsupported method)
                    error, pos, name, doc = NOT_A_ZIP, None, None, None
            errors.append(error)
            positions.append(pos)
            names.append(name)
            docs.append(doc)
            contexts.append(doc.contexts if doc is not None else None)
            budget += info.file_size if doc is not None else 0
            if budget >= OUTPUT_BATCH_BYTES or len(docs) >= OUTPUT_BATCH_ROWS:
                yield flush(idx + 1)
                start = idx + 1
                errors, positions, names, docs, contexts = [], [], [], [], []
                budget = 0
        if docs:
            yield flush(len(contents))


def _members(batches, with_content: bool):
    from filingkit.session import OUTPUT_BATCH_BYTES, OUTPUT_BATCH_ROWS
    for batch in batches:
        schema = _out_schema(batch, _MEMBERS_FIELDS)
        start, budget = 0, 0
        errors, members = [], []

        def flush(end):
            arrays = [batch.column(k).slice(start, end - start) for k in ARCHIVE_KEYS] + [
                pa.array(errors, type=pa.string()), pa.array(members, type=schema.field("members").type)]
            return pa.RecordBatch.from_arrays(arrays, schema=schema)

        contents = batch.column("content")
        for idx, content in enumerate(contents):
            try:
                zf, infos = _open_zip(content.as_py())
                chosen = next((info for info in infos if is_candidate(info.filename, False)), None)
                if not with_content and chosen is not None:
                    with zf.open(chosen) as member:  # a damaged instance fails here
                        while member.read(1 << 20):
                            pass
                rows = []
                for i, info in enumerate(infos, 1):
                    data = zf.read(info) if with_content else None
                    rows.append({"member_pos": i, "member_name": info.filename,
                                 "size": len(data) if data is not None else info.file_size, "content": data})
                    budget += len(data) if data is not None else 0
                errors.append(None)
                members.append(rows)
            except Exception:
                errors.append(NOT_A_ZIP)
                members.append(None)
            if budget >= OUTPUT_BATCH_BYTES or len(members) >= OUTPUT_BATCH_ROWS:
                yield flush(idx + 1)
                start, budget = idx + 1, 0
                errors, members = [], []
        if members:
            yield flush(len(contents))


_ELEMENT_PA = pa.struct([("pos", pa.int32()), ("name", pa.string()), ("text", pa.string()),
                         ("context_ref", pa.string()), ("decimals", pa.string()), ("id", pa.string()),
                         ("in_context", pa.string()), ("unit", pa.string())])
_CONTEXT_PA = pa.struct([("id", pa.string()), ("pos", pa.int32()), ("start_date", pa.string()),
                         ("end_date", pa.string()), ("instant", pa.string()), ("segmented", pa.bool_()),
                         ("dimensions", pa.list_(pa.string()))])
_MEMBER_PA = pa.struct([("member_pos", pa.int32()), ("member_name", pa.string()), ("size", pa.int64()),
                        ("content", pa.binary())])
_INSTANCE_FIELDS = [("error", pa.string()), ("member_pos", pa.int32()), ("member_name", pa.string()),
                    ("elements", pa.list_(_ELEMENT_PA)), ("contexts", pa.list_(_CONTEXT_PA))]
_MEMBERS_FIELDS = [("error", pa.string()), ("members", pa.list_(_MEMBER_PA))]


def _out_schema(batch: pa.RecordBatch, fields) -> pa.Schema:
    return pa.schema([batch.schema.field(k) for k in ARCHIVE_KEYS] + [pa.field(n, t) for n, t in fields])


def _archive_input(archives: DataFrame) -> DataFrame:
    from filingkit.session import ship_package
    ship_package(archives.sparkSession)
    return archives.select(*ARCHIVE_KEYS, "content")


def parse_instances(archives: DataFrame, require_xml: bool = False) -> DataFrame:
    """One row per archive row: the chosen instance member and its element
    and context records, or an error ('not a zip', 'no instance', 'bad xml')."""
    return _archive_input(archives).mapInArrow(lambda it: _instances(it, require_xml), INSTANCE_SCHEMA)


def archive_members(archives: DataFrame, with_content: bool = True) -> DataFrame:
    """One row per archive row with its members in central-directory order.

    Without ``with_content`` only names and sizes are returned, and only the
    instance is checked against its checksum: an archive counts as readable
    here exactly when facts can be extracted from it."""
    return _archive_input(archives).mapInArrow(lambda it: _members(it, with_content), MEMBERS_SCHEMA)


def latest_per_filing(df: DataFrame) -> DataFrame:
    """Keep, per filing_id, the row with the latest ``stored_at``.

    An aggregate (``max_by``), not a window: copies of one filing are reduced
    inside each task before the shuffle, so a filing stored very many times
    never lands whole in one task."""
    from filingkit.operators.latest import latest_by
    return latest_by(df, ["filing_id"], "stored_at")


def latest_archives(archives: DataFrame) -> DataFrame:
    """The latest stored row of every filing, chosen before parsing.

    Used where the parsed output is larger than the archives themselves
    (inflated members, every element): shuffling the compressed bytes once
    is then cheaper than shuffling what they expand to.  Where the output is
    small (facts, cover pages, contexts, listings) the choice is made after
    parsing instead (``latest_per_filing``), so archive bytes never move."""
    return latest_per_filing(archives.select(*ARCHIVE_KEYS, "content"))


def unpack_archives(archives: DataFrame) -> DataFrame:
    """Members of the latest archive of every filing, one row each, with
    their uncompressed bytes; unreadable archives give one error row."""
    per_archive = archive_members(latest_archives(archives), with_content=True)
    m = F.col("m")
    return per_archive.select("filing_id", "error", F.explode_outer("members").alias("m")).select(
        "filing_id", m["member_pos"].alias("member_pos"), m["member_name"].alias("member_name"),
        m["size"].alias("size"), m["content"].alias("content"), "error")
