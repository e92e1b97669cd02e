"""Convert legacy web archives (ARC) to WARC files.

An ARC file opens with a version block that fixes the fields of the header
line before each record; both versions end that line with the record's length.
A record holds an HTTP response.  Its WARC counterpart needs what ARC lacks: an
identifier, an ISO date, a record type and a payload digest.  Payloads that
occur again are written once, in the latest capture; the others become
``revisit`` records that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopvalue.session import checkpoint, ship_package

MIN_REVISIT_BYTES = 1000
RECORDS_PER_ARCHIVE = 1000
_FIELDS = {
    "1": ["url", "ip", "date", "mime", "length"],
    "2": ["url", "ip", "date", "mime", "status", "checksum", "location", "offset", "file", "length"],
}
_HEADER = re.compile(rb"(?<=\n)[a-z][a-z0-9+.-]*:[^ \n]* [^ \n]* [0-9]{4,14} [^\n]* [0-9]+\r?\n")
_NO_RECORD = gzip.compress(b"", mtime=0).decode("latin-1")
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_SOURCE = "url string, ip string, date string, mime string, head binary, payload binary, digest string, position long, file_name string, damage string"
_RECORD = (
    "record_type string, record_id string, date string, url string, head string, "
    "payload binary, payload_bytes long, payload_digest string, refers_to string"
)


def unpacked(content: bytes) -> bytes:
    """An archive as it was before gzip, of one stream or one for each record; as much as can be read."""
    if content[:2] != b"\x1f\x8b":
        return content
    out, packed = io.BytesIO(), gzip.GzipFile(fileobj=io.BytesIO(content))
    try:
        while part := packed.read1(1 << 20):
            out.write(part)
    except (EOFError, OSError, zlib.error):  # cut off or damaged: what came before counts
        pass
    return out.getvalue()


def parse_arc(content: bytes, skip_damaged: bool = False) -> Iterator[dict]:
    """The records of one ARC file, without its version block.

    Raises ``ValueError`` where a header line or a declared length doesn't fit,
    or, with ``skip_damaged``, gives the reason as ``damage`` in place of a
    record and goes on at the next header line.
    """
    at, fields = 0, None
    while at < len(content):
        try:
            for record, at, fields in _records_from(content, at, fields):
                yield record
            return
        except _Damage as damage:
            if not skip_damaged:
                raise
            yield {"position": damage.position, "damage": str(damage)}
            following = _HEADER.search(content, damage.position + 1)
            at, fields = following.start() if following else len(content), damage.fields


class _Damage(ValueError):
    """Where a record could not be read, and the header fields known by then."""

    def __init__(self, reason: str, position: int, fields: list[str] | None):
        super().__init__(reason)
        self.position, self.fields = position, fields


def _records_from(content: bytes, at: int, fields: list[str] | None) -> Iterator[tuple[dict, int, list[str]]]:
    """Each record from ``at`` on, where it ends, and the names of its header's fields."""
    while at < len(content):
        if content[at : at + 1] == b"\n":  # records are set apart by line breaks
            at += 1
            continue
        end = content.find(b"\n", at)
        header = content[at : end if end >= 0 else len(content)].decode("utf-8", "replace").rstrip("\r").split(" ")
        start = end + 1
        if end < 0 or not header[-1].isdigit() or start + int(header[-1]) > len(content):
            raise _Damage(f"no valid ARC record at byte {at}", at, fields)
        body = content[start : start + int(header[-1])]
        if header[0].startswith("filedesc:"):
            version = body[:1].decode()
            if version not in _FIELDS:
                raise _Damage(f"unknown ARC version {version!r}", at, fields)
            fields = _FIELDS[version]
        elif fields is None or len(header) != len(fields):
            raise _Damage(f"ARC header at byte {at} has {len(header)} fields", at, fields)
        else:
            head, gap, payload = body.partition(b"\r\n\r\n")
            if not (gap and head.startswith(b"HTTP/")):
                head, payload = b"", body
            record = dict(zip(fields, header, strict=True)) | {"head": head, "payload": payload, "position": at}
            yield record, start + int(header[-1]), fields
        at = start + int(header[-1])


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [(n, pa.string()) for n in ("url", "ip", "date", "mime")]
        + [("head", pa.binary()), ("payload", pa.binary()), ("digest", pa.string()), ("position", pa.int64()), ("file_name", pa.string()), ("damage", pa.string())]
    )
    for batch in batches:
        for name, content in zip(batch.column("file_name").to_pylist(), batch.column("content"), strict=True):
            rows = [
                {k: r.get(k) for k in ("url", "ip", "date", "mime", "head", "payload", "position", "damage")}
                | {"digest": None if "damage" in r else hashlib.sha1(r["payload"]).hexdigest(), "file_name": name}
                for r in parse_arc(unpacked(content.as_py() or b""), skip_damaged=True)
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)


def _record_id(file_name: str, position: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{file_name}#{position}')}>"


def _iso(date: str) -> str:
    """ARC's ``YYYYMMDDhhmmss`` as WARC writes it; missing digits are the first of their kind."""
    full = date + "00000101000000"[len(date) :]
    return f"{full[:4]}-{full[4:6]}-{full[6:8]}T{full[8:10]}:{full[10:12]}:{full[12:14]}Z"


def format_record(row: dict) -> bytes:
    """One WARC record, without the two line breaks that end it."""
    original = row["original"] and (row["original"]["file_name"], row["original"]["position"])
    revisit = original and original != (row["file_name"], row["position"])
    block = (row["head"] + b"\r\n\r\n" if row["head"] else b"") + (b"" if revisit else row["payload"])
    kind = "http; msgtype=response" if row["head"] else "octet-stream"
    fields = {
        "WARC-Type": "revisit" if revisit else "response" if row["head"] else "resource",
        "WARC-Record-ID": _record_id(row["file_name"], row["position"]),
        "WARC-Date": _iso(row["date"]),
        "WARC-Target-URI": row["url"],
        "WARC-IP-Address": row["ip"],
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(row["digest"])).decode(),
        "WARC-Payload-Length": len(row["payload"]),
        "Content-Type": f"application/{kind}",
        "Content-Length": len(block),
    }
    if revisit:
        fields |= {"WARC-Profile": _REVISIT, "WARC-Refers-To": _record_id(*original), "WARC-Refers-To-Date": _iso(row["original"]["date"])}
    return "\r\n".join(["WARC/1.1", *(f"{k}: {v}" for k, v in fields.items()), "", ""]).encode() + block


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            records = [gzip.compress(format_record(row) + b"\r\n\r\n", 6, mtime=0) for row in batch.slice(start, 500).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], names=["record"])


def convert(arcs: DataFrame, path: str, min_revisit: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Write the records of ARC files (``file_name``, ``content``) as gzipped WARC files.

    ARC files may be gzipped themselves.  Each WARC record is compressed by
    itself, so a reader can start at any.  Records that can't be read are left
    out; the frame returned lists them when it is read: ``file_name``,
    ``position`` (in the unpacked file) and ``damage``, the reason.

    Payloads of at least ``min_revisit`` bytes that occur more than once are
    kept in the latest capture only (among equal dates, the last by file and
    position).  Empty and null contents hold no records.  File names must be
    unique, as record identifiers derive from them.
    """
    ship_package(arcs.sparkSession)
    parsed = arcs.select("file_name", "content").mapInArrow(_parse, _SOURCE)
    records = parsed.where("damage is null").drop("damage")
    place = F.struct("date", "file_name", "position")
    # only digests that repeat: payloads move to another task just where this table is large
    repeated = checkpoint(
        records.where(F.octet_length("payload") >= min_revisit)
        .groupBy("digest")
        .agg(F.max(place).alias("original"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    lines = records.join(repeated, "digest", "left").mapInArrow(_format, "record binary")
    writer = lines.select(F.col("record").cast("string")).write.option("maxRecordsPerFile", RECORDS_PER_ARCHIVE)
    # what Spark writes after each record is a gzip stream of its own, without content
    writer.option("encoding", "ISO-8859-1").option("lineSep", _NO_RECORD).text(path)
    return parsed.where("damage is not null").select("file_name", "position", "damage")


def parse_warc(content: bytes) -> Iterator[dict]:
    """The records of one uncompressed WARC file."""
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        version, *lines = content[at:end].decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        fields = dict(line.split(": ", 1) for line in lines)
        at = end + 4 + int(fields["Content-Length"])
        block = content[end + 4 : at]
        head, _, payload = block.partition(b"\r\n\r\n") if "http" in fields["Content-Type"] else (b"", b"", block)
        revisit = fields["WARC-Type"] == "revisit"
        yield {
            "record_type": fields["WARC-Type"],
            "record_id": fields["WARC-Record-ID"],
            "date": fields["WARC-Date"],
            "url": fields["WARC-Target-URI"],
            "head": head.decode("utf-8", "replace"),
            "payload": None if revisit else payload,
            "payload_bytes": int(fields["WARC-Payload-Length"]) if revisit else len(payload),
            "payload_digest": base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex() if revisit else hashlib.sha1(payload).hexdigest(),
            "refers_to": fields.get("WARC-Refers-To"),
        }
        at += 4


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the gzipped WARC files below ``path``."""
    ship_package(spark)
    names = ["record_type", "record_id", "date", "url", "head", "payload", "payload_bytes", "payload_digest", "refers_to"]
    kinds = {"payload": pa.binary(), "payload_bytes": pa.int64()}
    schema = pa.schema([(n, kinds.get(n, pa.string())) for n in names])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                yield pa.RecordBatch.from_pylist(list(parse_warc(gzip.GzipFile(fileobj=io.BytesIO(content.as_py())).read())), schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(read, _RECORD)
