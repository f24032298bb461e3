"""Write web pages as WARC archives and read WARC archives in parallel byte ranges.

An archive is a row of gzip members, one per record. Spark's own text source reads and writes the
bytes, so archives may lie in any store that Spark reaches:

* Reading splits files into byte ranges at the gzip magic number. The task whose range holds a
  member's first byte owns it and reads past the range's end to finish it. Compressed data may hold
  the magic by chance, so every candidate start is validated by decoding its header, and fragments
  are joined until a member ends. The few members that such a chance magic cuts across two ranges
  are put together in a second, tiny step.
* Writing puts one record on each "line" with a zero byte as line end. The last byte of a member is
  the top byte of its size, zero for every record under 16 MiB, and so serves as the line end;
  larger records are followed by one zero byte of padding, which gzip readers skip.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

MAGIC = b"\x1f\x8b\x08"

#: Archives are read as they are stored. Spark would unpack a file named ``.gz`` in one task; Hadoop takes
#: the codec whose ending comes closest in order, and no file has the ending that is declared here.
#: The bundled Hadoop may go by either name of the option.
AS_STORED = {
    "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
    "io.compress.passthrough.extension": ".!.gz",
    "org.apache.hadoop.shaded.io.compress.passthrough.extension": ".!.gz",
}

_RECORD_FIELDS = (
    "record_id string, record_type string, target_uri string, refers_to_id string, "
    "payload_digest string, payload_bytes long, payload binary"
)
_COLUMNS = [f.split()[0] for f in _RECORD_FIELDS.split(", ")]
_TYPES = [pa.string()] * 5 + [pa.int64(), pa.binary()]

UNREADABLE = (None, "unreadable", None, None, None, None, None)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(record_id: str, uri: str, refers_to_id: str | None, payload: bytes, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to_id else http + payload
    uri = "".join(c if c.isprintable() and not c.isspace() else "%20" for c in uri)
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if refers_to_id else 'response'}", f"WARC-Record-ID: <{record_id}>",
        f"WARC-Date: {date}", f"WARC-Target-URI: {uri}", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if refers_to_id:
        head += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: <{refers_to_id}>",
        ]
    pack = zlib.compressobj(6, wbits=31)
    member = pack.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + pack.flush()
    return member[:-1] if member[-1] == 0 else member


def _write(batches: Iterator[pa.RecordBatch], date: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = zip(*(batch.column(c) for c in ("record_id", "uri", "refers_to_id", "payload")))
        members = [_record(*(v.as_py() for v in row), date) for row in rows]
        yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["member"])


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, date: str | None = None) -> None:
    """Write one WARC record per row of ``page_id, url, html`` into new files under ``folder``.

    Among records with equal payloads of at least ``min_revisit_bytes`` bytes, that with the largest
    ``page_id`` holds the payload and the others are revisits of it. A null html is an empty payload,
    a null url an empty one. Rows that repeat the largest ``page_id`` with the same payload all hold
    it. Rows without a ``page_id`` come before all others. Other columns are not written.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.select(
        F.col("page_id").cast("long"), F.coalesce("url", F.lit("")).alias("uri"), html.cast("binary").alias("payload"),
        F.sha1(html.cast("binary")).alias("digest"),
    )
    holders = (
        pages.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest").agg(F.max("page_id").alias("holder"), F.count("*").alias("copies"))
        .where("copies > 1").drop("copies")
    )
    urn = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(c.cast("string"), F.lit("")))
    records = pages.join(holders, "digest", "left").select(
        urn(F.col("page_id")).alias("record_id"), "uri",
        F.when(~F.col("holder").eqNullSafe(F.col("page_id")) & F.col("holder").isNotNull(), urn(F.col("holder"))).alias("refers_to_id"),
        "payload",
    )
    members = records.mapInArrow(lambda batches: _write(batches, date), "member binary")
    members.select(F.col("member").cast("string")).write.option("lineSep", "\0").text(folder)


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _parse(member: bytes) -> tuple | None:
    """The record in a decoded member; None if it holds no response or revisit."""
    head, _, rest = member.partition(b"\r\n\r\n")
    warc = _headers(head)
    if warc.get("warc-type") not in ("response", "revisit"):
        return None
    block = rest[: int(warc.get("content-length", 0))]
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = warc["warc-type"] == "revisit"
    size = int(_headers(http).get("content-length", len(payload))) if revisit else len(payload)
    digest = warc.get("warc-payload-digest", "").removeprefix("sha1:") if revisit else payload_digest(payload)
    bare = lambda name: warc[name].strip("<>") if name in warc else None
    return bare("warc-record-id"), warc["warc-type"], bare("warc-target-uri"), bare("warc-refers-to"), digest, size, None if revisit else payload


def _starts_record(fragment: bytes) -> bool:
    """Whether the bytes after a magic number decode to the first line of a WARC record."""
    try:
        return zlib.decompressobj(31).decompress(MAGIC + fragment[:4096], 16).startswith(b"WARC/")
    except zlib.error:
        return False


class Member:
    """A gzip member that is unpacked while its bytes arrive."""

    def __init__(self, at: tuple | None = None):
        self.at, self.raw, self.content = at, [], []
        self.unpack = zlib.decompressobj(31)

    def feed(self, data: bytes) -> bool:
        """Take in more bytes; True once the member is whole. Damaged data raises ``zlib.error``."""
        self.raw.append(data)
        self.content.append(self.unpack.decompress(data))
        return self.unpack.eof


def _join_fragments(fragments: Iterator[tuple]) -> Iterator[tuple[tuple, bytes, bytes | None]]:
    """Join the fragments of each record: yields where it starts, its bytes and its content.

    Content is None for bytes whose record starts or ends in another range. Of a damaged member both are
    None, and bytes up to the next record are skipped.
    """
    member, damaged = None, None
    for where, fragment in fragments:
        starts = _starts_record(fragment)
        if member and (starts or where[:2] != member.at[:2]):
            yield member.at, b"".join(member.raw), None
            member = None
        if starts:
            member, damaged = Member(where), None
        if not member:
            if damaged != where[:2]:
                yield where, MAGIC + fragment, None
            continue
        try:
            if member.feed(MAGIC + fragment):
                yield member.at, None, b"".join(member.content)
                member = None
        except zlib.error:
            yield member.at, None, None
            member, damaged = None, where[:2]
    if member:
        yield member.at, b"".join(member.raw), None


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def fragments():
        row, split = 0, None
        for batch in batches:
            for path, start, data in zip(*(batch.column(c) for c in ("path", "start", "data"))):
                row, last, split = row + 1, split, (path.as_py(), start.as_py())
                if split == last or split[1]:  # a file's first row ends where its first magic starts
                    yield (*split, row), data.as_py()

    rows, size = [], 0
    for (path, start, row), data, content in _join_fragments(fragments()):
        record = UNREADABLE if content is None and data is None else content and _parse(content)
        if record or data is not None:
            rows.append((path, start, row, data, *(record or [None] * 7)))
            size += len(data or content or b"")
        if size > 8 << 20:
            yield _batch(rows)
            rows, size = [], 0
    yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.string(), pa.int64(), pa.int64(), pa.binary(), *_TYPES]
    columns = zip(*rows) if rows else [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["path", "start", "row", "rest", *_COLUMNS])


def _stitch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records that a chance magic number cut across byte ranges, from the left-over bytes of each file in order."""
    file, member = None, None
    for batch in batches:
        found = []
        for path, rest in zip(batch.column("path").to_pylist(), batch.column("rest")):
            rest = rest.as_py()
            if path != file or _starts_record(rest[3:]):
                found += [UNREADABLE] if member else []
                file, member = path, Member() if _starts_record(rest[3:]) else None
            if member:
                try:
                    if member.feed(rest):
                        found.append(_parse(b"".join(member.content)))
                        member = None
                except zlib.error:
                    found.append(UNREADABLE)
                    member = None
        yield _records(found)
    yield _records([UNREADABLE] if member else [])


def _records(found: list[tuple | None]) -> pa.RecordBatch:
    columns = zip(*records) if (records := [r for r in found if r]) else [()] * len(_COLUMNS)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _TYPES)], _COLUMNS)


def read_archives(spark: SparkSession, folder: str, with_unreadable: bool = False) -> DataFrame:
    """One row per response or revisit record of the gzipped WARC files in ``folder``, whatever their names.

    ``payload_digest`` (base32 SHA-1) and ``payload_bytes`` describe the full payload, which only
    response records carry; a revisit takes both from its headers. Other record types are skipped.
    Damaged and cut-off members are left out; ``with_unreadable`` returns a row for each of them, with the
    type ``unreadable`` and nothing else. Tasks hold one record at a time.
    """
    parts = (
        spark.read.options(**AS_STORED).option("lineSep", MAGIC.decode("latin-1")).option("encoding", "ISO-8859-1").text(folder)
        .select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"), F.col("value").cast("binary").alias("data"))
        .mapInArrow(_read, f"path string, start long, row long, rest binary, {_RECORD_FIELDS}")
    )
    rests = parts.where("rest is not null").select("path", "start", "row", "rest")
    cut = rests.repartition("path").sortWithinPartitions("path", "start", "row").mapInArrow(_stitch, _RECORD_FIELDS)
    records = parts.where("rest is null").select(*_COLUMNS).unionByName(cut)
    return records if with_unreadable else records.where(F.col("record_type") != UNREADABLE[1])
