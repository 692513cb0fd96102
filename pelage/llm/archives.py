"""Conversion of legacy ARC archives to WARC, with repeated payloads stored once.

ARC files say in their first record which version they follow; later records
have one header line, whose last field is the length of what follows. Each
becomes a WARC record with an identifier, a timestamp, a type and digests made
from it. Archives are read and written as gzip files by Spark, a record at a
time, so no archive needs to fit in memory unpacked.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Fields of a record's header line by ARC version; a URL may hold spaces, the others cannot.
ARC_FIELDS = {
    b"1": ["url", "ip", "date", "mime", "length"],
    b"2": ["url", "ip", "date", "mime", "status", "checksum", "location", "offset", "filename", "length"],
}
END = b"\r\n\r\n"
#: Payloads of fewer bytes are stored again instead of referred to.
SHORTEST_SHARED = 100
#: Writer options: most of the time goes into compression, and the lowest level makes files little larger.
FAST_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
#: Bytes of records handed to Spark at a time.
BATCH = 4 << 20


def arc_records(stream: io.BufferedIOBase) -> Iterator[tuple[int, dict[str, bytes], bytes]]:
    """Place, header fields and content of each record of an ARC file but the one that describes the file."""
    fields, place = ARC_FIELDS[b"1"], 0
    while line := stream.readline():
        if not line.strip():
            place += len(line)
            continue
        if line.startswith(b"filedesc://"):
            content = stream.read(int(line.rsplit(b" ", 1)[1]))
            version = content.split(b" ", 1)[0]
            if version not in ARC_FIELDS:
                raise ValueError(f"unknown ARC version {version!r}")
            fields = ARC_FIELDS[version]
        else:
            header = dict(zip(fields, line.rstrip(b"\r\n").rsplit(b" ", len(fields) - 1)))
            if len(header) < len(fields):
                raise ValueError(f"ARC header line at byte {place} lacks fields")
            content = stream.read(int(header["length"]))
            if len(content) < int(header["length"]):
                raise ValueError(f"ARC record at byte {place} is cut short")
            yield place, header, content
        place += len(line) + len(content)


def timestamp(date: bytes) -> str:
    """An ARC date, of 14 digits or the first of them, as WARC writes it."""
    digits = (date + b"00000101000000"[len(date):]).decode()
    return f"{digits[:4]}-{digits[4:6]}-{digits[6:8]}T{digits[8:10]}:{digits[10:12]}:{digits[12:14]}Z"


def _unpacked(content: pa.BinaryScalar) -> io.BufferedIOBase:
    data = pa.BufferReader(content.as_buffer())
    packed = content.as_buffer()[:2].to_pybytes() == b"\x1f\x8b"
    return gzip.GzipFile(fileobj=data) if packed else io.BufferedReader(data)


def _batches(rows: Iterator[tuple], schema: pa.Schema, size) -> Iterator[pa.RecordBatch]:
    held, total = [], 0
    for row in rows:
        held.append(row)
        total += size(row)
        if total >= BATCH:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema.names)
            held, total = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema.names)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Records of the ARC files in ``path``, plain or gzip.

    ``http_head`` ends with its empty line and is empty when the record is no
    HTTP response; ``payload`` is compressed with zlib; ``length`` and
    ``digest``, a SHA-256, are those of the full payload.
    """
    schema = pa.schema([("record_id", pa.string()), ("url", pa.string()), ("ip", pa.string()), ("captured", pa.string()), ("mime", pa.string()),
                        ("http_head", pa.binary()), ("payload", pa.binary()), ("length", pa.int64()), ("digest", pa.string())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for file, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                for place, header, body in arc_records(_unpacked(content)):
                    head, cut, payload = body.partition(END) if body.startswith(b"HTTP/") else (b"", b"", body)
                    name = hashlib.sha256(f"{file}:{place}".encode()).digest()[:16]
                    yield (f"urn:uuid:{uuid.UUID(bytes=name, version=4)}", header["url"].decode(errors="replace"), header["ip"].decode(),
                           timestamp(header["date"]), header["mime"].decode(errors="replace"), head + cut, zlib.compress(payload, 1), len(payload),
                           hashlib.sha256(payload).hexdigest())

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(rows(batches), schema, lambda r: len(r[6]) + 200)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(parse, "record_id string, url string, ip string, captured string, mime string, "
                                   "http_head binary, payload binary, length long, digest string")


def write_warc(records: DataFrame, path: str, first_by: Column) -> None:
    """Write ``records`` as gzip WARC files into the new folder ``path``.

    Of records with the same payload of at least 100 bytes, the first by
    ``first_by`` is a response; the others revisit it and hold no payload.
    """
    shared = records.where(F.col("length") >= SHORTEST_SHARED)
    first = (shared.groupBy("digest").agg(F.min(F.struct(first_by.alias("rank"), "record_id", "url", "captured")).alias("first"), F.count("*").alias("n"))
             # A computed key has both sides shuffled, so Spark can split the rows of a very common payload.
             .where("n > 1").select(F.concat("digest", F.lit("")).alias("shared_digest"), "first"))
    joined = records.join(first, (F.col("digest") == F.col("shared_digest")) & (F.col("length") >= SHORTEST_SHARED), "left")
    revisit = F.col("first").isNotNull() & (F.col("first.record_id") != F.col("record_id"))
    typed = joined.select(
        "record_id", "url", "ip", "captured", "mime", "http_head", F.when(~revisit, F.col("payload")).alias("payload"), "length", "digest",
        *[F.when(revisit, F.col(f"first.{c}")).alias(f"first_{c}") for c in ("record_id", "url", "captured")])

    def record(r: dict) -> bytes:
        head, refers = r["http_head"], r["first_record_id"]
        payload = b"" if refers else zlib.decompress(r["payload"])
        fields = {
            "WARC-Type": "revisit" if refers else "response" if head else "resource",
            "WARC-Record-ID": f"<{r['record_id']}>", "WARC-Date": r["captured"], "WARC-Target-URI": r["url"], "WARC-IP-Address": r["ip"],
            "WARC-Payload-Digest": f"sha256:{r['digest']}", "WARC-Block-Digest": f"sha256:{hashlib.sha256(head + payload).hexdigest()}",
            "WARC-Payload-Length": r["length"],
            "Content-Type": "application/http; msgtype=response" if head else r["mime"], "Content-Length": len(head) + len(payload)}
        if refers:
            fields |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "WARC-Refers-To": f"<{refers}>",
                       "WARC-Refers-To-Target-URI": r["first_url"], "WARC-Refers-To-Date": r["first_captured"]}
        return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in fields.items()), "\r\n"]).encode() + head + payload

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (({name: value.as_py() for name, value in zip(batch.schema.names, row)},) for batch in batches for row in zip(*batch.columns))
        return _batches(((record(r),) for r, in rows), pa.schema([("record", pa.binary())]), lambda r: len(r[0]))

    # A record ends with two line ends, which the text writer puts after each row.
    (typed.mapInArrow(render, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", END.decode()).options(**FAST_GZIP).text(path))


def warc_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of a WARC file."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        yield fields, stream.read(int(fields["content-length"]))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """``fields`` by lower-case name, ``http_head`` and ``payload`` of each record of the WARC files in ``path``."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for content in batch.column("content"):
                for fields, block in warc_records(_unpacked(content)):
                    head, cut, payload = block.partition(END) if fields["content-type"].startswith("application/http") else (b"", b"", block)
                    yield list(fields.items()), head + cut, payload

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("fields", pa.map_(pa.string(), pa.string())), ("http_head", pa.binary()), ("payload", pa.binary())])
        return _batches(rows(batches), schema, lambda r: len(r[2]) + 1000)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(parse, "fields map<string,string>, http_head binary, payload binary")


def convert(spark: SparkSession, arc_path: str, warc_path: str, first_by: Column | None = None) -> DataFrame:
    """Convert all ARC files of a folder to WARC and read the new archives back."""
    write_warc(read_arc(spark, arc_path), warc_path, first_by if first_by is not None else F.struct("captured", "url"))
    return read_warc(spark, warc_path)
