"""Web archives packaged as ZIP files: written by Spark tasks and read by byte ranges.

A package holds one stored member of WARC records, each compressed on its own, and one stored
index with the place of every record. Readers find the members through the package's central
directory (ZIP64 included) and fetch only the ranges that hold records; nothing is unpacked.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.batches import arrow_schema, ddl, keep, map_rows, read
from marquee.session import fresh_dir

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
# Shorter payloads are always stored in full.
MIN_REVISIT_BYTES = 100
# Bytes of records that one range read fetches at least.
RANGE_BYTES = 4 << 20
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
END, END64_LOCATOR, END64, ENTRY, LOCAL = b"PK\5\6", b"PK\6\7", b"PK\6\6", b"PK\1\2", b"PK\3\4"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, original: int | None, date: str) -> bytes:
    """One WARC record: a full response, or a revisit that names the record it repeats."""
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Target-URI": "".join(c if c > " " else f"%{ord(c):02X}" for c in url or ""),
        "WARC-Date": date, "Content-Type": "application/http; msgtype=response",
        "WARC-Payload-Digest": f"sha256:{digest}", "X-Payload-Length": str(len(payload)),
    }
    if original is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{original}>",
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    body = HTTP_HEAD + (payload if original is None else b"")
    fields["Content-Length"] = str(len(body))
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + body + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The headers of a record by lower-case name, and its HTTP `payload`."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = {name.lower(): value for name, _, value in (
        line.partition(": ") for line in head.decode().split("\r\n")[1:])}
    fields["payload"] = rest[:int(fields["content-length"])].partition(b"\r\n\r\n")[2]
    return fields


def gzip_members(data: bytes) -> Iterator[bytes]:
    """The contents of gzip members that follow each other, fed in pieces so that the rest of
    the data is not copied for every member."""
    at = 0
    while at < len(data):
        unzip, out = zlib.decompressobj(31), []
        while not unzip.eof:
            piece = data[at:at + 16384]
            if not piece:
                raise ValueError("a record is cut off")
            out.append(unzip.decompress(piece))
            at += len(piece) - len(unzip.unused_data)
        yield b"".join(out)


def write_archives(pages: DataFrame, date: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Write every page as a record, one package per partition. Of equal payloads of at least
    `MIN_REVISIT_BYTES` bytes the page with the smallest id is stored, the others revisit it;
    rows that repeat the smallest id too are stored again, as are payloads known only by null
    ids. Null pages have an empty payload. Returns the packages written, as `path` and
    `records`; a package left by a failed task is in no row."""
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    hashed = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    repeated = keep(hashed.where(F.octet_length("payload") >= MIN_REVISIT_BYTES).groupBy("digest")
                    .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
                    .select("digest", "first"), "repeated-payloads")
    folder = fresh_dir(pages.sparkSession, "archives")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        name, entries, at = f"{path}/{uuid.uuid4().hex}.wacz", [], 0
        with store.open_output_stream(name) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(RECORDS, "w", force_zip64=True) as member:
                for batch in batches:
                    for page in (r for i in range(0, batch.num_rows, 256) for r in batch.slice(i, 256).to_pylist()):
                        original = page["first"] if page["first"] != page["page_id"] else None
                        data = gzip.compress(record(page["page_id"], page["url"], page["payload"],
                                                    page["digest"], original, date), 3, mtime=0)
                        member.write(data)
                        entries.append(f"{page['url'] or '-'} {date} " .replace("\n", "%0A") + json.dumps(
                            {"offset": at, "length": len(data), "digest": page["digest"]}))
                        at += len(data)
            package.writestr(INDEX, "\n".join(sorted(entries)))
        if entries:
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([len(entries)], pa.int64())],
                                             schema=arrow_schema(packages))

    packages = {"path": "string", "records": "bigint"}
    return keep(hashed.join(repeated, "digest", "left").mapInArrow(write, ddl(packages)), "archive-packages")


def members(source, size: int) -> dict[str, tuple[int, int]]:
    """Start and length of every stored member, from the central directory at the file's end."""
    def fetch(start: int, length: int) -> bytes:
        source.seek(start)
        return source.read(length)

    tail_at = max(0, size - 22 - 65535 - 20)
    tail = fetch(tail_at, size - tail_at)
    end = tail.rfind(END)
    if end < 0:
        raise ValueError("not a ZIP file: no end of central directory")
    length, start = struct.unpack_from("<II", tail, end + 12)
    if tail[max(0, end - 20):end][:4] == END64_LOCATOR:
        at64, = struct.unpack_from("<Q", tail, end - 12)
        end64 = fetch(at64, 56)
        if end64[:4] != END64:
            raise ValueError("ZIP64 end of central directory is missing")
        length, start = struct.unpack_from("<QQ", end64, 40)
    directory, at, found = fetch(start, length), 0, {}
    while directory[at:at + 4] == ENTRY:
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full = struct.unpack_from("<II", directory, at + 20)
        name_length, extra_length, comment_length = struct.unpack_from("<HHH", directory, at + 28)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + name_length].decode()
        extra, pos = directory[at + 46 + name_length:at + 46 + name_length + extra_length], 0
        while pos + 4 <= len(extra):
            kind, n = struct.unpack_from("<HH", extra, pos)
            if kind == 1:  # ZIP64: eight bytes for each field that is full in the entry
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, pos + 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            pos += 4 + n
        if method == 0:
            local = fetch(header, 30)
            if local[:4] != LOCAL:
                raise ValueError(f"member {name} has no local header")
            found[name] = (header + 30 + sum(struct.unpack_from("<HH", local, 26)), packed)
        at += 46 + name_length + extra_length + comment_length
    return found


def record_ranges(packages: DataFrame) -> DataFrame:
    """Byte ranges of whole records, read from each package's index: `path`, `start`, `length`."""
    def make():
        def work(paths):
            for path in paths:
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as source:
                    found = members(source, source.size())
                    at, length = found[INDEX]
                    source.seek(at)
                    entries = sorted((e["offset"], e["length"]) for e in (
                        json.loads(line[line.rindex("{"):]) for line in source.read(length).decode().split("\n") if line))
                start = end = 0
                for offset, size in entries:
                    end = offset + size
                    if end - start >= RANGE_BYTES:
                        yield path, found[RECORDS][0] + start, end - start
                        start = end
                if end > start:
                    yield path, found[RECORDS][0] + start, end - start
        return work

    return map_rows(packages.select("path"), make, {"path": "string", "start": "bigint", "length": "bigint"})


def read_archives(packages: DataFrame) -> DataFrame:
    """Every record of the packages: `page_id`, `url`, `payload` (empty for revisits),
    `payload_bytes` and `payload_digest` of the full payload, `record_type` and `refers_to`.
    A stored payload that does not match its digest fails the read."""
    def page(urn: str | None) -> int | None:
        digits = (urn or "")[10:-1]
        return int(digits) if digits else None

    def make():
        def work(paths, starts, lengths):
            for path, start, length in zip(paths, starts, lengths):
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as source:
                    source.seek(start)
                    data = source.read(length)
                for data in gzip_members(data):
                    fields = parse_record(data)
                    kind, payload = fields["warc-type"], fields["payload"]
                    digest = fields["warc-payload-digest"].removeprefix("sha256:")
                    if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
                        raise ValueError(f"{path}: payload of {fields['warc-record-id']} does not match its digest")
                    yield (page(fields["warc-record-id"]), fields["warc-target-uri"], payload,
                           len(payload) if kind == "response" else int(fields["x-payload-length"]),
                           digest, kind, page(fields.get("warc-refers-to")))
        return work

    ranges = record_ranges(packages)
    parts = int(packages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return map_rows(ranges.repartition(parts), make, {
        "page_id": "bigint", "url": "string", "payload": "binary", "payload_bytes": "bigint",
        "payload_digest": "string", "record_type": "string", "refers_to": "bigint"}, 1)


def archive_round_trip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every web page and list the records read back."""
    return read_archives(write_archives(read(spark, data_dir, "pages"))).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
