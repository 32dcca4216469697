"""WARC archives: writing pages, and a reader that salvages damaged files.

Archives hold one gzip member a record. The reader checks each record: the
member's own checksum, the version line, the stated length and the payload's
digest. Where a check fails it looks for the next place at which a whole, valid
record starts, a gzip member or a plain version line, goes on from there, and
reports the bytes in between as a gap.

Archives are written and read in tasks by any file system that Arrow knows.
Large ones are read in byte ranges: a range owns the records that start in it
and the damage after them. A task holds one record at a time.

Equal payloads are stored once: the page with the smallest id is the response,
and the others are revisits that refer to it.

Defined results for odd rows: a null or empty payload is an empty response; a
null URL leaves its header out; line breaks in a URL are percent-encoded; a
repeated row is stored each time, as a response where it is the one that others
refer to; an empty table writes no archive and reads as no records.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harborcast.llm.tables import table
from harborcast.session import broadcast_if_small, delete_on_exit, materialize, scratch_path

#: Payloads of fewer bytes are stored each time.
LEAST_SHARED = 100
#: Bytes of an archive that one task reads.
RANGE = 64 << 20
BLOCK = 1 << 20
MAGIC = b"\x1f\x8b\x08"
VERSION = b"WARC/1."
RECORDS = ("path string, offset long, length long, problem string, record_type string, record_id string, uri string, "
           "refers_to string, payload_digest string, payload_bytes long, payload binary")


def _record(page: str, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    block = b"" if refers_to else payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <urn:page:{page}>", f"WARC-Date: {date}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += [f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: text/html; charset=utf-8", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write (id, url, payload, digest, refers_to) rows; returns the (path, bytes) of each archive.

    A repeated task writes a new file, and only files of finished tasks are listed.
    """
    def run(batches):
        path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        out = None
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("id", "url", "payload", "digest", "refers_to"))):
                page, url, payload, digest, refers_to = (v.as_py() for v in row)
                if out is None:
                    system, place = fs.FileSystem.from_uri(path)
                    system.create_dir(place.rsplit("/", 1)[0], recursive=True)
                    out = system.open_output_stream(place, compression=None)
                member = zlib.compressobj(1, zlib.DEFLATED, 31)
                out.write(member.compress(_record(page, url, (payload or "").encode(), digest, refers_to, date)) + member.flush())
        if out is not None:
            size = out.tell()
            out.close()
            yield pa.record_batch({"path": [path], "bytes": pa.array([size], pa.int64())})

    return materialize(pages.select(F.col("id").cast("string"), "url", "payload", "digest", F.col("refers_to").cast("string"))
                       .mapInArrow(run, "path string, bytes long"))


def _member(source, at: int) -> tuple[int, bytes]:
    """End and content of the gzip member at ``at``; raises ValueError if it is not whole."""
    unpack, content, place = zlib.decompressobj(31), [], at
    try:
        while not unpack.eof:
            data = source.read_at(BLOCK if place > at else BLOCK // 16, place)
            if not data:
                raise ValueError("cut off")
            content.append(unpack.decompress(data))
            place += len(data)
            if content[0] and not content[0].startswith(VERSION[:len(content[0])]):
                raise ValueError("no version line")
    except zlib.error as error:
        raise ValueError("bad checksum or data") from error
    return place - len(unpack.unused_data), b"".join(content)


def _parsed(content: bytes) -> tuple[dict[str, str], bytes, int]:
    """Headers, block and total length of the record that ``content`` starts with."""
    head, blank, rest = content.partition(b"\r\n\r\n")
    if not blank or not head.startswith(VERSION):
        raise ValueError("no version line")
    headers = {}
    for line in head.decode("utf-8", "replace").split("\r\n")[1:]:
        name, _, value = line.partition(":")
        headers[name.strip().lower()] = value.strip()
    if not headers.get("content-length", "").isdigit():
        raise ValueError("no length")
    size = int(headers["content-length"])
    if rest[size:size + 4] != b"\r\n\r\n":
        raise ValueError("wrong length")
    block = rest[:size]
    if headers.get("warc-type") != "revisit" and not _digest_fits(headers.get("warc-payload-digest", ""), payload(headers, block)):
        raise ValueError("wrong digest")
    return headers, block, len(head) + size + 8


def payload(headers: dict[str, str], block: bytes) -> bytes:
    """What a record's block carries: for a stored HTTP message, what follows its own headers."""
    http = headers.get("content-type", "").lower().startswith("application/http")
    return block.partition(b"\r\n\r\n")[2] if http else block


def _digest_fits(stated: str, data: bytes) -> bool:
    """Whether a digest such as ``sha1:<base 32>`` or ``sha256:<hexadecimal>`` is that of ``data``; unknown kinds are not checked."""
    kind, _, value = stated.partition(":")
    if kind.lower() not in ("md5", "sha1", "sha256"):
        return True
    digest = hashlib.new(kind.lower(), data, usedforsecurity=False)
    return value.lower() == digest.hexdigest() or value.upper().rstrip("=") == base64.b32encode(digest.digest()).decode().rstrip("=")


def read_record(source, size: int, at: int) -> tuple[int, dict[str, str], bytes]:
    """End, headers and block of the valid record at ``at``; raises ValueError with what is wrong."""
    start = source.read_at(len(VERSION), at)
    if start.startswith(MAGIC):
        end, content = _member(source, at)
        headers, block, length = _parsed(content)
        if length != len(content):
            raise ValueError("wrong length")
        return end, headers, block
    if start != VERSION:
        raise ValueError("no record")
    head = b""
    while b"\r\n\r\n" not in head:
        more = source.read_at(BLOCK // 16, at + len(head))
        if not more or len(head) > BLOCK:
            raise ValueError("no end of headers")
        head += more
    stated = [x.split(b":")[1].strip() for x in head.partition(b"\r\n\r\n")[0].split(b"\r\n") if x.lower().startswith(b"content-length:")]
    if not stated or not stated[0].isdigit():
        raise ValueError("no length")
    length = head.index(b"\r\n\r\n") + 8 + int(stated[0])
    if at + length > size:
        raise ValueError("cut off")
    headers, block, length = _parsed(source.read_at(length, at))
    return at + length, headers, block


def _next_start(source, size: int, at: int) -> int:
    """The next place from ``at`` on where a record may start."""
    while at < size:
        data = source.read_at(BLOCK, at)
        found = [i for i in (data.find(MAGIC), data.find(VERSION)) if i >= 0]
        if found:
            return at + min(found)
        if not data or at + len(data) >= size:
            break
        at += len(data) - len(VERSION) + 1
    return size


def salvage(source, size: int, start: int = 0, stop: int | None = None) -> Iterator[tuple]:
    """(offset, length, problem, headers, block) of the records that start in a range, and of the gaps after them.

    Damage before the first record of a range belongs to the range before it.
    """
    stop = size if stop is None else min(stop, size)
    at, gap, problem = start, None, None
    seen = start == 0
    while at < size:
        try:
            end, headers, block = read_record(source, size, at)
        except ValueError as error:
            if gap is None:
                gap, problem = at, str(error)
            at = _next_start(source, size, at + 1)
            if at >= stop and not seen:
                return
            continue
        if gap is not None and seen:
            yield gap, at - gap, problem, None, None
        gap = None
        if at >= stop:
            return
        seen = True
        yield at, end - at, None, headers, block
        at = end
    if gap is not None and seen:
        yield gap, size - gap, problem, None, None


def read_archives(archives: DataFrame, span: int = RANGE) -> DataFrame:
    """Records and gaps of (path, bytes) archives; a gap's row has a ``problem`` and nothing else but its place."""
    ranges = archives.where("bytes > 0").select(
        "path", "bytes", F.explode(F.sequence(F.lit(0), F.col("bytes") - 1, F.lit(span))).alias("start"))

    def run(batches):
        names = [field.split()[0] for field in RECORDS.split(", ")]
        kinds = {"offset": pa.int64(), "length": pa.int64(), "payload_bytes": pa.int64(), "payload": pa.binary()}
        schema = pa.schema([(n, kinds.get(n, pa.string())) for n in names])
        for batch in batches:
            for path, size, start in zip(*(batch.column(c).to_pylist() for c in ("path", "bytes", "start"))):
                system, place = fs.FileSystem.from_uri(path)
                rows, held = [], 0
                with system.open_input_file(place) as source:
                    for offset, length, problem, headers, block in salvage(source, size, start, start + span):
                        h = headers or {}
                        record_id, refers_to = (h[k].removeprefix("<urn:page:").removesuffix(">") if k in h else None
                                                for k in ("warc-record-id", "warc-refers-to"))
                        revisit = h.get("warc-type") == "revisit"
                        content = payload(h, block or b"")
                        digest = h.get("warc-payload-digest", "").removeprefix("sha256:") or None if revisit else hashlib.sha256(content).hexdigest()
                        rows.append(dict(zip(names, (
                            path, offset, length, problem, h.get("warc-type"), record_id, h.get("warc-target-uri"),
                            refers_to, None if problem else digest,
                            None if problem or revisit else len(content), None if problem or revisit else content))))
                        held += len(block or b"")
                        if held > 8 * BLOCK or len(rows) >= 5000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    # So many partitions as ranges: they are tiny rows, which would otherwise be packed into one task.
    spread = max(1, ranges.count())
    return ranges.repartition(spread, "path", "start").select("path", "bytes", "start").mapInArrow(run, RECORDS)


def with_references(pages: DataFrame, id_column: str = "page_id", payload_column: str = "html") -> DataFrame:
    """(id, url, payload, digest, refers_to): which earlier page, by id, holds each page's payload."""
    payload = F.coalesce(F.col(payload_column), F.lit(""))
    known = pages.select(F.col(id_column).alias("id"), "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    shared = materialize(known.where(F.octet_length("payload") >= LEAST_SHARED).groupBy("digest")
                         .agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first"))
    return known.join(broadcast_if_small(shared), "digest", "left").select(
        "id", "url", "payload", "digest", F.when(F.col("first") != F.col("id"), F.col("first")).alias("refers_to"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as an archive returns it: payload size and digest, and the page that a revisit refers to."""
    place = scratch_path(spark, "warc")
    archives = write_archives(with_references(table(spark, folder, "pages")), place)
    if not archives.isEmpty():
        delete_on_exit(spark, place)
    read = materialize(read_archives(archives).where("problem is null").select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to")))
    referred = read.where("refers_to is not null").select(F.col("refers_to").alias("page_id"), "payload_digest").distinct()
    # Distinct, as a page that is stored several times answers for its revisits once.
    sizes = materialize(read.join(referred, ["page_id", "payload_digest"], "left_semi")
                        .select(F.col("page_id").alias("refers_to"), "payload_digest", F.col("payload_bytes").alias("first_bytes")).distinct())
    return read.join(broadcast_if_small(sizes), ["refers_to", "payload_digest"], "left").select(
        "page_id", F.coalesce("payload_bytes", "first_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")
