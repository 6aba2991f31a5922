"""Write web pages as WARC records in ZIP packages, and read single records back from them.

A package holds a compressed WARC file and an index of its records, both stored without
further compression. A reader parses the ZIP directories to find where these members lie
and then reads only the byte ranges it needs; nothing is unpacked.
"""

from __future__ import annotations

import gzip
import io
import json
import posixpath
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.llm.texts import open_shared, slices, small_batches
from assayer.session import job_dir, stored

DATA_MEMBER = "archive/data.warc.gz"
INDEX_MEMBER = "indexes/index.jsonl"
#: Payloads from this size on are stored once; later equal ones refer to it.
LEAST_REVISIT_BYTES = 1000
_RECORD_ID = "urn:page:"
_UNKNOWN_32 = 0xFFFFFFFF  # the real value is in the ZIP64 field


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """A ``response`` with its payload, or a ``revisit`` that refers to another page's record."""
    revisit = refers_to is not None
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{_RECORD_ID}{'' if page_id is None else page_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": re.sub(r"\s", lambda m: quote(m[0]), (url or "").strip()),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Payload-Length": len(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if revisit:
        head["WARC-Refers-To"] = f"<{_RECORD_ID}{refers_to}>"
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    body = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + (b"" if revisit else payload)
    lines = "".join(f"{k}: {v}\r\n" for k, v in {**head, "Content-Length": len(body)}.items())
    return b"WARC/1.1\r\n" + lines.encode("utf-8", "replace") + b"\r\n" + body + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields, with lower-case names, and the payload after the HTTP header."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    fields = {k.lower(): v for k, v in fields.items()}
    return fields, rest[: int(fields["content-length"])].partition(b"\r\n\r\n")[2]


def stored_members(archive: fs.NativeFile | io.BytesIO, size: int) -> dict[str, tuple[int, int]]:
    """Offset and length of the data of each member of a ZIP file that is stored as it is.

    Reads the end record, the ZIP64 end record if there is one, the central directory and
    the members' local headers.
    """

    def read(offset: int, length: int) -> bytes:
        archive.seek(offset)
        return archive.read(length)

    tail_at = max(0, size - 65_557)  # an end record and the longest comment
    tail = read(tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no ZIP end record")
    length, begin = struct.unpack("<II", tail[end + 12 : end + 20])
    locator = tail_at + end - 20
    if locator >= 0 and (found := read(locator, 20))[:4] == b"PK\x06\x07":
        length, begin = struct.unpack("<QQ", read(struct.unpack("<Q", found[8:16])[0] + 40, 16))
    directory, at, members = read(begin, length), 0, {}
    while directory[at : at + 4] == b"PK\x01\x02":
        flags, method = struct.unpack("<HH", directory[at + 8 : at + 12])
        packed, full, n_name, n_extra, n_comment = struct.unpack("<IIHHH", directory[at + 20 : at + 34])
        offset = struct.unpack("<I", directory[at + 42 : at + 46])[0]
        name = directory[at + 46 : at + 46 + n_name].decode("utf-8" if flags & 0x800 else "cp437")
        extra, at = directory[at + 46 + n_name : at + 46 + n_name + n_extra], at + 46 + n_name + n_extra + n_comment
        while len(extra) >= 4:
            kind, n = struct.unpack("<HH", extra[:4])
            if kind == 1:  # holds, in this order, only the values that are unknown above
                wide = iter(struct.unpack(f"<{n // 8}Q", extra[4 : 4 + n // 8 * 8]))
                full, packed, offset = (next(wide) if v == _UNKNOWN_32 else v for v in (full, packed, offset))
            extra = extra[4 + n :]
        if method == zipfile.ZIP_STORED:
            n_name, n_extra = struct.unpack("<HH", read(offset + 26, 4))
            members[name] = (offset + 30 + n_name + n_extra, packed)
    return members


def with_revisits(pages: DataFrame) -> DataFrame:
    """Add ``payload_digest`` and ``refers_to``: the page with the largest id among equal
    payloads, for the others of them, if they are large enough to be worth it."""
    marked = pages.withColumn("payload_digest", F.sha1(F.coalesce("html", F.lit("")).cast("binary")))
    large = F.octet_length("html") >= LEAST_REVISIT_BYTES
    shared = marked.where(large).groupBy("payload_digest").agg(F.max("page_id").alias("kept"), F.count("*").alias("times"))
    found = marked.join(shared.where("times > 1").drop("times"), "payload_digest", "left")
    return found.withColumn("refers_to", F.when(F.col("kept") != F.col("page_id"), F.col("kept"))).drop("kept")


def write_archives(pages: DataFrame) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) into packages below the shared folder.

    Returns their paths, one for each task that had rows. A package is listed only once it is
    complete, and a repeated task writes one under a new name. NULL values are written as
    empty ones.
    """
    small_batches(pages.sparkSession)
    folder = job_dir(pages.sparkSession, "llm", f"archives-{uuid.uuid4().hex}")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, package, data, index = posixpath.join(folder, f"{uuid.uuid4().hex}.wacz"), None, None, []
        for batch in batches:
            for piece in slices(batch):
                if package is None:
                    system, root = open_shared(path)
                    system.create_dir(posixpath.dirname(root), recursive=True)
                    target = system.open_output_stream(root)
                    package = zipfile.ZipFile(target, "w", zipfile.ZIP_STORED)
                    data, offset = package.open(DATA_MEMBER, "w", force_zip64=True), 0
                for page_id, url, html, digest, refers_to in zip(*(c.to_pylist() for c in piece.columns)):
                    payload = (html or "").encode("utf-8", "replace")
                    packed = gzip.compress(warc_record(page_id, url, payload, digest, refers_to), 6, mtime=0)
                    data.write(packed)
                    index.append((offset, len(packed)))
                    offset += len(packed)
        if package is not None:
            data.close()
            package.writestr(INDEX_MEMBER, "".join(json.dumps({"offset": o, "length": n}) + "\n" for o, n in index))
            package.close()
            target.close()
            yield pa.RecordBatch.from_arrays([pa.array([path])], names=["path"])

    rows = with_revisits(pages.select("page_id", "url", "html"))
    rows = rows.select("page_id", "url", "html", "payload_digest", "refers_to")
    return stored(rows.mapInArrow(write, "path string"), "packages")


def read_archives(packages: DataFrame) -> DataFrame:
    """Records of the packages at ``path``: ids, type, digest, length, URL and payload.

    Indexes are read first, and their entries are dealt out evenly before records are read.
    The payload of a revisit is NULL; its digest and length are those of the full payload.
    """

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for b in batches for p in b.column(0).to_pylist()):
            system, root = open_shared(path)
            with system.open_input_file(root) as archive:
                members = stored_members(archive, archive.size())
                begin, length = members[INDEX_MEMBER]
                archive.seek(begin)
                found = [json.loads(line) for line in archive.read(length).splitlines()]
            first = members[DATA_MEMBER][0]
            yield pa.RecordBatch.from_arrays(
                [pa.array([path] * len(found)), pa.array([first + e["offset"] for e in found], pa.int64()), pa.array([e["length"] for e in found], pa.int64())],
                names=["path", "offset", "length"],
            )

    names = ["page_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"]

    def page(uri: str | None) -> int | None:
        number = (uri or "").strip("<>").removeprefix(_RECORD_ID)
        return int(number) if number else None

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, archive = None, None
        for batch in batches:
            rows = []
            for path, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                if path != current:
                    system, root = open_shared(path)
                    current, archive = path, system.open_input_file(root)
                archive.seek(offset)
                head, payload = parse_record(gzip.decompress(archive.read(length)))
                revisit = head["warc-type"] == "revisit"
                rows.append((
                    page(head["warc-record-id"]), head["warc-target-uri"], head["warc-type"], page(head.get("warc-refers-to")),
                    head["warc-payload-digest"].removeprefix("sha1:"), int(head["payload-length"]), None if revisit else payload,
                ))
            kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary())
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    listed = packages.select("path").repartition("path").mapInArrow(entries, "path string, offset long, length long")
    spread = listed.repartition(F.col("path"), F.floor(F.col("offset") / (16 << 20))).sortWithinPartitions("path", "offset")
    return spread.mapInArrow(
        records,
        "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary",
    )


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and report the records as read back, with recomputed digests."""
    found = read_archives(write_archives(spark.read.parquet(f"{data_dir}/pages.parquet")))
    return found.select(
        "page_id",
        F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )
