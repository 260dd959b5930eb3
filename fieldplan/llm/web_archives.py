"""Web archives in ZIP packages, read by ranges.

A package is a ZIP file whose members are *stored*, not compressed: the WARC
file, whose records are gzip members of their own, and an index of their places.
A reader needs the central directory at the package's end to find both members,
and then fetches any record by one range read, without unpacking anything.
Packages beyond 4 GiB use the ZIP64 forms of the directory, which are read too.

The index has a line for each record: the address in search order, a time, and
the record's archive file, offset and length as JSON.  Packages made by others
may hold several archive files and indexes, and may compress the indexes;
:func:`package_records` reads them as well.

Pages with equal payloads are archived once: the one with the smallest id is a
``response``, and the others are ``revisit`` records that refer to it and keep
its HTTP header, so that the payload's size and digest are known for all.

Defined results: a null payload is empty, and empty payloads are equal payloads;
rows that repeat both id and payload each get a record of the same type; null
URLs are archived under an empty address; a page without an id gets a record
without one; other columns are ignored.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldplan.llm.files import locate, open_to_read
from fieldplan.llm.tables import read_table, store
from fieldplan.session import fresh_path

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
#: Payload bytes after which a task starts the next package.
PACKAGE_BYTES = 256 * 1024 * 1024
SMALLEST_SHARED = 0


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def search_key(url: str) -> str:
    """The address with its host reversed, as ``org,example)/path``, so that a site's pages sort together."""
    host, path = re.match(r"(?:\w+://)?([^/?#:]*)(?::\d*)?([^#]*)", url).groups()
    return ",".join(reversed("".join(host.lower().split()).split("."))) + ")" + ("".join(path.split()) or "/")


def record(page_id: int, url: str, payload: bytes, first_id: int | None) -> tuple[bytes, str]:
    """One WARC record as a gzip member, and its type."""
    digest = payload_digest(payload)
    kind = "response" if first_id is None else "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + (payload if first_id is None else b"")
    header = [
        "WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Target-URI: {' '.join(url.split())}",
        "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}",
    ]
    if first_id is not None:
        header.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        header.append(f"WARC-Refers-To: <urn:page:{first_id}>")
    return gzip.compress("\r\n".join(header).encode() + b"\r\n\r\n" + body + b"\r\n\r\n", compresslevel=3, mtime=0), kind


def write_package(uri: str, pages: Iterator[tuple[int, str, bytes, int | None]], most: int = PACKAGE_BYTES) -> int:
    """Fill one package until its payloads reach ``most`` bytes; returns the number of records."""
    system, path = locate(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    index, offset, size = [], 0, 0
    with system.open_output_stream(path) as sink, zipfile.ZipFile(sink, "w", zipfile.ZIP_STORED) as package:
        with package.open(ARCHIVE, "w", force_zip64=True) as archive:
            for page_id, url, payload, first_id in pages:
                packed, kind = record(page_id, url, payload, first_id)
                archive.write(packed)
                place = {"url": url, "type": kind, "filename": ARCHIVE.split("/")[1], "offset": str(offset), "length": str(len(packed))}
                index.append(f"{search_key(url)} 19700101000000 {json.dumps(place)}")
                offset, size = offset + len(packed), size + len(payload)
                if size >= most:
                    break
        package.writestr(INDEX, "".join(f"{line}\n" for line in sorted(index)))
    return len(index)


@dataclass(frozen=True)
class Member:
    """Where a member's bytes lie in its package, and whether they are compressed."""

    offset: int
    size: int
    packed: bool = False


class PackageReader:
    """Range access to the members of a ZIP file, found through its central directory.

    Stored members are read by ranges; compressed ones, as indexes often are, only as a whole.
    """

    def __init__(self, file: pa.NativeFile):
        self.file = file
        self.members = {name: member for name, member in self._directory()}

    def read_at(self, offset: int, size: int) -> bytes:
        self.file.seek(offset)
        return self.file.read(size)

    def _directory_place(self) -> tuple[int, int]:
        """Offset and size of the central directory."""
        total = self.file.size()
        tail_at = max(0, total - 22 - 0xFFFF)  # the end record may carry a comment of up to 64 KiB
        tail = self.read_at(tail_at, total - tail_at)
        end = tail.rfind(b"PK\x05\x06")
        if end < 0:
            raise ValueError("not a ZIP package: it has no end record")
        size, offset = struct.unpack_from("<II", tail, end + 12)
        locator = tail_at + end - 20
        if locator >= 0 and (found := self.read_at(locator, 20))[:4] == b"PK\x06\x07":
            (large,) = struct.unpack_from("<Q", found, 8)
            size, offset = struct.unpack_from("<QQ", self.read_at(large, 56), 40)
        return offset, size

    def _directory(self) -> Iterator[tuple[str, Member]]:
        entries, at = self.read_at(*self._directory_place()), 0
        while at < len(entries):
            method, packed, full, n_name, n_extra, n_comment, header = struct.unpack_from("<10xH8xIIHHH8xI", entries, at)
            name = entries[at + 46:at + 46 + n_name].decode()
            extra = entries[at + 46 + n_name:at + 46 + n_name + n_extra]
            at += 46 + n_name + n_extra + n_comment
            full, packed, header = self._large(extra, full, packed, header)
            if method not in (zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED):
                continue
            n_name, n_extra = struct.unpack_from("<HH", self.read_at(header, 30), 26)
            yield name, Member(header + 30 + n_name + n_extra, packed, method == zipfile.ZIP_DEFLATED)

    @staticmethod
    def _large(extra: bytes, *values: int) -> list[int]:
        """Values of all ones stand in the ZIP64 field instead, in the same order."""
        at, wide = 0, b""
        while at + 4 <= len(extra):
            kind, size = struct.unpack_from("<HH", extra, at)
            if kind == 1:
                wide = extra[at + 4:at + 4 + size]
            at += 4 + size
        places = iter(range(0, len(wide), 8))
        return [struct.unpack_from("<Q", wide, next(places))[0] if v == 0xFFFFFFFF and wide else v for v in values]

    def read(self, name: str, offset: int = 0, size: int | None = None) -> bytes:
        member = self.members[name]
        if member.packed:
            whole = zlib.decompress(self.read_at(member.offset, member.size), -zlib.MAX_WBITS)
            return whole[offset:None if size is None else offset + size]
        return self.read_at(member.offset + offset, member.size - offset if size is None else size)

    def places(self) -> Iterator[tuple[str, int, int]]:
        """Archive member, offset and length of each indexed record."""
        archives = {name.rpartition("/")[2]: name for name in self.members if re.search(r"\.warc(\.gz)?$", name)}
        for name in self.members:
            if not re.search(r"\.cdxj?(\.gz)?$", name):
                continue
            index = self.read(name)
            for line in (gzip.decompress(index) if name.endswith(".gz") else index).decode().splitlines():
                _, _, text = line.partition(" {")  # addresses hold no space, but may hold a brace
                place = json.loads("{" + text) if text else {}
                if "filename" not in place:  # lines about the index itself
                    continue
                yield archives[place["filename"].rpartition("/")[2]], int(place["offset"]), int(place["length"])

    def records(self) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
        """WARC header, HTTP header and payload of each indexed record; header names are in lower case."""
        for archive, offset, length in self.places():
            raw = self.read(archive, offset, length)
            warc, _, rest = (gzip.decompress(raw) if archive.endswith(".gz") else raw).partition(b"\r\n\r\n")
            fields = headers(warc)
            content = rest[:int(fields["content-length"])]
            if "application/http" not in fields.get("content-type", ""):  # such as stored files
                yield fields, {}, content
                continue
            http, _, payload = content.partition(b"\r\n\r\n")
            yield fields, headers(http), payload


def headers(block: bytes) -> dict[str, str]:
    fields = (line.partition(":") for line in block.decode(errors="replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields}


def write_archives(
    pages: DataFrame, folder: str, smallest_shared: int = SMALLEST_SHARED, package_bytes: int = PACKAGE_BYTES,
) -> DataFrame:
    """Archive all pages (``page_id, url, html``) and return the list of packages: ``path, n_records``.

    Payloads below ``smallest_shared`` bytes are archived in full even if they repeat.
    A task starts the next package when one holds ``package_bytes`` of payloads.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    hashed = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    repeated = store(
        pages.select("page_id", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size"))
        .filter(F.col("size") >= smallest_shared)
        .groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
        .filter("n > 1").select("digest", "first_id"),
        "repeated-payloads",
    )
    revisits = F.when(F.col("first_id") != F.col("page_id"), F.col("first_id"))
    planned = hashed.join(repeated, "digest", "left").select("page_id", "url", "payload", revisits.alias("first_id"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (page_id.as_py(), url.as_py() or "", page.as_py(), first.as_py())
            for batch in batches
            for page_id, url, page, first in zip(batch["page_id"], batch["url"], batch["payload"], batch["first_id"])
        )
        while (first := next(rows, None)) is not None:
            path = f"{folder}/pages-{uuid.uuid4().hex}.wacz"
            # Not a generator of its own: when a package is full, that would close ``rows`` with it.
            n = write_package(path, chain([first], rows), package_bytes)
            yield pa.RecordBatch.from_pylist([{"path": path, "n_records": n}])

    return store(planned.mapInArrow(write, "path string, n_records long"), "packages")


RECORDS = pa.schema([
    ("record_id", pa.string()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
    ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary()),
])
#: Payload bytes that a task hands on at once.
BATCH_BYTES = 16 * 1024 * 1024


def package_records(packages: DataFrame, payloads: bool = True) -> DataFrame:
    """Every indexed record of the packages (``path``), whoever made them.

    Returns ``record_id, url, record_type, refers_to, payload_digest,
    payload_bytes, payload``; the payload is null if not wanted.  The size of a
    revisited payload is what its HTTP header says, null if nothing.  A response
    that does not match its SHA-1 digest is an error.
    """

    def row(path: str, warc: dict[str, str], http: dict[str, str], payload: bytes) -> tuple:
        algorithm, _, digest = warc.get("warc-payload-digest", "").rpartition(":")
        kind, size = warc["warc-type"], len(payload)
        if kind == "revisit":
            size = int(http["content-length"]) if "content-length" in http else None
        elif algorithm == "sha1" and "transfer-encoding" not in http and payload_digest(payload) != digest:
            raise ValueError(f"damaged record {warc['warc-record-id']} in {path}")
        wanted = payload if payloads and kind != "revisit" else None
        return warc["warc-record-id"], warc.get("warc-target-uri"), kind, warc.get("warc-refers-to"), digest or None, size, wanted

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, kind.type) for column, kind in zip(zip(*rows), RECORDS)], schema=RECORDS)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with open_to_read(path) as file:
                for warc, http, payload in PackageReader(file).records():
                    rows.append(row(path, warc, http, payload))
                    size += len(rows[-1][-1] or b"") + 256
                    if size >= BATCH_BYTES:
                        yield table(rows)
                        rows, size = [], 0
        if rows:
            yield table(rows)

    spread = packages.select("path").repartition(max(packages.count(), 1))
    return spread.mapInArrow(
        read, "record_id string, url string, record_type string, refers_to string, payload_digest string, payload_bytes long, payload binary"
    )


def read_archives(packages: DataFrame) -> DataFrame:
    """The archived pages: ``page_id, payload_bytes, payload_digest, record_type, refers_to``."""
    page = lambda name: F.regexp_extract(name, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return package_records(packages, payloads=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the crawled pages in the shared work folder, and list the records as read back."""
    return read_archives(write_archives(read_table(spark, data_dir, "pages"), fresh_path(spark, "archives")))
