"""Web pages in WARC archives whose records can be read one by one.

Archives are first written as one gzip stream each, the way many crawls deliver
them. The normaliser inflates such a stream once, writes every record as a gzip
member of its own and notes where it lies; these notes are the sidecar index.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from niaga.session import Scratch

# Payloads shorter than this are stored anew however often they occur.
LEAST_REVISIT_BYTES = 100
CHUNK = 1 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "archive string, offset long, length long, page_id long"
RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def with_duplicates_marked(pages: DataFrame, scratch: Scratch) -> DataFrame:
    """page_id, url, payload, digest, and in ``refers_to`` the page that first has the same payload, if another.

    The first page is the one of the least page_id; pages without an id refer to it.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select("page_id", F.col("url").cast("string"), html.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    repeated = (
        rows.where(F.octet_length("payload") >= LEAST_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("pages"))
        .where("pages > 1")
        .select(F.col("digest").alias("repeated"), "first")
    )
    repeated = scratch.keep(repeated, "repeated")
    other = ~F.col("page_id").eqNullSafe(F.col("first"))
    return rows.join(repeated, F.col("digest") == F.col("repeated"), "left").select(
        "page_id", "url", "payload", "digest", F.when(other, F.col("first")).alias("refers_to")
    )


def page_urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_of(urn: str | None) -> int | None:
    number = (urn or "").strip("<>").rpartition(":")[2]
    return int(number) if number else None


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit has the HTTP headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    target = "".join(c if c.isprintable() and c not in " <>" else "%20" for c in url or "about:blank")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": page_urn(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": target,
        "WARC-Payload-Digest": f"sha256:{digest}",
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": page_urn(refers_to), "WARC-Profile": PROFILE}
    fields |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def write_archives(marked: DataFrame, folder: str, date: str) -> DataFrame:
    """Write each partition as one gzip stream below ``folder``; the paths of the archives.

    Every attempt of a task writes a file of its own, and only those of
    attempts that ended well are in the result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        files.create_dir(root)
        name, written = f"{uuid.uuid4().hex}.warc.gz", False
        with files.open_output_stream(f"{root}/{name}", compression=None) as out:
            pack = zlib.compressobj(wbits=31)
            for batch in batches:
                for row in zip(*batch.columns):
                    out.write(pack.compress(record(*(value.as_py() for value in row), date)))
                    written = True
            out.write(pack.flush())
        if written:
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"])], names=["archive"])
        else:
            files.delete_file(f"{root}/{name}")

    return marked.select("page_id", "url", "payload", "digest", "refers_to").mapInArrow(run, "archive string")


def read_head(stream) -> dict[str, str] | None:
    """The header fields of the next record or HTTP message; None at the end."""
    first = stream.readline()
    if not first:
        return None
    fields = {}
    while (line := stream.readline().strip()):
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
    return fields


def normalise(source, out) -> Iterator[tuple[int, int, int | None]]:
    """Copy an archive record by record, each as its own gzip member; (offset, length, page_id) of each.

    However large a record is, only ``CHUNK`` bytes of it are held at once.
    """
    offset = 0
    with gzip.open(source) as stream:
        while (fields := read_head(stream)) is not None:
            pack = zlib.compressobj(wbits=31)
            head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
            length = out.write(pack.compress(head.encode()))
            left = int(fields["content-length"]) + 4
            while left:
                data = stream.read(min(left, CHUNK))
                if not data:
                    raise ValueError("the archive ends within a record")
                left -= len(data)
                length += out.write(pack.compress(data))
            length += out.write(pack.flush())
            yield offset, length, page_of(fields["warc-record-id"])
            offset += length


class Counted:
    """A stream whose ``write`` returns the bytes written."""

    def __init__(self, stream):
        self.stream = stream

    def write(self, data: bytes) -> int:
        self.stream.write(data)
        return len(data)


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite archives below ``folder`` with a gzip member for each record; the index of all records."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0).to_pylist():
                source, path = FileSystem.from_uri(archive)
                files, root = FileSystem.from_uri(folder)
                files.create_dir(root)
                name = f"{uuid.uuid4().hex}.warc.gz"
                with source.open_input_stream(path, compression=None) as data:
                    with files.open_output_stream(f"{root}/{name}", compression=None) as out:
                        rows = list(normalise(data, Counted(out)))
                offsets, lengths, pages = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([f"{folder}/{name}"] * len(rows)), *(pa.array(c, pa.int64()) for c in (offsets, lengths, pages))],
                    names=["archive", "offset", "length", "page_id"],
                )

    # One archive to a task. Their names are too few bytes for Spark to choose the number of tasks by size.
    return archives.repartition(max(1, archives.count())).mapInArrow(run, INDEX)


def read_record(data: bytes) -> tuple[int | None, int, str, str, int | None, bytes | None]:
    """page_id, payload size and digest, record type, page referred to, and payload (None in a revisit)."""
    inflated = gzip.decompress(data)
    head, _, rest = inflated.partition(b"\r\n\r\n")
    fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode().split("\r\n")[1:])}
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    size = next(int(x.partition(b":")[2]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
    digest, kind = fields["warc-payload-digest"].partition(":")[2], fields["warc-type"]
    if kind == "response" and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"the payload of record {fields['warc-record-id']} is damaged")
    return (
        page_of(fields["warc-record-id"]),
        size,
        digest,
        kind,
        page_of(fields.get("warc-refers-to")),
        payload if kind == "response" else None,
    )


def read_archives(index: DataFrame) -> DataFrame:
    """The records an index names, each read by its own offset; responses come with their payloads."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
        names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
        opened, data = None, None

        def pack(rows: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)], names=names)

        for batch in batches:
            rows, held = [], 0
            for archive, offset, length in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if archive != opened:
                    files, path = FileSystem.from_uri(archive)
                    opened, data = archive, files.open_input_file(path)
                data.seek(offset)
                rows.append(read_record(data.read(length)))
                held += rows[-1][1]
                if held > 8 * CHUNK:
                    yield pack(rows)
                    rows, held = [], 0
            if rows:
                yield pack(rows)

    archives = index.select("archive").distinct().count()
    rows = index.repartition(max(1, archives), "archive").sortWithinPartitions("archive", "offset")
    return rows.mapInArrow(run, RECORD)


def archive_pages(pages: DataFrame, folder: str | None = None, date: datetime | None = None) -> DataFrame:
    """Write a record for each row of ``pages`` and return the index: archive, offset, length, page_id.

    The archives go below ``folder``, which the cluster must share; by default
    below its checkpoint folder. Of pages with equal payloads of at least
    ``LEAST_REVISIT_BYTES`` one is stored, the others revisit it. A null page
    is an empty payload, a null URL ``about:blank``. Rows that repeat a page_id
    and payload are each stored. An empty table writes nothing and gives an
    empty index; other columns are not read.
    """
    scratch = Scratch.new(pages.sparkSession, "web-archives")
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    streams = scratch.path("streams")
    archives = scratch.keep(write_archives(with_duplicates_marked(pages, scratch), streams, stamp), "archives")
    index = scratch.keep(normalise_archives(archives, folder or scratch.path("records")), "index")
    scratch.kept.add("streams")
    scratch.drop("streams")
    return index


def page_records(pages: DataFrame) -> DataFrame:
    """Archive all pages, read the archives back and list their records without the payloads."""
    return read_archives(archive_pages(pages)).drop("payload")
