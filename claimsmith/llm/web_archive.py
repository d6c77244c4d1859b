"""Web archives (WARC) of pages, with an index that finds a capture by its URL.

Pages are written as gzipped WARC records.  Of pages with the same payload one
record holds it; the others are revisits that point to that record.

The index has two levels.  Captures are sorted by URL with the host reversed, so
that a site's pages lie together, and packed in compressed blocks.  A sparse
directory beside every index file holds the first key of each block.  A search
bisects the file list, then one directory, and reads a single block and a single
record by their byte ranges.

Files go through Arrow's file systems to a shared folder.  A task that runs again
writes new files, and only the files named by the finished run count.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import lru_cache
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsmith.llm.storage import Scratch, shared_folder
from claimsmith.operators.lookup import hot_keys, lookup

#: Shorter payloads are always written in full: a revisit record would hardly be smaller.
REVISIT_BYTES = 1_000
#: A new archive file is begun after this many bytes.
ARCHIVE_BYTES = 1_000_000_000
#: Captures in a block, and blocks in an index file.
BLOCK_LINES, FILE_BLOCKS = 3_000, 1_000
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURES = "entry string, file string, offset long, length long"


class Archive(NamedTuple):
    """A written archive: its folder and number of files, its captures, and each index file with its first entry, in order."""

    folder: str
    files: int
    captures: DataFrame
    index: list[tuple[str, str]]


def url_key(url: str | None) -> str:
    """A URL's sort key: ``https://www.example.com/a?b#c`` gives ``com,example,www)/a?b``."""
    scheme, found, rest = _printable(url or "").partition("://")
    if not found:
        return scheme
    host, path = re.fullmatch(r"([^/?#]*)([^#]*).*", rest).groups()
    return ",".join(reversed(host.rpartition("@")[2].lower().split("."))) + ")" + path


def _printable(text: str) -> str:
    return re.sub(r"[\x00-\x20\x7f]", lambda found: f"%{ord(found[0]):02X}", text)


def _entry(url: str | None, page: int | str | None) -> str:
    return f"{url_key(url)}\t{'' if page is None else page}"


def _record(kind: str, fields: dict[str, str | None], block: bytes) -> bytes:
    lines = {"WARC-Type": kind, **fields, "Content-Length": str(len(block))}
    head = "".join(f"{name}: {value}\r\n" for name, value in lines.items() if value is not None)
    return gzip.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def _page_record(page: dict, date: str) -> bytes:
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    url = lambda name: None if page[name] is None else _printable(page[name])
    fields = {"WARC-Record-ID": f"<urn:page:{'' if page['page_id'] is None else page['page_id']}>", "WARC-Date": date, "WARC-Target-URI": url("url"),
              "Content-Type": "application/http; msgtype=response", "WARC-Payload-Digest": f"sha1:{page['digest']}"}
    if page["refers_to"] is None:
        return _record("response", fields, http + page["payload"])
    fields |= {"WARC-Profile": IDENTICAL, "WARC-Refers-To": f"<urn:page:{page['refers_to']}>", "WARC-Refers-To-Target-URI": url("refers_url"), "WARC-Refers-To-Date": date}
    return _record("revisit", fields, http)


def _read_record(stream: BinaryIO) -> tuple[dict[str, str], bytes] | None:
    """The next record's fields and block; nothing at the end of the stream."""
    if not stream.readline():
        return None
    fields = {}
    while line := stream.readline().strip():
        name, _, value = line.decode().partition(": ")
        fields[name] = value
    block = stream.read(int(fields["Content-Length"]))
    stream.read(4)
    return fields, block


def _page_number(name: str | None) -> int | None:
    digits = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def with_originals(pages: DataFrame, scratch: Scratch) -> DataFrame:
    """Decide for every page whether its record holds the payload or refers to an equal one.

    Of equal payloads of at least ``REVISIT_BYTES`` that of the largest ``page_id`` is kept; a page
    without an id is always kept.  Returns ``page_id``, ``url``, ``digest``, ``payload`` (null if it
    is not written), ``refers_to`` and ``refers_url``.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    whole = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload"), F.sha1(payload).alias("digest"))
    large = scratch.store("digests", whole.where((F.octet_length("payload") >= REVISIT_BYTES) & F.col("page_id").isNotNull()).select("page_id", "url", "digest"))
    originals = large.groupBy("digest").agg(F.max(F.struct("page_id", "url")).alias("kept"), F.min("page_id").alias("least")).where("least < kept.page_id").select(
        "digest", F.col("kept.page_id").alias("refers_to"), F.col("kept.url").alias("refers_url"))
    # One payload may be that of a large share of all pages: it is looked up without the payloads, by many tasks.
    revisits = scratch.store("revisits", lookup(large, originals, "digest", how="inner", hot=hot_keys(large, "digest")).where("page_id < refers_to"))
    full = whole.join(revisits.select("page_id", "digest").distinct(), ["page_id", "digest"], "left_anti")
    return full.unionByName(revisits, allowMissingColumns=True)


def write_archive(pages: DataFrame, folder: str, captured: datetime | None = None) -> Archive:
    """Write ``pages(page_id, url, html)`` as WARC files with an index into ``folder``, a new one on shared storage.

    Every row gets a record, repeated rows and rows with nulls too.  A null html is an empty page.  Control
    characters and blanks in a URL are percent-encoded.
    """
    spark = pages.sparkSession
    scratch = Scratch(spark)
    date = (captured or datetime.now(timezone.utc)).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        out, name = None, ""
        for batch in batches:
            made = []
            for page in (row for part in range(0, batch.num_rows, 100) for row in batch.slice(part, 100).to_pylist()):
                if out is None or out.tell() > ARCHIVE_BYTES:
                    if out:
                        out.close()
                    name = f"pages-{uuid.uuid4().hex}.warc.gz"
                    out = store.open_output_stream(f"{base}/{name}", compression=None)
                    about = {"WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": date, "WARC-Filename": name, "Content-Type": "application/warc-fields"}
                    out.write(_record("warcinfo", about, b"format: WARC File Format 1.1\r\n"))
                record = _page_record(page, date)
                made.append((_entry(page["url"], page["page_id"]), name, out.tell(), len(record)))
                out.write(record)
            yield _captures(made)
        if out:
            out.close()

    captures = scratch.store("captures", with_originals(pages, scratch).select("page_id", "url", "digest", "payload", "refers_to", "refers_url").mapInArrow(write, CAPTURES))
    scratch.drop("digests", "revisits")
    return Archive(folder, captures.select("file").distinct().count(), captures, _write_index(captures, folder))


def _captures(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.string(), pa.string(), pa.int64(), pa.int64())
    columns = zip(*rows, strict=True) if rows else ((),) * 4
    return pa.record_batch([pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)], names=["entry", "file", "offset", "length"])


def _write_index(captures: DataFrame, folder: str) -> list[tuple[str, str]]:
    """Write the sorted captures; returns one line per index file, that is one per three million captures."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        lines = (line for batch in batches for line in zip(*(column.to_pylist() for column in batch.columns), strict=True))
        line = next(lines, None)
        while line:
            name, first, directory = f"index-{uuid.uuid4().hex}", line[0], []
            with store.open_output_stream(f"{base}/{name}.gz", compression=None) as out:
                while line and len(directory) < FILE_BLOCKS:
                    start, block = line[0], []
                    while line and len(block) < BLOCK_LINES:
                        block.append("\t".join(map(str, line)))
                        line = next(lines, None)
                    packed = gzip.compress("\n".join(block).encode(), mtime=0)
                    directory.append(f"{start}\t{out.tell()}\t{len(packed)}")
                    out.write(packed)
            with store.open_output_stream(f"{base}/{name}.directory") as out:
                out.write("\n".join(directory).encode())
            yield pa.record_batch({"entry": [first], "file": [name]})

    ordered = captures.repartitionByRange("entry", "file", "offset").sortWithinPartitions("entry", "file", "offset")
    return sorted(tuple(row) for row in ordered.mapInArrow(write, "entry string, file string").collect())


class _Index:
    """Reads blocks of an index; the last ones stay in memory, as sorted searches come back to them."""

    def __init__(self, folder: str, files: list[tuple[str, str]]):
        self.store, self.base = fs.FileSystem.from_uri(folder)
        self.files = files
        self.directory = lru_cache(4)(self._directory)
        self.block = lru_cache(4)(self._block)

    def _directory(self, name: str) -> list[tuple[str, int, int]]:
        with self.store.open_input_stream(f"{self.base}/{name}.directory", compression=None) as source:
            lines = (line.rsplit("\t", 2) for line in source.read().decode().split("\n"))
            return [(entry, int(start), int(length)) for entry, start, length in lines]

    def _block(self, name: str, start: int, length: int) -> list[tuple[str, str, int, int]]:
        with self.store.open_input_file(f"{self.base}/{name}.gz") as source:
            text = gzip.decompress(source.read_at(length, start)).decode()
        lines = (line.rsplit("\t", 3) for line in text.split("\n"))
        return [(entry, file, int(offset), int(size)) for entry, file, offset, size in lines]

    def between(self, low: str, high: str) -> Iterator[tuple[str, str, int, int]]:
        """Captures whose entries lie from ``low`` to ``high``, both included."""
        first = lambda item: item[0]
        # Equal entries may begin at the end of the block before the first that starts with them.
        for _, name in self.files[max(0, _before(self.files, low)) : bisect_right(self.files, high, key=first)]:
            blocks = self.directory(name)
            for _, start, length in blocks[max(0, _before(blocks, low)) : bisect_right(blocks, high, key=first)]:
                yield from (line for line in self.block(name, start, length) if low <= line[0] <= high)


def _before(items: list[tuple], low: str) -> int:
    """The last item that begins before ``low``."""
    return bisect_left(items, low, key=lambda item: item[0]) - 1


def find_captures(wanted: DataFrame, archive: Archive) -> DataFrame:
    """Look up ``wanted(url, page_id)`` in the index: ``(url, page_id, file, offset, length)`` of every capture found.

    With a null ``page_id`` all captures of the URL are returned.
    """
    folder, index = archive.folder, archive.index

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _Index(folder, index)
        for batch in batches:
            for row in batch.to_pylist():
                low = _entry(row["url"], row["page_id"])
                high = low if row["page_id"] is not None else low + "\U0010ffff"
                found = list(reader.between(low, high))
                for part in range(0, len(found), BLOCK_LINES):
                    some = found[part : part + BLOCK_LINES]
                    pages = [_page_number(entry.rpartition("\t")[2]) for entry, *_ in some]
                    _, files, offsets, lengths = zip(*some, strict=True)
                    yield pa.record_batch({"url": pa.array([row["url"]] * len(some), pa.string()), "page_id": pa.array(pages, pa.int64()), "file": files, "offset": offsets, "length": lengths})

    host = F.reverse(F.split(F.lower(F.regexp_extract("url", "://([^/?#]*)", 1)), r"\."))
    near = wanted.select("url", "page_id").repartitionByRange(host, "url", "page_id").sortWithinPartitions(host, "url", "page_id")
    return near.mapInArrow(search, "url string, page_id long, file string, offset long, length long")


def _page(fields: dict[str, str], block: bytes) -> tuple:
    kind = fields["WARC-Type"]
    payload = block.partition(b"\r\n\r\n")[2] if kind == "response" else None
    return (_page_number(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), kind, _page_number(fields.get("WARC-Refers-To")),
            fields.get("WARC-Refers-To-Target-URI"), fields["WARC-Payload-Digest"].removeprefix("sha1:"), payload)


RECORDS = "page_id long, url string, record_type string, refers_to long, refers_url string, stated_digest string, payload binary"
_KINDS = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.binary())


def _batches(pages: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    """Batches of about 16 MB, so that long pages don't pile up in memory."""
    rows, size = [], 0
    for page in pages:
        rows.append(page)
        size += len(page[-1] or b"") + 200
        if size > 1 << 24:
            yield _batch(rows)
            rows, size = [], 0
    if rows:
        yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [field.split()[0] for field in RECORDS.split(", ")]
    return pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), _KINDS, strict=True)], names=names)


def read_archive(archive: Archive) -> DataFrame:
    """Read all page records, file by file from start to end; ``payload`` is null for revisits."""
    folder = archive.folder

    def pages(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        store, base = fs.FileSystem.from_uri(folder)
        for name in (name for batch in batches for name in batch.column(0).to_pylist()):
            with store.open_input_stream(f"{base}/{name}", compression=None, buffer_size=1 << 20) as source, gzip.GzipFile(fileobj=source) as records:
                while record := _read_record(records):
                    if record[0]["WARC-Type"] != "warcinfo":
                        yield _page(*record)

    # A file name is a small row but much work, so the names are dealt out by number.
    return archive.captures.select("file").distinct().repartition(max(1, archive.files), "file").mapInArrow(lambda batches: _batches(pages(batches)), RECORDS)


def fetch_records(captures: DataFrame, archive: Archive) -> DataFrame:
    """Read single records, ``captures(file, offset, length)``, by their byte ranges."""
    folder = archive.folder

    def pages(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        store, base = fs.FileSystem.from_uri(folder)
        source, name = None, None
        for batch in batches:
            for file, offset, length in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if file != name:
                    source, name = store.open_input_file(f"{base}/{file}"), file
                yield _page(*_read_record(io.BytesIO(gzip.decompress(source.read_at(length, offset)))))

    ordered = captures.select("file", "offset", "length").repartition(max(1, archive.files), "file").sortWithinPartitions("file", "offset")
    return ordered.mapInArrow(lambda batches: _batches(pages(batches)), RECORDS)


def payload_digests(archive: Archive) -> DataFrame:
    """Size and SHA-1 of every page's full payload, as read back from the archive.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` (response or revisit) and
    ``refers_to``.  The payload of a revisit is that of the record it refers to, found through the index.
    """
    scratch = Scratch(archive.captures.sparkSession)
    measured = {"payload_bytes": F.octet_length("payload").cast("long"), "payload_digest": F.sha1("payload")}
    records = scratch.store("records", read_archive(archive).withColumns(measured).drop("payload"))
    revisits = records.where("record_type = 'revisit'").select("page_id", "record_type", "refers_to", F.col("stated_digest").alias("payload_digest"))
    wanted = records.where("record_type = 'revisit'").select(F.col("refers_url").alias("url"), F.col("refers_to").alias("page_id")).distinct()
    originals = fetch_records(find_captures(wanted, archive), archive).where("record_type = 'response'").select(*[c.alias(name) for name, c in measured.items()])
    originals = scratch.store("originals", originals.distinct())
    resolved = lookup(revisits, originals, "payload_digest", hot=hot_keys(revisits, "payload_digest"))
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return records.where("record_type = 'response'").select(*columns).unionByName(resolved.select(*columns))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages in a new folder under the checkpoint folder and read them back."""
    return payload_digests(write_archive(spark.read.parquet(f"{root}/pages.parquet"), shared_folder(spark)))
