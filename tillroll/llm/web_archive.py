"""Web archives (WARC) with a two-level capture index.

Pages are written as WARC records, each compressed on its own, so that any one
can be read by its place in the file. Captures with equal payloads are stored
once; the others are revisit records that name the stored one.

The index lists captures by URL key: the host's labels in reverse, then the
path, so that the pages of a site stand together. Sorted lines are packed into
compressed blocks, and a sparse directory at the end of each index file keeps
the first key of every block. To find a URL, the file is chosen by its key
range, the directory is searched by bisection, one or a few blocks are unpacked,
and only the records wanted are read, in the order in which they are stored.

Files are written under names of their own for each attempt of a task. Only those
that a finished task reports are ever read, so a lost executor leaves no trace
in the results.
"""

from __future__ import annotations

import base64
import datetime
import gzip
import hashlib
import json
import re
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.scratch import Scratch
from tillroll.plans.dataset import shared_root

FILE_BYTES = 1 << 30
BLOCK_LINES = 2048
READ_BYTES = 4 << 20
GAP_BYTES = 64 << 10

_URL = re.compile(r"(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)([^#]*)", re.DOTALL)
_UNSAFE = re.compile(r"[\x00-\x20\x7f-\U0010ffff]")
_CAPTURE = "page_id long, url_key string, file string, start long, size long"
_RECORD = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()),
                     ("payload_digest", pa.string()), ("payload", pa.binary())])


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder given as a path or a URI."""
    if uri.startswith("file:"):
        uri = "/" + uri[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(uri)


def url_key(url: str) -> str:
    """A URL with its host's labels reversed: ``http://www.shop.com:80/a?b`` gives ``com,shop,www)/a?b``.

    Scheme, user, port and fragment are dropped. Text without a host is kept after a bare ``)``.
    """
    match = _URL.match(url)
    if not match:
        return ")" + url
    host = re.sub(r":\d*$", "", match[1].rpartition("@")[2]).lower().rstrip(".")
    return ",".join(reversed(host.split("."))) + ")" + (match[2] or "/")


def _header_safe(text: str) -> str:
    """Text for a header line: blanks, control and non-ASCII characters as percent codes."""
    return _UNSAFE.sub(lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), text)


def page_url(page_id: Column, url: Column) -> Column:
    """The URL a page is filed under: its own, or one made of its id."""
    return F.coalesce(url, F.concat(F.lit("urn:page:"), page_id))


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int, url: str, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One compressed WARC record; a revisit has no payload of its own."""
    headers = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
               f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}",
               f"WARC-Target-URI: {_header_safe(url)}",
               "Content-Type: application/http;msgtype=response", f"WARC-Payload-Digest: sha1:{_digest(payload)}"]
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    if refers_to is None:
        block += payload
    else:
        headers += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                    f"WARC-Refers-To: <urn:page:{refers_to}>"]
    headers.append(f"Content-Length: {len(block)}")
    return gzip.compress("\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def _parsed(record: bytes) -> dict:
    """The fields and payload of one compressed WARC record."""
    head, _, rest = gzip.decompress(record).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]

    def page(name: str) -> int | None:
        return int(fields[name][len("<urn:page:"):-1]) if name in fields else None

    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = None if fields["WARC-Type"] == "revisit" else block.partition(b"\r\n\r\n")[2]
    if payload is not None and _digest(payload) != digest:
        raise ValueError(f"{fields['WARC-Record-ID']}: the payload doesn't match its digest")
    return {"page_id": page("WARC-Record-ID"), "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To"),
            "url": fields["WARC-Target-URI"], "payload_digest": digest, "payload": payload}


def _captures(rows: list) -> pa.RecordBatch:
    page, key, file, start, size = zip(*rows) if rows else [()] * 5
    return pa.RecordBatch.from_arrays(
        [pa.array(page, pa.int64()), pa.array(key, pa.string()), pa.array(file, pa.string()), pa.array(start, pa.int64()),
         pa.array(size, pa.int64())], names=["page_id", "url_key", "file", "start", "size"])


def _archived(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open(folder)
        store.create_dir(path, recursive=True)
        name, out, at = None, None, 0
        try:
            for batch in batches:
                rows = []
                for row in batch.to_pylist():
                    if out is None or at >= FILE_BYTES:
                        if out is not None:
                            out.close()
                        name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                        out = store.open_output_stream(f"{path}/{name}", compression=None)
                    record = _record(row["page_id"], row["url"], (row["html"] or "").encode(), row["refers_to"], date)
                    out.write(record)
                    rows.append((row["page_id"], url_key(row["url"]), name, at, len(record)))
                    at += len(record)
                yield _captures(rows)
        finally:
            if out is not None:
                out.close()
    return run


def _indexed(folder: str):
    """Packs sorted captures into an index file: blocks, then the directory, then the directory's place."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open(folder)
        name, lines, directory, at, last = f"{uuid.uuid4().hex}.cdx", [], [], 0, None
        out = None

        def pack() -> None:
            nonlocal at
            block = zlib.compress(json.dumps(lines).encode())
            out.write(block)
            directory.append((lines[0][1], at, len(block)))
            at += len(block)
            lines.clear()

        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    out = store.open_output_stream(f"{path}/{name}", compression=None)
                last = row["url_key"]
                lines.append((row["page_id"], last, row["file"], row["start"], row["size"]))
                if len(lines) == BLOCK_LINES:
                    pack()
        if out is None:
            return
        if lines:
            pack()
        packed = zlib.compress(json.dumps(directory).encode())
        out.write(packed)
        out.close()
        yield pa.RecordBatch.from_arrays(
            [pa.array([name]), pa.array([at]), pa.array([len(packed)]), pa.array([directory[0][0]]), pa.array([last])],
            names=["index", "start", "size", "first_key", "last_key"])
    return run


def _asked(files: list):
    """For each URL's key, the index files whose range of keys covers it."""
    last_keys = [f["last_key"] for f in files]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for key in {url_key(url) for url in batch.column("url").to_pylist()}:
                at = bisect_left(last_keys, key)
                while at < len(files) and files[at]["first_key"] <= key:
                    found.append({"index": files[at]["index"], "start": files[at]["start"], "size": files[at]["size"], "url_key": key})
                    at += 1
            yield pa.RecordBatch.from_pylist(found, pa.schema([("index", pa.string()), ("start", pa.int64()),
                                                               ("size", pa.int64()), ("url_key", pa.string())]))
    return run


def _looked_up(folder: str):
    """The captures of the wanted keys, which come sorted by index file and key."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open(folder)
        index = file = directory = firsts = None
        held, block, keys = -1, [], []
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if row["index"] != index:
                    index, held = row["index"], -1
                    file = store.open_input_file(f"{path}/{index}")
                    directory = json.loads(zlib.decompress(file.read_at(row["size"], row["start"])))
                    firsts = [first for first, _, _ in directory]
                # The key may begin in the block before the first that starts with it.
                at = max(0, bisect_left(firsts, row["url_key"]) - 1)
                while at < len(directory) and firsts[at] <= row["url_key"]:
                    if at != held:
                        _, start, size = directory[at]
                        held, block = at, json.loads(zlib.decompress(file.read_at(size, start)))
                        keys = [line[1] for line in block]
                    place = bisect_left(keys, row["url_key"])
                    while place < len(block) and keys[place] == row["url_key"]:
                        found.append(block[place])
                        place += 1
                        if len(found) == 10_000:
                            yield _captures(found)
                            found = []
                    at += 1
            yield _captures(found)
    return run


def _spans(rows: list[dict]) -> Iterator[list[dict]]:
    """Records that one read covers: near each other in one file, and not too much together."""
    span: list[dict] = []
    for row in rows:
        if span and (row["file"] != span[0]["file"] or row["start"] + row["size"] - span[0]["start"] > READ_BYTES
                     or row["start"] - span[-1]["start"] - span[-1]["size"] > GAP_BYTES):
            yield span
            span = []
        span.append(row)
    if span:
        yield span


def _read(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open(folder)
        name, file = None, None
        for batch in batches:
            for span in _spans(batch.to_pylist()):
                if span[0]["file"] != name:
                    name = span[0]["file"]
                    file = store.open_input_file(f"{path}/{name}")
                low = span[0]["start"]
                data = file.read_at(span[-1]["start"] + span[-1]["size"] - low, low)
                records = [_parsed(data[r["start"] - low:r["start"] - low + r["size"]]) for r in span]
                yield pa.RecordBatch.from_pylist(records, _RECORD)
    return run


class WebArchive:
    """WARC files and their capture index in one folder."""

    def __init__(self, spark: SparkSession, folder: str, indexes: DataFrame):
        self.spark, self.folder, self.indexes = spark, folder, indexes

    @classmethod
    def write(cls, pages: DataFrame, folder: str | None = None, date: str | None = None) -> "WebArchive":
        """Archive ``pages`` (``page_id, url, html``) in a new folder of the shared one.

        Of pages with equal html, the one with the largest page_id is stored and the others revisit it.
        Null html counts as empty; rows without page_id are left out; a repeated row is archived each time.
        A page without URL is filed under one made of its id.
        """
        spark = pages.sparkSession
        scratch = Scratch(spark, "web-archive")
        folder = folder or f"{shared_root(spark)}/web-archive-{uuid.uuid4().hex}"
        date = date or datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        digest = F.sha2(F.coalesce("html", F.lit("")).cast("binary"), 256)
        pages = pages.where("page_id is not null").select(
            F.col("page_id").cast("long"), page_url(F.col("page_id"), F.col("url")).alias("url"), "html")
        # Only ids and digests are grouped; the pages themselves are joined by id.
        digests = scratch.keep(pages.select("page_id", digest.alias("digest")))
        stored = scratch.keep(digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("low"))
                              .where("low < refers_to").drop("low"))
        revisits = scratch.keep(digests.join(stored, "digest").where("page_id < refers_to").distinct())
        told = pages.withColumn("digest", digest).join(revisits, ["page_id", "digest"], "left").drop("digest")
        captures = scratch.keep(told.mapInArrow(_archived(folder, date), _CAPTURE))
        # Sorted by page as well, so that many captures of one URL fill several index files.
        lines = captures.repartitionByRange("url_key", "page_id").sortWithinPartitions("url_key", "page_id")
        indexes = scratch.keep(lines.mapInArrow(_indexed(folder), "index string, start long, size long, first_key string, last_key string"))
        scratch.drop(digests, stored, revisits, captures)
        return cls(spark, folder, indexes)

    def find(self, urls: DataFrame) -> DataFrame:
        """The captures of all ``url`` values: ``page_id, url_key, file, start, size``.

        URLs that differ only in what the key leaves out find the same captures; repeated and null ones add nothing.
        """
        # One row for each index file: as many as the index was sorted into partitions.
        files = [r.asDict() for r in self.indexes.orderBy("first_key", "last_key").collect()]
        asked = (urls.where("url is not null").select("url")
                 .mapInArrow(_asked(files), "index string, start long, size long, url_key string").distinct())
        return (asked.repartition("index").sortWithinPartitions("index", "url_key")
                .mapInArrow(_looked_up(self.folder), _CAPTURE))

    def read(self, captures: DataFrame) -> DataFrame:
        """The records of ``captures``: ``page_id, record_type, refers_to, url, payload_digest, payload``.

        Neighbouring records are read together. A revisit has no payload.
        """
        places = captures.select("file", "start", "size")
        return (places.repartitionByRange("file", "start").sortWithinPartitions("file", "start")
                .mapInArrow(_read(self.folder), "page_id long, record_type string, refers_to long, url string, "
                                                "payload_digest string, payload binary"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All ``pages`` written to web archives and read back through the capture index.

    Payload size and digest of a revisit are those of the page it refers to.
    """
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").where("page_id is not null")
    archive = WebArchive.write(pages)
    captures = archive.find(pages.select(page_url(F.col("page_id"), F.col("url")).alias("url")))
    # Written before the join, so that Spark can split a page that many revisit.
    records = Scratch(spark, "archived-pages").keep(
        archive.read(captures).withColumn("payload_bytes", F.length("payload").cast("long")).drop("payload", "url"))
    sizes = (records.where("record_type = 'response'").groupBy(F.col("page_id").alias("stored"), "payload_digest")
             .agg(F.max("payload_bytes").alias("stored_bytes")))
    return (records.withColumn("stored", F.coalesce("refers_to", "page_id")).join(sizes, ["stored", "payload_digest"])
            .select("page_id", F.col("stored_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to"))
