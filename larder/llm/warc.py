"""WARC archives of web pages: writing, normalising to one gzip member per record, and reading by offset."""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import io
import json
import re
import zlib

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from larder.llm.storage import Workspace

PAGE_ID = "urn:page:"
_END = b"\r\n"


def _open(path: str, mode: str):
    """A stream on any store that pyarrow knows by its URI; plain paths are local or mounted folders.

    The names that Hadoop gives to S3 are understood; its region and credentials come from the environment.
    """
    path = re.sub("^s3[an]://", "s3://", path)
    store, name = fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)
    if mode == "r":
        return store.open_input_file(name)
    store.create_dir(name.rpartition("/")[0], recursive=True)
    return store.open_output_stream(name, compression=None)


def _full_path(spark, folder: str) -> str:
    """``folder`` with the name of its store: a plain path lies on Spark's default one, which tasks can't know."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()


def record_bytes(headers: dict[str, str | None], block: bytes) -> bytes:
    """One WARC/1.1 record; headers without a value are left out."""
    lines = [f"{k}: {' '.join(v.split())}" for k, v in headers.items() if v is not None]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""])
    return head.encode("utf-8", "replace") + block + _END * 2


def response_block(payload: bytes, length: int | None = None) -> bytes:
    size = len(payload) if length is None else length
    return f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode() + payload


def read_record(stream) -> tuple[dict[str, str], bytes] | None:
    """Headers (names in lower case) and block of the next record; None at the end."""
    line = stream.readline()
    while line in (_END, b"\n"):
        line = stream.readline()
    if not line:
        return None
    headers = {}
    while (line := stream.readline()) not in (_END, b"\n", b""):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        headers[name.strip().lower()] = value.strip()
    size = int(headers.get("content-length", 0))
    block = stream.read(size)
    if len(block) < size:
        raise EOFError("record ends early")
    return headers, block


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                   archive_bytes: int = 256 << 20) -> DataFrame:
    """Write each page as a response record, many to one gzip stream, as simple crawlers do.

    Returns (archive, position, page_id, payload_digest, payload_bytes).  An
    archive is closed once it holds ``archive_bytes``.  All records are dated with
    the time of this call, since pages don't say when they were fetched.  A task that runs again
    writes files of its own; only those of the attempt that counted are listed.
    """
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches):
        context, archive, out, held, number, position = TaskContext.get(), None, None, 0, 0, 0
        for batch in batches:
            rows = []
            for page, link, payload in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None:
                    archive = f"{folder}/pages-{context.partitionId():06d}-{number:03d}-{context.taskAttemptId()}.warc.gz"
                    target = _open(archive, "w")
                    out, held, number, position = gzip.GzipFile(fileobj=target, mode="wb", compresslevel=1, mtime=0), 0, number + 1, 0
                payload = payload or b""
                digest = hashlib.sha1(payload).hexdigest()
                headers = {
                    "WARC-Type": "response", "WARC-Record-ID": f"<{PAGE_ID}{page}>", "WARC-Date": date, "WARC-Target-URI": link,
                    "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response",
                }
                out.write(record_bytes(headers, response_block(payload)))
                rows.append((archive, position, page, digest, len(payload)))
                held, position = held + len(payload), position + 1
                if held >= archive_bytes:
                    out.close()
                    target.close()
                    out = None
            if rows:
                types = (pa.string(), pa.int64(), pa.int64(), pa.string(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                    ["archive", "position", "page_id", "payload_digest", "payload_bytes"],
                )
        if out is not None:
            out.close()
            target.close()

    table = pages.select(F.col(page_id).cast("long"), F.col(url).cast("string"), F.col(html).cast("string").cast("binary"))
    return table.mapInArrow(write, "archive string, position long, page_id long, payload_digest string, payload_bytes long")


def repeated_payloads(records: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """(archive, position, refers_to) of records whose payload of at least ``least_bytes`` another one keeps.

    The largest page_id keeps it; of records that share that id, the last in
    archive order.
    """
    large = records.filter(F.col("payload_bytes") >= least_bytes)
    order = F.struct("page_id", "archive", "position")
    kept = large.groupBy("payload_digest", "payload_bytes").agg(F.max(order).alias("kept"), F.count("*").alias("copies")).filter("copies > 1")
    return large.join(kept, ["payload_digest", "payload_bytes"]).filter(order != F.col("kept")).select(
        "archive", "position", F.col("kept.page_id").alias("refers_to")
    )


def normalise_archives(archives: DataFrame, folder: str, revisits: DataFrame | None = None) -> DataFrame:
    """Rewrite archives so that every record is a gzip member of its own, and index them.

    ``archives`` has a column ``archive`` of paths; each is inflated once, from
    start to end, whatever its members.  ``revisits`` (archive, position,
    refers_to) names records to store as revisits of an equal payload.  Returns
    (archive, offset, length, record_id, record_type, uri) and writes the same
    as JSON lines beside each new archive, to its path and ``.idx``.  If a
    source ends early or is damaged, the records before that point are kept and
    a last row has the type ``damaged``.
    """
    paths = archives.select("archive").distinct()
    if revisits is not None:
        told = revisits.groupBy("archive").agg(F.collect_list(F.struct("position", "refers_to")).alias("revisits"))  # at most an archive's records
        paths = paths.join(told, "archive", "left")
    else:
        paths = paths.withColumn("revisits", F.lit(None).cast("array<struct<position:long,refers_to:long>>"))

    def rewrite(batches):
        for batch in batches:
            for path, told in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                refers = {r["position"]: r["refers_to"] for r in told or ()}
                name = f"{folder}/{path.rpartition('/')[2].removesuffix('.gz').removesuffix('.warc')}-{TaskContext.get().taskAttemptId()}.warc.gz"
                with _open(path, "r") as source, _open(name, "w") as target:
                    rows = [(name, *row) for row in _members(source, target, refers)]
                with _open(f"{name}.idx", "w") as index:
                    for row in rows:
                        index.write(json.dumps(dict(zip(INDEX.names[1:], row[1:], strict=True))).encode() + b"\n")
                columns = list(zip(*rows, strict=True)) or [[]] * len(INDEX)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, INDEX, strict=True)], INDEX.names)

    count = max(1, paths.count())  # one archive to a task; each is a bounded file
    return paths.repartitionByRange(count, "archive").mapInArrow(
        rewrite, "archive string, offset long, length long, record_id string, record_type string, uri string"
    )


INDEX = pa.schema([
    ("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64()),
    ("record_id", pa.string()), ("record_type", pa.string()), ("uri", pa.string()),
])


def _members(source, target, refers: dict[int, int]):
    stream, offset, position = io.BufferedReader(gzip.GzipFile(fileobj=source), 1 << 20), 0, 0
    while True:
        try:
            record = read_record(stream)
        except (EOFError, zlib.error, gzip.BadGzipFile, ValueError):
            yield offset, 0, None, "damaged", None
            return
        if record is None:
            return
        headers, block = record
        if position in refers:
            head, _, payload = block.partition(_END * 2)
            headers |= {
                "warc-type": "revisit", "warc-refers-to": f"<{PAGE_ID}{refers[position]}>",
                "warc-profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            }
            block = head + _END * 2
        names = {name: value for name, value in headers.items() if name != "content-length"}
        member = gzip.compress(record_bytes(names, block), compresslevel=1, mtime=0)
        target.write(member)
        yield offset, len(member), headers.get("warc-record-id"), headers.get("warc-type"), headers.get("warc-target-uri")
        offset, position = offset + len(member), position + 1


def read_archives(index: DataFrame) -> DataFrame:
    """Read records by the offsets of an index: its columns, ``headers`` and ``payload``.

    ``headers`` maps the names of the WARC and HTTP headers, in lower case, to
    their values; an HTTP header's name begins with ``http:``.
    """
    def read(batches):
        opened, path = None, None
        for batch in batches:
            for rows in (batch.slice(k, 100) for k in range(0, batch.num_rows, 100)):
                found = []
                for row in rows.to_pylist():
                    if row["archive"] != path:
                        if opened:
                            opened.close()
                        path = row["archive"]
                        opened = _open(path, "r")
                    opened.seek(row["offset"])
                    headers, block = read_record(io.BytesIO(gzip.decompress(opened.read(row["length"])))) if row["length"] else ({}, b"")
                    head, _, payload = block.partition(_END * 2)
                    for line in head.decode("utf-8", "replace").split("\r\n")[1:]:
                        name, _, value = line.partition(":")
                        headers[f"http:{name.strip().lower()}"] = value.strip()
                    found.append((list(headers.items()), payload))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array([f[0] for f in found], pa.map_(pa.string(), pa.string())), pa.array([f[1] for f in found], pa.binary())],
                    [*INDEX.names, "headers", "payload"],
                )
        if opened:
            opened.close()

    return index.select(*INDEX.names).mapInArrow(
        read, "archive string, offset long, length long, record_id string, record_type string, uri string, headers map<string,string>, payload binary"
    )


def archive_pages(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html", least_bytes: int = 1000) -> DataFrame:
    """Store pages in normalised archives with equal payloads kept once, and return their index.

    A null html is an empty payload, a null url leaves the record without a
    target URI, and every row gets a record of its own, also where rows repeat.
    """
    work = Workspace(pages.sparkSession, "archives")
    folder = lambda name: _full_path(pages.sparkSession, work.folder(name))
    written = work.keep(write_archives(pages, folder("crawl"), page_id, url, html), "records")
    revisits = repeated_payloads(written, least_bytes)
    return work.keep(normalise_archives(written, folder("archives"), revisits), "index")
