"""Web archives (WARC): deterministic sharded files with regenerated headers and digests.

Records are range-sorted by page id and written by the task that holds their range, one gzip
member each. A file is closed once its compressed size reaches a limit. Names, headers and
record ids depend on the pages alone, so a task that runs twice writes the same bytes. Files
appear under their final names when complete, and a manifest says which belong to the archive.

Pages with the same payload are stored once: the one with the largest id is the response, and
the others are revisit records that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenpulse.llm import storage
from tokenpulse.llm.skew import join_summary

#: Payloads below this many bytes are stored as they come, even if repeated.
LEAST_SHARED_BYTES = 1000
#: Compressed bytes after which a file is closed.
FILE_BYTES = 256 << 20
#: All records' date unless another is given, as archives must not depend on the clock.
DATE = "1970-01-01T00:00:00Z"

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NAMESPACE = uuid.uuid5(uuid.NAMESPACE_URL, "urn:page")

FILES = "file string, n_records bigint, n_bytes bigint"
RECORDS = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"


def _record_id(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(_NAMESPACE, str(page_id))}>"


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _target(page_id: int | None, url: str | None) -> str:
    """A page's address on one line; pages without one are named by their id."""
    return "".join(c if c.isprintable() and c != " " else f"%{ord(c):02X}" for c in url or "") or f"urn:page:{page_id}"


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record: WARC headers, then the HTTP headers, and for a response the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": _target(page_id, url),
        "WARC-Payload-Digest": _digest(payload),
        "WARC-Block-Digest": _digest(block),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if page_id is not None:
        head["Page-ID"] = page_id
    if revisit:
        head |= {"WARC-Profile": PROFILE, "WARC-Refers-To": _record_id(refers_to), "Refers-To-Page-ID": refers_to}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def revisits(pages: DataFrame, uri: str) -> DataFrame:
    """Payloads that another page stores: ``page_id``, ``digest`` and ``refers_to``.

    Digests are stored below ``uri``, so that each payload is hashed once.
    """
    payload = F.coalesce("html", F.lit(""))
    long = pages.where(F.octet_length(payload) >= LEAST_SHARED_BYTES).select("page_id", F.sha1(payload.cast("binary")).alias("digest"))
    long = storage.stored(long, f"{uri}/digests")
    # Most payloads are unique and need no join.
    shared = long.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("times")).where("times > 1")
    found = join_summary(long, storage.stored(shared, f"{uri}/shared"), ["digest"])
    return found.where("page_id < refers_to").select("page_id", "digest", "refers_to").distinct()


def write_archives(pages: DataFrame, uri: str, file_bytes: int = FILE_BYTES, date: str = DATE) -> DataFrame:
    """Write one record per row of ``pages``; returns the manifest, one row per file.

    ``pages`` holds ``page_id``, ``url`` and ``html``; other columns are ignored. A null payload
    is empty, and a null or empty address becomes ``urn:page:<id>``. Rows repeating a page id are
    each written. An empty table gives an empty manifest.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, files = TaskContext.get().partitionId(), []
        owner, refers = None, {}  # one page's references, by payload
        with ExitStack() as opened:
            out = None
            for batch in batches:
                for row in batch.to_pylist():
                    page = row["page_id"]
                    if row["refers_to"] is not None:  # sorted before the page's own rows
                        owner, refers = page, refers if page == owner else {}
                        refers[row["digest"]] = row["refers_to"]
                        continue
                    if out is None or files[-1]["n_bytes"] >= file_bytes:
                        opened.close()
                        name = f"pages-{shard:06d}-{len(files):05d}.warc.gz"
                        out = opened.enter_context(storage.finished_file(uri, name))
                        files.append({"file": name, "n_records": 0, "n_bytes": 0})
                    payload = (row["html"] or "").encode()
                    shared = refers.get(hashlib.sha1(payload).hexdigest()) if page == owner else None
                    record = _record(page, row["url"], payload, shared, date)
                    data = gzip.compress(record, 6, mtime=0)
                    out.write(data)
                    files[-1]["n_records"] += 1
                    files[-1]["n_bytes"] += len(data)
        if files:
            yield pa.RecordBatch.from_pylist(files)

    spark = pages.sparkSession
    found = storage.stored(revisits(pages, uri), f"{uri}/revisits")
    # A page's reference travels beside it in the same sort, which spares a join of payloads.
    rows = pages.select("page_id", "url", "html", F.lit(None).cast("bigint").alias("refers_to")).unionByName(
        found, allowMissingColumns=True
    )
    ordered = rows.repartitionByRange("page_id").sortWithinPartitions("page_id", F.col("refers_to").desc_nulls_last(), "url", "html")
    ordered.mapInArrow(write, FILES).write.parquet(f"{uri}/manifest")
    return spark.read.schema(FILES).parquet(f"{uri}/manifest")


def _headers(stream: BinaryIO) -> dict[str, str]:
    """Header lines up to the empty one; the first line is kept under an empty name."""
    head = {"": stream.readline().decode().strip()}
    while line := stream.readline().strip():
        key, _, value = line.decode().partition(": ")
        head[key] = value
    return head


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """WARC headers, HTTP headers and payload of each record of an uncompressed stream."""
    while (head := _headers(stream))[""]:
        left = int(head["Content-Length"])
        block = stream.read(left)
        if _digest(block) != head["WARC-Block-Digest"]:
            raise ValueError(f"damaged record {head['WARC-Record-ID']}")
        lines, _, payload = block.partition(b"\r\n\r\n")
        http = dict(line.partition(": ")[::2] for line in lines.decode().split("\r\n")[1:])
        stream.read(4)
        yield head, http, payload


def read_archives(manifest: DataFrame, uri: str) -> DataFrame:
    """One row per record of the manifest's files.

    Sizes and digests are those of the full payload: taken from it for a response, and from the
    headers for a revisit, which has none.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.column("file").to_pylist():
                rows = []
                with storage.read_file(uri, file) as raw, gzip.open(raw) as stream:
                    for head, http, payload in read_records(stream):
                        page, to = (head.get(k) for k in ("Page-ID", "Refers-To-Page-ID"))
                        stored = head["WARC-Type"] == "response"
                        size = len(payload) if stored else int(http["Content-Length"])
                        sha1 = hashlib.sha1(payload).hexdigest() if stored else base64.b32decode(head["WARC-Payload-Digest"][5:]).hex()
                        rows.append((page and int(page), size, sha1, head["WARC-Type"], to and int(to)))
                names = [c.split()[0] for c in RECORDS.split(", ")]
                kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    tasks = manifest.sparkSession.sparkContext.defaultParallelism * 4
    return manifest.repartition(tasks, "file").mapInArrow(read, RECORDS)
