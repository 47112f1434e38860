"""Token-id files: documents' ids end to end, with Elias-Fano coded document boundaries.

A shard is two files. ``<name>.ids`` holds the ids of its documents as little-endian unsigned
16- or 32-bit numbers, ready to be memory-mapped. ``<name>.index`` holds two rising sequences
in Elias-Fano form: document ids, and where each document starts in the array. A number is split
into low bits, stored as they are, and a high part, stored as the position of a one in a bit
vector: about two bits a document plus the low bits, instead of 64. Sampled positions of ones
let ``select`` read one offset without decoding the others.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenpulse.llm import storage
from tokenpulse.llm.encoder import ENCODE_BYTES, encoder
from tokenpulse.llm.words import chunks, text_bytes

#: Ones between two sampled positions.
SAMPLE = 256


@dataclass
class EliasFano:
    """A non-decreasing sequence of numbers from 0, in near-minimal space."""

    n: int
    low_bits: int
    low: np.ndarray  # the low bits of all numbers, packed
    high: np.ndarray  # bit (number >> low_bits) + k is one for the k-th number, packed
    samples: np.ndarray  # positions of every SAMPLE-th one

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        """Encode rising numbers."""
        n = len(values)
        top = int(values[-1]) if n else 0
        low_bits = max(0, (top // max(n, 1)).bit_length() - 1)
        ones = (values >> low_bits) + np.arange(n)
        high = np.zeros((int(ones[-1]) if n else 0) + 1, np.uint8)
        high[ones] = 1
        low = (values[:, None] >> np.arange(low_bits)) & 1
        return cls(n, low_bits, np.packbits(low.astype(np.uint8)), np.packbits(high), ones[::SAMPLE].astype(np.int64))

    def _low(self, k: np.ndarray) -> np.ndarray:
        at = k[:, None] * self.low_bits + np.arange(self.low_bits)
        return ((self.low[at >> 3] >> (7 - (at & 7))) & 1).astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))

    def select(self, k: int) -> int:
        """The k-th number, reading the bits between two samples only."""
        if not 0 <= k < self.n:
            raise IndexError(k)
        s = k // SAMPLE
        begin = int(self.samples[s])
        end = int(self.samples[s + 1]) + 1 if s + 1 < len(self.samples) else 8 * len(self.high)
        bits = np.unpackbits(self.high[begin >> 3 : (end + 7) >> 3])[begin & 7 :]
        one = begin + int(np.flatnonzero(bits)[k - s * SAMPLE])
        return (one - k << self.low_bits) + int(self._low(np.array([k]))[0])

    def all(self) -> np.ndarray:
        """Every number."""
        k = np.arange(self.n)
        return (np.flatnonzero(np.unpackbits(self.high))[: self.n] - k << self.low_bits) + self._low(k)

    def parts(self) -> list[np.ndarray]:
        """What a file must hold besides ``n`` and ``low_bits``."""
        return [self.low, self.high, self.samples]


def _write_index(uri: str, name: str, nameless: int, doc_ids: np.ndarray, bounds: np.ndarray, width: int) -> int:
    """Write a shard's index: a line of JSON, then the packed arrays in its order."""
    least = int(doc_ids[0]) if len(doc_ids) else 0
    coded = {"doc_ids": EliasFano.of(doc_ids - least), "bounds": EliasFano.of(bounds)}
    head = {"width": width, "least_id": least, "nameless": nameless}
    head |= {k: [e.n, e.low_bits, *(p.nbytes for p in e.parts())] for k, e in coded.items()}
    data = json.dumps(head).encode() + b"\n" + b"".join(p.tobytes() for e in coded.values() for p in e.parts())
    with storage.finished_file(uri, f"{name}.index") as out:
        out.write(data)
    return len(data)


class Shard:
    """Reads one shard: any document's ids, or all in order."""

    def __init__(self, uri: str, name: str):
        with storage.read_file(uri, f"{name}.index") as f:
            line, _, data = f.read().partition(b"\n")
        head, at, coded = json.loads(line), 0, {}
        for key in ("doc_ids", "bounds"):
            n, low_bits, *sizes = head[key]
            parts = []
            for size, kind in zip(sizes, (np.uint8, np.uint8, np.int64), strict=True):
                parts.append(np.frombuffer(data, kind, size // np.dtype(kind).itemsize, at))
                at += size
            coded[key] = EliasFano(n, low_bits, *parts)
        self.type = np.dtype(f"<u{head['width']}")
        self.least_id = head["least_id"]
        self.nameless = head["nameless"]  # documents without an id, which come first
        self.doc_ids: EliasFano = coded["doc_ids"]
        self.bounds: EliasFano = coded["bounds"]
        self.ids = storage.read_file(uri, f"{name}.ids")

    def __len__(self) -> int:
        return self.bounds.n - 1

    def _read(self, start: int, end: int) -> np.ndarray:
        w = self.type.itemsize
        return np.frombuffer(self.ids.read_at((end - start) * w, start * w), self.type)

    def document(self, k: int) -> tuple[int | None, np.ndarray]:
        """The id and token ids of the shard's k-th document."""
        doc = None if k < self.nameless else self.least_id + self.doc_ids.select(k - self.nameless)
        return doc, self._read(self.bounds.select(k), self.bounds.select(k + 1))

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Each document's id, start in the shard and token ids."""
        bounds = self.bounds.all().tolist()
        for k, doc in enumerate([None] * self.nameless + (self.least_id + self.doc_ids.all()).tolist()):
            yield doc, bounds[k], self._read(bounds[k], bounds[k + 1])


def write_token_files(docs: DataFrame, uri: str, definition: str, end_id: int) -> DataFrame:
    """Encode documents into shards in ascending ``doc_id`` order; returns the manifest.

    ``docs`` holds ``doc_id`` and ``text``; other columns are ignored. Documents without an id come
    first, and repeated rows are each written. A null or empty text becomes its end id alone, an
    empty table no shards. ``definition`` is the
    tokenizer's JSON. The manifest, also stored as ``manifest`` in the folder, has one row per
    shard: name, documents, ids, the ids before it, and bytes of its index.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = encoder(definition)
        width = 2 if max(end_id, code.tokenizer.get_vocab_size() - 1) < 1 << 16 else 4
        end = np.array([end_id], f"<u{width}").tobytes()
        name = f"shard-{TaskContext.get().partitionId():06d}"
        nameless, doc_ids, bounds = 0, [], [np.zeros(1, np.int64)]
        batch = next(batches, None)
        if batch is None:
            return
        with storage.finished_file(uri, f"{name}.ids") as out:
            while batch is not None:
                for part in chunks(batch, "text", ENCODE_BYTES):
                    data, at = text_bytes(part.column("text"))
                    raw, at = data.tobytes(), at.tolist()
                    ids = code.encode([raw[a:b] for a, b in zip(at[:-1], at[1:], strict=True)])
                    out.write(b"".join(np.frombuffer(x, "<u4").astype(f"<u{width}").tobytes() + end for x in ids))
                    nameless += part.column("doc_id").null_count
                    doc_ids.append(part.column("doc_id").drop_null().to_numpy())
                    bounds.append(bounds[-1][-1:] + np.cumsum([len(x) // 4 + 1 for x in ids]))
                batch = next(batches, None)
        bounds = np.concatenate(bounds)
        size = _write_index(uri, name, nameless, np.concatenate(doc_ids), bounds, width)
        yield pa.RecordBatch.from_pylist([{"shard": name, "n_docs": len(bounds) - 1, "n_ids": int(bounds[-1]), "index_bytes": size}])

    rows = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    shards = rows.mapInArrow(write, "shard string, n_docs bigint, n_ids bigint, index_bytes bigint")
    shards.write.parquet(f"{uri}/shards")
    # One row per file: where each shard's ids start among all of them.
    found = docs.sparkSession.read.parquet(f"{uri}/shards").orderBy("shard").collect()
    start, rows = 0, []
    for r in found:
        rows.append((r.shard, r.n_docs, r.n_ids, start, r.index_bytes))
        start += r.n_ids
    schema = "shard string, n_docs bigint, n_ids bigint, ids_before bigint, index_bytes bigint"
    manifest = docs.sparkSession.createDataFrame(rows, schema)
    manifest.write.parquet(f"{uri}/manifest")
    return docs.sparkSession.read.schema(schema).parquet(f"{uri}/manifest")


def read_token_files(manifest: DataFrame, uri: str) -> DataFrame:
    """Per document, from the files: ids before it, number of ids, and their CRC-32."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = [
                    (doc, row["ids_before"] + start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()))
                    for doc, start, ids in Shard(uri, row["shard"]).documents()
                ]
                columns = [pa.array(c, pa.int64()) for c in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    shards = manifest.sparkSession.sparkContext.defaultParallelism * 4
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    return manifest.repartition(shards, "shard").mapInArrow(read, schema)
