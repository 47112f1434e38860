"""Repeated passages: remove words that an earlier document already has in the same sequence.

A window is 13 consecutive words. Equal windows must meet to be counted, and sending each one
on its own would multiply the corpus. Instead, the rarest-looking word of a window (its
minimiser) picks the bucket, and consecutive windows with the same minimiser travel there as one
packed string. In the bucket, sorting finds the windows that several documents share.

Words that make up a noticeable share of the corpus are minimisers only if a window has no
other, so no bucket grows with a common word or passage. Windows that repeat among the documents
a task holds are settled there; only those of the smallest document id travel.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tokenpulse.llm.words import WHITE_SPACE, Words, chunks, covered, find_words, read_words, text_bytes
from tokenpulse.llm.worker import release

WINDOW = 13
#: Words in one bucket, about; the number of buckets follows from the corpus.
BUCKET_WORDS = 600_000
#: Bytes of text whose windows are settled and packed at once.
PACK_BYTES = 4 << 20
#: A word is common from this share of all words on; so there are at most 4,096 common words.
COMMON_SHARE = 1 / 4096
#: Common words are looked up by this many bits of their hash; a word with the same bits passes for common.
_TABLE_BITS = 20

#: Ends a packed string; the byte occurs in no UTF-8 text.
_END = 0xFF
_PACKED_SEPARATORS = WHITE_SPACE.copy()
_PACKED_SEPARATORS[_END] = True

_PACKED = "bucket bigint, docs binary, firsts binary, lasts binary, words binary"
SPANS = "doc_id bigint, first int, last int"


def common_words(docs: DataFrame) -> tuple[np.ndarray, int]:
    """A table of flags by word hash, true for common words, and the number of all words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        total, found = 0, {}
        for batch in batches:
            for part in chunks(batch, "text"):
                words = read_words(part.column("text")).hash
                total += len(words)
                slots, times = np.unique(words & np.uint64((1 << _TABLE_BITS) - 1), return_counts=True)
                # Half the share, as a common word may be rarer here than elsewhere.
                often = 2 * times >= COMMON_SHARE * len(words)
                for slot, n in zip(slots[often].tolist(), times[often].tolist(), strict=True):
                    found[slot] = found.get(slot, 0) + n
        yield pa.RecordBatch.from_arrays([pa.array([-1, *found], pa.int64()), pa.array([total, *found.values()], pa.int64())], ["slot", "n"])

    rows = docs.select("text").mapInArrow(count, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n"))
    total = F.max_by("n", F.col("slot") == -1).over(Window.partitionBy())
    # One row for each slot of the table at most, few of which pass.
    common = rows.withColumn("total", total).where(F.col("n") >= F.col("total") * COMMON_SHARE).collect()
    table = np.zeros(1 << _TABLE_BITS, bool)
    table[[r.slot for r in common if r.slot >= 0]] = True
    return table, common[0].total if common else 0


def _windows(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Where each text's windows start, and their hashes."""
    hashes, inside = words.windows(WINDOW)
    at = np.flatnonzero(inside)
    return at, hashes[at]


def _seen_earlier(words: Words, at: np.ndarray, hashes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Which windows (starting at words ``at``, of ``docs``) also start in a smaller document."""
    order = np.argsort(hashes)
    same = hashes[order][1:] == hashes[order][:-1]
    twice = np.zeros(len(at), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    k = np.flatnonzero(twice)
    # A second hash, of the repeated windows only, tells apart what one hash could confuse.
    second = words.second_hash(at[k], WINDOW)
    k = k[order := np.lexsort((docs[k], second, hashes[k]))]
    new = np.ones(len(k), bool)
    new[1:] = (hashes[k][1:] != hashes[k][:-1]) | (second[order][1:] != second[order][:-1])
    least = docs[k][new][np.cumsum(new) - 1]
    out = np.zeros(len(at), bool)
    out[k] = docs[k] > least
    return out


def _runs(*same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run in which every array stays the same."""
    n = len(same[0])
    new = np.ones(n + 1, bool)
    new[1:-1] = np.any([a[1:] != a[:-1] for a in same], axis=0)
    edges = np.flatnonzero(new)
    return edges[:-1], edges[1:] - 1


def _minimisers(rank: np.ndarray) -> np.ndarray:
    """The least rank in every run of WINDOW words."""
    size, least = 1, rank
    while 2 * size < WINDOW:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    return np.minimum(least[: len(rank) - WINDOW + 1], least[WINDOW - size :])


def _pack(batches: Iterator[pa.RecordBatch], common: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    """Settle windows repeated within a part of the corpus, and pack the others by bucket."""
    release()
    squeeze = zstandard.ZstdCompressor(level=1)
    for batch in batches:
        for part in chunks(batch, "text", PACK_BYTES):
            w = read_words(part.column("text"))
            at, hashes = _windows(w)
            if not len(at):
                continue
            text = w.doc[at]
            doc, place = part.column("doc_id").to_numpy()[text], at - w.first[text]
            settled = _seen_earlier(w, at, hashes, doc)
            rows = []

            k = np.flatnonzero(settled)
            if len(k):
                a, b = _runs(at[k] - np.arange(len(k)), text[k])
                a, b = k[a], k[b]
                spread = buckets + int(doc[0]) % buckets
                rows.append((spread, doc[a].tobytes(), place[a].astype("<i4").tobytes(), (place[b] + WINDOW).astype("<i4").tobytes(), None))

            k = np.flatnonzero(~settled)
            if len(k):
                rank = w.hash >> np.uint64(1) | common[w.hash & np.uint64(len(common) - 1)].astype(np.uint64) << np.uint64(63)
                least = _minimisers(rank)[at[k]]
                a, b = _runs(at[k] - np.arange(len(k)), text[k], least)
                bucket = (least[a] % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                a, b, bucket = k[a[order]], k[b[order]], bucket[order]
                raw = w.data.tobytes()
                strings = [raw[s:e] for s, e in zip(w.start[at[a]].tolist(), w.end[at[b] + WINDOW - 1].tolist(), strict=True)]
                for s, e in zip(*(x.tolist() for x in _runs(bucket)), strict=True):
                    e += 1
                    packed = squeeze.compress(bytes([_END]).join(strings[s:e]))
                    rows.append((int(bucket[s]), doc[a[s:e]].tobytes(), place[a[s:e]].astype("<i4").tobytes(), None, packed))
            kinds = [pa.int64(), *4 * [pa.binary()]]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], [c.split()[0] for c in _PACKED.split(", ")])


def _count(table: pa.Table) -> pa.Table:
    """The word spans of one bucket that a smaller document also has."""

    def column(name: str, kind: str) -> np.ndarray:
        return np.frombuffer(b"".join(table[name].to_pylist()), kind)

    docs, firsts = column("docs", "<i8"), column("firsts", "<i4")
    if table["words"].null_count:  # settled before
        spans = [docs, firsts, column("lasts", "<i4")]
    else:
        expand = zstandard.ZstdDecompressor()
        data = np.frombuffer(bytes([_END]).join(map(expand.decompress, table["words"].to_pylist())) + bytes([_END]), np.uint8)
        ends = np.flatnonzero(data == _END) + 1
        w = find_words(data, np.concatenate([[0], ends]), _PACKED_SEPARATORS)
        at, hashes = _windows(w)
        string = w.doc[at]
        k = np.flatnonzero(_seen_earlier(w, at, hashes, docs[string]))
        a, b = _runs(at[k] - np.arange(len(k)), string[k]) if len(k) else (k, k)
        a, b = k[a], k[b]
        place = firsts[string] + at - w.first[string]
        spans = [docs[string[a]], place[a], place[b] + WINDOW]
    return pa.table([pa.array(s, t) for s, t in zip(spans, (pa.int64(), pa.int32(), pa.int32()), strict=True)], ["doc_id", "first", "last"])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Spans of words (``first`` to ``last``, exclusive) whose windows start in an earlier document.

    Spans of one document may overlap. Documents are compared by ``doc_id``; rows without one and
    texts of fewer than 13 words have no spans.
    """
    rows = docs.where("doc_id is not null").select("doc_id", "text")
    common, n_words = common_words(rows)
    buckets = n_words // BUCKET_WORDS + docs.sparkSession.sparkContext.defaultParallelism * 4
    packed = rows.mapInArrow(lambda batches: _pack(batches, common, buckets), _PACKED)
    return packed.groupBy("bucket").applyInArrow(_count, SPANS)


def _with_spans(docs: DataFrame) -> tuple[DataFrame, str]:
    """Documents with their repeated spans in a new column, whose name is returned."""
    name = "spans"
    while name in {c.lower() for c in docs.columns}:
        name += "_"
    spans = repeated_spans(docs).groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias(name))
    return docs.join(spans, "doc_id", "left"), name


def _kept(texts: pa.Array, spans: pa.Array) -> Iterator[tuple[bytes, np.ndarray, np.ndarray, np.ndarray]]:
    """Per text: its bytes, where its words start and end, and which of them stay."""
    if isinstance(spans, pa.ChunkedArray):
        spans = spans.combine_chunks()
    part = pa.RecordBatch.from_arrays([texts, spans], ["text", "spans"])
    for piece in chunks(part, "text"):
        data, offsets = text_bytes(piece.column("text"))
        w = find_words(data, offsets, WHITE_SPACE, hashes=False)
        raw = data.tobytes()
        for k, found in enumerate(piece.column("spans")):
            a, b = w.first[k], w.first[k + 1]
            stay = np.ones(b - a, bool)
            if found.is_valid and len(found):
                pairs = found.values
                stay = ~covered(pairs.field("first").to_numpy(), pairs.field("last").to_numpy(), b - a)
            yield raw[offsets[k] : offsets[k + 1]], w.start[a:b] - offsets[k], w.end[a:b] - offsets[k], stay


def _cut(text: bytes, start: np.ndarray, stay: np.ndarray) -> bytes:
    """A text without the words that go, each with the white space after it."""
    if stay.all():
        return text
    a, b = _runs(stay)
    stop = np.append(start, len(text))
    return text[: start[0]] + b"".join(text[start[s] : stop[e + 1]] for s, e in zip(a, b, strict=True) if stay[s])


def remove_repeated(docs: DataFrame) -> DataFrame:
    """The documents without repeated passages; other columns, and rows left empty, stay.

    Null texts stay null. Rows that share a ``doc_id`` must share their text.
    """

    @F.arrow_udf(StringType())
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([_cut(t, s, stay).decode() for t, s, _, stay in _kept(texts, spans)], pa.string())

    joined, name = _with_spans(docs)
    text: Column = F.when(F.col(name).isNull(), F.col("text")).otherwise(cut("text", name))
    return joined.withColumn("text", text).select(docs.columns)


def passage_digests(docs: DataFrame) -> DataFrame:
    """Per document: words, words removed, and the digest of those kept, joined by spaces."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = []
            for text, start, end, stay in _kept(batch.column("text"), batch.column("spans")):
                words = [text[s:e] for s, e in zip(start[stay].tolist(), end[stay].tolist(), strict=True)]
                rows.append((len(stay), len(stay) - len(words), hashlib.sha256(b" ".join(words)).hexdigest()))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.string()), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_words", "n_removed", "kept_sha256"])

    joined, _ = _with_spans(docs.select("doc_id", "text"))
    return joined.mapInArrow(digest, "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string")
