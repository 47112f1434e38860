"""Sequence packing along a Hilbert curve: similar documents share training sequences.

Each document's words are hashed into a vector of few dimensions. A Hilbert curve through that
space gives every vector a place on a line, on which near places are near in space. Documents
are range-sorted by that place, and their tokens are laid end to end into sequences of fixed
length, so all sequences but a partition's last are full.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tokenpulse.llm.encoder import ENCODE_BYTES, encoder
from tokenpulse.llm.storage import new_folder, stored
from tokenpulse.llm.words import WHITE_SPACE, chunks, read_words, sums, text_bytes

DIMENSIONS = 4
BITS = 12  # per dimension

#: Sequences of one partition; a partition's number times this starts its sequence ids.
SEQUENCES_PER_PARTITION = 1 << 40

PIECES = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"


def document_vectors(texts: pa.Array) -> np.ndarray:
    """Each text as a vector: a random sign per word and dimension, summed and scaled to about 1.

    Words that differ only in the case of A to Z are the same. The scale is the length to expect of a
    text's word counts if one pair of words in 200 is equal, so long and short texts spread alike.
    """
    w = read_words(texts, WHITE_SPACE, lower=True)
    word, n = w.hash, np.diff(w.first)
    ones = []
    for k in range(0, DIMENSIONS, 2):  # two counts at once, in the halves of 64 bits
        bits = (word >> np.uint64(k)) & np.uint64(1) | ((word >> np.uint64(k + 1)) & np.uint64(1)) << np.uint64(32)
        both = sums(bits.view(np.int64), w.first)
        ones += [both & 0xFFFFFFFF, both >> 32]
    return (2 * np.stack(ones, 1) - n[:, None]) / np.sqrt(np.maximum(n + n * n / 200, 1))[:, None]


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place along the Hilbert curve of each row of whole coordinates below ``2 ** bits``.

    The curve visits a cube's sub-cubes in the order of a Gray code. From the coarsest bit on,
    a sub-cube's number is read off and the finer coordinates are turned to its orientation.
    """
    x = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for d in range(len(x)):
            far = (x[d] >> level) & 1 == 1
            x[0] = np.where(far, x[0] ^ below, x[0])
            swap = np.where(far, 0, (x[0] ^ x[d]) & below)
            x[0] ^= swap
            x[d] ^= swap
    key = np.zeros(x.shape[1], np.int64)
    parity = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for d in range(len(x)):
            parity ^= (x[d] >> level) & 1
            key = key << 1 | parity
    return key


def curve_places(texts: pa.Array) -> np.ndarray:
    """Each text's place on the curve; texts without words take the middle of the space."""
    place = (np.tanh(document_vectors(texts)) + 1) / 2
    return hilbert_keys(np.minimum(place * (1 << BITS), (1 << BITS) - 1).astype(np.int64))


@F.arrow_udf(LongType())
def curve_place(texts: pa.Array) -> pa.Array:
    part = pa.RecordBatch.from_arrays([texts], ["text"])
    places = [curve_places(x.column("text")) for x in chunks(part, "text")]
    return pa.array(np.concatenate(places) if places else [], pa.int64())


def pack(docs: DataFrame, definition: str, end_id: int, length: int = 1024) -> DataFrame:
    """Pack documents' tokens into sequences of ``length``; one row per piece of a document.

    ``docs`` holds ``doc_id`` and ``text``; other columns are ignored. Each document's ids are
    followed by ``end_id``; a null or empty text is that id alone. A document is cut where a
    sequence is full. Only the last sequence of each partition is shorter than ``length``.
    Repeated rows are packed as often as they occur; an empty table gives no rows.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = encoder(definition)
        end = np.array([end_id], "<u4").tobytes()
        filled = TaskContext.get().partitionId() * SEQUENCES_PER_PARTITION * length
        for batch in batches:
            for part in chunks(batch, "text", ENCODE_BYTES):
                data, at = text_bytes(part.column("text"))
                raw, at = data.tobytes(), at.tolist()
                ids = code.encode([raw[a:b] for a, b in zip(at[:-1], at[1:], strict=True)])
                rows = []
                for doc, text in zip(part.column("doc_id").to_pylist(), ids, strict=True):
                    text += end
                    n, start = len(text) // 4, 0
                    while start < n:
                        sequence, offset = divmod(filled, length)
                        size = min(n - start, length - offset)
                        crc = zlib.crc32(text[4 * start : 4 * (start + size)])
                        rows.append((doc, start, size, crc, n, sequence, offset))
                        start += size
                        filled += size
                columns = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in PIECES.split(", ")])

    # Stored, as the search for range borders and the shuffle itself both read the places.
    placed = docs.select("doc_id", "text", curve_place("text").alias("place"))
    placed = stored(placed, new_folder(docs.sparkSession, "curve-places"))
    ordered = placed.repartitionByRange("place", "doc_id").sortWithinPartitions("place", "doc_id")
    return ordered.select("doc_id", "text").mapInArrow(cut, PIECES)
