"""Words of many texts at once, as numpy arrays over the texts' UTF-8 bytes.

A word is a run of bytes outside a separator set; separators are ASCII, so runs never cut a
multi-byte character. Words and windows of words are named by 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer text is handled alone.
CHUNK_BYTES = 2 << 20
#: Bytes whose powers are held at once while words are hashed.
HASH_SPAN = 1 << 18
#: Words from this many bytes on get a cryptographic hash, as long ones can be built to collide.
LONG_WORD = 512

U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15


def byte_set(*spans: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags, true inside the inclusive spans."""
    table = np.zeros(256, bool)
    for low, high in spans:
        table[low : high + 1] = True
    return table


#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = byte_set((0x20, 0x20), (0x09, 0x0D))
#: A to Z in lower case, every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every output bit depends on every input bit."""
    h = h.astype(U64, copy=True)
    h ^= h >> U64(30)
    h *= U64(0xBF58476D1CE4E5B9)
    h ^= h >> U64(27)
    h *= U64(0x94D049BB133111EB)
    h ^= h >> U64(31)
    return h


_BYTE_VALUE = mix(np.arange(1, 257, dtype=U64) * U64(_BASE))
_powers: list[np.ndarray] = []


def _power_tables() -> list[np.ndarray]:
    """Powers of the hash base and of its inverse, one pair of arrays per process."""
    if not _powers:
        inverse = pow(_BASE, -1, 1 << 64)
        for base in (_BASE, inverse):
            table = np.ones(HASH_SPAN + 1, U64)
            table[1:] = U64(base)
            _powers.append(np.multiply.accumulate(table))
    return _powers


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hashes of byte spans, through one running sum per block of spans."""
    out = np.zeros(len(starts), U64)
    if not len(starts):
        return out
    powers, inverse = _power_tables()
    at = 0
    while at < len(starts):
        origin = int(starts[at])
        upto = max(at + 1, int(np.searchsorted(ends, origin + HASH_SPAN, "right")))
        last = int(ends[upto - 1])
        if last - origin <= HASH_SPAN:  # else one word longer than the tables
            total = np.zeros(last - origin + 1, U64)
            value = np.take(_BYTE_VALUE, data[origin:last])
            value *= powers[: last - origin]
            np.cumsum(value, out=total[1:])
            s, e = starts[at:upto] - origin, ends[at:upto] - origin
            out[at:upto] = (total[e] - total[s]) * inverse[s] + (e - s).astype(U64)
        at = upto
    for k in np.flatnonzero(ends - starts >= LONG_WORD).tolist():
        out[k] = int.from_bytes(hashlib.blake2b(data[starts[k] : ends[k]].tobytes(), digest_size=8).digest(), "little")
    return mix(out)


@dataclass
class Words:
    """The words of some texts in order; ``first[d]:first[d + 1]`` are those of text ``d``."""

    data: np.ndarray  # the texts' bytes, end to end, as given
    offsets: np.ndarray  # where each text begins in data, and the end
    start: np.ndarray  # first byte of each word
    end: np.ndarray  # byte after each word
    hash: np.ndarray
    first: np.ndarray

    @property
    def doc(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of every run of ``size`` words, and which of them lie inside one text."""
        n = len(self.hash) - size + 1
        if n <= 0:
            return np.zeros(0, U64), np.zeros(0, bool)
        h = self.hash[:n].copy()
        for k in range(1, size):
            h *= U64(0xD6E8FEB86659FD93)
            h += self.hash[k : k + n]
        doc = self.doc
        return mix(h), doc[:n] == doc[size - 1 :]

    def second_hash(self, at: np.ndarray, size: int) -> np.ndarray:
        """Other hashes of the runs of ``size`` words that start at words ``at``."""
        h = np.zeros(len(at), U64)
        for k in range(size):
            h = mix(h ^ self.hash[at + k])
        return h


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of an array of texts, end to end, and each text's offset; nulls are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("" if pa.types.is_string(texts.type) else b"")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)
    at = at[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def find_words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray, lower: bool = False, hashes: bool = True) -> Words:
    """The words of texts given as bytes end to end and each text's offset."""
    word = np.zeros(len(data) + 1, bool)
    np.take(~separators, data, out=word[:-1], mode="clip")
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    stops = word[:-1] & ~word[1:]  # the last byte of a word
    edges = offsets[:-1][np.diff(offsets) > 0]
    begins[edges] = word[edges]  # words don't run on into the next text
    inner = edges[edges > 0]
    stops[inner - 1] = word[inner - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    named = _hash_spans(np.take(LOWER, data) if lower else data, start, end) if hashes else np.zeros(0, U64)
    return Words(data, offsets, start, end, named, np.searchsorted(start, offsets))


def read_words(texts: pa.Array, separators: np.ndarray = WHITE_SPACE, lower: bool = False) -> Words:
    """Find and hash the words of each text; ``lower`` compares A to Z in lower case."""
    return find_words(*text_bytes(texts), separators, lower)


def chunks(batch: pa.RecordBatch, column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``limit`` bytes, one row at least."""
    sizes = np.diff(text_bytes(batch.column(column))[1])
    total = np.cumsum(sizes)
    at = 0
    while at < batch.num_rows:
        done = total[at - 1] if at else 0
        upto = max(at + 1, int(np.searchsorted(total, done + limit, "right")))
        yield batch.slice(at, upto - at)
        at = upto


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``values[first[d]:first[d + 1]]`` for each ``d``."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]


def covered(first_word: np.ndarray, last_word: np.ndarray, n: int) -> np.ndarray:
    """Flags for ``n`` words, true where a span from first to last (exclusive) lies over them."""
    edge = np.bincount(first_word, minlength=n + 1) - np.bincount(last_word, minlength=n + 1)
    return np.cumsum(edge)[:n] > 0
