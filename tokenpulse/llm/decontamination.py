"""Benchmark decontamination: one pass over the corpus with one automaton of test passages.

Benchmark questions and answers are normalised to lower-case words and cut into windows of
consecutive words. Each of the benchmark's words has a number, and an Aho-Corasick automaton over
the digits of the windows' numbers reads each document once, normalised the same way, and reports every window
in it. Word positions map back to offsets in the original. A large benchmark is read in blocks,
one pass each; tasks write the blocks to the shared folder and read them there.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenpulse.functions.joins import bounded_broadcast
from tokenpulse.llm import storage
from tokenpulse.llm.words import LOWER, byte_set, chunks, covered, text_bytes
from tokenpulse.llm.worker import kept

WINDOW = 13
#: Bytes of benchmark text in one automaton, which takes some 250 times as much memory; more items
#: take more passes.
BLOCK_BYTES = 1 << 20
#: Blocks that one task writes.
BLOCKS_PER_TASK = 8

#: Everything in ASCII but digits and letters; other characters belong to words.
SEPARATORS = byte_set((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
_NORMAL = bytes(0x20 if SEPARATORS[b] else int(LOWER[b]) for b in range(256))

#: Values of a digit. The automaton looks through a node's branches one by one, so they must be few.
_BASE = 64

HITS = "array<struct<word: int, start: int, end: int>>"
FOUND = f"id bigint, digest string, n_words bigint, hits {HITS}, items array<string>"


def normal_words(text: bytes) -> list[bytes]:
    """The words of a text in lower case."""
    return text.translate(_NORMAL).split()


@dataclass
class Passages:
    """An automaton whose matches number a window, and the words and items of the windows."""

    automaton: ahocorasick.Automaton
    digits: int  # of a word's number
    numbers: dict[bytes, str]  # each word's number as text
    sizes: list[int]  # words of each window
    holders: list[tuple[str, ...]]  # items with each window


def find_passages(items: list[tuple[str, bytes]]) -> Passages | None:
    """The windows of some items, each once; None if the items have no words."""
    numbers = dict.fromkeys(word for _, text in items for word in normal_words(text))
    digits = next(n for n in range(1, 9) if _BASE**n >= len(numbers))
    for number, word in enumerate(numbers):
        values = [number // _BASE**k % _BASE + 1 for k in range(digits)]
        # First digits have values of their own, so that matches begin with a word.
        numbers[word] = "".join(map(chr, [values[0] + _BASE, *values[1:]]))
    windows: dict[str, tuple[str, ...]] = {}
    for item, text in items:
        line = "".join(map(numbers.get, normal_words(text)))
        size = min(WINDOW * digits, len(line))
        for k in range(0, len(line) - size + 1 if line else 0, digits):
            found = windows.get(line[k : k + size], ())
            if item not in found:
                windows[line[k : k + size]] = (*found, item)
    if not windows:
        return None
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for k, window in enumerate(windows):
        automaton.add_word(window, k)
    automaton.make_automaton()
    return Passages(automaton, digits, numbers, [len(w) // digits for w in windows], list(windows.values()))


def read_block(uri: str, name: str) -> list[tuple[str, bytes]]:
    """The items of a block and their texts."""
    with storage.read_file(uri, name) as file, pa.ipc.open_stream(file) as stream:
        return [(row["item"], row["text"].encode()) for batch in stream for row in batch.to_pylist()]


def word_offsets(text: bytes, hit: np.ndarray) -> list[dict[str, int]]:
    """Where some words of a text begin and end, in characters of the text as it was."""
    raw = np.frombuffer(text, np.uint8)
    word = np.concatenate([[False], ~SEPARATORS[raw], [False]])
    edges = np.flatnonzero(word[1:] != word[:-1]).reshape(-1, 2)[hit]
    before = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])[edges]
    return [{"word": w, "start": a, "end": b} for w, (a, b) in zip(hit.tolist(), before.tolist(), strict=True)]


def find_hits(passages: Passages | None, text: bytes) -> tuple[int, list[dict[str, int]], list[str]]:
    """A text's number of words, those inside any window, and the items whose windows occur."""
    words = normal_words(text)
    if passages is None or not words:
        return len(words), [], []
    get, other = passages.numbers.get, "\0" * passages.digits
    found = list(passages.automaton.iter("".join([get(w, other) for w in words])))
    if not found:
        return len(words), [], []
    last = (np.array([end for end, _ in found]) + 1) // passages.digits
    first = last - np.array([passages.sizes[k] for _, k in found])
    items = {item for k in {k for _, k in found} for item in passages.holders[k]}
    return len(words), word_offsets(text, np.flatnonzero(covered(first, last, len(words)))), sorted(items)


def write_blocks(benchmark: DataFrame, uri: str) -> list[str]:
    """Write the benchmark's items as blocks of bounded size to a shared folder; returns their names.

    An item larger than a block is one alone.
    """
    limit = BLOCK_BYTES

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def save(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
            name = f"{uuid.uuid4().hex}.arrow"  # a repeated task writes blocks of its own
            with storage.finished_file(uri, name) as out, pa.ipc.new_stream(out, parts[0].schema) as stream:
                for part in parts:
                    stream.write_batch(part)
            return pa.RecordBatch.from_pydict({"name": [name]})

        block, size = [], 0
        for batch in batches:
            for part in chunks(batch, "text", limit // 16):
                more = len(text_bytes(part.column("text"))[0])
                if block and size + more > limit:
                    yield save(block)
                    block, size = [], 0
                block.append(part)
                size += more
        if block:
            yield save(block)

    rows = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").where("item_id is not null and text is not null")
    total = rows.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0
    tasks = 1 + total // (BLOCKS_PER_TASK * limit)
    return sorted(r.name for r in rows.repartition(tasks).mapInArrow(write, "name string").collect())


def scan(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: number of words, those inside benchmark windows with their offsets, and items.

    ``docs`` holds ``doc_id`` and ``text``, ``benchmark`` holds ``item_id`` and ``text``; other
    columns are ignored. An item shorter than a window is one window; items without words match
    nothing. Null and empty texts have no words. Each row gets its own, also where ids are null or
    repeated. ``digest`` names the text.
    """
    uri = storage.new_folder(docs.sparkSession, "benchmark")

    def scanner(block: str | None):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            passages = kept(("benchmark", uri, block), lambda: find_passages(read_block(uri, block))) if block else None
            hit = pa.list_(pa.struct([("word", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))
            kinds = [pa.int64(), hit, pa.list_(pa.string())]
            for batch in batches:
                for part in chunks(batch, "text"):
                    data, at = text_bytes(part.column("text"))
                    raw, at = data.tobytes(), at.tolist()
                    found = [find_hits(passages, raw[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]
                    columns = [pa.array(c, k) for c, k in zip(zip(*found, strict=True), kinds, strict=True)]
                    names = ["id", "digest", "n_words", "hits", "items"]
                    yield pa.RecordBatch.from_arrays([part.column("id"), part.column("digest"), *columns], names)

        return run

    rows = docs.select(F.col("doc_id").cast("bigint").alias("id"), F.md5("text").alias("digest"), "text")
    blocks = write_blocks(benchmark, uri)
    if len(blocks) <= 1:
        return rows.mapInArrow(scanner(blocks[0] if blocks else None), FOUND).withColumnRenamed("id", "doc_id")
    # What the passes find in one document belongs together. Rows with the same id and text are alike
    # in every pass, so they are put together as one and then repeated.
    passes = [rows.mapInArrow(scanner(block), FOUND) for block in blocks]
    found = passes[0]
    for more in passes[1:]:
        found = found.unionAll(more)
    together = {c: F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c) for c in ("hits", "items")}
    times = F.count("*") / len(blocks)
    merged = found.groupBy("id", "digest").agg(F.max("n_words").alias("n_words"), *together.values(), times.cast("int").alias("times"))
    copies = F.explode(F.array_repeat(F.lit(0), F.col("times"))).alias("copy")
    return merged.select("*", copies).select(F.col("id").alias("doc_id"), "digest", "n_words", "hits", "items")


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """Whether benchmark windows cover at least one word in twenty."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def spans(hits: Column) -> Column:
    """Offsets of each run of hit words in the original text: an array of ``start`` and ``end``."""
    begins = F.filter(hits, lambda h, k: (k == 0) | (F.get(hits, k - 1)["word"] != h["word"] - 1))
    ends = F.filter(hits, lambda h, k: F.coalesce(F.get(hits, k + 1)["word"] != h["word"] + 1, F.lit(True)))
    return F.zip_with(begins, ends, lambda a, b: F.struct(a["start"].alias("start"), b["end"].alias("end")))


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: words, words in benchmark windows, items found, the verdict, and offsets."""
    n_hit = F.size("hits").cast("bigint")
    return scan(docs, benchmark).select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated(n_hit, F.col("n_words")).alias("contaminated"),
        "items",
        spans(F.col("hits")).alias("spans"),
        "digest",
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with all their columns."""
    folder = storage.new_folder(docs.sparkSession, "contaminated")
    found = contamination(docs, benchmark).where("contaminated").select(F.col("doc_id").alias("id"), "digest")
    found = bounded_broadcast(storage.stored(found, folder).distinct())
    same = docs["doc_id"].eqNullSafe(found["id"]) & (F.md5(docs["text"]) == found["digest"])
    return docs.join(found, same, "left_anti")
