"""Periodic runs: stretches of words that repeat with a fixed period, and texts without them.

A run is a stretch whose words equal those one period further on, three times over at least, and
which can't be made longer. To find runs of one period it is enough to look at the points of a
grid as wide as the shortest run, and to ask how far the words around a point and those one
period later agree. Over all periods that makes n log n questions (a harmonic sum).

Each question, the longest common extension of two places, is answered in constant time. Only the
suffixes that start at a difference cover's places are sorted: for any two places, some small shift
brings both to such places, so a few words are compared directly and the rest is the minimum of a
range in the sorted suffixes' common prefixes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenpulse.llm.words import U64, Words, chunks, covered, mix, read_words

#: Shortest run in words, and in periods.
LEAST_WORDS = 24
LEAST_PERIODS = 3

#: A perfect difference cover: every distance modulo CYCLE lies between two of its places.
CYCLE = 21
COVER = (0, 1, 4, 14, 16)
#: Pairs of places compared at once.
PAIRS = 1 << 20

_IN_COVER = np.isin(np.arange(CYCLE), COVER)
#: How far two places (modulo CYCLE) must move on until both lie in the cover.
_SHIFT = np.array([[next(d for d in range(CYCLE) if _IN_COVER[(i + d) % CYCLE] and _IN_COVER[(j + d) % CYCLE]) for j in range(CYCLE)] for i in range(CYCLE)])

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


class CommonExtension:
    """How many words from two places on agree, for many pairs of places of one sequence."""

    def __init__(self, words: np.ndarray):
        """``words`` names each word by a number; different texts must use different numbers."""
        n = len(words)
        # Words that occur nowhere else end every comparison.
        self.words = np.concatenate([words, mix(np.arange(1, 2 * CYCLE + 1, dtype=U64) ^ U64(0x5DEECE66D5DEECE6))])
        place = np.arange(n + CYCLE)
        place = np.concatenate([place[k::CYCLE] for k in COVER])  # a cycle further on is the next one
        block = np.zeros(len(place), U64)
        for k in range(CYCLE):
            block = block * U64(0xD6E8FEB86659FD93) + self.words[place + k]
        # Suffixes are sorted by doubling; any order of blocks will do, as only common prefixes count.
        ranks = [np.append(np.unique(mix(block), return_inverse=True)[1], -1)]
        while ranks[-1].max() + 1 < len(place):
            step, last = 1 << (len(ranks) - 1), ranks[-1]
            later = np.full(len(last), -1)
            later[: len(last) - step] = last[step:]
            both = last[:-1] * (len(place) + 1) + later[:-1] + 1
            ranks.append(np.append(np.unique(both, return_inverse=True)[1], -1))
        order = np.argsort(ranks[-1][:-1])
        a, b = order[:-1].copy(), order[1:].copy()
        common = np.zeros(len(a), np.int64)
        for level in range(len(ranks) - 1, -1, -1):
            same = ranks[level][a] == ranks[level][b]
            for x in (common, a, b):
                x[same] += 1 << level
        self.rank = np.full(n + 2 * CYCLE, -1)
        self.rank[place] = ranks[-1][:-1]
        self.least = [common]  # of 1, 2, 4, ... neighbours
        while 2 << (len(self.least) - 1) <= len(common):
            last, step = self.least[-1], 1 << (len(self.least) - 1)
            self.least.append(np.minimum(last[:-step], last[step:]))

    def _step(self, i: np.ndarray, j: np.ndarray, length: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """Compare word by word, ``limit`` words at most; returns the pairs that agree in all of them."""
        at = np.arange(len(i))
        done = [at[limit == 0]]
        at = at[limit > 0]
        for k in range(1, CYCLE):
            if not len(at):
                break
            at = at[self.words[i[at] + length[at]] == self.words[j[at] + length[at]]]
            length[at] += 1
            done.append(at[limit[at] == k])
            at = at[limit[at] > k]
        return np.concatenate(done)

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """The number of words that agree from ``i`` and ``j`` on, which must differ."""
        length = np.zeros(len(i), np.int64)
        on = self._step(i, j, length, _SHIFT[i % CYCLE, j % CYCLE])
        if len(on):
            ends = np.stack([self.rank[i[on] + length[on]], self.rank[j[on] + length[on]]])
            low, high = ends.min(0), ends.max(0)
            level = np.log2(high - low).astype(np.int64)
            blocks = np.zeros(len(on), np.int64)
            for k in np.unique(level).tolist():
                of = level == k
                blocks[of] = np.minimum(self.least[k][low[of]], self.least[k][high[of] - (1 << k)])
            more = length[on] + CYCLE * blocks
            self._step(i[on], j[on], more, np.full(len(on), CYCLE))
            length[on] = more
        return length


def _grid(first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods to look at: for each text and period, places as far apart as its shortest run allows."""
    size = np.diff(first)
    most = np.where(size >= LEAST_WORDS, size // LEAST_PERIODS, 0)
    ends = np.cumsum(most)
    at = 0
    while at < (ends[-1] if len(ends) else 0):
        row = np.arange(at, min(at + PAIRS, ends[-1]))
        text = np.searchsorted(ends, row, "right")
        period = row - (ends - most)[text] + 1
        step = np.maximum(LEAST_WORDS, LEAST_PERIODS * period) - period
        n = (size[text] - period + step - 1) // step
        upto = max(1, int(np.searchsorted(np.cumsum(n), PAIRS)))
        text, period, step, n = (x[:upto] for x in (text, period, step, n))
        number = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        yield np.repeat(first[text], n) + number * np.repeat(step, n), np.repeat(period, n)
        at += upto


def find_runs(w: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and smallest period of every run in some texts, by start and period."""
    n = len(w.hash)
    words = w.hash ^ mix(w.doc.astype(U64) + U64(1))
    found, ahead = [np.zeros((3, 0), np.int64)], None
    for i, period in _grid(w.first):
        same = words[i] == words[i + period]
        i, period = i[same], period[same]
        if not len(i):
            continue
        if ahead is None:
            ahead, behind = CommonExtension(words), CommonExtension(words[::-1])
        start = i - behind(n - i, n - i - period)
        length = i + period + ahead(i, i + period) - start
        long = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        found.append(np.stack([start, length, period])[:, long])
    start, length, period = np.concatenate(found, axis=1)
    # A run also has every multiple of its period, over the same words.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, length, period = start[new], length[new], period[new]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    for batch in batches:
        for part in chunks(batch, "text"):
            w = read_words(part.column("text"))
            start, length, period = find_runs(w)
            edges = np.searchsorted(start, w.first)
            stay = ~covered(start + period, start + length, len(w.hash))
            raw, at, texts = w.data.tobytes(), w.offsets.tolist(), []
            for k in range(part.num_rows):
                if edges[k] == edges[k + 1]:
                    words = raw[at[k] : at[k + 1]].split()
                else:
                    kept = w.first[k] + np.flatnonzero(stay[w.first[k] : w.first[k + 1]])
                    words = [raw[a:b] for a, b in zip(w.start[kept].tolist(), w.end[kept].tolist(), strict=True)]
                texts.append(b" ".join(words))
            begin = start - np.repeat(w.first[:-1], np.diff(edges))
            runs = pa.StructArray.from_arrays([pa.array(x) for x in (begin, length, period)], fields=list(run))
            columns = [
                part.column("doc_id"),
                pa.array(np.diff(w.first)),
                pa.ListArray.from_arrays(pa.array(edges, pa.int32()), runs),
                pa.array(texts, pa.binary()).cast(pa.string()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "collapsed"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Per document: its number of words, its runs, and its text with one period of each run left.

    ``docs`` holds ``doc_id`` and ``text``; other columns are ignored. Words are separated by ASCII
    white space and numbered from 0. ``runs`` are sorted by start and period; runs may overlap, and a
    word goes if any run has it after its first period. ``collapsed`` joins the words that stay with
    single spaces. A null or empty text has no words; repeated rows each get their row.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_words bigint, runs {RUNS}, collapsed string"
    return docs.select("doc_id", "text").mapInArrow(_collapse, schema)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: its number of runs, the run with most periods, and digests of runs and text left.

    Of equal ones the first run counts, then that of the smaller period; without runs it is null.
    """

    def more_periods(a, b):
        # Whole numbers, as fractions of long runs are too close to each other for doubles.
        left, right = a["length"] * b["period"], b["length"] * a["period"]
        earlier = F.struct(a["start"], a["period"]) < F.struct(b["start"], b["period"])
        return F.when(left > right, -1).when(left < right, 1).when(earlier, -1).otherwise(1)

    lines = F.transform("runs", lambda r: F.concat_ws(",", *(r[k].cast("string") for k in ("start", "length", "period"))))
    digest = F.sha2(F.concat_ws("", F.transform(lines, lambda x: F.concat(x, F.lit("\n")))), 256)
    best = F.get(F.array_sort("runs", more_periods), 0)
    return collapse_runs(docs).select("*", best.alias("best")).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        digest.alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
        "n_words",
    )
