"""Word-piece counts by a linear longest-match automaton.

Greedy word-piece splitting takes the longest vocabulary entry at each position. Done naively
it rereads characters; the automaton reads each once. It is a trie of the vocabulary in which
every node also knows where to go on when the next character doesn't fit (its failure link),
and how many pieces are finished by going there. Counting needs those numbers only, so no piece
is built.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tokenpulse.llm.words import chunks, text_bytes
from tokenpulse.llm.worker import kept

#: Marks a word's beginning in the vocabulary.
WORD_START = "▁"
#: Words whose counts are kept per process; beyond that, the half met first stays. Longer words
#: than LONGEST_CACHED are never kept.
CACHED_WORDS = 600_000
LONGEST_CACHED = 128


class WordPieceCounter(dict):
    """Maps a word's UTF-8 bytes to its number of pieces, computed on first use.

    Pieces that begin a word start with ``WORD_START``. A character in no entry counts as one
    piece for each of its bytes.
    """

    def __init__(self, vocabulary: list[str]):
        self.next: list[dict[str, int]] = [{}]
        whole = {0}
        for piece in sorted({p for p in vocabulary if p}):
            node = 0
            for c in piece:
                node = self._step(node, c)
            whole.add(node)
        # Breadth first, as a node's link needs those of shorter prefixes.
        self.link, self.popped = [0] * len(self.next), [0] * len(self.next)
        queue = [0]
        for node in queue:
            for c, child in self.next[node].items():
                queue.append(child)
                if child in whole:
                    self.popped[child] = 1
                    continue
                at, popped = self.link[node], self.popped[node]
                while at and c not in self.next[at]:
                    at, popped = self.link[at], popped + self.popped[at]
                if node and c in self.next[at]:
                    self.link[child], self.popped[child] = self.next[at][c], popped
                else:  # no piece begins here
                    self.popped[child] = popped + len(c.encode())

    def _step(self, node: int, c: str) -> int:
        if c not in self.next[node]:
            self.next[node][c] = len(self.next)
            self.next.append({})
        return self.next[node][c]

    def count(self, text: str) -> int:
        """Pieces of a text under greedy longest match."""
        node, n = 0, 0
        for c in text:
            while c not in self.next[node]:
                if node == 0:
                    n += len(c.encode())  # a character that no piece begins with
                    break
                node, n = self.link[node], n + self.popped[node]
            else:
                node = self.next[node][c]
        while node:
            node, n = self.link[node], n + self.popped[node]
        return n

    def __missing__(self, word: bytes) -> int:
        n = self.count(WORD_START + word.decode())
        if len(word) <= LONGEST_CACHED:
            self[word] = n
        return n


def counter(vocabulary: list[str]) -> WordPieceCounter:
    """This process's counter for a vocabulary."""
    return kept(("word pieces", hash(tuple(vocabulary))), lambda: WordPieceCounter(vocabulary))


def read_vocabulary(path: str) -> list[str]:
    """The pieces of a SentencePiece model file that a word can be split into."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    return [model.id_to_piece(k) for k in ids if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k))]


def token_counts(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Per document, its words and their word pieces.

    Words are separated by ASCII white space. ``docs`` holds ``doc_id`` and ``text``; other
    columns are ignored. A null or empty text counts 0; repeated rows each get their row.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = counter(vocabulary)
        get = pieces.__getitem__
        for batch in batches:
            for part in chunks(batch, "text"):
                data, at = text_bytes(part.column("text"))
                raw, at = data.tobytes(), at.tolist()
                words = [raw[a:b].split() for a, b in zip(at[:-1], at[1:], strict=True)]
                columns = [np.array([len(w) for w in words], np.int64), np.array([sum(map(get, w)) for w in words], np.int64)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, columns)], ["doc_id", "n_words", "n_pieces"])
                if len(pieces) > CACHED_WORDS:
                    kept = list(islice(pieces.items(), CACHED_WORDS // 2))
                    pieces.clear()
                    pieces.update(kept)

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id bigint, n_words bigint, n_pieces bigint")
