"""Toxicity scores: a small recurrent network reads every text in overlapping windows.

Each word enters with a vector of its own and one of its characters (runs of three), so that
unknown spellings still resemble known ones. Gated recurrent units read a window's words in both
directions, attention weighs what they say of each word, and a logistic unit scores the result. A
text is as toxic as its worst window.

The network is trained in numpy, by Adam, on a bounded sample of labelled texts. A label belongs to
a whole text, so in each step the window learns that scores highest.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenpulse.functions.joins import bounded_broadcast
from tokenpulse.llm.words import LOWER, U64, byte_set, chunks, find_words, mix, text_bytes

#: Words of a window, and from one window's start to the next.
WINDOW = 32
STRIDE = 16
#: Sizes: slots for words and for runs of characters, a word's vector, and the units of one direction.
WORD_SLOTS = 1 << 14
CHARACTER_SLOTS = 1 << 13
VECTOR = 8
UNITS = 8

#: Labelled texts to learn from, at most, and the bytes of the longest.
SAMPLE_TEXTS = 6000
SAMPLE_BYTES = 1 << 14
#: Texts of one training step, and steps to make; few texts are gone through more often.
BATCH = 128
STEPS = 150
#: Windows read at once.
BLOCK = 1 << 13

#: Everything in ASCII but digits and letters.
SEPARATORS = byte_set((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


@dataclass
class Passages:
    """Texts as windows of words; ``first[d]:first[d + 1]`` are those of text ``d``."""

    words: np.ndarray  # slot of each distinct word
    characters: np.ndarray  # slots of all distinct words' runs of characters, word by word
    edges: np.ndarray  # where each word's runs begin, and the end
    windows: np.ndarray  # numbers of distinct words; the last number stands for no word
    first: np.ndarray


def passages(texts: pa.Array) -> Passages:
    """Cut texts into overlapping windows; one without words has a single empty window."""
    data, offsets = text_bytes(texts)
    data = np.take(LOWER, data)
    w = find_words(data, offsets, SEPARATORS)
    _, example, word = np.unique(w.hash, return_index=True, return_inverse=True)
    start, size = w.start[example], (w.end - w.start)[example]
    # Runs of three bytes, the word's ends counting as one each.
    edges = np.concatenate([[0], np.cumsum(size)])
    number = np.repeat(np.arange(len(size)), size)
    inner = np.arange(edges[-1]) - edges[:-1][number]
    at = start[number] + inner
    padded = np.concatenate([data, [0]]).astype(U64)
    before = np.where(inner > 0, padded[at - 1], U64(0))
    after = np.where(inner < size[number] - 1, padded[at + 1], U64(0))
    runs = mix(before << U64(16) | padded[at] << U64(8) | after)

    n = np.diff(w.first)
    count = 1 + np.maximum(0, -(-(n - WINDOW) // STRIDE))
    first = np.concatenate([[0], np.cumsum(count)])
    text = np.repeat(np.arange(len(n)), count)
    begin = (np.arange(first[-1]) - first[text]) * STRIDE
    begin = np.minimum(begin, np.maximum(0, n[text] - WINDOW))  # the last window ends with its text
    place = begin[:, None] + np.arange(WINDOW)
    inside = place < n[text][:, None]
    windows = np.full(place.shape, len(size), np.int32)
    windows[inside] = word[(w.first[text][:, None] + place)[inside]]
    slots = (w.hash[example] % U64(WORD_SLOTS)).astype(np.int64)
    return Passages(slots, (runs % U64(CHARACTER_SLOTS)).astype(np.int64), edges, windows, first)


def _new_weights(seed: int) -> dict[str, np.ndarray]:
    pick = np.random.default_rng(seed)

    def some(*shape: int) -> np.ndarray:
        return (pick.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

    weights = {"word": some(WORD_SLOTS, VECTOR) * 10, "character": some(CHARACTER_SLOTS, VECTOR) * 10}
    for way in ("ahead", "back"):
        weights |= {f"{way}_in": some(2 * VECTOR, 3 * UNITS), f"{way}_own": some(UNITS, 3 * UNITS), f"{way}_bias": np.zeros(3 * UNITS, np.float32)}
    return weights | {"look": some(2 * UNITS, 1), "out": np.zeros((2 * UNITS, 1), np.float32), "out_bias": np.full(1, -2, np.float32)}


class Network:
    """The network's weights, its scores, and their gradients."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.weights = weights

    def vectors(self, p: Passages) -> np.ndarray:
        """A vector for each distinct word, and a last one for no word."""
        out = np.zeros((len(p.words) + 1, 2 * VECTOR), np.float32)
        if len(p.words):
            out[:-1, :VECTOR] = self.weights["word"][p.words]
            total = np.add.reduceat(self.weights["character"][p.characters], p.edges[:-1])
            out[:-1, VECTOR:] = total / np.diff(p.edges)[:, None]
        return out

    def _read(self, way: str, inputs: np.ndarray, windows: np.ndarray, empty: int, keep: list | None) -> np.ndarray:
        """One direction's units after each word. Past a text's end they stay as they are."""
        own = self.weights[f"{way}_own"]
        gates = inputs @ self.weights[f"{way}_in"] + self.weights[f"{way}_bias"]
        state = np.zeros((len(windows), UNITS), np.float32)
        states = np.empty((WINDOW, len(windows), UNITS), np.float32)
        steps = range(WINDOW) if way == "ahead" else range(WINDOW - 1, -1, -1)
        for k in steps:
            given = gates[windows[:, k]]
            there = (windows[:, k] != empty)[:, None]
            both = _sigmoid(given[:, : 2 * UNITS] + state @ own[:, : 2 * UNITS])
            update, reset = both[:, :UNITS] * there, both[:, UNITS:]
            new = np.tanh(given[:, 2 * UNITS :] + (reset * state) @ own[:, 2 * UNITS :])
            if keep is not None:
                keep.append((k, state, update, reset, new, there))
            state = state + update * (new - state)
            states[k] = state
        return states

    def logits(self, vectors: np.ndarray, windows: np.ndarray, kept: dict | None = None) -> np.ndarray:
        """How toxic each window is, before squashing."""
        empty, steps = len(vectors) - 1, {"ahead": [], "back": []}
        read = [self._read(way, vectors, windows, empty, steps[way] if kept is not None else None) for way in steps]
        states = np.concatenate(read, axis=2)
        weight = (states @ self.weights["look"])[..., 0]
        weight = np.where(windows.T != empty, weight, np.float32(-30))
        weight = np.exp(weight - weight.max(0))
        weight /= weight.sum(0)
        pooled = (weight[..., None] * states).sum(0)
        if kept is not None:
            kept |= {"steps": steps, "states": states, "weight": weight, "pooled": pooled}
        return (pooled @ self.weights["out"] + self.weights["out_bias"])[:, 0]

    def gradients(self, p: Passages, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy of some windows of the passages."""
        w, kept = self.weights, {}
        # Only the words of these windows take part.
        words, windows = np.unique(windows, return_inverse=True)
        windows = windows.reshape(-1, WINDOW).astype(np.int32)
        words = words[words < len(p.words)]
        size = np.diff(p.edges)[words]
        at = np.repeat(p.edges[words] - np.cumsum(size) + size, size) + np.arange(size.sum())
        some = Passages(p.words[words], p.characters[at], np.concatenate([[0], np.cumsum(size)]), windows, p.first)
        vectors = self.vectors(some)
        empty = len(vectors) - 1
        error = ((_sigmoid(self.logits(vectors, windows, kept)) - labels) / len(labels)).astype(np.float32)[:, None]

        out = {"out": kept["pooled"].T @ error, "out_bias": error.sum(0)}
        pooled = error @ w["out"].T
        states, weight = kept["states"], kept["weight"]
        pull = (states * pooled).sum(2)
        pull = weight * (pull - (weight * pull).sum(0))
        pull[windows.T == empty] = 0
        out["look"] = np.einsum("kbu,kb->u", states, pull)[:, None]
        above = weight[..., None] * pooled + pull[..., None] * w["look"][:, 0]

        to_vectors = np.zeros_like(vectors)
        for number, (way, steps) in enumerate(kept["steps"].items()):
            own = w[f"{way}_own"]
            to_own, later = np.zeros_like(own), np.zeros((len(windows), UNITS), np.float32)
            to_gates = np.zeros((len(vectors), 3 * UNITS), np.float32)
            for k, state, update, reset, new, there in reversed(steps):
                later = later + above[k][:, number * UNITS : (number + 1) * UNITS]
                to_new = later * update * (1 - new * new)
                to_update = later * (new - state) * update * (1 - update) * there
                back = to_new @ own[:, 2 * UNITS :].T
                to_reset = back * state * reset * (1 - reset)
                gates = np.concatenate([to_update, to_reset, to_new], 1)
                to_own[:, : 2 * UNITS] += state.T @ gates[:, : 2 * UNITS]
                to_own[:, 2 * UNITS :] += (reset * state).T @ to_new
                later = later * (1 - update) + back * reset + gates[:, : 2 * UNITS] @ own[:, : 2 * UNITS].T
                np.add.at(to_gates, windows[:, k], gates)
            out |= {f"{way}_own": to_own, f"{way}_in": vectors.T @ to_gates, f"{way}_bias": to_gates.sum(0)}
            to_vectors += to_gates @ w[f"{way}_in"].T
        out["word"], out["character"] = np.zeros_like(w["word"]), np.zeros_like(w["character"])
        np.add.at(out["word"], some.words, to_vectors[:-1, :VECTOR])
        np.add.at(out["character"], some.characters, np.repeat(to_vectors[:-1, VECTOR:] / size[:, None], size, 0))
        return out

    def read(self, p: Passages) -> np.ndarray:
        """The logits of all windows."""
        vectors = self.vectors(p)
        blocks = [self.logits(vectors, p.windows[k : k + BLOCK]) for k in range(0, len(p.windows), BLOCK)]
        return np.concatenate([np.zeros(0), *blocks])

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The score of each text's worst window, from 0 to 1."""
        p = passages(texts)
        return _sigmoid(np.maximum.reduceat(self.read(p), p.first[:-1])) if len(texts) else np.zeros(0)


def train(texts: list[str | None], labels: list[int], steps: int = STEPS, seed: int = 1) -> Network:
    """Learn from labelled texts; the same texts in the same order give the same network.

    Without texts, the network scores every text alike.
    """
    p, labels = passages(pa.array(texts, pa.string())), np.array(labels, np.float32)
    network = Network(_new_weights(seed))
    pick = np.random.default_rng(seed)
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in network.weights.items()}
    step = 0
    while len(labels) and step < steps:
        logits = network.read(p) if step else pick.random(len(p.windows))
        order = np.lexsort((-logits, np.repeat(np.arange(len(labels)), np.diff(p.first))))
        chosen = order[p.first[:-1]]  # each text's highest window
        for some in np.array_split(pick.permutation(len(labels)), max(1, len(labels) // BATCH)):
            step += 1
            for name, g in network.gradients(p, p.windows[chosen[some]], labels[some]).items():
                mean, square = moments[name]
                mean += 0.1 * (g - mean)
                square += 0.01 * (g * g - square)
                network.weights[name] -= 0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    return network


def held_out(doc_id: Column) -> Column:
    """One document in five, whose labels are never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame) -> Network:
    """Train on up to ``SAMPLE_TEXTS`` labelled documents that are not held out.

    ``labels`` holds ``doc_id`` and ``toxic`` (0, 1 or null). The sample depends on ids only. It is
    learnt from in one task, and only the weights come to the driver.
    """
    known = labels.where(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    share = SAMPLE_TEXTS / max(known.count(), 1)
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    texts = docs.select("doc_id", "text").where(F.octet_length("text") <= SAMPLE_BYTES)
    sample = texts.join(bounded_broadcast(known), "doc_id").limit(SAMPLE_TEXTS)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(row for batch in batches for row in zip(*(batch.column(k).to_pylist() for k in ("doc_id", "text", "toxic")), strict=True))
        file = io.BytesIO()
        np.savez(file, **train([r[1] for r in rows], [r[2] for r in rows]).weights)
        yield pa.RecordBatch.from_pydict({"weights": [file.getvalue()]})

    row = sample.repartition(1).mapInArrow(learn, "weights binary").first()
    return Network(dict(np.load(io.BytesIO(row.weights)))) if row else train([], [])


def score(docs: DataFrame, network: Network) -> DataFrame:
    """The toxicity of every document's worst window.

    ``docs`` holds ``doc_id`` and ``text``; other columns are ignored. Whole texts are read. A null or
    empty text has one window without words. Repeated rows each get their row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                scores = network.scores(part.column("text")).astype(np.float64)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores and predictions for all documents, learnt from the labels of those not held out."""
    return score(docs, fit(docs, labels)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
