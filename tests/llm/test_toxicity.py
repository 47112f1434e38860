"""The toxicity network: gradients, what it learns, and odd input, on made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tokenpulse.llm import toxicity
from tokenpulse.llm.toxicity import Network, passages, train


def sentences(n, seed):
    """Made-up prose; toxic texts hold one of three invented insults somewhere."""
    pick = random.Random(seed)
    words = ["".join(pick.choices(["ra", "lo", "mi", "ten", "shu"], k=pick.randint(1, 4))) for _ in range(300)]
    out = []
    for _ in range(n):
        text, bad = pick.choices(words, k=pick.choice([5, 40, 200])), pick.random() < 0.4
        if bad:
            text[pick.randrange(len(text))] = pick.choice(["Grobnik!", "vexwort", "quazzle,"])
        out.append((" ".join(text), int(bad)))
    return out


def test_gradients(monkeypatch):
    texts, labels = zip(*sentences(12, 2), strict=True)
    p = passages(pa.array([*texts, None]))
    windows, labels = p.windows[p.first[:-1]], np.array([*labels, 1.0])
    pick = np.random.default_rng(1)
    weights = {k: v.astype(np.float64) for k, v in toxicity._new_weights(1).items()}
    weights["out"] = pick.standard_normal(weights["out"].shape)
    network = Network(weights)

    def loss():
        score = toxicity._sigmoid(network.logits(network.vectors(p), windows))
        return -np.mean(labels * np.log(score) + (1 - labels) * np.log(1 - score))

    for name, gradient in network.gradients(p, windows, labels).items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        kept, ends = weights[name][at], []
        for step in (0.01, -0.01):
            weights[name][at] = kept + step
            ends.append(loss())
        weights[name][at] = kept
        assert (ends[0] - ends[1]) / 0.02 == pytest.approx(gradient[at], rel=0.01), name


def test_windows_cover_whole_texts():
    text = " ".join(f"w{k}" for k in range(1001))
    p = passages(pa.array([None, text, "one"]))
    assert np.diff(p.first).tolist()[::2] == [1, 1]
    assert len(np.unique(p.windows[p.first[1] : p.first[2]])) == 1001


def test_held_out_accuracy():
    learnt, held = sentences(900, 3), sentences(1200, 3)[900:]
    network = train(*zip(*learnt, strict=True))
    scores = network.scores(pa.array([t for t, _ in held]))
    assert np.mean((scores >= 0.5) == [y for _, y in held]) > 0.97
    # One insult at the very end of a long text is found, too.
    assert network.scores(pa.array([" ".join(t for t, y in held if not y) + " vexwort"]))[0] > 0.5


def test_odd_documents(spark):
    texts = [(k, t) for k, (t, _) in enumerate(sentences(200, 4))]
    docs = spark.createDataFrame([*((*r, 0.0) for r in texts), (None, "x", 0.0), (7, None, 0.0), (7, "", 0.0)], "doc_id bigint, text string, score double")
    labels = spark.createDataFrame([(k, y, "x") for k, (_, y) in enumerate(sentences(200, 4))] + [(None, 1, "x"), (3, None, "x")], "doc_id bigint, toxic int, text string")
    found = toxicity.toxicity(docs, labels).collect()
    assert len(found) == 203 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found)
    unlearnt = toxicity.toxicity(docs, labels.limit(0)).collect()
    assert len({r.score for r in unlearnt}) == 1
    assert toxicity.toxicity(docs.limit(0), labels).collect() == []
