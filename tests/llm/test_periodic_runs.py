"""Periodic runs against a plain search, on made-up texts."""

from __future__ import annotations

import hashlib
import random
from collections import Counter
from fractions import Fraction

import numpy as np

from tokenpulse.llm.periodic_runs import CommonExtension, collapse_runs, run_digests


def runs_of(words):
    """Every run, period by period."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        k = 0
        while k < len(words) - period:
            start = k
            while k < len(words) - period and words[k] == words[k + period]:
                k += 1
            if k + period - start >= max(24, 3 * period):
                found.setdefault((start, k + period - start), period)
            k += 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def texts():
    pick = random.Random(3)
    out = [None, "", " \t\n", "one", "a " * 23, "a " * 24, "a b " * 3000, "x\x1c y\n" * 8, "ä ö ü " * 8]
    for _ in range(150):
        words = []
        for _ in range(pick.randint(1, 5)):
            unit = pick.choices("abc", k=pick.choice([1, 2, 7, 8, 9, 40]))
            words += (unit * 60)[: pick.choice([5, 24, 70, 200])]
        out.append(pick.choice([" ", "\n ", "\t"]).join(words))
    return out


def test_common_extension():
    pick = np.random.default_rng(1)
    words = np.concatenate([np.tile(pick.integers(0, 2, n), 9) for n in (1, 5, 30, 64)]).astype(np.uint64)
    i, j = pick.integers(0, len(words), (2, 3000))
    i, j = i[i != j], j[i != j]
    plain = [next((k for k in range(len(words) - max(a, b)) if words[a + k] != words[b + k]), len(words) - max(a, b)) for a, b in zip(i, j, strict=True)]
    assert CommonExtension(words)(i, j).tolist() == plain


def test_runs_and_what_is_left(spark):
    rows = list(enumerate(texts())) + [(None, "b " * 30), (5, "a " * 24)]
    # Other columns may bear any name, also those of results.
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id bigint, text string, runs string, n_words int").repartition(3)
    want = Counter()
    digests = Counter()
    for doc, text in rows:
        words = (text or "").replace("\x1c", "\0").split()
        runs = runs_of(words)
        gone = {k for start, n, period in runs for k in range(start + period, start + n)}
        left = " ".join(w for k, w in enumerate(words) if k not in gone).replace("\0", "\x1c")
        want[doc, len(words), tuple(runs), left] += 1
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None, None, None))
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        sha = [hashlib.sha256(x.encode()).hexdigest() for x in (lines, left)]
        digests[doc, len(runs), *best, 1000 * best[1] // best[2] if runs else None, *sha, len(words)] += 1
    assert Counter((r.doc_id, r.n_words, tuple(map(tuple, r.runs)), r.collapsed) for r in collapse_runs(docs).collect()) == want
    assert Counter(map(tuple, run_digests(docs).collect())) == digests


def test_no_documents(spark):
    assert run_digests(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
