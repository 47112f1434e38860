"""Quality rules: one ledger of measurements and failure bits, many policies over it.

Every rule is evaluated once per text. The ledger keeps what was measured and one bit per
failed rule, so that a policy (a set of rules) is a bit mask over stored rows, and the effect
of leaving a rule out is a bitwise count, without reading the texts again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tokenpulse.llm.words import byte_set, chunks, covered, read_words, sums
from tokenpulse.llm.worker import release

#: Each rule's bit in ``failed``, lowest first.
RULES = (
    "too_few_words",  # fewer than 10 words
    "repeated_words",  # over 20 % of the words lie in 5-word windows found twice or more
    "symbols",  # more than one of #*$%&|<> for 10 words
    "repeated_lines",  # over 40 % of the lines repeat an earlier line
    "capitals",  # over 40 % of the ASCII letters are capitals
    "long_words",  # over 40 characters in the mean word
)
BIT = {name: 1 << k for k, name in enumerate(RULES)}

#: Named rule sets. A published policy is never edited; a change gets a new version.
POLICIES = {
    "base-1": ("too_few_words", "repeated_words"),
    "web-1": RULES,
}

SYMBOLS = byte_set(*((ord(c), ord(c)) for c in "#*$%&|<>"))
CAPITALS = byte_set((0x41, 0x5A))
LETTERS = byte_set((0x41, 0x5A), (0x61, 0x7A))
WINDOW = 5

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_letters", "n_capitals")


def policy_mask(policy: str) -> int:
    """The bits of a policy's rules."""
    return sum(BIT[rule] for rule in POLICIES[policy])


def _measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """What the rules need to know of each text."""
    release()
    w = read_words(texts)
    n = len(w.hash)
    lead = (w.data & 0xC0) != 0x80  # first bytes of characters
    before = np.zeros(len(w.data) + 1, np.int64)
    np.cumsum(lead, out=before[1:])

    window, inside = w.windows(WINDOW)
    at = np.flatnonzero(inside)
    # A window counts as repeated within its own text only.
    key = window[at] ^ (w.doc[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    twice = np.zeros(len(at), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    at = at[twice]

    lines, repeats = [], []
    raw = w.data.tobytes()
    for a, b in zip(w.offsets[:-1].tolist(), w.offsets[1:].tolist(), strict=True):
        with_words = [x for x in raw[a:b].split(b"\n") if x.strip()]
        lines.append(len(with_words))
        repeats.append(len(with_words) - len(set(with_words)))
    return {
        "n_words": np.diff(w.first),
        "word_chars": sums(before[w.end] - before[w.start], w.first),
        "n_symbols": sums(SYMBOLS[w.data], w.offsets),
        "n_lines": np.array(lines, np.int64),
        "n_dup_lines": np.array(repeats, np.int64),
        "n_repeat_words": sums(covered(at, at + WINDOW, n), w.first),
        "n_letters": sums(LETTERS[w.data], w.offsets),
        "n_capitals": sums(CAPITALS[w.data], w.offsets),
    }


def _failed(m: dict[str, np.ndarray]) -> np.ndarray:
    """The failure bits of each text."""
    fails = {
        "too_few_words": m["n_words"] < 10,
        "repeated_words": 100 * m["n_repeat_words"] > 20 * m["n_words"],
        "symbols": 10 * m["n_symbols"] > m["n_words"],
        "repeated_lines": 10 * m["n_dup_lines"] > 4 * m["n_lines"],
        "capitals": 10 * m["n_capitals"] > 4 * m["n_letters"],
        "long_words": m["word_chars"] > 40 * m["n_words"],
    }
    return sum(flags.astype(np.int64) * BIT[name] for name, flags in fails.items())


def _ledger_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch, "text"):
            m = _measure(part.column("text"))
            columns = [part.column("id"), *(pa.array(m[k], pa.int64()) for k in MEASURES), pa.array(_failed(m), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["id", *MEASURES, "failed"])


def ledger(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, what was measured, and the bits of the rules it fails.

    A null or empty text has no words and fails ``too_few_words`` only. Repeated rows each get
    their row; other columns of ``docs`` are not read, so their names can't clash.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"id {kind}, {', '.join(f'{m} bigint' for m in MEASURES)}, failed bigint"
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(_ledger_batches, schema).withColumnRenamed("id", id_column)


def passes(policy: str, failed: Column | None = None) -> Column:
    """Whether a ledger row passes every rule of a policy."""
    failed = F.col("failed") if failed is None else failed
    return failed.bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablations(rows: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents failing it, and those that only it rejects.

    The second figure is what the policy would keep in addition without that rule. Rows are
    first counted per pattern of bits, so what is shuffled doesn't grow with the corpus.
    """
    mask = policy_mask(policy)
    patterns = rows.groupBy(F.col("failed").bitwiseAND(F.lit(mask)).alias("bits")).agg(F.count("*").alias("n"))
    rules = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(BIT[r]).alias("bit")) for r in POLICIES[policy])))
    bits = F.col("bits")
    return (
        patterns.select("bits", "n", rules.alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(bits.bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(bits == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_only_this"),
        )
    )


def keep_passing(docs: DataFrame, policy: str = "web-1", text_column: str = "text") -> DataFrame:
    """The documents that pass a policy, with all their columns."""

    @F.arrow_udf(LongType())
    def failed(texts: pa.Array) -> pa.Array:
        part = pa.RecordBatch.from_arrays([texts], ["text"])
        bits = [_failed(_measure(x.column("text"))) for x in chunks(part, "text")]
        return pa.array(np.concatenate(bits) if bits else [], pa.int64())

    # Non-deterministic to the optimiser, which else would run it once more for the filter.
    return docs.where(passes(policy, failed.asNondeterministic()(F.col(text_column))))


def document_quality(docs: DataFrame, policy: str = "web-1") -> DataFrame:
    """The ledger with the verdicts of the base policy and of ``policy``."""
    return ledger(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base-1")).alias("base_failed"),
        (passes("base-1") & passes(policy)).alias("kept"),
        "n_lines", "n_letters", "n_capitals", "failed",
    )
