"""Conversation repair against a search over all edits, on made-up chat turns."""

from __future__ import annotations

import hashlib
import random
from functools import cache

import pytest

from tokenpulse.llm import conversation_repair
from tokenpulse.llm.conversation_repair import LETTERS, Grammar, edited_turns, repair_report

SCHEMA = "conv_id bigint, turn int, role string, text string"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}


def faults_of(turns):
    seen, out = set(), []
    for _, role, text in turns:
        end = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        out.append("blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated")
        seen.add((role, text))
    return out


def cheapest(turns):
    """Least cost, first edits and repaired lines, trying every edit of every turn."""
    faults = faults_of(turns)

    @cache
    def rest(k, state, inserted):
        found = [(0, "", ())] if k == len(turns) and state in ("", "a") else []

        def take(cost, edit, role, text, after):
            more = rest(after, role[:1] if role else state, inserted + 1 if edit == "I" else 0)
            if more:
                found.append((cost + more[0], edit + more[1], ((f"{role}:{text}",) if role else ()) + more[2]))

        if k < len(turns):
            take(2, "D", None, None, k + 1)
            role, text = turns[k][1:]
            if faults[k] in (None, "truncated"):
                more = 5 if faults[k] else 0
                if role[:1] and role[:1] in FOLLOWS[state]:
                    take(more, "K", role, text, k + 1)
                for new in "ua":
                    if new in FOLLOWS[state]:
                        take(1 + more, "R", ROLES[new], text, k + 1)
        if inserted < 2:
            for new in "ua":
                if new in FOLLOWS[state]:
                    take(5, "I", ROLES[new], "", k)
        return min(found) if found else None

    return rest(0, "", 0)


def report_of(turns):
    faults, (cost, audit, lines) = faults_of(turns), cheapest(turns)
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
    counts = [faults.count(x) for x in ("blank", "duplicate", "truncated")]
    return gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def conversations():
    """Made-up turns of every kind; texts differ enough that turns of one number don't occur twice."""
    pick = random.Random(7)
    out = {}
    for conv in range(300):
        n, turns = 0, []
        for _ in range(pick.choice([1, 2, 3, 4, 6, 9])):
            n += pick.choice([1, 1, 1, 2, 4])
            role = pick.choices(["user", "assistant", "system", "tool", ""], [8, 8, 2, 1, 1])[0]
            turns.append((n, role, pick.choice(["", " \n", "yes.", "no. ", "What?", "cut off", "Well!", "ünd so"])))
        out[conv] = turns
    out[300] = [(None, "user", "no number."), (0, "assistant", "yes.")]
    return out


@pytest.mark.parametrize("block", [4096, 2])
def test_cheapest_edits(spark, block, monkeypatch):
    monkeypatch.setattr(conversation_repair, "BLOCK_TURNS", block)
    rows = conversations()
    flat = [(conv, *turn, "x", 0) for conv, turns in rows.items() for turn in turns] + [(None, 0, "user", "lost", "x", 0)]
    # Other columns may bear any name, also those of results.
    turns = spark.createDataFrame(flat, f"{SCHEMA}, edits string, part int").repartition(3)
    ids = spark.createDataFrame([(c,) for c in [*rows, 999, 999, None]], "conv_id bigint")
    found = {r[0]: tuple(r)[1:] for r in repair_report(turns, ids).collect()}
    assert found == {conv: report_of(turns) for conv, turns in rows.items()} | {999: (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())}


def test_edited_turns(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "user", "Hi."), (1, 2, "user", "Good day."), (1, 3, None, None), (1, 4, "user", "Bye.")]
    found = [tuple(r)[1:] for r in edited_turns(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert found == [
        ("D", None, 0, "user", None, "Hi."),
        ("D", "duplicate", 1, "user", None, "Hi."),
        ("K", None, 2, "user", "user", "Good day."),
        ("D", "blank", 3, "", None, ""),
        ("R", None, 4, "user", "assistant", "Bye."),
    ]


def test_grammar_shares_symbols():
    pick = random.Random(1)
    strings = ["ua" * 500, "x" * 9, *("".join(pick.choices(LETTERS, k=pick.randint(1, 30))) for _ in range(200))]
    grammar = Grammar(strings)
    assert len(grammar.parts) < sum(map(len, strings)) / 2
    assert grammar.edits(int(grammar.symbols[0]), 0, 3) == "K" * 1000
    for string, symbol in zip(strings, grammar.symbols.tolist(), strict=True):
        assert len(grammar.edits(symbol, 0, 0).replace("I", "")) == len(string)


def test_no_turns(spark):
    assert repair_report(spark.createDataFrame([], SCHEMA)).collect() == []
