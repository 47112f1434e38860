"""Landed token lists on made-up responses: odd CSV and JSON, failed pages, listings over time."""

from __future__ import annotations

import datetime as dt

from tokenpulse.operators import listings
from tokenpulse.plans import load
from tokenpulse.schemas import TOKEN_LISTS
from tokenpulse.session import run_folder
from tokenpulse.sources import lake
from tokenpulse.sources import token_lists as tl

HEADER = tl.CURRENCIES_HEADER


def _lists(spark, rows):
    """Rows of (kind, page, day of January, status, body)."""
    return spark.createDataFrame(
        [
            (i, kind, page, dt.datetime(2024, 1, day, 12, tzinfo=dt.timezone.utc), status, body)
            for i, (kind, page, day, status, body) in enumerate(rows)
        ],
        TOKEN_LISTS,
    )


def _coin(symbol, name):
    return f'[{{"id": "{symbol}-id", "symbol": "{symbol}", "name": "{name}"}}]'


def test_triage_reasons(spark):
    bodies = ["[]", " [1]", "[] []", "{}", None, "", '[{"id": "a"', "['a']"]
    rows = [("coins", 0, 1, 200, b) for b in bodies] + [("coins", 0, 1, 429, "[]")]
    rows += [("currencies", 0, 1, 200, b) for b in (HEADER, HEADER + "\r\nA,b", HEADER + "s\r\n", "A,b", None)]
    got = [r.reason for r in tl.triage_lists(_lists(spark, rows)).orderBy("response_id").collect()]
    bad = tl.MALFORMED
    assert got == [None, None, bad, bad, bad, bad, bad, bad, "http_status", None, None, bad, bad, bad]


def test_codes_are_first_fields_of_csv_records(spark):
    body = HEADER + '\r\nNA,"Name, with\r\nline"\r\n"Q""X",y\r\n"",none\r\n,none\r\n sp ,z\nLAST'
    rows = tl.currencies(_lists(spark, [("currencies", 0, 1, 200, body), ("currencies", 1, 1, 200, HEADER)]))
    assert [r.currency_code for r in rows.collect()] == ["NA", 'Q"X', None, None, " sp ", "LAST"]


def test_coins_keep_order_and_survive_odd_elements(spark):
    body = '[{"id": "a", "symbol": "x"}, 7, null, {"symbol": "X", "name": "q\\"é", "more": [1]}]'
    rows = tl.coins(_lists(spark, [("coins", 1, 1, 200, body), ("coins", 0, 1, 200, _coin("z", "Z"))]))
    got = [(r.id, r.symbol, r.name) for r in rows.orderBy("position").collect()]
    assert got == [("z-id", "z", "Z"), ("a", "x", None), (None,) * 3, (None,) * 3, (None, "X", 'q"é')]


def test_failed_page_keeps_its_last_good_state(spark):
    lists = _lists(
        spark,
        [
            ("coins", 0, 1, 200, _coin("aa", "Old")),
            ("coins", 0, 2, 500, _coin("aa", "Failed")),
            ("currencies", 0, 1, 200, HEADER + "\r\nAA,a"),
            ("currencies", 0, 3, 200, "Note"),
        ],
    )
    root = run_folder(spark, "lists-test")
    assert [tuple(r) for r in load.load_tokens(spark, lists, root).collect()] == [("aa-id", "AA", "Old")]
    assert spark.read.parquet(lake.path(root, lake.LIST_REJECTS)).count() == 2


def test_history_of_a_token_that_leaves_returns_and_changes_its_name(spark):
    lists = _lists(
        spark,
        [
            ("currencies", 0, 1, 200, HEADER + "\r\nAA,a\r\naa,a"),
            ("coins", 0, 1, 200, _coin("aa", "One")),
            ("coins", 0, 4, 200, "[]"),
            ("coins", 0, 6, 200, _coin("aa", "One")),
            ("coins", 0, 9, 200, _coin("aa", "Two")),
        ],
    )
    got = listings.token_history(lists, tl.triage_lists(lists)).orderBy("valid_from").collect()
    assert [(r.name, r.valid_from.day, r.valid_to and r.valid_to.day) for r in got] == [
        ("One", 1, 4),
        ("One", 6, 9),
        ("Two", 9, None),
    ]


def test_no_lists_give_no_tokens(spark):
    lists = _lists(spark, [("coins", 0, 1, 500, None)])
    assert listings.token_history(lists, tl.triage_lists(lists)).count() == 0
    assert load.load_tokens(spark, lists, run_folder(spark, "lists-test")).count() == 0
