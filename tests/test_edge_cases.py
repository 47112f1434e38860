"""Hand-made rows exercising the rules at their edges.

All rows below are invented for the tests: coin ids, symbols, URLs and payloads are made up.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from tokenpulse.operators import articles as art
from tokenpulse.operators import market as mkt
from tokenpulse.operators import mentions as mn
from tokenpulse.operators import tokens as tk
from tokenpulse.plans import backfill as bf
from tokenpulse.schemas import ARTICLES, COIN_LIST, CURRENCY_LIST, LANDING, TICKS
from tokenpulse.sources import landing as land

UTC = dt.timezone.utc


def _coins(spark):
    rows = [
        (0, "zeta-coin", "aaa", "Zeta"),
        (1, "alpha-coin", "aaa", "Alpha"),
        (2, "beta-coin", "bbb", "Beta"),
        (3, "beta-upper", "BBB", "Beta Upper"),
        (4, "gamma-coin", "ccc", "Gamma"),
        (5, "nameless", None, None),
    ]
    return spark.createDataFrame(rows, COIN_LIST)


def _codes(spark):
    return spark.createDataFrame(
        [("AAA", "a"), ("AAA", "a"), ("bbb", "b"), ("DDD", "d"), (None, "x")], CURRENCY_LIST
    )


def test_token_dimension_first_coin_by_position_and_case(spark):
    got = sorted(tuple(r) for r in tk.token_dimension(_coins(spark), _codes(spark)).collect())
    assert got == [
        ("beta-coin", "BBB", "Beta"),
        ("beta-upper", "BBB", "Beta Upper"),
        ("zeta-coin", "AAA", "Zeta"),
    ]


def test_token_dimension_normalize_first_gives_unique_symbols(spark):
    got = sorted(
        tuple(r) for r in tk.token_dimension(_coins(spark), _codes(spark), normalize_first=True).collect()
    )
    assert got == [("beta-coin", "BBB", "Beta"), ("zeta-coin", "AAA", "Zeta")]


def test_codes_differing_only_in_case_double_a_coin(spark):
    codes = spark.createDataFrame([("AAA", "a"), ("aaa", "a")], CURRENCY_LIST)
    got = tk.token_dimension(_coins(spark), codes).collect()
    assert [tuple(r) for r in got] == [("zeta-coin", "AAA", "Zeta")] * 2


def test_price_coin_is_the_highest_position(spark):
    cands = tk.token_candidates(_coins(spark), _codes(spark))
    got = {r.symbol: r.coingecko_id for r in tk.price_coins(cands).collect()}
    assert got == {"AAA": "zeta-coin", "BBB": "beta-upper"}


def _market_response(spark, prices, caps, vols, rid=1, start="2024-01-31", end="2024-02-02"):
    body = json.dumps({"prices": prices, "market_caps": caps, "total_volumes": vols})
    row = (rid, "market", "zeta-coin", dt.date.fromisoformat(start), dt.date.fromisoformat(end),
           dt.datetime(2024, 2, 2, 1, tzinfo=UTC), 200, body)
    return spark.createDataFrame([row], LANDING)


def _aligned(spark, landing):
    parsed = land.accepted_responses(landing, land.MARKET).select(
        "response_id", F.col("request_key").alias("coin_id"), "start_date", "end_date", "fetched_at",
        *[land.series(s) for s in land.SERIES],
    )
    return mkt.align_series(parsed)


def test_alignment_truncates_and_drops_unmatched_seconds(spark):
    landing = _market_response(
        spark,
        [[1706702400000, 10], [1706745599999, 11], [1706745600000, 12], [1706749200000, 13]],
        [[1706702400000, 100], [1706745599999, None], [1706745600000, 120], [1706749200000, 130]],
        [[1706702400000, 1], [1706745599999, 2], [1706745600000, 3]],
    )
    aligned = _aligned(spark, landing)
    rows = sorted((r.date, r.price, r.market_cap, r.volume) for r in aligned.collect())
    assert [r[1:] for r in rows] == [(10.0, 100.0, 1.0), (11.0, None, 2.0), (12.0, 120.0, 3.0)]
    assert rows[1][0] == dt.datetime(2024, 1, 31, 23, 59, 59)
    ticks = aligned.withColumn("symbol", F.lit("AAA"))
    closes = sorted(tuple(r) for r in mkt.daily_prices(ticks).collect())
    assert closes == [
        (dt.date(2024, 1, 31), "AAA", 11.0, 2.0, None),
        (dt.date(2024, 2, 1), "AAA", 12.0, 3.0, 120.0),
    ]


def test_several_ticks_in_one_second_fan_out(spark):
    two = [[1706702400100, 1], [1706702400900, 2]]
    assert _aligned(spark, _market_response(spark, two, two, two)).count() == 8


def test_close_tie_break_prefers_highest_price_then_volume(spark):
    t = dt.datetime(2024, 1, 1, 12, tzinfo=UTC)
    rows = [(t, "X", 1.0, 9.0, 9.0), (t, "X", 2.0, None, 1.0), (t, "X", 2.0, 1.0, None), (t, "X", None, 99.0, 99.0)]
    got = mkt.daily_prices(spark.createDataFrame(rows, TICKS)).collect()
    assert [tuple(r) for r in got] == [(dt.date(2024, 1, 1), "X", 2.0, 1.0, None)]


def _mention(ticker, score="0.5", rel="0.5", label="Neutral"):
    return (rel, ticker, label, score)


def _article(url, when, tickers, relevance=None):
    return (when, f"title {url}", url, "src", "src.example.com", relevance, 0.1, "Neutral", tickers)


def test_mentions_keep_every_crypto_element_and_match_exactly(spark):
    tokens = tk.token_dimension(_coins(spark), _codes(spark))
    t = dt.datetime(2024, 1, 31, 10, 15, tzinfo=UTC)
    arts = [
        _article("a1", t, [_mention("FOREX:USD"), _mention("CRYPTO:AAA"), _mention("CRYPTO:BBB")], 0.9),
        _article("a2", t, [_mention("AAA"), _mention("crypto:AAA"), _mention("CRYPTO:aaa"), _mention("CRYPTO:ZZZ")]),
        _article("a3", t, []),
        _article("a4", t, [_mention("CRYPTO:CRYPTO:AAA", score="n/a"), _mention("CRYPTO:AAA", score=" -0.25")], 1.0),
        _article("a5", t, None),
    ]
    facts = mn.token_mentions(spark.createDataFrame(arts, ARTICLES), tokens).collect()
    got = sorted((r.url, r.token, r.token_name, str(r.token_sentiment_score)) for r in facts)
    assert got == [
        ("a1", "AAA", "Zeta", "0.5"),
        ("a1", "BBB", "Beta", "0.5"),
        ("a1", "BBB", "Beta Upper", "0.5"),
        ("a4", "AAA", "Zeta", "-0.25"),
        ("a4", "AAA", "Zeta", "None"),
    ]


def _news_landing(spark, rows):
    return spark.createDataFrame(rows, LANDING)


def _news_row(rid, body, status=200, day="2024-01-31", fetched_hour=1, key=None):
    d = dt.date.fromisoformat(day)
    return (rid, "news", key, d, d + dt.timedelta(days=1),
            dt.datetime.combine(d + dt.timedelta(days=1), dt.time(fetched_hour), UTC), status, body)


def test_triage_reasons_in_order(spark):
    rows = [
        _news_row(1, '{"feed": []}', status=429),
        _news_row(2, '{"Note": "x"}', day="2024-02-01"),
        _news_row(3, '{"feed":[', day="2024-02-02"),
        _news_row(4, '{"feed": []}', day="2024-02-03"),
        _news_row(5, None, day="2024-02-04"),
        _news_row(6, '{"feed": "not a list"}', day="2024-02-05"),
        _news_row(7, '{"feed": []} trailing', day="2024-02-06"),
        _news_row(8, "null", day="2024-02-07"),
    ]
    got = {r.response_id: (r.verdict, r.reason, r.chosen) for r in land.triage_responses(_news_landing(spark, rows)).collect()}
    assert got == {
        1: ("rejected", "http_status", False),
        2: ("rejected", "missing_field", False),
        3: ("rejected", "malformed", False),
        4: ("accepted", None, True),
        5: ("rejected", "malformed", False),
        6: ("rejected", "missing_field", False),
        7: ("rejected", "malformed", False),
        8: ("rejected", "missing_field", False),
    }
    assert land.read_news(_news_landing(spark, rows)).count() == 0


def test_latest_good_response_wins(spark):
    rows = [
        _news_row(10, '{"feed": []}', fetched_hour=1),
        _news_row(11, '{"feed": []}', fetched_hour=3),
        _news_row(12, None, fetched_hour=5),
    ]
    got = land.latest_good_responses(_news_landing(spark, rows)).collect()
    assert [(r.response_id, r.landings) for r in got] == [(11, 3)]


def _feed_body(articles):
    return json.dumps({"items": str(len(articles)), "feed": articles})


def _feed_article(i, when, relevance):
    return {
        "title": f"t{i}", "url": f"https://news.example.com/{i:04d}", "time_published": when,
        "source": "S", "source_domain": "news.example.com",
        "topics": [{"topic": "Blockchain", "relevance_score": relevance}],
        "overall_sentiment_score": 0.1, "overall_sentiment_label": "Neutral", "ticker_sentiment": [],
    }


def test_top_200_per_request_and_quarantine(spark):
    day1 = [_feed_article(i, "20240131T%02d%02d00" % (i // 60 % 24, i % 60), f"{i / 1000:.3f}") for i in range(201)]
    day2 = [_feed_article(1000 + i, "20240201T0100%02d" % i, "0.5") for i in range(3)]
    bad = [
        dict(_feed_article(2000, "20240231T000000", "0.5")),
        dict(_feed_article(2001, "20240201T020000", "0.5"), overall_sentiment_score="n/a"),
        dict(_feed_article(2002, "20240203T020000", "0.5")),
    ]
    rows = [_news_row(1, _feed_body(day1)), _news_row(2, _feed_body(day2 + bad), day="2024-02-01")]
    landing = _news_landing(spark, rows)
    feed = land.feed_articles(land.chosen_responses(landing, land.NEWS, land.latest_good_responses(landing)))
    loaded = art.load_ready(feed)
    assert loaded.count() == 203
    lowest = loaded.agg(F.min("relevance_score")).first()[0]
    assert lowest == 0.001
    q = sorted((r.field, r.raw_value, r.reason) for r in art.quarantine(art.with_conversions(feed)).collect())
    assert q == [("overall_sentiment_score", "n/a", "bad_value"), ("time_published", "20240231T000000", "bad_value")]
    v = art.window_violations(art.with_conversions(feed)).collect()
    assert [(r.days_off) for r in v] == [2]


def test_backfill_manifest_counts_leap_day_and_empty_ranges(spark):
    tokens = tk.token_dimension(_coins(spark), _codes(spark))
    m = bf.backfill_manifest(spark, tokens, "2024-02-28", "2024-03-01")
    news = sorted(r.start_date for r in m.where("kind = 'news'").collect())
    assert news == [dt.date(2024, 2, 28), dt.date(2024, 2, 29)]
    assert m.where("kind = 'market'").count() == 3
    assert bf.backfill_manifest(spark, tokens, "2024-03-01", "2024-03-01").count() == 0
    assert bf.backfill_manifest(spark, tokens, "2024-03-02", "2024-03-01").count() == 0


def test_currency_csv_round_trip_keeps_na_and_spaces(spark, sf001, tmp_path):
    import pandas as pd

    from tokenpulse.sources import tables as tb

    table = tb.currency_list(spark, sf001).toPandas()
    # Made-up rows: the literal code NA, a NULL code, a comma inside a name, outer spaces.
    extra = pd.DataFrame(
        [("NA", "Not A Coin"), (None, "No Code"), ("CMA", "Comma, Inc."), ("SPC ", " Spaced ")],
        columns=["currency_code", "currency_name"],
    )
    want = pd.concat([table, extra], ignore_index=True)
    path = tmp_path / "currencies.csv"
    want.to_csv(path, index=False)
    got_rows = [tuple(r) for r in tb.read_currencies_csv(spark, str(path)).collect()]
    want_rows = [tuple(None if pd.isna(v) else v for v in r) for r in want.itertuples(index=False)]
    assert sorted(got_rows, key=repr) == sorted(want_rows, key=repr)
    assert ("NA", "Not A Coin") in got_rows and (None, "No Code") in got_rows


def test_coin_payload_decodes_in_payload_order(spark, sf001):
    from tokenpulse.sources import tables as tb

    coins = tb.coin_list(spark, sf001).orderBy("position").collect()
    body = json.dumps([{"id": c.id, "symbol": c.symbol, "name": c.name} for c in coins])
    landed = spark.createDataFrame([(body,)], "body string")
    decoded = tb.read_coins_json(landed).orderBy("position").collect()
    assert [d.position for d in decoded] == list(range(len(coins)))
    assert [(d.id, d.symbol, d.name) for d in decoded] == [(c.id, c.symbol, c.name) for c in coins]
    # The first coin per symbol is the same whether positions come from the table or the payload.
    from_table = {r.symbol: r.id for r in tk.first_per_symbol(tb.coin_list(spark, sf001)).collect()}
    from_payload = {r.symbol: r.id for r in tk.first_per_symbol(tb.read_coins_json(landed)).collect()}
    assert from_payload == from_table
