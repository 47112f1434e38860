"""Loads, streams and triage on hand-made responses: reloads, overlaps, and tables in parts.

All responses are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tokenpulse import jobs, schemas
from tokenpulse.plans import load as ld
from tokenpulse.plans.daily import run_daily_load
from tokenpulse.plans.refresh import RESTATE, refresh_mentions
from tokenpulse.session import run_folder
from tokenpulse.sources import lake
from tokenpulse.sources import landing as land
from tokenpulse.streaming import ingest


def day(n: int) -> dt.date:
    return dt.date(2024, 1, 1) + dt.timedelta(days=n)


def article(n: int, url: str, ticker: str = "CRYPTO:AAA") -> dict:
    mention = {"ticker": ticker, "relevance_score": "0.5", "ticker_sentiment_score": "0.1", "ticker_sentiment_label": "Neutral"}
    return {
        "title": url, "url": url, "time_published": f"{day(n):%Y%m%d}T120000", "source": "s", "source_domain": "s.example",
        "topics": [], "overall_sentiment_score": 0.1, "overall_sentiment_label": "Neutral", "ticker_sentiment": [mention],
    }


def news(response_id: int, first: int, last: int, articles: list[dict], landed: int = 0):
    body = json.dumps({"feed": articles})
    return (response_id, "news", None, day(first), day(last), dt.datetime(2024, 3, 1, 0, landed), 200, body)


def market(response_id: int, first: int, last: int, value, landed: int = 0, at: int | None = None):
    ms = int(dt.datetime.combine(day(first if at is None else at), dt.time(6), dt.timezone.utc).timestamp() * 1000)
    pair = [[ms, value], [ms + 5000, 7]]
    body = json.dumps({"prices": pair, "market_caps": [[ms, 1], [ms + 5000, 1]], "total_volumes": [[ms, 1], [ms + 5000, 1]]})
    return (response_id, "market", "aaa", day(first), day(last), dt.datetime(2024, 3, 1, 0, landed), 200, body)


@pytest.fixture
def landed(spark):
    return lambda *rows: spark.createDataFrame(list(rows), schemas.LANDING)


@pytest.fixture
def coins(spark):
    return spark.createDataFrame([(0, "aaa", "aaa", "Aaa")], "position bigint, id string, symbol string, name string")


@pytest.fixture
def currencies(spark):
    return spark.createDataFrame([("AAA", "Aaa")], "currency_code string, currency_name string")


def urls(spark, root) -> list[str]:
    return sorted(r.url for r in lake.scan_lake(spark, root, lake.ARTICLES).collect())


def prices(spark, root) -> list[float]:
    return [r.price for r in lake.scan_lake(spark, root, lake.PRICES).orderBy("date").collect()]


def test_a_later_empty_response_clears_its_day(spark, landed):
    root = run_folder(spark, "reload")
    first, second = news(1, 0, 1, [article(0, "a")]), news(2, 0, 1, [], landed=5)
    ld.load_news(spark, landed(first), root, day(0), day(1))
    assert urls(spark, root) == ["a"]
    ld.load_news(spark, landed(first, second), root, day(0), day(1))
    assert urls(spark, root) == []


def test_a_longer_request_survives_the_next_days_load(spark, landed):
    root = run_folder(spark, "reload")
    rows = landed(news(1, 0, 3, [article(0, "long-0"), article(1, "long-1")]), news(2, 1, 2, [article(1, "short-1")]))
    for n in (0, 1, 0):
        ld.load_news(spark, rows, root, day(n), day(n + 1))
    assert urls(spark, root) == ["long-0", "long-1", "short-1"]


def test_overlapping_market_loads_keep_what_landed_last(spark, landed, coins, currencies):
    rows = landed(market(1, 0, 2, 1.0, landed=9, at=1), market(2, 1, 3, 2.0, landed=1))
    for order in ((0, 1), (1, 0)):
        root = run_folder(spark, "reload")
        for n in order:
            ld.load_market(spark, rows, coins, currencies, root, day(n), day(n + 1))
        assert prices(spark, root) == [1.0, 7.0]


@pytest.mark.parametrize("later", [[1], []])
def test_a_later_response_replaces_its_requests_ticks(spark, landed, coins, currencies, later):
    first = market(1, 0, 2, 3.0)
    ms = int(dt.datetime.combine(day(0), dt.time(6), dt.timezone.utc).timestamp() * 1000)
    body = json.dumps({k: [[ms + 1000, v] for v in later] for k in land.SERIES})
    second = (2, *first[1:5], dt.datetime(2024, 3, 2), 200, body)
    # A tick that came from no response stays.
    own = spark.createDataFrame([(dt.datetime.combine(day(0), dt.time(1)), "AAA", 9.0, 1.0, 1.0)], schemas.TICKS)
    for streamed in (False, True):
        root = run_folder(spark, "reload")
        lake.write_table(own, root, lake.PRICES)
        ld.write_token_snapshot(spark, coins, currencies, root, "tokens")
        for k, rows in enumerate(([first], [first, second])):
            if streamed:
                ingest.process_market_batch(landed(rows[-1]), k, root)
            else:
                ld.load_market(spark, landed(*rows), coins, currencies, root, day(0), day(2))
        assert prices(spark, root) == [9.0, *map(float, later)]


def test_streams_record_bad_articles_and_totals_like_a_load(spark, landed):
    bad = article(0, "bad") | {"overall_sentiment_score": "n/a"}
    rows = [news(1, 0, 1, [article(0, "a"), bad]), news(2, 1, 2, [article(1, "b")]), (3, *news(3, 2, 3, [])[1:6], 500, None)]
    loaded, streamed = run_folder(spark, "quarantine"), run_folder(spark, "quarantine")
    ld.load_news(spark, landed(*rows), loaded, None, None)
    for k, row in enumerate(rows):
        ingest.process_news_batch(landed(row), k, streamed)
    read = lambda root: spark.read.parquet(lake.path(root, lake.QUARANTINE)).drop("run_id").collect()
    assert read(loaded) == read(streamed) and len(read(loaded)) == 1
    totals = lambda root: [tuple(r) for r in ld.load_totals(spark, root).groupBy("kind").sum().collect()]
    assert totals(loaded) == totals(streamed) == [("news", 3, 2, 3, 1)]


def test_the_snapshot_written_last_is_reused(spark, coins, currencies):
    root = run_folder(spark, "reload")
    ld.write_token_snapshot(spark, coins, currencies, root, "z-first")
    other = spark.createDataFrame([(0, "bbb", "aaa", "Bbb")], coins.schema)
    ld.write_token_snapshot(spark, other, currencies, root, "a-second")
    assert [r.coingecko_id for r in ld.stored_token_candidates(spark, root).collect()] == ["bbb"]


def test_daily_runs_clear_a_month_that_lost_its_mentions(spark, landed, coins, currencies):
    root = run_folder(spark, "daily")
    first = [news(1, 0, 1, [article(0, "a")]), market(2, 0, 1, 1.0)]
    name = "tokenpulse_reloads"
    run = lambda *rows: run_daily_load(spark, landed(*rows), coins, currencies, root, day(0), day(1), database=name).count()
    assert run(*first) == 1
    assert run(*first) == 1
    assert run(*first, news(3, 0, 1, [], landed=5)) == 0
    spark.sql(f"DROP DATABASE {name} CASCADE")


def test_both_landing_streams_fill_one_lake(spark, landed, coins, currencies):
    root = run_folder(spark, "streams")
    ld.write_token_snapshot(spark, coins, currencies, root, "tokens")
    batches = [landed(news(1, 0, 1, [article(0, "a")]), market(2, 0, 1, 1.0)), landed(news(3, 0, 2, [article(0, "b")]), market(4, 0, 2, 3.0, landed=2))]
    for k, batch in enumerate(batches):
        ingest.process_news_batch(batch, k, root)
        ingest.process_market_batch(batch, k, root)
    assert urls(spark, root) == ["a", "b"]
    assert prices(spark, root) == [3.0, 7.0]


MENTION = [("0.5", "CRYPTO:AAA", "Neutral", "0.1")]


def loaded(spark, *rows):
    """Articles as in the lake, from (day, url)."""
    at = lambda n: dt.datetime.combine(day(n), dt.time(9))
    return spark.createDataFrame([(at(n), url, url, "s", "s.example", None, 0.1, "Neutral", MENTION) for n, url in rows], schemas.ARTICLES)


@pytest.fixture
def tokens(spark):
    return spark.createDataFrame([("aaa", "AAA", "Aaa")], schemas.TOKENS)


BODIES = {
    '{"feed": []}': None,
    ' {"feed": [], "n": 1} \n': None,
    '{"feed": []}}': "malformed",
    '{"feed": []}{"a":1}': "malformed",
    '{"feed": []},{"a":1}': "malformed",
    '{"feed": []} x': "malformed",
    "{'feed': []}": "malformed",
    '{"feed": [], "n": NaN}': "malformed",
    '{"feed": [': "malformed",
    "": "malformed",
    "[1],[2]": "malformed",
    "[]": "missing_field",
    '"feed"': "missing_field",
    '{"feed": {}}': "missing_field",
    '{"feed": []}]': "malformed",
    '{"feed": []}]} x': "malformed",
    '{"feed": []}, {"feed": []}': "malformed",
    '{"feed": [{"url": {"a": 1}}, 3]}': None,
    '{"feed": [], "feed": 3}': "missing_field",
}


def test_only_one_complete_json_value_is_accepted(spark, landed):
    rows = landed(*((k, "news", None, day(0), day(1), dt.datetime(2024, 3, 1), 200, body) for k, body in enumerate(BODIES)))
    got = {r.response_id: r.reason for r in land.triage(rows).collect()}
    assert [got[k] for k in range(len(BODIES))] == list(BODIES.values())


def test_market_rows_as_sent(spark, landed):
    body = '{"prices": [[1704067200123, "2.5"], [1704067201000, null], [1, 1e3]], "market_caps": [], "total_volumes": [[2, "x"]]}'
    (row,) = land.read_market(landed((7, "market", "aaa", day(0), day(1), dt.datetime(2024, 3, 1), 200, body))).collect()
    assert (row.response_id, row.coin_id, row.start_date) == (7, "aaa", day(0))
    assert row.prices == [[1704067200123.0, 2.5], [1704067201000.0, None], [1.0, 1000.0]]
    assert (row.market_caps, row.total_volumes) == ([], [[2.0, None]])


def test_news_rows_as_sent(spark, landed):
    body = '{"feed": [{"title": "t", "overall_sentiment_score": "0.25", "topics": []}, {"url": "u", "ticker_sentiment": [{"ticker": "CRYPTO:A"}]}]}'
    rows = land.read_news(landed((7, "news", None, day(0), day(1), dt.datetime(2024, 3, 1), 200, body))).orderBy("position").collect()
    assert [(r.position, r.title, r.url, r.overall_sentiment_score) for r in rows] == [(0, "t", None, 0.25), (1, None, "u", None)]
    assert rows[0].topics == [] and rows[0].ticker_sentiment is None and rows[1].topics is None
    assert rows[1].ticker_sentiment[0].ticker == "CRYPTO:A" and rows[1].ticker_sentiment[0].relevance_score is None


@pytest.mark.parametrize("name", ["stream_daily_closes", "stream_news_to_lake", "stream_token_mentions", "stream_market_to_lake", "load_market"])
def test_tables_in_parts_give_the_same_rows(spark, sf001, name):
    parts = run_folder(spark, "parts")
    for table in ("landing", "market_ticks", "news_articles", "coin_list", "currency_list"):
        spark.read.parquet(f"{sf001}/{table}.parquet").repartition(3).write.parquet(f"{parts}/{table}.parquet")
    job = getattr(jobs, name)
    whole, split = job(spark, sf001), job(spark, parts)
    assert whole.count() > 0
    assert whole.exceptAll(split).isEmpty() and split.exceptAll(whole).isEmpty()


def test_market_responses_of_any_year_load(spark, landed, coins, currencies):
    root = run_folder(spark, "years")
    ms = int(dt.datetime(2022, 5, 1, 6, tzinfo=dt.timezone.utc).timestamp() * 1000)
    body = json.dumps({k: [[ms, 4]] for k in land.SERIES})
    row = (1, "market", "aaa", dt.date(2022, 5, 1), dt.date(2022, 5, 2), dt.datetime(2024, 3, 1), 200, body)
    ld.load_market(spark, landed(row), coins, currencies, root, None, None)
    assert prices(spark, root) == [4.0]
