"""Writes, reruns and incremental refreshes of the lake, on small invented rows and the
sf0.01 tables."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from tests.compare import assert_same_rows, spark_rows
from tokenpulse.operators.market import daily_prices
from tokenpulse.operators.mentions import token_mentions
from tokenpulse.operators.tokens import token_dimension
from tokenpulse.plans import load as ld
from tokenpulse.plans import refresh as rf
from tokenpulse.schemas import TICKS
from tokenpulse.sources import lake
from tokenpulse.sources import tables as tb

UTC = dt.timezone.utc


def _root():
    return tempfile.mkdtemp(prefix="tokenpulse-lake-")


def _snapshot(spark, root):
    """Every lake table's rows, for before/after comparisons."""
    out = {}
    for table in (lake.ARTICLES, lake.TOKENS, lake.PRICES, lake.CLOSES, lake.MENTIONS):
        out[table] = spark_rows(lake.scan_lake(spark, root, table))
    return out


def _ticks(spark, rows):
    return spark.createDataFrame(
        [(dt.datetime(*t, tzinfo=UTC), s, p, v, c) for t, s, p, v, c in rows], TICKS
    )


def test_upsert_replaces_equal_keys_and_keeps_other_symbols(spark):
    root = _root()
    old = _ticks(spark, [
        ((2024, 1, 1, 10), "A", 1.0, 1.0, 1.0),
        ((2024, 1, 1, 10), "A", 1.0, 1.0, 1.0),
        ((2024, 1, 1, 11), "A", 2.0, 1.0, 1.0),
        ((2024, 1, 1, 10), "B", 5.0, 1.0, 1.0),
        ((2024, 1, 2, 10), "A", 7.0, 1.0, 1.0),
    ])
    lake.write_table(old, root, lake.PRICES)
    new = _ticks(spark, [((2024, 1, 1, 10), "A", 9.0, 9.0, 9.0)])
    ld.upsert_prices(spark, new, root, f"{root}/_staging/t1")
    got = sorted((r.date.hour, r.date.day, r.symbol, r.price) for r in lake.scan_lake(spark, root, lake.PRICES).collect())
    assert got == [(10, 1, "A", 9.0), (10, 1, "B", 5.0), (10, 2, "A", 7.0), (11, 1, "A", 2.0)]
    before = _snapshot(spark, root)
    ld.upsert_prices(spark, new, root, f"{root}/_staging/t2")
    assert _snapshot(spark, root) == before


def test_restate_and_watermark_closes(spark):
    root = _root()
    early = _ticks(spark, [((2024, 1, 5, 10), "A", 1.0, 1.0, 1.0), ((2024, 1, 20, 10), "A", 2.0, 1.0, 1.0)])
    lake.write_table(early, root, lake.PRICES)
    # Empty target: everything loads.
    rf.refresh_daily_prices(spark, root, rf.WATERMARK)
    assert lake.scan_lake(spark, root, lake.CLOSES).count() == 2
    # A late tick for Jan 5 and a new day: watermark keeps Jan 5 as it was.
    late = _ticks(spark, [((2024, 1, 5, 23), "A", 3.0, 1.0, 1.0), ((2024, 1, 21, 10), "A", 4.0, 1.0, 1.0)])
    ld.upsert_prices(spark, late, root, f"{root}/_staging/u")
    rf.refresh_daily_prices(spark, root, rf.WATERMARK, batch=late)
    closes = {r.collected_at.day: r.price for r in lake.scan_lake(spark, root, lake.CLOSES).collect()}
    assert closes == {5: 1.0, 20: 2.0, 21: 4.0}
    # Restate applies the late tick and keeps the other days of the month.
    rf.refresh_daily_prices(spark, root, rf.RESTATE, batch=late)
    closes = {r.collected_at.day: r.price for r in lake.scan_lake(spark, root, lake.CLOSES).collect()}
    assert closes == {5: 3.0, 20: 2.0, 21: 4.0}
    before = _snapshot(spark, root)
    rf.refresh_daily_prices(spark, root, rf.RESTATE, batch=late)
    rf.refresh_daily_prices(spark, root, rf.WATERMARK, batch=late)
    assert _snapshot(spark, root) == before


def test_mentions_watermark_appends_once(spark, sf001):
    root = _root()
    articles = tb.news_articles(spark, sf001)
    tokens = token_dimension(tb.coin_list(spark, sf001), tb.currency_list(spark, sf001))
    cut = dt.datetime(2024, 3, 15, 12, tzinfo=UTC)
    lake.write_table(articles, root, lake.ARTICLES)
    lake.write_table(token_mentions(articles.where(F.col("published_at") < cut), tokens), root, lake.MENTIONS)
    batch = articles.where(F.col("published_at") >= cut)
    rf.refresh_mentions(spark, root, tokens, rf.WATERMARK, batch=batch)
    first = lake.scan_lake(spark, root, lake.MENTIONS).count()
    rf.refresh_mentions(spark, root, tokens, rf.WATERMARK, batch=batch)
    assert lake.scan_lake(spark, root, lake.MENTIONS).count() == first
    assert first == token_mentions(articles, tokens).count()


def test_loads_are_idempotent(spark, sf001):
    root = _root()
    landing = tb.landing(spark, sf001)
    coins, codes = tb.coin_list(spark, sf001), tb.currency_list(spark, sf001)
    ld.load_news(spark, landing, root, "2023-01-01", "2025-01-01")
    ld.load_market(spark, landing, coins, codes, root, "2023-01-01", "2025-01-01")
    before = _snapshot(spark, root)
    ld.load_news(spark, landing, root, "2023-01-01", "2025-01-01")
    ld.load_market(spark, landing, coins, codes, root, "2023-01-01", "2025-01-01")
    after = _snapshot(spark, root)
    for table in before:
        assert_same_rows(after[table], before[table])


def test_disjoint_restates_in_any_order_equal_a_full_build(spark, sf001):
    ticks = tb.market_ticks(spark, sf001)
    cut = dt.datetime(2024, 1, 1, tzinfo=UTC)
    parts = [ticks.where(F.col("date") >= cut), ticks.where(F.col("date") < cut)]
    root = _root()
    for part in parts:
        ld.upsert_prices(spark, part, root, f"{root}/_staging/{parts.index(part)}")
        rf.refresh_daily_prices(spark, root, rf.RESTATE, batch=part)
    got = spark_rows(lake.scan_lake(spark, root, lake.CLOSES))
    # Upserting replaces repeated (symbol, second) keys only between loads, not within one,
    # so compare with the closes of the same ticks.
    assert_same_rows(got, spark_rows(daily_prices(ticks)))


def test_latest_value_reads_the_newest_partition_only(spark, sf001):
    root = _root()
    assert lake.latest_value(spark, root, lake.MENTIONS, "published_at") is None
    tokens = token_dimension(tb.coin_list(spark, sf001), tb.currency_list(spark, sf001))
    mentions = token_mentions(tb.news_articles(spark, sf001), tokens)
    lake.write_table(mentions, root, lake.MENTIONS)
    want = mentions.agg(F.max("published_at")).first()[0]
    assert lake.latest_value(spark, root, lake.MENTIONS, "published_at") == want
    closes = daily_prices(tb.market_ticks(spark, sf001))
    lake.write_table(closes, root, lake.CLOSES)
    assert lake.latest_value(spark, root, lake.CLOSES, "collected_at") == closes.agg(
        F.max("collected_at")
    ).first()[0]
    assert len(lake.partition_values(spark, root, lake.CLOSES)) > 1


def test_register_lake_round_trip_and_new_partitions(spark, sf001):
    root = _root()
    articles = tb.news_articles(spark, sf001)
    ticks = tb.market_ticks(spark, sf001)
    cut = F.lit(dt.datetime(2024, 1, 1, tzinfo=UTC))
    lake.write_table(articles, root, lake.ARTICLES)
    lake.write_table(ticks.where(F.col("date") < cut), root, lake.PRICES)
    database = f"lake_{root.rsplit('-', 1)[-1].lower()}"
    names = lake.register_lake(spark, database, root)
    assert sorted(names) == [f"{database}.articles", f"{database}.prices"]
    assert spark.table(f"{database}.articles").count() == articles.count()
    assert spark.table(f"{database}.prices").count() == ticks.where(F.col("date") < cut).count()
    # Days written after registration become visible on the next call.
    lake.write_table(ticks.where(F.col("date") >= cut), root, lake.PRICES)
    assert lake.register_lake(spark, database, root) == names
    assert spark.table(f"{database}.prices").count() == ticks.count()
