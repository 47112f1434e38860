"""Physical-plan properties that matter at scale."""

from __future__ import annotations

import pytest

from tokenpulse import jobs
from tokenpulse.functions.joins import bounded_broadcast, rows_with_ids
from tokenpulse.operators import market as mkt
from tokenpulse.operators import mentions as mn
from tokenpulse.operators import sentiment as se
from tokenpulse.operators import tokens as tk
from tokenpulse.sources import tables as tb

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")

READ_ONLY_JOBS = [
    "first_per_symbol", "distinct_codes", "symbol_conflicts", "all_mentions", "unknown_token_mentions",
    "daily_token_sentiment", "monthly_token_sentiment", "rolling_7d_sentiment", "top_tokens_daily",
    "most_negative_articles", "sentiment_ewma", "co_mentioned_pairs", "approx_distinct_articles_monthly",
    "approx_score_quantiles", "article_label_daily", "source_sentiment_monthly", "daily_ohlc",
    "market_cap_rank_daily", "market_breadth_daily", "monthly_volatility", "token_coverage",
    "repeated_tick_keys", "sentiment_vs_price", "lagged_correlation", "response_asymmetry",
    "sentiment_return_regression", "depeg_days", "news_event_returns", "sentiment_turns",
    "market_mood_index", "latest_good_responses", "read_news", "read_market", "topic_relevance",
    "series_rows", "align_series", "alignment_loss", "top_articles_per_request",
    "news_window_violations", "rejects_summary", "late_landings", "high_water_marks",
    "repeated_articles", "backfill_manifest", "missing_requests", "news_coverage_gaps_by_ticker",
    "share_of_voice_daily", "outlet_token_bias",
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_python_in_plans(spark, sf001, name):
    text = plan(getattr(jobs, name)(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES), text


def test_mentions_broadcast_the_token_dimension(spark, sf001):
    tokens = tk.token_dimension(tb.coin_list(spark, sf001), tb.currency_list(spark, sf001))
    text = plan(mn.token_mentions(tb.news_articles(spark, sf001), tokens))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_top_k_is_limited_before_the_shuffle(spark, sf001):
    tokens = tk.token_dimension(tb.coin_list(spark, sf001), tb.currency_list(spark, sf001))
    text = plan(se.most_negative_articles(mn.token_mentions(tb.news_articles(spark, sf001), tokens)))
    assert text.count("WindowGroupLimit") == 2


def test_daily_close_is_one_partial_aggregate_without_window(spark, sf001):
    text = plan(mkt.daily_prices(tb.market_ticks(spark, sf001)))
    assert text.count("Exchange") == 1
    assert "Window" not in text
    assert text.count("Aggregate") == 2


def test_scans_read_only_needed_columns(spark, sf001):
    text = plan(jobs.high_water_marks(spark, sf001))
    assert "ReadSchema: struct<date:timestamp>" in text
    assert "ReadSchema: struct<published_at:timestamp>" in text


def test_broadcast_only_within_the_checked_bound(spark):
    big = spark.range(100).withColumnRenamed("id", "k")
    small = spark.range(5).withColumnRenamed("id", "k")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        within = plan(big.join(bounded_broadcast(small, max_rows=5), "k"))
        beyond = plan(big.join(bounded_broadcast(small, max_rows=4), "k"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in within
    assert "BroadcastHashJoin" not in beyond and "SortMergeJoin" in beyond


def test_broadcast_bound_also_counts_bytes(spark):
    big = spark.range(100).withColumnRenamed("id", "k")
    # Five keys, each with a made-up 1,000-character label: about 5 kB in all.
    small = spark.range(5).selectExpr("id AS k", "repeat('x', 1000) AS label")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        within = plan(big.join(bounded_broadcast(small, max_bytes=10_000), "k"))
        beyond = plan(big.join(bounded_broadcast(small, max_bytes=4_000), "k"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in within
    assert "BroadcastHashJoin" not in beyond


@pytest.mark.parametrize("max_rows, join", [(9, "LeftSemi"), (3, "LeftAnti"), (1, "LeftSemi")])
def test_rows_are_picked_by_the_smaller_set_of_ids(spark, max_rows, join):
    """Nine of twelve ids are wanted: few enough, or only the other three are, or neither."""
    rows = spark.range(12).selectExpr("id AS k", "'body' AS body").union(spark.sql("SELECT NULL, 'no key'"))
    ids = spark.range(9).withColumnRenamed("id", "k")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        picked = rows_with_ids(rows, ids, "k", max_rows)
        text = plan(picked)
        assert sorted(r.k for r in picked.collect()) == list(range(9))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert join in text
    assert ("SortMergeJoin" in text.split("BroadcastExchange")[0]) == (max_rows == 1)
