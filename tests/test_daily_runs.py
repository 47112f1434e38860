"""Whole-lake runs: by stream, by range in any order, strictly, and from the command line."""

from __future__ import annotations

import datetime as dt
import json

from tests.compare import assert_same_rows, spark_rows
from tests.test_reloads import article, day, news
from tokenpulse import jobs, schemas
from tokenpulse.__main__ import main
from tokenpulse.operators.signals import lake_by_token_day
from tokenpulse.plans import load as ld
from tokenpulse.plans.daily import run_daily_load
from tokenpulse.session import run_folder
from tokenpulse.sources import lake
from tokenpulse.sources import tables as tb


def loaded_at_once(spark, folder, start, end):
    """Closes and mentions of one load of a range."""
    root, name = run_folder(spark, "at-once"), "tokenpulse_at_once"
    lists = tb.coin_list(spark, folder), tb.currency_list(spark, folder)
    run_daily_load(spark, tb.daily_landing(spark, folder), *lists, root, start, end, database=name)
    spark.sql(f"DROP DATABASE {name} CASCADE")
    return lake_by_token_day(lake.scan_lake(spark, root, lake.CLOSES), lake.scan_lake(spark, root, lake.MENTIONS))


def test_a_past_range_adds_to_daily_runs(spark, sf001):
    want = loaded_at_once(spark, sf001, jobs.PAST_RANGE[0], jobs.DAILY_RUNS[1])
    assert_same_rows(spark_rows(jobs.load_past_range(spark, sf001)), spark_rows(want))


def test_the_lake_stream_equals_one_load(spark, sf001):
    want = loaded_at_once(spark, sf001, dt.date(2020, 1, 1), dt.date(2030, 1, 1))
    assert_same_rows(spark_rows(jobs.ingest_stream(spark, sf001)), spark_rows(want))


def test_strict_loads_refuse_a_response_with_one_bad_article(spark):
    """Made-up responses: the later one of the first request has an article without a source."""
    bad = article(0, "bad")
    del bad["source"]
    topic = article(1, "topic") | {"topics": [{"topic": "Blockchain", "relevance_score": "high"}]}
    rows = [
        news(1, 0, 1, [article(0, "good")]),
        news(2, 0, 1, [article(0, "later"), bad], landed=5),
        news(3, 1, 2, [topic]),
    ]
    root = run_folder(spark, "strict")
    for _ in range(2):
        found = ld.load_news_strict(spark, spark.createDataFrame(rows, schemas.LANDING), root, None, None)
        assert [r.url for r in found.collect()] == ["good"]
    failed = spark.read.parquet(lake.path(root, lake.FAILED_RESPONSES)).collect()
    assert sorted((r.response_id, r.field) for r in failed) == [(2, "source"), (3, "relevance_score")]


def test_the_daily_command_fills_one_lake_day_by_day(spark, tmp_path):
    """Made-up responses of two days."""
    rows = [news(1, 0, 1, [article(0, "a")]), news(2, 1, 2, [article(1, "b")])]
    spark.createDataFrame(rows, schemas.LANDING).write.parquet(f"{tmp_path}/landing.parquet")
    spark.createDataFrame([(0, "aaa", "aaa", "Aaa")], schemas.COIN_LIST).write.parquet(f"{tmp_path}/coin_list.parquet")
    spark.createDataFrame([("AAA", "Aaa")], schemas.CURRENCY_LIST).write.parquet(f"{tmp_path}/currency_list.parquet")
    root = run_folder(spark, "command")
    for n in (0, 1, 0):
        dates = ["--start", day(n).isoformat(), "--end", day(n + 1).isoformat()]
        main(["daily", str(tmp_path), "--root", root, "--database", "tokenpulse_command", *dates])
    spark.sql("DROP DATABASE tokenpulse_command CASCADE")
    assert sorted(r.url for r in lake.scan_lake(spark, root, lake.MENTIONS).collect()) == ["a", "b"]
    assert json.dumps(spark.conf.get("spark.sql.session.timeZone")) == '"UTC"'
