"""Streams over tables split into files: a restart from the checkpoint, in any arrival
order, ends with the same tables as the batch jobs."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq

import datetime as dt

from tests.compare import assert_same_rows, duckdb_rows, spark_rows
from tokenpulse.operators.market import DAILY_OHLC_SQL, DAILY_PRICES_SQL, daily_ohlc
from tokenpulse.operators.mentions import TOKEN_MENTIONS_SQL
from tokenpulse.operators.tokens import token_dimension
from tokenpulse.plans import load as ld
from tokenpulse.plans.load import LOAD_MARKET_SQL
from tokenpulse.schemas import ARTICLES, TICKS
from tokenpulse.sources import lake
from tokenpulse.sources import tables as tb
from tokenpulse.sources.landing import LOAD_NEWS_SQL
from tokenpulse.streaming import ingest


def _split(tables_dir: str, table: str, parts: int, sort_by: str, descending: bool) -> list[str]:
    """Write the table as ``parts`` files in arrival order; return their paths."""
    t = pq.read_table(f"{tables_dir}/{table}.parquet")
    order = "descending" if descending else "ascending"
    t = t.sort_by([(sort_by, order)])
    out = tempfile.mkdtemp(prefix=f"tokenpulse-{table}-")
    size = -(-t.num_rows // parts)
    paths = []
    for i in range(parts):
        p = f"{out}/part-{i:03d}.parquet"
        pq.write_table(t.slice(i * size, size), p)
        paths.append(p)
    return paths


def _run_in_two_starts(spark, paths, start, read):
    """Feed the first half of the files, stop, then the rest, restarting from the checkpoint."""
    source = tempfile.mkdtemp(prefix="tokenpulse-source-")
    checkpoint = tempfile.mkdtemp(prefix="tokenpulse-ckpt-")
    half = len(paths) // 2
    for chunk in (paths[:half], paths[half:]):
        for p in chunk:
            os.link(p, f"{source}/{os.path.basename(p)}")
        start(read(source), checkpoint).awaitTermination()


def test_news_stream_equals_batch_load(spark, sf001):
    root = tempfile.mkdtemp(prefix="tokenpulse-root-")
    paths = _split(sf001, "landing", 5, "fetched_at", descending=True)
    _run_in_two_starts(
        spark, paths,
        lambda s, c: ingest.start_news_stream(s, root, c),
        lambda d: ingest.read_landing_stream(spark, d),
    )
    assert_same_rows(spark_rows(lake.scan_lake(spark, root, lake.ARTICLES)), duckdb_rows(LOAD_NEWS_SQL, sf001))


def test_market_stream_equals_batch_load(spark, sf001):
    root = tempfile.mkdtemp(prefix="tokenpulse-root-")
    ld.write_token_snapshot(spark, tb.coin_list(spark, sf001), tb.currency_list(spark, sf001), root, "t")
    paths = _split(sf001, "landing", 4, "response_id", descending=False)
    _run_in_two_starts(
        spark, paths,
        lambda s, c: ingest.start_market_stream(s, root, c),
        lambda d: ingest.read_landing_stream(spark, d),
    )
    assert_same_rows(spark_rows(lake.scan_lake(spark, root, lake.PRICES)), duckdb_rows(LOAD_MARKET_SQL, sf001))


def _tick(day: int, hour: int, second: int, symbol: str, price):
    return (dt.datetime(2024, 1, day, hour, 0, second), symbol, price, 1.0, 2.0)
