"""The daily run: load landed news and market data for a range, then refresh the models."""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenpulse.operators.market import closes_cte
from tokenpulse.operators.mentions import mention_facts_cte
from tokenpulse.plans.load import (
    covered_months,
    load_market,
    load_news,
    load_tokens,
    loaded_ticks_cte,
    run_id_for,
)
from tokenpulse.plans.refresh import RESTATE, refresh_daily_prices, refresh_mentions
from tokenpulse.sources import lake
from tokenpulse.sources.landing import MARKET, NEWS, TOP_ARTICLES_CTE, TRIAGE_CTE

DATABASE = "tokenpulse"


def default_range(today: dt.date | None = None) -> tuple[dt.date, dt.date]:
    """Yesterday to today in UTC: the one day a scheduled daily run loads."""
    today = today or dt.datetime.now(dt.timezone.utc).date()
    return today - dt.timedelta(days=1), today


def run_daily_load(
    spark: SparkSession,
    landing: DataFrame,
    coins: DataFrame | None,
    currencies: DataFrame | None,
    root: str,
    start=None,
    end=None,
    database: str = DATABASE,
    mode: str = RESTATE,
) -> DataFrame:
    """Load news and market responses of [start, end), register the lake, refresh models.

    Returns the mention table afterwards. Every step replaces exactly what it computes, so
    a second run over the same inputs changes no table.
    """
    if start is None or end is None:
        start, end = default_range()
    load_and_refresh(spark, landing, coins, currencies, root, start, end, mode)
    lake.register_lake(spark, database, root)
    return lake.scan_lake(spark, root, lake.MENTIONS)


def load_and_refresh(
    spark: SparkSession,
    landing: DataFrame,
    coins: DataFrame | None,
    currencies: DataFrame | None,
    root: str,
    start=None,
    end=None,
    mode: str = RESTATE,
) -> None:
    """Load both kinds of responses of [start, end), open where None, and refresh both models."""
    news = load_news(spark, landing, root, start, end)
    load_market(spark, landing, coins, currencies, root, start, end)
    refresh_daily_prices(spark, root, mode, months=covered_months(spark, root, run_id_for(MARKET, start, end), MARKET))
    tokens = lake.scan_lake(spark, root, lake.TOKENS)
    months = covered_months(spark, root, run_id_for(NEWS, start, end), NEWS)
    refresh_mentions(spark, root, tokens, mode, batch=news, months=months)


def one_archive(*archives: DataFrame) -> DataFrame:
    """Landing tables put together. Ids count within a table only, so they are numbered anew, in order."""
    parts = [
        rows.withColumn("response_id", F.col("response_id") * len(archives) + place)
        for place, rows in enumerate(archives)
    ]
    return functools.reduce(DataFrame.unionByName, parts)


def rebuild_lake(spark: SparkSession, landing: DataFrame, lists: DataFrame, root: str) -> None:
    """Rebuild a whole lake from the archived responses of all providers and nothing else.

    ``lists`` are the landed token lists. Writes tokens, articles, prices, closes and mentions, with
    rejected responses and bad articles recorded. A second run leaves every table as it is.
    """
    load_tokens(spark, lists, root)
    load_and_refresh(spark, landing, None, None, root)


# Reference SQL (DuckDB, over the input tables) for a run over the whole landing table.

RUN_DAILY_LOAD_SQL = f"""
WITH {TRIAGE_CTE}, {TOP_ARTICLES_CTE}, {mention_facts_cte('loaded')}
SELECT * FROM mentions
"""

LANDING_TO_DAILY_CLOSES_SQL = f"""
WITH {loaded_ticks_cte()}, {closes_cte('new_ticks')}
SELECT * FROM closes
"""
