"""Backfills: which requests a range needs, which are missing, and loading a past range."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenpulse.functions.sqltext import utc_day, utc_month
from tokenpulse.operators.tokens import TOKENS_CTE
from tokenpulse.plans.load import _as_date, covered_months, load_market, loaded_ticks_cte, run_id_for
from tokenpulse.plans.refresh import RESTATE, refresh_daily_prices, touched_months
from tokenpulse.sources import lake
from tokenpulse.sources.landing import MARKET, NEWS, TRIAGE_CTE


def _days(start: dt.date, end: dt.date):
    """Column expression exploding the days of [start, end); guarded because
    ``sequence`` counts down when start > end."""
    return F.explode(F.sequence(F.lit(start), F.date_sub(F.lit(end), 1)))


def backfill_manifest(spark: SparkSession, tokens: DataFrame, start, end) -> DataFrame:
    """One news request per day of [start, end) and one market request per token coin id."""
    s, e = _as_date(start), _as_date(end)
    cols = ["kind", "request_key", "start_date", "end_date"]
    if s >= e:
        return spark.createDataFrame([], "kind string, request_key string, start_date date, end_date date")
    news = spark.range(1).select(_days(s, e).alias("d")).select(
        F.lit(NEWS).alias("kind"),
        F.lit(None).cast("string").alias("request_key"),
        F.col("d").alias("start_date"),
        F.date_add("d", 1).alias("end_date"),
    )
    market = tokens.select("coingecko_id").distinct().select(
        F.lit(MARKET).alias("kind"),
        F.col("coingecko_id").alias("request_key"),
        F.lit(s).alias("start_date"),
        F.lit(e).alias("end_date"),
    )
    return news.select(cols).unionByName(market.select(cols))


def missing_requests(
    spark: SparkSession, chosen: DataFrame, tokens: DataFrame, start, end
) -> DataFrame:
    """Days without a chosen topic-feed news response; token days no market response covers.

    ``chosen`` is ``latest_good_responses``. Covered token days come from exploding each
    chosen market response's own range, so the anti-join compares (coin id, day) keys.
    """
    s, e = _as_date(start), _as_date(end)
    schema = "kind string, request_key string, day date"
    if s >= e:
        return spark.createDataFrame([], schema)
    days = spark.range(1).select(_days(s, e).alias("day"))
    news_have = chosen.where(
        (F.col("kind") == NEWS) & F.col("request_key").isNull()
    ).select(F.col("start_date").alias("day"))
    news = days.join(news_have, "day", "left_anti").select(
        F.lit(NEWS).alias("kind"), F.lit(None).cast("string").alias("request_key"), "day"
    )
    market_have = (
        chosen.where((F.col("kind") == MARKET) & (F.col("start_date") < F.col("end_date")))
        .select(
            F.col("request_key"),
            F.explode(F.sequence("start_date", F.date_sub("end_date", 1))).alias("day"),
        )
        .where((F.col("day") >= F.lit(s)) & (F.col("day") < F.lit(e)))
    )
    wanted = tokens.select(F.col("coingecko_id").alias("request_key")).distinct().select(
        "request_key", _days(s, e).alias("day")
    )
    market = wanted.join(market_have, ["request_key", "day"], "left_anti").select(
        F.lit(MARKET).alias("kind"), "request_key", "day"
    )
    return news.unionByName(market)


def backfill_closes(
    spark: SparkSession,
    landing: DataFrame,
    coins: DataFrame | None,
    currencies: DataFrame | None,
    root: str,
    start,
    end,
) -> DataFrame:
    """Load the market responses of a past range into the lake and restate its closes.

    Returns the daily closes of the months the backfill touched.
    """
    new = load_market(spark, landing, coins, currencies, root, start, end)
    refresh_daily_prices(spark, root, RESTATE, months=covered_months(spark, root, run_id_for(MARKET, start, end), MARKET))
    months = touched_months(new, "date")
    return lake.scan_lake_partitions(spark, root, lake.CLOSES, months)


# Reference SQL (DuckDB, over the input tables) for the plans above, with the ranges the
# ready-made jobs use.

BACKFILL_MANIFEST_SQL = f"""
WITH {TOKENS_CTE}
SELECT 'news' AS kind, CAST(NULL AS VARCHAR) AS request_key, CAST(d AS DATE) AS start_date,
       CAST(d AS DATE) + 1 AS end_date
FROM range(DATE '2023-07-01', DATE '2024-07-01', INTERVAL 1 DAY) t(d)
UNION ALL
SELECT DISTINCT 'market', coingecko_id, DATE '2023-07-01', DATE '2024-07-01' FROM tokens
"""

MISSING_REQUESTS_SQL = f"""
WITH {TOKENS_CTE}, {TRIAGE_CTE},
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2023-07-01', DATE '2024-07-01', INTERVAL 1 DAY) t(d)),
coins AS (SELECT DISTINCT coingecko_id FROM tokens)
SELECT 'news' AS kind, CAST(NULL AS VARCHAR) AS request_key, day FROM days
WHERE NOT EXISTS (
    SELECT 1 FROM chosen c WHERE c.kind = 'news' AND c.request_key IS NULL AND c.start_date = days.day)
UNION ALL
SELECT 'market', k.coingecko_id, d.day FROM coins k CROSS JOIN days d
WHERE NOT EXISTS (
    SELECT 1 FROM chosen c WHERE c.kind = 'market' AND c.request_key = k.coingecko_id
      AND c.start_date <= d.day AND d.day < c.end_date)
"""

BACKFILL_CLOSES_SQL = f"""
WITH {loaded_ticks_cte('2023-10-01', '2024-01-01')},
backfilled AS (SELECT * FROM new_ticks),
merged AS (
    SELECT date, symbol, price, volume, market_cap FROM market_ticks o
    WHERE NOT EXISTS (SELECT 1 FROM backfilled n WHERE n.symbol = o.symbol AND n.date = o.date)
    UNION ALL
    SELECT date, symbol, price, volume, market_cap FROM backfilled
),
months AS (SELECT DISTINCT {utc_month('date')} AS month FROM backfilled)
SELECT collected_at, symbol, price, volume, market_cap FROM (
    SELECT {utc_day('date')} AS collected_at, symbol, price, volume, market_cap,
           row_number() OVER (
               PARTITION BY symbol, {utc_day('date')}
               ORDER BY date DESC, price DESC NULLS LAST, volume DESC NULLS LAST, market_cap DESC NULLS LAST
           ) AS rn
    FROM merged WHERE {utc_month('date')} IN (SELECT month FROM months)
) WHERE rn = 1
"""
