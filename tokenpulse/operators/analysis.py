"""Analyses relating news sentiment to prices, and daily market statistics.

Inputs are daily closes (``tokenpulse.operators.market.daily_prices``) and daily token
sentiment (``tokenpulse.operators.sentiment.daily_token_sentiment``): one row per symbol
and day each, bounded by the calendar. Relations between days ("the next day", "30 days
later") are window frames of exactly one day number over a symbol's days
(``tokenpulse.operators.market.days_away``), so missing days give NULL instead of pairing
with the nearest row, and the daily rows are computed once rather than once per side of a
self-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokenpulse.functions.joins import bounded_broadcast
from tokenpulse.operators.market import (
    CLOSES_CTE,
    days_away,
    forward_return,
    forward_return_column,
    price_change,
    with_daily_return,
)
from tokenpulse.operators.sentiment import DAILY_SENTIMENT_CTE, ROLLING_CTE

LAGS = (0, 1, 7, 14, 30)
PEG_TOLERANCE = 0.02
MIN_PAIRS = 3


def sentiment_vs_price(closes: DataFrame, daily: DataFrame) -> DataFrame:
    """One row per close: price, day-over-day return and that day's news sentiment."""
    returns = with_daily_return(closes)
    sentiment = daily.select(
        F.col("token").alias("symbol"),
        F.col("day").alias("collected_at"),
        "mentions",
        "mean_score",
        "weighted_score",
    )
    return returns.join(sentiment, ["symbol", "collected_at"], "left").select(
        "symbol", "collected_at", "price", "daily_return", "mentions", "mean_score", "weighted_score"
    )


def _lead_rows(panel: DataFrame, lags: tuple[int, ...]) -> DataFrame:
    """(symbol, lag, x = mean_score on d, y = daily_return on d + lag) per panel row and lag.

    x or y is NULL where that day has no sentiment or no return; callers keep the pairs
    they need. Every lag comes from the same window over the symbol's days.
    """
    lags = tuple(int(v) for v in lags)
    shifted = panel.select(
        "symbol",
        F.col("mean_score").alias("x"),
        *[days_away("daily_return", v).alias(f"_y{i}") for i, v in enumerate(lags)],
    )
    ys = [F.struct(F.lit(v).alias("lag"), F.col(f"_y{i}").alias("y")) for i, v in enumerate(lags)]
    return shifted.select("symbol", "x", F.explode(F.array(*ys)).alias("p")).select(
        "symbol", "p.lag", "x", "p.y"
    )


def lagged_correlation(panel: DataFrame, lags: tuple[int, ...] = LAGS) -> DataFrame:
    """Per symbol and lag: Pearson correlation of day-d sentiment with the return at d + lag.

    Every symbol of the panel gets a row per lag; ``pairs`` counts days with both values,
    and the correlation needs at least ``MIN_PAIRS`` of them (NULL for zero variance).
    """
    rows = _lead_rows(panel, lags)
    both = F.col("x").isNotNull() & F.col("y").isNotNull()
    x, y = F.when(both, F.col("x")), F.when(both, F.col("y"))
    corr = F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))
    agg = rows.groupBy("symbol", "lag").agg(
        F.count(F.when(both, 1)).alias("pairs"), corr.alias("c")
    )
    return agg.select(
        "symbol",
        F.col("lag").cast("int").alias("lag"),
        F.col("pairs").cast("bigint").alias("pairs"),
        F.when(F.col("pairs") >= MIN_PAIRS, F.col("c")).alias("correlation"),
    )


def response_asymmetry(panel: DataFrame) -> DataFrame:
    """Per symbol with sentiment: mean next-day return after negative and positive days."""
    rows = _lead_rows(panel, (1,)).where(F.col("x").isNotNull())
    ok = F.col("y").isNotNull()
    negative = ok & (F.col("x") < 0)
    positive = ok & (F.col("x") > 0)
    return rows.groupBy("symbol").agg(
        F.count(F.when(negative, 1)).cast("bigint").alias("negative_days"),
        F.count(F.when(positive, 1)).cast("bigint").alias("positive_days"),
        F.avg(F.when(negative, F.col("y"))).alias("return_after_negative"),
        F.avg(F.when(positive, F.col("y"))).alias("return_after_positive"),
    )


def sentiment_return_regression(panel: DataFrame) -> DataFrame:
    """Per symbol: OLS fit of next-day return on the day's mean sentiment."""
    pairs = _lead_rows(panel, (1,)).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    x, y = F.col("x"), F.col("y")
    agg = pairs.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_samp(x, y).alias("sxy"),
        F.var_samp(x).alias("sxx"),
        F.var_samp(y).alias("syy"),
        F.avg(x).alias("mx"),
        F.avg(y).alias("my"),
    )
    ok = (F.col("n") >= MIN_PAIRS) & (F.col("sxx") > 0)
    slope = F.try_divide(F.col("sxy"), F.col("sxx"))
    r2 = F.try_divide(F.col("sxy") * F.col("sxy"), F.col("sxx") * F.col("syy"))
    return agg.select(
        "symbol",
        "n",
        F.when(ok, slope).alias("slope"),
        F.when(ok, F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when(ok, r2).alias("r2"),
    )


def depeg_days(closes: DataFrame, pegs: DataFrame, daily: DataFrame, tolerance: float = PEG_TOLERANCE) -> DataFrame:
    """Closes of pegged tokens straying beyond ``tolerance`` from the peg, with sentiment."""
    peg = bounded_broadcast(pegs.select("symbol", "peg_usd"))
    off = (
        closes.join(peg, "symbol", "inner")
        .where(F.col("price").isNotNull())
        .withColumn("deviation", F.try_divide(F.col("price"), F.col("peg_usd")) - F.lit(1.0))
        .where(F.abs(F.try_divide(F.col("price") - F.col("peg_usd"), F.col("peg_usd"))) > tolerance)
    )
    sentiment = daily.select(
        F.col("token").alias("symbol"), F.col("day").alias("collected_at"), "mentions", "mean_score"
    )
    return off.join(sentiment, ["symbol", "collected_at"], "left").select(
        "symbol", "collected_at", "price", "deviation", "mentions", "mean_score"
    )


def news_event_returns(daily: DataFrame, closes: DataFrame) -> DataFrame:
    """Per token day with news: price change over the following 1, 7 and 30 days."""
    horizons = (1, 7, 30)
    returns = closes.select(
        F.col("symbol").alias("token"),
        F.col("collected_at").alias("day"),
        *[forward_return_column(h).alias(f"ret_{h}d") for h in horizons],
    )
    return daily.select("token", "day", "mean_score").join(returns, ["token", "day"], "left").select(
        "token", "day", "mean_score", "ret_1d", "ret_7d", "ret_30d"
    )


def sentiment_turns(rolling: DataFrame, closes: DataFrame) -> DataFrame:
    """Days where a token's 7-day mean score turns from <= 0 to > 0, with the 30-day return."""
    scored = rolling.where(F.col("mean_score_7d").isNotNull())
    w = Window.partitionBy("token").orderBy("day")
    prev = scored.withColumn("previous_score", F.lag("mean_score_7d").over(w))
    turns = prev.where((F.col("mean_score_7d") > 0) & (F.col("previous_score") <= 0))
    fr = forward_return(closes, 30, "ret_30d").select(
        F.col("symbol").alias("token"), F.col("collected_at").alias("day"), "ret_30d"
    )
    return turns.join(fr, ["token", "day"], "left").select(
        "token", "day", "previous_score", "mean_score_7d", "ret_30d"
    )


def market_cap_rank_daily(closes: DataFrame) -> DataFrame:
    """Per day: closes ranked by market cap, with each token's share of the day's total."""
    capped = closes.where(F.col("market_cap").isNotNull())
    day = Window.partitionBy("collected_at")
    w = day.orderBy(F.col("market_cap").desc(), F.col("symbol").asc())
    ranked = capped.withColumn("rank", F.row_number().over(w)).withColumn(
        "_total", F.sum("market_cap").over(day)
    )
    return ranked.select(
        "collected_at",
        "symbol",
        "rank",
        "market_cap",
        F.when(F.col("_total") != 0, F.try_divide(F.col("market_cap"), F.col("_total"))).alias("share"),
    )


def market_breadth_daily(closes: DataFrame) -> DataFrame:
    """Per day: closes, advancing and declining counts, and the total market cap."""
    r = with_daily_return(closes)
    return r.groupBy("collected_at").agg(
        F.count(F.lit(1)).alias("symbols"),
        F.count(F.when(F.col("daily_return") > 0, 1)).alias("advancing"),
        F.count(F.when(F.col("daily_return") < 0, 1)).alias("declining"),
        F.sum("market_cap").alias("total_market_cap"),
    )


def monthly_volatility(closes: DataFrame) -> DataFrame:
    """Per symbol and month: count, mean and sample standard deviation of daily returns."""
    r = with_daily_return(closes)
    agg = r.groupBy("symbol", F.trunc("collected_at", "month").alias("month")).agg(
        F.count("daily_return").alias("returns"),
        F.avg("daily_return").alias("mean_return"),
        F.stddev_samp("daily_return").alias("_sd"),
    )
    return agg.select(
        "symbol", "month", "returns", "mean_return",
        F.when(F.col("returns") >= 2, F.col("_sd")).alias("volatility"),
    )


def token_coverage(closes: DataFrame) -> DataFrame:
    """Per symbol: first and last close day, closes held and days in between without one."""
    agg = closes.groupBy("symbol").agg(
        F.min("collected_at").alias("first_day"),
        F.max("collected_at").alias("last_day"),
        F.count(F.lit(1)).alias("days_with_close"),
    )
    span = F.datediff("last_day", "first_day") + 1
    return agg.select(
        "symbol", "first_day", "last_day", "days_with_close",
        (span - F.col("days_with_close")).cast("bigint").alias("missing_days"),
    )


def market_mood_index(panel: DataFrame, window_days: int = 7) -> DataFrame:
    """A 0-100 daily mood per token from news sentiment and price behaviour.

    Three components, each mapped to [-1, 1] and averaged over those available:

    * sentiment: the mention-weighted mean news score over the last ``window_days``
      calendar days, divided by 0.35 (the provider's boundary between neutral and
      bullish or bearish) and clipped;
    * momentum: ``tanh(10 * r)`` of the close's change over ``window_days`` days;
    * calm: ``1 - 2 * min(1, 20 * sd)`` of the daily returns' standard deviation over the
      window, so quiet markets read greedy and turbulent ones fearful.

    mood = 50 * (1 + mean of the components); NULL when no component is available.
    """
    daynum = F.unix_date(F.col("collected_at"))
    w = Window.partitionBy("symbol").orderBy(daynum).rangeBetween(-(window_days - 1), 0)
    weighted = F.col("mean_score") * F.col("mentions")
    scored = (
        panel.withColumn("_ws", F.sum(weighted).over(w))
        .withColumn("_wn", F.sum(F.when(F.col("mean_score").isNotNull(), F.col("mentions"))).over(w))
        .withColumn("_sd", F.stddev_samp("daily_return").over(w))
        .withColumn("_past", days_away("price", -window_days))
    )
    joined = scored
    momentum_r = price_change(F.col("price"), F.col("_past"))
    # least and greatest skip NULL arguments, so each clipped component is guarded: a window
    # without scored news or without two returns gives NULL, not a clip bound.
    raw_sentiment = F.try_divide(F.try_divide(F.col("_ws"), F.col("_wn")), F.lit(0.35))
    sentiment = F.when(
        raw_sentiment.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw_sentiment))
    )
    momentum = F.tanh(F.lit(10.0) * momentum_r)
    calm = F.when(
        F.col("_sd").isNotNull(),
        F.lit(1.0) - F.lit(2.0) * F.least(F.lit(1.0), F.lit(20.0) * F.col("_sd")),
    )
    parts = [sentiment, momentum, calm]
    present = sum((F.when(p.isNotNull(), 1).otherwise(0) for p in parts), F.lit(0))
    total = sum((F.coalesce(p, F.lit(0.0)) for p in parts), F.lit(0.0))
    mood = F.when(present > 0, F.lit(50.0) * (F.lit(1.0) + total / present))
    return joined.select(
        "symbol",
        "collected_at",
        sentiment.alias("sentiment_component"),
        momentum.alias("momentum_component"),
        calm.alias("calm_component"),
        mood.alias("mood"),
    )


# Reference SQL (DuckDB, over the input tables) stating what the operators return.

PANEL_CTE = f"""
{DAILY_SENTIMENT_CTE},
{CLOSES_CTE},
panel AS (
    SELECT r.symbol, r.collected_at, r.price, r.daily_return, d.mentions, d.mean_score, d.weighted_score
    FROM returns r LEFT JOIN daily d ON d.token = r.symbol AND d.day = r.collected_at
)
"""

SENTIMENT_VS_PRICE_SQL = f"WITH {PANEL_CTE} SELECT * FROM panel"

LAGGED_CORRELATION_SQL = f"""
WITH {PANEL_CTE},
lags AS (SELECT unnest([0, 1, 7, 14, 30]) AS lag),
pairs AS (
    SELECT x.symbol, l.lag, x.mean_score AS x, y.daily_return AS y
    FROM panel x CROSS JOIN lags l
    JOIN panel y ON y.symbol = x.symbol AND y.collected_at = x.collected_at + l.lag
    WHERE x.mean_score IS NOT NULL AND y.daily_return IS NOT NULL
),
agg AS (
    SELECT symbol, lag, count(*) AS pairs, corr(x, y) AS c, var_samp(x) AS vx, var_samp(y) AS vy
    FROM pairs GROUP BY 1, 2
)
SELECT s.symbol, CAST(l.lag AS INTEGER) AS lag, coalesce(a.pairs, 0) AS pairs,
       CASE WHEN a.pairs >= 3 AND a.vx > 0 AND a.vy > 0 THEN a.c END AS correlation
FROM (SELECT DISTINCT symbol FROM panel) s CROSS JOIN lags l
LEFT JOIN agg a ON a.symbol = s.symbol AND a.lag = l.lag
"""

NEXT_DAY_CTE = """
next_day AS (
    SELECT x.symbol, x.mean_score AS x, y.daily_return AS y
    FROM panel x JOIN panel y ON y.symbol = x.symbol AND y.collected_at = x.collected_at + 1
    WHERE x.mean_score IS NOT NULL AND y.daily_return IS NOT NULL
)
"""

RESPONSE_ASYMMETRY_SQL = f"""
WITH {PANEL_CTE}, {NEXT_DAY_CTE}
SELECT s.symbol,
       count(n.x) FILTER (WHERE n.x < 0) AS negative_days,
       count(n.x) FILTER (WHERE n.x > 0) AS positive_days,
       avg(n.y) FILTER (WHERE n.x < 0) AS return_after_negative,
       avg(n.y) FILTER (WHERE n.x > 0) AS return_after_positive
FROM (SELECT DISTINCT symbol FROM panel WHERE mean_score IS NOT NULL) s
LEFT JOIN next_day n ON n.symbol = s.symbol
GROUP BY 1
"""

SENTIMENT_RETURN_REGRESSION_SQL = f"""
WITH {PANEL_CTE}, {NEXT_DAY_CTE},
agg AS (
    SELECT symbol, count(*) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
           covar_samp(x, y) AS sxy, var_samp(x) AS vx, var_samp(y) AS vy
    FROM next_day GROUP BY 1
)
SELECT symbol, n,
       CASE WHEN n >= 3 AND vx > 0 THEN slope END AS slope,
       CASE WHEN n >= 3 AND vx > 0 THEN intercept END AS intercept,
       CASE WHEN n >= 3 AND vx > 0 AND vy > 0 THEN sxy * sxy / (vx * vy) END AS r2
FROM agg
"""

DEPEG_DAYS_SQL = f"""
WITH {DAILY_SENTIMENT_CTE}, {CLOSES_CTE}
SELECT c.symbol, c.collected_at, c.price, c.price / p.peg_usd - 1 AS deviation, d.mentions, d.mean_score
FROM closes c JOIN stable_pegs p ON p.symbol = c.symbol
LEFT JOIN daily d ON d.token = c.symbol AND d.day = c.collected_at
WHERE c.price IS NOT NULL AND abs(c.price - p.peg_usd) / p.peg_usd > 0.02
"""

NEWS_EVENT_RETURNS_SQL = f"""
WITH {DAILY_SENTIMENT_CTE}, {CLOSES_CTE}
SELECT d.token, d.day, d.mean_score,
       CASE WHEN c0.price <> 0 THEN c1.price / c0.price - 1 END AS ret_1d,
       CASE WHEN c0.price <> 0 THEN c7.price / c0.price - 1 END AS ret_7d,
       CASE WHEN c0.price <> 0 THEN c30.price / c0.price - 1 END AS ret_30d
FROM daily d
LEFT JOIN closes c0 ON c0.symbol = d.token AND c0.collected_at = d.day
LEFT JOIN closes c1 ON c1.symbol = d.token AND c1.collected_at = d.day + 1
LEFT JOIN closes c7 ON c7.symbol = d.token AND c7.collected_at = d.day + 7
LEFT JOIN closes c30 ON c30.symbol = d.token AND c30.collected_at = d.day + 30
"""

SENTIMENT_TURNS_SQL = f"""
WITH {DAILY_SENTIMENT_CTE}, {ROLLING_CTE}, {CLOSES_CTE},
s AS (
    SELECT *, lag(mean_score_7d) OVER (PARTITION BY token ORDER BY day) AS previous_score
    FROM rolling WHERE mean_score_7d IS NOT NULL
)
SELECT s.token, s.day, s.previous_score, s.mean_score_7d,
       CASE WHEN c0.price <> 0 THEN c30.price / c0.price - 1 END AS ret_30d
FROM s
LEFT JOIN closes c0 ON c0.symbol = s.token AND c0.collected_at = s.day
LEFT JOIN closes c30 ON c30.symbol = s.token AND c30.collected_at = s.day + 30
WHERE s.mean_score_7d > 0 AND s.previous_score <= 0
"""

MARKET_CAP_RANK_DAILY_SQL = f"""
WITH {CLOSES_CTE}
SELECT collected_at, symbol,
       CAST(row_number() OVER (PARTITION BY collected_at ORDER BY market_cap DESC, symbol ASC) AS INTEGER) AS rank,
       market_cap,
       CASE WHEN sum(market_cap) OVER (PARTITION BY collected_at) <> 0
            THEN market_cap / sum(market_cap) OVER (PARTITION BY collected_at) END AS share
FROM closes WHERE market_cap IS NOT NULL
"""

MARKET_BREADTH_DAILY_SQL = f"""
WITH {CLOSES_CTE}
SELECT collected_at, count(*) AS symbols,
       count(*) FILTER (WHERE daily_return > 0) AS advancing,
       count(*) FILTER (WHERE daily_return < 0) AS declining,
       sum(market_cap) AS total_market_cap
FROM returns GROUP BY 1
"""

MONTHLY_VOLATILITY_SQL = f"""
WITH {CLOSES_CTE}
SELECT symbol, CAST(date_trunc('month', collected_at) AS DATE) AS month,
       count(daily_return) AS returns, avg(daily_return) AS mean_return,
       CASE WHEN count(daily_return) >= 2 THEN stddev_samp(daily_return) END AS volatility
FROM returns GROUP BY 1, 2
"""

TOKEN_COVERAGE_SQL = f"""
WITH {CLOSES_CTE}
SELECT symbol, min(collected_at) AS first_day, max(collected_at) AS last_day,
       count(*) AS days_with_close,
       datediff('day', min(collected_at), max(collected_at)) + 1 - count(*) AS missing_days
FROM closes GROUP BY 1
"""
