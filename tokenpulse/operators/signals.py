"""Signals from news and prices over calendar windows: divergences, news mass, depeg spells.

All inputs are first reduced to one row per token and day. Windows over a token's days use day
numbers, so days without news or without a close count as such.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokenpulse.functions.sqltext import utc_day
from tokenpulse.functions.time import day_of
from tokenpulse.operators.analysis import PEG_TOLERANCE, depeg_days
from tokenpulse.operators.market import CLOSES_CTE, closes_cte
from tokenpulse.operators.mentions import MENTION_FACTS_CTE
from tokenpulse.operators.sentiment import daily_token_sentiment

MIN_SCORE = 0.15
MIN_PRICE_CHANGE = 0.05
NEWS_DAYS = 30
RETURN_DAYS = 30


def daily_scores(mentions: DataFrame) -> DataFrame:
    """Sum and number of the mention scores of each token and day."""
    return mentions.groupBy("token", day_of(F.col("published_at")).alias("day")).agg(
        F.sum("token_sentiment_score").alias("score"), F.count("token_sentiment_score").alias("scored")
    )


def days_away(first: int, last: int) -> Window:
    """A token's rows from ``first`` to ``last`` calendar days away."""
    return Window.partitionBy("token").orderBy(F.unix_date("day")).rangeBetween(first, last)


def _daily_closes(closes: DataFrame) -> DataFrame:
    return closes.select(F.col("symbol").alias("token"), F.col("collected_at").alias("day"), "price")


def weekly_signals(closes: DataFrame, mentions: DataFrame) -> DataFrame:
    """Per token and day: the price, its change in 7 days and the mean score of 7 days of mentions.

    Days with mentions but without a close are there too, with a null price.
    """
    rows = _daily_closes(closes).join(daily_scores(mentions), ["token", "day"], "full")
    week = days_away(-6, 0)
    score = F.try_divide(F.sum("score").over(week), F.sum("scored").over(week))
    change = F.try_divide(F.col("price"), F.max("price").over(days_away(-7, -7))) - 1
    return rows.select("token", "day", "price", score.alias("mean_score_7d"), change.alias("price_change_7d"))


def sentiment_divergence_daily(closes: DataFrame, mentions: DataFrame) -> DataFrame:
    """Token days whose 7-day mean score and 7-day price change clearly point apart."""
    rows = weekly_signals(closes, mentions).drop("price")
    s, c = F.col("mean_score_7d"), F.col("price_change_7d")
    good_news_falling = (s > MIN_SCORE) & (c < -MIN_PRICE_CHANGE)
    bad_news_rising = (s < -MIN_SCORE) & (c > MIN_PRICE_CHANGE)
    return rows.where(good_news_falling | bad_news_rising)


def backtest_sentiment(closes: DataFrame, mentions: DataFrame, groups: int = 5) -> DataFrame:
    """Next-day returns of token groups formed each day from the worst to the best news of the week.

    ``growth`` is what one unit would have become by holding the group's tokens since the first day;
    a day without a next price leaves it as it is. Days are ranked one by one, and the running
    product covers one row per day and group.
    """
    rows = weekly_signals(closes, mentions)
    later = F.max("price").over(days_away(1, 1))
    # Rounded, so that the order of a sum doesn't decide between equal means.
    rows = rows.select("token", "day", "price", F.round("mean_score_7d", 9).alias("score"), later.alias("later"))
    rows = rows.where("price > 0 AND score IS NOT NULL")
    place = F.row_number().over(Window.partitionBy("day").orderBy("score", "token"))
    size = F.count(F.lit(1)).over(Window.partitionBy("day"))
    rows = rows.withColumn("sentiment_group", F.ceil(groups * place / size).cast("int"))
    daily = rows.groupBy("day", "sentiment_group").agg(
        F.count(F.lit(1)).alias("tokens"), F.avg(F.col("later") / F.col("price") - 1).alias("return_1d")
    )
    so_far = Window.partitionBy("sentiment_group").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("growth", F.product(1 + F.coalesce("return_1d", F.lit(0.0))).over(so_far))


def positive_news_mass(closes: DataFrame, mentions: DataFrame) -> DataFrame:
    """Mean return of the next 30 days by number of positive articles in the last 30.

    An article counts from each day it is mentioned for 30 days, once at a time. So it enters
    the count on a mention and leaves it 30 days later or on its next mention, where it enters
    again; a running sum of these steps is the number of distinct articles.
    """
    good = mentions.where((F.col("token_sentiment_score") > 0) & F.col("url").isNotNull())
    seen = good.select("token", "url", day_of(F.col("published_at")).alias("day")).distinct()
    again = F.lead("day").over(Window.partitionBy("token", "url").orderBy("day"))
    steps = seen.withColumn("again", again).select(
        "token",
        F.explode(
            F.array(
                F.struct(F.col("day"), F.lit(1).alias("step")),
                F.struct(F.least(F.date_add("day", NEWS_DAYS), "again").alias("day"), F.lit(-1).alias("step")),
            )
        ).alias("s"),
    )
    steps = steps.groupBy("token", F.col("s.day").alias("day")).agg(F.sum("s.step").alias("step"))
    rows = _daily_closes(closes).join(steps, ["token", "day"], "full")
    past = Window.partitionBy("token").orderBy(F.unix_date("day"))
    later = F.max("price").over(days_away(RETURN_DAYS, RETURN_DAYS))
    rows = rows.select(
        "token",
        F.coalesce(F.sum("step").over(past), F.lit(0)).alias("positive_articles"),
        (F.try_divide(later, F.col("price")) - 1).alias("return"),
    )
    return rows.where(F.col("return").isNotNull()).groupBy("positive_articles").agg(
        F.count("*").alias("token_days"),
        F.count_distinct("token").alias("tokens"),
        F.avg("return").alias("mean_return_30d"),
    )


def depeg_episodes(
    closes: DataFrame, pegs: DataFrame, mentions: DataFrame, tolerance: float = PEG_TOLERANCE
) -> DataFrame:
    """Runs of consecutive depeg days per stable coin, with news scores before and during each."""
    off = depeg_days(closes, pegs, daily_token_sentiment(mentions), tolerance)
    order = Window.partitionBy("symbol").orderBy("collected_at")
    # Consecutive days stay level with their row numbers.
    run = F.unix_date("collected_at") - F.row_number().over(order)
    furthest = F.struct(F.abs("deviation"), F.col("deviation") < 0)
    episodes = (
        off.withColumn("run", run)
        .groupBy("symbol", "run")
        .agg(
            F.min("collected_at").alias("first_day"),
            F.max("collected_at").alias("last_day"),
            F.count("*").alias("days"),
            F.max_by("deviation", furthest).alias("worst_deviation"),
        )
        .drop("run")
    )
    scores = daily_scores(mentions).withColumnRenamed("token", "symbol")
    near = (F.col("day") >= F.date_sub("first_day", 7)) & (F.col("day") <= F.col("last_day"))
    found = episodes.join(scores, (episodes["symbol"] == scores["symbol"]) & near, "left").drop(scores["symbol"])
    during = F.col("day") >= F.col("first_day")

    def mean(when: Column) -> Column:
        return F.try_divide(F.sum(F.when(when, F.col("score"))), F.sum(F.when(when, F.col("scored"))))

    keys = ["symbol", "first_day", "last_day", "days", "worst_deviation"]
    return found.groupBy(*keys).agg(mean(~during).alias("score_before"), mean(during).alias("score_during"))


def lake_by_token_day(closes: DataFrame, mentions: DataFrame) -> DataFrame:
    """Closes and mentions of a lake side by side: one row per token and day in either."""
    daily = daily_scores(mentions).join(
        mentions.groupBy("token", day_of(F.col("published_at")).alias("day")).agg(F.count("*").alias("mentions")),
        ["token", "day"],
    )
    prices = closes.select(
        F.col("symbol").alias("token"), F.col("collected_at").alias("day"), "price", "volume", "market_cap"
    )
    return prices.join(daily, ["token", "day"], "full").select(
        "token",
        "day",
        "price",
        "volume",
        "market_cap",
        F.coalesce("mentions", F.lit(0)).cast("bigint").alias("mentions"),
        F.try_divide("score", "scored").alias("mean_score"),
    )


# Reference SQL (DuckDB, over the input tables) stating what the signals return.

_SCORED = f"scored AS (SELECT token, {utc_day('published_at')} AS day, url, token_sentiment_score AS score FROM mentions)"

SENTIMENT_DIVERGENCE_DAILY_SQL = f"""
WITH {MENTION_FACTS_CTE}, {CLOSES_CTE}, {_SCORED},
rows AS (
    SELECT c.symbol AS token, c.collected_at AS day,
           (SELECT avg(s.score) FROM scored s
            WHERE s.token = c.symbol AND s.day BETWEEN c.collected_at - 6 AND c.collected_at) AS mean_score_7d,
           CASE WHEN p.price <> 0 THEN c.price / p.price - 1 END AS price_change_7d
    FROM closes c JOIN closes p ON p.symbol = c.symbol AND p.collected_at = c.collected_at - 7
)
SELECT * FROM rows
WHERE (mean_score_7d > 0.15 AND price_change_7d < -0.05) OR (mean_score_7d < -0.15 AND price_change_7d > 0.05)
"""

BACKTEST_SENTIMENT_SQL = f"""
WITH {MENTION_FACTS_CTE}, {CLOSES_CTE}, {_SCORED},
rows AS (
    SELECT c.symbol, c.collected_at AS day, l.price / c.price - 1 AS change,
           (SELECT round(avg(s.score), 9) FROM scored s
            WHERE s.token = c.symbol AND s.day BETWEEN c.collected_at - 6 AND c.collected_at) AS score
    FROM closes c LEFT JOIN closes l ON l.symbol = c.symbol AND l.collected_at = c.collected_at + 1
    WHERE c.price > 0
),
placed AS (
    SELECT *, CAST(ceil(5 * row_number() OVER (PARTITION BY day ORDER BY score, symbol)
                        / count(*) OVER (PARTITION BY day)) AS INTEGER) AS sentiment_group
    FROM rows WHERE score IS NOT NULL
),
daily AS (SELECT day, sentiment_group, count(*) AS tokens, avg(change) AS return_1d FROM placed GROUP BY 1, 2)
SELECT *, product(1 + coalesce(return_1d, 0)) OVER (PARTITION BY sentiment_group ORDER BY day) AS growth
FROM daily
"""

POSITIVE_NEWS_MASS_SQL = f"""
WITH {MENTION_FACTS_CTE}, {CLOSES_CTE}, {_SCORED},
rows AS (
    SELECT c.symbol, l.price / c.price - 1 AS change,
           (SELECT count(DISTINCT s.url) FROM scored s
            WHERE s.token = c.symbol AND s.score > 0
              AND s.day BETWEEN c.collected_at - 29 AND c.collected_at) AS positive_articles
    FROM closes c JOIN closes l ON l.symbol = c.symbol AND l.collected_at = c.collected_at + 30
    WHERE c.price <> 0 AND l.price IS NOT NULL
)
SELECT positive_articles, count(*) AS token_days, count(DISTINCT symbol) AS tokens, avg(change) AS mean_return_30d
FROM rows GROUP BY 1
"""

DEPEG_EPISODES_SQL = f"""
WITH {MENTION_FACTS_CTE}, {closes_cte('peg_ticks')}, {_SCORED},
off AS (
    SELECT c.symbol, c.collected_at AS day, c.price / p.peg_usd - 1 AS deviation
    FROM closes c JOIN stable_pegs p ON p.symbol = c.symbol
    WHERE p.peg_usd <> 0 AND abs(c.price - p.peg_usd) / p.peg_usd > 0.02
),
runs AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY symbol ORDER BY day) AS INTEGER) AS run FROM off),
episodes AS (
    SELECT symbol, min(day) AS first_day, max(day) AS last_day, count(*) AS days,
           first(deviation ORDER BY abs(deviation) DESC, deviation) AS worst_deviation
    FROM runs GROUP BY symbol, run
)
SELECT e.*,
       (SELECT avg(s.score) FROM scored s
        WHERE s.token = e.symbol AND s.day >= e.first_day - 7 AND s.day < e.first_day) AS score_before,
       (SELECT avg(s.score) FROM scored s
        WHERE s.token = e.symbol AND s.day BETWEEN e.first_day AND e.last_day) AS score_during
FROM episodes e
"""
