"""Rollups of mention facts: per token and day or month, leaderboards and smoothing.

Every rollup first aggregates mention rows per (token, day) or (token, month) with
partial aggregation before the shuffle. Per-token windows then run over *daily* rows,
whose number is bounded by the calendar, not by the number of mentions, so a hot token
costs no more than a quiet one once the daily aggregate is built.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tokenpulse.functions.sqltext import utc_day, utc_month
from tokenpulse.functions.time import day_of, month_of
from tokenpulse.operators.mentions import MENTION_FACTS_CTE

BULLISH_LABELS = ("Bullish", "Somewhat-Bullish")
BEARISH_LABELS = ("Bearish", "Somewhat-Bearish")


def daily_token_sentiment(mentions: DataFrame) -> DataFrame:
    """Per (token, UTC day): counts, mean and relevance-weighted scores, sign counts."""
    score = F.col("token_sentiment_score")
    rel = F.col("token_relevance_score")
    both = score.isNotNull() & rel.isNotNull()
    agg = mentions.groupBy("token", day_of(F.col("published_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("mentions"),
        F.count_distinct("url").alias("articles"),
        F.avg(score).alias("mean_score"),
        F.sum(F.when(both, score * rel)).alias("_wsum"),
        F.sum(F.when(both, rel)).alias("_rsum"),
        F.count(F.when(score > 0, 1)).alias("positive"),
        F.count(F.when(score < 0, 1)).alias("negative"),
    )
    weighted = F.when(F.col("_rsum") != 0, F.try_divide(F.col("_wsum"), F.col("_rsum")))
    return agg.select(
        "token",
        "day",
        "mentions",
        "articles",
        "mean_score",
        weighted.alias("weighted_score"),
        "positive",
        "negative",
    )


def monthly_token_sentiment(mentions: DataFrame) -> DataFrame:
    """Per (token, month): mention volume, mean score and the share of each label side."""
    label = F.col("token_sentiment_label")
    n = F.count(F.lit(1))
    agg = mentions.groupBy("token", month_of(F.col("published_at")).alias("month")).agg(
        n.alias("mentions"),
        F.count_distinct("url").alias("articles"),
        F.avg("token_sentiment_score").alias("mean_score"),
        F.count(F.when(label.isin(*BULLISH_LABELS), 1)).alias("_bull"),
        F.count(F.when(label.isin(*BEARISH_LABELS), 1)).alias("_bear"),
    )
    return agg.select(
        "token",
        "month",
        "mentions",
        "articles",
        "mean_score",
        (F.col("_bull") / F.col("mentions")).alias("bullish_share"),
        (F.col("_bear") / F.col("mentions")).alias("bearish_share"),
    )


def rolling_7d_sentiment(mentions: DataFrame) -> DataFrame:
    """Per (token, day with mentions): mentions and mean score over days [d - 6, d]."""
    daily = mentions.groupBy("token", day_of(F.col("published_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("token_sentiment_score").alias("s"),
        F.count("token_sentiment_score").alias("c"),
    )
    daynum = F.unix_date(F.col("day"))
    w = Window.partitionBy("token").orderBy(daynum).rangeBetween(-6, 0)
    return daily.select(
        "token",
        "day",
        F.sum("n").over(w).alias("mentions_7d"),
        F.try_divide(F.sum("s").over(w), F.sum("c").over(w)).alias("mean_score_7d"),
    )


def top_tokens_daily(daily: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most mentioned tokens of each day (ties by token in binary order)."""
    w = Window.partitionBy("day").orderBy(F.col("mentions").desc(), F.col("token").asc())
    ranked = daily.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("day", "rank", "token", "mentions", "mean_score")


def most_negative_articles(mentions: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most negative scored mentions per (token, month).

    With a literal ``k`` and ``row_number``, Spark inserts a partial group limit before the
    shuffle, so a hot token-month sends at most ``k`` rows per input partition.
    """
    scored = mentions.where(F.col("token_sentiment_score").isNotNull()).withColumn(
        "month", month_of(F.col("published_at"))
    )
    w = Window.partitionBy("token", "month").orderBy(
        F.col("token_sentiment_score").asc(),
        F.col("published_at").asc(),
        F.col("url").asc_nulls_last(),
        F.col("title").asc_nulls_last(),
    )
    ranked = scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(
        "token", "month", "rank", "published_at", "url", "title", "token_sentiment_score"
    )


def sentiment_ewma(daily: DataFrame, alpha: float = 0.2) -> DataFrame:
    """Exponentially weighted mean score per token over its days with a score.

    The recurrence ewma = alpha * x + (1 - alpha) * previous ewma is evaluated exactly, in
    day order, by ``aggregate`` over the token's daily series. The series holds one element
    per calendar day with news for that token, so its length is bounded by the days
    covered, whatever the number of mentions.
    """
    scored = daily.where(F.col("mean_score").isNotNull())
    series = scored.groupBy("token").agg(
        F.array_sort(F.collect_list(F.struct("day", "mean_score"))).alias("xs")
    )
    a = F.lit(alpha)
    empty = F.array().cast("array<struct<day:date,mean_score:double,ewma:double>>")

    def step(acc, x):
        prev = F.element_at(acc, -1)["ewma"]
        value = F.when(F.size(acc) == 0, x["mean_score"]).otherwise(
            a * x["mean_score"] + (F.lit(1.0) - a) * prev
        )
        return F.concat(
            acc, F.array(F.struct(x["day"].alias("day"), x["mean_score"].alias("mean_score"), value.alias("ewma")))
        )

    out = series.select("token", F.explode(F.aggregate("xs", empty, step)).alias("e"))
    return out.select("token", "e.day", "e.mean_score", "e.ewma")


def co_mentioned_pairs(mentions: DataFrame) -> DataFrame:
    """Per month and pair of tokens, the number of articles mentioning both.

    An article is a distinct (url, published_at). Mentions are first reduced to distinct
    (article, token) rows; each article's token set (bounded by its mention array) yields
    its pairs with token_a < token_b.
    """
    keyed = (
        mentions.where(F.col("url").isNotNull())
        .select("url", "published_at", "token")
        .distinct()
    )
    per_article = keyed.groupBy("url", "published_at").agg(
        F.array_sort(F.collect_list("token")).alias("tokens")
    )
    idx = F.sequence(F.lit(0), F.size("tokens") - 1)
    pairs = per_article.where(F.size("tokens") > 1).select(
        "published_at",
        F.explode(
            F.flatten(
                F.transform(
                    idx,
                    lambda i: F.transform(
                        F.slice("tokens", i + 2, F.size("tokens")),
                        lambda b: F.struct(F.get(F.col("tokens"), i).alias("a"), b.alias("b")),
                    ),
                )
            )
        ).alias("p"),
    )
    return pairs.groupBy(
        month_of(F.col("published_at")).alias("month"),
        F.col("p.a").alias("token_a"),
        F.col("p.b").alias("token_b"),
    ).agg(F.count(F.lit(1)).alias("articles"))


def approx_distinct_articles_monthly(mentions: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per (token, month): exact mentions and a sketch estimate of distinct URLs.

    The DataSketches HLL sketch keeps exact hash coupons while a group is small and switches
    to a fixed-size sketch (2^lg_config_k registers, about 0.8% standard error at 14) as it
    grows, so small groups are near exact and large ones cost constant memory. Sketches
    merge, so per-day sketches could be stored and unioned into any range.
    """
    sketch = F.hll_sketch_agg("url", lg_config_k)
    return mentions.groupBy("token", month_of(F.col("published_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("mentions"),
        F.hll_sketch_estimate(sketch).cast("double").alias("approx_articles"),
    )


def share_of_voice_daily(mentions: DataFrame) -> DataFrame:
    """Per (UTC day, token): mentions and their share of all known-token mentions that day.

    The day total is a sum over the day's per-token counts, which hold one row per token
    mentioned that day (bounded by the token dimension, however many mentions a hot token
    has), so the counts are computed once. Columns: day, token, mentions, share.
    """
    daily = mentions.groupBy(day_of(F.col("published_at")).alias("day"), "token").agg(
        F.count(F.lit(1)).alias("mentions")
    )
    total = F.sum("mentions").over(Window.partitionBy("day"))
    return daily.select("day", "token", "mentions", (F.col("mentions") / total).alias("share"))


# Fewest scored mentions of a token by one outlet for its bias to be reported.
MIN_OUTLET_MENTIONS = 5


def outlet_token_bias(mentions: DataFrame, min_mentions: int = MIN_OUTLET_MENTIONS) -> DataFrame:
    """Per (outlet domain, token): how far the outlet's mean mention score sits from the
    token's mean over all outlets, for pairs with at least ``min_mentions`` scored mentions.

    A NULL domain is its own outlet. Columns: source_domain, token, mentions, outlet_mean,
    token_mean, bias (outlet_mean - token_mean).
    """
    scored = mentions.where(F.col("token_sentiment_score").isNotNull())
    score = F.col("token_sentiment_score")
    per_outlet = scored.groupBy("source_domain", "token").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.sum(score).alias("_sum"),
        F.avg(score).alias("outlet_mean"),
    )
    # The token's mean over all outlets, from the per-outlet sums: one row per outlet of
    # the token in each window partition, and the mentions are aggregated only once.
    token = Window.partitionBy("token")
    token_mean = F.sum("_sum").over(token) / F.sum("mentions").over(token)
    with_mean = per_outlet.withColumn("token_mean", token_mean)
    return with_mean.where(F.col("mentions") >= min_mentions).select(
        "source_domain",
        "token",
        "mentions",
        "outlet_mean",
        "token_mean",
        (F.col("outlet_mean") - F.col("token_mean")).alias("bias"),
    )


# Size parameter of the URL sketches: 2^14 registers, about 0.8% standard error once a
# group outgrows the sketch's exact coupon list.
URL_SKETCH_LG_K = 14
# Size of a score sketch: a rank is off by about 0.7 % at most.
SCORE_SKETCH_K = 400
# Ranges that a dashboard offers, in days.
SCORE_RANGES = (7, 30, 90, 365)


def mention_sketches_daily(mentions: DataFrame, lg_config_k: int = URL_SKETCH_LG_K) -> DataFrame:
    """Per (token, UTC day): exact mentions and an HLL sketch of the distinct article URLs.

    The sketches are built once, with partial aggregation before the shuffle, and stored;
    the distinct-article count of any range of days is then the estimate of the union of
    its days' sketches (``articles_over_range``), so dashboards never rescan mention facts.
    A quiet day keeps an exact coupon list of a few bytes; a busy one a fixed-size sketch.
    Columns: token, day, mentions, url_sketch.
    """
    return mentions.groupBy("token", day_of(F.col("published_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("mentions"),
        F.hll_sketch_agg("url", lg_config_k).alias("url_sketch"),
    )


def with_sketch_estimate(sketches: DataFrame) -> DataFrame:
    """Add ``approx_articles``, the estimate of each row's URL sketch."""
    return sketches.withColumn(
        "approx_articles", F.hll_sketch_estimate("url_sketch").cast("double")
    )


def articles_over_range(sketches: DataFrame, start=None, end=None, monthly: bool = False) -> DataFrame:
    """Mentions and estimated distinct articles per token over the days in [start, end).

    ``sketches`` are rows of ``mention_sketches_daily``; either bound may be None (open).
    With ``monthly`` the result has one row per token and month. Only the stored sketches
    move: one row per token and day, never the mentions behind them.
    """
    rows = sketches
    if start is not None:
        rows = rows.where(F.col("day") >= F.lit(start))
    if end is not None:
        rows = rows.where(F.col("day") < F.lit(end))
    keys = [F.col("token")] + ([month_of(F.col("day")).alias("month")] if monthly else [])
    agg = rows.groupBy(*keys).agg(
        F.sum("mentions").alias("mentions"),
        F.hll_union_agg("url_sketch", True).alias("u"),
    )
    names = ["token"] + (["month"] if monthly else [])
    return agg.select(
        *names, "mentions", F.hll_sketch_estimate("u").cast("double").alias("approx_articles")
    )


def approx_score_quantiles(mentions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per (token, month): approximate median and 90th percentile of mention scores."""
    scored = mentions.where(F.col("token_sentiment_score").isNotNull())
    agg = scored.groupBy("token", month_of(F.col("published_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("token_sentiment_score", [0.5, 0.9], accuracy).alias("q"),
    )
    return agg.select("token", "month", "n", F.get("q", 0).alias("p50"), F.get("q", 1).alias("p90"))


def score_sketches_daily(mentions: DataFrame, k: int = SCORE_SKETCH_K) -> DataFrame:
    """Per (token, UTC day): a KLL sketch of the mention scores, which answers any quantile.

    Sketches are built once and stored; those of any days and tokens merge into one for their union
    (``score_quantiles``), at the same accuracy. Days without scored mentions have no row.
    """
    scored = mentions.where(F.col("token_sentiment_score").isNotNull())
    return scored.groupBy("token", day_of(F.col("published_at")).alias("day")).agg(
        F.kll_sketch_agg_double("token_sentiment_score", k).alias("score_sketch")
    )


def score_quantiles(sketches: DataFrame, start=None, end=None, ranks: tuple[float, ...] = (0.1, 0.5, 0.9)) -> DataFrame:
    """Approximate quantiles of each token's mention scores over the days in [start, end).

    ``sketches`` are rows of ``score_sketches_daily``; either bound may be None (open). Columns: token,
    scored, and one per rank, such as ``p50``.
    """
    if start is not None:
        sketches = sketches.where(F.col("day") >= F.lit(start))
    if end is not None:
        sketches = sketches.where(F.col("day") < F.lit(end))
    merged = sketches.groupBy("token").agg(F.kll_merge_agg_double("score_sketch").alias("s"))
    quantiles = [F.kll_sketch_get_quantile_double("s", F.lit(rank)).alias(f"p{round(100 * rank)}") for rank in ranks]
    return merged.select("token", F.kll_sketch_get_n_double("s").alias("scored"), *quantiles)


def score_quantiles_by_range(sketches: DataFrame, end: dt.date, ranges: tuple[int, ...] = SCORE_RANGES) -> DataFrame:
    """Approximate quantiles of each token's mention scores over the last days before ``end``.

    ``sketches`` are rows of ``score_sketches_daily``. A day's sketch goes to every range holding it,
    and all ranges are merged in one aggregation. One row per token and range with scored mentions.
    """
    ago = F.datediff(F.lit(end), "day")
    recent = sketches.where((ago > 0) & (ago <= max(ranges)))
    spread = recent.select("token", "score_sketch", F.explode(F.filter(F.lit(list(ranges)), lambda n: n >= ago)).alias("days"))
    merged = spread.groupBy("token", "days").agg(F.kll_merge_agg_double("score_sketch").alias("s"))
    quantiles = [F.kll_sketch_get_quantile_double("s", F.lit(q)).alias(name) for name, q in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9))]
    return merged.select("token", "days", F.kll_sketch_get_n_double("s").alias("n"), *quantiles)


def article_label_daily(articles: DataFrame) -> DataFrame:
    """Per UTC day and overall label (NULL its own group): article rows and mean score."""
    return articles.groupBy(
        day_of(F.col("published_at")).alias("day"), "overall_sentiment_label"
    ).agg(
        F.count(F.lit(1)).alias("articles"),
        F.avg("overall_sentiment_score").alias("mean_score"),
    )


def source_sentiment_monthly(articles: DataFrame) -> DataFrame:
    """Per outlet domain and month: article rows, distinct URLs, mean score and relevance."""
    return articles.groupBy("source_domain", month_of(F.col("published_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("articles"),
        F.count_distinct("url").alias("distinct_urls"),
        F.avg("overall_sentiment_score").alias("mean_score"),
        F.avg("relevance_score").alias("mean_relevance"),
    )


def approx_top_tickers(articles: DataFrame, share: float = 0.01) -> DataFrame:
    """Tickers (exact text) taking at least ``share`` of all mention elements.

    Counts are combined per partition before the shuffle, so the exchange carries one row
    per distinct ticker and partition; the total is a subquery over the same exchange, so the
    articles are read once. The counts are exact, which is within any approximation bound.
    """
    tickers = articles.select(F.explode("ticker_sentiment.ticker").alias("ticker")).where(
        F.col("ticker").isNotNull()
    )
    counts = tickers.groupBy("ticker").agg(F.count(F.lit(1)).alias("approx_count"))
    total = counts.agg(F.sum("approx_count")).scalar()
    return counts.where(F.col("approx_count") >= F.lit(share) * total)


# Reference SQL (DuckDB, over the input tables) stating what the operators return.

DAILY_SENTIMENT_CTE = f"""
{MENTION_FACTS_CTE},
daily AS (
    SELECT token, {utc_day('published_at')} AS day,
           count(*) AS mentions,
           count(DISTINCT url) AS articles,
           avg(token_sentiment_score) AS mean_score,
           CASE WHEN sum(CASE WHEN token_sentiment_score IS NOT NULL THEN token_relevance_score END) <> 0
                THEN sum(token_sentiment_score * token_relevance_score)
                     / sum(CASE WHEN token_sentiment_score IS NOT NULL THEN token_relevance_score END)
           END AS weighted_score,
           count(*) FILTER (WHERE token_sentiment_score > 0) AS positive,
           count(*) FILTER (WHERE token_sentiment_score < 0) AS negative
    FROM mentions GROUP BY 1, 2
)
"""

DAILY_TOKEN_SENTIMENT_SQL = f"WITH {DAILY_SENTIMENT_CTE} SELECT * FROM daily"

MONTHLY_TOKEN_SENTIMENT_SQL = f"""
WITH {MENTION_FACTS_CTE}
SELECT token, {utc_month('published_at')} AS month,
       count(*) AS mentions, count(DISTINCT url) AS articles,
       avg(token_sentiment_score) AS mean_score,
       count(*) FILTER (WHERE token_sentiment_label IN ('Bullish', 'Somewhat-Bullish')) / count(*) AS bullish_share,
       count(*) FILTER (WHERE token_sentiment_label IN ('Bearish', 'Somewhat-Bearish')) / count(*) AS bearish_share
FROM mentions GROUP BY 1, 2
"""

ROLLING_CTE = f"""
rolling_m AS (SELECT token, {utc_day('published_at')} AS day, token_sentiment_score AS s FROM mentions),
rolling_days AS (SELECT DISTINCT token, day FROM rolling_m),
rolling AS (
    SELECT d.token, d.day, count(*) AS mentions_7d, avg(m.s) AS mean_score_7d
    FROM rolling_days d JOIN rolling_m m ON m.token = d.token AND m.day BETWEEN d.day - 6 AND d.day
    GROUP BY 1, 2
)
"""

ROLLING_7D_SENTIMENT_SQL = f"WITH {MENTION_FACTS_CTE}, {ROLLING_CTE} SELECT * FROM rolling"

TOP_TOKENS_DAILY_SQL = f"""
WITH {DAILY_SENTIMENT_CTE}
SELECT day, rank, token, mentions, mean_score FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY mentions DESC, token ASC) AS INTEGER) AS rank
    FROM daily
) WHERE rank <= 10
"""

MOST_NEGATIVE_ARTICLES_SQL = f"""
WITH {MENTION_FACTS_CTE}
SELECT token, month, rank, published_at, url, title, token_sentiment_score FROM (
    SELECT *, {utc_month('published_at')} AS month,
           CAST(row_number() OVER (
               PARTITION BY token, {utc_month('published_at')}
               ORDER BY token_sentiment_score ASC, published_at ASC, url ASC NULLS LAST, title ASC NULLS LAST
           ) AS INTEGER) AS rank
    FROM mentions WHERE token_sentiment_score IS NOT NULL
) WHERE rank <= 5
"""

SENTIMENT_EWMA_SQL = f"""
WITH RECURSIVE {DAILY_SENTIMENT_CTE},
s AS (
    SELECT token, day, mean_score, row_number() OVER (PARTITION BY token ORDER BY day) AS rn
    FROM daily WHERE mean_score IS NOT NULL
),
e AS (
    SELECT token, rn, day, mean_score, mean_score AS ewma FROM s WHERE rn = 1
    UNION ALL
    SELECT s.token, s.rn, s.day, s.mean_score,
           CAST(0.2 AS DOUBLE) * s.mean_score + (1.0 - CAST(0.2 AS DOUBLE)) * e.ewma
    FROM e JOIN s ON s.token = e.token AND s.rn = e.rn + 1
)
SELECT token, day, mean_score, ewma FROM e
"""

CO_MENTIONED_PAIRS_SQL = f"""
WITH {MENTION_FACTS_CTE},
art AS (SELECT DISTINCT url, published_at, token FROM mentions WHERE url IS NOT NULL)
SELECT {utc_month('a.published_at')} AS month, a.token AS token_a, b.token AS token_b, count(*) AS articles
FROM art a JOIN art b ON a.url = b.url AND a.published_at = b.published_at AND a.token < b.token
GROUP BY 1, 2, 3
"""

ARTICLE_LABEL_DAILY_SQL = f"""
SELECT {utc_day('published_at')} AS day, overall_sentiment_label,
       count(*) AS articles, avg(overall_sentiment_score) AS mean_score
FROM news_articles GROUP BY 1, 2
"""

SOURCE_SENTIMENT_MONTHLY_SQL = f"""
SELECT source_domain, {utc_month('published_at')} AS month, count(*) AS articles,
       count(DISTINCT url) AS distinct_urls, avg(overall_sentiment_score) AS mean_score,
       avg(relevance_score) AS mean_relevance
FROM news_articles GROUP BY 1, 2
"""

SHARE_OF_VOICE_DAILY_SQL = f"""
WITH {MENTION_FACTS_CTE},
d AS (SELECT {utc_day('published_at')} AS day, token, count(*) AS mentions FROM mentions GROUP BY 1, 2)
SELECT day, token, mentions, mentions / sum(mentions) OVER (PARTITION BY day) AS share FROM d
"""

OUTLET_TOKEN_BIAS_SQL = f"""
WITH {MENTION_FACTS_CTE},
s AS (SELECT * FROM mentions WHERE token_sentiment_score IS NOT NULL),
per AS (
    SELECT source_domain, token, count(*) AS mentions, avg(token_sentiment_score) AS outlet_mean
    FROM s GROUP BY 1, 2
),
overall AS (SELECT token, avg(token_sentiment_score) AS token_mean FROM s GROUP BY 1)
SELECT p.source_domain, p.token, p.mentions, p.outlet_mean, o.token_mean,
       p.outlet_mean - o.token_mean AS bias
FROM per p JOIN overall o USING (token) WHERE p.mentions >= 5
"""
