"""Ticker mentions of articles and the mention facts of known tokens.

An article carries an array of mentions. Exploding it multiplies rows by the (small,
payload-bounded) array length; joining to the token dimension is a broadcast join after a
size check, so the mention facts never shuffle the articles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenpulse.functions.joins import bounded_broadcast
from tokenpulse.functions.numbers import decimal_text_to_double
from tokenpulse.functions.sqltext import decimal_sql as _num
from tokenpulse.functions.text import is_crypto_ticker, strip_crypto_prefix
from tokenpulse.operators.tokens import TOKENS_CTE
from tokenpulse.schemas import MENTION_FACTS

ARTICLE_COLUMNS = [
    "published_at",
    "title",
    "url",
    "source",
    "source_domain",
    "relevance_score",
    "overall_sentiment_score",
    "overall_sentiment_label",
]


def explode_mentions(articles: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per mention element: the article columns, ``element`` (0-based) and ``item``.

    Columns named in ``keep`` are carried along.

    NULL or empty arrays give no row; repeated article rows give repeated output.
    """
    return articles.select(
        *keep, *ARTICLE_COLUMNS, F.posexplode("ticker_sentiment").alias("element", "item")
    )


def all_mentions(articles: DataFrame) -> DataFrame:
    """Every mention element in flat form with numeric scores and a crypto flag."""
    return explode_mentions(articles).select(
        "published_at",
        "url",
        F.col("element").cast("int").alias("element"),
        F.col("item.ticker").alias("ticker"),
        decimal_text_to_double(F.col("item.relevance_score")).alias("relevance_score"),
        decimal_text_to_double(F.col("item.ticker_sentiment_score")).alias("sentiment_score"),
        F.col("item.ticker_sentiment_label").alias("sentiment_label"),
        is_crypto_ticker(F.col("item.ticker")).alias("is_crypto"),
    )


def crypto_mentions(articles: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Mention elements whose ticker starts with ``CRYPTO:``, with ``token`` derived once."""
    return (
        explode_mentions(articles, keep)
        .where(is_crypto_ticker(F.col("item.ticker")))
        .withColumn("token", strip_crypto_prefix(F.col("item.ticker")))
    )


def token_mentions(articles: DataFrame, tokens: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Mention facts: one row per article row, crypto mention element and matching token.

    ``tokens`` is the token dimension (coingecko_id, symbol, name); a symbol held by two
    token rows gives two rows.
    """
    names = bounded_broadcast(tokens.select(F.col("symbol").alias("token"), "name"))
    return mention_facts(crypto_mentions(articles, keep).join(names, "token", "inner"), keep)


def mention_facts(named: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The columns of the mention table (after those in ``keep``), from crypto mentions joined to their token's name."""
    return named.select(
        *keep,
        "published_at",
        "title",
        "url",
        "source",
        "source_domain",
        F.col("relevance_score").alias("overall_relevance_score"),
        "overall_sentiment_score",
        "overall_sentiment_label",
        "token",
        F.col("name").alias("token_name"),
        decimal_text_to_double(F.col("item.relevance_score")).alias("token_relevance_score"),
        F.col("item.ticker_sentiment_label").alias("token_sentiment_label"),
        decimal_text_to_double(F.col("item.ticker_sentiment_score")).alias("token_sentiment_score"),
    ).select(*keep, *MENTION_FACTS.fieldNames())


def unknown_token_mentions(articles: DataFrame, tokens: DataFrame) -> DataFrame:
    """Crypto mentions whose token no dimension symbol names, aggregated per token."""
    known = bounded_broadcast(tokens.select(F.col("symbol").alias("token")).distinct())
    unknown = crypto_mentions(articles).join(known, "token", "left_anti")
    return unknown.groupBy("token").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.count_distinct("url").alias("articles"),
        F.min("published_at").alias("first_seen"),
        F.max("published_at").alias("last_seen"),
    )


# Reference SQL (DuckDB, over the input tables) stating what the operators return.

def mention_elements_cte(source: str = "news_articles") -> str:
    """CTE ``mention_elements``: one row per mention element of the articles in ``source``."""
    return f"""
mention_elements AS (
    SELECT published_at, title, url, source, source_domain, relevance_score,
           overall_sentiment_score, overall_sentiment_label,
           unnest(ticker_sentiment) AS item,
           unnest(range(len(ticker_sentiment))) AS element
    FROM {source}
)
"""


def mention_facts_cte(source: str = "news_articles") -> str:
    """CTEs ending in ``mentions``: mention facts of the articles in ``source``."""
    return f"""
{TOKENS_CTE},
{mention_elements_cte(source)},
mentions AS (
    SELECT m.published_at, m.title, m.url, m.source, m.source_domain,
           m.relevance_score AS overall_relevance_score,
           m.overall_sentiment_score, m.overall_sentiment_label,
           replace(m.item.ticker, 'CRYPTO:', '') AS token,
           t.name AS token_name,
           {_num('m.item.relevance_score')} AS token_relevance_score,
           m.item.ticker_sentiment_label AS token_sentiment_label,
           {_num('m.item.ticker_sentiment_score')} AS token_sentiment_score
    FROM mention_elements m JOIN tokens t ON replace(m.item.ticker, 'CRYPTO:', '') = t.symbol
    WHERE starts_with(m.item.ticker, 'CRYPTO:')
)
"""


MENTION_ELEMENTS_CTE = mention_elements_cte()
MENTION_FACTS_CTE = mention_facts_cte()

TOKEN_MENTIONS_SQL = f"WITH {MENTION_FACTS_CTE} SELECT * FROM mentions"

ALL_MENTIONS_SQL = f"""
WITH {MENTION_ELEMENTS_CTE}
SELECT published_at, url, CAST(element AS INTEGER) AS element, item.ticker AS ticker,
       {_num('item.relevance_score')} AS relevance_score,
       {_num('item.ticker_sentiment_score')} AS sentiment_score,
       item.ticker_sentiment_label AS sentiment_label,
       starts_with(item.ticker, 'CRYPTO:') AS is_crypto
FROM mention_elements
"""

UNKNOWN_TOKEN_MENTIONS_SQL = f"""
WITH {TOKENS_CTE}, {MENTION_ELEMENTS_CTE},
crypto AS (
    SELECT replace(item.ticker, 'CRYPTO:', '') AS token, url, published_at
    FROM mention_elements WHERE starts_with(item.ticker, 'CRYPTO:')
)
SELECT token, count(*) AS mentions, count(DISTINCT url) AS articles,
       min(published_at) AS first_seen, max(published_at) AS last_seen
FROM crypto WHERE token NOT IN (SELECT symbol FROM tokens WHERE symbol IS NOT NULL)
GROUP BY token
"""
