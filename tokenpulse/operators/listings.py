"""When each token was on the providers' lists, and the mentions it had then.

A *list day* is a UTC day on which a good list response landed. The list of a day is made of each
page's newest good response by then. Work grows with list days times the length of the lists;
tokens are grouped by day and symbol, so no group grows with either list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tokenpulse.functions.joins import bounded_broadcast
from tokenpulse.functions.sqltext import decimal_sql as _num
from tokenpulse.functions.sqltext import utc_day
from tokenpulse.functions.time import day_of
from tokenpulse.operators.mentions import MENTION_ELEMENTS_CTE, crypto_mentions, mention_facts
from tokenpulse.operators.tokens import token_candidates
from tokenpulse.sources import token_lists as tl


def list_days(triaged: DataFrame) -> DataFrame:
    """List days in order: list_day, its number, and next_day (NULL for the last).

    The window covers one row per calendar day.
    """
    days = triaged.where(F.col("verdict") == tl.ACCEPTED).select(day_of(F.col("fetched_at")).alias("list_day"))
    w = Window.partitionBy(F.lit(0)).orderBy("list_day")
    return days.distinct().select(
        "list_day", F.row_number().over(w).alias("number"), F.lead("list_day").over(w).alias("next_day")
    )


def days_in_use(triaged: DataFrame, days: DataFrame) -> DataFrame:
    """Each list response that was ever in use: response_id and ``numbers``, its list days."""
    last = days.agg(F.max("number")).first()[0]
    dated = triaged.withColumn("list_day", day_of(F.col("fetched_at")))
    newest = tl.newest_per_page(dated, "list_day").join(F.broadcast(days), "list_day")
    w = Window.partitionBy("kind", "page").orderBy("number")
    until = F.coalesce(F.lead("number").over(w) - 1, F.lit(last))
    return newest.select("response_id", F.sequence("number", until).alias("numbers"))


def token_history(lists: DataFrame, triaged: DataFrame) -> DataFrame:
    """One row per token (id, symbol, name) and unbroken run of list days that hold it.

    ``valid_to`` is the first list day without the token; NULL while the last list holds it.
    """
    days = list_days(triaged)
    responses = tl.used_responses(lists, days_in_use(triaged, days))
    coins = tl.coins(responses, "numbers").withColumn("number", F.explode("numbers"))
    codes = tl.currencies(responses, "numbers").withColumn("number", F.explode("numbers"))
    token = ["coingecko_id", "symbol", "name"]
    listed = token_candidates(coins, codes, by=["number"]).select("number", *token).distinct()
    # Along a run, the day's number and the row's number grow together.
    run = F.col("number") - F.row_number().over(Window.partitionBy(*token).orderBy("number"))
    return (
        listed.withColumn("run", run)
        .join(F.broadcast(days), "number")
        .groupBy(*token, "run")
        .agg(F.min("list_day").alias("valid_from"), F.max_by("next_day", "number").alias("valid_to"))
        .drop("run")
    )


def mentions_as_listed(articles: DataFrame, history: DataFrame) -> DataFrame:
    """Mention facts with the tokens, and their names, of the day each article appeared.

    Articles older than the first list use that list.
    """
    first = history.agg(F.min("valid_from")).first()[0]
    names = bounded_broadcast(history.select(F.col("symbol").alias("token"), "name", "valid_from", "valid_to"))
    day = F.greatest(day_of(F.col("published_at")), F.lit(first).cast("date"))
    mentions = crypto_mentions(articles).withColumn("day", day)
    listed = (F.col("day") >= names["valid_from"]) & (
        names["valid_to"].isNull() | (F.col("day") < names["valid_to"])
    )
    return mention_facts(mentions.join(names, (mentions["token"] == names["token"]) & listed).drop(names["token"]))


# Reference SQL (DuckDB, over the input tables) stating what the operators return.

TOKEN_HISTORY_CTE = f"""
{tl.GOOD_LISTS_CTE},
list_days AS (
    SELECT day, row_number() OVER (ORDER BY day) AS n, lead(day) OVER (ORDER BY day) AS next_day
    FROM (SELECT DISTINCT day FROM good_lists)
),
pages AS (
    SELECT d.n AS snapshot, g.kind, g.page, g.response_id
    FROM list_days d JOIN good_lists g ON g.day <= d.day
    QUALIFY row_number() OVER (PARTITION BY d.n, g.kind, g.page ORDER BY fetched_at DESC, response_id DESC) = 1
),
{tl.SNAPSHOT_TOKENS_CTE},
listed_runs AS (
    SELECT *, snapshot - row_number() OVER (PARTITION BY coingecko_id, symbol, name ORDER BY snapshot) AS run
    FROM (SELECT DISTINCT * FROM snapshot_tokens)
),
token_runs AS (
    SELECT coingecko_id, symbol, name, min(snapshot) AS a, max(snapshot) AS b
    FROM listed_runs GROUP BY coingecko_id, symbol, name, run
),
history AS (
    SELECT r.coingecko_id, r.symbol, r.name, f.day AS valid_from, t.next_day AS valid_to
    FROM token_runs r JOIN list_days f ON f.n = r.a JOIN list_days t ON t.n = r.b
)
"""

TOKEN_HISTORY_SQL = f"WITH {TOKEN_HISTORY_CTE} SELECT * FROM history"

MENTIONS_AS_LISTED_SQL = f"""
WITH {TOKEN_HISTORY_CTE}, {MENTION_ELEMENTS_CTE}
SELECT m.published_at, m.title, m.url, m.source, m.source_domain,
       m.relevance_score AS overall_relevance_score, m.overall_sentiment_score, m.overall_sentiment_label,
       h.symbol AS token, h.name AS token_name,
       {_num('m.item.relevance_score')} AS token_relevance_score,
       m.item.ticker_sentiment_label AS token_sentiment_label,
       {_num('m.item.ticker_sentiment_score')} AS token_sentiment_score
FROM mention_elements m JOIN history h
  ON h.symbol = replace(m.item.ticker, 'CRYPTO:', '')
 AND greatest({utc_day('m.published_at')}, (SELECT min(valid_from) FROM history)) >= h.valid_from
 AND (h.valid_to IS NULL
      OR greatest({utc_day('m.published_at')}, (SELECT min(valid_from) FROM history)) < h.valid_to)
WHERE starts_with(m.item.ticker, 'CRYPTO:')
"""
