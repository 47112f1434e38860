"""News articles: from decoded feed elements to validated lake rows.

Input rows come from ``tokenpulse.sources.landing.feed_articles``: one row per feed
element with its response metadata. The steps mirror what a daily news load does:
pick the Blockchain topic score, convert time and score (quarantining failures instead of
failing the batch), keep articles published inside the requested day, and keep the most
relevant ``k`` per response, the provider's own limit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokenpulse.functions.numbers import decimal_text_to_double, is_decimal_text
from tokenpulse.functions.time import day_of, midnight, parse_published

# The topic whose relevance score becomes the article's relevance.
BLOCKCHAIN_TOPIC = "Blockchain"
# The provider returns at most this many articles per request, most relevant first.
ARTICLES_PER_REQUEST = 200

BAD_VALUE = "bad_value"


def first_topic_relevance(topics: Column, topic: str = BLOCKCHAIN_TOPIC) -> Column:
    """Relevance (as a number) of the first topic named exactly ``topic``, else NULL."""
    first = F.get(F.filter(topics, lambda t: t["topic"] == F.lit(topic)), 0)
    return decimal_text_to_double(first["relevance_score"])


def has_topic(topics: Column, topic: str = BLOCKCHAIN_TOPIC) -> Column:
    return F.coalesce(F.exists(topics, lambda t: t["topic"] == F.lit(topic)), F.lit(False))


def topic_relevance(articles: DataFrame) -> DataFrame:
    """Per article: the Blockchain relevance score and whether the topic is present."""
    return articles.select(
        "response_id",
        "position",
        first_topic_relevance(F.col("topics")).alias("relevance_score"),
        has_topic(F.col("topics")).alias("has_topic"),
    )


def with_conversions(articles: DataFrame) -> DataFrame:
    """Add ``published_at``, ``score`` and ``relevance_score``; raw texts stay alongside."""
    return (
        articles.withColumn("published_at", parse_published(F.col("time_published")))
        .withColumn("score", decimal_text_to_double(F.col("overall_sentiment_score")))
        .withColumn("relevance_score", first_topic_relevance(F.col("topics")))
    )


def _failure() -> Column:
    return F.when(F.col("published_at").isNull(), F.lit("time_published")).when(
        F.col("score").isNull(), F.lit("overall_sentiment_score")
    )


def quarantine(converted: DataFrame) -> DataFrame:
    """Articles whose time or score does not convert, with the failing field and raw text."""
    failed = converted.withColumn("field", _failure()).where(F.col("field").isNotNull())
    raw = F.when(F.col("field") == "time_published", F.col("time_published")).otherwise(
        F.col("overall_sentiment_score")
    )
    return failed.select(
        "response_id", "position", "field", raw.alias("raw_value"), F.lit(BAD_VALUE).alias("reason")
    )


REQUIRED = (
    "title",
    "url",
    "source",
    "source_domain",
    "topics",
    "overall_sentiment_label",
    "ticker_sentiment",
)


def failed_responses(converted: DataFrame) -> DataFrame:
    """Responses with an article that doesn't convert whole: response_id and the first bad field.

    Besides what ``quarantine`` lists, a missing field and a relevance of the first
    ``Blockchain`` topic that is no number fail the article.
    """
    topic = F.get(F.filter("topics", lambda t: t["topic"] == "Blockchain"), 0)
    relevance = F.when(
        topic.isNotNull() & ~F.coalesce(is_decimal_text(topic["relevance_score"]), F.lit(False)),
        F.lit("relevance_score"),
    )
    missing = [F.when(F.col(name).isNull(), F.lit(name)) for name in REQUIRED]
    bad = converted.withColumn("field", F.coalesce(_failure(), *missing, relevance))
    return (
        bad.where(F.col("field").isNotNull())
        .groupBy("response_id")
        .agg(F.min_by("field", "position").alias("field"))
    )


def valid(converted: DataFrame) -> DataFrame:
    """Articles whose time and score both convert."""
    return converted.where(F.col("published_at").isNotNull() & F.col("score").isNotNull())


def in_request_window(col: Column | None = None) -> Column:
    """Published in [start_date, end_date) of the request, UTC midnights."""
    col = F.col("published_at") if col is None else col
    return (col >= midnight(F.col("start_date"))) & (col < midnight(F.col("end_date")))


def window_violations(converted: DataFrame) -> DataFrame:
    """Articles with a valid time outside the requested range, with whole days off."""
    timed = converted.where(F.col("published_at").isNotNull())
    return timed.where(~in_request_window()).select(
        "response_id",
        "position",
        "published_at",
        "start_date",
        F.datediff(day_of(F.col("published_at")), F.col("start_date")).alias("days_off"),
    )


def relevance_rank_order() -> list[Column]:
    """Relevance descending (NULLs last), then time, then URL (NULLs last), then position."""
    return [
        F.col("relevance_score").desc_nulls_last(),
        F.col("published_at").asc(),
        F.col("url").asc_nulls_last(),
        F.col("position").asc(),
    ]


def top_per_response(articles: DataFrame, k: int = ARTICLES_PER_REQUEST) -> DataFrame:
    """Keep the ``k`` most relevant articles of each response, with their 1-based rank.

    A response holds at most one feed, so each window partition is bounded by a payload;
    with a literal ``k`` Spark also applies the limit before the shuffle.
    """
    w = Window.partitionBy("response_id").orderBy(*relevance_rank_order())
    return articles.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def lake_articles(articles: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Project validated articles onto the article lake's columns, after those in ``keep``."""
    return articles.select(
        *keep,
        "published_at",
        "title",
        "url",
        "source",
        "source_domain",
        "relevance_score",
        F.col("score").alias("overall_sentiment_score"),
        "overall_sentiment_label",
        "ticker_sentiment",
    )


def load_ready(feed: DataFrame, k: int = ARTICLES_PER_REQUEST, keep: Sequence[str] = ()) -> DataFrame:
    """From feed elements of chosen responses to the rows the article lake receives."""
    kept = valid(with_conversions(feed)).where(in_request_window())
    return lake_articles(top_per_response(kept, k), keep)
