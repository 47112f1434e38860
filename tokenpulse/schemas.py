"""Explicit schemas for every table the library reads or writes. Nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
D = T.DoubleType()

MENTION = T.StructType(
    [
        T.StructField("relevance_score", S),
        T.StructField("ticker", S),
        T.StructField("ticker_sentiment_label", S),
        T.StructField("ticker_sentiment_score", S),
    ]
)
MENTIONS = T.ArrayType(MENTION)

TOPIC = T.StructType([T.StructField("topic", S), T.StructField("relevance_score", S)])
TOPICS = T.ArrayType(TOPIC)

# Landed HTTP responses, one row per response.
LANDING = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("kind", S),
        T.StructField("request_key", S),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", S),
    ]
)

# One article of a news feed, as the provider sends it. Scalars are read as text so that
# a number sent as a quoted string is not lost; the score is converted afterwards.
FEED_ARTICLE = T.StructType(
    [
        T.StructField("title", S),
        T.StructField("url", S),
        T.StructField("time_published", S),
        T.StructField("source", S),
        T.StructField("source_domain", S),
        T.StructField("topics", TOPICS),
        T.StructField("overall_sentiment_score", S),
        T.StructField("overall_sentiment_label", S),
        T.StructField("ticker_sentiment", MENTIONS),
    ]
)

# Numbers are read as text: one quoted number would else turn its whole series NULL.
PAIRS = T.ArrayType(T.ArrayType(S))

CORRUPT = "_corrupt_record"

# What a response body may hold; only the fields of its kind are filled.
BODY = T.StructType(
    [
        T.StructField("feed", T.ArrayType(FEED_ARTICLE)),
        T.StructField("prices", PAIRS),
        T.StructField("market_caps", PAIRS),
        T.StructField("total_volumes", PAIRS),
        T.StructField(CORRUPT, S),
    ]
)

# As much of a body as shows which of its fields are arrays; articles are passed over.
BODY_OUTLINE = T.StructType([T.StructField("feed", T.ArrayType(T.StructType([T.StructField("url", S)]))), *BODY.fields[1:]])

# The same fields as raw JSON text, used to tell an absent field from a mistyped one.
BODY_TEXT = T.StructType(
    [
        T.StructField("feed", S),
        T.StructField("prices", S),
        T.StructField("market_caps", S),
        T.StructField("total_volumes", S),
        T.StructField(CORRUPT, S),
    ]
)

# Lake: articles as loaded.
ARTICLES = T.StructType(
    [
        T.StructField("published_at", T.TimestampType()),
        T.StructField("title", S),
        T.StructField("url", S),
        T.StructField("source", S),
        T.StructField("source_domain", S),
        T.StructField("relevance_score", D),
        T.StructField("overall_sentiment_score", D),
        T.StructField("overall_sentiment_label", S),
        T.StructField("ticker_sentiment", MENTIONS),
    ]
)

# Lake: price ticks.
TICKS = T.StructType(
    [
        T.StructField("date", T.TimestampType()),
        T.StructField("symbol", S),
        T.StructField("price", D),
        T.StructField("volume", D),
        T.StructField("market_cap", D),
    ]
)

# Lake: the token dimension snapshot.
TOKENS = T.StructType(
    [
        T.StructField("coingecko_id", S),
        T.StructField("symbol", S),
        T.StructField("name", S),
    ]
)

COIN_LIST = T.StructType(
    [
        T.StructField("position", T.LongType()),
        T.StructField("id", S),
        T.StructField("symbol", S),
        T.StructField("name", S),
    ]
)

# The coin list as the provider sends it: a JSON array in payload order.
COIN_LIST_JSON = T.ArrayType(
    T.StructType([T.StructField("id", S), T.StructField("symbol", S), T.StructField("name", S)])
)

CURRENCY_LIST = T.StructType(
    [T.StructField("currency_code", S), T.StructField("currency_name", S)]
)

STABLE_PEGS = T.StructType([T.StructField("symbol", S), T.StructField("peg_usd", D)])

# Output: daily closes.
CLOSES = T.StructType(
    [
        T.StructField("collected_at", T.DateType()),
        T.StructField("symbol", S),
        T.StructField("price", D),
        T.StructField("volume", D),
        T.StructField("market_cap", D),
    ]
)

# Output: mention facts.
MENTION_FACTS = T.StructType(
    [
        T.StructField("published_at", T.TimestampType()),
        T.StructField("title", S),
        T.StructField("url", S),
        T.StructField("source", S),
        T.StructField("source_domain", S),
        T.StructField("overall_relevance_score", D),
        T.StructField("overall_sentiment_score", D),
        T.StructField("overall_sentiment_label", S),
        T.StructField("token", S),
        T.StructField("token_name", S),
        T.StructField("token_relevance_score", D),
        T.StructField("token_sentiment_label", S),
        T.StructField("token_sentiment_score", D),
    ]
)

# Daily mergeable sketches of each token's mention scores.
SCORE_SKETCHES = T.StructType(
    [T.StructField("token", S), T.StructField("day", T.DateType()), T.StructField("score_sketch", T.BinaryType())]
)

# Daily mergeable sketches of the distinct article URLs mentioning each token.
MENTION_SKETCHES = T.StructType(
    [
        T.StructField("token", S),
        T.StructField("day", T.DateType()),
        T.StructField("mentions", T.LongType()),
        T.StructField("url_sketch", T.BinaryType()),
    ]
)

# Landed pages of the providers' token lists.
TOKEN_LISTS = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("kind", S),
        T.StructField("page", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", S),
    ]
)

TABLES = {
    "landing": LANDING,
    "news_articles": ARTICLES,
    "market_ticks": TICKS,
    "coin_list": COIN_LIST,
    "currency_list": CURRENCY_LIST,
    "stable_pegs": STABLE_PEGS,
    "peg_ticks": TICKS,
    "daily_landing": LANDING,
    "token_lists": TOKEN_LISTS,
}

# One landed response after triage, without its body.
TRIAGE = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("request_key", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("verdict", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

# What a load counted: its responses, and the rows it extracted and set aside (news only).
LOAD_TOTALS = T.StructType(
    [T.StructField("kind", T.StringType())]
    + [T.StructField(name, T.LongType()) for name in ("responses", "accepted", "extracted", "quarantined")]
)
