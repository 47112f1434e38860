"""Landed provider responses: triage, choice of the response each request uses, decoding.

A landed response is one row of the landing table. A *request* is the tuple
(kind, request_key, start_date, end_date); the same request may land several times
(retries, reruns, late deliveries). Every response is sorted into accepted or rejected
with a reason, and per request the accepted response that landed last is *chosen*.

Bodies are parsed by ``from_json`` with explicit schemas, on the executors, in the same
scan that reads them. Triage output carries no body, so the shuffle that picks the chosen
response per request moves a few small columns per response, never the payloads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tokenpulse.functions.joins import rows_with_ids
from tokenpulse.functions.numbers import decimal_text_to_double
from tokenpulse.functions.sqltext import decimal_sql as _num
from tokenpulse.functions.sqltext import utc_midnight
from tokenpulse.schemas import BODY, BODY_OUTLINE, BODY_TEXT, CORRUPT, FEED_ARTICLE

# Strict JSON: the parser would by default also take single quotes and NaN.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# Marks the end of a body while it is parsed.
END = "end_of_response_body"

REQUEST = ["kind", "request_key", "start_date", "end_date"]

NEWS = "news"
MARKET = "market"
SERIES = ("prices", "market_caps", "total_volumes")

ACCEPTED = "accepted"
REJECTED = "rejected"
HTTP_STATUS = "http_status"
MALFORMED = "malformed"
MISSING_FIELD = "missing_field"


def is_json_value(body: Column) -> Column:
    """True when the text is exactly one complete JSON value of any type.

    The parser ignores what follows a complete value. As the value of an object, a text that
    closes too early breaks the object; as the only element of an array, a text with more
    behind the value breaks the array or gives it more elements.
    """
    wrapped = F.from_json(
        F.concat(F.lit('{"v":'), body, F.lit("}")), "w STRING, _corrupt_record STRING", JSON_OPTIONS
    )
    alone = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "ARRAY<STRING>", JSON_OPTIONS)
    return F.coalesce(
        wrapped.isNotNull() & wrapped[CORRUPT].isNull() & (F.size(alone) == 1), F.lit(False)
    )


def _field_is_array(parsed: Column, clean: Column, body: Column, field: str) -> Column:
    """Whether the body holds the field as a JSON array.

    For a cleanly parsed object the typed field is non-NULL exactly when it is an array.
    Otherwise (rare), look at the field's raw JSON text.
    """
    raw = F.from_json(body, BODY_TEXT, JSON_OPTIONS)[field]
    return F.when(clean, parsed[field].isNotNull()).otherwise(
        F.coalesce(F.ltrim(raw).startswith("["), F.lit(False))
    )


def _once(value: Column) -> Column:
    """A value worked out once a row.

    Exploding an array of one keeps the optimiser from copying an expensive expression into
    every filter and column that reads it.
    """
    return F.explode(F.array(value))


def _with_parsed(landing: DataFrame, schema: T.StructType = BODY) -> DataFrame:
    """Add the parsed body as ``parsed``, and ``whole``: it is one complete JSON object with well-typed fields.

    The body is parsed as the first element of an array that a marker ends. The parser only
    reaches the marker as the second element if the body is exactly one value, so one parse
    tells both what the body holds and that nothing follows it. Other bodies, which are rare,
    are parsed again as they are.
    """
    fields = [f for f in schema if f.name != CORRUPT]
    elements = T.ArrayType(T.StructType([*fields, T.StructField(END, T.BooleanType())]))
    marked = F.from_json(
        F.concat(F.lit('{"response":['), F.col("body"), F.lit(f',{{"{END}":true}}]}}')),
        T.StructType([T.StructField("response", elements), T.StructField(CORRUPT, T.StringType())]),
        JSON_OPTIONS,
    )
    found, first, last = F.col("marked.response"), F.get("marked.response", F.lit(0)), F.get("marked.response", F.lit(1))
    whole = F.col(f"marked.{CORRUPT}").isNull() & (F.size(found) == 2) & first.isNotNull() & last[END]
    values = F.struct(*(first[f.name].alias(f.name) for f in fields), F.lit(None).cast("string").alias(CORRUPT))
    parsed = F.when(F.col("whole"), values).otherwise(F.from_json(F.col("body"), schema, JSON_OPTIONS))
    rows = landing.select("*", _once(marked).alias("marked")).withColumn("whole", F.coalesce(whole, F.lit(False)))
    return rows.select(*landing.columns, "whole", _once(parsed).alias("parsed"))


def series(name: str) -> Column:
    """A parsed market series as pairs of numbers; a value that is no number becomes NULL."""
    return F.transform(F.col(f"parsed.{name}"), lambda p: F.transform(p, decimal_text_to_double)).alias(name)


def with_triage(landing: DataFrame, schema: T.StructType = BODY) -> DataFrame:
    """Add ``verdict`` and ``reason`` to landing rows (body kept, parsed as ``parsed``).

    Reasons, in order: ``http_status`` (status is not 200), ``malformed`` (NULL body or not
    one complete JSON value), ``missing_field`` (news without an array ``feed``; market
    without all of the arrays ``prices``, ``market_caps``, ``total_volumes``).
    """
    parsed = F.col("parsed")
    body = F.col("body")
    clean = parsed.isNotNull() & parsed[CORRUPT].isNull()
    valid = F.col("whole") | (body.isNotNull() & is_json_value(body))
    has_fields = F.when(
        F.col("kind") == NEWS, _field_is_array(parsed, clean, body, "feed")
    ).otherwise(
        _field_is_array(parsed, clean, body, "prices")
        & _field_is_array(parsed, clean, body, "market_caps")
        & _field_is_array(parsed, clean, body, "total_volumes")
    )
    reason = (
        F.when(F.col("status").isNull() | (F.col("status") != 200), F.lit(HTTP_STATUS))
        .when(~valid, F.lit(MALFORMED))
        .when(~has_fields, F.lit(MISSING_FIELD))
    )
    return (
        _with_parsed(landing, schema)
        .withColumn("reason", reason)
        .withColumn("verdict", F.when(F.col("reason").isNull(), ACCEPTED).otherwise(REJECTED))
        .drop("whole")
    )


def triage(landing: DataFrame) -> DataFrame:
    """One row per landing row without its body: ids, request, fetched_at, verdict, reason."""
    return with_triage(landing, BODY_OUTLINE).select(
        "response_id", *REQUEST, "fetched_at", "status", "verdict", "reason"
    )


def _winner_order() -> list[Column]:
    return [F.col("fetched_at").desc(), F.col("response_id").desc()]


def triage_with_choice(landing: DataFrame) -> DataFrame:
    """``triage`` plus ``chosen``: whether the response is the one its request uses.

    ``chosen`` is true for the accepted response of a request with the latest fetched_at,
    ties to the highest response_id. NULL request keys compare equal. The window partition
    is one request's landings, a handful of small rows without bodies.
    """
    t = triage(landing)
    accepted = F.col("verdict") == ACCEPTED
    w = Window.partitionBy(*REQUEST, "verdict").orderBy(*_winner_order())
    return t.withColumn("chosen", accepted & (F.row_number().over(w) == 1))


def triage_responses(landing: DataFrame) -> DataFrame:
    """Every landed response with its verdict, reason and whether its request uses it."""
    return triage_with_choice(landing).select("response_id", "kind", "verdict", "reason", "chosen")


def latest_good_responses(landing: DataFrame) -> DataFrame:
    """Per request with an accepted response: the chosen response and the landing count.

    A single aggregate per request (partially combined before the shuffle): the maximum of
    (fetched_at, response_id) over accepted rows picks the winner.
    """
    t = triage(landing)
    accepted = F.col("verdict") == ACCEPTED
    best = F.max(F.when(accepted, F.struct("fetched_at", "response_id")))
    agg = t.groupBy(*REQUEST).agg(best.alias("best"), F.count(F.lit(1)).alias("landings"))
    return agg.where(F.col("best").isNotNull()).select(
        *REQUEST,
        F.col("best.response_id").alias("response_id"),
        F.col("best.fetched_at").alias("fetched_at"),
        "landings",
    )


def accepted_responses(landing: DataFrame, kind: str) -> DataFrame:
    """Accepted landing rows of one kind, with the parsed body."""
    return with_triage(landing.where(F.col("kind") == kind)).where(
        F.col("verdict") == ACCEPTED
    )


def chosen_responses(landing: DataFrame, kind: str, chosen_ids: DataFrame) -> DataFrame:
    """Accepted landing rows of one kind that their request uses, with the parsed body.

    ``chosen_ids`` is the response_id column of ``latest_good_responses``; it joins before
    the body is parsed so that superseded payloads are never decoded twice.
    """
    return _with_parsed(rows_with_ids(landing.where(F.col("kind") == kind), chosen_ids, "response_id")).drop("whole")


def feed_articles(responses: DataFrame) -> DataFrame:
    """One row per element of ``feed`` of parsed news responses, with its 0-based position.

    Columns: response metadata, ``position`` and the provider's fields. The score stays as
    sent (``score_text``) next to its numeric reading.
    """
    exploded = responses.select(
        "response_id",
        *REQUEST,
        "fetched_at",
        F.posexplode("parsed.feed").alias("position", "a"),
    )
    fields = [f.name for f in FEED_ARTICLE.fields]
    return exploded.select(
        "response_id",
        *REQUEST,
        "fetched_at",
        F.col("position").cast("int").alias("position"),
        *[F.col(f"a.{name}").alias(name) for name in fields],
    )


def read_news(landing: DataFrame) -> DataFrame:
    """Every accepted news response decoded to one row per article, before validation."""
    articles = feed_articles(accepted_responses(landing, NEWS))
    return articles.select(
        "response_id",
        "position",
        "title",
        "url",
        "time_published",
        "source",
        "source_domain",
        decimal_text_to_double(F.col("overall_sentiment_score")).alias("overall_sentiment_score"),
        "overall_sentiment_label",
        "topics",
        "ticker_sentiment",
    )


def read_market(landing: DataFrame) -> DataFrame:
    """Every accepted market response as one row with its three series of pairs."""
    return accepted_responses(landing, MARKET).select(
        "response_id",
        F.col("request_key").alias("coin_id"),
        "start_date",
        "end_date",
        "fetched_at",
        *[series(s) for s in SERIES],
    )


# Reference SQL (DuckDB, over the input tables) stating what the functions return.

def _is_array(path: str) -> str:
    return f"coalesce(json_type(body, '{path}') = 'ARRAY', false)"


TRIAGE_CTE = f"""
triage_base AS (
    SELECT response_id, kind, request_key, start_date, end_date, fetched_at, status, body,
           CASE
               WHEN status IS NULL OR status <> 200 THEN 'http_status'
               WHEN body IS NULL OR NOT json_valid(body) THEN 'malformed'
               WHEN kind = 'news' AND NOT {_is_array('$.feed')} THEN 'missing_field'
               WHEN kind <> 'news' AND NOT ({_is_array('$.prices')} AND {_is_array('$.market_caps')}
                                            AND {_is_array('$.total_volumes')}) THEN 'missing_field'
           END AS reason
    FROM landing
),
triage AS (
    SELECT *, reason IS NULL AND row_number() OVER (
               PARTITION BY kind, request_key, start_date, end_date, reason IS NULL
               ORDER BY fetched_at DESC, response_id DESC) = 1 AS chosen
    FROM triage_base
),
chosen AS (SELECT * FROM triage WHERE chosen)
"""

TRIAGE_RESPONSES_SQL = f"""
WITH {TRIAGE_CTE}
SELECT response_id, kind, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS verdict,
       reason, chosen
FROM triage
"""

LATEST_GOOD_RESPONSES_SQL = f"""
WITH {TRIAGE_CTE},
landings AS (
    SELECT kind, request_key, start_date, end_date, count(*) AS landings
    FROM landing GROUP BY 1, 2, 3, 4
)
SELECT c.kind, c.request_key, c.start_date, c.end_date, c.response_id, c.fetched_at, l.landings
FROM chosen c JOIN landings l
  ON l.kind = c.kind AND l.request_key IS NOT DISTINCT FROM c.request_key
 AND l.start_date = c.start_date AND l.end_date = c.end_date
"""

TICKER_STRUCT = (
    '[{"relevance_score":"VARCHAR","ticker":"VARCHAR",'
    '"ticker_sentiment_label":"VARCHAR","ticker_sentiment_score":"VARCHAR"}]'
)


def _feed_cte(source: str) -> str:
    """Feed elements of the responses in ``source`` (a CTE with body and request columns)."""
    return f"""
feed_raw AS (
    SELECT response_id, kind, request_key, start_date, end_date, fetched_at,
           unnest(json_extract(body, '$.feed[*]')) AS a,
           CAST(unnest(range(CAST(json_array_length(body, '$.feed') AS BIGINT))) AS INTEGER) AS position
    FROM {source} WHERE kind = 'news'
),
feed AS (
    SELECT response_id, position, start_date, end_date,
           json_extract_string(a, '$.title') AS title,
           json_extract_string(a, '$.url') AS url,
           json_extract_string(a, '$.time_published') AS time_published,
           json_extract_string(a, '$.source') AS source,
           json_extract_string(a, '$.source_domain') AS source_domain,
           json_extract_string(a, '$.overall_sentiment_score') AS score_text,
           {_num("json_extract_string(a, '$.overall_sentiment_score')")} AS overall_sentiment_score,
           json_extract_string(a, '$.overall_sentiment_label') AS overall_sentiment_label,
           {_num("json_extract_string(list_filter(json_extract(a, '$.topics[*]'), lambda t: json_extract_string(t, '$.topic') = 'Blockchain')[1], '$.relevance_score')")} AS relevance_score,
           coalesce(len(list_filter(json_extract(a, '$.topics[*]'), lambda t: json_extract_string(t, '$.topic') = 'Blockchain')) > 0, false) AS has_topic,
           from_json(json_extract(a, '$.ticker_sentiment'), '{TICKER_STRUCT}') AS ticker_sentiment,
           try_strptime(json_extract_string(a, '$.time_published'), '%Y%m%dT%H%M%S') AS published_naive
    FROM feed_raw
),
converted AS (
    SELECT *,
           CASE WHEN regexp_full_match(time_published, '[0-9]{{8}}T[0-9]{{6}}')
                THEN timezone('UTC', published_naive) END AS published_at
    FROM feed
)
"""


TOPIC_RELEVANCE_SQL = f"""
WITH {TRIAGE_CTE}, accepted AS (SELECT * FROM triage WHERE reason IS NULL), {_feed_cte('accepted')}
SELECT response_id, position, relevance_score, has_topic FROM feed
"""

QUARANTINE_ARTICLES_SQL = f"""
WITH {TRIAGE_CTE}, {_feed_cte('chosen')}
SELECT response_id, position,
       CASE WHEN published_at IS NULL THEN 'time_published' ELSE 'overall_sentiment_score' END AS field,
       CASE WHEN published_at IS NULL THEN time_published ELSE score_text END AS raw_value,
       'bad_value' AS reason
FROM converted WHERE published_at IS NULL OR overall_sentiment_score IS NULL
"""

NEWS_WINDOW_VIOLATIONS_SQL = f"""
WITH {TRIAGE_CTE}, {_feed_cte('chosen')}
SELECT response_id, position, published_at, start_date,
       CAST(datediff('day', start_date, CAST(timezone('UTC', published_at) AS DATE)) AS INTEGER) AS days_off
FROM converted
WHERE published_at IS NOT NULL
  AND (published_at < {utc_midnight('start_date')} OR published_at >= {utc_midnight('end_date')})
"""

TOP_ARTICLES_CTE = f"""
{_feed_cte('chosen')},
ranked AS (
    SELECT *, CAST(row_number() OVER (
               PARTITION BY response_id
               ORDER BY relevance_score DESC NULLS LAST, published_at ASC, url ASC NULLS LAST, position ASC
           ) AS INTEGER) AS rank
    FROM converted
    WHERE published_at IS NOT NULL AND overall_sentiment_score IS NOT NULL
      AND published_at >= {utc_midnight('start_date')} AND published_at < {utc_midnight('end_date')}
),
loaded AS (
    SELECT published_at, title, url, source, source_domain, relevance_score,
           overall_sentiment_score, overall_sentiment_label, ticker_sentiment
    FROM ranked WHERE rank <= 200
)
"""

TOP_ARTICLES_PER_REQUEST_SQL = f"""
WITH {TRIAGE_CTE}, {TOP_ARTICLES_CTE}
SELECT response_id, position, rank, published_at, url, relevance_score FROM ranked WHERE rank <= 200
"""

LOAD_NEWS_SQL = f"WITH {TRIAGE_CTE}, {TOP_ARTICLES_CTE} SELECT * FROM loaded"


def _series_cte(source: str) -> str:
    parts = []
    for series, value in (("prices", "price"), ("market_caps", "market_cap"), ("total_volumes", "volume")):
        parts.append(
            f"""
{series}_pairs AS (
    SELECT response_id, '{series}' AS series,
           CAST(CAST(json_extract(p, '$[0]') AS DOUBLE) AS BIGINT) AS epoch_ms,
           CAST(json_extract(p, '$[1]') AS DOUBLE) AS value
    FROM (SELECT response_id, unnest(json_extract(body, '$.{series}[*]')) AS p
          FROM {source} WHERE kind = 'market')
)"""
        )
    parts.append(
        """
pairs AS (
    SELECT response_id, series, epoch_ms, to_timestamp(floor(epoch_ms / 1000)) AS tick, value
    FROM (SELECT * FROM prices_pairs UNION ALL SELECT * FROM market_caps_pairs
          UNION ALL SELECT * FROM total_volumes_pairs)
),
aligned AS (
    SELECT p.response_id, p.tick AS date, p.value AS price, c.value AS market_cap, v.value AS volume
    FROM pairs p
    JOIN pairs c ON c.response_id = p.response_id AND c.tick = p.tick AND c.series = 'market_caps'
    JOIN pairs v ON v.response_id = p.response_id AND v.tick = p.tick AND v.series = 'total_volumes'
    WHERE p.series = 'prices'
)"""
    )
    return ",".join(parts)


SERIES_ROWS_SQL = f"""
WITH {TRIAGE_CTE}, {_series_cte('chosen')}
SELECT response_id, series, epoch_ms, tick, value FROM pairs
"""

ALIGN_SERIES_SQL = f"""
WITH {TRIAGE_CTE}, {_series_cte('chosen')}
SELECT a.response_id, c.request_key AS coin_id, a.date, a.price, a.market_cap, a.volume
FROM aligned a JOIN chosen c USING (response_id)
"""

ALIGNMENT_LOSS_SQL = f"""
WITH {TRIAGE_CTE}, {_series_cte('chosen')},
counts AS (
    SELECT response_id,
           count(*) FILTER (WHERE series = 'prices') AS price_pairs,
           count(*) FILTER (WHERE series = 'market_caps') AS cap_pairs,
           count(*) FILTER (WHERE series = 'total_volumes') AS volume_pairs
    FROM pairs GROUP BY 1
),
aligned_counts AS (SELECT response_id, count(*) AS aligned_rows FROM aligned GROUP BY 1),
seconds AS (
    SELECT response_id, tick,
           bool_or(series = 'prices') AS p, bool_or(series = 'market_caps') AS c,
           bool_or(series = 'total_volumes') AS v
    FROM pairs GROUP BY 1, 2
),
lost AS (
    SELECT response_id, count(*) FILTER (WHERE tick IS NOT NULL AND p AND NOT (c AND v)) AS lost_seconds
    FROM seconds GROUP BY 1
)
SELECT ch.response_id, ch.request_key AS coin_id,
       coalesce(n.price_pairs, 0) AS price_pairs, coalesce(n.cap_pairs, 0) AS cap_pairs,
       coalesce(n.volume_pairs, 0) AS volume_pairs, coalesce(a.aligned_rows, 0) AS aligned_rows,
       coalesce(l.lost_seconds, 0) AS lost_seconds
FROM chosen ch
LEFT JOIN counts n USING (response_id)
LEFT JOIN aligned_counts a USING (response_id)
LEFT JOIN lost l USING (response_id)
WHERE ch.kind = 'market'
"""

EXTRACTION_AUDIT_SQL = f"""
WITH {TRIAGE_CTE}, {_series_cte('chosen')},
market_counts AS (SELECT response_id, count(*) AS n FROM aligned GROUP BY 1),
news_counts AS (
    SELECT response_id, json_array_length(body, '$.feed') AS n FROM chosen WHERE kind = 'news'
)
SELECT c.response_id, c.kind, c.request_key, c.start_date, c.end_date, c.fetched_at,
       CAST(coalesce(m.n, nc.n, 0) AS BIGINT) AS rows_extracted
FROM chosen c
LEFT JOIN market_counts m USING (response_id)
LEFT JOIN news_counts nc USING (response_id)
"""
