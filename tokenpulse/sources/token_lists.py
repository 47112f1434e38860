"""Both providers' token lists as they land: page by page, week after week.

A *page* is the pair (kind, page). The market provider sends coins as a JSON array, the news
provider currencies as CSV. The newest good response of each page makes up the current list,
so a page whose fetch failed keeps its last good state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenpulse.functions.joins import bounded_broadcast
from tokenpulse.schemas import COIN_LIST_JSON
from tokenpulse.sources.landing import ACCEPTED, HTTP_STATUS, MALFORMED, REJECTED, is_json_value

COINS = "coins"
CURRENCIES = "currencies"

CURRENCIES_HEADER = "currency code,currency name"
# One CSV field: quoted, with doubled quotes inside, or plain.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,\r\n]*+)'
# One CSV record, whose first field is the group.
_RECORD = rf"(?!\z)({_FIELD})(?:,{_FIELD})*+(?:\r?\n|\z)"


def triage_lists(lists: DataFrame) -> DataFrame:
    """Every list response without its body, with ``verdict`` and ``reason``.

    Reasons: ``http_status`` (status is not 200), ``malformed`` (coins that are not one
    complete JSON array, currencies without their header line).
    """
    body = F.col("body")
    coins = is_json_value(body) & body.rlike(r"\A\s*\[")
    currencies = body.rlike(rf"\A{CURRENCIES_HEADER}(\r?\n|\z)")
    readable = F.coalesce(F.when(F.col("kind") == COINS, coins).otherwise(currencies), F.lit(False))
    reason = F.when(F.col("status") != 200, HTTP_STATUS).when(~readable, MALFORMED)
    return lists.select("response_id", "kind", "page", "fetched_at", "status", reason.alias("reason")).select(
        "*", F.when(F.col("reason").isNull(), ACCEPTED).otherwise(REJECTED).alias("verdict")
    )


def newest_per_page(triaged: DataFrame, *by: str) -> DataFrame:
    """The good response of each page that landed last, optionally within each value of ``by``."""
    good = triaged.where(F.col("verdict") == ACCEPTED)
    newest = F.max(F.struct("fetched_at", "response_id")).alias("newest")
    return good.groupBy("kind", "page", *by).agg(newest).select("kind", "page", *by, "newest.response_id")


def used_responses(lists: DataFrame, used: DataFrame) -> DataFrame:
    """Bodies of the responses in ``used`` (response_id and any columns to attach to them)."""
    return lists.select("response_id", "kind", "page", "body").join(
        bounded_broadcast(used.drop("kind", "page")), "response_id"
    )


def coins(responses: DataFrame, *keep: str) -> DataFrame:
    """Coins of the market provider's responses: position, id, symbol, name and ``keep``.

    Positions follow the pages, then the places within them. An element that is no object gives
    a coin of NULLs.
    """
    elements = F.posexplode(F.from_json("body", "ARRAY<STRING>")).alias("place", "element")
    element = F.get(F.from_json(F.concat(F.lit("["), "element", F.lit("]")), COIN_LIST_JSON), 0)
    return (
        responses.where(F.col("kind") == COINS)
        .select("page", *keep, elements)
        .select(*keep, (F.shiftleft("page", 32) + F.col("place")).alias("position"), element.alias("coin"))
        .select(*keep, "position", "coin.id", "coin.symbol", "coin.name")
    )


def _unquoted(field: Column) -> Column:
    inner = F.replace(F.expr("substring(code, 2, length(code) - 2)"), F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"') & field.endswith('"') & (F.length(field) > 1), inner).otherwise(field)


def currencies(responses: DataFrame, *keep: str) -> DataFrame:
    """Codes of the news provider's responses: currency_code (NULL when empty) and ``keep``."""
    records = F.regexp_extract_all("body", F.lit(_RECORD), F.lit(1))
    return (
        responses.where(F.col("kind") == CURRENCIES)
        .select(*keep, F.explode(F.slice(records, 2, F.greatest(F.size(records) - 1, F.lit(0)))).alias("code"))
        .select(*keep, F.nullif(_unquoted(F.col("code")), F.lit("")).alias("currency_code"))
    )


# Reference SQL (DuckDB, over the input tables): good list responses, and the tokens that each
# snapshot's pages give. ``pages`` must have snapshot, kind, page and response_id.
GOOD_LISTS_CTE = f"""
good_lists AS (
    SELECT *, CAST(timezone('UTC', fetched_at) AS DATE) AS day FROM token_lists
    WHERE status = 200 AND CASE kind
        WHEN 'coins' THEN json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'ARRAY'
        ELSE split_part(replace(body, chr(13), ''), chr(10), 1) = '{CURRENCIES_HEADER}' END
)
"""

SNAPSHOT_TOKENS_CTE = """
listed AS (SELECT p.snapshot, p.kind, p.page, l.body FROM pages p JOIN token_lists l USING (response_id)),
listed_coins AS (
    SELECT snapshot, page, i, json_extract_string(body, '$[' || i || '].id') AS id,
           json_extract_string(body, '$[' || i || '].symbol') AS symbol,
           json_extract_string(body, '$[' || i || '].name') AS name
    FROM (SELECT *, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS i FROM listed WHERE kind = 'coins')
),
listed_codes AS (
    SELECT DISTINCT snapshot, trim(split_part(line, ',', 1), '"') AS code
    FROM (SELECT snapshot, unnest(split(replace(body, chr(13), ''), chr(10))[2:]) AS line
          FROM listed WHERE kind = 'currencies')
    WHERE split_part(line, ',', 1) <> ''
),
snapshot_tokens AS (
    SELECT c.snapshot, c.id AS coingecko_id, upper(c.symbol) AS symbol, c.name
    FROM (SELECT * FROM listed_coins WHERE symbol IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY snapshot, symbol ORDER BY page, i) = 1) c
    JOIN listed_codes k ON k.snapshot = c.snapshot AND upper(k.code) = upper(c.symbol)
)
"""

LOAD_TOKENS_SQL = f"""
WITH {GOOD_LISTS_CTE},
pages AS (
    SELECT 0 AS snapshot, kind, page, response_id FROM good_lists
    QUALIFY row_number() OVER (PARTITION BY kind, page ORDER BY fetched_at DESC, response_id DESC) = 1
),
{SNAPSHOT_TOKENS_CTE}
SELECT coingecko_id, symbol, name FROM snapshot_tokens
"""
