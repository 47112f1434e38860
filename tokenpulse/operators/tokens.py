"""The token dimension: coins that both providers know.

The market provider's coin list is ordered; the first coin per symbol *as sent* wins,
before symbols are upper-cased, so ``orbx`` and ``ORBX`` are different symbols there and
both may survive into the dimension. Currency codes are de-duplicated as sent too. All
inputs are provider lists (thousands of rows), so the joins broadcast them after a check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenpulse.functions.joins import bounded_broadcast


def first_per_symbol(coins: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per symbol as sent (exact text): the coin with the lowest position.

    ``by`` names columns that tell several lists apart; each list is then treated on its own.

    ``min_by`` is an aggregate, so it combines within each input partition before the
    shuffle; ``dropDuplicates`` would keep an arbitrary row.
    """
    first = F.min_by(F.struct("position", "id", "name"), F.col("position"))
    return (
        coins.where(F.col("symbol").isNotNull())
        .groupBy(*by, "symbol")
        .agg(first.alias("c"))
        .select(*by, "symbol", "c.position", "c.id", "c.name")
    )


def distinct_codes(currencies: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct non-NULL codes as sent (of each list), with their full-Unicode upper-cased form."""
    return (
        currencies.where(F.col("currency_code").isNotNull())
        .select(*by, F.col("currency_code").alias("code"))
        .distinct()
        .select(*by, "code", F.upper("code").alias("symbol"))
    )


def token_candidates(
    coins: DataFrame, currencies: DataFrame, normalize_first: bool = False, by: Sequence[str] = ()
) -> DataFrame:
    """Dimension rows with the coin's list position kept (coingecko_id, symbol, name, position).

    With ``normalize_first`` symbols are upper-cased before the first-per-symbol choice, so
    each upper-case symbol names one coin. ``by`` names columns that tell several lists apart.
    """
    if normalize_first:
        coins = coins.withColumn("symbol", F.upper("symbol"))
    kept = first_per_symbol(coins, by).select(
        *by,
        F.col("id").alias("coingecko_id"),
        F.upper("symbol").alias("symbol"),
        "name",
        "position",
    )
    codes = bounded_broadcast(distinct_codes(currencies, by).select(*by, "symbol"))
    return kept.join(codes, [*by, "symbol"], "inner").select(*by, "coingecko_id", "symbol", "name", "position")


def token_dimension(coins: DataFrame, currencies: DataFrame, normalize_first: bool = False) -> DataFrame:
    """Coins of the coin list whose symbol the currency list knows.

    One row per pair of kept coin and kept code equal after upper-casing: a coin appears
    twice when two codes differ only in case. Columns: coingecko_id, symbol, name.
    """
    return token_candidates(coins, currencies, normalize_first).select(
        "coingecko_id", "symbol", "name"
    )


def price_coins(candidates: DataFrame) -> DataFrame:
    """Per upper-case symbol, the one coin whose prices are kept: the highest list position.

    Input is ``token_candidates``. Output: coingecko_id, symbol.
    """
    last = F.max_by(F.col("coingecko_id"), F.col("position"))
    return candidates.groupBy("symbol").agg(last.alias("coingecko_id")).select(
        "coingecko_id", "symbol"
    )


def symbol_conflicts(candidates: DataFrame) -> DataFrame:
    """Upper-case symbols that more than one coin of the dimension carries."""
    return (
        candidates.groupBy("symbol")
        .agg(
            F.count_distinct("coingecko_id").alias("coins"),
            F.count(F.lit(1)).alias("rows"),
            F.max_by("coingecko_id", "position").alias("price_coin"),
        )
        .where(F.col("coins") > 1)
    )


# Reference SQL (DuckDB, over the input tables) stating what the operators return.

# CTEs: first coin per symbol as sent, distinct codes, dimension rows with positions.
TOKENS_CTE = """
first_coins AS (
    SELECT symbol, position, id, name FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY position) AS rn
        FROM coin_list WHERE symbol IS NOT NULL
    ) WHERE rn = 1
),
codes AS (
    SELECT DISTINCT currency_code AS code, upper(currency_code) AS symbol
    FROM currency_list WHERE currency_code IS NOT NULL
),
token_candidates AS (
    SELECT f.id AS coingecko_id, upper(f.symbol) AS symbol, f.name, f.position
    FROM first_coins f JOIN codes c ON upper(f.symbol) = c.symbol
),
tokens AS (SELECT coingecko_id, symbol, name FROM token_candidates)
"""

FIRST_PER_SYMBOL_SQL = f"WITH {TOKENS_CTE} SELECT symbol, position, id, name FROM first_coins"

DISTINCT_CODES_SQL = f"WITH {TOKENS_CTE} SELECT code, symbol FROM codes"

TOKEN_DIMENSION_SQL = f"WITH {TOKENS_CTE} SELECT coingecko_id, symbol, name FROM tokens"

SYMBOL_CONFLICTS_SQL = f"""
WITH {TOKENS_CTE}
SELECT symbol, count(DISTINCT coingecko_id) AS coins, count(*) AS rows,
       arg_max(coingecko_id, position) AS price_coin
FROM token_candidates GROUP BY symbol HAVING count(DISTINCT coingecko_id) > 1
"""
