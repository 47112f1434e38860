"""Market data: series pairs, alignment into ticks, symbol stamping and daily closes.

A market response holds three series of [epoch ms, value] pairs. Pairs become rows stamped
with their UTC second (truncated); the three series are joined on that second *within one
response*. Because the response id is part of the join key, the join partitions by
response, never by symbol, so a hot token spreads over its many responses.

Daily closes use an aggregate rather than a window: ``max`` of a struct ordered as
(date, price, volume, market_cap) picks the last tick of a day with the tie-breaks
built in, and it combines partially before the shuffle, so a hot symbol-day costs one
row per input partition in the exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokenpulse.functions.joins import bounded_broadcast
from tokenpulse.functions.sqltext import utc_day
from tokenpulse.functions.time import day_of, epoch_ms_to_second, midnight, month_of

SERIES = {"prices": "price", "market_caps": "market_cap", "total_volumes": "volume"}


def series_rows(responses: DataFrame) -> DataFrame:
    """One row per [epoch ms, value] pair of the three series of each response.

    ``responses`` has ``response_id`` and the array columns ``prices``, ``market_caps``
    and ``total_volumes``. Columns: response_id, series, epoch_ms, tick, value.
    """
    stacked = responses.select(
        "response_id",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("series"), F.col(name).alias("pairs"))
                    for name in SERIES
                ]
            )
        ).alias("s"),
    )
    pairs = stacked.select("response_id", "s.series", F.explode("s.pairs").alias("pair"))
    epoch = F.get(F.col("pair"), 0).cast("bigint")
    return pairs.select(
        "response_id",
        "series",
        epoch.alias("epoch_ms"),
        epoch_ms_to_second(epoch).alias("tick"),
        F.get(F.col("pair"), 1).alias("value"),
    )


def align_series(responses: DataFrame) -> DataFrame:
    """Align price, market cap and volume of each response on the truncated second.

    A second missing from any series gives no row; n, m and k pairs in one second give
    n*m*k rows, as inner joins of the three series on (response, second) would. Columns:
    response_id, date, price, market_cap, volume, plus any of ``coin_id``, ``start_date``,
    ``end_date``, ``fetched_at`` present on the input.

    Each response is decoded once: its three series are exploded in one pass, grouped by
    (response, second), and the combinations of one second are expanded from the group's
    three value lists (each value wrapped in a struct so that a NULL value is kept). The
    exchange is keyed by response and second, so a hot token spreads over its many
    responses and seconds, and a group holds the pairs of one second of one response.
    """
    meta = [c for c in ("coin_id", "start_date", "end_date", "fetched_at") if c in responses.columns]
    stacked = responses.select(
        "response_id",
        *meta,
        F.explode(
            F.array(
                *[F.struct(F.lit(name).alias("series"), F.col(name).alias("pairs")) for name in SERIES]
            )
        ).alias("s"),
    )
    pairs = stacked.select("response_id", *meta, "s.series", F.explode("s.pairs").alias("pair"))
    ticks = pairs.select(
        "response_id",
        *meta,
        "series",
        epoch_ms_to_second(F.get(F.col("pair"), 0).cast("bigint")).alias("date"),
        F.get(F.col("pair"), 1).alias("value"),
    ).where(F.col("date").isNotNull())

    def values(name: str) -> Column:
        return F.collect_list(F.when(F.col("series") == name, F.struct(F.col("value").alias("v"))))

    keys = ["response_id", *meta, "date"]
    grouped = ticks.groupBy(*keys).agg(*[values(name).alias(name) for name in SERIES])
    aligned = (
        grouped.select(*keys, F.explode("prices").alias("p"), "market_caps", "total_volumes")
        .select(*keys, "p", F.explode("market_caps").alias("c"), "total_volumes")
        .select(*keys, "p", "c", F.explode("total_volumes").alias("t"))
    )
    return aligned.select(
        "response_id",
        *meta,
        "date",
        F.col("p.v").alias("price"),
        F.col("c.v").alias("market_cap"),
        F.col("t.v").alias("volume"),
    )


def alignment_loss(responses: DataFrame) -> DataFrame:
    """Per response: pair counts per series, aligned rows and seconds lost in alignment.

    One decode and one pass: the three series are exploded together (an empty series keeps
    one placeholder row, with no position, so every response appears), counted per
    (response, second), then summed per response. ``aligned_rows`` is the product of the
    three counts summed over the seconds, the row count ``align_series`` gives;
    ``lost_seconds`` counts seconds with a price but without a market cap or volume.
    """
    stacked = responses.select(
        "response_id",
        "coin_id",
        F.explode(
            F.array(
                *[F.struct(F.lit(name).alias("series"), F.col(name).alias("pairs")) for name in SERIES]
            )
        ).alias("s"),
    )
    rows = stacked.select(
        "response_id", "coin_id", "s.series", F.posexplode_outer("s.pairs").alias("pos", "pair")
    )
    tick = epoch_ms_to_second(F.get(F.col("pair"), 0).cast("bigint"))
    is_pair = F.col("pos").isNotNull()
    per_second = rows.groupBy("response_id", "coin_id", tick.alias("tick")).agg(
        *[F.count(F.when(is_pair & (F.col("series") == s), 1)).alias(s) for s in SERIES]
    )
    second = F.col("tick").isNotNull()
    p, c, v = F.col("prices"), F.col("market_caps"), F.col("total_volumes")
    per_response = per_second.groupBy("response_id", "coin_id").agg(
        F.sum(p).alias("price_pairs"),
        F.sum(c).alias("cap_pairs"),
        F.sum(v).alias("volume_pairs"),
        F.sum(F.when(second, p * c * v)).alias("aligned_rows"),
        F.count(F.when(second & (p > 0) & ((c == 0) | (v == 0)), 1)).alias("lost_seconds"),
    )
    return per_response.select(
        "response_id",
        "coin_id",
        *[F.col(name).cast("bigint").alias(name) for name in ("price_pairs", "cap_pairs", "volume_pairs")],
        F.coalesce("aligned_rows", F.lit(0)).cast("bigint").alias("aligned_rows"),
        F.col("lost_seconds").cast("bigint").alias("lost_seconds"),
    )


def stamp_symbols(aligned: DataFrame, coins: DataFrame) -> DataFrame:
    """Attach the token symbol by coin id (``coins``: coingecko_id, symbol; broadcast)."""
    m = bounded_broadcast(coins.select(F.col("coingecko_id").alias("coin_id"), "symbol"))
    return aligned.join(m, "coin_id", "inner")


def in_range(col: Column | None = None) -> Column:
    """Tick inside [start_date, end_date) of its request, UTC midnights."""
    col = F.col("date") if col is None else col
    return (col >= midnight(F.col("start_date"))) & (col < midnight(F.col("end_date")))


def last_landed_per_key(ticks: DataFrame) -> DataFrame:
    """Where responses overlap, keep per (symbol, second) only the response landed last.

    All rows of the winning response stay (a second may hold several aligned rows).
    A (symbol, second) group holds the rows of a handful of responses at most.
    """
    landed = F.struct("fetched_at", "response_id")
    w = Window.partitionBy("symbol", "date")
    return ticks.withColumn("_last", F.max(landed).over(w)).where(landed == F.col("_last")).drop(
        "_last"
    )


def lake_ticks(ticks: DataFrame) -> DataFrame:
    return ticks.select("date", "symbol", "price", "volume", "market_cap")


def close_order() -> Column:
    """The ordering that picks a day's close: latest second, then highest price, volume and
    market cap, NULLs losing each comparison (Spark orders NULL below every value)."""
    return F.struct("date", "price", "volume", "market_cap")


def daily_prices(ticks: DataFrame) -> DataFrame:
    """Daily close per symbol (exact text) and UTC day: all values from the chosen tick."""
    closes = ticks.groupBy("symbol", day_of(F.col("date")).alias("collected_at")).agg(
        F.max(close_order()).alias("c")
    )
    return closes.select(
        "collected_at",
        "symbol",
        F.col("c.price").alias("price"),
        F.col("c.volume").alias("volume"),
        F.col("c.market_cap").alias("market_cap"),
    )


def ohlc_parts(ticks: DataFrame) -> DataFrame:
    """Partial candles per (symbol, UTC day) of some ticks with a price.

    Columns: symbol, day, o (earliest (date, price)), c (latest (date, price)), high, low,
    ticks. Every field combines with min, max or sum, so candles of disjoint tick sets merge
    into the candle of their union in any order (see ``combine_ohlc``); ties within a second
    open at the lowest price and close at the highest.
    """
    priced = ticks.where(F.col("price").isNotNull())
    return priced.groupBy("symbol", day_of(F.col("date")).alias("day")).agg(
        F.min(F.struct("date", "price")).alias("o"),
        F.max(F.struct("date", "price")).alias("c"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.count(F.lit(1)).alias("ticks"),
    )


def combine_ohlc(parts: DataFrame) -> DataFrame:
    """Merge partial candles of the same (symbol, day) into one."""
    return parts.groupBy("symbol", "day").agg(
        F.min("o").alias("o"),
        F.max("c").alias("c"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.sum("ticks").alias("ticks"),
    )


def ohlc_columns(parts: DataFrame) -> DataFrame:
    """Public candle columns: day, symbol, open, high, low, close, ticks."""
    return parts.select(
        "day",
        "symbol",
        F.col("o.price").alias("open"),
        "high",
        "low",
        F.col("c.price").alias("close"),
        F.col("ticks").cast("bigint").alias("ticks"),
    )


def daily_ohlc(ticks: DataFrame) -> DataFrame:
    """Daily open, high, low, close and tick count over ticks with a price.

    One aggregate with partial combining before the shuffle, so a hot symbol-day sends one
    row per input partition through the exchange.
    """
    return ohlc_columns(ohlc_parts(ticks))


def days_away(col: str, days: int) -> Column:
    """``col`` of the same symbol's row exactly ``days`` calendar days away (negative: earlier).

    NULL when that day has no row. The frame is a range of exactly one day number over the
    symbol's rows ordered by day, so a gap gives NULL instead of the nearest row. The input
    has one row per (symbol, collected_at): a symbol's partition holds at most one row per
    calendar day, whatever the number of ticks behind it, and every offset taken from the
    same rows is computed in one pass, without joining the rows to themselves (which would
    compute them twice).
    """
    w = (
        Window.partitionBy("symbol")
        .orderBy(F.unix_date(F.col("collected_at")))
        .rangeBetween(days, days)
    )
    return F.first(col).over(w)


def price_change(later: Column, earlier: Column) -> Column:
    """later / earlier - 1; NULL when either is NULL or ``earlier`` is 0."""
    return F.when(earlier != 0, F.try_divide(later, earlier) - F.lit(1.0))


def with_daily_return(closes: DataFrame) -> DataFrame:
    """Add ``daily_return``: price over the previous calendar day's close, minus 1.

    NULL when that day has no close, either price is NULL or the previous price is 0.
    """
    return closes.withColumn(
        "daily_return", price_change(F.col("price"), days_away("price", -1))
    )


def forward_return_column(days: int) -> Column:
    """The close ``days`` calendar days later over this close, minus 1 (see ``days_away``)."""
    return price_change(days_away("price", days), F.col("price"))


def forward_return(closes: DataFrame, days: int, name: str) -> DataFrame:
    """(symbol, collected_at, name): close on day + ``days`` over close on day, minus 1."""
    return closes.select("symbol", "collected_at", forward_return_column(days).alias(name))


# Reference SQL (DuckDB, over the input tables) stating what the operators return.

def closes_cte(source: str = "market_ticks") -> str:
    """CTEs ``closes`` and ``returns``: daily closes of the ticks in ``source``."""
    return f"""
closes AS (
    SELECT collected_at, symbol, price, volume, market_cap FROM (
        SELECT {utc_day('date')} AS collected_at, symbol, price, volume, market_cap,
               row_number() OVER (
                   PARTITION BY symbol, {utc_day('date')}
                   ORDER BY date DESC, price DESC NULLS LAST, volume DESC NULLS LAST,
                            market_cap DESC NULLS LAST
               ) AS rn
        FROM {source}
    ) WHERE rn = 1
),
returns AS (
    SELECT c.*, CASE WHEN p.price <> 0 THEN c.price / p.price - 1 END AS daily_return
    FROM closes c LEFT JOIN closes p ON p.symbol = c.symbol AND p.collected_at = c.collected_at - 1
)
"""


CLOSES_CTE = closes_cte()

DAILY_PRICES_SQL = f"WITH {CLOSES_CTE} SELECT * FROM closes"

DAILY_OHLC_SQL = f"""
WITH p AS (SELECT *, {utc_day('date')} AS day FROM market_ticks WHERE price IS NOT NULL),
o AS (
    SELECT symbol, day, price AS open FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, day ORDER BY date ASC, price ASC) AS rn FROM p
    ) WHERE rn = 1
),
c AS (
    SELECT symbol, day, price AS close FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, day ORDER BY date DESC, price DESC) AS rn FROM p
    ) WHERE rn = 1
),
a AS (SELECT symbol, day, max(price) AS high, min(price) AS low, count(*) AS ticks FROM p GROUP BY 1, 2)
SELECT a.day, a.symbol, o.open, a.high, a.low, c.close, a.ticks
FROM a JOIN o USING (symbol, day) JOIN c USING (symbol, day)
"""
