"""Incremental refresh of the derived tables: daily closes and mention facts.

Two modes:

``restate`` (default)
    Recompute every calendar month that the new batch touches, from the whole lake, and
    replace those months. Late rows and backfills are handled; other months are untouched.
``watermark``
    Compare against the target's high-water mark, read from its latest partition. Closes: recompute and replace days on or
    after the latest close day. Mentions: append mentions of articles published strictly
    after the latest article. Cheaper, but late rows before the mark are not applied.

Both are idempotent: running a refresh twice leaves the target unchanged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenpulse.functions.time import month_of
from tokenpulse.operators.market import daily_prices
from tokenpulse.operators.mentions import token_mentions
from tokenpulse.sources import lake

RESTATE = "restate"
WATERMARK = "watermark"


def touched_months(df: DataFrame, ts_col: str) -> list[dt.date]:
    """First days of the calendar months present in ``df`` (bounded by the calendar)."""
    return [r[0] for r in df.select(month_of(F.col(ts_col)).alias("m")).distinct().collect()]


def _staging(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/_staging/{name}"


def refresh_daily_prices(
    spark: SparkSession,
    root: str,
    mode: str = RESTATE,
    batch: DataFrame | None = None,
    months: list[dt.date] | None = None,
) -> None:
    """Refresh the ``closes`` table from the ``prices`` lake.

    ``batch`` holds the ticks added to the lake since the last refresh (needed by
    ``restate``; ``watermark`` only looks at the target).
    """
    if mode == RESTATE:
        if months is None:
            if batch is None:
                raise ValueError("restate needs the batch of new ticks or the months to restate")
            months = touched_months(batch, "date")
        if not months:
            return
        wanted = set(months)
        ticks = lake.scan_lake_where(spark, root, lake.PRICES, lambda d: d.replace(day=1) in wanted)
        lake.replace_partitions(
            spark,
            daily_prices(ticks),
            root,
            lake.CLOSES,
            _staging(root, "closes-restate"),
            expected=months,
        )
    elif mode == WATERMARK:
        mark = lake.latest_value(spark, root, lake.CLOSES, "collected_at")
        if mark is None:
            ticks = lake.scan_lake(spark, root, lake.PRICES)
            lake.write_table(daily_prices(ticks), root, lake.CLOSES, mode="overwrite")
            return
        ticks = lake.scan_lake_where(spark, root, lake.PRICES, lambda d: d >= mark)
        fresh = daily_prices(ticks)
        # Days before the mark that share its month keep the target's rows.
        month = mark.replace(day=1)
        kept = lake.scan_lake_partitions(spark, root, lake.CLOSES, [month]).where(
            F.col("collected_at") < F.lit(mark)
        )
        lake.replace_partitions(
            spark, kept.unionByName(fresh), root, lake.CLOSES, _staging(root, "closes-watermark")
        )
    else:
        raise ValueError(f"unknown refresh mode {mode!r}")


def refresh_mentions(
    spark: SparkSession,
    root: str,
    tokens: DataFrame,
    mode: str = RESTATE,
    batch: DataFrame | None = None,
    months: list[dt.date] | None = None,
) -> None:
    """Refresh the ``mentions`` table from the ``articles`` lake and a token snapshot.

    ``batch`` holds the articles added to the lake since the last refresh. ``months`` names the
    months to restate instead, which also covers months that lost all their articles.
    """
    if mode == RESTATE:
        if months is None:
            if batch is None:
                raise ValueError("restate needs the batch of new articles or the months to restate")
            months = touched_months(batch, "published_at")
        if not months:
            return
        wanted = set(months)
        articles = lake.scan_lake_where(
            spark, root, lake.ARTICLES, lambda d: d.replace(day=1) in wanted
        )
        lake.replace_partitions(
            spark,
            token_mentions(articles, tokens),
            root,
            lake.MENTIONS,
            _staging(root, "mentions-restate"),
            expected=months,
        )
    elif mode == WATERMARK:
        mark = lake.latest_value(spark, root, lake.MENTIONS, "published_at")
        if mark is None:
            source = lake.scan_lake(spark, root, lake.ARTICLES)
        else:
            source = (batch if batch is not None else lake.scan_lake(spark, root, lake.ARTICLES)).where(
                F.col("published_at") > F.lit(mark)
            )
        lake.write_table(token_mentions(source, tokens), root, lake.MENTIONS, mode="append")
    else:
        raise ValueError(f"unknown refresh mode {mode!r}")
