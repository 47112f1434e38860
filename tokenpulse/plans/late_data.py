"""What late data changes: what watermark refreshes leave out, and every value a close has had.

A refresh at the end of each day sees every response landed by then, and each request uses its
latest good one. So a response is *in use* from one refresh until a later landing of its request
replaces it, and what a refresh adds follows from the responses that start or end there. Every
response is decoded once; no lake state is rebuilt per refresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tokenpulse.functions.joins import bounded_broadcast
from tokenpulse.functions.time import day_of
from tokenpulse.operators import articles as art
from tokenpulse.operators import market as mkt
from tokenpulse.operators.mentions import token_mentions
from tokenpulse.operators.tokens import price_coins
from tokenpulse.schemas import MENTION_FACTS
from tokenpulse.sources import landing as land

VALUES = ["price", "volume", "market_cap"]


def refreshes(triaged: DataFrame) -> DataFrame:
    """Days on which anything landed, in order: refresh_day and its number n.

    The window covers one row per calendar day.
    """
    days = triaged.select(day_of(F.col("fetched_at")).alias("refresh_day")).distinct()
    return days.withColumn("n", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy("refresh_day")))


def in_use(triaged: DataFrame, days: DataFrame) -> DataFrame:
    """Responses that any refresh uses: response_id, kind, and the refreshes [first, until).

    ``until`` is NULL for a response still in use.
    """
    newest = F.max(F.struct("fetched_at", "response_id")).alias("newest")
    daily = (
        triaged.where(F.col("verdict") == land.ACCEPTED)
        .groupBy(*land.REQUEST, day_of(F.col("fetched_at")).alias("refresh_day"))
        .agg(newest)
        .join(F.broadcast(days), "refresh_day")
    )
    until = F.lead("n").over(Window.partitionBy(*land.REQUEST).orderBy("n"))
    return daily.select("newest.response_id", "kind", F.col("n").alias("first"), until.alias("until"))


def marks(rows: DataFrame, column: str, days: DataFrame) -> DataFrame:
    """Per refresh, the highest value of ``column`` that the table holds before it: n, day, mark.

    ``rows`` has the refreshes [first, until) that hold each row. Refreshes that start from an
    empty table are left out. Only rows that were replaced later are spread over their refreshes;
    the others count from their first one on.
    """
    spans = rows.groupBy("first", "until").agg(F.max(column).alias("v"))
    held = F.explode(F.sequence("first", F.coalesce(F.col("until") - 1, F.col("first"))))
    highest = (
        spans.select(held.alias("n"), "v", F.when(F.col("until").isNull(), F.col("v")).alias("lasting"))
        .groupBy("n")
        .agg(F.max("v").alias("v"), F.max("lasting").alias("lasting"))
    )
    in_order = Window.partitionBy(F.lit(0)).orderBy("n")
    return (
        days.join(highest, "n", "left")
        .withColumn("top", F.greatest("v", F.max("lasting").over(in_order)))
        .select("n", "refresh_day", F.lag("top").over(in_order).alias("mark"))
        .where(F.col("mark").isNotNull())
    )


def missed_mentions(mentions: DataFrame, days: DataFrame) -> DataFrame:
    """Mentions up to the mark that a refresh has more often than the table before it.

    ``mentions`` are mention facts with the refreshes [first, until) that hold them.
    """
    facts = MENTION_FACTS.fieldNames()
    changes = F.array(
        F.struct(F.col("first").alias("n"), F.lit(1).alias("change")),
        F.struct(F.col("until").alias("n"), F.lit(-1).alias("change")),
    )
    late = (
        mentions.select(*facts, F.explode(changes).alias("c"))
        .select(*facts, "c.n", "c.change")
        .join(F.broadcast(marks(mentions, "published_at", days)), "n")
        .where(F.col("published_at") <= F.col("mark"))
    )
    return (
        late.groupBy("refresh_day", *facts)
        .agg(F.sum("change").alias("more"))
        .where(F.col("more") > 0)
        .groupBy("refresh_day", F.lit("mentions").alias("table_name"), "token", day_of(F.col("published_at")).alias("day"))
        .agg(F.sum("more").alias("missed"))
    )


def close_changes(closes: DataFrame) -> DataFrame:
    """Every change of a day's close: symbol, day, the refresh n and its ``values``, null once gone.

    ``closes`` has each response's last tick per symbol and day, with the refreshes
    [first, until) that use it. A day's close is looked at only where a response covering it
    starts or ends; the join stays within the few responses that cover one day of one coin.
    """
    key = ["symbol", "day"]
    turns = closes.select(*key, F.explode(F.array("first", "until")).alias("n")).where("n IS NOT NULL").distinct()
    in_use_then = (F.col("n") >= F.col("first")) & (F.col("until").isNull() | (F.col("n") < F.col("until")))
    # The latest second wins; within it the response that landed last, as in the price lake.
    used = turns.join(closes, key).groupBy(*key, "n").agg(
        F.max(F.when(in_use_then, F.struct("date", "fetched_at", "response_id", *VALUES))).alias("close")
    )
    values = F.when(F.col("close").isNotNull(), F.struct(*[f"close.{v}" for v in VALUES]))
    before = F.lag("values").over(Window.partitionBy(*key).orderBy("n"))
    states = used.select(*key, "n", values.alias("values")).withColumn("before", before)
    return states.where(~F.col("values").eqNullSafe(F.col("before"))).drop("before")


def missed_closes(closes: DataFrame, days: DataFrame) -> DataFrame:
    """Closes before the mark that a refresh changes or adds."""
    changed = close_changes(closes).where(F.col("values").isNotNull())
    return (
        changed.join(F.broadcast(marks(closes, "day", days)), "n")
        .where(F.col("day") < F.col("mark"))
        .select("refresh_day", F.lit("closes").alias("table_name"), F.col("symbol").alias("token"), "day", F.lit(1).cast("bigint").alias("missed"))
    )


def stored(df: DataFrame, folder: str) -> DataFrame:
    """Write a working table to a new folder and read it back."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def response_closes(landing: DataFrame, candidates: DataFrame, used: DataFrame) -> DataFrame:
    """Each used response's last tick per symbol and day, with the refreshes [first, until) that use it."""
    responses = land.chosen_responses(landing, land.MARKET, used).select(
        "response_id",
        F.col("request_key").alias("coin_id"),
        "start_date",
        "end_date",
        "fetched_at",
        *[land.series(s) for s in land.SERIES],
    )
    ticks = mkt.stamp_symbols(mkt.align_series(responses), price_coins(candidates)).where(mkt.in_range())
    return (
        ticks.groupBy("response_id", "fetched_at", "symbol", day_of(F.col("date")).alias("day"))
        .agg(F.max(mkt.close_order()).alias("c"))
        .select("response_id", "fetched_at", "symbol", "day", "c.*")
        .join(bounded_broadcast(used.drop("kind")), "response_id")
    )


def watermark_misses(landing: DataFrame, candidates: DataFrame, root: str) -> DataFrame:
    """Per daily refresh, token and day: rows that a restate applies and a watermark leaves out.

    ``candidates`` are the tokens with their list positions. Working tables go under ``root``.
    """
    triaged = stored(land.triage(landing), f"{root}/triage")
    days = refreshes(triaged)
    used = stored(in_use(triaged, days), f"{root}/in_use")

    feed = land.feed_articles(land.chosen_responses(landing, land.NEWS, used))
    articles = art.load_ready(feed, keep=["response_id"])
    mentions = token_mentions(articles, candidates, keep=["response_id"])
    mentions = stored(mentions.join(bounded_broadcast(used.drop("kind")), "response_id"), f"{root}/mentions")
    closes = stored(response_closes(landing, candidates, used), f"{root}/closes")
    return missed_closes(closes, days).unionByName(missed_mentions(mentions, days))


def close_revisions(landing: DataFrame, candidates: DataFrame, root: str) -> DataFrame:
    """Every value that a daily close has had, and the refreshes between which the lake held it.

    ``known_from`` is the day of the first refresh with the value, ``known_to`` that of the first one
    without it, null while it still holds. So the closes as they were known on a day are the rows with
    known_from up to then and known_to later or null. Working tables go under ``root``.
    """
    triaged = stored(land.triage(landing.where(F.col("kind") == land.MARKET)), f"{root}/triage")
    # Refreshes follow all landings, also those without prices.
    days = refreshes(landing)
    used = stored(in_use(triaged, days), f"{root}/in_use")
    closes = stored(response_closes(landing, candidates, used), f"{root}/closes")
    changes = close_changes(closes).join(F.broadcast(days), "n")
    until = F.lead("refresh_day").over(Window.partitionBy("symbol", "day").orderBy("n"))
    return changes.withColumn("known_to", until).where(F.col("values").isNotNull()).select(
        "symbol", F.col("day").alias("collected_at"), "values.*", F.col("refresh_day").alias("known_from"), "known_to"
    )
