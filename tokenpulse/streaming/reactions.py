"""Price reactions as they happen: streamed mentions joined with the ticks of the hour after them."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenpulse.operators.mentions import token_mentions
from tokenpulse.operators.reactions import MENTION, REACTION

REACTIONS = (
    "published_at timestamp, url string, token string, token_name string, token_sentiment_score double, "
    "tick_at timestamp, price double"
)

#: Both sides may be kept for good, so state lies on disk and takes a bounded part of the memory.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # One store for each partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for what starts inside; a stream keeps those it started with."""
    before = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _hour(at: Column) -> Column:
    """The number of a time's hour since 1970."""
    return F.floor(F.unix_seconds(at) / 3600)


def price_reactions(articles: DataFrame, ticks: DataFrame, tokens: DataFrame, lateness: str | None = None) -> DataFrame:
    """Every mention with each of its token's ticks with a price after it, until an hour later.

    Both sides are streams, and either may come first. With a ``lateness`` such as "2 days", rows
    that far behind the newest ones are left out, and state holds no more than that time and the
    hour. Without one every late row counts, and both sides stay in the state store for good.
    """
    mentions = token_mentions(articles, tokens).select(*MENTION)
    ticks = ticks.where("price is not null").select("symbol", F.col("date").alias("tick_at"), "price")
    if lateness:
        mentions, ticks = mentions.withWatermark("published_at", lateness), ticks.withWatermark("tick_at", lateness)
    after, until = F.col("published_at"), F.col("published_at") + F.expr(f"INTERVAL {REACTION}")
    # A tick stands in one hour and a mention in each that it reaches, so they meet once at most.
    mentions = mentions.select("*", F.explode(F.sequence(_hour(after), _hour(until))).alias("reached"))
    ticks = ticks.withColumn("hour", _hour(F.col("tick_at")))
    same = (F.col("token") == F.col("symbol")) & (F.col("reached") == F.col("hour"))
    joined = mentions.join(ticks, same & (F.col("tick_at") > after) & (F.col("tick_at") <= until))
    return joined.select(*MENTION, "tick_at", "price")


def start_reactions_stream(reactions: DataFrame, folder: str, checkpoint: str, available_now: bool = True):
    """Append reactions to a folder of their own; a restart neither loses nor repeats any."""
    writer = reactions.writeStream.format("parquet").option("path", folder).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    with _settings(reactions.sparkSession, STATE_ON_DISK):
        return writer.start()


def read_reactions(spark: SparkSession, folder: str) -> DataFrame:
    """What a reactions stream has written so far."""
    return spark.read.schema(REACTIONS).parquet(folder)
