"""Continuous ingestion of landed responses into the article and price lakes.

The landing folder is read as a file stream. Each micro-batch is handled in
``foreachBatch`` by the same steps as a batch load, with one difference: a response that
lands later may supersede the response a request used so far, so the batch re-derives only
the lake days whose chosen responses changed:

1. Triage the batch and append it to the ``triage`` table under the batch's run id.
2. Recompute the chosen response per request over the triage rows of requests overlapping
   the batch's dates (an aggregate over small rows) and find the requests whose chosen
   response arrived in this batch.
3. Decode those responses only and store their extracted rows under the batch's run id.
4. For the days those requests cover, rebuild the lake rows from the stored extracts of the
   currently chosen responses (read from the runs they won in) and replace the days.

Progress lives in the checkpoint; every write replaces what the same batch id wrote, so a
batch replayed after a failure changes nothing. The final lake equals a batch load of all
landed responses, whatever the batch boundaries.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenpulse import schemas
from tokenpulse.operators import articles as art
from tokenpulse.plans import load as ld
from tokenpulse.plans.refresh import refresh_daily_prices, refresh_mentions
from tokenpulse.sources import lake
from tokenpulse.sources import landing as land
from tokenpulse.streaming.models import FILES_PER_BATCH, read_table_stream


def read_landing_stream(
    spark: SparkSession, source_dir: str, table: str | None = None, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Landed responses as a stream; see ``read_table_stream``."""
    return read_table_stream(spark, source_dir, schemas.LANDING, table, files_per_batch)


def _run_id(kind: str, batch_id: int) -> str:
    """Each kind has its own runs, so that both streams can fill one lake."""
    return f"stream-{kind}-{batch_id:010d}"


def process_news_batch(batch: DataFrame, batch_id: int, root: str, k: int = art.ARTICLES_PER_REQUEST) -> list[dt.date]:
    """Apply one micro-batch of landed responses to the article lake; returns the days rebuilt."""
    spark = batch.sparkSession
    run_id = _run_id(land.NEWS, batch_id)
    rows = batch.where(F.col("kind") == land.NEWS)
    tri = ld.triage_and_record(spark, rows, root, run_id)
    chosen, fresh = ld.chosen_near_run(spark, root, run_id, land.NEWS)

    responses = land.chosen_responses(rows, land.NEWS, fresh.select("response_id"))
    feed = ld.record_articles(land.feed_articles(responses), root, run_id, tri.totals)

    # A day that lost all its articles is cleared.
    days = ld.covered_days(fresh)
    ld.rebuild_articles(spark, root, run_id, feed.schema, chosen, days, k)
    return days


def process_market_batch(batch: DataFrame, batch_id: int, root: str) -> list[dt.date]:
    """Apply one micro-batch of landed responses to the price lake, with the stored tokens.

    Returns the days rebuilt.
    """
    spark = batch.sparkSession
    run_id = _run_id(land.MARKET, batch_id)
    candidates = ld.stored_token_candidates(spark, root)
    if candidates is None:
        raise ValueError("the price stream needs a stored token snapshot in the lake")
    rows = batch.where(F.col("kind") == land.MARKET)
    tri = ld.triage_and_record(spark, rows, root, run_id)
    chosen, fresh = ld.chosen_near_run(spark, root, run_id, land.MARKET)
    responses = land.chosen_responses(rows, land.MARKET, fresh.select("response_id"))
    aligned = ld.record_ticks(responses, root, run_id, tri.totals)
    days = ld.covered_days(fresh)
    ld.rebuild_prices(spark, root, run_id, aligned.schema, chosen, days, candidates)
    lake.remove_own_folder(spark, ld.staging_folder(root, run_id))
    return days


def process_landing_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Apply one micro-batch to the whole lake: articles, prices, then mentions and closes."""
    spark = batch.sparkSession
    months = lambda days: sorted({d.replace(day=1) for d in days})
    batch = batch.persist()
    news, prices = process_news_batch(batch, batch_id, root), process_market_batch(batch, batch_id, root)
    batch.unpersist()
    refresh_mentions(spark, root, lake.scan_lake(spark, root, lake.TOKENS), months=months(news))
    refresh_daily_prices(spark, root, months=months(prices))


def start_news_stream(stream: DataFrame, root: str, checkpoint: str, available_now: bool = True):
    """Start the article ingestion query; returns the StreamingQuery."""
    writer = stream.writeStream.foreachBatch(lambda df, i: process_news_batch(df, i, root)).option(
        "checkpointLocation", checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_lake_stream(stream: DataFrame, root: str, checkpoint: str, available_now: bool = True):
    """Start the query that keeps articles, prices, mentions and closes current."""
    writer = stream.writeStream.foreachBatch(lambda df, i: process_landing_batch(df, i, root)).option(
        "checkpointLocation", checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_market_stream(stream: DataFrame, root: str, checkpoint: str, available_now: bool = True):
    """Start the price ingestion query; returns the StreamingQuery."""
    writer = stream.writeStream.foreachBatch(lambda df, i: process_market_batch(df, i, root)).option(
        "checkpointLocation", checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
