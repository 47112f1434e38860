"""Ready-to-run jobs over a folder of input tables.

Each function takes a SparkSession and the folder holding the input tables (see
``tokenpulse.sources.tables``) and returns a DataFrame. Jobs that write (loads, refreshes,
streams) write under a fresh folder below the session's checkpoint root and return what
they wrote, read back. Nothing here collects rows to the driver except bounded lists of
calendar days or months and single scalars.
"""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenpulse.operators import analysis as an
from tokenpulse.operators import articles as art
from tokenpulse.operators import listings as ls
from tokenpulse.operators import market as mkt
from tokenpulse.operators import mentions as mn
from tokenpulse.operators import quality as qa
from tokenpulse.operators import reactions as rx
from tokenpulse.operators import sentiment as se
from tokenpulse.operators import signals as sg
from tokenpulse.operators import tokens as tk
from tokenpulse.plans import backfill as bf
from tokenpulse.plans import difference, forecast, late_data, report
from tokenpulse.plans import load as ld
from tokenpulse.plans.daily import one_archive
from tokenpulse.plans.daily import rebuild_lake as _rebuild_lake
from tokenpulse.plans.daily import run_daily_load as _run_daily_load
from tokenpulse.plans.ranks import with_global_rank
from tokenpulse.session import prepare, run_folder
from tokenpulse.sources import lake
from tokenpulse.sources import landing as land
from tokenpulse.sources import tables as tb
from tokenpulse.streaming import ingest, models, reactions

# Range of the news loads; market loads take every landed request.
LOAD_START = dt.date(2023, 1, 1)
LOAD_END = dt.date(2025, 1, 1)
# Range of the backfill plan and gap report: the year the lake covers.
PLAN_START = dt.date(2023, 7, 1)
PLAN_END = dt.date(2024, 7, 1)
# Up to when responses count for the first of two loads that are compared.
FIRST_LOAD = dt.datetime(2024, 1, 15, tzinfo=dt.timezone.utc)
# Ranges of two runs into one lake: the daily runs so far, then the quarter before them.
QUARTER = (dt.date(2024, 1, 1), dt.date(2024, 4, 1))
DAILY_RUNS = (dt.date(2024, 1, 1), dt.date(2024, 7, 1))
PAST_RANGE = (dt.date(2023, 10, 1), dt.date(2024, 1, 1))


def job(fn: Callable[[SparkSession, str], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """Mark a function of (spark, tables_dir) as a job: apply the session settings first."""

    @functools.wraps(fn)
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        prepare(spark)
        return fn(spark, tables_dir)

    return run


# ---------------------------------------------------------------- shared inputs


def _tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tk.token_dimension(tb.coin_list(spark, tables_dir), tb.currency_list(spark, tables_dir))


def _mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mn.token_mentions(tb.news_articles(spark, tables_dir), _tokens(spark, tables_dir))


def _daily_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return se.daily_token_sentiment(_mentions(spark, tables_dir))


def _closes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mkt.daily_prices(tb.market_ticks(spark, tables_dir))


def _panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.sentiment_vs_price(_closes(spark, tables_dir), _daily_sentiment(spark, tables_dir))


def _chosen(spark: SparkSession, tables_dir: str) -> DataFrame:
    return land.latest_good_responses(tb.landing(spark, tables_dir))


def _stored_choice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chosen responses, written once, so that bodies are triaged once per job."""
    folder = run_folder(spark, "chosen")
    chosen = _chosen(spark, tables_dir)
    chosen.write.parquet(folder)
    return spark.read.schema(chosen.schema).parquet(folder)


def _chosen_responses(
    spark: SparkSession, tables_dir: str, kind: str, chosen: DataFrame | None = None
) -> DataFrame:
    chosen = _stored_choice(spark, tables_dir) if chosen is None else chosen
    ids = chosen.where(F.col("kind") == kind).select("response_id")
    return land.chosen_responses(tb.landing(spark, tables_dir), kind, ids)


def _chosen_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return land.feed_articles(_chosen_responses(spark, tables_dir, land.NEWS))


def _chosen_market(
    spark: SparkSession, tables_dir: str, chosen: DataFrame | None = None
) -> DataFrame:
    return _chosen_responses(spark, tables_dir, land.MARKET, chosen).select(
        "response_id",
        F.col("request_key").alias("coin_id"),
        "start_date",
        "end_date",
        "fetched_at",
        *[land.series(s) for s in land.SERIES],
    )


# ---------------------------------------------------------------- token dimension


@job
def token_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the token dimension, write its snapshot (and audit copy), return the snapshot."""
    root = run_folder(spark, "token-dimension")
    ld.write_token_snapshot(
        spark, tb.coin_list(spark, tables_dir), tb.currency_list(spark, tables_dir), root, "tokens"
    )
    return lake.scan_lake(spark, root, lake.TOKENS)


@job
def first_per_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tk.first_per_symbol(tb.coin_list(spark, tables_dir))


@job
def distinct_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tk.distinct_codes(tb.currency_list(spark, tables_dir))


@job
def symbol_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tk.symbol_conflicts(
        tk.token_candidates(tb.coin_list(spark, tables_dir), tb.currency_list(spark, tables_dir))
    )


# ---------------------------------------------------------------- mentions


@job
def token_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mention facts of the article table, written by month and read back."""
    root = run_folder(spark, "token-mentions")
    lake.write_table(_mentions(spark, tables_dir), root, lake.MENTIONS)
    return lake.scan_lake(spark, root, lake.MENTIONS)


@job
def all_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mn.all_mentions(tb.news_articles(spark, tables_dir))


@job
def unknown_token_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mn.unknown_token_mentions(tb.news_articles(spark, tables_dir), _tokens(spark, tables_dir))


# ---------------------------------------------------------------- sentiment rollups


@job
def daily_token_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _daily_sentiment(spark, tables_dir)


@job
def monthly_token_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return se.monthly_token_sentiment(_mentions(spark, tables_dir))


@job
def rolling_7d_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return se.rolling_7d_sentiment(_mentions(spark, tables_dir))


@job
def top_tokens_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return se.top_tokens_daily(_daily_sentiment(spark, tables_dir))


@job
def share_of_voice_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return se.share_of_voice_daily(_mentions(spark, tables_dir))


@job
def outlet_token_bias(spark: SparkSession, tables_dir: str) -> DataFrame:
    return se.outlet_token_bias(_mentions(spark, tables_dir))


@job
def most_negative_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return se.most_negative_articles(_mentions(spark, tables_dir))


@job
def sentiment_ewma(spark: SparkSession, tables_dir: str) -> DataFrame:
    return se.sentiment_ewma(_daily_sentiment(spark, tables_dir))


@job
def co_mentioned_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return se.co_mentioned_pairs(_mentions(spark, tables_dir))


@job
def approx_distinct_articles_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return se.approx_distinct_articles_monthly(_mentions(spark, tables_dir))


@job
def mention_sketches_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily URL sketches per token, stored by month and read back with their estimates."""
    root = run_folder(spark, "mention-sketches")
    lake.write_table(se.mention_sketches_daily(_mentions(spark, tables_dir)), root, lake.MENTION_SKETCHES)
    return se.with_sketch_estimate(lake.scan_lake(spark, root, lake.MENTION_SKETCHES))


@job
def approx_score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return se.approx_score_quantiles(_mentions(spark, tables_dir))


@job
def approx_top_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return se.approx_top_tickers(tb.news_articles(spark, tables_dir))


@job
def article_label_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return se.article_label_daily(tb.news_articles(spark, tables_dir))


@job
def source_sentiment_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return se.source_sentiment_monthly(tb.news_articles(spark, tables_dir))


# ---------------------------------------------------------------- prices


@job
def daily_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily closes of the tick table, written by month and read back."""
    root = run_folder(spark, "daily-prices")
    lake.write_table(_closes(spark, tables_dir), root, lake.CLOSES)
    return lake.scan_lake(spark, root, lake.CLOSES)


@job
def daily_ohlc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mkt.daily_ohlc(tb.market_ticks(spark, tables_dir))


@job
def market_cap_rank_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.market_cap_rank_daily(_closes(spark, tables_dir))


@job
def market_breadth_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.market_breadth_daily(_closes(spark, tables_dir))


@job
def monthly_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.monthly_volatility(_closes(spark, tables_dir))


@job
def token_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.token_coverage(_closes(spark, tables_dir))


@job
def repeated_tick_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qa.repeated_tick_keys(tb.market_ticks(spark, tables_dir))


# ---------------------------------------------------------------- sentiment and price


@job
def sentiment_vs_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _panel(spark, tables_dir)


@job
def price_around_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rx.price_around_mentions(_mentions(spark, tables_dir), tb.market_ticks(spark, tables_dir))


@job
def news_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rx.news_bursts(_mentions(spark, tables_dir))


@job
def mention_score_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each mention's score stands among all, the most negative first."""
    mentions = _mentions(spark, tables_dir).select(*rx.MENTION)
    return with_global_rank(mentions, "token_sentiment_score", run_folder(spark, "score-ranks"))


@job
def sentiment_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rx.sentiment_cube(_mentions(spark, tables_dir))


@job
def score_quantiles_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store daily score sketches by month, then merge those of one quarter."""
    root = run_folder(spark, "score-sketches")
    lake.write_table(se.score_sketches_daily(_mentions(spark, tables_dir)), root, lake.SCORE_SKETCHES)
    first, after = QUARTER
    stored = lake.scan_lake_where(spark, root, lake.SCORE_SKETCHES, lambda month: first <= month < after)
    return se.score_quantiles(stored, first, after)


@job
def score_quantiles_by_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store daily score sketches by month; answer the last week, month, quarter and year from them."""
    root = run_folder(spark, "score-ranges")
    lake.write_table(se.score_sketches_daily(_mentions(spark, tables_dir)), root, lake.SCORE_SKETCHES)
    first = (PLAN_END - dt.timedelta(days=max(se.SCORE_RANGES))).replace(day=1)
    stored = lake.scan_lake_where(spark, root, lake.SCORE_SKETCHES, lambda month: first <= month < PLAN_END)
    return se.score_quantiles_by_range(stored, PLAN_END)


@job
def lagged_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.lagged_correlation(_panel(spark, tables_dir))


@job
def response_asymmetry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.response_asymmetry(_panel(spark, tables_dir))


@job
def sentiment_return_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.sentiment_return_regression(_panel(spark, tables_dir))


@job
def depeg_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.depeg_days(
        _closes(spark, tables_dir), tb.stable_pegs(spark, tables_dir), _daily_sentiment(spark, tables_dir)
    )


@job
def news_event_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.news_event_returns(_daily_sentiment(spark, tables_dir), _closes(spark, tables_dir))


@job
def sentiment_turns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.sentiment_turns(
        se.rolling_7d_sentiment(_mentions(spark, tables_dir)), _closes(spark, tables_dir)
    )


@job
def market_mood_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.market_mood_index(_panel(spark, tables_dir))


# ---------------------------------------------------------------- landing


@job
def triage_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict per landed response; rejected ones are written to a reject table."""
    root = run_folder(spark, "triage")
    out = land.triage_responses(tb.landing(spark, tables_dir))
    written = lake.write_run_table(out, lake.path(root, "triage_responses"), "all", rebalance=False)
    lake.write_run_table(
        written.where(F.col("verdict") == land.REJECTED), lake.path(root, lake.REJECTS), "all",
        rebalance=False,
    )
    return written


@job
def latest_good_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _chosen(spark, tables_dir)


@job
def read_news(spark: SparkSession, tables_dir: str) -> DataFrame:
    return land.read_news(tb.landing(spark, tables_dir))


@job
def read_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    return land.read_market(tb.landing(spark, tables_dir))


@job
def topic_relevance(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = land.feed_articles(land.accepted_responses(tb.landing(spark, tables_dir), land.NEWS))
    return art.topic_relevance(feed)


@job
def quarantine_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles of chosen responses that fail conversion, written as a quarantine table."""
    root = run_folder(spark, "quarantine")
    out = art.quarantine(art.with_conversions(_chosen_feed(spark, tables_dir)))
    return lake.write_run_table(out, lake.path(root, lake.QUARANTINE), "all", rebalance=False)


@job
def series_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mkt.series_rows(_chosen_market(spark, tables_dir))


@job
def align_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mkt.align_series(_chosen_market(spark, tables_dir).drop("start_date", "end_date", "fetched_at"))


@job
def alignment_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mkt.alignment_loss(_chosen_market(spark, tables_dir))


@job
def top_articles_per_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept = art.valid(art.with_conversions(_chosen_feed(spark, tables_dir))).where(art.in_request_window())
    return art.top_per_response(kept).select(
        "response_id", "position", F.col("rank").cast("int").alias("rank"), "published_at", "url", "relevance_score"
    )


@job
def news_window_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return art.window_violations(art.with_conversions(_chosen_feed(spark, tables_dir)))


@job
def extraction_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per chosen response, rows extracted; written as an audit table partitioned by run."""
    root = run_folder(spark, "extraction-audit")
    chosen = _stored_choice(spark, tables_dir)
    news = land.feed_articles(_chosen_responses(spark, tables_dir, land.NEWS, chosen))
    news_counts = news.groupBy("response_id").agg(F.count(F.lit(1)).alias("rows_extracted"))
    aligned = mkt.align_series(
        _chosen_market(spark, tables_dir, chosen).select("response_id", *land.SERIES)
    )
    market_counts = aligned.groupBy("response_id").agg(F.count(F.lit(1)).alias("rows_extracted"))
    return ld.record_extraction(spark, root, "all", chosen, news_counts.unionByName(market_counts))


@job
def rejects_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qa.rejects_summary(land.triage_with_choice(tb.landing(spark, tables_dir)))


@job
def news_coverage_gaps_by_ticker(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qa.news_coverage_gaps_by_ticker(land.triage(tb.landing(spark, tables_dir)))


@job
def late_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qa.late_landings(land.triage(tb.landing(spark, tables_dir)))


@job
def high_water_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qa.high_water_marks(tb.news_articles(spark, tables_dir), tb.market_ticks(spark, tables_dir))


@job
def repeated_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qa.repeated_articles(tb.news_articles(spark, tables_dir))


# ---------------------------------------------------------------- loads and plans


@job
def load_news(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every landed news response into an empty lake; return the article table."""
    root = run_folder(spark, "load-news")
    ld.load_news(spark, tb.landing(spark, tables_dir), root, LOAD_START, LOAD_END)
    return lake.scan_lake(spark, root, lake.ARTICLES)


@job
def load_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every landed market response into an empty lake; return the price table."""
    root = run_folder(spark, "load-market")
    ld.load_market(
        spark,
        tb.landing(spark, tables_dir),
        tb.coin_list(spark, tables_dir),
        tb.currency_list(spark, tables_dir),
        root,
        start=None,
        end=None,
    )
    return lake.scan_lake(spark, root, lake.PRICES)


@job
def load_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all landed responses into an empty lake; return what each load counted as it wrote."""
    root = run_folder(spark, "load-totals")
    landing = tb.landing(spark, tables_dir)
    ld.load_news(spark, landing, root, None, None)
    ld.load_market(spark, landing, tb.coin_list(spark, tables_dir), tb.currency_list(spark, tables_dir), root, None, None)
    return ld.load_totals(spark, root).drop("run_id")


@job
def load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all daily responses into an empty lake; account for everything they held."""
    root = run_folder(spark, "load-report")
    landing = tb.daily_landing(spark, tables_dir)
    ld.load_news(spark, landing, root, None, None)
    ld.load_market(spark, landing, tb.coin_list(spark, tables_dir), tb.currency_list(spark, tables_dir), root, None, None)
    return report.load_report(spark, root, [ld.run_id_for(kind, None, None) for kind in (land.NEWS, land.MARKET)])


@job
def lake_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that a second load of the daily requests added to and removed from each day of the lake."""
    landing = tb.daily_landing(spark, tables_dir)
    lists = tb.coin_list(spark, tables_dir), tb.currency_list(spark, tables_dir)
    old, new, out = (run_folder(spark, "lake-changes") for _ in range(3))
    for root, rows in ((old, landing.where(F.col("fetched_at") < F.lit(FIRST_LOAD))), (new, landing)):
        ld.load_news(spark, rows, root, None, None)
        ld.load_market(spark, rows, *lists, root, None, None)
    return difference.lake_changes(spark, old, new, [lake.ARTICLES, lake.PRICES], out)


@job
def rebuild_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the lake from the archived responses alone; returns its closes and mentions."""
    root = run_folder(spark, "rebuild")
    landing = one_archive(tb.landing(spark, tables_dir), tb.daily_landing(spark, tables_dir))
    _rebuild_lake(spark, landing, tb.token_lists(spark, tables_dir), root)
    return _lake_by_token_day(spark, root)


@job
def close_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value a daily close has had, and when the lake held it."""
    candidates = tk.token_candidates(tb.coin_list(spark, tables_dir), tb.currency_list(spark, tables_dir))
    return late_data.close_revisions(tb.daily_landing(spark, tables_dir), candidates, run_folder(spark, "revisions"))


@job
def reload_difference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles that later landings added to or removed from the lake of the scheduled requests."""
    landing = tb.daily_landing(spark, tables_dir)
    first = landing.where(F.to_date("fetched_at") <= F.date_add("end_date", 1))
    roots = [run_folder(spark, "difference") for _ in range(2)]
    for root, rows in zip(roots, (first, landing), strict=True):
        ld.load_news(spark, rows, root, None, None)
    return difference.lake_difference(spark, *roots, lake.ARTICLES)


@job
def landing_to_daily_closes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load landed market responses into an empty lake, then write and return daily closes."""
    from tokenpulse.plans.refresh import RESTATE, refresh_daily_prices

    root = run_folder(spark, "landing-closes")
    new = ld.load_market(
        spark,
        tb.landing(spark, tables_dir),
        tb.coin_list(spark, tables_dir),
        tb.currency_list(spark, tables_dir),
        root,
        start=None,
        end=None,
    )
    refresh_daily_prices(spark, root, RESTATE, batch=new)
    return lake.scan_lake(spark, root, lake.CLOSES)


@job
def run_daily_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily run over the whole landing table into an empty lake; returns mentions."""
    root = run_folder(spark, "daily-run")
    return _run_daily_load(
        spark,
        tb.landing(spark, tables_dir),
        tb.coin_list(spark, tables_dir),
        tb.currency_list(spark, tables_dir),
        root,
        LOAD_START,
        LOAD_END,
        database=f"tokenpulse_{root.rsplit('-', 1)[-1]}",
    )


@job
def backfill_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bf.backfill_manifest(spark, _tokens(spark, tables_dir), PLAN_START, PLAN_END)


@job
def missing_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bf.missing_requests(
        spark, _chosen(spark, tables_dir), _tokens(spark, tables_dir), PLAN_START, PLAN_END
    )


@job
def register_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import the article, tick and token tables into a lake, register it, list the tables."""
    root = run_folder(spark, "register")
    lake.write_table(tb.news_articles(spark, tables_dir), root, lake.ARTICLES)
    lake.write_table(tb.market_ticks(spark, tables_dir), root, lake.PRICES)
    lake.write_table(_tokens(spark, tables_dir), root, lake.TOKENS)
    database = f"tokenpulse_{root.rsplit('-', 1)[-1]}"
    names = lake.register_lake(spark, database, root)
    parts = [
        spark.table(name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- streams


def _stream_root(spark: SparkSession, name: str) -> tuple[str, str]:
    root = run_folder(spark, name)
    return root, f"{root}/_checkpoint"


@job
def stream_news_to_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landing table into the article lake until all input is processed."""
    root, checkpoint = _stream_root(spark, "stream-news")
    stream = ingest.read_landing_stream(spark, tables_dir, "landing.parquet")
    ingest.start_news_stream(stream, root, checkpoint).awaitTermination()
    return lake.scan_lake(spark, root, lake.ARTICLES)


@job
def stream_market_to_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landing table into the price lake with the stored token snapshot."""
    root, checkpoint = _stream_root(spark, "stream-market")
    ld.write_token_snapshot(
        spark, tb.coin_list(spark, tables_dir), tb.currency_list(spark, tables_dir), root, "tokens"
    )
    stream = ingest.read_landing_stream(spark, tables_dir, "landing.parquet")
    ingest.start_market_stream(stream, root, checkpoint).awaitTermination()
    return lake.scan_lake(spark, root, lake.PRICES)


@job
def stream_daily_closes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the tick table into daily closes until all input is processed."""
    from tokenpulse.schemas import TICKS

    root, checkpoint = _stream_root(spark, "stream-closes")
    ticks = models.read_table_stream(spark, tables_dir, TICKS, "market_ticks.parquet")
    models.start_closes_stream(ticks, root, checkpoint).awaitTermination()
    return lake.scan_lake(spark, root, lake.CLOSES)


@job
def stream_daily_ohlc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the tick table into daily candles until all input is processed."""
    from tokenpulse.schemas import TICKS

    root, checkpoint = _stream_root(spark, "stream-ohlc")
    ticks = models.read_table_stream(spark, tables_dir, TICKS, "market_ticks.parquet")
    models.start_ohlc_stream(ticks, root, checkpoint).awaitTermination()
    return models.read_daily_ohlc(spark, root)


@job
def stream_token_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the article table into mention facts, appended by month."""
    from tokenpulse.schemas import ARTICLES

    root, checkpoint = _stream_root(spark, "stream-mentions")
    articles = models.read_table_stream(spark, tables_dir, ARTICLES, "news_articles.parquet")
    models.start_mentions_stream(articles, _tokens(spark, tables_dir), root, checkpoint).awaitTermination()
    return models.read_stream_mentions(spark, root)


@job
def stream_price_reaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream articles and ticks, and join each mention with the ticks of the hour after it."""
    from tokenpulse.schemas import ARTICLES, TICKS

    root, checkpoint = _stream_root(spark, "stream-reactions")
    articles = models.read_table_stream(spark, tables_dir, ARTICLES, "news_articles.parquet")
    ticks = models.read_table_stream(spark, tables_dir, TICKS, "market_ticks.parquet")
    # The tables' rows are in no order, so any may be late.
    joined = reactions.price_reactions(articles, ticks, _tokens(spark, tables_dir))
    reactions.start_reactions_stream(joined, f"{root}/reactions", checkpoint).awaitTermination()
    return reactions.read_reactions(spark, f"{root}/reactions")


@job
def stream_daily_mention_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the article table into running daily mention counts per token."""
    from tokenpulse.schemas import ARTICLES

    root, checkpoint = _stream_root(spark, "stream-counts")
    articles = models.read_table_stream(spark, tables_dir, ARTICLES, "news_articles.parquet")
    models.start_mention_counts_stream(
        articles, _tokens(spark, tables_dir), root, checkpoint
    ).awaitTermination()
    return models.read_mention_counts(spark, root)


# ---------------------------------------------------------------- signals


@job
def sentiment_divergence_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token days on which a week of news and a week of prices point apart."""
    return sg.sentiment_divergence_daily(_closes(spark, tables_dir), _mentions(spark, tables_dir))


@job
def backtest_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily returns and growth of five token groups, from the worst to the best recent news."""
    return sg.backtest_sentiment(_closes(spark, tables_dir), _mentions(spark, tables_dir))


@job
def forecast_direction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance that each token closes higher the next day, by models learned from earlier months."""
    root = run_folder(spark, "forecast")
    return forecast.forecast_direction(spark, _closes(spark, tables_dir), _mentions(spark, tables_dir), root)


@job
def positive_news_mass(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next month's mean return by number of recent positive articles."""
    return sg.positive_news_mass(_closes(spark, tables_dir), _mentions(spark, tables_dir))


@job
def depeg_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spells that stable coins spend off their peg."""
    closes = mkt.daily_prices(tb.peg_ticks(spark, tables_dir))
    return sg.depeg_episodes(closes, tb.stable_pegs(spark, tables_dir), _mentions(spark, tables_dir))


# ---------------------------------------------------------------- daily responses


def _lake_by_token_day(spark: SparkSession, root: str) -> DataFrame:
    return sg.lake_by_token_day(lake.scan_lake(spark, root, lake.CLOSES), lake.scan_lake(spark, root, lake.MENTIONS))


@job
def load_news_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the daily news responses all or nothing; returns the article table."""
    root = run_folder(spark, "strict-news")
    ld.load_news_strict(spark, tb.daily_landing(spark, tables_dir), root, None, None)
    return lake.scan_lake(spark, root, lake.ARTICLES)


@job
def load_past_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add a past quarter to a lake that daily runs fill; returns its closes and mentions."""
    root = run_folder(spark, "past-range")
    lists = tb.coin_list(spark, tables_dir), tb.currency_list(spark, tables_dir)
    for start, end in (DAILY_RUNS, PAST_RANGE):
        _run_daily_load(
            spark,
            tb.daily_landing(spark, tables_dir),
            *lists,
            root,
            start,
            end,
            database=f"tokenpulse_{root.rsplit('-', 1)[-1]}",
        )
    return _lake_by_token_day(spark, root)


@job
def ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the daily responses into a whole lake; returns its closes and mentions."""
    root, checkpoint = _stream_root(spark, "ingest")
    ld.write_token_snapshot(spark, tb.coin_list(spark, tables_dir), tb.currency_list(spark, tables_dir), root, "tokens")
    stream = ingest.read_landing_stream(spark, tables_dir, "daily_landing.parquet")
    ingest.start_lake_stream(stream, root, checkpoint).awaitTermination()
    return _lake_by_token_day(spark, root)


@job
def watermark_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late closes and mentions that daily watermark refreshes of the daily responses leave out."""
    candidates = tk.token_candidates(tb.coin_list(spark, tables_dir), tb.currency_list(spark, tables_dir))
    root = run_folder(spark, "watermark-misses")
    return late_data.watermark_misses(tb.daily_landing(spark, tables_dir), candidates, root)


# ---------------------------------------------------------------- landed token lists


def _stored_history(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    lists = tb.token_lists(spark, tables_dir)
    triaged = ld.triage_token_lists(spark, lists, root, "history")
    folder = f"{root}/token_history"
    history = ls.token_history(lists, triaged)
    history.write.parquet(folder)
    return spark.read.schema(history.schema).parquet(folder)


@job
def load_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the token snapshot from the landed list responses."""
    return ld.load_tokens(spark, tb.token_lists(spark, tables_dir), run_folder(spark, "load-tokens"))


@job
def token_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each token was on the providers' lists, under which name."""
    return _stored_history(spark, tables_dir, run_folder(spark, "token-history"))


@job
def mentions_as_listed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the mention table with the tokens listed when each article appeared; return it."""
    root = run_folder(spark, "mentions-as-listed")
    history = _stored_history(spark, tables_dir, root)
    lake.write_table(ls.mentions_as_listed(tb.news_articles(spark, tables_dir), history), root, lake.MENTIONS)
    return lake.scan_lake(spark, root, lake.MENTIONS)
