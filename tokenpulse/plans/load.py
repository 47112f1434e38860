"""Loading landed responses into the lake.

Each load runs as a few Spark jobs over *all* requests of a date range at once, never a
loop over days or tokens on the driver:

1. Triage every landed response once (parse, verdict, reason) and write the small result
   (no bodies) to the ``triage`` table; rejected responses go to ``rejects``.
2. Per request pick the chosen response (latest accepted landing) by an aggregate over the
   triage table, and decode only those bodies: the chosen ids are a broadcast semi-join
   (after a size check) in front of the parse.
3. Write the extracted batch as the audit copy and continue from that written copy, which
   cuts the lineage back to the JSON and is never parsed twice.
4. Rebuild the lake rows of every day the load's requests cover, from the stored extracts of
   all chosen responses covering it, whichever load extracted them. So a rerun changes
   nothing, a later empty response clears its day, and loads may come in any order. Price ticks
   that came from no response stay.
5. Record the load's totals, which the writes above count as they go.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tokenpulse import schemas
from tokenpulse.functions.joins import bounded_broadcast
from tokenpulse.functions.sqltext import utc_midnight
from tokenpulse.functions.time import day_of
from tokenpulse.operators import articles as art
from tokenpulse.operators import market as mkt
from tokenpulse.operators.tokens import TOKENS_CTE, price_coins, token_candidates
from tokenpulse.sources import lake
from tokenpulse.sources import landing as land
from tokenpulse.sources import token_lists as tl

TRIAGE = "triage"
NEWS_BATCHES = "news_batches"
MARKET_BATCHES = "market_batches"
STRICT_BATCHES = "strict_news_batches"
TOKEN_SNAPSHOTS = "token_snapshots"
EXTRACTION = "extraction"
TOTALS = "load_totals"
# Stored with each article and tick: the response it came from, null for rows from elsewhere.
RESPONSE = T.StructField("response_id", T.LongType())


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def run_id_for(kind: str, start, end) -> str:
    """A run id derived from the load's parameters, so a rerun replaces its own records."""
    return "-".join([kind, *("open" if d is None else _as_date(d).isoformat() for d in (start, end))])


def in_load_range(landing: DataFrame, kind: str, start, end) -> DataFrame:
    """Landing rows of one kind whose requested start_date lies in [start, end).

    A bound of None leaves that side open.
    """
    rows = landing.where(F.col("kind") == kind)
    if start is not None:
        rows = rows.where(F.col("start_date") >= F.lit(_as_date(start)))
    if end is not None:
        rows = rows.where(F.col("start_date") < F.lit(_as_date(end)))
    return rows


@dataclass
class Triaged:
    """Triage of one load: every response's verdict and the chosen response per request."""

    table: DataFrame
    chosen: DataFrame
    totals: dict[str, int]


def triage_and_record(spark: SparkSession, landing: DataFrame, root: str, run_id: str) -> Triaged:
    """Triage the landing rows, write triage and rejects tables, return both read back."""
    totals: dict[str, int] = {}
    t = lake.write_run_table(
        land.triage(landing), lake.path(root, TRIAGE), run_id, totals=totals,
        responses=F.count(F.lit(1)), accepted=F.count_if(F.col("verdict") == land.ACCEPTED),
    )
    lake.write_run_table(
        t.where(F.col("verdict") == land.REJECTED), lake.path(root, lake.REJECTS), run_id,
        rebalance=False,
    )
    accepted = t.where(F.col("verdict") == land.ACCEPTED)
    best = F.max(F.struct("fetched_at", "response_id"))
    chosen = accepted.groupBy(*land.REQUEST).agg(best.alias("b")).select(
        F.col("b.response_id").alias("response_id")
    )
    return Triaged(t, chosen, totals)


def record_totals(spark: SparkSession, root: str, run_id: str, kind: str, totals: dict[str, int]) -> DataFrame:
    """Write one row for a load: its responses, and the rows extracted and quarantined."""
    row = (kind, *(totals.get(name) for name in ("responses", "accepted", "extracted", "quarantined")))
    return lake.write_run_table(spark.createDataFrame([row], schemas.LOAD_TOTALS), _audit_path(root, TOTALS), run_id, rebalance=False)


def load_totals(spark: SparkSession, root: str) -> DataFrame:
    """Totals of every load into a lake, with its ``run_id``."""
    return lake.read_run_table(spark, _audit_path(root, TOTALS), schemas.LOAD_TOTALS)


def chosen_near_run(spark: SparkSession, root: str, run_id: str, kind: str) -> tuple[DataFrame, DataFrame]:
    """(chosen responses of requests near a run's dates, those of them that the run holds).

    Both have the request columns, response_id and ``won_in``, the run whose extract holds the
    response. Only requests whose [start_date, end_date) overlaps the span of the run's own
    are read back from the triage of all runs: every request covering a day the run touches
    lies there. The work follows the dates a run touches, not the age of the lake.
    """
    t = lake.read_run_table(spark, lake.path(root, TRIAGE), schemas.TRIAGE).where(F.col("kind") == kind)
    own = t.where(F.col("run_id") == run_id)
    lo, hi = own.agg(F.min("start_date"), F.max("end_date")).first()
    if lo is None:
        t = t.where(F.lit(False))
    else:
        t = t.where((F.col("start_date") < F.lit(hi)) & (F.col("end_date") > F.lit(lo)))
    # A response triaged by several runs counts as this run's, whose extract is the newest.
    order = F.struct("fetched_at", "response_id", (F.col("run_id") == run_id).alias("own"), "run_id")
    chosen = (
        t.groupBy(*land.REQUEST)
        .agg(F.max(F.when(F.col("verdict") == land.ACCEPTED, order)).alias("b"))
        .where(F.col("b").isNotNull())
        .select(*land.REQUEST, F.col("b.response_id").alias("response_id"), F.col("b.run_id").alias("won_in"))
    )
    return chosen, chosen.where(F.col("won_in") == run_id)


def request_days(requests: DataFrame) -> DataFrame:
    """The days [start_date, end_date) each request covers (guarded against empty ranges)."""
    return requests.where(F.col("start_date") < F.col("end_date")).select(
        "*", F.explode(F.sequence("start_date", F.date_sub("end_date", 1))).alias("day")
    )


def covered_months(spark: SparkSession, root: str, run_id: str, kind: str) -> list[dt.date]:
    """The months that a run's requests cover, whether or not rows are left in them."""
    _, own = chosen_near_run(spark, root, run_id, kind)
    return sorted({d.replace(day=1) for d in covered_days(own)})


def covered_days(requests: DataFrame) -> list[dt.date]:
    """The days that requests cover, once each: a list bounded by the calendar."""
    return [r[0] for r in request_days(requests).select("day").distinct().collect()]


def covering_extracts(spark: SparkSession, batch_path: str, schema, chosen: DataFrame, days: list) -> DataFrame:
    """Stored extracts of the chosen responses covering any of ``days``.

    A response's extract is read from the run where it won only, so a response that several
    runs extracted counts once, and other runs' folders are not read.
    """
    covering = request_days(chosen).where(F.col("day").isin(days)).select("response_id", F.col("won_in").alias("run_id")).distinct()
    runs = [r[0] for r in covering.select("run_id").distinct().collect()]
    return (
        lake.read_run_table(spark, batch_path, schema)
        .where(F.col("run_id").isin(runs))
        .join(bounded_broadcast(covering), ["response_id", "run_id"], "left_semi")
        .drop("run_id")
    )


def rebuild_articles(
    spark: SparkSession, root: str, run_id: str, feed_schema, chosen: DataFrame, days: list, k: int
) -> None:
    """Replace days of the article lake by what all chosen responses covering them give."""
    if not days:
        return
    extracts = covering_extracts(spark, _audit_path(root, NEWS_BATCHES), feed_schema, chosen, days)
    rebuilt = art.load_ready(extracts, k, keep=[RESPONSE.name]).where(day_of(F.col("published_at")).isin(days))
    lake.replace_partitions(
        spark, rebuilt, root, lake.ARTICLES, staging_folder(root, run_id), expected=days, also=(RESPONSE.name,)
    )


def _audit_path(root: str, key: str) -> str:
    return f"{lake.path(root, lake.AUDIT)}/{key}"


def record_extraction(
    spark: SparkSession, root: str, run_id: str, responses: DataFrame, counts: DataFrame
) -> DataFrame:
    """Write per-response extraction counts to the audit ``extraction`` table (read back)."""
    audit = responses.join(counts, "response_id", "left").select(
        "response_id",
        "kind",
        "request_key",
        "start_date",
        "end_date",
        "fetched_at",
        F.coalesce("rows_extracted", F.lit(0)).cast("bigint").alias("rows_extracted"),
    )
    return lake.write_run_table(audit, _audit_path(root, EXTRACTION), run_id, rebalance=False)


def record_articles(feed: DataFrame, root: str, run_id: str, totals: dict[str, int]) -> DataFrame:
    """Store a run's articles as sent (returned, read back), those that fail conversion, and the totals."""
    n = F.count(F.lit(1))
    feed = lake.write_run_table(feed, _audit_path(root, NEWS_BATCHES), run_id, totals=totals, extracted=n)
    bad = art.quarantine(art.with_conversions(feed))
    lake.write_run_table(bad, lake.path(root, lake.QUARANTINE), run_id, rebalance=False, totals=totals, quarantined=n)
    record_totals(feed.sparkSession, root, run_id, land.NEWS, totals)
    return feed


def load_news(
    spark: SparkSession,
    landing: DataFrame,
    root: str,
    start,
    end,
    run_id: str | None = None,
    k: int = art.ARTICLES_PER_REQUEST,
) -> DataFrame:
    """Load landed news responses of requests starting in [start, end) into the lake.

    Writes: ``triage``, ``rejects``, ``audit/news_batches`` (every article of each chosen
    response, as decoded), ``quarantine`` (articles whose time or score fails conversion),
    ``audit/extraction`` and the ``articles`` table by published day. Returns the articles of
    the days that the load's requests cover, read back from the lake.
    """
    run_id = run_id or run_id_for(land.NEWS, start, end)
    rows = in_load_range(landing, land.NEWS, start, end)
    tri = triage_and_record(spark, rows, root, run_id)

    responses = land.chosen_responses(rows, land.NEWS, tri.chosen)
    feed = record_articles(land.feed_articles(responses), root, run_id, tri.totals)

    counts = feed.groupBy("response_id").agg(F.count(F.lit(1)).alias("rows_extracted"))
    meta = tri.table.join(tri.chosen, "response_id", "left_semi")
    record_extraction(spark, root, run_id, meta, counts)

    chosen, own = chosen_near_run(spark, root, run_id, land.NEWS)
    days = covered_days(own)
    rebuild_articles(spark, root, run_id, feed.schema, chosen, days, k)
    return lake.scan_lake_partitions(spark, root, lake.ARTICLES, days)


def _distinct_days(spark: SparkSession, df: DataFrame, ts_col: str) -> list[dt.date]:
    """The UTC days present in ``df`` (at most one per calendar day: a bounded list)."""
    return [r[0] for r in df.select(day_of(F.col(ts_col)).alias("d")).distinct().collect()]


def load_news_strict(
    spark: SparkSession, landing: DataFrame, root: str, start, end, k: int = art.ARTICLES_PER_REQUEST
) -> DataFrame:
    """Load news all or nothing: a response with one bad article is refused whole.

    Refused responses go to ``failed_responses`` with the field that failed. Each request uses
    its latest accepted response that isn't refused; days left without articles are cleared.
    Returns the articles of the days that the requests cover.
    """
    run_id = run_id_for("strict-news", start, end)
    rows = in_load_range(landing, land.NEWS, start, end)
    tri = triage_and_record(spark, rows, root, run_id)
    feed = lake.write_run_table(
        land.feed_articles(land.accepted_responses(rows, land.NEWS)), _audit_path(root, STRICT_BATCHES), run_id
    )
    failed = lake.write_run_table(
        art.failed_responses(art.with_conversions(feed)), lake.path(root, lake.FAILED_RESPONSES), run_id, rebalance=False
    )
    good = tri.table.where(F.col("verdict") == land.ACCEPTED).join(
        bounded_broadcast(failed.select("response_id")), "response_id", "left_anti"
    )
    chosen = good.groupBy(*land.REQUEST).agg(F.max(F.struct("fetched_at", "response_id")).alias("b"))
    used = feed.join(bounded_broadcast(chosen.select("b.response_id")), "response_id", "left_semi")
    days = covered_days(tri.table)
    lake.replace_partitions(
        spark, art.load_ready(used, k), root, lake.ARTICLES, staging_folder(root, run_id), expected=days
    )
    return lake.scan_lake_partitions(spark, root, lake.ARTICLES, days)


def write_token_snapshot(
    spark: SparkSession, coins: DataFrame, currencies: DataFrame, root: str, run_id: str
) -> DataFrame:
    """Build the token dimension, write the snapshot and its audit copy; return candidates.

    The returned rows keep the coin list position, which decides the price coin per symbol.
    """
    candidates = token_candidates(coins, currencies)
    stamped = candidates.withColumn("written_at", F.lit(dt.datetime.now(dt.timezone.utc)))
    written = lake.write_run_table(
        stamped, _audit_path(root, TOKEN_SNAPSHOTS), run_id, rebalance=False
    ).drop("written_at")
    lake.write_table(written, root, lake.TOKENS, mode="overwrite")
    return written


def triage_token_lists(spark: SparkSession, lists: DataFrame, root: str, run_id: str) -> DataFrame:
    """Triage landed list responses once, record the rejected ones, return all of them."""
    triaged = lake.write_run_table(tl.triage_lists(lists), lake.path(root, lake.LIST_TRIAGE), run_id)
    rejected = triaged.where(F.col("verdict") == tl.REJECTED)
    lake.write_run_table(rejected, lake.path(root, lake.LIST_REJECTS), run_id, rebalance=False)
    return triaged


def load_tokens(spark: SparkSession, lists: DataFrame, root: str, run_id: str = "token-lists") -> DataFrame:
    """Replace the token snapshot by what the newest good page of each landed list gives."""
    triaged = triage_token_lists(spark, lists, root, run_id)
    responses = tl.used_responses(lists, tl.newest_per_page(triaged))
    write_token_snapshot(spark, tl.coins(responses), tl.currencies(responses), root, run_id)
    return lake.scan_lake(spark, root, lake.TOKENS)


def stored_token_candidates(spark: SparkSession, root: str) -> DataFrame | None:
    """The last written token snapshot with positions, or None when there is none yet."""
    snap_path = _audit_path(root, TOKEN_SNAPSHOTS)
    if not lake.exists(spark, snap_path):
        return None
    snaps = spark.read.parquet(snap_path)
    latest = snaps.agg(F.max_by("run_id", "written_at")).first()[0]
    return snaps.where(F.col("run_id") == latest).drop("run_id", "written_at")


def market_series(responses: DataFrame) -> DataFrame:
    """Parsed market responses as the series that are aligned, with their request."""
    return responses.select(
        "response_id",
        F.col("request_key").alias("coin_id"),
        "start_date",
        "end_date",
        "fetched_at",
        *[land.series(s) for s in land.SERIES],
    )


def record_ticks(responses: DataFrame, root: str, run_id: str, totals: dict[str, int]) -> DataFrame:
    """Align a run's market responses, store the ticks (returned, read back) and the totals."""
    aligned = mkt.align_series(market_series(responses))
    aligned = lake.write_run_table(
        aligned, _audit_path(root, MARKET_BATCHES), run_id, rebalance=False, totals=totals, extracted=F.count(F.lit(1))
    )
    record_totals(aligned.sparkSession, root, run_id, land.MARKET, totals)
    return aligned


def rebuild_prices(
    spark: SparkSession, root: str, run_id: str, schema, chosen: DataFrame, days: list, candidates: DataFrame
) -> DataFrame:
    """Bring ``days`` of the price lake to what all chosen responses covering them give.

    Where responses overlap, whichever landed last counts, not whichever was loaded last. Ticks of
    responses that their request no longer uses go. Returns the ticks of the chosen ones.
    """
    extracts = covering_extracts(spark, _audit_path(root, MARKET_BATCHES), schema, chosen, days)
    stamped = mkt.stamp_symbols(extracts, price_coins(candidates)).where(mkt.in_range() & day_of(F.col("date")).isin(days))
    symbols = candidates.select("symbol").distinct()
    return upsert_prices(spark, mkt.last_landed_per_key(stamped), root, staging_folder(root, run_id), days, symbols)


def upsert_prices(
    spark: SparkSession, new_ticks: DataFrame, root: str, staging: str, days: list | None = None, symbols: DataFrame | None = None
) -> DataFrame:
    """Merge new ticks into the price lake; only days with new rows, and ``days``, are rewritten.

    Per such day: old rows whose (symbol, date) no new row has, plus every new row. If the new ticks
    are all that responses give for ``symbols`` on ``days``, other ticks of these that came from a
    response go. The new rows are first written under ``staging`` (a folder for this run), which
    fixes them and cuts their lineage; the merged days are staged again before they replace the
    lake's partitions, so a failure leaves the old lake readable. Returns the new rows.
    """
    stage_new = f"{staging.rstrip('/')}/new_ticks"
    source = F.col(RESPONSE.name) if RESPONSE.name in new_ticks.columns else F.lit(None)
    columns = [f.name for f in schemas.TICKS.fields]
    new_ticks.select(*columns, source.cast("bigint").alias(RESPONSE.name)).write.mode("overwrite").parquet(stage_new)
    new = spark.read.schema(T.StructType([*schemas.TICKS.fields, RESPONSE])).parquet(stage_new)
    days = sorted({*(days or []), *_distinct_days(spark, new, "date")})
    if days:
        old = lake.scan_stored(spark, root, lake.PRICES, days, RESPONSE)
        if symbols is not None:
            rebuilt = bounded_broadcast(symbols.select(F.col("symbol").alias("rebuilt")))
            old = old.join(rebuilt, (F.col("symbol") == F.col("rebuilt")) & F.col(RESPONSE.name).isNotNull(), "left_anti")
        kept = old.join(new.select("symbol", "date").distinct(), ["symbol", "date"], "left_anti")
        lake.replace_partitions(spark, kept.unionByName(new), root, lake.PRICES, staging, expected=days, also=(RESPONSE.name,))
    return new.select(columns)


def load_market(
    spark: SparkSession,
    landing: DataFrame,
    coins: DataFrame | None,
    currencies: DataFrame | None,
    root: str,
    start,
    end,
    run_id: str | None = None,
) -> DataFrame:
    """Load landed market responses of requests starting in [start, end) into the lake.

    The token snapshot is rebuilt from the two lists when given; without them (for example
    when the coin list could not be fetched) the stored snapshot is reused. Returns the new
    ticks, read back from what was staged into the lake.
    """
    run_id = run_id or run_id_for(land.MARKET, start, end)
    if coins is not None and currencies is not None:
        candidates = write_token_snapshot(spark, coins, currencies, root, run_id)
    else:
        candidates = stored_token_candidates(spark, root)
        if candidates is None:
            raise ValueError("no coin list given and no stored token snapshot in the lake")
    rows = in_load_range(landing, land.MARKET, start, end)
    tri = triage_and_record(spark, rows, root, run_id)
    aligned = record_ticks(land.chosen_responses(rows, land.MARKET, tri.chosen), root, run_id, tri.totals)
    counts = aligned.groupBy("response_id").agg(F.count(F.lit(1)).alias("rows_extracted"))
    record_extraction(spark, root, run_id, tri.table.join(tri.chosen, "response_id", "left_semi"), counts)
    chosen, own = chosen_near_run(spark, root, run_id, land.MARKET)
    return rebuild_prices(spark, root, run_id, aligned.schema, chosen, covered_days(own), candidates)


def staging_folder(root: str, run_id: str) -> str:
    """Where a run stages intermediate tables; rewritten by a rerun of the same run id."""
    return f"{root.rstrip('/')}/_staging/{run_id}"


# Reference SQL (DuckDB, over the input tables) stating what the loads return when they
# cover the whole landing table.

def loaded_ticks_cte(start: str | None = None, end: str | None = None) -> str:
    """CTEs ending in ``new_ticks``: what a market load of requests starting in [start, end)
    adds to the price lake; without bounds, of all requests."""
    bounds = f"AND c.start_date >= DATE '{start}' AND c.start_date < DATE '{end}'" if start else ""
    return f"""
{TOKENS_CTE},
{land.TRIAGE_CTE},
{land._series_cte('chosen')},
price_coins AS (
    SELECT symbol, arg_max(coingecko_id, position) AS coingecko_id FROM token_candidates GROUP BY 1
),
stamped AS (
    SELECT a.date, pc.symbol, a.price, a.volume, a.market_cap, c.fetched_at, c.response_id, c.start_date
    FROM aligned a JOIN chosen c USING (response_id)
    JOIN price_coins pc ON pc.coingecko_id = c.request_key
    WHERE a.date >= {utc_midnight('c.start_date')} AND a.date < {utc_midnight('c.end_date')}
      {bounds}
),
new_ticks AS (
    SELECT date, symbol, price, volume, market_cap, start_date FROM (
        SELECT *, dense_rank() OVER (
                   PARTITION BY symbol, date ORDER BY fetched_at DESC, response_id DESC) AS dr
        FROM stamped
    ) WHERE dr = 1
)
"""


LOADED_TICKS_CTE = loaded_ticks_cte()

LOAD_MARKET_SQL = f"WITH {LOADED_TICKS_CTE} SELECT date, symbol, price, volume, market_cap FROM new_ticks"

UPSERT_PRICES_SQL = f"""
WITH {LOADED_TICKS_CTE}
SELECT date, symbol, price, volume, market_cap FROM market_ticks o
WHERE NOT EXISTS (SELECT 1 FROM new_ticks n WHERE n.symbol = o.symbol AND n.date = o.date)
UNION ALL
SELECT date, symbol, price, volume, market_cap FROM new_ticks
"""

# What the recorded totals of a news and a market load are.
LOAD_TOTALS_SQL = f"""
WITH {land.TRIAGE_CTE}, {land._feed_cte('chosen')}, {land._series_cte('chosen')},
responses AS (
    SELECT kind, count(*) AS responses, count(*) FILTER (WHERE reason IS NULL) AS accepted
    FROM triage GROUP BY 1
),
rows AS (
    SELECT 'news' AS kind, count(*) AS extracted,
           count(*) FILTER (WHERE published_at IS NULL OR overall_sentiment_score IS NULL) AS quarantined
    FROM converted
    UNION ALL
    SELECT 'market', count(*), NULL FROM aligned
)
SELECT kind, responses, accepted, extracted, quarantined FROM responses JOIN rows USING (kind)
"""
