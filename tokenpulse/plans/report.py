"""What became of everything a load received."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tokenpulse import schemas
from tokenpulse.plans import load
from tokenpulse.sources import lake
from tokenpulse.sources import landing as land
from tokenpulse.sources.landing import TRIAGE_CTE, _feed_cte

REPORT = "load_report"


def _per_response(rows: DataFrame, name: str, value: Column | None = None) -> DataFrame:
    """Rows, or the sum of a value, by the response they came from."""
    return rows.groupBy("response_id").agg((F.count(F.lit(1)) if value is None else F.sum(value)).alias(name))


def load_report(spark: SparkSession, root: str, run_ids: list[str]) -> DataFrame:
    """Account for the responses of some loads, by kind and requested day, and store it in the lake.

    Responses are rejected, superseded by a later one for the same request, or extracted. Extracted
    rows are quarantined, written, or dropped: outside the requested range, beyond the most relevant
    articles, of unknown coins, or replaced by what landed later. ``written`` counts the rows that lie
    in the lake now. Everything comes from what the loads recorded; no body is read again.
    """

    def recorded(location: str, schema: T.StructType) -> DataFrame:
        return lake.read_run_table(spark, location, schema).where(F.col("run_id").isin(run_ids)).drop("run_id")

    triaged = recorded(lake.path(root, load.TRIAGE), schemas.TRIAGE)
    accepted = F.col("verdict") == land.ACCEPTED
    extraction = recorded(load._audit_path(root, load.EXTRACTION), T.StructType([load.RESPONSE, T.StructField("rows_extracted", T.LongType())]))
    bad = recorded(lake.path(root, lake.QUARANTINE), T.StructType([load.RESPONSE]))
    sources = [
        lake.scan_stored(spark, root, table, lake.partition_values(spark, root, table), load.RESPONSE).select(load.RESPONSE.name)
        for table in (lake.ARTICLES, lake.PRICES)
    ]
    written = sources[0].unionByName(sources[1]).where(F.col(load.RESPONSE.name).isNotNull())
    # Every response extracted was the one its request uses.
    used = extraction.select("response_id", F.col("rows_extracted").alias("extracted"), F.lit(1).alias("used"))
    rows = triaged.join(used, "response_id", "left")
    rows = rows.join(_per_response(bad, "quarantined"), "response_id", "left")
    rows = rows.join(_per_response(written, "written"), "response_id", "left")
    counts = {name: F.coalesce(F.sum(name), F.lit(0)) for name in ("extracted", "quarantined", "written")}
    report = rows.groupBy("kind", "start_date").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(~accepted).alias("rejected"),
        F.count_if(accepted & F.col("used").isNull()).alias("superseded"),
        *[value.alias(name) for name, value in counts.items()],
    )
    dropped = (F.col("extracted") - F.col("quarantined") - F.col("written")).alias("dropped")
    report = report.select("kind", "start_date", "responses", "rejected", "superseded", "extracted", "quarantined", dropped, "written")
    return lake.write_run_table(report, load._audit_path(root, REPORT), "+".join(sorted(run_ids)), rebalance=False)


# Reference SQL (DuckDB, over the input tables) for one load of all news and market responses.
LOAD_REPORT_SQL = f"""
WITH {load.LOADED_TICKS_CTE}, {_feed_cte('chosen')},
ranked AS (
    SELECT response_id, row_number() OVER (
               PARTITION BY response_id ORDER BY relevance_score DESC NULLS LAST, published_at) AS rank
    FROM converted
    WHERE overall_sentiment_score IS NOT NULL
      AND published_at >= start_date AND published_at < end_date
),
latest AS (
    SELECT response_id FROM stamped
    QUALIFY dense_rank() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC, response_id DESC) = 1
),
counts AS (
    SELECT response_id, 1 AS extracted, 0 AS quarantined, 0 AS written FROM aligned
    UNION ALL
    SELECT response_id, 1, CAST(published_at IS NULL OR overall_sentiment_score IS NULL AS INTEGER), 0 FROM converted
    UNION ALL SELECT response_id, 0, 0, 1 FROM latest
    UNION ALL SELECT response_id, 0, 0, 1 FROM ranked WHERE rank <= 200
),
per_response AS (
    SELECT response_id, sum(extracted) AS extracted, sum(quarantined) AS quarantined, sum(written) AS written
    FROM counts GROUP BY 1
)
SELECT kind, start_date, count(*) AS responses, count(reason) AS rejected,
       count(*) FILTER (WHERE reason IS NULL AND NOT chosen) AS superseded,
       CAST(coalesce(sum(extracted), 0) AS BIGINT) AS extracted,
       CAST(coalesce(sum(quarantined), 0) AS BIGINT) AS quarantined,
       CAST(coalesce(sum(extracted - quarantined - written), 0) AS BIGINT) AS dropped,
       CAST(coalesce(sum(written), 0) AS BIGINT) AS written
FROM triage LEFT JOIN per_response USING (response_id) GROUP BY 1, 2
"""
