"""Exact ranks over a whole table, without sorting it in one place."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tokenpulse.operators.mentions import MENTION_FACTS_CTE


def with_global_rank(rows: DataFrame, column: str, folder: str) -> DataFrame:
    """Add ``rank``, one more than the number of rows with a smaller value, and ``lower_share``.

    The share is that number by the number of rows with a value. Rows without a value are left out.

    Each value is counted once, and the distinct values are sorted by range. A value's rank then
    follows from the running count in its range and from the sizes of the ranges before, of which
    there are no more than partitions. The counted values are written to ``folder`` (a new one), so
    that ranges stay what they are. A value that many rows share is one row until the last join.
    """
    spark = rows.sparkSession
    values = rows.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    values.repartitionByRange("value").withColumn("range", F.spark_partition_id()).write.parquet(folder)
    values = spark.read.parquet(folder)
    sizes = values.groupBy("range").agg(F.sum("n").alias("n")).orderBy("range").collect()
    total = sum(r.n for r in sizes)
    before = [(r["range"], upto - r.n) for r, upto in zip(sizes, accumulate(r.n for r in sizes), strict=True)]
    ranges = spark.createDataFrame(before, "range int, before bigint")
    upto = F.sum("n").over(Window.partitionBy("range").orderBy("value"))
    ranks = values.withColumn("upto", upto).join(F.broadcast(ranges), "range")
    lower = F.col("before") + F.col("upto") - F.col("n")
    ranks = ranks.select("value", (lower + 1).alias("rank"), (lower / F.lit(total)).alias("lower_share"))
    return rows.join(ranks, F.col(column) == F.col("value")).drop("value")


# Reference SQL (DuckDB, over the input tables): mentions from the most negative to the most positive.
MENTION_SCORE_RANKS_SQL = f"""
WITH {MENTION_FACTS_CTE}
SELECT published_at, url, token, token_name, token_sentiment_score,
       rank() OVER (ORDER BY token_sentiment_score) AS rank,
       (rank() OVER (ORDER BY token_sentiment_score) - 1) / count(*) OVER () AS lower_share
FROM mentions WHERE token_sentiment_score IS NOT NULL
"""
