"""Forecasts of each token's next daily price move, learned month by month from earlier days."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenpulse.functions.time import month_of
from tokenpulse.operators.signals import days_away, weekly_signals

FEATURES = ["score", "change"]
#: Weight of half the squared coefficients against the mean log loss.
PENALTY = 0.001

MODELS = "month date, intercept double, score_weight double, change_weight double, base_rate double, trained_on bigint"


def examples(closes: DataFrame, mentions: DataFrame) -> DataFrame:
    """Per close with a week of news and prices: token, day, score, change (within 1) and ``rose``.

    ``rose`` tells whether the next calendar day's close is higher; null without one.
    """
    rows = weekly_signals(closes, mentions)
    rows = rows.withColumn("rose", F.max("price").over(days_away(1, 1)) > F.col("price"))
    known = rows.where("mean_score_7d IS NOT NULL AND price_change_7d IS NOT NULL")
    change = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("price_change_7d")))
    return known.select("token", "day", F.col("mean_score_7d").alias("score"), change.alias("change"), "rose")


def train(rows: DataFrame, month: dt.date) -> tuple | None:
    """The model for a month from all outcomes known before it; None if they are all alike."""
    past = rows.where(F.col("rose").isNotNull() & (F.date_add("day", 1) < F.lit(month)))
    known, up = past.agg(F.count(F.lit(1)), F.count_if("rose")).first()
    if not 0 < up < known:
        return None
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        past.select(*FEATURES, F.col("rose").cast("double").alias("label"))
    )
    fitted = LogisticRegression(regParam=PENALTY, standardization=False, tol=1e-10, maxIter=500).fit(vectors)
    return month, float(fitted.intercept), *map(float, fitted.coefficients), up / known, known


def forecast_direction(spark: SparkSession, closes: DataFrame, mentions: DataFrame, root: str) -> DataFrame:
    """Probability that each token closes higher the next day, from a week of news and prices.

    Each calendar month has a model of its own, learned from all tokens' days before it, so no
    forecast knows its future. The examples and the models are written below ``root``. There are as
    many fits as months; each is a few passes over the examples, which have one row per token and day.
    """
    examples(closes, mentions).write.parquet(f"{root}/examples")
    rows = spark.read.parquet(f"{root}/examples")
    months = [r[0] for r in rows.select(month_of(F.col("day")).alias("m")).distinct().orderBy("m").collect()]
    models = [model for month in months if (model := train(rows, month))]
    spark.createDataFrame(models, MODELS).coalesce(1).write.parquet(f"{root}/models")
    by_month = F.broadcast(spark.read.schema(MODELS).parquet(f"{root}/models"))
    up = F.col("intercept") + F.col("score_weight") * F.col("score") + F.col("change_weight") * F.col("change")
    return rows.join(by_month, month_of(F.col("day")) == F.col("month")).select(
        "token", "day", (1 / (1 + F.exp(-up))).alias("probability"), "base_rate", "rose"
    )
