"""Prices around mentions, score sketches, lake differences and streamed reactions, on made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

import numpy as np
import pytest

from tokenpulse import schemas
from tokenpulse.operators.sentiment import score_quantiles, score_quantiles_by_range, score_sketches_daily
from tokenpulse.plans.difference import lake_difference
from tokenpulse.plans.forecast import forecast_direction
from tokenpulse.session import run_folder
from tokenpulse.sources import lake
from tokenpulse.streaming import reactions

MENTION = [("0.5", "CRYPTO:AAA", "Neutral", "0.1")]


def at(day: int, hour: int = 0, minute: int = 0, second: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, 1 + day, hour, minute, second)


def mentions(spark, *rows):
    """Mentions of (token, time, url, score)."""
    columns = "token string, published_at timestamp, url string, token_sentiment_score double, token_name string"
    return spark.createDataFrame([(*row, row[0]) for row in rows], columns)


def ticks(spark, *rows):
    return spark.createDataFrame([(t, symbol, price, 1.0, 1.0) for symbol, t, price in rows], schemas.TICKS)


def articles(spark, *rows):
    return spark.createDataFrame([(t, url, url, "s", "s.example", None, 0.1, "Neutral", MENTION) for t, url in rows], schemas.ARTICLES)


def test_merged_sketches_answer_within_their_error(spark):
    n = 20_000
    rows = spark.range(n).selectExpr("'A' AS token", "timestamp'2024-01-01' + make_interval(0, 0, 0, CAST(id % 60 AS INT)) AS published_at", f"(id * 7919 % {n}) / {n} AS token_sentiment_score")
    found = score_quantiles(score_sketches_daily(rows), ranks=(0.1, 0.5, 0.9)).first()
    assert found.scored == n
    for rank, value in ((0.1, found.p10), (0.5, found.p50), (0.9, found.p90)):
        assert value == pytest.approx(rank, abs=0.02)


def test_lake_difference_counts_repeated_rows(spark):
    old, new = run_folder(spark, "difference"), run_folder(spark, "difference")
    same = [(at(0), "a"), (at(0), "a"), (at(1), "b")]
    lake.write_table(articles(spark, *same, (at(2), "c"), (at(2), "c"), (at(2), "d"), (at(4), "gone")), old, lake.ARTICLES)
    lake.write_table(articles(spark, *same, (at(2), "c"), (at(2), "d"), (at(3), "e"), (at(3), "e")), new, lake.ARTICLES)
    assert Counter({r.url: r.change for r in lake_difference(spark, old, new, lake.ARTICLES).collect()}) == {"c": -1, "gone": -1, "e": 2}
    assert lake_difference(spark, old, old, lake.ARTICLES).isEmpty()


def test_ranges_are_answered_within_their_error(spark):
    end, ranges = dt.date(2024, 3, 1), (7, 30)
    rows = spark.range(6000).selectExpr(
        "'A' AS token", "timestamp'2024-01-20' + make_interval(0, 0, 0, CAST(id % 45 AS INT)) AS published_at", "(id * 7919 % 500) / 500 AS token_sentiment_score"
    )
    found = {r.days: r for r in score_quantiles_by_range(score_sketches_daily(rows), end, ranges).collect()}
    for days in ranges:
        first = dt.datetime(2024, 3, 1) - dt.timedelta(days=days)
        scores = sorted(r.token_sentiment_score for r in rows.collect() if first <= r.published_at < dt.datetime(2024, 3, 1))
        n = len(scores)
        assert found[days].n == n
        for q, value in ((0.1, found[days].p10), (0.5, found[days].p50), (0.9, found[days].p90)):
            ranks = [k for k, score in enumerate(scores, 1) if score == value]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= 0.02 * n + 1
    assert score_quantiles_by_range(score_sketches_daily(rows), dt.date(2023, 1, 1), ranges).isEmpty()


def test_forecasts_minimise_the_loss_of_earlier_days(spark):
    draw = random.Random(5)
    first = dt.date(2024, 1, 1)
    prices, scores = {}, {}
    for token in "ABC":
        price = 10.0
        for k in range(90):
            day = first + dt.timedelta(days=k)
            scores[token, day] = draw.uniform(-1, 1)
            if draw.random() > 0.05:
                prices[token, day] = price
            price *= math.exp(0.3 * draw.gauss(scores[token, day], 1))
    closes = spark.createDataFrame([(day, token, 1.0, price, 1.0) for (token, day), price in prices.items()], "collected_at date, symbol string, volume double, price double, market_cap double")
    news = mentions(spark, *[(token, dt.datetime(day.year, day.month, day.day, 5), "u", score) for (token, day), score in scores.items()])
    got = {(r.token, r.day): r for r in forecast_direction(spark, closes, news, run_folder(spark, "forecast")).collect()}

    day_after, week = dt.timedelta(days=1), dt.timedelta(days=7)
    rows = {}
    for (token, day), price in prices.items():
        if (token, day - week) in prices:
            recent = [scores[token, d] for d in (day - k * day_after for k in range(7)) if (token, d) in scores]
            later = prices.get((token, day + day_after))
            change = max(-1.0, min(1.0, price / prices[token, day - week] - 1))
            rows[token, day] = (1.0, sum(recent) / len(recent), change), None if later is None else later > price
    want = {}
    for month in (first, dt.date(2024, 2, 1), dt.date(2024, 3, 1)):
        past = [(x, rose) for (_, day), (x, rose) in rows.items() if rose is not None and day + day_after < month]
        if not past:
            continue
        x, y = np.array([p[0] for p in past]), np.array([p[1] for p in past], float)
        weights, penalty = np.zeros(3), np.diag([0, 0.001, 0.001])
        for _ in range(50):
            p = 1 / (1 + np.exp(-x @ weights))
            slope = x.T @ (p - y) / len(y) + penalty @ weights
            weights -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x / len(y) + penalty, slope)
        for (token, day), (features, rose) in rows.items():
            if day.replace(day=1) == month:
                want[token, day] = 1 / (1 + math.exp(-np.dot(features, weights))), y.mean(), rose
    assert got.keys() == want.keys()
    for key, (probability, base_rate, rose) in want.items():
        assert got[key].probability == pytest.approx(probability, rel=1e-4)
        assert (got[key].base_rate, got[key].rose) == (pytest.approx(base_rate), rose)
