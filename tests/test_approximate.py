"""Approximate and open-ended jobs checked against brute-force exact answers."""

from __future__ import annotations

import math

import pytest

import datetime as dt
import statistics

from tests.compare import duckdb_rows
from tokenpulse import jobs
from tokenpulse.operators.sentiment import articles_over_range
from tokenpulse.operators.mentions import MENTION_FACTS_CTE, MENTION_ELEMENTS_CTE

EXACT_DISTINCT = f"""
WITH {MENTION_FACTS_CTE}
SELECT token, CAST(date_trunc('month', timezone('UTC', published_at)) AS DATE) AS month,
       count(*) AS mentions, count(DISTINCT url) AS articles
FROM mentions GROUP BY 1, 2
"""

SCORES = f"""
WITH {MENTION_FACTS_CTE}
SELECT token, CAST(date_trunc('month', timezone('UTC', published_at)) AS DATE) AS month,
       list(token_sentiment_score ORDER BY token_sentiment_score) AS scores
FROM mentions WHERE token_sentiment_score IS NOT NULL GROUP BY 1, 2
"""

EXACT_DAILY = f"""
WITH {MENTION_FACTS_CTE}
SELECT token, CAST(timezone('UTC', published_at) AS DATE) AS day,
       count(*) AS mentions, count(DISTINCT url) AS articles
FROM mentions GROUP BY 1, 2
"""


def exact_range(start: str, end: str) -> str:
    return f"""
WITH {MENTION_FACTS_CTE}
SELECT token, count(*) AS mentions, count(DISTINCT url) AS articles FROM mentions
WHERE CAST(timezone('UTC', published_at) AS DATE) >= DATE '{start}'
  AND CAST(timezone('UTC', published_at) AS DATE) < DATE '{end}'
GROUP BY 1
"""


TICKER_COUNTS = f"""
WITH {MENTION_ELEMENTS_CTE}
SELECT item.ticker AS ticker, count(*) AS n FROM mention_elements
WHERE item.ticker IS NOT NULL GROUP BY 1
"""


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_approx_distinct_articles_within_five_percent(spark, data_dir, tables):
    folder = f"{data_dir}/{tables}"
    got = {(r.token, r.month): (r.mentions, r.approx_articles)
           for r in jobs.approx_distinct_articles_monthly(spark, folder).collect()}
    _, exact = duckdb_rows(EXACT_DISTINCT, folder)
    assert len(got) == len(exact)
    for token, month, mentions, articles in exact:
        m, approx = got[(token, month)]
        assert m == mentions
        assert abs(approx - articles) <= 0.05 * articles


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_daily_sketches_and_their_unions_within_five_percent(spark, data_dir, tables):
    folder = f"{data_dir}/{tables}"
    sketches = jobs.mention_sketches_daily(spark, folder)
    got = {(r.token, r.day): (r.mentions, r.approx_articles) for r in sketches.collect()}
    _, exact = duckdb_rows(EXACT_DAILY, folder)
    assert len(got) == len(exact)
    for token, day, mentions, articles in exact:
        m, approx = got[(token, day)]
        assert m == mentions
        assert abs(approx - articles) <= 0.05 * articles
    # Unions of stored days: the whole lake, and one month.
    for start, end in (("1970-01-01", "2100-01-01"), ("2024-01-01", "2024-02-01")):
        s, e = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
        union = {r.token: (r.mentions, r.approx_articles)
                 for r in articles_over_range(sketches, s, e).collect()}
        _, want = duckdb_rows(exact_range(start, end), folder)
        assert len(union) == len(want)
        for token, mentions, articles in want:
            m, approx = union[token]
            assert m == mentions
            assert abs(approx - articles) <= 0.05 * articles
    # Monthly unions of the daily sketches.
    monthly = {(r.token, r.month): (r.mentions, r.approx_articles)
               for r in articles_over_range(sketches, monthly=True).collect()}
    _, exact_months = duckdb_rows(EXACT_DISTINCT, folder)
    assert len(monthly) == len(exact_months)
    for token, month, mentions, articles in exact_months:
        m, approx = monthly[(token, month)]
        assert m == mentions
        assert abs(approx - articles) <= 0.05 * articles


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_approx_quantiles_within_rank_bound(spark, data_dir, tables):
    folder = f"{data_dir}/{tables}"
    got = {(r.token, r.month): r for r in jobs.approx_score_quantiles(spark, folder).collect()}
    _, exact = duckdb_rows(SCORES, folder)
    assert len(got) == len(exact)
    for token, month, scores in exact:
        r = got[(token, month)]
        n = len(scores)
        assert r.n == n
        for q, value in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, s in enumerate(scores) if s == value]
            assert ranks, f"{value} is not a score of the group"
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_heavy_hitters(spark, data_dir, tables):
    folder = f"{data_dir}/{tables}"
    got = {r.ticker: r.approx_count for r in jobs.approx_top_tickers(spark, folder).collect()}
    _, counts = duckdb_rows(TICKER_COUNTS, folder)
    total = sum(n for _, n in counts)
    exact = dict(counts)
    for ticker, n in exact.items():
        if n >= 0.01 * total:
            assert ticker in got
        if n < 0.005 * total:
            assert ticker not in got
    for ticker, approx in got.items():
        assert abs(approx - exact[ticker]) <= 0.005 * total


def test_mood_index_is_bounded_and_covers_every_close(spark, sf001):
    mood = jobs.market_mood_index(spark, sf001)
    closes = jobs.sentiment_vs_price(spark, sf001)
    assert mood.count() == closes.count()
    lo, hi = mood.selectExpr("min(mood)", "max(mood)").first()
    assert 0.0 <= lo <= hi <= 100.0


def _mood_by_hand(panel_rows, window_days=7):
    """The mood index recomputed row by row from the panel, by its documented formula."""
    rows = {(r.symbol, r.collected_at): r for r in panel_rows}
    out = {}
    for (symbol, day), r in rows.items():
        window = [rows.get((symbol, day - dt.timedelta(days=k))) for k in range(window_days)]
        window = [w for w in window if w is not None]
        scored = [w for w in window if w.mean_score is not None and w.mentions is not None]
        wn = sum(w.mentions for w in scored) if scored else None
        ws = sum(w.mean_score * w.mentions for w in scored) if scored else None
        sentiment = None
        if ws is not None and wn:
            sentiment = max(-1.0, min(1.0, ws / wn / 0.35))
        past = rows.get((symbol, day - dt.timedelta(days=window_days)))
        momentum = None
        if past is not None and past.price and r.price is not None:
            momentum = math.tanh(10.0 * (r.price / past.price - 1.0))
        returns = [w.daily_return for w in window if w.daily_return is not None]
        calm = None
        if len(returns) >= 2:
            calm = 1.0 - 2.0 * min(1.0, 20.0 * statistics.stdev(returns))
        parts = [p for p in (sentiment, momentum, calm) if p is not None]
        mood = 50.0 * (1.0 + sum(parts) / len(parts)) if parts else None
        out[(symbol, day)] = (sentiment, momentum, calm, mood)
    return out


def _near(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_mood_index_matches_its_formula_by_hand(spark, data_dir, tables):
    folder = f"{data_dir}/{tables}"
    want = _mood_by_hand(jobs.sentiment_vs_price(spark, folder).collect())
    got = jobs.market_mood_index(spark, folder).collect()
    assert len(got) == len(want)
    for r in got:
        expected = want[(r.symbol, r.collected_at)]
        actual = (r.sentiment_component, r.momentum_component, r.calm_component, r.mood)
        assert all(_near(a, b) for a, b in zip(actual, expected)), (r, expected)
