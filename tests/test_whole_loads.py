"""Jobs that account for, compare, rebuild and date whole loads, against states built by SQL."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import duckdb
import pytest

from tests.compare import assert_same_rows, spark_rows
from tokenpulse import jobs
from tokenpulse.plans.daily import LANDING_TO_DAILY_CLOSES_SQL, RUN_DAILY_LOAD_SQL, one_archive, rebuild_lake
from tokenpulse.plans.load import LOAD_MARKET_SQL
from tokenpulse.plans.report import LOAD_REPORT_SQL
from tokenpulse.session import run_folder
from tokenpulse.sources import lake, tables
from tokenpulse.sources.landing import LOAD_NEWS_SQL
from tokenpulse.sources.token_lists import GOOD_LISTS_CTE, SNAPSHOT_TOKENS_CTE

NEWEST_LISTS = f"""
WITH {GOOD_LISTS_CTE},
pages AS (
    SELECT 0 AS snapshot, kind, page, response_id FROM good_lists
    QUALIFY row_number() OVER (PARTITION BY kind, page ORDER BY fetched_at DESC, response_id DESC) = 1
),
{SNAPSHOT_TOKENS_CTE}
"""


@pytest.fixture(params=["sf001", "odd"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def con(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("coin_list", "currency_list", "daily_landing", "token_lists"):
        con.execute(f"CREATE TABLE {name} AS FROM read_parquet('{folder}/{name}.parquet')")
    con.execute("CREATE VIEW landing AS FROM daily_landing")
    return con


def test_report_accounts_for_every_response(spark, folder, con):
    rel = con.sql(LOAD_REPORT_SQL)
    assert_same_rows(spark_rows(jobs.load_report(spark, folder)), (rel.columns, rel.fetchall()))


def test_changes_between_two_loads(spark, folder, con):
    def rows() -> Counter:
        found = Counter()
        for table, time, sql in (("articles", "published_at", LOAD_NEWS_SQL), ("prices", "date", LOAD_MARKET_SQL)):
            for day, *row in con.sql(f"SELECT CAST({time} AS DATE), CAST(r AS VARCHAR) FROM ({sql}) r").fetchall():
                found[table, day, *row] += 1
        return found

    new = rows()
    con.execute("CREATE OR REPLACE VIEW landing AS FROM daily_landing WHERE fetched_at < TIMESTAMPTZ '2024-01-15 00:00:00+00'")
    old = rows()
    want = defaultdict(lambda: [0, 0, 0, 0])
    for place, side in enumerate((old, new, new - old, old - new)):
        for (table, day, _), n in side.items():
            want[table, day][place] += n
    got = {tuple(r[:2]): list(r[2:]) for r in jobs.lake_changes(spark, folder).collect()}
    assert got == {key: counts for key, counts in want.items() if counts[2] or counts[3]}


def test_closes_as_they_were_known(spark, folder, con):
    found = jobs.close_revisions(spark, folder).collect()
    columns = "symbol, collected_at, price, volume, market_cap"
    days = [r[0] for r in con.sql("SELECT DISTINCT CAST(fetched_at AS DATE) FROM daily_landing ORDER BY 1").fetchall()]
    for day in days:
        con.execute(f"CREATE OR REPLACE VIEW landing AS FROM daily_landing WHERE CAST(fetched_at AS DATE) <= DATE '{day}'")
        known = [tuple(r[:5]) for r in found if r.known_from <= day and (r.known_to is None or r.known_to > day)]
        want = con.sql(f"SELECT {columns} FROM ({LANDING_TO_DAILY_CLOSES_SQL})").fetchall()
        assert Counter(known) == Counter(want), day
    # Each row is a longest run: the next one for the same day differs or comes after a gap.
    held = {(r.symbol, r.collected_at, r.known_from): r[2:5] for r in found}
    assert not any(held.get((r.symbol, r.collected_at, r.known_to)) == r[2:5] for r in found)


def test_rebuilt_from_responses_alone(spark, folder, con):
    con.execute(f"""
        CREATE OR REPLACE VIEW landing AS
        SELECT * REPLACE (response_id * 2 AS response_id) FROM read_parquet('{folder}/landing.parquet')
        UNION ALL BY NAME SELECT * REPLACE (response_id * 2 + 1 AS response_id) FROM daily_landing
    """)
    con.execute(f"CREATE OR REPLACE TABLE coin_list AS {NEWEST_LISTS} SELECT page * 1000000 + i AS position, id, symbol, name FROM listed_coins")
    con.execute(f"CREATE OR REPLACE TABLE currency_list AS {NEWEST_LISTS} SELECT code AS currency_code FROM listed_codes")
    rel = con.sql(f"""
        WITH c AS ({LANDING_TO_DAILY_CLOSES_SQL}),
        m AS (SELECT token, CAST(published_at AS DATE) AS day, count(*) AS mentions, avg(token_sentiment_score) AS mean_score
              FROM ({RUN_DAILY_LOAD_SQL}) GROUP BY 1, 2)
        SELECT coalesce(symbol, token) AS token, coalesce(collected_at, day) AS day, price, volume, market_cap,
               coalesce(mentions, 0) AS mentions, mean_score
        FROM c FULL JOIN m ON symbol = token AND collected_at = day
    """)
    assert_same_rows(spark_rows(jobs.rebuild_lake(spark, folder)), (rel.columns, rel.fetchall()))


def test_rebuilding_again_changes_nothing(spark, sf001):
    root = run_folder(spark, "rebuild")
    landing = one_archive(tables.daily_landing(spark, sf001).where(f"start_date < '{dt.date(2023, 12, 10)}'"))
    states = []
    for _ in range(2):
        rebuild_lake(spark, landing, tables.token_lists(spark, sf001), root)
        names = (lake.TOKENS, lake.ARTICLES, lake.PRICES, lake.CLOSES, lake.MENTIONS)
        states.append([Counter(map(str, lake.scan_lake(spark, root, name).collect())) for name in names])
    assert all(states[0]) and states[0] == states[1]
