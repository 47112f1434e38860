"""Late data that watermark refreshes leave out, against states rebuilt refresh by refresh."""

from __future__ import annotations

from collections import Counter

import duckdb
import pytest

from tokenpulse import jobs
from tokenpulse.plans.daily import LANDING_TO_DAILY_CLOSES_SQL, RUN_DAILY_LOAD_SQL


def _misses_by_rebuilding(tables_dir: str) -> dict:
    """The same report from the whole state of both tables at every refresh."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("coin_list", "currency_list", "daily_landing"):
        con.execute(f"CREATE TABLE {name} AS FROM read_parquet('{tables_dir}/{name}.parquet')")
    days = con.sql("SELECT DISTINCT CAST(fetched_at AS DATE) FROM daily_landing ORDER BY 1").fetchall()
    missed, closes, mentions = Counter(), Counter(), Counter()
    for (refresh,) in days:
        con.execute(
            f"CREATE OR REPLACE VIEW landing AS FROM daily_landing WHERE CAST(fetched_at AS DATE) <= DATE '{refresh}'"
        )
        now = Counter(con.sql(f"SELECT collected_at, symbol, price, volume, market_cap FROM ({LANDING_TO_DAILY_CLOSES_SQL})").fetchall())
        if closes:
            mark = max(row[0] for row in closes)
            for row in now - closes:
                if row[0] < mark:
                    missed[refresh, "closes", row[1], row[0]] += 1
        closes = now
        now = Counter(con.sql(f"SELECT published_at, token, * EXCLUDE (published_at, token) FROM ({RUN_DAILY_LOAD_SQL})").fetchall())
        if mentions:
            mark = max(row[0] for row in mentions)
            for row, n in (now - mentions).items():
                if row[0] <= mark:
                    missed[refresh, "mentions", row[1], row[0].date()] += n
        mentions = now
    return dict(missed)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_misses_match_states_rebuilt_at_every_refresh(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    got = {tuple(r)[:4]: r.missed for r in jobs.watermark_misses(spark, tables_dir).collect()}
    want = _misses_by_rebuilding(tables_dir)
    assert {name for _, name, _, _ in want} == {"closes", "mentions"}
    assert got == want
