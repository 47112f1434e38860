"""Run one ready-made job over a folder of input tables.

    python -m tokenpulse JOB TABLES_DIR [--out PATH] [--show N] [--master URL]

With ``--out`` the result is written as Parquet; otherwise the first rows are shown.

    python -m tokenpulse daily TABLES_DIR --root LAKE [--start DATE] [--end DATE]

loads the landed responses of requests from ``--start`` up to ``--end`` into a lake and
refreshes its models. Without dates it takes yesterday, in UTC.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from tokenpulse import jobs
from tokenpulse.plans.daily import DATABASE, default_range, run_daily_load
from tokenpulse.session import build_session
from tokenpulse.sources import tables


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if hasattr(fn, "__wrapped__") and fn.__module__ == jobs.__name__
    )


def daily(argv: list[str]) -> None:
    """The scheduled run over a lake that stays."""
    yesterday, today = default_range()
    parser = argparse.ArgumentParser(prog="tokenpulse daily", description=daily.__doc__)
    parser.add_argument("tables_dir")
    parser.add_argument("--root", required=True, help="folder of the lake")
    parser.add_argument("--start", type=dt.date.fromisoformat, default=yesterday)
    parser.add_argument("--end", type=dt.date.fromisoformat, default=today)
    parser.add_argument("--landing", default="landing", help="table of landed responses")
    parser.add_argument("--database", default=DATABASE)
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    run_daily_load(
        spark,
        tables.read_table(spark, args.tables_dir, args.landing),
        tables.coin_list(spark, args.tables_dir),
        tables.currency_list(spark, args.tables_dir),
        args.root,
        args.start,
        args.end,
        database=args.database,
    )


def main(argv: list[str] | None = None) -> None:
    argv = sys.argv[1:] if argv is None else argv
    if argv[:1] == ["daily"]:
        daily(argv[1:])
        return
    parser = argparse.ArgumentParser(prog="tokenpulse", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables_dir")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = getattr(jobs, args.job)(spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
