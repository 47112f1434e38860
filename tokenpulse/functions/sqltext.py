"""Fragments for the DuckDB reference SQL that states what each query returns.

The reference SQL runs over the input tables registered as views under their names. These
helpers spell the library's rules once: numbers sent as text, UTC days and months.
"""

from __future__ import annotations

from tokenpulse.functions.numbers import DECIMAL_PATTERN

_PATTERN = DECIMAL_PATTERN.strip("^$")


def decimal_sql(expr: str) -> str:
    """The text as DOUBLE when, trimmed of spaces, it is a decimal number; else NULL."""
    return (
        f"(CASE WHEN regexp_full_match(trim({expr}), '{_PATTERN}') "
        f"THEN TRY_CAST(trim({expr}) AS DOUBLE) END)"
    )


def utc_day(expr: str) -> str:
    return f"CAST(timezone('UTC', {expr}) AS DATE)"


def utc_month(expr: str) -> str:
    return f"CAST(date_trunc('month', timezone('UTC', {expr})) AS DATE)"


def utc_midnight(date_expr: str) -> str:
    """Midnight UTC of a DATE as TIMESTAMPTZ."""
    return f"timezone('UTC', CAST({date_expr} AS TIMESTAMP))"
