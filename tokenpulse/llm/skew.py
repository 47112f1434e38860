"""Joins in which one key may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenpulse.functions.joins import bounded_broadcast, fits_broadcast

#: Summary rows that are sent to every task.
BROADCAST_ROWS = 1_000_000
#: Rows from which on a key is frequent. There are at most as many such keys as rows divided by this.
FREQUENT = 100_000


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: list[str], max_rows: int = BROADCAST_ROWS, frequent: int = FREQUENT
) -> DataFrame:
    """Inner join of rows with a summary that has one row a key and the key's number of rows as ``times``.

    A small summary is sent to every task. Of a larger one only the frequent keys are, so that their
    rows stay where they are; the others are shuffled. Both tables are read more than once, so
    they should be stored. Rows with a null key are left out.
    """
    if fits_broadcast(summary, max_rows):
        return rows.join(F.broadcast(summary), keys)
    often = bounded_broadcast(summary.where(F.col("times") >= frequent))
    rest = rows.join(often.select(keys), keys, "left_anti").join(summary.where(F.col("times") < frequent), keys)
    return rows.join(often, keys).unionByName(rest)
