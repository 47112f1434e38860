"""What a second load changed: the rows that one lake has and another doesn't."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenpulse.sources import lake


def _digests(spark: SparkSession, root: str, table: str, side: str) -> DataFrame:
    """Per partition: its rows, and sums that equal rows in any order leave equal."""
    schema, _, partition = lake.LAYOUT[table]
    columns = [f.name for f in schema.fields]
    # As text, since a hash of columns passes over nulls and so can't tell where they are.
    text = F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
    rows = lake.scan_lake(spark, root, table).select(partition().alias("partition"), F.xxhash64(text).alias("x"), F.hash(text).alias("y"))
    # Wide sums, as repeated rows would cancel each other out in a XOR.
    total = F.sum(F.col("x").cast("decimal(20,0)"))
    return rows.groupBy("partition").agg(F.struct(F.count(F.lit(1)).alias("rows"), total, F.sum("y")).alias(side))


def _changed_days(spark: SparkSession, old_root: str, new_root: str, table: str) -> list[tuple]:
    """Partitions that differ, with their old and new number of rows: a list bounded by the calendar."""
    both = _digests(spark, old_root, table, "old").join(_digests(spark, new_root, table, "new"), "partition", "full")
    held = [F.coalesce(f"{side}.rows", F.lit(0)) for side in ("old", "new")]
    return [tuple(r) for r in both.where(~F.col("old").eqNullSafe(F.col("new"))).select("partition", *held).collect()]


def lake_changes(spark: SparkSession, old_root: str, new_root: str, tables: list[str], out: str) -> DataFrame:
    """Per table and day: rows in the old and the new lake, and how many were added and removed.

    Only days with a change are there, and only tables with one partition a day may be named. The
    added and removed rows themselves are written to ``out``, a folder for each table, with ``change``
    as in ``lake_difference``. A changed value counts once as removed and once as added.
    """
    parts = []
    for table in tables:
        held = _changed_days(spark, old_root, new_root, table)
        difference = _row_difference(spark, old_root, new_root, table, [day for day, _, _ in held])
        difference.write.parquet(f"{out}/{table}")
        rows = spark.read.schema(difference.schema).parquet(f"{out}/{table}")
        added, removed = F.greatest("change", F.lit(0)), F.greatest(-F.col("change"), F.lit(0))
        counts = rows.groupBy(lake.LAYOUT[table][2]().alias("day")).agg(F.sum(added).alias("added"), F.sum(removed).alias("removed"))
        days = spark.createDataFrame(held, "day date, rows_old bigint, rows_new bigint")
        parts.append(days.join(counts, "day").select(F.lit(table).alias("table_name"), "day", "rows_old", "rows_new", "added", "removed"))
    return functools.reduce(DataFrame.unionByName, parts)


def lake_difference(spark: SparkSession, old_root: str, new_root: str, table: str) -> DataFrame:
    """Rows of a partitioned table that were added or removed between two lakes.

    ``change`` is how many more times the new lake has the row, negative if fewer; repeated rows count.
    Partitions with equal digests are not compared row by row, so the work beyond one narrow pass
    follows the days that differ.
    """
    changed = [day for day, _, _ in _changed_days(spark, old_root, new_root, table)]
    return _row_difference(spark, old_root, new_root, table, changed)


def _row_difference(spark: SparkSession, old_root: str, new_root: str, table: str, changed: list) -> DataFrame:
    sides = [lake.scan_lake_partitions(spark, root, table, changed).withColumn("n", F.lit(n)) for root, n in ((old_root, -1), (new_root, 1))]
    columns = [c for c in sides[0].columns if c != "n"]
    return sides[0].unionByName(sides[1]).groupBy(*columns).agg(F.sum("n").alias("change")).where("change <> 0")
