"""The Parquet lake: layout, readers, writers and table registration.

Layout under a lake root (every table is plain Parquet):

============  ==========================  ===================================
folder        partitioned by              contents
============  ==========================  ===================================
articles      published_date              validated news articles
tokens        (none)                      token dimension snapshot
prices        price_date                  price ticks, one (symbol, second) per load
closes        collected_month             daily closes
mentions      published_month             mention facts
mention_sketches  sketch_month            daily URL sketches per token
score_sketches    sketch_month            daily score sketches per token
rejects       run_id                      rejected responses with reason
quarantine    run_id                      articles that failed conversion
audit/<key>   run_id                      copies of extracted batches
============  ==========================  ===================================

Partition columns are storage details: readers drop them so that each table shows its
public schema. Replacing data uses dynamic partition overwrite: a write replaces exactly
the partitions it holds rows for, and Spark's commit moves the new files in only after
the job has succeeded. When a job reads the partitions it replaces, the new rows are first
staged as their own table, which also cuts the lineage.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tokenpulse import schemas
from tokenpulse.functions.time import day_of, month_of

ARTICLES = "articles"
TOKENS = "tokens"
PRICES = "prices"
CLOSES = "closes"
MENTIONS = "mentions"
MENTION_SKETCHES = "mention_sketches"
SCORE_SKETCHES = "score_sketches"
REJECTS = "rejects"
QUARANTINE = "quarantine"
AUDIT = "audit"

# Table folder -> (public schema, partition column, function deriving it).
LAYOUT: dict[str, tuple[T.StructType, str | None, Callable[[], Column] | None]] = {
    ARTICLES: (schemas.ARTICLES, "published_date", lambda: day_of(F.col("published_at"))),
    TOKENS: (schemas.TOKENS, None, None),
    PRICES: (schemas.TICKS, "price_date", lambda: day_of(F.col("date"))),
    CLOSES: (schemas.CLOSES, "collected_month", lambda: month_of(F.col("collected_at"))),
    MENTIONS: (schemas.MENTION_FACTS, "published_month", lambda: month_of(F.col("published_at"))),
    MENTION_SKETCHES: (schemas.MENTION_SKETCHES, "sketch_month", lambda: month_of(F.col("day"))),
    SCORE_SKETCHES: (schemas.SCORE_SKETCHES, "sketch_month", lambda: month_of(F.col("day"))),
}

COMPRESSION = "zstd"


# Responses that a strict load refused, with the field that failed.
FAILED_RESPONSES = "failed_responses"
# Every landed token list response with its verdict, and those that were refused.
LIST_TRIAGE = "list_triage"
LIST_REJECTS = "list_rejects"


def path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}"


def _hadoop_fs(spark: SparkSession, location: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(location)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, location: str) -> bool:
    fs, p = _hadoop_fs(spark, location)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, location: str) -> bool:
    fs, p = _hadoop_fs(spark, location)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def remove_own_folder(spark: SparkSession, location: str) -> None:
    """Delete a staging folder that this process created earlier in the same run."""
    fs, p = _hadoop_fs(spark, location)
    if fs.exists(p):
        fs.delete(p, True)


def scan_lake(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read a lake table with its public schema; an absent table reads as empty.

    The partition column is read so that filters on it prune folders, then dropped.
    """
    schema, part_col, _ = LAYOUT[table]
    location = path(root, table)
    if not exists(spark, location):
        return spark.createDataFrame([], schema)
    if part_col is None:
        return spark.read.schema(schema).parquet(location)
    part_type = T.DateType()
    full = T.StructType(schema.fields + [T.StructField(part_col, part_type)])
    return spark.read.schema(full).parquet(location).drop(part_col)


def partition_values(spark: SparkSession, root: str, table: str) -> list[dt.date]:
    """The partition values present in a lake table, from one listing of its folder."""
    _, part_col, _ = LAYOUT[table]
    location = path(root, table)
    if not exists(spark, location):
        return []
    fs, p = _hadoop_fs(spark, location)
    prefix = f"{part_col}="
    values = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            values.append(dt.date.fromisoformat(name[len(prefix):]))
    return sorted(values)


def latest_value(spark: SparkSession, root: str, table: str, column: str):
    """max(column) of a lake table whose partition is derived from ``column``, or None.

    The table's partition value is a function of ``column`` that never decreases with it
    (its day or month), so the maximum lies in the latest partition holding a non-NULL
    value: partitions are listed once and read newest first, normally just one, instead of
    aggregating the whole table.
    """
    for value in reversed(partition_values(spark, root, table)):
        found = _read_partitions(spark, root, table, [value]).agg(F.max(column)).first()[0]
        if found is not None:
            return found
    return None


def scan_lake_where(
    spark: SparkSession, root: str, table: str, keep: Callable[[dt.date], bool]
) -> DataFrame:
    """Read the partitions of a lake table whose value ``keep`` accepts.

    The partition folders are listed once and chosen on the driver, so only the chosen
    folders are read (and listed for files), however many partitions the table holds.
    """
    wanted = [v for v in partition_values(spark, root, table) if keep(v)]
    return _read_partitions(spark, root, table, wanted)


def scan_lake_partitions(
    spark: SparkSession, root: str, table: str, partitions: list
) -> DataFrame:
    """Read only the given partitions of a lake table; absent ones are skipped."""
    wanted = set(partitions)
    return scan_lake_where(spark, root, table, lambda v: v in wanted)


def scan_stored(spark: SparkSession, root: str, table: str, values: list[dt.date], column: T.StructField) -> DataFrame:
    """Partitions of a lake table with a stored column that other readers don't show."""
    present = set(partition_values(spark, root, table)).intersection(values)
    return _read_partitions(spark, root, table, sorted(present), [column])


def _read_partitions(
    spark: SparkSession, root: str, table: str, values: list[dt.date], also: list[T.StructField] | None = None
) -> DataFrame:
    schema, part_col, _ = LAYOUT[table]
    schema = T.StructType(schema.fields + (also or []))
    if not values:
        return spark.createDataFrame([], schema)
    location = path(root, table)
    full = T.StructType(schema.fields + [T.StructField(part_col, T.DateType())])
    paths = [f"{location}/{part_col}={v.isoformat()}" for v in values]
    return (
        spark.read.schema(full)
        .option("basePath", location)
        .parquet(*paths)
        .drop(part_col)
    )


def _with_partition(df: DataFrame, table: str, also: tuple[str, ...] = ()) -> DataFrame:
    schema, part_col, expr = LAYOUT[table]
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields] + [F.col(name) for name in also]
    if part_col is None:
        return df.select(cols)
    return df.select(*cols, expr().alias(part_col))


def write_table(df: DataFrame, root: str, table: str, mode: str = "overwrite", also: tuple[str, ...] = ()) -> None:
    """Write rows into a lake table.

    ``overwrite`` replaces only the partitions present in ``df`` (dynamic overwrite);
    ``append`` adds files. The ``rebalance`` hint clusters rows by partition so each task
    writes few files, while adaptive execution splits a hot partition (one very busy day)
    over several tasks instead of one. ``also`` names columns to store that readers don't show.
    """
    _, part_col, _ = LAYOUT[table]
    out = _with_partition(df, table, also)
    writer = out.write.option("compression", COMPRESSION)
    if part_col is None:
        writer.mode(mode).parquet(path(root, table))
        return
    (
        out.hint("rebalance", part_col)
        .sortWithinPartitions(part_col)
        .write.option("compression", COMPRESSION)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(part_col)
        .mode(mode)
        .parquet(path(root, table))
    )


def replace_partitions(
    spark: SparkSession,
    df: DataFrame,
    root: str,
    table: str,
    staging: str,
    expected: list | None = None,
    also: tuple[str, ...] = (),
) -> None:
    """Replace the partitions ``df`` covers, when ``df`` was computed from the same table.

    The rows are first written to ``staging`` (a folder the caller created for this run),
    then copied into the table with dynamic overwrite, and the staging folder is removed.
    A failure before the final commit leaves the table as it was. Partitions listed in
    ``expected`` that end up without rows are cleared, so they do not keep stale rows. ``also``
    names columns to store that readers don't show.
    """
    stage = f"{staging.rstrip('/')}/{table}"
    _with_partition(df, table, also).write.option("compression", COMPRESSION).mode(
        "overwrite"
    ).parquet(stage)
    staged = spark.read.parquet(stage)
    _, part_col, _ = LAYOUT[table]
    (
        staged.hint("rebalance", part_col)
        .sortWithinPartitions(part_col)
        .write.option("compression", COMPRESSION)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(part_col)
        .mode("overwrite")
        .parquet(path(root, table))
    )
    if expected:
        # Last, so that a failure in between leaves stale rows rather than missing ones.
        present = {r[0] for r in staged.select(part_col).distinct().collect()}
        clear_partitions(spark, root, table, [v for v in expected if v not in present])
    remove_own_folder(spark, stage)


def clear_partitions(spark: SparkSession, root: str, table: str, values: list) -> None:
    """Empty the given partitions of a lake table (an INSERT OVERWRITE with no rows).

    Used when a recomputation leaves a partition without rows, which a dynamic overwrite
    would otherwise leave untouched. A temporary external table definition is created for
    the statement and dropped again; dropping it leaves the files alone.
    """
    location = path(root, table)
    if not values or not exists(spark, location):
        return
    schema, part_col, _ = LAYOUT[table]
    name = f"tokenpulse_clear_{uuid.uuid4().hex[:12]}"
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    nulls = ", ".join(
        f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema.fields
    )
    spark.sql(
        f"CREATE TABLE {name} ({cols}, `{part_col}` date) USING parquet "
        f"PARTITIONED BY (`{part_col}`) LOCATION '{location}'"
    )
    try:
        spark.catalog.recoverPartitions(name)
        for value in values:
            spark.sql(
                f"INSERT OVERWRITE {name} PARTITION (`{part_col}` = DATE'{value.isoformat()}') "
                f"SELECT {nulls} WHERE false"
            )
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def write_run_table(
    df: DataFrame, location: str, run_id: str, rebalance: bool = True, totals: dict[str, int] | None = None, **metrics: Column
) -> DataFrame:
    """Write one run's rows to a table partitioned by ``run_id`` (rejects, audit, quarantine).

    Rewriting the same run id replaces that run's partition, so replays are idempotent.
    Returns this run's rows read back from the table, which cuts their lineage.

    With ``rebalance`` (for rows computed straight from a scan, such as the decode of every
    chosen response) one shuffle goes in front of the write: the computing stage keeps its
    full parallelism and adaptive execution sizes the written files, where ``coalesce``
    would shrink the computing stage itself. Rows that already come out of a shuffle, or
    from a small table read back, are written as they are partitioned.

    ``metrics`` are aggregates over the rows, worked out while they are written and added to
    ``totals`` by name, so that counts need no job of their own.
    """
    out = df.withColumn("run_id", F.lit(run_id))
    if rebalance:
        out = out.hint("rebalance")
    seen = Observation()
    if metrics:
        # Behind the shuffle, where a task that runs again counts once.
        out = out.observe(seen, *(value.alias(name) for name, value in metrics.items()))
    (
        out.write.option("compression", COMPRESSION)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
        .mode("overwrite")
        .parquet(location)
    )
    if metrics:
        totals.update({name: value or 0 for name, value in seen.get.items()})
    spark = df.sparkSession
    return read_run_table(spark, location, df.schema).where(F.col("run_id") == run_id).drop("run_id")


def read_run_table(spark: SparkSession, location: str, schema: T.StructType) -> DataFrame:
    """All runs of a run-partitioned table (with ``run_id``); empty when nothing was written."""
    full = T.StructType(schema.fields + [T.StructField("run_id", T.StringType())])
    if not exists(spark, location):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(location)


def register_lake(spark: SparkSession, database: str, root: str) -> list[str]:
    """Register the lake folders as external Parquet tables under one database.

    Idempotent: tables are created if absent, and their partitions are recovered so that
    folders written since the last call become visible. Returns the qualified table names.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    names = []
    for table, (schema, part_col, _) in LAYOUT.items():
        location = path(root, table)
        if not exists(spark, location):
            continue
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        name = f"`{database}`.`{table}`"
        if spark.catalog.tableExists(f"{database}.{table}") and _location(spark, name) != qualified(
            spark, location
        ):
            # An external table: dropping the definition leaves its files alone.
            spark.sql(f"DROP TABLE {name}")
        if part_col is None:
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet LOCATION '{location}'"
            )
        else:
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} ({cols}, `{part_col}` date) USING parquet "
                f"PARTITIONED BY (`{part_col}`) LOCATION '{location}'"
            )
            spark.catalog.recoverPartitions(f"{database}.{table}")
        spark.catalog.refreshTable(f"{database}.{table}")
        names.append(f"{database}.{table}")
    return names


def _location(spark: SparkSession, name: str) -> str | None:
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect():
        if row[0] == "Location":
            return row[1]
    return None


def qualified(spark: SparkSession, location: str) -> str:
    """A location as a full URI; without a scheme it lies in the session's default file system."""
    fs, p = _hadoop_fs(spark, location)
    return str(fs.makeQualified(p).toString())
