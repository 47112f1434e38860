"""Readers for the input tables, each with its explicit schema.

A tables folder holds one Parquet dataset per table, named ``<table>.parquet``:
``landing``, ``news_articles``, ``market_ticks``, ``coin_list``, ``currency_list`` and
``stable_pegs``. Explicit schemas keep types stable and let Parquet prune columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenpulse.schemas import COIN_LIST, COIN_LIST_JSON, CURRENCY_LIST, TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


def landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landing")


def daily_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses to the requests that a schedule makes every day."""
    return read_table(spark, tables_dir, "daily_landing")


def token_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed pages of both providers' token lists."""
    return read_table(spark, tables_dir, "token_lists")


def peg_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticks of the stable coins from a closer watch."""
    return read_table(spark, tables_dir, "peg_ticks")


def news_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "news_articles")


def market_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "market_ticks")


def coin_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "coin_list")


def currency_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "currency_list")


def stable_pegs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stable_pegs")


def read_currencies_csv(spark: SparkSession, path: str) -> DataFrame:
    """The news provider's currency list as a CSV file with a header row.

    The text ``NA`` stays a code: no value is read as missing except an empty field.
    """
    return (
        spark.read.schema(CURRENCY_LIST)
        .option("header", True)
        .option("nullValue", "")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def read_coins_json(landed_lists: DataFrame) -> DataFrame:
    """Decode landed coin-list payloads (a top-level JSON array) into coin_list rows.

    ``landed_lists`` has a ``body`` column; the array order becomes ``position``, which is
    what keeps "first coin per symbol" deterministic.
    """
    coins = landed_lists.select(F.from_json("body", COIN_LIST_JSON).alias("coins"))
    return coins.select(F.posexplode("coins").alias("position", "coin")).select(
        F.col("position").cast("bigint").alias("position"),
        F.col("coin.id").alias("id"),
        F.col("coin.symbol").alias("symbol"),
        F.col("coin.name").alias("name"),
    ).select([F.col(f.name) for f in COIN_LIST.fields])
