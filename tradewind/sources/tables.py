"""Readers for the landed tables.

Each reader selects an explicit column list, so a table that gains columns
keeps the same plan and Catalyst prunes the scan to the columns a job uses.
Rows that a restart landed twice carry the same key (``seq`` for trades and
actions, ``purchase_id`` for purchases) and are exact copies; the ``*_once``
readers keep one row per key.  Because copies are whole-row equal, the dedup
is ``distinct()``: a hash aggregate keyed on the row, with map-side combine,
so copies within a task never move.  (``dropDuplicates(key)`` would keep the
first value of every other column, which Spark plans as a sort aggregate.)
A job passes the columns it needs: copies stay equal under any projection
that keeps the key, so projecting first lets the scan read only those
columns and the dedup hash only them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tradewind import schemas


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def stock_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Landed trades as stored, copies included."""
    return read_table(spark, folder, "stock_trades", schemas.STOCK_TRADES_SCHEMA.fieldNames())


def _once(df: DataFrame, key: str, columns: list[str] | None) -> DataFrame:
    if columns:
        df = df.select(*dict.fromkeys([key, *columns]))
    return df.distinct()


def stock_trades_once(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """Landed trades with one row per ``seq`` (only ``columns`` and seq, when given)."""
    return _once(stock_trades(spark, folder), "seq", columns)


def market_news(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "market_news", schemas.MARKET_NEWS_SCHEMA.fieldNames())


def trade_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "trade_messages", schemas.RAW_TOPIC_SCHEMA.fieldNames())


def news_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "news_messages", schemas.RAW_TOPIC_SCHEMA.fieldNames())


def schema_registry(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "schema_registry", ["schema_id", "subject", "schema_json"])


def listed_companies(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(
        spark, folder, "listed_companies",
        ["symbol", "name", "sector", "industry", "price", "last_sold", "volatility"],
    )


def index_actions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "index_actions", schemas.INDEX_ACTIONS_SCHEMA.fieldNames())


def index_actions_once(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    return _once(index_actions(spark, folder), "seq", columns)


def store_purchases(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "store_purchases", schemas.STORE_PURCHASES_SCHEMA.fieldNames())


def store_purchases_once(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    return _once(store_purchases(spark, folder), "purchase_id", columns)
