"""Per-trade jobs on the landed trade table: dedup, validation, time forms, JSON.

All of these are one scan, one dedup aggregate on ``seq`` and projections of
built-in expressions; nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind import schemas
from tradewind.functions import documents, timestamps
from tradewind.session import ensure_utc
from tradewind.sources import tables


def replay_dedup_trades(spark: SparkSession, folder: str) -> DataFrame:
    """One row per message: copies landed again after restarts share a seq."""
    ensure_utc(spark)
    return tables.stock_trades_once(spark, folder)


def check_required(trades: DataFrame) -> DataFrame:
    """Add ``valid`` and ``reason`` (first null required column, in record order)."""
    reason = F.lit(None).cast("string")
    for name in reversed(schemas.TRADE_COLUMNS):
        reason = F.when(F.col(name).isNull(), F.lit(name)).otherwise(reason)
    return trades.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def validate_stock_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Per seq: whether the trade has every required field, and the first missing one."""
    ensure_utc(spark)
    return check_required(tables.stock_trades_once(spark, folder)).select("seq", "valid", "reason")


def split_valid(trades: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean trades, quarantined trades with their reason)."""
    checked = check_required(trades)
    clean = checked.filter(F.col("valid")).drop("valid", "reason")
    quarantine = checked.filter(~F.col("valid")).drop("valid")
    return clean, quarantine


def write_validated(spark: SparkSession, folder: str, clean_path: str, quarantine_path: str) -> None:
    """Write the clean trade table and the quarantine table (overwriting both).

    The check is one projection; the input is read once per output because
    each write is its own job, which is cheaper than caching a large table.
    """
    ensure_utc(spark)
    clean, quarantine = split_valid(tables.stock_trades_once(spark, folder))
    clean.write.mode("overwrite").parquet(clean_path)
    quarantine.write.mode("overwrite").parquet(quarantine_path)


def _with_time(spark: SparkSession, folder: str, columns: list[str] = ()) -> DataFrame:
    trades = tables.stock_trades_once(spark, folder, ["transaction_timestamp", *columns])
    return trades.filter(F.col("transaction_timestamp").isNotNull())


def format_trade_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Each trade's local time as topic text and as document text."""
    ensure_utc(spark)
    ts = F.col("transaction_timestamp")
    return _with_time(spark, folder).select(
        "seq",
        timestamps.topic_text(ts).alias("topic_text"),
        timestamps.document_text(ts).alias("document_text"),
    )


def trade_event_epochs(spark: SparkSession, folder: str) -> DataFrame:
    """Instant of the local time at +08:00, its epoch seconds, and the UTC-read seconds."""
    ensure_utc(spark)
    ts = F.col("transaction_timestamp")
    return _with_time(spark, folder).select(
        "seq",
        timestamps.event_ts(ts).alias("event_ts"),
        timestamps.event_epoch(ts).alias("event_epoch"),
        timestamps.id_epoch(ts).alias("id_epoch"),
    )


def trade_local_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Local calendar date of each trade, as a date and as ISO text."""
    ensure_utc(spark)
    d = F.to_date(F.col("transaction_timestamp"))
    return _with_time(spark, folder).select(
        "seq", d.alias("trade_date"), timestamps.date_text(d).alias("date_text")
    )


def trade_json_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each trade as the compact JSON document the indexes store."""
    ensure_utc(spark)
    return tables.stock_trades_once(spark, folder, schemas.TRADE_COLUMNS).select(
        "seq", documents.trade_document().alias("document")
    )


def trade_event_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How far event time (local time at +08:00) trails arrival, and whether it
    exceeds the 60-second watermark delay."""
    ensure_utc(spark)
    lag = (
        F.unix_micros(F.col("arrival_ts")) - timestamps.event_micros(F.col("transaction_timestamp"))
    ) / F.lit(float(timestamps.MICROS_PER_SECOND))
    return _with_time(spark, folder, ["arrival_ts"]).select(
        "seq",
        lag.alias("lag_seconds"),
        (lag > F.lit(float(schemas.WATERMARK_SECONDS))).alias("late"),
    )


# DuckDB statements over the same tables that state what the jobs above return.

REPLAY_DEDUP_TRADES_SQL = """
SELECT DISTINCT seq, arrival_ts, symbol, sector, industry, shares, share_price, customer_id,
       transaction_timestamp, purchase
FROM stock_trades
"""

VALIDATE_STOCK_TRADES_SQL = """
WITH t AS (SELECT DISTINCT * FROM stock_trades),
r AS (
  SELECT seq, CASE WHEN symbol IS NULL THEN 'symbol'
                   WHEN sector IS NULL THEN 'sector'
                   WHEN industry IS NULL THEN 'industry'
                   WHEN shares IS NULL THEN 'shares'
                   WHEN share_price IS NULL THEN 'share_price'
                   WHEN customer_id IS NULL THEN 'customer_id'
                   WHEN transaction_timestamp IS NULL THEN 'transaction_timestamp'
                   WHEN purchase IS NULL THEN 'purchase' END AS reason
  FROM t)
SELECT seq, reason IS NULL AS valid, reason FROM r
"""

FORMAT_TRADE_TIMESTAMPS_SQL = """
WITH t AS (SELECT DISTINCT seq, transaction_timestamp AS ts FROM stock_trades WHERE transaction_timestamp IS NOT NULL),
f AS (SELECT seq, ts, epoch_us(ts) % 1000000 AS us, second(ts) AS s FROM t)
SELECT seq,
       CASE WHEN s = 0 AND us = 0 THEN strftime(ts, '%Y-%m-%dT%H:%M')
            WHEN us = 0 THEN strftime(ts, '%Y-%m-%dT%H:%M:%S')
            WHEN us % 1000 = 0 THEN strftime(ts, '%Y-%m-%dT%H:%M:%S') || '.' || lpad(CAST(us // 1000 AS VARCHAR), 3, '0')
            ELSE strftime(ts, '%Y-%m-%dT%H:%M:%S') || '.' || lpad(CAST(us AS VARCHAR), 6, '0') END AS topic_text,
       CASE WHEN us = 0 THEN strftime(ts, '%Y-%m-%dT%H:%M:%S')
            ELSE strftime(ts, '%Y-%m-%dT%H:%M:%S') || '.' || rtrim(lpad(CAST(us AS VARCHAR), 6, '0'), '0') END
         AS document_text
FROM f
"""

TRADE_EVENT_EPOCHS_SQL = """
WITH t AS (SELECT DISTINCT seq, transaction_timestamp AS ts FROM stock_trades WHERE transaction_timestamp IS NOT NULL)
SELECT seq,
       make_timestamp(epoch_us(ts) - 28800000000)::TIMESTAMPTZ AS event_ts,
       (epoch_us(ts) - 28800000000) // 1000000 AS event_epoch,
       epoch_us(ts) // 1000000 AS id_epoch
FROM t
"""

TRADE_LOCAL_DATES_SQL = """
WITH t AS (SELECT DISTINCT seq, transaction_timestamp AS ts FROM stock_trades WHERE transaction_timestamp IS NOT NULL)
SELECT seq, CAST(ts AS DATE) AS trade_date, strftime(ts, '%Y-%m-%d') AS date_text FROM t
"""

TRADE_EVENT_LAG_SQL = """
WITH t AS (SELECT DISTINCT seq, arrival_ts, transaction_timestamp AS ts FROM stock_trades
           WHERE transaction_timestamp IS NOT NULL),
l AS (SELECT seq, (epoch_us(arrival_ts) - (epoch_us(ts) - 28800000000)) / 1000000.0 AS lag_seconds FROM t)
SELECT seq, lag_seconds::DOUBLE AS lag_seconds, lag_seconds > 60 AS late FROM l
"""
