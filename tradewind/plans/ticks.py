"""Keyed per-trade state: change-only ticks, running extremes, net positions, first trades.

In a stream each of these keeps a small state per key across micro-batches
(see :mod:`tradewind.streaming.state`).  Over a landed table the same results
are prefix aggregates along arrival order, computed with the hot-key-safe
two-level scan of :mod:`tradewind.operators.running`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.operators.running import Running, running, time_bucket
from tradewind.session import ensure_utc
from tradewind.sources import tables

def arrival_order():
    return [F.col("arrival_ts"), F.col("seq")]


def with_previous_price(trades: DataFrame) -> DataFrame:
    """Trades with a price, each with the price of the symbol's previous priced trade."""
    priced = trades.filter(F.col("share_price").isNotNull())
    return running(
        priced, ["symbol"], arrival_order(), time_bucket(F.col("arrival_ts")),
        [Running("previous_price", "last", F.col("share_price"), previous=True)],
    )


def changed_price_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol, the trades whose price differs from the symbol's previous price."""
    ensure_utc(spark)
    ticks = with_previous_price(tables.stock_trades_once(spark, folder, ["arrival_ts", "symbol", "share_price"]))
    changed = F.col("previous_price").isNull() | (F.col("share_price") != F.col("previous_price"))
    return ticks.filter(changed).select("seq", "symbol", "share_price", "previous_price")


def running_price_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Running lowest and highest price of each symbol after every priced trade."""
    ensure_utc(spark)
    priced = tables.stock_trades_once(spark, folder, ["arrival_ts", "symbol", "share_price"])
    priced = priced.filter(F.col("share_price").isNotNull())
    out = running(
        priced, ["symbol"], arrival_order(), time_bucket(F.col("arrival_ts")),
        [Running("low", "min", F.col("share_price")), Running("high", "max", F.col("share_price"))],
    )
    return out.select("seq", "symbol", "low", "high")


def signed_shares():
    """Shares bought count up, anything else counts down (64-bit)."""
    shares = F.col("shares").cast("long")
    return F.when(F.col("purchase"), shares).otherwise(-shares)


def customer_net_position(spark: SparkSession, folder: str) -> DataFrame:
    """Running net share position per (customer, symbol) after every trade."""
    ensure_utc(spark)
    trades = tables.stock_trades_once(
        spark, folder, ["arrival_ts", "customer_id", "symbol", "shares", "purchase"]
    ).filter(F.col("customer_id").isNotNull())
    out = running(
        trades.withColumn("__signed", signed_shares()),
        ["customer_id", "symbol"], arrival_order(), time_bucket(F.col("arrival_ts")),
        [Running("net_shares", "sum", F.col("__signed"))],
    )
    return out.select("seq", "customer_id", "symbol", "net_shares")


def first_trade_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's first trade in arrival order.

    One aggregate with map-side combine: no dedup pass is needed because
    copies of a trade are identical.
    """
    ensure_utc(spark)
    trades = tables.stock_trades(spark, folder).filter(F.col("customer_id").isNotNull())
    first = trades.groupBy("customer_id").agg(
        F.min_by(F.struct("seq", "symbol", "arrival_ts"), F.struct("arrival_ts", "seq")).alias("t")
    )
    return first.select("customer_id", "t.seq", "t.symbol", "t.arrival_ts")


# DuckDB statements over the same tables that state what the jobs above return.

CHANGED_PRICE_TICKS_SQL = """
WITH t AS (SELECT DISTINCT * FROM stock_trades WHERE share_price IS NOT NULL),
l AS (SELECT seq, symbol, share_price,
             LAG(share_price) OVER (PARTITION BY symbol ORDER BY arrival_ts, seq) AS previous_price
      FROM t)
SELECT seq, symbol, share_price, previous_price FROM l
WHERE previous_price IS NULL OR share_price <> previous_price
"""

RUNNING_PRICE_EXTREMES_SQL = """
WITH t AS (SELECT DISTINCT * FROM stock_trades WHERE share_price IS NOT NULL)
SELECT seq, symbol,
       MIN(share_price) OVER w AS low,
       MAX(share_price) OVER w AS high
FROM t
WINDOW w AS (PARTITION BY symbol ORDER BY arrival_ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

CUSTOMER_NET_POSITION_SQL = """
WITH t AS (SELECT DISTINCT * FROM stock_trades WHERE customer_id IS NOT NULL)
SELECT seq, customer_id, symbol,
       SUM(CASE WHEN purchase THEN shares::BIGINT ELSE -shares::BIGINT END)
         OVER (PARTITION BY customer_id, symbol ORDER BY arrival_ts, seq
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS net_shares
FROM t
"""

FIRST_TRADE_PER_CUSTOMER_SQL = """
WITH t AS (SELECT DISTINCT * FROM stock_trades WHERE customer_id IS NOT NULL),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY arrival_ts, seq) AS n FROM t)
SELECT customer_id, seq, symbol, arrival_ts FROM r WHERE n = 1
"""
