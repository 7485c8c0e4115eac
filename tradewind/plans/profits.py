"""Profit on shares sold, matching sells with buys first in, first out.

Shares that a customer buys of a symbol are numbered from 1 in order of
arrival, and so are those that they sell; sold share k belongs to bought share
k.  A trade is thus a range of share numbers, and a sell meets the buys whose
ranges overlap its own.  Instead of joining ranges, the ends of both sides are
put in one order: the shares up to an end belong to the next buy and the next
sell from there on.  A customer with very many trades of a symbol costs one
pass over them, in pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.operators.running import Running, running, time_bucket
from tradewind.session import ensure_utc
from tradewind.sources import tables

# Share numbers that one piece of a customer's trades covers.
PIECE_SHARES = 1_000_000


def matched_shares(trades: DataFrame) -> DataFrame:
    """``(sell_seq, buy_seq, customer_id, symbol, shares, profit)`` for every sell and buy with shares in common.

    Trades need a customer, a price and a positive number of shares; others are
    left out.  A sell may come before its buy.
    """
    complete = trades.where("customer_id is not null and share_price is not null and shares >= 1")
    sides = complete.withColumn("shares", F.col("shares").cast("long"))
    ranged = running(sides, ["customer_id", "symbol", "purchase"], [F.col("arrival_ts"), F.col("seq")], time_bucket(F.col("arrival_ts")),
                     [Running("last_share", "sum", F.col("shares"))])
    trade = F.struct("seq", "share_price", (F.col("last_share") - F.col("shares")).alias("before"))
    ends = ranged.select("customer_id", "symbol", "last_share", "purchase", trade.alias("trade"))
    met = running(ends, ["customer_id", "symbol"], [F.col("last_share"), F.col("purchase")], F.floor(F.col("last_share") / PIECE_SHARES),
                  [Running("buy", "next", F.when(F.col("purchase"), F.col("trade"))), Running("sell", "next", F.when(~F.col("purchase"), F.col("trade")))])
    shares = F.col("last_share") - F.greatest("buy.before", "sell.before")
    return met.where("buy is not null and sell is not null").withColumn("shares", shares).where("shares > 0").select(
        F.col("sell.seq").alias("sell_seq"), F.col("buy.seq").alias("buy_seq"), "customer_id", "symbol", "shares",
        (F.col("shares") * (F.col("sell.share_price") - F.col("buy.share_price"))).alias("profit"))


def realized_trade_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Profit of every customer on every sell, by the buys that it is matched with."""
    ensure_utc(spark)
    return matched_shares(tables.stock_trades_once(spark, folder, ["arrival_ts", "symbol", "shares", "share_price", "customer_id", "purchase"]))


# DuckDB statement over the same tables: a plain join of overlapping ranges.
REALIZED_TRADE_PROFIT_SQL = """
WITH t AS (SELECT DISTINCT seq, arrival_ts, symbol, shares, share_price, customer_id, purchase FROM stock_trades
           WHERE customer_id IS NOT NULL AND share_price IS NOT NULL AND shares >= 1),
r AS (SELECT *, SUM(shares) OVER (PARTITION BY customer_id, symbol, purchase ORDER BY arrival_ts, seq) AS last_share FROM t)
SELECT s.seq AS sell_seq, b.seq AS buy_seq, s.customer_id, s.symbol,
       (LEAST(s.last_share, b.last_share) - GREATEST(s.last_share - s.shares, b.last_share - b.shares))::BIGINT AS shares,
       (LEAST(s.last_share, b.last_share) - GREATEST(s.last_share - s.shares, b.last_share - b.shares))::BIGINT
         * (s.share_price - b.share_price) AS profit
FROM r s JOIN r b ON s.customer_id = b.customer_id AND s.symbol = b.symbol AND NOT s.purchase AND b.purchase
  AND s.last_share - s.shares < b.last_share AND b.last_share - b.shares < s.last_share
"""
