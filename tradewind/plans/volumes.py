"""Share volumes and leaderboards.

The leaderboard upstream keeps a running share volume per symbol (all trades
add, sells too) and attributes each symbol to the industry of its first
trade.  The leaderboard itself is each industry's top-5 symbols by volume,
either as the current list (exact top-N, ties to the symbol whose last trade
came earlier) or as the change log of the bounded list a streaming job keeps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind import schemas
from tradewind.functions import documents, lines
from tradewind.operators import leaderboard, ranking
from tradewind.operators.running import Running, running, time_bucket
from tradewind.session import ensure_utc
from tradewind.sources import tables

ARRIVAL_ORDER = ["arrival_ts", "seq"]

# Arrival time that one task of the leaderboard fold covers in an industry.
PIECE_SECONDS = 3600

# Columns the volume jobs read from the trade table (with seq).
VOLUME_COLUMNS = ["symbol", "industry", "shares", "arrival_ts"]


def _order(cols: list[str]) -> list[Column]:
    return [F.col(c) for c in cols]


def _position(cols: list[str]) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def volume_totals(trades: DataFrame, order_cols: list[str] = ARRIVAL_ORDER) -> DataFrame:
    """Per symbol: 64-bit share sum, first trade's industry, trade count and last position.

    One hash aggregate with map-side combine, so a hot symbol is summed in
    every task before a single row per task moves.
    """
    pos = _position(order_cols)
    last_col = order_cols[-1]
    return trades.groupBy("symbol").agg(
        F.min_by("industry", pos).alias("industry"),
        F.sum(F.col("shares").cast("long")).alias("shares"),
        F.count(F.lit(1)).alias("trades"),
        F.max_by(F.col(last_col), pos).alias(f"last_{last_col}"),
        F.max(pos).alias("last_position"),
    )


def share_volume_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total share volume per symbol, with its first trade's industry and latest seq."""
    ensure_utc(spark)
    totals = volume_totals(tables.stock_trades_once(spark, folder, VOLUME_COLUMNS))
    return totals.select("symbol", "industry", "shares", "trades", "last_seq")


def running_volumes(
    trades: DataFrame, order_cols: list[str] = ARRIVAL_ORDER, time_col: str = "arrival_ts"
) -> DataFrame:
    """Each trade with its symbol's running 64-bit volume and first-trade industry.

    Both are prefix aggregates of the two-level scan in
    :mod:`tradewind.operators.running` (balanced on a hot symbol), computed
    in one pass over one shuffle of the trades.
    """
    return running(
        trades.withColumn("__shares", F.col("shares").cast("long")),
        keys=["symbol"],
        order=_order(order_cols),
        bucket=time_bucket(F.col(time_col)),
        specs=[
            Running("running_shares", "sum", F.col("__shares")),
            Running("first_industry", "first", F.col("industry")),
        ],
    ).drop("__shares")


def running_share_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Running share volume of each symbol after every trade."""
    ensure_utc(spark)
    rv = running_volumes(tables.stock_trades_once(spark, folder, VOLUME_COLUMNS))
    return rv.select("seq", "symbol", F.col("first_industry").alias("industry"), "running_shares")


def top_symbols(totals: DataFrame, n: int = schemas.TOP_N) -> DataFrame:
    """Top-``n`` symbols per industry by volume; ties to the earlier last trade."""
    ranked = ranking.top_n(
        totals, ["industry"], [F.col("shares").desc(), F.col("last_position").asc()], n
    )
    return ranked.select("industry", F.col("rank").cast("int"), "symbol", "shares")


def top_symbols_per_industry(spark: SparkSession, folder: str) -> DataFrame:
    """Current top-5 symbols by total share volume in each industry."""
    ensure_utc(spark)
    return top_symbols(volume_totals(tables.stock_trades_once(spark, folder, VOLUME_COLUMNS)))


def leaderboard_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One printable leaderboard line per industry from its current top 5."""
    top = top_symbols_per_industry(spark, folder).filter(F.col("industry").isNotNull())
    entries = ranking.ranked_list(
        top, ["industry"], "rank", F.struct("symbol", "shares"), "entries"
    )
    return entries.select("industry", lines.leaderboard_line(F.col("industry"), F.col("entries")).alias("line"))


def change_log(
    trades: DataFrame,
    order_cols: list[str],
    pass_cols: list[str],
    time_col: str,
    n: int = schemas.TOP_N,
) -> DataFrame:
    """Bounded top-``n`` change log over trades in ``order_cols`` order.

    Returns ``*pass_cols, industry, line``.  Symbols whose first trade has
    no industry take part in no list.
    """
    rv = running_volumes(trades, order_cols, time_col).filter(F.col("first_industry").isNotNull())
    log = leaderboard.top_n_change_log(
        rv,
        group_col="first_industry",
        order_cols=order_cols,
        symbol_col="symbol",
        total_col="running_shares",
        n=n,
        pass_cols=pass_cols,
        piece=time_bucket(F.col(time_col), PIECE_SECONDS),
    )
    return log.select(
        *pass_cols,
        F.col("first_industry").alias("industry"),
        lines.leaderboard_line(F.col("first_industry"), F.col("entries")).alias("line"),
    )


def top_symbols_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Change log of each industry's top-5 list over the landed trades."""
    ensure_utc(spark)
    trades = tables.stock_trades_once(spark, folder, VOLUME_COLUMNS)
    return change_log(trades, ARRIVAL_ORDER, ["seq"], "arrival_ts")


def share_volume_json(spark: SparkSession, folder: str) -> DataFrame:
    """Per-symbol share volume as the JSON record exchanged for volumes."""
    totals = share_volume_totals(spark, folder)
    return totals.select(
        "symbol",
        documents.share_volume_json(F.col("symbol"), F.col("shares"), F.col("industry")).alias("json"),
    )


def top_customers_per_industry(spark: SparkSession, folder: str) -> DataFrame:
    """Top-5 customers by traded share volume in each industry."""
    ensure_utc(spark)
    trades = tables.stock_trades_once(spark, folder, ["industry", "customer_id", "shares"]).filter(
        F.col("customer_id").isNotNull() & F.col("industry").isNotNull()
    )
    per_customer = trades.groupBy("industry", "customer_id").agg(
        F.sum(F.col("shares").cast("long")).alias("shares")
    )
    ranked = ranking.top_n(
        per_customer, ["industry"], [F.col("shares").desc(), F.col("customer_id").asc()], schemas.TOP_N
    )
    return ranked.select("industry", F.col("rank").cast("int"), "customer_id", "shares")


def symbol_industry_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Symbols whose trades name two or more industries.

    Two aggregates with map-side combine: per (symbol, industry), then per
    symbol, instead of a distinct count over a hot symbol's raw rows.
    """
    ensure_utc(spark)
    pos = _position(ARRIVAL_ORDER)
    trades = tables.stock_trades_once(spark, folder, ["symbol", "industry", "arrival_ts"])
    per_pair = trades.groupBy("symbol", "industry").agg(
        F.count(F.lit(1)).alias("n"), F.min(pos).alias("first_pos")
    )
    per_symbol = per_pair.groupBy("symbol").agg(
        F.count("industry").alias("industries"),
        F.min_by("industry", F.col("first_pos")).alias("first_industry"),
        F.sum("n").alias("trades"),
    )
    return per_symbol.filter(F.col("industries") >= 2).select(
        "symbol", "industries", "first_industry", "trades"
    )


def distinct_industries(spark: SparkSession, folder: str) -> DataFrame:
    """Industries present among listed companies, with company and symbol counts."""
    companies = tables.listed_companies(spark, folder)
    return companies.groupBy("industry").agg(
        F.count(F.lit(1)).alias("companies"), F.count_distinct("symbol").alias("symbols")
    )


# DuckDB statements over the same tables that state what the jobs above return.

SHARE_VOLUME_TOTALS_SQL = """
WITH t AS (SELECT DISTINCT * FROM stock_trades),
o AS (
  SELECT symbol, industry, shares, seq,
         FIRST_VALUE(industry) OVER (PARTITION BY symbol ORDER BY arrival_ts, seq
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS first_industry,
         ROW_NUMBER() OVER (PARTITION BY symbol ORDER BY arrival_ts DESC, seq DESC) AS from_last
  FROM t)
SELECT symbol, ANY_VALUE(first_industry) AS industry, SUM(shares)::BIGINT AS shares,
       COUNT(*)::BIGINT AS trades, MAX(CASE WHEN from_last = 1 THEN seq END) AS last_seq
FROM o GROUP BY symbol
"""

RUNNING_SHARE_VOLUME_SQL = """
WITH t AS (SELECT DISTINCT * FROM stock_trades)
SELECT seq, symbol,
       FIRST_VALUE(industry) OVER (PARTITION BY symbol ORDER BY arrival_ts, seq
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS industry,
       SUM(shares) OVER (PARTITION BY symbol ORDER BY arrival_ts, seq
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS running_shares
FROM t
"""

TOP_SYMBOLS_PER_INDUSTRY_SQL = """
WITH t AS (SELECT DISTINCT * FROM stock_trades),
o AS (
  SELECT symbol, shares, arrival_ts, seq,
         FIRST_VALUE(industry) OVER (PARTITION BY symbol ORDER BY arrival_ts, seq
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS industry,
         ROW_NUMBER() OVER (PARTITION BY symbol ORDER BY arrival_ts DESC, seq DESC) AS from_last
  FROM t),
s AS (
  SELECT symbol, ANY_VALUE(industry) AS industry, SUM(shares)::BIGINT AS shares,
         MAX(CASE WHEN from_last = 1 THEN arrival_ts END) AS last_ts,
         MAX(CASE WHEN from_last = 1 THEN seq END) AS last_seq
  FROM o GROUP BY symbol),
r AS (
  SELECT industry, symbol, shares,
         ROW_NUMBER() OVER (PARTITION BY industry ORDER BY shares DESC, last_ts, last_seq) AS rank
  FROM s)
SELECT industry, rank::INTEGER AS rank, symbol, shares FROM r WHERE rank <= 5
"""

LEADERBOARD_LINES_SQL = """
WITH top AS (""" + TOP_SYMBOLS_PER_INDUSTRY_SQL + """)
SELECT industry,
       industry || ' -- ' || STRING_AGG(symbol || ':' || CAST(shares AS VARCHAR), ', ' ORDER BY rank) AS line
FROM top WHERE industry IS NOT NULL GROUP BY industry
"""

SHARE_VOLUME_JSON_SQL = """
WITH s AS (""" + SHARE_VOLUME_TOTALS_SQL + """)
SELECT symbol, json_object('symbol', symbol, 'shares', shares, 'industry', industry)::VARCHAR AS json FROM s
"""

TOP_CUSTOMERS_PER_INDUSTRY_SQL = """
WITH t AS (SELECT DISTINCT * FROM stock_trades),
c AS (
  SELECT industry, customer_id, SUM(shares)::BIGINT AS shares FROM t
  WHERE customer_id IS NOT NULL AND industry IS NOT NULL GROUP BY industry, customer_id),
r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY industry ORDER BY shares DESC, customer_id) AS rank FROM c)
SELECT industry, rank::INTEGER AS rank, customer_id, shares FROM r WHERE rank <= 5
"""

SYMBOL_INDUSTRY_CONFLICTS_SQL = """
WITH t AS (SELECT DISTINCT * FROM stock_trades),
o AS (
  SELECT symbol, industry,
         FIRST_VALUE(industry) OVER (PARTITION BY symbol ORDER BY arrival_ts, seq
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS first_industry
  FROM t)
SELECT symbol, COUNT(DISTINCT industry)::BIGINT AS industries, ANY_VALUE(first_industry) AS first_industry,
       COUNT(*)::BIGINT AS trades
FROM o GROUP BY symbol HAVING COUNT(DISTINCT industry) >= 2
"""

DISTINCT_INDUSTRIES_SQL = """
SELECT industry, COUNT(*)::BIGINT AS companies, COUNT(DISTINCT symbol)::BIGINT AS symbols
FROM listed_companies GROUP BY industry
"""
