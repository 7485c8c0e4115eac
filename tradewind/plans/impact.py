"""How trading of an industry's symbols moved around each of its news items.

No trade is paired with a news item.  Every symbol has a running share sum and
a last price along time; a news item looks them up at three times, the start,
middle and end of its range, and the differences are its result.  The look-ups
lie among the trades in one order, so news items close together add three rows
each and copy no trades.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind import schemas
from tradewind.operators.running import Running, running, time_bucket
from tradewind.plans.topics import decoded_news, topic_trades
from tradewind.session import materialize

#: Where a question lies in its item's range of time, in halves of the range from the item on.
START, MIDDLE, END = -1, 0, 1


def news_impact(trades: DataFrame, news: DataFrame, seconds: int = schemas.WINDOW_SECONDS) -> DataFrame:
    """Shares and last prices of each symbol in the ``seconds`` before and from each news item on.

    ``trades`` has ``timestamp, partition, offset, industry, symbol, shares,
    share_price``, ``news`` has ``timestamp, partition, offset, industry``; both
    are read more than once.  Symbols without trades near an item have no row.
    """
    width = F.expr(f"interval {seconds} seconds")
    slot = F.floor(F.unix_micros("timestamp") / (seconds * 1_000_000))
    # An item can only concern symbols that trade in its own slot of time or a neighbouring one.
    active = trades.select("industry", "symbol", F.explode(F.array(slot - 1, slot, slot + 1)).alias("slot")).distinct()
    items = news.select("industry", "partition", "offset", F.col("timestamp").alias("news_time"), slot.alias("slot")).distinct()
    # Few symbols make many questions, so their partitions must not be merged by size.
    partitions = int(trades.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    asked = items.join(active.repartition(partitions, "industry", "slot"), ["industry", "slot"])
    away = width * F.col("place")
    questions = asked.withColumn("place", F.explode(F.array(*map(F.lit, (START, MIDDLE, END))))).select(
        "industry", "symbol", (F.col("news_time") + away).alias("timestamp"), "partition", "offset", "place")
    line = trades.select("industry", "symbol", "timestamp", "partition", "offset", F.lit(None).cast("int").alias("place"), F.col("shares").cast("long").alias("shares"),
                         F.struct("timestamp", F.col("share_price").alias("price")).alias("trade"))
    # Questions come before the trades of the same time.
    order = [F.col("timestamp"), F.col("place").isNull(), F.col("partition"), F.col("offset")]
    along = running(line, ["industry", "symbol"], order, time_bucket(F.col("timestamp")),
                    [Running("total", "sum", F.col("shares")), Running("last", "last", F.col("trade"))], questions)
    # The last trade counts if it lies in the half of the range that ends here.
    near = (F.col("place") > START) & (F.col("last.timestamp") >= F.col("timestamp") - width)
    answers = along.where("place is not null").select(
        "partition", "offset", (F.col("timestamp") - away).alias("news_time"), "industry", "symbol", "place",
        F.coalesce("total", F.lit(0)).alias("total"), near.alias("near"), F.when(near, F.col("last.price")).alias("price"))
    # An item's answers come from different tasks; adding them up before the shuffle would only hold them in memory.
    pair = ["partition", "offset", "news_time", "industry", "symbol"]
    at = lambda place, value: F.max(F.when(F.col("place") == place, F.col(value)))
    found = answers.repartition(*pair).groupBy(*pair).agg(
        (at(MIDDLE, "total") - at(START, "total")).alias("shares_before"), (at(END, "total") - at(MIDDLE, "total")).alias("shares_after"),
        at(MIDDLE, "price").alias("price_before"), at(END, "price").alias("price_after"), F.max("near").alias("near"))
    return found.where("near").select("partition", "offset", "industry", "symbol", "shares_before", "shares_after", "price_before", "price_after")


def news_impact_job(spark: SparkSession, folder: str) -> DataFrame:
    """Decode both topics; share volume and price of each symbol before and after each news item."""
    trades = materialize(topic_trades(spark, folder).select("timestamp", "partition", "offset", "industry", "symbol", "shares", "share_price"), "impact-trades")
    news = decoded_news(spark, folder).where("outcome = 'value'").select("timestamp", "partition", "offset", "industry")
    return news_impact(trades, materialize(news, "impact-news"))
