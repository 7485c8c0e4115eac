"""Document indexes: routing trades by sector, ids, upserts, deletes and compaction.

A document index is modelled as an action log ``(index, id, seq, op,
payload)``; the current contents are the last action per ``(index, id)``
when it is an upsert.  "Last" is one ``max_by`` aggregate with map-side
combine, so a hot id costs one row per task before the shuffle, and copies of
an action (same seq) need no dedup pass because they are identical.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind import schemas
from tradewind.functions import documents, timestamps
from tradewind.operators.running import Running, running
from tradewind.session import ensure_utc
from tradewind.sinks.index_sink import bulk_request_lines
from tradewind.sources import tables

ARRIVAL_ORDER = ["arrival_ts", "seq"]

# Columns that decide a trade's index and document id.
ROUTE_COLUMNS = ["sector", "customer_id", "symbol", "transaction_timestamp"]

# Actions of the whole log among which one task looks for a document's next one.
ACTIONS_PER_PIECE = 1_000_000

# Action kinds the index applies; anything else is reported, not applied.
APPLIED_OPS = (schemas.UPSERT, schemas.DELETE)


def with_routes(trades: DataFrame) -> DataFrame:
    """Add ``index`` (by sector) and ``id`` (customer, symbol, second) to trades."""
    return trades.withColumn("index", documents.index_route(F.col("sector"))).withColumn(
        "id",
        documents.document_id(F.col("customer_id"), F.col("symbol"), F.col("transaction_timestamp")),
    )


def document_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Each trade's document id."""
    ensure_utc(spark)
    return with_routes(tables.stock_trades_once(spark, folder, ROUTE_COLUMNS)).select("seq", "id")


def sector_index_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Each trade's target index by sector."""
    ensure_utc(spark)
    return with_routes(tables.stock_trades_once(spark, folder, ROUTE_COLUMNS)).select("seq", "sector", "index")


def index_actions_for(trades: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(upsert actions for trades with an id, trades without an id to report)."""
    routed = with_routes(trades)
    actions = routed.filter(F.col("id").isNotNull()).select(
        "seq",
        "index",
        "id",
        F.lit(schemas.UPSERT).alias("op"),
        F.current_timestamp().alias("processed_at"),
        documents.trade_document().alias("payload"),
    )
    unsent = routed.filter(F.col("id").isNull()).select(
        "seq", "index", "customer_id", "symbol", "transaction_timestamp"
    )
    return actions, unsent


def trade_index_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert actions for the document indexes, one per trade that has an id."""
    ensure_utc(spark)
    actions, _ = index_actions_for(tables.stock_trades_once(spark, folder, schemas.TRADE_COLUMNS))
    return actions


def unsent_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Trades that cannot become documents because their id would be null."""
    ensure_utc(spark)
    _, unsent = index_actions_for(tables.stock_trades_once(spark, folder))
    return unsent


def latest_documents(trades: DataFrame, order_cols: list[str], keep: list[str]) -> DataFrame:
    """Last trade per (index, id) along ``order_cols``: the document that survives."""
    routed = with_routes(trades).filter(F.col("id").isNotNull())
    pos = F.struct(*[F.col(c) for c in order_cols])
    winner = routed.groupBy("index", "id").agg(F.max_by(F.struct(*keep), pos).alias("doc"))
    return winner.select("index", "id", *[F.col(f"doc.{c}").alias(c) for c in keep])


def current_trade_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Contents of both indexes after upserting every landed trade under its id.

    No dedup pass: copies of a trade are identical, so the last-wins
    aggregate picks the same document whichever copy it sees.
    """
    ensure_utc(spark)
    keep = ["seq", *schemas.TRADE_COLUMNS]
    return latest_documents(tables.stock_trades(spark, folder), ARRIVAL_ORDER, keep)


def colliding_document_ids(spark: SparkSession, folder: str) -> DataFrame:
    """(index, id) pairs held by two or more trades, and the seq that survives."""
    ensure_utc(spark)
    routed = with_routes(tables.stock_trades_once(spark, folder, [*ROUTE_COLUMNS, "arrival_ts"]))
    routed = routed.filter(F.col("id").isNotNull())
    pos = F.struct(*[F.col(c) for c in ARRIVAL_ORDER])
    grouped = routed.groupBy("index", "id").agg(
        F.count(F.lit(1)).alias("trades"), F.max_by("seq", pos).alias("kept_seq")
    )
    return grouped.filter(F.col("trades") >= 2)


def route_volume_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Trade count and 64-bit share volume sent to each index."""
    ensure_utc(spark)
    routed = with_routes(tables.stock_trades_once(spark, folder, [*ROUTE_COLUMNS, "shares"]))
    return routed.groupBy("index").agg(
        F.count(F.lit(1)).alias("trades"), F.sum(F.col("shares").cast("long")).alias("shares")
    )


def applicable_actions(actions: DataFrame) -> DataFrame:
    return actions.filter(F.col("op").isin(*APPLIED_OPS))


def compact_actions(actions: DataFrame) -> DataFrame:
    """Last action per (index, id) by seq, delete markers kept; processed_at plays no part."""
    last = applicable_actions(actions).groupBy("index", "id").agg(
        F.max_by(F.struct("seq", "op", "payload"), F.col("seq")).alias("a")
    )
    return last.select("index", "id", F.col("a.seq").alias("seq"), F.col("a.op").alias("op"),
                       F.col("a.payload").alias("payload"))


def compact_index_actions(spark: SparkSession, folder: str) -> DataFrame:
    """The action log compacted to the last action per (index, id)."""
    return compact_actions(tables.index_actions(spark, folder))


def apply_actions(actions: DataFrame) -> DataFrame:
    """Current documents: ids whose last action is an upsert, with its payload."""
    compacted = compact_actions(actions)
    return compacted.filter(F.col("op") == schemas.UPSERT).select("index", "id", "seq", "payload")


def apply_index_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the action log into current index contents."""
    return apply_actions(tables.index_actions(spark, folder))


def document_versions(actions: DataFrame) -> DataFrame:
    """Every version that a document had, with the action that ended it.

    Looks from each upsert ahead to the next action on its document, in pieces
    of the log, so a document that changes all the time is shared among tasks.
    """
    next_action = F.struct("seq", "op")
    known = running(
        applicable_actions(actions).select("index", "id", "seq", "op", "payload"), ["index", "id"], [F.col("seq")],
        F.floor(F.col("seq") / ACTIONS_PER_PIECE),
        [Running("version", "count", F.when(F.col("op") == schemas.UPSERT, 1)), Running("ended", "next", next_action, previous=True)])
    return known.where(F.col("op") == schemas.UPSERT).select(
        "index", "id", "version", "seq", F.col("ended.seq").alias("ended_seq"), F.col("ended.op").alias("ended_by"), "payload")


def contents_after(versions: DataFrame, seq: int) -> DataFrame:
    """What the indexes held just after action ``seq``."""
    return versions.where((F.col("seq") <= seq) & (F.col("ended_seq").isNull() | (F.col("ended_seq") > seq)))


def document_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """All versions of all indexed documents, from the action log."""
    ensure_utc(spark)
    return document_versions(tables.index_actions_once(spark, folder))


def unknown_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Actions with an op the index does not apply, one row per seq."""
    return tables.index_actions_once(spark, folder).filter(
        ~F.coalesce(F.col("op").isin(*APPLIED_OPS), F.lit(False))
    )


def index_document_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per index: live documents and ids whose last action was a delete."""
    compacted = compact_actions(tables.index_actions(spark, folder))
    return compacted.groupBy("index").agg(
        F.count_if(F.col("op") == schemas.UPSERT).alias("documents"),
        F.count_if(F.col("op") == schemas.DELETE).alias("deleted"),
    )


# JSON value types (as Spark's variant reports them) accepted for each trade field.
_INTEGRAL = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\([0-9]+,0\))$"
_NUMBER = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\([0-9]+,[0-9]+\)|FLOAT|DOUBLE)$"
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def parse_trade_documents(df: DataFrame, keep: list[str], payload_col: str = "payload") -> DataFrame:
    """``keep`` columns, ``status`` and the typed trade fields of a JSON trade document.

    The payload is parsed once into a VARIANT column, so each field's JSON
    type is checked exactly (a quoted number is not a number) without a
    Python step.  ``status`` is 'null', 'malformed' or 'ok'; fields are
    filled only for 'ok'.  Each step is its own projection, so the checks
    are evaluated once per row rather than once per output column.  Of a
    repeated key the last value counts.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    v = F.col("__v")
    texts = ("symbol", "sector", "industry", "customerId", "transactionTimestamp")
    parsed = df.select(*keep, F.col(payload_col).isNull().alias("__null"),
                       documents.is_one_json_value(F.col(payload_col)).alias("__single"),
                       F.try_parse_json(F.col(payload_col)).alias("__v"))
    typed = parsed.select(
        *keep, "__null",
        (F.col("__single") & F.schema_of_variant(v).startswith("OBJECT")).alias("__object"),
        *[F.schema_of_variant(F.try_variant_get(v, f"$.{w}", "variant")).alias(f"__k_{w}")
          for w in (*texts, "shares", "sharePrice", "purchase")],
        *[F.try_variant_get(v, f"$.{w}", "string").alias(f"__s_{w}") for w in texts],
        F.try_variant_get(v, "$.shares", "bigint").alias("__shares"),
        F.try_variant_get(v, "$.sharePrice", "double").alias("__price"),
        F.try_variant_get(v, "$.purchase", "boolean").alias("__purchase"),
    ).withColumn("__ts", timestamps.parse_local_date_time(F.col("__s_transactionTimestamp")))
    ok = F.col("__object")
    for w in texts:
        ok = ok & (F.col(f"__k_{w}") == "STRING")
    ok = (
        ok
        & F.col("__k_shares").rlike(_INTEGRAL)
        & F.col("__shares").between(INT_MIN, INT_MAX)
        & F.col("__k_sharePrice").rlike(_NUMBER)
        & (F.col("__k_purchase") == "BOOLEAN")
        & F.col("__ts").isNotNull()
    )
    checked = typed.withColumn(
        "status",
        F.when(F.col("__null"), F.lit("null"))
        .when(F.coalesce(ok, F.lit(False)), F.lit("ok"))
        .otherwise(F.lit("malformed")),
    )
    is_ok = F.col("status") == "ok"
    return checked.select(
        *keep,
        "status",
        F.when(is_ok, F.col("__s_symbol")).alias("symbol"),
        F.when(is_ok, F.col("__s_sector")).alias("sector"),
        F.when(is_ok, F.col("__s_industry")).alias("industry"),
        F.when(is_ok, F.col("__shares").cast("int")).alias("shares"),
        F.when(is_ok, F.col("__price")).alias("share_price"),
        F.when(is_ok, F.col("__s_customerId")).alias("customer_id"),
        F.when(is_ok, F.col("__ts")).alias("transaction_timestamp"),
        F.when(is_ok, F.col("__purchase")).alias("purchase"),
    )


def parse_index_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert actions' JSON documents parsed back into typed trades, with a status."""
    ensure_utc(spark)
    upserts = tables.index_actions_once(spark, folder, ["index", "id", "op", "payload"])
    upserts = upserts.filter(F.col("op") == schemas.UPSERT)
    return parse_trade_documents(upserts, ["seq", "index", "id"])


def bulk_index_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Bulk request lines for every applicable action of the log, one per seq.

    :func:`tradewind.sinks.index_sink.write_bulk` sends these to an index
    service in per-document order, with flush size, retries and backoff.
    """
    actions = tables.index_actions_once(spark, folder, ["index", "id", "op", "payload"])
    return bulk_request_lines(applicable_actions(actions))


# DuckDB statements over the same tables that state what the jobs above return.

_ROUTED_TRADES_CTE = """
t AS (SELECT DISTINCT * FROM stock_trades),
routed AS (
  SELECT *,
         CASE WHEN sector IN ('Finance', 'Technology') THEN 'tech-finance-stock-transaction'
              ELSE 'other-stock-transaction' END AS index,
         customer_id || '-' || symbol || '-' || CAST(epoch_us(transaction_timestamp) // 1000000 AS VARCHAR) AS id
  FROM t)
"""

DOCUMENT_IDS_SQL = "WITH " + _ROUTED_TRADES_CTE + "SELECT seq, id FROM routed"

SECTOR_INDEX_ROUTES_SQL = "WITH " + _ROUTED_TRADES_CTE + "SELECT seq, sector, index FROM routed"

CURRENT_TRADE_DOCUMENTS_SQL = "WITH " + _ROUTED_TRADES_CTE + """,
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY index, id ORDER BY arrival_ts DESC, seq DESC) AS from_last
  FROM routed WHERE id IS NOT NULL)
SELECT index, id, seq, symbol, sector, industry, shares, share_price, customer_id, transaction_timestamp, purchase
FROM ranked WHERE from_last = 1
"""

COLLIDING_DOCUMENT_IDS_SQL = "WITH " + _ROUTED_TRADES_CTE + """,
ranked AS (
  SELECT index, id, seq,
         COUNT(*) OVER (PARTITION BY index, id) AS trades,
         ROW_NUMBER() OVER (PARTITION BY index, id ORDER BY arrival_ts DESC, seq DESC) AS from_last
  FROM routed WHERE id IS NOT NULL)
SELECT index, id, trades::BIGINT AS trades, seq AS kept_seq FROM ranked WHERE from_last = 1 AND trades >= 2
"""

ROUTE_VOLUME_TOTALS_SQL = "WITH " + _ROUTED_TRADES_CTE + """
SELECT index, COUNT(*)::BIGINT AS trades, SUM(shares)::BIGINT AS shares FROM routed GROUP BY index
"""

COMPACT_INDEX_ACTIONS_SQL = """
WITH a AS (SELECT DISTINCT * FROM index_actions WHERE op IN ('upsert', 'delete')),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY index, id ORDER BY seq DESC) AS from_last FROM a)
SELECT index, id, seq, op, payload FROM r WHERE from_last = 1
"""

APPLY_INDEX_ACTIONS_SQL = """
WITH c AS (""" + COMPACT_INDEX_ACTIONS_SQL + """)
SELECT index, id, seq, payload FROM c WHERE op = 'upsert'
"""

DOCUMENT_VERSION_HISTORY_SQL = """
WITH a AS (SELECT DISTINCT index, id, seq, op, payload FROM index_actions WHERE op IN ('upsert', 'delete')),
o AS (SELECT *, COUNT(*) FILTER (op = 'upsert') OVER w AS version, LEAD(seq) OVER w AS ended_seq, LEAD(op) OVER w AS ended_by
      FROM a WINDOW w AS (PARTITION BY index, id ORDER BY seq))
SELECT index, id, version, seq, ended_seq, ended_by, payload FROM o WHERE op = 'upsert'
"""

INDEX_DOCUMENT_COUNTS_SQL = """
WITH c AS (""" + COMPACT_INDEX_ACTIONS_SQL + """)
SELECT index, COUNT(*) FILTER (WHERE op = 'upsert')::BIGINT AS documents,
       COUNT(*) FILTER (WHERE op = 'delete')::BIGINT AS deleted
FROM c GROUP BY index
"""


def write_current_documents(
    spark: SparkSession, folder: str, out_path: str, report_path: str, earlier_path: str | None = None
) -> None:
    """Upsert the landed trades into the document tables (one folder per index).

    ``earlier_path`` holds the tables that an earlier run wrote.  The new ones
    go to ``out_path``, a new folder, so readers of the earlier tables are not
    disturbed.  The later trade wins whichever run brought it, so running again
    over the same trades leaves the documents unchanged.  Trades without an id
    are written to ``report_path``.
    """
    ensure_utc(spark)
    keep = ["seq", "arrival_ts", *schemas.TRADE_COLUMNS]
    trades = tables.stock_trades(spark, folder).select(*keep)
    if earlier_path:
        trades = trades.unionByName(spark.read.parquet(earlier_path).select(*keep))
    latest_documents(trades, ARRIVAL_ORDER, keep).write.partitionBy("index").parquet(out_path)
    unsent_trades(spark, folder).write.parquet(report_path)


def write_index_tables(spark: SparkSession, folder: str, out_path: str, report_path: str) -> None:
    """Apply the action log: write the current documents per index and report unknown ops.

    Re-delivered actions carry their original seq, so applying the log again
    gives the same tables.
    """
    apply_index_actions(spark, folder).write.mode("overwrite").partitionBy("index").parquet(out_path)
    unknown_actions(spark, folder).write.mode("overwrite").parquet(report_path)
