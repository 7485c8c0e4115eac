"""Record schemas and the fixed names the jobs share.

Column names are snake_case; the wire (Avro and JSON) names are camelCase and
listed beside them in :data:`TRADE_WIRE_FIELDS`.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Trade fields in record order: (column name, wire name, Spark type).
TRADE_WIRE_FIELDS: list[tuple[str, str, T.DataType]] = [
    ("symbol", "symbol", T.StringType()),
    ("sector", "sector", T.StringType()),
    ("industry", "industry", T.StringType()),
    ("shares", "shares", T.IntegerType()),
    ("share_price", "sharePrice", T.DoubleType()),
    ("customer_id", "customerId", T.StringType()),
    ("transaction_timestamp", "transactionTimestamp", T.TimestampNTZType()),
    ("purchase", "purchase", T.BooleanType()),
]
TRADE_COLUMNS = [name for name, _, _ in TRADE_WIRE_FIELDS]

# News fields in record order.
NEWS_WIRE_FIELDS: list[tuple[str, str, T.DataType]] = [
    ("industry", "industry", T.StringType()),
    ("content", "content", T.StringType()),
]
NEWS_COLUMNS = [name for name, _, _ in NEWS_WIRE_FIELDS]

# Purchase fields in record order: (column name, wire name).
PURCHASE_WIRE_FIELDS: list[tuple[str, str]] = [
    ("first_name", "firstName"),
    ("last_name", "lastName"),
    ("customer_id", "customerId"),
    ("credit_card_number", "creditCardNumber"),
    ("item_purchased", "itemPurchased"),
    ("department", "department"),
    ("employee_id", "employeeId"),
    ("quantity", "quantity"),
    ("price", "price"),
    ("purchase_date", "purchaseDate"),
    ("zip_code", "zipCode"),
    ("store_id", "storeId"),
]
PURCHASE_COLUMNS = [name for name, _ in PURCHASE_WIRE_FIELDS]

STOCK_TRADES_SCHEMA = T.StructType(
    [T.StructField("seq", T.LongType()), T.StructField("arrival_ts", T.TimestampType())]
    + [T.StructField(name, dtype) for name, _, dtype in TRADE_WIRE_FIELDS]
)

MARKET_NEWS_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("industry", T.StringType()),
        T.StructField("content", T.StringType()),
    ]
)

# Spark's column layout of a raw topic record.
RAW_TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

INDEX_ACTIONS_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("index", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("processed_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

STORE_PURCHASES_SCHEMA = T.StructType(
    [
        T.StructField("purchase_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("credit_card_number", T.StringType()),
        T.StructField("item_purchased", T.StringType()),
        T.StructField("department", T.StringType()),
        T.StructField("employee_id", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("purchase_date", T.TimestampType()),
        T.StructField("zip_code", T.StringType()),
        T.StructField("store_id", T.StringType()),
    ]
)

# Document indexes the sector routing job writes to.
TECH_FINANCE_INDEX = "tech-finance-stock-transaction"
OTHER_INDEX = "other-stock-transaction"
# Sectors routed to the tech-and-finance index (exact, case-sensitive match).
TECH_FINANCE_SECTORS = ("Finance", "Technology")

# Document action kinds.
UPSERT = "upsert"
DELETE = "delete"

# Offset of the trades' local wall-clock time from UTC.
LOCAL_OFFSET = "+08:00"
LOCAL_OFFSET_SECONDS = 8 * 3600

# Leaderboard length.
TOP_N = 5

# Sliding activity windows: 10-minute windows every 10 seconds.
WINDOW_SECONDS = 600
SLIDE_SECONDS = 10

# Event-time watermark delay.
WATERMARK_SECONDS = 60
