"""Retail purchases: card masking and checks, coffee companions, JSON records.

Everything is a projection of built-in expressions over purchases deduplicated
by ``purchase_id``; the companion rows are one filtered projection unioned
back, so no step shuffles more than the dedup does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind import schemas
from tradewind.functions import cards
from tradewind.session import ensure_utc
from tradewind.sources import tables

# What a companion purchase is of, unless the caller names items.
COFFEE_ITEMS = ("Coffee",)
COFFEE_DEPARTMENT = "Coffee"
# Companion price range in cents, inclusive.
COFFEE_PRICE_CENTS = (300, 600)
# A companion is bought this many whole minutes before the electronics purchase:
# at least 8, fewer than 18.
COFFEE_MINUTES_BEFORE = (8, 17)

# Date format of the purchase JSON records: milliseconds and a numeric offset.
PURCHASE_DATE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSZ"

JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": PURCHASE_DATE_FORMAT}

PURCHASE_JSON_DDL = ", ".join(
    f"`{wire}` {ddl}"
    for wire, ddl in [
        ("firstName", "string"), ("lastName", "string"), ("customerId", "string"),
        ("creditCardNumber", "string"), ("itemPurchased", "string"), ("department", "string"),
        ("employeeId", "string"), ("quantity", "int"), ("price", "double"),
        ("purchaseDate", "timestamp"), ("zipCode", "string"), ("storeId", "string"),
    ]
)


def mask_card_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Each purchase's card number with all but its fourth group masked."""
    purchases = tables.store_purchases_once(spark, folder, ["credit_card_number"])
    return purchases.select("purchase_id", cards.mask_card(F.col("credit_card_number")).alias("masked_card"))


def valid_card_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases whose card number is four groups of four digits."""
    purchases = tables.store_purchases_once(spark, folder, ["customer_id", "credit_card_number"])
    return purchases.filter(cards.card_is_valid(F.col("credit_card_number"))).select(
        "purchase_id", "customer_id", "credit_card_number"
    )


def _pick(key, salt: int, n: int):
    """Deterministic pick in [0, n) from a row key, so a recomputed task
    (after an executor loss) makes the same companion."""
    return F.pmod(F.xxhash64(key, F.lit(salt)), F.lit(n))


def add_coffee_companions(purchases: DataFrame, coffee_items: Sequence[str] = COFFEE_ITEMS) -> DataFrame:
    """All purchases (companion false) plus one coffee purchase before each
    electronics purchase (department equal to 'electronics' ignoring case only)."""
    originals = purchases.withColumn("companion", F.lit(False))
    electronics = purchases.filter(F.lower(F.col("department")) == "electronics")
    low, high = COFFEE_PRICE_CENTS
    first_min, last_min = COFFEE_MINUTES_BEFORE
    items = F.array(*[F.lit(i) for i in coffee_items])
    key = F.col("purchase_id")
    minutes = F.lit(first_min) + _pick(key, 2, last_min - first_min + 1)
    companions = electronics.withColumns(
        {
            "department": F.lit(COFFEE_DEPARTMENT),
            "quantity": F.lit(1),
            "item_purchased": F.get(items, _pick(key, 1, len(coffee_items)).cast("int")),
            "price": (F.lit(low) + _pick(key, 3, high - low + 1)).cast("double") / 100.0,
            "purchase_date": F.col("purchase_date") - F.make_dt_interval(mins=minutes.cast("int")),
            "companion": F.lit(True),
        }
    )
    return originals.unionByName(companions)


def coffee_companion_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Every purchase once, plus a coffee purchase made shortly before each electronics purchase."""
    ensure_utc(spark)
    return add_coffee_companions(tables.store_purchases_once(spark, folder))


def purchase_json(df: DataFrame) -> DataFrame:
    """``purchase_id`` and the compact JSON record (camelCase keys, UTC dates)."""
    fields = [F.col(col).alias(wire) for col, wire in schemas.PURCHASE_WIRE_FIELDS]
    return df.select("purchase_id", F.to_json(F.struct(*fields), JSON_OPTIONS).alias("json"))


def purchases_to_json(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases as the JSON records exchanged for purchases."""
    ensure_utc(spark)
    return purchase_json(tables.store_purchases_once(spark, folder))


def read_purchase_json(df: DataFrame, json_col: str = "json") -> DataFrame:
    """Typed purchases from JSON records; the date may carry any UTC offset."""
    parsed = F.from_json(F.col(json_col), PURCHASE_JSON_DDL, {"timestampFormat": PURCHASE_DATE_FORMAT})
    return df.select(
        "purchase_id",
        *[parsed[wire].alias(col) for col, wire in schemas.PURCHASE_WIRE_FIELDS],
    )


def purchase_json_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases written as JSON records and read back."""
    ensure_utc(spark)
    return read_purchase_json(purchase_json(tables.store_purchases_once(spark, folder)))


def masked_export(purchases: DataFrame) -> DataFrame:
    """Purchases with the card number replaced by its mask, plus a card-format flag."""
    card = F.col("credit_card_number")
    return purchases.select(
        "purchase_id",
        *[
            cards.mask_card(card).alias(c) if c == "credit_card_number" else F.col(c)
            for c in schemas.PURCHASE_COLUMNS
        ],
        cards.card_is_valid(card).alias("card_valid"),
    )


def masked_purchase_export(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases for analysis: card numbers masked, format flag kept."""
    ensure_utc(spark)
    return masked_export(tables.store_purchases_once(spark, folder))


def write_masked_export(spark: SparkSession, folder: str, out_path: str) -> None:
    """Write the masked export; the unmasked card column never reaches the writer."""
    masked_purchase_export(spark, folder).write.mode("overwrite").parquet(out_path)


# DuckDB statements over the same tables that state what the jobs above return.

_MASK_SQL = """CASE WHEN credit_card_number IS NULL THEN NULL
            WHEN len(string_split(regexp_replace(credit_card_number, '-+$', ''), '-')) < 4 THEN 'xxxx'
            ELSE 'xxxx-xxxx-xxxx-' || string_split(regexp_replace(credit_card_number, '-+$', ''), '-')[4] END"""

_VALID_SQL = "coalesce(regexp_full_match(credit_card_number, '([0-9]{4}-){3}[0-9]{4}'), false)"

MASK_CARD_NUMBERS_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM store_purchases)
SELECT purchase_id, {_MASK_SQL} AS masked_card FROM p
"""

VALID_CARD_PURCHASES_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM store_purchases)
SELECT purchase_id, customer_id, credit_card_number FROM p WHERE {_VALID_SQL}
"""

PURCHASE_JSON_ROUND_TRIP_SQL = """
SELECT DISTINCT purchase_id, first_name, last_name, customer_id, credit_card_number, item_purchased, department,
       employee_id, quantity, price, date_trunc('millisecond', purchase_date) AS purchase_date, zip_code, store_id
FROM store_purchases
"""

MASKED_PURCHASE_EXPORT_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM store_purchases)
SELECT purchase_id, first_name, last_name, customer_id, {_MASK_SQL} AS credit_card_number, item_purchased,
       department, employee_id, quantity, price, purchase_date, zip_code, store_id, {_VALID_SQL} AS card_valid
FROM p
"""
