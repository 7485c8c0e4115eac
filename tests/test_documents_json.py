"""Trade JSON documents read back into the rows they came from; malformed payloads are flagged."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import table_folder
from tradewind import schemas
from tradewind.plans import documents, trades
from tradewind.sources import tables


def test_documents_parse_back_to_their_rows(spark):
    folder = table_folder("sf0.01")
    docs = trades.trade_json_documents(spark, folder).withColumnRenamed("document", "payload")
    parsed = documents.parse_trade_documents(docs, ["seq"])
    original = tables.stock_trades_once(spark, folder, schemas.TRADE_COLUMNS)
    complete = original.dropna().select("seq", *schemas.TRADE_COLUMNS)
    ok = parsed.filter(F.col("status") == "ok").select("seq", *schemas.TRADE_COLUMNS)
    assert ok.count() == complete.count()
    assert ok.exceptAll(complete).count() == 0
    # Rows with a null field give documents with JSON null, which do not parse as complete trades.
    assert parsed.filter(F.col("status") == "malformed").count() == original.count() - complete.count()


def test_payload_statuses(spark):
    good = ('{"symbol":"A\\u0026B","sector":"Finance","industry":"X","shares":100,"sharePrice":20.5,'
            '"customerId":"C1","transactionTimestamp":"2024-01-01T08:00:00.5","purchase":true,"venue":"x"}')
    # Made-up payloads: valid, truncated, quoted number, out-of-range shares, bad time, not an object.
    payloads = [
        (1, good),
        (2, None),
        (3, good[:40]),
        (4, good.replace('"shares":100', '"shares":"100"')),
        (5, good.replace('"shares":100', '"shares":3000000000')),
        (6, good.replace("2024-01-01T08:00:00.5", "2024-01-01")),
        (7, "[1, 2]"),
        (8, good.replace('"purchase":true', '"purchase":"yes"')),
        # Text after the object, two objects, closing brackets too many; then what is allowed.
        *enumerate([good + " x", good + good, good + "," + good, good + "]", good + "}", good + "] " + good], 9),
        (15, f" {good} \n"),
        (16, good.replace('"venue":"x"', '"venue":"x","venue":"y"')),
    ]
    df = spark.createDataFrame(payloads, "seq long, payload string")
    out = {r["seq"]: r for r in documents.parse_trade_documents(df, ["seq"]).collect()}
    assert [out[i]["status"] for i in range(1, 9)] == [
        "ok", "null", "malformed", "malformed", "malformed", "malformed", "malformed", "malformed"]
    assert [out[i]["status"] for i in range(9, 17)] == ["malformed"] * 6 + ["ok"] * 2
    assert out[1]["symbol"] == "A&B" and out[1]["shares"] == 100 and out[1]["purchase"] is True
    assert out[3]["symbol"] is None


def test_validated_trades_split_into_clean_and_quarantine(spark, scratch):
    folder = table_folder("sf0.01")
    clean_path, quarantine_path = f"{scratch}/clean", f"{scratch}/quarantine"
    trades.write_validated(spark, folder, clean_path, quarantine_path)
    clean, quarantine = spark.read.parquet(clean_path), spark.read.parquet(quarantine_path)
    total = tables.stock_trades_once(spark, folder).count()
    assert clean.count() + quarantine.count() == total
    assert clean.dropna().count() == clean.count()
    assert quarantine.filter(F.col("reason").isNull()).count() == 0
    assert clean.select("seq").intersect(quarantine.select("seq")).count() == 0
