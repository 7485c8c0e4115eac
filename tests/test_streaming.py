"""Streams equal their batch jobs, also across a restart from the checkpoint."""

from __future__ import annotations

import json
import os
import time
import uuid

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from conftest import table_folder
from tradewind import schemas
from tradewind.plans import documents
from tradewind.sources import tables


def _split(table_path: str, order: str, out_dir: str, parts: int) -> list[str]:
    """Write the table as ``parts`` parquet files in ``order``, oldest first."""
    data = duckdb.sql(f"SELECT * FROM '{table_path}' ORDER BY {order}").arrow()
    if hasattr(data, "read_all"):
        data = data.read_all()
    step = -(-data.num_rows // parts)
    names = []
    for i in range(parts):
        name = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(data.slice(i * step, step), name)
        os.utime(name, (1_700_000_000 + i, 1_700_000_000 + i))
        names.append(name)
    return names


def _stage(files: list[str], source: str, upto: int) -> None:
    """Make the first ``upto`` files visible in the stream's source folder."""
    os.makedirs(source, exist_ok=True)
    for name in files[:upto]:
        target = os.path.join(source, os.path.basename(name))
        if not os.path.exists(target):
            os.link(name, target)


def _run_twice(start, files, source, first_part):
    """Run the stream over the first files, stop, add the rest, restart from the checkpoint."""
    _stage(files, source, first_part)
    q = start()
    q.processAllAvailable()
    q.stop()
    _stage(files, source, len(files))
    q = start()
    q.processAllAvailable()
    q.stop()


def test_current_documents_ignore_replays(spark, scratch):
    folder = table_folder("sf0.001")
    actions = documents.index_actions_for(tables.stock_trades_once(spark, folder))[0]
    once = documents.apply_actions(actions)
    twice = documents.apply_actions(actions.unionByName(actions))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def _trade_stream(spark, source):
    return (spark.readStream.schema(schemas.STOCK_TRADES_SCHEMA)
            .option("maxFilesPerTrigger", 1).parquet(source).dropDuplicates(["seq"]))


def test_document_writers_are_idempotent(spark, scratch):
    folder = table_folder("sf0.001")
    first, again, unsent, unsent_again, applied, report = (os.path.join(scratch, str(n)) for n in range(6))
    documents.write_current_documents(spark, folder, first, unsent)
    documents.write_current_documents(spark, folder, again, unsent_again, earlier_path=first)
    kept = spark.read.parquet(again)
    assert sorted(map(str, kept.collect())) == sorted(map(str, spark.read.parquet(first).collect()))
    assert kept.count() == documents.current_trade_documents(spark, folder).count()
    assert spark.read.parquet(unsent).count() == documents.unsent_trades(spark, folder).count()
    documents.write_index_tables(spark, folder, applied, report)
    assert spark.read.parquet(applied).count() == documents.apply_index_actions(spark, folder).count()
    assert spark.read.parquet(report).count() == documents.unknown_actions(spark, folder).count()


def test_documents_of_earlier_runs_stay(spark, scratch):
    trades = tables.stock_trades(spark, table_folder("sf0.001"))
    old, new, first, both = (os.path.join(scratch, n) for n in ("old", "new", "first", "both"))
    middle = trades.agg(F.expr("percentile_approx(seq, 0.5)")).first()[0]
    trades.where(F.col("seq") <= middle).write.parquet(f"{old}/stock_trades.parquet")
    trades.where(F.col("seq") > middle).write.parquet(f"{new}/stock_trades.parquet")
    documents.write_current_documents(spark, old, first, f"{first}-unsent")
    documents.write_current_documents(spark, new, both, f"{both}-unsent", earlier_path=first)
    whole = documents.current_trade_documents(spark, table_folder("sf0.001")).select("index", "id", "seq")
    assert sorted(spark.read.parquet(both).select("index", "id", "seq").collect()) == sorted(whole.collect())
