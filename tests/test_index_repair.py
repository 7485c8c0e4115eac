"""Repair of the document indexes, against a plain model."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from conftest import table_folder
from tradewind.plans import documents, repair
from tradewind.schemas import OTHER_INDEX, TECH_FINANCE_INDEX
from tradewind.sources import tables


def _model(placed: list) -> set[tuple]:
    held = {(r["index"], r.id): r.payload for r in placed}
    due = {}
    for r in sorted(placed, key=lambda r: r.seq):
        due[r.home, r.id] = r.seq, r.payload
    changes = {(*key, "delete", None, None) for key in held.keys() - due.keys()}
    return changes | {(*key, "upsert", *new) for key, new in due.items() if key not in held or held[key] != new[1]}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_repairs_equal_a_plain_model_and_leave_nothing_to_repair(spark, scale):
    folder = table_folder(scale)
    contents = documents.apply_actions(tables.index_actions(spark, folder))
    repairs = repair.index_repair_job(spark, folder).cache()
    assert {tuple(r) for r in repairs.collect()} == _model(repair.placed_documents(contents).collect())
    kept = contents.join(repairs, ["index", "id"], "left_anti")
    moved = repairs.where("op = 'upsert'").select("index", "id", F.col("source_seq").alias("seq"), "payload")
    assert repair.index_repairs(repair.placed_documents(kept.unionByName(moved))).count() == 0


def _document(sector: str, price: float) -> str:
    return json.dumps({"symbol": "ABCD", "sector": sector, "industry": "Banks", "shares": 1, "sharePrice": price, "customerId": "c",
                       "transactionTimestamp": "2024-01-01T00:00:00", "purchase": True})


def test_wrong_indexes(spark):
    old, new, energy = _document("Finance", 1.0), _document("Finance", 2.0), _document("Energy", 1.0)
    rows = [(TECH_FINANCE_INDEX, "in-place", 1, old), (OTHER_INDEX, "moves", 2, old), (TECH_FINANCE_INDEX, "later-wins", 3, old), (OTHER_INDEX, "later-wins", 4, new),
            (TECH_FINANCE_INDEX, "swap", 5, energy), (OTHER_INDEX, "swap", 6, old), (OTHER_INDEX, "unread", 7, "{"), (OTHER_INDEX, "null", 8, None),
            (OTHER_INDEX, "other-case", 9, _document("finance", 1.0))]
    got = repair.index_repairs(repair.placed_documents(spark.createDataFrame(rows, "index string, id string, seq long, payload string"))).collect()
    assert {tuple(r) for r in got} == {
        (TECH_FINANCE_INDEX, "moves", "upsert", 2, old), (OTHER_INDEX, "moves", "delete", None, None),
        (TECH_FINANCE_INDEX, "later-wins", "upsert", 4, new), (OTHER_INDEX, "later-wins", "delete", None, None),
        (TECH_FINANCE_INDEX, "swap", "upsert", 6, old), (OTHER_INDEX, "swap", "upsert", 5, energy)}


def test_upserts_are_sent_before_deletes(spark, scratch):
    class FileTransport:
        """Stands in for an index service; appends what it is sent to a file."""

        def __init__(self, path: str) -> None:
            self.path = path

        def send(self, lines):
            with open(self.path, "a") as out:
                out.writelines(line + "\n" for line in lines)
            return []

        def close(self) -> None:
            pass

    rows = [(OTHER_INDEX, str(n), n, _document("Finance", 1.0)) for n in range(20)] + [(OTHER_INDEX, "unread", 99, "{")]
    path = f"{scratch}/sent"
    repair.repair_indexes(spark.createDataFrame(rows, "index string, id string, seq long, payload string"), lambda: FileTransport(path), f"{scratch}/report")
    headers = [line for line in open(path) if '"_id"' in line]
    assert ["delete" in line for line in headers] == [False] * 20 + [True] * 20
    assert [r.id for r in spark.read.parquet(f"{scratch}/report").collect()] == ["unread"]
