"""Repair of the document indexes: documents that lie in the wrong index for their sector.

A trade's sector decides its index, but a document may have been sent before a
sector was corrected, or by a job with other routes.  The repair is a list of
upserts and deletes; once it is applied, a second repair finds nothing to do.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind import schemas
from tradewind.functions.documents import index_route
from tradewind.plans.documents import apply_actions, parse_trade_documents
from tradewind.session import ensure_utc, materialize
from tradewind.sinks.index_sink import BulkTransport, write_bulk
from tradewind.sources import tables


def placed_documents(contents: DataFrame) -> DataFrame:
    """``contents``, rows of ``(index, id, seq, payload)``, with ``status`` and ``home``, the index where each belongs.

    A document whose payload can't be read belongs where it is.
    """
    parsed = parse_trade_documents(contents, ["index", "id", "seq", "payload"])
    home = F.when(F.col("status") == "ok", index_route(F.col("sector"))).otherwise(F.col("index"))
    return parsed.select("index", "id", "seq", "payload", "status", home.alias("home"))


def index_repairs(placed: DataFrame) -> DataFrame:
    """One row per ``(index, id)`` whose contents must change, with the document that must lie there, if any.

    Of several documents with one id that belong in the same index, the latest is right.
    """
    document = F.struct("seq", "payload")
    here = placed.select("index", "id", F.lit(False).alias("right"), document.alias("document"))
    right = placed.select(F.col("home").alias("index"), "id", F.lit(True).alias("right"), document.alias("document"))
    both = here.unionByName(right).groupBy("index", "id").agg(
        F.max(F.when(~F.col("right"), F.col("document"))).alias("held"), F.max(F.when(F.col("right"), F.col("document"))).alias("due"))
    in_place = F.col("held").isNotNull() & F.col("due").isNotNull() & F.col("held.payload").eqNullSafe(F.col("due.payload"))
    op = F.when(F.col("due").isNull(), schemas.DELETE).otherwise(schemas.UPSERT)
    return both.where(~in_place).select("index", "id", op.alias("op"), F.col("due.seq").alias("source_seq"), F.col("due.payload").alias("payload"))


def index_repair_job(spark: SparkSession, folder: str) -> DataFrame:
    """Upserts and deletes that move documents to the index of their sector."""
    ensure_utc(spark)
    return index_repairs(placed_documents(apply_actions(tables.index_actions(spark, folder))))


def repair_indexes(
    contents: DataFrame, transport_factory: Callable[[], BulkTransport], report_path: str, **bulk_options: int
) -> None:
    """Send the repair of ``contents`` to an index service; documents that can't be read go to ``report_path``.

    All upserts are sent before the first delete, so no document is missing meanwhile.
    """
    placed = materialize(placed_documents(contents), "placed-documents")
    placed.where("status != 'ok'").select("index", "id", "seq", "status", "payload").write.parquet(report_path)
    repairs = materialize(index_repairs(placed), "index-repairs").withColumn("seq", F.coalesce("source_seq", F.lit(0)))
    for op in (schemas.UPSERT, schemas.DELETE):
        write_bulk(repairs.where(F.col("op") == op), transport_factory, **bulk_options)
