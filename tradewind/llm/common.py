"""What the operators share: tables, folds, digests, and state kept by Python workers."""

from __future__ import annotations

import hashlib
import sys
import types
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes of text to judge at once: a model's arrays for all tokens of a slice take many times the room of its texts.
JUDGED_BYTES = 2 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold_of(doc_id: str, folds: int) -> Column:
    """Fold of a document: the CRC-32 of its id written as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def per_worker(name: str, make: Callable[[], object], version: str = "") -> object:
    """The value that ``make`` returns, made once per Python worker process and version.

    Functions travel to executors by value, so their globals last for one task
    only.  Tokenizer tables and caches of repeated words are worth keeping for
    the tasks that follow in the same process.  Workers outlive jobs, so only the
    version asked for last is kept.
    """
    store = sys.modules.setdefault("tradewind_worker_state", types.ModuleType("tradewind_worker_state"))
    if getattr(store, name, (None,))[0] != version:
        # The old one goes first, so that there is never room taken for two
        setattr(store, name, (None,))
        setattr(store, name, (version, make()))
    return getattr(store, name)[1]


def in_slices(batches: Iterator[pa.RecordBatch], column: int, most_bytes: int = 32 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of a slice stay near ``most_bytes``.

    Python strings take several times the room of the Arrow buffer they come
    from, so a batch of long texts is turned into Python objects in parts.
    """
    for batch in batches:
        step = max(1, int(batch.num_rows * most_bytes / max(batch.column(column).nbytes, 1)))
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)


def where_score(docs: DataFrame, text_col: str, keep: Callable[[list[str | None]], list[bool]]) -> DataFrame:
    """Rows of ``docs`` whose text ``keep`` accepts, with all their columns.

    Texts are judged where they are read, a few at once, so no row is shuffled.
    """
    at = docs.columns.index(text_col)

    def filtered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, at, JUDGED_BYTES):
            yield batch.filter(pa.array(keep(batch.column(at).to_pylist()), pa.bool_()))

    return docs.mapInArrow(filtered, docs.schema)


def ordered_digests(rows: DataFrame, key: str, order: str, text_col: str, separator: str) -> DataFrame:
    """``(key, sha256)``: the SHA-256 of each key's texts in order with ``separator`` between them.

    A digest takes its input in order, so the rows of a key meet in one task,
    which reads them one after another and keeps none.
    """

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in in_slices(batches, 1):
            done = []
            for of, text in zip(*(column.to_pylist() for column in batch.columns)):
                if digest and of == current:
                    digest.update((separator + text).encode())
                    continue
                if digest:
                    done.append((current, digest.hexdigest()))
                current, digest = of, hashlib.sha256(text.encode())
            yield from _digests(done)
        if digest:
            yield from _digests([(current, digest.hexdigest())])

    def _digests(done: list[tuple]) -> Iterator[pa.RecordBatch]:
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*done), [pa.int64(), pa.string()])], names=[key, "sha256"])

    return rows.select(F.col(key).cast("long"), text_col, order).repartition(key).sortWithinPartitions(key, order).drop(order).mapInArrow(digested, f"{key} long, sha256 string")
