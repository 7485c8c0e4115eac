"""Searching vectors that an index has dealt out to cells.

An index gives every vector one cell (or one in each of its tables) and every
query a list of cells to visit.  Queries and vectors of a cell meet in blocks of
bounded size, however full the cell is.  A search has two rounds: the most
promising cells set the score that a vector must reach, the other cells return
only vectors that reach it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradewind.session import materialize

#: Vectors and queries that meet in one block.
VECTORS, QUERIES = 4096, 2048
VISITS = "query_id long, vec array<double>, cell long, first boolean"

#: Assigns cells: (ids, matrix) -> for each table, the cell of each vector.
Assign = Callable[[np.ndarray], list[np.ndarray]]


def usable_vectors(table: DataFrame, id_col: str, vector_col: str, nonzero: bool) -> DataFrame:
    """``(vec_id, vec)`` without vectors that are null or hold null or non-finite numbers, nor any of an unusual length."""
    rows = table.select(table[id_col].cast("long").alias("vec_id"), table[vector_col].cast("array<double>").alias("vec"))
    finite = F.forall("vec", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("vec").isNotNull() & F.col("vec_id").isNotNull()).where(finite)
    if nonzero:
        rows = rows.where(F.exists("vec", lambda x: x != 0))
    length = rows.agg(F.mode(F.size("vec"), True).alias("n")).first().n
    return rows.where(F.size("vec") == F.lit(length or 0))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows of a list column as a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def count_cells(vectors: DataFrame, assign: Assign) -> dict[int, int]:
    """Number of vectors by cell; an index has a bounded number of cells."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cells, n = np.unique(np.concatenate(assign(matrix(batch.column(0)))), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(n)], names=["cell", "n"])

    return {r.cell: r.n for r in vectors.select("vec").mapInArrow(counted, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect()}


def _products(rows: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Inner products summed from the first number to the last, so that equal rows have equal ones."""
    return np.add.accumulate(rows * vector, axis=1)[:, -1]


def _meet(vectors: DataFrame, visits: DataFrame, assign: Assign, sizes: dict[int, int], queries: int, k: int, score, score_type: str) -> DataFrame:
    """The best ``k`` of each query in each block, if they reach its ``bound``."""
    cells = np.array(sorted(sizes), dtype=np.int64)
    parts = np.array([-(-sizes[c] // VECTORS) for c in cells.tolist()], dtype=np.int64)
    groups = -(-queries // QUERIES)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = batch.column(0).to_numpy()
            for cell in assign(matrix(batch.column(1))):
                part = (ids * 0x9E3779B1 >> 16) % parts[np.searchsorted(cells, cell)]
                for group in range(groups):
                    yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(part), pa.array(np.full(len(ids), group)), *batch.columns],
                                                     names=["cell", "part", "group", "vec_id", "vec"])

    table = F.map_from_arrays(F.lit(cells.tolist()), F.lit(parts.tolist())) if len(cells) else F.lit(None).cast("map<bigint,bigint>")
    left = vectors.select("vec_id", "vec").mapInArrow(placed, "cell long, part long, group long, vec_id long, vec array<double>")
    right = visits.select("cell", F.explode(F.sequence(F.lit(0).cast("long"), table[F.col("cell")] - 1)).alias("part"),
                          F.pmod(F.xxhash64("query_id"), F.lit(groups)).cast("long").alias("group"), "query_id", "vec", "bound")
    output = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64() if score_type == "long" else pa.float64())])

    def best(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        if not vectors.num_rows or not queries.num_rows:
            return output.empty_table()
        ids, asked = vectors["vec_id"].to_numpy(), queries["query_id"].to_numpy()
        order = np.argsort(ids)  # ties go to smaller ids
        ids, found, own = ids[order], matrix(vectors["vec"])[order], matrix(queries["vec"])
        bounds = queries["bound"].to_numpy()
        # A matrix product rounds equal vectors differently, by their place in it.
        far = 0.0 if score_type == "long" else 4 * found.shape[1] * np.finfo(np.float64).eps * np.sqrt((found**2).sum(axis=1).max())
        rows: list[tuple[np.ndarray, ...]] = []
        for start in range(0, len(asked), 256):
            scores = score(own[start : start + 256], found)
            for i, line in enumerate(scores, start):
                others = np.flatnonzero(ids != asked[i])
                scored = line[others]
                least = max(bounds[i], np.partition(scored, -k)[-k] if len(scored) > k else -np.inf)
                near = others[scored >= least - far * np.sqrt((own[i] ** 2).sum())]
                exact = line[near] if score_type == "long" else _products(found[near], own[i])
                order = np.argsort(-exact, kind="stable")[:k]
                order = order[exact[order] >= bounds[i]]
                rows.append((np.full(len(order), asked[i]), ids[near[order]], exact[order]))
        return pa.Table.from_arrays([pa.array(np.concatenate(c)).cast(t.type) for c, t in zip(zip(*rows), output)], schema=output)

    keys = ["cell", "part", "group"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(best, f"query_id long, vec_id long, score {score_type}")


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))  # a vector may come from several tables
    return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(vectors: DataFrame, queries: DataFrame, assign: Assign, sizes: dict[int, int], k: int, score, score_type: str,
           first_visits: Callable[[DataFrame], DataFrame], later_visits: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` best vectors found for each query but itself.

    ``first_visits`` maps the queries ``(query_id, vec)`` to cells;
    ``later_visits`` does so given also ``bound``, the k-th best score so far.
    """
    number = queries.count()
    open_bound: Column = F.lit(float("-inf"))
    meet = lambda visits: _meet(vectors, visits, assign, sizes, number, k, score, score_type)
    first = materialize(_top(meet(first_visits(queries).withColumn("bound", open_bound)), k), "nearest")
    bounds = first.where(F.col("rank") == k).select("query_id", F.col("score").cast("double").alias("bound"))
    bounded = materialize(queries.join(bounds, "query_id", "left").withColumn("bound", F.coalesce("bound", open_bound)), "bounds")
    later = meet(later_visits(bounded))
    return _top(first.select("query_id", "vec_id", "score").union(later), k).select("query_id", "rank", "vec_id", "score")
