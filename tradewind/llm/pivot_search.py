"""Exact search for the largest inner products with a pivot-distance index.

Every vector is keyed by its nearest pivot and its distance from it, cut into
rings.  A query first visits the rings that its own distances fall into.  With
the k-th best score found there, the triangle inequality tells which other
rings can hold anything as good, and only those are visited.

Vectors are made of whole numbers, so scores are exact.  The largest inner
product becomes the smallest distance by one more coordinate that lifts all
vectors to the length of the longest; queries have 0 there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.common import read_table
from tradewind.llm.vector_cells import count_cells, matrix, search, usable_vectors
from tradewind.session import materialize

#: Pivots, the first vectors by a hash of their id, and rings over the largest possible distance.
PIVOTS, RINGS = 16, 64


def whole_scores(q: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers, in floating point wherever no sum can pass 2^53."""
    if np.abs(q).max(initial=0) * np.abs(x).max(initial=0) * q.shape[1] < 2**53:
        return (q @ x.T).astype(np.int64)
    as_int = np.vectorize(int, otypes=[object])
    limit = 2**63 - 1
    return np.clip(as_int(q) @ as_int(x).T, -limit, limit).astype(np.int64)


def largest_products(table: DataFrame, is_query, k: int, scale: int = 1024, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` largest inner products for the rows where ``is_query`` holds.

    Components x count as ``floor(scale * x)``.  Ties go to smaller ids.  Null
    vectors and those with null or non-finite numbers take no part.  Scores
    beyond 64 bits are held at the largest number.
    """
    plain = usable_vectors(table, id_col, vector_col, nonzero=False)
    vectors = materialize(plain.select("vec_id", F.transform("vec", lambda x: F.rint(F.floor(x * scale).cast("double"))).alias("vec")), "vectors")
    longest = vectors.agg(F.max(F.aggregate("vec", F.lit(0.0), lambda s, x: s + x * x))).first()[0] or 1.0
    lift = lambda x: np.column_stack([x, np.sqrt(np.maximum(longest - (x**2).sum(axis=1), 0))])
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()
    pivots = lift(np.array([r.vec for r in rows], dtype=np.float64).reshape(len(rows), -1)) if rows else np.zeros((0, 1))
    width = 2 * np.sqrt(longest) / RINGS

    def distances(x: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum((x**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * x @ pivots.T, 0))

    def assign(x: np.ndarray) -> list[np.ndarray]:
        far = distances(lift(x))
        nearest = far.argmin(axis=1)
        return [nearest * 1024 + np.floor(far[np.arange(len(x)), nearest] / width).astype(np.int64)]

    sizes = count_cells(vectors, assign)
    cells = np.array(sorted(sizes), dtype=np.int64)
    pivot, ring = cells >> 10, cells & 1023

    def visits(first: bool):
        def visited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x = matrix(batch.column(1))
                for i in range(batch.num_rows):
                    far = distances(np.append(x[i], 0.0)[None])[0]
                    # No vector of a ring is nearer than this: by the ring's edges, and as its own pivot is the nearest to it
                    least = np.maximum(np.maximum(ring * width - far[pivot], far[pivot] - (ring + 1) * width), (far[pivot] - far.min()) / 2)
                    nearest = np.lexsort((cells, least))[: max(1, len(cells) // 10)]
                    if first:
                        chosen = cells[nearest]
                    else:
                        radius = np.sqrt(max((x[i] ** 2).sum() + longest - 2 * batch.column(2)[i].as_py(), 0))
                        open_cells = least <= radius * (1 + 1e-9) + 1e-3 * (1 + np.sqrt(longest) * 1e-6)
                        open_cells[nearest] = False
                        chosen = cells[open_cells]
                    yield pa.RecordBatch.from_arrays([pa.array(chosen), *(c.take(pa.array([i] * len(chosen), pa.int64())) for c in batch.columns)],
                                                     names=["cell", *batch.schema.names])

        return lambda queries: queries.mapInArrow(visited, ", ".join(["cell long", *(f"{f.name} {f.dataType.simpleString()}" for f in queries.schema)]))

    queries = vectors.where(is_query).select(F.col("vec_id").alias("query_id"), "vec")
    return search(vectors, queries, assign, sizes, k, whole_scores, "long", visits(True), visits(False))


def embedding_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 largest inner products of every hundredth embedding, in steps of 1/1024."""
    return largest_products(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, k=10)
