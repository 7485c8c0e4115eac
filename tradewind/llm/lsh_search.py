"""Approximate nearest neighbours by inner product, with multiprobe p-stable hashing.

Each table projects a vector on a few Gaussian directions and cuts every
projection into intervals; the interval numbers are the vector's bucket.  A
neighbour within a given distance of a query falls into each bucket with a
probability that follows from where the query's own projections lie.  A query
visits buckets from the likeliest on until a neighbour is found with the wanted
probability, and candidates of all tables are ranked by their exact scores.  A
query whose first buckets hold too few vectors visits all the others of a table.

The largest inner product becomes the smallest distance by one more coordinate
that lifts all vectors to the length of the longest; queries have 0 there.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.common import read_table
from tradewind.llm.vector_cells import count_cells, matrix, search, usable_vectors
from tradewind.session import materialize


@dataclass(frozen=True)
class Hashing:
    """``radius`` is the distance, for vectors of length 1, at which a neighbour is found with probability ``success`` in each table.

    The defaults suit vectors without clear clusters, whose neighbours are far;
    there most buckets must be visited.  Clustered vectors do with a smaller radius.
    """

    tables: int = 2
    projections: int = 5
    width: float = 2.5
    radius: float = 1.25
    success: float = 0.93
    first: float = 0.1
    seed: int = 7


def _normal_below(x: np.ndarray) -> np.ndarray:
    """Standard normal distribution function, by its logistic approximation (to 2e-4)."""
    return 1 / (1 + np.exp(np.clip(-1.5976 * x - 0.07056 * x**3, -700, 700)))


def nearest_by_hashing(table: DataFrame, is_query, k: int, hashing: Hashing = Hashing(), id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: nearest vectors found for the rows where ``is_query`` holds.

    A query gets ``k`` rows, or one for each other vector if there are fewer.
    ``score`` is the exact inner product.  Ties go to smaller ids.  Null and zero
    vectors and those with null or non-finite numbers take no part.
    """
    vectors = materialize(usable_vectors(table, id_col, vector_col, nonzero=True), "vectors")
    facts = vectors.agg(F.max(F.sqrt(F.aggregate("vec", F.lit(0.0), lambda s, x: s + x * x))).alias("longest"), F.max(F.size("vec")).alias("length")).first()
    longest, length = facts.longest or 1.0, facts.length or 0
    rng = np.random.default_rng(hashing.seed)
    planes = rng.normal(size=(hashing.tables, length + 1, hashing.projections))
    shifts = rng.uniform(0, hashing.width, size=(hashing.tables, hashing.projections))
    places = 8 ** np.arange(hashing.projections)

    def projected(x: np.ndarray, t: int) -> np.ndarray:
        return (x @ planes[t] + shifts[t]) / hashing.width

    def assign(x: np.ndarray) -> list[np.ndarray]:
        x = x / longest
        lifted = np.column_stack([x, np.sqrt(np.maximum(1 - (x**2).sum(axis=1), 0))])
        # Intervals beyond 8 are more than six deviations out and join the last
        return [(np.clip(np.floor(projected(lifted, t)) + 4, 0, 7).astype(np.int64) @ places) + (t << 32) for t in range(hashing.tables)]

    sizes = count_cells(vectors, assign)
    cells = np.array(sorted(sizes), dtype=np.int64)
    spread = hashing.radius / hashing.width

    def visits(first: bool):
        def visited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x = matrix(batch.column(1))
                short = np.zeros(batch.num_rows, dtype=bool) if first else np.isneginf(batch.column(2).to_numpy())
                for i in range(batch.num_rows):
                    unit = np.append(x[i] / np.linalg.norm(x[i]), 0.0)
                    for t in range(1 if short[i] else hashing.tables):  # one table holds every vector
                        own = cells[cells >> 32 == t]
                        chance, at = np.ones(len(own)), projected(unit[None], t)[0]
                        for j in range(hashing.projections):
                            edges = np.arange(-4, 5, dtype=np.float64)
                            edges[[0, -1]] = -np.inf, np.inf
                            below = np.concatenate([[0.0], _normal_below((edges[1:-1] - at[j]) / spread), [1.0]])
                            chance *= np.diff(below)[(own & 0xFFFFFFFF) // places[j] % 8]
                        order = np.argsort(-chance, kind="stable")
                        reached = np.cumsum(chance[order]) / max(chance.sum(), 1e-300)
                        early, late = np.searchsorted(reached, [hashing.first, hashing.success]) + 1
                        late = len(own) if short[i] else late
                        chosen = own[order[:early] if first else order[early:late]]
                        yield pa.RecordBatch.from_arrays([pa.array(chosen), *(c.take(pa.array([i] * len(chosen), pa.int64())) for c in batch.columns)],
                                                         names=["cell", *batch.schema.names])

        return lambda queries: queries.mapInArrow(visited, ", ".join(["cell long", *(f"{f.name} {f.dataType.simpleString()}" for f in queries.schema)]))

    queries = vectors.where(is_query).select(F.col("vec_id").alias("query_id"), "vec")
    return search(vectors, queries, assign, sizes, k, lambda q, x: q @ x.T, "double", visits(True), visits(False))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings found for every twentieth one."""
    return nearest_by_hashing(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)
