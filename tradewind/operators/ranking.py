"""Top-N per group.

``row_number() <= n`` over a group window is planned by Spark with a
``WindowGroupLimit`` on both sides of the shuffle, so each task keeps at most
``n`` rows per group before anything moves: a hot group costs no more than a
cold one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, group: list[str], order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group under ``order``; ``rank_col`` numbers them from 1."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def ranked_list(df: DataFrame, group: list[str], rank_col: str, entry: Column, out: str) -> DataFrame:
    """Collapse ranked rows of each group to one array of ``entry`` in rank order.

    Groups hold at most N rows (the output of :func:`top_n`), so the array is bounded.
    """
    return df.groupBy(*group).agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct(F.col(rank_col).alias("r"), entry.alias("e")))),
            lambda x: x["e"],
        ).alias(out)
    )
