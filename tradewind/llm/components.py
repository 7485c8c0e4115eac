"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.session import materialize


def _to_smallest(links: DataFrame) -> DataFrame:
    """Each ``u`` with its links and the smallest node among itself and them."""
    smallest = links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return links.join(smallest, "u")


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _to_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    joined = _to_smallest(down)
    return joined.select(F.col("v").alias("u"), F.col("m").alias("v")).union(joined.select("u", F.col("m").alias("v")))


def component_roots(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every linked node but the roots themselves.

    ``links`` has two long columns ``u`` and ``v``.  A root is the smallest node
    of its component.  Rounds of large and small stars shorten all paths until
    every node points at its root; their number grows with the logarithm of the
    longest path.  Each round is a table in the shared checkpoint folder.
    """
    clean = lambda df: df.where("u <> v").distinct()
    mark = [F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))]
    links = materialize(clean(links), "links")
    seen = links.agg(*mark).first()
    while seen[0]:
        links = materialize(clean(_small_star(clean(_large_star(links)))), "links")
        now = links.agg(*mark).first()
        if now == seen:
            break
        seen = now
    return links.select(F.col("u").alias("node"), F.col("v").alias("root"))
