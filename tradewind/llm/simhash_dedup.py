"""Near-duplicate documents by SimHash, found with chains of equal segments.

Cut two 64-bit fingerprints into ``2d + 1`` segments set in a ring.  If they
differ in at most ``d`` bits, at least ``d + 1`` segments are equal, so two
neighbours on the ring are.  More exactly, some start on the ring exists from
which every chain of ``n`` segments differs in at most ``n * d / (2d + 1)``
bits.  Chains of two equal segments are therefore the join key, longer chains
are held to their budget next, and only then are whole fingerprints compared.

Many near copies of one text can share a chain.  Comparing such a group in
pairs would take the square of its size, so a large group is linked through
midpoints instead: two fingerprints lie within ``d`` bits exactly if one point
lies within half of ``d`` (rounded down) of one and half of ``d`` (rounded up)
of the other.  The rows that this makes grow with the group, not its square.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.common import read_table
from tradewind.llm.components import component_roots
from tradewind.llm.fingerprints import with_fingerprints
from tradewind.session import materialize

BITS = 64
#: Groups up to this size are compared in pairs, larger ones through midpoints.
PAIRED_GROUP = 64


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def segment_masks(segments: int) -> list[int]:
    """Bit masks of ``segments`` runs of nearly equal width that cover 64 bits."""
    cuts = [BITS * i // segments for i in range(segments + 1)]
    return [(1 << hi) - (1 << lo) for lo, hi in zip(cuts, cuts[1:])]


def _chain(masks: list[int], start: int, length: int) -> int:
    return sum(masks[(start + i) % len(masks)] for i in range(length))


def _differing(mask: int | None = None) -> Column:
    bits = F.col("a.fp").bitwiseXOR(F.col("b.fp"))
    return F.bit_count(bits if mask is None else bits.bitwiseAND(F.lit(_signed(mask))))


def _midpoints(fp: Column, free: list[int], radius: int) -> Column:
    """All points within ``radius`` bits of ``fp`` that differ only in ``free`` bits."""
    flips = [_signed(sum(1 << b for b in c)) for r in range(radius + 1) for c in combinations(free, r)]
    return F.transform(F.array(*(F.lit(m) for m in flips)), lambda m: fp.bitwiseXOR(m))


def fingerprint_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(u, v)`` that connect all distinct fingerprints within ``max_bits`` bits.

    ``fingerprints`` has distinct longs ``fp`` with a ``node`` each.  Every link
    joins two nodes within the distance; together they connect whatever the
    links of all pairs would.
    """
    if not 0 < max_bits <= 3:
        raise ValueError("max_bits must be 1, 2 or 3")
    ring = 2 * max_bits + 1
    masks = segment_masks(ring)
    keys = F.array(*(F.struct(F.lit(i).alias("start"), F.col("fp").bitwiseAND(F.lit(_signed(_chain(masks, i, 2)))).alias("chain"))
                     for i in range(ring)))
    entries = fingerprints.select("fp", "node", F.explode(keys).alias("k")).select("fp", "node", "k.start", "k.chain")
    sizes = entries.groupBy("start", "chain").agg(F.count("*").alias("size")).where("size > 1")
    shared = materialize(entries.join(sizes, ["start", "chain"]), "chains")

    paired = shared.where(F.col("size") <= PAIRED_GROUP)
    pairs = paired.alias("a").join(paired.alias("b"), ["start", "chain"]).where("a.fp < b.fp")
    budgets = F.lit(False)
    for i in range(ring):
        held = F.col("start") == i
        for n in range(3, ring):
            held &= _differing(_chain(masks, i, n)) <= n * max_bits // ring
        budgets |= held
    pairs = pairs.where(budgets).where(_differing() <= max_bits).select(F.col("a.node").alias("u"), F.col("b.node").alias("v"))

    near, far = max_bits // 2, (max_bits + 1) // 2
    crowded = shared.where(F.col("size") > PAIRED_GROUP)
    points = None
    for i in range(ring):
        free = [b for b in range(BITS) if not _chain(masks, i, 2) >> b & 1]
        for radius in sorted({near, far}):
            part = crowded.where(F.col("start") == i).select(
                "node", F.lit(radius == near).alias("centre"), F.explode(_midpoints(F.col("fp"), free, radius)).alias("point"))
            points = part if points is None else points.union(part)
    points = materialize(points.distinct(), "midpoints")
    centres = points.where("centre").groupBy("point").agg(F.min("node").alias("v"))
    return pairs.union(points.join(centres, "point").select(F.col("node").alias("u"), "v"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, fp, component_id)`` for every document.

    Documents link if their fingerprints differ in at most ``max_bits`` bits.
    ``component_id`` is the smallest ``doc_id`` that links lead to, the
    document's own included.  A null text counts as empty; texts without words
    share the fingerprint 0.  A row without ``doc_id`` is returned, but links
    nothing itself.  Other columns are not used.
    """
    hashed = materialize(with_fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    classes = materialize(hashed.groupBy("fp").agg(F.min("doc_id").alias("node")), "classes")
    roots = component_roots(fingerprint_links(classes.where("node is not null"), max_bits))
    groups = classes.join(roots, "node", "left").select("fp", F.coalesce("root", "node").alias("component_id"))
    return hashed.join(groups, "fp", "left").select("doc_id", "fp", "component_id")


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document, at 3-word shingles and 2 bits."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
