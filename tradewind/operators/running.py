"""Running (prefix) aggregates per key that stay balanced on hot keys.

A plain ``Window.partitionBy(key).orderBy(...)`` puts every row of a key into
one task, so a symbol holding a third of all trades would serialise a third
of the job.  :func:`running` computes the same prefix aggregates in two
levels, the classic parallel prefix scan:

1. rows are cut into ``(key, bucket)`` pieces, where ``bucket`` is any column
   that never decreases along the order (a time bucket of the arrival time);
   each piece gets its local running value from a window over
   ``(key, bucket)``, so a hot key spreads over as many tasks as it has
   buckets;
2. each piece is summarised to one row, and a window over that small
   ``(key, bucket)`` table gives every piece the value carried in from all
   earlier pieces of its key;
3. the carry is joined back on ``(key, bucket)`` and folded into the local
   value.  The join reuses the ``(key, bucket)`` partitioning of step 1, so
   the large side is not shuffled again; AQE broadcasts the carry table when
   its measured size is small.

Supported aggregates are the monoids ``sum``, ``min``, ``max``, ``count``,
``last`` (the last non-null value along the order), ``first`` (the value of
the key's first row, null or not) and ``next``, which looks the other way: the
first non-null value from the current row on.  ``previous=True`` leaves out the
current row.

Piece totals are a hash aggregate with map-side combine, so they move a
few rows per piece, not the input; only the piece windows shuffle the rows.
The input is read by both branches, so an expensive upstream step (a Python
decode) should be materialised first (:func:`tradewind.session.materialize`);
a shuffle upstream, such as a dedup, is reused by Spark.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradewind.functions import timestamps

_KINDS = ("sum", "min", "max", "count", "last", "first", "next")

DEFAULT_BUCKET_SECONDS = 900


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``out = kind(value)`` along the order."""

    out: str
    kind: str
    value: Column
    previous: bool = False

    def __post_init__(self) -> None:
        if self.kind not in _KINDS:
            raise ValueError(f"unsupported running aggregate {self.kind!r}")


def time_bucket(ts: Column, seconds: int = DEFAULT_BUCKET_SECONDS) -> Column:
    """Bucket number of an instant: whole ``seconds``-wide slices since the epoch."""
    micros = F.unix_micros(ts)
    width = seconds * timestamps.MICROS_PER_SECOND
    return ((micros - F.pmod(micros, F.lit(width))) / width).cast("long")


def _local(spec: Running, window: Window, back: Window) -> Column:
    # Looking ahead is looking back along the reversed order; Spark reads a frame that ends at the last row anew for every row.
    frame = (back if spec.kind == "next" else window).rowsBetween(Window.unboundedPreceding, -1 if spec.previous else Window.currentRow)
    if spec.kind == "first":
        return F.first(F.struct(spec.value.alias("v"))).over(frame)
    if spec.kind == "sum":
        return F.sum(spec.value).over(frame)
    if spec.kind == "count":
        return F.count(spec.value).over(frame)
    if spec.kind == "min":
        return F.min(spec.value).over(frame)
    if spec.kind == "max":
        return F.max(spec.value).over(frame)
    return F.last(spec.value, ignorenulls=True).over(frame)


def _piece_total(spec: Running, order_key: Column) -> Column:
    if spec.kind == "first":
        return F.min_by(F.struct(spec.value.alias("v")), order_key)
    if spec.kind == "sum":
        return F.sum(spec.value)
    if spec.kind == "count":
        return F.count(spec.value)
    if spec.kind == "min":
        return F.min(spec.value)
    if spec.kind == "max":
        return F.max(spec.value)
    if spec.kind == "next":
        return F.min_by(spec.value, F.when(spec.value.isNotNull(), order_key))
    return F.max_by(spec.value, F.when(spec.value.isNotNull(), order_key))


def _carry(spec: Running, col: str, window: Window, back: Window) -> Column:
    earlier = (back if spec.kind == "next" else window).rowsBetween(Window.unboundedPreceding, -1)
    c = F.col(col)
    if spec.kind == "first":
        return F.first(c).over(earlier)
    if spec.kind in ("sum", "count"):
        return F.sum(c).over(earlier)
    if spec.kind == "min":
        return F.min(c).over(earlier)
    if spec.kind == "max":
        return F.max(c).over(earlier)
    return F.last(c, ignorenulls=True).over(earlier)


def _combine(spec: Running, local: Column, carry: Column) -> Column:
    if spec.kind in ("sum", "count"):
        zero = F.lit(0)
        if spec.kind == "count":
            return F.coalesce(local, zero) + F.coalesce(carry, zero)
        # A sum over no rows stays null, as a window sum would.
        return F.when(local.isNull(), carry).when(carry.isNull(), local).otherwise(local + carry)
    if spec.kind == "min":
        return F.least(local, carry)
    if spec.kind == "max":
        return F.greatest(local, carry)
    if spec.kind == "first":
        return F.coalesce(carry, local)["v"]
    return F.coalesce(local, carry)


def running(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    bucket: Column,
    specs: list[Running],
    questions: DataFrame | None = None,
) -> DataFrame:
    """Add one column per spec holding its running value per ``keys`` along ``order``.

    ``order`` is a list of plain expressions sorted ascending, nulls first
    (Spark's default, and the order of structs built from them).
    ``keys`` must not be null (callers filter or substitute first), so the
    carry join can use plain equality and keep the existing partitioning.
    ``bucket`` must be non-decreasing along ``order`` within a key.

    ``questions`` are more rows, without values of their own, that are to get
    the running values at their place in the order.  They may have other
    columns than ``df`` and can outnumber it: they are left out when pieces
    are summarised.
    """
    bcol = "__bucket"
    valued = df.withColumn(bcol, bucket)
    based = valued
    if questions is not None:
        questions = questions.withColumn(bcol, bucket)
        based = valued.unionByName(questions, allowMissingColumns=True)
    piece = Window.partitionBy(*keys, bcol).orderBy(*order)
    piece_back = Window.partitionBy(*keys, bcol).orderBy(*[c.desc() for c in order])
    local_names = {s.out: f"__local_{s.out}" for s in specs}
    with_local = based.select(
        "*", *[_local(s, piece, piece_back).alias(local_names[s.out]) for s in specs]
    )

    order_key = F.struct(*order)
    totals = valued.groupBy(*keys, bcol).agg(
        *[_piece_total(s, order_key).alias(f"__total_{s.out}") for s in specs]
    )
    if questions is not None:
        # Pieces that hold questions alone need the carried values too
        totals = totals.join(questions.select(*keys, bcol).distinct(), on=[*keys, bcol], how="full")
    across = Window.partitionBy(*keys).orderBy(bcol)
    across_back = Window.partitionBy(*keys).orderBy(F.desc(bcol))
    carries = totals.select(
        *keys, bcol, *[_carry(s, f"__total_{s.out}", across, across_back).alias(f"__carry_{s.out}") for s in specs]
    )

    joined = with_local.join(carries, on=[*keys, bcol], how="left")
    out = joined.select(
        *[F.col(c) for c in based.columns if c != bcol],
        *[
            _combine(s, F.col(local_names[s.out]), F.col(f"__carry_{s.out}")).alias(s.out)
            for s in specs
        ],
    )
    return out
