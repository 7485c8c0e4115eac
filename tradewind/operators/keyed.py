"""Keyed folds with user functions: stateful filters and rolling reduces.

``stateful_filter`` keeps or drops each row by a function of the row and the
key's state, which the function also updates (returning ``None`` clears it);
``rolling_reduce`` emits the left fold of a function after every row, the
first row passing unchanged.  Both depend on row order, so like the
leaderboard fold they run as a sorted scan: hash-partition by key, sort by
``(key, order)`` inside each partition, then stream the rows through
``mapInPandas`` with the state of the current key carried across Arrow batches.
``parallel_reduce`` gives the same as ``rolling_reduce`` for functions that may
be applied in any grouping, and shares a hot key among tasks.

Prefer built-in expressions where they exist: ``lag`` for change-only
filters, ``row_number() == 1`` for first-per-key, and
:mod:`tradewind.operators.running` for sums, extremes and last values.  These
helpers are for logic those cannot state.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _sorted_rows(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    return df.repartition(*keys).sortWithinPartitions(*keys, *order)


def stateful_filter(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    fn: Callable[[dict[str, Any], Any], tuple[bool, Any]],
) -> DataFrame:
    """Rows for which ``fn(row, state) -> (keep, new_state)`` says keep.

    ``state`` is ``None`` until the key's first update; returning ``None``
    as the new state clears it.  The output has the input's schema.
    """
    schema = df.schema

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state, current = None, None
        for pdf in batches:
            keep_idx = []
            for i, row in enumerate(pdf.to_dict("records")):
                k = tuple(row[c] for c in keys)
                if k != current:
                    state, current = None, k
                keep, state = fn(row, state)
                if keep:
                    keep_idx.append(i)
            if keep_idx:
                yield pdf.iloc[keep_idx]

    return _sorted_rows(df, keys, order).mapInPandas(run, schema)


def rolling_reduce(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    value: str,
    fn: Callable[[Any, Any], Any],
    out: str,
) -> DataFrame:
    """Every row with ``out``, the fold of ``fn`` over the key's values so far."""
    schema = T.StructType([*df.schema.fields, T.StructField(out, df.schema[value].dataType)])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc, current = None, None
        for pdf in batches:
            folded = []
            key_rows = pdf[keys].itertuples(index=False, name=None)
            for k, v in zip(key_rows, pdf[value].tolist()):
                acc, current = (fn(acc, v) if k == current else v), k
                folded.append(acc)
            yield pdf.assign(**{out: folded})

    return _sorted_rows(df, keys, order).mapInPandas(run, schema)


def parallel_reduce(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    value: str,
    fn: Callable[[Any, Any], Any],
    out: str,
    piece: Column,
) -> DataFrame:
    """As :func:`rolling_reduce`, for an ``fn`` with ``fn(fn(a, b), c) == fn(a, fn(b, c))``.

    ``piece`` must not fall along ``order``.  The rows of a key with equal ones
    are folded in one task, all pieces at once; the folds of whole pieces, one
    row each, are folded in turn and give every piece what came before it.
    ``df`` is read twice.  Keys and values must not be null.
    """
    local = rolling_reduce(df.withColumn("__piece", piece), [*keys, "__piece"], order, value, fn, "__local")
    totals = local.groupBy(*keys, "__piece").agg(F.max_by("__local", F.struct(*order)).alias("__total"))
    folded = rolling_reduce(totals, keys, ["__piece"], "__total", fn, "__upto")
    before = F.lag("__upto").over(Window.partitionBy(*keys).orderBy("__piece"))
    carried = folded.select(*keys, "__piece", before.alias("__before"))

    @F.pandas_udf(df.schema[value].dataType)
    def joined(before: pd.Series, local: pd.Series) -> pd.Series:
        return pd.Series([fn(b, x) for b, x in zip(before, local)])

    both = local.join(carried, [*keys, "__piece"])
    first = both.where("__before is null").select(*df.columns, F.col("__local").alias(out))
    return first.unionByName(both.where("__before is not null").select(*df.columns, joined("__before", "__local").alias(out)))
