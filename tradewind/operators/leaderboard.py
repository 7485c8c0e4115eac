"""Bounded top-N change log per group (the leaderboard fold).

Each group keeps a list of at most ``n`` (symbol, total) entries, empty at
first.  For every update in order: the symbol's old entry is removed, the new
one appended last, the list stable-sorted by total descending and cut to
``n``.  When the list differs from the previous one (any symbol, total or
position) it is emitted.

With positive updates the list is always the exact top-N (see
:mod:`tradewind.operators.ranking`), but zero or negative updates can push a
symbol out that later ranks higher again, and the bounded list forgets it
until it trades.  The fold thus depends on order, yet it need not run from the
first update to the last in one task:

1. the timeline of each group is cut into pieces, and the exact top-N at every
   cut, which Spark computes for all cuts at once, is taken for the list there;
2. all pieces are folded at once, each from the list at its cut;
3. a piece whose list turns out to differ from the one that the piece before it
   ended with is folded again from that one, until all pieces agree.

The last step has work only where the bounded list had forgotten a symbol at a
cut.  A piece streams through ``mapInPandas`` in order, so a task holds one
batch and ``n`` entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradewind.operators import ranking
from tradewind.session import materialize


def fold_step(entries: list[tuple[str, int]], symbol: str, total: int, n: int) -> list[tuple[str, int]]:
    """One update of the bounded list; returns the new list."""
    kept = [e for e in entries if e[0] != symbol]
    kept.append((symbol, total))
    # list.sort is stable, so an entry appended last stays behind its ties.
    kept.sort(key=lambda e: -e[1])
    return kept[:n]


ENTRY_TYPE = T.ArrayType(
    T.StructType([T.StructField("symbol", T.StringType()), T.StructField("shares", T.LongType())])
)


def _fold_pieces(n: int, group_col: str, symbol_col: str, total_col: str, pass_cols: list[str]):
    """Fold sorted updates piece by piece; a piece's first row has its start, its last output row the end."""

    def entries_of(current: list[tuple[str, int]]) -> list[dict]:
        return [{"symbol": e[0], "shares": e[1]} for e in current]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current: list[tuple[str, int]] = []
        began: list[dict] = []
        at = None
        nothing = (None,) * len(pass_cols)
        for pdf in batches:
            out: list[tuple] = []
            columns = [pdf[c].tolist() for c in (group_col, "piece", symbol_col, total_col, "start_symbols", "start_totals")]
            passed = zip(*(pdf[c].tolist() for c in pass_cols))
            for (g, piece, s, t, symbols, totals), own in zip(zip(*columns), passed):
                if symbols is not None:
                    if at is not None:
                        out.append((*nothing, *at, entries_of(current), began))
                    at, current = (g, piece), list(zip(symbols, map(int, totals)))
                    began = entries_of(current)
                    continue
                t = int(t)
                # Fast path: an outsider that cannot enter a full list changes nothing.
                if len(current) == n and t <= current[-1][1] and all(e[0] != s for e in current):
                    continue
                updated = fold_step(current, s, t, n)
                if updated != current:
                    current = updated
                    out.append((*own, *at, entries_of(current), None))
            if out:
                yield pd.DataFrame(out, columns=[*pass_cols, group_col, "piece", "entries", "began"])
        if at is not None:
            yield pd.DataFrame([(*nothing, *at, entries_of(current), began)], columns=[*pass_cols, group_col, "piece", "entries", "began"])

    return run


def _exact_starts(updates: DataFrame, group_col: str, order: Column, symbol_col: str, total_col: str, n: int) -> DataFrame:
    """``(group, piece, start)``: the exact top-``n`` before each piece.

    A symbol's last total in a piece holds at all later cuts up to the next
    piece that it trades in.
    """
    last = updates.groupBy(group_col, "piece", symbol_col).agg(F.max_by(total_col, order).alias("shares"), F.max(order).alias("at"))
    ends = Window.partitionBy(group_col)
    until = F.coalesce(F.lead("piece").over(Window.partitionBy(group_col, symbol_col).orderBy("piece")), F.max("piece").over(ends))
    valid = last.withColumn("until", until).where("until > piece").withColumn("piece", F.explode(F.sequence(F.col("piece") + 1, F.col("until"))))
    top = ranking.top_n(valid.withColumnRenamed(symbol_col, "symbol"), [group_col, "piece"], [F.col("shares").desc(), F.col("at").asc()], n)
    lists = ranking.ranked_list(top, [group_col, "piece"], "rank", F.struct("symbol", "shares"), "start")
    empty = F.array().cast(ENTRY_TYPE)
    return last.select(group_col, "piece").distinct().join(lists, [group_col, "piece"], "left").withColumn("start", F.coalesce("start", empty))


def top_n_change_log(
    df: DataFrame,
    group_col: str,
    order_cols: list[str],
    symbol_col: str,
    total_col: str,
    n: int,
    pass_cols: list[str],
    piece: Column,
) -> DataFrame:
    """Emit ``(*pass_cols, group_col, entries)`` for every update that changes its group's list.

    ``df`` holds one row per update with the symbol's new running total.
    ``order_cols`` give the update order (ascending) within a group, and
    ``piece`` a whole number that never falls along it; updates with equal ones
    are folded in one task.  Rows with a null group are the caller's to drop.
    """
    cols = list(dict.fromkeys([*pass_cols, group_col, symbol_col, total_col, *order_cols]))
    updates = materialize(df.select(*cols, piece.cast("long").alias("piece")), "leaderboard-updates")
    key = [group_col, "piece"]
    schema = T.StructType([*(T.StructField(c, df.schema[c].dataType) for c in [*pass_cols, group_col]), T.StructField("piece", T.LongType()),
                           T.StructField("entries", ENTRY_TYPE), T.StructField("began", ENTRY_TYPE)])
    fold = _fold_pieces(n, group_col, symbol_col, total_col, pass_cols)

    def folded(rows: DataFrame, starts: DataFrame) -> DataFrame:
        heads = starts.select(*key, F.col("start.symbol").alias("start_symbols"), F.col("start.shares").alias("start_totals"))
        both = rows.unionByName(heads, allowMissingColumns=True).repartition(*key)
        return materialize(both.sortWithinPartitions(*key, F.col("start_symbols").isNull(), *order_cols).mapInPandas(fold, schema), "leaderboard-pieces")

    logs = [folded(updates, _exact_starts(updates, group_col, F.struct(*order_cols), symbol_col, total_col, n))]
    while True:
        ends = reduce(DataFrame.unionByName, (log.where("began is not null").select(*key, "began", "entries", F.lit(i).alias("round")) for i, log in enumerate(logs)))
        last = ends.groupBy(*key).agg(F.max_by(F.struct("began", "entries", "round"), "round").alias("fold"))
        before = F.lag("fold.entries").over(Window.partitionBy(group_col).orderBy("piece"))
        checked = last.withColumn("start", F.coalesce(before, F.array().cast(ENTRY_TYPE)))
        wrong = materialize(checked.where("start <> fold.began").select(*key, "start"), "leaderboard-starts")
        if wrong.isEmpty():
            break
        logs.append(folded(updates.join(wrong.select(*key), key, "left_semi"), wrong))
    changes = [log.where("began is null").drop("began") for log in logs]
    if len(logs) > 1:
        valid = last.select(*key, F.col("fold.round").alias("round"))
        changes = [log.join(valid.where(F.col("round") == i), key, "left_semi") for i, log in enumerate(changes)]
    return reduce(DataFrame.unionByName, changes).select(*pass_cols, group_col, "entries")
