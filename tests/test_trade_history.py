"""Jobs that look back or ahead along a history, against plain models."""

from __future__ import annotations

import datetime as dt
import os
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from conftest import data_dir, table_folder
from tradewind.operators import leaderboard
from tradewind.plans import documents, impact, profits
from tradewind.sources import tables

FOLDERS = [name for name in ("sf0.01", "odd") if os.path.isdir(os.path.join(data_dir(), name))]
BASE = dt.datetime(2024, 1, 1)


def _same(got: list, expected: list) -> None:
    """Rows are equal in any order; NaN equals itself."""
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, map(tuple, expected)))


def _step_by_step(updates: list[tuple], n: int) -> list[tuple]:
    lists, log = {}, []
    for seq, group, symbol, total in updates:
        updated = leaderboard.fold_step(lists.get(group, []), symbol, total, n)
        if updated != lists.get(group, []):
            lists[group] = updated
            log.append((seq, group, updated))
    return log


@pytest.mark.parametrize("piece", [25, 1000])
def test_leaderboard_in_pieces_of_any_size(spark, monkeypatch, piece):
    # Many totals fall, so short lists forget symbols at the cuts
    rng, totals, updates = random.Random(4), {}, []
    for seq in range(300):
        group, symbol = rng.choice("XYZ"), rng.choice("ABCDEF")
        totals[group, symbol] = totals.get((group, symbol), 0) + rng.randint(-60, 70)
        updates.append((seq, group, symbol, totals[group, symbol]))
    written = []
    materialize = leaderboard.materialize
    monkeypatch.setattr(leaderboard, "materialize", lambda df, name: written.append(name) or materialize(df, name))
    rows = spark.createDataFrame(updates, "seq long, grp string, sym string, total long")
    log = leaderboard.top_n_change_log(rows, "grp", ["seq"], "sym", "total", 2, ["seq"], F.floor(F.col("seq") / piece))
    got = [(r.seq, r.grp, [tuple(e) for e in r.entries]) for r in log.collect()]
    assert sorted(got) == _step_by_step(updates, 2)
    assert (written.count("leaderboard-pieces") > 1) == (piece < 1000)


def test_news_impact_at_the_edges(spark):
    at = lambda seconds: BASE + dt.timedelta(seconds=seconds)
    trades = [(at(s), 0, n, "X", symbol, 10 ** n, float(n)) for n, (s, symbol) in enumerate(
        [(0, "A"), (600, "A"), (600, "B"), (1199, "B"), (1200, "A")])]
    news = [(at(600), 0, 0, "X"), (at(600), 1, 0, "X"), (at(5000), 0, 1, "X"), (at(600), 0, 2, "Y")]
    got = impact.news_impact(spark.createDataFrame(trades, "timestamp timestamp, partition int, offset long, industry string, symbol string, shares int, share_price double"),
                             spark.createDataFrame(news, "timestamp timestamp, partition int, offset long, industry string"))
    rows = [("X", "A", 1, 10, 0.0, 1.0), ("X", "B", 0, 1100, None, 3.0)]
    _same(got.collect(), [(partition, 0, *row) for partition in (0, 1) for row in rows])


def test_news_impact_of_odd_rows(spark):
    at = lambda seconds: BASE + dt.timedelta(seconds=seconds)
    trades = [(at(0), 0, 0, "X", "A", 1, 1.0), (at(10), 0, 1, "X", "A", 10, None), (at(10), 0, 1, "X", "A", 10, None), (at(20), 0, 2, None, "A", 100, 2.0),
              (at(20), 0, 3, "X", None, 1000, 3.0), (at(30), 0, 4, "X", "A", None, 4.0), (at(40), 0, 5, "X", "B", None, None)]
    news = [(at(25), 0, 0, "X"), (at(25), 0, 0, "X"), (at(25), 0, 1, None), (at(35), 0, 2, "X")]
    impact_of = lambda trades, news: impact.news_impact(
        spark.createDataFrame(trades, "timestamp timestamp, partition int, offset long, industry string, symbol string, shares int, share_price double"),
        spark.createDataFrame(news, "timestamp timestamp, partition int, offset long, industry string")).collect()
    _same(impact_of(trades, news), [
        (0, 0, "X", "A", 21, 0, None, 4.0), (0, 0, "X", "B", 0, 0, None, None), (0, 0, "X", None, 1000, 0, 3.0, None),
        (0, 2, "X", "A", 21, 0, 4.0, None), (0, 2, "X", "B", 0, 0, None, None), (0, 2, "X", None, 1000, 0, 3.0, None)])
    assert impact_of(trades, []) == impact_of([], news) == []


def _queue(trades: list[tuple]) -> list[tuple]:
    """Match shares first in, first out; whichever side comes first waits."""
    waiting, out = {}, []
    for seq, customer, symbol, shares, price, purchase in trades:
        others = waiting.setdefault((customer, symbol, not purchase), [])
        while shares and others:
            other = others[0]
            n = min(shares, other[1])
            sell, buy = ((other[0], other[2]), (seq, price)) if purchase else ((seq, price), (other[0], other[2]))
            out.append((sell[0], buy[0], customer, symbol, n, n * (sell[1] - buy[1])))
            shares, other[1] = shares - n, other[1] - n
            if not other[1]:
                others.pop(0)
        if shares:
            waiting.setdefault((customer, symbol, purchase), []).append([seq, shares, price])
    return out


@pytest.mark.parametrize("piece", [3, 1_000_000])
def test_profits_equal_a_queue(spark, monkeypatch, piece):
    monkeypatch.setattr(profits, "PIECE_SHARES", piece)
    rng = random.Random(6)
    trades = [(seq, rng.choice("CD"), rng.choice("AB"), rng.choice([1, 2, 3, 10]), float(rng.randint(1, 50)), rng.random() < 0.5) for seq in range(200)]
    extra = [(900, None, "A", 5, 1.0, True), (901, "C", "A", 0, 1.0, True), (902, "C", "A", -4, 1.0, False), (903, "C", "A", 5, None, False)]
    rows = spark.createDataFrame([(*t, BASE + dt.timedelta(minutes=t[0])) for t in trades + extra],
                                 "seq long, customer_id string, symbol string, shares int, share_price double, purchase boolean, arrival_ts timestamp")
    _same(profits.matched_shares(rows).collect(), _queue(trades))


def test_versions_tell_every_earlier_state(spark, monkeypatch):
    monkeypatch.setattr(documents, "ACTIONS_PER_PIECE", 50)
    folder = table_folder("sf0.001")
    actions = tables.index_actions_once(spark, folder)
    versions = documents.document_versions(actions).cache()
    live = versions.where("ended_seq is null").select("index", "id", "seq", "payload")
    _same(live.collect(), documents.apply_actions(actions).collect())
    middle = actions.agg(F.expr("percentile_disc(0.5) within group (order by seq)").alias("s")).first().s
    then = documents.contents_after(versions, middle).select("index", "id", "seq", "payload")
    _same(then.collect(), documents.apply_actions(actions.where(F.col("seq") <= middle)).collect())
