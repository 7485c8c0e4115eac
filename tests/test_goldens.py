"""Small hand-checked cases for operators whose results depend on order or edges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tradewind.functions import cards, documents as doc_fns, timestamps
from tradewind.operators import keyed, leaderboard
from tradewind.operators.running import Running, running
from tradewind.plans import documents
from tradewind.plans.volumes import change_log

BASE = dt.datetime(2024, 1, 1, 0, 0, 0)


def _trades(spark, rows):
    """(seq, symbol, industry, shares) rows arriving one second apart."""
    schema = "seq long, arrival_ts timestamp, symbol string, industry string, shares int"
    data = [(s, BASE + dt.timedelta(seconds=s), sym, ind, sh) for s, sym, ind, sh in rows]
    return spark.createDataFrame(data, schema)


def _log(spark, rows, n):
    out = change_log(_trades(spark, rows), ["arrival_ts", "seq"], ["seq"], "arrival_ts", n=n)
    return [(r["seq"], r["line"]) for r in out.orderBy("seq").collect()]


def test_leaderboard_ties_eviction_and_first_industry(spark):
    rows = [(1, "A", "X", 100), (2, "B", "X", 200), (3, "C", "X", 100), (4, "C", "X", 100),
            (5, "A", "Y", 150), (6, "D", "Y", 10)]
    assert _log(spark, rows, 2) == [
        (1, "X -- A:100"),
        (2, "X -- B:200, A:100"),
        (4, "X -- B:200, C:200"),
        (5, "X -- A:250, B:200"),
        (6, "Y -- D:10"),
    ]


def test_leaderboard_forgets_after_negative_update(spark):
    rows = [(1, "A", "X", 100), (2, "B", "X", 90), (3, "C", "X", 80), (4, "A", "X", -50)]
    assert _log(spark, rows, 2)[-1] == (4, "X -- B:90, A:50")


def test_leaderboard_reappended_tie_goes_last(spark):
    rows = [(1, "A", "X", 100), (2, "B", "X", 100), (3, "A", "X", 0)]
    assert _log(spark, rows, 2)[-1] == (3, "X -- B:100, A:100")


def test_fold_step_is_stable():
    assert leaderboard.fold_step([("A", 5), ("B", 5)], "C", 5, 3) == [("A", 5), ("B", 5), ("C", 5)]
    assert leaderboard.fold_step([("A", 5), ("B", 5)], "A", 5, 2) == [("B", 5), ("A", 5)]


def test_questions_get_the_running_values(spark):
    rows = spark.createDataFrame([("a", 1, 5), ("a", 2, None), ("a", 31, 7), ("b", 50, 1)], "k string, t long, v long")
    questions = spark.createDataFrame([("a", 0, "start"), ("a", 2, "mid"), ("a", 20, "gap"), ("a", 99, "end"), ("c", 5, "none")], "k string, t long, name string")
    specs = [Running("total", "sum", F.col("v")), Running("latest", "last", F.col("v")), Running("rows", "count", F.col("v"))]
    got = running(rows, ["k"], [F.col("t")], F.floor(F.col("t") / 10), specs, questions)
    assert got.columns == ["k", "t", "v", "name", "total", "latest", "rows"] and got.count() == 9
    answers = {r["name"]: (r["total"], r["latest"], r["rows"]) for r in got.where("name is not null").collect()}
    assert answers == {"start": (None, None, 0), "mid": (5, 5, 1), "gap": (5, 5, 1), "end": (12, 7, 2), "none": (None, None, 0)}


def test_parallel_reduce_equals_the_fold(spark):
    rows = [(n, "ab"[n % 7 == 0], chr(97 + n % 26)) for n in range(100)]
    df = spark.createDataFrame(rows, "i long, k string, v string")
    folded = keyed.rolling_reduce(df, ["k"], ["i"], "v", lambda a, b: (a + b)[-30:], "r")
    pieces = keyed.parallel_reduce(df, ["k"], ["i"], "v", lambda a, b: (a + b)[-30:], "r", F.floor(F.col("i") / 9))
    assert pieces.columns == folded.columns and sorted(pieces.collect()) == sorted(folded.collect())


def test_routing_and_documents(spark):
    ts = [dt.datetime(2024, 1, 1, 8, 0, 0, 100000), dt.datetime(2024, 1, 1, 8, 0, 0, 900000)]
    trades = spark.createDataFrame(
        [("C1", "A", "Finance", ts[0]), ("C1", "A", "finance", ts[1]), ("C1", "A", None, ts[0])],
        "customer_id string, symbol string, sector string, transaction_timestamp timestamp_ntz",
    )
    routed = documents.with_routes(trades).collect()
    assert [r["id"] for r in routed] == ["C1-A-1704096000"] * 3
    assert [r["index"] for r in routed] == [
        "tech-finance-stock-transaction", "other-stock-transaction", "other-stock-transaction"]

    tf, other = "tech-finance-stock-transaction", "other-stock-transaction"
    actions = spark.createDataFrame(
        [(1, tf, "d", "upsert", "10"), (2, tf, "d", "upsert", "20"), (3, other, "d", "upsert", "30"),
         (4, tf, "d", "delete", None), (5, tf, "d", "delete", None), (5, tf, "d", "delete", None),
         (6, tf, "e", "UPSERT", "x"), (7, tf, "f", "delete", None)],
        "seq long, index string, id string, op string, payload string",
    )
    current = {(r["index"], r["id"]): r["payload"] for r in documents.apply_actions(actions).collect()}
    assert current == {(other, "d"): "30"}
    compacted = {(r["index"], r["id"]): (r["seq"], r["op"]) for r in documents.compact_actions(actions).collect()}
    assert compacted == {(tf, "d"): (5, "delete"), (other, "d"): (3, "upsert"), (tf, "f"): (7, "delete")}
    # Applying the compacted log gives the same documents as the full log.
    again = {(r["index"], r["id"]): r["payload"] for r in documents.apply_actions(
        documents.compact_actions(actions).withColumn("processed_at", F.current_timestamp())).collect()}
    assert again == current


def test_cards(spark):
    cases = [
        ("1111-2222-3333-4444", "xxxx-xxxx-xxxx-4444", True),
        ("1111-2222-3333-", "xxxx", False),
        ("1-2-3-4-5", "xxxx-xxxx-xxxx-4", False),
        ("---4", "xxxx-xxxx-xxxx-4", False),
        ("1-2-3--5", "xxxx-xxxx-xxxx-", False),
        ("", "xxxx", False),
        ("1111-2222-3333-4444 ", "xxxx-xxxx-xxxx-4444 ", False),
        ("1111-2222-3333-4444\n", "xxxx-xxxx-xxxx-4444\n", False),
        (None, None, False),
    ]
    df = spark.createDataFrame([(c,) for c, _, _ in cases], "c string")
    got = df.select(cards.mask_card(F.col("c")).alias("m"), cards.card_is_valid(F.col("c")).alias("v")).collect()
    assert [(r["m"], r["v"]) for r in got] == [(m, v) for _, m, v in cases]


def test_timestamp_texts(spark):
    rows = [
        (dt.datetime(2024, 1, 1, 8, 0, 0), "2024-01-01T08:00", "2024-01-01T08:00:00"),
        (dt.datetime(2024, 1, 1, 8, 0, 30), "2024-01-01T08:00:30", "2024-01-01T08:00:30"),
        (dt.datetime(2024, 1, 1, 8, 0, 0, 120000), "2024-01-01T08:00:00.120", "2024-01-01T08:00:00.12"),
        (dt.datetime(2024, 1, 1, 8, 0, 0, 123400), "2024-01-01T08:00:00.123400", "2024-01-01T08:00:00.1234"),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "t timestamp_ntz")
    got = df.select(
        timestamps.topic_text(F.col("t")).alias("a"),
        timestamps.document_text(F.col("t")).alias("b"),
        timestamps.event_epoch(F.col("t")).alias("e"),
        timestamps.id_epoch(F.col("t")).alias("i"),
    ).collect()
    assert [(r["a"], r["b"]) for r in got] == [(a, b) for _, a, b in rows]
    first = df.limit(1).select(timestamps.event_epoch(F.col("t")), timestamps.id_epoch(F.col("t"))).first()
    assert tuple(first) == (1704067200, 1704096000)


def test_parse_local_date_time(spark):
    texts = ["2024-01-01T08:00", "2024-01-01T08:00:07.250", "2024-01-01T08:00:00.123456789",
             "2024-01-01", "2024-01-01T10:15:30Z", "2024-02-30T10:15", "x", ""]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(timestamps.parse_local_date_time(F.col("s"))).collect()]
    assert got[:3] == [dt.datetime(2024, 1, 1, 8, 0), dt.datetime(2024, 1, 1, 8, 0, 7, 250000),
                       dt.datetime(2024, 1, 1, 8, 0, 0, 123456)]
    assert got[3:] == [None] * 5


def test_trade_document_json(spark):
    # Made-up trade with text that needs escaping.
    df = spark.createDataFrame(
        [("A\"b", "Fin\\ance", "Ölfeld\u0001", 100, 20.5, "C1", dt.datetime(2024, 1, 1, 8, 0), True),
         ("Z", None, None, -3, None, None, None, None)],
        "symbol string, sector string, industry string, shares int, share_price double, customer_id string, "
        "transaction_timestamp timestamp_ntz, purchase boolean",
    )
    docs = [r[0] for r in df.select(doc_fns.trade_document()).collect()]
    assert docs[0] == ('{"symbol":"A\\"b","sector":"Fin\\\\ance","industry":"Ölfeld\\u0001","shares":100,'
                       '"sharePrice":20.5,"customerId":"C1","transactionTimestamp":"2024-01-01T08:00:00",'
                       '"purchase":true}')
    assert docs[1] == ('{"symbol":"Z","sector":null,"industry":null,"shares":-3,"sharePrice":null,'
                       '"customerId":null,"transactionTimestamp":null,"purchase":null}')


def test_keyed_state_helpers(spark):
    df = spark.createDataFrame([("k", i, v) for i, v in enumerate([5, 5, 3, 8])], "k string, i int, v int")
    reduced = keyed.rolling_reduce(df, ["k"], ["i"], "v", lambda a, b: a - b, "r")
    assert [r["r"] for r in reduced.orderBy("i").collect()] == [5, 0, -3, -11]

    def changed(row, state):
        return (state is None or row["v"] != state, row["v"])

    kept = keyed.stateful_filter(df, ["k"], ["i"], changed)
    assert [r["v"] for r in kept.orderBy("i").collect()] == [5, 3, 8]

    def toggle(row, state):
        return (True, 1) if state is None else (False, None)

    kept = keyed.stateful_filter(df, ["k"], ["i"], toggle)
    assert [r["v"] for r in kept.orderBy("i").collect()] == [5, 3]


def test_share_volume_and_id_json_round_trip(spark):
    # Made-up values with text that needs escaping.
    df = spark.createDataFrame([("A\"b", 3_000_000_000, None), ("Ünï", -5, "Semis ")],
                               "symbol string, shares long, industry string")
    text = df.select(doc_fns.share_volume_json(F.col("symbol"), F.col("shares"), F.col("industry")).alias("j"))
    assert text.first()["j"] == '{"symbol":"A\\"b","shares":3000000000,"industry":null}'
    back = text.select(doc_fns.read_share_volume_json(F.col("j")).alias("r")).select("r.*")
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    ids = spark.createDataFrame([("C1-A-1704096000",), ('q"uote',)], "id string")
    js = ids.select(doc_fns.document_id_json(F.col("id")).alias("j"))
    assert [r["j"] for r in js.collect()] == ['"C1-A-1704096000"', '"q\\"uote"']
    assert [r[0] for r in js.select(doc_fns.read_document_id_json(F.col("j"))).collect()] == [
        "C1-A-1704096000", 'q"uote']
