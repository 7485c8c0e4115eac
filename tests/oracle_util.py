"""Compare a Spark DataFrame with a DuckDB statement over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb

TABLES = (
    "stock_trades", "trade_messages", "news_messages", "market_news", "schema_registry",
    "listed_companies", "index_actions", "store_purchases",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.12g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.12g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ", timespec="microseconds")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x)), x if x is not None else 0) for x in row)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = [tuple(_norm(x) for x in r) for r in df.collect()]
    return df.columns, sorted(rows, key=_key)


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = [tuple(_norm(x) for x in r) for r in cur.fetchall()]
    return cols, sorted(rows, key=_key)


def assert_same(df, con, sql: str, scratch: str | None = None) -> None:
    """Same columns, same row count and the same multiset of rows.

    The Spark result is written to parquet and compared inside DuckDB with
    EXCEPT ALL both ways, so large results never pass through Python.
    Doubles are compared to 12 significant digits.
    """
    out = tempfile.mkdtemp(prefix="oracle-", dir=scratch)
    path = os.path.join(out, "spark")
    df.write.parquet(path)
    con.execute(f"CREATE OR REPLACE TEMP TABLE s AS SELECT * FROM read_parquet('{path}/*.parquet')")
    con.execute(f"CREATE OR REPLACE TEMP TABLE d AS {sql}")
    s_cols = [r[0] for r in con.execute("DESCRIBE s").fetchall()]
    d_cols = [r[0] for r in con.execute("DESCRIBE d").fetchall()]
    assert df.columns == d_cols, (df.columns, d_cols)
    assert s_cols == d_cols, (s_cols, d_cols)
    types = {r[0]: r[1] for r in con.execute("DESCRIBE d").fetchall()}

    def canon(table: str) -> str:
        parts = []
        for c in d_cols:
            q = f'"{c}"'
            if types[c] in ("DOUBLE", "FLOAT"):
                parts.append(f"CAST(round({q} / pow(10, floor(log10(abs({q}) + 1e-300)) - 11)) AS HUGEINT) AS {q}")
            else:
                parts.append(f"{q}::{types[c]} AS {q}")
        return f"SELECT {', '.join(parts)} FROM {table}"

    n_s = con.execute("SELECT COUNT(*) FROM s").fetchone()[0]
    n_d = con.execute("SELECT COUNT(*) FROM d").fetchone()[0]
    assert n_s == n_d, f"{n_s} rows from Spark, {n_d} from DuckDB"
    only_s = con.execute(f"{canon('s')} EXCEPT ALL {canon('d')} LIMIT 5").fetchall()
    only_d = con.execute(f"{canon('d')} EXCEPT ALL {canon('s')} LIMIT 5").fetchall()
    assert not only_s and not only_d, f"only in Spark: {only_s}\nonly in DuckDB: {only_d}"
