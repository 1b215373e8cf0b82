"""Running reference SQL on DuckDB over the same Parquet tables and comparing
it with a Spark result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("statement_files", "controle_arquivos", "transacoes", "transacoes_historico", "loja", "produto", "pagamento", "rate_cards")


def duck(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("n", float(v))
    if isinstance(v, float):
        return ("n", v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", float(v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, dt.date):
        return ("d", v)
    if v is None:
        return ("z", None)
    return ("s", v)


def _key(row):
    return tuple((k, "" if x is None else str(x)) for k, x in row)


def _close(a, b) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == "n":
        if math.isnan(a[1]) and math.isnan(b[1]):
            return True
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same(spark_df, tables_dir: str, sql: str, ordered: bool = False) -> None:
    """Spark ``spark_df`` and DuckDB ``sql`` give the same rows (as a bag, or
    in order when ``ordered``); numbers compare with a tight tolerance."""
    cols, expected = duck(tables_dir, sql)
    got = spark_df.collect()
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    exp = [tuple(_norm(v) for v in r) for r in expected]
    act = [tuple(_norm(v) for v in r) for r in got]
    if not ordered:
        exp = sorted(exp, key=_key)
        act = sorted(act, key=_key)
    assert len(exp) == len(act), f"row count {len(act)} != {len(exp)}"
    for i, (a, e) in enumerate(zip(act, exp)):
        assert all(_close(x, y) for x, y in zip(a, e)), f"row {i}: {a} != {e}"
