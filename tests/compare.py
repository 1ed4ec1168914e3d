"""Helpers that compare a Spark result with DuckDB running reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ("payment_status_log", "status_csv_lines", "rate_csv_lines", "exchange_rates",
          "wh_accounts", "wh_operations", "wh_amount_status", "wh_currencies", "wh_countries",
          "wh_trans_types", "wh_rate_facts", "metrics_live", "mart_publications", "mart_version_rows")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = Path(tables_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(values) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in values)


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], Counter]:
    con = duck(tables_dir)
    rel = con.sql(sql)
    return rel.columns, rows_of(rel.fetchall())


def spark_rows(df) -> tuple[list[str], Counter]:
    return df.columns, rows_of(tuple(r) for r in df.collect())


def assert_same(df, tables_dir: str, sql: str, ignore=()):
    """The Spark frame and the SQL return the same multiset of rows (by column name)."""
    s_cols, _ = df.columns, None
    d_cols, _ = duck_rows(tables_dir, "SELECT * FROM (" + sql + ") LIMIT 0")
    cols = [c for c in s_cols if c not in ignore]
    assert sorted(cols) == sorted(c for c in d_cols if c not in ignore), (s_cols, d_cols)
    got = rows_of(tuple(r) for r in df.select(*cols).collect())
    select = ", ".join(f'"{c}"' for c in cols)
    _, want = duck_rows(tables_dir, f"SELECT {select} FROM ({sql})")
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"missing {len(missing)}: {list(missing)[:5]}\nextra {len(extra)}: {list(extra)[:5]}")
