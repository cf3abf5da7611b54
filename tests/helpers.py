"""Row comparison helpers for the tests."""

from __future__ import annotations

import math
import os

import duckdb

SQL_DIR = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))),
                       "loomgraph", "plans", "sql")
TABLES = ("region", "nation", "customer", "supplier", "part", "orders", "lineitem",
          "articles", "members", "member_updates", "purchases", "partsupp", "supply_lines")


def sql_text(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def duckdb_rows(sql: str, folder: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _sort_key(row):
    return tuple((0, "") if v is None else (1, f"{v:.6f}" if isinstance(v, float) else str(v))
                 for v in row)


def assert_same_rows(got, expected, rel_tol=1e-9, abs_tol=1e-6):
    got = sorted((tuple(r) for r in got), key=_sort_key)
    expected = sorted((tuple(r) for r in expected), key=_sort_key)
    assert len(got) == len(expected), f"{len(got)} rows != {len(expected)}"
    for a, b in zip(got, expected):
        assert len(a) == len(b), f"{a} vs {b}"
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None and math.isclose(
                    x, y, rel_tol=rel_tol, abs_tol=abs_tol), f"{a} != {b}"
            else:
                assert x == y, f"{a} != {b}"
