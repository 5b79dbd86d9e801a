"""Small helpers shared by the tests."""

from __future__ import annotations

import decimal
import os
from collections import Counter

import duckdb


def normalised(rows) -> Counter:
    def norm(v):
        if isinstance(v, float):
            return round(v, 9)
        if isinstance(v, (list, tuple)):
            return tuple(norm(x) for x in v)
        if isinstance(v, (bytearray, memoryview)):
            return bytes(v)
        if isinstance(v, decimal.Decimal):
            return str(v)
        return v

    return Counter(tuple(norm(x) for x in r) for r in rows)


def duckdb_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for f in os.listdir(tables_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{f}')")
    return con.execute(sql).fetchall()
