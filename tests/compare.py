"""Order-insensitive comparison of Spark results with DuckDB statements."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

from shopstream.sources.tables import INPUT_TABLES


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


class Approx(float):
    """A float that compares by value within a relative tolerance; its hash
    is constant so tolerant values still meet in a Counter bucket test."""

    def __eq__(self, other):
        return isinstance(other, float) and math.isclose(self, other, rel_tol=1e-9, abs_tol=1e-9)

    def __hash__(self):
        return 0

    def __ne__(self, other):
        return not self.__eq__(other)


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else Approx(v)
    if isinstance(v, decimal.Decimal):
        return Approx(float(v))
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", int(v.timestamp() * 1_000_000))
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _key(row):
    return tuple(("~", None) if isinstance(x, Approx) else (type(x).__name__, x) for x in row)


class Rows:
    """A multiset of normalised rows, compared exactly except for floats and
    decimals, which match within a tolerance."""

    def __init__(self, rows):
        self.groups: dict = {}
        for r in rows:
            self.groups.setdefault(_key(r), []).append(r)
        for k in self.groups:
            self.groups[k].sort(key=lambda r: tuple(float(x) if isinstance(x, Approx) else 0.0 for x in r))

    def __eq__(self, other):
        if self.groups.keys() != other.groups.keys():
            return False
        for k, rows in self.groups.items():
            theirs = other.groups[k]
            if len(rows) != len(theirs) or any(a != b for a, b in zip(rows, theirs)):
                return False
        return True

    def rows(self):
        return [r for rs in self.groups.values() for r in rs]


def spark_rows(df) -> Rows:
    return Rows(tuple(norm(x) for x in r) for r in df.collect())


def duck_rows(con, sql: str) -> Rows:
    return Rows(tuple(norm(x) for x in r) for r in con.execute(sql).fetchall())


def diff(a: Rows, b: Rows, limit: int = 5) -> str:
    ca, cb = Counter(map(_key, a.rows())), Counter(map(_key, b.rows()))
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"rows {len(a.rows())} vs {len(b.rows())}\nspark-only {only_a}\nsql-only {only_b}"
