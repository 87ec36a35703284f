"""Order-insensitive comparison of a Spark result with DuckDB rows."""

from __future__ import annotations

import datetime as dt
import math

LANDED_TABLES = [
    "fund_registry",
    "daily_reports",
    "cda_positions",
    "cda_net_assets",
    "holder_profiles",
    "monthly_positions",
    "monthly_holders",
    "exchange_quotes",
    "download_log",
]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "as_tuple"):  # Decimal
        return float(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def mismatches(a: list[tuple], b: list[tuple], rel: float = 0.0) -> list[tuple]:
    """Pairs of differing rows after sorting both sides; floats compared with ``rel``."""
    out = []
    for x, y in zip(a, b):
        same = len(x) == len(y)
        if same:
            for u, v in zip(x, y):
                if isinstance(u, float) and isinstance(v, float):
                    if not (u == v or math.isclose(u, v, rel_tol=rel, abs_tol=rel)):
                        same = False
                elif u != v:
                    same = False
        if not same:
            out.append((x, y))
    return out
