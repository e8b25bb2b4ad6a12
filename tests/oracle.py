"""Compare a Spark DataFrame with a DuckDB reference query over the same source tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

SOURCE_TABLES = ("customers", "plans", "subscriptions", "billing", "usage_data",
                 "service_tickets", "device_inventory", "network_towers", "payments", "usage_arrivals",
                 "customer_locations")


def duck(source_dir: str):
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def canon(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v else "nan"
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of_spark(df):
    return Counter(tuple(canon(x) for x in r) for r in df.collect())


def rows_of_duck(con, sql):
    return Counter(tuple(canon(x) for x in r) for r in con.execute(sql).fetchall())


def diff(df, con, sql, limit: int = 5) -> str:
    """Empty when both sides hold the same rows (as bags); else a short report."""
    a, b = rows_of_spark(df), rows_of_duck(con, sql)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (f"spark rows {sum(a.values())}, reference rows {sum(b.values())}\n"
            f"only in spark: {only_a}\nonly in reference: {only_b}")
