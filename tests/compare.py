"""Compare a Spark result with a DuckDB query as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = (
    "benthic_snapshot", "habitat_snapshot", "chemistry_snapshot", "station_lookup",
    "method_lookup", "xwalk_rules", "id_registry", "unified_taxonomy", "unified_algae",
    "unified_phab", "unified_chemistry",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(value, places: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, places)
    if isinstance(value, decimal.Decimal):
        return round(float(value), places)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    return value


def rows_of_spark(df, places: int = 6) -> Counter:
    cols = df.columns
    return Counter(tuple(_norm(r[c], places) for c in cols) for r in df.collect())


def rows_of_duck(con, sql: str, places: int = 6) -> tuple[list[str], Counter]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, Counter(tuple(_norm(v, places) for v in row) for row in cur.fetchall())


def assert_same(df, con, sql: str, places: int = 6) -> None:
    names, expected = rows_of_duck(con, sql, places)
    assert [c.lower() for c in df.columns] == [n.lower() for n in names], (df.columns, names)
    got = rows_of_spark(df, places)
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}"
    )
