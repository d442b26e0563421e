"""Result comparison between a Spark DataFrame and the DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os
from collections import Counter

import duckdb

from larder.reference_sql import reference_sql
from larder.schemas import SOURCE_TABLES

JSON_COLUMNS = {"items", "planning_information"}


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_TABLES:
        path = os.path.join(source_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value, column: str = ""):
    if value is None:
        return None
    if column in JSON_COLUMNS and isinstance(value, str):
        try:
            return ("json", json.dumps(json.loads(value), sort_keys=True))
        except ValueError:
            return ("text", value)
    if isinstance(value, decimal.Decimal):
        return ("num", format(value.normalize(), "f") if value == value.to_integral() else str(value.normalize()))
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return ("num", str(decimal.Decimal(value)))
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return ("float", round(value, 6))
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, dt.date):
        return ("date", value.isoformat())
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple((k, norm(v, k)) for k, v in value.items())
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    return value


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    table = df.toArrow()
    cols = table.column_names
    return cols, [tuple(norm(r[c], c) for c in cols) for r in table.to_pylist()]


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    table = con.sql(sql).to_arrow_table()
    cols = table.column_names
    return cols, [tuple(norm(r[c], c) for c in cols) for r in table.to_pylist()]


def diff(spark_df, source_dir: str, name: str, sql: str | None = None) -> str | None:
    """None when the job's rows equal the reference rows as a multiset, else a description."""
    con = duck(source_dir)
    s_cols, s_rows = rows_of_spark(spark_df)
    r_cols, r_rows = rows_of_sql(con, sql or reference_sql(name))
    if s_cols != r_cols:
        return f"columns differ: {s_cols} vs {r_cols}"
    a, b = Counter(s_rows), Counter(r_rows)
    if a == b:
        return None
    only_s = list((a - b).elements())[:3]
    only_r = list((b - a).elements())[:3]
    return (f"{name}: {len(s_rows)} job rows vs {len(r_rows)} reference rows; "
            f"job only: {only_s}; reference only: {only_r}")
