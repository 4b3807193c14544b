"""Rows of Spark results and of DuckDB queries over the same tables, in a comparable form."""

from __future__ import annotations

import contextlib
import datetime
import glob
import io
import math
import os
import re

import duckdb


def duck_rows(sql: str, folder: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()]


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def _norm(v):
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "NaN"
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def same_rows(left: list[tuple], right: list[tuple]) -> bool:
    return sorted(left, key=_key) == sorted(right, key=_key)


def joins(df) -> set[tuple[str, str]]:
    """The strategy and first key of each join in the plan of a DataFrame."""
    return set(re.findall(r"(\w+Join) \[(\w+)#", plan(df)))


def plan(df) -> str:
    shown = io.StringIO()
    with contextlib.redirect_stdout(shown):
        df.explain()
    return shown.getvalue()
