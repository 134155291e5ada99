"""Helpers to compare a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("u1_circuits", "u2_circuits", "u1_installed_der", "u2_installed_der", "u1_planned_der",
          "u2_planned_der", "der_type_map", "landing_lines")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", round(v, 6))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", round(float(v), 6))
    if v is None:
        return ("null",)
    return ("str", str(v))


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same_rows(spark_rows, ref_rows) -> None:
    a, b = normalized(spark_rows), normalized(ref_rows)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs reference {len(b)}"
    diffs = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
