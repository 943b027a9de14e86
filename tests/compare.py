"""Compare Spark results with DuckDB results as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import duckdb

from agora.schemas import TABLES


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, Decimal):
        return value.normalize() if value != 0 else Decimal(0)
    if isinstance(value, float):
        return Decimal(str(value)).normalize()
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=_key)


def duck_rows(con, sql: str) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def assert_same(spark_rows: list[tuple], duck_rows_: list[tuple]) -> None:
    if spark_rows != duck_rows_:
        only_spark = [r for r in spark_rows if r not in duck_rows_][:5]
        only_duck = [r for r in duck_rows_ if r not in spark_rows][:5]
        raise AssertionError(
            f"{len(spark_rows)} spark rows vs {len(duck_rows_)} duckdb rows;\n"
            f"only in spark: {only_spark}\nonly in duckdb: {only_duck}"
        )
