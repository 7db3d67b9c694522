"""Row comparison between a Spark result and reference SQL run in DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd


def duck_connection(root: str, tables: list[str]) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.to_pydatetime()
    if hasattr(value, "tolist") and getattr(value, "ndim", 0) > 0:
        return [_norm(v) for v in value.tolist()]
    if isinstance(value, (list, tuple)):
        return [_norm(v) for v in value]
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        try:
            return _norm(value.item())
        except (ValueError, AttributeError):
            pass
    if value is pd.NaT:
        return None
    return value


def _rows(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in frame[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) if not (isinstance(v, float) and math.isnan(v)) else None
                         for v in rec))
    return out


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def _key(row):
    def text(v):
        if isinstance(v, float):
            return str(round(v, 6))
        if isinstance(v, list):
            return str([round(x, 6) if isinstance(x, float) else x for x in v])
        return str(v)
    return tuple((v is None, text(v)) for v in row)


def assert_same_rows(spark_df, duck_frame: pd.DataFrame, rel: float = 1e-9) -> None:
    columns = list(spark_df.columns)
    got = spark_df.toPandas()
    assert list(duck_frame.columns) == columns, (list(duck_frame.columns), columns)
    left = sorted(_rows(got, columns), key=_key)
    right = sorted(_rows(duck_frame, columns), key=_key)
    assert len(left) == len(right), (len(left), len(right))
    for a, b in zip(left, right):
        assert all(_close(x, y, rel) for x, y in zip(a, b)), (a, b)
