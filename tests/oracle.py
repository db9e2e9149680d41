"""Compare a Spark result with an independent DuckDB query over the same tables."""

from __future__ import annotations

import decimal
import math
from pathlib import Path

import duckdb
import pandas as pd

import markflow
from markflow import schemas

SQL_DIR = Path(markflow.__file__).parent / "plans"


def sql_text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duck(location: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in schemas.TABLES:
        path = Path(location) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, decimal.Decimal):
        return round(float(v), 4)
    if isinstance(v, float):
        return round(v, 4)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None).isoformat() if v.tzinfo else v.isoformat()
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> list[tuple]:
    cols = df.columns
    return cols, rows_of(pd.DataFrame([r.asDict(recursive=True) for r in df.collect()], columns=cols), cols)


def assert_matches(df, location: str, name: str, min_rows: int = 1) -> int:
    cols, got = spark_rows(df)
    con = duck(location)
    expected_pdf = con.execute(sql_text(name)).df()
    assert list(expected_pdf.columns) == list(cols), (list(expected_pdf.columns), cols)
    expected = rows_of(expected_pdf, cols)
    assert len(got) >= min_rows, f"{name}: no rows"
    if got != expected:
        g, e = set(got), set(expected)
        missing = sorted(e - g, key=str)[:5]
        extra = sorted(g - e, key=str)[:5]
        raise AssertionError(
            f"{name}: {len(got)} rows vs {len(expected)} expected\nmissing {missing}\nextra {extra}"
        )
    return len(got)
