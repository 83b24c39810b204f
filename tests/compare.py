"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import decimal
import math

import pandas as pd


def _norm_value(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, (int, float, pd.Timestamp)) and pd.isna(v):
        return None
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(v)
    if hasattr(v, "item"):
        return _norm_value(v.item())
    return v


def _rows(pdf: pd.DataFrame, columns) -> list:
    out = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([r.asDict() for r in rows], columns=df.columns)


def duck_rows(con, sql: str) -> pd.DataFrame:
    rel = con.sql(sql)
    cols = rel.columns
    return pd.DataFrame(rel.fetchall(), columns=cols)


def assert_same_rows(spark_df, con, sql: str, tol: float = 1e-6):
    left = spark_rows(spark_df)
    right = duck_rows(con, sql)
    assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    lrows, rrows = _rows(left, left.columns), _rows(right, right.columns)
    assert len(lrows) == len(rrows), f"{len(lrows)} rows from Spark, {len(rrows)} from the expected-result SQL"
    for a, b in zip(lrows, rrows):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, (float, int)):
                assert abs(x - y) <= tol * max(1.0, abs(y)), (a, b)
            else:
                assert x == y, (a, b)
