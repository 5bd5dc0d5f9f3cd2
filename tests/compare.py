"""Helpers that compare a Spark DataFrame with rows computed another way."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("eeg_messages", "edf_files", "frame_files", "tape_registry", "indicator_history",
          "montage_channels")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    import datetime as _dt

    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, _dt.date) and not isinstance(v, _dt.datetime):
        return _dt.datetime(v.year, v.month, v.day)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None and hasattr(v, "astimezone"):
        import datetime as _dt
        return v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (bytes, str)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def rows_of(pdf: pd.DataFrame, cols) -> list[tuple]:
    out = []
    for rec in pdf[list(cols)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def assert_same(spark_df, expected: pd.DataFrame, key, rel: float = 1e-6, abs_: float = 1e-9) -> None:
    cols = list(spark_df.columns)
    got = rows_of(spark_df.toPandas(), cols)
    exp = rows_of(expected, cols)
    ki = [cols.index(k) for k in key]
    def sk(r):
        return tuple((r[i] is None, r[i]) for i in ki)

    got.sort(key=sk)
    exp.sort(key=sk)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for g, e in zip(got, exp):
        for c, a, b in zip(cols, g, e):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    assert a is None and b is None, (c, g, e)
                else:
                    assert math.isclose(a, b, rel_tol=rel, abs_tol=abs_), (c, g, e)
            else:
                assert a == b, (c, g, e)
