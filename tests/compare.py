"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalize(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object:
            sample = next((v for v in s if v is not None and not (isinstance(v, float) and math.isnan(v))), None)
            if hasattr(sample, "isoformat") and not isinstance(sample, str):
                out[c] = pd.to_datetime(s).astype("datetime64[us]")
            elif isinstance(sample, (list, np.ndarray)):
                out[c] = s.map(lambda v: None if v is None else tuple(v))
            elif isinstance(sample, dict):
                out[c] = s.map(lambda v: None if v is None else tuple(sorted(
                    (k, None if x is None or (isinstance(x, float) and math.isnan(x)) else x) for k, x in v.items())))
    return out


def _equal(x, y, rel: float, abs_tol: float) -> bool:
    """Equal values, nulls included; arrays of numbers may differ within the tolerance."""
    if isinstance(x, tuple) and isinstance(y, tuple) and all(isinstance(v, float) for v in x + y):
        return len(x) == len(y) and np.allclose(x, y, rtol=rel, atol=abs_tol, equal_nan=True)
    return x == y or (x is None and y is None)


def assert_same(spark_df, sql: str, data_dir: str, keys: list[str] | None = None, rel: float = 1e-9,
                abs_tol: float = 1e-9) -> int:
    """Assert the Spark DataFrame equals the SQL result (same columns, rows, values within tolerance)."""
    got = _normalize(spark_df.toPandas())
    want = _normalize(duck(sql, data_dir))
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"rows: spark {len(got)} vs sql {len(want)}"
    scalar = [c for c in got.columns if not (got[c].dtype == object and any(isinstance(v, tuple) for v in got[c]))]
    order = keys or scalar
    got = got.sort_values(order, kind="mergesort", na_position="first").reset_index(drop=True)
    want = want.sort_values(order, kind="mergesort", na_position="first").reset_index(drop=True)
    for c in got.columns:
        a, b = got[c], want[c]
        if pd.api.types.is_numeric_dtype(a) and pd.api.types.is_numeric_dtype(b) and not pd.api.types.is_bool_dtype(a):
            av = a.astype("float64").to_numpy()
            bv = b.astype("float64").to_numpy()
            both_nan = np.isnan(av) & np.isnan(bv)
            close = np.isclose(av, bv, rtol=rel, atol=abs_tol) | both_nan
            if not close.all():
                i = int(np.argmax(~close))
                raise AssertionError(f"column {c} differs at row {i}: {av[i]} vs {bv[i]}; {(~close).sum()} rows")
        else:
            an = a.map(lambda v: None if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT else v)
            bn = b.map(lambda v: None if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT else v)
            bad = [i for i, (x, y) in enumerate(zip(an, bn)) if not _equal(x, y, rel, abs_tol)]
            if bad:
                i = bad[0]
                raise AssertionError(f"column {c} differs at row {i}: {an[i]!r} vs {bn[i]!r}; {len(bad)} rows")
    return len(got)
