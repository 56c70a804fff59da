"""Compare a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _normalise(frame: pd.DataFrame) -> pd.DataFrame:
    out = frame.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            series = out[c]
            if getattr(series.dt, "tz", None) is not None:
                series = series.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = series.astype("datetime64[us]").astype("int64")
        elif out[c].dtype == object:
            out[c] = out[c].map(lambda v: None if v is None else (float(v) if hasattr(v, "as_tuple") else v))
    return out


def rows(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    frame = _normalise(frame[columns])
    values = [tuple(None if (isinstance(v, float) and math.isnan(v)) or v is pd.NA or v is None else v for v in r)
              for r in frame.itertuples(index=False, name=None)]
    return sorted(values, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))


def assert_same(spark_df, folder: str, sql: str, rel: float = 1e-9):
    """Spark rows equal DuckDB rows as multisets, floats to a relative tolerance."""
    got = spark_df.toPandas()
    want = duckdb_result(folder, sql)
    columns = list(got.columns)
    assert sorted(columns) == sorted(want.columns), (columns, list(want.columns))
    a, b = rows(got, columns), rows(want, columns)
    assert len(a) == len(b), f"{len(a)} rows from Spark, {len(b)} from SQL"
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None:
                    assert u is None and v is None, (x, y)
                else:
                    assert math.isclose(float(u), float(v), rel_tol=rel, abs_tol=1e-12), (x, y)
            else:
                assert u == v, (x, y)
