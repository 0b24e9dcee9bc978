"""Row-set comparison of a Spark DataFrame with a DuckDB query result."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["export_files", "export_lines", "workbook_cells", "raw_trips", "stations", "station_snapshots"]


def duckdb_rows(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _prepared(pdf: pd.DataFrame, columns: list[str]) -> tuple[pd.DataFrame, list[str]]:
    """Columns normalised for comparison, and the names of the floating ones."""
    out = pd.DataFrame(index=pdf.index)
    floats = []
    for c in columns:
        s = pdf[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            out[c] = pd.to_datetime(s).astype("datetime64[ns]")
        elif pd.api.types.is_float_dtype(s) or s.map(lambda v: isinstance(v, float)).all():
            out[c] = pd.to_numeric(s, errors="coerce").astype("float64")
            floats.append(c)
        elif pd.api.types.is_numeric_dtype(s) or pd.api.types.is_bool_dtype(s):
            out[c] = s.astype("float64") if s.isna().any() else s.astype("int64" if not pd.api.types.is_bool_dtype(s) else "bool")
        else:
            out[c] = s.astype("object").where(s.notna(), None)
    return out, floats


def _sorted(pdf: pd.DataFrame, columns: list[str], floats: list[str]) -> pd.DataFrame:
    keys = pd.DataFrame(index=pdf.index)
    for c in columns:
        v = pdf[c]
        keys[c] = v.round(6) if c in floats else v.astype(str)
    order = keys.sort_values(columns, na_position="last", kind="mergesort").index
    return pdf.loc[order].reset_index(drop=True)


def _exact_in_duckdb(spark_df, expected: pd.DataFrame) -> None:
    """Multiset equality of results without floating columns, computed by DuckDB."""
    con = duckdb.connect()
    con.register("got", spark_df.toArrow())
    con.register("want", expected)
    for a, b in (("got", "want"), ("want", "got")):
        extra = con.execute(f"SELECT * FROM (SELECT * FROM {a} EXCEPT ALL SELECT * FROM {b}) LIMIT 3").fetchall()
        assert not extra, (a, extra)


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-6) -> None:
    columns = list(spark_df.columns)
    assert list(expected.columns) == columns, (list(expected.columns), columns)
    exact_types = ("IntegerType", "LongType", "StringType", "TimestampNTZType", "BooleanType", "DateType")
    if all(type(f.dataType).__name__ in exact_types for f in spark_df.schema.fields):
        _exact_in_duckdb(spark_df, expected)
        return
    got, floats_g = _prepared(spark_df.toPandas(), columns)
    want, floats_w = _prepared(expected, columns)
    floats = sorted(set(floats_g) | set(floats_w))
    for c in floats:
        got[c] = got[c].astype("float64")
        want[c] = want[c].astype("float64")
    assert len(got) == len(want), (len(got), len(want))
    got, want = _sorted(got, columns, floats), _sorted(want, columns, floats)
    for c in columns:
        a, b = got[c], want[c]
        if c in floats:
            ok = np.isclose(a.to_numpy(), b.to_numpy(), rtol=rel, atol=1e-6, equal_nan=True)
        else:
            ok = ((a == b) | (a.isna() & b.isna())).to_numpy()
        if not ok.all():
            i = int(np.argmin(ok))
            raise AssertionError(f"column {c} differs at row {i}: {got.iloc[i].to_dict()} != {want.iloc[i].to_dict()}")
