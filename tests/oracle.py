"""Compare a Spark DataFrame with the result of a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``data_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for entry in sorted(os.listdir(data_dir)):
        if entry.endswith(".parquet"):
            name = entry[: -len(".parquet")]
            path = os.path.join(data_dir, entry)
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/**/*.parquet', union_by_name=true)"
                        if os.path.isdir(path) else f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (6, v)
    if isinstance(v, int):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, round(v, 6) if abs(v) < 1e12 else float(f"{v:.9e}"), v)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return (3, tuple(_norm_value(x) for x in v))
    if isinstance(v, pd.Timestamp):
        return (4, v.tz_localize(None) if v.tzinfo else v)
    return (5, v)


def _close(a, b, rel: float) -> bool:
    """Equal tags and values; floats compared unrounded within ``rel`` (rounding only orders rows)."""
    if a[0] != b[0]:
        return False
    if a[0] == 2:
        return math.isclose(a[2], b[2], rel_tol=rel, abs_tol=1e-6)
    if a[0] == 3:
        return len(a[1]) == len(b[1]) and all(_close(x, y, rel) for x, y in zip(a[1], b[1]))
    return a == b


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    pdf = pdf[columns].astype(object).where(pdf[columns].notna(), None)
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) for v in rec))
    return sorted(out, key=lambda row: repr(_sort_key(row)))


def _sort_key(value):
    if isinstance(value, tuple) and value and value[0] == 2 and len(value) == 3:
        return value[:2]
    if isinstance(value, tuple):
        return tuple(_sort_key(v) for v in value)
    return value


def assert_matches_sql(df, sql: str, data_dir: str, rel: float = 1e-6) -> None:
    """Rows of ``df`` equal the rows of ``sql`` as a multiset, floats within ``rel``."""
    columns = df.columns
    got_pdf = df.toPandas()
    want_pdf = duckdb_over(data_dir).execute(sql).fetchdf()
    assert list(want_pdf.columns) == columns, (list(want_pdf.columns), columns)
    got, want = rows_of(got_pdf, columns), rows_of(want_pdf, columns)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            assert _close(a, b, rel), (g, w)
