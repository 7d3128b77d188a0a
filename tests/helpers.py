"""Shared test helpers: load tables with pyarrow, compare frames."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd
import pyarrow.parquet as pq

TABLES = [
    "slide_files", "cohort", "process_list", "presets", "raster_blocks", "tissue_contours", "annotations",
    "patch_features", "attention_scores", "model_weights", "slide_predictions", "epoch_log",
]


def load(base: str, name: str) -> pd.DataFrame:
    return pq.read_table(os.path.join(base, f"{name}.parquet")).to_pandas()


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def rows_of(records) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> list[tuple]:
    return rows_of([tuple(r) for r in df.collect()])


def assert_same(spark_df, sql: str, base: str, columns=None):
    con = duck(base)
    expected = con.execute(sql).fetchall()
    got_df = spark_df if columns is None else spark_df.select(*columns)
    got = spark_rows(got_df)
    exp = rows_of(expected)
    assert len(got) == len(exp), f"{len(got)} rows against {len(exp)} expected"
    for g, e in zip(got, exp):
        assert g == e, f"{g} != {e}"
