"""Shared fixtures: one local Spark session, DuckDB views over the test tables, a frame comparison."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ("results_long", "sheet_rows", "form_features", "lag_panel")


def data_dir(name: str) -> str:
    """Folder of one copy of the test tables (``sf0.001``, ``sf0.01``, ``odd``) under ``TEST_DATA_DIR``."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="panelrank-test-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("panelrank-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_frame(folder: str, sql: str) -> pd.DataFrame:
    return duck(folder).execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 6)
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, expected: pd.DataFrame, tol: float = 1e-6) -> None:
    """The Spark result equals ``expected`` as a multiset of rows (floats within ``tol``)."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    cols = list(got.columns)
    a, b = rows_of(got, cols), rows_of(expected, cols)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, (float, int)):
                assert abs(u - v) <= tol * max(1.0, abs(v)), (x, y)
            else:
                assert u == v, (x, y)


def assert_same_rows_exact(spark_df, folder: str, sql: str) -> None:
    """The Spark result equals the DuckDB result as a multiset of rows, compared inside DuckDB.

    For large outputs of exact (non-float) columns: the Spark rows are written
    as parquet and both ``EXCEPT ALL`` directions must be empty.
    """
    out = os.path.join(tempfile.mkdtemp(prefix="panelrank-cmp-"), "got")
    spark_df.write.parquet(out)
    con = duck(folder)
    con.execute(f"CREATE VIEW got AS SELECT * FROM read_parquet('{out}/*.parquet')")
    con.execute(f"CREATE VIEW want AS {sql}")
    got_cols = [r[0] for r in con.execute("DESCRIBE got").fetchall()]
    want_cols = [r[0] for r in con.execute("DESCRIBE want").fetchall()]
    assert got_cols == want_cols, (got_cols, want_cols)
    n_got, n_want = (con.execute(f"SELECT count(*) FROM {v}").fetchone()[0] for v in ("got", "want"))
    assert n_got == n_want, (n_got, n_want)
    extra = con.execute("SELECT count(*) FROM (SELECT * FROM got EXCEPT ALL SELECT * FROM want)").fetchone()[0]
    missing = con.execute("SELECT count(*) FROM (SELECT * FROM want EXCEPT ALL SELECT * FROM got)").fetchone()[0]
    assert extra == 0 and missing == 0, (extra, missing)
