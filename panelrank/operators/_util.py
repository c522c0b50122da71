"""Small helpers shared by operators."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame

from panelrank.session import work_path


def scalar(df: DataFrame) -> Any:
    """The single value of a one-row, one-column aggregate (a model-sized value for the driver)."""
    row = df.first()
    return None if row is None else row[0]


def scalars(df: DataFrame) -> dict[str, Any]:
    """The values of a one-row aggregate as a dict."""
    row = df.first()
    return {} if row is None else row.asDict()


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh table in the shared work folder and read back, so that several uses compute it once."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
