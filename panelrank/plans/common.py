"""Shared steps of the jobs: reading inputs and writing outputs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from panelrank.session import work_path
from panelrank.sources.results import clean_results
from panelrank.sources.tables import read_table, write_table

log = logging.getLogger("panelrank")


def raw_results(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "results_long")


def results(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned results (normalized id, numeric points and totals) of ``folder``."""
    return clean_results(raw_results(spark, folder))


def form_features_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "form_features")


def lag_panel_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "lag_panel")


def sheet_rows_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sheet_rows")


def write_and_reload(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet (to a fresh folder under the shared folder by default), log its row count, read it back.

    The count is taken while writing, with an observation, so no second pass runs.
    """
    spark = df.sparkSession
    target = path or work_path(spark, name)
    obs = Observation(f"{name}_rows")
    write_table(df.observe(obs, F.count(F.lit(1)).alias("rows")), target)
    rows = obs.get.get("rows", 0)
    log.info("%s: wrote %d rows to %s", name, rows, target)
    return spark.read.parquet(target)
