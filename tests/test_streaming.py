"""Streaming jobs: the final tables after a stop and restart equal the batch results."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F
from panelrank.streaming import season_totals
from tests.conftest import assert_same_rows, data_dir, duck_frame


def _split(spark, table: str, parts: int, out: str) -> list[str]:
    """Write ``table`` of the small copy as ``parts`` files in shuffled row order; return their folders."""
    df = spark.read.parquet(os.path.join(data_dir("odd"), f"{table}.parquet"))
    df = df.withColumn("_part", (F.rand(11) * parts).cast("int"))
    folders = []
    for i in range(parts):
        path = os.path.join(out, f"part{i}")
        df.where(F.col("_part") == i).drop("_part").orderBy(F.rand(3)).coalesce(1).write.parquet(path)
        folders.append(path)
    return folders


def _move_in(src: str, dst_dir: str) -> None:
    os.makedirs(dst_dir, exist_ok=True)
    for name in os.listdir(src):
        if name.endswith(".parquet"):
            os.rename(os.path.join(src, name), os.path.join(dst_dir, os.path.basename(src) + "-" + name))


def test_season_totals_survive_restart(spark):
    scratch = tempfile.mkdtemp(prefix="stream-totals-")
    parts = _split(spark, "results_long", 4, os.path.join(scratch, "parts"))
    inbox = os.path.join(scratch, "inbox")
    ck, out = os.path.join(scratch, "ck"), os.path.join(scratch, "out")
    for p in parts[:2]:
        _move_in(p, inbox)
    season_totals.run_season_totals(spark, inbox, ck, out, max_files_per_trigger=1)
    # Restart on the same checkpoint, with late files arriving (old seasons included).
    for p in parts[2:]:
        _move_in(p, inbox)
    season_totals.run_season_totals(spark, inbox, ck, out, max_files_per_trigger=1)
    season_totals.run_season_totals(spark, inbox, ck, out, max_files_per_trigger=1)
    got = season_totals.current_totals(spark, out)
    assert_same_rows(got, duck_frame(data_dir("odd"), season_totals.SEASON_TOTALS_SQL))
