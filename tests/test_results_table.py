"""Sheets added to the results table run by run. All sheets are made up for the tests."""

from __future__ import annotations

import os

import pytest
from panelrank.plans.ratings import elo_rating_report
from panelrank.sources.tables import write_table

HEAD = ["TTFI ID,Player Name,State,No,Senior National,Total Points,Position"]


def sheet(*players, towns=",,,,Pune,,", dates=",,,,1-3 Mar,,"):
    return "\n".join([towns, dates, *HEAD, *players, ""])


def save(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w") as f:
        f.write(text)


def test_a_failed_write_leaves_the_old_table(spark, tmp_path):
    path = str(tmp_path / "report")
    write_table(spark.range(3), path)
    with pytest.raises(Exception):
        write_table(spark.range(9).selectExpr("if(id = 8, raise_error('stop'), id) id"), path)
    assert spark.read.parquet(path).count() == 3
    write_table(spark.range(5), path)
    assert spark.read.parquet(path).count() == 5


def players(season, n=12):
    return sheet(*[f"{100 + i},Player {chr(65 + i)},KA,{i},{(i * 7 + season) % 30},{20 + (i * 11 + season) % 60},{i}" for i in range(n)])
