"""Season sheets from a folder of CSV files to the long results table, on made-up sheets."""

from __future__ import annotations

import csv

import pytest
from pyspark.sql import functions as F

from panelrank.functions.scalars import parse_int
from panelrank.sources.tables import csv_round_trip

LEAD = ["ID", "Name", "State", "Born"]
EVENTS = 66


def write_sheet(path, lines):
    with open(path, "w", newline="", encoding="utf-8") as f:
        csv.writer(f).writerows(lines)


@pytest.fixture
def folder(tmp_path):
    headers = LEAD + [f"National Championship\n{i}" for i in range(EVENTS)] + ["Total points"]
    blank = [""] * 4
    wide = [
        blank + ["Delhi, North"] * EVENTS,
        blank + ["1 May"] * EVENTS,
        headers,
        ["7.0", 'Asha "A" Rao', "KA", ""] + [str(i) for i in range(EVENTS)] + ["2,145"],
        ["8", "Bo", "MH", "", "5"],
        ["9", "", "MH", "", "5"],
    ]
    write_sheet(tmp_path / "season 2023.csv", wide)
    write_sheet(tmp_path / "season 2024.csv", [blank + ["Pune"], blank + ["2 May"], LEAD + ["Institutional"], ["7", "Asha", "KA", "", "3"]])
    return tmp_path


def test_whole_numbers_beyond_int_are_null(spark):
    texts = spark.createDataFrame([(" 12 ",), ("3000000000",), ("99999999999999999999",), ("1.5",), ("",), (None,)], "t string")
    assert [r.n for r in texts.select(parse_int(F.col("t")).alias("n")).collect()] == [12, None, None, None, None, None]


def test_csv_keeps_cells_that_look_like_the_null_marker(spark, tmp_path):
    texts = [("\\N",), ("\\\\N",), ("N",), ("",), (None,), ("\\N\n",), ('a"\\N',)]
    df = spark.createDataFrame(texts, "t string")
    back = csv_round_trip(df, str(tmp_path / "t"))
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))
