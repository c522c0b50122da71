"""CSV round trip of awkward text, approximate sketches within their bounds."""

from __future__ import annotations

import os
import tempfile

import numpy as np
from pyspark.sql import functions as F

from panelrank.plans import tables as jobs
from panelrank.sources import tables
from panelrank.sources.schema import RESULTS_LONG_SCHEMA
from panelrank.sources.tables import csv_round_trip
from panelrank.operators import sketches
from tests.conftest import assert_same_rows, data_dir, duck_frame


def test_csv_round_trip_keeps_awkward_text(spark):
    # Made-up rows with commas, quotes, line breaks, leading spaces, empty strings, NULLs and non-ASCII text.
    rows = [
        (1, 2024, " 000000 ", "Ann, \"the\" Ace", None, "1,200", "", "Open\nSenior", "Town", "", "W/O", "U-19", "a.csv"),
        (1, 2024, " 000000 ", "Ann, \"the\" Ace", None, "1,200", "", "Open\nSenior", "Town", "", "W/O", "U-19", "a.csv"),
        (2, None, None, "Zoë Ng", "kvx", "-", None, "Event \\ Z1", "  Place", "3-6 Mar", " 5", "Men's", "b.csv"),
    ]
    df = spark.createDataFrame(rows, RESULTS_LONG_SCHEMA)
    back = csv_round_trip(df, os.path.join(tempfile.mkdtemp(prefix="csv-"), "out"), RESULTS_LONG_SCHEMA)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_no_csv_file_grows_beyond_its_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "CSV_FILE_ROWS", 10)
    back = csv_round_trip(spark.range(25).coalesce(1), str(tmp_path / "t"))
    assert sorted(r.id for r in back.collect()) == list(range(25))
    assert sorted(r["count"] for r in back.groupBy(F.input_file_name()).count().collect()) == [5, 10, 10]


def test_csv_round_trip_job_keeps_every_row(spark):
    folder = data_dir("odd")
    assert_same_rows(jobs.results_csv_round_trip(spark, folder), duck_frame(folder, "SELECT * FROM results_long"))


def test_approx_quantiles_are_within_rank_bounds(spark):
    folder = data_dir("sf0.01")
    got = jobs.approx_season_quantiles(spark, folder).toPandas().set_index("season_year")
    cells = duck_frame(folder, "WITH " + sketches.CLEAN_RESULTS_SQL + " SELECT season_year, points FROM r")
    for season, g in cells.groupby("season_year"):
        pts = np.sort(g.points.to_numpy())
        n = len(pts)
        assert got.loc[season, "n"] == n
        for q in sketches.QUANTILES:
            v = got.loc[season, f"p{int(q * 100)}"]
            lo, hi = np.searchsorted(pts, v, "left"), np.searchsorted(pts, v, "right")
            assert lo <= (q + 0.01) * n and hi >= (q - 0.01) * n


def test_approx_distinct_within_five_percent(spark):
    folder = data_dir("sf0.01")
    got = jobs.approx_distinct_players(spark, folder).toPandas()
    exact = duck_frame(folder, sketches.EXACT_DISTINCT_PLAYERS_SQL)
    m = got.merge(exact, on=["pool", "season_year"], suffixes=("", "_x"))
    assert len(m) == len(exact)
    assert (m.n_rows == m.n_rows_x).all()
    assert ((m.approx_players - m.approx_players_x).abs() <= 0.05 * m.approx_players_x).all()
