"""Ratings by event: hand-worked events, draws, seasons in steps, and large pools spread over tasks."""

from __future__ import annotations

import random

import pytest

from panelrank.operators import period_ratings
from panelrank.operators.period_ratings import elo_by_period, elo_with_draws, rate, scored_entries
from panelrank.plans import common
from tests.conftest import data_dir

SCHEMA = "pool string, season_year int, tournament_name string, ttfi_id string, points double, seq long, a2_date string"


def results(spark, rows):
    return spark.createDataFrame([(*r[:5], i, r[5] if len(r) > 5 else "") for i, r in enumerate(rows)], SCHEMA)


def rated(df):
    return {(r.pool, r.ttfi_id): r.elo_rating for r in df.collect()}


def replay(rows, draws):
    """Every match of every event in plain Python."""
    ratings = {}
    for event in sorted({(p, s, e) for p, s, e, *_ in rows}):
        best = {}
        for p, s, e, i, points in rows:
            if (p, s, e) == event:
                best[i] = max(points, best.get(i, points))
        before = {i: ratings.get((event[0], i), 1500.0) for i in best}
        for i, points in best.items():
            score = 0.0
            for j, other in best.items():
                if i != j:
                    won = 0.5 if draws and points == other else float((-points, i) < (-other, j))
                    score += won - 1 / (1 + 10 ** ((before[j] - before[i]) / 400))
            ratings[event[0], i] = round(before[i] + 32 * score / max(1, len(best) - 1), 2)
    return ratings


@pytest.mark.parametrize("fold_rows", [10**6, 0])
def test_three_hand_worked_events(spark, fold_rows):
    df = results(spark, [
        ("P", 2023, "A", "x", 9.0), ("P", 2023, "A", "y", 5.0),
        ("P", 2023, "B", "y", 9.0), ("P", 2023, "B", "x", 5.0),
        ("P", 2024, "A", "x", 9.0), ("P", 2024, "A", "y", 5.0), ("P", 2024, "A", "z", 1.0),
        ("Q", 2024, "A", "x", 1.0),
    ])
    # 1500 +- 16; then y (1484) wins 32 * (1 - 0.4540) = 17.47 from x; then x beats y and z, y beats z.
    expected = replay([tuple(r)[:5] for r in df.collect()], draws=False)
    found = rated(elo_by_period(df, fold_rows=fold_rows))
    assert found == pytest.approx(expected, abs=0.011)
    after_two = rated(elo_by_period(df.where("season_year = 2023"), fold_rows=fold_rows))
    assert after_two == {("P", "x"): 1498.53, ("P", "y"): 1501.47} and found["Q", "x"] == 1500


def made_up_rows(n_events=6):
    r = random.Random(5)
    return [
        (p, 2020 + e // 2, f"E{e}", f"id{i:02d}", float(r.randint(0, 6)))
        for p in "PQ" for e in range(n_events) for i in r.sample(range(30), 14)
    ]


@pytest.mark.parametrize("draws", [False, True])
def test_large_pools_get_the_same_ratings(spark, draws):
    rows = made_up_rows()
    entries = scored_entries(results(spark, rows), ["season_year", "tournament_name"], draws)
    expected = replay(rows, draws)
    for fold_rows in (10**6, 0):
        assert rated(rate(entries, fold_rows=fold_rows)) == pytest.approx(expected, abs=0.03)


def test_draws_dates_and_stored_seasons(spark, tmp_path):
    dated = [("P", 2023, "Z", "x", 9.0, "1-2 Jan"), ("P", 2023, "Z", "y", 9.0, "1-2 Jan"), ("P", 2023, "A", "x", 9.0, "3-4 Feb"), ("P", 2023, "A", "y", 2.0, "3-4 Feb"), ("P", 2024, "B", "y", 3.0, "")]
    df = results(spark, dated)
    found = {r.ttfi_id: (r.elo_rating, r.events) for r in elo_with_draws(df, df, str(tmp_path / "ratings")).collect()}
    assert found == {"x": (1516.0, 2), "y": (1484.0, 2)}
    # The ratings after each season are kept, and the last ones are enough to go on.
    assert spark.read.parquet(str(tmp_path / "ratings/season=2023")).count() == 2


def test_mean_rating_stays(spark, tmp_path):
    folder = data_dir("sf0.001")
    found = elo_with_draws(common.results(spark, folder), common.raw_results(spark, folder), str(tmp_path / "r"))
    means = [r.m for r in found.groupBy("pool").agg({"elo_rating": "avg"}).toDF("pool", "m").collect()]
    assert means and all(abs(m - 1500) < 0.05 for m in means)


def test_pools_of_many_small_events_take_one_pass(spark, monkeypatch):
    monkeypatch.setattr(period_ratings, "_round_by_round", None)
    rows = made_up_rows()
    entries = scored_entries(results(spark, rows), ["season_year", "tournament_name"])
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    try:
        # An event has 14 players, a pool 84 entries; batches end within events.
        assert rated(rate(entries, fold_rows=14)) == pytest.approx(replay(rows, False), abs=0.03)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_seasons_of_many_small_events_take_one_pass_each(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(period_ratings, "_round_by_round", None)
    rows = made_up_rows()
    df = results(spark, rows)
    found = elo_with_draws(df, df, str(tmp_path / "ratings"), fold_rows=14)
    assert rated(found) == pytest.approx(replay(rows, True), abs=0.03)
