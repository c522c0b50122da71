"""Elo folds against hand-worked events and a plain Python replay of every match."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from panelrank.operators import events
from panelrank.plans import ratings as jobs
from tests.conftest import data_dir, duck_frame


def _results(spark, rows):
    """Cleaned-results rows (pool, season, event, id, points, seq) made up for the test."""
    return spark.createDataFrame(
        [(p, s, e, i, float(pt), q, "n" + i) for q, (p, s, e, i, pt) in enumerate(rows)],
        "pool string, season_year int, tournament_name string, ttfi_id string, points double, seq long, player_name string",
    )


def _round2(x):
    return float(np.rint(x * 100.0) / 100.0)


def _replay(standings):
    """Every match one by one, in event order, from the standings rows."""
    r = defaultdict(dict)
    hist = {}
    key = lambda row: (row.pool, row.season_year, row.tournament_name)
    by_event = defaultdict(list)
    for row in standings.itertuples():
        by_event[key(row)].append((row.position, row.ttfi_id))
    for ev in sorted(by_event):
        pool = ev[0]
        ids = [i for _, i in sorted(by_event[ev])]
        before = {i: r[pool].get(i, 1500.0) for i in ids}
        for a in range(len(ids)):
            for b in range(a + 1, len(ids)):
                ra, rb = r[pool].get(ids[a], 1500.0), r[pool].get(ids[b], 1500.0)
                ea = 1 / (1 + 10 ** ((rb - ra) / 400))
                eb = 1 / (1 + 10 ** ((ra - rb) / 400))
                r[pool][ids[a]] = _round2(ra + 32 * (1 - ea))
                r[pool][ids[b]] = _round2(rb - 32 * eb)
        for i in ids:
            hist[(*ev, i)] = (before[i], r[pool].get(i, 1500.0))
    return r, hist


@pytest.fixture(scope="module")
def replay():
    folder = data_dir("sf0.001")
    standings = duck_frame(folder, events.EVENT_STANDINGS_SQL)
    return _replay(standings)


def test_sequential_matches_replay(spark, replay):
    final, _ = replay
    got = jobs.elo_rating_report(spark, data_dir("sf0.001")).collect()
    assert len(got) == sum(len(t) for t in final.values())
    for row in got:
        assert abs(row.elo_rating - final[row.pool][row.ttfi_id]) < 1e-9


def test_history_ends_at_final_rating(spark, replay):
    _, hist = replay
    got = jobs.elo_rating_history(spark, data_dir("sf0.001")).collect()
    assert len(got) == len(hist)
    for row in got:
        before, after = hist[(row.pool, row.season_year, row.tournament_name, row.ttfi_id)]
        assert abs(row.rating_before - before) < 1e-9 and abs(row.rating_after - after) < 1e-9


def test_win_probabilities_are_complementary(spark):
    rows = jobs.win_probabilities(spark, data_dir("sf0.001")).collect()
    p = {(r.pool, r.player_a, r.player_b): r.p_a_wins for r in rows}
    assert p and all(abs(v + p[(k[0], k[2], k[1])] - 1) < 1e-12 for k, v in p.items())
    per_pool = defaultdict(set)
    for r in rows:
        per_pool[r.pool].add(r.player_a)
    assert all(len(s) <= 5 for s in per_pool.values())
