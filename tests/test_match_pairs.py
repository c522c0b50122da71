"""Matches of events larger than a block, and that they are formed without being shuffled."""

from __future__ import annotations

import pytest

from panelrank.operators import events

SCHEMA = "pool string, season_year int, tournament_name string, ttfi_id string, points double"


@pytest.fixture
def results(spark):
    rows = [("P", 2024, e, f"{i * 7 % n:02d}", float(i // 2)) for e, n in (("A", 23), ("B", 9), ("C", 1)) for i in range(n)]
    return spark.createDataFrame(rows, SCHEMA)


def test_pairs_over_several_blocks(results, monkeypatch):
    monkeypatch.setattr(events, "BLOCK", 5)
    monkeypatch.setattr(events, "PAIRS_PER_TASK", 20)
    places = {}
    for r in sorted(results.collect(), key=lambda r: (r.tournament_name, -r.points, r.ttfi_id)):
        places.setdefault(r.tournament_name, []).append(r.ttfi_id)
    expected = [(e, a, b, i + 1, j + 1) for e, ids in places.items() for i, a in enumerate(ids) for j, b in enumerate(ids) if i < j]
    assert sorted(tuple(r)[2:] for r in events.virtual_match_pairs(results).collect()) == sorted(expected)
    records = {}
    for _, a, b, *_ in expected:
        won = records.setdefault((min(a, b), max(a, b)), [0, 0])
        won[a > b] += 1
    found = [tuple(r) for r in events.head_to_head_records(results).collect()]
    assert sorted(found) == sorted(("P", a, b, x + y, x, y) for (a, b), (x, y) in records.items())


@pytest.mark.parametrize("query", [events.virtual_match_pairs, events.head_to_head_records])
def test_pairs_are_not_shuffled(results, query):
    plan = query(results)._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate") < plan.index("Exchange")
