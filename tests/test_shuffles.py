"""How jobs on the results deal out their rows. The rows are made up."""

from __future__ import annotations

import re

import pytest

from panelrank.operators import panel
from panelrank.sources import results


@pytest.fixture
def cells(spark):
    rows = [(i, 2020, str(i % 7), f"N{i % 14}", float(i % 5)) for i in range(200)] * 2
    return spark.createDataFrame(rows, "seq long, season_year int, ttfi_id string, player_name string, points double")


def shuffles(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [(re.findall(r"(\w+)#", keys), int(n)) for keys, n in re.findall(r"hashpartitioning\((.*?), (\d+)\)", plan)]


def test_names_take_one_shuffle_of_the_cells(cells):
    found = panel.entity_name_variants(cells)
    assert not [keys for keys, _ in shuffles(found) if "seq" in keys]
    assert sorted((r.ttfi_id, r.player_name) for r in found.collect()) == sorted((str(i % 7), f"N{i}") for i in range(14))
    assert sum(r.n_rows for r in found.collect()) == 200
