"""Unregistered and doubly registered players, honest lags, survival at any time, affiliation effects. Names are made up."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from panelrank.operators import panel
from panelrank.plans import tables
from panelrank.plans.common import raw_results, results
from panelrank.sources.people import UNREGISTERED_PLAYERS_SQL, double_registrations, name_unregistered
from panelrank.sources.results import fill_missing_ids
from tests.conftest import assert_same_rows, data_dir, duck_frame

RAW = "seq long, season_year int, ttfi_id string, player_name string, pool string, tournament_name string"


def test_unregistered_players_and_honest_panel_equal_sql(spark):
    folder = data_dir("sf0.01")
    assert_same_rows(tables.unregistered_players(spark, folder), duck_frame(folder, UNREGISTERED_PLAYERS_SQL))
    assert_same_rows(tables.leak_free_lag_panel(spark, folder), duck_frame(folder, panel.LEAK_FREE_PANEL_SQL))


def test_only_placeholders_get_new_ids(spark):
    raw = spark.createDataFrame([(1, 2024, " 000000.0", "Bo  Lee", "P", "E"), (2, 2024, "7", "Bo Lee", "P", "E"), (3, 2024, None, "X", "P", "E")], RAW)
    assert [r.ttfi_id for r in name_unregistered(raw).orderBy("seq").collect()] == ["unregistered:bo lee", "7", None]


def test_rows_with_an_id_stay_apart_when_missing_ones_are_filled_in(spark):
    rows = [(i, 2024, None if i % 10 == 0 else str(i % 10), f"N{max(1, i % 10)}", "P", "E") for i in range(200)]
    raw = spark.createDataFrame(rows, RAW).repartition(4)
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        found = fill_missing_ids(raw).select("seq", "ttfi_id", F.spark_partition_id().alias("task")).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert {r.seq: r.ttfi_id for r in found} == {i: str(max(1, i % 10)) for i in range(200)}
    assert len({r.task for r in found if r.seq % 10}) == 4


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i] + [0] * len(b) if i == 0 else _next_row(row, i, x, b)
    return row[-1]


def _next_row(row, i, x, b):
    new = [i]
    for j, y in enumerate(b, 1):
        new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
    return new


def test_double_registrations_equal_all_pairs(spark):
    r = random.Random(2)
    words = ["ana", "anna", "änna", "bo", "boo", "ab", "a"]
    rows = [(i, r.choice([2023, 2024, None]), str(r.randint(1, 40)), " ".join(r.choices(words, k=r.randint(0, 2))).title(), "P", f"E{r.randint(1, 60)}") for i in range(160)]
    rows += [(999, 2024, "000000", "Ana", "P", "E1"), (1000, 2024, " ", "Ana", "P", "E1"), (1001, 2024, None, "Ana", "P", "E1")]
    names, seasons, played = {}, {}, {}
    for _, season, i, name, _, event in rows:
        if season and i and i.strip() and i != "000000":
            seasons.setdefault(i, set()).add(season)
            played.setdefault(i, set()).add((season, event))
            if name:
                names.setdefault(i, set()).add(" ".join(sorted(name.lower().split())))
    expected = set()
    for a, b in combinations(sorted(names), 2):
        closest = min(edits(x, y) for x in names[a] for y in names[b])
        if closest <= 1 and not played[a] & played[b]:
            expected.add((a, b, closest, len(seasons[a] & seasons[b])))
    found = [tuple(x) for x in double_registrations(spark.createDataFrame(rows + rows[:20], RAW)).collect()]
    assert len(found) == len(set(found)) and set(found) == expected and len(expected) > 20


def test_empty_results(spark):
    empty = results(spark, data_dir("sf0.001")).limit(0)
    assert panel.cohort_retention(empty).count() == 0


def test_double_registrations_send_no_table_through_the_driver(spark):
    plan = tables.double_registrations(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
