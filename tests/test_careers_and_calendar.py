"""Career outlook, elite exits, event dates, sorted reports and id recovery, on hand-worked rows and the tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelrank.operators import events
from panelrank.sources import results as raw_ops


def seasons(spark, careers):
    """Result rows made up for the test: one per id and season in ``careers``."""
    rows = [(i, s, "n") for i, years in careers.items() for s in years]
    return spark.createDataFrame([(q, *r) for q, r in enumerate(rows)], "seq long, ttfi_id string, season_year int, player_name string")


def test_event_dates_and_time_order(spark):
    rows = [
        (1, "P", 2024, "Late", "TBD"), (2, "P", 2024, "Late", " 5-8 OCT "), (3, "P", 2024, "Late", "1-2 Jan"),
        (4, "P", 2024, "Early", "29/2/2024"), (5, "P", 2024, "None", "30-31 Feb"), (6, "P", 2024, "Back", "8-5 Oct"),
        (7, "P", 2024, "Odd month", "1-2 Anf"), (8, "P", None, "Early", "1-2 Jan"),
    ]
    df = spark.createDataFrame(rows, "seq long, pool string, season_year int, tournament_name string, a2_date string")
    got = {r.tournament_name: (r.start_date, r.end_date, r.time_order) for r in events.event_calendar(df).collect()}
    assert got == {
        "Early": (dt.date(2024, 2, 29), dt.date(2024, 2, 29), 1),
        "Late": (dt.date(2024, 10, 5), dt.date(2024, 10, 8), 2),
        "Back": (None, None, 3),
        "None": (None, None, 4),
        "Odd month": (None, None, 5),
    }


def test_missing_ids_are_filled_only_when_the_name_settles_them(spark):
    rows = [
        (1, "7.0", "Asha Rao"), (2, None, "RAO  asha"), (3, " ", "Bo"), (4, "1", "Bo"), (5, "2", "bo"),
        (6, "000000", "Cy"), (7, None, "Cy"), (7, None, "Cy"),
    ]
    df = spark.createDataFrame(rows, "seq long, ttfi_id string, player_name string")
    found = {r.seq: (r.candidates, r.recovered_id) for r in raw_ops.recover_missing_ids(df).collect()}
    assert found == {2: (1, "7"), 3: (2, None), 7: (0, None)}
    filled = sorted((r.seq, r.ttfi_id or "") for r in raw_ops.fill_missing_ids(df).collect())
    assert filled == [(1, "7.0"), (2, "7"), (3, " "), (4, "1"), (5, "2"), (6, "000000"), (7, ""), (7, "")]


def test_the_calendar_sorts_events_and_not_their_rows(spark):
    raw = spark.createDataFrame([(1, "P", 2024, "E", "5-8 Oct")], "seq long, pool string, season_year int, tournament_name string, a2_date string")
    calendar = events.event_calendar(raw)
    assert tuple(calendar.first())[3:] == (dt.date(2024, 10, 5), dt.date(2024, 10, 8), 1)
    assert "SortAggregate" not in calendar._jdf.queryExecution().executedPlan().toString()


def test_an_event_has_the_dates_of_its_first_readable_text(spark):
    rows = [(q, "P", 2024, "E", text) for q, text in enumerate(["TBD", "5-8 Oct", "5-8 Oct", "1-2 Mar", "TBD"])]
    raw = spark.createDataFrame(rows, "seq long, pool string, season_year int, tournament_name string, a2_date string")
    calendar = events.event_calendar(raw)
    assert [tuple(r)[3:] for r in calendar.collect()] == [(dt.date(2024, 10, 5), dt.date(2024, 10, 8), 1)]


def test_more_rows_take_more_tasks_to_find_copies(spark, monkeypatch):
    """Rows made up for the test, each loaded twice; every player stands twice in its event."""
    monkeypatch.setattr(raw_ops, "COMPARED_ROWS", 20)
    text = {c: F.lit("7") for c in ("final_rank_position", "a1_location", "a2_date", "state_institution", "source_file", "total_seasonal_points")}
    rows = spark.range(100).select(F.col("id").alias("seq"), F.lit(2024).alias("season_year"), (F.col("id") % 50).cast("string").alias("ttfi_id"))
    rows = rows.withColumns({"player_name": F.lit("n"), "tournament_name": F.lit("E"), "pool": F.lit("P"), "points_earned": F.lit("5"), **text})
    raw = rows.unionAll(rows)
    typed, entries = raw_ops.typed_results(raw), events.duplicate_event_entries(raw_ops.clean_results(raw))
    assert typed.count() == 100 and typed.select(F.spark_partition_id()).distinct().count() > 5
    assert sorted(r.n_entries for r in entries.collect()) == [2] * 50
    assert entries.select(F.spark_partition_id()).distinct().count() > 5
