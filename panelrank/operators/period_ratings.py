"""Elo ratings where all matches of an event use the ratings from before it.

A player moves once per event, by ``k`` times the mean of (score - expected score) over its matches. The order of the
matches doesn't matter, so an event can be spread over tasks. Ratings are a table: a season can be rated
from the stored ratings of the one before.

A pool's events follow each other, so they stream through one task, which holds one event and the players who have
events to come. Only for pools with events too large for a task, the ``n``-th events of all these pools are rated
together, one Spark step after the other; blocks of players meet blocks of opponents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelrank.functions import round2
from panelrank.operators.events import EVENT_KEY, event_calendar, event_standings
from panelrank.session import work_path

RATINGS = "pool string, ttfi_id string, elo_rating double, events long"
#: Opponents in one event that a single task may rate.
FOLD_ROWS = 100_000
#: Ratings on each side of a block of matches.
BLOCK = 1024


def scored_entries(results: DataFrame, order: list[Column | str], draws: bool = False, times: DataFrame | None = None) -> DataFrame:
    """Every player's events: (pool, season_year, event_no, ttfi_id, score, opponents).

    ``event_no`` numbers the events of a pool by ``order``, whose columns may come from ``times`` (one row per event).
    ``score`` is the number of opponents beaten. Equal points are won by the smaller id, or with ``draws`` count a half.
    """
    placed = event_standings(results)
    event = Window.partitionBy(*EVENT_KEY)
    if draws:
        # Places of equal points lie side by side; their mean splits the points among them.
        placed = placed.withColumn("position", F.avg("position").over(Window.partitionBy(*EVENT_KEY, "points")))
    events = placed.select(*EVENT_KEY).distinct()
    if times is not None:
        events = events.join(times, list(EVENT_KEY))
    numbers = events.select(*EVENT_KEY, F.row_number().over(Window.partitionBy("pool").orderBy(*order)).alias("event_no"))
    size = F.count(F.lit(1)).over(event)
    scored = placed.select(*EVENT_KEY, "ttfi_id", (size - F.col("position")).cast("double").alias("score"), (size - 1).alias("opponents"))
    return scored.join(numbers, list(EVENT_KEY)).select("pool", "season_year", "event_no", "ttfi_id", "score", "opponents")


def _expected(ratings: np.ndarray, others: np.ndarray, counts: np.ndarray, scale: float) -> np.ndarray:
    """Sum of the expected scores of each of ``ratings`` against ``counts`` players rated ``others``."""
    mine, theirs = np.power(10.0, ratings / scale)[:, None], np.power(10.0, others / scale)[None, :]
    return (counts * (mine / (mine + theirs))).sum(axis=1)


def _fold(k: float, initial: float, scale: float):
    """Rate all events of the pools in a partition in order; event 0 holds the ratings that a pool starts with.

    A player's row comes out after the last of its events, and nothing of it is kept.
    """

    def moved(old: np.ndarray, score: np.ndarray, opponents: np.ndarray) -> np.ndarray:
        values, counts = np.unique(old, return_counts=True)
        expected = np.concatenate([_expected(old[i : i + BLOCK], values, counts, scale) for i in range(0, len(old), BLOCK)]) - 0.5
        return np.rint((old + k * (score - expected) / opponents) * 100) / 100

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ratings: dict[str, tuple[float, int]] = {}

        def run(rows: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
            ids, last, numbers = rows["ttfi_id"].tolist(), rows["last"].tolist(), rows["event_no"].to_numpy()
            score, opponents = rows["score"].to_numpy(), rows["opponents"].to_numpy()
            rating, events = rows["elo_rating"].to_numpy(copy=True), rows["events"].to_numpy(copy=True)
            for a, b in zip(starts, [*starts[1:], len(rows)]):
                if numbers[a] > 0:
                    old = [ratings.pop(i, (initial, 0)) for i in ids[a:b]]
                    rating[a:b], events[a:b] = [x for x, _ in old], [n for _, n in old]
                    if b - a > 1:
                        rating[a:b] = moved(rating[a:b], score[a:b], opponents[a:b])
                        events[a:b] += 1
                for i, done, *state in zip(ids[a:b], last[a:b], rating[a:b].tolist(), events[a:b].tolist()):
                    if not done:
                        ratings[i] = tuple(state)
            return rows.assign(elo_rating=rating, events=events).loc[rows["last"], ["pool", "ttfi_id", "elo_rating", "events"]]

        held = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            if rows.empty:
                continue
            event = rows[["pool", "event_no"]]
            starts = np.flatnonzero((event != event.shift()).any(axis=1))
            # The last event may go on in the next batch.
            held = rows.iloc[starts[-1] :].reset_index(drop=True)
            if len(starts) > 1:
                yield run(rows.iloc[: starts[-1]], starts[:-1])
        if held is not None:
            yield run(held, np.array([0]))

    return fold


def _one_event(field: DataFrame, k: float, scale: float) -> DataFrame:
    """New ratings of the players of one event per pool; blocks of distinct ratings meet blocks of distinct ratings."""

    @F.pandas_udf("array<double>")
    def expected(mine: pd.Series, others: pd.Series, counts: pd.Series) -> pd.Series:
        return pd.Series([_expected(np.asarray(a), np.asarray(b), np.asarray(n), scale) for a, b, n in zip(mine, others, counts)])

    # Ratings are hashed to blocks, enough of them that a block stays near its size.
    parts = (F.floor(F.col("opponents") / BLOCK) + 1).alias("parts")
    blocks = (
        field.groupBy("pool", "elo_rating", parts).agg(F.count(F.lit(1)).alias("n"))
        .groupBy("pool", "parts", F.pmod(F.xxhash64("elo_rating"), "parts").alias("block"))
        .agg(F.collect_list(F.struct("elo_rating", "n")).alias("v"))
    )
    others = blocks.select("pool", "block", F.col("v.elo_rating").alias("others"), F.col("v.n").alias("counts"))
    mine = blocks.select("pool", F.col("v.elo_rating").alias("mine"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("block"))
    sums = (
        mine.join(others, ["pool", "block"])
        .select("pool", F.explode(F.arrays_zip("mine", expected("mine", "others", "counts").alias("e"))).alias("p"))
        .groupBy("pool", F.col("p.mine").alias("elo_rating")).agg(F.sum("p.e").alias("expected"))
    )
    moved = round2(F.col("elo_rating") + k * (F.col("score") - (F.col("expected") - 0.5)) / F.col("opponents"))
    played = F.col("opponents") > 0
    return field.join(sums, ["pool", "elo_rating"]).select(
        "pool", "ttfi_id", F.when(played, moved).otherwise(F.col("elo_rating")).alias("elo_rating"), (F.col("events") + played.cast("long")).alias("events")
    )


def _round_by_round(entries: DataFrame, ratings: DataFrame, k: float, initial: float, scale: float) -> DataFrame:
    spark = entries.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = work_path(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    entries = stored(entries, "rated-entries")
    first, last = entries.agg(F.min("event_no"), F.max("event_no")).first()
    for number in range(first or 1, (last or 0) + 1):
        now = entries.where(F.col("event_no") == number).join(ratings, ["pool", "ttfi_id"], "left")
        field = now.withColumns({"elo_rating": F.coalesce("elo_rating", F.lit(initial)), "events": F.coalesce("events", F.lit(0))})
        moved = _one_event(field, k, scale)
        merged = ratings.join(moved, ["pool", "ttfi_id"], "full").select(
            "pool", "ttfi_id", *[F.coalesce(moved[c], ratings[c]).alias(c) for c in ("elo_rating", "events")]
        )
        # Written after every event: the next one reads the ratings several times.
        ratings = stored(merged, "ratings")
    return ratings


def rate(
    entries: DataFrame, ratings: DataFrame | None = None, k: float = 32.0, initial: float = 1500.0, scale: float = 400.0, fold_rows: int = FOLD_ROWS
) -> DataFrame:
    """(pool, ttfi_id, elo_rating, events) after all ``entries``, going on from ``ratings`` if there are any.

    ``events`` counts the events with an opponent; one without changes nothing. Pools that have an event of more than
    ``fold_rows`` players are rated event by event over all tasks, the others each in one task.
    """
    spark = entries.sparkSession
    if ratings is None:
        ratings = spark.createDataFrame([], RATINGS)
    # At most one name per fold_rows rows reaches the driver.
    large = [r.pool for r in entries.where(F.col("opponents") >= fold_rows).select("pool").distinct().collect()]
    is_large = F.col("pool").isin(large)
    known = ratings.where(~is_large).select("pool", F.lit(0).alias("event_no"), "ttfi_id", F.lit(0.0).alias("score"), F.lit(0).alias("opponents"), "elo_rating", "events")
    played = entries.where(~is_large).select(
        "pool", "event_no", "ttfi_id", "score", "opponents", F.lit(initial).cast("double").alias("elo_rating"), F.lit(0).cast("long").alias("events")
    )
    rows = known.unionAll(played)
    rows = rows.withColumn("last", F.col("event_no") == F.max("event_no").over(Window.partitionBy("pool", "ttfi_id")))
    # With its number given, the partitions aren't merged for being small, so pools run side by side.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    folded = rows.repartition(tasks, "pool").sortWithinPartitions("pool", "event_no", "ttfi_id").mapInPandas(_fold(k, initial, scale), RATINGS)
    if not large:
        return folded
    return folded.unionByName(_round_by_round(entries.where(is_large), ratings.where(is_large), k, initial, scale))


def elo_by_period(results: DataFrame, **settings) -> DataFrame:
    """Final rating of every (pool, id), with events in the order of season and name and equal points won by the smaller id."""
    entries = scored_entries(results, ["season_year", "tournament_name"])
    return rate(entries, **settings).select("pool", "ttfi_id", "elo_rating")


def rate_season(entries: DataFrame, season: int, ratings: DataFrame | None, path: str, **settings) -> DataFrame:
    """Rate one season from the ratings stored after the one before it, and store the result under ``path``."""
    target = f"{path}/season={season}"
    rate(entries.where(F.col("season_year") == season), ratings, **settings).write.parquet(target)
    return entries.sparkSession.read.schema(RATINGS).parquet(target)


def elo_with_draws(results: DataFrame, raw: DataFrame, path: str, **settings) -> DataFrame:
    """Ratings after all seasons, with events in the order of their dates and equal points drawn.

    The ratings after every season are stored under ``path`` as ``season=...``; a later season needs only the last ones.
    """
    times = event_calendar(raw).select(*EVENT_KEY, "time_order")
    written = work_path(results.sparkSession, "scored-entries")
    scored_entries(results, ["season_year", "time_order"], draws=True, times=times).write.parquet(written)
    entries = results.sparkSession.read.parquet(written)
    ratings = None
    for row in entries.select("season_year").distinct().orderBy("season_year").collect():
        ratings = rate_season(entries, row.season_year, ratings, path, **settings)
    return ratings if ratings is not None else results.sparkSession.createDataFrame([], RATINGS)
