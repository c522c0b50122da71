"""Event-level tables: standings, virtual matches, head-to-head records, field sizes, duplicates, catalogue.

An event is ``(pool, season_year, tournament_name)``. Standings keep each id's
best row in the event, so a player listed twice never plays themself.

Virtual matches are quadratic in the field size by definition. An event's
players are cut into groups, and groups meet groups: only groups are shuffled,
the pairs are formed after it, and even one event holding a large share of all
rows spreads over many tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelrank.functions import normalize_id, trim_ws
from panelrank.operators._util import scalar, stored
from panelrank.sources.results import CLEAN_RESULTS_SQL, distinct_cells, id_sql, in_equal_parts

EVENT_KEY = ("pool", "season_year", "tournament_name")
MONTHS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")
#: Players of one event that meet each other or another such block in one row.
BLOCK = 256
#: Pairs of players whose records are counted together, on average over pools and groups.
PAIRS_PER_TASK = 4_000_000


def event_standings(results: DataFrame, event_key: tuple[str, ...] = EVENT_KEY) -> DataFrame:
    """Finishing order of every event: best points per id, descending, ties by id; ``position`` 1..n."""
    best = results.groupBy(*event_key, "ttfi_id").agg(F.max("points").alias("points"))
    event = Window.partitionBy(*event_key)
    order = event.orderBy(F.desc("points"), F.asc("ttfi_id"))
    return best.select(
        *event_key,
        "ttfi_id",
        "points",
        F.row_number().over(order).cast("int").alias("position"),
        F.count(F.lit(1)).over(event).cast("int").alias("field_size"),
    )


def _matches(standings: DataFrame, event_key: tuple[str, ...], part: Column, parts: Column, together: tuple[str, ...]) -> DataFrame:
    """Every match of every event, with the winner as struct ``w`` and the loser as ``l`` (position, ttfi_id).

    An event's players are cut into ``parts`` groups by ``part`` (from 0) and groups meet groups, so that groups are
    shuffled and never pairs. The result is partitioned by ``together`` and the two groups' numbers ``low`` and ``high``.
    """
    groups = standings.groupBy(*event_key, part.cast("int").alias("part"), parts.cast("int").alias("parts")).agg(
        F.collect_list(F.struct("position", "ttfi_id")).alias("players")
    )
    meetings = groups.select(*event_key, "part", "players", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")).select(
        *event_key, F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "players"
    )
    # With its number given, the partitions aren't merged for being small: their pairs are many times larger.
    tasks = int(standings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = (
        meetings.repartition(tasks, *together, "low", "high")
        .groupBy(*event_key, "low", "high")
        .agg(F.collect_list("players").alias("sides"))
        .where((F.col("low") == F.col("high")) | (F.size("sides") == 2))
    )
    one_side = met.select(*event_key, "low", "high", F.explode(F.col("sides")[0]).alias("p"), F.element_at("sides", -1).alias("others"))
    pairs = one_side.select(*event_key, "low", "high", "p", F.explode("others").alias("q"))
    won = F.col("p.position") < F.col("q.position")
    return pairs.where(won | (F.col("low") < F.col("high"))).select(
        *event_key, "low", "high", F.when(won, F.col("p")).otherwise(F.col("q")).alias("w"), F.when(won, F.col("q")).otherwise(F.col("p")).alias("l")
    )


def virtual_match_pairs(results: DataFrame, event_key: tuple[str, ...] = EVENT_KEY) -> DataFrame:
    """One row per event and pair of positions ``i < j``: the id placed ``i`` beats the id placed ``j``."""
    block, blocks = F.floor((F.col("position") - 1) / BLOCK), F.ceil(F.col("field_size") / BLOCK)
    return _matches(event_standings(results, event_key), event_key, block, blocks, event_key).select(
        *event_key,
        F.col("w.ttfi_id").alias("winner_id"),
        F.col("l.ttfi_id").alias("loser_id"),
        F.col("w.position").alias("winner_position"),
        F.col("l.position").alias("loser_position"),
    )


def head_to_head_records(results: DataFrame, event_key: tuple[str, ...] = EVENT_KEY) -> DataFrame:
    """Per pool and unordered pair of ids (``id_a < id_b``): events met and wins of each side.

    Players are dealt into groups by their id, the same in all events, so all meetings of two players
    come up in one task and are counted there.
    """
    standings = stored(event_standings(results, event_key), "standings")
    n_pairs = scalar(standings.agg(F.sum(F.col("position") - 1))) or 0
    groups = math.ceil(math.sqrt(n_pairs / PAIRS_PER_TASK)) + 1
    matches = _matches(standings, event_key, F.pmod(F.xxhash64("ttfi_id"), F.lit(groups)), F.lit(groups), ("pool",))
    a_won = F.col("w.ttfi_id") < F.col("l.ttfi_id")
    return (
        matches.select(
            "pool",
            "low",
            "high",
            F.least("w.ttfi_id", "l.ttfi_id").alias("id_a"),
            F.greatest("w.ttfi_id", "l.ttfi_id").alias("id_b"),
            a_won.cast("long").alias("a_won"),
        )
        .groupBy("pool", "low", "high", "id_a", "id_b")
        .agg(F.count(F.lit(1)).alias("meetings"), F.sum("a_won").alias("wins_a"))
        .select("pool", "id_a", "id_b", "meetings", "wins_a", (F.col("meetings") - F.col("wins_a")).alias("wins_b"))
    )


def event_pair_counts(results: DataFrame, event_key: tuple[str, ...] = EVENT_KEY) -> DataFrame:
    """Distinct rows, distinct players and virtual matches ``n(n-1)/2`` of every event, without forming pairs."""
    cells = distinct_cells(results.select("seq", *event_key, "ttfi_id"))
    per_id = cells.groupBy(*event_key, "ttfi_id").agg(F.count(F.lit(1)).alias("n"))
    counts = per_id.groupBy(*event_key).agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_players")
    )
    return counts.withColumn("n_pairs", (F.col("n_players") * (F.col("n_players") - 1) / 2).cast("long"))


def duplicate_event_entries(results: DataFrame, event_key: tuple[str, ...] = EVENT_KEY) -> DataFrame:
    """(event, id) pairs entered under two or more distinct ``seq``, with their points in descending order."""
    rows = results.select("seq", *event_key, "ttfi_id", "points")
    cells = distinct_cells(in_equal_parts(rows, results.count(), *event_key, "ttfi_id"))
    return (
        cells.groupBy(*event_key, "ttfi_id")
        .agg(F.count(F.lit(1)).alias("n_entries"), F.sort_array(F.collect_list("points"), asc=False).alias("points_list"))
        .where(F.col("n_entries") >= 2)
    )


def event_catalog(raw: DataFrame, event_key: tuple[str, ...] = EVENT_KEY) -> DataFrame:
    """Place and date text (first row by seq), row, id and file counts per event of the raw table."""
    cells = (
        raw.where(F.col("season_year").isNotNull())
        .select("seq", *event_key, "a1_location", "a2_date", normalize_id("ttfi_id").alias("id"), "source_file")
        .distinct()
    )
    return cells.groupBy(*event_key).agg(
        F.min_by("a1_location", "seq").alias("location"),
        F.min_by("a2_date", "seq").alias("date_text"),
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("id").alias("n_ids"),
        F.countDistinct("source_file").alias("n_files"),
    )


def _day(year: Column, month: Column, day: Column) -> Column:
    """The date, or NULL when there is no such day."""
    return F.concat_ws("-", F.lpad(year.cast("string"), 4, "0"), month.cast("string"), day).try_cast("date")


def event_dates(text: Column, season: Column) -> Column:
    """First and last day of a date text: ``5-8 Oct`` (in ``season``) or ``25/12/2023``; fields are NULL for other text."""
    span = r"^(\d{1,2})-(\d{1,2}) ([A-Za-z]{3})$"
    single = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"
    text = trim_ws(text)
    months = F.array(*[F.lit(m) for m in MONTHS])
    month = F.array_position(months, F.lower(F.regexp_extract(text, span, 3)))
    one_day = _day(F.regexp_extract(text, single, 3), F.regexp_extract(text, single, 2), F.regexp_extract(text, single, 1))
    is_span = text.rlike(span)
    first = F.when(is_span, _day(season, month, F.regexp_extract(text, span, 1))).when(text.rlike(single), one_day)
    last = F.when(is_span, _day(season, month, F.regexp_extract(text, span, 2))).when(text.rlike(single), one_day)
    return F.when(first <= last, F.struct(first.alias("start_date"), last.alias("end_date")))


def event_calendar(raw: DataFrame, event_key: tuple[str, ...] = EVENT_KEY) -> DataFrame:
    """Start and end of every event from its first row with a readable date, and its place in the season by start."""
    rows = raw.where(F.col("season_year").isNotNull())
    # An event has few date texts, so they are read after the rows are brought down to one per text.
    texts = rows.groupBy(*event_key, "a2_date").agg(F.min("seq").alias("seq"))
    dated = texts.select("seq", *event_key, event_dates(F.col("a2_date"), F.col("season_year")).alias("days"))
    # Two plain dates are aggregated by hashing; one struct of both would have all rows sorted first.
    first_seq = F.when(F.col("days").isNotNull(), F.col("seq"))
    events = dated.groupBy(*event_key).agg(*[F.min_by(f"days.{day}", first_seq).alias(day) for day in ("start_date", "end_date")])
    in_time = Window.partitionBy("pool", "season_year").orderBy(F.asc_nulls_last("start_date"), "tournament_name")
    return events.select(*event_key, "start_date", "end_date", F.row_number().over(in_time).alias("time_order"))


def total_points_reconciliation(results: DataFrame) -> DataFrame:
    """Per (sheet file, id): sheet total against the sum of event points, and the gap."""
    cells = distinct_cells(results.select("seq", "source_file", "ttfi_id", "points", "total"))
    per = cells.groupBy("source_file", "ttfi_id").agg(
        F.max("total").alias("sheet_total"),
        F.sum("points").alias("event_sum"),
        F.count(F.lit(1)).alias("n_events"),
    )
    return per.withColumn("gap", F.col("sheet_total") - F.col("event_sum"))


# ---------------------------------------------------------------------------
# DuckDB twins.
# ---------------------------------------------------------------------------

EVENT_STANDINGS_SQL = f"""WITH {CLEAN_RESULTS_SQL},
b AS (SELECT pool, season_year, tournament_name, ttfi_id, max(points) AS points FROM r GROUP BY ALL)
SELECT *, CAST(row_number() OVER (PARTITION BY pool, season_year, tournament_name ORDER BY points DESC, ttfi_id) AS INTEGER) AS position,
       CAST(count(*) OVER (PARTITION BY pool, season_year, tournament_name) AS INTEGER) AS field_size
FROM b"""

VIRTUAL_MATCH_PAIRS_SQL = f"""WITH {CLEAN_RESULTS_SQL},
b AS (SELECT pool, season_year, tournament_name, ttfi_id, max(points) AS points FROM r GROUP BY ALL),
s AS (SELECT *, row_number() OVER (PARTITION BY pool, season_year, tournament_name ORDER BY points DESC, ttfi_id) AS position FROM b)
SELECT w.pool, w.season_year, w.tournament_name, w.ttfi_id AS winner_id, l.ttfi_id AS loser_id,
       CAST(w.position AS INTEGER) AS winner_position, CAST(l.position AS INTEGER) AS loser_position
FROM s w JOIN s l USING (pool, season_year, tournament_name)
WHERE w.position < l.position"""

HEAD_TO_HEAD_RECORDS_SQL = f"""WITH m AS ({VIRTUAL_MATCH_PAIRS_SQL})
SELECT pool, least(winner_id, loser_id) AS id_a, greatest(winner_id, loser_id) AS id_b, count(*) AS meetings,
       CAST(sum(CASE WHEN winner_id < loser_id THEN 1 ELSE 0 END) AS BIGINT) AS wins_a,
       CAST(sum(CASE WHEN winner_id > loser_id THEN 1 ELSE 0 END) AS BIGINT) AS wins_b
FROM m GROUP BY ALL"""

EVENT_PAIR_COUNTS_SQL = f"""WITH {CLEAN_RESULTS_SQL}
SELECT pool, season_year, tournament_name, count(*) AS n_rows, count(DISTINCT ttfi_id) AS n_players,
       CAST(count(DISTINCT ttfi_id) * (count(DISTINCT ttfi_id) - 1) / 2 AS BIGINT) AS n_pairs
FROM r GROUP BY ALL"""

DUPLICATE_EVENT_ENTRIES_SQL = f"""WITH {CLEAN_RESULTS_SQL}
SELECT pool, season_year, tournament_name, ttfi_id, count(*) AS n_entries,
       list_sort(list(points), 'DESC') AS points_list
FROM r GROUP BY ALL HAVING count(*) >= 2"""

EVENT_CATALOG_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM results_long WHERE season_year IS NOT NULL)
SELECT pool, season_year, tournament_name, arg_min(a1_location, seq) AS location, arg_min(a2_date, seq) AS date_text,
       count(*) AS n_rows, count(DISTINCT {id_sql('ttfi_id')}) AS n_ids, count(DISTINCT source_file) AS n_files
FROM c GROUP BY ALL"""

TOTAL_POINTS_RECONCILIATION_SQL = f"""WITH {CLEAN_RESULTS_SQL}
SELECT source_file, ttfi_id, max(total) AS sheet_total, sum(points) AS event_sum, count(*) AS n_events,
       max(total) - sum(points) AS gap
FROM r GROUP BY ALL"""
