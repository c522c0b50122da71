"""The raw long results table: cleaning, typing, validation and row audit.

``results_long`` holds raw text as the ingest job wrote it. Per-entity operators
start from :func:`clean_results` (normalized id, numeric points and totals, rows
without id or season dropped) and, where a row count or sum matters, from
:func:`distinct_cells`, which keeps one row per ``seq`` (repeated loads of one
sheet repeat rows with the same ``seq``). Operators that only take maxima,
minima or first-by-``seq`` values skip the de-duplication and its shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrank.functions import clean_text_or_null, normalize_id, parse_int, parse_number, trim_ws
from panelrank.functions.scalars import NUMBER_PATTERN

PLACEHOLDER_ID = "000000"
#: Rows that a task compares to find copies; it holds all of them in memory.
COMPARED_ROWS = 250_000


def clean_results(raw: DataFrame, points_default: float | None = 0.0) -> DataFrame:
    """Cleaned rows of ``results_long`` with a usable id and season.

    Columns: ``seq, season_year, ttfi_id`` (normalized), ``player_name,
    state_institution, tournament_name, a1_location, a2_date, pool, source_file``
    (raw text), ``points`` and ``total`` (numbers; ``points_default`` when the
    text is not a number).
    """
    return raw.select(
        "seq",
        "season_year",
        normalize_id("ttfi_id").alias("ttfi_id"),
        "player_name",
        "state_institution",
        "tournament_name",
        "a1_location",
        "a2_date",
        "pool",
        "source_file",
        parse_number("points_earned", points_default).alias("points"),
        parse_number("total_seasonal_points", points_default).alias("total"),
    ).where(F.col("ttfi_id").isNotNull() & F.col("season_year").isNotNull())


def distinct_cells(results: DataFrame) -> DataFrame:
    """One row per ``seq``; rows that share a ``seq`` are copies of one sheet cell.

    Because repeated rows are exact copies, a ``distinct`` over the narrow
    projection equals keeping one row per ``seq``, and it runs as a hash
    aggregate that drops copies map-side, with no sort.
    """
    if "seq" not in results.columns:
        raise ValueError("distinct_cells needs the seq column")
    return results.distinct()


def in_equal_parts(rows: DataFrame, n: int, *keys: str) -> DataFrame:
    """``rows``, about ``n`` of them, dealt out by ``keys`` so that a task's share doesn't grow with the table."""
    return rows.repartition(max(1, math.ceil(n / COMPARED_ROWS)), *keys)


def typed_results(raw: DataFrame) -> DataFrame:
    """Typed, cleaned results: one row per distinct ``seq`` with normalized text and numbers."""
    typed = raw.select(
        "seq",
        "season_year",
        normalize_id("ttfi_id").alias("entity_id"),
        clean_text_or_null("player_name").alias("entity_name"),
        clean_text_or_null("state_institution").alias("affiliation"),
        parse_number("total_seasonal_points").alias("season_total"),
        parse_int("final_rank_position").alias("final_rank"),
        clean_text_or_null("tournament_name").alias("event_name"),
        clean_text_or_null("a1_location").alias("event_location"),
        clean_text_or_null("a2_date").alias("event_date"),
        parse_number("points_earned").alias("points"),
        "pool",
        "source_file",
    )
    return in_equal_parts(typed, raw.count(), "seq").distinct()


def _not_number(c: str) -> F.Column:
    text = trim_ws(F.regexp_replace(trim_ws(c), ",", ""))
    return text.isNull() | ~text.rlike(NUMBER_PATTERN)


def quarantine_bad_results(raw: DataFrame) -> DataFrame:
    """Rows that fail validation, one per distinct ``seq``, with the first failing check as ``reason``."""
    reason = (
        F.when(F.col("ttfi_id").isNull() | (trim_ws("ttfi_id") == ""), F.lit("no_id"))
        .when(F.col("season_year").isNull(), F.lit("no_season"))
        .when(_not_number("points_earned"), F.lit("bad_points"))
        .when(_not_number("total_seasonal_points"), F.lit("bad_total"))
    )
    return (
        raw.select(
            "seq",
            reason.alias("reason"),
            "source_file",
            "ttfi_id",
            "points_earned",
            "total_seasonal_points",
        )
        .where(F.col("reason").isNotNull())
        .distinct()
    )


def passing_results(raw: DataFrame) -> DataFrame:
    """Rows of ``raw`` that pass every check of :func:`quarantine_bad_results` (repeats kept)."""
    ok = (
        F.col("ttfi_id").isNotNull()
        & (trim_ws("ttfi_id") != "")
        & F.col("season_year").isNotNull()
        & ~_not_number("points_earned")
        & ~_not_number("total_seasonal_points")
    )
    return raw.where(ok)


def _missing_id() -> F.Column:
    return F.coalesce(normalize_id("ttfi_id"), F.lit("")) == ""


def name_key() -> F.Column:
    """The words of a name in lower case and sorted, so that case, spacing and word order don't matter."""
    words = F.split(clean_text_or_null(F.lower("player_name")), " ")
    return F.array_join(F.array_sort(words), " ")


def ids_by_name(raw: DataFrame) -> DataFrame:
    """Per name key: the number of distinct registered ids seen with it, and the id when there is only one."""
    known = raw.select(name_key().alias("name_key"), normalize_id("ttfi_id").alias("id"))
    known = known.where((F.col("id") != "") & (F.col("id") != PLACEHOLDER_ID)).distinct()
    n = F.count(F.lit(1))
    return known.groupBy("name_key").agg(n.alias("candidates"), F.when(n == 1, F.min("id")).alias("recovered_id"))


def recover_missing_ids(raw: DataFrame) -> DataFrame:
    """One row per ``seq`` without an id: the ids found under the same name, and the id when exactly one is."""
    lost = raw.where(_missing_id()).select("seq", "player_name", name_key().alias("name_key")).distinct()
    return lost.join(ids_by_name(raw), "name_key", "left").select(
        "seq", "player_name", F.coalesce("candidates", F.lit(0)).alias("candidates"), "recovered_id"
    )


def fill_missing_ids(raw: DataFrame) -> DataFrame:
    """``raw`` with every missing id that its player's name settles filled in; all other cells stay as they are.

    Rows with an id stay out of the join: without a name to look up, they would all meet in one task.
    """
    lost = raw.where(_missing_id()).withColumn("name_key", name_key())
    filled = lost.join(ids_by_name(raw), "name_key", "left").withColumn("ttfi_id", F.coalesce("recovered_id", "ttfi_id"))
    return raw.where(~_missing_id()).unionByName(filled.select(*raw.columns))


def results_row_audit(raw: DataFrame) -> DataFrame:
    """Per season (NULL included): rows, distinct seq, missing ids, placeholder ids, unreadable points."""
    no_id = F.col("ttfi_id").isNull() | (trim_ws("ttfi_id") == "")
    placeholder = normalize_id("ttfi_id") == PLACEHOLDER_ID
    return raw.groupBy("season_year").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("seq").alias("n_distinct"),
        F.count(F.when(no_id, 1)).alias("n_no_id"),
        F.count(F.when(placeholder, 1)).alias("n_placeholder"),
        F.count(F.when(_not_number("points_earned"), 1)).alias("n_bad_points"),
    )


# ---------------------------------------------------------------------------
# DuckDB twins, used by the tests as independent statements of the same rules.
# ---------------------------------------------------------------------------

NUMBER_SQL = NUMBER_PATTERN


def number_sql(col: str) -> str:
    """DuckDB expression: ``col`` trimmed, commas removed, as double, NULL when not a number."""
    text = f"regexp_replace(regexp_replace(regexp_replace({col}, '^\\s+|\\s+$', '', 'g'), ',', '', 'g'), '^\\s+|\\s+$', '', 'g')"
    return f"(CASE WHEN regexp_matches({text}, '{NUMBER_SQL}') THEN CAST({text} AS DOUBLE) END)"


def id_sql(col: str) -> str:
    return f"regexp_replace(regexp_replace({col}, '^\\s+|\\s+$', '', 'g'), '\\.0$', '')"


# Unicode white space as a RE2 class (Java's (?U)\s).
WS_CLASS_SQL = "[\\s\\x{000B}\\x{0085}\\x{00A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+"


def clean_sql(col: str) -> str:
    return f"trim(regexp_replace({col}, '{WS_CLASS_SQL}', ' ', 'g'))"


def round2_sql(expr: str) -> str:
    return f"(round_even(({expr}) * 100, 0) / 100)"


# Cleaned, de-duplicated rows of results_long, as a CTE named ``r``.
CLEAN_RESULTS_SQL = f"""
r AS (
  SELECT DISTINCT seq, season_year, {id_sql('ttfi_id')} AS ttfi_id, player_name, state_institution,
         tournament_name, a1_location, a2_date, pool, source_file,
         coalesce({number_sql('points_earned')}, 0) AS points,
         coalesce({number_sql('total_seasonal_points')}, 0) AS total
  FROM results_long
  WHERE ttfi_id IS NOT NULL AND season_year IS NOT NULL
)"""

TYPED_RESULTS_SQL = f"""
SELECT DISTINCT seq, season_year, {id_sql('ttfi_id')} AS entity_id, {clean_sql('player_name')} AS entity_name,
       {clean_sql('state_institution')} AS affiliation, {number_sql('total_seasonal_points')} AS season_total,
       CASE WHEN regexp_matches(regexp_replace(final_rank_position, '^\\s+|\\s+$', '', 'g'), '^[+-]?[0-9]+$')
                 AND length(regexp_replace(final_rank_position, '^\\s+|\\s+$', '', 'g')) <= 10
            THEN TRY_CAST(regexp_replace(final_rank_position, '^\\s+|\\s+$', '', 'g') AS INTEGER) END AS final_rank,
       {clean_sql('tournament_name')} AS event_name, {clean_sql('a1_location')} AS event_location,
       {clean_sql('a2_date')} AS event_date, {number_sql('points_earned')} AS points, pool, source_file
FROM results_long
"""

QUARANTINE_BAD_RESULTS_SQL = f"""
SELECT * FROM (
  SELECT DISTINCT seq,
         CASE WHEN ttfi_id IS NULL OR regexp_replace(ttfi_id, '^\\s+|\\s+$', '', 'g') = '' THEN 'no_id'
              WHEN season_year IS NULL THEN 'no_season'
              WHEN {number_sql('points_earned')} IS NULL THEN 'bad_points'
              WHEN {number_sql('total_seasonal_points')} IS NULL THEN 'bad_total' END AS reason,
         source_file, ttfi_id, points_earned, total_seasonal_points
  FROM results_long) q
WHERE reason IS NOT NULL
"""

RESULTS_ROW_AUDIT_SQL = f"""
SELECT season_year, count(*) AS n_rows, count(DISTINCT seq) AS n_distinct,
       count(*) FILTER (WHERE ttfi_id IS NULL OR regexp_replace(ttfi_id, '^\\s+|\\s+$', '', 'g') = '') AS n_no_id,
       count(*) FILTER (WHERE {id_sql('ttfi_id')} = '000000') AS n_placeholder,
       count(*) FILTER (WHERE {number_sql('points_earned')} IS NULL) AS n_bad_points
FROM results_long GROUP BY season_year
"""

_NAME_KEY_SQL = f"array_to_string(list_sort(string_split({clean_sql('lower(player_name)')}, ' ')), ' ')"
RECOVER_MISSING_IDS_SQL = f"""
WITH a AS (SELECT seq, player_name, coalesce({id_sql('ttfi_id')}, '') AS id, {_NAME_KEY_SQL} AS k FROM results_long),
c AS (SELECT k, count(DISTINCT id) AS n, min(id) AS id FROM a WHERE id NOT IN ('', '{PLACEHOLDER_ID}') GROUP BY k)
SELECT DISTINCT a.seq, a.player_name, coalesce(c.n, 0) AS candidates, CASE WHEN c.n = 1 THEN c.id END AS recovered_id
FROM a LEFT JOIN c USING (k) WHERE a.id = ''"""
