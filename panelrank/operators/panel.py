"""Entity-by-season panels: season rollups, lag panels, trajectories, transfers, cohorts and growth.

Windows here are partitioned by entity and run over per-(entity, season) rows
that were aggregated first, so a window partition holds one row per season of
an entity rather than its raw cells. Where an id can have many names a season,
rows are numbered by range instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelrank.functions import clean_text_or_null, delta_label
from panelrank.operators._util import scalar
from panelrank.operators.row_lags import number_rows, with_row_lags
from panelrank.sources.results import CLEAN_RESULTS_SQL, clean_sql, distinct_cells, in_equal_parts


def first_known(value: str, order: str = "seq"):
    """The value of the first row by ``order`` whose value is not NULL."""
    return F.min_by(value, F.when(F.col(value).isNotNull(), F.col(order)))


def spread(n: Column, total: Column, squares: Column) -> Column:
    """Sample deviation of ``n`` values from their sum and sum of squares; NULL below two values."""
    return F.when(n >= 2, F.sqrt(F.greatest((squares - total * total / n) / (n - 1), F.lit(0.0))))


def season_totals(results: DataFrame) -> DataFrame:
    """Max season total per (id, season); repeated rows need no de-duplication for a maximum."""
    return results.groupBy("ttfi_id", "season_year").agg(F.max("total").alias("total"))


def season_rollup(results: DataFrame) -> DataFrame:
    """One row per (id, cleaned name, season): max total, first known affiliation, row count."""
    cells = distinct_cells(
        results.select("seq", "ttfi_id", "season_year", "player_name", "state_institution", "total")
    ).withColumn("player_name", clean_text_or_null("player_name"))
    return cells.groupBy("ttfi_id", "player_name", "season_year").agg(
        F.max("total").alias("total_seasonal_points"),
        first_known("state_institution").alias("state_institution"),
        F.count(F.lit(1)).alias("n_results"),
    )


def supervised_panel(results: DataFrame, lags: int = 3) -> DataFrame:
    """Training panel: season rows with the totals of the ``lags`` previous rows and career volatility.

    Lags count rows, not years: rows of an id are ordered by season, then name.
    Career volatility is the sample deviation of all the id's event points, from
    the counts, sums and sums of squares of its season rows. It is always known:
    an id with an earlier season row has at least two results.
    """
    cells = distinct_cells(
        results.select("seq", "ttfi_id", "season_year", "player_name", "state_institution", "total", "points")
    ).withColumn("player_name", clean_text_or_null("player_name"))
    rows = cells.groupBy("ttfi_id", "player_name", "season_year").agg(
        F.max("total").alias("total_seasonal_points"),
        first_known("state_institution").alias("state_institution"),
        F.count(F.lit(1)).alias("n"),
        F.sum("points").alias("s1"),
        F.sum(F.col("points") * F.col("points")).alias("s2"),
    )
    placed = number_rows(rows, "ttfi_id", ["season_year", "player_name"])
    careers = placed.groupBy("ttfi_id").agg(spread(F.sum("n"), F.sum("s1"), F.sum("s2")).alias("career_volatility"))
    return with_row_lags(placed, "ttfi_id", "total_seasonal_points", lags, "pts_lag_").join(careers, "ttfi_id").select(
        "ttfi_id",
        "player_name",
        "season_year",
        "total_seasonal_points",
        "state_institution",
        "career_volatility",
        *[f"pts_lag_{k}" for k in range(1, lags + 1)],
        (F.col("pts_lag_1") - F.col("pts_lag_2")).alias("momentum_yoy"),
    )


def leak_free_panel(results: DataFrame, lags: int = 3) -> DataFrame:
    """Training panel with one row per id and season, whose features come from earlier seasons alone.

    The label is the season's total. Features are the totals of the ``lags`` latest seasons before it (gaps are
    skipped) and the deviation of all event points before it. Columns are those of the lag panel, which the forecasts read.
    """
    cells = distinct_cells(results.select("seq", "ttfi_id", "season_year", "player_name", "state_institution", "total", "points"))
    seasons = cells.groupBy("ttfi_id", "season_year").agg(
        F.max("total").alias("total_seasonal_points"),
        clean_text_or_null(F.min_by("player_name", "seq")).alias("player_name"),
        first_known("state_institution").alias("state_institution"),
        F.count(F.lit(1)).alias("n"), F.sum("points").alias("s1"), F.sum(F.col("points") * F.col("points")).alias("s2"),
    )
    # An id has one row per season, however many results it has.
    career = Window.partitionBy("ttfi_id").orderBy("season_year")
    before = career.rowsBetween(Window.unboundedPreceding, -1)
    panel = seasons.select(
        "ttfi_id", "player_name", "season_year", "total_seasonal_points", "state_institution",
        spread(*[F.sum(c).over(before) for c in ("n", "s1", "s2")]).alias("career_volatility"),
        *[F.lag("total_seasonal_points", i).over(career).alias(f"pts_lag_{i}") for i in range(1, lags + 1)],
    )
    return panel.withColumn("momentum_yoy", F.col("pts_lag_1") - F.col("pts_lag_2")).where(F.col(f"pts_lag_{lags}").isNotNull())


def calendar_lags(results: DataFrame, lags: int = 3) -> DataFrame:
    """Totals of the seasons 1..``lags`` calendar years back; NULL where the id has no row then."""
    totals = season_totals(results)
    base = Window.partitionBy("ttfi_id").orderBy("season_year")
    lag_cols = [F.max("total").over(base.rangeBetween(-k, -k)).alias(f"lag_{k}") for k in range(1, lags + 1)]
    return totals.select("ttfi_id", "season_year", "total", *lag_cols).withColumn(
        "momentum_yoy", F.col("lag_1") - F.col("lag_2")
    )


def career_trajectory(results: DataFrame) -> DataFrame:
    """Season totals per id with the change from its previous season played and a signed label."""
    totals = season_totals(results)
    prev = F.lag("total").over(Window.partitionBy("ttfi_id").orderBy("season_year"))
    return totals.withColumn("change", F.col("total") - prev).withColumn("delta_label", delta_label("change"))


def endpoint_growth(results: DataFrame, start: int = 2020, end: int = 2024) -> DataFrame:
    """For ids with rows in both seasons: max total in each and the growth; earliest name by (season, seq)."""
    per_id = results.groupBy("ttfi_id").agg(
        F.max(F.when(F.col("season_year") == start, F.col("total"))).alias("start_total"),
        F.max(F.when(F.col("season_year") == end, F.col("total"))).alias("end_total"),
        F.min_by("player_name", F.struct("season_year", "seq")).alias("player_name"),
    )
    return per_id.where(F.col("start_total").isNotNull() & F.col("end_total").isNotNull()).select(
        "ttfi_id", "player_name", "start_total", "end_total", (F.col("end_total") - F.col("start_total")).alias("growth")
    )


def common_entities(results: DataFrame, start: int = 2020, end: int = 2024) -> DataFrame:
    """Distinct ids with at least one row in each of the two seasons."""
    seasons = results.where(F.col("season_year").isin(start, end))
    per_id = seasons.groupBy("ttfi_id").agg(
        F.max((F.col("season_year") == start).cast("int")).alias("a"),
        F.max((F.col("season_year") == end).cast("int")).alias("b"),
    )
    return per_id.where((F.col("a") == 1) & (F.col("b") == 1)).select("ttfi_id")


def affiliation_transfers(results: DataFrame) -> DataFrame:
    """Consecutive seasons (gaps skipped) of an id whose known affiliations differ."""
    aff = F.upper(clean_text_or_null("state_institution"))
    known = results.select("ttfi_id", "season_year", "seq", aff.alias("aff")).where(
        F.col("aff").isNotNull() & (F.col("aff") != "")
    )
    per_season = known.groupBy("ttfi_id", "season_year").agg(F.min_by("aff", "seq").alias("aff"))
    w = Window.partitionBy("ttfi_id").orderBy("season_year")
    return (
        per_season.select(
            "ttfi_id",
            F.lag("season_year").over(w).alias("from_season"),
            F.col("season_year").alias("to_season"),
            F.lag("aff").over(w).alias("from_affiliation"),
            F.col("aff").alias("to_affiliation"),
        )
        .where(F.col("from_season").isNotNull() & (F.col("from_affiliation") != F.col("to_affiliation")))
    )


def entity_directory(results: DataFrame) -> DataFrame:
    """One row per id: latest name by (season, event, seq), first and last season, distinct cleaned names."""
    return results.groupBy("ttfi_id").agg(
        F.max_by("player_name", F.struct("season_year", "tournament_name", "seq")).alias("player_name"),
        F.min("season_year").alias("first_season"),
        F.max("season_year").alias("last_season"),
        F.countDistinct(clean_text_or_null("player_name")).alias("n_names"),
    )


def entity_name_variants(results: DataFrame) -> DataFrame:
    """(id, cleaned name) rows of ids seen under two or more names, with seasons and row counts.

    Names per id are counted with a second ``groupBy`` and joined back on id, so
    an id with very many names is spread by the join instead of filling one
    window partition. Copies of a row have its id and name, so one shuffle by
    both serves to drop the copies and to count the rest.
    """
    cells = results.select("seq", "ttfi_id", "season_year", clean_text_or_null("player_name").alias("player_name"))
    cells = distinct_cells(in_equal_parts(cells, results.count(), "ttfi_id", "player_name"))
    names = cells.groupBy("ttfi_id", "player_name").agg(
        F.min("season_year").alias("first_season"),
        F.max("season_year").alias("last_season"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    multi = names.groupBy("ttfi_id").agg(F.count(F.lit(1)).alias("k")).where(F.col("k") >= 2).select("ttfi_id")
    return names.join(multi, "ttfi_id", "left_semi")


def cohort_retention(results: DataFrame) -> DataFrame:
    """Share of each debut cohort with a row ``k`` seasons after its debut, for every k up to the last season.

    Seasons per id are collected as a set (bounded by the number of seasons),
    so the single shuffle carries at most one small set per id and map task.
    """
    seasons = results.groupBy("ttfi_id").agg(F.array_sort(F.collect_set("season_year")).alias("seasons"))
    with_debut = seasons.select(F.col("seasons")[0].alias("debut_season"), F.explode("seasons").alias("season_year"))
    active = with_debut.groupBy("debut_season", (F.col("season_year") - F.col("debut_season")).alias("k")).agg(
        F.count(F.lit(1)).alias("active")
    )
    last = scalar(results.agg(F.max("season_year"))) or 0
    cohorts = active.where(F.col("k") == 0).select("debut_season", F.col("active").alias("cohort_size"))
    grid = cohorts.select(
        "debut_season",
        "cohort_size",
        F.explode(F.sequence(F.lit(0), F.lit(last) - F.col("debut_season"))).alias("k"),
    )
    return (
        grid.join(active, ["debut_season", "k"], "left")
        .select(
            "debut_season",
            F.col("k").cast("int").alias("k"),
            "cohort_size",
            F.coalesce("active", F.lit(0)).cast("long").alias("active"),
        )
        .withColumn("retention", F.col("active") / F.col("cohort_size"))
    )


# ---------------------------------------------------------------------------
# DuckDB twins.
# ---------------------------------------------------------------------------

SEASON_ROLLUP_SQL = f"""WITH {CLEAN_RESULTS_SQL}
SELECT ttfi_id, {clean_sql('player_name')} AS player_name, season_year, max(total) AS total_seasonal_points,
       arg_min(state_institution, seq) FILTER (WHERE state_institution IS NOT NULL) AS state_institution,
       count(*) AS n_results
FROM r GROUP BY ALL"""

SUPERVISED_PANEL_SQL = f"""WITH {CLEAN_RESULTS_SQL},
s AS (SELECT ttfi_id, {clean_sql('player_name')} AS player_name, season_year, max(total) AS total_seasonal_points,
             arg_min(state_institution, seq) FILTER (WHERE state_institution IS NOT NULL) AS state_institution
      FROM r GROUP BY ALL),
v AS (SELECT ttfi_id, stddev_samp(points) AS cv FROM r GROUP BY ttfi_id),
j AS (SELECT s.*, v.cv,
             lag(total_seasonal_points, 1) OVER w AS pts_lag_1,
             lag(total_seasonal_points, 2) OVER w AS pts_lag_2,
             lag(total_seasonal_points, 3) OVER w AS pts_lag_3
      FROM s JOIN v USING (ttfi_id)
      WINDOW w AS (PARTITION BY ttfi_id ORDER BY season_year, player_name))
SELECT ttfi_id, player_name, season_year, total_seasonal_points, state_institution,
       coalesce(cv, (SELECT avg(cv) FROM j)) AS career_volatility, pts_lag_1, pts_lag_2, pts_lag_3,
       pts_lag_1 - pts_lag_2 AS momentum_yoy
FROM j WHERE pts_lag_3 IS NOT NULL"""

LEAK_FREE_PANEL_SQL = f"""WITH {CLEAN_RESULTS_SQL},
s AS (SELECT ttfi_id, season_year, max(total) AS total, {clean_sql('arg_min(player_name, seq)')} AS player_name,
             arg_min(state_institution, seq) FILTER (WHERE state_institution IS NOT NULL) AS state_institution
      FROM r GROUP BY ALL),
l AS (SELECT *, lag(total, 1) OVER w AS a, lag(total, 2) OVER w AS b, lag(total, 3) OVER w AS c
      FROM s WINDOW w AS (PARTITION BY ttfi_id ORDER BY season_year)),
v AS (SELECT s.ttfi_id, s.season_year, stddev_samp(r.points) AS volatility
      FROM s JOIN r ON r.ttfi_id = s.ttfi_id AND r.season_year < s.season_year GROUP BY ALL)
SELECT ttfi_id, player_name, season_year, total AS total_seasonal_points, state_institution, volatility AS career_volatility,
       a AS pts_lag_1, b AS pts_lag_2, c AS pts_lag_3, a - b AS momentum_yoy
FROM l JOIN v USING (ttfi_id, season_year) WHERE c IS NOT NULL"""


CALENDAR_LAGS_SQL = f"""WITH {CLEAN_RESULTS_SQL},
t AS (SELECT ttfi_id, season_year, max(total) AS total FROM r GROUP BY ALL)
SELECT t.ttfi_id, t.season_year, t.total, a.total AS lag_1, b.total AS lag_2, c.total AS lag_3,
       a.total - b.total AS momentum_yoy
FROM t LEFT JOIN t a ON a.ttfi_id = t.ttfi_id AND a.season_year = t.season_year - 1
       LEFT JOIN t b ON b.ttfi_id = t.ttfi_id AND b.season_year = t.season_year - 2
       LEFT JOIN t c ON c.ttfi_id = t.ttfi_id AND c.season_year = t.season_year - 3"""

CAREER_TRAJECTORY_SQL = f"""WITH {CLEAN_RESULTS_SQL},
t AS (SELECT ttfi_id, season_year, max(total) AS total FROM r GROUP BY ALL),
c AS (SELECT *, total - lag(total) OVER (PARTITION BY ttfi_id ORDER BY season_year) AS change FROM t)
SELECT ttfi_id, season_year, total, change,
       CASE WHEN change IS NOT NULL THEN printf('%+d', CAST(trunc(change) AS BIGINT)) END AS delta_label
FROM c"""

ENDPOINT_GROWTH_SQL = f"""WITH {CLEAN_RESULTS_SQL},
g AS (SELECT ttfi_id, max(total) FILTER (WHERE season_year = 2020) AS start_total,
             max(total) FILTER (WHERE season_year = 2024) AS end_total,
             arg_min(player_name, (season_year, seq)) AS player_name
      FROM r GROUP BY ttfi_id)
SELECT ttfi_id, player_name, start_total, end_total, end_total - start_total AS growth
FROM g WHERE start_total IS NOT NULL AND end_total IS NOT NULL"""

COMMON_ENTITIES_SQL = f"""WITH {CLEAN_RESULTS_SQL}
SELECT ttfi_id FROM r WHERE season_year = 2020 INTERSECT SELECT ttfi_id FROM r WHERE season_year = 2024"""

AFFILIATION_TRANSFERS_SQL = f"""WITH {CLEAN_RESULTS_SQL},
k AS (SELECT ttfi_id, season_year, seq, upper({clean_sql('state_institution')}) AS aff FROM r),
s AS (SELECT ttfi_id, season_year, arg_min(aff, seq) AS aff FROM k WHERE aff IS NOT NULL AND aff <> '' GROUP BY ALL),
l AS (SELECT ttfi_id, lag(season_year) OVER w AS from_season, season_year AS to_season,
             lag(aff) OVER w AS from_affiliation, aff AS to_affiliation
      FROM s WINDOW w AS (PARTITION BY ttfi_id ORDER BY season_year))
SELECT * FROM l WHERE from_season IS NOT NULL AND from_affiliation <> to_affiliation"""

ENTITY_DIRECTORY_SQL = f"""WITH {CLEAN_RESULTS_SQL}
SELECT ttfi_id, arg_max(player_name, (season_year, tournament_name, seq)) AS player_name,
       min(season_year) AS first_season, max(season_year) AS last_season,
       count(DISTINCT {clean_sql('player_name')}) AS n_names
FROM r GROUP BY ttfi_id"""

ENTITY_NAME_VARIANTS_SQL = f"""WITH {CLEAN_RESULTS_SQL},
n AS (SELECT ttfi_id, {clean_sql('player_name')} AS player_name, min(season_year) AS first_season,
             max(season_year) AS last_season, count(*) AS n_rows FROM r GROUP BY ALL)
SELECT * FROM n WHERE ttfi_id IN (SELECT ttfi_id FROM n GROUP BY ttfi_id HAVING count(*) >= 2)"""

COHORT_RETENTION_SQL = f"""WITH {CLEAN_RESULTS_SQL},
s AS (SELECT DISTINCT ttfi_id, season_year FROM r),
d AS (SELECT ttfi_id, min(season_year) AS debut FROM s GROUP BY ttfi_id),
c AS (SELECT debut, count(*) AS cohort_size FROM d GROUP BY debut),
g AS (SELECT debut, cohort_size, unnest(range(0, (SELECT max(season_year) FROM r) - debut + 1)) AS k FROM c),
a AS (SELECT d.debut, s.season_year - d.debut AS k, count(*) AS active FROM s JOIN d USING (ttfi_id) GROUP BY ALL)
SELECT g.debut AS debut_season, CAST(g.k AS INTEGER) AS k, g.cohort_size, coalesce(a.active, 0) AS active,
       coalesce(a.active, 0) / g.cohort_size AS retention
FROM g LEFT JOIN a ON a.debut = g.debut AND a.k = g.k"""
