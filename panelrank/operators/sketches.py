"""Approximate statistics per group: quantiles of event points and distinct players.

Both use Spark's mergeable sketches (Greenwald-Khanna quantile summaries and
HyperLogLog++), so each map task sends one small summary per group to the
shuffle instead of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrank.sources.results import CLEAN_RESULTS_SQL, distinct_cells

QUANTILES = (0.25, 0.5, 0.75, 0.9)


def approx_season_quantiles(results: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Rows per season and approximate quartiles and 90th percentile of its event points.

    ``accuracy`` bounds the rank error to ``n / accuracy`` rows.
    """
    cells = distinct_cells(results.select("seq", "season_year", "points"))
    q = F.percentile_approx("points", list(QUANTILES), accuracy)
    agg = cells.groupBy("season_year").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select(
        "season_year", "n", *[F.col("q")[i].alias(f"p{int(p * 100)}") for i, p in enumerate(QUANTILES)]
    )


def approx_distinct_players(results: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact distinct rows and approximate distinct ids per (pool, season); ``rsd`` is the relative standard error."""
    cells = distinct_cells(results.select("seq", "pool", "season_year", "ttfi_id"))
    return cells.groupBy("pool", "season_year").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("ttfi_id", rsd).alias("approx_players"),
    )


# Exact values of the same statistics, against which the sketches are checked.
EXACT_SEASON_QUANTILES_SQL = f"""WITH {CLEAN_RESULTS_SQL}
SELECT season_year, count(*) AS n, quantile_disc(points, 0.25) AS p25, quantile_disc(points, 0.5) AS p50,
       quantile_disc(points, 0.75) AS p75, quantile_disc(points, 0.9) AS p90
FROM r GROUP BY season_year"""

EXACT_DISTINCT_PLAYERS_SQL = f"""WITH {CLEAN_RESULTS_SQL}
SELECT pool, season_year, count(*) AS n_rows, count(DISTINCT ttfi_id) AS approx_players
FROM r GROUP BY ALL"""
