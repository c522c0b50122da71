"""Rating jobs: sequential and by-period Elo per pool, rating history and win probabilities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelrank.operators import period_ratings, ratings
from panelrank.plans.common import raw_results, results, write_and_reload
from panelrank.session import work_path

def elo_rating_report(spark: SparkSession, folder: str) -> DataFrame:
    """Sequential Elo per pool with names, written as the ratings table."""
    return write_and_reload(ratings.rating_report(results(spark, folder)), "elo_ratings")


def elo_by_period(spark: SparkSession, folder: str) -> DataFrame:
    return period_ratings.elo_by_period(results(spark, folder))


def elo_with_draws(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings with draws, events in the order of their dates; stored after every season, so that the next can go on from there."""
    return period_ratings.elo_with_draws(results(spark, folder), raw_results(spark, folder), work_path(spark, "season_ratings"))


def elo_rating_history(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.elo_history(results(spark, folder))


def win_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.win_probabilities(ratings.elo_ratings(results(spark, folder)))


def rating_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """How well the ratings predict; the rating history is written once, as every later step reads it."""
    history = write_and_reload(ratings.placed_history(results(spark, folder)), "placed_ratings")
    return ratings.rating_calibration(history)


def affiliation_strength(spark: SparkSession, folder: str) -> DataFrame:
    rows = results(spark, folder)
    return ratings.affiliation_strength(rows, ratings.elo_history(rows))
