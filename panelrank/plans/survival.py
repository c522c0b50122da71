"""Survival jobs: career spans, Kaplan-Meier curves, median length, elite spans and the Cox model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelrank.operators import survival
from panelrank.plans.common import raw_results, results, write_and_reload


def career_spans(spark: SparkSession, folder: str) -> DataFrame:
    return survival.career_spans(results(spark, folder))


def kaplan_meier_curve(spark: SparkSession, folder: str) -> DataFrame:
    return survival.kaplan_meier(survival.career_spans(results(spark, folder)))


def median_career_length(spark: SparkSession, folder: str) -> DataFrame:
    return survival.median_survival(survival.career_spans(results(spark, folder)))


def career_longevity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Career spans with survival at their own length, written as the longevity table."""
    return write_and_reload(survival.longevity_report(results(spark, folder)), "career_longevity")


def survival_by_affiliation(spark: SparkSession, folder: str) -> DataFrame:
    return survival.survival_by_affiliation(results(spark, folder))


def top_n_spans(spark: SparkSession, folder: str) -> DataFrame:
    return survival.top_n_spans(results(spark, folder))


def cox_hazards(spark: SparkSession, folder: str) -> DataFrame:
    return survival.cox_hazards(results(spark, folder))


def elite_exit_signals(spark: SparkSession, folder: str) -> DataFrame:
    return survival.elite_exit_signals(results(spark, folder))


def career_survival_outlook(spark: SparkSession, folder: str) -> DataFrame:
    return survival.survival_outlook(results(spark, folder))


def dated_stay_outlook(spark: SparkSession, folder: str) -> DataFrame:
    return survival.dated_stay_outlook(raw_results(spark, folder))
