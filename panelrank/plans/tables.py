"""Jobs over the results table and the feature and panel tables: features, panels, ranks, events, audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelrank.operators import events, features, panel, ranking, sketches
from panelrank.plans.common import (
    form_features_table,
    log,
    lag_panel_table,
    raw_results,
    results,
    write_and_reload,
)
from panelrank.session import work_path
from panelrank.sources import people
from panelrank.sources import results as raw_ops
from panelrank.sources.schema import LAG_PANEL_SCHEMA, RESULTS_LONG_SCHEMA
from panelrank.sources.tables import csv_round_trip


# --- features -----------------------------------------------------------------------------


def decay_momentum(spark: SparkSession, folder: str) -> DataFrame:
    return features.decay_momentum(results(spark, folder))


def event_volatility(spark: SparkSession, folder: str) -> DataFrame:
    return features.event_volatility(results(spark, folder))


def pressure_score(spark: SparkSession, folder: str) -> DataFrame:
    return features.pressure_score(results(spark, folder))


def top_cohort(spark: SparkSession, folder: str) -> DataFrame:
    return features.top_cohort(results(spark, folder))


def form_features_report(spark: SparkSession, folder: str) -> DataFrame:
    """Form features of the top 50 of 2024, written as the features table."""
    out = features.form_features(results(spark, folder)).select(
        "ttfi_id", "player_name", "institution", "momentum_score", "volatility_index", "pressure_score", "total_pts"
    )
    return write_and_reload(out, "form_features")


def point_in_time_form(spark: SparkSession, folder: str) -> DataFrame:
    return features.point_in_time_form(results(spark, folder))


def form_leaderboards(spark: SparkSession, folder: str) -> DataFrame:
    return features.form_leaderboards(form_features_table(spark, folder))


def most_consistent(spark: SparkSession, folder: str) -> DataFrame:
    return features.most_consistent(form_features_table(spark, folder))


def affiliation_share(spark: SparkSession, folder: str) -> DataFrame:
    return features.affiliation_share(form_features_table(spark, folder))


def impute_volatility(spark: SparkSession, folder: str) -> DataFrame:
    return features.impute_volatility(form_features_table(spark, folder))


# --- panels -------------------------------------------------------------------------------


def season_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return panel.season_rollup(results(spark, folder))


def supervised_lag_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The lagged training panel, written as a table."""
    return write_and_reload(panel.supervised_panel(results(spark, folder)), "lag_panel")


def calendar_lags(spark: SparkSession, folder: str) -> DataFrame:
    return panel.calendar_lags(results(spark, folder))


def career_trajectory(spark: SparkSession, folder: str) -> DataFrame:
    return panel.career_trajectory(results(spark, folder))


def endpoint_growth(spark: SparkSession, folder: str) -> DataFrame:
    return panel.endpoint_growth(results(spark, folder))


def common_entities(spark: SparkSession, folder: str) -> DataFrame:
    return panel.common_entities(results(spark, folder))


def affiliation_transfers(spark: SparkSession, folder: str) -> DataFrame:
    return panel.affiliation_transfers(results(spark, folder))


def entity_directory(spark: SparkSession, folder: str) -> DataFrame:
    return panel.entity_directory(results(spark, folder))


def entity_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return panel.entity_name_variants(results(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return panel.cohort_retention(results(spark, folder))


# --- ranks --------------------------------------------------------------------------------


def season_competition_rank(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.season_competition_rank(results(spark, folder))


def global_competition_rank(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.global_competition_rank(results(spark, folder))


def rank_movement(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.rank_movement(lag_panel_table(spark, folder))


def rank_history_report(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.rank_history_report(lag_panel_table(spark, folder))


def pool_season_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.pool_season_leaderboard(results(spark, folder))


def season_rank_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.season_rank_correlation(results(spark, folder))


# --- events -------------------------------------------------------------------------------


def event_standings(spark: SparkSession, folder: str) -> DataFrame:
    return events.event_standings(results(spark, folder))


def virtual_match_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return events.virtual_match_pairs(results(spark, folder))


def head_to_head_records(spark: SparkSession, folder: str) -> DataFrame:
    return events.head_to_head_records(results(spark, folder))


def event_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    return events.event_pair_counts(results(spark, folder))


def duplicate_event_entries(spark: SparkSession, folder: str) -> DataFrame:
    return events.duplicate_event_entries(results(spark, folder))


def event_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return events.event_catalog(raw_results(spark, folder))


def event_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return events.event_calendar(raw_results(spark, folder))


def total_points_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return events.total_points_reconciliation(results(spark, folder))


# --- raw table checks and sketches --------------------------------------------------------


def typed_results(spark: SparkSession, folder: str) -> DataFrame:
    """The typed results table, written as a table."""
    return write_and_reload(raw_ops.typed_results(raw_results(spark, folder)), "typed_results")


def quarantine_bad_results(spark: SparkSession, folder: str) -> DataFrame:
    """Failing rows written apart, passing rows written for later jobs; counts per reason are logged."""
    raw = raw_results(spark, folder)
    bad = write_and_reload(raw_ops.quarantine_bad_results(raw), "quarantine")
    write_and_reload(raw_ops.passing_results(raw), "passing_results")
    for row in bad.groupBy("reason").count().collect():
        log.info("quarantine %s: %d rows", row["reason"], row["count"])
    return bad


def recover_missing_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The ids found for results that lack one; the results table with them filled in is written for later jobs."""
    raw = raw_results(spark, folder)
    write_and_reload(raw_ops.fill_missing_ids(raw), "results_with_ids")
    return raw_ops.recover_missing_ids(raw)


def results_row_audit(spark: SparkSession, folder: str) -> DataFrame:
    return raw_ops.results_row_audit(raw_results(spark, folder))


def results_csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """The results table written as header CSV to a fresh folder and read back with its declared schema."""
    raw = raw_results(spark, folder)
    return csv_round_trip(raw, work_path(spark, "results_csv"), RESULTS_LONG_SCHEMA)


def approx_season_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_season_quantiles(results(spark, folder))


def approx_distinct_players(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_players(results(spark, folder))


# --- people -------------------------------------------------------------------------------


def unregistered_players(spark: SparkSession, folder: str) -> DataFrame:
    """The players behind the placeholder id; the results table is written with an id of their own for each."""
    raw = raw_results(spark, folder)
    write_and_reload(people.name_unregistered(raw), "results_with_persons")
    return people.unregistered_players(raw)


def double_registrations(spark: SparkSession, folder: str) -> DataFrame:
    return people.double_registrations(raw_results(spark, folder))


def leak_free_lag_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The training panel without anything that was known only later, written in the form of the lag panel."""
    return write_and_reload(panel.leak_free_panel(results(spark, folder)).select(*LAG_PANEL_SCHEMA.names), "leak_free_lag_panel")
