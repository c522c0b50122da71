"""Segment jobs over the form-features table: z-scores, k-means, profiles, archetypes, PCA and the clusters report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelrank.operators import segments
from panelrank.plans.common import form_features_table, write_and_reload

ZCOLS = [segments.Z_NAMES[c] for c in segments.FEATURES]


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    return segments.standardize(form_features_table(spark, folder)).select("ttfi_id", *ZCOLS)


def kmeans_segments(spark: SparkSession, folder: str) -> DataFrame:
    z = segments.standardize(form_features_table(spark, folder))
    return segments.kmeans_clusters(z, ZCOLS).select("ttfi_id", "cluster")


def cluster_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return segments.cluster_profiles(form_features_table(spark, folder))


def label_archetypes(spark: SparkSession, folder: str) -> DataFrame:
    return segments.label_archetypes(form_features_table(spark, folder)).select("ttfi_id", "archetype")


def pca_projection(spark: SparkSession, folder: str) -> DataFrame:
    z = segments.standardize(form_features_table(spark, folder))
    return segments.pca_project(z, ZCOLS).select("ttfi_id", "pca_1", "pca_2")


def archetype_clusters_report(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters, archetypes and projection of every featured player, written as the clusters report."""
    return write_and_reload(segments.archetype_report(form_features_table(spark, folder)), "player_clusters")
