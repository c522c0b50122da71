"""Who is who in the results: players without a registration, and players registered twice.

Names are compared by their key, the words in lower case and sorted, so that case, spacing and word order don't matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelrank.functions import normalize_id
from panelrank.operators._util import stored
from panelrank.operators.events import EVENT_KEY
from panelrank.sources.results import PLACEHOLDER_ID, clean_sql, id_sql, name_key


def _person_id() -> Column:
    """An id made from the name key alone, so that it stays the same whatever else the table holds."""
    return F.concat(F.lit("unregistered:"), name_key())


def unregistered_players(raw: DataFrame) -> DataFrame:
    """One row per name among the rows with the placeholder id: (person_id, name_key, n_results, first_season, last_season)."""
    rows = raw.where(normalize_id("ttfi_id") == PLACEHOLDER_ID)
    named = rows.select("seq", "season_year", _person_id().alias("person_id"), name_key().alias("name_key")).distinct()
    return named.groupBy("person_id", "name_key").agg(
        F.count(F.lit(1)).alias("n_results"), F.min("season_year").alias("first_season"), F.max("season_year").alias("last_season")
    )


def name_unregistered(raw: DataFrame) -> DataFrame:
    """``raw`` with every placeholder id replaced by the player's own person id; all other cells stay as they are."""
    placeholder = normalize_id("ttfi_id") == PLACEHOLDER_ID
    return raw.withColumn("ttfi_id", F.when(placeholder, _person_id()).otherwise(F.col("ttfi_id")))


def _nearly_equal_names(names: DataFrame) -> DataFrame:
    """Pairs (name_a <= name_b, edits) of ``names`` that are at most one edit apart, each name with itself included.

    Two names are at most one edit apart only if they become equal when each loses at most one character. So each
    name is filed under all of its shortened forms, and only names that meet there are compared.
    """
    shorter = F.transform(
        F.sequence(F.lit(1), F.char_length("name_key")),
        lambda i: F.concat(F.substring("name_key", F.lit(1), i - 1), F.substring("name_key", i + 1, F.char_length("name_key"))),
    )
    forms = names.select("name_key", F.explode(F.array_distinct(F.array_append(shorter, F.col("name_key")))).alias("form"))
    forms = forms.select("name_key", F.xxhash64("form").alias("form"))
    a, b = (forms.select(F.col("name_key").alias(n), "form") for n in ("name_a", "name_b"))
    pairs = a.join(b.hint("merge"), "form").where("name_a <= name_b").select("name_a", "name_b").distinct()
    return pairs.withColumn("edits", F.levenshtein("name_a", "name_b")).where("edits <= 1")


def double_registrations(raw: DataFrame) -> DataFrame:
    """Pairs of ids that may be one player: (id_a < id_b, edits, shared_seasons).

    Their names are at most one edit apart and they never play in the same event. Events are compared by a join on
    the event, so no pair is held once for every two events of its players. All joins shuffle, none is a broadcast.
    """
    rows = raw.where("season_year is not null").select(normalize_id("ttfi_id").alias("id"), name_key().alias("name_key"), *EVENT_KEY)
    rows = rows.where(~F.col("id").isin("", PLACEHOLDER_ID)).distinct()
    named = rows.select("id", "name_key").where("name_key != ''").distinct()
    alike = _nearly_equal_names(named.select("name_key").distinct())
    for side in ("a", "b"):
        alike = alike.join(named.select(F.col("id").alias(side), F.col("name_key").alias(f"name_{side}")).hint("merge"), f"name_{side}")
    pairs = (
        alike.where("a != b")
        .groupBy(F.least("a", "b").alias("id_a"), F.greatest("a", "b").alias("id_b"))
        .agg(F.min("edits").alias("edits"))
    )
    pairs = stored(pairs, "nearly-equal-names")

    def both(*columns: str) -> DataFrame:
        """The pairs once for every value of ``columns`` that both ids have in ``rows``."""
        one = rows.select("id", *columns).distinct()
        first = pairs.join(one.withColumnRenamed("id", "id_a").hint("merge"), "id_a")
        return first.join(one.withColumnRenamed("id", "id_b").hint("merge"), ["id_b", *columns])

    met = both(*EVENT_KEY).select("id_a", "id_b").distinct()
    seasons = both("season_year").groupBy("id_a", "id_b").agg(F.count(F.lit(1)).alias("shared_seasons"))
    apart = pairs.join(met.hint("merge"), ["id_a", "id_b"], "left_anti")
    return apart.join(seasons.hint("merge"), ["id_a", "id_b"], "left").select(
        "id_a", "id_b", "edits", F.coalesce("shared_seasons", F.lit(0)).alias("shared_seasons")
    )


UNREGISTERED_PLAYERS_SQL = f"""
WITH n AS (
  SELECT DISTINCT seq, season_year, array_to_string(list_sort(string_split({clean_sql('lower(player_name)')}, ' ')), ' ') AS name_key
  FROM results_long WHERE {id_sql('ttfi_id')} = '000000')
SELECT 'unregistered:' || name_key AS person_id, name_key, count(*) AS n_results, min(season_year) AS first_season,
       max(season_year) AS last_season
FROM n GROUP BY name_key"""
