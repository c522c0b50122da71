"""Season points forecast with the player's affiliation as a feature, next to the same forecast without it."""

from __future__ import annotations

from dataclasses import replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrank.functions import clean_text
from panelrank.operators.forecast import BASE, LABEL, BoostParams, assemble, fit_boosted, predict, season_error_curves, validated_tree_count

#: Few, larger steps: the error of the last seasons picks how many of them are taken.
SETTINGS = BoostParams(max_trees=50, rate=0.1, depth=5, patience=None, min_leaf=30)
UNKNOWN = "unknown"
#: An affiliation's effect is drawn towards zero as if so many of its rows had none.
SHRINKAGE = 20.0


def with_affiliation(panel: DataFrame, col: str = "state_institution") -> DataFrame:
    """``panel`` with the cleaned, upper-cased affiliation; NULL and blank ones are ``unknown``."""
    name = F.upper(clean_text(col))
    return panel.withColumn("affiliation", F.when(name == "", UNKNOWN).otherwise(name))


def affiliation_effects(scored: DataFrame, prediction: str = "prediction", label: str = LABEL, shrinkage: float = SHRINKAGE) -> DataFrame:
    """(affiliation, effect): what the rows of each affiliation score above their ``prediction``.

    This is ridge regression of the errors on one indicator per affiliation. As every row has exactly one,
    the solution is a mean drawn towards zero, so any number of affiliations is one aggregation.
    """
    error = F.sum(F.col(label) - F.col(prediction))
    return scored.groupBy("affiliation").agg((error / (F.count(F.lit(1)) + F.lit(shrinkage))).alias("effect"))


def affiliation_points_forecast(panel: DataFrame, as_of: int = 2024, params: BoostParams = SETTINGS, seed: int = 100) -> DataFrame:
    """Both forecasts of every ``as_of`` row: (ttfi_id, player_name, total, predicted_without, predicted_with).

    Only earlier seasons steer the models: the last of them picks the number of trees. An affiliation without earlier rows
    counts as ``unknown``. Without any earlier row both forecasts are NULL.
    """
    data = assemble(with_affiliation(panel)).persist(StorageLevel.MEMORY_AND_DISK)
    early, target = data.where(F.col("season_year") < as_of), data.where(F.col("season_year") == as_of)
    known = [r.season_year for r in early.select("season_year").distinct().orderBy("season_year").collect()]
    columns = ["ttfi_id", "player_name", LABEL]
    if not known:
        return target.select(*columns, *[F.lit(None).cast("double").alias(c) for c in ("predicted_without", "predicted_with")])
    trees = validated_tree_count(season_error_curves(data, known[-2:], params, seed), as_of)
    if trees:
        model = fit_boosted(early, None, replace(params, max_trees=trees), seed)
        early, target = predict(model, early, "prediction"), predict(model, target, "prediction")
    else:
        early, target = (df.withColumn("prediction", F.col(BASE)) for df in (early, target))
    effects = affiliation_effects(early)
    fallback = effects.where(F.col("affiliation") == UNKNOWN).agg(F.coalesce(F.max("effect"), F.lit(0.0)).alias("other"))
    return target.join(effects, "affiliation", "left").crossJoin(F.broadcast(fallback)).select(
        *columns, F.col("prediction").alias("predicted_without"), (F.col("prediction") + F.coalesce("effect", "other")).alias("predicted_with")
    )
